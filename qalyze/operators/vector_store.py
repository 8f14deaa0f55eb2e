"""A saved search index that is changed in place instead of being built again.

Three tables hold it:

* ``<path>/batch=<b>/cell=<c>``: rows with their vectors. Batch 0 is the index as built, and each later change adds a
  batch. Rows lie in folders by cell, so a search reads only the cells that it visits.
* ``<path>_removed/removed_by=<b>``: deletion marks. They hide rows of earlier batches with the same key.
* ``<path>_cells/batch=<b>``: centre, size and radius of every cell. It is written last, so a change counts from then on,
  and one that was cut short is invisible and simply repeated.

A change costs about as much as its own rows. Once changed rows make up a large share of the index, all batches are
merged into one, which keeps the cells.
"""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.operators.retrieval import CellIndex, assign_cells, live_rows, train_centroids, valid_vectors
from qalyze.session import assert_replaceable, stage, staged
from qalyze.sources.files import overwrite_parquet

_CELLS = "cell int, centroid array<double>, size long, min_cos double, probes int, changed long, batch int"


def _cell_table(index: CellIndex, changed: int) -> DataFrame:
    cells = [(c, index.centroids[c].tolist(), int(index.sizes[c]), float(index.min_cos[c]), index.probes, changed)
             for c in range(len(index.sizes))]
    return index.cells.sparkSession.createDataFrame(cells, _CELLS.removesuffix(", batch int")).coalesce(1)


def save_index(index: CellIndex, path: str) -> DataFrame:
    """Replace the index saved at ``path``; returns its rows as read back, with column ``cell``."""
    spark = index.cells.sparkSession
    path = path.rstrip("/")
    key = index.cells.select(F.col(index.payload[0]).alias("key"), F.lit(0).alias("removed_by")).limit(0)
    for folder in (path, f"{path}_removed", f"{path}_cells"):
        assert_replaceable(spark, folder)
    rows = index.cells.select(*index.payload, "vec", "cos_centroid", "salt", "cell", F.lit(0).alias("batch"))
    rows.hint("rebalance", "cell").write.mode("overwrite").partitionBy("batch", "cell").parquet(path)
    key.write.mode("overwrite").parquet(f"{path}_removed")
    _cell_table(index, 0).withColumn("batch", F.lit(0)).write.mode("overwrite").partitionBy("batch").parquet(f"{path}_cells")
    return saved_rows(load_index(spark, path))


def load_index(spark: SparkSession, path: str) -> CellIndex:
    """The index saved at ``path``; no vectors are read but the centres of its cells."""
    path = path.rstrip("/")
    cells = spark.read.schema(_CELLS).parquet(f"{path}_cells")
    batch = cells.agg(F.max("batch")).first()[0]
    if batch is None:
        raise ValueError(f"{path} holds no search index")
    cells = cells.where(F.col("batch") == batch).orderBy("cell").collect()
    rows = spark.read.parquet(path).where(F.col("batch") <= batch)
    payload = tuple(c for c in rows.columns if c not in ("vec", "cos_centroid", "salt", "batch", "cell"))
    marks = f"key {rows.schema[payload[0]].dataType.simpleString()}, removed_by int"
    removed = spark.read.schema(marks).parquet(f"{path}_removed").where(F.col("removed_by") <= batch)
    centroids = np.array([c.centroid for c in cells])
    return CellIndex(rows, centroids, np.array([c["size"] for c in cells]), np.array([c.min_cos for c in cells]),
                     payload, centroids.shape[1], cells[0].probes, removed, batch)


def saved_rows(index: CellIndex) -> DataFrame:
    """All rows of a saved index that are not removed: (<payload>, vec, cell)."""
    return live_rows(index.cells, index).select(*index.payload, "vec", "cell")


def _place(new: DataFrame, index: CellIndex, rows_per_cell: int) -> tuple[DataFrame, CellIndex]:
    """``new`` rows with their cells, and the index with the cells grown to hold them.

    A row joins the nearest cell if it lies within that cell's radius. Rows that fit no cell get new cells.
    """
    placed = assign_cells(new, index.centroids)
    radius = new.sparkSession.createDataFrame(
        [(c, float(m)) for c, m in enumerate(index.min_cos)], "cell int, min_cos double")
    placed = placed.join(radius, "cell")
    fits = F.col("cos_centroid") >= F.col("min_cos")
    misfits = placed.where(~fits)
    n = misfits.count()
    if n == 0:
        return placed.drop("min_cos"), index
    cells = max(1, round(n / rows_per_cell))
    sample = misfits.sample(fraction=min(1.0, 64 * cells / n), seed=17)
    centroids = train_centroids(sample, cells, index.dim, 2, 17) if cells > 1 else _mean_direction(misfits, index.dim)
    known = len(index.centroids)
    moved = assign_cells(misfits.drop("cell", "cos_centroid", "salt", "min_cos"), centroids)
    moved = moved.withColumn("cell", F.col("cell") + known)
    grown = dataclasses.replace(
        index, centroids=np.vstack([index.centroids, centroids]),
        sizes=np.concatenate([index.sizes, np.zeros(len(centroids), dtype=np.int64)]),
        min_cos=np.concatenate([index.min_cos, np.ones(len(centroids))]))
    return placed.where(fits).drop("min_cos").unionByName(moved), grown


def _mean_direction(rows: DataFrame, dim: int) -> np.ndarray:
    total = rows.select(F.array(*[F.sum(F.col("vec")[i].cast("double")) for i in range(dim)]).alias("total")).first().total
    length = np.linalg.norm(total)
    return np.array([total]) / length if length > 0 else np.eye(1, dim)


def update_index(spark: SparkSession, path: str, changed: DataFrame | None = None, removed: DataFrame | None = None,
                 vector: str = "embedding", merge_share: float = 0.25) -> DataFrame:
    """Add, change and remove rows of the index saved at ``path``; returns its rows as read back.

    ``changed`` holds the key, any other stored columns and the vector. Its rows take the place of all stored rows with
    the same key, or are added if there are none; rows repeated in it are all kept. Keys in ``removed`` disappear. A key
    whose new vector is not valid disappears too, and one in both tables keeps its changed rows. The same change applied
    twice gives the same rows. Merges all batches once more than ``merge_share`` of the rows have changed.
    """
    path = path.rstrip("/")
    index = load_index(spark, path)
    key, batch = index.payload[0], index.batch + 1
    tables = [t.select(F.col(key).alias("key")) for t in (changed, removed) if t is not None]
    if not tables:
        return saved_rows(index)
    marks = tables[0] if len(tables) == 1 else tables[0].union(tables[1])
    overwrite_parquet(marks.distinct(), f"{path}_removed/removed_by={batch}")
    n_changed = spark.read.parquet(f"{path}_removed/removed_by={batch}").count()
    if changed is not None:
        filled = index.sizes[index.sizes > 0]
        rows_per_cell = max(1, round(float(filled.mean()))) if len(filled) else 1
        rows, index = _place(valid_vectors(changed, vector, index.payload, index.dim), index, rows_per_cell)
        rows = stage(rows, "placed")
        assert_replaceable(spark, f"{path}/batch={batch}")
        (rows.select(*index.payload, "vec", "cos_centroid", "salt", "cell").hint("rebalance", "cell")
         .write.mode("overwrite").partitionBy("cell").parquet(f"{path}/batch={batch}"))
        sizes, min_cos = index.sizes.copy(), index.min_cos.copy()
        for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("cos_centroid").alias("m")).collect():
            # Removed rows stay counted until batches are merged; sizes only guide how far a search goes.
            sizes[r.cell] += r.n
            min_cos[r.cell] = min(min_cos[r.cell], r.m)
        index = dataclasses.replace(index, sizes=sizes, min_cos=min_cos)
    before = spark.read.schema(_CELLS).parquet(f"{path}_cells").where(F.col("batch") == batch - 1).first().changed
    overwrite_parquet(_cell_table(index, before + n_changed), f"{path}_cells/batch={batch}")
    index = load_index(spark, path)
    if before + n_changed > merge_share * index.total:
        return merge_index(index, path)
    return saved_rows(index)


def merge_index(index: CellIndex, path: str) -> DataFrame:
    """Write all live rows of a saved index as one batch, without removed ones; cells stay as they are."""
    with staged(live_rows(index.cells, index).drop("batch"), "merged-index") as rows:
        sizes, min_cos = np.zeros(len(index.sizes), dtype=np.int64), np.ones(len(index.sizes))
        for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("cos_centroid").alias("m")).collect():
            sizes[r.cell], min_cos[r.cell] = r.n, r.m
        return save_index(dataclasses.replace(index, cells=rows, sizes=sizes, min_cos=min_cos), path)
