"""Nearest-neighbour search over answer vectors without pairing every question with every row.

The corpus is partitioned into *cells* around unit-length centroids (Spark ML's k-means with cosine
distance, trained on a sample), about as many as the root of the number of rows. Each corpus row is
stored with its cell id and its cosine to the cell centroid; each cell keeps its size and its angular
radius (the largest angle between a member and the centroid).

* **Approximate search** (shortlist, then re-rank): every question probes its closest cells until
  they hold ``num_candidates`` rows, scores those rows exactly and keeps the best k.
* **Exact search** does the same, then uses the provisional k-th score ``s`` of each question:
  a row of cell c can only beat ``s`` if ``cos(max(0, angle(q, centroid_c) - radius_c))`` does
  (triangle inequality on the sphere), so only cells passing that bound are scanned in a second
  pass. The result is exact; clustered vectors prune most cells.

Question-to-row pairs are produced only by an equi-join on the cell id, so the work is the rows
actually scored, spread over the cluster by the shuffle on ``cell`` (adaptive execution splits a
cell that holds a large share of the corpus). Centroid arithmetic runs in NumPy inside
``mapInPandas`` tasks; the only data on the driver are the centroids and per-cell counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from qalyze.functions.vectors import DIMENSION, dot, is_valid, norm
from qalyze.session import stage, staged

SCORE_SLACK = 1e-9
#: Memory for a cell in a question's list of cells, in elements of a vector.
PROBED_CELL = 10


@dataclass
class CellIndex:
    """Cells of a corpus: member rows (checkpointed) and per-cell centroid, size and radius."""

    cells: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    min_cos: np.ndarray
    payload: tuple[str, ...]
    dim: int
    probes: int = 1  # cells that a shortlist search must scan for the recall measured on a sample
    removed: DataFrame | None = None  # of a saved index, keys whose rows of earlier batches are gone: (key, removed_by)
    batch: int = 0  # the last change of a saved index

    @property
    def total(self) -> int:
        return int(self.sizes.sum())


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Stage ``df`` in the checkpoint folder (see :func:`qalyze.session.stage`)."""
    return stage(df, name)


def valid_vectors(df: DataFrame, vector: str, keep: Sequence[str], dim: int = DIMENSION) -> DataFrame:
    """Rows with a valid vector, the vector in column ``vec``. Vectors are scaled to unit length
    inside the NumPy tasks that use them."""
    return df.filter(is_valid(F.col(vector), dim)).select(*keep, F.col(vector).alias("vec"))


def _matrix(series: pd.Series, dim: int) -> np.ndarray:
    """Unit-length rows (float64) of a column of vectors."""
    out = np.zeros((len(series), dim))
    for part in _slices(len(series), dim, 1_000_000):
        out[part] = unit_rows(np.stack([np.asarray(v, dtype=np.float64) for v in series.iloc[part]]))
    return out


def _arrow_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Unit-length rows (float64) of an Arrow column of vectors."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    out = np.empty(values.shape)
    for part in _slices(len(values), dim, 1_000_000):
        out[part] = unit_rows(values[part].astype(np.float64))
    return out


def unit_rows(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1, keepdims=True)
    n[n == 0] = 1.0
    return m / n


def _slices(n_rows: int, n_cols: int, budget: int = 4_000_000) -> Iterator[slice]:
    """Row slices such that a slice times ``n_cols`` stays within ``budget`` entries."""
    step = max(1, budget // max(1, n_cols))
    for start in range(0, n_rows, step):
        yield slice(start, min(n_rows, start + step))


def _nearest(x: np.ndarray, c: np.ndarray, budget: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Index of and cosine to the closest centroid per row, computed in bounded slices."""
    best = np.zeros(len(x), dtype=np.int64)
    cos = np.zeros(len(x))
    for part in _slices(len(x), len(c), budget):
        sims = x[part] @ c.T
        best[part] = np.argmax(sims, axis=1)
        cos[part] = sims[np.arange(len(sims)), best[part]]
    return best, cos


def train_centroids(vectors: DataFrame, cells: int, dim: int, iterations: int, seed: int) -> np.ndarray:
    """Unit-length centres of at most ``cells`` clusters of the column ``vec``."""
    if cells < 2:
        return np.eye(1, dim)
    points = vectors.select(array_to_vector("vec").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=iterations, seed=seed).fit(points)
    return unit_rows(np.array(model.clusterCenters()))


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with the closest cell, the cosine to its centre and a salt, staged."""
    dim = centroids.shape[1]
    bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The salt spreads identical rows (copies) over a big cell's blocks; it is drawn once and
        # stored with the staged cell table, so later reads see the same values.
        rng = np.random.default_rng()
        c = bc.value
        for batch in batches:
            x = _matrix(batch["vec"], dim)
            best, cos = _nearest(x, c)
            out = batch.copy()
            out["cell"] = best.astype("int32")
            out["cos_centroid"] = cos
            out["salt"] = rng.integers(0, 2**62, size=len(batch), dtype=np.int64)
            yield out

    schema = StructType(vectors.schema.fields + [StructField("cell", IntegerType()),
                                               StructField("cos_centroid", DoubleType()),
                                               StructField("salt", LongType())])
    return materialize(vectors.mapInPandas(assign, schema), "cells")


def build_index(corpus: DataFrame, vector: str = "embedding", payload: Sequence[str] = ("url",),
                dim: int = DIMENSION, cells: int | None = None, train_rows_per_cell: int = 64,
                iterations: int = 2, seed: int = 17, probe_sample: int = 10_000) -> CellIndex:
    """Partition the valid vectors of ``corpus`` into cells (see the module docstring).

    ``probe_sample`` bounds the rows on which the number of cells for a shortlist search is measured.
    """
    payload = tuple(payload)
    with staged(valid_vectors(corpus, vector, payload, dim), "vectors") as valid:
        n = valid.count()
        n_cells = min(n, cells or int(round(math.sqrt(n))))
        sample = valid.sample(fraction=min(1.0, n_cells * train_rows_per_cell / max(n, 1)), seed=seed)
        centroids = train_centroids(sample, n_cells, dim, iterations, seed)
        members = assign_cells(valid, centroids)
    stats = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("cos_centroid").alias("m")).collect()
    sizes = np.zeros(len(centroids), dtype=np.int64)
    min_cos = np.ones(len(centroids))
    for r in stats:
        sizes[r.cell] = r.n
        min_cos[r.cell] = r.m
    sample = (members.select("vec", "cell", F.xxhash64("vec", "salt").alias("h")).orderBy("h").limit(probe_sample)
              .select("vec", "cell").toPandas())
    probes = measured_probes(_matrix(sample["vec"], dim), sample["cell"].to_numpy(), centroids)
    return CellIndex(members, centroids, sizes, min_cos, payload, dim, probes)


def measured_probes(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, k: int = 10, recall: float = 0.97,
                    queries: int = 500) -> int:
    """How many of its closest cells a query must scan to find ``recall`` of its ``k`` nearest vectors.

    Measured on sampled unit vectors with their cells. Neighbours within a sample are farther off
    than those in the whole corpus, so the figure errs on the side of more cells.
    """
    asked = vectors[:queries]
    if len(vectors) < 2:
        return 1
    sims = asked @ vectors.T
    sims[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(k, len(vectors) - 1)
    near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    to_cells = asked @ centroids.T
    reached = np.take_along_axis(to_cells, cells[near], axis=1)
    closer = np.array([np.searchsorted(np.sort(-row), -found) for row, found in zip(to_cells, reached)])
    return int(np.quantile(closer, recall, method="higher")) + 1


def _first_cells(order_row: np.ndarray, sizes: np.ndarray, target: int, least: int = 1) -> np.ndarray:
    """The closest cells: at least ``least``, and enough to hold ``target`` rows."""
    cum = np.cumsum(sizes[order_row])
    stop = int(np.searchsorted(cum, target, side="left"))
    return order_row[: min(max(stop + 1, least), len(order_row))]


def block_layout(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack cells into scoring blocks of at most ``capacity`` rows.

    Returns, per cell, its first block and its number of blocks: small cells share a block with
    their neighbours, a cell larger than ``capacity`` is spread over several blocks of its own.
    """
    first = np.zeros(len(sizes), dtype=np.int64)
    count = np.ones(len(sizes), dtype=np.int64)
    block, fill = 0, 0
    for c, n in enumerate(int(x) for x in sizes):
        if n > capacity:
            if fill:
                block, fill = block + 1, 0
            first[c], count[c] = block, int(math.ceil(n / capacity))
            block += count[c]
            continue
        if fill + n > capacity and fill:
            block, fill = block + 1, 0
        first[c] = block
        fill += n
    return first, count


def _probe_rows(questions: DataFrame, index: CellIndex, target: int, second_pass: bool, capacity: int,
                least: int = 1) -> DataFrame:
    """(question_id, block, cells, qvec): the blocks a question must scan and, per block, the cells
    of that block it scans.

    First pass: the ``least`` closest cells, and more until they hold ``target`` rows. Second pass (needs column
    ``kth``): the other non-empty cells whose score bound reaches the provisional k-th score.
    """
    spark = questions.sparkSession
    first_block, n_blocks = block_layout(index.sizes, capacity)
    bc = spark.sparkContext.broadcast((index.centroids, index.sizes, index.min_cos, first_block, n_blocks))
    dim = index.dim

    def cells_to_scan(sims: np.ndarray, sizes: np.ndarray, radius: np.ndarray, kth: float | None) -> np.ndarray:
        order = np.argsort(-sims, kind="stable")
        first = _first_cells(order, sizes, target, least)
        if kth is None:
            return first[sizes[first] > 0]
        angle = np.arccos(np.clip(sims, -1.0, 1.0))
        bound = (1.0 + np.cos(np.maximum(0.0, angle - radius))) / 2.0
        mask = (bound >= kth - SCORE_SLACK) & (sizes > 0)
        mask[first] = False
        return np.nonzero(mask)[0]

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids, sizes, min_cos, first_block, n_blocks = bc.value
        radius = np.arccos(np.clip(min_cos, -1.0, 1.0))
        for batch in batches:
            # A question may give a row with its vector for every block, and each cell once.
            most = PROBED_CELL * len(centroids) + dim * int((first_block + n_blocks).max())
            for part in _slices(len(batch), most):
                qids, blocks, cell_lists, vecs, moments = [], [], [], [], []
                sims = _matrix(batch["qvec"].iloc[part], dim) @ centroids.T
                for j, i in enumerate(range(part.start, part.stop)):
                    kth = float(batch["kth"].iloc[i]) if second_pass else None
                    per_block: dict[int, list[int]] = {}
                    for c in cells_to_scan(sims[j], sizes, radius, kth).tolist():
                        for b in range(int(first_block[c]), int(first_block[c] + n_blocks[c])):
                            per_block.setdefault(b, []).append(c)
                    for b, cells in per_block.items():
                        qids.append(batch["question_id"].iloc[i])
                        blocks.append(b)
                        cell_lists.append(cells)
                        vecs.append(batch["qvec"].iloc[i])
                        moments.append(batch["moment"].iloc[i])
                yield pd.DataFrame({"question_id": pd.Series(qids, dtype="int64"),
                                    "block": pd.Series(blocks, dtype="int32"),
                                    "cells": pd.Series(cell_lists, dtype="object"),
                                    "qvec": pd.Series(vecs, dtype="object"),
                                    "moment": pd.Series(moments, dtype="int64")})

    cols = ["question_id", "qvec", "moment"] + (["kth"] if second_pass else [])
    if "moment" not in questions.columns:
        questions = questions.withColumn("moment", F.lit(0).cast("long"))
    return questions.select(*cols).mapInPandas(
        probes, "question_id bigint, block int, cells array<int>, qvec array<float>, moment bigint")


def _probed_members(index: CellIndex, probes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows of the index that may be scanned: (cell, <keep>, vec, salt).

    Of a saved index, only the folders of probed cells are read, and rows removed since they were added are left out.
    """
    rows = index.cells
    if index.removed is not None:
        # At most one row per cell, and the centroids of all cells are on the driver anyway.
        cells = probes.select(F.explode("cells").alias("cell")).distinct().collect()
        rows = rows.where(F.col("cell").isin(sorted(r.cell for r in cells)))
    times = [c for c in ("valid_from", "valid_until") if c in index.payload and c not in keep]
    return live_rows(rows, index).select("cell", *keep, *times, "vec", "salt")


def live_rows(rows: DataFrame, index: CellIndex) -> DataFrame:
    """``rows`` of a saved index without those that a later change has removed."""
    if index.removed is None:
        return rows
    marks = index.removed.groupBy("key").agg(F.max("removed_by").alias("removed_by"))
    removed = (rows[index.payload[0]] == marks["key"]) & (rows["batch"] < marks["removed_by"])
    return rows.join(marks, removed, "left_anti")


class _Block:
    """Rows of the index that are scored together: their vectors as one matrix, and the columns to return."""

    def __init__(self, rows: pa.RecordBatch, keep: Sequence[str], dim: int):
        self.rows = rows.select(keep)
        self.vectors = _arrow_matrix(rows.column("vec"), dim)
        self.cell, cells = pd.factorize(rows.column("cell").to_numpy())
        self.place = pd.Index(cells)
        self.tie_order = pd.factorize(rows.column(keep[0]).to_pandas(), sort=True)[0]
        self.times = [rows.column(c).to_numpy() for c in ("valid_from", "valid_until") if c in rows.schema.names]

    def best(self, asks: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best rows of each question among the cells it scans: (question_id, <columns to return>, score).

        Many questions are scored at once, as matrices of bounded size.
        """
        for part in _slices(asks.num_rows, len(self.vectors), 1_000_000):
            some_asks = asks.slice(part.start, part.stop - part.start)
            lists = some_asks.column("cells")
            # The last column takes cells without rows here.
            allowed = np.zeros((len(lists), len(self.place) + 1), dtype=bool)
            allowed[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                    self.place.get_indexer(lists.flatten().to_numpy())] = True
            products = _arrow_matrix(some_asks.column("vec"), self.vectors.shape[1]) @ self.vectors.T
            products[~allowed[:, self.cell]] = -2.0
            if self.times:
                moment = some_asks.column("moment").to_numpy()[:, None]
                products[(moment < self.times[0]) | (moment >= self.times[1])] = -2.0
            # The k-th best of some members is a floor for the k-th best of all, and cheaper to find.
            some = products[:, ::8]
            floor = np.partition(some, some.shape[1] - k, axis=1)[:, some.shape[1] - k] if k <= some.shape[1] else np.full(len(some), -2.0)
            asked, found = np.nonzero(products >= np.maximum(floor - SCORE_SLACK, -1.5)[:, None])
            # Rounded, so that equal vectors tie whatever the order of additions.
            scores = np.round((1.0 + products[asked, found]) / 2.0, 12)
            order = np.lexsort([self.tie_order[found], -scores, asked])
            asked, found, scores = asked[order], found[order], scores[order]
            best = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
            hits = self.rows.take(pa.array(found[best]))
            yield pa.RecordBatch.from_arrays(
                [some_asks.column("question_id").take(pa.array(asked[best])), *hits.columns, pa.array(scores[best])],
                names=["question_id", *hits.schema.names, "score"])


def _best_in_blocks(batches: Iterator[pa.RecordBatch], keep: Sequence[str], dim: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of every question in each block that it scans.

    ``batches`` bring the rows of a block, then its questions (without ``cell``), then the next block. Only the rows
    are held; questions are scored as they come, so memory does not depend on how many there are.
    """
    current, rows, block = None, [], None
    for batch in batches:
        keys = np.stack([batch.column("block").to_numpy(), batch.column("qchunk").to_numpy(),
                         batch.column("cell").is_null().to_numpy(zero_copy_only=False)], axis=1)
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *starts.tolist(), len(keys)]):
            if start == stop:
                continue
            *key, is_question = keys[start].tolist()
            if key != current:
                current, rows, block = key, [], None
            part = batch.slice(start, stop - start)
            if not is_question:
                rows.append(part)
                continue
            if rows:
                block, rows = _Block(pa.concat_batches(rows), keep, dim), []
            if block:
                yield from block.best(part, k)


def _scored_blocks(probes: DataFrame, index: CellIndex, keep: Sequence[str], k: int,
                   capacity: int, max_question_rows: int) -> DataFrame:
    """Best k rows per (question, block) among the block's rows of the cells the question scans.

    Each block holds at most ``capacity`` corpus rows and the questions scanning a block are split
    into chunks of about ``max_question_rows``, so a task's work is bounded whatever the skew of cells
    or questions. A block is copied once for each chunk, so chunks are large; a task holds one block
    and reads the questions batch by batch. Only the k best rows per question leave a block.
    """
    keep = list(keep)
    first_block, n_blocks = block_layout(index.sizes, capacity)
    # From an Arrow table, Spark reads the rows itself, without further Python processes on the executors.
    layout = index.cells.sparkSession.createDataFrame(
        pa.table({"cell": np.arange(len(first_block), dtype="int32"), "first": first_block, "count": n_blocks}))
    # Question chunks per probed block, from the number of questions probing it. Joining on this
    # table also keeps blocks that no question probes out of the shuffle. It is staged, so that Spark
    # knows its size when it chooses the join.
    demand = materialize(
        probes.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
        .select("block", F.ceil(F.col("n") / F.lit(max_question_rows)).cast("int").alias("n_q")), "demand")
    members = (_probed_members(index, probes, keep).join(layout, "cell")
               .withColumn("block", (F.col("first") + F.pmod("salt", "count")).cast("int"))
               .drop("first", "count", "salt").join(demand, "block")
               .withColumn("qchunk", F.explode(F.sequence(F.lit(0), F.col("n_q") - 1)))
               .drop("n_q"))
    asks = (probes.withColumnRenamed("qvec", "vec").join(demand, "block")
            .withColumn("qchunk", F.pmod(F.xxhash64("question_id"), F.col("n_q")).cast("int"))
            .drop("n_q"))
    dim = index.dim
    out_schema = StructType([StructField("question_id", LongType())]
                            + [index.cells.schema[c] for c in keep] + [StructField("score", DoubleType())])
    # Only rows of the index have a cell, so they come before the questions of their block.
    return (members.unionByName(asks, allowMissingColumns=True).repartition("block", "qchunk")
            .sortWithinPartitions("block", "qchunk", F.asc_nulls_last("cell"))
            .mapInArrow(lambda batches: _best_in_blocks(batches, keep, dim, k), out_schema))


def _top_k(candidates: DataFrame, k: int, tie: str) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy(F.desc("score"), F.asc(tie))
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def search(index: CellIndex, questions: DataFrame, k: int = 10, exact: bool = True, num_candidates: int = 150,
           probe_factor: int = 4, vector: str = "embedding", keep: Sequence[str] | None = None,
           block_rows: int = 20000, max_question_rows: int = 50000, moment: str | None = None) -> DataFrame:
    """Top-k corpus rows per question: (question_id, rank, <keep>, score), rank 1..k.

    ``questions`` needs ``question_id`` and a vector column; invalid vectors are skipped. Ties are
    broken by the first ``keep`` column (the url) ascending. The shortlist of the first pass covers
    the closest cells holding at least ``probe_factor * num_candidates`` rows, and without ``exact``
    as many cells as the index has measured to be needed, whatever the size of the corpus; with ``exact`` a
    second pass scans every other cell whose bound can still reach the k-th score.

    With ``moment``, a column of ``questions``, a question finds only rows that were valid at that moment: from
    ``valid_from`` on and before ``valid_until``. The index must store both, as whole numbers like ``moment``. Such a
    search should be exact, since a shortlist may hold too few valid rows.
    """
    keep = list(keep or index.payload)
    questions = questions.withColumn("moment", F.col(moment) if moment else F.lit(0).cast("long"))
    qs = valid_vectors(questions, vector, ("question_id", "moment"), index.dim).withColumnRenamed("vec", "qvec")
    qs = materialize(qs, "questions")
    target = max(k, num_candidates * probe_factor)
    least = 1 if exact else index.probes
    first_probes = materialize(_probe_rows(qs, index, target, False, block_rows, least), "probes")
    first = _top_k(_scored_blocks(first_probes, index, keep, k, block_rows, max_question_rows), k, keep[0])
    if not exact:
        return first.select("question_id", "rank", *keep, "score")
    first = materialize(first, "first-pass")
    # With fewer than k hits so far, any score is good enough.
    kth = (first.groupBy("question_id")
           .agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(0.0)).alias("kth")))
    qs = qs.join(kth, "question_id", "left").fillna(0.0, ["kth"])
    second_probes = materialize(_probe_rows(qs, index, target, True, block_rows), "probes")
    second = _scored_blocks(second_probes, index, keep, k, block_rows, max_question_rows)
    merged = first.select("question_id", *keep, "score").unionByName(second)
    return _top_k(merged, k, keep[0]).select("question_id", "rank", *keep, "score")


def doctors_of_hits(hits: DataFrame) -> DataFrame:
    """The doctors behind each question's hits, best first.

    ``hits``: question_id, doctor, specialization, location, score, at most k rows a question, so all
    lists are short. Returns (question_id, rank, doctor, answers, best_score, specializations, locations).
    """
    found = hits.where("doctor IS NOT NULL").groupBy("question_id", "doctor").agg(
        F.count(F.lit(1)).alias("answers"), F.max("score").alias("best_score"),
        F.sort_array(F.collect_set("specialization")).alias("specializations"),
        F.sort_array(F.collect_set("location")).alias("locations"))
    w = Window.partitionBy("question_id").orderBy(F.desc("best_score"), "doctor")
    return found.select("question_id", F.row_number().over(w).alias("rank"), "doctor", "answers", "best_score",
                        "specializations", "locations")


def search_one(corpus: DataFrame, query: Sequence[float], k: int = 10, vector: str = "embedding",
               keep: Sequence[str] = ("url",), dim: int = DIMENSION) -> DataFrame:
    """Top-k rows for a single query vector: one scan, each row scored once, a top-k merge.

    Returns (rank, <keep>, score); ties by the first ``keep`` column ascending.
    """
    q = np.asarray(query, dtype=np.float64)
    if q.shape != (dim,) or not np.isfinite(q).all() or not np.linalg.norm(q) > 0:
        raise ValueError("query vector must have the corpus dimension, finite values and non-zero norm")
    q = q / np.linalg.norm(q)
    qcol = F.array(*[F.lit(float(x)) for x in q])
    vectors = valid_vectors(corpus, vector, keep, dim).select(*keep, "vec", norm(F.col("vec")).alias("_n"))
    scored = vectors.select(*keep, ((F.lit(1.0) + dot(qcol, F.col("vec")) / F.col("_n")) / F.lit(2.0)).alias("score"))
    top = scored.orderBy(F.desc("score"), F.asc(keep[0])).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc(keep[0]))
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *keep, "score")
