"""Exact k-means over integer vectors by equal-average equal-variance search.

Vectors are scaled and floored to integers, so distances, sums and means are exact and every run gives the
same clusters, however the rows are spread over tasks.

Centroids are sorted by the total of their components. A vector's search starts at its own total and goes
outward in both directions. For d components, the squared distance of x and c is at least

    (total(x) - total(c))**2 / d + (spread(x) - spread(c))**2

where ``spread`` is the length of a vector after its mean is subtracted from each component. Once the first term
alone passes the best distance so far, all centroids further out in that direction are rejected; the whole sum
rejects single centroids. Only the rest is compared component by component, in integers.

Vectors take part if they have exactly ``dim`` components and none is null, NaN or infinite; zero vectors count.
Repeated rows count each time, and a null id is kept. Equally near centroids: the smaller number wins. An empty
table gives an empty result. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.session import stage

#: Float rounding may not reject a centroid, so bounds are lowered by this share of the lengths involved.
_SLACK = 1e-12
_SUMS = "cluster int, position int, total decimal(38,0), n long"


class Centroids(NamedTuple):
    """Integer centroids in ascending order of their totals."""

    vectors: np.ndarray
    numbers: np.ndarray
    totals: np.ndarray
    spreads: np.ndarray


def _spreads(x: np.ndarray) -> np.ndarray:
    return np.linalg.norm(x - x.mean(axis=1, keepdims=True), axis=1)


def prepare_centroids(vectors: np.ndarray) -> Centroids:
    """Row i of ``vectors`` becomes centroid number i."""
    totals = vectors.sum(axis=1)
    order = np.argsort(totals, kind="stable")
    return Centroids(vectors[order], order, totals[order], _spreads(vectors)[order])


def nearest_centroids(x: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each row of ``x``."""
    rows, dim = x.shape
    count = len(centroids.numbers)
    totals, spreads, lengths = x.sum(axis=1), _spreads(x), np.linalg.norm(x, axis=1)
    reach = lengths + np.linalg.norm(centroids.vectors, axis=1).max(initial=0)
    best = np.full(rows, np.iinfo(np.int64).max)
    number = np.full(rows, count)
    above = np.searchsorted(centroids.totals, totals)
    below = above - 1
    active = np.arange(rows)
    while len(active):
        # The unvisited centroid whose total is nearest, above or below the vector's own.
        up = np.abs(centroids.totals[np.minimum(above[active], count - 1)] - totals[active])
        down = np.abs(centroids.totals[np.maximum(below[active], 0)] - totals[active])
        go_up = (below[active] < 0) | ((above[active] < count) & (up <= down))
        at = np.where(go_up, above[active], below[active])
        gap = np.where(go_up, up, down).astype(float)
        by_mean = gap * gap / dim * (1 - _SLACK)
        near = by_mean <= best[active]
        active, at, by_mean = active[near], at[near], by_mean[near]
        above[active] += go_up[near]
        below[active] -= ~go_up[near]
        apart = np.maximum(0, np.abs(spreads[active] - centroids.spreads[at]) - _SLACK * reach[active])
        compare = by_mean + apart * apart * (1 - _SLACK) <= best[active]
        compared, to = active[compare], at[compare]
        differences = x[compared] - centroids.vectors[to]
        distances = np.einsum("ij,ij->i", differences, differences)
        better = (distances < best[compared]) | ((distances == best[compared])
                                                 & (centroids.numbers[to] < number[compared]))
        best[compared[better]] = distances[better]
        number[compared[better]] = centroids.numbers[to[better]]
        active = active[(above[active] < count) | (below[active] >= 0)]
    return number, best


def _integers(vectors: pa.Array, dim: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components; distances between the results fit 64 bits."""
    scaled = np.floor(np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dim) * scale)
    if len(scaled) and np.abs(scaled).max() >= np.sqrt(2.0**61 / dim):
        raise ValueError("a vector has components too large for exact distances in 64 bits")
    return scaled.astype(np.int64)


def _partial_sums(vectors: DataFrame, centroids: np.ndarray, dim: int, scale: int) -> DataFrame:
    """Sums of each cluster's vectors, one set of rows per task: (cluster, position, total, n)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = prepare_centroids(centroids)
        totals = np.zeros(centroids.shape, dtype=object)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            x = _integers(batch.column("vector"), dim, scale)
            cluster, _ = nearest_centroids(x, prepared)
            for c in np.unique(cluster):
                totals[c] += x[cluster == c].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(filled, dim), pa.int32()), pa.array(np.tile(np.arange(dim), len(filled)), pa.int32()),
            pa.array([int(t) for t in totals[filled].ravel()], pa.decimal128(38, 0)),
            pa.array(np.repeat(counts[filled], dim), pa.int64())], names=["cluster", "position", "total", "n"])

    return vectors.select("vector").mapInArrow(add_up, _SUMS)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dim: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster all vectors: (id, cluster, distance, centroid, cluster_inertia, inertia).

    The vectors with the smallest SHA-256 of ``<seed>:<id>`` are the first centroids. Each round assigns every
    vector and moves each centroid to the floored mean of its vectors; one without vectors stays. Distances are
    squared. A round reads the vectors once and sends only sums between tasks: ``clusters`` times ``dim`` numbers
    from each, and as many to the driver.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = stage(rows.where((F.size("vector") == dim) & finite), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select(order.alias("order"), "id", "vector").orderBy(
        F.col("order").asc_nulls_last(), "id", "vector").limit(clusters).select("vector").toArrow()
    centroids = _integers(first.column("vector").combine_chunks(), dim, scale)

    for _ in range(rounds if len(centroids) else 0):
        sums = _partial_sums(rows, centroids, dim, scale).groupBy("cluster", "position").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        moved = centroids.copy()
        for r in sums.collect():
            moved[r.cluster, r.position] = int(r.total) // r.n
        if (moved == centroids).all():
            break  # later rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = prepare_centroids(centroids)
        for batch in batches:
            cluster, distance = nearest_centroids(_integers(batch.column("vector"), dim, scale), prepared)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = stage(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in inertia)
    # One row for each cluster.
    described = rows.sparkSession.createDataFrame(
        [(r.cluster, centroids[r.cluster].tolist(), r.cluster_inertia, total) for r in inertia],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(described), "cluster").select(
        "id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
