"""Nearest neighbours by learned partitions: a classifier sends each query to the partitions worth reading.

On a bounded sample of the vectors, a graph links each vector with its nearest neighbours, and the
graph is cut into partitions of equal size that keep neighbours together. A small classifier learns to
tell a vector's partition. Every vector is then put into its most probable partition, every query is
sent to several, and all vectors there are compared with it exactly. How many partitions a query
visits follows from recall measured on the sample.

Nearness is the largest inner product in double precision; ties go to the smaller id. Vectors that are
null, all zero, or hold null or non-finite components take no part, nor do rows without an id, nor vectors
of another length than most (the shorter, if two lengths are as frequent). Repeated rows count once; of several
vectors with one id only the smallest counts. An empty table gives no rows. Equal vectors are compared once: of each set of copies only the smallest ids can
be among the nearest. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalyze.session import stage

#: Vectors that are compared with a query in one block; larger partitions are dealt over several blocks.
BLOCK_ROWS = 4096
#: Queries that are compared with a block together; more are dealt over several tasks.
QUERY_ROWS = 16_384


class Router(NamedTuple):
    """A classifier with one hidden layer that gives a score for each partition."""

    scale: float
    hidden: np.ndarray
    out: np.ndarray
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        shown = np.column_stack([vectors / self.scale, np.ones(len(vectors))])
        return np.column_stack([np.maximum(shown @ self.hidden, 0), shown]) @ self.out


def cut_graph(neighbours: np.ndarray, vectors: np.ndarray, partitions: int, rounds: int = 15) -> np.ndarray:
    """A partition for each node: near equal sizes, with neighbours together as far as that allows.

    Starts from halving along the widest direction again and again. In each round, nodes then move to
    the partition that most of their neighbours are in, those with most to gain first, while it has room.
    """
    n = len(vectors)
    part, todo = np.zeros(n, dtype=np.int64), [(np.arange(n), 0, partitions)]
    while todo:
        rows, first, count = todo.pop()
        if count == 1 or len(rows) < 2:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, left = np.argsort(centred @ axis, kind="stable"), count // 2
        cut = len(rows) * left // count
        todo += [(rows[order[:cut]], first, left), (rows[order[cut:]], first + left, count - left)]
    room = int(np.ceil(n / partitions * 1.1))
    for _ in range(rounds):
        votes = np.zeros((n, partitions), dtype=np.int32)
        np.add.at(votes, (np.repeat(np.arange(n), neighbours.shape[1]), part[neighbours].ravel()), 1)
        np.add.at(votes, (neighbours.ravel(), np.repeat(part, neighbours.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=partitions), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i], moved = best[i], moved + 1
        if not moved:
            break
    return part


def _fit_classifier(vectors: np.ndarray, part: np.ndarray, partitions: int, hidden: int = 128, epochs: int = 40) -> tuple:
    """Softmax classifier by Adam over random batches."""
    rng = np.random.default_rng(7)
    shown = np.column_stack([vectors, np.ones(len(vectors))])
    weights = [rng.normal(0, 1.5 / np.sqrt(shown.shape[1]), (shown.shape[1], hidden)), np.zeros((hidden + shown.shape[1], partitions))]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(shown)), max(1, len(shown) // 256)):
            x = shown[rows]
            active = np.maximum(x @ weights[0], 0)
            top = np.column_stack([active, x])
            error = top @ weights[1]
            error = np.exp(error - error.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), part[rows]] -= 1
            error /= len(rows)
            gradients = [x.T @ ((error @ weights[1][:hidden].T) * (active > 0)), top.T @ error]
            step += 1
            for k, gradient in enumerate(gradients):
                means[k] = 0.9 * means[k] + 0.1 * gradient
                squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
                weights[k] -= 0.01 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return weights[0], weights[1]


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The k largest inner products of each query, as row numbers of ``vectors``."""
    out = []
    for at in range(0, len(queries), 64):
        found = queries[at:at + 64] @ vectors.T
        out.append(np.argpartition(-found, min(k, len(vectors)) - 1, axis=1)[:, :k])
    return np.concatenate(out)


def train_router(sample: np.ndarray, partitions: int, k: int = 20, recall: float = 0.97) -> Router:
    """Cut the sample's neighbour graph, learn the parts, and measure how many of them a query must visit.

    Half of the sample's vectors, unseen by the classifier, serve as queries for the measurement.
    """
    scale = float(np.sqrt((sample**2).mean())) or 1.0
    if partitions == 1:
        return Router(scale, np.zeros((sample.shape[1] + 1, 1)), np.zeros((sample.shape[1] + 2, 1)), 1)
    seen = np.arange(len(sample)) % 2 == 0
    known = sample[seen]
    part = cut_graph(_nearest(known, known, 11), known, partitions)
    router = Router(scale, *_fit_classifier(known / scale, part, partitions), 1)
    queries = sample[~seen][:2000]
    near = _nearest(queries, sample, min(k, len(sample) - 1) + 1)
    home = router.scores(sample).argmax(axis=1)
    place = np.argsort(np.argsort(-router.scores(queries), axis=1), axis=1)
    found = np.sort(np.take_along_axis(place, home[near], axis=1).ravel())
    return router._replace(visits=min(partitions, int(found[int(np.ceil(recall * len(found))) - 1]) + 2))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), dtype=np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def search(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           partition_rows: int = 2500, max_sample: int = 10_000) -> DataFrame:
    """The ``k`` nearest vectors of every query: (query_id, rank, vec_id, score).

    Queries are the rows for which the SQL condition ``is_query`` on ``id`` holds; a row is no neighbour
    of its own. At most ``max_sample`` vectors, chosen by a hash of their id, train the router; all
    vectors are searched. There is about one partition for ``partition_rows`` vectors, as long as the
    sample has 50 vectors for each.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("vector", lambda x: x != 0))
    schema, nothing = "query_id long, vec_id long, score double", "query_id long, rank int, vec_id long, score double"
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], nothing)
    rows = rows.where(F.size("vector") == length["n"]).groupBy("id").agg(F.min("vector").alias("vector"))
    copies = Window.partitionBy("vector").orderBy("id")
    ranked = stage(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector", "copy"), "vectors")
    sample = ranked.where("copy = 1").orderBy(F.xxhash64("id"), "id").limit(max_sample).select("vector").toArrow().column(0)
    count = ranked.count()
    partitions = max(1, min(round(count / partition_rows), len(sample) // 50))
    known = _matrix(sample.combine_chunks())
    router = train_router(known, partitions, k)
    blocks = max(1, -(-2 * count // (partitions * BLOCK_ROWS)))
    queries = rows.where(is_query)
    query_blocks = max(1, -(-2 * queries.count() * router.visits // (partitions * QUERY_ROWS)))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.scores(_matrix(batch.column(1))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], names=["id", "vector", "part"])

    homes = router.scores(known).argmax(axis=1)

    def floor(queries: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """A score that the k-th nearest vector in the visited partitions reaches, as their part of the sample has that many."""
        if len(known) <= k:
            return np.full(len(queries), -np.inf)
        out = []
        for at in range(0, len(queries), 64):
            seen = np.zeros((len(queries[at:at + 64]), partitions), dtype=bool)
            np.put_along_axis(seen, parts[at:at + 64], True, axis=1)
            score = np.where(seen[:, homes], queries[at:at + 64] @ known.T, -np.inf)
            out.append(np.partition(score, len(known) - k - 1, axis=1)[:, len(known) - k - 1])
        return np.concatenate(out)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = np.argsort(-router.scores(_matrix(batch.column(1))), axis=1, kind="stable")[:, :router.visits]
                row = np.repeat(np.arange(batch.num_rows), parts.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                                  pa.array(parts.ravel().astype(np.int32)), pa.array(floor(_matrix(batch.column(1)), parts)[row])],
                                                 names=["id", "vector", "part", "floor"])

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        """The k nearest vectors of the block for each query sent to it."""
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and block.num_rows:
            ids = np.asarray(block.column("id"))
            order = np.argsort(ids)
            ids, table = ids[order], _matrix(block.column("vector").combine_chunks())[order]
            asked, points = np.asarray(queries.column("id")), _matrix(queries.column("vector").combine_chunks())
            floors = np.asarray(queries.column("floor"))
            for at in range(0, len(asked), 256):
                near = points[at:at + 256] @ table.T
                near[asked[at:at + 256, None] == ids[None, :]] = -np.inf
                least = -np.partition(-near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                least = np.maximum(least, floors[at:at + 256])
                # All within rounding of the k-th are scored again in one fixed order of additions.
                query, row = np.nonzero((near >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (near > -np.inf))
                score = np.einsum("ij,ij->i", points[at:at + 256][query], table[row])
                order = np.lexsort((row, -score, query))
                query, row, score = query[order], row[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                out.append((asked[at:at + 256][query][rank < k], ids[row][rank < k], score[rank < k]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    placed = ranked.select(F.col("id").cast("long"), "vector").mapInArrow(home, "id long, vector array<double>, part int")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("query_block", every(query_blocks))
    asked = queries.select(F.col("id").cast("long"), "vector").mapInArrow(visit, "id long, vector array<double>, part int, floor double")
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn("block", every(blocks))
    keys = ["part", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_search(vectors: pd.DataFrame, queries: np.ndarray, k: int = 20) -> dict[int, list[int]]:
    """Brute force over a small table, to measure recall: the ids of each query's nearest vectors."""
    ids, table = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(np.float64)
    order = np.argsort(ids)
    ids, table, out = ids[order], table[order], {}
    for query in queries.tolist():
        score = table @ table[np.searchsorted(ids, query)]
        near = [int(i) for i in ids[np.argsort(-score, kind="stable")] if i != query]
        out[query] = near[:k]
    return out
