"""Vector search: exact results against brute-force SQL, bounded-block variants, shortlist recall."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qalyze.operators import retrieval as ops
from qalyze.operators import vector_store
from qalyze.operators.embedding import WordCountEncoder, embed_column
from qalyze.plans import retrieval as jobs
from qalyze.sources.tables import read_table
from tests.oracle import assert_matches_sql, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exact_batch_search_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.batch_vector_search(spark, tables_dir), tables_dir, jobs.BATCH_VECTOR_SEARCH_SQL)


def test_exact_search_with_tiny_blocks_and_question_chunks(spark, odd):
    index = ops.build_index(read_table(spark, odd, "qa_records"), cells=7, iterations=1)
    hits = ops.search(index, read_table(spark, odd, "user_questions"), k=10, exact=True, num_candidates=5,
                      probe_factor=1, block_rows=40, max_question_rows=3)
    assert rows_of_spark(hits) == rows_of_sql(odd, jobs.BATCH_VECTOR_SEARCH_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_single_search_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.vector_search_single(spark, tables_dir), tables_dir, jobs.VECTOR_SEARCH_SINGLE_SQL)


def test_shortlist_recall(spark, sf001):
    exact = {}
    for q, _, url, _ in rows_of_sql(sf001, jobs.BATCH_VECTOR_SEARCH_SQL):
        exact.setdefault(q, set()).add(url)
    got, ranks = {}, {}
    for r in jobs.approx_vector_search(spark, sf001).collect():
        got.setdefault(r.question_id, set()).add(r.url)
        ranks.setdefault(r.question_id, []).append(r.rank)
    recall = sum(len(exact[q] & got.get(q, set())) / len(exact[q]) for q in exact) / len(exact)
    assert recall >= 0.9
    assert all(sorted(v) == list(range(1, 11)) for v in ranks.values())


def test_scores_and_invalid_vectors(spark):
    corpus = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [-1.0, 0.0]), ("d", [0.0, 0.0]), ("e", []),
         ("f", [float("nan"), 1.0]), ("g", None), ("h", [float("-inf"), 1.0])],
        "url string, embedding array<float>")
    single = [(r.rank, r.url, round(r.score, 9)) for r in ops.search_one(corpus, [1.0, 0.0], k=10, dim=2).collect()]
    assert single == [(1, "a", 1.0), (2, "b", 0.5), (3, "c", 0.0)]
    questions = spark.createDataFrame([(1, [2.0, 0.0]), (2, [0.0, 0.0])], "question_id bigint, embedding array<float>")
    index = ops.build_index(corpus, dim=2, cells=2)
    batch = [(r.question_id, r.rank, r.url, round(r.score, 9))
             for r in ops.search(index, questions, k=10).orderBy("question_id", "rank").collect()]
    assert batch == [(1, 1, "a", 1.0), (1, 2, "b", 0.5), (1, 3, "c", 0.0)]


def test_repeated_rows_take_neighbouring_ranks(spark):
    corpus = spark.createDataFrame([("a", [1.0, 0.0]), ("a", [1.0, 0.0]), ("b", [0.6, 0.8])],
                                   "url string, embedding array<float>")
    questions = spark.createDataFrame([(7, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    hits = ops.search(ops.build_index(corpus, dim=2, cells=1), questions, k=2).orderBy("rank").collect()
    assert [(h.rank, h.url) for h in hits] == [(1, "a"), (2, "a")]


def test_block_layout_bounds_every_block():
    import numpy as np
    sizes = np.array([5, 50, 3, 0, 12, 7])
    first, count = ops.block_layout(sizes, capacity=10)
    load = {}
    for c, n in enumerate(sizes):
        for b in range(first[c], first[c] + count[c]):
            load[b] = load.get(b, 0) + int(np.ceil(n / count[c]))
    assert max(load.values()) <= 10 + 1
    assert count[1] == 5


def test_sliced_nearest_centroid_matches_full_product():
    import numpy as np
    rng = np.random.default_rng(1)
    x, c = rng.normal(size=(50, 8)), rng.normal(size=(7, 8))
    best, cos = ops._nearest(x, c, budget=20)
    full = x @ c.T
    assert (best == full.argmax(axis=1)).all()
    assert np.allclose(cos, full.max(axis=1))


def test_batch_search_for_one_question_equals_single_search(spark, sf001):
    first = jobs.first_valid_question_vector(spark, sf001)
    single = [(r.rank, r.url, round(r.score, 9)) for r in jobs.vector_search_single(spark, sf001).collect()]
    questions = spark.createDataFrame([(1, first)], "question_id bigint, embedding array<float>")
    index = ops.build_index(read_table(spark, sf001, "qa_records"))
    batch = [(r.rank, r.url, round(r.score, 9)) for r in ops.search(index, questions).orderBy("rank").collect()]
    assert batch == sorted(single)


def test_many_copies_of_one_row_are_spread_over_blocks(spark):
    rows = [("hot", [1.0, 0.0])] * 60 + [("b", [0.8, 0.6]), ("c", [0.0, 1.0])]
    corpus = spark.createDataFrame(rows, "url string, embedding array<float>")
    questions = spark.createDataFrame([(1, [0.8, 0.6]), (2, [0.0, 1.0])], "question_id bigint, embedding array<float>")
    index = ops.build_index(corpus, dim=2, cells=1)
    first_block, n_blocks = ops.block_layout(index.sizes, capacity=10)
    assert n_blocks[0] == 7
    blocks = (index.cells.select(F.pmod("salt", F.lit(int(n_blocks[0]))).alias("b"))
              .groupBy("b").count().collect())
    assert len(blocks) > 1
    hits = ops.search(index, questions, k=3, block_rows=10).orderBy("question_id", "rank").collect()
    assert [(h.question_id, h.url) for h in hits] == [(1, "b"), (1, "hot"), (1, "hot"), (2, "c"), (2, "b"),
                                                       (2, "hot")]


def test_bound_pruning_keeps_exact_results_on_clustered_vectors(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    centers = np.eye(8)
    points = [(f"u{c:02d}-{i:03d}", (centers[c] + 0.05 * rng.normal(size=8)).tolist())
              for c in range(8) for i in range(40)]
    queries = [(q, (centers[q % 8] + 0.05 * rng.normal(size=8)).tolist()) for q in range(24)]
    corpus = spark.createDataFrame(points, "url string, embedding array<float>")
    questions = spark.createDataFrame(queries, "question_id bigint, embedding array<float>")
    index = ops.build_index(corpus, dim=8, cells=8, iterations=3)

    qs = ops.valid_vectors(questions, "embedding", ("question_id",), 8).withColumnRenamed("vec", "qvec")
    first = ops._probe_rows(qs, index, 10, False, 1000)
    kth = qs.select("question_id", F.lit(0.99).alias("kth"))
    second = ops._probe_rows(qs.join(kth, "question_id"), index, 10, True, 1000)
    scanned = first.select("question_id", F.explode("cells")).union(second.select("question_id", F.explode("cells")))
    assert scanned.count() < 24 * 8

    hits = ops.search(index, questions, k=5, exact=True, num_candidates=10, probe_factor=1)
    got = sorted((r.question_id, r.rank, r.url, round(r.score, 9)) for r in hits.collect())
    x = np.array([p[1] for p in points], dtype=np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = []
    for q, vec in queries:
        v = np.array(vec, dtype=np.float32).astype(np.float64)
        s = (1 + x @ (v / np.linalg.norm(v))) / 2
        order = sorted(range(len(points)), key=lambda j: (-s[j], points[j][0]))[:5]
        want += [(q, r + 1, points[j][0], round(float(s[j]), 9)) for r, j in enumerate(order)]
    assert got == sorted(want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_doctor_suggestions_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.question_doctor_suggestions(spark, tables_dir), tables_dir, jobs.QUESTION_DOCTOR_SUGGESTIONS_SQL)


def test_text_search_matches_brute_force(spark, odd):
    encode = WordCountEncoder()

    def vectors(table, key, text):
        rows = [(r[key], v) for r in read_table(spark, odd, table).collect() if r[text]
                for v in encode([r[text]]) if v.any()]
        return [k for k, _ in rows], np.array([v / np.linalg.norm(v.astype(float)) for _, v in rows])

    questions, q = vectors("user_questions", "question_id", "question")
    urls, a = vectors("qa_records", "url", "answer")
    scores = (1 + q @ a.T) / 2
    found = {}
    for r in jobs.question_text_search(spark, odd).orderBy("question_id", "rank").collect():
        found.setdefault(r.question_id, []).append(r)
    assert set(found) == set(questions)
    for row, question in enumerate(questions):
        hits = found[question]
        assert [r.rank for r in hits] == list(range(1, 11))
        assert np.allclose([r.score for r in hits], np.sort(scores[row])[::-1][:10], atol=1e-9)
        own = {}
        for url, score in zip(urls, scores[row]):
            own[url] = score
        assert np.allclose([own[r.url] for r in hits], [r.score for r in hits], atol=1e-9)


def test_word_counts_ignore_order_and_spacing():
    one, other = WordCountEncoder()(["Mal di  testa, forte!", "forte\ttesta MAL di"])
    assert (one == other).all() and one.sum() == 4


def recall_within_a_tenth(rows):
    """Share of each row's 10 nearest that lie in the closest cells holding a tenth of ``rows``."""
    x = np.array(rows["embedding"].tolist(), dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cell = np.unique(rows["cell"], return_inverse=True)[1]
    sizes = np.bincount(cell)
    means = np.array([x[cell == c].mean(axis=0) for c in range(len(sizes))])
    order = np.argsort(-(x @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T), axis=1)
    visited = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(visited, order, np.cumsum(sizes[order], axis=1) <= len(x) / 10, axis=1)
    found = []
    for row in range(0, len(x), 7):
        scores = x @ x[row]
        least = np.sort(scores)[-10] - 1e-9
        found.append(min(10, int((visited[row][cell] & (scores >= least)).sum())) / 10)
    return np.mean(found)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_a_tenth_of_the_saved_index_holds_most_neighbours(spark, data_root, scratch_dir, scale):
    rows = jobs.vector_index_build(spark, f"{data_root}/{scale}", f"{scratch_dir}/index").toPandas()
    assert recall_within_a_tenth(rows) >= 0.9


def test_search_from_a_saved_index_reads_no_corpus(spark, odd, scratch_dir):
    jobs.vector_index_build(spark, odd, f"{scratch_dir}/index")
    jobs.vector_index_build(spark, odd, f"{scratch_dir}/index")
    hits = ops.search(vector_store.load_index(spark, f"{scratch_dir}/index"), read_table(spark, odd, "user_questions"))
    assert not any("qa_records" in f for f in hits.inputFiles())
    assert_matches_sql(hits, odd, jobs.BATCH_VECTOR_SEARCH_SQL)


def changed_corpus(spark, tables_dir):
    """Rows to start with, to change and to remove: added urls, reversed vectors and removed urls, a tenth each."""
    corpus = read_table(spark, tables_dir, "qa_records").select("url", "embedding")
    group = F.crc32(F.col("url").cast("binary")) % 10
    changed = corpus.where(group == 0).union(corpus.where(group == 1).select("url", F.reverse("embedding")))
    return corpus.where(group != 0), changed, corpus.where(group == 2), corpus.where(group > 2).union(changed)


def vectors_by_url(rows, vector):
    return sorted((r.url, tuple(r[vector])) for r in rows.collect())


@pytest.mark.parametrize("merge_share", [0.0, 1.0])
def test_changed_index_equals_the_changed_corpus(spark, sf001, scratch_dir, merge_share):
    first, changed, removed, expected = changed_corpus(spark, sf001)
    path = f"{scratch_dir}/index"
    vector_store.save_index(ops.build_index(first), path)
    rows = vector_store.update_index(spark, path, changed, removed, merge_share=merge_share)
    want = vectors_by_url(expected.where("size(embedding) = 64"), "embedding")
    assert vectors_by_url(rows, "vec") == want
    assert recall_within_a_tenth(rows.withColumnRenamed("vec", "embedding").toPandas()) >= 0.9
    questions = read_table(spark, sf001, "user_questions")
    hits = {(r.question_id, r["rank"]): r.score for r in ops.search(vector_store.load_index(spark, path), questions).collect()}
    plain = {(r.question_id, r["rank"]): r.score for r in ops.search(ops.build_index(expected), questions).collect()}
    assert hits.keys() == plain.keys()
    assert all(abs(hits[k] - plain[k]) < 1e-9 for k in plain)
    # In several batches, and delivered twice.
    half = F.crc32(F.reverse("url").cast("binary")) % 2
    for part in (0, 1, 1):
        rows = vector_store.update_index(spark, path, changed.where(half == part), removed.where(half == part),
                                         merge_share=merge_share)
    assert vectors_by_url(rows, "vec") == want


def test_a_change_that_was_cut_short_is_invisible_and_can_be_repeated(spark, scratch_dir):
    path = f"{scratch_dir}/index"
    rows = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "url string, embedding array<float>")
    vector_store.save_index(ops.build_index(rows, dim=2), path)
    for folder in ("/batch=1/cell=0", "_removed/removed_by=1"):
        spark.read.parquet(path + "/batch=0/cell=0").write.parquet(path + folder)
    assert vector_store.saved_rows(vector_store.load_index(spark, path)).count() == 2
    changed = spark.createDataFrame([("b", [1.0, 1.0]), ("c", [1.0, 0.5]), ("a", None)], rows.schema)
    assert [r[0] for r in vectors_by_url(vector_store.update_index(spark, path, changed), "vec")] == ["b", "c"]


def test_search_of_a_saved_index_reads_only_probed_cells(spark, sf001, scratch_dir):
    jobs.vector_index_build(spark, sf001, f"{scratch_dir}/index")
    index = vector_store.load_index(spark, f"{scratch_dir}/index")
    one = read_table(spark, sf001, "user_questions").where("size(embedding) = 64").limit(1)
    hits = ops.search(index, one, exact=False, num_candidates=10)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[[^\n]*?cell#\d+ (?:IN \(|INSET )([\d, ]+)", plan)
    assert filters and all(0 < len(f.split(",")) < len(index.sizes) / 2 for f in filters)


def test_probes_leave_a_task_in_small_parts(spark, monkeypatch):
    """A question has a row for every block, so tasks must not gather the rows of a whole batch."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    index = ops.CellIndex(None, ops.unit_rows(vectors[:200]), np.full(200, 100), np.zeros(200), ("url",), 64)
    questions = pd.DataFrame({"question_id": range(3000), "qvec": list(vectors), "moment": 0, "kth": 0.0})
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", lambda self, task, schema: task)
    task = ops._probe_rows(spark.createDataFrame([], "question_id long, qvec array<float>, moment long, kth double"), index, 1, True, 100)
    parts = list(task(iter([questions])))
    assert sum(map(len, parts)) == 3000 * 199
    assert max(map(len, parts)) * 64 <= 4_000_000


def test_questions_are_scored_as_they_come():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6, 4)).astype("float32")
    read = []

    def batches():
        schema = pa.schema([("block", pa.int32()), ("qchunk", pa.int32()), ("cell", pa.int32()), ("url", pa.string()),
                            ("vec", pa.list_(pa.float32())), ("question_id", pa.int64()), ("cells", pa.list_(pa.int32()))])
        rows = [{"cell": i % 2, "url": f"u{i}", "vec": v} for i, v in enumerate(vectors)]
        asks = [{"question_id": 2**60 + i, "cells": [1], "vec": vectors[i]} for i in range(6)]
        for part in (rows[:4], rows[4:] + asks[:1], asks[1:3], asks[3:]):
            read.append(len(part))
            yield pa.RecordBatch.from_pylist([{"block": 0, "qchunk": 0} | row for row in part], schema)

    found = []
    for hits in ops._best_in_blocks(batches(), ["url"], 4, 1):
        found += [(r["question_id"] - 2**60, r["url"], len(read)) for r in hits.to_pylist()]
    unit = ops.unit_rows(vectors.astype(float))
    nearest = [f"u{1 + 2 * int(np.argmax(unit[1::2] @ v))}" for v in unit]
    assert found == [(i, url, batch) for i, (url, batch) in enumerate(zip(nearest, [2, 3, 3, 4, 4, 4]))]


def test_blocks_over_several_batches_match_brute_force(spark, odd):
    index = ops.build_index(read_table(spark, odd, "qa_records"), cells=7, iterations=1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    try:
        hits = rows_of_spark(ops.search(index, read_table(spark, odd, "user_questions"), block_rows=40, max_question_rows=20))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert hits == rows_of_sql(odd, jobs.BATCH_VECTOR_SEARCH_SQL)


def test_each_text_is_encoded_once(spark):
    encoded = spark.sparkContext.accumulator(0)

    def counting_encoder():
        def encode(texts):
            encoded.add(len(texts))
            return WordCountEncoder()(texts)
        return encode

    texts = spark.createDataFrame([(f"u{i}", f"mal di testa {i}") for i in range(20)], "url string, text string")
    vectors = texts.select("url", embed_column(F.col("text"), counting_encoder).alias("vector"))
    assert len(ops.valid_vectors(vectors, "vector", ("url",), WordCountEncoder.dim).collect()) == 20
    assert encoded.value == 20


def test_the_layout_of_blocks_needs_no_python_process(spark, odd):
    index = ops.build_index(read_table(spark, odd, "qa_records"), cells=7, iterations=1)
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")  # Spark's default
    try:
        hits = ops.search(index, read_table(spark, odd, "user_questions"), exact=False)
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" in plan
