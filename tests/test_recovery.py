"""Repairs of streams, paths, grading and shortlist search. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from qalyze.operators import generation as gen
from qalyze.operators import retrieval
from qalyze.session import assert_progress_kept, source_tag


def test_remote_paths_have_one_tag_everywhere(monkeypatch, tmp_path):
    before = source_tag("s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/tables") == before


def test_stream_without_its_progress_is_refused(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/out")
    with pytest.raises(ValueError, match="progress"):
        assert_progress_kept(spark, f"{scratch_dir}/out", f"{scratch_dir}/out_progress")
    assert_progress_kept(spark, f"{scratch_dir}/new", f"{scratch_dir}/new_progress")


def test_failed_answers_are_not_graded(spark):
    answers = spark.createDataFrame([(1, "q", "c", "c"), (2, "q", "c", None)], "question_id long, question string, context string, generated string")
    scores = {r.question_id: r.score for r in gen.grade(answers, gen.overlap_grader_factory).collect()}
    assert scores[1] == 10 and scores[2] is None


def test_score_after_the_scale(spark):
    replies = spark.createDataFrame([("Voto (da 1 a 10): 8",), ("Voto: 7",), ("voto 10",), ("9 su 10",)], "t string")
    assert [r.s for r in replies.select(gen.parse_score(replies.t).alias("s")).collect()] == [8, 7, 10, 9]


def test_shortlist_recall_holds_on_a_larger_corpus(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(300, 16))
    vectors = (centres[rng.integers(0, 300, 60_000)] + 0.7 * rng.normal(size=(60_000, 16))).astype(np.float32)
    corpus = spark.createDataFrame(pd.DataFrame({"url": [f"u{i:05d}" for i in range(len(vectors))], "embedding": list(vectors)}))
    asked = vectors[::600] + 0.1
    questions = spark.createDataFrame(pd.DataFrame({"question_id": range(len(asked)), "embedding": list(asked)}))
    index = retrieval.build_index(corpus, dim=16)
    assert index.probes < len(index.centroids) / 3
    found: dict[int, set] = {}
    for r in retrieval.search(index, questions, k=10, exact=False).collect():
        found.setdefault(r.question_id, set()).add(int(r.url[1:]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = np.argsort(-(asked @ unit.T), axis=1)[:, :10]
    assert np.mean([len(found[q] & set(ids.tolist())) / 10 for q, ids in enumerate(exact)]) >= 0.9
