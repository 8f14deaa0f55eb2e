"""Prompt building, generation with error capture, grading, embedding and the dashboard refresh.

Questions, answers and model replies below are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from qalyze.operators import generation as gen
from qalyze.operators.embedding import HashedTokenEncoder, embed_column, hashed_token_encoder_factory
from qalyze.plans import corpus as corpus_jobs
from qalyze.plans import dashboard, rag
from qalyze.plans import retrieval as retrieval_jobs
from tests.oracle import rows_of_spark, rows_of_sql


def test_prompts_hold_question_and_ranked_answers_once(spark, sf001):
    prompts = {r.question_id: r for r in rag.rag_prompts_build(spark, sf001).collect()}
    hits = {}
    for q, rank, url, _ in rows_of_sql(sf001, retrieval_jobs.BATCH_VECTOR_SEARCH_SQL):
        hits.setdefault(q, []).append((rank, url))
    answers = {r.url: r.answer for r in spark.read.parquet(f"{sf001}/qa_records.parquet").collect()}
    questions = {r.question_id: r for r in spark.read.parquet(f"{sf001}/user_questions.parquet").collect()}
    assert set(prompts) == {q for q, r in questions.items() if r.question.strip() and r.embedding}
    for q, row in prompts.items():
        ranked = [answers[u] for _, u in sorted(hits[q])]
        assert row.n_context == len(ranked)
        assert row.prompt.count(questions[q].question.strip()) >= 1
        positions = [row.prompt.find(f"[{i + 1}] {a}") for i, a in enumerate(ranked)]
        assert all(p >= 0 for p in positions) and positions == sorted(positions)
        assert gen.REFUSAL in row.prompt and "italiano" in row.prompt
        assert row.template == questions[q].template
        assert (gen.ANXIETY_ROLE in row.prompt) == (row.template == "ansia")


def _failing_model_factory():
    def model(prompt, **options):
        if "boom" in prompt:
            raise RuntimeError("service unavailable")
        return f"ok {options['max_tokens']} {options['temperature']} {options['top_p']}"
    return model


def test_generation_keeps_errors_per_row(spark):
    prompts = spark.createDataFrame([(1, "ciao"), (2, "boom"), (3, None)], "question_id bigint, prompt string")
    out = {r.question_id: (r.generated, r.error) for r in gen.generate(prompts, _failing_model_factory).collect()}
    assert out[1] == ("ok 1000 0.4 0.9", None)
    assert out[2][0] is None and "service unavailable" in out[2][1]
    assert 3 in out


def test_grade_parsing(spark):
    replies = spark.createDataFrame([("Voto: 7\nbuona",), ("voto 10",), ("Direi 4 su 10",), ("niente",)], "t string")
    assert [r.s for r in replies.select(gen.parse_score(F.col("t")).alias("s")).collect()] == [7, 10, 4, None]


def test_answer_batch_writes_graded_results(spark, sf001, scratch_dir):
    out = rag.rag_answer_batch(spark, sf001, target=f"{scratch_dir}/results").collect()
    assert out and all(1 <= r.score <= 10 for r in out)
    assert all(r.answer.startswith("Buongiorno") and r.error is None for r in out)
    again = rag.rag_answer_batch(spark, sf001, target=f"{scratch_dir}/results")
    assert again.count() == len(out)


def test_hashed_encoder_is_deterministic_and_unit_length(spark):
    df = spark.createDataFrame([("Mal di testa",), ("  ",), (None,), ("mal DI testa",)], "t string")
    vecs = [r.v for r in df.select(embed_column(F.col("t"), hashed_token_encoder_factory).alias("v")).collect()]
    assert vecs[1] == [] and vecs[2] == []
    assert len(vecs[0]) == 64 and abs(sum(x * x for x in vecs[0]) - 1) < 1e-5
    assert vecs[0] == vecs[3]
    assert HashedTokenEncoder()(["a"])[0].shape == (64,)


def test_embed_load_replaces_vectors_only(spark, odd, scratch_dir):
    out = rag.corpus_embed_load(spark, odd, target=f"{scratch_dir}/embedded")
    raw = spark.read.parquet(f"{odd}/qa_records.parquet")
    assert out.count() == raw.count()
    assert rows_of_spark(out.drop("embedding")) == rows_of_spark(raw.drop("embedding"))


def test_dashboard_refresh_counts_match_reports(spark, sf001, scratch_dir):
    listed = {r.report: r.row_count for r in dashboard.dashboard_reports_refresh(spark, sf001, scratch_dir).collect()}
    assert set(listed) == set(dashboard.REPORTS)
    for name in dashboard.REPORTS:
        assert listed[name] == getattr(corpus_jobs, name)(spark, sf001).count()
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == listed[name]
    again = {r.report: r.row_count for r in dashboard.dashboard_reports_refresh(spark, sf001, scratch_dir).collect()}
    assert again == listed


def test_extractive_model_refuses_without_context():
    model = gen.ExtractiveResponder()
    assert model("Contesto:\n\nDomanda: x") == gen.REFUSAL
    reply = model("Contesto:\n[1] Beva acqua. Riposi. Torni tra una settimana. Altro.\n\nDomanda: x")
    assert reply.startswith("Buongiorno") and "Altro" not in reply
    assert re.search(r"Voto: \d+", gen.OverlapGrader()("Contesto:\nacqua\nRisposta da valutare:\nacqua"))


def test_extractive_model_reads_every_passage_in_full():
    context = "[1] Riposi. Dorma.\n[2] Saluti.\nPer la tosse prenda il miele."
    reply = gen.ExtractiveResponder(max_sentences=1)(f"Contesto:\n{context}\n\nDomanda: Che fare per la tosse?\nRisposta:")
    assert "Per la tosse prenda il miele." in reply and "Riposi" not in reply


def test_score_after_colon_and_ungraded_failures(spark):
    reply = spark.createDataFrame([("Voto (da 1 a 10): 8",)], "t string")
    assert reply.select(gen.parse_score(F.col("t")).alias("s")).first().s == 8
    answers = spark.createDataFrame([(1, "a", "b", None), (2, "a", "b", "b")],
                                    "question_id bigint, question string, context string, generated string")
    scores = {r.question_id: r.score for r in gen.grade(answers, gen.overlap_grader_factory).collect()}
    assert scores[1] is None and scores[2] is not None


def test_generation_concurrency_bounds_tasks(spark):
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(20)], "question_id bigint, prompt string")
    out = gen.generate(prompts, _failing_model_factory, concurrency=3)
    assert out.rdd.getNumPartitions() == 3
    assert out.count() == 20
