"""Retrieval-augmented answering jobs over ``user_questions`` and ``qa_records``, and corpus
embedding. Models are caller-supplied factories; the defaults are the deterministic offline
models of :mod:`qalyze.operators.generation` and :mod:`qalyze.operators.embedding`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.functions.text import strip_ws
from qalyze.functions.vectors import DIMENSION, is_valid
from qalyze.operators import generation as gen
from qalyze.operators import retrieval
from qalyze.operators.embedding import embed_column, hashed_token_encoder_factory
from qalyze.plans.retrieval import search_index
from qalyze.session import table_path
from qalyze.sources.files import overwrite_parquet
from qalyze.sources.tables import QA_RECORDS, read_table


def answerable_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asked questions with text after trimming and a valid embedding."""
    q = read_table(spark, tables_dir, "user_questions")
    return q.filter((strip_ws(F.col("question")) != "") & is_valid(F.col("embedding"), DIMENSION))


def prompts_with_context(spark: SparkSession, tables_dir: str, k: int = 10, index_path: str | None = None) -> DataFrame:
    """Prompts plus the trimmed question and the context text (for generation and grading).

    ``index_path`` names a saved search index; without it, this and the jobs below build one.
    """
    questions = answerable_questions(spark, tables_dir)
    corpus = read_table(spark, tables_dir, "qa_records")
    index = search_index(spark, tables_dir, index_path)
    hits = retrieval.materialize(retrieval.search(index, questions, k=k, exact=True), "hits")
    return gen.build_prompts(questions, hits, corpus.select("url", "answer"))


def rag_prompts_build(spark: SparkSession, tables_dir: str, k: int = 10, index_path: str | None = None) -> DataFrame:
    """One answering prompt per asked question from its k nearest corpus answers."""
    return prompts_with_context(spark, tables_dir, k, index_path).select("question_id", "template", "n_context", "prompt")


def rag_generate_answers(spark: SparkSession, tables_dir: str,
                         model_factory: Callable = gen.extractive_responder_factory, index_path: str | None = None
                         ) -> DataFrame:
    """One generated answer per prompt (1000 tokens, temperature 0.4, top-p 0.9), errors kept per row."""
    prompts = retrieval.materialize(prompts_with_context(spark, tables_dir, index_path=index_path), "prompts")
    answers = gen.generate(prompts, model_factory, keep=("question_id", "template", "n_context"))
    return answers.select("question_id", "template", "n_context", F.col("generated").alias("answer"), "error")


def _graded(spark: SparkSession, prompts: DataFrame, model_factory, grader_factory, answers_path: str) -> DataFrame:
    answers = gen.generate(prompts, model_factory,
                           keep=("question_id", "template", "n_context", "question", "context"))
    answers = overwrite_parquet(answers, answers_path)
    grades = gen.grade(answers, grader_factory, keep=("question_id",))
    return (answers.join(grades.select("question_id", "grade_text", "score", F.col("error").alias("grade_error")),
                         "question_id")
            .select("question_id", "template", "n_context", "question", F.col("generated").alias("answer"),
                    "error", "score", "grade_text", "grade_error"))


def rag_grade_answers(spark: SparkSession, tables_dir: str,
                      model_factory: Callable = gen.extractive_responder_factory,
                      grader_factory: Callable = gen.overlap_grader_factory, index_path: str | None = None) -> DataFrame:
    """Generated answers graded 1-10 for relevance, completeness, coherence and readability."""
    prompts = retrieval.materialize(prompts_with_context(spark, tables_dir, index_path=index_path), "prompts")
    return _graded(spark, prompts, model_factory, grader_factory,
                   table_path(spark, "rag_generated_for_grading", tables_dir))


def rag_answer_batch(spark: SparkSession, tables_dir: str, k: int = 10,
                     model_factory: Callable = gen.extractive_responder_factory,
                     grader_factory: Callable = gen.overlap_grader_factory, target: str | None = None,
                     index_path: str | None = None) -> DataFrame:
    """Retrieve, prompt, generate, grade and write the results table; returns it as read back.

    Generated answers are written before grading so a retried grading task never repeats a
    generation call.
    """
    prompts = retrieval.materialize(prompts_with_context(spark, tables_dir, k, index_path), "prompts")
    results = _graded(spark, prompts, model_factory, grader_factory, table_path(spark, "rag_answers", tables_dir))
    return overwrite_parquet(results, target or table_path(spark, "rag_results", tables_dir))


def corpus_embed_load(spark: SparkSession, tables_dir: str, encoder_factory: Callable = hashed_token_encoder_factory,
                      target: str | None = None) -> DataFrame:
    """Embed every corpus answer and store the vectors with the corpus rows (full replacement)."""
    corpus = read_table(spark, tables_dir, "qa_records")
    embedded = corpus.withColumn("embedding", embed_column(F.col("answer"), encoder_factory))
    return overwrite_parquet(embedded.select(*QA_RECORDS.fieldNames()),
                             target or table_path(spark, "qa_embedded", tables_dir))
