"""Retrieval jobs: single-vector search, exact and approximate batch search over ``qa_records``
for the questions of ``user_questions``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.functions.vectors import DIMENSION, is_valid
from qalyze.operators import keywords
from qalyze.operators import retrieval as ops
from qalyze.operators import scrapes as scrape_ops
from qalyze.operators import vector_store
from qalyze.operators.embedding import WordCountEncoder, embed_column
from qalyze.operators.quality import drop_missing_required
from qalyze.session import table_path
from qalyze.sources.tables import read_table


def first_valid_question_vector(spark: SparkSession, tables_dir: str) -> list[float] | None:
    """Embedding of the valid question with the smallest id (one vector to the driver)."""
    row = (read_table(spark, tables_dir, "user_questions").filter(is_valid(F.col("embedding"), DIMENSION))
           .orderBy("question_id").select("embedding").limit(1).collect())
    return list(row[0].embedding) if row else None


def vector_search_single(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k corpus answers most similar to the first valid asked question."""
    corpus = read_table(spark, tables_dir, "qa_records")
    query = first_valid_question_vector(spark, tables_dir)
    if query is None:
        return spark.createDataFrame([], "rank int, url string, question string, answer string, score double")
    return ops.search_one(corpus, query, k, keep=("url", "question", "answer"))


def corpus_index(spark: SparkSession, tables_dir: str, payload=("url",)) -> ops.CellIndex:
    """Cell index over the valid answer vectors of ``qa_records``."""
    return ops.build_index(read_table(spark, tables_dir, "qa_records"), payload=payload)


def vector_index_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Save a search index over the corpus vectors, replacing the earlier one: (url, embedding, cell).

    Pass ``target`` as ``index_path`` to the search jobs, which then build nothing.
    """
    rows = vector_store.save_index(corpus_index(spark, tables_dir), target or table_path(spark, "vector_index", tables_dir))
    return rows.select("url", F.col("vec").alias("embedding"), "cell")


def search_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> ops.CellIndex:
    """The index saved at ``index_path``, or without one, a new index of the corpus."""
    return vector_store.load_index(spark, index_path) if index_path else corpus_index(spark, tables_dir)


def batch_vector_search(spark: SparkSession, tables_dir: str, k: int = 10, index_path: str | None = None) -> DataFrame:
    """Exact top-k corpus answers for every asked question, from a saved index if ``index_path`` names one."""
    index = search_index(spark, tables_dir, index_path)
    return ops.search(index, read_table(spark, tables_dir, "user_questions"), k=k, exact=True)


def approx_vector_search(spark: SparkSession, tables_dir: str, num_candidates: int = 150, k: int = 10,
                         index_path: str | None = None) -> DataFrame:
    """Top-k per asked question from a shortlist of at least ``num_candidates`` rows of the closest cells.

    ``index_path`` names a saved index to search; without it, one is built.
    """
    index = search_index(spark, tables_dir, index_path)
    return ops.search(index, read_table(spark, tables_dir, "user_questions"), k=k, exact=False,
                      num_candidates=num_candidates)


def question_doctor_suggestions(spark: SparkSession, tables_dir: str, k: int = 10, index_path: str | None = None
                                ) -> DataFrame:
    """For every asked question, the doctors who gave its k most similar answers: whom to turn to.

    With a saved index, the doctors of the hits are fetched from the corpus by url.
    """
    columns = ("url", "doctor", "specialization", "location")
    questions = read_table(spark, tables_dir, "user_questions")
    if index_path is None:
        return ops.doctors_of_hits(ops.search(corpus_index(spark, tables_dir, columns), questions, k=k, exact=True))
    hits = ops.search(search_index(spark, tables_dir, index_path), questions, k=k, exact=True)
    doctors = read_table(spark, tables_dir, "qa_records").select(*columns).dropDuplicates(["url"])
    return ops.doctors_of_hits(hits.join(doctors, "url"))


def question_text_search(spark: SparkSession, tables_dir: str, k: int = 10, encoder_factory: Callable = WordCountEncoder,
                         dim: int = WordCountEncoder.dim,
                         columns: Sequence[str] = ("answer", "doctor", "specialization")) -> DataFrame:
    """The k most similar corpus answers of every asked question, by text alone: no stored vector is needed.

    Questions and answers go through the same encoder, whose vectors have ``dim`` elements. ``columns`` of the
    corpus are returned with each hit. They are fetched by url after the search, so long texts do not travel
    through it.
    """
    corpus, questions = read_table(spark, tables_dir, "qa_records"), read_table(spark, tables_dir, "user_questions")
    answers = corpus.select("url", embed_column(F.col("answer"), encoder_factory).alias("vector"))
    asked = questions.select("question_id", embed_column(F.col("question"), encoder_factory).alias("vector"))
    index = ops.build_index(answers, "vector", dim=dim)
    hits = ops.materialize(ops.search(index, ops.materialize(asked, "asked"), k=k, vector="vector"), "hits")
    rows = corpus.select("url", *columns).join(hits.select("url").distinct(), "url", "left_semi").dropDuplicates(["url"])
    return hits.join(rows, "url").select("question_id", "rank", "url", *columns, "score")


def question_answers_as_of(spark: SparkSession, tables_dir: str, k: int = 10,
                           encoder_factory: Callable = WordCountEncoder, dim: int = WordCountEncoder.dim) -> DataFrame:
    """The k most similar answers of every asked question as the pages stood when it was asked.

    A page counts with the version that was current then, or not at all if that version lacks a question or an answer.
    Later fetches never change what a question finds.
    """
    versions = scrape_ops.versions_over_time(read_table(spark, tables_dir, "scraped_answers"))
    times = ("valid_from", "valid_until")
    answers = drop_missing_required(scrape_ops.structure_all_sites(versions, keep=times), ("question", "answer"))
    answers = ops.materialize(answers.select("url", "fetched_at", "answer", *times), "versions")
    vectors = answers.select("url", "fetched_at", *times, embed_column(F.col("answer"), encoder_factory).alias("vector"))
    questions = read_table(spark, tables_dir, "user_questions")
    asked = questions.select("question_id", F.unix_micros("asked_at").alias("asked"),
                             embed_column(F.col("question"), encoder_factory).alias("vector"))
    index = ops.build_index(vectors, "vector", ("url", "fetched_at", *times), dim=dim)
    hits = ops.search(index, ops.materialize(asked, "asked"), k=k, vector="vector", keep=("url", "fetched_at"), moment="asked")
    return hits.join(answers.select("url", "fetched_at", "answer"), ["url", "fetched_at"]).select(
        "question_id", "rank", "url", "fetched_at", "answer", "score")


def answer_keyword_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k corpus answers that best share the words of every asked question, rare words counting most."""
    answers = read_table(spark, tables_dir, "qa_records").select("url", F.col("answer").alias("text"))
    questions = read_table(spark, tables_dir, "user_questions").select("question_id", F.col("question").alias("text"))
    return keywords.search_words(keywords.index_words(answers), questions, k)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------------

def _valid(col: str) -> str:
    return (f"{col} IS NOT NULL AND len({col}) = {DIMENSION} "
            f"AND len(list_filter({col}, lambda x: x IS NULL OR isnan(x))) = 0 "
            f"AND list_dot_product(CAST({col} AS DOUBLE[]), CAST({col} AS DOUBLE[])) > 0")


_SCORE = "(1 + list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[]))) / 2"

BATCH_VECTOR_SEARCH_SQL = (
    f"WITH q AS (SELECT question_id, embedding FROM user_questions WHERE {_valid('embedding')}), "
    f"c AS (SELECT url, embedding FROM qa_records WHERE {_valid('embedding')}), "
    f"s AS (SELECT q.question_id, c.url, {_SCORE} AS score FROM q, c) "
    "SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, url ASC) AS INTEGER) "
    "AS rank, url, score FROM s QUALIFY rank <= 10")

VECTOR_SEARCH_SINGLE_SQL = (
    f"WITH q AS (SELECT embedding FROM user_questions WHERE {_valid('embedding')} ORDER BY question_id LIMIT 1), "
    f"c AS (SELECT url, question, answer, embedding FROM qa_records WHERE {_valid('embedding')}), "
    f"s AS (SELECT c.url, c.question, c.answer, {_SCORE} AS score FROM q, c) "
    "SELECT CAST(row_number() OVER (ORDER BY score DESC, url ASC) AS INTEGER) AS rank, url, question, answer, score "
    "FROM s QUALIFY rank <= 10")

QUESTION_DOCTOR_SUGGESTIONS_SQL = (
    f"WITH q AS (SELECT question_id, embedding FROM user_questions WHERE {_valid('embedding')}), "
    f"c AS (SELECT url, doctor, specialization, location, embedding FROM qa_records WHERE {_valid('embedding')}), "
    f"h AS (SELECT q.question_id, c.* EXCLUDE (embedding), {_SCORE} AS score FROM q, c "
    "QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY score DESC, url) <= 10), "
    "d AS (SELECT question_id, doctor, count(*) AS answers, max(score) AS best_score, "
    "coalesce(list_sort(list(DISTINCT specialization) FILTER (specialization IS NOT NULL)), []) AS specializations, "
    "coalesce(list_sort(list(DISTINCT location) FILTER (location IS NOT NULL)), []) AS locations "
    "FROM h WHERE doctor IS NOT NULL GROUP BY question_id, doctor) "
    "SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY best_score DESC, doctor) AS INTEGER) AS rank, "
    "doctor, answers, best_score, specializations, locations FROM d")

_WORDS = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{N}}]+')"
ANSWER_KEYWORD_SEARCH_SQL = (
    f"WITH a AS (SELECT row_number() OVER () AS id, url, {_WORDS.format('answer')} AS words FROM qa_records), "
    "d AS (SELECT id, url, len(words) AS length FROM a WHERE len(words) > 0), s AS (SELECT count(*) AS total, avg(length) AS mean FROM d), "
    "p AS (SELECT id, word, count(*) AS f FROM (SELECT id, unnest(words) AS word FROM a) GROUP BY ALL), "
    "t AS (SELECT word, count(*) AS n FROM p GROUP BY word), "
    f"q AS (SELECT DISTINCT question_id, unnest({_WORDS.format('question')}) AS word FROM user_questions), "
    "r AS (SELECT question_id, d.id, url, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) "
    "AS score FROM q JOIN p USING (word) JOIN t USING (word) JOIN d ON d.id = p.id, s GROUP BY ALL) "
    "SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, url) AS INTEGER) AS rank, url, score "
    "FROM r QUALIFY rank <= 10")
