"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema instead of inferring one, so a malformed file
fails at the scan instead of silently changing column types, and the scan reads only the
columns a query selects (Parquet column pruning) with its filters pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DateType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GAME_SALES = _schema(
    ("rank", LongType()), ("title", StringType()), ("platform", StringType()), ("year", IntegerType()),
    ("genre", StringType()), ("publisher", StringType()), ("na_sales", DoubleType()), ("eu_sales", DoubleType()),
    ("jp_sales", DoubleType()), ("other_sales", DoubleType()), ("global_sales", DoubleType()),
    ("review", DoubleType()),
)

SHOW_TITLES = _schema(
    ("show_id", StringType()), ("kind", StringType()), ("title", StringType()), ("director", StringType()),
    ("cast_list", StringType()), ("country", StringType()), ("date_added", StringType()),
    ("release_year", IntegerType()), ("rating", StringType()), ("duration", StringType()),
    ("listed_in", StringType()), ("description", StringType()),
)

MOVIE_CATALOG = _schema(
    ("release_date", DateType()), ("title", StringType()), ("overview", StringType()),
    ("popularity", DoubleType()), ("vote_count", LongType()), ("vote_average", DoubleType()),
    ("original_language", StringType()), ("genre", StringType()), ("poster_url", StringType()),
)

CITY_GAZETTEER = _schema(
    ("city", StringType()), ("rank", IntegerType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("province", StringType()),
)

FORUM_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("site", StringType()), ("fetched_at", TimestampType()),
    ("html", StringType()),
)

ARCHIVED_PAGES = _schema(
    ("archive_id", LongType()), ("url", StringType()), ("site", StringType()), ("fetched_at", TimestampType()),
    ("html", StringType()),
)

SCRAPED_ANSWERS = _schema(
    ("url", StringType()), ("site", StringType()), ("topic", StringType()), ("fetched_at", TimestampType()),
    ("question_raw", StringType()), ("date_raw", StringType()), ("answer_raw", StringType()),
    ("doctor_raw", StringType()), ("specialization_raw", StringType()), ("location_raw", StringType()),
)

QA_RECORDS = _schema(
    ("url", StringType()), ("question_date", DateType()), ("question", StringType()),
    ("answer_date", DateType()), ("answer", StringType()), ("doctor", StringType()), ("job", StringType()),
    ("specialization", StringType()), ("location", StringType()), ("embedding", ArrayType(FloatType(), True)),
)

USER_QUESTIONS = _schema(
    ("question_id", LongType()), ("asked_at", TimestampType()), ("question", StringType()),
    ("template", StringType()), ("embedding", ArrayType(FloatType(), True)),
)

SCHEMAS: dict[str, StructType] = {
    "game_sales": GAME_SALES,
    "show_titles": SHOW_TITLES,
    "movie_catalog": MOVIE_CATALOG,
    "city_gazetteer": CITY_GAZETTEER,
    "forum_pages": FORUM_PAGES,
    "archived_pages": ARCHIVED_PAGES,
    "scraped_answers": SCRAPED_ANSWERS,
    "qa_records": QA_RECORDS,
    "user_questions": USER_QUESTIONS,
}


def table_location(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The files of one table as a stream, with its declared schema.

    A table may be one file or a folder of files. Later files can arrive in its folder or beside it, under names that
    begin with the table's (``<name>*.parquet``).
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_location(tables_dir, f"{name}*"))


def preview_table(spark: SparkSession, tables_dir: str, name: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table, for a look at its contents (reads only what it needs)."""
    return read_table(spark, tables_dir, name).limit(n)
