"""Jobs over ``scraped_answers``: column cleaning, per-site structuring, corpus build, merge.

The column-cleaning jobs return one row per input record: ``url``, ``fetched_at``, the raw
``value`` and the cleaned ``result``.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from qalyze.functions.answers import answer_fields
from qalyze.functions.text import (HONORIFICS, ITALIAN_MONTHS, SIGNOFF_KEYWORDS, clean_label, collapse_ws,
                                   cut_signoffs, dotted_datetime_date, italian_text_date, normalize_city,
                                   strip_honorifics, strip_timestamps)
from qalyze.operators import scrapes as ops
from qalyze.operators.embedding import WordCountEncoder, embed_column
from qalyze.operators.pages import pages_to_scrapes
from qalyze.plans.sql_common import DUCK_WS, duck_collapse, duck_strip
from qalyze.session import assert_replaceable, path_exists, spread, stage, staged, table_path
from qalyze.sources.files import csv_sink, overwrite_parquet
from qalyze.sources.tables import SCRAPED_ANSWERS, read_table


def _scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scraped_answers")


def _clean_job(spark: SparkSession, tables_dir: str, source: str, fn) -> DataFrame:
    return _scrapes(spark, tables_dir).select(
        "url", "fetched_at", F.col(source).alias("value"), fn(F.col(source)).alias("result"))


# ---- column cleaning --------------------------------------------------------------------------

def answer_cut_signoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw answers cut before their first sign-off keyword."""
    return _clean_job(spark, tables_dir, "answer_raw", cut_signoffs)


def question_collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw questions with white-space runs collapsed to one space and ends stripped."""
    return _clean_job(spark, tables_dir, "question_raw", collapse_ws)


def question_strip_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw questions without ``dd.MM.yyyy HH:mm`` stamps."""
    return _clean_job(spark, tables_dir, "question_raw", strip_timestamps)


def doctor_strip_honorifics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw doctor names without 'Dott.ssa ', 'Dott. ' and 'Dr. '."""
    return _clean_job(spark, tables_dir, "doctor_raw", strip_honorifics)


def text_dates_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italian written dates ('5 marzo 2021') as dates."""
    return _clean_job(spark, tables_dir, "date_raw", italian_text_date)


def numeric_dates_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted date-and-time text ('25.01.2019 08:50') as the date part."""
    return _clean_job(spark, tables_dir, "date_raw", dotted_datetime_date)


def location_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names without province codes, stripped and lower-cased."""
    return _clean_job(spark, tables_dir, "location_raw", normalize_city)


def specialization_labels_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specialization labels without '.', ',' and ')' and stripped."""
    return _clean_job(spark, tables_dir, "specialization_raw", clean_label)


def answer_metadata_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor, answer date, job, specialization and location read from signed raw answers."""
    fields = answer_fields(F.col("answer_raw"))
    return _scrapes(spark, tables_dir).select(
        "url", "fetched_at", F.col("answer_raw").alias("value"),
        *[fields[k].alias(k) for k in ("doctor", "answer_date", "job", "specialization", "location")])


def answer_body_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medical answer body of signed raw answers, without header and signature."""
    fields = answer_fields(F.col("answer_raw"))
    return _scrapes(spark, tables_dir).select(
        "url", "fetched_at", F.col("answer_raw").alias("value"), fields["body"].alias("body"))


# ---- per-site structuring and corpus build ------------------------------------------------------

def qa_from_signed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows from the site whose answers carry a signed header and footer."""
    return ops.structure_site(_scrapes(spark, tables_dir), ops.SIGNED_SITE)


def qa_from_profile_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows from the site listing doctor, specialization and city separately."""
    return ops.structure_site(_scrapes(spark, tables_dir), ops.PROFILE_SITE)


def qa_from_dated_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows from the site whose questions start with a dotted timestamp."""
    return ops.structure_site(_scrapes(spark, tables_dir), ops.DATED_SITE)


def union_site_tables(spark: SparkSession, staging_path: str) -> DataFrame:
    """Bag union, by column name, of the staged per-site tables (``<staging>/site=<name>``).

    Each site folder is read on its own, so a site missing from this run, or a site whose table
    lacks a column, is handled by ``unionByName(allowMissingColumns=True)``.
    """
    out = None
    for site in ops.LAYOUTS:
        folder = f"{staging_path}/site={site}"
        if not path_exists(spark, folder):
            continue
        table = spark.read.parquet(folder).withColumn("site", F.lit(site))
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    if out is None:
        out = spark.createDataFrame([], "url string, fetched_at timestamp, site string, topic string, "
                                        "question_date date, question string, answer_date date, answer string, "
                                        "doctor string, job string, specialization string, location string")
    return out


def build_corpus_from_scrapes(scrapes: DataFrame, corpus_path: str, staging_path: str,
                              csv_path: str | None = None) -> tuple[DataFrame, dict]:
    """Structure every site, stage, export CSV per site and topic, clean and overwrite the corpus.

    The structured rows are staged once as Parquet, one table per site (a folder per site), which
    cuts the lineage of the regex-heavy structuring step. The site tables are then unioned by
    column name; the CSV export, the missing-value counts and the corpus all read the staged
    files instead of recomputing them. Returns the corpus as read back and the missing-value
    counts before and after the drop.
    """
    structured = ops.structure_all_sites(spread(scrapes), keep=("site", "topic"))
    assert_replaceable(scrapes.sparkSession, staging_path)
    structured.write.mode("overwrite").partitionBy("site").parquet(staging_path)
    staged = union_site_tables(scrapes.sparkSession, staging_path)
    if csv_path is not None:
        csv_sink(staged, csv_path, partition_by=("site", "topic"))
    before, after = Observation("corpus_missing_before"), Observation("corpus_missing_after")
    corpus = overwrite_parquet(ops.finish_corpus(staged, before, after), corpus_path)
    return corpus, {"before": before.get, "after": after.get}


def corpus_build_from_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scraped records as one cleaned Q&A corpus, written as the corpus table."""
    corpus, _ = build_corpus_from_scrapes(
        _scrapes(spark, tables_dir),
        corpus_path=table_path(spark, "corpus_from_scrapes", tables_dir),
        staging_path=table_path(spark, "corpus_from_scrapes_staging", tables_dir),
        csv_path=table_path(spark, "corpus_from_scrapes_csv", tables_dir))
    return corpus


def upsert_latest(batch: DataFrame, target_path: str, buckets: int = 32) -> DataFrame:
    """Merge a batch of scraped records into the table at ``target_path`` (latest fetch per url).

    The target is partitioned by a hash bucket of the url. A batch reads only the buckets its
    urls fall into (partition pruning), merges them, and replaces only those buckets (dynamic
    partition overwrite), so the cost follows the batch, not the table. When earlier contents are
    read, the merged buckets are staged in the session's checkpoint folder first, so the write
    never reads the files it replaces. Rows are gathered by bucket before the write, so a bucket gets
    few files. Returns the whole table as read back.

    ``buckets`` is for a new table, about one for each GB expected. The table keeps the number in its
    folder names, and later merges use it whatever they ask for.
    """
    spark = batch.sparkSession
    cols = SCRAPED_ANSWERS.fieldNames()
    stored = StructType([*SCRAPED_ANSWERS.fields, StructField("buckets", IntegerType()), StructField("bucket", IntegerType())])
    exists = path_exists(spark, target_path)
    first = spark.read.schema(stored).parquet(target_path).select("buckets").first() if exists else None
    if first is not None:
        if first.buckets is None:
            raise ValueError(f"{target_path} does not say how many buckets it has")
        buckets = first.buckets
    keyed = batch.select(*cols).withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int"))
    touched = sorted(r.bucket for r in keyed.select("bucket").distinct().collect())
    current = None
    if exists and touched:
        current = (spark.read.schema(stored).parquet(target_path)
                   .filter(F.col("bucket").isin(touched)).select(*cols, "bucket"))
    merged = ops.merge_latest(current, keyed).withColumn("buckets", F.lit(buckets))
    assert_replaceable(spark, target_path)
    with staged(merged, "latest-merge") if current is not None else nullcontext(merged) as rows:
        (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("buckets", "bucket").parquet(target_path))
    return spark.read.parquet(target_path).select(*cols)


def scrape_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every scraped page, merged into the current-pages table."""
    return upsert_latest(_scrapes(spark, tables_dir), table_path(spark, "scrapes_latest", tables_dir))


def served_corpus_refresh(spark: SparkSession, tables_dir: str, encoder_factory: Callable = WordCountEncoder,
                          target: str | None = None) -> DataFrame:
    """Replace the searchable corpus by the current version of every scraped page, cleaned and with answer vectors.

    A page whose latest fetch lacks a question or an answer is left out, even if an earlier one was complete.
    An answer that the encoder finds no words in stays, with an empty vector.
    """
    corpus = ops.finish_corpus(ops.structure_all_sites(ops.merge_latest(None, _scrapes(spark, tables_dir))))
    corpus = stage(corpus.drop("site", "fetched_at"), "current-pages")
    embedded = corpus.withColumn("embedding", embed_column(F.col("answer"), encoder_factory))
    embedded = embedded.withColumn("embedding", F.filter("embedding", lambda x: F.exists("embedding", lambda y: y != 0)))
    served = overwrite_parquet(embedded, target or table_path(spark, "served_corpus", tables_dir))
    if served.count() != corpus.count():
        raise RuntimeError("the served corpus does not hold the rows that were written")
    return served


def scrape_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every archived page again and compare it with its scraped record, to find broken scrapers."""
    archived = pages_to_scrapes(spread(read_table(spark, tables_dir, "archived_pages")))
    return ops.compare_fetches(_scrapes(spark, tables_dir), archived)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------------

_W = r"[\p{L}\p{N}_]"


def _duck_quote(k: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in k)


def _duck_signoff(expr: str) -> str:
    return f"regexp_replace({expr}, '(?s)(?:{'|'.join(_duck_quote(k) for k in SIGNOFF_KEYWORDS)}).*', '')"


def _duck_honorifics(expr: str) -> str:
    out = expr
    for h in HONORIFICS:
        out = f"replace({out}, '{h}', '')"
    return out


def _duck_text_date(expr: str) -> str:
    months = "|".join(ITALIAN_MONTHS)
    case = " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(ITALIAN_MONTHS))
    pat = rf"^(\d{{1,2}}) ({months}) (\d{{4}})$"
    return (f"CASE WHEN regexp_full_match({expr}, '{pat}') THEN CAST(try_strptime("
            f"regexp_extract({expr}, '{pat}', 3) || '-' || "
            f"CAST(CASE regexp_extract({expr}, '{pat}', 2) {case} END AS VARCHAR) || '-' || "
            f"regexp_extract({expr}, '{pat}', 1), '%Y-%m-%d') AS DATE) END")


def _duck_dotted_date(expr: str) -> str:
    return (rf"CASE WHEN regexp_full_match({expr}, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}} \d{{1,2}}:\d{{1,2}}') "
            f"THEN CAST(try_strptime({expr}, '%d.%m.%Y %H:%M') AS DATE) END")


def _duck_city(expr: str) -> str:
    return "lower(" + duck_strip(f"regexp_replace({expr}, '{DUCK_WS}*\\([^)]*\\)', '', 'g')") + ")"


def _duck_title(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, 'Dott\\.{DUCK_WS}+{_W}') THEN 'Dott' "
            f"WHEN regexp_matches({expr}, 'Prof\\.{DUCK_WS}+{_W}') THEN 'Prof' END")


def _duck_by_title(title: str, build) -> str:
    return f"CASE {title} WHEN 'Dott' THEN {build('Dott')} WHEN 'Prof' THEN {build('Prof')} END"


def _duck_extract_if(expr: str, pattern: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{pattern}') THEN regexp_extract({expr}, '{pattern}', 1) END"


def _duck_answer_fields(v: str, t: str) -> dict[str, str]:
    location = _duck_extract_if(v, rf"({_W}+ \({_W}+\))\n?$")
    doctor = "nullif(" + duck_strip(_duck_by_title(
        t, lambda x: _duck_extract_if(v, rf"{x}\.{DUCK_WS}+((?:{_W}+{DUCK_WS}?)*)"))) + ", '')"
    job = "nullif(" + duck_strip(_duck_by_title(
        t, lambda x: _duck_extract_if(v, rf"{x}\. {_W}+ {_W}+\n([^\n]+)"))) + ", '')"
    spec = "nullif(" + duck_strip(_duck_extract_if(v, r"Specialista in ([^\n]*)")) + ", '')"
    adate = _duck_text_date(_duck_extract_if(v, rf"Risposta del (\d+ {_W}+ \d+)"))
    framed = duck_strip("replace(" + _duck_by_title(
        t, lambda x: _duck_extract_if(v, rf"(?s)Risposta a cura di:\n{x}\..+?\n\n(.+?)\n{x}\.")) + ", chr(10), ' ')")
    tail = duck_strip(_duck_by_title(
        t, lambda x: _duck_extract_if(v, rf"(?s){x}\.{DUCK_WS}+(?:{_W}+{DUCK_WS}?)*(.*)")))
    body = f"CASE WHEN ({location}) IS NOT NULL THEN {framed} ELSE {tail} END"
    return {"doctor": doctor, "answer_date": adate, "job": job, "specialization": spec, "location": location,
            "body": body}


def _clean_sql(source: str, expr: str) -> str:
    return f"SELECT url, fetched_at, {source} AS value, {expr} AS result FROM scraped_answers"


ANSWER_CUT_SIGNOFFS_SQL = _clean_sql("answer_raw", _duck_signoff("answer_raw"))
QUESTION_COLLAPSE_WHITESPACE_SQL = _clean_sql("question_raw", duck_collapse("question_raw"))
QUESTION_STRIP_TIMESTAMPS_SQL = _clean_sql(
    "question_raw", duck_strip(r"regexp_replace(question_raw, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}', '', 'g')"))
DOCTOR_STRIP_HONORIFICS_SQL = _clean_sql("doctor_raw", _duck_honorifics("doctor_raw"))
TEXT_DATES_STANDARDIZE_SQL = _clean_sql("date_raw", _duck_text_date("date_raw"))
NUMERIC_DATES_STANDARDIZE_SQL = _clean_sql("date_raw", _duck_dotted_date("date_raw"))
LOCATION_NORMALIZE_SQL = _clean_sql("location_raw", _duck_city("location_raw"))
SPECIALIZATION_LABELS_CLEAN_SQL = _clean_sql("specialization_raw",
                                             duck_strip("translate(specialization_raw, '.,)', '')"))

_F = _duck_answer_fields("value", "title")
_TITLED = f"SELECT url, fetched_at, answer_raw AS value, {_duck_title('answer_raw')} AS title FROM scraped_answers"

ANSWER_METADATA_EXTRACT_SQL = (
    f"SELECT url, fetched_at, value, {_F['doctor']} AS doctor, {_F['answer_date']} AS answer_date, "
    f"{_F['job']} AS job, {_F['specialization']} AS specialization, {_F['location']} AS location FROM ({_TITLED})")

ANSWER_BODY_EXTRACT_SQL = f"SELECT url, fetched_at, value, {_F['body']} AS body FROM ({_TITLED})"

_SIGNED_TITLED = (f"SELECT url, site, topic, fetched_at, question_raw, date_raw, answer_raw AS value, "
                  f"{_duck_title('answer_raw')} AS title FROM scraped_answers WHERE site = 'askdoc'")

QA_FROM_SIGNED_ANSWERS_SQL = (
    f"SELECT url, fetched_at, {_duck_text_date('date_raw')} AS question_date, "
    "CASE WHEN len(string_split(question_raw, chr(10))) >= 6 THEN string_split(question_raw, chr(10))[6] END "
    f"AS question, {_F['answer_date']} AS answer_date, {_F['body']} AS answer, {_F['doctor']} AS doctor, "
    f"{_F['job']} AS job, {_F['specialization']} AS specialization, {_F['location']} AS location "
    f"FROM ({_SIGNED_TITLED})")

QA_FROM_PROFILE_ANSWERS_SQL = (
    f"SELECT url, fetched_at, CAST(NULL AS DATE) AS question_date, {duck_collapse('question_raw')} AS question, "
    f"CAST(NULL AS DATE) AS answer_date, {duck_collapse(_duck_signoff('answer_raw'))} AS answer, "
    f"{_duck_honorifics('doctor_raw')} AS doctor, CAST(NULL AS VARCHAR) AS job, "
    "specialization_raw AS specialization, location_raw AS location FROM scraped_answers WHERE site = 'trovamedico'")

QA_FROM_DATED_ANSWERS_SQL = (
    f"SELECT url, fetched_at, {_duck_dotted_date('date_raw')} AS question_date, "
    + duck_collapse(duck_strip(r"regexp_replace(question_raw, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}', '', 'g')"))
    + f" AS question, CAST(NULL AS DATE) AS answer_date, {duck_collapse(_duck_signoff('answer_raw'))} AS answer, "
    f"{_duck_honorifics('doctor_raw')} AS doctor, CAST(NULL AS VARCHAR) AS job, "
    "specialization_raw AS specialization, CAST(NULL AS VARCHAR) AS location "
    "FROM scraped_answers WHERE site = 'clinicaperta'")


def _with_site(sql: str, site: str) -> str:
    return sql.replace("SELECT url, fetched_at,", f"SELECT url, '{site}' AS site, fetched_at,", 1)


CORPUS_BUILD_FROM_SCRAPES_SQL = (
    "SELECT url, site, fetched_at, question_date, question, answer_date, answer, doctor, job, specialization, "
    f"{_duck_city('location')} AS location FROM ("
    f"{_with_site(QA_FROM_SIGNED_ANSWERS_SQL, 'askdoc')} UNION ALL "
    f"{_with_site(QA_FROM_PROFILE_ANSWERS_SQL, 'trovamedico')} UNION ALL "
    f"{_with_site(QA_FROM_DATED_ANSWERS_SQL, 'clinicaperta')}) "
    "WHERE question IS NOT NULL AND question <> '' AND answer IS NOT NULL AND answer <> ''")

SCRAPE_LATEST_UPSERT_SQL = (
    "SELECT url, site, topic, fetched_at, question_raw, date_raw, answer_raw, doctor_raw, specialization_raw, "
    "location_raw FROM scraped_answers QUALIFY row_number() OVER (PARTITION BY url "
    "ORDER BY fetched_at DESC, answer_raw DESC NULLS LAST) = 1")
