"""Structuring of scraped forum records into corpus rows, and merging of refetched records.

Three site layouts exist:

* signed answers (``askdoc``): the question is line six of a question block, dates are Italian
  text, and doctor, job, specialization and place are read from the signed answer text;
* profile answers (``trovamedico``): doctor, specialization and city arrive as separate fields;
* dated answers (``clinicaperta``): the question starts with a ``dd.MM.yyyy HH:mm`` stamp.

Each layout is a projection of built-in expressions over its own rows, so structuring is a
narrow (shuffle-free) map over the input partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from qalyze.functions.answers import (answer_body, answer_date, answer_doctor, answer_job, answer_location,
                                      answer_specialization, answer_title)
from qalyze.functions.text import (collapse_ws, cut_signoffs, dotted_datetime_date, italian_text_date,
                                   normalize_city, nth_line, strip_honorifics, strip_timestamps)
from qalyze.operators.quality import drop_missing_required

SITE_COLUMNS = ("url", "fetched_at", "question_date", "question", "answer_date", "answer", "doctor", "job",
                "specialization", "location")
CORPUS_COLUMNS = ("url", "site", "fetched_at", "question_date", "question", "answer_date", "answer", "doctor",
                  "job", "specialization", "location")

SIGNED_SITE = "askdoc"
PROFILE_SITE = "trovamedico"
DATED_SITE = "clinicaperta"



def _null(kind: str) -> F.Column:
    return F.lit(None).cast(kind)


def _signed_columns() -> dict[str, F.Column]:
    """Output columns of the signed-answer layout; needs helper columns ``_title``, ``_location``."""
    text, title, location = F.col("answer_raw"), F.col("_title"), F.col("_location")
    return {
        "question_date": italian_text_date(F.col("date_raw")),
        "question": nth_line(F.col("question_raw"), 6),
        "answer_date": answer_date(text),
        "answer": answer_body(text, title, location),
        "doctor": answer_doctor(text, title),
        "job": answer_job(text, title),
        "specialization": answer_specialization(text),
        "location": location,
    }


def _profile_columns() -> dict[str, F.Column]:
    """Output columns of the profile layout: separate doctor, specialization and city fields."""
    return {
        "question_date": _null("date"),
        "question": collapse_ws(F.col("question_raw")),
        "answer_date": _null("date"),
        "answer": collapse_ws(cut_signoffs(F.col("answer_raw"))),
        "doctor": strip_honorifics(F.col("doctor_raw")),
        "job": _null("string"),
        "specialization": F.col("specialization_raw"),
        "location": F.col("location_raw"),
    }


def _dated_columns() -> dict[str, F.Column]:
    """Output columns of the dated layout: the question carries its own timestamp."""
    return {
        "question_date": dotted_datetime_date(F.col("date_raw")),
        "question": collapse_ws(strip_timestamps(F.col("question_raw"))),
        "answer_date": _null("date"),
        "answer": collapse_ws(cut_signoffs(F.col("answer_raw"))),
        "doctor": strip_honorifics(F.col("doctor_raw")),
        "job": _null("string"),
        "specialization": F.col("specialization_raw"),
        "location": _null("string"),
    }


LAYOUTS = {
    SIGNED_SITE: _signed_columns,
    PROFILE_SITE: _profile_columns,
    DATED_SITE: _dated_columns,
}

_FIELDS = SITE_COLUMNS[2:]


def _with_signed_helpers(scrapes: DataFrame, only_when: F.Column | None = None) -> DataFrame:
    """Add the title and location of signed answers (computed once, reused by several fields)."""
    title = answer_title(F.col("answer_raw"))
    location = answer_location(F.col("answer_raw"))
    if only_when is not None:
        title, location = F.when(only_when, title), F.when(only_when, location)
    return scrapes.withColumn("_title", title).withColumn("_location", location)


def structure_site(scrapes: DataFrame, site: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one site, structured by that site's layout."""
    rows = scrapes.filter(F.col("site") == site)
    if site == SIGNED_SITE:
        rows = _with_signed_helpers(rows)
    columns = LAYOUTS[site]()
    return rows.select(*keep, "url", "fetched_at", *[columns[c].alias(c) for c in _FIELDS])


def structure_all_sites(scrapes: DataFrame, keep: tuple[str, ...] = ("site",)) -> DataFrame:
    """Rows of every known site, each structured by its own layout; other sites are left out.

    One scan and one projection: every output column picks its site's expression with
    ``CASE WHEN site = ...``, so the input is read once whatever the number of layouts.
    """
    site = F.col("site")
    rows = _with_signed_helpers(scrapes.filter(site.isin(list(LAYOUTS))), only_when=site == SIGNED_SITE)
    per_site = {name: build() for name, build in LAYOUTS.items()}

    def choose(column: str) -> F.Column:
        out = None
        for name, columns in per_site.items():
            out = (F.when(site == name, columns[column]) if out is None
                   else out.when(site == name, columns[column]))
        return out

    return rows.select(*keep, "url", "fetched_at", *[choose(c).alias(c) for c in _FIELDS])


def finish_corpus(structured: DataFrame, before: Observation | None = None,
                  after: Observation | None = None) -> DataFrame:
    """Drop rows missing a question or an answer and normalize locations.

    When observations are given, the numbers of missing questions and answers are recorded
    before and after the drop during whatever action consumes the result.
    """
    def counts(df):
        return (F.count(F.lit(1)).alias("rows"),
                F.count_if(F.coalesce(F.col("question") == "", F.lit(True))).alias("missing_question"),
                F.count_if(F.coalesce(F.col("answer") == "", F.lit(True))).alias("missing_answer"))

    df = structured.observe(before, *counts(structured)) if before is not None else structured
    df = drop_missing_required(df, ("question", "answer"))
    if after is not None:
        df = df.observe(after, *counts(df))
    return df.withColumn("location", normalize_city(F.col("location"))).select(*CORPUS_COLUMNS)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str | list[str] = "url") -> DataFrame:
    """Merge a batch of fetched records into the current state: per key, the latest fetch wins.

    The winner is the row with the greatest ``fetched_at``, then the greatest ``answer_raw``
    (NULL lowest). The reduction is associative, commutative and idempotent, so the state does
    not depend on batch order or size and merging a batch twice changes nothing. It runs as a
    partial plus final ``max_by`` aggregate, so a url fetched very often is reduced inside each
    task before the shuffle.
    """
    rows = batch if current is None else current.unionByName(batch)
    cols = rows.columns
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "answer_raw")).alias("_latest"))
            .select("_latest.*"))


def versions_over_time(scrapes: DataFrame) -> DataFrame:
    """Every version of every page with the time it was current: ``valid_from`` until before ``valid_until``.

    Both are microseconds since 1970; the latest version has no end. Of records of one url and time, the one that
    :func:`merge_latest` would keep counts.
    """
    kept = merge_latest(None, scrapes, ["url", "fetched_at"])
    following = F.lead("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at"))
    return kept.select("*", F.unix_micros("fetched_at").alias("valid_from"),
                       F.coalesce(F.unix_micros(following), F.lit(2**63 - 1)).alias("valid_until"))


def compare_fetches(scraped: DataFrame, archived: DataFrame) -> DataFrame:
    """Structure two tables of raw records and say where they disagree: (url, fetched_at, status, fields).

    Fetches are matched by url and time; copies count once. ``status`` is ``no_page`` if only ``scraped``
    has the fetch, ``no_record`` if only ``archived`` has it, else ``differs`` or ``same``. ``fields`` names
    the columns that differ, apart from white space.
    """
    key = ["url", "fetched_at"]
    texts = ("question", "answer", "doctor", "job", "specialization", "location")
    compared = sorted((*texts, "question_date", "answer_date"))

    def structured(records: DataFrame, side: str) -> DataFrame:
        rows = structure_all_sites(records).withColumn("location", normalize_city(F.col("location"))).dropDuplicates(key)
        columns = [(collapse_ws(F.col(c)) if c in texts else F.col(c)).alias(c) for c in compared]
        return rows.select(*key, F.struct(*columns).alias(side))

    both = structured(scraped, "scraped").join(structured(archived, "archived"), key, "full")
    fields = F.array_compact(F.array(*[
        F.when(~F.col(f"scraped.{c}").eqNullSafe(F.col(f"archived.{c}")), F.lit(c)) for c in compared]))
    matched = F.col("scraped").isNotNull() & F.col("archived").isNotNull()
    fields = F.when(matched, fields).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("archived").isNull(), "no_page").when(F.col("scraped").isNull(), "no_record")
              .when(F.size(fields) > 0, "differs").otherwise("same"))
    return both.select(*key, status.alias("status"), fields.alias("fields"))
