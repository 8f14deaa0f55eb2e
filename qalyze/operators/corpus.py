"""Analytics over the served Q&A corpus (``qa_records``).

Specializations may list several items joined by ``', '``; the item-level reports explode the
list first. Labels are cleaned by deleting '.', ',' and ')' and stripping white space.
All reports are hash aggregates with map-side partial aggregation; set-valued outputs are
deduplicated before they are collected, so each collected array is bounded by the number of
distinct values of its group, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.functions.text import clean_label, collapse_ws, split_items
from qalyze.functions.urls import PLATFORM_RULES, platform_of

ITEM_SEPARATOR = ", "


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _items(qa: DataFrame, *keep: str) -> DataFrame:
    """One row per raw specialization item (``raw_label``) with the ``keep`` columns."""
    return qa.select(*keep, F.explode(split_items(F.col("specialization"), ITEM_SEPARATOR)).alias("raw_label"))


def qa_by_platform(qa: DataFrame, rules=PLATFORM_RULES) -> DataFrame:
    """Answers per source site, classified from the url."""
    return qa.select(platform_of(F.col("url"), rules).alias("platform")).groupBy("platform").agg(_count("answers"))


def qa_by_location(qa: DataFrame) -> DataFrame:
    """Answers (rows, not doctors) per non-NULL location."""
    return qa.filter(F.col("location").isNotNull()).groupBy("location").agg(_count("answers"))


def qa_doctors_by_location(qa: DataFrame) -> DataFrame:
    """Distinct non-NULL doctors per non-NULL location (0 when none)."""
    pairs = qa.filter(F.col("location").isNotNull()).select("location", "doctor").distinct()
    return pairs.groupBy("location").agg(F.count("doctor").alias("doctors"))


def qa_by_specialization(qa: DataFrame, clean_first: bool = False) -> DataFrame:
    """Answers per raw specialization item; the label is cleaned after counting, so two raw
    items may share a label. With ``clean_first`` items are cleaned before counting and the
    result has one row per label (``raw_label`` is then the label itself)."""
    items = _items(qa.filter(F.col("specialization").isNotNull()))
    if clean_first:
        items = items.select(clean_label(F.col("raw_label")).alias("raw_label"))
    counts = items.groupBy("raw_label").agg(_count("answers"))
    return counts.select("raw_label", clean_label(F.col("raw_label")).alias("label"), "answers")


def doctor_directory(qa: DataFrame, clean_first: bool = False) -> DataFrame:
    """Per raw specialization item: its cleaned label and the sorted set of (doctor, location).
    With ``clean_first`` items are cleaned before grouping (one row per label)."""
    items = _items(qa.filter(F.col("doctor").isNotNull() & F.col("specialization").isNotNull()),
                   "doctor", "location")
    if clean_first:
        items = items.select("doctor", "location", clean_label(F.col("raw_label")).alias("raw_label"))
    pairs = items.distinct()
    return (pairs.groupBy("raw_label")
            .agg(F.sort_array(F.collect_list(F.struct("doctor", "location"))).alias("doctors"))
            .select("raw_label", clean_label(F.col("raw_label")).alias("label"), "doctors"))


def specialization_options(qa: DataFrame) -> DataFrame:
    """Distinct cleaned labels of rows with doctor and specialization ('' kept)."""
    items = _items(qa.filter(F.col("doctor").isNotNull() & F.col("specialization").isNotNull()))
    return items.select(clean_label(F.col("raw_label")).alias("label")).distinct()


def doctors_for_specialization(qa: DataFrame, label: str = "Cardiologia") -> DataFrame:
    """Distinct (doctor, location) of rows having an item whose cleaned form equals ``label``."""
    has_label = F.exists(split_items(F.col("specialization"), ITEM_SEPARATOR), lambda x: clean_label(x) == label)
    return (qa.filter(F.col("doctor").isNotNull() & F.col("specialization").isNotNull() & has_label)
            .select("doctor", "location").distinct())


def distinct_specializations(qa: DataFrame) -> DataFrame:
    """Distinct non-NULL specialization strings as stored."""
    return qa.filter(F.col("specialization").isNotNull()).select("specialization").distinct()


def qa_by_month(qa: DataFrame) -> DataFrame:
    """Dated questions per (year, month), both as zero-padded strings."""
    return (qa.filter(F.col("question_date").isNotNull())
            .groupBy(F.date_format("question_date", "yyyy").alias("year"),
                     F.date_format("question_date", "MM").alias("month"))
            .agg(_count("questions")))


def qa_months_of_year(qa: DataFrame, year: int = 2022) -> DataFrame:
    """``qa_by_month`` restricted to one calendar year, as a date range the scan can use."""
    in_year = F.col("question_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                             F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    return qa_by_month(qa.filter(in_year))


def qa_date_range(qa: DataFrame) -> DataFrame:
    """Earliest and latest question date among rows with both dates (NULLs when none)."""
    return (qa.filter(F.col("question_date").isNotNull() & F.col("answer_date").isNotNull())
            .agg(F.min("question_date").alias("min_question_date"), F.max("question_date").alias("max_question_date")))


def doctor_search_by_specialization(qa: DataFrame, pattern: str = "psicolog") -> DataFrame:
    """Rows whose specialization matches ``pattern`` ignoring case (Unicode folding)."""
    return (qa.filter(F.col("doctor").isNotNull() & F.col("location").isNotNull()
                      & F.col("specialization").isNotNull() & F.col("specialization").rlike("(?iu)" + pattern))
            .select("specialization", "doctor", "location"))


def question_norm(col):
    """Question text with white-space runs collapsed, trimmed and lower-cased."""
    return F.lower(collapse_ws(col))


def duplicate_questions(qa: DataFrame) -> DataFrame:
    """Normalized questions posted on at least two distinct urls, with the sorted urls."""
    pairs = (qa.filter(F.col("question").isNotNull())
             .select(question_norm(F.col("question")).alias("question_norm"), "url")
             .filter(F.col("question_norm") != "")
             .distinct())
    return (pairs.groupBy("question_norm")
            .agg(F.count("url").alias("n_urls"), F.sort_array(F.collect_list("url")).alias("urls"))
            .filter(F.col("n_urls") >= 2))


def answer_latency_by_month(qa: DataFrame) -> DataFrame:
    """Per month of the question: answers, mean and maximum days from question to answer."""
    dated = (qa.filter(F.col("question_date").isNotNull() & F.col("answer_date").isNotNull())
             .select(F.date_format("question_date", "yyyy-MM").alias("month"),
                     F.datediff("answer_date", "question_date").alias("days")))
    return dated.groupBy("month").agg(_count("answers"), F.avg("days").alias("avg_days"),
                                      F.max("days").alias("max_days"))


def doctor_activity_profile(qa: DataFrame, rules=PLATFORM_RULES) -> DataFrame:
    """One row per doctor: answers, distinct specializations and places, active period, sites."""
    return (qa.filter(F.col("doctor").isNotNull())
            .groupBy("doctor")
            .agg(_count("answers"),
                 F.count_distinct("specialization").alias("specializations"),
                 F.count_distinct("location").alias("locations"),
                 F.min("question_date").alias("first_question_date"),
                 F.max("question_date").alias("last_question_date"),
                 F.sort_array(F.collect_set(platform_of(F.col("url"), rules))).alias("platforms")))


def _clean_items(qa: DataFrame, *keep: str) -> DataFrame:
    items = _items(qa, *keep)
    return items.select(*keep, clean_label(F.col("raw_label")).alias("label")).filter(F.col("label") != "")


def specialization_city_counts(qa: DataFrame) -> DataFrame:
    """Answers per (cleaned label, location); empty labels dropped."""
    rows = qa.filter(F.col("specialization").isNotNull() & F.col("location").isNotNull())
    return _clean_items(rows, "location").groupBy("label", "location").agg(_count("answers"))


def specialization_trend_by_year(qa: DataFrame) -> DataFrame:
    """Answers per (cleaned specialization label, question year); empty labels dropped."""
    rows = qa.filter(F.col("specialization").isNotNull() & F.col("question_date").isNotNull())
    items = _clean_items(rows.withColumn("year", F.date_format("question_date", "yyyy")), "year")
    return items.groupBy("label", "year").agg(_count("answers"))


def platform_month_counts(qa: DataFrame, rules=PLATFORM_RULES) -> DataFrame:
    """Dated questions per (site, yyyy-MM)."""
    return (qa.filter(F.col("question_date").isNotNull())
            .groupBy(platform_of(F.col("url"), rules).alias("platform"),
                     F.date_format("question_date", "yyyy-MM").alias("month"))
            .agg(_count("questions")))


def approx_doctors_by_specialization(qa: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct doctors per cleaned label (HyperLogLog++, relative error ``rsd``).

    The sketch is merged across tasks, so the cost does not depend on how many doctors a label
    has and no per-label doctor set is ever materialized.
    """
    rows = qa.filter(F.col("doctor").isNotNull() & F.col("specialization").isNotNull())
    return (_clean_items(rows, "doctor").groupBy("label")
            .agg(F.approx_count_distinct("doctor", rsd).alias("doctors_estimate")))

