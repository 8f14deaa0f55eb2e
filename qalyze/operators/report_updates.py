"""Reports kept current from new rows alone.

Every delivery of corpus rows is reduced to partial results: counts per group, and the distinct doctors of each location.
They are saved under the delivery's name. The reports are sums over all saved partial results, so earlier rows are never
read again, and a delivery processed twice replaces its own share instead of counting double.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.operators import corpus
from qalyze.sources.files import overwrite_parquet

_PARTS = "report string, name string, member string, n long"


def partial_results(rows: DataFrame) -> DataFrame:
    """What ``rows`` add to the reports: (report, name, member, n). Members are counted once, whatever delivery they come in."""
    def counts(report: str, table: DataFrame, name: Column, value: str) -> DataFrame:
        return table.select(F.lit(report).alias("report"), name.alias("name"), F.lit(None).cast("string").alias("member"),
                            F.col(value).alias("n"))

    doctors = rows.where("location IS NOT NULL").select("location", "doctor").distinct().select(
        F.lit("qa_doctors_by_location").alias("report"), F.col("location").alias("name"), F.col("doctor").alias("member"),
        F.lit(None).cast("long").alias("n"))
    return (doctors
            .union(counts("qa_by_platform", corpus.qa_by_platform(rows), F.col("platform"), "answers"))
            .union(counts("qa_by_location", corpus.qa_by_location(rows), F.col("location"), "answers"))
            .union(counts("qa_by_specialization", corpus.qa_by_specialization(rows), F.col("raw_label"), "answers"))
            .union(counts("qa_by_month", corpus.qa_by_month(rows), F.concat_ws("-", "year", "month"), "questions")))


def apply_delivery(rows: DataFrame, delivery: str, path: str) -> DataFrame:
    """Update the reports at ``path`` with the corpus rows of one delivery and return them: (report, name, value).

    ``delivery`` names the delivery, such as its file or date, in letters, digits, ``.``, ``_`` and ``-``.
    """
    if not re.fullmatch(r"\w[\w.-]*", delivery):
        raise ValueError(f"not a name for a delivery: {delivery!r}")
    path = path.rstrip("/")
    overwrite_parquet(partial_results(rows).coalesce(8), f"{path}_parts/delivery={delivery}")
    return overwrite_parquet(current_reports(rows.sparkSession, path), path, partitions=1)


def current_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports as the sum of all saved partial results."""
    parts = spark.read.schema(_PARTS).parquet(f"{path.rstrip('/')}_parts")
    groups = parts.groupBy("report", "name", "member").agg(F.sum("n").alias("n"))
    return groups.groupBy("report", "name").agg(F.coalesce(F.sum("n"), F.count("member")).alias("value"))
