"""Live counts of scraped records by site and hour.

Records are told apart by url and fetch time, in any order and however late they arrive, so Spark's state keeps the key
of every record. Sessions built by :func:`qalyze.session.build_session` hold that state in RocksDB, outside the memory
of the executors.

Each micro-batch publishes the new totals of the hours it changed in a folder of its own. The latest totals of an hour
count. A batch repeated after a failure writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.operators.scrapes import structure_all_sites
from qalyze.session import assert_progress_kept, assert_replaceable, table_path
from qalyze.sources.tables import stream_table

_COUNTS = "site string, hour timestamp, records long, incomplete long, batch_id long"


def hourly_counts(records: DataFrame) -> DataFrame:
    """Distinct records per known site and UTC hour, and those without a question or an answer."""
    rows = structure_all_sites(records, keep=("site",))
    is_missing = F.coalesce(F.col("question") == "", F.lit(True)) | F.coalesce(F.col("answer") == "", F.lit(True))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    rows = rows.select("site", "url", "fetched_at", hour.alias("hour"), is_missing.alias("is_missing"))
    return rows.dropDuplicates(["url", "fetched_at"]).groupBy("site", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_missing").alias("incomplete"))


def start_monitor(records: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True):
    """Start publishing counts of the stream ``records``; returns the StreamingQuery."""
    assert_progress_kept(records.sparkSession, output_path, checkpoint_path)

    def publish(changed: DataFrame, batch_id: int) -> None:
        folder = f"{output_path}/batch_id={batch_id}"
        assert_replaceable(changed.sparkSession, folder)
        changed.coalesce(1).write.mode("overwrite").parquet(folder)

    writer = hourly_counts(records).writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest published totals: (site, hour, records, incomplete)."""
    latest = F.max_by(F.struct("records", "incomplete"), "batch_id").alias("latest")
    return spark.read.schema(_COUNTS).parquet(output_path).groupBy("site", "hour").agg(latest).select("site", "hour", "latest.*")


def scrape_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the ``scraped_answers`` files of ``tables_dir`` as a stream until caught up; returns the published counts."""
    output_path = table_path(spark, "scrape_monitor", tables_dir)
    records = stream_table(spark, tables_dir, "scraped_answers")
    start_monitor(records, output_path, f"{output_path}_progress").awaitTermination()
    return published_counts(spark, output_path)
