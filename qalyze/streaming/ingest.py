"""Continuous structuring of scraped records into the corpus.

Scraped-record files arriving in a folder are read as a stream with the declared schema. Each
micro-batch is structured by its site's layout, cleaned and appended to the corpus through the
Parquet file sink. The sink and the checkpoint together make every record land exactly once:
progress (which files were read, which batches were committed) is recorded in the checkpoint
folder, a restart resumes from it, and readers of the sink only see committed batches.
Records of unknown sites are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalyze.operators import scrapes as ops
from qalyze.session import assert_progress_kept, table_path
from qalyze.sources.tables import SCRAPED_ANSWERS, stream_table


def scraped_records_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the scraped-record Parquet files of ``folder``."""
    reader = spark.readStream.schema(SCRAPED_ANSWERS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def corpus_stream(records: DataFrame) -> DataFrame:
    """Stateless per-batch transform: structure by site layout, drop incomplete pairs, normalize."""
    return ops.finish_corpus(ops.structure_all_sites(records, keep=("site",)))


def start_ingest(records: DataFrame, corpus_path: str, checkpoint_path: str, available_now: bool = True):
    """Start appending structured rows to ``corpus_path``; returns the StreamingQuery."""
    assert_progress_kept(records.sparkSession, corpus_path, checkpoint_path)
    writer = (corpus_stream(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(corpus_path)


def scraped_answers_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the ``scraped_answers`` files of ``tables_dir`` as a stream until caught up; returns
    the corpus as read back from the sink. Progress is kept beside the sink, not in scratch space."""
    corpus_path = table_path(spark, "corpus_stream", tables_dir)
    checkpoint_path = f"{corpus_path}_progress"
    query = start_ingest(stream_table(spark, tables_dir, "scraped_answers"), corpus_path, checkpoint_path)
    query.awaitTermination()
    return spark.read.parquet(corpus_path).select(*ops.CORPUS_COLUMNS)
