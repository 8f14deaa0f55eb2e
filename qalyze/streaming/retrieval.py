"""Continuous retrieval for asked questions.

Question files are read as a stream; every micro-batch is searched against a fixed corpus index
(built once when the job starts) and its hits are written to ``<output>/batch_id=<n>``,
replacing that folder. A batch replayed after a failure therefore rewrites the same folder
instead of adding rows, and all hits of a question are written in the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalyze.operators import retrieval
from qalyze.plans.retrieval import search_index
from qalyze.session import assert_progress_kept, assert_replaceable, table_path
from qalyze.sources.tables import stream_table


def start_retrieval(questions: DataFrame, index: retrieval.CellIndex, output_path: str, checkpoint_path: str,
                    k: int = 10, available_now: bool = True):
    """Start writing the top-k hits of every arriving question; returns the StreamingQuery."""

    assert_progress_kept(questions.sparkSession, output_path, checkpoint_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hits = retrieval.search(index, batch, k=k, exact=True)
        folder = f"{output_path}/batch_id={batch_id}"
        assert_replaceable(batch.sparkSession, folder)
        hits.write.mode("overwrite").parquet(folder)

    writer = questions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def user_questions_stream_retrieval(spark: SparkSession, tables_dir: str, k: int = 10, index_path: str | None = None
                                    ) -> DataFrame:
    """Search every ``user_questions`` row as it arrives; returns all hits written so far.

    Progress is kept beside the hits, not in scratch space. ``index_path`` names a saved index to search."""
    output_path = table_path(spark, "question_hits_stream", tables_dir)
    checkpoint_path = f"{output_path}_progress"
    index = search_index(spark, tables_dir, index_path)
    start_retrieval(stream_table(spark, tables_dir, "user_questions"), index, output_path, checkpoint_path, k).awaitTermination()
    return spark.read.parquet(output_path).select("question_id", "rank", "url", "score")
