"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from qalyze.operators import retrieval
from qalyze.plans import retrieval as retrieval_jobs
from qalyze.plans import scrapes as scrape_jobs
from qalyze.sources.tables import SCHEMAS, SCRAPED_ANSWERS, read_table
from qalyze.streaming import ingest, monitor
from qalyze.streaming import retrieval as stream_retrieval
from tests.oracle import rows_of_spark, rows_of_sql


def test_ingest_resumes_after_restart_without_duplicates(spark, odd, scratch_dir):
    scrapes = read_table(spark, odd, "scraped_answers")
    arrivals = f"{scratch_dir}/arrivals"
    corpus_path, checkpoint = f"{scratch_dir}/corpus", f"{scratch_dir}/ck"
    early = scrapes.filter(F.col("site") != "clinicaperta")
    late = scrapes.filter(F.col("site") == "clinicaperta")
    early.write.parquet(f"{arrivals}/part=1")
    stream = ingest.scraped_records_stream(spark, arrivals, max_files_per_trigger=1)
    ingest.start_ingest(stream, corpus_path, checkpoint).awaitTermination()
    first = spark.read.parquet(corpus_path).count()
    late.write.parquet(f"{arrivals}/part=2")
    ingest.start_ingest(ingest.scraped_records_stream(spark, arrivals), corpus_path, checkpoint).awaitTermination()
    ingest.start_ingest(ingest.scraped_records_stream(spark, arrivals), corpus_path, checkpoint).awaitTermination()
    got = spark.read.parquet(corpus_path).select(*scrape_jobs.ops.CORPUS_COLUMNS)
    assert first < got.count()
    assert rows_of_spark(got) == rows_of_sql(odd, scrape_jobs.CORPUS_BUILD_FROM_SCRAPES_SQL)


def test_unknown_sites_are_skipped(spark, scratch_dir):
    # A made-up record of a site no layout knows.
    rows = [("https://x.example/q/1", "altro", "t", None, "q", None, "a", None, None, None)]
    spark.createDataFrame(rows, "url string, site string, topic string, fetched_at timestamp, question_raw string, "
                                "date_raw string, answer_raw string, doctor_raw string, specialization_raw string, "
                                "location_raw string").select(*SCRAPED_ANSWERS.fieldNames()) \
        .write.parquet(f"{scratch_dir}/in")
    ingest.start_ingest(ingest.scraped_records_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out",
                        f"{scratch_dir}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 0


def test_question_stream_equals_batch_search_across_restarts(spark, odd, scratch_dir):
    questions = read_table(spark, odd, "user_questions")
    arrivals, out, ck = f"{scratch_dir}/questions", f"{scratch_dir}/hits", f"{scratch_dir}/ck"
    index = retrieval.build_index(read_table(spark, odd, "qa_records"))
    questions.filter(F.col("question_id") % 2 == 0).write.parquet(f"{arrivals}/part=a")
    reader = spark.readStream.schema(questions.schema)
    stream_retrieval.start_retrieval(reader.parquet(arrivals), index, out, ck).awaitTermination()
    questions.filter(F.col("question_id") % 2 == 1).write.parquet(f"{arrivals}/part=b")
    stream_retrieval.start_retrieval(reader.parquet(arrivals), index, out, ck).awaitTermination()
    stream_retrieval.start_retrieval(reader.parquet(arrivals), index, out, ck).awaitTermination()
    got = spark.read.parquet(out).select("question_id", "rank", "url", "score")
    assert rows_of_spark(got) == rows_of_sql(odd, retrieval_jobs.BATCH_VECTOR_SEARCH_SQL)


def _scraped_folder(spark, tables_dir):
    """Three made-up records, in a table that is a folder of two files."""
    at = datetime(2024, 5, 1, 10, 30)
    rows = [(f"https://x.example/q/{i}", "clinicaperta", "t", at, f"0{i}.05.2024 08:00 Domanda {i}?", None, f"Risposta {i}.", "Anna Rossi", None, None)
            for i in (1, 2, 3)]
    spark.createDataFrame(rows, SCRAPED_ANSWERS).repartition(2).write.parquet(f"{tables_dir}/scraped_answers.parquet")


def test_monitor_counts_a_table_of_several_files(spark, scratch_dir):
    _scraped_folder(spark, scratch_dir)
    assert [(r.site, r.records, r.incomplete) for r in monitor.scrape_monitor_stream(spark, scratch_dir).collect()] == [("clinicaperta", 3, 0)]


def test_ingest_takes_a_table_of_several_files(spark, scratch_dir):
    _scraped_folder(spark, scratch_dir)
    got = ingest.scraped_answers_stream_ingest(spark, scratch_dir)
    assert got.count() == 3
    assert rows_of_spark(got) == rows_of_spark(scrape_jobs.corpus_build_from_scrapes(spark, scratch_dir))


def test_question_stream_takes_a_table_of_several_files(spark, scratch_dir):
    vectors = [[1.0] * 63 + [float(i)] for i in range(4)]  # made up
    questions = [(i, datetime(2024, 5, 1), "q", "t", v) for i, v in enumerate(vectors)]
    answers = [(f"https://x.example/{i}", None, "q", None, "a", None, None, None, None, v) for i, v in enumerate(vectors)]
    for name, rows in (("user_questions", questions), ("qa_records", answers)):
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = stream_retrieval.user_questions_stream_retrieval(spark, scratch_dir)
    assert got.count() == 16
    assert rows_of_spark(got) == rows_of_spark(retrieval_jobs.batch_vector_search(spark, scratch_dir))
