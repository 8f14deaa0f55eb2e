"""Scraped-record jobs against their reference SQL, plus the merge laws of the latest-fetch table."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from qalyze.operators.embedding import WordCountEncoder
from qalyze.operators.scrapes import compare_fetches, merge_latest
from qalyze.plans import scrapes as jobs
from qalyze.sources.tables import SCRAPED_ANSWERS, read_table
from tests.oracle import assert_matches_sql, rows_of_spark

NAMES = ["answer_cut_signoffs", "question_collapse_whitespace", "question_strip_timestamps",
         "doctor_strip_honorifics", "text_dates_standardize", "numeric_dates_standardize", "location_normalize",
         "specialization_labels_clean", "answer_metadata_extract", "answer_body_extract", "qa_from_signed_answers",
         "qa_from_profile_answers", "qa_from_dated_answers", "corpus_build_from_scrapes", "scrape_latest_upsert"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, tables_dir), tables_dir, getattr(jobs, name.upper() + "_SQL"))


def test_corpus_build_counts_and_exports(spark, sf001, scratch_dir):
    scrapes = read_table(spark, sf001, "scraped_answers")
    corpus, counts = jobs.build_corpus_from_scrapes(scrapes, f"{scratch_dir}/corpus", f"{scratch_dir}/stage",
                                                    f"{scratch_dir}/csv")
    n = corpus.count()
    assert counts["after"]["rows"] == n
    assert counts["after"]["missing_question"] == 0 and counts["after"]["missing_answer"] == 0
    assert counts["before"]["rows"] >= n
    exported = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .csv(f"{scratch_dir}/csv")
    assert exported.count() == counts["before"]["rows"]
    assert {"site", "topic"} <= set(exported.columns)
    again, _ = jobs.build_corpus_from_scrapes(scrapes, f"{scratch_dir}/corpus", f"{scratch_dir}/stage")
    assert again.count() == n


def test_latest_merge_ignores_batch_order_and_repeats(spark, odd, scratch_dir):
    scrapes = read_table(spark, odd, "scraped_answers")
    parts = scrapes.randomSplit([0.3, 0.3, 0.4], seed=7)
    forward = None
    for p in parts:
        forward = merge_latest(forward, p)
    backward = None
    for p in reversed(parts + [parts[0]]):
        backward = merge_latest(backward, p)
    whole = merge_latest(None, scrapes)
    assert rows_of_spark(forward) == rows_of_spark(whole) == rows_of_spark(backward)


def test_upsert_rerun_leaves_target_unchanged(spark, odd, scratch_dir):
    scrapes = read_table(spark, odd, "scraped_answers")
    target = f"{scratch_dir}/latest"
    early, late = scrapes.filter(F.dayofmonth("fetched_at") < 15), scrapes.filter(F.dayofmonth("fetched_at") >= 15)
    cols = SCRAPED_ANSWERS.fieldNames()
    jobs.upsert_latest(late, target, buckets=8)
    jobs.upsert_latest(early, target, buckets=8)
    first = rows_of_spark(spark.read.parquet(target).select(*cols))
    again = jobs.upsert_latest(early, target, buckets=8)
    assert rows_of_spark(again) == first
    assert_matches_sql(again, odd, jobs.SCRAPE_LATEST_UPSERT_SQL)
    one_url = early.select("url").limit(1)
    touched = jobs.upsert_latest(scrapes.join(one_url, "url"), target, buckets=8)
    assert rows_of_spark(touched) == first


def test_merged_buckets_get_few_files(spark, sf001, scratch_dir):
    scrapes = read_table(spark, sf001, "scraped_answers").repartition(16)
    table = jobs.upsert_latest(scrapes, f"{scratch_dir}/latest", buckets=4)
    assert len(table.inputFiles()) <= 8


def test_merge_keeps_the_bucket_count_of_the_table(spark, odd, scratch_dir):
    scrapes = read_table(spark, odd, "scraped_answers")
    target = f"{scratch_dir}/latest"
    first = rows_of_spark(jobs.upsert_latest(scrapes, target, buckets=8))
    again = jobs.upsert_latest(scrapes.limit(3), target, buckets=64)
    assert rows_of_spark(again) == first


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_served_corpus_holds_current_versions(spark, request, scratch_dir, which):
    tables_dir = request.getfixturevalue(which)
    jobs.served_corpus_refresh(spark, tables_dir, target=f"{scratch_dir}/served")
    served = jobs.served_corpus_refresh(spark, tables_dir, target=f"{scratch_dir}/served")
    current = jobs.CORPUS_BUILD_FROM_SCRAPES_SQL.replace("FROM scraped_answers", f"FROM ({jobs.SCRAPE_LATEST_UPSERT_SQL})")
    assert_matches_sql(served.drop("embedding"), tables_dir, f"SELECT * EXCLUDE (site, fetched_at) FROM ({current})")
    for row in served.limit(50).collect():
        vector = WordCountEncoder()([row.answer])[0]
        assert row.embedding == (vector.tolist() if vector.any() else [])


def test_archive_audit_on_made_up_fetches(spark):
    # Records made up for the test.
    kind = ("url string, site string, fetched_at timestamp, question_raw string, date_raw string, answer_raw string, "
            "doctor_raw string, specialization_raw string, location_raw string")
    day = datetime.datetime(2024, 5, 1)

    def record(url, answer, doctor="Dott. Rossi"):
        return url, "trovamedico", day, "Che fare?", None, answer, doctor, "Cardiologia", None

    scraped = spark.createDataFrame([record("a", "Riposi  molto"), record("a", "Riposi  molto"), record("b", "Beva"), record("c", "Dorma")], kind)
    archived = spark.createDataFrame([record("a", "Riposi molto"), record("b", "Corra", None), record("d", "Mangi")], kind)
    found = {r.url: (r.status, r.fields) for r in compare_fetches(scraped, archived).collect()}
    assert found == {"a": ("same", []), "b": ("differs", ["answer", "doctor"]), "c": ("no_page", []), "d": ("no_record", [])}


def test_archive_audit_covers_every_fetch_once(spark, sf0001):
    rows = jobs.scrape_archive_audit(spark, sf0001).collect()
    fetches = read_table(spark, sf0001, "scraped_answers").select("url", "fetched_at").union(
        read_table(spark, sf0001, "archived_pages").select("url", "fetched_at")).distinct().count()
    assert len(rows) == len({(r.url, r.fetched_at) for r in rows}) == fetches
    same = sum(r.status == "same" for r in rows)
    assert same > 0.8 * len(rows), [(r.status, r.fields) for r in rows if r.status != "same"][:20]
