"""Corpus analytics against their reference SQL, plus laws the reports must satisfy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qalyze.operators import corpus as ops
from qalyze.operators import geo
from qalyze.plans import corpus as jobs
from tests.oracle import assert_matches_sql, rows_of_spark

NAMES = sorted(n[:-4].lower() for n in dir(jobs) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, tables_dir), tables_dir, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_doctor_counts_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    qa = spark.read.parquet(f"{tables_dir}/qa_records.parquet")
    rows = qa.filter(F.col("doctor").isNotNull() & F.col("specialization").isNotNull())
    exact = {r.label: r.n for r in ops._clean_items(rows, "doctor").groupBy("label")
             .agg(F.countDistinct("doctor").alias("n")).collect()}
    approx = {r.label: r.doctors_estimate for r in jobs.approx_doctors_by_specialization(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for label, n in exact.items():
        allowed = 1 if n < 20 else round(0.05 * n)
        assert abs(approx[label] - n) <= allowed, (label, n, approx[label])


def test_months_of_year_equals_month_report(spark, sf001):
    whole = [r for r in rows_of_spark(jobs.qa_by_month(spark, sf001)) if r[0] == "2022"]
    assert rows_of_spark(jobs.qa_months_of_year(spark, sf001, 2022)) == whole


def test_platform_months_sum_to_month_report(spark, sf001):
    per_site = (jobs.platform_month_counts(spark, sf001).groupBy("month")
                .agg(F.sum("questions").alias("q")).select("month", "q"))
    months = jobs.qa_by_month(spark, sf001).select(F.concat_ws("-", "year", "month").alias("month"), "questions")
    assert rows_of_spark(per_site) == rows_of_spark(months)


def test_rules_pick_first_match_and_null_url(spark):
    qa = spark.createDataFrame([("https://x.example/trovamedico/askdoc",), (None,), ("https://other.example",)],
                               "url string")
    got = {r.platform: r.answers for r in ops.qa_by_platform(qa).collect()}
    assert got == {"AskDoc": 1, "Altri": 2}


def test_location_counts_rows_not_doctors(spark):
    qa = spark.createDataFrame([("Ada", "roma"), ("Ada", "roma"), ("Ada", "roma"), (None, "roma")],
                               "doctor string, location string")
    assert ops.qa_by_location(qa).collect()[0].answers == 4
    assert ops.qa_doctors_by_location(qa).collect()[0].doctors == 1


def test_top_city_points_bounds_and_unknown_city(spark):
    qa = spark.createDataFrame([("atlantide",), ("roma",), ("roma",)], "location string")
    gaz = spark.createDataFrame([("roma", 2, 1.0, 1.0), ("roma", 1, 41.9, 12.5)],
                                "city string, rank int, latitude double, longitude double")
    rows = geo.top_city_points(qa, gaz, k=5).collect()
    assert [(r.location, r.answers, r.latitude, r.label) for r in rows] == [
        ("roma", 2, 41.9, "roma: 2 medici"), ("atlantide", 1, None, "atlantide: 1 medici")]
    with pytest.raises(ValueError):
        geo.top_city_points(qa, gaz, k=501)


def test_top_city_points_scans_the_corpus_once(spark, sf001):
    plan = jobs.top_city_points(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("qa_records.parquet") == 1
    assert "TakeOrderedAndProject" in plan


def test_store_overwrite_replaces_contents(spark, odd, scratch_dir):
    target = f"{scratch_dir}/served"
    first = rows_of_spark(jobs.qa_store_overwrite(spark, odd, target))
    second = rows_of_spark(jobs.qa_store_overwrite(spark, odd, target))
    assert first == second
    assert len(first) == spark.read.parquet(f"{odd}/qa_records.parquet").count()


def test_dedup_is_idempotent(spark, odd):
    once = jobs.qa_dedup_exact(spark, odd)
    assert once.count() == once.distinct().count()
    assert rows_of_spark(once.distinct()) == rows_of_spark(once)


def test_cleaning_before_or_after_counting(spark):
    qa = spark.createDataFrame([("Ada", "Cardiologia.", "roma"), ("Ugo", "Cardiologia", None)],
                               "doctor string, specialization string, location string")
    after = sorted((r.raw_label, r.label, r.answers) for r in ops.qa_by_specialization(qa).collect())
    assert after == [("Cardiologia", "Cardiologia", 1), ("Cardiologia.", "Cardiologia", 1)]
    first = [(r.label, r.answers) for r in ops.qa_by_specialization(qa, clean_first=True).collect()]
    assert first == [("Cardiologia", 2)]
    directory = ops.doctor_directory(qa, clean_first=True).collect()
    assert [(r.label, [(d.doctor, d.location) for d in r.doctors]) for r in directory] == \
        [("Cardiologia", [("Ada", "roma"), ("Ugo", None)])]
