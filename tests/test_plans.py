"""Physical plan shapes: built-in jobs stay in the JVM, top-k reports never sort everything,
and filters and column selections reach the Parquet scan."""

from __future__ import annotations

import pytest

from qalyze.plans import catalog, corpus, scrapes

PYTHON_NODES = ("Python", "ArrowEval", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")

BUILT_IN_JOBS = [
    catalog.games_null_profile, catalog.games_genre_avg_sales, catalog.games_publisher_totals, catalog.games_top_hits,
    catalog.titles_by_actor_trimmed, catalog.movies_most_popular, scrapes.answer_metadata_extract,
    scrapes.answer_body_extract, scrapes.qa_from_signed_answers, scrapes.location_normalize,
    scrapes.text_dates_standardize, corpus.qa_by_specialization, corpus.doctor_directory,
    corpus.duplicate_questions, corpus.doctor_activity_profile, corpus.top_city_points,
    corpus.doctors_for_specialization, corpus.approx_doctors_by_specialization,
]

TOP_K_JOBS = [catalog.games_top_hits, catalog.games_publisher_best_sellers, catalog.games_publisher_best_reviewed,
              catalog.movies_most_popular, catalog.movies_top_rated]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=[j.__name__ for j in BUILT_IN_JOBS])
def test_built_in_jobs_have_no_python_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", TOP_K_JOBS, ids=[j.__name__ for j in TOP_K_JOBS])
def test_top_k_is_bounded(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(corpus.qa_months_of_year(spark, sf001, 2022))
    assert "GreaterThanOrEqual(question_date,2022-01-01)" in plan
    assert "LessThanOrEqual(question_date,2022-12-31)" in plan
    assert "ReadSchema: struct<question_date:date>" in plan
    plan = _plan(corpus.qa_by_location(spark, sf001))
    assert "ReadSchema: struct<location:string>" in plan
