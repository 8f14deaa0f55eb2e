"""Catalogue jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qalyze.operators import catalog as cat
from qalyze.plans import catalog as jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.games_null_profile, jobs.GAMES_NULL_PROFILE_SQL),
    (jobs.games_csv_roundtrip, jobs.GAMES_CSV_ROUNDTRIP_SQL),
    (jobs.games_title_counts, jobs.GAMES_TITLE_COUNTS_SQL),
    (jobs.games_genre_avg_sales, jobs.GAMES_GENRE_AVG_SALES_SQL),
    (jobs.games_publisher_genre_counts, jobs.GAMES_PUBLISHER_GENRE_COUNTS_SQL),
    (jobs.games_publishers_in_genre, jobs.GAMES_PUBLISHERS_IN_GENRE_SQL),
    (jobs.games_segment_avg, jobs.GAMES_SEGMENT_AVG_SQL),
    (jobs.games_segment_avg_keyed, jobs.GAMES_SEGMENT_AVG_KEYED_SQL),
    (jobs.games_publisher_yearly_avg, jobs.GAMES_PUBLISHER_YEARLY_AVG_SQL),
    (jobs.games_platform_year_counts, jobs.GAMES_PLATFORM_YEAR_COUNTS_SQL),
    (jobs.games_region_avgs, jobs.GAMES_REGION_AVGS_SQL),
    (jobs.games_publisher_totals, jobs.GAMES_PUBLISHER_TOTALS_SQL),
    (jobs.games_rankings_report, jobs.GAMES_RANKINGS_REPORT_SQL),
    (jobs.games_hits, jobs.GAMES_HITS_SQL),
    (jobs.games_top_hits, jobs.GAMES_TOP_HITS_SQL),
    (jobs.games_publisher_year_titles, jobs.GAMES_PUBLISHER_YEAR_TITLES_SQL),
    (jobs.games_publisher_best_sellers, jobs.GAMES_PUBLISHER_BEST_SELLERS_SQL),
    (jobs.games_publisher_best_reviewed, jobs.GAMES_PUBLISHER_BEST_REVIEWED_SQL),
    (jobs.titles_by_country, jobs.TITLES_BY_COUNTRY_SQL),
    (jobs.titles_by_year, jobs.TITLES_BY_YEAR_SQL),
    (jobs.titles_by_rating, jobs.TITLES_BY_RATING_SQL),
    (jobs.titles_by_actor, jobs.TITLES_BY_ACTOR_SQL),
    (jobs.titles_by_actor_trimmed, jobs.TITLES_BY_ACTOR_TRIMMED_SQL),
    (jobs.movies_null_counts, jobs.MOVIES_NULL_COUNTS_SQL),
    (jobs.movies_genre_counts, jobs.MOVIES_GENRE_COUNTS_SQL),
    (jobs.movies_genre_avg_vote, jobs.MOVIES_GENRE_AVG_VOTE_SQL),
    (jobs.movies_most_popular, jobs.MOVIES_MOST_POPULAR_SQL),
    (jobs.movies_top_rated, jobs.MOVIES_TOP_RATED_SQL),
    (jobs.table_describe, jobs.TABLE_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_load_clean_replaces_target_and_profiles(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/games"
    first = jobs.games_load_clean(spark, sf001, target).count()
    again = jobs.games_load_clean(spark, sf001, target)
    assert again.count() == first
    assert_matches_sql(again, sf001, jobs.GAMES_LOAD_CLEAN_SQL)
    profile = spark.read.parquet(target + "_profile")
    assert profile.count() == 12
    assert profile.filter(F.col("rows_written") != first).count() == 0
    assert_matches_sql(profile.select("column_name", "null_count", "non_null_count"), sf001,
                       jobs.GAMES_NULL_PROFILE_SQL)


def test_null_profile_law(spark, odd):
    prof = jobs.games_null_profile(spark, odd)
    total = spark.read.parquet(f"{odd}/game_sales.parquet").count()
    assert {r.null_count + r.non_null_count for r in prof.collect()} == {total}


def test_segment_avg_without_match(spark):
    games = spark.createDataFrame([("P", "G", 2.0)], "publisher string, genre string, global_sales double")
    one = cat.games_segment_avg(games, "nobody", "G").collect()
    assert len(one) == 1 and one[0].avg_global_sales is None
    assert cat.games_segment_avg_keyed(games, "nobody", "G").count() == 0


def test_actor_split_keeps_spacing(spark):
    titles = spark.createDataFrame([("A, B",), ("B",), (None,), ("C,",)], "cast_list string")
    raw = {r.actor: r.titles for r in cat.titles_by_actor(titles).collect()}
    assert raw == {"A": 1, " B": 1, "B": 1, "C": 1, "": 1}
    trimmed = {r.actor: r.titles for r in cat.titles_by_actor(titles, trim=True).collect()}
    assert trimmed == {"A": 1, "B": 2, "C": 1}


PER_QUERY = [
    (jobs.games_genre_avg_sales, jobs.GAMES_GENRE_AVG_SALES_PER_QUERY_SQL),
    (jobs.games_platform_year_counts, jobs.GAMES_PLATFORM_YEAR_COUNTS_PER_QUERY_SQL),
    (jobs.games_publisher_yearly_avg, jobs.GAMES_PUBLISHER_YEARLY_AVG_PER_QUERY_SQL),
    (jobs.games_publisher_totals, jobs.GAMES_PUBLISHER_TOTALS_PER_QUERY_SQL),
    (jobs.games_title_counts, jobs.GAMES_TITLE_COUNTS_PER_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", PER_QUERY, ids=[c[0].__name__ for c in PER_QUERY])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_per_query_null_policy_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir, nulls="per_query"), tables_dir, sql)


def test_null_policies_differ_on_a_missing_year(spark):
    games = spark.createDataFrame(
        [(1, "T", "P", 2001, "G", "Pub", 1.0, 1.0, 1.0, 1.0, 2.0, 5.0),
         (2, "T", "P", None, "G", "Pub", 1.0, 1.0, 1.0, 1.0, 4.0, float("nan"))],
        "rank bigint, title string, platform string, year int, genre string, publisher string, na_sales double, "
        "eu_sales double, jp_sales double, other_sales double, global_sales double, review double")
    dropped = cat.games_genre_avg_sales(cat.select_games(games, "drop_rows")).collect()[0].avg_global_sales
    kept = cat.games_genre_avg_sales(cat.select_games(games, "per_query", ("genre", "global_sales"))).collect()[0]
    assert (dropped, kept.avg_global_sales) == (2.0, 3.0)
    with pytest.raises(ValueError):
        cat.select_games(games, "sometimes")


def test_overwrite_refuses_a_folder_that_is_not_a_table(spark, scratch_dir):
    import os

    from qalyze.sources.files import overwrite_parquet
    os.makedirs(f"{scratch_dir}/notes")
    with open(f"{scratch_dir}/notes/todo.txt", "w") as fh:
        fh.write("made up for the test")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        overwrite_parquet(df, f"{scratch_dir}/notes")
    assert os.path.exists(f"{scratch_dir}/notes/todo.txt")
    assert overwrite_parquet(df, f"{scratch_dir}/table").count() == 1
    assert overwrite_parquet(df, f"{scratch_dir}/table").count() == 1


def test_ranked_reports_break_ties_by_key(spark):
    games = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "title string")
    top = cat.largest(cat.games_title_counts(games), "games", ("title",), 2)
    assert [tuple(r) for r in top.collect()] == [("c", 2), ("a", 1)]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
