"""Catalogue jobs over ``game_sales``, ``show_titles`` and ``movie_catalog``.

Game jobs work on the cleaned table: every row with a NULL (or NaN) in any column is dropped
first, so each game job reads all twelve columns of ``game_sales``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qalyze.operators import catalog as cat
from qalyze.operators.quality import drop_incomplete, is_missing, null_profile
from qalyze.plans.sql_common import duck_strip
from qalyze.session import table_path
from qalyze.sources.files import csv_scan, csv_sink, describe_table, overwrite_parquet
from qalyze.sources.tables import GAME_SALES, read_table

DEFAULT_PUBLISHER = "Lumora Interactive"


def clean_games(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows", required: tuple = ()) -> DataFrame:
    """``game_sales`` under a NULL policy: without rows that miss any value (``drop_rows``), or
    with only the rows that miss one of the report's ``required`` columns removed (``per_query``)."""
    return cat.select_games(read_table(spark, tables_dir, "game_sales"), nulls, required)


# ---- load, profile, describe ----------------------------------------------------------------

def games_load_clean(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load ``game_sales`` with its declared schema, profile it, drop incomplete rows and fully
    replace the cleaned games table; returns the table as read back.

    The completeness profile is gathered with an ``Observation`` during the write, so the raw
    table is scanned once. The profile and the read-back row count are stored next to the table
    as ``<target>_profile``.
    """
    raw = read_table(spark, tables_dir, "game_sales")
    target = target or table_path(spark, "games_clean", tables_dir)
    observed = Observation("game_sales_profile")
    profiled = raw.observe(observed, F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(is_missing(raw, c)).alias(c) for c in raw.columns])
    cleaned = overwrite_parquet(drop_incomplete(profiled), target)
    metrics = observed.get
    written = cleaned.count()
    report = [(c, int(metrics[c]), int(metrics["rows"]) - int(metrics[c]), written) for c in raw.columns]
    profile_schema = "column_name string, null_count bigint, non_null_count bigint, rows_written bigint"
    overwrite_parquet(spark.createDataFrame(report, profile_schema), target.rstrip("/") + "_profile", partitions=1)
    return cleaned


def games_csv_roundtrip(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export raw ``game_sales`` as a headed CSV table and load it back with the declared schema.

    Sales files arrive as CSV; this checks that the CSV reader and writer keep every value
    (quotes, line breaks, trailing spaces, NULL and NaN) so the result equals the input table.
    """
    target = target or table_path(spark, "game_sales_csv", tables_dir)
    csv_sink(read_table(spark, tables_dir, "game_sales"), target)
    return csv_scan(spark, target, schema=GAME_SALES, missing_tokens=())


def games_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of raw ``game_sales``: NULL (or NaN) count and present count."""
    return null_profile(read_table(spark, tables_dir, "game_sales"))


def table_describe(spark: SparkSession, tables_dir: str, table: str = "game_sales") -> DataFrame:
    """Columns of a table with position and lower-case Spark SQL type name (no rows are read)."""
    return describe_table(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet"))


def movies_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of ``movie_catalog``: NULL (or NaN) count."""
    return null_profile(read_table(spark, tables_dir, "movie_catalog"), with_non_null=False)


# ---- game reports ---------------------------------------------------------------------------

#: Reports that can be ranked: measure, keys that break ties, and rows in the rankings report.
RANKINGS = {
    "games_title_counts": ("games", ("title",), 10),
    "games_genre_avg_sales": ("avg_global_sales", ("genre",), 4),
    "games_publisher_genre_counts": ("games", ("publisher", "genre"), 10),
    "games_publisher_yearly_avg": ("avg_global_sales", ("year",), 5),
    "games_platform_year_counts": ("games", ("platform", "year"), 20),
    "games_publisher_totals": ("total_global_sales", ("publisher",), 10),
}


def _ranked(report: DataFrame, name: str, k: int | None) -> DataFrame:
    """The first ``k`` rows of a report by its measure, or all rows in no order."""
    measure, keys, _ = RANKINGS[name]
    return cat.largest(report, measure, keys, k)


def games_rankings_report(spark: SparkSession, tables_dir: str, rows: dict[str, int] | None = None) -> DataFrame:
    """The leading titles, genres, publishers, years and platforms in one table.

    ``rows`` changes how many rows single reports give, e.g. ``{"games_title_counts": 25}``.
    """
    jobs = {
        "games_title_counts": games_title_counts,
        "games_genre_avg_sales": games_genre_avg_sales,
        "games_publisher_genre_counts": games_publisher_genre_counts,
        "games_publisher_yearly_avg": games_publisher_yearly_avg,
        "games_platform_year_counts": games_platform_year_counts,
        "games_publisher_totals": games_publisher_totals,
    }
    parts = [cat.number_ranks(job(spark, tables_dir, k=(rows or {}).get(name, RANKINGS[name][2])), name, *RANKINGS[name][:2])
             for name, job in jobs.items()]
    return reduce(DataFrame.union, parts)


def games_title_counts(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows",
                       k: int | None = None) -> DataFrame:
    """Releases per game title (exact titles), showing which titles appear on the most platforms."""
    report = cat.games_title_counts(clean_games(spark, tables_dir, nulls, ('title',)))
    return _ranked(report, "games_title_counts", k)


def games_genre_avg_sales(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows",
                          k: int | None = None) -> DataFrame:
    """Mean global sales per game genre."""
    report = cat.games_genre_avg_sales(clean_games(spark, tables_dir, nulls, ('genre', 'global_sales')))
    return _ranked(report, "games_genre_avg_sales", k)


def games_publisher_genre_counts(spark: SparkSession, tables_dir: str,
                                 genres: Sequence[str] = ("Platform", "Role-Playing", "Misc"),
                                 nulls: str = "drop_rows",
                                 k: int | None = None) -> DataFrame:
    """Releases per publisher and genre, for the listed genres."""
    report = cat.games_publisher_genre_counts(clean_games(spark, tables_dir, nulls, ('publisher',)), genres)
    return _ranked(report, "games_publisher_genre_counts", k)


def games_publishers_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Platform",
                              nulls: str = "drop_rows") -> DataFrame:
    """Releases per publisher within one genre."""
    return cat.games_publishers_in_genre(clean_games(spark, tables_dir, nulls, ()), genre)


def games_segment_avg(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                      genre: str = "Platform", nulls: str = "drop_rows") -> DataFrame:
    """Mean global sales of one publisher within one genre, as a single figure (NULL when none)."""
    return cat.games_segment_avg(clean_games(spark, tables_dir, nulls, ()), publisher, genre)


def games_segment_avg_keyed(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                            genre: str = "Platform", nulls: str = "drop_rows") -> DataFrame:
    """Mean global sales of one publisher within one genre, with both keys (no row when none)."""
    return cat.games_segment_avg_keyed(clean_games(spark, tables_dir, nulls, ()), publisher, genre)


def games_publisher_yearly_avg(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                               nulls: str = "drop_rows",
                               k: int | None = None) -> DataFrame:
    """Mean global sales per release year for one publisher."""
    report = cat.games_publisher_yearly_avg(clean_games(spark, tables_dir, nulls, ('global_sales',)), publisher)
    return _ranked(report, "games_publisher_yearly_avg", k)


def games_platform_year_counts(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows",
                               k: int | None = None) -> DataFrame:
    """Releases per platform and year."""
    report = cat.games_platform_year_counts(clean_games(spark, tables_dir, nulls, ()))
    return _ranked(report, "games_platform_year_counts", k)


def games_region_avgs(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows") -> DataFrame:
    """Mean sales in each of the four regions across all games."""
    return cat.games_region_avgs(clean_games(spark, tables_dir, nulls, ()))


def games_publisher_totals(spark: SparkSession, tables_dir: str, nulls: str = "drop_rows",
                           k: int | None = None) -> DataFrame:
    """Regional and global sales totals per publisher, to rank publishers by sales."""
    report = cat.games_publisher_totals(clean_games(spark, tables_dir, nulls, ()))
    return _ranked(report, "games_publisher_totals", k)


def games_hits(spark: SparkSession, tables_dir: str, review_above: float = 8, sales_above: float = 20,
               nulls: str = "drop_rows") -> DataFrame:
    """Games both well reviewed and big sellers (strictly above both thresholds)."""
    return cat.games_hits(clean_games(spark, tables_dir, nulls, ()), review_above, sales_above)


def games_top_hits(spark: SparkSession, tables_dir: str, review_above: float = 8, sales_above: float = 20,
                   k: int = 10, nulls: str = "drop_rows") -> DataFrame:
    """The k best-selling games among the well-reviewed big sellers."""
    return cat.games_top_hits(clean_games(spark, tables_dir, nulls, ()), review_above, sales_above, k)


def games_publisher_year_titles(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                                year: int = 2006, nulls: str = "drop_rows") -> DataFrame:
    """One publisher's releases in one year, with their global sales."""
    return cat.games_publisher_year_titles(clean_games(spark, tables_dir, nulls, ()), publisher, year)


def games_publisher_best_sellers(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                                 k: int = 20, nulls: str = "drop_rows") -> DataFrame:
    """One publisher's k best-selling releases with their platform."""
    return cat.games_publisher_best_sellers(clean_games(spark, tables_dir, nulls, ()), publisher, k)


def games_publisher_best_reviewed(spark: SparkSession, tables_dir: str, publisher: str = DEFAULT_PUBLISHER,
                                  review_above: float = 20, k: int = 20, nulls: str = "drop_rows") -> DataFrame:
    """One publisher's k best-reviewed releases above a review threshold."""
    return cat.games_publisher_best_reviewed(clean_games(spark, tables_dir, nulls, ()), publisher, review_above, k)


# ---- title and movie reports ----------------------------------------------------------------

def titles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles per stored country entry (lists unsplit, NULL its own group)."""
    return cat.titles_count_by(read_table(spark, tables_dir, "show_titles"), "country")


def titles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles per release year."""
    return cat.titles_count_by(read_table(spark, tables_dir, "show_titles"), "release_year")


def titles_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles per stored content rating (malformed values included)."""
    return cat.titles_count_by(read_table(spark, tables_dir, "show_titles"), "rating")


def titles_by_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles per cast entry, splitting cast lists on bare commas without trimming."""
    return cat.titles_by_actor(read_table(spark, tables_dir, "show_titles"), trim=False)


def titles_by_actor_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles per actor name, pieces trimmed and empty pieces dropped."""
    return cat.titles_by_actor(read_table(spark, tables_dir, "show_titles"), trim=True)


def actor_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who appears with whom in the catalogue, and how central every actor is."""
    return cat.actor_network(read_table(spark, tables_dir, "show_titles").select("show_id", "cast_list"))


def games_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases and global sales for every combination of platform, year and publisher, with all subtotals."""
    return cat.games_sales_cube(clean_games(spark, tables_dir))


def movies_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per stored genre entry (unsplit), missing genres left out."""
    return cat.movies_genre_counts(read_table(spark, tables_dir, "movie_catalog"))


def movies_genre_avg_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean vote average per stored genre entry."""
    return cat.movies_genre_avg_vote(read_table(spark, tables_dir, "movie_catalog"))


def movies_most_popular(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most popular movies."""
    return cat.movies_most_popular(read_table(spark, tables_dir, "movie_catalog"), k)


def movies_top_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the highest vote average, without a minimum vote count."""
    return cat.movies_top_rated(read_table(spark, tables_dir, "movie_catalog"), k)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

_GAME_COLUMNS = ("rank", "title", "platform", "year", "genre", "publisher", "na_sales", "eu_sales", "jp_sales",
                 "other_sales", "global_sales", "review")
_GAME_DOUBLES = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales", "review")

CLEAN_GAMES_SQL = ("SELECT * FROM game_sales WHERE "
                   + " AND ".join(f"{c} IS NOT NULL" for c in _GAME_COLUMNS) + " AND "
                   + " AND ".join(f"NOT isnan({c})" for c in _GAME_DOUBLES))

GAMES_LOAD_CLEAN_SQL = CLEAN_GAMES_SQL

GAMES_CSV_ROUNDTRIP_SQL = "SELECT * FROM game_sales"

GAMES_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count_if({c} IS NULL{' OR isnan(' + c + ')' if c in _GAME_DOUBLES else ''}) AS BIGINT) AS null_count, "
    f"CAST(count(*) - count_if({c} IS NULL{' OR isnan(' + c + ')' if c in _GAME_DOUBLES else ''}) AS BIGINT) "
    f"AS non_null_count FROM game_sales" for c in _GAME_COLUMNS)

GAMES_TITLE_COUNTS_SQL = f"SELECT title, count(*) AS games FROM ({CLEAN_GAMES_SQL}) GROUP BY title"

GAMES_GENRE_AVG_SALES_SQL = (f"SELECT genre, avg(global_sales) AS avg_global_sales FROM ({CLEAN_GAMES_SQL}) "
                             "GROUP BY genre")

GAMES_PUBLISHER_GENRE_COUNTS_SQL = (
    f"SELECT publisher, genre, count(*) AS games FROM ({CLEAN_GAMES_SQL}) "
    "WHERE genre IN ('Platform', 'Role-Playing', 'Misc') GROUP BY publisher, genre")

GAMES_PUBLISHERS_IN_GENRE_SQL = (f"SELECT publisher, count(*) AS games FROM ({CLEAN_GAMES_SQL}) "
                                 "WHERE genre = 'Platform' GROUP BY publisher")

GAMES_SEGMENT_AVG_SQL = (f"SELECT avg(global_sales) AS avg_global_sales FROM ({CLEAN_GAMES_SQL}) "
                         f"WHERE publisher = '{DEFAULT_PUBLISHER}' AND genre = 'Platform'")

GAMES_SEGMENT_AVG_KEYED_SQL = (
    f"SELECT publisher, genre, avg(global_sales) AS avg_global_sales FROM ({CLEAN_GAMES_SQL}) "
    f"WHERE publisher = '{DEFAULT_PUBLISHER}' AND genre = 'Platform' GROUP BY publisher, genre")

GAMES_PUBLISHER_YEARLY_AVG_SQL = (f"SELECT year, avg(global_sales) AS avg_global_sales FROM ({CLEAN_GAMES_SQL}) "
                                  f"WHERE publisher = '{DEFAULT_PUBLISHER}' GROUP BY year")

GAMES_PLATFORM_YEAR_COUNTS_SQL = (f"SELECT platform, year, count(*) AS games FROM ({CLEAN_GAMES_SQL}) "
                                  "GROUP BY platform, year")

GAMES_REGION_AVGS_SQL = ("SELECT avg(na_sales) AS avg_na_sales, avg(eu_sales) AS avg_eu_sales, "
                         "avg(jp_sales) AS avg_jp_sales, avg(other_sales) AS avg_other_sales "
                         f"FROM ({CLEAN_GAMES_SQL})")

GAMES_PUBLISHER_TOTALS_SQL = (
    "SELECT publisher, sum(na_sales) AS total_na_sales, sum(eu_sales) AS total_eu_sales, "
    "sum(jp_sales) AS total_jp_sales, sum(other_sales) AS total_other_sales, "
    f"sum(global_sales) AS total_global_sales FROM ({CLEAN_GAMES_SQL}) GROUP BY publisher")



def _ranking_sql(name: str, report_sql: str) -> str:
    measure, keys, rows = RANKINGS[name]
    detail = keys[1] if len(keys) > 1 else "NULL"
    return (f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {measure} DESC, {', '.join(keys)}) AS INTEGER) AS rank, "
            f"CAST({keys[0]} AS VARCHAR) AS name, CAST({detail} AS VARCHAR) AS detail, CAST({measure} AS DOUBLE) AS value "
            f"FROM ({report_sql}) QUALIFY rank <= {rows}")


GAMES_RANKINGS_REPORT_SQL = " UNION ALL ".join(f"({_ranking_sql(name, sql)})" for name, sql in {
    "games_title_counts": GAMES_TITLE_COUNTS_SQL,
    "games_genre_avg_sales": GAMES_GENRE_AVG_SALES_SQL,
    "games_publisher_genre_counts": GAMES_PUBLISHER_GENRE_COUNTS_SQL,
    "games_publisher_yearly_avg": GAMES_PUBLISHER_YEARLY_AVG_SQL,
    "games_platform_year_counts": GAMES_PLATFORM_YEAR_COUNTS_SQL,
    "games_publisher_totals": GAMES_PUBLISHER_TOTALS_SQL,
}.items())

GAMES_HITS_SQL = (f"SELECT title, review, global_sales FROM ({CLEAN_GAMES_SQL}) "
                  "WHERE review > 8 AND global_sales > 20")

GAMES_TOP_HITS_SQL = (f"SELECT title, review, global_sales, year FROM ({CLEAN_GAMES_SQL}) "
                      "WHERE review > 8 AND global_sales > 20 "
                      "ORDER BY global_sales DESC, title ASC, review DESC, year ASC LIMIT 10")

GAMES_PUBLISHER_YEAR_TITLES_SQL = (f"SELECT title, global_sales, publisher, year FROM ({CLEAN_GAMES_SQL}) "
                                   f"WHERE publisher = '{DEFAULT_PUBLISHER}' AND year = 2006")

GAMES_PUBLISHER_BEST_SELLERS_SQL = (f"SELECT title, global_sales, platform FROM ({CLEAN_GAMES_SQL}) "
                                    f"WHERE publisher = '{DEFAULT_PUBLISHER}' "
                                    "ORDER BY global_sales DESC, title ASC, platform ASC LIMIT 20")

GAMES_PUBLISHER_BEST_REVIEWED_SQL = (f"SELECT title, review, global_sales FROM ({CLEAN_GAMES_SQL}) "
                                     f"WHERE publisher = '{DEFAULT_PUBLISHER}' AND review > 20 "
                                     "ORDER BY review DESC, global_sales DESC, title ASC LIMIT 20")

# The same reports under the per-query NULL policy (NaN read as NULL, only required columns filtered).
_RAW_GAMES_SQL = ("SELECT * REPLACE (" + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                                                   for c in _GAME_DOUBLES) + ") FROM game_sales")
GAMES_GENRE_AVG_SALES_PER_QUERY_SQL = (f"SELECT genre, avg(global_sales) AS avg_global_sales FROM ({_RAW_GAMES_SQL}) "
                                       "WHERE genre IS NOT NULL AND global_sales IS NOT NULL GROUP BY genre")
GAMES_PLATFORM_YEAR_COUNTS_PER_QUERY_SQL = (f"SELECT platform, year, count(*) AS games FROM ({_RAW_GAMES_SQL}) "
                                            "GROUP BY platform, year")
GAMES_PUBLISHER_YEARLY_AVG_PER_QUERY_SQL = (
    f"SELECT year, avg(global_sales) AS avg_global_sales FROM ({_RAW_GAMES_SQL}) "
    f"WHERE publisher = '{DEFAULT_PUBLISHER}' AND global_sales IS NOT NULL GROUP BY year")
GAMES_PUBLISHER_TOTALS_PER_QUERY_SQL = (
    "SELECT publisher, sum(na_sales) AS total_na_sales, sum(eu_sales) AS total_eu_sales, "
    "sum(jp_sales) AS total_jp_sales, sum(other_sales) AS total_other_sales, "
    f"sum(global_sales) AS total_global_sales FROM ({_RAW_GAMES_SQL}) GROUP BY publisher")
GAMES_TITLE_COUNTS_PER_QUERY_SQL = (f"SELECT title, count(*) AS games FROM ({_RAW_GAMES_SQL}) "
                                    "WHERE title IS NOT NULL GROUP BY title")

TITLES_BY_COUNTRY_SQL = "SELECT country, count(*) AS titles FROM show_titles GROUP BY country"
TITLES_BY_YEAR_SQL = "SELECT release_year, count(*) AS titles FROM show_titles GROUP BY release_year"
TITLES_BY_RATING_SQL = "SELECT rating, count(*) AS titles FROM show_titles GROUP BY rating"
TITLES_BY_ACTOR_SQL = ("SELECT actor, count(*) AS titles FROM (SELECT unnest(string_split(cast_list, ',')) AS actor "
                       "FROM show_titles WHERE cast_list IS NOT NULL) GROUP BY actor")
TITLES_BY_ACTOR_TRIMMED_SQL = (
    f"SELECT actor, count(*) AS titles FROM (SELECT {duck_strip('piece')} AS actor "
    "FROM (SELECT unnest(string_split(cast_list, ',')) AS piece FROM show_titles WHERE cast_list IS NOT NULL)) "
    "WHERE actor <> '' GROUP BY actor")

MOVIES_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL"
    f"{' OR isnan(' + c + ')' if c in ('popularity', 'vote_average') else ''}) AS BIGINT) AS null_count "
    "FROM movie_catalog"
    for c in ("release_date", "title", "overview", "popularity", "vote_count", "vote_average", "original_language",
              "genre", "poster_url"))
MOVIES_GENRE_COUNTS_SQL = ("SELECT genre, count(*) AS movies FROM movie_catalog WHERE genre IS NOT NULL "
                           "GROUP BY genre")
MOVIES_GENRE_AVG_VOTE_SQL = ("SELECT genre, avg(vote_average) AS avg_vote FROM movie_catalog "
                             "WHERE vote_average IS NOT NULL GROUP BY genre")
MOVIES_MOST_POPULAR_SQL = ("SELECT title, popularity FROM movie_catalog WHERE popularity IS NOT NULL "
                           "ORDER BY popularity DESC, title ASC NULLS LAST LIMIT 10")
MOVIES_TOP_RATED_SQL = ("SELECT title, vote_average FROM movie_catalog WHERE vote_average IS NOT NULL "
                        "ORDER BY vote_average DESC, title ASC NULLS LAST LIMIT 10")
TABLE_DESCRIBE_SQL = ("SELECT CAST(column_index AS INTEGER) AS position, column_name, "
                      "lower(CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
                      "WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE data_type END) AS data_type "
                      "FROM (SELECT row_number() OVER () AS column_index, column_name, column_type AS data_type "
                      "FROM (DESCRIBE game_sales))")

GAMES_SALES_CUBE_SQL = (
    "SELECT platform, year, publisher, count(*) AS games, sum(global_sales) AS total_global_sales "
    f"FROM ({GAMES_LOAD_CLEAN_SQL}) GROUP BY CUBE (platform, year, publisher)")
