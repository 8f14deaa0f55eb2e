"""Catalogue analytics over games, streaming titles and movies.

Each aggregation is a partial (map-side) plus final hash aggregate, so a hot key such as the
publisher holding a tenth of all releases is pre-aggregated inside every task before the
shuffle. Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (no full sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalyze.functions.text import strip_ws
from qalyze.operators.graph import centrality
from qalyze.operators.quality import drop_incomplete
from qalyze.session import stage

NULL_POLICIES = ("drop_rows", "per_query")


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL (a NaN sale is a missing sale, not a huge one)."""
    return df.select([F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                      if f.dataType.typeName() in ("double", "float") else F.col(f.name)
                      for f in df.schema.fields])


def select_games(raw: DataFrame, nulls: str = "drop_rows", required: Sequence[str] = ()) -> DataFrame:
    """Rows of the game table a report works on, under a NULL policy.

    ``drop_rows`` drops every row with a NULL or NaN anywhere (the cleaned table);
    ``per_query`` keeps all rows, turns NaN into NULL and drops only rows missing one of the
    report's ``required`` columns, so e.g. a NULL year still counts in a per-genre mean.
    """
    if nulls == "drop_rows":
        return drop_incomplete(raw)
    if nulls == "per_query":
        out = nan_to_null(raw)
        for c in required:
            out = out.filter(F.col(c).isNotNull())
        return out
    raise ValueError(f"nulls must be one of {NULL_POLICIES}")


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def largest(report: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """The ``k`` rows of a grouped report with the largest measure, ties by its keys; without ``k`` all rows."""
    return report if k is None else report.orderBy(F.desc(measure), *keys).limit(k)


def number_ranks(top: DataFrame, report: str, measure: str, keys: Sequence[str]) -> DataFrame:
    """The few rows of a ranked report in the layout all reports share: (report, rank, name, detail, value)."""
    rank = F.row_number().over(Window.orderBy(F.desc(measure), *keys))
    detail = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
    return top.select(F.lit(report).alias("report"), rank.alias("rank"), F.col(keys[0]).cast("string").alias("name"),
                      detail.cast("string").alias("detail"), F.col(measure).cast("double").alias("value"))


# ---- games ---------------------------------------------------------------------------------

def games_title_counts(games: DataFrame) -> DataFrame:
    """Releases per title (titles compare exactly)."""
    return games.groupBy("title").agg(_count("games"))


def games_genre_avg_sales(games: DataFrame) -> DataFrame:
    """Mean global sales per genre."""
    return games.groupBy("genre").agg(F.avg("global_sales").alias("avg_global_sales"))


def games_publisher_genre_counts(games: DataFrame, genres: Sequence[str] = ("Platform", "Role-Playing", "Misc")
                                 ) -> DataFrame:
    """Releases per (publisher, genre) for the listed genres."""
    return (games.filter(F.col("genre").isin(list(genres)))
            .groupBy("publisher", "genre").agg(_count("games")))


def games_publishers_in_genre(games: DataFrame, genre: str = "Platform") -> DataFrame:
    """Releases per publisher within one genre."""
    return games.filter(F.col("genre") == genre).groupBy("publisher").agg(_count("games"))


def games_segment_avg(games: DataFrame, publisher: str, genre: str) -> DataFrame:
    """Ungrouped mean global sales of one (publisher, genre): always one row, NULL if no match."""
    return (games.filter((F.col("publisher") == publisher) & (F.col("genre") == genre))
            .agg(F.avg("global_sales").alias("avg_global_sales")))


def games_segment_avg_keyed(games: DataFrame, publisher: str, genre: str) -> DataFrame:
    """The same mean with both keys; zero rows when nothing matches."""
    return (games.filter((F.col("publisher") == publisher) & (F.col("genre") == genre))
            .groupBy("publisher", "genre").agg(F.avg("global_sales").alias("avg_global_sales")))


def games_publisher_yearly_avg(games: DataFrame, publisher: str) -> DataFrame:
    """Mean global sales per release year for one publisher."""
    return (games.filter(F.col("publisher") == publisher)
            .groupBy("year").agg(F.avg("global_sales").alias("avg_global_sales")))


def games_platform_year_counts(games: DataFrame) -> DataFrame:
    """Releases per (platform, year)."""
    return games.groupBy("platform", "year").agg(_count("games"))


def games_region_avgs(games: DataFrame) -> DataFrame:
    """One row with the mean of each regional sales column."""
    return games.agg(*[F.avg(f"{r}_sales").alias(f"avg_{r}_sales") for r in ("na", "eu", "jp", "other")])


def games_publisher_totals(games: DataFrame) -> DataFrame:
    """Regional and global sales sums per publisher."""
    return games.groupBy("publisher").agg(
        *[F.sum(f"{r}_sales").alias(f"total_{r}_sales") for r in ("na", "eu", "jp", "other", "global")])


def games_hits(games: DataFrame, review_above: float = 8, sales_above: float = 20) -> DataFrame:
    """Rows strictly above both the review and the sales threshold."""
    return (games.filter((F.col("review") > review_above) & (F.col("global_sales") > sales_above))
            .select("title", "review", "global_sales"))


def games_top_hits(games: DataFrame, review_above: float = 8, sales_above: float = 20, k: int = 10) -> DataFrame:
    """The k best sellers among the hits; ties by title, review descending, year."""
    return (games.filter((F.col("review") > review_above) & (F.col("global_sales") > sales_above))
            .select("title", "review", "global_sales", "year")
            .orderBy(F.desc("global_sales"), F.asc("title"), F.desc("review"), F.asc("year"))
            .limit(k))


def games_publisher_year_titles(games: DataFrame, publisher: str, year: int) -> DataFrame:
    """One publisher's releases in one year, with their global sales."""
    return (games.filter((F.col("publisher") == publisher) & (F.col("year") == year))
            .select("title", "global_sales", "publisher", "year"))


def games_publisher_best_sellers(games: DataFrame, publisher: str, k: int = 20) -> DataFrame:
    """One publisher's k best-selling releases; ties by title then platform."""
    return (games.filter(F.col("publisher") == publisher)
            .select("title", "global_sales", "platform")
            .orderBy(F.desc("global_sales"), F.asc("title"), F.asc("platform"))
            .limit(k))


def games_publisher_best_reviewed(games: DataFrame, publisher: str, review_above: float = 20,
                                  k: int = 20) -> DataFrame:
    """One publisher's k best-reviewed releases above a review threshold."""
    return (games.filter((F.col("publisher") == publisher) & (F.col("review") > review_above))
            .select("title", "review", "global_sales")
            .orderBy(F.desc("review"), F.desc("global_sales"), F.asc("title"))
            .limit(k))


def games_sales_cube(games: DataFrame) -> DataFrame:
    """Releases and global sales by platform, year and publisher, with all subtotals; NULL means all.

    Releases are first added up at the finest level, so each is read once and not once per level.
    """
    keys = ("platform", "year", "publisher")
    finest = games.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.sum("global_sales").alias("sales"))
    return finest.cube(*keys).agg(F.sum("games").alias("games"), F.sum("sales").alias("total_global_sales"))


# ---- streaming titles ----------------------------------------------------------------------

def titles_count_by(titles: DataFrame, column: str) -> DataFrame:
    """Titles per stored value of ``column``; NULL forms its own group."""
    return titles.groupBy(column).agg(_count("titles"))


def titles_by_actor(titles: DataFrame, trim: bool = False) -> DataFrame:
    """Titles per cast entry after splitting cast lists on bare commas.

    Without ``trim`` the pieces are kept exactly (``'A, B'`` gives ``'A'`` and ``' B'``); with
    ``trim`` each piece is stripped of white space and empty pieces are dropped. A hot actor (one
    name in a third of all lists) is pre-aggregated per task before the shuffle.
    """
    piece = F.explode(F.split(F.col("cast_list"), ",")).alias("actor")
    pieces = titles.filter(F.col("cast_list").isNotNull()).select(piece)
    if trim:
        pieces = pieces.select(strip_ws(F.col("actor")).alias("actor")).filter(F.col("actor") != "")
    return pieces.groupBy("actor").agg(_count("titles"))


def actor_network(titles: DataFrame) -> DataFrame:
    """Actors who share titles: (actor, co_actors, top_partner, shared_titles, score).

    ``titles`` holds (show_id, cast_list); copies of a title count once. Pairs are formed within casts only. ``score`` is the
    actor's PageRank, with the number of shared titles as weights; all scores add up to 1.
    """
    names = F.filter(F.transform(F.split("cast_list", ","), strip_ws), lambda name: name != "")
    casts = titles.dropDuplicates(["show_id"]).select(F.array_distinct(names).alias("cast"))
    pairs = casts.select(F.explode("cast").alias("a"), "cast").select("a", F.explode("cast").alias("b")).where("a <> b")
    weights = stage(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")), "shared-titles")
    partners = weights.groupBy(F.col("a").alias("actor")).agg(
        F.count(F.lit(1)).alias("co_actors"), F.min(F.struct((-F.col("weight")).alias("negative"), "b")).alias("top"))
    scores = centrality(weights).withColumnRenamed("member", "actor")
    return partners.join(scores, "actor").select(
        "actor", "co_actors", F.col("top.b").alias("top_partner"), (-F.col("top.negative")).alias("shared_titles"), "score")


# ---- movies --------------------------------------------------------------------------------

def movies_genre_counts(movies: DataFrame) -> DataFrame:
    """Movies per non-NULL genre string, unsplit."""
    return movies.filter(F.col("genre").isNotNull()).groupBy("genre").agg(_count("movies"))


def movies_genre_avg_vote(movies: DataFrame) -> DataFrame:
    """Unweighted mean vote per genre string over rows with a vote; NULL genre is a group."""
    return (movies.filter(F.col("vote_average").isNotNull())
            .groupBy("genre").agg(F.avg("vote_average").alias("avg_vote")))


def movies_most_popular(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k highest popularity scores; ties by title with NULL titles last."""
    return (movies.filter(F.col("popularity").isNotNull()).select("title", "popularity")
            .orderBy(F.desc("popularity"), F.asc_nulls_last("title")).limit(k))


def movies_top_rated(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k highest vote averages, no minimum vote count; ties by title with NULL titles last."""
    return (movies.filter(F.col("vote_average").isNotNull()).select("title", "vote_average")
            .orderBy(F.desc("vote_average"), F.asc_nulls_last("title")).limit(k))
