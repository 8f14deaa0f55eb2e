"""Groups and central members of graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.session import stage

DAMPING = 0.85


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest member that each linked one can reach: (member, group). ``links`` has the columns ``a`` and ``b``.

    Every round passes the smallest known member on to all neighbours, so it takes as many rounds as the longest way
    through a group: few for groups of similar spellings, many for long chains.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group")).withColumnRenamed("a", "member")
    groups = stage(groups, "groups")
    while True:
        passed_on = both.join(groups, F.col("b") == F.col("member")).groupBy("a").agg(F.min("group").alias("nearby"))
        moved = stage(groups.join(passed_on, F.col("member") == F.col("a")).select(
            "member", F.least("group", "nearby").alias("group"), (F.col("nearby") < F.col("group")).alias("changed")), "groups")
        if moved.where("changed").isEmpty():
            return moved.select("member", "group")
        groups = moved.drop("changed")


def centrality(weights: DataFrame, rounds: int = 36, rounds_per_stage: int = 4) -> DataFrame:
    """PageRank over undirected weighted links: (member, score), scores adding up to 1.

    ``weights`` holds each link in both directions: (a, b, weight). Each round combines the two before it (Chebyshev
    iteration), which shrinks the error by at least 0.55 a round instead of 0.85: to 1e-9 after 36 rounds, whatever the graph.
    Progress is written out every few rounds, so that a lost executor repeats only those.
    """
    strength = weights.groupBy("b").agg(F.sum("weight").alias("strength"))
    shares = stage(weights.join(strength, "b").select("a", "b", (F.col("weight") / F.col("strength")).alias("share")), "shares")
    strength = strength.withColumnRenamed("b", "member")
    total = strength.agg(F.count(F.lit(1)).alias("n"), F.sum("strength").alias("all")).first()
    if not total.n:
        return strength.select("member", F.lit(0.0).alias("score"))
    # Starting from shares of all links, the graph's own balance, leaves little to correct.
    scores = stage(strength.select("member", (F.col("strength") / total["all"]).alias("score"), F.lit(0.0).alias("earlier")), "scores")
    step = 1.0
    for number in range(1, rounds + 1):
        received = shares.join(scores, F.col("b") == F.col("member")).groupBy("a").agg(
            F.sum(F.col("share") * F.col("score")).alias("received"))
        new = F.lit((1 - DAMPING) / total.n) + DAMPING * F.col("received")
        scores = scores.join(received, F.col("member") == F.col("a")).select(
            "member", (F.lit(step) * (new - F.col("earlier")) + F.col("earlier")).alias("score"), F.col("score").alias("earlier"))
        step = 1 / (1 - DAMPING**2 / 2) if number == 1 else 1 / (1 - DAMPING**2 * step / 4)
        if number % rounds_per_stage == 0:
            scores = stage(scores, "scores")
    return scores.select("member", "score")
