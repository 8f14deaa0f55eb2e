"""Connected components of links between documents, by passing on the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has the columns ``a`` and ``b``. In each round every id hangs itself and its neighbours
    under the smallest id among them; the links that remain are those to parents. It ends when all ids
    hang under the smallest of their component, after a number of rounds that grows with the logarithm
    of the longest chain. Every round is written to the shared checkpoint folder, so lost executors
    repeat one round at most. Ids without links are not listed.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Larger neighbours and the id itself go under the smallest neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        up = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = up.union(least.where("a <> root").select("a", F.col("root").alias("b"))).distinct()
        # Smaller neighbours go under the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        new = stage(small.union(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                new.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links = new
