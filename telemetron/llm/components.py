"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows of a few numbers that one task handles with ease.
ROWS_A_TASK = 100_000


def checkpoint_narrow(rows: DataFrame) -> DataFrame:
    """Write narrow ``rows`` and read them in as many tasks as they are worth.

    A loop over small tables otherwise leaves behind a file for each step, task and partition.
    """
    rows = rows.checkpoint()
    return rows.coalesce(1 + rows.count() // ROWS_A_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours, then
    its smaller ones, at the smallest of them.  The number of rounds grows with the logarithm
    of the longest path.  A node with very many neighbours only takes part in partial minima
    and in joins that Spark can split.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = (smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")).distinct())
        links = checkpoint_narrow(links)
        roles = (links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
                 .union(links.select("b", F.lit(0), F.lit(1)))
                 .groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")))
        if roles.where("below > 1 or below + above > 1").isEmpty():  # every node points at an end
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
