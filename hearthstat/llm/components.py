"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): the smallest node that links lead to.

    Every round points each node, and the larger nodes next to it, at the
    smallest node nearby, which halves long chains. Rounds are joins and minima
    over the table of links, each written to the shared folder; they end when a
    round changes nothing. No component is gathered in one task.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    before = None
    while True:
        # Larger neighbours move to the smallest node next to the one between them.
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Smaller neighbours of a node move to the smallest of them.
        edges = edges.where("a > b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                               .alias("e")).select("e.*").where("a > b").distinct()
        edges = materialize(spark, edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
