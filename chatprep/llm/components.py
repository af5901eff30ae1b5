"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.sources.tables import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node next to them: the larger ones, or the smaller ones.

    The smallest neighbour comes from a partial aggregate and is joined back, so a node with very
    many neighbours is never gathered in one task.
    """
    if larger:
        sides = links.union(links.select("b", "a")).toDF("node", "near")
        smallest = sides.groupBy("node").agg(F.min("near").alias("low"))
        low = F.least("node", "low")
        return (sides.join(smallest, "node").filter(F.col("near") > F.col("node"))
                .select(F.col("near").alias("a"), low.alias("b")).distinct())
    sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    smallest = sides.groupBy("node").agg(F.min("near").alias("low"))
    joined = sides.join(smallest, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    return joined.union(smallest.select("node", "low")).filter("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node with a link.

    ``links`` has two columns of comparable ids. Rounds of pointing larger neighbours, then smaller
    ones, at the smallest node nearby turn each component into a star; the number of rounds grows
    with the logarithm of the number of nodes. Each round is written to the shared folder, which
    cuts the lineage and survives lost executors. No links give an empty result.
    """
    links = links.toDF("a", "b").filter("a != b").distinct()
    before = None
    while True:
        links = materialize(spark, _star(_star(links, larger=True), larger=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
