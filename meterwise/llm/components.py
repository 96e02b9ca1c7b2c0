"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of the links (a, b) to the smallest node that it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour.  The number of
    links never grows and the rounds grow with the logarithm of the longest
    path.  Each round is written to the shared scratch folder.  A node with very
    many links is joined on both sides by plain joins, which adaptive execution
    splits.

    Returns (node, component) for nodes with a link to another node; links with
    a NULL end are left out.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lower, "a")
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("low").alias("b")))
        counted = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")]
        links, seen = materialize(small.where("a > b").distinct(), "links", observe=counted)
        if (seen["n"], seen["h"]) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = (seen["n"], seen["h"])
