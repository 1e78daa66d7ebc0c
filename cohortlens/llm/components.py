"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import broadcast_if_small, stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each turn every node takes the smallest name among its neighbours, then the
    name that this name has itself taken, so that chains shorten by half or more.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
    while True:
        small = broadcast_if_small(names)
        near = (both.join(small, both["b"] == small["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = (names.join(near, names["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        jump = small.select(F.col("node").alias("name"), F.col("component").alias("next"))
        turn = stored(lower.join(jump, F.col("component") == F.col("name"))
                      .select("node", "old", F.least("component", "next").alias("component")), "components")
        names = turn.select("node", "component")
        if turn.where("component < old").limit(1).count() == 0:
            return names
