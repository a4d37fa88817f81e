"""Connected components of a graph given as links, by alternating star contraction.

Every round points neighbours at the smallest node they can see: first the
larger neighbours of each node, then the smaller ones. Components shrink to
stars around their smallest node in a logarithmic number of rounds. Hubs are
safe: minima combine before the shuffle, and the joins can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import checkpoint_root


def _minimum(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_minimum(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller ``b``."""
    least = _minimum(links)
    return (links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def component_of(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node that isn't it.

    ``links`` has longs ``a`` and ``b``; order, repeats and self-links don't
    matter. Nodes without a link, and the smallest of each component, have no row.
    """
    checkpoint_root(links.sparkSession)
    state = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        state = _small_star(_large_star(state)).checkpoint()
