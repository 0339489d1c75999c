"""Connected components of a table of links, by star contraction in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.session import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(node, other)``: the smallest node that it reaches.

    Each round connects every node's larger neighbours to its smallest one,
    then its smaller neighbours likewise. Groups end as stars around their
    smallest node after a number of rounds that grows with the logarithm of
    their size. Nodes are only counted, joined and compared, so a group of any
    size is spread over tasks. Links to null and to a node itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.where(F.col("node") != F.col("other"))
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
             .distinct().checkpoint())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_lowest(both), "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        stars = larger.join(_lowest(larger), "node")
        pairs = (stars.select("node", F.col("low").alias("other"))
                 .unionByName(stars.select(F.col("other").alias("node"), F.col("low").alias("other")))
                 .where(F.col("node") != F.col("other")).distinct().checkpoint())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            return pairs.select("node", F.col("other").alias("component"))
        state = now
