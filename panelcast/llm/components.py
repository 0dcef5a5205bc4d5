"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links`(node, low): the smallest node that it reaches.

    Alternating stars: each node passes its smallest neighbour to the larger
    ones, then to the smaller ones, until every node links to the smallest of
    its component. Each step is two joins over the links; a node with many
    links is first reduced to its smallest neighbour before the shuffle, and
    its links stay spread over the join. Steps are written out, so a lost
    executor costs a re-read.
    """
    links = materialize(
        links.where("node <> low").select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        links = (
            both.join(least, "node").where("low > node and low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        ).distinct()
        links = materialize(links, "links")
        least = links.groupBy("node").agg(F.min("low").alias("least"))
        links = (
            links.join(least, "node")
            .select(F.explode(F.array(F.struct(F.col("low").alias("node"), "least"), F.struct("node", "least"))).alias("x"))
            .select("x.node", F.col("x.least").alias("low"))
            .where("node <> low")
            .distinct()
        )
        links = materialize(links, "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select("node", F.col("low").alias("component"))
