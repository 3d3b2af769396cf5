"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import stage_table


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with ``least``, the smallest of its node ``u`` and all that ``u`` is linked to."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return links.join(least, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links(u, v)``; the root is the smallest node reachable.

    Each round links the larger neighbours of every node, then its smaller
    ones, to the smallest neighbour. Stars remain after a number of rounds
    logarithmic in the nodes. Every round is written to the shared work
    folder, so a lost executor costs one round at most.
    """
    links = stage_table(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        near = _nearest(larger)
        smaller = near.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = stage_table(smaller.union(near.select("u", F.col("least").alias("v"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
