"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Tasks that share the links of one node.
PARTS = 16


def with_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """``pairs`` with the ``m`` that ``least`` holds for their ``a``.

    A node may have a large part of all links, so they are dealt by their other
    end too, and every part gets a copy of the node's ``m``.
    """
    part = F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return pairs.withColumn("part", part).join(least.select("a", "m", every.alias("part")), ["a", "part"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    with a link.

    ``links`` holds pairs ``a``, ``b`` of integers or strings in any order,
    repeats and loops allowed; pairs with a NULL are ignored. Each round links
    every node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star around its smallest
    node. Rounds grow with the logarithm of the component size, the pairs
    never outnumber the links, and all of it stays in Spark.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = materialize(pairs.distinct(), "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"), F.max("b").alias("top"))
        larger = with_least(both.where(F.col("b") > F.col("a")), least.where(F.col("top") > F.col("a")))
        larger = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("top"))
        smaller = with_least(larger, least.where(F.col("top") > F.col("m"))).where(F.col("b") != F.col("m"))
        smaller = smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(smaller.union(least.select("a", "m")).distinct(), "links")
        before, state = state, pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
