"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that ``links`` joins to another one.

    ``component`` is the smallest node reachable, itself included.  Each round points
    the larger neighbours of every node at its smallest neighbour, then the smaller
    ones, so a chain halves per round and the link count never grows (Kiveris et al.,
    "Connected Components in MapReduce and Beyond").  Minimums combine before their
    shuffle and the joins may split a hub.  It runs until no link changes.  Null ends
    and self-links are ignored; no links give no rows.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    stars, before = materialize(pairs.distinct(), "links"), None
    while (state := _fingerprint(stars)) != before:
        before = state
        both = stars.select("hi", "lo").union(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("_m")).select("hi", F.least("hi", "_m").alias("_m"))
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        large = (stars.select(F.col("lo").alias("hi"), F.col("hi").alias("_far")).join(smallest, "hi")
                 .select(F.col("_far").alias("hi"), F.col("_m").alias("lo")).distinct())
        large = materialize(large, "links")
        # Every smaller neighbour of a node moves there too, and so does the node.
        least = large.groupBy("hi").agg(F.min("lo").alias("_m"))
        small = (large.join(least, "hi").where(F.col("lo") != F.col("_m"))
                 .select(F.col("lo").alias("hi"), F.col("_m").alias("lo")))
        stars = materialize(small.union(least.select("hi", F.col("_m").alias("lo"))).distinct(), "links")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
