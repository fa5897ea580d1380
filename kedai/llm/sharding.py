"""Dividing documents into even shards that keep linked documents together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.numbering import number_rows
from kedai.session import materialize


def _quotas(demand: np.ndarray, held: np.ndarray, capacity: int) -> np.ndarray:
    """The share of each wanted move (from, to) that leaves no shard above its capacity."""
    share = np.ones_like(demand, float)
    for _ in range(50):
        flow = demand * share
        room = np.maximum(capacity - held + flow.sum(1), 0)
        inflow = flow.sum(0)
        if (inflow <= room + 0.5).all():
            break
        share *= np.minimum(1, room / np.maximum(inflow, 1))
    return share


def _held(rows: DataFrame, shards: int) -> np.ndarray:
    """Rows in each shard."""
    held = np.zeros(shards, np.int64)
    for r in rows.groupBy("shard").count().collect():
        held[r["shard"]] = r["count"]
    return held


def _propagate(linked: DataFrame, taken: np.ndarray, capacity: int, rounds: int, whole: bool) -> DataFrame:
    """Moves linked documents towards the shard that holds most of their group, as far as quotas allow.

    ``taken`` rows of each shard's capacity are not theirs to use.  With ``whole``, every
    group fits a shard: documents also swap places between full shards, and groups that
    are still cut when a round no longer halves their number are united over the quotas.
    """
    shards = len(taken)
    wanted = np.inf
    for turn in range(rounds + whole):
        held = taken + _held(linked, shards)
        open_ = [s for s in range(shards) if whole or held[s] < capacity]
        cells = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
        # Among shards with equally many a hash decides, so that no shard is favoured.
        weight = F.struct("n", F.xxhash64("group", "shard", F.lit(turn)).alias("tie"), "shard")
        best = (cells.where(F.col("shard").isin(open_)).groupBy("group").agg(F.max(weight).alias("_best")))
        moves = materialize(cells.join(best, "group").where(F.col("_best") > weight)
                            .select("group", "shard", F.col("_best.shard").alias("target"), "n"), "moves")
        demand = np.zeros((shards, shards))
        for r in moves.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect():  # at most shards squared
            demand[r["shard"], r["target"]] = r["n"]
        if not demand.any():
            break
        last = whole and (turn == rounds or demand.sum() > wanted / 2)
        wanted = demand.sum()
        quotas = np.ones_like(demand) if last else _quotas(demand, held, capacity)
        share = F.array(*[F.lit(float(x)) for x in quotas.ravel()])
        chance = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        goes = F.col("target").isNotNull() & (chance < F.get(share, F.col("shard") * shards + F.col("target")))
        linked = materialize(
            linked.join(moves.drop("n"), ["group", "shard"], "left")
            .select("doc_id", "group", F.when(goes, F.col("target")).otherwise(F.col("shard")).alias("shard")), "labels")
        if last:
            break
    return linked


def _by_shard(values: np.ndarray, shard: Column) -> Column:
    return F.get(F.array(*[F.lit(int(v)) for v in values]), shard)


def balanced_shards(docs: DataFrame, shards: int = 16, rounds: int = 20) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; the shards' row counts differ by one at most.

    ``docs`` has a unique ``doc_id`` and a ``group``: documents of one group are linked.
    Balanced label propagation starts from a hash of the id.  In each round the linked
    documents move to the shard that holds most of their group, under quotas that keep
    every shard near its share of all rows; after ``rounds`` at most, each group that fits
    a shard is in one.  A group larger than a shard fills several.  Documents without links
    in their shard then make the counts exact, and if those run out, whole groups, the
    smallest first; each shard cuts a few of them at most.
    ``slot`` counts 0, 1, 2... in each shard.  A null group links to nothing.
    """
    docs = materialize(docs, "documents")
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    groups = docs.where(F.col("group").isNotNull()).groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    linked = materialize(docs.join(groups.where(F.col("_n") > 1), "group")
                         .select("doc_id", "group", "_n", start.alias("shard")), "labels")
    total = docs.count()
    due = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    capacity = int(due.min())
    # Groups that fit a shard settle first; larger ones share the room that is left.
    fit, larger = (linked.where(c).drop("_n") for c in (F.col("_n") <= capacity, F.col("_n") > capacity))
    fit = _propagate(fit, np.zeros(shards, np.int64), capacity, rounds, True)
    linked = fit.unionByName(_propagate(larger, _held(fit, shards), capacity, rounds, False))

    partners = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("_partners"))
    tied = linked.join(partners, ["group", "shard"]).select("doc_id", F.col("shard").alias("_shard"), "_partners")
    placed = (docs.join(tied, "doc_id", "left").withColumn("shard", F.coalesce("_shard", start))
              .withColumn("_partners", F.coalesce("_partners", F.lit(1))).drop("_shard"))
    placed = materialize(number_rows(placed, ["shard"], ["_partners", "group", "doc_id"], "_place"), "placed")
    held = _held(placed, shards)
    # The first of a shard with too many rows leave, and fill those with too few in turn.
    leaving, missing = np.maximum(held - due, 0), np.maximum(due - held, 0)
    shard, place = F.col("shard"), F.col("_place")
    leaves = place < _by_shard(leaving, shard)
    turn = _by_shard(np.cumsum(leaving) - leaving, shard) + place
    filled = np.cumsum(missing) - missing
    target = sum((F.when(turn >= int(end), 1).otherwise(0) for end in np.cumsum(missing)), F.lit(0))
    return (placed.withColumn("_to", F.when(leaves, target).otherwise(shard))
            .withColumn("slot", F.when(leaves, turn - _by_shard(filled, F.col("_to")) + _by_shard(held, F.col("_to")))
                        .otherwise(place - _by_shard(leaving, shard)).cast("long"))
            .withColumn("shard", F.col("_to").cast("int")).drop("_to", "_place", "_partners"))
