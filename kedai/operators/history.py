"""Versioned dimension history (slowly changing dimension, type 2).

Deliveries are replayed in order.  For one key and one delivery: an open
version closes when any of the delivery's rows for the key differs from it in a
tracked column, and a key left without an open version gets one from its first
row.  Replaying deliveries one after another would make one Spark job per
delivery; instead this module uses a property of the rule:

    after any delivery that holds the key, the open version's tracked values
    equal the first row of that delivery.

(If every row equals the open version nothing changes; otherwise the version
closes and the first row opens the next.)  So whether a delivery changes the key
depends only on the delivery itself and on the first row of the previous
delivery holding the key.  That makes the whole replay one aggregation per
(key, delivery) and one window per key, whose partitions are as long as the
number of deliveries of that key, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.functions.keys import changed, surrogate_key


def replay_versions(deliveries: DataFrame, key: str, tracked: Sequence[str], carried: Sequence[str] = (),
                    now_col: str = "now", file_col: str = "file_name", row_col: str = "row_no",
                    history: DataFrame | None = None) -> DataFrame:
    """Apply accepted deliveries to ``history`` (or to an empty one) and return the new history.

    ``deliveries`` has one row per delivered row: the key, tracked and carried
    columns, the delivery's name, its ``now`` and the row's position.  The result
    has ``record_id, key, tracked..., carried..., valid_from, valid_to``;
    intervals are half-open and a null ``valid_to`` marks the open version.
    Versions of ``history`` that were already closed pass through unchanged, and
    ids are a hash of key and ``valid_from``, so a retry reproduces them.
    """
    tracked, carried = list(tracked), list(carried)
    values = tracked + carried
    state = F.struct(*[F.col(c) for c in tracked])
    per_file = (deliveries.groupBy(key, file_col, now_col)
                .agg(F.min(F.struct(F.col(row_col), *[F.col(c) for c in values])).alias("_first"),
                     F.min(state).alias("_lo"), F.max(state).alias("_hi")))
    steps = per_file.select(key, F.col(file_col).alias("_file"), F.col(now_col).alias("_now"),
                            *[F.col(f"_first.{c}").alias(c) for c in values],
                            (F.col("_lo") != F.col("_hi")).alias("_multi"),
                            F.lit(None).cast("string").alias("record_id"))
    closed = None
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull())
        closed = history.where(F.col("valid_to").isNotNull())
        steps = open_versions.select(key, F.lit("").alias("_file"), F.col("valid_from").alias("_now"),
                                     *values, F.lit(False).alias("_multi"), "record_id").unionByName(steps)
    order = Window.partitionBy(key).orderBy("_now", "_file")
    previous = [F.lag(c).over(order) for c in tracked]
    is_change = ((F.row_number().over(order) == 1) | F.col("_multi")
                 | changed(previous, [F.col(c) for c in tracked]))
    events = steps.withColumn("_change", is_change).where("_change")
    versions = events.select(
        F.coalesce(F.col("record_id"), surrogate_key(F.col(key), F.col("_now"))).alias("record_id"),
        key, *values, F.col("_now").alias("valid_from"),
        F.lead("_now").over(Window.partitionBy(key).orderBy("_now", "_file")).alias("valid_to"))
    if closed is not None:
        versions = versions.unionByName(closed.select(*versions.columns))
    return versions


def current_versions(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The open versions (null ``valid_to``), without the history columns."""
    return history.where(F.col("valid_to").isNull()).select(*columns)


def versions_as_of(history: DataFrame, at, columns: Sequence[str]) -> DataFrame:
    """The version valid at instant ``at``: ``valid_from <= at < valid_to`` (open end when null)."""
    at_col = F.lit(at)
    return (history.where((F.col("valid_from") <= at_col)
                          & (F.col("valid_to").isNull() | (at_col < F.col("valid_to"))))
            .select(*columns))


def interval_faults(history: DataFrame, key: str, name: str) -> DataFrame:
    """Counts of keys, versions and faults of one history, as one row.

    open faults: keys without exactly one open version; overlap faults:
    unordered pairs of versions of one key that share an instant; empty faults:
    versions with ``valid_to <= valid_from``.  Overlaps come from a sweep over
    each key's interval ends and starts (ends first at equal times, since
    intervals are half-open): a start overlaps every interval still active, so
    a running sum counts the pairs without forming them.
    """
    vf, vt = F.col("valid_from"), F.col("valid_to")
    nonempty = history.where(vt.isNull() | (vt > vf))
    starts = nonempty.select(key, vf.alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"))
    ends = nonempty.where(vt.isNotNull()).select(key, vt.alias("_t"), F.lit(0).alias("_kind"),
                                                 F.lit(-1).alias("_delta"))
    sweep = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    active = starts.unionByName(ends).withColumn("_active", F.coalesce(F.sum("_delta").over(sweep), F.lit(0)))
    overlaps = (active.where(F.col("_kind") == 1).groupBy(key)
                .agg(F.sum("_active").alias("_overlaps"), F.lit(0).alias("_versions"), F.lit(0).alias("_open"),
                     F.lit(0).alias("_empty")))
    counts = (history.groupBy(key)
              .agg(F.lit(0).cast("long").alias("_overlaps"), F.count(F.lit(1)).alias("_versions"),
                   F.count_if(vt.isNull()).alias("_open"), F.count_if(vt.isNotNull() & (vt <= vf)).alias("_empty")))
    per_key = (counts.unionByName(overlaps.select(*counts.columns)).groupBy(key)
               .agg(*[F.sum(c).alias(c) for c in ("_overlaps", "_versions", "_open", "_empty")]))
    return per_key.agg(
        F.lit(name).alias("history"),
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("versions"),
        F.count_if(F.col("_open") != 1).alias("open_faults"),
        F.coalesce(F.sum("_overlaps"), F.lit(0)).cast("long").alias("overlap_faults"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("long").alias("empty_faults"))
