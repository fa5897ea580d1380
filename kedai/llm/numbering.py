"""Gapless numbers within a few groups of any size, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import materialize

# monotonically_increasing_id() holds the partition above this many bits and the row within it below.
ROW_BITS = 33


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str = "position") -> DataFrame:
    """``df`` with a long column ``name`` that counts 0, 1, 2... within ``group`` following ``order``.

    Rows are range-partitioned and sorted by group and order, then written once, so
    every row knows its partition and its place in it.  A running sum over one count
    per partition turns that into a global position, and the first position of each
    group is subtracted.  A group that holds most rows spreads over many partitions.
    ``group`` and ``order`` together should tell rows apart, or the largest set of
    equal keys shares a partition.  Groups are few, such as shards or lengths up to a
    limit: the first position of each goes to all tasks, so the rows are shuffled once.
    """
    keys = [*group, *order]
    row = F.col("_row")
    placed = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = (placed.withColumn("_part", F.shiftright(row, ROW_BITS))
              .withColumn("_row", row.bitwiseAND(F.lit((1 << ROW_BITS) - 1))))
    # One row per partition of the range exchange, whatever the size of the data.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    placed = (placed.join(F.broadcast(offsets), "_part")
              .withColumn(name, F.col("_offset") + F.col("_row")).drop("_part", "_row", "_offset"))
    if not group:
        return placed
    same = [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in group]
    first = placed.groupBy(*[F.col(c).alias(f"_first_{c}") for c in group]).agg(F.min(name).alias("_first"))
    condition = same[0]
    for extra in same[1:]:
        condition = condition & extra
    return (placed.join(F.broadcast(first), condition).withColumn(name, (F.col(name) - F.col("_first")).cast("long"))
            .drop("_first", *[f"_first_{c}" for c in group]))
