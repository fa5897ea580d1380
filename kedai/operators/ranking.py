"""Month recency ranks and top-k by a measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import materialize


def with_year_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumn("year_", F.year(date_col)).withColumn("month_", F.month(date_col))


def ranked_months(sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    """The distinct (year, month) pairs with sales, numbered newest first.

    A null date forms a month of its own that ranks first (nulls first when
    descending) and matches no sale.  The window has no partition key, which is
    safe because it runs over distinct months, a set bounded by the calendar.
    """
    months = sales.select(F.year(date_col).alias("year_"), F.month(date_col).alias("month_")).distinct()
    order = Window.orderBy(F.col("year_").desc_nulls_first(), F.col("month_").desc_nulls_first())
    return months.withColumn("month_rank", F.row_number().over(order))


def latest_months(sales: DataFrame, n: int, date_col: str = "order_date") -> DataFrame:
    """The ``n`` newest months that have sales (gaps skipped); at most ``n`` rows."""
    return ranked_months(sales, date_col).where(F.col("month_rank") <= n).select("year_", "month_")


def in_latest_months(sales: DataFrame, n: int, date_col: str = "order_date") -> DataFrame:
    """Sales in the ``n`` newest months with sales.  The month list has at most n rows: broadcast."""
    months = F.broadcast(latest_months(sales, n, date_col))
    return with_year_month(sales, date_col).join(months, ["year_", "month_"], "left_semi")


def top_k(groups: DataFrame, k: int, rank_col: str, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """Numbers rows 1, 2, 3... by ``order`` (within ``partition``) and keeps ranks up to ``k``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return groups.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def count_strictly_better(values: DataFrame, value_col: str, better: str = "smaller",
                          partitions: int | None = None) -> DataFrame:
    """For each distinct value, how many rows hold a strictly better value.

    A global rank without a window over all rows: distinct values are counted,
    range-partitioned and sorted; each partition's running count is computed in
    parallel, and the only cross-partition step is a prefix sum over one total
    per partition.  Returns ``value_col`` and ``better_count``.
    """
    spark = values.sparkSession
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    key = F.col(value_col).asc() if better == "smaller" else F.col(value_col).desc()
    counts = values.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    # Stored once: range bounds come from a sample, so computing the partitions twice could place rows differently.
    ordered = materialize(counts.repartitionByRange(n_parts, key).withColumn("_part", F.spark_partition_id()), "ranked")
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ordered = ordered.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = ordered.groupBy("_part").agg(F.sum("_n").alias("_total"))
    # One row per partition: a window without partition key over at most n_parts rows.
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(value_col, (F.col("_offset") + F.col("_before")).cast("long").alias("better_count")))
