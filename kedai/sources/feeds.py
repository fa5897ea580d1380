"""The raw delivery tables: one row per delivered record, line or workbook row.

``web_orders`` (file_name, pos, received_at, payload), ``store_lines``
(file_name, line_no, received_at, line), ``customer_sheets`` and
``product_sheets`` (file_name, loaded_at, row_no, cells...).  A folder holds one
Parquet table per feed, named after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("web_orders", "store_lines", "customer_sheets", "product_sheets")


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Feeds whose records are parsed one by one; the workbook feeds are small and read as they are.
PARSED_FEEDS = ("web_orders", "store_lines")


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed table; parsed feeds stored as few big files are spread over all cores."""
    df = spark.read.parquet(feed_path(root, name))
    return spread(df) if name in PARSED_FEEDS else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer tasks than cores.

    A feed stored as one large file with one row group is read by one task;
    the per-record parsing that follows would then run on one core.  When the
    scan already has enough splits nothing changes, so large inputs are not
    shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
