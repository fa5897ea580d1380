"""Staged sales to and from a relational database over JDBC.

Writes go out in batches from every task in parallel; the read-back splits the
table into ranges of a numeric column so that each task reads its own slice.
The caller supplies the URL and credentials (as connection properties); nothing
here opens a database of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000,
                 mode: str = "append", writers: int | None = None) -> None:
    """Write ``df`` to ``table``; ``writers`` caps concurrent connections."""
    out = df.coalesce(writers) if writers else df
    out.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)


def read_partitioned(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str,
                     partitions: int) -> DataFrame:
    """Read ``table`` in ``partitions`` slices of the numeric ``column``, bounds taken from the table."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)


def with_row_key(df: DataFrame, key: str, column: str = "row_key") -> DataFrame:
    """A stable numeric column for range-partitioned reads, hashed from the business key."""
    return df.withColumn(column, F.xxhash64(key))
