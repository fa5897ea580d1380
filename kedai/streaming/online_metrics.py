"""Online metrics defined over the order stream in delivery order.

The stream's rows are the orders the continuous loader accepts (the online
load with an unbounded window).  A file's position in the stream is its latest
arrival time, then its name.  Every metric here is computed from per-file
aggregates and bounded windows over files.  ``follow_orders`` keeps hourly revenue,
late orders and daily product totals up to date as the loader stores orders; the
other functions compute a metric over any stretch of the stream at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.contracts import MONEY
from kedai.functions.tiers import DEFAULT_CUTS
from kedai.sources.warehouse import Version, Warehouse

WATERMARK_HOURS = 48
# Half an hour between orders starts a new session.  Spark joins sessions that touch, so the gap ends just before.
SESSION_GAP = "1799 seconds 999999 microseconds"


def delivery_order(web_orders: DataFrame) -> DataFrame:
    """One row per delivered file with its latest arrival time and its position in the stream.

    The window has no partition key; it runs over one row per delivered file.
    """
    files = web_orders.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return files.withColumn("seq", F.row_number().over(Window.orderBy("received_at", "file_name")))


def with_watermark(rows: DataFrame, order: DataFrame, hours: int = WATERMARK_HOURS,
                   since: _dt.datetime | None = None) -> DataFrame:
    """Each stream row with the watermark of its file: the largest order time among rows of earlier files.

    ``since`` is the watermark that the stream had reached before the first of these files.
    """
    latest = rows.groupBy(F.col("source_file").alias("file_name")).agg(F.max("order_date").alias("_max"))
    earlier = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = (order.join(latest, "file_name", "left")
             .select(F.col("file_name").alias("source_file"), F.greatest(F.max("_max").over(earlier), F.lit(since).cast("timestamp")).alias("watermark")))
    flagged = rows.join(marks, "source_file", "left")
    limit = F.col("watermark") - F.expr(f"INTERVAL {hours} HOURS")
    return flagged.withColumn("late", F.col("watermark").isNotNull() & (F.col("order_date") < limit)) \
        .withColumn("_limit", limit)


def hourly_revenue(rows: DataFrame, order: DataFrame, hours: int = WATERMARK_HOURS,
                   since: _dt.datetime | None = None) -> DataFrame:
    """Orders and revenue per UTC hour of order time, leaving out rows behind the watermark."""
    kept = with_watermark(rows, order, hours, since).where(~F.col("late"))
    return (kept.groupBy(F.window("order_date", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").cast(MONEY).alias("revenue")))


def late_records(rows: DataFrame, order: DataFrame, hours: int = WATERMARK_HOURS,
                 since: _dt.datetime | None = None) -> DataFrame:
    """Rows behind the watermark, with how many whole hours they fall short of it."""
    late = with_watermark(rows, order, hours, since).where("late")
    short = F.floor((F.unix_micros("_limit") - F.unix_micros("order_date")) / 3_600_000_000)
    return late.select("order_id", "order_date", "source_file", short.cast("long").alias("lateness_hours"))


def daily_product_totals(rows: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC order day and product, late orders included."""
    return (rows.groupBy(F.to_date("order_date").alias("order_day"), "product_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("price").cast(MONEY).alias("revenue")))


def _add_totals(wh: Warehouse, table: str, totals: DataFrame, keys: tuple[str, ...]) -> Version:
    """Adds new totals to the stored ones, by the month of the first key; only months with new totals are written."""
    new = totals.withColumn("month", F.trunc(keys[0], "month"))
    stored, months = wh.latest(table), {str(r[0]) for r in new.select("month").distinct().collect()}
    old = wh.rows(stored, months) if stored else None
    sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in totals.columns if c not in keys]
    both = new if old is None else new.unionByName(old)
    return wh.publish(table, both.groupBy("month", *keys).agg(*sums), partition_by="month", replace_partitions=True)


def _add_rows(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Adds rows to those stored, under the number of the version that brings them."""
    stored = wh.latest(table)
    wh.publish(table, rows.withColumn("batch", F.lit(stored.version + 1 if stored else 1)), partition_by="batch",
               replace_partitions=True)


def follow_orders(wh: Warehouse, rows: DataFrame, files: DataFrame, hours: int = WATERMARK_HOURS) -> None:
    """Brings the tables kept over the order stream up to its newly stored ``rows``, which came in ``files``.

    ``daily_product_totals`` counts every order.  ``hourly_revenue`` leaves out those behind the
    watermark, which go to ``late_orders``.  An hour is added to ``closed_hours`` once the watermark
    has passed its end, so no order can change it any more.
    """
    order, mark = delivery_order(files), wh.read("order_watermark")
    since = mark.first()[0] if mark is not None else None
    reached = max(filter(None, (since, rows.agg(F.max("order_date")).first()[0])))
    _add_totals(wh, "daily_product_totals", daily_product_totals(rows), ("order_day", "product_id"))
    hourly = wh.rows(_add_totals(wh, "hourly_revenue", hourly_revenue(rows, order, hours, since), ("window_start",)))
    _add_rows(wh, "late_orders", late_records(rows, order, hours, since))
    if hourly is not None:
        end = F.col("window_start") + F.expr(f"INTERVAL {hours + 1} HOURS")
        new = end <= F.lit(reached) if since is None else (end > F.lit(since)) & (end <= F.lit(reached))
        _add_rows(wh, "closed_hours", hourly.where(new).drop("month"))
    wh.publish("order_watermark", wh.spark.createDataFrame([(reached,)], "reached timestamp"))


FOLLOWED = {"hourly_revenue": "window_start timestamp, orders long, revenue decimal(18,2)",
            "closed_hours": "window_start timestamp, orders long, revenue decimal(18,2)",
            "late_orders": "order_id string, order_date timestamp, source_file string, lateness_hours long",
            "daily_product_totals": "order_day date, product_id string, orders long, units long, revenue decimal(18,2)"}


def followed(wh: Warehouse, table: str) -> DataFrame:
    """The rows of a table that ``follow_orders`` keeps; none before the first."""
    rows, empty = wh.read(table), wh.spark.createDataFrame([], FOLLOWED[table])
    return empty if rows is None else rows.select(*empty.columns)


def customer_sessions(rows: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Shopping sessions per customer: an order more than ``gap`` after the previous one starts a new session.

    Uses Spark's session windows, which merge sessions within each partition
    before shuffling, so a very active account is not sessionised by one task
    from raw rows alone.
    """
    return (rows.where(F.col("order_date").isNotNull())
            .groupBy("customer_id", F.session_window("order_date", gap).alias("_s"))
            .agg(F.min("order_date").alias("session_start"), F.max("order_date").alias("session_end"),
                 F.count(F.lit(1)).alias("orders"), F.sum("price").cast(MONEY).alias("revenue"))
            .drop("_s"))


def tier_upgrades(rows: DataFrame, order: DataFrame, cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """The file after which a customer's cumulative online spend first exceeds each tier limit."""
    per_file = (rows.groupBy("customer_id", F.col("source_file").alias("file_name"))
                .agg(F.sum("price").alias("_spend"))
                .join(order.select("file_name", "seq"), "file_name"))
    running = Window.partitionBy("customer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_file.withColumn("_total", F.sum("_spend").over(running))
    medium, high = cuts
    reached = cumulative.select(
        "customer_id", "seq", "file_name",
        F.explode(F.array(F.when(F.col("_total") > medium, F.lit("Medium")),
                          F.when(F.col("_total") > high, F.lit("High")))).alias("tier"))
    first = reached.where(F.col("tier").isNotNull()).groupBy("customer_id", "tier") \
        .agg(F.min(F.struct("seq", "file_name")).alias("_first"))
    return first.select("customer_id", "tier", F.col("_first.file_name").alias("reached_file"))
