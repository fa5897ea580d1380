"""Delivery monitoring and data-quality reports over the feeds, staging and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.contracts import MONEY
from kedai.functions.json import is_number_type, json_type
from kedai.functions.time import JAKARTA, local_date
from kedai.operators.history import interval_faults
from kedai.operators.validation import bad_record_counts
from kedai.plans.online import ORDER_FIELDS

LATE_HOURS = 48


def late_arrivals(online: DataFrame, web_orders: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per source file: loaded orders, how many arrived more than ``late_hours`` after their order time,
    and the largest lag in whole hours (rounded toward zero)."""
    arrivals = web_orders.groupBy(F.col("file_name").alias("source_file")).agg(F.max("received_at").alias("_recv"))
    lag_micros = F.unix_micros("_recv") - F.unix_micros("order_date")
    return (online.join(arrivals, "source_file")
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(lag_micros > F.lit(late_hours * 3600 * 1_000_000)).alias("late_orders"),
                 F.max(F.when(lag_micros >= 0, F.floor(lag_micros / 3_600_000_000))
                       .otherwise(F.ceil(lag_micros / 3_600_000_000))).cast("long").alias("max_lag_hours")))


def _normalised_json(variant: F.Column, name: str) -> F.Column:
    """A field's JSON value for comparison: numbers by value, strings tagged, missing equal to null."""
    t = json_type(variant, name)
    value = F.try_variant_get(variant, f"$.{name}", "variant")
    number = F.try_variant_get(value, "$", "decimal(38,18)")
    return (F.when(t.isNull() | (t == "VOID"), F.lit(None))
            .when(t == "STRING", F.concat(F.lit("s:"), F.try_variant_get(value, "$", "string")))
            .when(is_number_type(t) & number.isNotNull(), F.concat(F.lit("n:"), number.cast("string")))
            .when(is_number_type(t), F.concat(F.lit("d:"), F.try_variant_get(value, "$", "double").cast("string")))
            .otherwise(F.concat(F.lit("j:"), F.to_json(value))))


def duplicate_deliveries(web_orders: DataFrame) -> DataFrame:
    """Order ids found in two or more delivered records, with how many files and distinct variants."""
    v = F.try_parse_json("payload")
    records = (web_orders.select("file_name", "pos", v.alias("_v"))
               .where(json_type(F.col("_v"), "order_id") == "STRING")
               .select("file_name", "pos",
                       F.try_variant_get("_v", "$.order_id", "string").alias("order_id"),
                       F.struct(*[_normalised_json(F.col("_v"), f).alias(f)
                                  for f in ORDER_FIELDS if f != "order_id"]).alias("_values"))
               .dropDuplicates(["file_name", "pos"]))
    return (records.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("file_name").alias("files"),
                 F.count_distinct("_values").alias("variants"))
            .where(F.col("deliveries") >= 2))


def customer_file_key_conflicts(customer_sheets: DataFrame) -> DataFrame:
    """Customer ids repeated inside one workbook with differing name or email (null equals null)."""
    rows = customer_sheets.dropDuplicates(["file_name", "row_no"]).where(F.col("customer_id").isNotNull())
    return (rows.groupBy("file_name", "customer_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("name", "email")).alias("variants"),
                 F.min("row_no").cast("int").alias("first_row_no"))
            .where((F.col("rows") >= 2) & (F.col("variants") >= 2)))


def product_price_changes(product_history: DataFrame) -> DataFrame:
    """Every version whose predecessor (the version ending where it starts) has a different price.

    The percentage is null where the old price was zero.
    """
    prev = product_history.select("product_id", F.col("valid_to").alias("valid_from"),
                                  F.col("price").alias("old_price"))
    return (product_history.join(prev, ["product_id", "valid_from"])
            .where(F.col("price") != F.col("old_price"))
            .select("product_id", F.col("valid_from").alias("changed_at"), "old_price",
                    F.col("price").alias("new_price"),
                    (F.try_divide(F.col("price") - F.col("old_price"), F.col("old_price")) * 100).cast("double")
                    .alias("change_pct")))


def customer_change_log(customer_history: DataFrame) -> DataFrame:
    """Per customer: versions held, first and last start, and how often email and name changed."""
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    with_prev = (customer_history
                 .withColumn("_email_changed", F.lag("email").over(order).isNotNull()
                             & (F.lag("email").over(order) != F.col("email")))
                 .withColumn("_name_changed", F.lag("name").over(order).isNotNull()
                             & (F.lag("name").over(order) != F.col("name"))))
    return (with_prev.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("valid_from").alias("first_seen"),
                 F.max("valid_from").alias("last_change"),
                 F.count_if("_email_changed").alias("email_changes"),
                 F.count_if("_name_changed").alias("name_changes")))


def history_interval_check(customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    """One row per history with its key and version counts and the three fault counts."""
    return (interval_faults(customer_history, "customer_id", "customer_history")
            .unionByName(interval_faults(product_history, "product_id", "product_history")))


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more current customers."""
    key = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    return (customers.where(F.col("email").isNotNull()).select(key.alias("email_key"), "customer_id")
            .groupBy("email_key")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sort_array(F.collect_set("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def feed_daily_volume(web_orders: DataFrame, store_lines: DataFrame, customer_sheets: DataFrame,
                      product_sheets: DataFrame, zone: str = JAKARTA) -> DataFrame:
    """Files and distinct records received per feed and local calendar day, valid or not."""
    def volume(df: DataFrame, feed: str, time_col: str, record_col: str, counted: Column = F.lit(True)) -> DataFrame:
        day = local_date(F.col(time_col), zone)
        return (df.groupBy(F.lit(feed).alias("feed"), day.alias("received_date"))
                .agg(F.count_distinct("file_name").alias("files"),
                     F.count_distinct(F.when(counted, F.struct("file_name", record_col))).alias("records")))
    return (volume(web_orders, "web_orders", "received_at", "pos")
            .unionByName(volume(store_lines, "store_lines", "received_at", "line_no", F.col("line_no") != 1))
            .unionByName(volume(customer_sheets, "customer_sheets", "loaded_at", "row_no"))
            .unionByName(volume(product_sheets, "product_sheets", "loaded_at", "row_no"))
            .groupBy("feed", "received_date").agg(F.sum("files").alias("files"), F.sum("records").alias("records")))


def store_file_resends(store_lines: DataFrame) -> DataFrame:
    """Store files whose set of (line_no, line) equals an earlier file's, with that earliest file.

    Files are fingerprinted by an order-free sum of two independent line hashes
    and their distinct line count; candidates with equal fingerprints are then
    verified exactly by joining their lines, so a hash collision cannot produce a
    wrong row.
    """
    lines = store_lines.select("file_name", "line_no", "line", "received_at")
    distinct_lines = lines.select("file_name", "line_no", "line").distinct()
    prints = (distinct_lines.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("_pairs"), F.count_distinct("line_no").alias("lines"),
                   F.sum(F.hash("line_no", "line").cast("long")).alias("_h1"),
                   F.sum(F.xxhash64(F.lit("k"), "line", "line_no") % F.lit(1 << 31)).alias("_h2")))
    arrival = lines.groupBy("file_name").agg(F.max("received_at").alias("_recv"))
    files = prints.join(arrival, "file_name")
    first = Window.partitionBy("_pairs", "_h1", "_h2").orderBy("_recv", "file_name")
    candidates = (files.withColumn("original_file", F.first("file_name").over(first))
                  .where(F.col("file_name") != F.col("original_file")))
    # Exact check: no line of either file is missing from the other.
    pairs = candidates.select("file_name", "original_file")
    left = distinct_lines.join(pairs, "file_name")
    right = distinct_lines.select(F.col("file_name").alias("original_file"), "line_no", "line")
    missing = (left.join(right, ["original_file", "line_no", "line"], "left_anti")
               .select("file_name").distinct())
    return (candidates.join(missing, "file_name", "left_anti")
            .select("file_name", "original_file", F.col("lines").cast("long")))


def rejected_files_report(online_records: DataFrame, offline_records: DataFrame, customer_rows: DataFrame,
                          product_rows: DataFrame) -> DataFrame:
    """One line per rejected delivery of any feed: distinct bad records and the first one's position."""
    parts = []
    for feed, records in (("web_orders", online_records), ("store_lines", offline_records),
                          ("customer_sheets", customer_rows), ("product_sheets", product_rows)):
        parts.append(bad_record_counts(records).select(F.lit(feed).alias("feed"), "file_name", "bad_rows",
                                                       "first_row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_reconciliation(online: DataFrame, offline: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Month by month revenue in staging, fact and mart, and whether the three agree."""
    zero = F.lit(0).cast(MONEY)

    def monthly(df: DataFrame, date: F.Column, amount: str, side: str) -> DataFrame:
        return (df.groupBy(F.year(date).alias("year_"), F.month(date).alias("month_"))
                .agg(F.sum(amount).alias("_amount"))
                .select("year_", "month_", *[(F.col("_amount") if s == side else zero).alias(s)
                                             for s in ("staging_revenue", "fact_revenue", "mart_revenue")]))
    sides = (monthly(online, F.to_date("order_date"), "price", "staging_revenue")
             .unionByName(monthly(offline, F.col("transaction_date"), "price", "staging_revenue"))
             .unionByName(monthly(fact, F.col("order_date"), "price", "fact_revenue"))
             .unionByName(monthly(mart, F.col("order_date"), "total_price_paid", "mart_revenue")))
    totals = sides.groupBy("year_", "month_").agg(
        *[F.sum(s).cast(MONEY).alias(s) for s in ("staging_revenue", "fact_revenue", "mart_revenue")])
    return totals.withColumn("agrees", (F.col("staging_revenue") == F.col("fact_revenue"))
                             & (F.col("fact_revenue") == F.col("mart_revenue")))


def cross_channel_id_conflicts(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Sale ids used by both channels, which the fact write refuses."""
    o = online.select(F.col("order_id").alias("sale_id"), F.col("source_file").alias("online_file"),
                      F.col("price").alias("online_price"))
    s = offline.select(F.col("transaction_id").alias("sale_id"), F.col("source_file").alias("offline_file"),
                       F.col("price").alias("offline_price"))
    return o.join(s, "sale_id").select("sale_id", "online_file", "offline_file", "online_price", "offline_price")
