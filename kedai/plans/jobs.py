"""Runnable jobs: each takes a session and the folder holding the four delivery tables.

These are the entry points a scheduler or a user calls.  Each builds the
staging, history, dimension and fact plans it needs from the raw deliveries
(``kedai.plans.build.SalesBuild``) and returns the job's result as a DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.contracts import (CUSTOMER_HISTORY, CUSTOMERS, MART_SALES_DAILY, OFFLINE_SALES, ONLINE_SALES,
                             PRODUCT_HISTORY, PRODUCTS, TableContract)
from kedai.plans import analytics, customer_links, models, quality, refresh, reports
from kedai.plans import offline as offline_plan
from kedai.plans import online as online_plan
from kedai.streaming import online_metrics
from kedai.plans.build import SalesBuild
from kedai.plans.customers import customers_as_of
from kedai.plans.fact import MART_KEYS, OFFLINE, ONLINE, order_month
from kedai.plans.withdrawals import withdraw_files
from kedai.session import materialize, prepare, scratch_path
from kedai.sources.files import json_array_records, json_files
from kedai.sources.warehouse import RefusedWrite, Warehouse
from kedai.sources.workbooks import customer_sheet_rows, damaged_workbooks, workbook_rows


# The two years of sales that the jobs over the raw feeds cover.
ONLINE_SPAN = (online_plan.DEFAULT_START, online_plan.DEFAULT_END)
STORE_SPAN = (offline_plan.DEFAULT_START, offline_plan.DEFAULT_END)

UNREADABLE = "not one complete JSON array of objects"


def _build(spark: SparkSession, root: str, **kwargs) -> SalesBuild:
    return SalesBuild.from_folder(spark, root, **kwargs)


# Staging, histories, dimensions, fact and mart.

# Each stores its table in the ``warehouse`` folder, by default a new one, and returns the table's rows.  Rejected
# files and the rows that made a write refused are stored beside it.

def _warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    prepare(spark)
    return Warehouse(spark, folder or scratch_path(spark, "warehouse"))


def _stored_channel(spark: SparkSession, root: str, folder: str | None, contract: TableContract,
                    span: refresh.Bounds) -> DataFrame:
    wh, report = _warehouse(spark, folder), refresh.RefreshReport()
    refresh.load_channel(spark, root, wh, contract.name, _dt.datetime.now(_dt.timezone.utc), report, span)
    report.store(wh)
    stored = wh.read(contract.name)
    return spark.createDataFrame([], contract.schema) if stored is None else stored.select(*contract.columns)


def _stored_history(spark: SparkSession, root: str, folder: str | None, contract: TableContract) -> DataFrame:
    wh, report = _warehouse(spark, folder), refresh.RefreshReport()
    refresh.load_history(spark, root, wh, contract.name, report)
    report.store(wh)
    return refresh.stored_rows(wh, contract.name, contract)


def _replaced(spark: SparkSession, folder: str | None, replace: Callable[..., DataFrame], *args, **options) -> DataFrame:
    wh, report = _warehouse(spark, folder), refresh.RefreshReport()
    rows = replace(wh, *args, report, **options)
    report.store(wh)
    return rows


def load_online_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validated in-window web orders, one row per order id, from the earliest accepted delivery."""
    return _stored_channel(spark, root, warehouse, ONLINE_SALES, ONLINE_SPAN)


def load_web_order_files(spark: SparkSession, files: str, warehouse: str | None = None) -> DataFrame:
    """Loads the web orders of real JSON files; each file's outcome and the orders stored from it.

    ``files`` is a folder that all executors can read.  A file that is not one complete JSON
    array of objects is ``unreadable``: it loads nothing and stops no other.  The stored
    ledger also has the first violation of each rejected file.
    """
    wh, report = _warehouse(spark, warehouse), refresh.RefreshReport()
    found = materialize(json_files(spark, files), "json-files")
    unusable = found.where("not readable").select("file_name", "received_at", F.lit(UNREADABLE).alias("error"))
    refresh.load_deliveries(wh, "online_sales", json_array_records(spark, files), _dt.datetime.now(_dt.timezone.utc), report,
                            ONLINE_SPAN, unusable)
    report.store(wh)
    ledger, stored = wh.files("online_sales"), wh.read("online_sales")
    if ledger is None:  # no file, or only empty arrays
        return found.select("file_name", F.lit("loaded").alias("outcome"), F.lit(0).cast("long").alias("loaded_orders"))
    rejected = ledger.where("not accepted").select("file_name").distinct().withColumn("_rejected", F.lit(True))
    orders = stored.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_orders"))
    outcome = F.when(~F.col("readable"), "unreadable").when(F.col("_rejected"), "rejected").otherwise("loaded")
    return (found.join(rejected, "file_name", "left").join(orders, "file_name", "left")
            .select("file_name", outcome.alias("outcome"), F.coalesce("_orders", F.lit(0)).cast("long").alias("loaded_orders")))


def load_offline_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validated in-window store transactions, one row per transaction id."""
    return _stored_channel(spark, root, warehouse, OFFLINE_SALES, STORE_SPAN)


def load_customer_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Customer history after replaying every accepted workbook."""
    return _stored_history(spark, root, warehouse, CUSTOMER_HISTORY)


def load_customer_workbooks(spark: SparkSession, files: str, warehouse: str | None = None) -> DataFrame:
    """Customer history after replaying the real .xlsx workbooks in ``files``, a folder that all executors can read.

    Registration dates may be date cells or text.  A damaged workbook changes nothing, stops
    no other, and is reported beside those rejected for a bad row.
    """
    wh, report = _warehouse(spark, warehouse), refresh.RefreshReport()
    rows = materialize(workbook_rows(spark, files), "workbook-rows")
    refresh.replay_sheets(wh, "customer_history", customer_sheet_rows(rows), report, damaged_workbooks(rows))
    report.store(wh)
    return refresh.stored_rows(wh, "customer_history", CUSTOMER_HISTORY)


def load_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The current customer dimension."""
    return _replaced(spark, warehouse, refresh.replace_table, "customers", _build(spark, root).customers, CUSTOMERS)


def load_product_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Product history after replaying every accepted catalogue."""
    return _stored_history(spark, root, warehouse, PRODUCT_HISTORY)


def load_products(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The current product dimension."""
    return _replaced(spark, warehouse, refresh.replace_table, "products", _build(spark, root).products, PRODUCTS)


def load_fact_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The unified sales fact with current names."""
    return _replaced(spark, warehouse, refresh.replace_fact, _build(spark, root).fact)


def load_mart_sales_daily(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The daily sales mart."""
    return _replaced(spark, warehouse, refresh.replace_table, "mart_sales_daily", order_month(_build(spark, root).mart),
                     MART_SALES_DAILY, key=MART_KEYS, required=MART_KEYS, partition_by="order_month")


def publish_clean_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """All sales with repaired customer ids; those with a ``problem`` are quarantined, the others published."""
    b = _build(spark, root)
    return _replaced(spark, warehouse, refresh.publish_clean_fact, b.fact, b.customers)


def nightly_sales_load(spark: SparkSession, root: str, warehouse: str | None = None,
                       now: _dt.datetime = _dt.datetime(2025, 1, 1, 2, tzinfo=_dt.timezone.utc),
                       catch_up_from: str = "2024-12-01") -> DataFrame:
    """Sales stored by a scheduled run at ``now`` without bounds (1) and by a catch-up run from a given date (2)."""
    wh = _warehouse(spark, warehouse)
    stored = spark.createDataFrame([], "channel string, sale_id string, run int, source_file string")
    for run, start in enumerate((None, catch_up_from), start=1):
        report = refresh.RefreshReport()
        for table, channel, key in (("online_sales", ONLINE, "order_id"), ("offline_sales", OFFLINE, "transaction_id")):
            batch = refresh.load_channel(spark, root, wh, table, now, report, (start, None), arrived_by=now)
            if batch is not None:
                stored = stored.unionByName(batch.select(F.lit(channel).alias("channel"), F.col(key).alias("sale_id"),
                                                         F.lit(run).alias("run"), "source_file"))
        report.store(wh)
    return stored


def apply_order_corrections(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Online orders whose staged values a later file corrected, with the new and the old values."""
    wh, report, b = _warehouse(spark, warehouse), refresh.RefreshReport(), _build(spark, root)
    refresh.load_deliveries(wh, "online_sales", b.web_orders, _dt.datetime.now(_dt.timezone.utc), report, ONLINE_SPAN,
                            checked=b.online_load)
    report.store(wh)
    return _replaced(spark, wh.root, refresh.correct_orders, b.online_load)


def withdraw_sales_files(spark: SparkSession, root: str, files: DataFrame, warehouse: str) -> DataFrame:
    """Takes ``files`` (table_name, file_name) out of the staging stored in ``warehouse``; the sales that changed."""
    return withdraw_files(_warehouse(spark, warehouse), root, files, _dt.datetime.now(_dt.timezone.utc),
                          {"online_sales": ONLINE_SPAN, "offline_sales": STORE_SPAN})


# Reports.

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_build(spark, root).sales)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.top_categories(b.sales, b.products)


def new_customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_customer_tiers(_build(spark, root).sales)


def customer_spend_tiers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_spend_tiers_by_month(_build(spark, root).sales)


# Sales analytics.

def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_store_sales(_build(spark, root).sales)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_value(_build(spark, root).sales)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_cohort_retention(_build(spark, root).sales)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate(_build(spark, root).sales)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rfm_scores(_build(spark, root).sales)


def category_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.category_share_by_month(b.sales, b.products)


def store_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_rank_by_month(_build(spark, root).sales)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_sales_profile(_build(spark, root).online)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.top_products_per_category(b.sales, b.products)


def rolling_28day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_28day_revenue(_build(spark, root).sales)


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.month_over_month_growth(_build(spark, root).sales)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.revenue_restatements([(b.online, b.online_load.verdicts, F.to_date("order_date")),
                                           (b.offline, b.offline_load.verdicts, F.col("transaction_date"))])


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_purchase_gaps(_build(spark, root).sales)


def channel_switchers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_switchers(_build(spark, root).sales)


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.dormant_customers(b.sales, b.customers)


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_customers_by_month(_build(spark, root).sales)


def list_price_discounts(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.list_price_discounts(b.sales, b.product_history)


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.price_change_impact(quality.product_price_changes(b.product_history), b.sales)


def registration_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.registration_to_first_order(b.sales, b.customers)


def category_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.category_customer_reach(b.sales, b.products)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(_build(spark, root).sales)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.approx_price_quantiles(b.sales, b.products)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_products(_build(spark, root).sales)


def store_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_revenue_anomalies(_build(spark, root).sales)


def unknown_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.unknown_dimension_keys(b.sales, b.customers, b.products)


def sales_with_historic_names(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.sales_with_historic_names(b.sales, b.customer_history, b.product_history)


def backfill_fact_months(spark: SparkSession, root: str, start: str = "2024-03-10", end: str = "2024-05-02",
                         warehouse: str | None = None) -> DataFrame:
    """Rewrites the stored fact rows of the calendar months touched by [start, end] and returns them.

    Where the write is refused, the stored months stay and the rows are returned all the same.
    """
    wh = _warehouse(spark, warehouse)
    try:
        return refresh.backfill_fact(spark, wh.root, _build(spark, root).fact, start, end)
    except RefusedWrite as refused:
        wh.publish(f"{refused.table}_refused_rows", refused.offending)
        return refused.rows.drop("order_month")


# Delivery monitoring and data quality.

def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.late_arrivals(b.online, b.web_orders)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(_build(spark, root).web_orders)


def customer_file_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_file_key_conflicts(_build(spark, root).customer_sheets)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_price_changes(_build(spark, root).product_history)


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_change_log(_build(spark, root).customer_history)


def history_interval_check(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.history_interval_check(b.customer_history, b.product_history)


def shared_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_customer_emails(_build(spark, root).customers)


def feed_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.feed_daily_volume(b.web_orders, b.store_lines, b.customer_sheets, b.product_sheets)


def store_file_resends(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_file_resends(_build(spark, root).store_lines)


def rejected_files_report(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.rejected_files_report(b.online_load.records, b.offline_load.records, b.customer_replay.rows,
                                         b.product_replay.rows)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.revenue_reconciliation(b.online, b.offline, b.fact, b.mart)


def cross_channel_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.cross_channel_id_conflicts(b.online, b.offline)


def customer_as_of(spark: SparkSession, root: str,
                   at: _dt.datetime = _dt.datetime(2024, 6, 30, 17, 0, 0, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """The customer dimension at a past UTC instant (default 2024-06-30 17:00:00 UTC)."""
    return customers_as_of(_build(spark, root).customer_history, at)


def staged_sales(spark: SparkSession, root: str) -> DataFrame:
    """Both staged channels as (channel, sale_id, source_file)."""
    b = _build(spark, root)
    return (b.online.select(F.lit(ONLINE).alias("channel"), F.col("order_id").alias("sale_id"), "source_file")
            .unionByName(b.offline.select(F.lit(OFFLINE).alias("channel"),
                                          F.col("transaction_id").alias("sale_id"), "source_file")))


# Linking and models.

def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared email keys anywhere in history, with their group."""
    return customer_links.customer_identity_groups(_build(spark, root).customer_history)


def near_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current customers with nearly identical names."""
    return customer_links.near_duplicate_names(_build(spark, root).customers)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(_build(spark, root).sales)


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_scores(_build(spark, root).sales)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.product_recommendations(_build(spark, root).sales)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return models.demand_forecast(b.sales, b.products)


# The stored batch.

def daily_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the whole batch into a warehouse folder and return monthly revenue over that run's fact.

    Without ``warehouse_root`` a new folder under the shared checkpoint folder is used.
    """
    revenue, _ = refresh.refresh(spark, root, warehouse_root or scratch_path(spark, "warehouse"), online=ONLINE_SPAN,
                                 offline=STORE_SPAN)
    return revenue


def daily_refresh_tables(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """What a first refresh does to each table, its rows, and how many of them a second refresh changes."""
    return refresh.refresh_twice(spark, root, warehouse_root or scratch_path(spark, "warehouse"), online=ONLINE_SPAN,
                                 offline=STORE_SPAN)


def resume_sales_loads(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load both sales feeds into staging so that a stopped and restarted run ends as one uninterrupted run.

    Returns every staged sale as (channel, sale_id, source_file).  Pass the
    same ``warehouse_root`` to a restarted run to continue it.
    """
    wh = _warehouse(spark, warehouse_root)
    refresh.load_staging(spark, root, wh, _dt.datetime.now(_dt.timezone.utc), refresh.RefreshReport(),
                         ONLINE_SPAN, STORE_SPAN)
    online, offline = wh.read("online_sales"), wh.read("offline_sales")
    parts = []
    if online is not None:
        parts.append(online.select(F.lit(ONLINE).alias("channel"), F.col("order_id").alias("sale_id"),
                                   "source_file"))
    if offline is not None:
        parts.append(offline.select(F.lit(OFFLINE).alias("channel"), F.col("transaction_id").alias("sale_id"),
                                    "source_file"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Metrics over the online order stream, in delivery order.

def _stream_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The orders the continuous loader accepts (no window), and the files' delivery order."""
    b = _build(spark, root)
    rows = online_plan.load_online(b.web_orders, None, None).loaded
    return rows, online_metrics.delivery_order(b.web_orders)


def stream_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    rows, order = _stream_rows(spark, root)
    return online_metrics.hourly_revenue(rows, order)


def stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    rows, order = _stream_rows(spark, root)
    return online_metrics.late_records(rows, order)


def stream_daily_product_totals(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _stream_rows(spark, root)
    return online_metrics.daily_product_totals(rows)


def stream_customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _stream_rows(spark, root)
    return online_metrics.customer_sessions(rows)


def stream_tier_upgrades(spark: SparkSession, root: str) -> DataFrame:
    rows, order = _stream_rows(spark, root)
    return online_metrics.tier_upgrades(rows, order)
