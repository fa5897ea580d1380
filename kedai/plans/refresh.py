"""The whole batch, stored: raw deliveries to staging, histories, dimensions, fact and mart.

``daily_refresh`` runs the steps in dependency order against a ``Warehouse``.
Staging only appends orders and transactions not stored yet; histories replay
only deliveries not applied yet, continuing from the stored history.  Every
derived table records the versions of its inputs and is rebuilt when these are no
longer the current ones, so a run that stopped between two writes is completed by the
next.  A refused or failed step is reported and stops the steps that depend on it, and
a rerun with no new input writes nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.contracts import (CUSTOMER_HISTORY, CUSTOMERS, FACT_SALES, MART_SALES_DAILY, OFFLINE_SALES, ONLINE_SALES,
                             PRODUCT_HISTORY, PRODUCTS, TableContract)
from kedai.functions.time import trailing_window, zone_bound
from kedai.operators.validation import ledger_rows, settled_files
from kedai.plans import offline as offline_plan
from kedai.plans import online as online_plan
from kedai.plans.analytics import month_bounds
from kedai.plans.customers import current_customers, replay_customer_history
from kedai.plans.fact import MART_KEYS, build_fact, build_mart, name_problems, order_month, repair_customers
from kedai.plans.products import current_products, replay_product_history
from kedai.plans.reports import monthly_revenue
from kedai.session import materialize, prepare
from kedai.sources.feeds import read_feed
from kedai.sources.warehouse import RefusedWrite, Version, Warehouse


@dataclass
class RefreshReport:
    """What a refresh did: tables written, steps refused or skipped, rejected deliveries."""

    written: list[str] = field(default_factory=list)
    refused: dict[str, list[str]] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)
    rejected_files: dict[str, DataFrame] = field(default_factory=dict)
    refused_rows: dict[str, DataFrame] = field(default_factory=dict)

    def store(self, wh: Warehouse) -> None:
        """Writes rejected files and offending rows beside the tables they were meant for."""
        for table, files in self.rejected_files.items():
            wh.publish(f"{table}_rejected_files", files)
        for table, rows in self.refused_rows.items():
            wh.publish(f"{table}_refused_rows", rows)


def present(wh: Warehouse, table: str, files: DataFrame) -> DataFrame:
    """``files`` without those that were withdrawn from ``table``."""
    withdrawn = wh.read("withdrawn_files")
    if withdrawn is None:
        return files
    return files.join(withdrawn.where(F.col("table_name") == table), "file_name", "left_anti")


def unsettled(wh: Warehouse, table: str, deliveries: DataFrame, start: _dt.datetime | None = None,
              end: _dt.datetime | None = None) -> DataFrame:
    """The deliveries that a load of ``table`` with this window has not checked yet, without withdrawn files."""
    ledger, deliveries = wh.files(table), present(wh, table, deliveries)
    return deliveries if ledger is None else deliveries.join(settled_files(ledger, start, end), "file_name", "left_anti")


def _stamp(df: DataFrame, now: _dt.datetime) -> DataFrame:
    """One created_at for every row of a run, in whole seconds."""
    return df.withColumn("created_at", F.lit(now.replace(microsecond=0)))


STAGING = {"online_sales": ("web_orders", online_plan.load_online, ONLINE_SALES, "online"),
           "offline_sales": ("store_lines", offline_plan.load_offline, OFFLINE_SALES, "offline")}
HISTORIES = {"customer_history": ("customer_sheets", replay_customer_history),
             "product_history": ("product_sheets", replay_product_history)}

Bounds = tuple[str | None, str | None]


def arrived(deliveries: DataFrame, by: _dt.datetime) -> DataFrame:
    """The deliveries whose every record had arrived by then."""
    late = deliveries.where(F.col("received_at") > F.lit(by)).select("file_name").distinct()
    return deliveries.join(late, "file_name", "left_anti")


def load_channel(spark: SparkSession, feeds_root: str, wh: Warehouse, table: str, now: _dt.datetime,
                 report: RefreshReport, bounds: Bounds = (None, None),
                 arrived_by: _dt.datetime | None = None) -> DataFrame | None:
    """Append one channel's sales not stored yet as one committed batch; its rows, or None without any.

    ``bounds`` are the start and end of the order times to load.  Each bound left out
    defaults on its own: to the last 24 hours online, and to yesterday and today in stores.
    Files that arrived after ``arrived_by`` are left for a later run.

    Files are committed together with their sales: one log row makes both visible.  A
    run stopped before that leaves unlisted folders that no reader sees, and the next
    one checks the same files again; committed ones, rejected and empty ones included,
    are not read again.  Where a file is checked anew for a wider window, ids already
    stored are skipped.
    """
    deliveries = read_feed(spark, feeds_root, STAGING[table][0])
    if arrived_by:
        deliveries = arrived(deliveries, arrived_by)
    return load_deliveries(wh, table, deliveries, now, report, bounds)


def load_deliveries(wh: Warehouse, table: str, deliveries: DataFrame, now: _dt.datetime, report: RefreshReport,
                    bounds: Bounds = (None, None), unusable: DataFrame | None = None,
                    checked: online_plan.OnlineLoad | None = None) -> DataFrame | None:
    """Append the sales of delivered records as ``load_channel`` does.

    ``unusable`` names files (``file_name, received_at, error``) that gave no records; they
    are recorded as rejected, with the error.  ``checked`` is what a load of all ``deliveries`` in
    the same window found; while nothing is stored or withdrawn, they are not checked again.
    """
    _, loader, contract, channel = STAGING[table]
    window = trailing_window(now, *bounds, channel)
    start, end = (zone_bound(b, "UTC") for b in window)
    deliveries = unsettled(wh, table, deliveries, start, end)
    if unusable is not None:
        unusable = unsettled(wh, table, unusable, start, end)
    if deliveries.isEmpty() and (unusable is None or unusable.isEmpty()):
        return None
    if checked is not None and not wh.versions(table, "withdrawn_files"):
        load = checked
    else:
        load = loader(deliveries, *window, stored=wh.read(table))
    report.rejected_files[table] = load.rejected
    files = ledger_rows(load.verdicts, start, end)
    if unusable is not None:
        files = files.unionByName(unusable.withColumn("accepted", F.lit(False)), allowMissingColumns=True)
    added = wh.append(table, _stamp(load.loaded, now), contract, files=files)
    if added is not None:
        report.written.append(table)
    return added


def load_staging(spark: SparkSession, feeds_root: str, wh: Warehouse, now: _dt.datetime, report: RefreshReport,
                 online: Bounds = (None, None), offline: Bounds = (None, None)) -> set[str]:
    """Load both channels; the tables that changed."""
    return {table for table, bounds in (("online_sales", online), ("offline_sales", offline))
            if load_channel(spark, feeds_root, wh, table, now, report, bounds) is not None}


def correct_orders(wh: Warehouse, load: online_plan.OnlineLoad, report: RefreshReport) -> DataFrame:
    """Replace staged online orders that a later accepted file corrects, all in one new version.

    A corrected order keeps the time it was first stored at.  Returns the corrections;
    without any, nothing is written.  Withdrawn files correct nothing.
    """
    load = replace(load, verdicts=present(wh, "online_sales", load.verdicts))
    staged = wh.read("online_sales")
    if staged is None:
        staged = load.loaded.limit(0)
    corrections = materialize(online_plan.order_corrections(load, staged), "order-corrections")
    if corrections.isEmpty():
        return corrections
    stored_at = staged.select("order_id", "created_at")
    corrected = corrections.drop("old_quantity", "old_price").join(stored_at, "order_id")
    wh.publish("online_sales", staged.join(corrections, "order_id", "left_anti").unionByName(corrected), ONLINE_SALES)
    report.written.append("online_sales")
    return corrections


def publish_clean_fact(wh: Warehouse, fact: DataFrame, customers: DataFrame, report: RefreshReport) -> DataFrame:
    """Publish the sales without a problem and their mart, and quarantine the rest; returns all with ``problem``."""
    sales = materialize(name_problems(repair_customers(materialize(fact, "named-sales"), customers)), "checked-sales")
    wh.publish("quarantined_sales", sales.where(F.col("problem").isNotNull()))
    replace_fact(wh, sales.where(F.col("problem").isNull()).drop("problem"), report)
    if "fact_sales" in report.written:
        refresh_mart(wh, report)
    return sales


def load_history(spark: SparkSession, feeds_root: str, wh: Warehouse, table: str, report: RefreshReport) -> bool:
    """Replay the deliveries not applied yet on top of the stored history; whether there were any."""
    return replay_sheets(wh, table, read_feed(spark, feeds_root, HISTORIES[table][0]), report)


def replay_sheets(wh: Warehouse, table: str, sheets: DataFrame, report: RefreshReport,
                  unusable: DataFrame | None = None) -> bool:
    """Replay delivered sheet rows as ``load_history`` does.

    ``unusable`` names files (``file_name, received_at, error``) that gave no rows; they are
    reported and recorded as rejected, with the error.
    """
    sheets = unsettled(wh, table, sheets)
    if unusable is not None:
        unusable = unsettled(wh, table, unusable)
    if sheets.isEmpty() and (unusable is None or unusable.isEmpty()):
        return False
    replay = HISTORIES[table][1](sheets, history=wh.read(table))
    rejected, files = replay.rejected, ledger_rows(replay.verdicts)
    if unusable is not None:
        rejected = rejected.unionByName(unusable.drop("received_at"), allowMissingColumns=True)
        files = files.unionByName(unusable.withColumn("accepted", F.lit(False)), allowMissingColumns=True)
    report.rejected_files[table] = rejected
    wh.publish(table, replay.history, files=files)
    report.written.append(table)
    return True


def replace_table(wh: Warehouse, table: str, rows: DataFrame, contract: TableContract, report: RefreshReport,
                  **options) -> DataFrame:
    """Replace ``table`` by ``rows``, or report why that was refused; returns the rows either way."""
    try:
        version = wh.publish(table, rows, contract, **options)
    except RefusedWrite as refused:
        report.refused[table], report.refused_rows[table] = refused.problems, refused.offending
        return refused.rows.select(*contract.columns)
    report.written.append(table)
    stored = wh.rows(version)
    return (rows.limit(0) if stored is None else stored).select(*contract.columns)


def replace_fact(wh: Warehouse, fact: DataFrame, report: RefreshReport, **options) -> DataFrame:
    """Replace the stored fact, by order month, unless a name is missing or an order id repeats."""
    return replace_table(wh, "fact_sales", order_month(fact), FACT_SALES, report, partition_by="order_month",
                         key=("order_id",), required=("customer_name", "product_name"), **options)


def refresh_mart(wh: Warehouse, report: RefreshReport) -> None:
    """Bring the stored mart up to the stored fact: only months whose fact rows were rewritten are computed."""
    fact, mart = wh.latest("fact_sales"), wh.latest("mart_sales_daily")
    if mart is not None and mart.inputs == {"fact_sales": fact.version}:
        return
    old = wh.version("fact_sales", mart.inputs["fact_sales"]) if mart is not None and "fact_sales" in mart.inputs else None
    before = old.paths if old else {}
    changed = {month for month in fact.paths | before if fact.paths.get(month) != before.get(month)}
    sales = wh.rows(fact, changed)
    if sales is None:
        sales = wh.spark.createDataFrame([], FACT_SALES.schema)
    replace_table(wh, "mart_sales_daily", order_month(build_mart(sales)), MART_SALES_DAILY, report, key=MART_KEYS,
                  partition_by="order_month", replace_partitions=old is not None, cleared=changed,
                  inputs={"fact_sales": fact.version})


DIMENSIONS = {"customers": ("customer_history", current_customers, CUSTOMER_HISTORY, CUSTOMERS),
              "products": ("product_history", current_products, PRODUCT_HISTORY, PRODUCTS)}
FACT_INPUTS = {"online_sales": ONLINE_SALES, "offline_sales": OFFLINE_SALES, "customers": CUSTOMERS, "products": PRODUCTS}


def refresh_dimension(wh: Warehouse, table: str, report: RefreshReport) -> None:
    """Rebuild ``customers`` or ``products`` if the history changed since."""
    source, current, history_contract, contract = DIMENSIONS[table]
    stored, inputs = wh.latest(table), wh.versions(source)
    if stored is None or stored.inputs != inputs:
        replace_table(wh, table, current(stored_rows(wh, source, history_contract)), contract, report, inputs=inputs)


def stored_rows(wh: Warehouse, table: str, contract: TableContract) -> DataFrame:
    """The stored rows of ``table``; none if it was never written."""
    rows = wh.read(table)
    return wh.spark.createDataFrame([], contract.schema) if rows is None else rows.select(*contract.columns)


def refresh(spark: SparkSession, feeds_root: str, warehouse_root: str,
            now: _dt.datetime | None = None, online: Bounds = (None, None),
            offline: Bounds = (None, None)) -> tuple[DataFrame, RefreshReport]:
    """Run the batch once; returns monthly revenue over this run's fact rows and a report.

    ``online`` and ``offline`` bound the sales to load, as in ``load_staging``.
    """
    prepare(spark)
    now = now or _dt.datetime.now(_dt.timezone.utc)
    wh = Warehouse(spark, warehouse_root)
    report = RefreshReport()

    load_staging(spark, feeds_root, wh, now, report, online, offline)
    for table, (history, *_) in DIMENSIONS.items():
        load_history(spark, feeds_root, wh, history, report)
        refresh_dimension(wh, table, report)

    fact = build_fact(*[stored_rows(wh, table, contract) for table, contract in FACT_INPUTS.items()])
    refused = sorted(set(DIMENSIONS) & set(report.refused))
    if refused:
        report.skipped["fact_sales"] = f"the write of {' and '.join(refused)} was refused"
    elif not wh.built_from("fact_sales", *FACT_INPUTS):
        replace_fact(wh, fact, report, inputs=wh.versions(*FACT_INPUTS))
    if {"fact_sales"} & (set(report.refused) | set(report.skipped)):
        report.skipped["mart_sales_daily"] = "the fact was not written"
    else:
        refresh_mart(wh, report)
    return monthly_revenue(fact), report


def stored_changes(wh: Warehouse, table: str, before: Version | None) -> int:
    """Rows that ``table`` gained, lost or altered since its version ``before``, in any column, repeats counted.

    Written files never change, so only those that one of both versions lacks are compared.
    """
    after = wh.latest(table)
    old, new = (set(v.paths.items()) if v else set() for v in (before, after))
    sides = [wh.rows(v, {k for k, _ in only}).withColumn("_n", F.lit(n).cast("long"))
             for v, only, n in ((before, old - new, -1), (after, new - old, 1)) if only]
    if not sides:
        return 0
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    counts = both.groupBy(*[c for c in both.columns if c != "_n"]).agg(F.sum("_n").alias("_n"))
    gained, lost = counts.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return max(gained or 0, lost or 0)  # an altered row is lost once and gained once


REFRESHED = ("online_sales", "offline_sales", "customer_history", "customers", "product_history", "products", "fact_sales",
             "mart_sales_daily")


def refresh_twice(spark: SparkSession, feeds_root: str, warehouse_root: str, **bounds: Bounds) -> DataFrame:
    """``table_name, outcome, row_count, rerun_changes``: what a refresh does to each table, and what a rerun changes."""
    wh = Warehouse(spark, warehouse_root)
    _, report = refresh(spark, feeds_root, warehouse_root, **bounds)
    report.store(wh)
    first = {table: wh.latest(table) for table in REFRESHED}
    outcomes = {table: "refused" if table in report.refused else "skipped" if table in report.skipped else "written"
                for table in REFRESHED}
    counts = {table: rows.count() if (rows := wh.read(table)) is not None else 0 for table in REFRESHED}
    refresh(spark, feeds_root, warehouse_root, **bounds)
    found = [(table, outcomes[table], counts[table], stored_changes(wh, table, first[table])) for table in REFRESHED]
    return spark.createDataFrame(found, "table_name string, outcome string, row_count long, rerun_changes long")


def backfill_fact(spark: SparkSession, warehouse_root: str, fact: DataFrame, start: str, end: str) -> DataFrame:
    """Rewrite the stored fact's months touched by [start, end] from ``fact``, and the mart for them.

    Months outside the range keep their stored files.  A touched month with no
    rows left is dropped from the new version.  Returns the touched rows.
    """
    wh = Warehouse(spark, warehouse_root)
    lo, hi = month_bounds(start, end)
    touched = fact.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))
    months = []
    m = lo
    while m <= hi:
        months.append(m.isoformat())
        m = (m.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    before = wh.latest("fact_sales")
    version = wh.publish("fact_sales", order_month(touched), FACT_SALES, partition_by="order_month",
                         replace_partitions=True, cleared=set(months), inputs=before.inputs if before else None,
                         key=("order_id",), required=("customer_name", "product_name"))
    refresh_mart(wh, RefreshReport())
    rewritten = wh.rows(version, set(months))
    return touched.limit(0) if rewritten is None else rewritten.drop("order_month")
