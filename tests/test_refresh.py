"""The stored batch: a rerun writes nothing, refused writes publish nothing, backfills keep other months."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.contracts import FACT_SALES, OFFLINE_SALES
from kedai.plans.fact import order_month
from kedai.plans.jobs import ONLINE_SPAN, STORE_SPAN, load_fact_sales, load_offline_sales, monthly_revenue
from kedai.plans.refresh import backfill_fact, refresh
from kedai.sources.warehouse import RefusedWrite, Warehouse


def test_refresh_twice_changes_nothing(spark, data_dir):
    feeds = os.path.join(data_dir, "sf0.001")
    wh_root = tempfile.mkdtemp(prefix="kedai-wh-")
    revenue, report = refresh(spark, feeds, wh_root, online=ONLINE_SPAN, offline=STORE_SPAN)
    assert {"online_sales", "offline_sales", "customer_history", "customers", "product_history",
            "products"} <= set(report.written)
    # Unknown customers and products in the deliveries make the fact write refuse; the mart depends on it.
    assert "fact_sales" in report.refused and "mart_sales_daily" in report.skipped
    assert sorted(map(tuple, revenue.collect())) == sorted(map(tuple, monthly_revenue(spark, feeds).collect()))
    wh = Warehouse(spark, wh_root)
    versions = {t: wh.latest(t).version for t in ("online_sales", "offline_sales", "customer_history", "products")}
    _, again = refresh(spark, feeds, wh_root, online=ONLINE_SPAN, offline=STORE_SPAN)
    assert again.written == []
    assert {t: wh.latest(t).version for t in versions} == versions
    assert wh.read("online_sales").count() == wh.read("online_sales").select("order_id").distinct().count()


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        [(o, "c", "Ayu", "p", "Tea", 1, Decimal(v), "OFFLINE", "s", d) for o, v, d in rows], FACT_SALES.schema)


def test_backfill_replaces_only_touched_months(spark):
    wh_root = tempfile.mkdtemp(prefix="kedai-wh-")
    wh = Warehouse(spark, wh_root)
    first = _fact_rows(spark, [("a", "1", dt.date(2024, 2, 10)), ("b", "2", dt.date(2024, 3, 15)),
                               ("c", "3", dt.date(2024, 4, 1)), ("d", "4", dt.date(2024, 6, 1))])
    wh.publish("fact_sales", order_month(first), FACT_SALES, partition_by="order_month")
    rebuilt = _fact_rows(spark, [("b", "20", dt.date(2024, 3, 15)), ("x", "9", dt.date(2024, 6, 2))])
    touched = backfill_fact(spark, wh_root, rebuilt, "2024-03-10", "2024-05-02")
    assert [r.order_id for r in touched.collect()] == ["b"]
    stored = {r.order_id: r.price for r in wh.read("fact_sales").collect()}
    # February and June keep their stored rows, March is rewritten, April is cleared.
    assert stored == {"a": Decimal("1.00"), "b": Decimal("20.00"), "d": Decimal("4.00")}
    # There was no mart yet, so it now covers the kept months too.
    mart = wh.latest("mart_sales_daily")
    assert wh.read("mart_sales_daily").agg(F.sum("total_price_paid")).first()[0] == Decimal("25.00")
    # Another backfill computes only the months it touches.
    backfill_fact(spark, wh_root, _fact_rows(spark, [("b", "30", dt.date(2024, 3, 16))]), "2024-03-01", "2024-03-31")
    after = wh.latest("mart_sales_daily").paths
    assert {month for month in mart.paths if after[month] != mart.paths[month]} == {"2024-03-01"}
    assert wh.read("mart_sales_daily").agg(F.sum("total_price_paid")).first()[0] == Decimal("35.00")


def test_refused_write_publishes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kedai-wh-"))
    dupes = _fact_rows(spark, [("a", "1", dt.date(2024, 2, 10)), ("a", "2", dt.date(2024, 2, 11))])
    try:
        wh.publish("fact_sales", dupes, FACT_SALES, key=("order_id",))
    except RefusedWrite as refused:
        assert "repeats" in refused.problems[0]
    else:
        raise AssertionError("duplicate keys were published")
    assert wh.latest("fact_sales") is None


def test_resumed_load_equals_uninterrupted(spark, data_dir):
    from kedai.plans.jobs import resume_sales_loads, staged_sales
    feeds = os.path.join(data_dir, "sf0.001")
    wh_root = tempfile.mkdtemp(prefix="kedai-wh-")
    # A run that stopped after writing a batch directory but before committing it leaves nothing visible.
    Warehouse(spark, wh_root)._new_dir("online_sales")
    first = sorted(map(tuple, resume_sales_loads(spark, feeds, wh_root).collect()))
    second = sorted(map(tuple, resume_sales_loads(spark, feeds, wh_root).collect()))
    once = sorted(map(tuple, staged_sales(spark, feeds).collect()))
    assert first == second == once


def test_backfill_refuses_ids_stored_in_other_months(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kedai-wh-"))
    first = _fact_rows(spark, [("a", "1", dt.date(2024, 2, 10)), ("b", "2", dt.date(2024, 3, 15))])
    wh.publish("fact_sales", order_month(first), FACT_SALES, partition_by="order_month")
    rebuilt = _fact_rows(spark, [("a", "1", dt.date(2024, 3, 1)), ("b", "2", dt.date(2024, 3, 15))])
    with pytest.raises(RefusedWrite) as refused:
        backfill_fact(spark, wh.root, rebuilt, "2024-03-01", "2024-03-31")
    assert [r.order_id for r in refused.value.offending.collect()] == ["a"]
    assert wh.latest("fact_sales").version == 1


def test_staging_refuses_a_repeated_id(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kedai-wh-"))
    row = ("t", "s", "c", "p", 1, Decimal("1"), dt.date(2024, 1, 1), "file")
    with pytest.raises(RefusedWrite):
        wh.append("offline_sales", spark.createDataFrame([row, row], OFFLINE_SALES.schema), OFFLINE_SALES)
    assert wh.latest("offline_sales") is None


def test_load_jobs_store_their_tables(spark, data_dir):
    feeds, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="kedai-wh-")
    wh = Warehouse(spark, root)
    loaded = load_offline_sales(spark, feeds, root).count()
    assert loaded and load_offline_sales(spark, feeds, root).count() == loaded  # a rerun adds nothing
    assert wh.latest("offline_sales").version == 1 and "created_at" in wh.read("offline_sales").columns
    assert wh.read("offline_sales_rejected_files").count()
    # Sales of unknown customers refuse the fact; the job says which rows these are.
    fact = load_fact_sales(spark, feeds, root)
    unnamed = fact.where("customer_name IS NULL OR product_name IS NULL").count()
    assert wh.latest("fact_sales") is None and wh.read("fact_sales_refused_rows").count() >= unnamed > 0


def test_staging_refuses_a_stored_id(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kedai-wh-"))
    rows = [(t, "s", "c", "p", 1, Decimal("1"), dt.date(2024, 1, 1), "file") for t in ("t", "u", "v")]
    batch = lambda *of: spark.createDataFrame(list(of), OFFLINE_SALES.schema)
    wh.append("offline_sales", batch(*rows[:2]), OFFLINE_SALES)
    with pytest.raises(RefusedWrite, match="stored already for 1 values") as refused:
        wh.append("offline_sales", batch(*rows[1:]), OFFLINE_SALES)
    assert [r.transaction_id for r in refused.value.offending.collect()] == ["u"]
    assert wh.latest("offline_sales").version == 1
