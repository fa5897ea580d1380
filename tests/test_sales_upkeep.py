"""Corrections, scheduled loads, repaired customers, monthly tiers and price changes, worked out by hand.

All orders, customers and prices here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from kedai.contracts import CUSTOMERS, FACT_SALES
from kedai.plans import jobs, online, refresh
from kedai.plans.analytics import price_change_impact
from kedai.plans.reports import customer_spend_tiers_by_month
from kedai.sources.warehouse import Warehouse

UTC = dt.timezone.utc
SALE = "order_id string, customer_id string, product_id string, quantity int, price decimal(18,2), order_date date"


def order(order_id, price, quantity=1, date="2024-12-31 12:00:00 +0700", **other):
    return {"order_id": order_id, "customer_id": "c", "product_id": "p", "quantity": quantity, "price": price,
            "order_date": date} | other


def write_feeds(spark, root, files, lines=()):
    """``files`` are (name, day of January 2025 it arrived, orders); ``lines`` likewise with text lines."""
    web = [(name, i, dt.datetime(2024, 12, 31, tzinfo=UTC) + dt.timedelta(days=day), json.dumps(record))
           for name, day, records in files for i, record in enumerate(records)]
    store = [(name, i + 1, dt.datetime(2024, 12, 31, tzinfo=UTC) + dt.timedelta(days=day), line)
             for name, day, rows in lines for i, line in enumerate(rows)]
    spark.createDataFrame(web, "file_name string, pos int, received_at timestamp, payload string") \
        .write.parquet(f"{root}/web_orders.parquet")
    spark.createDataFrame(store, "file_name string, line_no int, received_at timestamp, line string") \
        .write.parquet(f"{root}/store_lines.parquet")
    empty = "file_name string, loaded_at timestamp, row_no int, "
    for feed, cells in (("customer_sheets", "customer_id string, name string, email string, registration_date string"),
                        ("product_sheets", "product_id string, product_name string, category string, "
                                           "price decimal(18,2)")):
        spark.createDataFrame([], empty + cells).write.parquet(f"{root}/{feed}.parquet")
    return str(root)


def test_later_files_correct_staged_orders(spark, tmp_path):
    root = write_feeds(spark, tmp_path / "feeds", [
        ("a", 1, [order("changed", 5), order("same", 5), order("changed back", 5), order("kept", 5)]),
        ("b", 2, [order("changed", 6), order("same", 5.0), order("changed back", 9)]),
        ("c", 3, [order("changed", 7, 2), order("changed back", 5)]),
        ("rejected", 4, [order("kept", 8), order("bad", "text")])])
    warehouse = str(tmp_path / "warehouse")
    got = jobs.apply_order_corrections(spark, root, warehouse).collect()
    assert [(r.order_id, r.quantity, r.price, r.source_file, r.old_quantity, r.old_price) for r in got] == [
        ("changed", 2, 7, "c", 1, 5)]
    wh = Warehouse(spark, warehouse)
    staged = {r.order_id: (r.price, r.created_at) for r in wh.read("online_sales").collect()}
    assert {k: v[0] for k, v in staged.items()} == {"changed": 7, "same": 5, "changed back": 5, "kept": 5}
    assert len({v[1] for v in staged.values()}) == 1
    version = wh.latest("online_sales").version
    assert jobs.apply_order_corrections(spark, root, warehouse).count() == 0
    assert wh.latest("online_sales").version == version


def test_withdrawn_files_leave_staging_as_if_never_sent(spark, tmp_path):
    header = "transaction_id,store_id,customer_id,product_id,quantity,price,transaction_date"
    root = write_feeds(spark, tmp_path / "feeds", [
        ("wrong", 1, [order("twice again", 5), order("once again", 5), order("gone", 5)]),
        ("rejected", 2, [order("gone", 9), order("bad", "text")]),
        ("b", 3, [order("twice again", 6), order("kept", 1)]),
        ("c", 4, [order("twice again", 7), order("once again", 8)])],
        [("wrong", 1, [header, "right,s,c,p,1,1,2024-12-31"]), ("s", 2, [header, "sold,s,c,p,1,2,2024-12-31"])])
    folder = str(tmp_path / "warehouse")
    jobs.load_online_sales(spark, root, folder)
    jobs.load_offline_sales(spark, root, folder)
    files = spark.createDataFrame([("online_sales", "wrong"), ("online_sales", "never sent"), ("offline_sales", "s")],
                                  "table_name string, file_name string")
    changes = jobs.withdraw_sales_files(spark, root, files, folder)
    assert sorted(map(tuple, changes.collect())) == [
        ("OFFLINE", "sold", "s", None, 2, None), ("ONLINE", "gone", "wrong", None, 5, None),
        ("ONLINE", "once again", "wrong", "c", 5, 8), ("ONLINE", "twice again", "wrong", "b", 5, 6)]
    left = [("kept", 1, "b"), ("once again", 8, "c"), ("twice again", 6, "b")]
    span = ("2020-01-01 00:00:00 +0000", "2030-01-01 00:00:00 +0000")
    for bounds in (jobs.ONLINE_SPAN, span):  # a wider load checks files again, but not the withdrawn ones
        refresh.load_channel(spark, root, Warehouse(spark, folder), "online_sales", dt.datetime.now(UTC),
                             refresh.RefreshReport(), bounds)
        assert sorted((r.order_id, r.price, r.source_file) for r in Warehouse(spark, folder).read("online_sales").collect()) == left
    assert [r.transaction_id for r in jobs.load_offline_sales(spark, root, folder).collect()] == ["right"]
    assert jobs.withdraw_sales_files(spark, root, files, folder).count() == 0
    corrected = jobs.apply_order_corrections(spark, root, folder).collect()
    assert [(r.order_id, r.price, r.old_price) for r in corrected] == [("twice again", 7, 6)]


def test_tables_published_together_change_all_or_none(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish("a", spark.range(1))
    with pytest.raises(RuntimeError), wh.together():
        wh.publish("a", spark.range(2))
        wh.publish("b", spark.range(2))
        raise RuntimeError("stopped")
    assert wh.read("a").count() == 1 and wh.read("b") is None
    with wh.together():
        wh.publish("a", spark.range(3))
        wh.publish("b", spark.range(3))
        assert wh.read("a").count() == 1 and wh.read("b") is None
    assert wh.read("a").count() == wh.read("b").count() == 3
    wh.publish("a", spark.range(4))
    assert (wh.read("a").count(), wh.latest("a").version) == (4, 3)


def test_revenue_by_month_of_arrival(spark, tmp_path):
    header = "transaction_id,store_id,customer_id,product_id,quantity,price,transaction_date"
    root = write_feeds(spark, tmp_path / "feeds", [
        ("a", 1, [order("x", 5), order("y", 7, date="2024-11-30 12:00:00 +0700")]), ("b", 2, [order("x", 6), order("z", 2)])],
        [("a", 32, [header, "x,s,c,p,1,1,2024-12-31"])])
    got = sorted(map(tuple, jobs.revenue_restatements(spark, root).collect()))
    nov, dec, jan, feb = (dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    assert got == [(nov, jan, 1, 7, 7), (dec, jan, 2, 7, 7), (dec, feb, 1, 1, 8)]


def test_corrections_read_the_delivered_orders_once(spark, tmp_path, monkeypatch):
    root = write_feeds(spark, tmp_path / "feeds", [("a", 1, [order("x", 5)]), ("b", 2, [order("x", 6)])])
    reads, read = [], online.read_plain
    monkeypatch.setattr(online, "read_plain", lambda web_orders: reads.append(1) or read(web_orders))
    assert [(r.old_price, r.price) for r in jobs.apply_order_corrections(spark, root).collect()] == [(5, 6)]
    assert len(reads) == 1


def test_corrections_of_an_empty_feed(spark, tmp_path):
    assert jobs.apply_order_corrections(spark, write_feeds(spark, tmp_path / "feeds", []), None).count() == 0


def test_scheduled_load_then_catch_up(spark, tmp_path):
    header = "transaction_id,store_id,customer_id,product_id,quantity,price,transaction_date"
    root = write_feeds(spark, tmp_path / "feeds", [
        ("a", 1, [order("edge", 1, date="2024-12-31 09:00:00 +0700"), order("old", 1, date="2024-12-31 08:59:59 +0700"),
                  order("first", 1, date="2024-12-01 00:00:00 +0700"),
                  order("before", 1, date="2024-11-30 23:59:59 +0700")]),
        ("late", 2, [order("too late", 1)])],
        [("s", 1, [header, "yesterday,s,c,p,1,1,2024-12-31", "earlier,s,c,p,1,1,2024-12-30"])])
    got = jobs.nightly_sales_load(spark, root, str(tmp_path / "warehouse")).collect()
    assert sorted((r.channel, r.sale_id, r.run) for r in got) == [
        ("OFFLINE", "earlier", 2), ("OFFLINE", "yesterday", 1),
        ("ONLINE", "edge", 1), ("ONLINE", "first", 2), ("ONLINE", "old", 2)]


def test_clean_fact_and_quarantine(spark, tmp_path):
    def sale(order_id, customer, name, product="Tea", channel="ONLINE"):
        return (order_id, customer, name, "p", product, 1, Decimal(1), channel, "s", dt.date(2024, 1, 1))

    fact = spark.createDataFrame([
        sale("fine", "c_1", "Ayu"), sale("repaired", "  C-1 ", None), sale("stranger", "C-2", None, None),
        sale("no product", "c_1", "Ayu", None), sale("twice", "c_1", "Ayu"),
        sale("twice", "tab\t", None, channel="OFFLINE")], FACT_SALES.schema)
    customers = spark.createDataFrame([("c_1", "Ayu", "ayu@example.com", None)], CUSTOMERS.schema)
    wh, report = Warehouse(spark, str(tmp_path)), refresh.RefreshReport()
    got = {(r.order_id, r.transaction_type): (r.customer_id, r.customer_name, r.problem)
           for r in refresh.publish_clean_fact(wh, fact, customers, report).collect()}
    assert got == {("fine", "ONLINE"): ("c_1", "Ayu", None), ("repaired", "ONLINE"): ("c_1", "Ayu", None),
                   ("stranger", "ONLINE"): ("C-2", None, "unknown customer"),
                   ("no product", "ONLINE"): ("c_1", "Ayu", "unknown product"),
                   ("twice", "ONLINE"): ("c_1", "Ayu", "repeated id"),
                   ("twice", "OFFLINE"): ("tab\t", None, "unknown customer")}
    assert {r.order_id for r in wh.read("fact_sales").collect()} == {"fine", "repaired"}
    assert wh.read("quarantined_sales").count() == 4
    assert [r.total_order for r in wh.read("mart_sales_daily").collect()] == [2]


def test_monthly_tiers_do_not_bridge_gaps(spark):
    sales = spark.createDataFrame(
        [("o", c, "p", 1, Decimal(v), d) for c, v, d in [
            ("c", "300", dt.date(2023, 12, 1)), ("c", "200", dt.date(2023, 12, 31)), ("c", "501", dt.date(2024, 1, 5)),
            ("c", "2001", dt.date(2024, 3, 5)), ("d", "1", dt.date(2024, 1, 5)), ("d", "1", None)]], SALE)
    got = sorted((r.customer_id, r.month, r.spend, r.tier, r.previous_tier)
                 for r in customer_spend_tiers_by_month(sales).collect())
    assert got == [("c", dt.date(2023, 12, 1), 500, "Low", None), ("c", dt.date(2024, 1, 1), 501, "Medium", "Low"),
                   ("c", dt.date(2024, 3, 1), 2001, "High", None), ("d", dt.date(2024, 1, 1), 1, "Low", None)]


@pytest.mark.parametrize("day, before, after", [
    (dt.date(2024, 2, 1), (0, 0), (0, 0)), (dt.date(2024, 2, 2), (2, 9), (0, 0)), (dt.date(2024, 2, 29), (2, 9), (0, 0)),
    (dt.date(2024, 3, 1), (0, 0), (2, 9)), (dt.date(2024, 3, 28), (0, 0), (2, 9)), (dt.date(2024, 3, 29), (0, 0), (0, 0))])
def test_sales_around_a_price_change(spark, day, before, after):
    changes = spark.createDataFrame([("p", dt.datetime(2024, 3, 1, 23, 59), Decimal(4), Decimal(5))],
                                    "product_id string, changed_at timestamp_ntz, old_price decimal(18,2), "
                                    "new_price decimal(18,2)")
    sales = spark.createDataFrame([("o", "c", "p", 2, Decimal(9), day), ("o", "c", "other", 2, Decimal(9), day)], SALE)
    got = price_change_impact(changes, sales).first()
    assert ((got.units_before, got.revenue_before), (got.units_after, got.revenue_after)) == (before, after)
