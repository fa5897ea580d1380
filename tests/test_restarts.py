"""A refresh that stops after any write and starts again ends like one that never stopped.

All orders, customers and products here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from kedai.plans import refresh as plan
from kedai.plans.jobs import ONLINE_SPAN, STORE_SPAN
from kedai.sources.warehouse import Warehouse

NOW = dt.datetime(2025, 1, 9, tzinfo=dt.timezone.utc)
HEADER = "transaction_id,store_id,customer_id,product_id,quantity,price,transaction_date"


class Stopped(Exception):
    pass


def day(n):
    return dt.datetime(2024, 5, n, tzinfo=dt.timezone.utc)


def write_feeds(spark, root, orders, lines, names=("Ayu",)):
    """Orders are (file, day it arrived, id, price); a price given as text makes the record invalid."""
    web = [(f, i, day(d), json.dumps({"order_id": o, "customer_id": "c", "product_id": "p", "quantity": 1, "price": price,
                                      "order_date": "2024-05-01 12:00:00 +0700"})) for i, (f, d, o, price) in enumerate(orders)]
    tables = {
        "web_orders": (web, "file_name string, pos int, received_at timestamp, payload string"),
        "store_lines": ([("s", i + 1, day(2), text) for i, text in enumerate([HEADER, *lines])],
                        "file_name string, line_no int, received_at timestamp, line string"),
        "customer_sheets": ([(f"crm{i}", day(i + 1), 1, "c", name, "a@example.com", "2024-01-01") for i, name in enumerate(names)],
                            "file_name string, loaded_at timestamp, row_no int, customer_id string, name string, email string, "
                            "registration_date string"),
        "product_sheets": ([("cat", day(1), 1, "p", "Tea", "Drinks", Decimal(3))],
                           "file_name string, loaded_at timestamp, row_no int, product_id string, product_name string, "
                           "category string, price decimal(18,2)")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, tmp_path_factory.mktemp("restarts") / "feeds",
                       [("a", 1, "o1", 5), ("bad", 2, "o2", "text"), ("late", 3, "o1", 9), ("late", 3, "o3", 7)],
                       ["t1,s,c,p,2,8,2024-04-30"])


def run(spark, feeds, root):
    return plan.refresh(spark, feeds, root, NOW, online=ONLINE_SPAN, offline=STORE_SPAN)[1]


def stored(spark, root):
    wh = Warehouse(spark, root)
    return {table: sorted(map(str, wh.read(table).collect())) for table in plan.REFRESHED}


def test_stops_after_every_write(spark, feeds, tmp_path, monkeypatch):
    report = run(spark, feeds, str(tmp_path / "once"))
    assert set(report.written) == set(plan.REFRESHED)
    publish = Warehouse._publish

    def publish_and_stop(self, *args):
        publish(self, *args)
        raise Stopped

    monkeypatch.setattr(Warehouse, "_publish", publish_and_stop)
    stops = 0
    while True:
        try:
            run(spark, feeds, str(tmp_path / "stopped"))
            break
        except Stopped:
            stops += 1
    assert stops == len(plan.REFRESHED)
    assert stored(spark, str(tmp_path / "stopped")) == stored(spark, str(tmp_path / "once"))


def test_committed_files_are_not_read_again(spark, feeds, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    load = lambda bounds: plan.load_channel(spark, feeds, wh, "online_sales", NOW, plan.RefreshReport(), bounds)
    outside = ("2024-05-02 00:00:00 +0700", "2024-05-03 00:00:00 +0700")
    assert load(outside) is None  # no record lies in this window, so no file is at fault
    assert {r.file_name: r.accepted for r in wh.files("online_sales").collect()} == {"a": True, "bad": True, "late": True}
    # A window that reaches their records makes the same files due again.
    assert {r.order_id: r.price for r in load(ONLINE_SPAN).collect()} == {"o1": 5, "o3": 7}
    rejected = wh.files("online_sales").where("not accepted").collect()
    assert [(r.file_name, r.field) for r in rejected] == [("bad", "price")]
    version = wh.latest("online_sales").version
    assert load(ONLINE_SPAN) is None and wh.latest("online_sales").version == version


def test_a_rerun_changes_nothing_and_changes_are_counted(spark, feeds, tmp_path):
    found = plan.refresh_twice(spark, feeds, str(tmp_path), online=ONLINE_SPAN, offline=STORE_SPAN).collect()
    assert {r.table_name: (r.outcome, r.row_count, r.rerun_changes) for r in found} == {
        "online_sales": ("written", 2, 0), "offline_sales": ("written", 1, 0), "customer_history": ("written", 1, 0),
        "customers": ("written", 1, 0), "product_history": ("written", 1, 0), "products": ("written", 1, 0),
        "fact_sales": ("written", 3, 0), "mart_sales_daily": ("written", 2, 0)}  # two orders of one day and product
    wh = Warehouse(spark, str(tmp_path))
    before = wh.latest("customers")
    rows = wh.read("customers")
    wh.publish("customers", rows.unionByName(rows))
    assert plan.stored_changes(wh, "customers", before) == 1
    wh.publish("customers", rows.withColumn("name", rows.email))
    assert plan.stored_changes(wh, "customers", before) == 1
    wh.publish("customers", rows)
    assert plan.stored_changes(wh, "customers", before) == 0
