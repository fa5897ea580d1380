"""Tables kept over the order stream, worked out by hand; all orders are made up for the test."""

import datetime as dt
import json
import os

import pytest

from kedai.sources.warehouse import Warehouse
from kedai.streaming.loaders import WEB_ORDER_SCHEMA, run_file_stream
from kedai.streaming.online_metrics import follow_orders

FILES = [  # (order id, day and hour of January 2024, price)
    [("a", 10, 9, 5), ("b", 7, 9, 1)],   # no earlier file: nothing is late
    [("c", 8, 8, 2), ("d", 8, 9, 3), ("e", 13, 0, 4)],  # the watermark stands at the 10th, 9:00
    [("f", 10, 9, 6), ("g", 13, 0, 7), ("a", 1, 0, 9)],  # at the 13th, 0:00; a was sent before
]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_tables_follow_the_stream(spark, tmp_path, files_per_batch):
    landing = tmp_path / "landing"
    for number, orders in enumerate(FILES):
        rows = [(f"f{number}", i, dt.datetime(2024, 2, 1 + number), json.dumps(
            {"order_id": key, "customer_id": "c", "product_id": "p", "quantity": 2, "price": price,
             "order_date": f"2024-01-{day:02} {hour:02}:00:00 +0000"})) for i, (key, day, hour, price) in enumerate(orders)]
        spark.createDataFrame(rows, WEB_ORDER_SCHEMA).coalesce(1).write.parquet(str(landing / str(number)))
        for file in (landing / str(number)).glob("*.parquet"):
            os.utime(file, (1_700_000_000 + number, 1_700_000_000 + number))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):  # started again, it finds nothing new
        run_file_stream(spark, f"{landing}/*", wh.root, str(tmp_path / "progress"), files_per_batch=files_per_batch, follow=follow_orders)
    hours = {(r.window_start.day, r.window_start.hour): (r.orders, r.revenue) for r in wh.read("hourly_revenue").collect()}
    assert hours == {(7, 9): (1, 1), (8, 9): (1, 3), (10, 9): (1, 5), (13, 0): (2, 11)}
    assert sorted((r.order_id, r.source_file, r.lateness_hours) for r in wh.read("late_orders").collect()) == [
        ("c", "f1", 1), ("f", "f2", 15)]
    assert sorted((r.window_start.day, r.revenue) for r in wh.read("closed_hours").collect()) == [(7, 1), (8, 3), (10, 5)]
    days = {r.order_day.day: (r.product_id, r.orders, r.units, r.revenue) for r in wh.read("daily_product_totals").collect()}
    assert days == {7: ("p", 1, 2, 1), 8: ("p", 2, 4, 5), 10: ("p", 2, 4, 11), 13: ("p", 2, 4, 11)}
