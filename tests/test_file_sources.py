"""Delivered files on disk read into the loader's record shape give the same loads as the delivery tables."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from kedai.plans.jobs import load_web_order_files
from kedai.plans.offline import load_offline
from kedai.plans.online import load_online
from kedai.sources.files import csv_lines, json_array_records, unreadable_json_files
from kedai.sources.warehouse import Warehouse


def _write_deliveries(table_path, root, make_text, order_col):
    table = pq.read_table(table_path).to_pylist()
    files = {}
    for row in table:
        files.setdefault(row["file_name"], {})[row[order_col]] = row
    for name, rows in files.items():
        path = os.path.join(root, name.replace("/", "__"))
        with open(path, "w", newline="") as out:
            out.write(make_text([rows[k] for k in sorted(rows)]))
        ts = max(r["received_at"] for r in rows.values()).timestamp()
        os.utime(path, (ts, ts))
    return len(files)


def _by_base_name(df):
    return df.withColumn("source_file", df.source_file.substr(-1000, 1000))


def test_json_array_files_load_like_the_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="kedai-json-")
    _write_deliveries(os.path.join(folder, "web_orders.parquet"), root,
                      lambda rows: "[\n" + ",\n".join(r["payload"] for r in rows) + "\n]", "pos")
    records = json_array_records(spark, root)
    got = {r.order_id: (r.customer_id, r.quantity, r.price, r.order_date)
           for r in load_online(records).loaded.collect()}
    want = {r.order_id: (r.customer_id, r.quantity, r.price, r.order_date)
            for r in load_online(spark.read.parquet(os.path.join(folder, "web_orders.parquet"))).loaded.collect()}
    assert got == want and len(got) > 0


def test_csv_files_load_like_the_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="kedai-csv-")
    _write_deliveries(os.path.join(folder, "store_lines.parquet"), root,
                      lambda rows: "\n".join(r["line"] for r in rows), "line_no")
    lines = csv_lines(spark, root)
    got = {r.transaction_id: (r.store_id, r.quantity, r.price, r.transaction_date)
           for r in load_offline(lines).loaded.collect()}
    want = {r.transaction_id: (r.store_id, r.quantity, r.price, r.transaction_date)
            for r in load_offline(spark.read.parquet(os.path.join(folder, "store_lines.parquet"))).loaded.collect()}
    assert got == want and len(got) > 0
    assert lines.where("line_no = 1").count() == lines.select("file_name").distinct().count()
    assert isinstance(lines.first().received_at, dt.datetime)


def test_unreadable_json_files_are_named(spark, tmp_path):
    # Deliberately damaged files, made up for the test.
    contents = {"good": '[{"a": 1}, {"b": [2]}]\n', "empty": "[]", "cut": '[{"a": 1}, {"a": 2}', "object": '{"a": 1}',
                "number": "[1]", "null": "[null]", "mixed": '[{"a": 1}, null]', "two": '[{"a": 1}], [{"a": 1}]',
                "text": '["{}"]', "blank": " ", "rest": '[{"a": 1}] x'}
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    bad = {r.file_name.rsplit("/", 1)[1] for r in unreadable_json_files(spark, str(tmp_path)).collect()}
    assert bad == set(contents) - {"good", "empty"}
    assert sorted((r.pos, json.loads(r.payload)) for r in json_array_records(spark, str(tmp_path)).collect()) == [
        (0, {"a": 1}), (1, {"b": [2]})]


def test_orders_from_files_with_damaged_ones(spark, tmp_path):
    # Orders and deliberately damaged files, made up for the test.
    order = lambda i, price=5: json.dumps({"order_id": f"o{i}", "customer_id": "c", "product_id": "p", "quantity": 1,
                                           "price": price, "order_date": "2024-05-01 12:00:00 +0700"})
    contents = {"1": f"[{order(1)},{order(2)}", "2": f"[{order(1)}]", "3": f'[{order(3, "x")}]', "4": "[]", "5": f"[{order(1)},\n{order(4)}]"}
    for day, content in contents.items():
        folder = tmp_path / "files" / f"received_at=2024-05-0{day} 00%3A00%3A00" / f"file_name=web%2F{day}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text(content)
    warehouse = str(tmp_path / "warehouse")
    expected = {"web/1": ("unreadable", 0), "web/2": ("loaded", 1), "web/3": ("rejected", 0), "web/4": ("loaded", 0), "web/5": ("loaded", 1)}
    for _ in range(2):  # a rerun changes nothing
        found = load_web_order_files(spark, str(tmp_path / "files"), warehouse).collect()
        assert {r.file_name: (r.outcome, r.loaded_orders) for r in found} == expected
    wh = Warehouse(spark, warehouse)
    assert wh.latest("online_sales").version == 1
    assert {r.file_name: r.error for r in wh.files("online_sales").where("not accepted").collect()} == {
        "web/1": "not one complete JSON array of objects", "web/3": "must be a number with at most two decimals"}
