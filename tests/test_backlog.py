"""A backlog of many small files costs the stream few commits; all sales are made up for the test."""

import datetime as dt
import os

from kedai.sources.warehouse import Warehouse
from kedai.streaming.loaders import STORE_LINE_SCHEMA, run_file_stream

HEADER = "store_id,transaction_id,customer_id,product_id,quantity,price,transaction_date"


def test_small_waiting_files_share_a_commit_in_arrival_order(spark, tmp_path):
    lines = [(f"f{n:02}", i, dt.datetime(2024, 2, 1, n), text) for n in range(20)
             for i, text in enumerate((HEADER, f"s,t{n},c,p,1,2.50,2024-01-31", f"s,shared,c,p,{n + 1},1.00,2024-01-31"), 1)]
    rows = spark.createDataFrame(lines, STORE_LINE_SCHEMA)
    rows.repartition("file_name").selectExpr("*", "file_name as delivery").write.partitionBy("delivery").parquet(str(tmp_path / "files"))
    for file in (tmp_path / "files").glob("delivery=*/*.parquet"):
        arrived = 1_700_000_000 + int(file.parent.name.removeprefix("delivery=f"))
        os.utime(file, (arrived, arrived))
    stored = run_file_stream(spark, f"{tmp_path}/files/*", str(tmp_path / "warehouse"), str(tmp_path / "progress"), "offline")
    assert {r.transaction_id: (r.source_file, r.quantity) for r in stored.collect()} == {
        **{f"t{n}": (f"f{n:02}", 1) for n in range(20)}, "shared": ("f00", 1)}
    assert Warehouse(spark, str(tmp_path / "warehouse")).latest("offline_sales").version == 1
