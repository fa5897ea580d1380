"""Single rules on rows worked out by hand.  All orders, customers and addresses are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kedai.operators.ranking import count_strictly_better
from kedai.plans import jobs
from kedai.plans.analytics import category_share_by_month
from kedai.plans.offline import load_offline
from kedai.plans.quality import feed_daily_volume, product_price_changes
from kedai.plans.refresh import RefreshReport, load_staging
from kedai.session import scratch_path
from kedai.sources.warehouse import Warehouse
from kedai.streaming.online_metrics import customer_sessions

HEADER = "store_id,transaction_id,customer_id,product_id,quantity,price,transaction_date"
RECEIVED = dt.datetime(2024, 3, 1, 12)


def store_lines(spark, files):
    rows = [(name, n, RECEIVED, line) for name, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, line string")


def test_store_quantity_out_of_range_rejects_its_file(spark):
    files = {"a.csv": ["s1,t1,c1,p1,99999999999,5,2024-02-01"], "b.csv": ["s1,t2,c1,p1,2,5,2024-02-01"]}
    load = load_offline(store_lines(spark, files))
    assert [(r.file_name, r.field) for r in load.rejected.collect()] == [("a.csv", "quantity")]
    assert [r.transaction_id for r in load.loaded.collect()] == ["t2"]


def test_files_with_only_a_header_count_as_files(spark):
    lines = store_lines(spark, {"a.csv": [], "b.csv": ["x", "y"]})
    none = lines.where("false")
    web = none.select("file_name", F.col("line_no").alias("pos"), "received_at")
    sheets = none.select("file_name", F.col("line_no").alias("row_no"), F.col("received_at").alias("loaded_at"))
    row, = feed_daily_volume(web, lines, sheets, sheets).collect()
    assert (row.files, row.records) == (2, 2)


def test_half_an_hour_starts_a_new_session(spark):
    at = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 29, 59), dt.datetime(2024, 1, 1, 10, 59, 59)]
    orders = spark.createDataFrame([("c", t, Decimal(1)) for t in at],
                                   "customer_id string, order_date timestamp, price decimal(18,2)")
    assert sorted(r.orders for r in customer_sessions(orders).collect()) == [1, 2]


def test_zero_prices_and_months_give_no_percentage(spark):
    history = spark.createDataFrame([("p", Decimal(0), RECEIVED, RECEIVED + dt.timedelta(1)),
                                     ("p", Decimal(5), RECEIVED + dt.timedelta(1), None)],
                                    "product_id string, price decimal(18,2), valid_from timestamp, valid_to timestamp")
    assert [r.change_pct for r in product_price_changes(history).collect()] == [None]
    sales = spark.createDataFrame([("p", Decimal(0), RECEIVED.date())],
                                  "product_id string, price decimal(18,2), order_date date")
    products = spark.createDataFrame([("p", "tea", "x")], "product_id string, category string, product_name string")
    assert [r.share for r in category_share_by_month(sales, products).collect()] == [None]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = count_strictly_better(spark.range(50_000).select(F.xxhash64("id").alias("v")), "v", partitions=7)
        assert ranks.agg(F.count_distinct("better_count"), F.max("better_count")).first() == (50_000, 49_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_run_loads_the_sales_within_its_bounds(spark, tmp_path):
    store_lines(spark, {"a.csv": ["s1,t1,c1,p1,2,5,2025-02-01", "s1,t2,c1,p1,2,5,2025-01-20"]}).write.parquet(
        str(tmp_path / "store_lines.parquet"))
    spark.createDataFrame([], "file_name string, pos int, received_at timestamp, payload string").write.parquet(
        str(tmp_path / "web_orders.parquet"))
    now, warehouse = dt.datetime(2025, 2, 2, 3, tzinfo=dt.timezone.utc), Warehouse(spark, scratch_path(spark, "bounds"))
    load_staging(spark, str(tmp_path), warehouse, now, RefreshReport())  # yesterday and today
    assert [r.transaction_id for r in warehouse.read("offline_sales").collect()] == ["t1"]
    load_staging(spark, str(tmp_path), warehouse, now, RefreshReport(), offline=("2025-01-01", None))  # catching up
    assert {r.transaction_id for r in warehouse.read("offline_sales").collect()} == {"t1", "t2"}


def test_reports_without_names_join_no_dimension(spark, data_dir):
    for job in (jobs.monthly_revenue, jobs.new_customer_tiers, jobs.customer_lifetime_value):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "valid_to" not in plan and "registration_date" not in plan
