"""Online and offline staging on small hand-built deliveries with odd records.

All order, customer and store values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from kedai.plans.offline import load_offline
from kedai.plans.online import load_online

RECV = dt.datetime(2024, 3, 1, 12, 0, 0)
WEB_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType())])


def order(oid, qty="2", price="20.5", date='"2024-02-01 10:00:00 +0700"', cust='"c1"', extra=""):
    return (f'{{"order_id": {oid}, "customer_id": {cust}, "product_id": "p1", "quantity": {qty}, '
            f'"price": {price}, "order_date": {date}{extra}}}')


def web(spark, files):
    rows = []
    for name, recv, payloads in files:
        rows += [(name, i, recv, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, WEB_SCHEMA)


def test_online_rules(spark):
    good = [order('"o1"'), order('"o2"', date='"2024-02-01 10:00:00 +0000"')]
    cases = {
        "quoted_number": [order('"o3"', qty='"2"')],
        "fraction_quantity": [order('"o3"', qty="2.5")],
        "three_decimals": [order('"o3"', price="1.005")],
        "long_decimal": [order('"o3"', price="19.990000000000002")],
        "string_price": [order('"o3"', price='"20"')],
        "numeric_id": [order("7")],
        "numeric_customer": [order('"o3"', cust="12")],
        "null_field": [order('"o3"', cust="null")],
        "extra_field": [order('"o3"', extra=', "note": "x"')],
        "missing_field": ['{"order_id": "o3", "customer_id": "c1", "product_id": "p1", "quantity": 1, '
                          '"order_date": "2024-02-01 10:00:00 +0700"}'],
        "bad_date": [order('"o3"', date='"2024-02-30 10:00:00 +0700"')],
        "no_offset": [order('"o3"', date='"2024-02-01 10:00:00"')],
        "repeated_id": [order('"o3"'), order('"o3"', qty="5")],
    }
    lenient = {
        "outside_window_unchecked": [order('"o9"', qty='"2"', date='"2022-05-01 10:00:00 +0700"')],
        "missing_date_dropped": ['{"order_id": "o8", "customer_id": "c1", "product_id": "p1", "quantity": 1, '
                                 '"price": 2}', order('"o7"', date='""'), order('"o6"', date="null")],
        "decimal_trailing_zero": [order('"o5"', price="2.50")],
    }
    files = [("good.json", RECV, good)]
    files += [(f"{k}.json", RECV, v) for k, v in cases.items()]
    files += [(f"{k}.json", RECV, v) for k, v in lenient.items()]
    result = load_online(web(spark, files))
    rejected = {r.file_name: r for r in result.rejected.collect()}
    assert set(rejected) == {f"{k}.json" for k in cases}
    assert rejected["repeated_id.json"].row == 2
    assert rejected["three_decimals.json"].field == "price"
    assert rejected["extra_field.json"].error == "unknown field"
    loaded = {r.order_id: r for r in result.loaded.collect()}
    assert set(loaded) == {"o1", "o2", "o5"}
    assert loaded["o1"].price == Decimal("20.50") and loaded["o1"].quantity == 2
    assert loaded["o1"].order_date == dt.datetime(2024, 2, 1, 3, 0, 0)
    assert loaded["o5"].price == Decimal("2.50")


def test_online_first_delivery_wins_and_copies(spark):
    early = ("a.json", RECV, [order('"o1"', qty="1")])
    late = ("b.json", RECV + dt.timedelta(days=2), [order('"o1"', qty="9"), order('"o2"')])
    df = web(spark, [early, late])
    copies = df.unionByName(df)  # every record landed twice
    loaded = {r.order_id: r for r in load_online(copies).loaded.collect()}
    assert loaded["o1"].quantity == 1 and loaded["o1"].source_file == "a.json"
    assert loaded["o2"].source_file == "b.json"
    stored = load_online(web(spark, [early])).loaded
    rerun = load_online(copies, stored=stored).loaded.collect()
    assert [r.order_id for r in rerun] == ["o2"]


def test_online_window_bounds_are_inclusive(spark):
    files = [("w.json", RECV, [order('"s"', date='"2023-01-01 00:00:00 +0700"'),
                               order('"e"', date='"2024-12-31 23:59:59 +0700"'),
                               order('"x"', date='"2024-12-31 17:00:00 +0000"')])]
    got = sorted(r.order_id for r in load_online(web(spark, files)).loaded.collect())
    assert got == ["e", "s"]


LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                            T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType())])
HEADER = "store_id,transaction_id,customer_id,product_id,quantity,price,transaction_date"


def csv(spark, files):
    rows = []
    for name, recv, lines in files:
        rows += [(name, i + 1, recv, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_offline_rules(spark):
    good = [HEADER + "\r", '"s1","t1","c1","p1",2,68.5,2024-02-01 \r', "s1,t2,c1,p1,1,68,2024-02-02 \r",
            "s1,t3,c1,p1,1,5,2022-02-02 "]
    reordered = ["transaction_id,store_id,customer_id,product_id,quantity,price,transaction_date",
                 "t4,s2,c2,p2,3,10.25,2024-02-03"]
    cases = {
        "cashier": [HEADER + ",cashier_id", "s1,t5,c1,p1,1,5,2024-02-01,k1"],
        "lacks_price": ["store_id,transaction_id,customer_id,product_id,quantity,transaction_date",
                        "s1,t5,c1,p1,1,2024-02-01"],
        "blank_cell": [HEADER, "s1,t5,,p1,1,5,2024-02-01"],
        "float_quantity": [HEADER, "s1,t5,c1,p1,2.0,5,2024-02-01"],
        "three_decimals": [HEADER, "s1,t5,c1,p1,2,5.125,2024-02-01"],
        "rupiah": [HEADER, "s1,t5,c1,p1,2,Rp 5,2024-02-01"],
        "day_first": [HEADER, "s1,t5,c1,p1,2,5,01-02-2024"],
        "impossible_date_outside_window": [HEADER, "s1,t5,c1,p1,2,5,2022-02-30"],
        "repeat": [HEADER, "s1,t5,c1,p1,2,5,2024-02-01", "s1,t5,c1,p1,2,5,2024-02-01"],
        "long_line": [HEADER, "s1,t5,c1,p1,2,5,2024-02-01,extra"],
    }
    lenient = {"bad_outside_window": [HEADER, "s1,t6,c1,p1,2.0,Rp 5,2021-02-01"],
               "empty_date_dropped": [HEADER, "s1,t7,c1,p1,2.0,5, "],
               # A short line has no value in the date column, so it is dropped like an empty date.
               "short_line_dropped": [HEADER, "s1,t8,c1,p1,2,2024-02-01"]}
    files = [("good.csv", RECV, good), ("reordered.csv", RECV, reordered)]
    files += [(f"{k}.csv", RECV, v) for k, v in {**cases, **lenient}.items()]
    result = load_offline(csv(spark, files))
    rejected = {r.file_name: r for r in result.rejected.collect()}
    assert set(rejected) == {f"{k}.csv" for k in cases}
    assert rejected["cashier.csv"].row is None
    assert rejected["repeat.csv"].row == 3
    loaded = {r.transaction_id: r for r in result.loaded.collect()}
    assert set(loaded) == {"t1", "t2", "t4"}
    assert loaded["t1"].store_id == "s1" and loaded["t1"].price == Decimal("68.50")
    assert loaded["t4"].store_id == "s2" and loaded["t4"].quantity == 3
    assert loaded["t2"].transaction_date == dt.date(2024, 2, 2)
