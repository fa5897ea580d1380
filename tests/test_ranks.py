"""RFM scores and the distributed rank against brute force on small made-up sales with ties."""

import datetime as dt
import math
from decimal import Decimal

from kedai.operators.ranking import count_strictly_better
from kedai.plans.analytics import rfm_scores

FACT_SCHEMA = ("order_id string, customer_id string, customer_name string, product_id string, product_name string, "
               "quantity int, price decimal(18,2), transaction_type string, store_id string, order_date date")


def test_count_strictly_better(spark):
    values = [5, 3, 3, 9, 1, 5, 5, 7]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    smaller = {r.v: r.better_count for r in count_strictly_better(df, "v", "smaller", partitions=3).collect()}
    larger = {r.v: r.better_count for r in count_strictly_better(df, "v", "larger", partitions=3).collect()}
    assert smaller == {v: sum(1 for w in values if w < v) for v in set(values)}
    assert larger == {v: sum(1 for w in values if w > v) for v in set(values)}


def test_rfm_scores_brute_force(spark):
    day = dt.date(2024, 6, 1)
    sales = [("c1", 0, "10"), ("c1", 3, "5"), ("c2", 0, "15"), ("c3", 10, "1"), ("c3", 12, "1"), ("c3", 20, "1"),
             ("c4", 40, "100"), ("c5", 3, "15"), ("c6", 0, "2.50")]
    rows = [(f"o{i}", c, "n", "p", "x", 1, Decimal(v), "OFFLINE", "s", day - dt.timedelta(days=d))
            for i, (c, d, v) in enumerate(sales)]
    got = {r.customer_id: r for r in rfm_scores(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    latest = max(r[-1] for r in rows)
    per = {}
    for r in rows:
        c, price, date = r[1], r[6], r[9]
        p = per.setdefault(c, {"last": date, "n": 0, "m": Decimal(0)})
        p["last"] = max(p["last"], date)
        p["n"] += 1
        p["m"] += price
    n = len(per)
    for c, p in per.items():
        rec = (latest - p["last"]).days
        b_r = sum(1 for q in per.values() if (latest - q["last"]).days < rec)
        b_f = sum(1 for q in per.values() if q["n"] > p["n"])
        b_m = sum(1 for q in per.values() if q["m"] > p["m"])
        row = got[c]
        assert (row.recency_days, row.frequency, row.monetary) == (rec, p["n"], p["m"])
        assert (row.r_score, row.f_score, row.m_score) == tuple(5 - math.floor(5 * b / n) for b in (b_r, b_f, b_m))
