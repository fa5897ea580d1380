"""The ten sample sales through the fact, the mart and the three reports, against hand-derived results.

Customers and products here are made-up sample rows.
"""

import datetime as dt
from decimal import Decimal

import pytest

from kedai.plans import analytics, reports
from kedai.plans.fact import build_fact, build_mart

ONLINE = [("online_trx_1", "cust_1", "prod_1", 2, "2000", 23), ("online_trx_2", "cust_2", "prod_1", 1, "1000", 2),
          ("online_trx_3", "cust_2", "prod_2", 3, "6000", 3), ("online_trx_4", "cust_1", "prod_1", 1, "1000", 4),
          ("online_trx_5", "cust_1", "prod_2", 5, "5000", 5)]
OFFLINE = [("offline_trx_1", "store_1", "cust_1", "prod_1", 6, "6000", dt.date(2024, 1, 9)),
           ("offline_trx_2", "store_1", "cust_2", "prod_1", 9, "9000", dt.date(2024, 5, 30)),
           ("offline_trx_3", "store_2", "cust_2", "prod_2", 9, "9000", dt.date(2024, 11, 22)),
           ("offline_trx_4", "store_2", "cust_1", "prod_3", 1, "2000", dt.date(2024, 10, 15)),
           ("offline_trx_5", "store_1", "cust_2", "prod_3", 5, "10000", dt.date(2024, 12, 23))]


@pytest.fixture(scope="module")
def sample(spark):
    # Every online sample order is at 08:00 +0700, i.e. 01:00 UTC on the same date.
    online = spark.createDataFrame(
        [(o, c, p, q, Decimal(v), dt.datetime(2024, 12, d, 1, 0, 0), "online.json") for o, c, p, q, v, d in ONLINE],
        "order_id string, customer_id string, product_id string, quantity int, price decimal(18,2), "
        "order_date timestamp, source_file string")
    offline = spark.createDataFrame(
        [(t, s, c, p, q, Decimal(v), d, "offline.csv") for t, s, c, p, q, v, d in OFFLINE],
        "transaction_id string, store_id string, customer_id string, product_id string, quantity int, "
        "price decimal(18,2), transaction_date date, source_file string")
    customers = spark.createDataFrame(
        [("cust_1", "Ayu", "ayu@example.com", dt.datetime(2024, 1, 1)),
         ("cust_2", "Budi", "budi@example.com", dt.datetime(2024, 1, 1))],
        "customer_id string, name string, email string, registration_date timestamp")
    products = spark.createDataFrame(
        [("prod_1", "Kacang garuda", "Makanan", Decimal("1000")), ("prod_2", "Autan", "Kebersihan", Decimal("1000")),
         ("prod_3", "Indomie", "Makanan", Decimal("2000"))],
        "product_id string, product_name string, category string, price decimal(18,2)")
    fact = build_fact(online, offline, customers, products)
    return fact, products, customers


def test_fact_and_mart_totals(sample):
    fact, _, _ = sample
    rows = fact.collect()
    assert len(rows) == 10
    assert sum(r.quantity for r in rows) == 42 and sum(r.price for r in rows) == 51000
    mart = build_mart(fact).collect()
    assert len(mart) == 10 and all(r.total_order == 1 for r in mart)
    assert sum(r.total_price_paid for r in mart) == 51000


def test_monthly_revenue(sample):
    fact, _, _ = sample
    got = [(r.year_, r.month_, r.transaction_type, r.store_id, r.total_revenue)
           for r in reports.monthly_revenue(fact).collect()]
    assert [g[:2] for g in got] == sorted(g[:2] for g in got)
    assert sorted(got) == sorted([(2024, 1, "OFFLINE", "store_1", 6000), (2024, 5, "OFFLINE", "store_1", 9000),
                                  (2024, 10, "OFFLINE", "store_2", 2000), (2024, 11, "OFFLINE", "store_2", 9000),
                                  (2024, 12, "OFFLINE", "store_1", 10000),
                                  (2024, 12, "ONLINE", "ONLINE STORE", 15000)])


def test_top_categories(sample):
    fact, products, _ = sample
    got = [tuple(r) for r in reports.top_categories(fact, products).collect()]
    assert got == [("Makanan", 5, 1), ("Kebersihan", 3, 2)]


def test_new_customer_tiers(sample):
    fact, _, _ = sample
    got = sorted(tuple(r) for r in reports.new_customer_tiers(fact).collect())
    assert got == [("cust_1", Decimal("16000.00"), "High"), ("cust_2", Decimal("35000.00"), "High")]


def test_tier_edges(spark):
    from kedai.functions.tiers import spend_tier
    df = spark.createDataFrame([(Decimal(v),) for v in ("500", "500.01", "2000", "2000.01")] + [(None,)],
                               "amount decimal(18,2)")
    assert [r[0] for r in df.select(spend_tier(df.amount)).collect()] == ["Low", "Medium", "Medium", "High", None]


def test_top_categories_ties_and_null_month(spark):
    rows = [(f"o{i}", "c", f"p{i}", 1, Decimal("1"), "OFFLINE", "s", dt.date(2024, 3, 1)) for i in range(6)]
    rows += [("n1", "c", "p0", 1, Decimal("1"), "OFFLINE", "s", None)]
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, quantity int, "
                                       "price decimal(18,2), transaction_type string, store_id string, order_date date")
    products = spark.createDataFrame([(f"p{i}", f"n{i}", c, Decimal("1")) for i, c in enumerate("FEDCBA")],
                                     "product_id string, product_name string, category string, price decimal(18,2)")
    got = [r.category for r in reports.top_categories(fact, products).collect()]
    assert got == ["A", "B", "C", "D", "E"]


def test_store_rank_ties_share_rank(spark):
    rows = [("o1", "s1", Decimal("5")), ("o2", "s2", Decimal("5")), ("o3", "s3", Decimal("1"))]
    fact = spark.createDataFrame([(o, "c", "p", 1, v, "OFFLINE", s, dt.date(2024, 1, 2)) for o, s, v in rows],
                                 "order_id string, customer_id string, product_id string, quantity int, "
                                 "price decimal(18,2), transaction_type string, store_id string, order_date date")
    got = sorted((r.store_id, r.store_rank) for r in analytics.store_rank_by_month(fact).collect())
    assert got == [("s1", 1), ("s2", 1), ("s3", 3)]
