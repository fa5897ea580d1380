"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the raw tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from kedai.plans import jobs
from kedai.plans.reference_sql import REFERENCE_SQL, reference_query

FEEDS = ("web_orders", "store_lines", "customer_sheets", "product_sheets")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, "sf0.01", f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    got = rows(df.collect())
    want = rows(duck.execute(reference_query(REFERENCE_SQL[name])).fetchall())
    assert len(got) == len(want)
    assert got == want
