"""The set-based history replay against a literal replay, one statement per row."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from kedai.operators.history import replay_versions
from kedai.plans.customers import replay_customer_history

T1 = dt.datetime(2024, 1, 1, 0, 0, 0)


def brute_force(files):
    """Apply files in order; per file, close changed open versions, then open missing ones.

    ``files``: list of (name, now, rows) with rows as (key, name, email, reg).
    Mirrors a per-row UPDATE ... WHERE valid_to IS NULL AND (name != %s OR email != %s)
    followed by a guarded INSERT ... WHERE NOT EXISTS (open version).
    """
    history = []
    for _, now, rows in sorted(files, key=lambda f: (f[1], f[0])):
        for key, name, email, _ in rows:
            for v in history:
                if v["key"] == key and v["valid_to"] is None and (v["name"] != name or v["email"] != email):
                    v["valid_to"] = now
        for key, name, email, reg in rows:
            if not any(v["key"] == key and v["valid_to"] is None for v in history):
                history.append(dict(key=key, name=name, email=email, reg=reg, valid_from=now, valid_to=None))
    return sorted((v["key"], v["name"], v["email"], v["reg"], v["valid_from"], v["valid_to"]) for v in history)


SHEET_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.StringType())])


def sheets(spark, files):
    rows = [(name, now, i + 1, k, n, e, r) for name, now, rs in files for i, (k, n, e, r) in enumerate(rs)]
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def spark_history(spark, files):
    out = replay_customer_history(sheets(spark, files)).history.collect()
    return sorted((r.customer_id, r.name, r.email,
                   r.registration_date.strftime("%Y-%m-%d") if r.registration_date else None,
                   r.valid_from, r.valid_to) for r in out)


def test_history_scenario(spark):
    t2, t3 = T1 + dt.timedelta(days=7), T1 + dt.timedelta(days=14)
    first = [("a", "Ayu", "a@x.test", "2023-01-01"), ("b", "Budi", "b@x.test", "2023-01-01"),
             ("c", "Citra", "c@x.test", "2023-01-01"), ("d", "Dewi", "d@x.test", "2023-01-01"),
             ("e", "Eka", "e@x.test", "2023-01-01")]
    second = [("a", "Ayu", "a@x.test", "2023-01-01"), ("b", "Budi", "b2@x.test", "2023-01-01"),
              ("c", "Citra", "c@x.test", "2023-06-01"), ("e", "Eka", "e@x.test", "2023-01-01"),
              ("e", "Eko", "e@x.test", "2023-01-01"), ("f", "Fajar", "f@x.test", "2023-01-01")]
    files = [("w1.xlsx", T1, first), ("w2.xlsx", t2, second)]
    got = spark_history(spark, files)
    assert got == brute_force(files)
    assert len(got) == 8 and sum(1 for g in got if g[5] is None) == 6
    # e reopens with its first row in the second file: the old name.
    assert [g[1] for g in got if g[0] == "e"] == ["Eka", "Eka"]
    # The registration date alone never closes a version.
    assert [g[3] for g in got if g[0] == "c"] == ["2023-01-01"]
    # Loading the second file again adds one version, for e only.
    again = files + [("w3.xlsx", t3, second)]
    got3 = spark_history(spark, again)
    assert got3 == brute_force(again)
    assert len(got3) == 9 and sum(1 for g in got3 if g[0] == "e") == 3


def test_rejected_file_changes_nothing(spark):
    bad = [("a", "Ayu", None, "2023-01-01")]
    files = [("w1.xlsx", T1, [("a", "Ayu", "a@x.test", "2023-01-01")]),
             ("w2.xlsx", T1 + dt.timedelta(days=1), bad + [("b", "Budi", "b@x.test", "junk")])]
    replay = replay_customer_history(sheets(spark, files))
    assert replay.history.count() == 1
    rejected = replay.rejected.collect()
    assert [(r.file_name, r.row, r.field) for r in rejected] == [("w2.xlsx", 1, "email")]


def test_continue_from_stored_history(spark):
    t2 = T1 + dt.timedelta(days=3)
    files1 = [("w1.xlsx", T1, [("a", "Ayu", "a@x.test", None), ("b", "Budi", "b@x.test", None)])]
    files2 = [("w2.xlsx", t2, [("a", "Ayu", "a2@x.test", None), ("c", "Citra", "c@x.test", None)])]
    stored = replay_customer_history(sheets(spark, files1)).history
    continued = replay_customer_history(sheets(spark, files2), history=stored).history
    got = sorted((r.customer_id, r.email, r.valid_from, r.valid_to) for r in continued.collect())
    want = sorted((k, e, f, t) for k, _, e, _, f, t in brute_force(files1 + files2))
    assert got == want
    ids = [r.record_id for r in continued.collect()]
    assert len(set(ids)) == len(ids)


names = st.sampled_from(["Ayu", "ayu", "Ayu ", "Budi"])
emails = st.sampled_from(["a@x.test", "A@x.test", "b@x.test"])
rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), names, emails, st.just(None)), min_size=1, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=1, max_size=4))
def test_replay_matches_brute_force(spark, deliveries):
    files = [(f"w{i}.xlsx", T1 + dt.timedelta(days=i), rs) for i, rs in enumerate(deliveries)]
    got = spark_history(spark, files)
    assert got == brute_force(files)
    opens = [g[0] for g in got if g[5] is None]
    assert len(opens) == len(set(opens))


def test_replay_versions_product_prices_compare_as_numbers(spark):
    schema = "product_id string, name string, price decimal(18,2), file_name string, now timestamp, row_no int"
    df = spark.createDataFrame([("p", "Tea", Decimal("1.5"), "c1", T1, 1),
                                ("p", "Tea", Decimal("1.50"), "c2", T1 + dt.timedelta(1), 1)],
                               schema)
    assert replay_versions(df, "product_id", ["name", "price"]).count() == 1
