"""What the staging loads store and look up per record; all records are made up for the test."""

import datetime as dt

import pytest

from kedai.contracts import MART_SALES_DAILY
from kedai.operators import dedup
from kedai.operators.dedup import first_accepted, repeated_in_file, repeated_keys
from kedai.plans.online import parse_records, read_plain
from kedai.sources.warehouse import RefusedWrite, check_rows

ORDER = '{"order_id": "a", "customer_id": "c", "product_id": "p", "quantity": %s, "price": 2.5, "order_date": "2024-01-05 10:00:00 +0700"}'


def test_only_faulty_records_store_what_explains_a_fault(spark):
    rows = [("f", pos, dt.datetime(2024, 1, 6), ORDER % quantity) for pos, quantity in enumerate(("1", '"1"'))]
    parsed = parse_records(spark.createDataFrame(rows, "file_name string, pos int, received_at timestamp, payload string"))
    sound, faulty = parsed.orderBy("pos").collect()
    assert (sound._keys, sound._t_quantity, sound._date_text, sound.quantity) == (None, None, None, 1)
    assert (len(faulty._keys), faulty._t_quantity, faulty._raw_quantity, faulty.quantity) == (6, "STRING", "1", None)


def test_plain_orders_are_not_examined_and_lookalikes_are(spark):
    plain = ORDER % 1
    texts = [plain, plain.replace(": ", ":"), plain.replace('"c"', "5"), plain.replace('"c"', '["c"]'),
             plain.replace('"c"', "5") + ' "x"', plain.replace('"c"', "5")[:-1] + ', "x": 1}', plain.replace("2.5", '"2.5"'),
             plain.replace('"c"', "5").replace("2.5", '"2.5"'), plain.replace('"p"', '"\\u0070"')]
    rows = [("f", pos, dt.datetime(2024, 1, 6), text) for pos, text in enumerate(texts)]
    orders = spark.createDataFrame(rows, "file_name string, pos int, received_at timestamp, payload string")
    assert sorted(r.pos for r in read_plain(orders).where("payload IS NULL").collect()) == [0, 1]
    assert sorted(r.pos for r in parse_records(orders).where("_sound").collect()) == [0, 1, 8]


def test_repeats_are_found_within_a_file_only(spark):
    rows = [("f", "a", 3), ("f", "a", 1), ("f", "b", 2), ("g", "a", 5), ("g", "c", 6), ("g", "c", 6)]
    found = repeated_in_file(spark.createDataFrame(rows, "file_name string, id string, pos int"), "id", "pos", "first")
    assert [tuple(r) for r in found.select("file_name", "id", "first").collect()] == [("f", "a", 1)]


def test_only_records_with_a_shared_key_are_compared(spark, monkeypatch):
    rows = [("f", "a", 3, 1), ("f", "a", 1, 2), ("f", "b", 2, 3), ("g", "a", 5, 4), ("g", "c", 6, 5), ("g", "c", 6, 5), ("h", "b", 0, 6)]
    records = spark.createDataFrame(rows, "file_name string, id string, pos int, value int").selectExpr("*", "true in_window")
    files = spark.createDataFrame([("g", 1, True), ("f", 2, True), ("h", 0, False)], "file_name string, received_at int, accepted boolean")
    shared = repeated_keys(records, "id")
    assert shared.count() == 3
    found = repeated_in_file(records, "id", "pos", "first", shared)
    assert [tuple(r) for r in found.select("file_name", "id", "first").collect()] == [("f", "a", 1)]
    more = records.unionByName(records.where("pos = 2").selectExpr("file_name", "'d' id", "9 pos", "7 value", "in_window"))
    columns = ["id", "value", "source_file"]
    expected = [("a", 4, "g"), ("b", 3, "f"), ("c", 5, "g"), ("d", 7, "f")]
    for repeated in (None, shared):
        first = first_accepted(more, files, "id", "pos", columns, repeated)
        assert sorted(tuple(r) for r in first.collect()) == expected
    monkeypatch.setattr(dedup, "SENT_KEYS", 2)
    assert repeated_keys(records, "id") is None


def test_keys_of_several_columns_are_compared_where_their_hashes_repeat(spark):
    # The hash passes over nulls, so the first two keys share one.
    rows = spark.createDataFrame([("a", None), (None, "a"), ("b", "c")], "x string, y string")
    assert check_rows("t", rows, MART_SALES_DAILY, key=("x", "y"), required=()) == 3
    with pytest.raises(RefusedWrite, match=r"key \(x, y\) repeats for 1 values") as refused:
        check_rows("t", rows.unionByName(rows.where("x = 'b'")), MART_SALES_DAILY, key=("x", "y"), required=())
    assert [tuple(r) for r in refused.value.offending.collect()] == [("b", "c")] * 2
