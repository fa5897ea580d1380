"""The log and the ledger of stored tables; all rows and file names are made up for the tests."""

import pytest

from kedai.sources import warehouse
from kedai.sources.warehouse import Warehouse


def test_the_ledger_stays_in_few_parts_and_loses_no_file(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads = warehouse.LEDGER_PARTS + 2
    for n in range(loads):
        version = wh.publish("t", spark.range(1), files=spark.range(n, n + 1).selectExpr("'f' || id AS file_name", "id % 2 = 0 AS accepted"))
    assert len(version.files) <= warehouse.LEDGER_PARTS
    assert sorted(r.file_name for r in wh.files("t").collect()) == sorted(f"f{n}" for n in range(loads))


def test_tables_of_a_failed_commit_keep_their_last_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish("t", spark.range(1))
    with pytest.raises(RuntimeError), wh.together():
        wh.publish("t", spark.range(2))
        raise RuntimeError("stopped")
    assert (wh.latest("t").version, wh.read("t").count()) == (1, 1)
    with wh.together():
        wh.publish("t", spark.range(3))
    assert (wh.latest("t").version, wh.read("t").count()) == (2, 3)
