"""Gapless numbering against plain Python."""

import random

from kedai.llm.numbering import number_rows


def test_numbers_are_gapless_in_order(spark):
    rows = [("big", i) for i in range(500)] + [("small", 3), ("small", 1), (None, 9)]
    random.Random(1).shuffle(rows)
    numbered = number_rows(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()
    for g in ("big", "small", None):
        got = sorted((r.position, r.v) for r in numbered if r.g == g)
        assert [p for p, _ in got] == list(range(len(got)))
        assert [v for _, v in got] == sorted(v for v in (x[1] for x in rows if x[0] == g))
