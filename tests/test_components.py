"""Connected components against plain Python."""

import random

from kedai.operators.components import connected_components


def test_components_match_a_search(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(1000, 1200)]  # a long chain
    links += [(2000, i) for i in range(2001, 2100)]  # a hub
    links += [(rng.randrange(500), rng.randrange(500)) for _ in range(300)] + [(5, 5), (5, None)]
    near = {}
    for a, b in links:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        stack = [node] if node not in expected else []
        while stack:
            x = stack.pop()
            if x not in expected:
                expected[x] = node
                stack.extend(near[x])
    rows = connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert len(rows) == len(expected)
    assert {r.node: r.component for r in rows} == expected


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0
