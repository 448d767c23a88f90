from __future__ import annotations

import random

from tallyforge.operators.components import connected_components


def expected(links):
    group = {}
    for a, b in links:
        merged = group.setdefault(a, {a}) | group.setdefault(b, {b})
        for x in merged:
            group[x] = merged
    return {x: min(g) for x, g in group.items()}


def test_components_of_random_graphs_chains_and_stars(spark):
    rng = random.Random(3)
    chain = [(k, k + 1) for k in range(1000, 1064)]
    star = [(5000, k) for k in range(4000, 4100)]
    for links in ([(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + chain + star, [(3, 3)], [(2, 1), (1, 2), (2, 1)]):
        rng.shuffle(links)
        rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
        assert len(rows) == len({r.node for r in rows})
        assert {r.node: r.component for r in rows} == expected(links)


def test_no_links_and_null_ends(spark):
    frame = spark.createDataFrame([("b", "a"), (None, "c"), ("d", None)], "a string, b string")
    assert {tuple(r) for r in connected_components(frame).collect()} == {("b", "a"), ("a", "a")}
    assert connected_components(frame.limit(0)).collect() == []
