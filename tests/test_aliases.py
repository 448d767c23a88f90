"""Title alias components against a union-find over the same links."""

from __future__ import annotations

import re
import unicodedata

import pytest

from tallyforge.operators.aliases import title_alias_components
from tallyforge.operators.silver import to_silver
from tallyforge.schemas import SILVER
from tallyforge.sources.tables import TableFolder


def brute_force(rows):
    titles = sorted({r["game_title"] for r in rows})
    parent = {t: t for t in titles}

    def find(t):
        while parent[t] != t:
            parent[t] = parent[parent[t]]
            t = parent[t]
        return t

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def key(t):
        return "".join(c for c in t.lower() if unicodedata.category(c)[0] in "LN")

    by_key = {}
    for t in titles:
        by_key.setdefault(key(t), []).append(t)
    by_group = {}
    for r in rows:
        g = (r["source"], r["platform_name"], r["snapshot_date"], r["global_sales"], r["ltd_global_sales"])
        if all(v is not None for v in g) and r["global_sales"] > 0:
            by_group.setdefault(g, []).append(r["game_title"])
    for members in list(by_key.values()) + list(by_group.values()):
        for m in members[1:]:
            union(members[0], m)
    comps = {t: find(t) for t in titles}
    sizes = {}
    for c in comps.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {t: (c, sizes[c]) for t, c in comps.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, which):
    silver = to_silver(TableFolder(spark, f"{data_dir}/{which}").read("bronze_rows"))
    got = {r.game_title: (r.component, r.size) for r in title_alias_components(silver).collect()}
    assert got == brute_force([r.asDict() for r in silver.collect()])


def test_chain_of_links_closes(spark):
    # Made-up rows: B~C by spelling, A and B printed together, C and D printed together.
    rows = [
        ("A", "P", None, 1, 1, 1, 5, "s1"),
        ("B", "P", None, 1, 1, 1, 5, "s1"),
        ("b!", "P", None, 2, 1, 1, 9, "s2"),
        ("b!", "P", None, 3, 1, 1, 7, "s3"),
        ("D", "P", None, 3, 1, 1, 7, "s3"),
        ("E", "P", None, 0, 0, 0, 0, "s3"),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(t, p, "FY", dt.date(2024, 1, 1), g, j, o, ltd, s) for t, p, _, g, j, o, ltd, s in rows], SILVER
    )
    got = {r.game_title: (r.component, r.size) for r in title_alias_components(df).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "b!": ("A", 4), "D": ("A", 4), "E": ("E", 1)}
    assert re.match(r"^[A-Z]$", got["D"][0])
