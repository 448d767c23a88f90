"""Report editions and quarterly series against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs
from tallyforge.operators.extract import extract_reports, read_bad_widths
from tallyforge.schemas import CATALOG
from tallyforge.sources import reports
from tallyforge.sources.tables import TableFolder


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir):
    return [r for r in jobs.silver_rebuild(spark, odd_dir).collect() if r.snapshot_date]


def test_editions_equal_all_pairs(spark, odd_dir, cleaned):
    lines = defaultdict(set)
    for r in cleaned:
        lines[r.snapshot_date, r.source].add((r.game_title, r.platform_name, r.global_sales, r.ltd_global_sales))
    want = {}
    for (day, a), (other, b) in combinations(sorted(lines), 2):
        one, two = lines[day, a], lines[other, b]
        if day == other and len(one & two) / len(one | two) >= 0.8:
            want[day, a, b] = (len(one & two), len(one & two) / len(one | two))
    got = {(r.snapshot_date, r.source_a, r.source_b): (r.shared_lines, r.overlap) for r in jobs.report_editions(spark, odd_dir).collect()}
    assert got == want and want


def test_panel_has_every_quarter_on_straight_lines(spark, odd_dir, cleaned):
    known = defaultdict(dict)
    for r in cleaned:
        if r.ltd_global_sales > 0:
            series, quarter = known[r.game_title, r.platform_name], r.snapshot_date.year * 4 + (r.snapshot_date.month - 1) // 3
            series[quarter] = max(series.get(quarter, 0), r.ltd_global_sales)
    rows = jobs.quarterly_sales_panel(spark, odd_dir).collect()
    assert len(rows) == sum(max(s) - min(s) + 1 for s in known.values())
    got = {(r.game_title, r.platform_name, r.quarter_start.year * 4 + (r.quarter_start.month - 1) // 3): r for r in rows}
    for (title, platform), series in known.items():
        last = None
        for quarter in range(min(series), max(series) + 1):
            low, high = max(q for q in series if q <= quarter), min(q for q in series if q >= quarter)
            value = series[low] if low == high else series[low] + (series[high] - series[low]) * (quarter - low) / (high - low)
            r = got[title, platform, quarter]
            assert r.reported == (quarter in series) and r.ltd_units == pytest.approx(value)
            assert r.units is None if last is None else r.units == pytest.approx(value - last, abs=1e-3)
            last = value


def test_bad_widths_are_read_like_sound_tables(spark, odd_dir):
    profile = TableFolder(spark, odd_dir).profile()
    section = profile.section_labels[0]
    # Made-up tables: the same report as it should be, with a column of notes, and with rows of all widths.
    sound = [["Title", "Global", "Japan", "Other", "Total"], [section, "FY31", "", "", ""], ["Gannet", "3", "1", "2", "9"], ["Plover", "4", "4", "", ""]]
    tables = {"310131_a.pdf": sound, "310131_b.pdf": [[*row, "note"] for row in sound], "310131_c.pdf": [*sound[:3], ["Plover", "4", "4"]]}
    files = [(k, f"{reports.DEFAULT_INBOX}/{name}", 9, None) for k, name in enumerate(tables)]
    pages = [(k, 1, profile.headings[0][1], [table]) for k, table in enumerate(tables.values())]
    frames = (spark.createDataFrame(rows, CATALOG[name]) for rows, name in ((files, "report_files"), (pages, "report_pages")))
    found = extract_reports(*frames, profile)
    rows = lambda frame, source: sorted(tuple(r)[:8] for r in frame.where(F.col("source") == source).collect())
    again = read_bad_widths(found.per_file, profile)
    assert len(rows(found.rows(), "310131_a.pdf")) == 2
    assert rows(again, "310131_b.pdf") == rows(again, "310131_c.pdf") == rows(found.rows(), "310131_a.pdf")
    assert found.rows().select("source").intersect(again.select("source")).isEmpty()
