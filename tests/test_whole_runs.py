"""Whole runs over a folder of five small reports, with hand-worked results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tallyforge import jobs
from tallyforge.operators.gold import FCT_SALES
from tallyforge.operators.silver import SILVER_TABLE
from tallyforge.plans import elt
from tallyforge.schemas import BRONZE, PLATFORM_LABELS, REPORT_FILES, REPORT_HEADINGS, REPORT_PAGES, SILVER
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder

NUMBERS = [["1", "2"]]
GRID = [["Title", "Global", "Japan", "Outside", "Total"], ["Arcwave U", "FY24", "", "", ""], ["Vole", "7", "3", "4", "9"]]
FILES = ["200131_a.pdf", "200229_b.pdf", "200430_c.pdf", "240131_d.pdf", "undated.pdf"]
PAGES = [
    (0, 1, "Unit sales FY20\nHeron 4 1 3 4\nHeron 4 1 3 4\nOtter 2 1 1 2", [NUMBERS]),
    (1, 1, "Unit sales FY20\nHeron 5 1 4 5", [NUMBERS]),
    (2, 1, "Nothing here", [NUMBERS]),
    (3, 1, "UNIT SALES", [GRID]),
    (4, 1, "Unit sales\nNewt 1 1 0 1", [NUMBERS]),
]
EXTRACTED = Counter({("Heron", "4", FILES[0]): 2, ("Otter", "2", FILES[0]): 1, ("Heron", "5", FILES[1]): 1, ("Vole", "7", FILES[3]): 1})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    stored = ("Otter", "9", "1", "1", "9", "Arcwave U", "FY20", "2020-01-31", FILES[0], dt.datetime(2020, 2, 1))
    tables = {
        "report_files": ([(k, f"/data/reports/inbox/{name}", 1, None) for k, name in enumerate(FILES)], REPORT_FILES),
        "report_pages": (PAGES, REPORT_PAGES),
        "report_headings": ([(1, "Unit sales")], REPORT_HEADINGS),
        "platform_labels": ([(1, "Arcwave U", 1, True, True)], PLATFORM_LABELS),
        "bronze_rows": ([stored, (None, *stored[1:])], BRONZE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_incremental_run_counts_its_stages(spark, folder):
    # Otter's key is stored already, and the stored row without a title is not cleaned.
    assert {tuple(r) for r in jobs.elt_run(spark, folder).collect()} == {("extracted", 5), ("inserted", 4), ("transformed", 5)}


def test_full_refresh_replaces_every_layer(spark, folder):
    rows = jobs.full_refresh(spark, folder).collect()
    assert Counter((r.raw_title, r.global_figure, r.source) for r in rows) == EXTRACTED
    store = LayerStore.fresh(spark, "t-whole-refresh")
    store.register("bronze", f"{folder}/bronze_rows.parquet")
    tables = TableFolder(spark, folder)
    elt.full_refresh(store, elt.ReportInputs(tables.read("report_files"), tables.read("report_pages"), tables.profile()), fail_on_quality=False)
    assert store.read("bronze", BRONZE).count() == 5
    assert Counter(r.game_title for r in store.read(SILVER_TABLE, SILVER).collect()) == {"Heron": 3, "Otter": 1, "Vole": 1}
    assert elt.gold_tables(store)[FCT_SALES].count() == 5


def test_yield_by_quarter_and_by_layout(spark, folder):
    quarters = {tuple(r) for r in jobs.report_coverage_by_quarter(spark, folder).collect()}
    assert quarters == {(dt.date(2020, 1, 1), 2, 2, 4), (dt.date(2020, 4, 1), 1, 0, 0), (dt.date(2024, 1, 1), 1, 1, 1)}
    layouts = {tuple(r) for r in jobs.extraction_yield_by_layout(spark, folder).collect()}
    assert layouts == {("text", 2020, 2, 0, 4), (None, 2020, 1, 1, 0), ("grid", 2024, 1, 0, 1)}
