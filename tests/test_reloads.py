"""Reloaded reports, validated gold, landed tables, lost rows and delivered folders, on small rows built here."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge.operators import bronze, gold, landing, quality, recovery, silver
from tallyforge.plans import delivery, diagnostics, elt, publishing
from tallyforge.profile import PlatformLabel, ReportProfile
from tallyforge.schemas import BRONZE, LANDED, REPORT_PAGES, SILVER
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import EmptyInboxError

PROFILE = ReportProfile(
    ((1, "Units by title"),),
    (PlatformLabel("Console", 1, True, True), PlatformLabel("Handheld", 2, True, False)),
)


def row(title, source="240510_a.pdf", ltd="9", platform="Console", as_of="2024-05-10"):
    return (title, "3", "1", "2", ltd, platform, "FY24", as_of, source)


def stored_layer(spark, *rows):
    store = LayerStore.fresh(spark, "t-reload")
    bronze.append_to_bronze(store, spark.createDataFrame(rows, LANDED))
    return store


def test_reload_replaces_whole_reports_only(spark):
    store = stored_layer(spark, row("Kept", source="b.pdf"), row("Gone"), row("Corrected"), row("No name", source=None))
    before = store.read(bronze.BRONZE_TABLE, BRONZE).first().ingested_at
    batch = spark.createDataFrame([row("Corrected", ltd="10"), row("Corrected", ltd="10"), row("Named", source=None)], LANDED)
    for _ in range(2):
        assert bronze.reload_reports(store, batch) == 4
        rows = store.read(bronze.BRONZE_TABLE, BRONZE).collect()
        assert Counter((r.raw_title, r.ltd_global_figure) for r in rows) == {("Kept", "9"): 1, ("Corrected", "10"): 2, ("Named", "9"): 1}
    assert [r.ingested_at for r in rows if r.raw_title == "Kept"] == [before]
    assert bronze.reload_reports(store, batch.limit(0)) == 4


def test_validated_gold_keeps_the_newest_fact_of_each_sale(spark):
    store = stored_layer(
        spark, row("Orbit"), row("Orbit"), row("Orbit", source="240510_b.pdf", ltd="7"), row("Loose", platform=None), row("Undated", as_of="?")
    )
    elt.rebuild_silver(store)
    fact = publishing.publish_validated_gold(store).collect()
    assert [(r.source, r.ltd_global_sales) for r in fact] == [("240510_b.pdf", 70_000)]
    quarantine = store.spark.read.parquet(store.last_commit(publishing.QUARANTINE_TABLE).path)
    assert Counter(r.reason for r in quarantine.collect()) == {"superseded": 2, "incomplete": 2}
    tables = elt.gold_tables(store)
    assert [r.title for r in tables[gold.DIM_GAME].collect()] == ["Orbit"]
    assert [r.name for r in tables[gold.DIM_PLATFORM].collect()] == ["Console"]


def test_failed_rule_leaves_published_gold(spark, monkeypatch):
    store = stored_layer(spark, row("Orbit"))
    elt.rebuild_silver(store)
    publishing.publish_validated_gold(store)
    store.replace(silver.SILVER_TABLE, store.read(silver.SILVER_TABLE, SILVER).withColumn("game_title", F.lit("Comet")))
    monkeypatch.setattr(publishing, "dim_game", lambda rows: gold.dim_game(rows).where("false"))
    with pytest.raises(quality.QualityGateError):
        publishing.publish_validated_gold(store)
    assert [r.title for r in elt.gold_tables(store)[gold.DIM_GAME].collect()] == ["Orbit"]


def page(file_id, page_no, text, *tables):
    return (file_id, page_no, text, list(tables))


def dated(spark, **names):
    rows = [(int(k[1:]), name, "2024-05-10") for k, name in names.items()]
    return spark.createDataFrame(rows, "file_id bigint, source string, as_of string")


def test_tables_of_any_header_land_once(spark):
    tables = [[["Region", "Sales"], ["North", None, "x"], [" North", ""]], [["Only a header"]], []], [[["Region"], ["North", "5"]]]
    pages = spark.createDataFrame([page(1, 1, None, *tables[0]), page(1, 2, None, *tables[1]), page(2, 1, None, *tables[1])], REPORT_PAGES)
    store = LayerStore.fresh(spark, "t-landing")
    rows = landing.table_rows(dated(spark, f1="a.pdf"), pages)
    assert landing.land_tables(store, rows) == 3
    assert landing.land_tables(store, rows) == 0
    assert sorted(tuple(r)[2:] for r in landing.landed_cells(store).collect() if r.page_no == 1) == [
        (1, 1, 2, 1, "Region", "North", "North"),
        (1, 1, 2, 2, "Sales", "North", None),
        (1, 1, 2, 3, None, "North", "x"),
        (1, 1, 3, 1, "Region", " North", " North"),
        (1, 1, 3, 2, "Sales", " North", ""),
    ]
    other = [tuple(r)[2:] for r in landing.landed_cells(store).collect() if r.page_no == 2]
    assert sorted(other) == [(2, 1, 2, 1, "Region", "North", "North"), (2, 1, 2, 2, None, "North", "5")]


HEADER = ["Title", "All", "Home", "Abroad", "Total"]


def test_rows_after_a_page_break_are_recovered(spark):
    pages = [
        page(1, 1, "units by title", [HEADER, ["Handheld", "FY24", "", "", ""], ["Orbit", "3", "1", "2", "9"]]),
        page(1, 2, "Units by title", [HEADER, ["Comet", "4", "2", "2", "8"], ["Comet", "4", "2", "2", "8"]]),
        page(1, 3, "another table", [HEADER, ["Ignored", "4", "2", "2", "8"]]),
        page(2, 1, "Units by title\nFY23\nHandheld\nOrbit 3 1 2 9", [["1"]]),
        page(2, 2, "Units by title\nComet 4 2 2 8", [["1"]]),
        page(3, 1, "Units by title\nOrbit 3 1 2 9", [["1"]]),
    ]
    files = dated(spark, f1="a.pdf", f2="b.pdf", f3="c.pdf")
    lost = recovery.lost_rows(files, spark.createDataFrame(pages, REPORT_PAGES), PROFILE).collect()
    assert Counter((r.source, r.raw_title, r.platform_label, r.fiscal_year_label) for r in lost) == {
        ("a.pdf", "Comet", "Handheld", "FY24"): 2,
        ("b.pdf", "Comet", "Handheld", "FY23"): 1,
    }


def test_row_differences_count_copies(spark):
    expected = spark.createDataFrame([row("A"), row("A"), row(None)], LANDED)
    found = spark.createDataFrame([row("A"), row(None), row("B"), row("B")], LANDED)
    got = {(r.raw_title, r.difference, r.copies) for r in diagnostics.row_differences(expected, found).collect()}
    assert got == {("A", "missing", 1), ("B", "extra", 2)}


def test_delivered_folder(spark, tmp_path):
    document = json.dumps({"pages": [{"text": "Units by title\nOrbit 3 1 2 9\nNova é 4 2 2 8", "tables": [[["1"]]]}]}).encode()
    files = {"240510_a.pdf": document, "_notes.pdf": document, "240511 ü.pdf": document[:-9], "240512_c.pdf": b"", "240513_d.PDF": document}
    with pytest.raises(EmptyInboxError):
        delivery.ingest_folder(LayerStore.fresh(spark, "t-empty"), str(tmp_path), PROFILE)
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    store = stored_layer(spark, row("Orbit"))
    done = delivery.ingest_folder(store, str(tmp_path), PROFILE)
    assert [r.raw_title for r in done.appended.rows.collect()] == ["Nova é"] and done.appended.inserted == 1
    assert {r.source: (r.status, r.rows) for r in done.audit.collect()} == {
        "240510_a.pdf": ("OK", 2),
        "_notes.pdf": ("BAD_NAME", 0),
        "240511 ü.pdf": ("UNREADABLE", 0),
        "240512_c.pdf": ("UNREADABLE", 0),
    }
    assert {bytes(r.content) for r in done.unreadable.collect()} == {document[:-9], b""}


def test_only_unreadable_documents_are_read_again(spark, tmp_path, monkeypatch):
    names = {"240510_a.pdf": b'{"pages": []}', "240511_b.pdf": b'{"pages": [', "240512_c.pdf": b'{"pages": []}'}
    for name, content in names.items():
        (tmp_path / name).write_bytes(content)
    asked, read = [], delivery.with_content
    monkeypatch.setattr(delivery, "with_content", lambda files, folder: asked.append(files) or read(files, folder))
    done = delivery.ingest_folder(LayerStore.fresh(spark, "t-again"), str(tmp_path), PROFILE)
    assert [sorted(r.path.rpartition("/")[2] for r in files.collect()) for files in asked] == [sorted(names), ["240511_b.pdf"]]
    assert [(r.path.rpartition("/")[2], bytes(r.content), r.error) for r in done.unreadable.collect()] == [
        ("240511_b.pdf", b'{"pages": [', "unreadable document")
    ]
