"""Bronze append, silver, gold and the quality gate on small rows built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyforge.operators import bronze, gold, quality, silver
from tallyforge.plans import elt, incremental
from tallyforge.schemas import BRONZE, LANDED, SILVER
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import UndatableReportError
from tallyforge.sources.tables import TableFolder


def landed(spark, *rows):
    full = [r + (None,) * (9 - len(r)) if len(r) < 9 else r for r in rows]
    return spark.createDataFrame(full, LANDED)


def row(title, source="src_a", as_of="2024-03-31", g="1.00", platform="Console", fy="FY24"):
    return (title, g, "0.50", "0.50", "10", platform, fy, as_of, source)


def test_append_rules(spark):
    store = LayerStore.fresh(spark, "t-append")
    assert bronze.append_to_bronze(store, landed(spark)).inserted == 0
    assert not store.exists(bronze.BRONZE_TABLE)
    first = landed(spark, row("A"), row("B"))
    assert bronze.append_to_bronze(store, first).inserted == 2
    assert bronze.append_to_bronze(store, first).inserted == 0
    assert bronze.append_to_bronze(store, landed(spark, row("A"), row("C"))).inserted == 1
    assert bronze.append_to_bronze(store, landed(spark, row("A", source="src_b"))).inserted == 1
    assert bronze.append_to_bronze(store, landed(spark, row("A", as_of="2024-06-30"))).inserted == 1
    stored = store.read(bronze.BRONZE_TABLE, BRONZE)
    assert stored.count() == 5
    assert stored.columns == BRONZE.fieldNames()


def test_batch_repeats_kept_and_corrections_ignored(spark):
    store = LayerStore.fresh(spark, "t-repeats")
    batch = landed(spark, row("A", platform="Console"), row("A", platform="Handheld"), row("A", platform="Console"))
    result = bronze.append_to_bronze(store, batch)
    assert result.inserted == 3
    assert result.rows.select("ingested_at").distinct().count() == 1
    corrected = landed(spark, row("A", g="9"))
    assert bronze.append_to_bronze(store, corrected).inserted == 0
    ignored = bronze.corrected_figures_ignored(corrected, store.read(bronze.BRONZE_TABLE, BRONZE))
    assert ignored.count() == 1


def test_null_keys_compare_equal(spark):
    store = LayerStore.fresh(spark, "t-nulls")
    batch = landed(spark, (None, "1", "1", "1", "1", "Console", "FY24", "2024-03-31", "src"))
    assert bronze.append_to_bronze(store, batch).inserted == 1
    assert bronze.append_to_bronze(store, batch).inserted == 0
    no_date = landed(spark, ("T", "1", "1", "1", "1", "Console", "FY24", None, "src"), row("U"))
    assert bronze.append_to_bronze(store, no_date).inserted == 2
    assert bronze.append_to_bronze(store, no_date).inserted == 0


def test_silver_rules(spark):
    raw = landed(
        spark,
        row("gannet / THE tide", fy="FY3/2031", g="2,048"),
        row(""),
        row("-"),
        (None,) + row("x")[1:],
        row("   "),
        row("plover", as_of="spring 2031"),
        row("plover", g="6.75"),
    ).withColumn("ingested_at", F.current_timestamp())
    got = silver.to_silver(raw)
    assert got.columns == list(SILVER.fieldNames())
    rows = got.collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.game_title, first.fiscal_year, first.global_sales) == ("Gannet / The Tide", "FY31", 20_480_000)
    assert rows[1].game_title == ""
    assert rows[2].snapshot_date is None
    assert rows[3].global_sales == 60_000
    reasons = [r.reason for r in silver.rejected_rows(raw).collect()]
    assert sorted(reasons) == ["dash_title", "empty_title", "null_title"]


def test_gold_keys_and_quality_gate(spark):
    store = LayerStore.fresh(spark, "t-gold")
    bronze.append_to_bronze(
        store,
        landed(
            spark,
            row("Game", source="a.pdf"),
            row("Game", source="b.pdf"),
            row("Other", as_of="bad"),
            row("Third", platform=None),
        ),
    )
    assert elt.rebuild_silver(store) == 4
    counts = elt.publish_gold(store)
    assert counts == {gold.DIM_GAME: 3, gold.DIM_PLATFORM: 2, gold.FCT_SALES: 4}
    tables = elt.gold_tables(store)
    fct = tables[gold.FCT_SALES]
    want = hashlib.md5("GameConsole2024-03-31 00:00:00".encode()).hexdigest()
    assert fct.where(F.col("sale_id") == want).count() == 2
    with pytest.raises(quality.QualityGateError):
        elt.run_quality_gate(store)
    results = {(r.model, r.column_name, r.rule): r.failures for r in elt.run_quality_gate(store, fail=False).collect()}
    assert len(results) == 14
    assert results[("fct_sales", "sale_id", "unique")] == 1
    assert results[("fct_sales", "sale_id", "not_null")] == 2
    assert results[("fct_sales", "snapshot_date", "not_null")] == 1
    assert results[("fct_sales", "platform_id", "not_null")] == 1
    assert results[("dim_platform", "platform_id", "not_null")] == 1
    assert results[("fct_sales", "game_id", "relationships")] == 0
    assert store.read(gold.FCT_SALES, fct.schema).count() == 4


def test_clean_gold_passes_and_stale_dimension_fails(spark):
    store = LayerStore.fresh(spark, "t-clean")
    bronze.append_to_bronze(store, landed(spark, row("Game"), row("Other")))
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    assert all(r.passed for r in elt.run_quality_gate(store).collect())
    stale = dict(elt.gold_tables(store))
    stale[gold.DIM_GAME] = stale[gold.DIM_GAME].where(F.col("title") == "Game")
    orphans = quality.orphan_fact_keys(stale).collect()
    assert [(r.column_name, r.key_value) for r in orphans] == [("game_id", hashlib.md5(b"Other").hexdigest())]


def test_incremental_matches_rebuild(spark):
    store = LayerStore.fresh(spark, "t-incr")
    bronze.append_to_bronze(store, landed(spark, row("Game"), row("Other")))
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    result = incremental.apply_append(store, landed(spark, row("Game"), row("New", platform="Handheld"), row("-")))
    assert result.appended.inserted == 2
    assert sorted((r.kind, r.name) for r in result.new_members.collect()) == [("game", "New"), ("platform", "Handheld")]
    merged = sorted(tuple(r) for r in store.read(silver.SILVER_TABLE, SILVER).collect())
    rebuilt = sorted(tuple(r) for r in silver.to_silver(store.read(bronze.BRONZE_TABLE, BRONZE)).collect())
    assert merged == rebuilt
    facts = store.read(gold.FCT_SALES, elt.gold_tables(store)[gold.FCT_SALES].schema)
    assert facts.count() == 3
    dims = {r.title for r in elt.gold_tables(store)[gold.DIM_GAME].collect()}
    assert dims == {"Game", "Other", "New"}


def test_full_refresh_replaces_layers(spark):
    store = LayerStore.fresh(spark, "t-refresh")
    bronze.append_to_bronze(store, landed(spark, row("Old")))
    store.drop(bronze.BRONZE_TABLE)
    assert store.read(bronze.BRONZE_TABLE, BRONZE).count() == 0
    assert bronze.replace_bronze(store, landed(spark, row("A"), row("A"))).inserted == 2
    assert store.read(bronze.BRONZE_TABLE, BRONZE).select("ingested_at").distinct().count() == 1


def test_full_refresh_keeps_layers_when_extraction_fails(spark, sf001):
    store = LayerStore.fresh(spark, "t-refused")
    bronze.append_to_bronze(store, landed(spark, row("Old")))
    tables = TableFolder(spark, sf001)
    undated = tables.read("report_files").limit(1).withColumn("path", F.lit("/data/reports/inbox/notes.pdf"))
    inputs = elt.ReportInputs(undated, tables.read("report_pages"), tables.profile())
    with pytest.raises(UndatableReportError):
        elt.full_refresh(store, inputs, permissive=False)
    assert store.read(bronze.BRONZE_TABLE, BRONZE).count() == 1


def test_reopened_store_sees_committed_tables(spark):
    store = LayerStore.fresh(spark, "t-reopen")
    bronze.append_to_bronze(store, landed(spark, row("A")), tag="batch-1")
    elt.rebuild_silver(store)
    again = LayerStore(spark, store.root)
    assert again.read(bronze.BRONZE_TABLE, BRONZE).count() == 1
    assert again.read(silver.SILVER_TABLE, SILVER).count() == 1
    assert again.has_tag("batch-1")
    assert bronze.append_to_bronze(again, landed(spark, row("A"))).inserted == 0
