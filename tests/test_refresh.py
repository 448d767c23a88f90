"""Layers that follow a changing folder: packing, changed reports, corrected releases and the gate's history."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs
from tallyforge.operators import bronze, silver
from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES, dim_game, dim_platform, fct_sales
from tallyforge.operators.quality import rule_results
from tallyforge.plans import elt, gate_history, publishing, refresh
from tallyforge.schemas import BRONZE, LANDED, RAW_COLUMNS
from tallyforge.schemas import FCT_SALES as FCT_SCHEMA
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder


def sale(title, source, as_of, figure="4", platform="Arcwave U"):
    return (title, figure, "1", "3", figure, platform, "FY21", as_of, source)


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(rows, LANDED)


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def test_append_opens_only_the_batchs_quarters(spark, batch):
    store = LayerStore.fresh(spark, "t-quarters")
    dates = ["2021-01-31", "2021-02-28", "2021-05-31", "2020/05/31", "no date", None]
    bronze.append_to_bronze(store, batch(*(sale(f"Heron {k}", "old", d) for k, d in enumerate(dates))))
    folders = lambda values: {p.rsplit("=", 1)[1] for p in store.paths(bronze.BRONZE_TABLE, values=values)}
    assert folders(None) == {"2021Q1", "2021Q2", "2020Q2", "undated"}
    late = batch(sale("Heron 2", "old", "2021-05-31"), sale("Heron 9", "old", "2021-05-31"))
    assert folders(bronze.quarters_of(late)) == {"2021Q2"}
    assert store.read(bronze.BRONZE_TABLE, BRONZE, values={"2021Q2"}).count() == 1
    assert bronze.append_to_bronze(store, late).inserted == 1
    assert bronze.append_to_bronze(store, batch(*(sale(f"Heron {k}", "old", d) for k, d in enumerate(dates)))).inserted == 0


def test_packing_keeps_rows_and_the_version_before(spark, batch):
    store = LayerStore.fresh(spark, "t-packing")
    for k in range(6):
        bronze.append_to_bronze(store, batch(*(sale(f"Otter {k}", f"s{k}", "2021-01-31") for _ in range(k + 1)), sale(" ", f"s{k}", None, "")))
    rows = counted(store.read(bronze.BRONZE_TABLE, BRONZE))
    packed = bronze.pack_bronze(store)
    assert packed.files_after < packed.files_before and packed.files_after <= 2
    assert counted(store.read(bronze.BRONZE_TABLE, BRONZE)) == rows
    assert counted(store.read(bronze.BRONZE_TABLE, BRONZE, version=packed.earlier_version)) == rows
    assert bronze.append_to_bronze(store, batch(sale("Otter 3", "s3", "2021-01-31"))).inserted == 0

    week = dt.timedelta(days=7)
    assert store.remove_expired(week) == []
    assert counted(store.read(bronze.BRONZE_TABLE, BRONZE, version=packed.earlier_version)) == rows
    # Another object has not written these folders, so it only names them.
    later = dt.datetime.now() + dt.timedelta(days=8)
    old = set(store.paths(bronze.BRONZE_TABLE, version=packed.earlier_version))
    named = LayerStore(spark, store.root).remove_expired(week, later)
    assert named and all(any(path.startswith(n) for n in named) for path in old)
    assert store.remove_expired(week, later) == []
    assert LayerStore(spark, store.root).remove_expired(week, later) == []
    assert counted(store.read(bronze.BRONZE_TABLE, BRONZE)) == rows


def test_tables_change_together_or_not_at_all(spark):
    store = LayerStore.fresh(spark, "t-together")
    one, two = (spark.range(n).toDF("n") for n in (1, 2))
    store.replace_together({"a": one, "b": one})
    broken = spark.range(3).select(F.raise_error(F.lit("stopped midway")).cast("bigint").alias("n"))
    with pytest.raises(Exception, match="stopped midway"):
        store.replace_together({"a": two, "b": broken})
    for reader in (store, LayerStore(spark, store.root)):
        assert [reader.read(t, one.schema).count() for t in "ab"] == [1, 1]
    assert store.replace_together({"a": two, "b": two}) == {"a": 2, "b": 2}
    assert store.read("a", one.schema, version=1).count() == 1


def test_only_new_and_changed_reports_are_extracted(spark, odd_dir):
    tables = TableFolder(spark, odd_dir)
    store = LayerStore.fresh(spark, "t-changed")
    store.register(bronze.BRONZE_TABLE, tables.path("bronze_rows"))
    inputs = elt.ReportInputs(tables.read("report_files"), tables.read("report_pages"), tables.profile())
    before = store.read(bronze.BRONZE_TABLE, BRONZE).collect()
    changes = {r.source: r for r in refresh.refresh_changed_reports(store, inputs).collect()}

    last = {}
    for r in before:
        last[r.source] = max(last.get(r.source, r.ingested_at), r.ingested_at)
    listed = {r.source: r.modified_at for r in jobs.report_listing(spark, odd_dir).join(tables.read("report_files").select("file_id", "modified_at"), "file_id").collect()}
    status = {s: "new" if s not in last else "changed" if at > last[s] else "unchanged" for s, at in listed.items()}
    assert {s: r.status for s, r in changes.items()} == status and set(status.values()) >= {"new", "unchanged"}

    due = {s for s, kind in status.items() if kind != "unchanged"}
    fresh = [tuple(r) for r in jobs.report_extraction(spark, odd_dir).select(*RAW_COLUMNS).collect() if r.source in due]
    replaced = {r[-1] for r in fresh}
    kept = [tuple(r)[:9] for r in before if r.source not in replaced]
    assert counted(store.read(bronze.BRONZE_TABLE, BRONZE).select(*RAW_COLUMNS)) == Counter(fresh + kept)
    assert {r.source for r in store.spark.read.parquet(store.last_commit(elt.AUDIT_TABLE).path).collect()} <= due


def test_release_log_tells_what_corrections_changed(spark, batch):
    store = LayerStore.fresh(spark, "t-release")
    day = "2021-01-31"
    bronze.append_to_bronze(store, batch(sale("Heron", "a", day), sale("Otter", "a", day), sale("Newt", "b", day), sale("Vole", "b", day)))
    elt.rebuild_silver(store)
    publishing.publish_validated_gold(store)
    released = store.version
    log = refresh.release_corrections(store, batch(sale("Heron", "a", day, "5"), sale("Crane", "a", day))).collect()
    found = {r.game_title: (r.change, r.platform_name, r.old_source, r.new_source, r.old_global_sales, r.new_global_sales) for r in log}
    assert found == {
        "Heron": ("changed", "Arcwave U", "a", "a", 40_000, 50_000),
        "Otter": ("removed", "Arcwave U", "a", None, 40_000, None),
        "Crane": ("added", "Arcwave U", None, "a", None, 40_000),
    }
    assert store.read(FCT_SALES, FCT_SCHEMA, version=released).count() == 4
    assert refresh.release_corrections(store, batch()).collect() == []


def test_gate_history_equals_the_gate_after_every_append(spark, batch):
    store = LayerStore.fresh(spark, "t-history")
    day, times = "2021-01-31", [dt.datetime(2022, 1, k) for k in (1, 2, 3, 4, 5)]
    steps = [
        [sale("Heron", "a", day), sale("Otter", "a", day)],
        [sale("Heron", "b", day), sale("-", "b", day)],
        [sale("-", "c", day)],
        [sale("Heron", "d", day), sale("Newt", "d", "soon"), sale("Newt", "d", day, platform=None)],
        [sale("Otter", "e", day), sale("Vole", "e", day), sale("Vole", "e", day), sale("Newt", "e", day, platform=None)],
    ]

    def check(until):
        raw = store.read(bronze.BRONZE_TABLE, BRONZE).where(F.col("ingested_at") <= until)
        clean = silver.to_silver(raw)
        tables = {DIM_GAME: dim_game(clean), DIM_PLATFORM: dim_platform(clean), FCT_SALES: fct_sales(clean)}
        return {(r.model, r.column_name, r.rule): r.failures for r in rule_results(tables).collect()}

    for k, (rows, at) in enumerate(zip(steps, times)):
        appended = bronze.append_to_bronze(store, batch(*rows), ingested_at=at)
        # The last two appends carry the stored history on.
        if k == 2:
            gate_history.write_gate_history(store)
        elif k > 2:
            assert gate_history.extend_gate_history(store, appended).count() == 14
    extended = counted(gate_history.read_gate_history(store))
    before = Counter()
    for at in times:
        now = check(at)
        for rule, failures in now.items():
            assert extended[(at, *rule, failures, failures - before[rule])] == 1, (at, rule)
        before = Counter(now)
    assert sum(extended.values()) == 14 * len(times)
    assert counted(gate_history.write_gate_history(store)) == extended
