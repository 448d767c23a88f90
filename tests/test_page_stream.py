"""Files and pages as two streams: every order of arrival ends in the rows of a batch extraction."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs
from tallyforge.profile import PlatformLabel, ReportProfile
from tallyforge.schemas import REPORT_FILES, REPORT_PAGES
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder
from tallyforge.streaming.page_stream import DELIVERIES, DELIVERIES_TABLE, PageStreamRun, report_deliverer, start_page_stream

PROFILE = ReportProfile(((1, "Unit sales"),), (PlatformLabel("Arcwave U", 1, True, True),))


class Arrivals:
    """Two folders that files and pages arrive in, and the stream that reads them."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.count = spark, folder, 0
        self.store = LayerStore.fresh(spark, "t-page-stream")
        for name in ("files", "pages"):
            (folder / name).mkdir()

    def _arrive(self, name, rows, schema):
        self.count += 1
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.folder}/{name}/{self.count:03d}")

    def file(self, file_id, name):
        self._arrive("files", [(file_id, f"/data/reports/inbox/{name}", 1, None)], REPORT_FILES)

    def page(self, file_id, page_no, *lines, heading="Unit sales", tables=([["1", "2"]],)):
        self._arrive("pages", [(file_id, page_no, "\n".join((heading, *lines)), list(tables))], REPORT_PAGES)

    def read(self):
        """Run the stream until it has read all that arrived; what each report then shows."""
        checkpoint = f"{self.store.root}/_streams/t"
        start_page_stream(self.spark, self.store, f"{self.folder}/files/*", f"{self.folder}/pages/*", PROFILE, checkpoint).awaitTermination()
        return sorted((r.source[:6], r.raw_title) for r in PageStreamRun(self.store).rows().collect())


def test_an_earlier_page_withdraws_rows_whenever_it_arrives(spark, tmp_path):
    inbox = Arrivals(spark, tmp_path)
    inbox.file(9, "never dated.pdf")
    inbox.page(1, 5, "Heron 1 1 0 1", "Heron 1 1 0 1")
    assert inbox.read() == []  # a page waits for its file
    inbox.file(1, "210131_a.pdf")
    inbox.page(9, 1, "Vole 1 1 0 1")
    assert inbox.read() == [("210131", "Heron"), ("210131", "Heron")]
    inbox.page(1, 7, "Newt 1 1 0 1")
    inbox.page(1, 2, "Otter 1 1 0 1", heading="Contents")
    inbox.page(1, 3, "Otter 1 1 0 1", tables=())
    assert inbox.read() == [("210131", "Heron"), ("210131", "Heron")]
    inbox.page(1, 4, "Crane 1 1 0 1")
    inbox.file(2, "210228_b.pdf")
    assert inbox.read() == [("210131", "Crane")]
    inbox.page(2, 1, "Stoat 1 1 0 1")
    assert inbox.read() == [("210131", "Crane"), ("210228", "Stoat")]
    # The first sales page counts even if it has no rows.
    inbox.page(1, 1)
    assert inbox.read() == [("210228", "Stoat")]
    run = PageStreamRun(inbox.store)
    assert run.forget_withdrawn() == 2 and inbox.read() == [("210228", "Stoat")]
    inbox.page(2, 0, "Egret 1 1 0 1")
    assert inbox.read() == [("210228", "Egret")]


def test_a_replayed_micro_batch_delivers_nothing(spark):
    store = LayerStore.fresh(spark, "t-page-replay")
    changed = spark.createDataFrame(
        [(1, ("210131_a.pdf", "2021-01-31"), (1, "Heron 1 1 0 1", [["1", "2"]]))],
        "file_id bigint, file struct<source string, as_of string>, page struct<page_no int, text string, first_table array<array<string>>>",
    )
    deliver = report_deliverer(store, PROFILE, "t")
    deliver(changed, 0)
    deliver(changed, 0)
    assert store.read(DELIVERIES_TABLE, DELIVERIES).count() == 1
    assert PageStreamRun(store).rows().count() == 1


@pytest.mark.parametrize("files_first", [True, False])
def test_shuffled_arrivals_end_as_a_batch_extraction(spark, odd_dir, tmp_path, files_first):
    tables = TableFolder(spark, odd_dir)
    for name, batches in (("report_files", 2 if files_first else 4), ("report_pages", 4 if files_first else 2)):
        rows = tables.read(name)
        # Rows are dealt by a hash, so the pages of one report arrive apart and out of order.
        rows.repartition(batches, F.xxhash64(*(c for c in ("file_id", "page_no") if c in rows.columns))).write.parquet(f"{tmp_path}/{name}")
    store = LayerStore.fresh(spark, "t-page-shuffled")
    start_page_stream(
        spark, store, f"{tmp_path}/report_files", f"{tmp_path}/report_pages", tables.profile(), f"{store.root}/_streams/t", max_files_per_trigger=1
    ).awaitTermination()
    assert len(store.commits(DELIVERIES_TABLE)) >= 3
    counted = lambda rows: Counter(map(tuple, rows.collect()))
    assert counted(PageStreamRun(store).rows()) == counted(jobs.report_extraction(spark, odd_dir))
