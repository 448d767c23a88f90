"""Extraction while report files and their decoded pages arrive as two streams, in any order.

Both streams meet in one aggregation by file. Its state holds the file's name and its first
sales page so far, so each arriving page is read once and nothing needs to tell when a file is
complete. Whenever that changes, the file's rows are delivered anew. Only the latest delivery
of a file counts: it withdraws the rows read from a page that turned out not to be the first.

The state grows by one page a report, so it lives in RocksDB on the executors' disks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyforge.functions.text import repair_glyphs
from tallyforge.operators.extract import explode_rows, page_rows
from tallyforge.operators.pages import layout_of
from tallyforge.profile import ReportProfile
from tallyforge.schemas import EXTRACTED_ROW, REPORT_FILES, REPORT_PAGES
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import DEFAULT_INBOX, list_reports, with_report_date
from tallyforge.streaming.bronze_stream import batch_tag, parquet_stream

DELIVERIES_TABLE = "report_row_deliveries"
DELIVERIES = StructType([StructField("file_id", LongType()), StructField("delivery", LongType()), StructField("rows", ArrayType(EXTRACTED_ROW))])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _sales_pages(pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """``file_id, page`` of pages with a heading and a table; no other page reaches the state."""
    repaired = pages.where(F.size("tables") > 0).select("file_id", "page_no", repair_glyphs(F.col("text")).alias("text"), F.get("tables", F.lit(0)).alias("first_table"))
    page = F.struct("file_id", F.struct("page_no", "text", "first_table").alias("page"))
    # A generator, as a filter on the heading would repair the text a second time.
    found = repaired.select(F.inline_outer(F.when(profile.heading_id(F.col("text")).isNotNull(), F.array(page))))
    return found.where("file_id is not null")


def reports_so_far(files: DataFrame, pages: DataFrame, profile: ReportProfile, inbox: str = DEFAULT_INBOX) -> DataFrame:
    """``file_id, file, page``: each dated report of the inbox with its first sales page among those that have arrived.

    A file id names one file; a catalog row that arrives again changes nothing.
    """
    listed = with_report_date(list_reports(files, inbox)).where("as_of is not null")
    arrived = listed.select("file_id", F.struct("source", "as_of").alias("file")).unionByName(_sales_pages(pages, profile), allowMissingColumns=True)
    reports = arrived.groupBy("file_id").agg(F.max("file").alias("file"), F.min_by("page", "page.page_no").alias("page"))
    return reports.where("file is not null and page is not null")


def report_deliverer(store: LayerStore, profile: ReportProfile, name: str):
    """The ``foreachBatch`` function: store the rows of every report that a micro-batch changed, at most once per batch."""

    def deliver(changed: DataFrame, batch_id: int) -> None:
        tag = batch_tag(store, name, batch_id)
        if store.has_tag(tag):
            return
        layout = layout_of(F.col("page.first_table"), profile.text_layout_max_cells)
        read = page_rows(changed.select("file_id", "file.*", "page.*", layout.alias("layout")), profile)
        store.append(DELIVERIES_TABLE, read.select("file_id", F.lit(store.version + 1).cast("bigint").alias("delivery"), "rows"), tag=tag)

    return deliver


def latest_deliveries(store: LayerStore) -> DataFrame:
    """The delivery of each report that counts."""
    deliveries = store.read(DELIVERIES_TABLE, DELIVERIES)
    latest = deliveries.groupBy("file_id").agg(F.max("delivery").alias("delivery"))
    return deliveries.join(latest, ["file_id", "delivery"], "left_semi")


@dataclass(frozen=True)
class PageStreamRun:
    store: LayerStore

    def rows(self) -> DataFrame:
        """The rows of all reports as far as they have arrived; repeats stay."""
        return explode_rows(latest_deliveries(self.store), "rows")

    def forget_withdrawn(self) -> int:
        """Rewrite the deliveries without those that no longer count; returns how many reports are left."""
        return self.store.replace(DELIVERIES_TABLE, latest_deliveries(self.store).hint("rebalance"))


def start_page_stream(
    spark: SparkSession,
    store: LayerStore,
    files_folder: str,
    pages_folder: str,
    profile: ReportProfile,
    checkpoint: str,
    name: str = "page-stream",
    inbox: str = DEFAULT_INBOX,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start extraction over catalog rows and decoded pages that arrive as Parquet files in two folders."""
    files = parquet_stream(spark, files_folder, REPORT_FILES, max_files_per_trigger)
    pages = parquet_stream(spark, pages_folder, REPORT_PAGES, max_files_per_trigger)
    writer = (
        reports_so_far(files, pages, profile, inbox)
        .writeStream.queryName(name.replace("-", "_"))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(report_deliverer(store, profile, name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def run_page_stream(spark: SparkSession, store: LayerStore, files_folder: str, pages_folder: str, profile: ReportProfile, name: str = "page-stream") -> PageStreamRun:
    """Run the stream over everything that has arrived and wait for it to finish."""
    start_page_stream(spark, store, files_folder, pages_folder, profile, f"{store.root}/_streams/{name}", name).awaitTermination()
    return PageStreamRun(store)
