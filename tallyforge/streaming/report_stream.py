"""Streaming ingest of report files as they arrive in the folder.

The stream's input is the file catalog (``file_id, path, byte_length,
modified_at``) as new entries arrive, e.g. Parquet files of catalog rows written by
the folder watcher in ``modified_at`` order. Each micro-batch extracts the listed
reports among its files (permissive mode), appends the audit of those files, and
appends their rows with unseen keys to bronze. A file arrives whole in one
micro-batch, so repeats inside one file are all kept.

Restart safety is the same as for the bronze stream: commits are tagged with the
micro-batch id, and the key rule blocks rows stored before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.bronze import append_to_bronze, run_time
from tallyforge.operators.extract import Extraction, extract_reports
from tallyforge.profile import ReportProfile
from tallyforge.schemas import REPORT_FILES, STREAM_AUDIT
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import DEFAULT_INBOX
from tallyforge.streaming.bronze_stream import StreamRun, batch_tag, parquet_stream

STREAM_AUDIT_TABLE = "stream_extraction_audit"


@dataclass(frozen=True)
class ReportStreamRun(StreamRun):
    def appended_rows(self) -> DataFrame:
        return self.appended()

    def audit(self) -> DataFrame:
        """What each listed file yielded, with its micro-batch and that batch's ingest time."""
        return self.store.read(STREAM_AUDIT_TABLE, STREAM_AUDIT)


def report_batch_ingester(store: LayerStore, pages: DataFrame, profile: ReportProfile, name: str, inbox: str):
    """The ``foreachBatch`` function: extract the batch's reports and append their unseen rows."""

    def ingest(files: DataFrame, batch_id: int) -> None:
        tag = batch_tag(store, name, batch_id)
        if store.has_tag(tag):
            return
        batch_pages = pages.join(files.select("file_id"), "file_id", "left_semi")
        ex = extract_reports(files, batch_pages, profile, inbox, permissive=True, require_files=False)
        staging = f"{name}_extraction"
        store.replace(staging, ex.per_file.select("source", "file_id", "as_of", "page_no", "layout", "bad_width", "rows"))
        done = Extraction(ex.dated, store.spark.read.parquet(store.last_commit(staging).path))
        now = run_time()
        if not store.has_tag(f"{tag}:audit"):
            batch = [F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(now).cast("timestamp").alias("ingested_at")]
            store.append(STREAM_AUDIT_TABLE, done.audit().select(*batch, "*"), tag=f"{tag}:audit")
        append_to_bronze(store, done.rows(), ingested_at=now, tag=tag)

    return ingest


def start_report_stream(
    spark: SparkSession,
    store: LayerStore,
    catalog_folder: str,
    pages: DataFrame,
    profile: ReportProfile,
    checkpoint: str,
    name: str = "report-stream",
    inbox: str = DEFAULT_INBOX,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over catalog files arriving in ``catalog_folder``."""
    files = parquet_stream(spark, catalog_folder, REPORT_FILES, max_files_per_trigger)
    writer = (
        files.writeStream.queryName(name.replace("-", "_"))
        .option("checkpointLocation", checkpoint)
        .foreachBatch(report_batch_ingester(store, pages, profile, name, inbox))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_report_stream(
    spark: SparkSession,
    store: LayerStore,
    catalog_folder: str,
    pages: DataFrame,
    profile: ReportProfile,
    name: str = "report-stream",
    checkpoint: str | None = None,
    inbox: str = DEFAULT_INBOX,
) -> ReportStreamRun:
    """Run the stream over every catalog file that has arrived and wait for it to finish."""
    query = start_report_stream(
        spark, store, catalog_folder, pages, profile, checkpoint or f"{store.root}/_streams/{name}", name, inbox
    )
    query.awaitTermination()
    return ReportStreamRun(store, name)
