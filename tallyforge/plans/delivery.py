"""Taking in a delivered folder of report documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.bronze import AppendResult, append_to_bronze
from tallyforge.plans.elt import AUDIT_TABLE, ReportInputs, extract_to_store
from tallyforge.profile import ReportProfile
from tallyforge.schemas import EXTRACTION_AUDIT
from tallyforge.sources.decoding import decode_documents
from tallyforge.sources.folders import list_folder, with_content
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import list_reports, require_listed
from tallyforge.sources.scratch import stored

QUARANTINE_TABLE = "unreadable_documents"


@dataclass(frozen=True)
class Delivery:
    appended: AppendResult
    audit: DataFrame
    unreadable: DataFrame


def ingest_folder(store: LayerStore, folder: str, profile: ReportProfile) -> Delivery:
    """List a folder, decode its reports, extract their sales rows and append the unseen ones to bronze.

    Fails when the folder lists no report. A document that cannot be read stops nothing: it
    goes to the quarantine table with its bytes, and its status in the audit is 'UNREADABLE'.
    """
    files = stored(list_folder(store.spark, folder), "folder-listing")
    listed = require_listed(list_reports(files, folder), folder)
    reports = listed.select("file_id", "path")
    pages = stored(decode_documents(with_content(reports, folder)), "decoded-pages")
    bad = pages.where("error is not null").select("file_id", "error")
    # Joined before their bytes are read, as a join may send one side to the driver and all tasks.
    unreadable = with_content(reports.join(bad, "file_id"), folder)
    store.replace(QUARANTINE_TABLE, unreadable.select("file_id", "path", "content", "error"))
    sound = pages.where("error is null").select("file_id", "page_no", "text", "tables")
    extracted = extract_to_store(store, ReportInputs(files, sound, profile, folder), permissive=True)
    names = bad.join(listed, "file_id").select("source", F.lit("UNREADABLE").alias("unreadable"))
    audit = extracted.audit.join(names, "source", "left").withColumn("status", F.coalesce("unreadable", "status"))
    store.replace(AUDIT_TABLE, audit.select(*EXTRACTION_AUDIT.fieldNames()))
    appended = append_to_bronze(store, extracted.rows)
    quarantined = store.spark.read.parquet(store.last_commit(QUARANTINE_TABLE).path)
    return Delivery(appended, store.read(AUDIT_TABLE, EXTRACTION_AUDIT), quarantined)
