"""Bringing the layers up to date with a folder whose reports change, and telling what that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.bronze import BRONZE_TABLE, reload_reports
from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES
from tallyforge.plans.elt import ReportInputs, extract_to_store, rebuild_silver
from tallyforge.plans.publishing import publish_validated_gold
from tallyforge.schemas import BRONZE, FCT_COLUMNS
from tallyforge.schemas import DIM_GAME as DIM_GAME_SCHEMA
from tallyforge.schemas import DIM_PLATFORM as DIM_PLATFORM_SCHEMA
from tallyforge.schemas import FCT_SALES as FCT_SCHEMA
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import list_reports, require_listed

CHANGES_TABLE = "folder_changes"
RELEASE_LOG = "release_changes"


def folder_changes(listed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Listed files with ``status``: new, changed since their last ingest, or unchanged."""
    last = bronze.groupBy(F.col("source").alias("stored")).agg(F.max("ingested_at").alias("last_ingest"))
    status = F.when(F.col("stored").isNull(), "new").when(F.col("modified_at") > F.col("last_ingest"), "changed").otherwise("unchanged")
    return listed.join(last, F.col("source") == F.col("stored"), "left").select("file_id", "source", "path", "modified_at", "last_ingest", status.alias("status"))


def refresh_changed_reports(store: LayerStore, inputs: ReportInputs, permissive: bool = True, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Extract new and changed reports only, and put their rows in the place of the stored ones.

    A changed report that yields nothing keeps its stored rows, and so does one that has left
    the folder. Returns every listed file with its status, which is also stored.
    """
    listed = require_listed(list_reports(inputs.files, inputs.inbox), inputs.inbox)
    store.replace(CHANGES_TABLE, folder_changes(listed, store.read(BRONZE_TABLE, BRONZE)))
    changes = store.spark.read.parquet(store.last_commit(CHANGES_TABLE).path)
    due = changes.where("status != 'unchanged'")
    if not due.isEmpty():
        files = inputs.files.join(due.select("path").distinct(), "path", "left_semi").select(inputs.files.columns)
        pages = inputs.pages.join(due.select("file_id").distinct(), "file_id", "left_semi").select(inputs.pages.columns)
        extracted = extract_to_store(store, ReportInputs(files, pages, inputs.profile, inputs.inbox), permissive=permissive)
        if extracted.extracted:
            reload_reports(store, extracted.rows, ingested_at)
    return changes


def release_changes(store: LayerStore, before: int) -> DataFrame:
    """Published facts that differ between the release of an earlier store version and the current one, a row for each sale id."""
    sides = []
    for side, version in (("old", before), ("new", None)):
        facts = store.read(FCT_SALES, FCT_SCHEMA, version)
        sides.append(facts.select(F.col("sale_id").alias(f"{side}_id"), F.struct(*FCT_COLUMNS).alias(side)))
    both = sides[0].join(sides[1], F.col("old_id") == F.col("new_id"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    current = F.coalesce("new", "old")
    rows = both.select("old", "new", *(current[c].alias(c) for c in ("sale_id", "game_id", "platform_id", "snapshot_date")))

    def names(table: str, schema, key: str, name: str, alias: str) -> DataFrame:
        members = store.read(table, schema).union(store.read(table, schema, before))
        return members.groupBy(key).agg(F.max(name).alias(alias))

    rows = rows.join(names(DIM_GAME, DIM_GAME_SCHEMA, "game_id", "title", "game_title"), "game_id", "left")
    rows = rows.join(names(DIM_PLATFORM, DIM_PLATFORM_SCHEMA, "platform_id", "name", "platform_name"), "platform_id", "left")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("source", "global_sales", "ltd_global_sales") for side in ("old", "new")]
    return rows.select("sale_id", change.alias("change"), "game_title", "platform_name", "snapshot_date", *values)


def release_corrections(store: LayerStore, batch: DataFrame) -> DataFrame:
    """Reload corrected reports and publish the star schema anew; returns the log of changed facts.

    The store must hold a published release. It stays in place until all tables of the new
    one are written and pass the quality rules, and readable as an earlier version after that.
    """
    before = store.version
    reload_reports(store, batch)
    rebuild_silver(store)
    publish_validated_gold(store)
    store.replace(RELEASE_LOG, release_changes(store, before))
    return store.spark.read.parquet(store.last_commit(RELEASE_LOG).path)
