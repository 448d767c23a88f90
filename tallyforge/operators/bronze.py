"""The raw (bronze) layer: append-only, nine strings plus the ingest time.

A row's key is ``(raw_title, source, as_of)``, compared exactly with NULL equal to
NULL. An append keeps the batch rows whose key the layer has not stored yet. The key
leaves out the platform and the figures, so:

* repeats inside one batch are all appended (a title sold on two platforms in one
  report is two rows with one key);
* a stored key blocks a landed row even when its figures were corrected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.schemas import BRONZE, RAW_COLUMNS, RAW_KEY
from tallyforge.sources.layers import LayerStore, Packed

BRONZE_TABLE = "bronze"
UNDATED = "undated"


def report_quarter(as_of: Column) -> Column:
    """The quarter of a report date's text, by which the raw layer is divided; equal texts have equal quarters."""
    month = F.regexp_extract(as_of, r"^\d{4}[-/](0[1-9]|1[0-2])", 1).try_cast("int")
    quarter = F.concat(F.substring(as_of, 1, 4), F.lit("Q"), F.ceil(month / 3).cast("string"))
    return F.coalesce(quarter, F.lit(UNDATED))


def quarters_of(batch: DataFrame) -> set[str]:
    """The quarters of a batch's report dates: a handful of values, whatever the batch's size."""
    return {r.quarter for r in batch.select(report_quarter(F.col("as_of")).alias("quarter")).distinct().collect()}


def as_raw_batch(batch: DataFrame) -> DataFrame:
    """The nine raw columns of a batch, cast to string, in layer order."""
    return batch.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def stored_keys(stored: DataFrame) -> DataFrame:
    """Distinct keys of stored rows, renamed so they can be joined without ambiguity.

    The distinct is a partial aggregation: a hot key collapses to one row per map
    task before the shuffle.
    """
    return stored.select(*[F.col(k).alias(f"_stored_{k}") for k in RAW_KEY]).dropDuplicates()


def _key_match(prefix: str) -> list:
    return [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in RAW_KEY]


def stored_rows_for(batch: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the stored rows whose key occurs in the batch.

    The stored layer is probed with the batch's distinct keys (a semi join): when the
    batch is small the planner broadcasts its keys, so the stored layer is only
    scanned, never shuffled.
    """
    batch_keys = batch.select(*[F.col(k).alias(f"_batch_{k}") for k in RAW_KEY]).dropDuplicates()
    probe = [F.col(k).eqNullSafe(F.col(f"_batch_{k}")) for k in RAW_KEY]
    return stored.select(*columns).join(batch_keys, probe, "left_semi")


def matching_stored_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct stored keys that also occur in the batch (deduplicated after the probe)."""
    return stored_keys(stored_rows_for(batch, stored, list(RAW_KEY)))


def unseen_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key no stored row has (null-safe anti join); repeats stay."""
    return batch.join(matching_stored_keys(batch, stored), _key_match("_stored_"), "left_anti")


def stamp(rows: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    return rows.select(*RAW_COLUMNS, F.lit(ingested_at).cast("timestamp").alias("ingested_at"))


def run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class AppendResult:
    inserted: int
    ingested_at: dt.datetime
    rows: DataFrame  # the appended rows as stored (empty when nothing was appended)


def append_to_bronze(
    store: LayerStore, batch: DataFrame, ingested_at: dt.datetime | None = None, tag: str | None = None
) -> AppendResult:
    """Append the batch rows with unseen keys; the layer is created by its first append.

    An empty batch adds nothing and returns 0; its tag is recorded all the same. Stored keys
    are read only for the quarters that the batch has reports of.
    """
    stamp_time = ingested_at or run_time()
    raw = as_raw_batch(batch)
    quarters = quarters_of(raw)
    if tag is None and not quarters:
        return AppendResult(0, stamp_time, store.spark.createDataFrame([], BRONZE))
    new_rows = stamp(unseen_rows(raw, store.read(BRONZE_TABLE, BRONZE, values=quarters)), stamp_time)
    inserted = store.append(BRONZE_TABLE, new_rows, tag=tag, divide_by=report_quarter(F.col("as_of")))
    if inserted == 0:
        return AppendResult(0, stamp_time, store.spark.createDataFrame([], BRONZE))
    return AppendResult(inserted, stamp_time, store.read_commits([store.last_commit(BRONZE_TABLE)], BRONZE))


def replace_bronze(store: LayerStore, batch: DataFrame, ingested_at: dt.datetime | None = None) -> AppendResult:
    """Full refresh: the batch, repeats included, becomes the whole raw layer with one ingest time."""
    stamp_time = ingested_at or run_time()
    rows = store.replace(BRONZE_TABLE, stamp(as_raw_batch(batch), stamp_time), divide_by=report_quarter(F.col("as_of")))
    return AppendResult(rows, stamp_time, store.read_commits([store.last_commit(BRONZE_TABLE)], BRONZE))


def pack_bronze(store: LayerStore) -> Packed:
    """Pack the raw layer's many small appends into large files for each quarter, all rows as they are."""
    return store.pack(BRONZE_TABLE, BRONZE, divide_by=report_quarter(F.col("as_of")))


def reload_reports(store: LayerStore, batch: DataFrame, ingested_at: dt.datetime | None = None) -> int:
    """Put whole reports, extracted anew, in the place of all stored rows of the same sources.

    Rows of other sources stay with their ingest times. Returns the rows of the new layer.
    """
    fresh = stamp(as_raw_batch(batch), ingested_at or run_time())
    reloaded = batch.select(F.col("source").alias("_reloaded")).distinct()
    kept = store.read(BRONZE_TABLE, BRONZE).join(reloaded, F.col("source").eqNullSafe(F.col("_reloaded")), "left_anti")
    return store.replace(BRONZE_TABLE, kept.unionByName(fresh), divide_by=report_quarter(F.col("as_of")))


def corrected_figures_ignored(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed rows blocked by a stored key although no stored row of that key has their figures."""
    figure_cols = list(RAW_COLUMNS[1:5])
    key_and_figures = list(RAW_KEY) + figure_cols
    candidates = stored_rows_for(landed, stored, key_and_figures)
    stored_full = candidates.select(*[F.col(c).alias(f"_s_{c}") for c in key_and_figures]).dropDuplicates()
    blocked = landed.join(stored_keys(candidates), _key_match("_stored_"), "left_semi")
    return blocked.join(
        stored_full, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in key_and_figures], "left_anti"
    ).select(*RAW_COLUMNS)


def batch_repeated_rows(landed: DataFrame) -> DataFrame:
    """Distinct landed rows (all nine columns, NULL equal to NULL) occurring more than once."""
    return (
        landed.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
