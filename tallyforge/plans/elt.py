"""The incremental ELT run and its stages: extract, append to bronze, rebuild silver, publish gold, check.

Each stage reads what the previous one wrote, so a failed stage can be re-run alone
and a lost executor only costs the current stage's tasks. Stage row counts come from
observing the writes, not from re-running the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyforge.operators.bronze import BRONZE_TABLE, AppendResult, append_to_bronze, replace_bronze
from tallyforge.operators.extract import Extraction, extract_reports
from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES, dim_game, dim_platform, fct_sales
from tallyforge.operators.quality import enforce, rule_results
from tallyforge.operators.silver import SILVER_TABLE, to_silver
from tallyforge.profile import ReportProfile
from tallyforge.schemas import BRONZE, DIM_GAME as DIM_GAME_SCHEMA
from tallyforge.schemas import DIM_PLATFORM as DIM_PLATFORM_SCHEMA
from tallyforge.schemas import EXTRACTION_AUDIT, FCT_SALES as FCT_SCHEMA, SILVER
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.reports import DEFAULT_INBOX

EXTRACTION_TABLE = "extraction"
AUDIT_TABLE = "extraction_audit"
QUALITY_TABLE = "quality_results"

STAGE_COUNTS = StructType([StructField("stage", StringType()), StructField("rows", LongType())])


@dataclass(frozen=True)
class ReportInputs:
    """What an extraction run reads: the file catalog, decoded pages and the profile."""

    files: DataFrame
    pages: DataFrame
    profile: ReportProfile
    inbox: str = DEFAULT_INBOX


@dataclass(frozen=True)
class ExtractResult:
    extracted: int
    audit: DataFrame
    rows: DataFrame


def extract_to_store(store: LayerStore, inputs: ReportInputs, permissive: bool = True, tag: str | None = None) -> ExtractResult:
    """Extract the folder, store the per-page results once, and write the per-file audit."""
    ex = extract_reports(inputs.files, inputs.pages, inputs.profile, inputs.inbox, permissive=permissive)
    per_file = ex.per_file.select("source", "file_id", "as_of", "page_no", "layout", "bad_width", "rows")
    store.replace(EXTRACTION_TABLE, per_file, tag=tag)
    stored = store.spark.read.parquet(store.last_commit(EXTRACTION_TABLE).path)
    done = Extraction(dated=ex.dated, per_file=stored)
    store.replace(AUDIT_TABLE, done.audit(), tag=tag)
    audit = store.read(AUDIT_TABLE, EXTRACTION_AUDIT)
    extracted = audit.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return ExtractResult(int(extracted), audit, done.rows())


def extract_and_append(
    store: LayerStore, inputs: ReportInputs, permissive: bool = True, ingested_at: dt.datetime | None = None
) -> tuple[ExtractResult, AppendResult]:
    """One incremental run's first half: extract the folder and append unseen rows to bronze."""
    extracted = extract_to_store(store, inputs, permissive=permissive)
    appended = append_to_bronze(store, extracted.rows, ingested_at=ingested_at)
    return extracted, appended


def rebuild_silver(store: LayerStore) -> int:
    """Replace silver with the cleaned rows of the whole raw layer (missing bronze reads as empty)."""
    return store.replace(SILVER_TABLE, to_silver(store.read(BRONZE_TABLE, BRONZE)))


def publish_gold(store: LayerStore) -> dict[str, int]:
    """Replace the three gold tables from silver, in one commit."""
    silver = store.read(SILVER_TABLE, SILVER)
    return store.replace_together({DIM_GAME: dim_game(silver), DIM_PLATFORM: dim_platform(silver), FCT_SALES: fct_sales(silver)})


def gold_tables(store: LayerStore) -> dict[str, DataFrame]:
    return {
        DIM_GAME: store.read(DIM_GAME, DIM_GAME_SCHEMA),
        DIM_PLATFORM: store.read(DIM_PLATFORM, DIM_PLATFORM_SCHEMA),
        FCT_SALES: store.read(FCT_SALES, FCT_SCHEMA),
    }


def run_quality_gate(store: LayerStore, fail: bool = True) -> DataFrame:
    """Run the fourteen rules on written gold, store the results, and raise if any failed.

    Gold stays as written either way.
    """
    store.replace(QUALITY_TABLE, rule_results(gold_tables(store)))
    results = store.spark.read.parquet(store.last_commit(QUALITY_TABLE).path)
    if fail:
        enforce(results)
    return results


@dataclass(frozen=True)
class RunReport:
    counts: DataFrame
    quality: DataFrame
    passed: bool


def elt_run(store: LayerStore, inputs: ReportInputs, permissive: bool = True, fail_on_quality: bool = True) -> RunReport:
    """Extract, append unseen rows, rebuild silver, publish gold, run the gate; report stage counts.

    The gate runs after gold is written; when a rule fails the run raises after the
    counts are known (``fail_on_quality``) and gold keeps what was written.
    """
    extracted, appended = extract_and_append(store, inputs, permissive=permissive)
    transformed = rebuild_silver(store)
    publish_gold(store)
    quality = run_quality_gate(store, fail=False)
    counts = store.spark.createDataFrame(
        [("extracted", extracted.extracted), ("inserted", appended.inserted), ("transformed", transformed)],
        STAGE_COUNTS,
    )
    passed = all(r.passed for r in quality.collect())
    if fail_on_quality and not passed:
        enforce(quality)
    return RunReport(counts, quality, passed)


def full_refresh(store: LayerStore, inputs: ReportInputs, permissive: bool = True, fail_on_quality: bool = True) -> DataFrame:
    """Load the whole folder as the new raw layer in place of the old one, rebuild silver and gold, run the gate.

    Returns the new raw layer (one ingest time, every extracted row, repeats included).
    Each layer gives way only once its successor is written, so a run that fails leaves
    whole layers behind.
    """
    extracted = extract_to_store(store, inputs, permissive=permissive)
    result = replace_bronze(store, extracted.rows)
    rebuild_silver(store)
    publish_gold(store)
    run_quality_gate(store, fail=fail_on_quality)
    return result.rows
