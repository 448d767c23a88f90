"""Incremental maintenance after a bronze append: new silver rows, new dimension members, new facts.

The raw layer only grows, so cleaned rows never change once written: silver, the
dimensions and the fact can all be brought up to date by appending what the new raw
rows produce, instead of rebuilding from the whole raw layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.bronze import AppendResult, append_to_bronze
from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES, fct_sales, new_dimension_members
from tallyforge.operators.silver import SILVER_TABLE, to_silver
from tallyforge.plans.elt import run_quality_gate
from tallyforge.schemas import DIM_GAME as DIM_GAME_SCHEMA
from tallyforge.schemas import DIM_PLATFORM as DIM_PLATFORM_SCHEMA
from tallyforge.schemas import SILVER
from tallyforge.sources.layers import LayerStore


@dataclass(frozen=True)
class IncrementalResult:
    appended: AppendResult
    new_silver: DataFrame
    silver_rows: int
    new_members: DataFrame
    new_facts: DataFrame
    quality: DataFrame | None


def merge_into_silver(store: LayerStore, appended: AppendResult) -> tuple[DataFrame, int]:
    """Append the cleaned form of newly appended raw rows to silver; existing rows stay untouched."""
    new_silver = to_silver(appended.rows)
    rows = store.append(SILVER_TABLE, new_silver)
    return new_silver, rows


def upsert_dimensions(store: LayerStore, new_silver: DataFrame) -> DataFrame:
    """Insert titles and platforms the new rows introduce; returns ``kind, id, name`` of the inserts."""
    game = store.read(DIM_GAME, DIM_GAME_SCHEMA)
    platform = store.read(DIM_PLATFORM, DIM_PLATFORM_SCHEMA)
    members = new_dimension_members(new_silver, game, platform)
    store.replace("dimension_inserts", members)
    written = store.spark.read.parquet(store.last_commit("dimension_inserts").path)
    store.append(
        DIM_GAME, written.where(F.col("kind") == "game").select(F.col("id").alias("game_id"), F.col("name").alias("title"))
    )
    store.append(
        DIM_PLATFORM,
        written.where(F.col("kind") == "platform").select(F.col("id").alias("platform_id"), "name"),
    )
    return written


def append_facts(store: LayerStore, new_silver: DataFrame) -> DataFrame:
    """Append one fact row per new silver row; returns the appended facts as stored."""
    if store.append(FCT_SALES, fct_sales(new_silver)) == 0:
        return fct_sales(store.spark.createDataFrame([], SILVER))
    return store.spark.read.parquet(store.last_commit(FCT_SALES).path)


def apply_append(store: LayerStore, landed: DataFrame, check_quality: bool = True, fail: bool = False) -> IncrementalResult:
    """Append a landed batch to bronze and carry it through silver, the dimensions and the fact."""
    appended = append_to_bronze(store, landed)
    new_silver, silver_rows = merge_into_silver(store, appended)
    if silver_rows:
        stored_new_silver = store.spark.read.schema(SILVER).parquet(store.last_commit(SILVER_TABLE).path)
    else:
        stored_new_silver = store.spark.createDataFrame([], SILVER)
    members = upsert_dimensions(store, stored_new_silver)
    facts = append_facts(store, stored_new_silver)
    quality = run_quality_gate(store, fail=fail) if check_quality else None
    return IncrementalResult(appended, stored_new_silver, silver_rows, members, facts, quality)

