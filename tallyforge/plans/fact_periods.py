"""The history of the published sales facts: what the star schema said at any past time.

A sale's published fact is the greatest of those known, so it changes only when an append
brings a greater one. The stored table holds these beginnings alone. A period ends where the
sale's next one begins, so an append adds rows and never changes any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.bronze import BRONZE_TABLE, AppendResult
from tallyforge.operators.gold import fct_sales
from tallyforge.operators.silver import to_silver
from tallyforge.plans.publishing import FACT_ORDER
from tallyforge.schemas import BRONZE, FCT_COLUMNS
from tallyforge.sources.layers import LayerStore

PERIODS_TABLE = "fact_periods"


def _beginnings(bronze: DataFrame) -> DataFrame:
    """``sale_id, valid_from, fact`` for each append that brings a sale a greater fact than all before it.

    Facts shrink to one for each sale and append before any window sees them.
    """
    facts = fct_sales(to_silver(bronze, "ingested_at"), "ingested_at").where("sale_id is not null and ingested_at is not null")
    best = facts.groupBy("sale_id", F.col("ingested_at").alias("valid_from")).agg(F.max(F.struct(*FACT_ORDER)).alias("fact"))
    earlier = Window.partitionBy("sale_id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("known", F.max("fact").over(earlier)).where("known is null or fact > known").drop("known")


def _stored(store: LayerStore) -> DataFrame:
    return store.spark.read.parquet(*store.paths(PERIODS_TABLE))


def write_fact_history(store: LayerStore) -> DataFrame:
    """Store the history of all facts of the raw layer, and return it as :func:`read_fact_history` does."""
    store.replace(PERIODS_TABLE, _beginnings(store.read(BRONZE_TABLE, BRONZE)))
    return read_fact_history(store)


def extend_fact_history(store: LayerStore, appended: AppendResult) -> int:
    """Carry the stored history on by a further append, later than all before it; returns how many periods begin."""
    fresh = _beginnings(appended.rows)
    touched = _stored(store).join(fresh.select("sale_id").distinct(), "sale_id", "left_semi")
    known = touched.groupBy("sale_id").agg(F.max("fact").alias("known"))
    return store.append(PERIODS_TABLE, fresh.join(known, "sale_id", "left").where("known is null or fact > known").drop("known"))


def read_fact_history(store: LayerStore) -> DataFrame:
    """The fact's columns with ``valid_from`` and ``valid_to``, which is NULL for the fact published now."""
    following = F.lead("valid_from").over(Window.partitionBy("sale_id").orderBy("valid_from"))
    periods = _stored(store).withColumn("valid_to", following)
    return periods.select("sale_id", "fact.*", "valid_from", "valid_to").select(*FCT_COLUMNS, "valid_from", "valid_to")
