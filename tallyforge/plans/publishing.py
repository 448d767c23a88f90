"""Publishing a star schema that passes the quality rules: one fact row for each title, platform and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES, dim_game, dim_platform, fct_sales
from tallyforge.operators.quality import enforce, rule_results
from tallyforge.operators.silver import SILVER_TABLE
from tallyforge.plans.elt import QUALITY_TABLE, gold_tables
from tallyforge.schemas import FCT_COLUMNS, SILVER
from tallyforge.sources.layers import LayerStore

QUARANTINE_TABLE = "quarantined_sales"
# Of the facts with one sale id the greatest is current: report names start with their date.
PRECEDENCE = (
    "source",
    "ltd_global_sales",
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "fiscal_year",
    "game_id",
)
FACT_ORDER = (*PRECEDENCE, *(c for c in FCT_COLUMNS if c not in ("sale_id", *PRECEDENCE)))


def current_facts(facts: DataFrame) -> DataFrame:
    """One fact for each sale id, from the newest report. Facts without an id are left out.

    This is an aggregate, so a sale that very many reports repeat shrinks before the shuffle.
    """
    newest = facts.where("sale_id is not null").groupBy("sale_id").agg(F.max(F.struct(*FACT_ORDER)).alias("fact"))
    return newest.select("sale_id", "fact.*").select(*FCT_COLUMNS)


def quarantined_facts(facts: DataFrame, published: DataFrame) -> DataFrame:
    """All facts that are not published, repeats included, with the reason: incomplete or superseded."""
    reason = F.when(F.col("sale_id").isNull(), "incomplete").otherwise("superseded")
    return facts.exceptAll(published).withColumn("reason", reason)


def publish_validated_gold(store: LayerStore) -> DataFrame:
    """Publish the current facts of silver and their dimensions, if they pass all rules; returns the fact.

    The tables are written aside and checked there. If a rule fails, this raises and the
    published tables stay as they were. Readers see all three new tables at once.
    """
    aside = lambda table: f"{table}_unchecked"
    written = lambda table: store.spark.read.parquet(store.last_commit(aside(table)).path)
    silver = store.read(SILVER_TABLE, SILVER)
    facts = fct_sales(silver)
    store.replace(aside(FCT_SALES), current_facts(facts))
    published = written(FCT_SALES)
    store.replace(QUARANTINE_TABLE, quarantined_facts(facts, published))
    for table, members, key in ((DIM_GAME, dim_game, "game_id"), (DIM_PLATFORM, dim_platform, "platform_id")):
        store.replace(aside(table), members(silver).join(published.select(key).distinct(), key, "left_semi"))
    tables = (DIM_GAME, DIM_PLATFORM, FCT_SALES)
    store.replace(QUALITY_TABLE, rule_results({table: written(table) for table in tables}))
    enforce(store.spark.read.parquet(store.last_commit(QUALITY_TABLE).path))
    store.register_together({table: store.last_commit(aside(table)).path for table in tables})
    return gold_tables(store)[FCT_SALES]
