"""When each quality rule began to fail: the gate's failures after every append to the raw layer.

The raw layer only grows, so a failure never goes away. Each one begins with an append: a
NULL with the append of its row, a repeated sale id with the append of its second row. So one
pass over the raw layer tells the state of all rules after every append, and a further append
needs only the rows that share a sale id with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.keys import md5_key, sale_key
from tallyforge.operators.bronze import BRONZE_TABLE, AppendResult
from tallyforge.operators.gold import DIM_PLATFORM, FCT_SALES
from tallyforge.operators.quality import NOT_NULL_RULES, RELATIONSHIP_RULES, UNIQUE_RULES
from tallyforge.operators.silver import to_silver
from tallyforge.schemas import BRONZE
from tallyforge.sources.layers import LayerStore

HISTORY_TABLE = "quality_history"
RULE = ("model", "column_name", "rule")
RULES = [
    *((*rule, "unique") for rule in UNIQUE_RULES),
    *((*rule, "not_null") for rule in NOT_NULL_RULES),
    *((model, column, "relationships") for model, column, *_ in RELATIONSHIP_RULES),
]


def _facts(bronze: DataFrame) -> DataFrame:
    """The fact's checked columns for every raw row that the cleaned layer keeps, with its ingest time."""
    silver = to_silver(bronze, "ingested_at")
    key = sale_key(F.col("game_title"), F.col("platform_name"), F.col("snapshot_date"))
    ids = [md5_key(F.col(name)).alias(alias) for name, alias in (("game_title", "game_id"), ("platform_name", "platform_id"))]
    return silver.select("ingested_at", key.alias("sale_id"), *ids, "snapshot_date", "global_sales")


def _beginnings(facts: DataFrame) -> DataFrame:
    """Failures by the append that they begin with: ``model, column_name, rule, ingested_at, added``.

    Dimensions are distinct and hold every key of the fact, so their only failure is the one
    NULL platform, which begins with its first row.
    """
    columns = [column for model, column in NOT_NULL_RULES if model == FCT_SALES]
    sizes = facts.groupBy("ingested_at", "sale_id").agg(F.count("*").alias("n"), *(F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in columns if c != "sale_id"))
    sizes = sizes.withColumn("no_sale_id", F.when(F.col("sale_id").isNull(), F.col("n")).otherwise(0))
    label = lambda model, column, rule: [F.lit(v).alias(name) for name, v in zip(RULE, (model, column, rule))]

    rows_so_far = F.sum("n").over(Window.partitionBy("sale_id").orderBy("ingested_at"))
    second = sizes.where("sale_id is not null").withColumn("so_far", rows_so_far).where("so_far > 1 and so_far - n < 2")
    nulls = sizes.groupBy("ingested_at").agg(*(F.sum(f"no_{c}").alias(c) for c in columns))
    platform = facts.where("platform_id is null").agg(F.min("ingested_at").alias("ingested_at")).where("ingested_at is not null")
    parts = [
        second.groupBy("ingested_at").agg(F.count("*").alias("added")).select(*label(FCT_SALES, "sale_id", "unique"), "ingested_at", "added"),
        platform.select(*label(DIM_PLATFORM, "platform_id", "not_null"), "ingested_at", F.lit(1).cast("bigint").alias("added")),
        *(nulls.select(*label(FCT_SALES, c, "not_null"), "ingested_at", F.col(c).alias("added")) for c in columns),
    ]
    return reduce(DataFrame.union, parts)


def _with_all_rules(appends: DataFrame, beginnings: DataFrame) -> DataFrame:
    """A row for each append and rule, also where nothing begins."""
    rules = F.explode(F.array(*(F.struct(*(F.lit(v).alias(name) for name, v in zip(RULE, rule))) for rule in RULES)))
    rows = appends.select("ingested_at", rules.alias("r")).select("ingested_at", "r.*")
    rows = rows.join(beginnings, ["ingested_at", *RULE], "left")
    return rows.withColumn("added", F.coalesce("added", F.lit(0)))


def write_gate_history(store: LayerStore) -> DataFrame:
    """Failures of all fourteen rules after every append, and how many of them each append added; also stored."""
    bronze = store.read(BRONZE_TABLE, BRONZE)
    rows = _with_all_rules(bronze.select("ingested_at").distinct(), _beginnings(_facts(bronze)))
    failures = F.sum("added").over(Window.partitionBy(*RULE).orderBy("ingested_at"))
    store.replace(HISTORY_TABLE, rows.select("ingested_at", *RULE, failures.alias("failures"), "added"))
    return read_gate_history(store)


def read_gate_history(store: LayerStore) -> DataFrame:
    return store.spark.read.parquet(*store.paths(HISTORY_TABLE))


def extend_gate_history(store: LayerStore, appended: AppendResult) -> DataFrame:
    """Carry the stored history on by the latest append; returns the rows it adds.

    Of the older rows only those count whose sale id the append has too.
    """
    history = read_gate_history(store)
    last = history.groupBy(*RULE).agg(F.max_by("failures", "ingested_at").alias("before"))
    fresh = _facts(appended.rows).select(F.col("sale_id").alias("fresh_id")).distinct()
    touched = _facts(store.read(BRONZE_TABLE, BRONZE)).join(fresh, F.col("sale_id").eqNullSafe(F.col("fresh_id")), "left_semi")
    appends = appended.rows.select("ingested_at").distinct()
    rows = _with_all_rules(appends, _beginnings(touched)).join(last, list(RULE))
    rows = rows.select("ingested_at", *RULE, (F.col("before") + F.col("added")).alias("failures"), "added")
    store.append(HISTORY_TABLE, rows)
    return store.spark.read.parquet(store.last_commit(HISTORY_TABLE).path)
