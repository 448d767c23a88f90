"""The quality gate: fourteen uniqueness, not-null and relationship rules on the gold tables.

* ``unique``: failures = distinct non-NULL values held by more than one row.
* ``not_null``: failures = rows where the column is NULL.
* ``relationships``: failures = fact rows whose non-NULL key has no parent row.

The fact table is read twice: once for the uniqueness of ``sale_id`` and once for a
summary per (game_id, platform_id) with row and NULL counts, which serves all its
not-null and relationship rules. Relationship checks anti-join those distinct keys,
so a hot key costs one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.gold import DIM_GAME, DIM_PLATFORM, FCT_SALES

# The fourteen rules as (model, column, rule[, parent model, parent column]).
UNIQUE_RULES = (
    (DIM_GAME, "game_id"),
    (DIM_GAME, "title"),
    (DIM_PLATFORM, "platform_id"),
    (DIM_PLATFORM, "name"),
    (FCT_SALES, "sale_id"),
)
NOT_NULL_RULES = (
    (DIM_GAME, "game_id"),
    (DIM_PLATFORM, "platform_id"),
    (FCT_SALES, "sale_id"),
    (FCT_SALES, "game_id"),
    (FCT_SALES, "platform_id"),
    (FCT_SALES, "snapshot_date"),
    (FCT_SALES, "global_sales"),
)
RELATIONSHIP_RULES = (
    (FCT_SALES, "game_id", DIM_GAME, "game_id"),
    (FCT_SALES, "platform_id", DIM_PLATFORM, "platform_id"),
)


class QualityGateError(RuntimeError):
    """Raised after gold is written when at least one rule fails."""


def _unique_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _orphans_by_key(child: DataFrame, fk: str, parent: DataFrame, pk: str, weight: str | None = None) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with their child row counts (``_n``)."""
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_key")).agg(rows.alias("_n"))
    parents = parent.select(F.col(pk).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return keys.join(parents, F.col("_key") == F.col("_parent"), "left_anti")


def _fact_key_summary(fct: DataFrame) -> DataFrame:
    """One row per (game_id, platform_id) with row counts and NULL counts of the fact.

    A single aggregation over the fact serves every not-null and relationship rule of
    the fact table; it is as small as the number of title and platform pairs.
    """
    return fct.groupBy("game_id", "platform_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for m, c in NOT_NULL_RULES if m == FCT_SALES],
    )


def rule_results(gold: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: ``model, column_name, rule, failures, passed``."""
    parts = []
    for model, column in UNIQUE_RULES:
        parts.append(
            _unique_counts(gold[model], column).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"), "failures"
            )
        )
    for model in (DIM_GAME, DIM_PLATFORM):
        cols = [c for m, c in NOT_NULL_RULES if m == model]
        counts = gold[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])).alias("r")
        )
        parts.append(
            stacked.select(F.lit(model).alias("model"), "r.column_name", F.lit("not_null").alias("rule"), "r.failures")
        )
    summary = _fact_key_summary(gold[FCT_SALES])
    fact_cols = [c for m, c in NOT_NULL_RULES if m == FCT_SALES]
    fact_nulls = summary.agg(*[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(c) for c in fact_cols])
    parts.append(
        fact_nulls.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in fact_cols])
            ).alias("r")
        ).select(F.lit(FCT_SALES).alias("model"), "r.column_name", F.lit("not_null").alias("rule"), "r.failures")
    )
    for child, fk, parent, pk in RELATIONSHIP_RULES:
        orphans = _orphans_by_key(summary.withColumnRenamed("_n", "_rows"), fk, gold[parent], pk, "_rows")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")).select(
                F.lit(child).alias("model"), F.lit(fk).alias("column_name"), F.lit("relationships").alias("rule"), "failures"
            )
        )
    union = reduce(DataFrame.unionByName, parts)
    return union.select(
        "model", "column_name", "rule", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def enforce(results: DataFrame) -> list:
    """Collect the fourteen results and raise :class:`QualityGateError` if any failed."""
    rows = results.collect()
    failed = [r for r in rows if not r.passed]
    if failed:
        summary = ", ".join(f"{r.model}.{r.column_name} {r.rule} ({r.failures})" for r in failed)
        raise QualityGateError(f"quality rules failed: {summary}")
    return rows


def uniqueness_violations(gold: dict[str, DataFrame]) -> DataFrame:
    """Every value breaking a uniqueness rule, with its number of rows."""
    parts = [
        _unique_counts(gold[model], column).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        for model, column in UNIQUE_RULES
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(gold: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the seven columns that must be filled (0 when none)."""
    return (
        rule_results(gold)
        .where(F.col("rule") == "not_null")
        .select("model", "column_name", F.col("failures").alias("null_rows"))
    )


def orphan_fact_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL title or platform key matches no dimension row."""
    parts = []
    for child, fk, parent, pk in RELATIONSHIP_RULES:
        parents = gold[parent].select(F.col(pk).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
        orphans = gold[child].where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_parent"), "left_anti")
        parts.append(
            orphans.select(F.lit(fk).alias("column_name"), F.col(fk).alias("key_value"), "sale_id", "source")
        )
    return reduce(DataFrame.unionByName, parts)
