"""Reports over the cleaned and star-schema layers: snapshots, rankings, roll-ups and time series.

Snapshot series are aggregated to one row per (title, platform, date) before any
window, so a title reported by many publishers and sources (a hot key) becomes a
handful of rows before it is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.dates import quarter_start

# Life-to-date units at which a title counts as a ten-million seller.
MILESTONE_UNITS = 10_000_000


def latest_ltd_by_title_platform(fct: DataFrame, game: DataFrame, platform: DataFrame) -> DataFrame:
    """Life-to-date units per title and platform at their latest snapshot, through the star schema.

    Facts are reduced to one row per (game_id, platform_id, date) first, then to the
    latest date, and only then joined to the dimensions.
    """
    per_date = (
        fct.where(F.col("snapshot_date").isNotNull())
        .groupBy("game_id", "platform_id", "snapshot_date")
        .agg(F.max("ltd_global_sales").alias("ltd_units"), F.count_distinct("source").alias("sources"))
    )
    latest = per_date.groupBy("game_id", "platform_id").agg(
        F.max(F.struct("snapshot_date", "ltd_units", "sources")).alias("s")
    )
    dim_p = platform.select(F.col("platform_id").alias("_pid"), F.col("name").alias("platform_name"))
    return (
        latest.join(game.select("game_id", "title"), "game_id")
        .join(dim_p, F.col("platform_id").eqNullSafe(F.col("_pid")))
        .select(
            "title",
            "platform_name",
            F.col("s.snapshot_date").alias("snapshot_date"),
            F.col("s.ltd_units").alias("ltd_units"),
            F.col("s.sources").cast("bigint").alias("sources"),
        )
    )


def top_titles_by_ltd(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling titles per platform (ties broken by title).

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` per platform
    in each map task before the shuffle.
    """
    w = Window.partitionBy("platform_name").orderBy(F.col("ltd_units").desc(), F.col("title").asc())
    return (
        latest.where(F.col("platform_name").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform_name", F.col("rank").cast("int"), "title", "ltd_units")
    )


def platform_sales_by_quarter(silver: DataFrame) -> DataFrame:
    dated = silver.where(F.col("snapshot_date").isNotNull()).withColumn(
        "quarter_start", quarter_start(F.col("snapshot_date"))
    )
    return dated.groupBy("platform_name", "quarter_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("game_title").alias("titles"),
        F.sum("global_sales").alias("global_units"),
        F.sum("japan_sales").alias("japan_units"),
        F.sum("outside_japan_sales").alias("outside_units"),
    )


def approx_distinct_titles_by_quarter(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per platform and quarter (mergeable, fixed memory)."""
    dated = silver.where(F.col("snapshot_date").isNotNull()).withColumn(
        "quarter_start", quarter_start(F.col("snapshot_date"))
    )
    return dated.groupBy("platform_name", "quarter_start").agg(
        F.approx_count_distinct("game_title", rsd).cast("double").alias("titles_estimate")
    )


def fiscal_year_platform_rollup(silver: DataFrame) -> DataFrame:
    """Totals per (fiscal year, platform), per fiscal year and overall (levels 0, 1, 2)."""
    rolled = silver.rollup("fiscal_year", "platform_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("global_sales").alias("global_units"),
        F.sum("japan_sales").alias("japan_units"),
        F.sum("outside_japan_sales").alias("outside_units"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "fiscal_year", "platform_name", "rows", "global_units", "japan_units", "outside_units"
    )


def title_sales_history(silver: DataFrame) -> DataFrame:
    """Life-to-date series per title and platform, with the change since the previous snapshot."""
    per_date = (
        silver.where(F.col("snapshot_date").isNotNull())
        .groupBy("game_title", "platform_name", "snapshot_date")
        .agg(F.max("ltd_global_sales").alias("ltd_units"))
    )
    w = Window.partitionBy("game_title", "platform_name").orderBy("snapshot_date")
    prev_units = F.lag("ltd_units").over(w)
    return per_date.select(
        "game_title",
        "platform_name",
        "snapshot_date",
        "ltd_units",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        (F.col("ltd_units") - prev_units).alias("ltd_change"),
    )


def ltd_regressions(history: DataFrame) -> DataFrame:
    return history.where(F.col("ltd_change") < 0)


def milestone_crossings(history: DataFrame, threshold: int = MILESTONE_UNITS) -> DataFrame:
    return (
        history.where(F.col("ltd_units") >= threshold)
        .groupBy("game_title", "platform_name")
        .agg(F.min(F.struct("snapshot_date", "ltd_units")).alias("m"))
        .select("game_title", "platform_name", F.col("m.snapshot_date").alias("crossed_on"), F.col("m.ltd_units").alias("ltd_units"))
    )


def first_appearances(silver: DataFrame) -> DataFrame:
    """First snapshot of each title and platform, its life-to-date units and sources then."""
    per_date = (
        silver.where(F.col("snapshot_date").isNotNull())
        .groupBy("game_title", "platform_name", "snapshot_date")
        .agg(F.max("ltd_global_sales").alias("ltd_units"), F.count_distinct("source").alias("sources"))
    )
    return (
        per_date.groupBy("game_title", "platform_name")
        .agg(F.min(F.struct("snapshot_date", "ltd_units", "sources")).alias("f"))
        .select(
            "game_title",
            "platform_name",
            F.col("f.snapshot_date").alias("first_date"),
            F.col("f.ltd_units").alias("ltd_units"),
            F.col("f.sources").cast("bigint").alias("sources"),
        )
    )


def region_split_mismatch(silver: DataFrame) -> DataFrame:
    split = F.col("japan_sales") + F.col("outside_japan_sales")
    return silver.where(split != F.col("global_sales")).select(
        "game_title",
        "platform_name",
        "snapshot_date",
        "source",
        "global_sales",
        "japan_sales",
        "outside_japan_sales",
        (F.col("global_sales") - split).alias("gap"),
    )


def japan_share_by_platform(silver: DataFrame) -> DataFrame:
    sums = silver.groupBy("platform_name", "fiscal_year").agg(
        F.sum("japan_sales").alias("japan_units"), F.sum("global_sales").alias("global_units")
    )
    share = F.when(F.col("global_units") != 0, F.col("japan_units").cast("double") / F.col("global_units").cast("double"))
    return sums.select("platform_name", "fiscal_year", "japan_units", "global_units", share.alias("japan_share"))


def approx_ltd_quantiles_by_platform(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of titles' latest life-to-date units per platform.

    ``percentile_approx`` keeps a bounded quantile summary per group and returns a
    value present in the data, with rank error at most n / accuracy.
    """
    return (
        latest.where(F.col("platform_name").isNotNull())
        .groupBy("platform_name")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.percentile_approx("ltd_units", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("platform_name", "titles", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def conflicting_reports(silver: DataFrame) -> DataFrame:
    """Distinct (source, global, ltd) statements of a title, platform and date that disagree."""
    keys = ["game_title", "platform_name", "snapshot_date"]
    stated = (
        silver.where(F.col("snapshot_date").isNotNull() & F.col("platform_name").isNotNull())
        .select(*keys, "source", "global_sales", "ltd_global_sales")
        .distinct()
    )
    disputed = (
        stated.select(*keys, "global_sales", "ltd_global_sales")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_pairs"))
        .where(F.col("_pairs") >= 2)
        .drop("_pairs")
    )
    return stated.join(disputed, keys)


def duplicate_sale_keys(fct: DataFrame) -> DataFrame:
    return (
        fct.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct(
                F.struct("global_sales", "japan_sales", "outside_japan_sales", "ltd_global_sales")
            ).alias("figure_sets"),
        )
        .where(F.col("rows") > 1)
        .select("sale_id", "rows", F.col("sources").cast("bigint"), F.col("figure_sets").cast("bigint"))
    )


def _trend(history: DataFrame) -> DataFrame:
    """Per title and platform: snapshot count, least-squares slope (units per day) and last snapshot."""
    days = F.datediff(F.col("snapshot_date"), F.lit("1970-01-01")).cast("double")
    return history.groupBy("game_title", "platform_name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.regr_slope(F.col("ltd_units").cast("double"), days).alias("slope"),
        F.max(F.struct("snapshot_date", "ltd_units")).alias("last"),
    )


def _projected(target_date: F.Column, min_points: int) -> F.Column:
    """Last value plus the non-negative trend over the gap to ``target_date``."""
    gap = F.datediff(target_date, F.col("last.snapshot_date")).cast("double")
    trend = F.when(
        (F.col("snapshots") >= min_points) & F.col("slope").isNotNull(), F.greatest(F.col("slope"), F.lit(0.0)) * gap
    ).otherwise(F.lit(0.0))
    return F.round(F.col("last.ltd_units") + trend).cast("bigint")


def ltd_forecast(history: DataFrame, min_points: int = 2) -> DataFrame:
    """Forecast life-to-date units at the next quarterly snapshot (three months after the newest of all series).

    A least-squares line of units against days over the whole history gives the
    trend; the forecast is the last value plus the trend over the gap, never below the
    last value (life-to-date units do not fall). With fewer than ``min_points``
    snapshots the last value carries forward.
    """
    fit = _trend(history)
    next_date = F.add_months(history.agg(F.max("snapshot_date")).scalar(), 3)
    return fit.select(
        "game_title",
        "platform_name",
        F.col("last.snapshot_date").alias("last_date"),
        F.col("last.ltd_units").alias("last_ltd_units"),
        next_date.alias("forecast_date"),
        _projected(next_date, min_points).alias("forecast_ltd_units"),
        F.col("snapshots").cast("bigint").alias("snapshots"),
    )


def ltd_forecast_backtest(history: DataFrame, min_points: int = 2) -> DataFrame:
    """Held-out check of the forecast: predict each series' latest snapshot from the earlier ones.

    Series with at least ``min_points + 1`` snapshots take part. Next to the forecast
    stands the naive forecast (the last earlier value), so the trend can be judged
    against carrying the value forward.
    """
    w = Window.partitionBy("game_title", "platform_name").orderBy(F.col("snapshot_date").desc())
    ranked = history.withColumn("_recent", F.row_number().over(w))
    held_out = ranked.where(F.col("_recent") == 1).select(
        "game_title", "platform_name", F.col("snapshot_date").alias("held_out_date"), F.col("ltd_units").alias("actual")
    )
    fit = _trend(ranked.where(F.col("_recent") > 1)).where(F.col("snapshots") >= min_points)
    same = [fit[c].eqNullSafe(held_out[c]) for c in ("game_title", "platform_name")]
    joined = fit.join(held_out, same).drop(held_out["game_title"], held_out["platform_name"])
    forecast = _projected(F.col("held_out_date"), min_points)
    return joined.select(
        "game_title",
        "platform_name",
        "held_out_date",
        "actual",
        forecast.alias("forecast"),
        F.col("last.ltd_units").alias("naive"),
        F.abs(forecast - F.col("actual")).alias("abs_error"),
        F.abs(F.col("last.ltd_units") - F.col("actual")).alias("naive_abs_error"),
    )
