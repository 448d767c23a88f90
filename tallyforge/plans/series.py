"""Comparisons of whole reports and of whole series: editions of one report, and even quarterly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ("game_title", "platform_name", "global_sales", "ltd_global_sales")


def report_editions(silver: DataFrame, least_overlap: float = 0.8) -> DataFrame:
    """Pairs of sources of one date that share nearly all of their distinct sales lines.

    Returns ``snapshot_date, source_a, source_b, shared_lines, overlap``. Two such sources
    share one of their rarest lines, so only those bring sources together: a line that very
    many reports print makes no pairs.
    """
    dated = silver.where("snapshot_date is not null")
    lines = dated.select("snapshot_date", "source", F.xxhash64(*LINE).alias("line"), *LINE).distinct()
    common = lines.groupBy("snapshot_date", "line").agg(F.count("*").alias("sources"))
    ranked = lines.join(common, ["snapshot_date", "line"])
    own = Window.partitionBy("snapshot_date", "source")
    ranked = ranked.withColumn("rank", F.row_number().over(own.orderBy("sources", "line"))).withColumn("lines", F.count("*").over(own))
    rare = ranked.where(F.col("rank") <= F.col("lines") - F.ceil(F.lit(least_overlap) * F.col("lines") - F.lit(1e-9)) + 1)
    rare = rare.select("snapshot_date", "line", "source", "lines")

    sides = [rare.select("snapshot_date", "line", F.col("source").alias(f"source_{x}"), F.col("lines").alias(f"lines_{x}")) for x in "ab"]
    alike = F.least("lines_a", "lines_b") >= F.lit(least_overlap) * F.greatest("lines_a", "lines_b") - F.lit(1e-9)
    pairs = sides[0].join(sides[1], ["snapshot_date", "line"]).where("source_a < source_b").where(alike).drop("line").distinct()

    sides = [lines.select("snapshot_date", F.col("source").alias(f"source_{x}"), "line", F.struct(*LINE).alias(f"values_{x}")) for x in "ab"]
    both = pairs.join(sides[0], ["snapshot_date", "source_a"]).join(sides[1], ["snapshot_date", "source_b", "line"])
    shared = both.where(F.col("values_a").eqNullSafe(F.col("values_b"))).groupBy("snapshot_date", "source_a", "source_b", "lines_a", "lines_b")
    overlap = F.col("shared_lines") / (F.col("lines_a") + F.col("lines_b") - F.col("shared_lines"))
    found = shared.agg(F.count("*").alias("shared_lines")).withColumn("overlap", overlap).where(F.col("overlap") >= least_overlap)
    return found.select("snapshot_date", "source_a", "source_b", "shared_lines", "overlap")


def quarterly_panel(silver: DataFrame) -> DataFrame:
    """An even quarterly series of life-to-date units for each title and platform.

    Returns ``game_title, platform_name, quarter_start, reported, ltd_units, units`` from a
    series' first to its last reported quarter. A reported quarter has its largest figure,
    and the quarters between lie on a straight line. ``units`` is the change since the
    quarter before.
    """
    series = ("game_title", "platform_name")
    quarter = (F.year("snapshot_date") * 4 + F.quarter("snapshot_date") - 1).alias("quarter")
    rows = silver.where("snapshot_date is not null and ltd_global_sales > 0")
    known = rows.groupBy(*series, quarter).agg(F.max("ltd_global_sales").cast("double").alias("ltd"))

    order = Window.partitionBy(*series).orderBy("quarter")
    known = known.withColumn("next", F.lead("quarter").over(order)).withColumn("next_ltd", F.lead("ltd").over(order))
    # Each reported quarter brings the ones up to the next reported one.
    steps = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("next") - F.col("quarter") - 1, F.lit(0))))
    line = F.col("ltd") + (F.col("next_ltd") - F.col("ltd")) * F.col("step") / (F.col("next") - F.col("quarter"))
    filled = known.withColumn("step", steps).withColumn("ltd_units", F.when(F.col("step") == 0, F.col("ltd")).otherwise(line))
    filled = filled.withColumn("quarter", F.col("quarter") + F.col("step"))
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), (F.col("quarter") % 4 * 3 + 1).cast("int"), F.lit(1))
    change = F.col("ltd_units") - F.lag("ltd_units").over(order)
    return filled.select(*series, start.alias("quarter_start"), (F.col("step") == 0).alias("reported"), "ltd_units", change.alias("units"))
