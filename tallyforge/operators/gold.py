"""The star schema (gold): title and platform dimensions and the periodic-snapshot sales fact.

Keys are MD5 hashes of natural values, so the fact computes its foreign keys from
its own columns and needs no join (and no shuffle) to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.keys import md5_key, sale_key

DIM_GAME = "dim_game"
DIM_PLATFORM = "dim_platform"
FCT_SALES = "fct_sales"


def dim_game(silver: DataFrame) -> DataFrame:
    """One row per distinct cleaned title ('' included)."""
    titles = silver.select(F.col("game_title").alias("title")).distinct()
    return titles.select(md5_key(F.col("title")).alias("game_id"), "title")


def dim_platform(silver: DataFrame) -> DataFrame:
    """One row per distinct platform name, NULL counted as one value (with a NULL id)."""
    names = silver.select(F.col("platform_name").alias("name")).distinct()
    return names.select(md5_key(F.col("name")).alias("platform_id"), "name")


def fct_sales(silver: DataFrame, *more: str) -> DataFrame:
    """One fact row per silver row, no deduplication; ``more`` names further silver columns to keep."""
    return silver.select(
        sale_key(F.col("game_title"), F.col("platform_name"), F.col("snapshot_date")).alias("sale_id"),
        md5_key(F.col("game_title")).alias("game_id"),
        md5_key(F.col("platform_name")).alias("platform_id"),
        "snapshot_date",
        "fiscal_year",
        "global_sales",
        "japan_sales",
        "outside_japan_sales",
        "ltd_global_sales",
        "source",
        *more,
    )


def new_dimension_members(new_silver: DataFrame, game: DataFrame, platform: DataFrame) -> DataFrame:
    """Titles and platforms of new silver rows missing from the existing dimensions.

    ``kind, id, name``: 'game' rows for new titles, 'platform' rows for new platform
    names (NULL is a name like any other).
    """
    games = dim_game(new_silver).join(game.select("title"), "title", "left_anti").select(
        F.lit("game").alias("kind"), F.col("game_id").alias("id"), F.col("title").alias("name")
    )
    known = platform.select(F.col("name").alias("_known"))
    platforms = (
        dim_platform(new_silver)
        .join(known, F.col("name").eqNullSafe(F.col("_known")), "left_anti")
        .select(F.lit("platform").alias("kind"), F.col("platform_id").alias("id"), "name")
    )
    return games.unionByName(platforms)
