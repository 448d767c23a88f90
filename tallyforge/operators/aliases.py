"""Title alias components: cleaned titles that denote the same game.

Two titles are linked when they are equal after lower-casing and removing every
character that is not a letter or digit, or when one report prints both against
identical figures (same source, platform, date, global and life-to-date units, the
global units above 0). Components are the transitive closure of the links.

Links are never emitted as all pairs of a group: every member of a group is linked
to the group's smallest title (a star), which has the same closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.titles import alias_key
from tallyforge.operators.components import connected_components

GROUP_COLUMNS = ("source", "platform_name", "snapshot_date", "global_sales", "ltd_global_sales")


def _star(members: DataFrame, group_cols: list[str]) -> DataFrame:
    hubs = members.groupBy(*group_cols).agg(F.min("game_title").alias("hub"))
    return (
        members.join(hubs, group_cols)
        .where(F.col("game_title") != F.col("hub"))
        .select(F.col("game_title").alias("src"), F.col("hub").alias("dst"))
    )


def alias_edges(silver: DataFrame) -> DataFrame:
    """Links between titles: each title with the smallest of its group."""
    titles = silver.select("game_title").distinct()
    spelled = _star(titles.withColumn("_key", alias_key(F.col("game_title"))), ["_key"])
    filled = F.lit(True)
    for c in GROUP_COLUMNS:
        filled = filled & F.col(c).isNotNull()
    co_reported = silver.where(filled & (F.col("global_sales") > 0)).select(*GROUP_COLUMNS, "game_title").distinct()
    printed = _star(co_reported, list(GROUP_COLUMNS))
    return spelled.unionByName(printed).distinct()


def title_alias_components(silver: DataFrame) -> DataFrame:
    """``game_title, component, size``: component is the smallest title of the component."""
    titles = silver.select("game_title").distinct()
    found = connected_components(alias_edges(silver)).withColumnRenamed("node", "game_title")
    labels = titles.join(found, "game_title", "left").withColumn("component", F.coalesce("component", "game_title"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("game_title", "component", "size")
