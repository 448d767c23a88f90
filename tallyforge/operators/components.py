"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.scratch import stored


def _to_least(links: DataFrame) -> DataFrame:
    """For each node, link its neighbours ``near`` to the least of them."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, named by its least node: ``node, component``.

    ``links`` has two columns of one type; direction, repeats and self-links don't matter,
    and links with a null end are ignored. Alternates the large-star and small-star steps,
    so the number of rounds grows with the logarithm of a chain's length, and a node with
    very many links is only aggregated and joined, never gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(a.isNotNull() & b.isNotNull())
    loops = links.where("node = near").distinct()
    links, before = stored(links.where("node > near").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        both = links.union(links.select("near", "node"))
        large = _to_least(both).where("near > node").select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
        small = _to_least(large.distinct())
        small = small.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
        links = stored(small.where("node > near").distinct(), "links")
    roots = links.select("near", "near").union(loops).distinct().toDF("node", "near")
    return links.union(roots.join(links, "node", "left_anti")).toDF("node", "component")
