"""Mixing sources to target weights by weighted fair queueing.

Each source serves its documents in a shuffled order, twice at most. A document's virtual
finish time is the number of words its source has served by then, divided by the source's
target. In the order of these times all sources advance evenly towards their targets, and
the mix ends where the words served reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.words import WORD_PATTERN
from tallyforge.sources.scratch import stored

# Parts of a source whose words are summed before its running totals, and steps of the
# virtual clock; both only bound the rows of one window.
PARTS = 1024
CLOCK = 4096
MOST_REPEATS = 2


def share_out(sizes: dict, weights: dict, budget: float, most: float = MOST_REPEATS) -> dict:
    """Share the budget by weight; no source gets more than ``most`` times its size, and others get what is left."""
    targets, left, open_ = {}, budget, set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _running(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Words that a source has served when each document is done, from sums of its parts."""
    before = F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("source_no", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("within", within).join(parts, ["source_no", "part"]).withColumn("served", F.col("before") + F.col("within"))


def _size(text_column: str) -> Column:
    """A text's number of words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def mixed(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget_share: float = 1.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``id, size, source_size, target, copies, finish``.

    A document's size is its number of words (null: 0). Sources in the order of their code
    points, null last, have the given weights in turn. The budget is ``budget_share`` times
    all words. A copy is taken if at least half of it is served before the mix ends, so each
    source comes within half a document of its target. ``finish`` is the first copy's time.
    The order depends on ids only, so reruns agree; rows with the same id and size are
    interchangeable. The table of sources, not of documents, passes through the driver.
    """
    source = F.col(source_column)
    rows = documents.select(F.col(id_column).alias("id"), source.alias("source"), _size(text_column).alias("size"))
    rows = stored(rows.withColumn("place", F.xxhash64("id", F.lit("mix"))), "sizes")

    totals = {r.source: r.total for r in rows.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    budget = budget_share * sum(totals.values())
    targets = share_out(totals, {s: weights[k % len(weights)] for k, s in enumerate(names)}, budget)
    table = [(k, s, totals[s], float(targets[s])) for k, s in enumerate(names)]
    table = rows.sparkSession.createDataFrame(table, "source_no int, name string, source_size bigint, target double")

    rows = rows.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    rows = rows.withColumn("part", F.expr(f"pmod(shiftrightunsigned(place, 40), {PARTS})"))
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    served = stored(_running(rows, stored(parts, "part-sizes")), "served")

    copy = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    time = (F.col("served") + F.col("copy") * F.col("source_size")) / F.col("target")
    clock = served.where("size > 0").withColumn("copy", copy).select("size", F.least(F.floor(time * CLOCK), F.lit(2 * CLOCK)).alias("tick"))
    ticks = clock.groupBy("tick").agg(F.sum("size").alias("size"))
    done = F.sum("size").over(Window.orderBy("tick"))
    last = ticks.withColumn("done", done).where(F.col("done") >= budget).orderBy("tick").select("tick", "size", "done").first()
    end = (last.tick + 1 - (last.done - budget) / last.size) / CLOCK if last else float(MOST_REPEATS)

    middle = [(F.col("served") + c * F.col("source_size") - F.col("size") / 2) for c in range(MOST_REPEATS)]
    copies = sum(((m <= end * F.col("target")) & (F.col("size") > 0)).cast("int") for m in middle)
    finish = F.when(F.col("target") > 0, F.col("served") / F.col("target"))
    return served.select("id", "size", "source_size", "target", copies.alias("copies"), finish.alias("finish"))


def mixture(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents as the mix takes them, a row for each copy, in the order of their finish times.

    Rows with the same id, or without one, each take the place that is planned for one of
    them: within an id, rows and places meet in the order of their sizes.
    """
    taken = mixed(documents, id_column=id_column, text_column=text_column, **options)
    turn = lambda *order: F.row_number().over(Window.partitionBy("id").orderBy(*order))
    again = (F.col("source_size") / F.col("target")).alias("again")
    taken = taken.withColumn("turn", turn("size", "source_size", "finish")).where("copies > 0")
    taken = taken.select(F.struct("id", "turn", "finish", "copies", again).alias("taken"))

    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), _size(text_column).alias("size"))
    same = F.col("id").eqNullSafe(F.col("taken.id")) & (F.col("turn") == F.col("taken.turn"))
    rows = rows.withColumn("turn", turn("size")).join(taken, same)
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("taken.copies") - 1)))
    return rows.orderBy(F.col("taken.finish") + F.col("copy") * F.col("taken.again"), "id", "turn", "copy").select("document.*")
