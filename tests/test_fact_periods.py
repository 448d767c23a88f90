"""The history of published facts: hand-worked periods, a replay of all appends, and a stored history carried on."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs
from tallyforge.operators import bronze, silver
from tallyforge.operators.gold import fct_sales
from tallyforge.plans import fact_periods
from tallyforge.plans.publishing import current_facts
from tallyforge.schemas import BRONZE, LANDED
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder

DAYS = [dt.datetime(2022, 3, k) for k in range(1, 6)]


def sale(title, source, figure="4", platform="Arcwave U"):
    return (title, figure, "1", "3", figure, platform, "FY21", "2021-01-31", source)


APPENDS = [
    [sale("Heron", "b"), sale("Heron", "b", "3"), sale("Otter", "b"), sale("Newt", "b", platform=None)],
    [sale("Heron", "a", "9")],  # an older report does not win
    [sale("Heron", "c", "5"), sale("Vole", "c")],
    [sale("HERON", "c", "5")],  # equal once cleaned, or losing
    [sale("Heron", "d", "6"), sale("Otter", "a")],
]


def periods(history):
    return Counter((r.source, r.global_sales // 10_000, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())


def test_periods_carried_on_by_each_append_equal_a_history_written_anew(spark):
    store = LayerStore.fresh(spark, "t-fact-periods")
    begun = []
    for at, rows in zip(DAYS, APPENDS):
        appended = bronze.append_to_bronze(store, spark.createDataFrame(rows, LANDED), ingested_at=at)
        if at == DAYS[0]:
            fact_periods.write_fact_history(store)
        else:
            begun.append(fact_periods.extend_fact_history(store, appended))
    assert begun == [0, 2, 0, 1]
    want = {("b", 4, 1, 3), ("c", 5, 3, 5), ("d", 6, 5, None), ("b", 4, 1, None), ("c", 4, 3, None)}
    extended = fact_periods.read_fact_history(store)
    assert periods(extended) == Counter(want)
    rows = Counter(map(tuple, extended.collect()))
    assert Counter(map(tuple, fact_periods.write_fact_history(store).collect())) == rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_shows_what_was_published_at_each_time(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    raw = TableFolder(spark, folder).read("bronze_rows")
    history = jobs.fact_history(spark, folder).cache()
    times = sorted(r[0] for r in raw.select("ingested_at").distinct().collect() if r[0])
    for at in (times[0], times[len(times) // 2], times[-1]):
        known = current_facts(fct_sales(silver.to_silver(raw.where(F.col("ingested_at") <= at))))
        shown = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert Counter(map(tuple, shown.drop("valid_from", "valid_to").collect())) == Counter(map(tuple, known.collect()))
    history.unpersist()
