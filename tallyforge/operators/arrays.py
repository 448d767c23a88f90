"""Array helpers for ordered, per-document state carried inside one row.

A report's sales table (or text) arrives as one value of one row, so ordered logic
such as "the last platform line above this line" runs as array functions inside the
JVM, with no shuffle. The helpers keep that work linear in the array length.

Rule for every lambda here: it reads only its own arguments and literals. An outer
column used inside a lambda is first bound to a lambda argument with :func:`bind` or
zipped in with ``arrays_zip``; otherwise the optimizer may inline the column's whole
expression into the lambda and evaluate it once per element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda argument."""
    return F.get(F.transform(F.array(value), body), 0)


def event_positions(values: Column) -> Column:
    """``array<struct<pos int, v>>`` of the non-NULL elements, in order."""
    return F.filter(
        F.transform(values, lambda v, i: F.struct(i.alias("pos"), v.alias("v"))),
        lambda e: e["v"].isNotNull(),
    )


def carry_forward(values: Column, element_type: str = "string") -> Column:
    """For each element, the last non-NULL value at or before it (NULL before the first).

    Each value is repeated up to the next non-NULL value, so the result is built in one pass.
    """

    def fill(pair: Column) -> Column:
        events, n = pair["events"], pair["n"]
        starts = F.transform(events, lambda e: e["pos"])
        ends = F.slice(F.concat(F.slice(starts, 2, n), F.array(n)), 1, F.size(events))
        lead = F.array_repeat(typed_null(element_type), F.coalesce(F.get(events, 0)["pos"], n))
        segments = F.zip_with(events, ends, lambda e, end: F.array_repeat(e["v"], end - e["pos"]))
        return F.concat(lead, F.flatten(segments))

    return bind(F.struct(event_positions(values).alias("events"), F.size(values).alias("n")), fill)
