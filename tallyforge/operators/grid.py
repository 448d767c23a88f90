"""Grid-layout extraction: repair a detected table into data rows with platform and fiscal year.

Steps, all on the table of one page held in one row:

1. ``cell_lines``: split multi-line cells at ``\\n`` into single-line rows aligned from
   the top (a NULL cell is ''), strip every piece and drop rows that are all ''.
2. ``merge_continuations``: fold wrapped titles and split header cells into the row
   above. A row (not the first) continues the row above when its first cell is a
   placeholder ('' or '-') and at most two of its cells are not, or when its first
   cell is real and all others are placeholders.
3. ``fill_placeholders``: '' becomes '-'.
4. ``section_rows``: carry the platform and fiscal year down from section rows and
   keep data rows only.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import strip_ws
from tallyforge.functions.titles import leading_fiscal_year
from tallyforge.operators.arrays import bind, carry_forward, empty_array
from tallyforge.profile import ReportProfile


def _placeholder(c: Column) -> Column:
    return (c == F.lit("")) | (c == F.lit("-"))


def cell_parts(table: Column) -> Column:
    """Each cell split at every line break, empty pieces kept: ``array<array<array<string>>>``."""
    return F.transform(
        F.filter(table, lambda row: row.isNotNull()),
        lambda row: F.transform(row, lambda c: F.split(F.coalesce(c, F.lit("")), "\n", -1)),
    )


def cell_lines(parts: Column) -> Column:
    """Single-line rows of a table from :func:`cell_parts`, blank rows dropped."""

    def row_lines(cells: Column) -> Column:
        depth = F.coalesce(F.array_max(F.transform(cells, lambda p: F.size(p))), F.lit(0))
        steps = F.when(depth > 0, F.sequence(F.lit(0), depth - 1)).otherwise(empty_array("int"))
        return F.transform(
            steps,
            lambda i: F.transform(cells, lambda p: strip_ws(F.coalesce(F.get(p, i), F.lit("")))),
        )

    lines = F.flatten(F.transform(parts, row_lines))
    return F.filter(lines, lambda row: F.exists(row, lambda c: c != F.lit("")))


def _continues(row: Column, i: Column) -> Column:
    first_is_placeholder = _placeholder(F.get(row, 0))
    real_cells = F.size(F.filter(row, lambda c: ~_placeholder(c)))
    others_placeholders = F.forall(F.slice(row, 2, F.greatest(F.size(row) - 1, F.lit(0))), _placeholder)
    return (i > 0) & (
        (first_is_placeholder & (real_cells <= 2)) | (~first_is_placeholder & others_placeholders)
    )


def head_positions(lines: Column) -> Column:
    """Indexes of the rows that start an output row."""
    return F.filter(
        F.transform(lines, lambda row, i: F.when(_continues(row, i), F.lit(-1)).otherwise(i)),
        lambda x: x >= 0,
    )


def _merge(acc: Column, row: Column) -> Column:
    width = F.least(F.size(acc), F.size(row))
    return F.zip_with(
        F.slice(acc, 1, width),
        F.slice(row, 1, width),
        lambda a, b: F.when(_placeholder(b), a).otherwise(
            strip_ws(F.concat(a, F.when(_placeholder(a), F.lit("")).otherwise(F.lit(" ")), b))
        ),
    )


def merge_continuations(lines: Column) -> Column:
    """Output rows: each head row with its continuation rows folded in, cell by cell."""

    def fold(bound: Column) -> Column:
        rows, heads = bound["rows"], bound["heads"]
        ends = F.slice(F.concat(F.slice(heads, 2, F.size(heads)), F.array(F.size(rows))), 1, F.size(heads))
        return F.zip_with(
            heads,
            ends,
            lambda head, end: F.aggregate(F.slice(rows, head + 2, end - head - 1), F.get(rows, head), _merge),
        )

    return bind(F.struct(lines.alias("rows"), head_positions(lines).alias("heads")), fold)


def fill_placeholders(rows: Column) -> Column:
    return F.transform(rows, lambda row: F.transform(row, lambda c: F.when(c == F.lit(""), F.lit("-")).otherwise(c)))


def section_rows(cells: Column, as_of: Column, source: Column, profile: ReportProfile) -> Column:
    """Data rows with the platform and fiscal year in force: ``array<struct<nine strings, width int>>``.

    State starts as platform '-' and year '-'. A row whose first cell opens a section
    sets the platform, and the year to the fiscal-year token of its second cell unless
    that is '-'. A row with '-' first and a second cell starting with 'FY' sets the
    year, and the default platform when no platform is set yet. Each row gets the
    state after its own update; the first row, section rows and rows whose first cell
    is '-' are then dropped.
    """

    def is_section(r: Column) -> Column:
        return profile.is_section_label(F.get(r, 0))

    def fy_row(r: Column) -> Column:
        return ~is_section(r) & (F.get(r, 0) == F.lit("-")) & F.coalesce(F.get(r, 1).startswith("FY"), F.lit(False))

    def year_set(r: Column) -> Column:
        second = F.get(r, 1)
        return F.when(
            is_section(r), F.when(second.isNotNull() & (second != F.lit("-")), leading_fiscal_year(second))
        ).when(fy_row(r), leading_fiscal_year(second))

    default = F.lit(profile.default_label)
    sections = carry_forward(F.transform(cells, lambda r: F.when(is_section(r), F.get(r, 0))))
    defaults = carry_forward(F.transform(cells, lambda r: F.when(fy_row(r), default)))
    years = carry_forward(F.transform(cells, year_set))
    state = F.arrays_zip(
        cells.alias("cells"), sections.alias("section"), defaults.alias("fallback"), years.alias("year")
    )

    def build(bound: Column) -> Column:
        tagged = F.transform(
            bound["state"],
            lambda z, i: F.struct(
                i.alias("i"),
                F.get(z["cells"], 0).alias("raw_title"),
                F.get(z["cells"], 1).alias("global_figure"),
                F.get(z["cells"], 2).alias("japan_figure"),
                F.get(z["cells"], 3).alias("outside_japan_figure"),
                F.get(z["cells"], 4).alias("ltd_global_figure"),
                F.coalesce(z["section"], z["fallback"], F.lit("-")).alias("platform_label"),
                F.coalesce(z["year"], F.lit("-")).alias("fiscal_year_label"),
                bound["as_of"].alias("as_of"),
                bound["source"].alias("source"),
                F.size(z["cells"]).alias("width"),
            ),
        )
        kept = F.filter(
            tagged,
            lambda t: (t["i"] > 0) & (t["raw_title"] != F.lit("-")) & ~profile.is_section_label(t["raw_title"]),
        )
        return F.transform(kept, lambda t: t.dropFields("i"))

    return bind(F.struct(state.alias("state"), as_of.alias("as_of"), source.alias("source")), build)


@lru_cache(maxsize=32)
def _grid_columns(profile: ReportProfile, table_col: str) -> tuple[Column, Column, Column, Column, Column]:
    """The step expressions over fixed column names, built once per profile.

    Building these nested lambda expressions costs seconds of driver time, so they
    are reused by every plan that extracts with the same profile.
    """
    return (
        cell_lines(cell_parts(F.col(table_col))),
        merge_continuations(F.col("lines")),
        fill_placeholders(F.col("merged")),
        section_rows(F.col("cells"), F.col("as_of"), F.col("source"), profile),
        F.coalesce(F.exists("grid_rows", lambda r: r["width"] != F.lit(profile.grid_width)), F.lit(False)),
    )


def grid_stages(df: DataFrame, table_col: str, profile: ReportProfile, active: Column | None = None) -> DataFrame:
    """Adds the array columns of every grid step to pages holding ``table_col``.

    ``lines`` (after step 1), ``merged`` (step 2), ``cells`` (step 3), ``grid_rows``
    (step 4, with each row's width) and ``bad_width`` (a data row not ``grid_width`` wide).
    Rows where ``active`` is false get NULL arrays and cost nothing.
    """
    lines, merged, cells, rows, bad_width = _grid_columns(profile, table_col)
    out = df.select("*", (F.when(active, lines) if active is not None else lines).alias("lines"))
    out = out.select("*", merged.alias("merged"))
    out = out.select("*", cells.alias("cells"))
    out = out.select("*", rows.alias("grid_rows"))
    return out.select("*", bad_width.alias("bad_width"))


def positioned(df: DataFrame, array_col: str, keys: list[str], pos_name: str, value_name: str) -> DataFrame:
    """One row per array element with its 1-based position."""
    return df.select(*keys, F.posexplode(array_col).alias("_pos", value_name)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(pos_name), value_name
    )

