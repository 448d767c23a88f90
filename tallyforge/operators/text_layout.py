"""Text-layout extraction: data rows read from the page text of older reports.

Older reports print the sales table as text lines ``Title global japan outside ltd``
under platform lines, with a numbers-only (or unrelated) detected table. Each
stripped line is tried as a data line first (at least five tokens, the last four
figures) and as a platform line only when that fails. The platform carries down
from the last platform line (the profile default before any); the page's first
fiscal-year token applies to every row. Wrapped titles are not rejoined.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.figures import is_figure
from tallyforge.functions.text import split_ws, text_lines
from tallyforge.functions.titles import fiscal_year_token
from tallyforge.operators.arrays import bind, carry_forward
from tallyforge.profile import ReportProfile


def parse_line(line: Column, profile: ReportProfile) -> Column:
    """``struct<line, is_data, title, global, japan, outside, ltd, platform>`` of one stripped line."""
    tokens = split_ws(line)
    n = F.size(tokens)
    figures = F.slice(tokens, F.greatest(n - 3, F.lit(1)), 4)
    is_data = (n >= 5) & F.forall(figures, is_figure)

    def field(c: Column) -> Column:
        return F.when(is_data, c)

    return F.struct(
        line.alias("line"),
        is_data.alias("is_data"),
        field(F.array_join(F.slice(tokens, 1, F.greatest(n - 4, F.lit(0))), " ")).alias("title"),
        field(F.get(tokens, n - 4)).alias("global"),
        field(F.get(tokens, n - 3)).alias("japan"),
        field(F.get(tokens, n - 2)).alias("outside"),
        field(F.get(tokens, n - 1)).alias("ltd"),
        F.when(~is_data, profile.line_platform(line)).alias("platform"),
    )


def text_rows(parsed: Column, page_fy: Column, as_of: Column, source: Column, profile: ReportProfile) -> Column:
    """Data rows of parsed lines with the carried platform and the page's fiscal year."""
    platforms = carry_forward(F.transform(parsed, lambda p: p["platform"]))
    state = F.arrays_zip(parsed.alias("line"), platforms.alias("platform"))

    def build(bound: Column) -> Column:
        rows = F.transform(
            F.filter(bound["state"], lambda z: z["line"]["is_data"]),
            lambda z: F.struct(
                z["line"]["title"].alias("raw_title"),
                z["line"]["global"].alias("global_figure"),
                z["line"]["japan"].alias("japan_figure"),
                z["line"]["outside"].alias("outside_japan_figure"),
                z["line"]["ltd"].alias("ltd_global_figure"),
                F.coalesce(z["platform"], F.lit(profile.default_label)).alias("platform_label"),
                bound["fy"].alias("fiscal_year_label"),
                bound["as_of"].alias("as_of"),
                bound["source"].alias("source"),
            ),
        )
        return rows

    fy = F.coalesce(page_fy, F.lit("-"))
    return bind(F.struct(state.alias("state"), fy.alias("fy"), as_of.alias("as_of"), source.alias("source")), build)


@lru_cache(maxsize=32)
def _text_columns(profile: ReportProfile, text_col: str) -> tuple[Column, Column, Column]:
    """The step expressions over fixed column names, built once per profile."""
    return (
        text_lines(F.col(text_col)),
        F.transform("text_lines", lambda line: parse_line(line, profile)),
        text_rows(F.col("parsed_lines"), fiscal_year_token(F.col(text_col)), F.col("as_of"), F.col("source"), profile),
    )


def text_stages(df: DataFrame, text_col: str, profile: ReportProfile, active: Column | None = None) -> DataFrame:
    """Adds ``text_lines``, ``parsed_lines`` and ``text_rows`` to pages holding repaired ``text_col``.

    ``text_rows`` is ``array<struct<nine strings>>``. Rows where ``active`` is false get NULL.
    """
    lines, parsed, rows = _text_columns(profile, text_col)
    out = df.select("*", (F.when(active, lines) if active is not None else lines).alias("text_lines"))
    out = out.select("*", parsed.alias("parsed_lines"))
    return out.select("*", rows.alias("text_rows"))
