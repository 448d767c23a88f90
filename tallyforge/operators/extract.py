"""Corpus extraction: every listed report's sales table as nine-string rows, plus a per-file audit.

The plan is: list and date the files, pick each file's first qualifying page
(one aggregation), then run the text or grid steps on that page's row. Rows of one
file never leave the row that holds its page, so extraction needs a single shuffle
(the page choice) whatever the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import repair_glyphs
from tallyforge.operators.grid import grid_stages
from tallyforge.operators.pages import chosen_pages
from tallyforge.operators.text_layout import text_stages
from tallyforge.profile import ReportProfile
from tallyforge.schemas import EXTRACTED_ROW, RAW_COLUMNS
from tallyforge.sources.reports import (
    DEFAULT_INBOX,
    list_reports,
    require_dated,
    require_listed,
    with_report_date,
)

ROWS_TYPE = f"array<{EXTRACTED_ROW.simpleString()}>"


def page_rows(chosen: DataFrame, profile: ReportProfile) -> DataFrame:
    """Per chosen page: ``rows`` (extracted rows) and ``bad_width``, plus every step's arrays."""
    is_text = F.col("layout") == F.lit("text")
    staged = text_stages(chosen, "text", profile, active=is_text)
    staged = grid_stages(staged, "first_table", profile, active=~is_text)
    grid_rows = F.transform("grid_rows", lambda r: r.dropFields("width"))
    rows = F.when(is_text, F.col("text_rows")).when(F.col("bad_width"), F.array().cast(ROWS_TYPE)).otherwise(grid_rows)
    return staged.select("*", rows.cast(ROWS_TYPE).alias("rows"))


def explode_rows(df: DataFrame, rows_col: str) -> DataFrame:
    """One row per element of an array of extracted-row structs.

    ``inline_outer`` plus a filter on the always-set ``source`` field, rather than
    ``inline``: the inner generator makes the optimizer copy the whole array
    expression into an inferred ``size(...) > 0`` filter below it, computing it twice.
    """
    return df.select(F.inline_outer(rows_col)).where(F.col("source").isNotNull()).select(*RAW_COLUMNS)


def read_text_pages(pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Rows of text-layout sales pages ``source, text``; a source without a date in its name gives none."""
    dated = with_report_date(pages.select("source", repair_glyphs(F.col("text")).alias("text"))).where("as_of is not null")
    return explode_rows(text_stages(dated, "text", profile), "text_rows")


def read_bad_widths(per_file: DataFrame, profile: ReportProfile) -> DataFrame:
    """Rows of the sales tables that extraction rejects for their width, each table row cut or filled to the usual width.

    Columns beyond it hold notes. What is missing counts as empty cells.
    """
    fit = lambda row: F.slice(F.concat(F.coalesce(row, F.array().cast("array<string>")), F.array_repeat(F.lit(""), profile.grid_width)), 1, profile.grid_width)
    rejected = per_file.where("bad_width").select("source", "as_of", F.transform("first_table", fit).alias("first_table"))
    rows = grid_stages(rejected, "first_table", profile).select(F.transform("grid_rows", lambda r: r.dropFields("width")).cast(ROWS_TYPE).alias("rows"))
    return explode_rows(rows, "rows")


@dataclass(frozen=True)
class Extraction:
    """The result of extracting a report folder."""

    dated: DataFrame  # listed files with as_of
    per_file: DataFrame  # one row per chosen page: source, file_id, as_of, page_no, layout, bad_width, rows

    def rows(self) -> DataFrame:
        """All extracted rows in the raw layer's nine string columns; repeats stay."""
        return explode_rows(self.per_file, "rows")

    def audit(self) -> DataFrame:
        """One row per listed file: ``source, as_of, layout, rows, status``.

        status: 'BAD_NAME' without a valid date; 'BAD_WIDTH' when a grid data row is
        not five cells wide (rows is then 0); 'OK' with rows; '--' otherwise.
        """
        chosen = self.per_file.select(
            "file_id", "layout", "bad_width", F.size("rows").cast("bigint").alias("n")
        )
        joined = self.dated.select("file_id", "source", "as_of").join(chosen, "file_id", "left")
        rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
        status = (
            F.when(F.col("as_of").isNull(), F.lit("BAD_NAME"))
            .when(F.coalesce(F.col("bad_width"), F.lit(False)), F.lit("BAD_WIDTH"))
            .when(rows > 0, F.lit("OK"))
            .otherwise(F.lit("--"))
        )
        return joined.select("source", "as_of", "layout", rows.alias("rows"), status.alias("status"))


def extract_reports(
    files: DataFrame,
    pages: DataFrame,
    profile: ReportProfile,
    inbox: str = DEFAULT_INBOX,
    permissive: bool = False,
    require_files: bool = True,
) -> Extraction:
    """Extract the sales table of every report listed in ``files``.

    Strict mode (the default) fails when a listed name has no yymmdd date, before any
    page is read; permissive mode reports such files as 'BAD_NAME' in the audit.
    An empty listing fails unless ``require_files`` is false (stream batches).
    """
    listed = list_reports(files, inbox)
    if require_files:
        require_listed(listed, inbox)
    dated = with_report_date(listed)
    if not permissive:
        require_dated(dated)
    chosen = chosen_pages(dated, pages, profile)
    per_file = page_rows(chosen, profile)
    return Extraction(dated=dated, per_file=per_file)
