"""Page-level operators: text repair, the sales-table page test and the choice of one page per report.

A page qualifies when its repaired text contains a profile heading (case ignored)
and at least one table was detected on it. Each report uses only its first
qualifying page and only that page's first table; later pages are ignored even when
the table continues there.

The choice of a page per file is an aggregation (``min_by``), not a window: partial
aggregation keeps at most one candidate per file and map task before the shuffle,
so a file with very many pages cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import repair_glyphs
from tallyforge.functions.titles import fiscal_year_token
from tallyforge.profile import ReportProfile


def repaired_pages(pages: DataFrame) -> DataFrame:
    """``file_id, page_no, text`` with the text repaired (NULL read as '')."""
    return pages.select("file_id", "page_no", repair_glyphs(F.col("text")).alias("text"))


def page_facts(pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Per page: repaired text, heading id, table count and the first table."""
    text = repair_glyphs(F.col("text"))
    return pages.select(
        "file_id",
        "page_no",
        text.alias("text"),
        F.coalesce(F.size("tables"), F.lit(0)).alias("table_count"),
        F.get(F.col("tables"), 0).alias("first_table"),
    ).withColumn("heading_id", profile.heading_id(F.col("text")))


def qualifying_pages(pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Pages carrying the sales table: ``file_id, page_no, heading_id`` (+ text, first_table)."""
    facts = page_facts(pages, profile)
    return facts.where(F.col("heading_id").isNotNull() & (F.col("table_count") > 0))


def layout_of(first_table: F.Column, max_text_cells: int = 4) -> F.Column:
    """'text' when the first table has a first row of fewer than five cells, else 'grid'."""
    first_row_cells = F.size(F.get(first_table, 0))
    return F.when(
        F.coalesce(F.size(first_table), F.lit(0)) > 0,
        F.when(F.coalesce(first_row_cells, F.lit(0)) <= max_text_cells, F.lit("text")).otherwise(F.lit("grid")),
    ).otherwise(F.lit("grid"))


def chosen_pages(dated_files: DataFrame, pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """The first qualifying page of each dated, listed file.

    Columns: ``source, file_id, as_of, page_no, text, first_table, first_table_rows, layout``.
    Files without a valid date or without a qualifying page have no row.

    One pass over the pages: each page with a table is repaired once, and only a qualifying page
    carries its text and first table into ``min_by``; other pages contribute NULLs.
    Partial aggregation keeps at most one candidate per file and map task, so neither
    a file with very many pages nor the page text itself is shuffled in bulk. The
    heading test is an aggregate argument rather than a filter, so the optimizer
    cannot copy the repair expression into several pushed-down predicates.
    """
    repaired = pages.where(F.size("tables") > 0).select(
        "file_id",
        "page_no",
        repair_glyphs(F.col("text")).alias("text"),
        F.get(F.col("tables"), 0).alias("first_table"),
    )
    qualifies = profile.heading_id(F.col("text")).isNotNull()
    candidates = repaired.select(
        "file_id",
        F.when(qualifies, F.col("page_no")).alias("_order"),
        F.when(qualifies, F.struct("page_no", "text", "first_table")).alias("_page"),
    )
    first = (
        candidates.groupBy("file_id")
        .agg(F.min_by("_page", "_order").alias("p"))
        .where(F.col("p").isNotNull())
    )
    files = dated_files.where(F.col("as_of").isNotNull()).select("file_id", "source", "as_of")
    first_table = F.col("p.first_table")
    return files.join(first, "file_id").select(
        "source",
        "file_id",
        "as_of",
        F.col("p.page_no").alias("page_no"),
        F.col("p.text").alias("text"),
        first_table.alias("first_table"),
        F.coalesce(F.size(first_table), F.lit(0)).alias("first_table_rows"),
        layout_of(first_table, profile.text_layout_max_cells).alias("layout"),
    )


def page_fiscal_years(pages: DataFrame) -> DataFrame:
    """The first fiscal-year token of every page's repaired text: ``file_id, page_no, fy``."""
    return pages.select("file_id", "page_no", fiscal_year_token(repair_glyphs(F.col("text"))).alias("fy"))


def page_inventory(listed: DataFrame, dated_chosen: DataFrame, pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Per listed file: pages, pages with tables, heading pages and the chosen page."""
    facts = page_facts(pages, profile)
    counts = facts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("table_count") > 0).alias("table_pages"),
        F.count_if(F.col("heading_id").isNotNull()).alias("heading_pages"),
    )
    chosen = dated_chosen.select("file_id", F.col("page_no").alias("chosen_page"))
    return (
        listed.select("file_id", "source")
        .join(counts, "file_id", "left")
        .join(chosen, "file_id", "left")
        .select(
            "source",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pages", "table_pages", "heading_pages")],
            "chosen_page",
        )
    )


def truncated_tables(dated_chosen: DataFrame, pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Chosen pages followed by further qualifying pages of the same file."""
    later = qualifying_pages(pages, profile).select("file_id", F.col("page_no").alias("later_page"))
    chosen = dated_chosen.select("source", "file_id", F.col("page_no").alias("chosen_page"))
    return (
        chosen.join(later, "file_id")
        .where(F.col("later_page") > F.col("chosen_page"))
        .groupBy("source", "chosen_page")
        .agg(F.count(F.lit(1)).alias("later_pages"), F.min("later_page").alias("next_page"))
    )
