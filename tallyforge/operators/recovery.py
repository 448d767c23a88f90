"""What extraction loses by rule: rows on later pages of a report, and first halves of titles that wrap over two lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import repair_glyphs
from tallyforge.functions.titles import normalize_title
from tallyforge.operators.arrays import bind
from tallyforge.operators.extract import page_rows
from tallyforge.operators.pages import layout_of
from tallyforge.profile import ReportProfile
from tallyforge.schemas import RAW_COLUMNS


def _sales_pages(pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """``file_id, found``: the qualifying pages of each file that has several, in order."""
    repaired = pages.where(F.size("tables") > 0).select(
        "file_id", "page_no", repair_glyphs(F.col("text")).alias("text"), F.get("tables", F.lit(0)).alias("first_table")
    )
    layout = layout_of(F.col("first_table"), profile.text_layout_max_cells)
    page = F.when(
        profile.heading_id(F.col("text")).isNotNull(), F.struct("page_no", layout.alias("layout"), "text", "first_table")
    )
    return repaired.groupBy("file_id").agg(F.sort_array(F.collect_list(page)).alias("found")).where(F.size("found") > 1)


def _joined_text(found: Column) -> Column:
    return F.array_join(F.transform(F.filter(found, lambda p: p["layout"] == "text"), lambda p: p["text"]), "\n")


def _joined_grid(found: Column) -> Column:
    """The first tables of all grid pages as one; only the first of them keeps its header."""
    grids = F.filter(found, lambda p: (p["layout"] == "grid") & (F.size(p["first_table"]) > 0))
    return F.flatten(
        F.transform(grids, lambda p, i: F.slice(p["first_table"], F.when(i == 0, 1).otherwise(2), F.size(p["first_table"])))
    )


def lost_rows(dated: DataFrame, pages: DataFrame, profile: ReportProfile) -> DataFrame:
    """Rows that all qualifying pages of a report, read as one, have beyond its first qualifying page.

    A table that goes on over a page break needs the platform, the year and the title before
    the break, so the sales pages of one report are read in one row.
    """
    files = dated.where("as_of is not null").select("file_id", "source", "as_of")
    found = F.col("found")
    first = F.get(found, F.lit(0))

    def reading(copies: int, layout: Column, text: Column, table: Column) -> Column:
        return F.struct(
            F.lit(copies).alias("copies"), layout.alias("layout"), text.alias("text"), table.alias("first_table")
        )

    readings = F.array(
        reading(-1, first["layout"], first["text"], first["first_table"]),
        reading(1, F.lit("text"), _joined_text(found), F.lit(None).cast("array<array<string>>")),
        reading(1, F.lit("grid"), F.lit(""), _joined_grid(found)),
    )
    read = files.join(_sales_pages(pages, profile), "file_id").select("source", "as_of", F.inline_outer(readings))
    rows = page_rows(read, profile).select("copies", F.inline_outer("rows")).where("source is not null")
    surplus = rows.groupBy(*RAW_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return surplus.select(*RAW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def _titles_with_line_before(parsed: Column) -> Column:
    """For each data line, in order, its title after the line before it, if that is neither a data line nor a platform line."""

    def full_title(pair: Column) -> Column:
        line, before = pair["line"], pair["before"]
        loose = before.isNotNull() & ~before["is_data"] & before["platform"].isNull()
        return F.when(loose, F.concat_ws(" ", before["line"], line["title"]))

    def titles(lines: Column) -> Column:
        shifted = F.concat(F.array(F.lit(None)), lines)
        pairs = F.filter(F.arrays_zip(lines.alias("line"), shifted.alias("before")), lambda p: p["line"]["is_data"])
        return F.transform(pairs, full_title)

    return bind(parsed, titles)


def wrapped_titles(per_file: DataFrame, known_titles: DataFrame) -> DataFrame:
    """Rows of text-layout reports whose title began on the line before, with the ``full_title``.

    The two lines count as one title if the cleaned layer knows it: ``known_titles`` has its ``game_title``s.
    """
    text = per_file.where("layout = 'text'").select("text_rows", _titles_with_line_before(F.col("parsed_lines")).alias("full_titles"))
    rows = text.select(F.inline_outer(F.arrays_zip("text_rows", "full_titles"))).where("full_titles is not null")
    rows = rows.select("text_rows.*", F.col("full_titles").alias("full_title"), normalize_title(F.col("full_titles")).alias("game_title"))
    return rows.join(known_titles.select("game_title").distinct(), "game_title", "left_semi").select(*RAW_COLUMNS, "full_title")
