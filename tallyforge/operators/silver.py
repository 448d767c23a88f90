"""The cleaned (silver) layer: valid titles only, normalised titles and years, typed dates and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.dates import key_date_text, parse_iso_date
from tallyforge.functions.figures import figure_units
from tallyforge.functions.titles import normalize_fiscal_year, normalize_title
from tallyforge.schemas import BRONZE

SILVER_TABLE = "silver"


def valid_title(raw_title: Column) -> Column:
    """Titles the cleaned layer keeps: not NULL, '' or '-' (tested before any cleaning)."""
    return raw_title.isNotNull() & ~raw_title.isin("", "-")


def to_silver(bronze: DataFrame, *more: str) -> DataFrame:
    """Silver rows of raw rows; repeats stay and ``ingested_at`` is dropped, unless it is among the columns ``more``."""
    return bronze.where(valid_title(F.col("raw_title"))).select(
        normalize_title(F.col("raw_title")).alias("game_title"),
        F.col("platform_label").alias("platform_name"),
        normalize_fiscal_year(F.col("fiscal_year_label")).alias("fiscal_year"),
        parse_iso_date(F.col("as_of")).alias("snapshot_date"),
        figure_units(F.col("global_figure")).alias("global_sales"),
        figure_units(F.col("japan_figure")).alias("japan_sales"),
        figure_units(F.col("outside_japan_figure")).alias("outside_japan_sales"),
        figure_units(F.col("ltd_global_figure")).alias("ltd_global_sales"),
        F.col("source"),
        *more,
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Raw rows silver drops, with the reason: 'null_title', 'empty_title' or 'dash_title'."""
    reason = (
        F.when(F.col("raw_title").isNull(), F.lit("null_title"))
        .when(F.col("raw_title") == F.lit(""), F.lit("empty_title"))
        .when(F.col("raw_title") == F.lit("-"), F.lit("dash_title"))
    )
    return bronze.select(*BRONZE.fieldNames(), reason.alias("reason")).where(F.col("reason").isNotNull())


def title_normalization(bronze: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw title with its cleaned form."""
    titles = bronze.select("raw_title").where(F.col("raw_title").isNotNull()).distinct()
    return titles.select("raw_title", normalize_title(F.col("raw_title")).alias("title"))


def figure_units_table(bronze: DataFrame) -> DataFrame:
    """Each distinct printed figure of the four figure columns (NULL included) with its units."""
    figures = bronze.select(
        F.explode(
            F.array("global_figure", "japan_figure", "outside_japan_figure", "ltd_global_figure")
        ).alias("figure")
    ).distinct()
    return figures.select("figure", figure_units(F.col("figure")).alias("units"))


def fiscal_year_normalization(bronze: DataFrame) -> DataFrame:
    labels = bronze.select(F.col("fiscal_year_label").alias("raw_fiscal_year")).distinct()
    return labels.select("raw_fiscal_year", normalize_fiscal_year(F.col("raw_fiscal_year")).alias("fiscal_year"))


def snapshot_date_parse(bronze: DataFrame) -> DataFrame:
    dates = bronze.select("as_of").distinct()
    parsed = parse_iso_date(F.col("as_of"))
    return dates.select("as_of", parsed.alias("snapshot_date"), key_date_text(parsed).alias("snapshot_text"))


def title_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Printed spellings that fold into a cleaned title reached by at least two spellings."""
    kept = bronze.where(valid_title(F.col("raw_title")))
    per_raw = kept.groupBy("raw_title").agg(F.count(F.lit(1)).alias("rows")).select(
        normalize_title(F.col("raw_title")).alias("game_title"), "raw_title", "rows"
    )
    variants = per_raw.groupBy("game_title").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per_raw.join(variants, "game_title").select("game_title", "raw_title", "rows", "variants")

