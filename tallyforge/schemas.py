"""Explicit schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# The nine strings of an extracted row, in the raw layer's column order.
RAW_COLUMNS = (
    "raw_title",
    "global_figure",
    "japan_figure",
    "outside_japan_figure",
    "ltd_global_figure",
    "platform_label",
    "fiscal_year_label",
    "as_of",
    "source",
)
FIGURE_COLUMNS = RAW_COLUMNS[1:5]
RAW_KEY = ("raw_title", "source", "as_of")

EXTRACTED_ROW = StructType(_strings(*RAW_COLUMNS))
BRONZE = StructType(_strings(*RAW_COLUMNS) + [StructField("ingested_at", TimestampType())])

SILVER_COLUMNS = (
    "game_title",
    "platform_name",
    "fiscal_year",
    "snapshot_date",
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "ltd_global_sales",
    "source",
)
SILVER = StructType(
    _strings("game_title", "platform_name", "fiscal_year")
    + [StructField("snapshot_date", DateType())]
    + [StructField(c, LongType()) for c in ("global_sales", "japan_sales", "outside_japan_sales", "ltd_global_sales")]
    + _strings("source")
)

DIM_GAME = StructType(_strings("game_id", "title"))
DIM_PLATFORM = StructType(_strings("platform_id", "name"))
FCT_COLUMNS = (
    "sale_id",
    "game_id",
    "platform_id",
    "snapshot_date",
    "fiscal_year",
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "ltd_global_sales",
    "source",
)
FCT_SALES = StructType(
    _strings("sale_id", "game_id", "platform_id")
    + [StructField("snapshot_date", DateType())]
    + _strings("fiscal_year")
    + [StructField(c, LongType()) for c in ("global_sales", "japan_sales", "outside_japan_sales", "ltd_global_sales")]
    + _strings("source")
)

PLATFORM_LABELS = StructType(
    [
        StructField("label_id", LongType()),
        StructField("label", StringType()),
        StructField("match_rank", IntegerType()),
        StructField("opens_section", BooleanType()),
        StructField("is_default", BooleanType()),
    ]
)
REPORT_HEADINGS = StructType([StructField("heading_id", LongType()), StructField("heading", StringType())])
REPORT_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("byte_length", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)
TABLE = ArrayType(ArrayType(StringType()))
REPORT_PAGES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("page_no", IntegerType()),
        StructField("text", StringType()),
        StructField("tables", ArrayType(TABLE)),
    ]
)
REPORT_DOCUMENTS = StructType(
    [
        StructField("document_id", LongType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)
LANDED = StructType(_strings(*RAW_COLUMNS))

EXTRACTION_AUDIT = StructType(
    _strings("source", "as_of", "layout")
    + [StructField("rows", LongType())]
    + _strings("status")
)

STREAM_AUDIT = StructType([StructField("batch_id", LongType()), StructField("ingested_at", TimestampType()), *EXTRACTION_AUDIT])

# Schemas of the tables a catalog folder holds, by table name.
CATALOG = {
    "platform_labels": PLATFORM_LABELS,
    "report_headings": REPORT_HEADINGS,
    "report_files": REPORT_FILES,
    "report_pages": REPORT_PAGES,
    "report_documents": REPORT_DOCUMENTS,
    "bronze_rows": BRONZE,
    "landed_rows": LANDED,
}
