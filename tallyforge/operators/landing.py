"""Landing every table of the reports in the raw layer, whatever its header.

A landed row keeps its table's header, so rows of differently headed tables stay apart
in one raw table: a header is part of a row's key. All values are strings as printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType

from tallyforge.operators.bronze import run_time
from tallyforge.sources.layers import LayerStore

LANDED_TABLES = "report_tables"
LANDED_TABLE_ROW = StructType(
    [
        StructField("source", StringType()),
        StructField("as_of", StringType()),
        StructField("page_no", IntegerType()),
        StructField("table_no", IntegerType()),
        StructField("row_no", IntegerType()),
        StructField("header", ArrayType(StringType())),
        StructField("item", StringType()),
        StructField("cells", ArrayType(StringType())),
        StructField("ingested_at", TimestampType()),
    ]
)
KEY = ("header", "item", "source", "as_of")


def table_rows(dated: DataFrame, pages: DataFrame) -> DataFrame:
    """All rows below the header of every table in the dated reports, as they stand."""
    files = dated.where("as_of is not null").select("file_id", "source", "as_of")
    tables = pages.select("file_id", "page_no", F.posexplode("tables").alias("table_at", "table"))
    rows = tables.where(F.size("table") > 1).select(
        "file_id",
        "page_no",
        (F.col("table_at") + 1).alias("table_no"),
        F.get("table", F.lit(0)).alias("header"),
        F.posexplode("table").alias("row_at", "cells"),
    )
    return rows.where("row_at > 0").join(files, "file_id").select(
        "source",
        "as_of",
        "page_no",
        "table_no",
        (F.col("row_at") + 1).alias("row_no"),
        "header",
        F.get("cells", F.lit(0)).alias("item"),
        "cells",
    )


def land_tables(store: LayerStore, rows: DataFrame) -> int:
    """Append the rows whose header, first cell, source and date are not stored yet; returns their number."""
    stored = store.read(LANDED_TABLES, LANDED_TABLE_ROW).select(*[F.col(c).alias(f"stored_{c}") for c in KEY]).distinct()
    unseen = rows.join(stored, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in KEY], "left_anti")
    return store.append(LANDED_TABLES, unseen.withColumn("ingested_at", F.lit(run_time()).cast("timestamp")))


def landed_cells(store: LayerStore) -> DataFrame:
    """Every cell of the landed rows with its place, its column's name and its row's first cell."""
    cells = store.read(LANDED_TABLES, LANDED_TABLE_ROW).select("*", F.posexplode("cells").alias("at", "value"))
    return cells.select(
        "source",
        "as_of",
        "page_no",
        "table_no",
        "row_no",
        (F.col("at") + 1).alias("column_no"),
        F.get("header", F.col("at")).alias("column_name"),
        "item",
        "value",
    )
