"""Operational reports on the raw layer, the report folder and the extraction audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.dates import parse_iso_date, quarter_start, utc_date
from tallyforge.profile import ReportProfile
from tallyforge.schemas import RAW_COLUMNS

# A report counts as late when it reached the raw layer more than this many days after its date.
LATE_AFTER_DAYS = 30


def late_reports(bronze: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    per_report = (
        bronze.withColumn("_date", parse_iso_date(F.col("as_of")))
        .where(F.col("_date").isNotNull())
        .groupBy("source", "_date")
        .agg(F.min("ingested_at").alias("first_ingested"), F.count(F.lit(1)).alias("rows"))
    )
    lag = F.datediff(utc_date(F.col("first_ingested")), F.col("_date")).cast("int")
    return (
        per_report.select("source", F.col("_date").alias("as_of"), "first_ingested", lag.alias("lag_days"), "rows")
        .where(F.col("lag_days") > late_after_days)
    )


def ingest_batches(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source").cast("bigint").alias("sources"),
        F.min("as_of").alias("min_as_of"),
        F.max("as_of").alias("max_as_of"),
    )


def folder_bronze_reconciliation(listed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each name in the folder or the raw layer: 'both', 'folder_only' or 'bronze_only'."""
    folder = listed.select(F.col("source").alias("_folder")).distinct()
    stored = bronze.groupBy(F.col("source").alias("_bronze")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = folder.join(stored, F.col("_folder") == F.col("_bronze"), "full_outer")
    status = (
        F.when(F.col("_folder").isNotNull() & F.col("_bronze").isNotNull(), F.lit("both"))
        .when(F.col("_folder").isNotNull(), F.lit("folder_only"))
        .otherwise(F.lit("bronze_only"))
    )
    return joined.select(
        F.coalesce("_folder", "_bronze").alias("source"),
        status.alias("status"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def report_coverage_by_quarter(audit: DataFrame) -> DataFrame:
    dated = audit.where(F.col("as_of").isNotNull())
    return dated.groupBy(quarter_start(F.to_date("as_of")).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "OK").alias("ok_files"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def extraction_yield_by_layout(audit: DataFrame) -> DataFrame:
    dated = audit.where(F.col("as_of").isNotNull())
    return dated.groupBy("layout", F.year(F.to_date("as_of")).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("rows") == 0).alias("empty_files"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def unknown_platform_labels(bronze: DataFrame, profile: ReportProfile) -> DataFrame:
    """Raw platform values (NULL included) equal to no profile label."""
    known = F.coalesce(F.col("platform_label").isin(*profile.label_names), F.lit(False))
    return (
        bronze.where(~known)
        .groupBy("platform_label")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source").cast("bigint").alias("sources"))
    )


def row_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct raw rows that two tables hold unequally often, NULL equal to NULL.

    ``difference`` is 'missing' if ``expected`` has more copies and 'extra' if it has fewer;
    ``copies`` says by how many.
    """
    counted = expected.select(*RAW_COLUMNS, F.lit(1).alias("n")).unionByName(found.select(*RAW_COLUMNS, F.lit(-1).alias("n")))
    unequal = counted.groupBy(*RAW_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    difference = F.when(F.col("n") > 0, "missing").otherwise("extra")
    return unequal.select(*RAW_COLUMNS, difference.alias("difference"), F.abs("n").alias("copies"))
