"""The report folder as a file catalog: which files a run reads, their dates and why others are skipped.

A catalog row describes one file (``file_id, path, byte_length, modified_at``), as a
folder listing or Spark's ``binaryFile`` source yields it. A run reads the direct
children of the inbox folder whose name ends in ``.pdf`` (case-sensitive), including
empty files and names starting with ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.dates import report_date_from_name

# The inbox folder that the report catalog describes.
DEFAULT_INBOX = "/data/reports/inbox"


class EmptyInboxError(FileNotFoundError):
    """Raised when a run finds no report file to read."""


def _prefix(inbox: str) -> str:
    return inbox.rstrip("/") + "/"


def _name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def list_reports(files: DataFrame, inbox: str = DEFAULT_INBOX) -> DataFrame:
    """Files a run reads: ``file_id, source, path, byte_length, modified_at``.

    ``source`` is the file name exactly as in the path, never URL-encoded.
    """
    prefix = _prefix(inbox)
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    listed = F.col("path").startswith(F.lit(prefix)) & ~rest.contains("/") & rest.endswith(".pdf")
    return files.where(listed).select(
        "file_id", rest.alias("source"), "path", "byte_length", "modified_at"
    )


def require_listed(listed: DataFrame, inbox: str = DEFAULT_INBOX) -> DataFrame:
    """Fail, as a run does, when the folder lists no report file."""
    if listed.isEmpty():
        raise EmptyInboxError(f"no report file found in {inbox}")
    return listed


def with_report_date(listed: DataFrame) -> DataFrame:
    """Adds ``as_of``: the ISO date in the first six name characters (yymmdd), NULL if none."""
    return listed.withColumn("as_of", report_date_from_name(F.col("source")))


class UndatableReportError(ValueError):
    """Raised in strict mode when a listed file name carries no valid yymmdd date."""


def require_dated(dated: DataFrame) -> None:
    """Strict mode: one undatable name stops the run before any file is read."""
    bad = dated.where(F.col("as_of").isNull()).select("source").limit(5).collect()
    if bad:
        names = ", ".join(r.source for r in bad)
        raise UndatableReportError(f"report names without a yymmdd date: {names}")


def newest_report(listed: DataFrame) -> DataFrame:
    """The listed file whose name is greatest in code-point order (file times play no part)."""
    return listed.select("source", "path").orderBy(F.col("source").desc()).limit(1)


def folder_hygiene(files: DataFrame, inbox: str = DEFAULT_INBOX) -> DataFrame:
    """Files a run skips, cannot date, or reads though empty: ``file_id, name, reason``.

    The first reason that applies wins: 'subfolder', 'not_pdf', 'bad_date', 'empty'.
    """
    prefix = _prefix(inbox)
    name = _name(F.col("path"))
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    direct = F.col("path").startswith(F.lit(prefix)) & ~rest.contains("/")
    reason = (
        F.when(~direct, F.lit("subfolder"))
        .when(~name.endswith(".pdf"), F.lit("not_pdf"))
        .when(report_date_from_name(name).isNull(), F.lit("bad_date"))
        .when(F.col("byte_length") == 0, F.lit("empty"))
    )
    return (
        files.select("file_id", name.alias("name"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
