"""Decoding report documents into ordered pages.

A document is a UTF-8 JSON object whose ``pages`` lists its pages in order, as table
detection tools hand them over::

    {"pages": [{"text": str | null, "tables": [[[cell, ...], ...], ...]}, ...]}

Either field of a page may be missing. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DOCUMENT = (
    "document array<struct<pages: array<struct<text: string, tables: array<array<array<string>>>>>>>,"
    " complete boolean, malformed string"
)


def decode_documents(documents: DataFrame) -> DataFrame:
    """Pages of every document: ``file_id, path, page_no, text, tables, error``.

    ``documents`` holds ``path, content`` and, if known, ``file_id``, for example from
    Spark's ``binaryFile`` source. Pages are numbered from 1. A document that is not one
    whole JSON object with a list of pages, such as an empty or cut one, gives a single
    row without a page, whose ``error`` says so. A readable document without pages gives
    no row.
    """
    file_id = F.col("file_id") if "file_id" in documents.columns else F.lit(None)
    # What follows the object is only noticed inside a larger one.
    content = F.when(F.expr("is_valid_utf8(cast(content as string))"), F.col("content").cast("string"))
    whole = F.concat(F.lit('{"document":['), content, F.lit('],"complete":true}'))
    parsed = F.from_json(whole, _DOCUMENT, {"columnNameOfCorruptRecord": "malformed"})
    docs = documents.select(file_id.cast("bigint").alias("file_id"), "path", parsed.alias("read"))
    one = F.col("read.malformed").isNull() & F.col("read.complete") & (F.size("read.document") == 1)
    docs = docs.select("file_id", "path", F.when(one, F.get("read.document", F.lit(0))["pages"]).alias("pages"))
    error = F.when(F.col("pages").isNull(), F.lit("unreadable document"))
    rows = docs.select("file_id", "path", error.alias("error"), F.posexplode_outer("pages").alias("at", "page"))
    return rows.where("at is not null or error is not null").select(
        "file_id",
        "path",
        (F.col("at") + 1).alias("page_no"),
        "page.text",
        F.when(F.col("at").isNotNull(), F.coalesce("page.tables", F.array().cast("array<array<array<string>>>"))).alias("tables"),
        "error",
    )
