"""Surrogate keys of the star schema: MD5 hex digests of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.dates import key_date_text


def md5_key(text: Column) -> Column:
    """32 lower-case hex digits of the MD5 of the text's UTF-8 bytes; NULL for NULL."""
    return F.md5(text.cast("binary"))


def sale_key(title: Column, platform: Column, snapshot_date: Column) -> Column:
    """MD5 of title, platform and 'yyyy-MM-dd 00:00:00' joined without a separator.

    NULL when any part is NULL (``concat`` propagates NULL, unlike ``concat_ws``).
    """
    return md5_key(F.concat(title, platform, key_date_text(snapshot_date)))
