"""Date expressions: report dates from file names and lenient ISO parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
# Text form of a snapshot date inside the fact key (a midnight timestamp).
KEY_DATE_TEXT = "yyyy-MM-dd 00:00:00"


def report_date_from_name(name: Column) -> Column:
    """ISO date text read from the first six characters of a file name as yymmdd.

    Two-digit years 69..99 mean 1969..1999 and 00..68 mean 2000..2068, as C's
    ``%y`` does. NULL when the six characters are not digits or no real date.
    """
    head = F.substring(name, 1, 6)
    century = F.when(F.substring(head, 1, 2) >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    parsed = F.try_to_date(F.concat(century, head), "yyyyMMdd")
    return F.when(head.rlike(r"^[0-9]{6}$"), F.date_format(parsed, ISO_DATE))


def parse_iso_date(text: Column) -> Column:
    """Date of a strict yyyy-MM-dd text; NULL for any other form or an impossible date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, ISO_DATE))


def key_date_text(d: Column) -> Column:
    """The date as 'yyyy-MM-dd 00:00:00', the form hashed into sale keys."""
    return F.date_format(d, KEY_DATE_TEXT)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def quarter_start(d: Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(d, "quarter")
