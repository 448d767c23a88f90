"""Title and fiscal-year expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.text import WS_CLASS, collapse_ws

_FY_TOKEN = r"(FY[0-9]+(?:/[0-9]+)?)"
_SLASH = r"(?U)" + WS_CLASS + r"*/" + WS_CLASS + r"*"


def normalize_title(raw: Column) -> Column:
    """Cleaned title of a printed title.

    Lower-case; typographic apostrophes (U+2019, U+02BC) become "'"; en dashes
    (U+2013) are deleted without a space; a slash gets one space on each side;
    white space is collapsed; then the first character of each word is upper-cased.
    """
    t = F.lower(raw)
    t = F.translate(t, "\u2019\u02bc", "''")
    t = F.translate(t, "\u2013", "")
    t = F.regexp_replace(t, _SLASH, " / ")
    return F.initcap(collapse_ws(t))


def normalize_fiscal_year(label: Column) -> Column:
    """Replace every literal 'FY3/20' by 'FY': 'FY3/2020' gives 'FY20', 'FY3/20' gives 'FY'."""
    return F.replace(label, F.lit("FY3/20"), F.lit("FY"))


def fiscal_year_token(text: Column) -> Column:
    """Leftmost 'FY<digits>[/<digits>]' anywhere in the text, NULL when none."""
    return F.nullif(F.regexp_extract(text, _FY_TOKEN, 1), F.lit(""))


def leading_fiscal_year(value: Column) -> Column:
    """The fiscal-year token a cell starts with, else the cell unchanged."""
    token = F.regexp_extract(value, "^" + _FY_TOKEN, 1)
    return F.coalesce(F.nullif(token, F.lit("")), value)


def alias_key(title: Column) -> Column:
    """Lower-cased title without any character that is not a letter or a digit."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]", "")
