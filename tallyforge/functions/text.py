"""Text column expressions shared by page repair, line splitting and title cleaning.

White space follows Unicode: the Java class ``\\s`` under ``(?U)`` covers the Unicode
white-space property (tab, non-breaking space, em space, ...), and the information
separators U+001C to U+001F are added because printed reports use them as blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of white space: Unicode white space plus U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"

# Line terminators of page text: \r\n, \n, \r, VT, FF, FS, GS, RS, NEL, LS and PS.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

_STRIP = r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"
_RUNS = r"(?U)" + WS_CLASS + r"+"
# A character (line breaks excluded) printed four times in a row.
_QUAD_GLYPH = r"(?d)(.)\1{3}"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_ws(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one plain space."""
    return F.regexp_replace(strip_ws(c), _RUNS, " ")


def split_ws(c: Column) -> Column:
    """Split an already stripped, non-empty text at runs of white space."""
    return F.split(c, _RUNS)


def repair_glyphs(text: Column) -> Column:
    """Undo text layers that print every character four times.

    NULL reads as ''. Scanning left to right, four equal characters other than a
    line break become one, so a run of n becomes floor(n/4) + n mod 4 characters.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), _QUAD_GLYPH, "$1")


def text_lines(text: Column) -> Column:
    """Stripped, non-empty lines of a text, in order (array<string>)."""
    pieces = F.split(text, LINE_BREAK, -1)
    return F.filter(F.transform(pieces, strip_ws), lambda line: line != F.lit(""))
