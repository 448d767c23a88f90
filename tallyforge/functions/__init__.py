"""Column expressions (``Column -> Column``) for the report, silver and gold rules."""

from tallyforge.functions.dates import (
    key_date_text,
    parse_iso_date,
    quarter_start,
    report_date_from_name,
    utc_date,
)
from tallyforge.functions.figures import figure_units, is_figure
from tallyforge.functions.keys import md5_key, sale_key
from tallyforge.functions.text import collapse_ws, repair_glyphs, split_ws, strip_ws, text_lines
from tallyforge.functions.titles import (
    alias_key,
    fiscal_year_token,
    leading_fiscal_year,
    normalize_fiscal_year,
    normalize_title,
)

__all__ = [
    "alias_key",
    "collapse_ws",
    "figure_units",
    "fiscal_year_token",
    "is_figure",
    "key_date_text",
    "leading_fiscal_year",
    "md5_key",
    "normalize_fiscal_year",
    "normalize_title",
    "parse_iso_date",
    "quarter_start",
    "repair_glyphs",
    "report_date_from_name",
    "sale_key",
    "split_ws",
    "strip_ws",
    "text_lines",
    "utc_date",
]
