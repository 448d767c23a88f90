"""Sales-figure expressions: the figure test of report lines and the unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports print sales in units of ten thousand.
UNITS_PER_FIGURE = 10_000

_FIGURE = r"^(?:[0-9,]+|-)$"


def is_figure(token: Column) -> Column:
    """True for a token made only of digits and commas, or a lone '-' (zero)."""
    return F.coalesce(token.rlike(_FIGURE), F.lit(False))


def figure_units(figure: Column, scale: int = UNITS_PER_FIGURE) -> Column:
    """Whole units of a printed figure.

    Commas are removed, the rest is read as a decimal number, truncated toward zero
    and multiplied by ``scale``. NULL, '', '-', 'n/a' and other unreadable text give 0.
    The decimal step matters: '1.99' is 1 figure (10,000 units), not 2.
    """
    # Digits beyond the decimal type's scale would round the last one up.
    digits = F.regexp_replace(F.replace(figure, F.lit(","), F.lit("")), r"(\.[0-9]{18})[0-9]+", "$1")
    number = digits.try_cast("decimal(38,18)")
    whole = number.try_cast("bigint")
    return F.coalesce(F.try_multiply(whole, F.lit(scale).cast("bigint")), F.lit(0).cast("bigint"))
