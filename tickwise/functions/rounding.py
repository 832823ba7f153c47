"""Rounding of price metrics.

Every reported price metric is rounded to four decimals with halves going
away from zero.  Averages of already rounded values often land exactly on a
tie, and two summation orders can put the same mean a few ulps either side
of it.  Rounding first to eleven decimals removes that noise, so the tie is
decided on the value the arithmetic meant.  A quotient that comes so near to a
tie without being one takes a window of some ten million shares.  NaN,
infinities and values too large for the decimal fall back to plain double
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used to settle ties: 19 integer digits, 11 fraction digits.
TIE_DECIMAL = "decimal(30,11)"


def round_half_away(value: Column, places: int = 4) -> Column:
    """Round ``value`` to ``places`` decimals, halves away from zero."""
    exact = F.round(value.try_cast(TIE_DECIMAL), places).cast("double")
    return F.coalesce(exact, F.round(value, places))


def r4(value: Column) -> Column:
    """Four-decimal rounding used by every price metric."""
    return round_half_away(value, 4)
