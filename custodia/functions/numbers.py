"""Exact rounding of count ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """`numerator / denominator` rounded half up to `decimals` places, 0.0 for a zero denominator.

    Both inputs are non-negative integer counts. The quotient is rounded in exact
    decimal arithmetic, so a true tie such as 1/32 at four places rounds up
    (0.0313) and 3/20000 gives 0.0002; rounding the floating-point quotient
    would get some ties wrong.
    """
    scale = 10 ** decimals
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    # Whole-number division: a decimal quotient would be rounded before its fraction is cut off.
    scaled = F.call_function("div", num * (2 * scale) + den, den * 2)
    return F.when(denominator == 0, F.lit(0.0)).otherwise(scaled.cast("double") / scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded `numerator / denominator` as double, 0.0 for a zero denominator."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
