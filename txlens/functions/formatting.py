"""Exact decimal rounding and the report's percent strings.

Money stays in decimals.  Ratios are rounded with integer arithmetic,
``round_half_up(n / d) = (2n + d) div 2d`` on unscaled values, so a mean or
share is rounded once, exactly, never after an intermediate rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(value: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` fractional digits as a whole number of units."""
    return (value.cast("decimal(36,2)") * F.lit(10**scale)).cast("decimal(38,0)")


def half_up_divide(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """numerator / denominator rounded half up (away from zero) to ``places`` digits.

    Inputs are counts or decimals with at most two fractional digits.  The
    result is a decimal(38, places); null when the denominator is 0 or null.
    """
    n = _unscaled(_col(numerator), 2)
    d = _unscaled(_col(denominator), 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    n_abs, d_abs = F.abs(n), F.abs(d)
    scaled = (F.lit(2) * n_abs * F.lit(10**places) + d_abs).cast("decimal(38,0)")
    divisor = (F.lit(2) * d_abs).cast("decimal(38,0)")
    # Exact floor division: remove the remainder first, so the decimal
    # division below has an integral result and rounds nothing.
    quotient = ((scaled - scaled % divisor) / divisor).cast("decimal(38,0)")
    result = (sign * quotient).cast("decimal(38,0)") / F.lit(10**places)
    return F.when(d != 0, result.cast(f"decimal(38,{places})"))


def percent_string(part: str | Column, whole: str | Column) -> Column:
    """part / whole x 100, rounded half up to two places, followed by '%'.

    Null when the whole is zero or null.  Trailing zeros stay: '50.00%'.
    """
    share = half_up_divide(_col(part).cast("decimal(36,2)") * F.lit(100), whole, 2)
    return F.concat(share.cast("string"), F.lit("%"))
