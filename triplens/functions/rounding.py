"""Rounding half away from zero to a fixed number of decimals.

Means of whole seconds (hours, minutes, percentages) are ratios of two
integers. Dividing them as doubles and rounding misplaces exact halves such
as 4.975, so ``round_ratio`` rounds the ratio in integer arithmetic:
``sign(n) * ((2 * 10^dp * |n| + d) div (2 * d)) / 10^dp`` for ``d > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, dp: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``dp`` decimals, exactly.

    Both inputs are integer columns; the result is a double, null when ``den``
    is null or zero or ``num`` is null. Intermediate values are decimal(38, 0),
    so there is no overflow for any 64-bit inputs.
    """
    scale = 10**dp
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # Without its remainder the dividend is a multiple of the divisor, so no digit is lost.
    dividend, divisor = F.abs(n) * (2 * scale) + d, d * 2
    q = (dividend - dividend % divisor) / divisor
    return F.when(d > 0, (F.when(n < 0, -q).otherwise(q) / F.lit(scale)).cast("double"))


def round_double(x: Column, dp: int = 2) -> Column:
    """A double rounded half away from zero on its shortest decimal form."""
    return F.round(x, dp)
