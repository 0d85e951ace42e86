"""Exact half-even rounding that gives the same digits in every engine.

Rounding a binary double "halves to even" is ill-defined (2.675 is stored just
below the half).  These helpers round exact integer ratios and exact decimals
instead, so a half really is a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_half_even(num: Column, den: Column | int, scale: int = 0) -> Column:
    """``num / den`` for integers, rounded half-even to ``scale`` decimals, as a double.

    Uses integer quotient and remainder only (no floating-point step, so it
    stays exact beyond 2^53); null when ``den`` is 0 or null.
    """
    den = (F.lit(den) if isinstance(den, int) else den).cast("long")
    n = num.cast("long") * F.lit(10 ** scale)
    # Exact integral division (truncating), then moved to floor for a positive divisor.
    t = F.call_function("div", n, den)
    q = F.when(n - t * den < 0, t - 1).otherwise(t)
    r = n - q * den
    twice = r * 2
    up = F.when(twice > den, 1).when(twice < den, 0).otherwise(F.pmod(q, F.lit(2)))
    rounded = q + up
    return F.when(den != 0, (rounded / F.lit(10 ** scale)).cast("double"))


def round_decimal_half_even(c: Column, scale: int = 2, exact_scale: int = 6) -> Column:
    """Round a value half-even as the decimal it is written as (``exact_scale`` digits)."""
    return F.bround(c.cast(f"decimal(38,{exact_scale})"), scale).cast("double")
