"""Rates rounded half up in integer arithmetic, and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_of_counts(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    The rounding is done on integers, ``(2*s*n + d) div (2*d)`` with ``s = 10**places``,
    so ties such as 1/32 = 0.03125 always round up to 0.0313. A zero or null
    denominator gives 0.0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10**places
    top = n * F.lit(2 * scale) + d
    bottom = d * F.lit(2)
    # top - pmod(top, bottom) is an exact multiple of bottom; dividing it as a
    # decimal keeps the quotient exact beyond the 53 bits of a double.
    multiple = (top - F.pmod(top, bottom)).cast("decimal(38,0)")
    quotient = (multiple / bottom.cast("decimal(38,0)")).cast("long")
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        (quotient / F.lit(float(scale))).cast("double")
    )


def cents(amount: Column | str, places: int = 2) -> Column:
    """An amount as a whole number of its smallest unit (cents by default)."""
    return F.round(_col(amount) * F.lit(10**places)).try_cast("long")


def money_sum(amount: Column | str, when: Column | None = None, places: int = 2) -> Column:
    """Exact sum of an amount, to ``places`` decimals, returned as a double.

    Amounts are summed as decimals with eight places and rounded once, half up,
    so the result does not depend on row order and fractions of a cent add up.
    Null amounts, amounts that are no finite number and rows outside ``when``
    add 0; an empty group sums to 0.0.
    """
    value = _col(amount).try_cast("decimal(28,8)")
    if when is not None:
        value = F.when(when, value)
    return F.round(F.coalesce(F.sum(value), F.lit(0)), places).cast("double")
