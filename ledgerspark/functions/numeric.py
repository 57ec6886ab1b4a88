"""Money and ratio expressions.

Money stays decimal(18,2) per row and decimal(28,2) in sums, so totals do
not depend on partitioning. Ratios are derived from exact sums and rounded
half-even, the way the original reports round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def money_sum(c: Column) -> Column:
    """Exact sum of a money column, 0 when there are no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def flow_sum(flow: Column, wanted: str, amount: Column) -> Column:
    """Sum of ``abs(amount)`` over rows whose flow is ``wanted``; 0 if none."""
    return money_sum(F.when(flow == wanted, F.abs(amount)))


def ratio_pct(num: Column, den: Column, scale: int) -> Column:
    """``num / den * 100`` rounded half-even to ``scale`` places, as double.

    Null when the denominator is 0 or null.
    """
    num_d = num.cast("decimal(38,10)")
    den_d = den.cast("decimal(38,10)")
    return F.bround(F.try_divide(num_d * F.lit(100), den_d), scale).cast("double")


def half_up_pct(num: Column, den: Column) -> Column:
    """Whole-number percentage rounded half-up (client-side style); null at 0."""
    num_d = num.cast("decimal(38,10)")
    den_d = den.cast("decimal(38,10)")
    return F.round(F.try_divide(num_d * F.lit(100), den_d), 0).cast("int")


def clamp(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp a double expression into ``[lo, hi]``."""
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def status_of(score: Column) -> Column:
    """Health status from an unrounded pillar score."""
    return (
        F.when(score >= 75, "good").when(score >= 45, "warn").otherwise("bad")
    )
