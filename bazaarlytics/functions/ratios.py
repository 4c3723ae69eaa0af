"""Exact ratio, share and growth expressions.

Every ratio in the reports is computed from exact decimals and rounded half away
from zero, so a value such as 1.005 rounds to 1.01 whatever the engine.  Spark's
``round`` on a decimal is HALF_UP (away from zero); the only care needed is to keep
enough scale in the division, which the casts below guarantee (at least 14 places).
All expressions stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Numerator and denominator types: 22 integer digits for the numerator and 20 for the
# denominator keep 14 decimal places in the quotient under Spark's precision rules.
_NUM = DecimalType(26, 4)
_DEN = DecimalType(22, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quotient(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` as a high-scale decimal; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num), _col(den)
    scaled = (n * F.lit(factor)) if factor != 1 else n
    return F.when(d != 0, scaled.cast(_NUM) / d.cast(_DEN))


def rounded_ratio(num: Column | str, den: Column | str, factor: int = 1, places: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero, as a double."""
    return F.round(exact_quotient(num, den, factor), places).cast("double")


def pct(num: Column | str, den: Column | str) -> Column:
    """Percentage ``100 * num / den`` rounded to 2 places."""
    return rounded_ratio(num, den, 100)


def money(c: Column | str, places: int = 2) -> Column:
    """An exact decimal sum rounded to ``places`` and shown as a double."""
    return F.round(_col(c), places).cast("double")


def growth(c: str, order_by: str, k: int = 1) -> Column:
    """``100 * (x - v) / v`` with ``v`` the value ``k`` rows earlier; NULL if v is NULL or 0.

    Used on period tables (months, years), which are small and dense, so the single
    window partition is bounded by the number of periods.
    """
    prev = F.lag(F.col(c), k).over(Window.orderBy(order_by))
    return pct(F.col(c) - prev, prev)


def share_of_total(c: str) -> Column:
    """``100 * x / sum(x)`` over all rows of a small report table."""
    return pct(F.col(c), F.sum(F.col(c)).over(Window.partitionBy()))
