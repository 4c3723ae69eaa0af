"""Text helpers for the DuckDB statements that restate each report as plain SQL.

The statements are independent restatements used by the test-suite to check the
Spark plans.  DuckDB divides decimals in floating point, so ratios are computed on
integers instead: for ``n / d`` with ``d > 0`` the value in hundredths, rounded half
away from zero, is ``sign(n) * ((2 * |n| * 100 + d) // (2 * d))``.
"""

from __future__ import annotations


def r2(num: str, den: str, factor: int = 1, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for ``factor * num / den`` rounded half away from zero to 2 places, as DOUBLE.

    ``num_scale`` and ``den_scale`` are the decimal places of the operands (2 for money,
    0 for counts); they are removed by scaling to integers so the division is exact.
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    p = f"({n} * {100 * factor * 10 ** den_scale})"
    q = f"({d} * {10 ** num_scale})"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(sign({p}) * ((2 * abs({p}) + {q}) // (2 * {q})) AS DOUBLE) / 100 END)"
    )


def pct(num: str, den: str, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for a percentage rounded to 2 places."""
    return r2(num, den, 100, num_scale, den_scale)


def growth(col: str, order_by: str, k: int = 1, scale: int = 0) -> str:
    """SQL for ``100 * (x - v) / v`` with ``v`` the value ``k`` rows earlier."""
    prev = f"lag({col}, {k}) OVER (ORDER BY {order_by})"
    return pct(f"{col} - {prev}", prev, scale, scale)
