"""Time-series reports: monthly and yearly trends, seasonality, cumulative totals, growth, moving averages.

All of them start from ``order_grain``: the fact reduced to one row per order (an
order has one person and one purchase day), carrying units, GMV and line counts.
That aggregation needs no shuffle because the fact is partitioned on ``order_id``,
and it shrinks the input of the distinct-customer counts from lines to orders.  The
period totals are then joined to the calendar's periods, so empty periods appear
with zero counts and NULL sums.  Windows over periods (lag, running sums, moving
means) run on tables of at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.functions.ratios import growth, money, pct, rounded_ratio, share_of_total
from bazaarlytics.functions import sqltext as q
from bazaarlytics.operators.sql_model import ORDER_FACT_ALLOCATED_SQL, with_fact

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


ORDER_LEVEL = (
    "order_id", "customer_id", "customer_unique_id", "order_status", "count_type", "payment_type", "installment",
    "total_payment", "purchase_date", "delivered_date", "estimated_date",
)


def order_grain(fact: DataFrame) -> DataFrame:
    """One row per order: its order-level columns, units, GMV as summed over its lines, line counts.

    Every grouping column but ``order_id`` depends on the order alone, so the groups
    are exactly the orders.
    """
    return fact.groupBy(*ORDER_LEVEL).agg(
        F.sum("qty_sold").alias("qty"),
        F.sum("total_payment").alias("gmv"),
        F.count(F.lit(1)).alias("lines"),
        F.count("total_payment").alias("paid_lines"),
    )


def period_totals(orders: DataFrame, period: Column, name: str) -> DataFrame:
    """Orders, distinct persons, units, GMV and line counts per period."""
    return orders.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("qty").alias("qty"),
        F.sum("gmv").alias("gmv"),
        F.sum("lines").alias("lines"),
        F.sum("paid_lines").alias("paid_lines"),
    )


def dense_periods(calendar: DataFrame, orders: DataFrame, period: Column, name: str) -> DataFrame:
    """Period totals for every period of the calendar; counts of empty periods are 0."""
    periods = calendar.select(period.alias(name)).distinct()
    totals = period_totals(orders, period, name)
    return periods.join(totals, name, "left").fillna(0, subset=["orders", "customers", "lines", "paid_lines"])


def _ym(c: str = "purchase_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def monthly_totals(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    return dense_periods(calendar.withColumn("purchase_date", F.col("fulldate")), orders, _ym(), "yearmonth")


def _trend(t: DataFrame, key: str) -> DataFrame:
    return t.select(
        key,
        F.col("orders").alias("total_order"),
        F.col("customers").alias("total_customer"),
        growth("customers", key).alias("growth_customer"),
        F.col("qty").alias("total_qty_sold"),
        growth("qty", key).alias("growth_qty"),
        rounded_ratio("qty", "lines").alias("avg_qty"),
        money("gmv").alias("total_gmv"),
        growth("gmv", key).alias("growth_gmv"),
        rounded_ratio("gmv", "paid_lines").alias("avg_gmv"),
    ).orderBy(key)


def monthly_trend(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly orders, persons, units and GMV with month-over-month growth and per-line means."""
    return _trend(monthly_totals(calendar, orders), "yearmonth")


def yearly_trend(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Yearly totals with year-over-year growth; partial years as they are."""
    t = dense_periods(calendar.withColumn("purchase_date", F.col("fulldate")), orders,
                      F.year("purchase_date"), "year")
    return _trend(t, "year")


def _pooled(t: DataFrame, key: str) -> DataFrame:
    return t.select(
        key,
        F.col("orders").alias("total_order"),
        F.col("customers").alias("total_customer"),
        F.col("qty").alias("total_qty_sold"),
        rounded_ratio("qty", "orders").alias("qty_sold_per_order"),
        share_of_total("qty").alias("qty_sold_pct_contribution"),
        money("gmv").alias("total_gmv"),
        rounded_ratio("gmv", "orders").alias("AOV"),
        share_of_total("gmv").alias("gmv_pct_contribution"),
    )


def monthly_seasonality(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals per month of year, pooled over years, with shares of units and GMV."""
    t = dense_periods(calendar.withColumn("purchase_date", F.col("fulldate")), orders,
                      F.month("purchase_date"), "month")
    return _pooled(t, "month").orderBy("month")


def weekday_pattern(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals per weekday, pooled over weeks, Monday first."""
    t = dense_periods(calendar.withColumn("purchase_date", F.col("fulldate")), orders,
                      F.date_format("purchase_date", "EEEE"), "dayname")
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("dayname"))
    return _pooled(t, "dayname").orderBy(order)


def cumulative_metrics(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Running totals of the monthly values (persons counted once per active month)."""
    t = monthly_totals(calendar, orders)
    w = Window.orderBy("yearmonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.select(
        "yearmonth",
        F.sum("orders").over(w).alias("cumulative_order"),
        F.sum("customers").over(w).alias("cumulative_customer"),
        F.sum("qty").over(w).alias("cumulative_qty_sold"),
        money(F.sum("gmv").over(w)).alias("cumulative_gmv"),
    ).orderBy("yearmonth")


def _growth_table(t: DataFrame, k: int, prefix: str, with_customers: bool = True) -> DataFrame:
    key = "yearmonth"
    cols = [key, F.col("orders").alias("total_order"), growth("orders", key, k).alias(f"{prefix}_order")]
    if with_customers:
        cols += [F.col("customers").alias("total_customer"), growth("customers", key, k).alias(f"{prefix}_customer")]
    cols += [
        F.col("qty").alias("total_qty_sold"),
        growth("qty", key, k).alias(f"{prefix}_qty_sold"),
        money("gmv").alias("total_gmv"),
        growth("gmv", key, k).alias(f"{prefix}_gmv"),
    ]
    return t.select(*cols).orderBy(key)


def mom_growth(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Month-over-month growth of orders, persons, units and GMV."""
    return _growth_table(monthly_totals(calendar, orders), 1, "MoM")


def yoy_growth(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Growth against the same month a year earlier (twelve calendar months back)."""
    return _growth_table(monthly_totals(calendar, orders), 12, "YoY")


def kpi_yoy(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Overview KPI table: monthly GMV, orders and units with year-over-year growth."""
    t = _growth_table(monthly_totals(calendar, orders), 12, "YoY", with_customers=False)
    return t.select("yearmonth", "total_gmv", "YoY_gmv", "total_order", "YoY_order", "total_qty_sold",
                    "YoY_qty_sold")


def gmv_moving_average(calendar: DataFrame, orders: DataFrame, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Daily GMV, zero-filled, with trailing means over the day and the days before it."""
    daily = orders.groupBy(F.col("purchase_date").alias("fulldate")).agg(F.sum("gmv").alias("gmv"))
    days = calendar.select("fulldate").join(daily, "fulldate", "left").withColumn(
        "gmv", F.coalesce(F.col("gmv"), F.lit(0).cast("decimal(22,2)"))
    )
    cols = ["fulldate", money("gmv").alias("total_gmv")]
    for n in windows:
        w = Window.orderBy("fulldate").rowsBetween(-(n - 1), Window.currentRow)
        cols.append(rounded_ratio(F.sum("gmv").over(w), F.count(F.lit(1)).over(w)).alias(f"MA{n}"))
    return days.select(*cols).orderBy("fulldate")


def monthly_customers_approx(calendar: DataFrame, orders: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct persons per month, empty months 0.

    The sketch of 2^``log_size`` registers is merged from partial aggregates, so its memory
    does not grow with the number of persons.  It counts a few persons almost exactly and
    many with a standard error below 1%.
    """
    periods = calendar.select(_ym("fulldate").alias("yearmonth")).distinct()
    est = orders.groupBy(_ym().alias("yearmonth")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", log_size)).alias("approx_customer")
    )
    return periods.join(est, "yearmonth", "left").select(
        "yearmonth", F.coalesce("approx_customer", F.lit(0)).cast("bigint").alias("approx_customer")
    ).orderBy("yearmonth")


def monthly_paid_gmv(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly GMV counted once per order (the amount paid) beside GMV summed over lines.

    ``gmv_ratio`` is line GMV over paid GMV: how much summing the order's payment on
    every line overstates the amount actually paid.
    """
    periods = calendar.select(_ym("fulldate").alias("yearmonth")).distinct()
    g = orders.groupBy(_ym().alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("total_payment").alias("_paid"),
        F.sum("gmv").alias("_line"),
    )
    t = periods.join(g, "yearmonth", "left").fillna(0, subset=["total_order"])
    return t.select(
        "yearmonth",
        "total_order",
        money("_paid").alias("paid_gmv"),
        money("_line").alias("line_gmv"),
        rounded_ratio("_line", "_paid").alias("gmv_ratio"),
    ).orderBy("yearmonth")



def monthly_trend_allocated(calendar: DataFrame, orders: DataFrame, allocated: DataFrame) -> DataFrame:
    """The monthly trend with GMV taken from the allocated fact instead of the repeated payment.

    Each order's payment is split over its lines (``allocate_payment``), so a month's
    GMV is what its orders paid, and ``avg_gmv`` is the mean share of one paid line.
    The shares are first summed per order; the allocated fact is partitioned on
    ``order_id`` like the fact it comes from, so that step does not shuffle, and the
    join with the order-grain totals is a one-to-one join at order grain.
    """
    per_order = allocated.groupBy("order_id").agg(
        F.sum("allocated_payment").alias("gmv"),
        F.count("allocated_payment").alias("paid_lines"),
    )
    o = orders.drop("gmv", "paid_lines").join(per_order, "order_id", "left").fillna(0, subset=["paid_lines"])
    return _trend(monthly_totals(calendar, o), "yearmonth")


# ---------------------------------------------------------------------------------------
# DuckDB restatements (line grain, no order-grain shortcut).

def _period_sql(period: str, name: str) -> str:
    return f"""
periods AS (SELECT DISTINCT {period.format(d='fulldate')} AS {name} FROM calendar),
totals AS (
    SELECT {period.format(d='purchase_date')} AS {name},
           count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_unique_id) AS customers,
           sum(qty_sold) AS qty,
           sum(total_payment) AS gmv,
           count(*) AS lines,
           count(total_payment) AS paid_lines
    FROM fact GROUP BY 1
),
t AS (
    SELECT p.{name}, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers, qty, gmv,
           coalesce(lines, 0) AS lines, coalesce(paid_lines, 0) AS paid_lines
    FROM periods p LEFT JOIN totals USING ({name})
)"""


_MONTH = "strftime({d}, '%Y-%m')"


def _trend_sql(key: str, period: str) -> str:
    return with_fact(
        "," + _period_sql(period, key) + f"""
SELECT {key}, CAST(orders AS BIGINT) AS total_order, CAST(customers AS BIGINT) AS total_customer,
       {q.growth('customers', key)} AS growth_customer,
       CAST(qty AS BIGINT) AS total_qty_sold, {q.growth('qty', key)} AS growth_qty,
       {q.r2('qty', 'lines')} AS avg_qty,
       CAST(gmv AS DOUBLE) AS total_gmv, {q.growth('gmv', key, scale=2)} AS growth_gmv,
       {q.r2('gmv', 'paid_lines', num_scale=2)} AS avg_gmv
FROM t ORDER BY {key}""",
        calendar=True,
    )


MONTHLY_TREND_SQL = _trend_sql("yearmonth", _MONTH)
YEARLY_TREND_SQL = _trend_sql("year", "CAST(year({d}) AS INTEGER)")


def _pooled_sql(key: str, period: str) -> str:
    return with_fact(
        "," + _period_sql(period, key) + f"""
SELECT {key}, CAST(orders AS BIGINT) AS total_order, CAST(customers AS BIGINT) AS total_customer,
       CAST(qty AS BIGINT) AS total_qty_sold,
       {q.r2('qty', 'orders')} AS qty_sold_per_order,
       {q.pct('qty', 'sum(qty) OVER ()')} AS qty_sold_pct_contribution,
       CAST(gmv AS DOUBLE) AS total_gmv,
       {q.r2('gmv', 'orders', num_scale=2)} AS AOV,
       {q.pct('gmv', 'sum(gmv) OVER ()', 2, 2)} AS gmv_pct_contribution
FROM t""",
        calendar=True,
    )


MONTHLY_SEASONALITY_SQL = _pooled_sql("month", "CAST(month({d}) AS INTEGER)")
WEEKDAY_PATTERN_SQL = _pooled_sql("dayname", "dayname({d})")

CUMULATIVE_METRICS_SQL = with_fact(
    "," + _period_sql(_MONTH, "yearmonth") + """
SELECT yearmonth,
       CAST(sum(orders) OVER w AS BIGINT) AS cumulative_order,
       CAST(sum(customers) OVER w AS BIGINT) AS cumulative_customer,
       CAST(sum(qty) OVER w AS BIGINT) AS cumulative_qty_sold,
       CAST(sum(gmv) OVER w AS DOUBLE) AS cumulative_gmv
FROM t
WINDOW w AS (ORDER BY yearmonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY yearmonth""",
    calendar=True,
)


def _growth_sql(k: int, prefix: str, with_customers: bool = True) -> str:
    key = "yearmonth"
    cust = (f"CAST(customers AS BIGINT) AS total_customer, {q.growth('customers', key, k)} AS {prefix}_customer,"
            if with_customers else "")
    return with_fact(
        "," + _period_sql(_MONTH, key) + f"""
SELECT {key}, CAST(orders AS BIGINT) AS total_order, {q.growth('orders', key, k)} AS {prefix}_order,
       {cust}
       CAST(qty AS BIGINT) AS total_qty_sold, {q.growth('qty', key, k)} AS {prefix}_qty_sold,
       CAST(gmv AS DOUBLE) AS total_gmv, {q.growth('gmv', key, k, scale=2)} AS {prefix}_gmv
FROM t ORDER BY {key}""",
        calendar=True,
    )


MOM_GROWTH_SQL = _growth_sql(1, "MoM")
YOY_GROWTH_SQL = _growth_sql(12, "YoY")
KPI_YOY_SQL = (
    "SELECT yearmonth, total_gmv, YoY_gmv, total_order, YoY_order, total_qty_sold, YoY_qty_sold FROM ("
    + _growth_sql(12, "YoY", with_customers=False)
    + ")"
)

GMV_MOVING_AVERAGE_SQL = with_fact(
    f""",
daily AS (SELECT purchase_date AS fulldate, sum(total_payment) AS gmv FROM fact GROUP BY 1),
d AS (SELECT c.fulldate, coalesce(gmv, 0) AS gmv FROM calendar c LEFT JOIN daily USING (fulldate))
SELECT fulldate, CAST(gmv AS DOUBLE) AS total_gmv,
       {q.r2('sum(gmv) OVER w7', 'count(*) OVER w7', num_scale=2)} AS MA7,
       {q.r2('sum(gmv) OVER w30', 'count(*) OVER w30', num_scale=2)} AS MA30
FROM d
WINDOW w7 AS (ORDER BY fulldate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY fulldate ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY fulldate""",
    calendar=True,
)

MONTHLY_PAID_GMV_SQL = with_fact(
    f""",
periods AS (SELECT DISTINCT strftime(fulldate, '%Y-%m') AS yearmonth FROM calendar),
o AS (SELECT DISTINCT order_id, purchase_date, total_payment FROM fact),
paid AS (SELECT strftime(purchase_date, '%Y-%m') AS yearmonth, count(*) AS n, sum(total_payment) AS p FROM o GROUP BY 1),
line AS (SELECT strftime(purchase_date, '%Y-%m') AS yearmonth, sum(total_payment) AS l FROM fact GROUP BY 1)
SELECT yearmonth, CAST(coalesce(n, 0) AS BIGINT) AS total_order, CAST(p AS DOUBLE) AS paid_gmv,
       CAST(l AS DOUBLE) AS line_gmv, {q.r2('l', 'p', num_scale=2, den_scale=2)} AS gmv_ratio
FROM periods LEFT JOIN paid USING (yearmonth) LEFT JOIN line USING (yearmonth)""",
    calendar=True,
)

MONTHLY_TREND_ALLOCATED_SQL = with_fact(
    f""",
alloc AS ({ORDER_FACT_ALLOCATED_SQL}),
lines AS (SELECT f.*, a.allocated_payment FROM fact f JOIN alloc a USING (order_id, product_id, seller_id)),
periods AS (SELECT DISTINCT strftime(fulldate, '%Y-%m') AS yearmonth FROM calendar),
totals AS (
    SELECT strftime(purchase_date, '%Y-%m') AS yearmonth,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_unique_id) AS customers,
           sum(qty_sold) AS qty,
           sum(allocated_payment) AS gmv,
           count(*) AS lines,
           count(allocated_payment) AS paid_lines
    FROM lines GROUP BY 1
),
t AS (
    SELECT p.yearmonth, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers, qty, gmv,
           coalesce(lines, 0) AS lines, coalesce(paid_lines, 0) AS paid_lines
    FROM periods p LEFT JOIN totals USING (yearmonth)
)
SELECT yearmonth, CAST(orders AS BIGINT) AS total_order, CAST(customers AS BIGINT) AS total_customer,
       {q.growth('customers', 'yearmonth')} AS growth_customer,
       CAST(qty AS BIGINT) AS total_qty_sold, {q.growth('qty', 'yearmonth')} AS growth_qty,
       {q.r2('qty', 'lines')} AS avg_qty,
       CAST(gmv AS DOUBLE) AS total_gmv, {q.growth('gmv', 'yearmonth', scale=2)} AS growth_gmv,
       {q.r2('gmv', 'paid_lines', num_scale=2)} AS avg_gmv
FROM t ORDER BY yearmonth""",
    calendar=True,
)
