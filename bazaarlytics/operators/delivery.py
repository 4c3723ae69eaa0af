"""Delivery reports: lead time and lateness of delivered orders, late buckets, monthly trend, quantiles,
within-state versus cross-state shipping and where severe delays concentrate.

A line is delivered when its order has a customer-delivery date, whatever the status.
Lead time is ``delivered - purchase`` and lateness ``delivered - estimated`` in calendar
days, so delivery on the promised day is on time; means are per line, late counts per
order.  Both dates belong to the order, so the line-weighted means are computed on the
order-grain table with the order's line count as weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import pct, rounded_ratio
from bazaarlytics.operators.sql_model import with_fact

QUANTILES = (0.5, 0.9, 0.99)
BUCKETS = (("1 - 3 days late", 1, 3), ("4 - 7 days late", 4, 7), ("8 - 14 days late", 8, 14))
LAST_BUCKET = "14+ days late"


def lead_days() -> Column:
    return F.datediff("delivered_date", "purchase_date")


def late_days() -> Column:
    return F.datediff("delivered_date", "estimated_date")


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("delivered_date").isNotNull()).withColumns(
        {"lead": lead_days(), "late": late_days()}
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Lead-time statistics, maximum lateness, and number and share of late orders."""
    d = _delivered(orders)
    g = d.agg(
        F.sum(F.col("lead") * F.col("lines")).alias("_ls"),
        F.sum("lines").alias("_n"),
        F.max("lead").alias("max_lead_time"),
        F.min("lead").alias("min_lead_time"),
        F.max("late").alias("max_late_time"),
        F.count(F.when(F.col("late") > 0, 1)).alias("total_late_order"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return g.select(
        rounded_ratio("_ls", "_n").alias("avg_lead_time"),
        "max_lead_time",
        "min_lead_time",
        "max_late_time",
        "total_late_order",
        pct("total_late_order", "_orders").alias("late_order_rate"),
    )


def late_bucket(late: Column) -> Column:
    label = F.when(late.between(BUCKETS[0][1], BUCKETS[0][2]), BUCKETS[0][0])
    for name, lo, hi in BUCKETS[1:]:
        label = label.when(late.between(lo, hi), name)
    return label.when(late > BUCKETS[-1][2], LAST_BUCKET)


def late_buckets(orders: DataFrame) -> DataFrame:
    """Late delivered orders by days late; empty buckets are absent."""
    d = _delivered(orders).where(F.col("late") > 0)
    return d.groupBy(late_bucket(F.col("late")).alias("late_segment")).agg(
        F.count(F.lit(1)).alias("total_order")
    ).orderBy(F.desc("total_order"), "late_segment")


def monthly_delivery_trend(orders: DataFrame, severe_days: int = 10) -> DataFrame:
    """Per purchase month: delivered orders, mean lead per line, late and severely late orders."""
    d = _delivered(orders)
    g = d.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("delivered_order"),
        F.sum(F.col("lead") * F.col("lines")).alias("_ls"),
        F.sum("lines").alias("_n"),
        F.count(F.when(F.col("late") > 0, 1)).alias("late_order"),
        F.count(F.when(F.col("late") > severe_days, 1)).alias("severe_order"),
    )
    return g.select(
        "yearmonth",
        "delivered_order",
        rounded_ratio("_ls", "_n").alias("avg_lead_time"),
        "late_order",
        pct("late_order", "delivered_order").alias("late_order_rate"),
        "severe_order",
    ).orderBy("yearmonth")


def lead_time_quantiles(fact: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate lead and lateness quantiles per purchase month, one value per line.

    ``percentile_approx`` keeps a bounded-size sketch per group, merged from partial
    aggregates, so a month with very many lines costs no more memory than a small one;
    with ``accuracy`` 10000 the rank error is at most 0.01% of the month's lines.
    """
    d = fact.where(F.col("delivered_date").isNotNull())
    qs = F.array(*[F.lit(x) for x in quantiles])
    g = d.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("yearmonth")).agg(
        F.percentile_approx(lead_days(), qs, accuracy).alias("lead_days"),
        F.percentile_approx(late_days(), qs, accuracy).alias("late_days"),
    )
    per_metric = g.select(
        "yearmonth",
        F.explode(
            F.array(
                F.struct(F.lit("lead_days").alias("metric"), F.col("lead_days").alias("v")),
                F.struct(F.lit("late_days").alias("metric"), F.col("late_days").alias("v")),
            )
        ).alias("m"),
    )
    return per_metric.select(
        "yearmonth",
        F.col("m.metric").alias("metric"),
        F.posexplode(F.col("m.v")).alias("i", "value"),
    ).select(
        "yearmonth",
        "metric",
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("value").cast("int").alias("value"),
    ).orderBy("yearmonth", "metric", "q")


def lead_time_same_state(fact: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lead time and late rate of lines shipped within one state versus across states."""
    d = fact.where(F.col("delivered_date").isNotNull()).select(
        "order_id", "customer_id", "seller_id", lead_days().alias("lead"), late_days().alias("late")
    )
    j = d.join(buyers.select("customer_id", "customer_state"), "customer_id", "left").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    cs, ss = F.col("customer_state"), F.col("seller_state")
    same = F.when(cs.isNotNull() & ss.isNotNull(), cs == ss)
    g = j.groupBy(same.alias("same_state")).agg(
        F.count(F.lit(1)).alias("total_line"),
        F.count_distinct("order_id").alias("total_order"),
        F.sum("lead").alias("_ls"),
        F.count_distinct(F.when(F.col("late") > 0, F.col("order_id"))).alias("_late"),
    )
    return g.select(
        "same_state",
        "total_line",
        "total_order",
        rounded_ratio("_ls", "total_line").alias("avg_lead_time"),
        pct("_late", "total_order").alias("late_order_rate"),
    ).orderBy("same_state")


def severe_delay_concentration(fact: DataFrame, buyers: DataFrame, products: DataFrame,
                               severe_days: int = 10) -> DataFrame:
    """Severely late orders (late > 10 days) counted by seller, buyer state and product category."""
    severe = fact.where(F.col("delivered_date").isNotNull() & (late_days() > severe_days)).select(
        "order_id", "customer_id", "seller_id", "product_id"
    )
    total = severe.agg(F.count_distinct("order_id")).scalar()
    by_seller = severe.select(F.lit("seller").alias("dimension"), F.col("seller_id").alias("value"), "order_id")
    by_state = severe.select("order_id", "customer_id").distinct().join(
        buyers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select(F.lit("customer_state").alias("dimension"), F.col("customer_state").alias("value"), "order_id")
    by_cat = severe.select("order_id", "product_id").join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    ).select(F.lit("category").alias("dimension"), F.col("product_category_name").alias("value"), "order_id")
    counts = by_seller.unionByName(by_state).unionByName(by_cat).groupBy("dimension", "value").agg(
        F.count_distinct("order_id").alias("severe_order")
    )
    return counts.select("dimension", "value", "severe_order", pct(F.col("severe_order"), total).alias("share")).orderBy(
        "dimension", F.desc("severe_order"), F.asc_nulls_first("value")
    )


# ---------------------------------------------------------------------------------------
# DuckDB restatements (line grain).

_DELIVERED = """
dl AS (SELECT *, CAST(delivered_date - purchase_date AS BIGINT) AS lead,
              CAST(delivered_date - estimated_date AS BIGINT) AS late
       FROM fact WHERE delivered_date IS NOT NULL)"""

DELIVERY_PERFORMANCE_SQL = with_fact(
    "," + _DELIVERED + f"""
SELECT {q.r2('sum(lead)', 'count(*)')} AS avg_lead_time, CAST(max(lead) AS INTEGER) AS max_lead_time,
       CAST(min(lead) AS INTEGER) AS min_lead_time, CAST(max(late) AS INTEGER) AS max_late_time,
       CAST(count(DISTINCT CASE WHEN late > 0 THEN order_id END) AS BIGINT) AS total_late_order,
       {q.pct('count(DISTINCT CASE WHEN late > 0 THEN order_id END)', 'count(DISTINCT order_id)')} AS late_order_rate
FROM dl"""
)

LATE_BUCKETS_SQL = with_fact(
    "," + _DELIVERED + """
SELECT late_segment, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order
FROM (SELECT order_id, CASE WHEN late BETWEEN 1 AND 3 THEN '1 - 3 days late'
                            WHEN late BETWEEN 4 AND 7 THEN '4 - 7 days late'
                            WHEN late BETWEEN 8 AND 14 THEN '8 - 14 days late'
                            ELSE '14+ days late' END AS late_segment
      FROM dl WHERE late > 0)
GROUP BY late_segment"""
)

MONTHLY_DELIVERY_TREND_SQL = with_fact(
    "," + _DELIVERED + f"""
SELECT yearmonth, CAST(o AS BIGINT) AS delivered_order, {q.r2('ls', 'n')} AS avg_lead_time,
       CAST(lo AS BIGINT) AS late_order, {q.pct('lo', 'o')} AS late_order_rate, CAST(so AS BIGINT) AS severe_order
FROM (SELECT strftime(purchase_date, '%Y-%m') AS yearmonth, count(DISTINCT order_id) AS o, sum(lead) AS ls,
             count(*) AS n, count(DISTINCT CASE WHEN late > 0 THEN order_id END) AS lo,
             count(DISTINCT CASE WHEN late > 10 THEN order_id END) AS so
      FROM dl GROUP BY 1)"""
)

LEAD_TIME_SAME_STATE_SQL = with_fact(
    "," + _DELIVERED + f""",
j AS (SELECT dl.order_id, dl.lead, dl.late,
             CASE WHEN b.customer_state IS NOT NULL AND s.seller_state IS NOT NULL
                  THEN b.customer_state = s.seller_state END AS same_state
      FROM dl LEFT JOIN buyer_accounts b ON b.customer_id = dl.customer_id
      LEFT JOIN seller_accounts s ON s.seller_id = dl.seller_id)
SELECT same_state, CAST(count(*) AS BIGINT) AS total_line, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order,
       {q.r2('sum(lead)', 'count(*)')} AS avg_lead_time,
       {q.pct('count(DISTINCT CASE WHEN late > 0 THEN order_id END)', 'count(DISTINCT order_id)')} AS late_order_rate
FROM j GROUP BY same_state"""
)

SEVERE_DELAY_CONCENTRATION_SQL = with_fact(
    "," + _DELIVERED + f""",
sv AS (SELECT * FROM dl WHERE late > 10),
tot AS (SELECT count(DISTINCT order_id) AS t FROM sv),
u AS (SELECT 'seller' AS dimension, seller_id AS value, order_id FROM sv
      UNION ALL
      SELECT 'customer_state', b.customer_state, sv.order_id FROM sv
      LEFT JOIN buyer_accounts b ON b.customer_id = sv.customer_id
      UNION ALL
      SELECT 'category', p.product_category_name, sv.order_id FROM sv
      LEFT JOIN catalog_products p ON p.product_id = sv.product_id),
c AS (SELECT dimension, value, CAST(count(DISTINCT order_id) AS BIGINT) AS severe_order FROM u GROUP BY 1, 2)
SELECT dimension, value, severe_order, {q.pct('severe_order', 'tot.t')} AS share FROM c, tot"""
)
