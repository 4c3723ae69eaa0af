"""Payment reports: payment-combination mix, instalments, average order value.

A payment label is the order's sorted set of methods, so an order paid by card and
voucher forms its own ``credit_card,voucher`` label.  These reports group the
order-grain table, whose GMV column is the order's payment times its line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import money, rounded_ratio, share_of_total
from bazaarlytics.operators.sql_model import with_fact


def _by_label(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_order"), F.sum("gmv").alias("_gmv")
    )


def payment_type_distribution(orders: DataFrame) -> DataFrame:
    """Orders, share of orders and AOV per payment label."""
    return _by_label(orders).select(
        "payment_type",
        "total_order",
        share_of_total("total_order").alias("total_order_rate"),
        rounded_ratio("_gmv", "total_order").alias("AOV"),
    ).orderBy(F.desc("total_order"), "payment_type")


def payment_type_share(orders: DataFrame) -> DataFrame:
    return _by_label(orders).select(
        "payment_type", "total_order", share_of_total("total_order").alias("total_order_rate")
    ).orderBy(F.desc("total_order"), "payment_type")


def installment_analysis(orders: DataFrame) -> DataFrame:
    """Orders, GMV and AOV per maximum instalment count."""
    g = orders.where(F.col("installment").isNotNull()).groupBy("installment").agg(
        F.count(F.lit(1)).alias("total_order"), F.sum("gmv").alias("_gmv")
    )
    return g.select(
        "installment", "total_order", money("_gmv").alias("total_gmv"), rounded_ratio("_gmv", "total_order").alias("AOV")
    ).orderBy(F.desc_nulls_last("AOV"), "installment")


def overall_aov(orders: DataFrame) -> DataFrame:
    """GMV over all fact orders divided by their number; unpaid orders stay in the count."""
    return orders.agg(rounded_ratio(F.sum("gmv"), F.count(F.lit(1))).alias("AOV"))


_LABELS = """
l AS (SELECT payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order, sum(total_payment) AS gmv
      FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type)"""

PAYMENT_TYPE_DISTRIBUTION_SQL = with_fact(
    "," + _LABELS + f"""
SELECT payment_type, total_order, {q.pct('total_order', 'sum(total_order) OVER ()')} AS total_order_rate,
       {q.r2('gmv', 'total_order', num_scale=2)} AS AOV
FROM l"""
)

PAYMENT_TYPE_SHARE_SQL = with_fact(
    "," + _LABELS + f"""
SELECT payment_type, total_order, {q.pct('total_order', 'sum(total_order) OVER ()')} AS total_order_rate FROM l"""
)

INSTALLMENT_ANALYSIS_SQL = with_fact(
    f"""
SELECT installment, total_order, CAST(gmv AS DOUBLE) AS total_gmv, {q.r2('gmv', 'total_order', num_scale=2)} AS AOV
FROM (SELECT installment, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order, sum(total_payment) AS gmv
      FROM fact WHERE installment IS NOT NULL GROUP BY installment)"""
)

OVERALL_AOV_SQL = with_fact(
    f"SELECT {q.r2('sum(total_payment)', 'count(DISTINCT order_id)', num_scale=2)} AS AOV FROM fact"
)
