"""Order-status reports over all raw orders (valid or not), for the business overview.

Re-sent copies of an order are identical rows, so counting distinct ``order_id`` per
status equals counting the de-duplicated rows, without a separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import pct

LIFECYCLE = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable")


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders and share of all orders per status (NULL its own row), in lifecycle order."""
    g = orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("total_order"))
    position = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in LIFECYCLE]), F.col("order_status")), F.lit(0))
    return g.select(
        "order_status",
        "total_order",
        pct(F.col("total_order"), F.sum("total_order").over(Window.partitionBy())).alias("rate_order"),
    ).orderBy(position, F.asc_nulls_first("order_status"))


def order_outcome_rates(orders: DataFrame, statuses: tuple[str, ...] = ("delivered", "canceled", "unavailable")) -> DataFrame:
    """The rows of the given statuses, with shares taken over all orders."""
    return order_status_breakdown(orders).where(F.col("order_status").isin(*statuses))


def order_success_rate(orders: DataFrame) -> DataFrame:
    """Orders with status exactly ``delivered`` and their share of all orders (one row, also if 0)."""
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    each = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(delivered).alias("_delivered"))
    g = each.agg(F.count_if("_delivered").alias("total_order"), F.count("*").alias("_all"))
    return g.select(F.lit("delivered").alias("order_status"), "total_order", pct("total_order", "_all").alias("rate_order"))


_STATUS = f"""
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
s AS (SELECT order_status, CAST(count(*) AS BIGINT) AS total_order FROM o GROUP BY order_status)
SELECT order_status, total_order, {q.pct('total_order', 'sum(total_order) OVER ()')} AS rate_order FROM s"""

ORDER_STATUS_BREAKDOWN_SQL = _STATUS

ORDER_OUTCOME_RATES_SQL = (
    f"SELECT * FROM ({_STATUS}) WHERE order_status IN ('delivered', 'canceled', 'unavailable')"
)

ORDER_SUCCESS_RATE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT 'delivered' AS order_status, CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS total_order,
       {q.pct("count(*) FILTER (WHERE order_status = 'delivered')", 'count(*)')} AS rate_order
FROM o"""
