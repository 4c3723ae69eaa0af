"""Profiles that join several reports: the churn-driver comparison and the per-person profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.operators.retention import PERSON
from bazaarlytics.operators.sql_model import ORDER_FACT_SQL


def churn_driver_profile(summary: DataFrame, delivery: DataFrame, review: DataFrame) -> DataFrame:
    """Segment size, delivery experience and review score side by side (small report tables)."""
    return summary.select("segment", "total_customer", "segment_rate").join(
        delivery.select("segment", "avg_lead_time", "late_time_rate", "late_delivery_10days_up"), "segment", "left"
    ).join(review.select("segment", "score_review"), "segment", "left").orderBy("segment")


def _seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def customer_profile(
    segments: DataFrame, rfm: DataFrame, orders: DataFrame, raw_orders: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Per person: retention segment, RFM segment, state of the latest order's buyer record,
    and the payment label used on most orders.

    Both picks are ``min_by`` aggregates (partial, skew-safe) rather than windows, so a
    person with very many orders never lands whole in one task.
    """
    stamps = raw_orders.select("order_id", "order_purchase_timestamp").distinct()
    person_orders = orders.where(F.col(PERSON).isNotNull()).select(PERSON, "order_id", "customer_id", "payment_type")
    timed = person_orders.join(stamps, "order_id", "inner")
    latest = timed.groupBy(PERSON).agg(
        F.min_by("customer_id", F.struct(-_seconds(F.col("order_purchase_timestamp")), F.col("order_id"))).alias(
            "_buyer"
        )
    )
    home = latest.join(
        buyers.select(F.col("customer_id").alias("_buyer"), F.col("customer_state").alias("home_state")), "_buyer", "left"
    ).select(PERSON, "home_state")
    labels = person_orders.where(F.col("payment_type").isNotNull()).groupBy(PERSON, "payment_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    preferred = labels.groupBy(PERSON).agg(
        F.min_by("payment_type", F.struct(-F.col("_n"), F.col("payment_type"))).alias("preferred_payment")
    )
    base = segments.where(F.col(PERSON).isNotNull()).select(PERSON, "segment", "total_order")
    return (
        base.join(rfm.select(PERSON, "segmentation", "total_score"), PERSON, "left")
        .join(home, PERSON, "left")
        .join(preferred, PERSON, "left")
        .select(PERSON, "segment", "total_order", "segmentation", "total_score", "home_state", "preferred_payment")
    )


def churn_driver_profile_sql(summary_sql: str, delivery_sql: str, review_sql: str) -> str:
    return f"""
SELECT s.segment, s.total_customer, s.segment_rate, d.avg_lead_time, d.late_time_rate, d.late_delivery_10days_up,
       r.score_review
FROM ({summary_sql}) s LEFT JOIN ({delivery_sql}) d USING (segment) LEFT JOIN ({review_sql}) r USING (segment)"""


def customer_profile_sql(segment_sql: str, rfm_sql: str) -> str:
    return f"""
WITH seg AS ({segment_sql}), rfm AS ({rfm_sql}), f AS ({ORDER_FACT_SQL}),
po AS (SELECT DISTINCT f.customer_unique_id, f.order_id, f.customer_id, f.payment_type, o.order_purchase_timestamp
       FROM f JOIN (SELECT DISTINCT * FROM purchase_orders) o ON o.order_id = f.order_id
       WHERE f.customer_unique_id IS NOT NULL),
latest AS (SELECT customer_unique_id, customer_id,
                  row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id)
                      AS rn
           FROM po),
home AS (SELECT l.customer_unique_id, b.customer_state AS home_state
         FROM latest l LEFT JOIN buyer_accounts b ON b.customer_id = l.customer_id WHERE l.rn = 1),
pay AS (SELECT customer_unique_id, payment_type, count(DISTINCT order_id) AS n FROM po
        WHERE payment_type IS NOT NULL GROUP BY 1, 2),
pref AS (SELECT customer_unique_id, payment_type AS preferred_payment,
                row_number() OVER (PARTITION BY customer_unique_id ORDER BY n DESC, payment_type) AS rn FROM pay)
SELECT seg.customer_unique_id, seg.segment, seg.total_order, rfm.segmentation, rfm.total_score, home.home_state,
       pref.preferred_payment
FROM seg LEFT JOIN rfm USING (customer_unique_id) LEFT JOIN home USING (customer_unique_id)
LEFT JOIN pref ON pref.customer_unique_id = seg.customer_unique_id AND pref.rn = 1
WHERE seg.customer_unique_id IS NOT NULL"""


def _restatements() -> tuple[str, str]:
    from bazaarlytics.operators import retention, rfm

    churn = churn_driver_profile_sql(
        retention.SEGMENT_SUMMARY_SQL, retention.DELIVERY_BY_SEGMENT_SQL, retention.REVIEW_BY_SEGMENT_SQL
    )
    profile = customer_profile_sql(retention.CUSTOMER_SEGMENT_SQL, rfm.RFM_SEGMENTS_SQL)
    return churn, profile


CHURN_DRIVER_PROFILE_SQL, CUSTOMER_PROFILE_SQL = _restatements()
