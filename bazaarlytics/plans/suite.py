"""The report suite: build the fact and calendar once, publish them, then run and publish every report.

The fact and calendar are built once, written into the shared folder and published as
tables; every report reads the written copies.  The tables that reports share are built
first; the reports then run a few at a time, so that short ones don't leave the cluster
idle, and each is written under ``<output root>/reports/<name>``.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from bazaarlytics.plans import context as contexts
from bazaarlytics.plans import reports
from bazaarlytics.sources.sinks import publish, table_location

# Reports by area: time series, status, retention, RFM, payments, sellers,
# delivery, products, geography, quality.
SUITE = (
    "monthly_trend", "yearly_trend", "monthly_seasonality", "weekday_pattern", "cumulative_metrics", "mom_growth",
    "yoy_growth", "kpi_yoy", "gmv_moving_average", "monthly_customers_approx", "monthly_paid_gmv",
    "monthly_trend_allocated",
    "order_status_breakdown", "order_success_rate", "order_outcome_rates",
    "customer_count", "first_order", "cohort_base", "avg_repeat_age", "cohort_retention", "cohort_matrix",
    "customer_segment", "segment_summary", "segment_distribution", "delivery_by_segment",
    "top_categories_by_segment", "review_by_segment", "top_payment_by_segment", "reengagement_list", "repeat_purchase_gap",
    "churn_driver_profile",
    "rfm_values", "rfm_scores", "rfm_segments", "rfm_summary", "customer_profile",
    "payment_type_distribution", "payment_type_share", "installment_analysis", "overall_aov",
    "seller_count", "seller_summary", "top_sellers_by_gmv", "top_sellers_by_repeat", "seller_segment",
    "seller_segment_summary", "seller_late_rate", "near_threshold_underperformers", "seller_scorecard",
    "seller_late_flags", "seller_monthly_late_rate", "seller_monthly_gmv",
    "delivery_performance", "late_buckets", "monthly_delivery_trend", "lead_time_quantiles",
    "lead_time_same_state", "severe_delay_concentration",
    "product_summary", "top_categories_by_gmv", "top_categories_by_orders", "category_price_range",
    "category_translated_summary", "lowest_rated_category_sellers", "product_dimension",
    "customer_geography", "top_states", "customer_geography_folded", "seller_geography",
    "review_per_order", "payment_item_reconciliation", "reference_integrity_report",
)


SHARED = ("order_totals", "segments", "review_orders", "seller_segments", "seller_totals", "customer_cities", "rfm_scores")


def run_suite(spark: SparkSession, location: str, out_root: str, at_once: int = 4) -> DataFrame:
    """Run every report of ``SUITE`` on the exports at ``location``; returns (step, report, rows, path)."""
    contexts.release(spark, location)
    ctx = contexts.context(spark, location)
    fact_path = os.path.join(out_root, "order_fact")
    calendar_path = os.path.join(out_root, "date_dimension")
    publish(ctx.fact, fact_path)
    publish(ctx.calendar, calendar_path)
    done = [("order_fact", spark.read.parquet(fact_path).count(), fact_path),
            ("date_dimension", spark.read.parquet(calendar_path).count(), calendar_path)]
    for name in SHARED:
        getattr(ctx, name)

    def write(name: str) -> tuple[str, int, str]:
        path = os.path.join(out_root, "reports", name)
        publish(getattr(reports, name)(spark, location), path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(at_once) as pool:
        done += pool.map(write, SUITE)
    return spark.createDataFrame(
        [(i + 1, *d) for i, d in enumerate(done)], "step int, report string, rows bigint, path string"
    )


def report_suite_run(spark: SparkSession, location: str) -> DataFrame:
    return run_suite(spark, location, table_location(spark, location, "suite"))
