"""Each report equals its plain-SQL restatement run by DuckDB over the same exports.

The restatements work at line grain with exact-row DISTINCT, engine-native NTILE and
row-multiplying review joins, so they check the pre-aggregated Spark plans.  They run
on the 0.01 scale tables and on the small copy with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from bazaarlytics.operators import (
    delivery,
    geography,
    overview,
    payments,
    products,
    profiles,
    quality,
    retention,
    rfm,
    sellers,
    sql_model,
    timeseries,
)
from bazaarlytics.plans import reports

from compare import assert_same_rows
from conftest import data_dir, duck_for

RESTATED = {
    "date_range": sql_model.DATE_RANGE_SQL,
    "date_dimension": sql_model.DATE_DIMENSION_SQL,
    "payment_summary": sql_model.PAYMENT_SUMMARY_SQL,
    "item_summary": sql_model.ITEM_SUMMARY_SQL,
    "valid_orders": sql_model.VALID_ORDERS_SQL,
    "order_fact": sql_model.ORDER_FACT_SQL,
    "order_fact_allocated": sql_model.ORDER_FACT_ALLOCATED_SQL,
    "monthly_trend": timeseries.MONTHLY_TREND_SQL,
    "yearly_trend": timeseries.YEARLY_TREND_SQL,
    "monthly_seasonality": timeseries.MONTHLY_SEASONALITY_SQL,
    "weekday_pattern": timeseries.WEEKDAY_PATTERN_SQL,
    "cumulative_metrics": timeseries.CUMULATIVE_METRICS_SQL,
    "mom_growth": timeseries.MOM_GROWTH_SQL,
    "yoy_growth": timeseries.YOY_GROWTH_SQL,
    "kpi_yoy": timeseries.KPI_YOY_SQL,
    "gmv_moving_average": timeseries.GMV_MOVING_AVERAGE_SQL,
    "monthly_paid_gmv": timeseries.MONTHLY_PAID_GMV_SQL,
    "monthly_trend_allocated": timeseries.MONTHLY_TREND_ALLOCATED_SQL,
    "order_status_breakdown": overview.ORDER_STATUS_BREAKDOWN_SQL,
    "order_success_rate": overview.ORDER_SUCCESS_RATE_SQL,
    "order_outcome_rates": overview.ORDER_OUTCOME_RATES_SQL,
    "customer_count": retention.CUSTOMER_COUNT_SQL,
    "first_order": retention.FIRST_ORDER_SQL,
    "customer_segment": retention.CUSTOMER_SEGMENT_SQL,
    "segment_summary": retention.SEGMENT_SUMMARY_SQL,
    "segment_distribution": retention.SEGMENT_DISTRIBUTION_SQL,
    "delivery_by_segment": retention.DELIVERY_BY_SEGMENT_SQL,
    "top_categories_by_segment": retention.TOP_CATEGORIES_BY_SEGMENT_SQL,
    "review_by_segment": retention.REVIEW_BY_SEGMENT_SQL,
    "top_payment_by_segment": retention.TOP_PAYMENT_BY_SEGMENT_SQL,
    "reengagement_list": retention.REENGAGEMENT_LIST_SQL,
    "repeat_purchase_gap": retention.REPEAT_PURCHASE_GAP_SQL,
    "churn_driver_profile": profiles.CHURN_DRIVER_PROFILE_SQL,
    "customer_profile": profiles.CUSTOMER_PROFILE_SQL,
    "rfm_values": rfm.RFM_VALUES_SQL,
    "rfm_scores": rfm.RFM_SCORES_SQL,
    "rfm_segments": rfm.RFM_SEGMENTS_SQL,
    "rfm_summary": rfm.RFM_SUMMARY_SQL,
    "payment_type_distribution": payments.PAYMENT_TYPE_DISTRIBUTION_SQL,
    "payment_type_share": payments.PAYMENT_TYPE_SHARE_SQL,
    "installment_analysis": payments.INSTALLMENT_ANALYSIS_SQL,
    "overall_aov": payments.OVERALL_AOV_SQL,
    "seller_count": sellers.SELLER_COUNT_SQL,
    "seller_summary": sellers.SELLER_SUMMARY_SQL,
    "top_sellers_by_gmv": sellers.TOP_SELLERS_BY_GMV_SQL,
    "top_sellers_by_repeat": sellers.TOP_SELLERS_BY_REPEAT_SQL,
    "seller_segment": sellers.SELLER_SEGMENT_SQL,
    "seller_segment_summary": sellers.SELLER_SEGMENT_SUMMARY_SQL,
    "near_threshold_underperformers": sellers.NEAR_THRESHOLD_UNDERPERFORMERS_SQL,
    "seller_late_flags": sellers.SELLER_LATE_FLAGS_SQL,
    "seller_monthly_late_rate": sellers.SELLER_MONTHLY_LATE_RATE_SQL,
    "seller_monthly_gmv": sellers.SELLER_MONTHLY_GMV_SQL,
    "delivery_performance": delivery.DELIVERY_PERFORMANCE_SQL,
    "late_buckets": delivery.LATE_BUCKETS_SQL,
    "monthly_delivery_trend": delivery.MONTHLY_DELIVERY_TREND_SQL,
    "lead_time_same_state": delivery.LEAD_TIME_SAME_STATE_SQL,
    "severe_delay_concentration": delivery.SEVERE_DELAY_CONCENTRATION_SQL,
    "product_summary": products.PRODUCT_SUMMARY_SQL,
    "top_categories_by_gmv": products.TOP_CATEGORIES_BY_GMV_SQL,
    "top_categories_by_orders": products.TOP_CATEGORIES_BY_ORDERS_SQL,
    "category_price_range": products.CATEGORY_PRICE_RANGE_SQL,
    "category_translated_summary": products.CATEGORY_TRANSLATED_SUMMARY_SQL,
    "lowest_rated_category_sellers": products.LOWEST_RATED_CATEGORY_SELLERS_SQL,
    "product_dimension": products.PRODUCT_DIMENSION_SQL,
    "customer_geography": geography.CUSTOMER_GEOGRAPHY_SQL,
    "top_states": geography.TOP_STATES_SQL,
    "customer_geography_folded": geography.CUSTOMER_GEOGRAPHY_FOLDED_SQL,
    "seller_geography": geography.SELLER_GEOGRAPHY_SQL,
    "review_per_order": quality.REVIEW_PER_ORDER_SQL,
    "payment_item_reconciliation": quality.PAYMENT_ITEM_RECONCILIATION_SQL,
    "reference_integrity_report": quality.REFERENCE_INTEGRITY_REPORT_SQL,
}

FOLDERS = ("sf0.01", "odd")
_DUCKS: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(data_dir(folder))
    return _DUCKS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(RESTATED))
def test_report_matches_restatement(spark, name, folder):
    df = getattr(reports, name)(spark, data_dir(folder))
    got = df.collect()
    want = _duck(folder).sql(RESTATED[name])
    assert list(df.columns) == [c for c in want.columns], (df.columns, want.columns)
    assert_same_rows(got, want.fetchall(), name)
