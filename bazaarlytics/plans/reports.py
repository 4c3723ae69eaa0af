"""Report entry points: each takes a session and the place of the exports and returns a DataFrame.

The place is a folder, or ``catalog:<database>`` for exports that are catalog tables.

They share one ``MarketContext`` per folder and session, so the fact, calendar,
order-grain totals and segments are built once however many reports run.  Reports
that must be kept as tables (the fact, the calendar, the seller tiers, the product
dimension) are published as catalog tables of their own names and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlytics.operators import (
    comments,
    delivery,
    experience,
    forecasts,
    geography,
    history,
    model,
    overview,
    payments,
    products,
    profiles,
    quality,
    recommendations,
    retention,
    rfm,
    sellers,
    timeseries,
)
from bazaarlytics.plans.context import context
from bazaarlytics.sources.sinks import publish_table


# Star-schema preparation -------------------------------------------------------------

def date_range(spark: SparkSession, location: str) -> DataFrame:
    return model.date_range(context(spark, location).tables.raw("purchase_orders"))


def date_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Builds and publishes the calendar table."""
    ctx = context(spark, location)
    return publish_table(ctx.calendar, location, "date_dimension")


def payment_summary(spark: SparkSession, location: str) -> DataFrame:
    return model.payment_summary(context(spark, location).tables.payments)


def item_summary(spark: SparkSession, location: str) -> DataFrame:
    return model.item_summary(context(spark, location).tables.raw("order_lines"))


def valid_orders(spark: SparkSession, location: str) -> DataFrame:
    return model.valid_orders(context(spark, location).tables.raw("purchase_orders"))


def order_fact(spark: SparkSession, location: str) -> DataFrame:
    """Builds and publishes the order-line fact table."""
    ctx = context(spark, location)
    return publish_table(ctx.fact, location, "order_fact")


def order_fact_allocated(spark: SparkSession, location: str) -> DataFrame:
    return model.allocate_payment(context(spark, location).fact)


# Time series ---------------------------------------------------------------------------

def _ts(spark: SparkSession, location: str, fn) -> DataFrame:
    ctx = context(spark, location)
    return fn(ctx.calendar, ctx.order_totals)


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.monthly_trend)


def yearly_trend(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.yearly_trend)


def monthly_seasonality(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.monthly_seasonality)


def weekday_pattern(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.weekday_pattern)


def cumulative_metrics(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.cumulative_metrics)


def mom_growth(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.mom_growth)


def yoy_growth(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.yoy_growth)


def kpi_yoy(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.kpi_yoy)


def gmv_moving_average(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.gmv_moving_average)


def monthly_customers_approx(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.monthly_customers_approx)


def monthly_paid_gmv(spark: SparkSession, location: str) -> DataFrame:
    return _ts(spark, location, timeseries.monthly_paid_gmv)


def monthly_trend_allocated(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return timeseries.monthly_trend_allocated(ctx.calendar, timeseries.order_grain(ctx.fact), model.allocate_payment(ctx.fact))


# Order status ---------------------------------------------------------------------------

def order_status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return overview.order_status_breakdown(context(spark, location).orders)


def order_success_rate(spark: SparkSession, location: str) -> DataFrame:
    return overview.order_success_rate(context(spark, location).orders)


def order_outcome_rates(spark: SparkSession, location: str) -> DataFrame:
    return overview.order_outcome_rates(context(spark, location).orders)


# Cohorts and retention -------------------------------------------------------------------

def customer_count(spark: SparkSession, location: str) -> DataFrame:
    return retention.customer_count(context(spark, location).order_totals)


def first_order(spark: SparkSession, location: str) -> DataFrame:
    return retention.first_order(context(spark, location).order_totals)


def cohort_base(spark: SparkSession, location: str) -> DataFrame:
    return retention.cohort_base(context(spark, location).order_totals)


def avg_repeat_age(spark: SparkSession, location: str) -> DataFrame:
    return retention.avg_repeat_age(cohort_base(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return retention.cohort_retention(cohort_base(spark, location))


def cohort_matrix(spark: SparkSession, location: str) -> DataFrame:
    return retention.cohort_matrix(cohort_retention(spark, location))


def customer_segment(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).segments


def segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return retention.segment_summary(context(spark, location).segments)


def segment_distribution(spark: SparkSession, location: str) -> DataFrame:
    return retention.segment_distribution(context(spark, location).segments)


def delivery_by_segment(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return retention.delivery_by_segment(ctx.order_totals, ctx.segments)


def top_categories_by_segment(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return retention.top_categories_by_segment(ctx.fact, ctx.segments, ctx.tables.products)


def review_by_segment(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return retention.review_by_segment(ctx.order_totals, ctx.segments, ctx.review_orders)


def top_payment_by_segment(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return retention.top_payment_by_segment(ctx.order_totals, ctx.segments)


def reengagement_list(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return retention.reengagement_list(ctx.order_totals, ctx.segments)


def repeat_purchase_gap(spark: SparkSession, location: str) -> DataFrame:
    return retention.repeat_purchase_gap(context(spark, location).order_totals)


def churn_driver_profile(spark: SparkSession, location: str) -> DataFrame:
    return profiles.churn_driver_profile(
        segment_summary(spark, location), delivery_by_segment(spark, location), review_by_segment(spark, location)
    )


# RFM ---------------------------------------------------------------------------------------

def rfm_values(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).rfm_values


def rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).rfm_scores


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_segments(context(spark, location).rfm_scores)


def rfm_summary(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_summary(rfm_segments(spark, location))


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return profiles.customer_profile(
        ctx.segments, rfm_segments(spark, location), ctx.order_totals, ctx.orders, ctx.tables.buyers
    )


# Payments ------------------------------------------------------------------------------------

def payment_type_distribution(spark: SparkSession, location: str) -> DataFrame:
    return payments.payment_type_distribution(context(spark, location).order_totals)


def payment_type_share(spark: SparkSession, location: str) -> DataFrame:
    return payments.payment_type_share(context(spark, location).order_totals)


def installment_analysis(spark: SparkSession, location: str) -> DataFrame:
    return payments.installment_analysis(context(spark, location).order_totals)


def overall_aov(spark: SparkSession, location: str) -> DataFrame:
    return payments.overall_aov(context(spark, location).order_totals)


# Sellers -------------------------------------------------------------------------------------

def seller_count(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_count(context(spark, location).fact)


def seller_summary(spark: SparkSession, location: str) -> DataFrame:
    return sellers.by_share(context(spark, location).seller_totals)


def top_sellers_by_gmv(spark: SparkSession, location: str) -> DataFrame:
    return sellers.top_sellers_by_gmv(context(spark, location).seller_totals)


def top_sellers_by_repeat(spark: SparkSession, location: str) -> DataFrame:
    return sellers.top_sellers_by_repeat(context(spark, location).seller_totals)


def seller_segment(spark: SparkSession, location: str) -> DataFrame:
    """Builds and publishes the seller tier table."""
    ctx = context(spark, location)
    return publish_table(ctx.seller_segments, location, "seller_segment")


def seller_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_segment_summary(context(spark, location).seller_segments)


def seller_late_rate(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return sellers.seller_late_rate(ctx.fact, ctx.seller_segments)


def near_threshold_underperformers(spark: SparkSession, location: str) -> DataFrame:
    return sellers.near_threshold_underperformers(context(spark, location).seller_segments)


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return sellers.seller_scorecard(ctx.fact, ctx.seller_segments, ctx.tables.sellers)


def seller_late_flags(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_late_flags(context(spark, location).fact)


def seller_monthly_late_rate(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_monthly_late_rate(context(spark, location).fact)


def seller_monthly_gmv(spark: SparkSession, location: str) -> DataFrame:
    fact = context(spark, location).fact
    return sellers.seller_monthly_gmv(model.allocate_payment(fact, carry=("purchase_date", "qty_sold")))


# Delivery ------------------------------------------------------------------------------------

def delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_performance(context(spark, location).order_totals)


def late_buckets(spark: SparkSession, location: str) -> DataFrame:
    return delivery.late_buckets(context(spark, location).order_totals)


def monthly_delivery_trend(spark: SparkSession, location: str) -> DataFrame:
    return delivery.monthly_delivery_trend(context(spark, location).order_totals)


def lead_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return delivery.lead_time_quantiles(context(spark, location).fact)


def lead_time_same_state(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return delivery.lead_time_same_state(ctx.fact, ctx.tables.buyers, ctx.tables.sellers)


def severe_delay_concentration(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return delivery.severe_delay_concentration(ctx.fact, ctx.tables.buyers, ctx.tables.products)


# Products ------------------------------------------------------------------------------------

def product_summary(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return products.product_summary(ctx.fact_ext, ctx.tables.products)


def top_categories_by_gmv(spark: SparkSession, location: str) -> DataFrame:
    return products.top_categories_by_gmv(product_summary(spark, location))


def top_categories_by_orders(spark: SparkSession, location: str) -> DataFrame:
    return products.top_categories_by_orders(product_summary(spark, location))


def category_price_range(spark: SparkSession, location: str) -> DataFrame:
    return products.category_price_range(product_summary(spark, location))


def category_translated_summary(spark: SparkSession, location: str) -> DataFrame:
    t = context(spark, location).tables
    return products.category_translated_summary(product_summary(spark, location), t.translations)


def lowest_rated_category_sellers(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return products.lowest_rated_category_sellers(product_summary(spark, location), ctx.review_orders)


def product_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Builds and publishes the product dimension."""
    t = context(spark, location).tables
    dim = products.product_dimension(t.products, t.translations)
    return publish_table(dim, location, "product_dimension")


# Geography -----------------------------------------------------------------------------------

def customer_geography(spark: SparkSession, location: str) -> DataFrame:
    return geography.by_orders(context(spark, location).customer_cities)


def top_states(spark: SparkSession, location: str) -> DataFrame:
    return geography.states_of_cities(context(spark, location).customer_cities)


def customer_geography_folded(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return geography.customer_geography_folded(ctx.order_totals, ctx.tables.buyers)


def seller_geography(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return geography.seller_geography(ctx.fact, ctx.tables.sellers)


# Data quality --------------------------------------------------------------------------------

def review_per_order(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).review_orders


def payment_item_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return quality.payment_item_reconciliation(ctx.orders, ctx.units, ctx.tables.payments)


def reference_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return quality.reference_integrity_report(ctx.tables, {"purchase_orders": ctx.orders})


# Movements, causes and advice -------------------------------------------------------------

def segment_migration(spark: SparkSession, location: str) -> DataFrame:
    return history.segment_migration(context(spark, location).order_totals)


def seller_tier_history(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return history.seller_tier_history(ctx.fact, ctx.tables.reviews)


def cross_sell_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Products for potential loyalists."""
    loyal = rfm_segments(spark, location).where("segmentation = 'potential loyalist'")
    return recommendations.cross_sell_recommendations(product_summary(spark, location), loyal)


def review_term_scores(spark: SparkSession, location: str) -> DataFrame:
    return comments.review_term_scores(context(spark, location).tables.reviews)


def repeat_rate_by_first_experience(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return experience.repeat_rate_by_first_experience(ctx.order_totals, ctx.tables.reviews)


def late_delivery_causes(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return experience.late_delivery_causes(ctx.fact, ctx.tables.raw("purchase_orders"), ctx.tables.raw("order_lines"))


def local_supply_gaps(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return experience.local_supply_gaps(ctx.fact, ctx.tables.buyers, ctx.tables.sellers, ctx.tables.products)


def repeat_purchase_propensity(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return forecasts.repeat_purchase_propensity(ctx.order_totals, ctx.tables.reviews)


def late_delivery_risk(spark: SparkSession, location: str) -> DataFrame:
    t = context(spark, location).tables
    return forecasts.late_delivery_risk(t.raw("purchase_orders"), t.raw("order_lines"), t.buyers, t.sellers)
