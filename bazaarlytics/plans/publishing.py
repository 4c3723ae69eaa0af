"""Tables that clients find by name: the star schema and the dashboard's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlytics.operators import model, products
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import CATALOG, context, market_tables
from bazaarlytics.sources.sinks import name_table, publish_table

FACT_DATES = ("purchase_date", "delivered_date", "estimated_date")

DASHBOARD_EXPORTS = (
    "purchase_orders", "order_lines", "order_payments", "buyer_accounts", "order_reviews", "seller_accounts", "catalog_products",
)
DASHBOARD = (
    "kpi_yoy", "gmv_moving_average", "order_status_breakdown", "order_success_rate", "overall_aov", "payment_type_share",
    "top_categories_by_gmv", "top_states", "segment_distribution", "cohort_matrix", "rfm_summary", "churn_driver_profile",
    "top_categories_by_segment", "late_buckets", "top_sellers_by_gmv", "seller_segment", "seller_late_rate",
)


def with_missing_keys(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Add a row, otherwise NULL, for each key of the fact that the dimension lacks."""
    missing = fact.select(key).where(F.col(key).isNotNull()).distinct().join(dimension.select(key), key, "left_anti")
    return dimension.unionByName(missing, allowMissingColumns=True)


def fact_calendar(fact: DataFrame) -> DataFrame:
    """A calendar from the earliest to the latest date of any kind in the fact."""
    return model.calendar(fact.agg(F.least(*map(F.min, FACT_DATES)).alias("s"), F.greatest(*map(F.max, FACT_DATES)).alias("e")))


def star_schema_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the fact and its five dimensions as catalog tables; every key of the fact finds its row.

    Returns a row per table: its name, rows, and the rows added for keys that the exports lack.
    """
    ctx = context(spark, location)
    t, fact = ctx.tables, ctx.fact
    dimensions = {
        "dim_customer": (t.buyers, "customer_id"),
        "dim_seller": (t.sellers, "seller_id"),
        "dim_product": (products.product_dimension(t.products, t.translations), "product_id"),
    }
    whole = {"fact_order": fact, "dim_review": t.reviews, "dim_date": fact_calendar(fact)}
    done = [(name, publish_table(df, location, name).count(), 0) for name, df in whole.items()]
    for name, (dimension, key) in dimensions.items():
        rows = publish_table(with_missing_keys(dimension, fact, key), location, name).count()
        done.append((name, rows, rows - dimension.count()))
    return spark.createDataFrame(done, "table_name string, total_row bigint, added_row bigint")


def name_exports(spark: SparkSession, location: str) -> str:
    """Make the exports in a folder catalog tables of the current database, where their files lie; returns its location."""
    if location.startswith(CATALOG):
        return location
    tables = market_tables(spark, location)
    for name in (*DASHBOARD_EXPORTS, "category_translation"):
        name_table(spark, name, tables.path(name), tables.raw(name).schema)
    return CATALOG + spark.catalog.currentDatabase()


def dashboard_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish every report of the dashboard as a catalog table of its name, from exports read by name.

    Returns a row per table: its name and rows.
    """
    exports = name_exports(spark, location)
    done = [(name, publish_table(getattr(reports, name)(spark, exports), exports, name).count()) for name in DASHBOARD]
    return spark.createDataFrame(done, "table_name string, total_row bigint")
