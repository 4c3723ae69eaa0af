"""Product reports: lines with category and unit price, top categories, price ranges,
lowest-rated category-seller pairs, and the product dimension with translated names.

The unit price of a line is that of its lowest ``(order_item_id, price, freight_value)``
unit, picked in the same aggregation that collapses units into lines, so no second
pass over the units is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import rounded_ratio
from bazaarlytics.operators.sql_model import ORDER_FACT_SQL

PRODUCT_ATTRIBUTES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def product_summary(fact_ext: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact line with its category and one unit's price and freight."""
    cats = products.select("product_id", F.col("product_category_name").alias("category_name"))
    return fact_ext.join(cats, "product_id", "left").select(
        "order_id",
        "product_id",
        "category_name",
        "seller_id",
        "customer_unique_id",
        "qty_sold",
        F.col("unit_price").alias("price"),
        F.col("unit_freight").alias("freight_value"),
        F.col("actual_price").alias("total_price"),
        F.col("total_payment").alias("total_gmv"),
    )


def _by_category(summary: DataFrame) -> DataFrame:
    return summary.groupBy("category_name").agg(
        F.sum("total_gmv").alias("_gmv"),
        F.count_distinct("order_id").alias("total_order"),
        F.sum("price").alias("_ps"),
        F.count("price").alias("_pn"),
        F.max("price").alias("_max"),
        F.min("price").alias("_min"),
    )


def top_categories_by_gmv(summary: DataFrame, n: int = 5) -> DataFrame:
    g = _by_category(summary).orderBy(F.desc("_gmv"), F.asc_nulls_first("category_name")).limit(n)
    return g.select("category_name", rounded_ratio("_ps", "_pn").alias("avg_price"),
                    F.round("_gmv", 2).cast("double").alias("gmv_value"))


def top_categories_by_orders(summary: DataFrame, n: int = 5) -> DataFrame:
    g = _by_category(summary).orderBy(F.desc("total_order"), F.asc_nulls_first("category_name")).limit(n)
    return g.select("category_name", rounded_ratio("_ps", "_pn").alias("avg_price"), "total_order")


def category_price_range(summary: DataFrame) -> DataFrame:
    return _by_category(summary).select(
        "category_name",
        F.col("_max").cast("double").alias("max_price"),
        F.col("_min").cast("double").alias("min_price"),
        rounded_ratio("_ps", "_pn").alias("avg_price"),
    ).orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("category_name"))


def lowest_rated_category_sellers(summary: DataFrame, review_orders: DataFrame, min_orders: int = 500,
                                  n: int = 10) -> DataFrame:
    """Among (category, seller) pairs with more than ``min_orders`` orders, the ``n`` lowest rated.

    Scores are line-by-review pairs, reduced per order before the join so lines are not
    multiplied; the ranking uses the rounded mean, NULL lowest.
    """
    j = summary.join(review_orders, "order_id", "left")
    g = j.groupBy("category_name", "seller_id").agg(
        F.count_distinct("order_id").alias("total_order"),
        F.sum("score_sum").alias("_ss"),
        F.sum("score_count").alias("_sc"),
    ).where(F.col("total_order") > min_orders)
    scored = g.select("category_name", "seller_id", "total_order",
                      rounded_ratio("_ss", "_sc").alias("avg_review_score"))
    return scored.orderBy(
        F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("category_name"), F.asc_nulls_first("seller_id")
    ).limit(n)


def product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Products with the English category name (exact match), attributes unchanged."""
    t = translations.select(
        F.col("product_category_name").alias("_cat"), F.col("product_category_name_english").alias("category_name_english")
    )
    j = products.join(t, products["product_category_name"] == t["_cat"], "left")
    return j.select("product_id", "product_category_name", "category_name_english", *PRODUCT_ATTRIBUTES)



def category_translated_summary(summary: DataFrame, translations: DataFrame) -> DataFrame:
    """Orders, GMV and mean unit price per category under its English name, highest GMV first.

    A category without a translation keeps its own name.  The translation table is
    first reduced to one English name per category (the smallest, if a category is
    listed more than once), so the join cannot repeat lines; it has one row per
    category, and the lines are mapped to English names before grouping so orders
    spanning two categories with one English name count once.
    """
    names = translations.groupBy(F.col("product_category_name").alias("_cat")).agg(
        F.min("product_category_name_english").alias("_english")
    )
    mapped = summary.join(names, summary["category_name"] == names["_cat"], "left").withColumn(
        "category_name", F.coalesce("_english", "category_name")
    )
    g = _by_category(mapped)
    return g.select(
        F.col("category_name").alias("category_name_english"),
        "total_order",
        F.round("_gmv", 2).cast("double").alias("gmv_value"),
        rounded_ratio("_ps", "_pn").alias("avg_price"),
    ).orderBy(F.desc_nulls_last("gmv_value"), F.asc_nulls_first("category_name_english"))


# ---------------------------------------------------------------------------------------
# DuckDB restatements.

PRODUCT_SUMMARY_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
u AS (SELECT order_id, product_id, seller_id, price, freight_value,
             row_number() OVER (PARTITION BY order_id, product_id, seller_id
                                ORDER BY order_item_id, price, freight_value) AS rn
      FROM (SELECT DISTINCT * FROM order_lines))
SELECT f.order_id, f.product_id, p.product_category_name AS category_name, f.seller_id, f.customer_unique_id,
       f.qty_sold, u.price, u.freight_value, f.actual_price AS total_price, f.total_payment AS total_gmv
FROM f
JOIN u ON u.order_id = f.order_id AND u.product_id = f.product_id AND u.seller_id = f.seller_id AND u.rn = 1
LEFT JOIN catalog_products p ON p.product_id = f.product_id
"""

_PS = f"ps AS ({PRODUCT_SUMMARY_SQL})"

TOP_CATEGORIES_BY_GMV_SQL = f"""
WITH {_PS}
SELECT category_name, {q.r2('sum(price)', 'count(price)', num_scale=2)} AS avg_price,
       CAST(sum(total_gmv) AS DOUBLE) AS gmv_value
FROM ps GROUP BY category_name
ORDER BY sum(total_gmv) DESC, category_name ASC NULLS FIRST LIMIT 5
"""

TOP_CATEGORIES_BY_ORDERS_SQL = f"""
WITH {_PS}
SELECT category_name, {q.r2('sum(price)', 'count(price)', num_scale=2)} AS avg_price,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_order
FROM ps GROUP BY category_name
ORDER BY total_order DESC, category_name ASC NULLS FIRST LIMIT 5
"""

CATEGORY_PRICE_RANGE_SQL = f"""
WITH {_PS}
SELECT category_name, CAST(max(price) AS DOUBLE) AS max_price, CAST(min(price) AS DOUBLE) AS min_price,
       {q.r2('sum(price)', 'count(price)', num_scale=2)} AS avg_price
FROM ps GROUP BY category_name
"""

LOWEST_RATED_CATEGORY_SELLERS_SQL = f"""
WITH {_PS},
pr AS (SELECT ps.*, r.review_score FROM ps LEFT JOIN order_reviews r ON r.order_id = ps.order_id),
g AS (SELECT category_name, seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order,
             {q.r2('sum(review_score)', 'count(review_score)')} AS avg_review_score
      FROM pr GROUP BY category_name, seller_id)
SELECT * FROM g WHERE total_order > 500
ORDER BY avg_review_score ASC NULLS FIRST, category_name ASC NULLS FIRST, seller_id ASC NULLS FIRST LIMIT 10
"""

PRODUCT_DIMENSION_SQL = f"""
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_name_english,
       {', '.join('p.' + c for c in PRODUCT_ATTRIBUTES)}
FROM catalog_products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
"""

CATEGORY_TRANSLATED_SUMMARY_SQL = f"""
WITH {_PS},
names AS (SELECT product_category_name, min(product_category_name_english) AS english
          FROM category_translation GROUP BY product_category_name),
m AS (SELECT coalesce(n.english, ps.category_name) AS category_name_english, ps.*
      FROM ps LEFT JOIN names n ON n.product_category_name = ps.category_name)
SELECT category_name_english, CAST(count(DISTINCT order_id) AS BIGINT) AS total_order,
       CAST(sum(total_gmv) AS DOUBLE) AS gmv_value,
       {q.r2('sum(price)', 'count(price)', num_scale=2)} AS avg_price
FROM m GROUP BY category_name_english
ORDER BY gmv_value DESC NULLS LAST, category_name_english ASC NULLS FIRST
"""
