"""Data-quality operators: review reduction per order, payment/unit reconciliation, referential
integrity of the exports.

These run straight on the exports.  Each is a handful of aggregations and anti-joins;
the anti-joins read only the key columns, which Catalyst prunes at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions.ratios import rounded_ratio
from bazaarlytics.sources.tables import drop_copies

# (child table, child column, parent table, parent column) of each foreign-key relation.
RELATIONS = (
    ("purchase_orders", "customer_id", "buyer_accounts", "customer_id"),
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
    ("order_reviews", "order_id", "purchase_orders", "order_id"),
    ("order_lines", "seller_id", "seller_accounts", "seller_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("catalog_products", "product_category_name", "category_translation", "product_category_name"),
)


def review_per_order(reviews: DataFrame) -> DataFrame:
    """Score sum, score count, review rows and rounded mean score per reviewed order."""
    g = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_count"),
        F.count(F.lit(1)).alias("review_rows"),
    )
    return g.select(
        "order_id", "score_sum", "score_count", "review_rows", rounded_ratio("score_sum", "score_count").alias("avg_score")
    )


def payment_item_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their units' price plus freight, or lacking either."""
    o = drop_copies(orders, "purchase_orders", ["order_id", "order_status"])
    units = drop_copies(lines, "order_lines", ["order_id", "order_item_id", "price", "freight_value"])
    items = units.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(22,2)").alias("item_total")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(22,2)").alias("paid_total"))
    j = o.join(items, "order_id", "left").join(paid, "order_id", "left")
    it, pt = F.col("item_total"), F.col("paid_total")
    issue = (
        F.when(it.isNull() & pt.isNull(), "neither")
        .when(it.isNull(), "no_units")
        .when(pt.isNull(), "no_payment")
        .otherwise("mismatch")
    )
    return j.where(it.isNull() | pt.isNull() | (it != pt)).select(
        "order_id", "order_status", "item_total", "paid_total", (pt - it).cast("decimal(22,2)").alias("difference"),
        issue.alias("issue"),
    ).orderBy("order_id")


def reference_integrity_report(tables, registers: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per foreign-key relation: child rows with a key, those without a parent, and their distinct keys.

    ``tables`` maps export name to DataFrame (or is a ``MarketTables``).  ``registers`` holds copies of
    some exports in which parent keys are looked up instead, for example because they lie in buckets by key.
    """
    get = tables.raw if hasattr(tables, "raw") else tables.__getitem__
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        # Child keys are counted first (partial aggregation), so a hot key is one row
        # per task before it meets the parent keys.
        keys = get(child).where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        register = (registers or {}).get(parent)
        parents = (get(parent) if register is None else register).select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        flagged = keys.join(parents.withColumn("_hit", F.lit(True)), "_k", "left")
        dangling = F.col("_hit").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).alias("dangling_rows"),
                F.count(F.when(dangling, 1)).alias("dangling_keys"),
            ).select(F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("relation"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REVIEW_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(review_score) AS BIGINT) AS score_sum, CAST(count(review_score) AS BIGINT) AS score_count,
       CAST(count(*) AS BIGINT) AS review_rows,
       CASE WHEN count(review_score) = 0 THEN NULL
            ELSE CAST(sign(sum(review_score)) * ((2 * abs(CAST(sum(review_score) AS HUGEINT)) * 100 + count(review_score))
                      // (2 * count(review_score))) AS DOUBLE) / 100 END AS avg_score
FROM order_reviews GROUP BY order_id
"""

PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM (SELECT DISTINCT * FROM purchase_orders)),
i AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(22,2)) AS item_total
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS paid_total FROM order_payments GROUP BY order_id)
SELECT o.order_id, o.order_status, i.item_total, p.paid_total,
       CAST(p.paid_total - i.item_total AS DECIMAL(22,2)) AS difference,
       CASE WHEN i.item_total IS NULL AND p.paid_total IS NULL THEN 'neither'
            WHEN i.item_total IS NULL THEN 'no_units'
            WHEN p.paid_total IS NULL THEN 'no_payment' ELSE 'mismatch' END AS issue
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
WHERE i.item_total IS NULL OR p.paid_total IS NULL OR i.item_total <> p.paid_total
"""

REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc} -> {p}.{pc}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE x.{pc} IS NULL) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT CASE WHEN x.{pc} IS NULL THEN c.{cc} END) AS BIGINT) AS dangling_keys
FROM {c} c LEFT JOIN (SELECT DISTINCT {pc} FROM {p} WHERE {pc} IS NOT NULL) x ON x.{pc} = c.{cc}
WHERE c.{cc} IS NOT NULL"""
    for c, cc, p, pc in RELATIONS
)
