"""Cohorts, retention and churn segments of customer persons.

Persons are ``customer_unique_id``; lines of orders whose buyer record is unknown
have a NULL person and form one group of their own, which distinct-person counts
skip and ordinary joins never match.  The latest purchase day (the anchor) is an
uncorrelated scalar subquery, evaluated once and shipped to the tasks as a literal.

Per-person work starts from the order-grain table and aggregates with partial
(map-side) aggregation before any shuffle, so a person with a huge number of orders
costs one small partial row per task rather than a hot reducer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import exact_quotient, money, pct, rounded_ratio
from bazaarlytics.functions.ranking import top_k_per_group
from bazaarlytics.operators.model import AMOUNT
from bazaarlytics.operators.sql_model import with_fact

REPEAT, CHURN, ONE_TIME = "repeat customer", "churn customer", "one-time customer"
PERSON = "customer_unique_id"


def anchor_day(orders: DataFrame) -> Column:
    """Latest purchase day over all fact orders, as a scalar subquery."""
    return orders.agg(F.max("purchase_date")).scalar()


def customer_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct(PERSON).alias("total_customer"))


def first_order(orders: DataFrame) -> DataFrame:
    """First purchase day and cohort month of each person (NULL person included)."""
    return orders.groupBy(PERSON).agg(F.min("purchase_date").alias("first_purchase")).select(
        PERSON, "first_purchase", F.date_format("first_purchase", "yyyy-MM").alias("cohort_month")
    )


def _month_index(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def cohort_base(orders: DataFrame) -> DataFrame:
    """Per person and active month: cohort month, age in months, orders, units, GMV."""
    monthly = orders.groupBy(PERSON, F.date_format("purchase_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("qty").alias("total_qty_sold"),
        F.sum("gmv").cast(AMOUNT).alias("total_gmv"),
    )
    person = F.col(PERSON)
    cohort = F.when(person.isNotNull(), F.min("order_month").over(Window.partitionBy(PERSON)))
    with_cohort = monthly.withColumn("cohort_month", cohort)
    return with_cohort.select(
        PERSON,
        "cohort_month",
        "order_month",
        (_month_index(F.col("order_month")) - _month_index(F.col("cohort_month"))).alias("cohort_age"),
        "total_order",
        "total_qty_sold",
        "total_gmv",
    )


def avg_repeat_age(base: DataFrame) -> DataFrame:
    """Mean cohort age of the later active months (age not 0), unrounded."""
    age = F.col("cohort_age")
    return base.where(age.isNotNull() & (age != 0)).agg(F.avg(age.cast("double")).alias("avg_repeat_order"))


def cohort_retention(base: DataFrame) -> DataFrame:
    """Active persons per (cohort, age) as a share of the cohort's age-0 size."""
    cells = base.groupBy("cohort_month", "cohort_age").agg(F.count_distinct(PERSON).alias("active_cust"))
    start = F.max(F.when(F.col("cohort_age") == 0, F.col("active_cust"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "cohort_age", "active_cust", pct(F.col("active_cust"), start).alias("retention_rate")
    ).orderBy("cohort_month", "cohort_age")


def cohort_matrix(retention: DataFrame, max_age: int = 20) -> DataFrame:
    """Retention in wide form: one row per cohort, ``month_0`` .. ``month_<max_age>``."""
    ages = list(range(max_age + 1))
    wide = retention.groupBy("cohort_month").pivot("cohort_age", ages).agg(F.first("retention_rate"))
    return wide.select("cohort_month", *[F.col(str(a)).alias(f"month_{a}") for a in ages]).orderBy("cohort_month")


def customer_segment(fact: DataFrame, churn_months: int = 5, as_of: date | None = None) -> DataFrame:
    """Repeat (two different purchase days), churn (last day on or before the cutoff) or one-time.

    The cutoff is the anchor day minus ``churn_months`` months, clamped to month end.
    """
    from bazaarlytics.operators.timeseries import order_grain

    return segment_persons(order_grain(fact), churn_months, as_of)


def up_to(orders: DataFrame, as_of: date | None) -> tuple[DataFrame, Column]:
    """The orders bought until a report day, and that day; without one, all and the latest purchase day."""
    if as_of is None:
        return orders, anchor_day(orders)
    return orders.where(F.col("purchase_date") <= F.lit(as_of)), F.lit(as_of)


def segment_persons(orders: DataFrame, churn_months: int = 5, as_of: date | None = None) -> DataFrame:
    """Each person's totals and retention segment as they stood on ``as_of``."""
    orders, today = up_to(orders, as_of)
    per = orders.groupBy(PERSON).agg(
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_order"),
        F.sum("qty").alias("total_qty_sold"),
        F.sum("gmv").cast(AMOUNT).alias("total_gmv"),
    )
    cutoff = F.add_months(today, -churn_months)
    segment = (
        F.when(F.col("first_order_date") != F.col("last_order_date"), F.lit(REPEAT))
        .when(F.col("last_order_date") <= cutoff, F.lit(CHURN))
        .otherwise(F.lit(ONE_TIME))
    )
    return per.withColumn("segment", segment)


def _segment_rollup(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.count_distinct(PERSON).alias("total_customer"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_qty_sold").alias("total_qty_sold"),
        F.sum("total_gmv").alias("_gmv"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, share of all segment rows, units, GMV and GMV share per segment."""
    all_rows = Window.partitionBy()
    return _segment_rollup(segments).select(
        "segment",
        "total_customer",
        pct(F.col("total_customer"), F.sum("_rows").over(all_rows)).alias("segment_rate"),
        "total_qty_sold",
        money("_gmv").alias("total_gmv"),
        pct(F.col("_gmv"), F.sum("_gmv").over(all_rows)).alias("gmv_contribution"),
    ).orderBy(F.desc("total_customer"), "segment")


def segment_distribution(segments: DataFrame) -> DataFrame:
    all_rows = Window.partitionBy()
    return _segment_rollup(segments).select(
        "segment",
        "total_customer",
        pct(F.col("total_customer"), F.sum("_rows").over(all_rows)).alias("total_customer_rate"),
    ).orderBy(F.desc("total_customer"), "segment")


def _lead() -> Column:
    return F.datediff("delivered_date", "purchase_date")


def _late() -> Column:
    return F.datediff("delivered_date", "estimated_date")


def delivery_by_segment(orders: DataFrame, segments: DataFrame, severe_days: int = 10) -> DataFrame:
    """Lead time (line-weighted) and late orders of delivered lines, per segment."""
    delivered = orders.where(F.col("delivered_date").isNotNull()).select(
        PERSON, "lines", _lead().alias("lead"), _late().alias("late")
    )
    j = delivered.join(segments.select(PERSON, "segment"), PERSON, "inner")
    g = j.groupBy("segment").agg(
        F.sum(F.col("lead") * F.col("lines")).alias("_lead_sum"),
        F.sum("lines").alias("_lines"),
        F.max("lead").alias("max_lead_time"),
        F.max("late").alias("max_late_time"),
        F.count(F.when(F.col("late") > 0, 1)).alias("total_late_delivery"),
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.when(F.col("late") > severe_days, 1)).alias("late_delivery_10days_up"),
    )
    return g.select(
        "segment",
        rounded_ratio("_lead_sum", "_lines").alias("avg_lead_time"),
        "max_lead_time",
        "max_late_time",
        pct("total_late_delivery", "_orders").alias("late_time_rate"),
        "total_late_delivery",
        "late_delivery_10days_up",
    ).orderBy("segment")


def top_categories_by_segment(
    fact: DataFrame, segments: DataFrame, products: DataFrame, n: int = 5, only: tuple[str, ...] | None = None
) -> DataFrame:
    """The ``n`` categories with most orders in each segment; a NULL category competes."""
    cats = products.select("product_id", F.col("product_category_name").alias("category_name"))
    pairs = fact.select(PERSON, "order_id", "product_id").join(cats, "product_id", "left").select(
        PERSON, "order_id", "category_name"
    ).distinct()
    seg = segments.select(PERSON, "segment")
    if only:
        seg = seg.where(F.col("segment").isin(*only))
    counts = pairs.join(seg, PERSON, "inner").groupBy("segment", "category_name").agg(
        F.count(F.lit(1)).alias("total_order")
    )
    top = top_k_per_group(counts, ["segment"], [F.desc("total_order"), F.asc_nulls_first("category_name")], n)
    return top.orderBy("segment", F.desc("total_order"), F.asc_nulls_first("category_name"))


def order_score(review_orders: DataFrame) -> DataFrame:
    """Each reviewed order's mean score rounded to 2 places, as an exact decimal."""
    return review_orders.select(
        "order_id", F.round(exact_quotient("score_sum", "score_count"), 2).alias("order_score")
    )


def review_by_segment(orders: DataFrame, segments: DataFrame, review_orders: DataFrame) -> DataFrame:
    """Mean of the rounded order scores of each segment's reviewed orders."""
    seg_orders = orders.select("order_id", PERSON).join(segments.select(PERSON, "segment"), PERSON, "inner")
    scored = seg_orders.join(order_score(review_orders), "order_id", "left")
    g = scored.groupBy("segment").agg(F.sum("order_score").alias("_s"), F.count("order_score").alias("_n"))
    return g.select("segment", rounded_ratio("_s", "_n").alias("score_review")).orderBy("segment")


def top_payment_by_segment(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """The payment label with most orders in each segment, ties by label."""
    paid = orders.where(F.col("payment_type").isNotNull()).select(PERSON, "payment_type")
    counts = paid.join(segments.select(PERSON, "segment"), PERSON, "inner").groupBy("segment", "payment_type").agg(
        F.count(F.lit(1)).alias("total_order")
    )
    return top_k_per_group(counts, ["segment"], [F.desc("total_order"), F.asc("payment_type")], 1).orderBy("segment")


def reengagement_list(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Persons whose anchor day falls in the fourth month after their last purchase."""
    anchor = anchor_day(orders)
    last = F.col("last_order_date")
    return segments.where(
        F.col(PERSON).isNotNull() & (F.add_months(last, 3) < anchor) & (anchor <= F.add_months(last, 4))
    ).select(PERSON, "last_order_date", "total_order", "total_gmv", "segment").orderBy(PERSON)


def repeat_purchase_gap(orders: DataFrame) -> DataFrame:
    """Mean days between consecutive purchase days of each person with at least two of them.

    The gaps between consecutive days sum to ``last - first``, so the mean gap is
    ``(last - first) / (days - 1)``: a plain aggregate with partial aggregation, with
    no per-person ordering and no window, whatever the number of a person's orders.
    """
    per = orders.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.count_distinct("purchase_date").alias("purchase_days"),
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
    )
    return per.where(F.col("purchase_days") >= 2).select(
        PERSON,
        "purchase_days",
        "first_order_date",
        "last_order_date",
        rounded_ratio(F.datediff("last_order_date", "first_order_date"), F.col("purchase_days") - 1).alias(
            "avg_gap_days"
        ),
    ).orderBy(PERSON)


# ---------------------------------------------------------------------------------------
# DuckDB restatements.

_SEGMENT_BODY = """
anchor AS (SELECT max(purchase_date) AS d FROM fact),
per AS (
    SELECT customer_unique_id, min(purchase_date) AS first_order_date, max(purchase_date) AS last_order_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_order, CAST(sum(qty_sold) AS BIGINT) AS total_qty_sold,
           CAST(sum(total_payment) AS DECIMAL(22,2)) AS total_gmv
    FROM fact GROUP BY customer_unique_id
),
seg AS (
    SELECT per.*, CASE WHEN first_order_date <> last_order_date THEN 'repeat customer'
                       WHEN last_order_date <= CAST(anchor.d - INTERVAL 5 MONTH AS DATE) THEN 'churn customer'
                       ELSE 'one-time customer' END AS segment
    FROM per, anchor
)"""

CUSTOMER_SEGMENT_SQL = with_fact("," + _SEGMENT_BODY + "\nSELECT * FROM seg")

CUSTOMER_COUNT_SQL = with_fact("SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customer FROM fact")

FIRST_ORDER_SQL = with_fact(
    "SELECT customer_unique_id, min(purchase_date) AS first_purchase, strftime(min(purchase_date), '%Y-%m') "
    "AS cohort_month FROM fact GROUP BY customer_unique_id"
)

_SEG_ROLLUP = """
roll AS (SELECT segment, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customer, count(*) AS n,
                CAST(sum(total_qty_sold) AS BIGINT) AS total_qty_sold, sum(total_gmv) AS gmv
         FROM seg GROUP BY segment)"""

SEGMENT_SUMMARY_SQL = with_fact(
    "," + _SEGMENT_BODY + "," + _SEG_ROLLUP + f"""
SELECT segment, total_customer, {q.pct('total_customer', 'sum(n) OVER ()')} AS segment_rate, total_qty_sold,
       CAST(gmv AS DOUBLE) AS total_gmv, {q.pct('gmv', 'sum(gmv) OVER ()', 2, 2)} AS gmv_contribution
FROM roll"""
)

SEGMENT_DISTRIBUTION_SQL = with_fact(
    "," + _SEGMENT_BODY + "," + _SEG_ROLLUP + f"""
SELECT segment, total_customer, {q.pct('total_customer', 'sum(n) OVER ()')} AS total_customer_rate FROM roll"""
)

DELIVERY_BY_SEGMENT_SQL = with_fact(
    "," + _SEGMENT_BODY + f""",
l AS (SELECT s.segment, f.order_id, CAST(f.delivered_date - f.purchase_date AS BIGINT) AS lead,
             CAST(f.delivered_date - f.estimated_date AS BIGINT) AS late
      FROM fact f JOIN seg s ON s.customer_unique_id = f.customer_unique_id
      WHERE f.delivered_date IS NOT NULL),
g AS (SELECT segment, sum(lead) AS ls, count(*) AS n, max(lead) AS max_lead_time, max(late) AS max_late_time,
             count(DISTINCT CASE WHEN late > 0 THEN order_id END) AS total_late_delivery,
             count(DISTINCT order_id) AS orders,
             count(DISTINCT CASE WHEN late > 10 THEN order_id END) AS severe
      FROM l GROUP BY segment)
SELECT segment, {q.r2('ls', 'n')} AS avg_lead_time, CAST(max_lead_time AS INTEGER) AS max_lead_time,
       CAST(max_late_time AS INTEGER) AS max_late_time,
       {q.pct('total_late_delivery', 'orders')} AS late_time_rate,
       CAST(total_late_delivery AS BIGINT) AS total_late_delivery, CAST(severe AS BIGINT) AS late_delivery_10days_up
FROM g"""
)

TOP_CATEGORIES_BY_SEGMENT_SQL = with_fact(
    "," + _SEGMENT_BODY + """,
c AS (SELECT s.segment, p.product_category_name AS category_name, CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_order
      FROM fact f JOIN seg s ON s.customer_unique_id = f.customer_unique_id
      LEFT JOIN catalog_products p ON p.product_id = f.product_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY total_order DESC, category_name ASC NULLS FIRST) AS rn
      FROM c)
SELECT segment, category_name, total_order FROM r WHERE rn <= 5"""
)

REVIEW_BY_SEGMENT_SQL = with_fact(
    "," + _SEGMENT_BODY + f""",
os AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM order_reviews GROUP BY order_id),
osr AS (SELECT order_id, sign(CAST(s AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n) // (2 * n)) AS h
        FROM os WHERE n > 0),
so AS (SELECT DISTINCT s.segment, f.order_id FROM fact f JOIN seg s ON s.customer_unique_id = f.customer_unique_id)
SELECT so.segment, {q.r2('sum(osr.h)', 'count(osr.h) * 100')} AS score_review
FROM so LEFT JOIN osr ON osr.order_id = so.order_id GROUP BY so.segment"""
)

TOP_PAYMENT_BY_SEGMENT_SQL = with_fact(
    "," + _SEGMENT_BODY + """,
c AS (SELECT s.segment, f.payment_type, CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_order
      FROM fact f JOIN seg s ON s.customer_unique_id = f.customer_unique_id
      WHERE f.payment_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY total_order DESC, payment_type) AS rn FROM c)
SELECT segment, payment_type, total_order FROM r WHERE rn = 1"""
)

REENGAGEMENT_LIST_SQL = with_fact(
    "," + _SEGMENT_BODY + """
SELECT customer_unique_id, last_order_date, total_order, total_gmv, segment
FROM seg, anchor
WHERE customer_unique_id IS NOT NULL
  AND CAST(last_order_date + INTERVAL 3 MONTH AS DATE) < anchor.d
  AND anchor.d <= CAST(last_order_date + INTERVAL 4 MONTH AS DATE)"""
)

REPEAT_PURCHASE_GAP_SQL = with_fact(
    f""",
d AS (SELECT DISTINCT customer_unique_id, purchase_date FROM fact WHERE customer_unique_id IS NOT NULL),
g AS (SELECT customer_unique_id, purchase_date,
             CAST(purchase_date - lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY purchase_date)
                  AS BIGINT) AS gap
      FROM d)
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS purchase_days, min(purchase_date) AS first_order_date,
       max(purchase_date) AS last_order_date, {q.r2('sum(gap)', 'count(gap)')} AS avg_gap_days
FROM g GROUP BY customer_unique_id HAVING count(*) >= 2"""
)
