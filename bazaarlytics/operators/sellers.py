"""Seller reports: summary per registered seller, top lists, review-and-volume tiers, late rates, flags.

Seller activity is heavily skewed (one seller can hold a large share of all lines), so
every report first reduces the lines to one row per (seller, order): that key spreads the
hot seller's orders over all tasks, and what follows are plain sums and counts that Spark
reduces inside each task.  Dates and the buyer belong to the order, so they are the same
on all lines of a pair.  Reviews are reduced to one row per order (``review_per_order``)
and weighted by the pair's lines, which gives the line-times-review pairing of the
definition without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ratios import money, pct
from bazaarlytics.operators.sql_model import ORDER_FACT_ALLOCATED_SQL, with_fact

TOP, POTENTIAL, RISKY, UNDER = "top seller", "potential seller", "risky seller", "underperformed"


def _late() -> Column:
    return F.datediff("delivered_date", "estimated_date")


def seller_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("seller_id").alias("total_seller"))


def seller_orders(fact: DataFrame, *more: Column) -> DataFrame:
    """One row per seller and order: the buyer, the number and GMV of the seller's lines, and ``more`` aggregates."""
    return fact.groupBy("seller_id", "order_id").agg(
        F.max("customer_unique_id").alias("customer_unique_id"),
        F.count("*").alias("lines"),
        F.sum("total_payment").alias("gmv"),
        *more,
    )


def per_seller_totals(fact: DataFrame) -> DataFrame:
    """Orders, persons, products, units and GMV per seller id of the fact."""
    per_person = seller_orders(fact, F.sum("qty_sold").alias("qty_sold")).groupBy("seller_id", "customer_unique_id").agg(
        F.count("*").alias("orders"), F.sum("qty_sold").alias("qty_sold"), F.sum("gmv").alias("gmv")
    )
    totals = per_person.groupBy("seller_id").agg(
        F.sum("orders").alias("total_order"),
        F.count("customer_unique_id").alias("total_customer"),
        F.sum("qty_sold").alias("total_qty_sold"),
        F.sum("gmv").alias("_gmv"),
    )
    products = fact.select(F.col("seller_id").alias("_seller"), "product_id").distinct().groupBy("_seller").agg(
        F.count("product_id").alias("total_product")
    )
    return totals.join(products, F.col("seller_id").eqNullSafe(F.col("_seller"))).drop("_seller")


def seller_summary_exact(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller summary keeping the exact GMV in ``_gmv`` for ordering.

    Lines of unregistered sellers get a NULL seller before anything is counted, so their
    distinct counts are taken over all of them together.  The GMV share divides by a
    scalar subquery, not by a window over all sellers.
    """
    known = sellers.select("seller_id", F.col("seller_id").alias("_known")).distinct()
    lines = fact.join(known, "seller_id", "left").withColumn("seller_id", F.col("_known"))
    register = sellers.select("seller_id", "seller_city", "seller_state")
    total = fact.agg(F.sum("total_payment")).scalar()
    return per_seller_totals(lines).join(register, "seller_id", "left").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_order",
        "total_customer",
        "total_product",
        "total_qty_sold",
        money("_gmv").alias("total_gmv"),
        pct(F.col("_gmv"), total).alias("gmv_contribution"),
        "_gmv",
    )


def seller_summary(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per registered seller (unregistered ones as one NULL row): orders, persons, products, units, GMV."""
    return by_share(seller_summary_exact(fact, sellers))


def by_share(summary_exact: DataFrame) -> DataFrame:
    """The seller summary, largest share of GMV first."""
    return summary_exact.orderBy(F.desc_nulls_last("gmv_contribution"), "seller_id").drop("_gmv")


def top_sellers_by_gmv(summary_exact: DataFrame, n: int = 10) -> DataFrame:
    return summary_exact.orderBy(F.desc("_gmv"), F.asc_nulls_first("seller_id")).limit(n).drop("_gmv")


def top_sellers_by_repeat(summary_exact: DataFrame, n: int = 10) -> DataFrame:
    rep = summary_exact.select("seller_id", (F.col("total_order") - F.col("total_customer")).alias("repeat_order"))
    return rep.orderBy(F.desc("repeat_order"), F.asc_nulls_first("seller_id")).limit(n)


def tier(score_sum: Column, score_count: Column, orders: Column, score: float = 4.0, high: int = 500, low: int = 100) -> Column:
    """A seller's tier from its mean score and number of orders; bounds belong to no tier but the last."""
    above = (score_count > 0) & (score_sum > F.lit(score) * score_count)
    below = (score_count > 0) & (score_sum < F.lit(score) * score_count)
    return (
        F.when(above & (orders > high), TOP)
        .when(above & (orders > low) & (orders < high), POTENTIAL)
        .when(below & (orders > high), RISKY)
        .otherwise(UNDER)
    )


def seller_segment(fact: DataFrame, review_orders: DataFrame, score: float = 4.0, high: int = 500,
                   low: int = 100, gmv_per_review: bool = True) -> DataFrame:
    """Tier each fact seller by line-weighted review score and distinct orders.

    ``top`` (score above 4, over 500 orders), ``potential`` (score above 4, 100 < orders
    < 500), ``risky`` (score below 4, over 500 orders), else ``underperformed``.  The score
    comparison is exact: the score sum is compared with ``score`` times the score count.
    GMV counts a line once per review of its order, or just once without ``gmv_per_review``.
    """
    j = seller_orders(fact).join(review_orders, "order_id", "left")
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1)) if gmv_per_review else F.lit(1)
    per_person = j.groupBy("seller_id", "customer_unique_id").agg(
        F.sum(F.col("score_sum") * F.col("lines")).alias("_ss"),
        F.sum(F.col("score_count") * F.col("lines")).alias("_sc"),
        F.count("*").alias("orders"),
        F.sum(F.col("gmv") * weight).alias("gmv"),
    )
    g = per_person.groupBy("seller_id").agg(
        F.sum("_ss").alias("_ss"),
        F.sum("_sc").alias("_sc"),
        F.sum("orders").alias("total_order"),
        F.count("customer_unique_id").alias("total_customer"),
        F.sum("gmv").cast("decimal(22,2)").alias("total_gmv"),
    )
    ss, sc = F.col("_ss"), F.col("_sc")
    return g.select(
        "seller_id",
        F.when(sc > 0, ss.cast("double") / sc.cast("double")).alias("avg_review_score"),
        "total_order",
        "total_customer",
        "total_gmv",
        tier(ss, sc, F.col("total_order"), score, high, low).alias("segment"),
    )


def seller_segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_seller"), money(F.sum("total_gmv")).alias("total_gmv")
    ).orderBy(F.desc("total_seller"), "segment")


def _late_per_seller(fact: DataFrame) -> DataFrame:
    """Orders, late orders, worst lateness and GMV per seller; an order not delivered has no lateness."""
    return seller_orders(fact, F.max(_late()).alias("late_days")).groupBy("seller_id").agg(
        F.count("*").alias("total_order"),
        F.count_if(F.col("late_days") > 0).alias("total_late_order"),
        F.max("late_days").alias("max_late_time"),
        F.sum("gmv").alias("line_gmv"),
    )


def seller_late_rate(fact: DataFrame, segments: DataFrame, min_orders: int = 100) -> DataFrame:
    """Late orders as a share of all the seller's orders, for sellers with more than ``min_orders``."""
    late = _late_per_seller(fact).where(F.col("total_order") > min_orders)
    return late.join(segments.select("seller_id", "segment"), "seller_id", "inner").select(
        "seller_id",
        "segment",
        "total_order",
        "total_late_order",
        pct("total_late_order", "total_order").alias("late_time_rate"),
        "max_late_time",
    ).orderBy(F.desc("late_time_rate"), "seller_id")


def near_threshold_underperformers(segments: DataFrame, low: float = 3.8, high: float = 4.0, n: int = 100) -> DataFrame:
    """Underperforming sellers with a score in [low, high], the ``n`` with most orders."""
    s = F.col("avg_review_score")
    cand = segments.where((F.col("segment") == UNDER) & (s >= low) & (s <= high))
    return cand.orderBy(F.desc("total_order"), F.desc("avg_review_score"), "seller_id").limit(n).select(
        "seller_id", "avg_review_score", "total_order", "total_customer", "total_gmv"
    )


def seller_scorecard(fact: DataFrame, segments: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per fact seller: location, tier, score, orders, line GMV, late orders and rate."""
    late = _late_per_seller(fact).select("seller_id", "line_gmv", "total_late_order")
    card = segments.join(late, "seller_id", "left").join(
        sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left"
    )
    return card.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "segment",
        "avg_review_score",
        "total_order",
        F.col("line_gmv").cast("decimal(22,2)").alias("line_gmv"),
        "total_late_order",
        pct("total_late_order", "total_order").alias("late_time_rate"),
    ).orderBy(F.desc("total_order"), "seller_id")


def seller_late_flags(fact: DataFrame, windows: tuple[int, int] = (30, 60), thresholds=(7, 9, 12)) -> DataFrame:
    """Flag sellers whose late rate over the last 30 or 60 delivery days breaches a threshold.

    ``red``: 60-day rate above 12; ``orange``: 30-day rate above 9; ``yellow``: above 7.
    The end of the windows is the latest delivery day of all lines (a scalar subquery).
    """
    short, long_ = windows
    yellow, orange, red = thresholds
    last_day = fact.agg(F.max("delivered_date")).scalar()
    age = F.datediff(last_day, F.col("delivered_date"))
    late = F.col("late_days") > 0
    dates = F.max("delivered_date").alias("delivered_date"), F.max(_late()).alias("late_days")
    g = seller_orders(fact.where(age < long_), *dates).groupBy("seller_id").agg(
        F.count_if(age < short).alias("orders_30d"),
        F.count_if((age < short) & late).alias("_late30"),
        F.count("*").alias("orders_60d"),
        F.count_if(late).alias("_late60"),
    )
    exact30 = F.col("_late30") * 100
    exact60 = F.col("_late60") * 100
    o30, o60 = F.col("orders_30d"), F.col("orders_60d")
    flag = (
        F.when((o60 > 0) & (exact60 > red * o60), "red")
        .when((o30 > 0) & (exact30 > orange * o30), "orange")
        .when((o30 > 0) & (exact30 > yellow * o30), "yellow")
    )
    return g.select(
        "seller_id",
        "orders_30d",
        pct("_late30", "orders_30d").alias("late_rate_30d"),
        "orders_60d",
        pct("_late60", "orders_60d").alias("late_rate_60d"),
        flag.alias("flag"),
    ).where(F.col("flag").isNotNull()).orderBy("seller_id")



def seller_monthly_late_rate(fact: DataFrame) -> DataFrame:
    """Per seller and delivery month: delivered orders, late orders, late rate and worst lateness.

    The trend behind the late flags.  Delivery and estimated dates belong to the
    order, so the lines are first reduced to one row per (seller, month, order); that key
    contains ``order_id``, the fact's partitioning, so the reduction needs no shuffle,
    and the per-(seller, month) counts that follow are plain partial aggregates that
    also split a dominant seller's orders over all tasks before the exchange.
    """
    delivered = fact.where(F.col("delivered_date").isNotNull())
    per_order = delivered.groupBy(
        "seller_id", F.date_format("delivered_date", "yyyy-MM").alias("yearmonth"), "order_id"
    ).agg(F.max(_late()).alias("_late_days"))
    g = per_order.groupBy("seller_id", "yearmonth").agg(
        F.count(F.lit(1)).alias("total_delivered_order"),
        F.count(F.when(F.col("_late_days") > 0, F.lit(1))).alias("total_late_order"),
        F.max("_late_days").alias("max_late_time"),
    )
    return g.select(
        "seller_id",
        "yearmonth",
        "total_delivered_order",
        "total_late_order",
        pct("total_late_order", "total_delivered_order").alias("late_time_rate"),
        "max_late_time",
    ).orderBy("seller_id", "yearmonth")



def seller_monthly_gmv(allocated: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, units and GMV from the allocated payments.

    ``allocated`` is the allocated fact carrying ``purchase_date`` and ``qty_sold``; a
    seller's GMV is its lines' shares of their orders' payments, so the sellers of one
    order together receive what the order paid.  Lines are reduced per (seller, month,
    order) first, which keeps the fact's ``order_id`` partitioning, then summed per
    (seller, month) with partial aggregation.
    """
    per_order = allocated.groupBy(
        "seller_id", F.date_format("purchase_date", "yyyy-MM").alias("yearmonth"), "order_id"
    ).agg(F.sum("qty_sold").alias("_qty"), F.sum("allocated_payment").alias("_gmv"))
    g = per_order.groupBy("seller_id", "yearmonth").agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("_qty").alias("total_qty_sold"),
        F.sum("_gmv").alias("_gmv"),
    )
    return g.select(
        "seller_id", "yearmonth", "total_order", "total_qty_sold", money("_gmv").alias("total_gmv")
    ).orderBy("seller_id", "yearmonth")


# ---------------------------------------------------------------------------------------
# DuckDB restatements: line-by-review pairs are formed by a plain LEFT JOIN.

SELLER_COUNT_SQL = with_fact("SELECT CAST(count(DISTINCT seller_id) AS BIGINT) AS total_seller FROM fact")

_SUMMARY = """
sm AS (SELECT s.seller_id, s.seller_city, s.seller_state,
              CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_order,
              CAST(count(DISTINCT f.customer_unique_id) AS BIGINT) AS total_customer,
              CAST(count(DISTINCT f.product_id) AS BIGINT) AS total_product,
              CAST(sum(f.qty_sold) AS BIGINT) AS total_qty_sold, sum(f.total_payment) AS gmv
       FROM fact f LEFT JOIN seller_accounts s ON s.seller_id = f.seller_id
       GROUP BY 1, 2, 3)"""

_SUMMARY_COLS = f"""seller_id, seller_city, seller_state, total_order, total_customer, total_product, total_qty_sold,
       CAST(gmv AS DOUBLE) AS total_gmv, {q.pct('gmv', 'sum(gmv) OVER ()', 2, 2)} AS gmv_contribution"""

SELLER_SUMMARY_SQL = with_fact("," + _SUMMARY + f"\nSELECT {_SUMMARY_COLS} FROM sm")

TOP_SELLERS_BY_GMV_SQL = with_fact(
    "," + _SUMMARY + f"""
SELECT {_SUMMARY_COLS} FROM sm
ORDER BY gmv DESC, seller_id ASC NULLS FIRST LIMIT 10"""
)

TOP_SELLERS_BY_REPEAT_SQL = with_fact(
    "," + _SUMMARY + """
SELECT seller_id, total_order - total_customer AS repeat_order FROM sm
ORDER BY repeat_order DESC, seller_id ASC NULLS FIRST LIMIT 10"""
)

_SEGMENT = """
pairs AS (SELECT f.*, r.review_score FROM fact f LEFT JOIN order_reviews r ON r.order_id = f.order_id),
sg AS (SELECT seller_id, avg(review_score) AS avg_review_score, sum(review_score) AS ss, count(review_score) AS sc,
              CAST(count(DISTINCT order_id) AS BIGINT) AS total_order,
              CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customer,
              CAST(sum(total_payment) AS DECIMAL(22,2)) AS total_gmv
       FROM pairs GROUP BY seller_id),
seg AS (SELECT seller_id, avg_review_score, total_order, total_customer, total_gmv,
               CASE WHEN sc > 0 AND ss > 4 * sc AND total_order > 500 THEN 'top seller'
                    WHEN sc > 0 AND ss > 4 * sc AND total_order > 100 AND total_order < 500 THEN 'potential seller'
                    WHEN sc > 0 AND ss < 4 * sc AND total_order > 500 THEN 'risky seller'
                    ELSE 'underperformed' END AS segment
        FROM sg)"""

SELLER_SEGMENT_SQL = with_fact("," + _SEGMENT + "\nSELECT * FROM seg")

SELLER_SEGMENT_SUMMARY_SQL = with_fact(
    "," + _SEGMENT + """
SELECT segment, CAST(count(*) AS BIGINT) AS total_seller, CAST(sum(total_gmv) AS DOUBLE) AS total_gmv
FROM seg GROUP BY segment"""
)

NEAR_THRESHOLD_UNDERPERFORMERS_SQL = with_fact(
    "," + _SEGMENT + """
SELECT seller_id, avg_review_score, total_order, total_customer, total_gmv FROM seg
WHERE segment = 'underperformed' AND avg_review_score BETWEEN 3.8 AND 4.0
ORDER BY total_order DESC, avg_review_score DESC, seller_id LIMIT 100"""
)

SELLER_LATE_FLAGS_SQL = with_fact(
    f""",
d AS (SELECT max(delivered_date) AS d FROM fact WHERE delivered_date IS NOT NULL),
w AS (SELECT f.seller_id, f.order_id, CAST(d.d - f.delivered_date AS INTEGER) AS age,
             f.delivered_date > f.estimated_date AS late
      FROM fact f, d WHERE f.delivered_date IS NOT NULL),
g AS (SELECT seller_id,
             count(DISTINCT CASE WHEN age < 30 THEN order_id END) AS o30,
             count(DISTINCT CASE WHEN age < 30 AND late THEN order_id END) AS l30,
             count(DISTINCT CASE WHEN age < 60 THEN order_id END) AS o60,
             count(DISTINCT CASE WHEN age < 60 AND late THEN order_id END) AS l60
      FROM w GROUP BY seller_id),
fl AS (SELECT *, CASE WHEN o60 > 0 AND l60 * 100 > 12 * o60 THEN 'red'
                      WHEN o30 > 0 AND l30 * 100 > 9 * o30 THEN 'orange'
                      WHEN o30 > 0 AND l30 * 100 > 7 * o30 THEN 'yellow' END AS flag
       FROM g)
SELECT seller_id, CAST(o30 AS BIGINT) AS orders_30d, {q.pct('l30', 'o30')} AS late_rate_30d,
       CAST(o60 AS BIGINT) AS orders_60d, {q.pct('l60', 'o60')} AS late_rate_60d, flag
FROM fl WHERE flag IS NOT NULL"""
)

SELLER_MONTHLY_LATE_RATE_SQL = with_fact(
    f""",
d AS (SELECT seller_id, strftime(delivered_date, '%Y-%m') AS yearmonth, order_id,
             max(delivered_date - estimated_date) AS late_days
      FROM fact WHERE delivered_date IS NOT NULL GROUP BY ALL),
g AS (SELECT seller_id, yearmonth, count(*) AS n, count(*) FILTER (WHERE late_days > 0) AS l,
             max(late_days) AS m
      FROM d GROUP BY seller_id, yearmonth)
SELECT seller_id, yearmonth, CAST(n AS BIGINT) AS total_delivered_order, CAST(l AS BIGINT) AS total_late_order,
       {q.pct('l', 'n')} AS late_time_rate, CAST(m AS INTEGER) AS max_late_time
FROM g ORDER BY seller_id, yearmonth"""
)

SELLER_MONTHLY_GMV_SQL = with_fact(
    f""",
alloc AS ({ORDER_FACT_ALLOCATED_SQL}),
lines AS (SELECT f.seller_id, f.order_id, f.purchase_date, f.qty_sold, a.allocated_payment
          FROM fact f JOIN alloc a USING (order_id, product_id, seller_id))
SELECT seller_id, strftime(purchase_date, '%Y-%m') AS yearmonth,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_order,
       CAST(sum(qty_sold) AS BIGINT) AS total_qty_sold,
       CAST(sum(allocated_payment) AS DOUBLE) AS total_gmv
FROM lines GROUP BY ALL ORDER BY seller_id, yearmonth"""
)
