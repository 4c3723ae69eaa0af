"""What late deliveries come from and lead to, and where local sellers are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions.ratios import pct
from bazaarlytics.operators.delivery import late_bucket

PERSON = "customer_unique_id"


def repeat_rate_by_first_experience(orders: DataFrame, reviews: DataFrame, months: int = 5) -> DataFrame:
    """How many persons bought again within some months, by the delivery and lowest score of their first day's orders.

    ``orders`` has a row per order.  Only persons whose follow-up period is over count.  The first day
    and the purchases after it meet by person, a row each, not order by order.
    """
    anchor = orders.agg(F.max("purchase_date")).scalar()
    known = orders.where(F.col(PERSON).isNotNull()).select("order_id", PERSON, "purchase_date", "delivered_date", "estimated_date")
    lowest = reviews.groupBy("order_id").agg(F.min("review_score").alias("score"))
    # A day's orders are reduced first; the first day is then the smallest row, and the second the next purchase.
    days = known.join(lowest, "order_id", "left").groupBy(PERSON, "purchase_date").agg(
        F.count_if(F.col("delivered_date").isNull()).alias("open"), F.max(F.datediff("delivered_date", "estimated_date")).alias("late"), F.min("score").alias("score")
    )
    by_day = F.array_sort(F.collect_list(F.struct("purchase_date", "open", "late", "score")))
    first, second = F.col("days")[0], F.get("days", F.lit(1))
    until = F.add_months(first["purchase_date"], months)
    persons = days.groupBy(PERSON).agg(by_day.alias("days")).where(until <= anchor)
    experience = F.when(first["open"] > 0, "not delivered").when(first["late"] > 0, late_bucket(first["late"])).otherwise("on time")
    return persons.groupBy(experience.alias("delivery_experience"), first["score"].alias("lowest_score")).agg(
        F.count("*").alias("total_customer"), F.count_if(second["purchase_date"] <= until).alias("repeat_customer")
    ).withColumn("repeat_rate", pct("repeat_customer", "total_customer")).orderBy("delivery_experience", "lowest_score")


def late_delivery_causes(fact: DataFrame, orders: DataFrame, units: DataFrame) -> DataFrame:
    """Split each late order's days into approval, handling and transit, and tell whether the seller shipped too late."""
    late = fact.where("delivered_date > estimated_date").select("order_id", "seller_id").distinct()
    steps = {"approval_days": ("order_purchase_timestamp", "order_approved_at"), "handling_days": ("order_approved_at", "order_delivered_carrier_date"),
             "transit_days": ("order_delivered_carrier_date", "order_delivered_customer_date")}
    dated = orders.where("order_delivered_customer_date > order_estimated_delivery_date").select(
        "order_id", F.datediff("order_delivered_customer_date", "order_estimated_delivery_date").alias("late_days"),
        *(F.datediff(end, start).alias(name) for name, (start, end) in steps.items()), "order_delivered_carrier_date",
    ).distinct()
    limits = units.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    return late.join(dated, "order_id").join(limits, ["order_id", "seller_id"]).select(
        "order_id", "seller_id", "late_days", *steps, (F.col("order_delivered_carrier_date") > F.col("limit")).alias("missed_limit"),
    )


def local_supply_gaps(fact: DataFrame, buyers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders per customer state and category, how many a seller of that state served, and how many such sellers there are."""
    lines = (
        fact.select("order_id", "customer_id", "seller_id", "product_id")
        .join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(products.select("product_id", F.col("product_category_name").alias("category_name")), "product_id", "left")
    )
    local = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    orders = lines.groupBy("customer_state", "category_name", "order_id").agg(F.max(local).alias("local"))
    demand = orders.groupBy("customer_state", "category_name").agg(F.count("*").alias("total_order"), F.count_if("local").alias("local_order"))
    supply = (
        lines.where(F.col("seller_state").isNotNull()).select("seller_state", F.col("category_name").alias("sold"), "seller_id").distinct()
        .groupBy("seller_state", "sold").agg(F.count("*").alias("local_seller"))
    )
    here = (F.col("customer_state") == F.col("seller_state")) & F.col("category_name").eqNullSafe(F.col("sold"))
    return demand.join(supply, here, "left").select(
        "customer_state", "category_name", "total_order", "local_order", pct("local_order", "total_order").alias("local_rate"),
        F.coalesce("local_seller", F.lit(0)).alias("local_seller"),
    )
