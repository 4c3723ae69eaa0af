"""Products to offer to a person from the categories it already buys in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.functions.ranking import top_k_per_group
from bazaarlytics.sources.sinks import saved

PERSON = "customer_unique_id"


def popular_products(bought: DataFrame) -> DataFrame:
    """Number the products of each category by their distinct persons, most first: category_name, place, product_id, total_customer.

    ``bought`` has different pairs of person and product; a product of unknown persons only counts none.  A category with very many products is
    sorted over several tasks; places then follow from where each task and category begins.
    """
    counts = bought.groupBy("category_name", "product_id").agg(F.count(PERSON).alias("total_customer"))
    ordered = saved(counts.orderBy("category_name", F.desc("total_customer"), "product_id").withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    begins = ordered.groupBy("category_name", part).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("category_name").orderBy("part")
    begins = begins.select("category_name", "part", "first", (F.sum("n").over(before) - F.col("n")).alias("before"))
    return ordered.withColumn("part", part).join(begins, ["category_name", "part"]).select(
        "category_name", (F.col("before") + F.col("row") - F.col("first") + 1).alias("place"), "product_id", "total_customer",
    )


def cross_sell_recommendations(lines: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most popular products that each person never bought, from the categories it buys in.

    ``lines`` has a row per order, product and seller with category_name, ``persons`` those to advise.
    Of a category in which a person bought b products, only the first k + b can be among the
    best, so a person meets these few by their places and never a whole category.
    """
    bought = saved(lines.where(F.col("category_name").isNotNull()).select(PERSON, "category_name", "product_id").distinct())
    own = bought.join(persons.select(PERSON).distinct(), PERSON, "left_semi")
    wanted = own.groupBy(PERSON, "category_name").agg(F.count("*").alias("b")).select(
        PERSON, "category_name", F.explode(F.sequence(F.lit(1).cast("long"), k + F.col("b"))).alias("place")
    )
    offers = wanted.join(popular_products(bought), ["category_name", "place"]).join(own, [PERSON, "product_id"], "left_anti")
    order = [F.desc("total_customer"), F.col("product_id")]
    rank = F.row_number().over(Window.partitionBy(PERSON).orderBy(*order))
    return top_k_per_group(offers, [PERSON], order, k).select(PERSON, rank.alias("rank"), "product_id", "category_name", "total_customer")
