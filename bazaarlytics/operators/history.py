"""How persons and sellers moved between segments over time, from the days on which something changed.

A person changes segment at most three times, and a seller's tier can change only in months in
which it sold or was reviewed.  So both reports work on these changes: no row is made for every
person or seller and month, and states in between follow from running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.operators.retention import CHURN, ONE_TIME, PERSON, REPEAT
from bazaarlytics.operators.sellers import tier

NONE = "none"


def month_number(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def segment_changes(orders: DataFrame, churn_months: int = 5) -> DataFrame:
    """How many persons changed from one segment to another in each month, judged on its last day: month, was, now, n.

    A person's purchase days are at most as many as the calendar has.
    """
    days = F.array_sort(F.collect_set("purchase_date"))
    first, second = F.col("days")[0], F.get("days", F.lit(1))
    began, returned = month_number(first), month_number(second)
    # The first month end that lies churn_months or more after the first purchase, with its day clamped.
    month_end = F.last_day(F.add_months(F.trunc(first, "month"), churn_months))
    lapsed = began + churn_months + F.when(F.add_months(month_end, -churn_months) >= first, 0).otherwise(1)
    steps = F.array(
        F.struct(began.alias("month"), F.lit(NONE).alias("was"), F.when(returned == began, REPEAT).otherwise(ONE_TIME).alias("now")),
        F.when(returned.isNull() | (returned > lapsed), F.struct(lapsed.alias("month"), F.lit(ONE_TIME).alias("was"), F.lit(CHURN).alias("now"))),
        F.when(returned > began, F.struct(returned.alias("month"), F.when(returned > lapsed, CHURN).otherwise(ONE_TIME).alias("was"), F.lit(REPEAT).alias("now"))),
    )
    persons = orders.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(days.alias("days"))
    return persons.select(F.inline(F.filter(steps, lambda s: s.isNotNull()))).groupBy("month", "was", "now").agg(F.count("*").alias("n"))


def segment_migration(orders: DataFrame, churn_months: int = 5) -> DataFrame:
    """Persons by their segments at the ends of the previous month and of each month, for all months with purchases between."""
    known = orders.where(F.col(PERSON).isNotNull())
    bounds = known.agg(month_number(F.min("purchase_date")).alias("s"), month_number(F.max("purchase_date")).alias("e"))
    months = bounds.where("s IS NOT NULL").select(F.explode(F.sequence("s", "e")).alias("month"))
    changes = segment_changes(orders, churn_months).join(F.broadcast(months), "month")

    # Those who stay: all who ever came to a segment before this month, less all who left it up to now.
    came = changes.select("month", F.col("now").alias("segment"), F.col("n").alias("came"), F.lit(0).alias("left"))
    left = changes.where(F.col("was") != NONE).select("month", F.col("was").alias("segment"), F.lit(0).alias("came"), F.col("n").alias("left"))
    segments = F.explode(F.array(*map(F.lit, (ONE_TIME, CHURN, REPEAT)))).alias("segment")
    moves = months.select("month", segments, F.lit(0).alias("came"), F.lit(0).alias("left")).union(came).union(left)
    moves = moves.groupBy("month", "segment").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    so_far = Window.partitionBy("segment").orderBy("month")
    stayed = moves.select("month", F.col("segment").alias("was"), F.col("segment").alias("now"), (F.sum(F.col("came") - F.col("left")).over(so_far) - F.col("came")).alias("n"))
    return changes.union(stayed.where("n > 0")).select(
        month_name(F.col("month")).alias("yearmonth"), F.col("was").alias("from_segment"), F.col("now").alias("to_segment"), F.col("n").alias("total_customer"),
    ).orderBy("yearmonth", "from_segment", "to_segment")


def seller_tier_history(fact: DataFrame, reviews: DataFrame, score: float = 4.0, high: int = 500, low: int = 100) -> DataFrame:
    """The periods in which each seller kept one tier, judged at each month's end by all lines and reviews so far.

    GMV and orders are those of the period's own months, each line once.
    """
    last = fact.agg(month_number(F.max("purchase_date"))).scalar()
    lines = fact.groupBy("seller_id", "order_id").agg(
        month_number(F.max("purchase_date")).alias("month"), F.count("*").alias("lines"), F.sum("total_payment").alias("gmv")
    )
    scores = reviews.groupBy("order_id", month_number(F.col("review_creation_date")).alias("created")).agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_count")
    )
    sold = lines.groupBy("seller_id", "month").agg(F.count("*").alias("orders"), F.sum("gmv").alias("gmv"))
    # A review counts from the later of its own month and the purchase's.
    judged = lines.join(scores, "order_id").groupBy("seller_id", F.greatest("month", "created").alias("month")).agg(
        F.sum(F.col("score_sum") * F.col("lines")).alias("ss"), F.sum(F.col("score_count") * F.col("lines")).alias("sc")
    )
    months = sold.join(judged, ["seller_id", "month"], "full").withColumn("last", last).where("month <= last")
    seller = Window.partitionBy("seller_id").orderBy("month")
    so_far = [F.coalesce(F.sum(c).over(seller), F.lit(0)) for c in ("ss", "sc", "orders")]
    tiers = months.withColumn("segment", tier(*so_far, score, high, low))
    changed = F.lag("segment").over(seller).isNull() | (F.lag("segment").over(seller) != F.col("segment"))
    periods = tiers.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(seller))
    merged = periods.groupBy("seller_id", "period").agg(
        F.min("month").alias("start"), F.first("segment").alias("segment"), F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"), F.first("last").alias("last")
    )
    end = F.coalesce(F.lead("start").over(Window.partitionBy("seller_id").orderBy("start")) - 1, "last")
    return merged.select(
        "seller_id", month_name(F.col("start")).alias("from_month"), month_name(end).alias("to_month"), "segment",
        F.coalesce("orders", F.lit(0)).alias("total_order"), F.col("gmv").cast("decimal(22,2)").alias("total_gmv"),
    )
