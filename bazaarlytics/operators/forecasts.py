"""Chances of late deliveries and of repeat purchases, estimated from what was known on a past day.

Both start from one chance for all rows and multiply it by the lift of each group a row is in: how
often the event happened in that group against how often it was expected.  Small groups stay near 1,
as every group counts as if ``PRIOR_EVENTS`` further events had happened just as expected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.sources.sinks import saved

PERSON = "customer_unique_id"
PRIOR_EVENTS = 20
UNKNOWN = 0.5  # the chance where there is no history at all


def lift(happened: Column, expected: Column) -> Column:
    return (happened + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)


def refine(known: DataFrame, asked: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Multiply ``expected`` of both tables by the lift that ``known`` shows for each value of ``group``."""
    lifts = known.groupBy(group).agg(lift(F.sum("happened"), F.sum("expected")).alias("lift"))
    return tuple(
        df.join(lifts, group, "left").withColumn("expected", F.col("expected") * F.coalesce("lift", F.lit(1.0))).drop("lift")
        for df in (known, asked)
    )


def waiting_curve(known: DataFrame) -> DataFrame:
    """One row with the share of orders still on their way after 0, 1, 2... days, as an array.

    ``known`` has the days to the delivery (``lead``, null if still open) and since the purchase (``age``).
    Open orders count up to their age (Kaplan-Meier), so recent ones don't make deliveries look faster.
    The windows run over a row per day, not per order.
    """
    ended = known.groupBy(F.coalesce("lead", "age").alias("day")).agg(F.count("lead").alias("arrived"), F.count("*").alias("n"))
    days = ended.agg(F.sequence(F.lit(0), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    at_risk = F.sum("n").over(Window.orderBy(F.desc("day")))
    by_day = days.join(ended, "day", "left").fillna(0).withColumn("stay", 1 - F.col("arrived") / at_risk)
    by_day = by_day.select("day", F.product("stay").over(Window.orderBy("day")).alias("share"))
    return by_day.agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "share"))), lambda d: d["share"]).alias("waiting"))


def late_delivery_risk(orders: DataFrame, units: DataFrame, buyers: DataFrame, sellers: DataFrame, months: int = 5) -> DataFrame:
    """Chance that each order of the last months arrives after its promised day, as known before they began.

    The number of promised days gives the chance by the waiting times of all older orders; routes (seller's and
    customer's state) and sellers then raise or lower it.  An older order counts as late if it arrived late by
    the past day, against the chance of just that, so orders still on their way need no guess.  An order of
    several sellers gets the mean of their chances.
    """
    bought, arrived = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    past_day = orders.agg(F.add_months(F.max(bought), -months)).scalar()
    promised = F.greatest(F.datediff("order_estimated_delivery_date", bought), F.lit(0)).alias("promised")
    lead = F.when(arrived <= past_day, F.greatest(F.datediff(arrived, bought), F.lit(0)))
    old = orders.where(bought <= past_day).select("order_id", "customer_id", promised, lead.alias("lead"), F.datediff(past_day, bought).alias("age")).distinct()
    new = orders.where(bought > past_day).select("order_id", "customer_id", promised).distinct()

    curve = saved(waiting_curve(old)).select("waiting").scalar()
    still_waiting = lambda days: F.get(curve, F.least(days, F.size(curve) - 1))
    never = F.element_at(curve, -1)
    late_by_now = F.when(F.col("age") > F.col("promised"), still_waiting(F.col("promised")) - still_waiting(F.col("age"))).otherwise(0.0)
    late_if_delivered = F.try_divide(still_waiting(F.col("promised")) - never, 1 - never)

    sold = units.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state").distinct(), "seller_id", "left")
    places = buyers.select("customer_id", "customer_state").distinct()

    def with_parties(df: DataFrame) -> DataFrame:
        route = F.concat_ws(">", F.coalesce("seller_state", F.lit("")), F.coalesce("customer_state", F.lit("")))
        return df.join(places, "customer_id", "left").join(sold, "order_id", "left").withColumn("route", route).drop("customer_id", "customer_state", "seller_state")

    known = saved(with_parties(old).select("route", "seller_id", (F.coalesce(F.col("lead") > F.col("promised"), F.lit(False))).cast("int").alias("happened"), late_by_now.alias("expected")))
    asked = with_parties(new).withColumn("expected", F.coalesce(late_if_delivered, F.lit(UNKNOWN)))
    for group in ("route", "seller_id"):
        known, asked = refine(known, asked, group)
    return asked.groupBy("order_id").agg(F.least(F.avg("expected"), F.lit(1.0)).alias("late_probability"))


def person_history(orders: DataFrame, reviews: DataFrame, cuts: list[Column]) -> DataFrame:
    """A row per person with what was known of them by the end of each day in ``cuts``.

    ``days_k``: days with a purchase; ``last_k``: the latest of them; ``bad_k``: whether an order had been late,
    was overdue, or had got a score of 1 or 2.
    """
    low = reviews.where("review_score <= 2").groupBy("order_id").agg(F.min(F.to_date("review_creation_date")).alias("low_score"))
    own = orders.where(F.col(PERSON).isNotNull()).select("order_id", PERSON, "purchase_date", "delivered_date", "estimated_date").join(low, "order_id", "left")

    def bad(cut: Column) -> Column:
        late = F.least(F.coalesce("delivered_date", cut), cut) > F.col("estimated_date")
        return (F.col("purchase_date") <= cut) & (F.coalesce(late, F.lit(False)) | F.coalesce(F.col("low_score") <= cut, F.lit(False)))

    days = own.groupBy(PERSON, "purchase_date").agg(*(F.max(bad(cut)).alias(f"bad_{k}") for k, cut in enumerate(cuts)))
    by_then = lambda cut: F.col("purchase_date") <= cut
    return days.groupBy(PERSON).agg(
        *(F.count_if(by_then(cut)).alias(f"days_{k}") for k, cut in enumerate(cuts)),
        *(F.max(F.when(by_then(cut), F.col("purchase_date"))).alias(f"last_{k}") for k, cut in enumerate(cuts)),
        *(F.max(f"bad_{k}").alias(f"bad_{k}") for k in range(len(cuts))),
    )


def repeat_purchase_propensity(orders: DataFrame, reviews: DataFrame, months: int = 5) -> DataFrame:
    """Chance that each person who had bought by a past day buys again within some months of it.

    The past day lies ``months`` before the latest purchase.  The chance is learned from the ``months`` before
    that day: the share of persons who bought again, carried on by its change from the period before, and the lifts
    of the number of purchase days, the months since the last one, and bad experience.  ``orders`` has a row per order.
    """
    anchor = orders.where(F.col(PERSON).isNotNull()).agg(F.max("purchase_date")).scalar()
    cuts = [F.add_months(anchor, -months * k) for k in (1, 2, 3)]
    persons = saved(person_history(orders, reviews, cuts))

    def as_of(k: int) -> DataFrame:
        since = F.floor(F.months_between(cuts[k], f"last_{k}"))
        return persons.where(f"days_{k} > 0").withColumns(
            {"days": F.least(f"days_{k}", F.lit(3)), "since": F.least(since, F.lit(12)), "bad": F.col(f"bad_{k}"), "expected": F.lit(None).cast("double")}
        )

    again = [F.count_if((F.col(f"days_{k}") > 0) & (F.col(f"days_{k - 1}") > F.col(f"days_{k}"))) for k in (1, 2)]
    total = [F.count_if(F.col(f"days_{k}") > 0) for k in (1, 2)]
    share, before = (F.try_divide(a, n) for a, n in zip(again, total))
    trend = F.coalesce(lift(again[0], before * total[0]), F.lit(1.0))
    rates = persons.agg(F.struct(share.alias("share"), (share * trend).alias("next")).alias("rates")).scalar()
    known = as_of(1).select("days", "since", "bad", (F.col("days_0") > F.col("days_1")).cast("int").alias("happened"), rates["share"].alias("expected"))
    asked = as_of(0).select(PERSON, "days", "since", "bad", F.coalesce(rates["next"], F.lit(UNKNOWN)).alias("expected"))
    for group in ("days", "since", "bad"):
        known, asked = refine(known, asked, group)
    return asked.select(PERSON, F.least("expected", F.lit(1.0)).alias("purchase_probability"))
