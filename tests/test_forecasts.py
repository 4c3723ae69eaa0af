"""Forecasts stay within their error bounds and never look past the day they are made for."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bazaarlytics.operators import forecasts
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import context

import fixture
from conftest import data_dir


def scores(df) -> dict:
    found = df.collect()
    assert len({r[0] for r in found}) == len(found)
    assert all(0 <= r[1] <= 1 for r in found)
    return {r[0]: round(r[1], 9) for r in found}


@pytest.fixture(scope="module")
def ctx(spark):
    return context(spark, data_dir("sf0.01"))


def test_waiting_curve_counts_open_orders_up_to_their_age(spark):
    rows = [(2, 9), (2, 9), (4, 9), (None, 3), (None, 1), (None, 9)]
    curve = forecasts.waiting_curve(spark.createDataFrame(rows, "lead int, age int")).first()["waiting"]
    want, share = [], 1.0
    for day in range(10):
        ends = [(age if lead is None else lead, lead is not None) for lead, age in rows]
        at_risk = sum(end >= day for end, _ in ends)
        share *= 1 - sum(end == day and arrived for end, arrived in ends) / at_risk
        want.append(share)
    assert curve == pytest.approx(want)


def test_late_risk_ranks_late_orders_first(spark, ctx):
    chance = scores(reports.late_delivery_risk(spark, data_dir("sf0.01")))
    orders = ctx.tables.orders.collect()
    last = max(o["order_purchase_timestamp"] for o in orders).date()
    past = spark.range(1).select(F.add_months(F.lit(last), -5)).first()[0]
    asked = {o["order_id"]: o for o in orders if o["order_purchase_timestamp"].date() > past}
    assert chance.keys() == asked.keys()
    late, punctual = [], []
    for key, o in asked.items():
        if o["order_delivered_customer_date"]:
            is_late = o["order_delivered_customer_date"].date() > o["order_estimated_delivery_date"].date()
            (late if is_late else punctual).append(chance[key])
    assert len(late) >= 100
    right = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert right >= 0.7 * len(late) * len(punctual)
    assert abs(sum(late + punctual) / len(late + punctual) - len(late) / len(late + punctual)) <= 0.05


def test_late_risk_ignores_what_happened_later(ctx):
    t = ctx.tables
    score = lambda orders: scores(forecasts.late_delivery_risk(orders, t.lines, t.buyers, t.sellers))
    past = t.orders.agg(F.add_months(F.max(F.to_date("order_purchase_timestamp")), -5)).first()[0]
    is_new = F.to_date("order_purchase_timestamp") > past
    changed = t.orders.withColumns({
        "order_status": F.when(is_new, "canceled").otherwise(F.col("order_status")),
        "order_approved_at": F.when(~is_new, F.col("order_approved_at")),
        "order_delivered_customer_date": F.when(F.to_date("order_delivered_customer_date") <= past, F.col("order_delivered_customer_date")),
    })
    assert score(changed) == score(t.orders.unionAll(t.orders))  # repeated rows count once


def test_repeat_chance_is_close_to_the_actual_share(spark, ctx):
    chance = scores(reports.repeat_purchase_propensity(spark, data_dir("sf0.01")))
    known = ctx.order_totals.where("customer_unique_id IS NOT NULL")
    past = known.agg(F.add_months(F.max("purchase_date"), -5)).first()[0]
    bought: dict = {}
    for r in known.collect():
        bought.setdefault(r["customer_unique_id"], []).append(r["purchase_date"])
    again = {p: max(days) > past for p, days in bought.items() if min(days) <= past}
    assert chance.keys() == again.keys()
    share = sum(again.values()) / len(again)
    loss = -sum(math.log(chance[p] if y else 1 - chance[p]) for p, y in again.items()) / len(again)
    assert loss <= -1.15 * (share * math.log(share) + (1 - share) * math.log(1 - share))


def test_repeat_chance_ignores_what_happened_later(ctx):
    orders, reviews = ctx.order_totals, ctx.tables.reviews
    anchor = orders.where("customer_unique_id IS NOT NULL").agg(F.max("purchase_date")).first()[0]
    past = F.add_months(F.lit(anchor), -5)
    kept = orders.where((F.col("purchase_date") <= past) | (F.col("purchase_date") == anchor))  # later purchases only set the day
    kept = kept.withColumn("delivered_date", F.when(F.col("delivered_date") <= past, F.col("delivered_date")))
    early = reviews.where(F.to_date("review_creation_date") <= past)
    assert scores(forecasts.repeat_purchase_propensity(kept, early)) == scores(forecasts.repeat_purchase_propensity(orders, reviews))


def test_forecasts_with_little_or_no_history(spark):
    place = fixture.write_tables(spark, fixture.tables())
    assert set(scores(reports.late_delivery_risk(spark, place))) == {"o2", "o6", "o7"}  # bought after 2018-03-15
    assert set(scores(reports.repeat_purchase_propensity(spark, place))) == {"u1", "u2"}
    empty = fixture.write_tables(spark, {})
    assert scores(reports.late_delivery_risk(spark, empty)) == scores(reports.repeat_purchase_propensity(spark, empty)) == {}
