"""Cohort and seller reports equal plain loops over the rows of the fact."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaarlytics.operators import sellers
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import context

from conftest import data_dir

FOLDERS = ("sf0.01", "odd")


def percent(part: int, whole: int) -> float | None:
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohorts(spark, folder):
    loc = data_dir(folder)
    lines = reports.order_fact(spark, loc).collect()
    first = {}
    for r in lines:
        if r["customer_unique_id"] is not None:
            day = first.get(r["customer_unique_id"], r["purchase_date"])
            first[r["customer_unique_id"]] = min(day, r["purchase_date"])
    months = defaultdict(list)
    for r in lines:
        start, day = first.get(r["customer_unique_id"]), r["purchase_date"]
        age = start and 12 * (day.year - start.year) + day.month - start.month
        months[r["customer_unique_id"], start and f"{start:%Y-%m}", f"{day:%Y-%m}", age].append(r)
    want = []
    for key, own in months.items():
        paid = [r["total_payment"] for r in own if r["total_payment"] is not None]
        want.append((*key, len({r["order_id"] for r in own}), sum(r["qty_sold"] for r in own), sum(paid) if paid else None))
    assert rows(reports.cohort_base(spark, loc)) == sorted(want, key=repr)

    ages = [age for _, _, _, age in months if age]
    assert reports.avg_repeat_age(spark, loc).first()[0] == pytest.approx(sum(ages) / len(ages), abs=0.005)

    active = defaultdict(int)
    for person, cohort, _, age in months:
        active[cohort, age] += person is not None
    rates = {(c, a): percent(n, active[c, 0]) if c else None for (c, a), n in list(active.items())}
    assert rows(reports.cohort_retention(spark, loc)) == sorted(((c, a, active[c, a], rates[c, a]) for c, a in rates), key=repr)
    matrix = {(c, *(rates.get((c, a)) for a in range(21))) for c, _ in rates}
    assert set(rows(reports.cohort_matrix(spark, loc))) == matrix


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_orders_per_seller(spark, folder):
    loc = data_dir(folder)
    ctx = context(spark, loc)
    orders, late, worst, gmv = defaultdict(set), defaultdict(set), defaultdict(list), defaultdict(list)
    for r in ctx.fact.collect():
        seller = r["seller_id"]
        orders[seller].add(r["order_id"])
        if r["total_payment"] is not None:
            gmv[seller].append(r["total_payment"])
        if r["delivered_date"] and r["estimated_date"]:
            days = (r["delivered_date"] - r["estimated_date"]).days
            worst[seller].append(days)
            if days > 0:
                late[seller].add(r["order_id"])
    want = {s: (len(o), len(late[s]), percent(len(late[s]), len(o)), max(worst[s], default=None)) for s, o in orders.items()}
    got = {r["seller_id"]: tuple(r)[2:] for r in sellers.seller_late_rate(ctx.fact, ctx.seller_segments, min_orders=3).collect()}
    assert got == {s: w for s, w in want.items() if w[0] > 3 and s is not None}
    card = {r["seller_id"]: (r["total_order"], r["total_late_order"], r["late_time_rate"], r["line_gmv"])
            for r in reports.seller_scorecard(spark, loc).collect() if r["seller_id"] is not None}
    assert card == {s: (*w[:3], sum(gmv[s]) if gmv[s] else None) for s, w in want.items() if s is not None}
