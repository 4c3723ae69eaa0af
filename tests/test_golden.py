"""Golden answers on the seven-order fixture, worked out by hand from the report definitions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bazaarlytics.operators import sellers as sellers_ops
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import context

import fixture


@pytest.fixture(scope="module")
def loc(spark):
    return fixture.write_tables(spark, fixture.tables())


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_payment_summary(spark, loc):
    ps = by_key(reports.payment_summary(spark, loc), "order_id")
    assert (ps["o1"]["count_type"], ps["o1"]["payment_type"], ps["o1"]["installment"]) == (2, "credit_card,voucher", 3)
    assert ps["o1"]["total_payment"] == Decimal("100.00")
    assert (ps["o3"]["count_type"], ps["o3"]["payment_type"], ps["o3"]["total_payment"]) == (1, "voucher", Decimal("20.00"))


def test_fact_population(spark, loc):
    fact = reports.order_fact(spark, loc)
    assert fact.count() == 6
    assert rows(fact, "order_id") == {("o1",), ("o2",), ("o3",), ("o4",), ("o5",)}
    assert reports.customer_count(spark, loc).first()["total_customer"] == 3
    assert reports.seller_count(spark, loc).first()["total_seller"] == 3
    line = [r for r in fact.collect() if r["order_id"] == "o1" and r["product_id"] == "p1"][0]
    assert (line["qty_sold"], line["actual_price"], line["total_payment"]) == (2, Decimal("90.00"), Decimal("100.00"))


def test_overall_aov_counts_payment_per_line(spark, loc):
    assert reports.overall_aov(spark, loc).first()["AOV"] == 60.0


def test_order_success_rate(spark, loc):
    r = reports.order_success_rate(spark, loc).first()
    assert (r["order_status"], r["total_order"], r["rate_order"]) == ("delivered", 4, 57.14)


def test_mom_growth_empty_months(spark, loc):
    t = {r["yearmonth"]: r for r in reports.mom_growth(spark, loc).collect()}
    months = [f"2018-0{m}" for m in range(1, 9)]
    assert [t[m]["total_order"] for m in months] == [1, 2, 1, 0, 0, 0, 1, 0]
    assert [t[m]["MoM_order"] for m in months] == [None, 100.0, -50.0, -100.0, None, None, None, -100.0]
    assert [t[m]["MoM_gmv"] for m in months] == [None, -75.0, None, None, None, None, None, None]


def test_cumulative_customers_add_monthly_counts(spark, loc):
    last = reports.cumulative_metrics(spark, loc).collect()[-1]
    assert last["cumulative_customer"] == 4


def test_cohorts(spark, loc):
    assert reports.avg_repeat_age(spark, loc).first()["avg_repeat_order"] == 6.0
    m = by_key(reports.cohort_matrix(spark, loc), "cohort_month")["2018-01"]
    assert m["month_0"] == 100.0 and m["month_6"] == 100.0
    assert all(m[f"month_{i}"] is None for i in range(1, 21) if i != 6)


def test_customer_segments(spark, loc):
    seg = by_key(reports.customer_segment(spark, loc), "customer_unique_id")
    assert seg["u1"]["segment"] == "repeat customer"
    assert seg["u2"]["segment"] == "churn customer"
    assert seg["u3"]["segment"] == "one-time customer" and seg["u3"]["total_gmv"] is None


def test_delivery_by_segment(spark, loc):
    d = by_key(reports.delivery_by_segment(spark, loc), "segment")
    assert (d["churn customer"]["avg_lead_time"], d["churn customer"]["total_late_delivery"],
            d["churn customer"]["late_delivery_10days_up"]) == (22.5, 2, 1)
    assert (d["repeat customer"]["avg_lead_time"], d["repeat customer"]["total_late_delivery"],
            d["repeat customer"]["late_delivery_10days_up"]) == (14.67, 1, 1)
    assert "one-time customer" not in d


def test_review_by_segment(spark, loc):
    r = by_key(reports.review_by_segment(spark, loc), "segment")
    assert r["repeat customer"]["score_review"] == 2.5
    assert r["churn customer"]["score_review"] == 4.0
    assert r["one-time customer"]["score_review"] is None


def test_delivery_performance_and_buckets(spark, loc):
    d = reports.delivery_performance(spark, loc).first()
    assert (d["avg_lead_time"], d["max_lead_time"], d["min_lead_time"], d["max_late_time"]) == (17.8, 25, 10, 15)
    assert (d["total_late_order"], d["late_order_rate"]) == (3, 75.0)
    assert rows(reports.late_buckets(spark, loc), "late_segment", "total_order") == {
        ("8 - 14 days late", 2), ("14+ days late", 1)
    }


def test_seller_summary_and_segment(spark, loc):
    s = by_key(reports.seller_summary(spark, loc), "seller_id")
    assert (s["s1"]["total_gmv"], s["s2"]["total_gmv"], s[None]["total_gmv"]) == (150.0, 120.0, 30.0)
    v = by_key(reports.seller_segment(spark, loc), "seller_id")
    assert (v["s1"]["avg_review_score"], v["s1"]["total_gmv"]) == (3.0, Decimal("250.00"))
    assert (v["s2"]["avg_review_score"], v["s2"]["total_gmv"]) == (4.0, Decimal("220.00"))
    assert (v["s9"]["avg_review_score"], v["s9"]["total_gmv"]) == (None, Decimal("30.00"))
    assert {r["segment"] for r in v.values()} == {"underperformed"}


def test_seller_late_rate_without_volume_floor(spark, loc):
    ctx = context(spark, loc)
    late = by_key(sellers_ops.seller_late_rate(ctx.fact, ctx.seller_segments, min_orders=0), "seller_id")
    assert (late["s9"]["late_time_rate"], late["s2"]["late_time_rate"], late["s1"]["late_time_rate"]) == (
        100.0, 50.0, 33.33
    )


def test_product_unit_price_and_category_means(spark, loc):
    ps = {(r["order_id"], r["product_id"]): r for r in reports.product_summary(spark, loc).collect()}
    assert ps[("o1", "p1")]["price"] == Decimal("40.00")
    pr = by_key(reports.category_price_range(spark, loc), "category_name")
    assert (pr["toys"]["avg_price"], pr[None]["avg_price"], pr["books"]["avg_price"]) == (48.33, 25.0, 13.0)


def test_customer_geography_counts_each_address(spark, loc):
    g = rows(reports.customer_geography(spark, loc), "customer_state", "customer_city", "total_order")
    assert g == {("AA", "alpha", 4), ("BB", "beta", 3)}


def test_allocated_payment_sums_to_payment(spark, loc):
    alloc = {(r["order_id"], r["product_id"]): r["allocated_payment"]
             for r in reports.order_fact_allocated(spark, loc).collect()}
    # o1 pays 100.00 over lines priced 90.00 and 10.00.
    assert alloc[("o1", "p1")] == Decimal("90.00") and alloc[("o1", "p2")] == Decimal("10.00")
    assert alloc[("o5", "p1")] is None
