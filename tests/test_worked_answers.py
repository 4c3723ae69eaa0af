"""Reports on the seven-order fixture whose every row was worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from bazaarlytics.operators import products, sellers
from bazaarlytics.operators.model import date_dimension
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import context

import fixture

NEITHER = (0, 0, None, None, None, None, None, None)

ANSWERS = {
    "yearly_trend": {(2018, 5, 3, None, 7, None, 1.17, 300.0, None, 60.0)},
    "monthly_seasonality": {
        (1, 1, 1, 3, 3.0, 42.86, 200.0, 200.0, 66.67),
        (2, 2, 1, 2, 1.0, 28.57, 50.0, 25.0, 16.67),
        (3, 1, 1, 1, 1.0, 14.29, None, None, None),
        (7, 1, 1, 1, 1.0, 14.29, 50.0, 50.0, 16.67),
        *((month, *NEITHER) for month in (4, 5, 6, 8)),
    },
    "weekday_pattern": {
        ("Tuesday", 1, 1, 1, 1.0, 14.29, 50.0, 50.0, 16.67),
        ("Wednesday", 3, 2, 5, 1.67, 71.43, 250.0, 83.33, 83.33),
        ("Thursday", 1, 1, 1, 1.0, 14.29, None, None, None),
        *((day, *NEITHER) for day in ("Monday", "Friday", "Saturday", "Sunday")),
    },
    "rfm_segments": {
        ("u1", 0, 2, Decimal("250.00"), 3, 2, 3, 8, "about to sleep"),
        ("u2", 153, 2, Decimal("50.00"), 1, 3, 2, 6, "hibernating"),
        ("u3", 152, 1, None, 2, 1, 1, 4, "lost"),
    },
    "rfm_summary": {
        ("about to sleep", 1, 33.33, 2.0, 250.0),
        ("hibernating", 1, 33.33, 2.0, 50.0),
        ("lost", 1, 33.33, 1.0, None),
    },
    "segment_summary": {
        ("repeat customer", 1, 33.33, 4, 250.0, 83.33),
        ("churn customer", 1, 33.33, 2, 50.0, 16.67),
        ("one-time customer", 1, 33.33, 1, None, None),
    },
    "top_categories_by_segment": {
        ("repeat customer", "toys", 2),
        ("repeat customer", "books", 1),
        ("churn customer", None, 1),
        ("churn customer", "books", 1),
        ("one-time customer", "toys", 1),
    },
    "top_payment_by_segment": {("repeat customer", "credit_card", 1), ("churn customer", "debit_card", 1)},
    "installment_analysis": {(1, 3, 100.0, 33.33), (3, 1, 200.0, 200.0)},
    "payment_type_distribution": {
        ("credit_card,voucher", 1, 25.0, 200.0),
        ("credit_card", 1, 25.0, 50.0),
        ("voucher", 1, 25.0, 20.0),
        ("debit_card", 1, 25.0, 30.0),
    },
    "seller_late_flags": {("s1", 1, 100.0, 1, 100.0, "red")},
    "seller_scorecard": {
        ("s1", "alpha", "AA", "underperformed", 3.0, 3, Decimal("150.00"), 1, 33.33),
        ("s2", "beta", "BB", "underperformed", 4.0, 2, Decimal("120.00"), 1, 50.0),
        ("s9", None, None, "underperformed", None, 1, Decimal("30.00"), 1, 100.0),
    },
    "severe_delay_concentration": {
        ("seller", "s1", 1, 50.0),
        ("seller", "s9", 1, 50.0),
        ("customer_state", "AA", 1, 50.0),
        ("customer_state", "BB", 1, 50.0),
        ("category", "toys", 1, 50.0),
        ("category", None, 1, 50.0),
    },
    "lead_time_same_state": {(True, 1, 1, 10.0, 0.0), (False, 3, 3, 18.0, 66.67), (None, 1, 1, 25.0, 100.0)},
    "customer_profile": {
        ("u1", "repeat customer", 2, "about to sleep", 8, "BB", "credit_card"),
        ("u2", "churn customer", 2, "hibernating", 6, "AA", "debit_card"),
        ("u3", "one-time customer", 1, "lost", 4, "BB", None),
    },
    "payment_item_reconciliation": {
        ("o5", "shipped", Decimal("70.00"), None, None, "no_payment"),
        ("o7", "created", None, None, None, "neither"),
    },
    "reference_integrity_report": {
        ("purchase_orders.customer_id -> buyer_accounts.customer_id", 7, 0, 0),
        ("order_lines.order_id -> purchase_orders.order_id", 8, 0, 0),
        ("order_payments.order_id -> purchase_orders.order_id", 7, 0, 0),
        ("order_reviews.order_id -> purchase_orders.order_id", 4, 0, 0),
        ("order_lines.seller_id -> seller_accounts.seller_id", 8, 1, 1),
        ("order_lines.product_id -> catalog_products.product_id", 8, 0, 0),
        ("catalog_products.product_category_name -> category_translation.product_category_name", 2, 0, 0),
    },
}


@pytest.fixture(scope="module")
def loc(spark):
    return fixture.write_tables(spark, fixture.tables())


@pytest.fixture(scope="module")
def two_years(spark):
    """The fixture with an order a year before the last one and a buyer who was last seen four months ago."""
    t = fixture.tables()
    promised = fixture.ts("2018-12-01 00:00:00")
    for order, customer, day in (("o0", "c3", "2017-07-15 12:00:00"), ("o8", "c8", "2018-03-31 12:00:00")):
        t["purchase_orders"].append((order, customer, "shipped", fixture.ts(day), None, None, None, promised))
        t["order_lines"].append((order, 1, "p1", "s1", promised, Decimal("15.00"), Decimal("5.00")))
    t["order_payments"] += [("o0", 1, "voucher", 1, Decimal("40.00")), ("o8", 1, "voucher", 1, Decimal("20.00"))]
    t["buyer_accounts"].append(("c8", "u6", 10008, "alpha", "AA"))
    return fixture.write_tables(spark, t)


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_report_gives_the_worked_rows(spark, loc, name):
    got = [tuple(r) for r in getattr(reports, name)(spark, loc).collect()]
    assert len(got) == len(ANSWERS[name]) and set(got) == ANSWERS[name]


def test_calendar(spark, loc):
    days = [tuple(r) for r in reports.date_dimension(spark, loc).orderBy("fulldate").collect()]
    assert len(days) == 218
    assert days[0] == (20180110, date(2018, 1, 10), 2018, 1, "January", 10, "Wednesday", 2, 1, False, "2018-01")
    assert days[3] == (20180113, date(2018, 1, 13), 2018, 1, "January", 13, "Saturday", 2, 1, True, "2018-01")
    assert days[-1][:2] == (20180815, date(2018, 8, 15))


def test_calendar_with_given_bounds(spark, loc):
    orders = context(spark, loc).tables.orders
    days = date_dimension(orders, start=date(2016, 12, 31), end=date(2017, 1, 1)).orderBy("fulldate").collect()
    assert [(d["datekey"], d["weekofyear"]) for d in days] == [(20161231, 52), (20170101, 52)]


def test_moving_averages_start_with_fewer_days(spark, loc):
    got = {str(r["fulldate"])[5:]: tuple(r)[1:] for r in reports.gmv_moving_average(spark, loc).collect()}
    assert got["01-10"] == (200.0, 200.0, 200.0)
    assert got["01-16"] == (0.0, 28.57, 28.57)
    assert got["01-17"] == (0.0, 0.0, 25.0)
    assert got["02-28"] == (50.0, 7.14, 1.67)


def test_growth_over_a_year(spark, two_years):
    assert [tuple(r) for r in reports.yearly_trend(spark, two_years).orderBy("year").collect()] == [
        (2017, 1, 1, None, 1, None, 1.0, 40.0, None, 40.0),
        (2018, 6, 4, 300.0, 8, 700.0, 1.14, 320.0, 700.0, 53.33),
    ]
    yoy = {r["yearmonth"]: tuple(r)[1:] for r in reports.yoy_growth(spark, two_years).collect()}
    assert yoy["2018-07"] == (1, 0.0, 1, 0.0, 1, 0.0, 50.0, 25.0)
    assert yoy["2018-01"] == (1, None, 1, None, 3, None, 200.0, None)
    kpi = {r["yearmonth"]: tuple(r)[1:] for r in reports.kpi_yoy(spark, two_years).collect()}
    assert kpi["2018-07"] == (50.0, 25.0, 1, 0.0, 1, 0.0)
    assert kpi["2018-08"] == (None, None, 0, None, None, None)  # sums over no rows are NULL, counts 0


def test_buyers_last_seen_three_to_four_months_ago(spark, two_years):
    assert [tuple(r) for r in reports.reengagement_list(spark, two_years).collect()] == [
        ("u6", date(2018, 3, 31), 1, Decimal("20.00"), "one-time customer")
    ]


def test_lowest_rated_sellers_without_volume_floor(spark, loc):
    low = products.lowest_rated_category_sellers(
        reports.product_summary(spark, loc), context(spark, loc).review_orders, min_orders=0
    )
    assert [tuple(r) for r in low.collect()] == [(None, "s9", 1, None), ("toys", "s1", 3, 3.0), ("books", "s2", 2, 4.0)]


def test_seller_gmv_without_review_weight(spark, loc):
    ctx = context(spark, loc)
    tiers = sellers.seller_segment(ctx.fact, ctx.review_orders, gmv_per_review=False)
    assert {r["seller_id"]: r["total_gmv"] for r in tiers.collect()} == {
        "s1": Decimal("150.00"), "s2": Decimal("120.00"), "s9": Decimal("30.00")
    }
