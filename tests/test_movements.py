"""Segment and tier histories, recommendations, comment terms and causes equal plain loops over the same rows."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaarlytics.operators import comments, history
from bazaarlytics.operators.delivery import BUCKETS, LAST_BUCKET
from bazaarlytics.plans import publishing, reports
from bazaarlytics.plans.context import context

from conftest import data_dir

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def place(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def fact(spark, place) -> list:
    return reports.order_fact(spark, place).collect()


@pytest.fixture(scope="module")
def reviews(spark, place) -> list:
    return context(spark, place).tables.reviews.collect()


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def shifted(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    start = first.replace(day=1)
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    return [shifted(start, k + 1) - dt.timedelta(1) for k in range(n)]


def rounded(part, whole) -> float:
    return float((Decimal(part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_segment_migration(spark, place, fact):
    days = defaultdict(set)
    for r in fact:
        if r["customer_unique_id"] is not None:
            days[r["customer_unique_id"]].add(r["purchase_date"])

    def segment(own: set[dt.date], end: dt.date) -> str:
        own = {d for d in own if d <= end}
        if len(own) < 2:
            return "none" if not own else "churn customer" if max(own) <= shifted(end, -5) else "one-time customer"
        return "repeat customer"

    moves: Counter = Counter()
    ends = month_ends(min(map(min, days.values())), max(map(max, days.values())))
    for own in days.values():
        was = "none"
        for end in ends:
            now = segment(own, end)
            if now != "none":
                moves[f"{end:%Y-%m}", was, now] += 1
            was = now
    assert rows(reports.segment_migration(spark, place)) == sorted(((*k, n) for k, n in moves.items()), key=repr)


@pytest.mark.parametrize("high, low", [(500, 100), (12, 3)])
def test_seller_tier_history(spark, place, fact, reviews, high, low):
    by_order, lines = defaultdict(list), defaultdict(list)
    for r in reviews:
        by_order[r["order_id"]].append((r["review_creation_date"].date(), r["review_score"]))
    for r in fact:
        lines[r["seller_id"]].append(r)
    latest = max(r["purchase_date"] for r in fact)
    want = []
    for seller, own in lines.items():
        periods: list = []
        for end in month_ends(min(r["purchase_date"] for r in own), latest):
            so_far = [r for r in own if r["purchase_date"] <= end]
            scores = [s for r in so_far for day, s in by_order[r["order_id"]] if day <= end]
            orders = len({r["order_id"] for r in so_far})
            mean = Decimal(sum(scores)) / len(scores) if scores else Decimal(4)
            segment = "underperformed"
            if orders > high and mean != 4:
                segment = "top seller" if mean > 4 else "risky seller"
            elif low < orders < high and mean > 4:
                segment = "potential seller"
            if not periods or periods[-1][2] != segment:
                periods.append([f"{end:%Y-%m}", None, segment, []])
            periods[-1][1] = f"{end:%Y-%m}"
            periods[-1][3] += [r for r in own if (r["purchase_date"].year, r["purchase_date"].month) == (end.year, end.month)]
        for start, end, segment, new in periods:
            paid = [r["total_payment"] for r in new if r["total_payment"] is not None]
            want.append((seller, start, end, segment, len({r["order_id"] for r in new}), sum(paid) if paid else None))
    ctx = context(spark, place)
    assert rows(history.seller_tier_history(ctx.fact, ctx.tables.reviews, high=high, low=low)) == sorted(want, key=repr)


def test_cross_sell_recommendations(spark, place):
    lines = reports.product_summary(spark, place).collect()
    loyal = {r["customer_unique_id"] for r in reports.rfm_segments(spark, place).where("segmentation = 'potential loyalist'").collect()} - {None}
    category = {r["product_id"]: r["category_name"] for r in lines if r["category_name"] is not None}
    persons, bought = defaultdict(set), defaultdict(set)
    for r in lines:
        persons[r["product_id"]].add(r["customer_unique_id"])
        bought[r["customer_unique_id"]].add(r["product_id"])
    want = []
    for person in loyal:
        wanted = {category[p] for p in bought[person] if p in category}
        offers = sorted((-len(persons[p] - {None}), p) for p, c in category.items() if c in wanted and p not in bought[person])
        want += [(person, k, p, category[p], -n) for k, (n, p) in enumerate(offers[:5], 1)]
    assert rows(reports.cross_sell_recommendations(spark, place)) == sorted(want, key=repr)


def plain_terms(text: str) -> set[str]:
    text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()
    found = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\W\d_]+", text)]
    return {w for *_, w in found} | {f"{a[2]} {b[2]}" for a, b in zip(found, found[1:]) if text[a[1] : b[0]].isspace()}


def test_review_term_scores(spark, place, reviews):
    scores = defaultdict(list)
    for r in reviews:
        for term in plain_terms(r["review_comment_message"] or ""):
            scores[term].append(r["review_score"])
    assert rows(reports.review_term_scores(spark, place)) == sorted(((t, len(s), rounded(sum(s), len(s))) for t, s in scores.items()), key=repr)


def test_terms_of_odd_texts(spark):
    texts = ["", " \n", "Não, não CHEGOU", "Não　não", "ação1 boa 😀 ok", "a b\n\nc a b", "ÉÉ" * 2000, "Привет мир", "x-y z"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", comments.terms("t")).collect()
    assert [set(r[1]) for r in found] == [plain_terms(r[0]) for r in found]


def test_repeat_rate_by_first_experience(spark, place, fact, reviews):
    scores, own = defaultdict(list), defaultdict(list)
    for r in reviews:
        scores[r["order_id"]].append(r["review_score"])
    for r in fact:
        own[r["customer_unique_id"]].append(r)
    own.pop(None, None)
    anchor = max(r["purchase_date"] for r in fact)
    groups: dict = defaultdict(lambda: [0, 0])
    for lines in own.values():
        day = min(r["purchase_date"] for r in lines)
        if shifted(day, 5) > anchor:
            continue
        first = [r for r in lines if r["purchase_date"] == day]
        experience = "not delivered"
        if all(r["delivered_date"] for r in first):
            late = max((r["delivered_date"] - r["estimated_date"]).days for r in first)
            experience = "on time" if late <= 0 else next((name for name, lo, hi in BUCKETS if lo <= late <= hi), LAST_BUCKET)
        group = groups[experience, min((s for r in first for s in scores[r["order_id"]]), default=None)]
        group[0] += 1
        group[1] += any(day < r["purchase_date"] <= shifted(day, 5) for r in lines)
    want = [(*key, n, again, rounded(100 * again, n)) for key, (n, again) in groups.items()]
    assert rows(reports.repeat_rate_by_first_experience(spark, place)) == sorted(want, key=repr)


def test_late_delivery_causes(spark, place, fact):
    tables = context(spark, place).tables
    orders = {r["order_id"]: r for r in tables.orders.collect()}
    limits: dict = {}
    for r in tables.lines.collect():
        key = r["order_id"], r["seller_id"]
        limits[key] = max(limits.get(key, r["shipping_limit_date"]), r["shipping_limit_date"])
    want = set()
    for r in fact:
        if r["delivered_date"] and r["delivered_date"] > r["estimated_date"]:
            order = orders[r["order_id"]]
            stamps = [order[c] for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")]
            spans = [(b.date() - a.date()).days if a and b else None for a, b in zip(stamps, stamps[1:])]
            missed = stamps[2] > limits[r["order_id"], r["seller_id"]] if stamps[2] else None
            want.add((r["order_id"], r["seller_id"], (r["delivered_date"] - r["estimated_date"]).days, *spans, missed))
    assert rows(reports.late_delivery_causes(spark, place)) == sorted(want, key=repr)


def test_local_supply_gaps(spark, place, fact):
    tables = context(spark, place).tables
    buyer = {r["customer_id"]: r["customer_state"] for r in tables.buyers.collect()}
    seller = {r["seller_id"]: r["seller_state"] for r in tables.sellers.collect()}
    product = {r["product_id"]: r["product_category_name"] for r in tables.products.collect()}
    orders, local, sellers = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in fact:
        here, there, category = buyer.get(r["customer_id"]), seller.get(r["seller_id"]), product.get(r["product_id"])
        orders[here, category].add(r["order_id"])
        if here is not None and here == there:
            local[here, category].add(r["order_id"])
        if there is not None:
            sellers[there, category].add(r["seller_id"])
    want = [(*k, len(o), len(local[k]), rounded(100 * len(local[k]), len(o)), len(sellers[k])) for k, o in orders.items()]
    assert rows(reports.local_supply_gaps(spark, place)) == sorted(want, key=repr)


def test_star_schema_tables_join_without_loss(spark, place, fact):
    for _ in range(2):  # a second run replaces the first
        done = {r["table_name"]: r for r in publishing.star_schema_publish(spark, place).collect()}
        for name, row in done.items():
            assert spark.table(name).count() == row["total_row"]
    lines = spark.table("fact_order")
    assert rows(lines) == sorted(map(tuple, fact), key=repr)
    for name, key in (("dim_customer", "customer_id"), ("dim_seller", "seller_id"), ("dim_product", "product_id")):
        assert lines.join(spark.table(name), key).count() == len(fact)
    tables = context(spark, place).tables
    assert done["dim_seller"]["added_row"] == len({r["seller_id"] for r in fact} - {r["seller_id"] for r in tables.sellers.collect()})
    days = spark.table("dim_date")
    for name in ("purchase_date", "delivered_date", "estimated_date"):
        dated = lines.where(f"{name} IS NOT NULL")
        assert dated.join(days, dated[name] == days["fulldate"]).count() == dated.count()


def test_dashboard_tables_come_from_the_catalog(spark, place):
    done = {r["table_name"]: r["total_row"] for r in publishing.dashboard_publish(spark, place).collect()}
    assert set(done) == set(publishing.DASHBOARD)
    for name, n in done.items():
        assert spark.table(name).count() == n
    assert rows(spark.table("rfm_summary")) == rows(reports.rfm_summary(spark, place))
    assert rows(reports.monthly_trend(spark, "catalog:default")) == rows(reports.monthly_trend(spark, place))
