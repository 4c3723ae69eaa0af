"""Seller tier boundaries, plan properties (no Python evaluation, reduction before every shuffle of the fact build, no
single-partition window over persons), and results independent of partitioning and time zone."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from bazaarlytics.operators import model, sellers
from bazaarlytics.operators.rfm import rfm_scores, rfm_values
from bazaarlytics.operators.retention import segment_persons
from bazaarlytics.operators.timeseries import monthly_trend, order_grain
from bazaarlytics.plans import reports
from bazaarlytics.plans.context import MarketContext
from bazaarlytics.sources.schemas import SCHEMAS

import fixture
from conftest import data_dir


def _seller_rows(seller: str, orders: int, score: int | None):
    fact = [(f"{seller}-o{i}", seller, f"{seller}-u{i}", "10.00") for i in range(orders)]
    reviews = [] if score is None else [(f"{seller}-o{i}", score, 1, 1) for i in range(orders)]
    return fact, reviews


@pytest.mark.parametrize(
    "orders,score,tier",
    [
        (100, 5, "underperformed"), (101, 5, "potential seller"), (101, 4, "underperformed"),
        (101, 3, "underperformed"), (499, 5, "potential seller"), (500, 5, "underperformed"),
        (500, 3, "underperformed"), (501, 5, "top seller"), (501, 4, "underperformed"),
        (501, 3, "risky seller"), (501, None, "underperformed"),
    ],
)
def test_seller_tier_boundaries(spark, orders, score, tier):
    fact_rows, review_rows = _seller_rows("s", orders, score)
    fact = spark.createDataFrame(fact_rows, "order_id string, seller_id string, customer_unique_id string, "
                                            "total_payment string").withColumn(
        "total_payment", F.col("total_payment").cast("decimal(22,2)"))
    reviews = spark.createDataFrame(review_rows, "order_id string, score_sum long, score_count long, review_rows long")
    got = sellers.seller_segment(fact, reviews).first()
    assert got["segment"] == tier and got["total_order"] == orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_report(spark):
    loc = data_dir("sf0.01")
    for name in ("monthly_trend", "rfm_scores", "customer_geography_folded", "seller_segment", "customer_profile",
                 "lead_time_quantiles", "top_categories_by_segment", "order_fact_allocated"):
        plan = _plan(getattr(reports, name)(spark, loc))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_fact_build_reduces_before_every_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ctx = MarketContext(spark, fixture.write_tables(spark, fixture.tables()), persist=False)
        lines = _plan(ctx.fact).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # Every exchange moves rows an aggregate has already reduced (copies removed, units
    # summed to lines, payments summed per order) or a join of such rows, whose inputs'
    # exchanges this loop checks too; so no group of copies crosses whole.
    for i in exchanges:
        j = i + 1
        while "Project [" in lines[j]:
            j += 1
        assert "HashAggregate(" in lines[j] or "SortMergeJoin" in lines[j], lines[i]
    # Raw units cross one exchange; lines, persons and paid orders move onto order_id.
    assert sum("order_item_id" in lines[i] for i in exchanges) == 1, lines
    on_order = [i for i in exchanges if re.search(r"hashpartitioning\(order_id#\d+, \d+\)", lines[i])]
    assert len(on_order) == 3, lines


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(reports.seller_count(spark, data_dir("sf0.01")))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["seller_id:string"], plan


def test_changed_exports_are_seen_in_the_same_session(spark):
    tables = fixture.tables()
    loc = fixture.write_tables(spark, tables)
    first = reports.order_fact(spark, loc)
    orders = {r["order_id"] for r in first.collect()}
    kept = [o for o in tables["purchase_orders"] if o[0] == "o1"]
    spark.createDataFrame(kept, SCHEMAS["purchase_orders"]).write.mode("overwrite").parquet(f"{loc}/purchase_orders.parquet")
    assert {r["order_id"] for r in reports.order_fact(spark, loc).collect()} == {"o1"}
    assert reports.customer_count(spark, loc).first()[0] == 1
    # The table published first is still there.
    assert {r["order_id"] for r in first.collect()} == orders != {"o1"}


def test_one_huge_order_is_allocated_to_the_cent(spark):
    fact = spark.range(5000).selectExpr(
        "IF(id < 4990, 'huge', 'small') AS order_id", "lpad(id, 5, '0') AS product_id", "'s' AS seller_id",
        "CAST(IF(id < 4990, 1000.01, 7) AS decimal(22,2)) AS total_payment", "CAST(id % 3 AS decimal(22,2)) AS actual_price",
    )
    shares = model.allocate_payment(fact)
    assert "Window" not in _plan(shares)
    sums = {r["order_id"]: str(r["s"]) for r in shares.groupBy("order_id").agg(F.sum("allocated_payment").alias("s")).collect()}
    assert sums == {"huge": "1000.01", "small": "7.00"}


def test_segments_and_rfm_as_of_an_earlier_day(spark):
    orders = spark.createDataFrame(
        [("a", "2018-01-05", 1, 10), ("a", "2018-06-01", 1, 10), ("b", "2017-07-01", 1, 10), ("c", "2018-06-02", 1, 10)],
        "customer_unique_id string, purchase_date string, qty long, gmv long",
    ).withColumn("purchase_date", F.to_date("purchase_date"))
    day = date(2018, 1, 10)
    assert {r["customer_unique_id"]: r["segment"] for r in segment_persons(orders, as_of=day).collect()} == {"a": "one-time customer", "b": "churn customer"}
    assert {r["customer_unique_id"]: r["recency_days"] for r in rfm_values(orders, day).collect()} == {"a": 5, "b": 193}
    assert {r["customer_unique_id"]: r["recency_days"] for r in rfm_values(orders).collect()} == {"a": 1, "b": 336, "c": 0}


def test_person_ranking_has_no_single_partition_window(spark):
    ctx = MarketContext(spark, data_dir("sf0.01"), persist=False)
    plan = _plan(rfm_scores(rfm_values(ctx.order_totals)))
    # Only the small per-bucket offset table may be gathered; person rows never are.
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    for line in single:
        assert "customer_unique_id" not in line, line


def test_results_independent_of_partitions_and_zone(spark):
    loc = data_dir("odd")

    def run():
        ctx = MarketContext(spark, loc, persist=False)
        orders = order_grain(ctx.fact)
        return tuple(
            sorted(repr(tuple(r)) for r in df.collect())
            for df in (monthly_trend(ctx.calendar, orders), rfm_scores(rfm_values(orders)), segment_persons(orders))
        )

    base = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_fact_key_is_unique(spark):
    fact = reports.order_fact(spark, data_dir("odd"))
    assert fact.count() == fact.select("order_id", "product_id", "seller_id").distinct().count()
    assert set(fact.columns) == set(model.FACT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seller_monthly_gmv_adds_up_to_paid_gmv(spark, folder):
    loc = data_dir(folder)
    per_seller = reports.seller_monthly_gmv(spark, loc).groupBy("yearmonth").agg(
        F.round(F.sum("total_gmv"), 2).alias("gmv")
    )
    paid = {r["yearmonth"]: r["paid_gmv"] for r in reports.monthly_paid_gmv(spark, loc).collect()}
    got = {r["yearmonth"]: r["gmv"] for r in per_seller.collect()}
    assert got, folder
    for month, gmv in got.items():
        assert paid[month] == pytest.approx(gmv, abs=0.005), month
    trend = {r["yearmonth"]: r["total_gmv"] for r in reports.monthly_trend_allocated(spark, loc).collect()}
    for month, amount in paid.items():
        assert trend[month] == amount, month


def test_shared_tables_are_grouped_where_they_lie(spark):
    ctx = MarketContext(spark, fixture.write_tables(spark, fixture.tables()))
    by_order = [order_grain(ctx.fact), ctx.fact.join(ctx.review_orders, "order_id", "left")]
    by_person = [rfm_values(ctx.order_totals), ctx.order_totals.join(ctx.segments.hint("merge"), "customer_unique_id")]
    for df in by_order + by_person:
        assert "Exchange hashpartitioning" not in _plan(df)
