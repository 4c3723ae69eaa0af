"""Raw ingest quarantine and staging; approximate reports within their stated error bounds."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarlytics.plans import ingest, reports
from bazaarlytics.sources.schemas import SCHEMAS
from bazaarlytics.sources.tables import MarketTables, SchemaMismatch, check_schema

import fixture
from conftest import data_dir


def test_ingest_quarantines_and_drops_repeats(spark):
    t = fixture.tables()
    t["order_lines"] = t["order_lines"] + [
        t["order_lines"][0],  # an exact repeat
        ("o9", 1, "p1", "s1", None, Decimal("-1.00"), Decimal("0.00")),  # made-up malformed unit
    ]
    t["order_reviews"] = t["order_reviews"] + [("r9", "o2", 7, None, None, None, None)]
    loc = fixture.write_tables(spark, t)
    out = tempfile.mkdtemp(prefix="ingest-")
    summary = {r["table_name"]: r.asDict() for r in ingest.validate_exports(spark, loc, out).collect()}
    lines = summary["order_lines"]
    assert (lines["rows_read"], lines["rows_quarantined"], lines["repeats_dropped"], lines["rows_staged"]) == (
        len(t["order_lines"]), 1, 1, len(t["order_lines"]) - 2
    )
    assert summary["order_reviews"]["rows_quarantined"] == 1
    for r in summary.values():
        assert r["rows_read"] == r["rows_quarantined"] + r["repeats_dropped"] + r["rows_staged"]
    q = spark.read.parquet(os.path.join(out, "quarantine", "order_lines")).first()
    assert q["reason"] == "null shipping_limit_date"
    staged = spark.read.parquet(os.path.join(out, "staged", "order_lines"))
    assert staged.schema == SCHEMAS["order_lines"]


def test_ingest_rejects_schema_mismatch(spark):
    loc = fixture.write_tables(spark, fixture.tables())
    bad = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([("x", "1")], "seller_id string, seller_zip_code_prefix string").write.parquet(
        os.path.join(bad, "seller_accounts.parquet")
    )
    with pytest.raises(SchemaMismatch):
        check_schema(spark, os.path.join(bad, "seller_accounts.parquet"), "seller_accounts")
    check_schema(spark, os.path.join(loc, "seller_accounts.parquet"), "seller_accounts")


def test_report_fails_on_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="short-")
    orders = spark.createDataFrame(fixture.tables()["purchase_orders"], SCHEMAS["purchase_orders"])
    orders.drop("order_status").write.parquet(os.path.join(folder, "purchase_orders.parquet"))
    with pytest.raises(SchemaMismatch, match="order_status"):
        MarketTables(spark, folder).raw("purchase_orders")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_customers_approx_within_bound(spark, folder):
    loc = data_dir(folder)
    exact = {r["yearmonth"]: r["total_customer"] for r in reports.monthly_trend(spark, loc).collect()}
    approx = {r["yearmonth"]: r["approx_customer"] for r in reports.monthly_customers_approx(spark, loc).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert (approx[m] == 0) == (n == 0)
        assert abs(approx[m] - n) <= 0.05 * n, (m, approx[m], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_time_quantiles_rank_condition(spark, folder):
    loc = data_dir(folder)
    fact = reports.order_fact(spark, loc).where(F.col("delivered_date").isNotNull())
    values = fact.select(
        F.date_format("purchase_date", "yyyy-MM").alias("ym"),
        F.datediff("delivered_date", "purchase_date").alias("lead_days"),
        F.datediff("delivered_date", "estimated_date").alias("late_days"),
    ).collect()
    got = reports.lead_time_quantiles(spark, loc).collect()
    assert len(got) == 6 * len({v["ym"] for v in values})
    for r in got:
        xs = [v[r["metric"]] for v in values if v["ym"] == r["yearmonth"]]
        n = len(xs)
        below = sum(1 for x in xs if x < r["value"])
        at_or_below = sum(1 for x in xs if x <= r["value"])
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n, r
