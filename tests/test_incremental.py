"""The merge store and the streaming fact end equal to the batch-built fact, whatever the
arrival order, with repeated batches, late rows, re-sent copies and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaarlytics.operators import model
from bazaarlytics.plans.merge import ORDER_EXPORTS, FactStore
from bazaarlytics.plans.reports import order_fact
from bazaarlytics.sources.schemas import SCHEMAS
from bazaarlytics.sources.tables import read_table
from bazaarlytics.streaming.fact_stream import start_fact_stream

import fixture


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select(*model.FACT_COLUMNS).collect())


def split(rows: list[tuple], parts: int) -> list[list[tuple]]:
    size = -(-len(rows) // parts)
    return [rows[i * size:(i + 1) * size] for i in range(parts)]


def arrival_tables():
    t = fixture.tables()
    # A re-sent copy of an order and of a unit, and a payment that arrives last.
    t["purchase_orders"] = t["purchase_orders"] + [t["purchase_orders"][0]]
    t["order_lines"] = t["order_lines"] + [t["order_lines"][1]]
    t["order_payments"] = t["order_payments"][1:] + t["order_payments"][:1]
    return t


def test_merge_batches_equal_full_build(spark):
    t = arrival_tables()
    loc = fixture.write_tables(spark, t)
    want = sorted_rows(order_fact(spark, loc))
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, loc, "buyer_accounts"))
    batches = {name: split(t[name], 3) for name in ORDER_EXPORTS}
    for b in range(3):
        rows = {name: spark.createDataFrame(batches[name][b], SCHEMAS[name]) for name in ORDER_EXPORTS}
        store.apply(b, rows)
        if b == 1:
            store.apply(b, rows)
    assert sorted_rows(store.fact()) == want
    assert store.applied_batches().count() == 3


def test_late_payment_updates_old_order(spark):
    t = fixture.tables()
    loc = fixture.write_tables(spark, t)
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, loc, "buyer_accounts"))
    early = [p for p in t["order_payments"] if p[0] != "o2"]
    late = [p for p in t["order_payments"] if p[0] == "o2"]
    store.apply(0, {
        "purchase_orders": spark.createDataFrame(t["purchase_orders"], SCHEMAS["purchase_orders"]),
        "order_lines": spark.createDataFrame(t["order_lines"], SCHEMAS["order_lines"]),
        "order_payments": spark.createDataFrame(early, SCHEMAS["order_payments"]),
    })
    before = store.fact().where(F.col("order_id") == "o2").first()
    assert before["total_payment"] is None
    store.apply(1, {"order_payments": spark.createDataFrame(late, SCHEMAS["order_payments"])})
    after = store.fact().where(F.col("order_id") == "o2").first()
    assert str(after["total_payment"]) == "50.00" and after["payment_type"] == "credit_card"


def test_stream_with_restart_equals_full_build(spark):
    t = arrival_tables()
    loc = fixture.write_tables(spark, t)
    want = sorted_rows(order_fact(spark, loc))
    root = tempfile.mkdtemp(prefix="stream-")
    store = FactStore(spark, os.path.join(root, "store"), read_table(spark, loc, "buyer_accounts"))
    chunks = {name: split(t[name], 4) for name in ORDER_EXPORTS}
    sources = {name: os.path.join(root, "in", name) for name in ORDER_EXPORTS}

    def arrive(i):
        for name in ORDER_EXPORTS:
            spark.createDataFrame(chunks[name][i], SCHEMAS[name]).coalesce(1).write.parquet(
                os.path.join(sources[name], f"part-{i}")
            )

    globs = {name: os.path.join(p, "*") for name, p in sources.items()}
    checkpoint = os.path.join(root, "checkpoint")
    arrive(0)
    arrive(1)
    start_fact_stream(spark, globs, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    arrive(2)
    arrive(3)
    start_fact_stream(spark, globs, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert sorted_rows(store.fact()) == want


def test_new_checkpoint_on_an_existing_store_loses_nothing(spark):
    t = arrival_tables()
    loc = fixture.write_tables(spark, t)
    root = tempfile.mkdtemp(prefix="stream-")
    store = FactStore(spark, os.path.join(root, "store"), read_table(spark, loc, "buyer_accounts"))
    for run in range(2):  # each half comes by a stream of its own, and both count their batches from 0
        for name in ORDER_EXPORTS:
            spark.createDataFrame(split(t[name], 2)[run], SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"in-{run}", name, "part"))
        sources = {name: os.path.join(root, f"in-{run}", name, "*") for name in ORDER_EXPORTS}
        start_fact_stream(spark, sources, store, os.path.join(root, f"checkpoint-{run}")).awaitTermination()
    assert sorted_rows(store.fact()) == sorted_rows(order_fact(spark, loc))
    assert len({r["source"] for r in store.applied_batches().collect()}) == 2


@pytest.mark.parametrize("stops_at", ["raw/order_lines", "touched", "fact", "applied"])
def test_interrupted_batch_is_invisible_until_applied_again(spark, monkeypatch, stops_at):
    t = fixture.tables()
    loc = fixture.write_tables(spark, t)
    want = sorted_rows(order_fact(spark, loc))
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, loc, "buyer_accounts"))
    rows = [{name: spark.createDataFrame(split(t[name], 2)[b], SCHEMAS[name]) for name in ORDER_EXPORTS} for b in range(2)]
    store.apply(0, rows[0])
    before = sorted_rows(store.fact())
    write = store._write

    def stop(df, batch_id, *parts):
        if "/".join(parts) == stops_at:
            raise KeyboardInterrupt
        write(df, batch_id, *parts)

    monkeypatch.setattr(store, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        store.apply(1, rows[1])
    monkeypatch.undo()
    assert sorted_rows(store.fact()) == before
    store.apply(1, rows[1])
    assert sorted_rows(store.fact()) == want


def test_batch_writes_only_its_own_orders(spark):
    t = fixture.tables()
    loc = fixture.write_tables(spark, t)
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, loc, "buyer_accounts"))
    store.apply(0, {name: spark.createDataFrame(t[name], SCHEMAS[name]) for name in ORDER_EXPORTS})
    late = [p for p in t["order_payments"] if p[0] == "o2"][:1]
    store.apply(1, {"order_payments": spark.createDataFrame(late, SCHEMAS["order_payments"])})
    written = spark.read.parquet(os.path.join(store.root, "fact", "batch=1"))
    assert {r["order_id"] for r in written.collect()} == {"o2"}


def later_batch_plan(spark, monkeypatch) -> list[str]:
    """The plan that builds the fact rows of a batch that touches old orders, as if all tables were large."""
    t = fixture.tables()
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, fixture.write_tables(spark, t), "buyer_accounts"))
    rows = {name: spark.createDataFrame(t[name], SCHEMAS[name]) for name in ORDER_EXPORTS}
    store.apply(0, rows)
    write, plans = store._write, []

    def keep_plan(df, batch_id, *parts):
        if parts == ("fact",):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, batch_id, *parts)

    monkeypatch.setattr(store, "_write", keep_plan)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.apply(1, rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return plans[0].splitlines()


def test_later_batch_does_not_move_the_rows_of_earlier_ones(spark, monkeypatch):
    lines = later_batch_plan(spark, monkeypatch)
    for i, line in enumerate(lines):
        if "Exchange " in line and "ReusedExchange" not in line:
            below = next(x for x in lines[i + 1:] if not any(op in x for op in ("Project", "Filter", "ColumnarToRow")))
            # Of the tables read, only the list of touched orders is moved as it is.
            assert "FileScan" not in below or "ReadSchema: struct<order_id:string>" in below, below


def test_store_without_buckets_goes_on(spark):
    t = fixture.tables()
    loc = fixture.write_tables(spark, t)
    store = FactStore(spark, tempfile.mkdtemp(prefix="merge-"), read_table(spark, loc, "buyer_accounts"))
    late = [p for p in t["order_payments"] if p[0] == "o2"]
    early = t | {"order_payments": [p for p in t["order_payments"] if p[0] != "o2"]}
    first = {name: spark.createDataFrame(early[name], SCHEMAS[name]) for name in ORDER_EXPORTS}
    for name, df in first.items():
        df.write.parquet(os.path.join(store.root, "raw", name, "batch=0"))
    first["purchase_orders"].select("order_id").write.parquet(os.path.join(store.root, "touched", "batch=0"))
    model.order_fact(*first.values(), store.buyers).write.parquet(os.path.join(store.root, "fact", "batch=0"))
    spark.sql("SELECT '' AS source, 0L AS source_batch, current_timestamp() AS applied_at").write.parquet(os.path.join(store.root, "applied", "batch=0"))
    store.apply(1, {"order_payments": spark.createDataFrame(late, SCHEMAS["order_payments"])})
    assert sorted_rows(store.fact()) == sorted_rows(order_fact(spark, loc))


def test_batch_moves_neither_the_buyer_register_nor_its_lines(spark, monkeypatch):
    lines = [line for line in later_batch_plan(spark, monkeypatch) if "Exchange hashpartitioning(" in line and "ReusedExchange" not in line]
    assert sum("hashpartitioning(customer_id#" in line for line in lines) == 1, lines  # the orders
    assert sum("hashpartitioning(order_id#" in line for line in lines) == 2, lines  # the touched ids and the orders with their persons
