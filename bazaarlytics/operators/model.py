"""Star-schema preparation: calendar, payment and unit summaries, valid orders, the order-line fact.

The fact has one row per (order, product, seller) of a valid order.  Its GMV column,
``total_payment``, repeats the order's whole payment on each of the order's rows, so
sums of it over rows count an order once per row; ``order_fact_allocated`` gives the
split alternative.

Physical plan of the fact: the units are hash-partitioned on ``order_id`` once, and
copy removal, the per-line aggregation and the joins with orders and payments all
reuse that partitioning, so the largest table crosses the network a single time.
Orders meet the buyer register on ``customer_id`` before they meet the units, which
keeps that join at order grain rather than line grain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaarlytics.sources.tables import drop_copies

FAILED_STATUSES = ("canceled", "unavailable")

AMOUNT = DecimalType(22, 2)

FACT_COLUMNS = (
    "order_id", "product_id", "seller_id", "customer_id", "customer_unique_id", "order_status",
    "count_type", "payment_type", "installment", "qty_sold", "actual_price", "total_payment",
    "purchase_date", "delivered_date", "estimated_date",
)


def date_range(orders: DataFrame) -> DataFrame:
    """First and last purchase instant over all orders, and the calendar days between them."""
    ts = F.col("order_purchase_timestamp")
    return orders.agg(F.min(ts).alias("start_date"), F.max(ts).alias("end_date")).select(
        "start_date",
        "end_date",
        F.datediff(F.col("end_date").cast("date"), F.col("start_date").cast("date")).alias("count_days"),
    )


def calendar_days(start: F.Column, end: F.Column) -> F.Column:
    """One date per day from ``start`` to ``end`` inclusive."""
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def date_dimension(orders: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Calendar table from ``start`` to ``end``; by default the first and last purchase day of all orders, any status.

    The bounds are one aggregate row, so the day series is generated in one small task;
    its size is the number of days in the span, not the number of orders.
    """
    ts = F.col("order_purchase_timestamp")
    return calendar(
        orders.agg(F.coalesce(F.lit(start), F.min(ts).cast("date")).alias("s"), F.coalesce(F.lit(end), F.max(ts).cast("date")).alias("e"))
    )


def calendar(bounds: DataFrame) -> DataFrame:
    """The calendar table of the days from ``s`` to ``e``, the one row of ``bounds``; empty if they are NULL."""
    days = bounds.select(calendar_days(F.col("s"), F.col("e")).alias("fulldate"))
    d = F.col("fulldate")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("datekey"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("monthname"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("dayname"),
        F.weekofyear(d).alias("weekofyear"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).isin(1, 7).alias("isweekend"),
        F.date_format(d, "yyyy-MM").alias("yearmonth"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """One row per paid order: distinct methods, their sorted label, most instalments, paid total."""
    methods = (
        payments.groupBy("order_id")
        .agg(
            F.collect_set("payment_type").alias("_methods"),
            F.max("payment_installments").alias("installment"),
            F.sum("payment_value").cast(AMOUNT).alias("total_payment"),
        )
    )
    n = F.size("_methods")
    return methods.select(
        "order_id",
        n.cast("bigint").alias("count_type"),
        F.when(n > 0, F.array_join(F.array_sort("_methods"), ",")).alias("payment_type"),
        "installment",
        "total_payment",
    )


UNIT_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def unit_lines(lines: DataFrame) -> DataFrame:
    """Units without re-sent copies.

    Copies are identical rows, so a key-only (hash) aggregate over the used columns
    removes them.  Spark runs it partially inside every task before its shuffle, so
    however many copies of one unit arrive, each task sends on at most one of them.
    """
    return lines.select(*UNIT_COLUMNS).distinct()


def _line_aggregates(units: DataFrame, with_first_unit: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("qty_sold"),
        F.sum(F.col("price") + F.col("freight_value")).cast(AMOUNT).alias("actual_price"),
    ]
    if with_first_unit:
        # Unit numbers are unique within an order once copies are gone, so the lowest
        # (order_item_id, price, freight_value) unit is the one with the lowest number.
        aggs += [
            F.min_by("price", "order_item_id").alias("unit_price"),
            F.min_by("freight_value", "order_item_id").alias("unit_freight"),
        ]
    return units.groupBy("order_id", "product_id", "seller_id").agg(*aggs)


def item_summary(lines: DataFrame) -> DataFrame:
    """One row per (order, product, seller) of the units: unit count and price plus freight."""
    return _line_aggregates(unit_lines(lines), with_first_unit=False)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders that did not fail (status not NULL, not canceled or unavailable), dates renamed."""
    status = F.col("order_status")
    valid = orders.where(status.isNotNull() & ~status.isin(*FAILED_STATUSES)).select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_delivered_customer_date").alias("delivered_date"),
        F.col("order_estimated_delivery_date").alias("estimated_date"),
    )
    return drop_copies(valid, "purchase_orders")


def fact_lines(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    buyers: DataFrame,
    with_first_unit: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The order-line fact; with ``with_first_unit`` it also carries the price and freight
    of the line's lowest ``(order_item_id, price, freight_value)`` unit.

    ``orders`` and ``lines`` may contain re-sent copies; they are removed here.  If ``lines`` lie in
    buckets by ``order_id``, pass their number as ``partitions``, and they are joined where they lie.
    """
    status = F.col("order_status")
    valid = orders.where(status.isNotNull() & ~status.isin(*FAILED_STATUSES)).select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").cast("date").alias("purchase_date"),
        F.col("order_delivered_customer_date").cast("date").alias("delivered_date"),
        F.col("order_estimated_delivery_date").cast("date").alias("estimated_date"),
    )
    # Copies of an order or buyer record are identical rows: key-only aggregates remove
    # them, partially inside every task before their shuffles, so a large group of
    # copies never reaches one task.  Pairs of distinct rows are distinct, so the join
    # adds no copies.  The persons are then moved onto ``order_id``, the shuffle the join
    # with the lines needs anyway, so both join sides, and the fact whichever side a join
    # is built from, are hash-partitioned on ``order_id``.
    persons = (
        valid.distinct()
        .join(buyers.select("customer_id", "customer_unique_id").distinct(), "customer_id", "left")
        .repartition(*([partitions] if partitions else []), "order_id")
    )
    # Units are summed to lines with partial aggregation before their shuffle, so a
    # large order is cut down to its lines inside each task; only lines are then moved
    # onto ``order_id`` by the join, or not at all if the units already lie so.
    items = _line_aggregates(unit_lines(lines), with_first_unit)
    fact = items.join(persons, "order_id", "inner").join(payment_summary(payments), "order_id", "left")
    cols = list(FACT_COLUMNS) + (["unit_price", "unit_freight"] if with_first_unit else [])
    return fact.select(*cols)


def order_fact(orders: DataFrame, lines: DataFrame, payments: DataFrame, buyers: DataFrame) -> DataFrame:
    """The 15-column order-line fact."""
    return fact_lines(orders, lines, payments, buyers)


def allocate_payment(fact: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Split each order's payment over its fact rows in proportion to ``actual_price``.

    ``carry`` names further fact columns to keep beside the share, so a report can use
    them without joining the shares back to the fact.

    Every row gets the floor of its share in whole cents (an equal share when the
    order's prices total zero); the cents left over go to the row with the smallest
    ``(product_id, seller_id)``, so the shares add up to the payment exactly.  Orders are
    summed up inside the tasks and joined back, so one large order is never gathered.
    """
    cents = fact.select(
        "order_id",
        "product_id",
        "seller_id",
        *carry,
        (F.col("total_payment") * 100).cast("decimal(38,0)").alias("_p"),
        (F.col("actual_price") * 100).cast("decimal(38,0)").alias("_a"),
    )
    totals = cents.groupBy("order_id").agg(
        F.sum("_a").alias("_s"), F.count(F.lit(1)).alias("_n"), F.min(F.struct("product_id", "seller_id")).alias("_first")
    )
    # Integral division keeps the floor exact; a share never exceeds the payment.
    with_floor = cents.join(totals, "order_id").withColumn(
        "_floor", F.when(F.col("_s") > 0, F.expr("(_p * _a) div _s")).otherwise(F.expr("_p div _n"))
    )
    given = with_floor.groupBy("order_id").agg(F.sum("_floor").alias("_given"))
    with_floor = with_floor.join(given, "order_id")
    leftover = F.col("_p").cast("long") - F.col("_given")
    is_first = F.struct("product_id", "seller_id") == F.col("_first")
    alloc = F.col("_floor") + F.when(is_first, leftover).otherwise(F.lit(0))
    return with_floor.select(
        "order_id",
        "product_id",
        "seller_id",
        *carry,
        F.when(F.col("_p").isNotNull(), (alloc.cast("decimal(22,0)") / 100).cast(AMOUNT)).alias(
            "allocated_payment"
        ),
    )
