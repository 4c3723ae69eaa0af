"""A per-location build context: the fact, calendar and shared derived tables, built once.

Reports of one location share the same fact, calendar, order-grain totals, customer
segments and review reductions.  ``MarketContext`` builds each when it is first needed and
writes it as Parquet into the cluster's shared folder, so a report reads only the columns it
uses and a lost executor costs a re-read, not a rebuild from the exports.  The shared context
of a folder is built anew once any of its export files has changed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bazaarlytics.operators import model
from bazaarlytics.sources.schemas import TABLE_NAMES
from bazaarlytics.sources.sinks import saved
from bazaarlytics.sources.tables import MarketTables, drop_copies

_CONTEXTS: dict[tuple[int, str], tuple[Row, "MarketContext"]] = {}


BUCKET_BYTES = 16 << 20
ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
CATALOG = "catalog:"  # marks a location that is a catalog database


def market_tables(spark: SparkSession, location: str) -> MarketTables:
    catalog = location.startswith(CATALOG)
    return MarketTables(spark, location.removeprefix(CATALOG), catalog)


def export_state(spark: SparkSession, location: str) -> Row:
    """Names, sizes and times of the exports' files, summed up to one row; no file is read."""
    tables = market_tables(spark, location)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([tables.path(name) for name in TABLE_NAMES])
    return files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.sum("length").alias("size")).first()


class MarketContext:
    def __init__(self, spark: SparkSession, location: str, persist: bool = True, size: int | None = None):
        self.spark = spark
        self.location = location
        self.tables = market_tables(spark, location)
        self._persist = persist
        self._size = size

    @cached_property
    def _buckets(self) -> int:
        """The usual number of partitions, or more, so that a task's share doesn't grow with the exports."""
        size = export_state(self.spark, self.location)["size"] if self._size is None else self._size
        return max(1 + size // BUCKET_BYTES, int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def _keep(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write a shared table once; with ``by`` in buckets by that column."""
        if not self._persist:
            return df
        return saved(df, by, self._buckets) if by else saved(df)

    @cached_property
    def orders(self) -> DataFrame:
        """All orders without re-sent copies, with the columns that the reports need."""
        return self._keep(drop_copies(self.tables.raw("purchase_orders"), "purchase_orders", ORDER_COLUMNS), "order_id")

    @cached_property
    def units(self) -> DataFrame:
        """The units sold without re-sent copies, with the columns that the fact needs."""
        return self._keep(model.unit_lines(self.tables.raw("order_lines")), "order_id")

    @cached_property
    def fact_ext(self) -> DataFrame:
        """The fact with the first unit's price and freight."""
        t = self.tables
        return self._keep(
            model.fact_lines(self.orders, self.units, t.payments, t.buyers, with_first_unit=True,
                             partitions=self._buckets if self._persist else None),
            "order_id",
        )

    @property
    def fact(self) -> DataFrame:
        return self.fact_ext.select(*model.FACT_COLUMNS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._keep(model.date_dimension(self.tables.raw("purchase_orders")))

    @cached_property
    def order_totals(self) -> DataFrame:
        from bazaarlytics.operators.timeseries import order_grain

        return self._keep(order_grain(self.fact), "customer_unique_id")

    @cached_property
    def segments(self) -> DataFrame:
        from bazaarlytics.operators.retention import segment_persons

        return self._keep(segment_persons(self.order_totals), "customer_unique_id")

    @cached_property
    def review_orders(self) -> DataFrame:
        from bazaarlytics.operators.quality import review_per_order

        return self._keep(review_per_order(self.tables.reviews), "order_id")

    @cached_property
    def seller_segments(self) -> DataFrame:
        from bazaarlytics.operators.sellers import seller_segment

        return self._keep(seller_segment(self.fact, self.review_orders))

    @cached_property
    def seller_totals(self) -> DataFrame:
        from bazaarlytics.operators.sellers import seller_summary_exact

        return self._keep(seller_summary_exact(self.fact, self.tables.sellers))

    @cached_property
    def customer_cities(self) -> DataFrame:
        from bazaarlytics.operators.geography import customer_geography

        return self._keep(customer_geography(self.order_totals, self.tables.buyers))

    @cached_property
    def rfm_values(self) -> DataFrame:
        from bazaarlytics.operators.rfm import rfm_values

        return self._keep(rfm_values(self.order_totals), "customer_unique_id")

    @cached_property
    def rfm_scores(self) -> DataFrame:
        from bazaarlytics.operators.rfm import rfm_scores

        return rfm_scores(self.rfm_values)

    def adopt(self, **tables: DataFrame) -> None:
        """Use already built tables (for example published copies) for the named parts."""
        for name, df in tables.items():
            self.__dict__[name] = df


def context(spark: SparkSession, location: str) -> MarketContext:
    """The shared context of ``location`` in this session, while its exports stay as they are."""
    state = export_state(spark, location)
    known = _CONTEXTS.get((id(spark), location))
    if known is None or known[0] != state:
        known = _CONTEXTS[(id(spark), location)] = state, MarketContext(spark, location, size=state["size"])
    return known[1]


def release(spark: SparkSession, location: str) -> None:
    """Forget the shared context of ``location``, so that the next report builds it again."""
    _CONTEXTS.pop((id(spark), location), None)
