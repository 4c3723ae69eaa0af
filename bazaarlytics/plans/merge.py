"""Incremental maintenance of the published fact, one batch of arrived rows at a time.

The store keeps, under one root folder and each partitioned by ``batch``:

* ``arrived-<layout>/<export>/``: the rows of the three order exports that arrived in the batch;
* ``touched/``: the orders those rows belong to;
* ``fact/``: the fact rows of exactly these orders, built from all their rows so far;
* ``applied/``: a row for a batch once all of the above is written.

An order's fact rows are those of the last applied batch that touched it, so a batch writes
only its own orders and never rewrites or deletes what others wrote.  A batch that stopped
half-way isn't in ``applied`` and so isn't seen; applying it again replaces its own folders.
A batch that was applied is not applied again.  Re-sent copies are removed by the fact build.

Batches are told apart by their source and the number that the source gives them, as each stream
counts from 0.  The store numbers them anew in the order in which they were applied.

Arrived rows lie in buckets by ``order_id``, so a row crosses the network when it arrives and not again
when a later batch brings more of its order.  Spark knows buckets only of catalog tables, so each
export has one over its folder.  ``layout/`` names these folders and their number of buckets.
The buyer register is laid in buckets too, once per ``FactStore``, instead of moving whole for each batch.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bazaarlytics.operators import model
from bazaarlytics.sources.schemas import SCHEMAS

ORDER_EXPORTS = ("purchase_orders", "order_lines", "order_payments")


class FactStore:
    def __init__(self, spark: SparkSession, root: str, buyers: DataFrame):
        self.spark = spark
        self.root = root
        self.buyers = buyers

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _write(self, df: DataFrame, batch_id: int, *parts: str) -> None:
        if parts[0] == "raw":
            columns = SCHEMAS[parts[1]].names
            df.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self._arrived(parts[1])} PARTITION (batch = {batch_id}) SELECT * FROM {{rows}}", rows=df.select(*columns)
            )
        else:
            df.write.mode("overwrite").parquet(self._path(*parts, f"batch={batch_id}"))

    def _read_or_empty(self, schema: str, *parts: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(*parts))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a new store has no folder yet
                raise
            return self.spark.createDataFrame([], schema)

    def _arrived(self, name: str) -> str:
        """The catalog table of an export's arrived rows."""
        return f"{self.spark.catalog.currentDatabase()}.arrived_{self._layout['layout']}_{name}"

    def _open(self, applied: list[int]) -> None:
        """Make the tables of arrived rows known to this session's catalog; a new store gets its layout."""
        known = self._read_or_empty("layout string, buckets int", "layout").first()
        self._layout = known or Row(layout=uuid.uuid4().hex, buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        for name in ORDER_EXPORTS:
            table, folder = self._arrived(name), self._path(f"arrived-{self._layout['layout']}", name)
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name])
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}, batch BIGINT) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY (order_id) INTO {self._layout['buckets']} BUCKETS LOCATION '{folder}'"
            )
            if known:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            elif applied:  # a store from before there were buckets
                for batch in applied:
                    self._write(self._read([batch], SCHEMAS[name], "raw", name), batch, "raw", name)
        if not known:
            self.spark.createDataFrame([self._layout]).selectExpr("layout", "cast(buckets AS int)").write.mode("overwrite").parquet(self._path("layout"))

    def applied_batches(self) -> DataFrame:
        """The store's batch numbers, the source and number each came with, and when it was applied."""
        return self._read_or_empty("source string, source_batch long, applied_at timestamp, batch long", "applied")

    def _applied(self) -> list[int]:
        return [r["batch"] for r in self.applied_batches().select("batch").collect()]

    @cached_property
    def _persons(self) -> DataFrame:
        """The person of each buyer record, in buckets by ``customer_id``."""
        persons = self.buyers.select("customer_id", "customer_unique_id").distinct()
        table = self._arrived("buyer_accounts")
        persons.write.bucketBy(self._layout["buckets"], "customer_id").mode("overwrite").saveAsTable(
            table, path=self._path(f"buyers-{uuid.uuid4().hex}")
        )
        return self.spark.table(table)

    def apply(self, source_batch: int, rows: dict[str, DataFrame], source: str = "") -> None:
        """Merge one batch: ``rows`` maps an order export name to its newly arrived rows.

        ``source`` names who numbers the batches, for example a stream.  One batch is applied at a time.
        """
        done = self.applied_batches().collect()
        # A store from before sources were told apart has batches without one; they count as the default source's.
        if any((r["source"] or "", r["batch"] if r["source_batch"] is None else r["source_batch"]) == (source, source_batch) for r in done):
            return
        applied = [r["batch"] for r in done]
        batch_id = max(applied, default=-1) + 1
        self._open(applied)
        for name in ORDER_EXPORTS:
            arrived = rows.get(name)
            self._write(self.spark.createDataFrame([], SCHEMAS[name]) if arrived is None else arrived, batch_id, "raw", name)
        batches = [*applied, batch_id]
        raw = {name: self.spark.table(self._arrived(name)).where(F.col("batch").isin(batches)) for name in ORDER_EXPORTS}
        arrived = [df.where(F.col("batch") == batch_id).select("order_id") for df in raw.values()]
        self._write(reduce(DataFrame.unionByName, arrived).distinct(), batch_id, "touched")
        touched = self.spark.read.parquet(self._path("touched", f"batch={batch_id}"))
        own = {name: df.join(touched, "order_id", "left_semi").select(*SCHEMAS[name].names) for name, df in raw.items()}
        self._write(model.order_fact(*(own[name] for name in ORDER_EXPORTS), self._persons), batch_id, "fact")
        record = self.spark.range(1).select(F.lit(source).alias("source"), F.lit(source_batch).cast("long").alias("source_batch"), F.current_timestamp().alias("applied_at"))
        self._write(record, batch_id, "applied")

    def _read(self, batches: list[int], schema, *parts: str) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._path(*parts)).where(F.col("batch").isin(batches))

    def fact(self) -> DataFrame:
        """The maintained fact table (its 15 columns)."""
        applied = self._applied()
        last = self._read(applied, None, "touched").groupBy("order_id").agg(F.max("batch").alias("batch"))
        return self._read(applied, None, "fact").join(last, ["order_id", "batch"]).select(*model.FACT_COLUMNS)
