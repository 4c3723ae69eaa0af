"""Continuous maintenance of the order-line fact from streams of orders, units and payments.

The three exports are read as file streams (oldest file first, i.e. in arrival
order) with their declared schemas.  Each row becomes
a struct in a column named for its export, so the three streams form one union and one
streaming query; every micro-batch is taken apart again and merged into a ``FactStore``
under the micro-batch id.  The streaming checkpoint records which files each batch
consumed, and the store applies a replayed batch once, so a
new checkpoint is a new stream whose batches all count, and a
stop at any point followed by a restart yields the same table as an uninterrupted
run, with no loss and no duplicates.  Rows may arrive late and in any order: an
order's fact rows are rebuilt from all its rows whenever any of them arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlytics.plans.merge import ORDER_EXPORTS, FactStore
from bazaarlytics.sources.schemas import SCHEMAS


def arrival_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int) -> DataFrame:
    """One stream over the order exports' folders, a struct column for each export."""
    parts = []
    for name in ORDER_EXPORTS:
        rows = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(sources[name])
        parts.append(
            rows.select(*(F.struct(*rows.columns).alias(n) if n == name else F.lit(None).cast(SCHEMAS[n]).alias(n) for n in ORDER_EXPORTS))
        )
    return reduce(DataFrame.union, parts)


def rows_of(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")


def start_fact_stream(
    spark: SparkSession,
    sources: dict[str, str],
    store: FactStore,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the query that merges each micro-batch into ``store``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")  # kept in the checkpoint
        store.apply(batch_id, {name: rows_of(batch, name) for name in ORDER_EXPORTS}, source=stream)

    writer = arrival_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
