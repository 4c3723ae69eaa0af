"""Raw ingest: read the exports with their declared schemas, quarantine malformed rows, drop exact
repeats and stage clean copies.

A file whose columns or types differ from the declared schema fails the job before
any row is read.  Row checks are plain column predicates evaluated in the scan
stage: a NULL in a column the export promises to fill, a negative amount, or a review
score outside 1-5.  Quarantined rows keep all their columns plus the first reason
that rejected them.  Exact repeats are removed with one shuffle per table; staged
tables keep the input columns and types unchanged.  Every output is replaced on re-run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlytics.sources.schemas import FILLED, SCHEMAS, TABLE_NAMES
from bazaarlytics.sources.sinks import publish, table_location
from bazaarlytics.sources.tables import check_schema, table_path

NON_NEGATIVE = {
    "order_lines": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}
SCORE_RANGE = {"order_reviews": ("review_score", 1, 5)}


def rejection_reason(name: str) -> Column:
    """The first failed row check of an export, or NULL for a clean row."""
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"null {c}") for c in FILLED[name]]
    checks += [(F.col(c) < 0, f"negative {c}") for c in NON_NEGATIVE.get(name, ())]
    if name in SCORE_RANGE:
        c, lo, hi = SCORE_RANGE[name]
        checks.append((~F.col(c).between(lo, hi), f"{c} outside {lo}-{hi}"))
    reason = F.when(checks[0][0], checks[0][1])
    for cond, label in checks[1:]:
        reason = reason.when(cond, label)
    return reason


def validate_table(spark: SparkSession, path: str, name: str, out_root: str) -> dict:
    check_schema(spark, path, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    tagged = df.withColumn("_reason", rejection_reason(name))
    quarantine_path = os.path.join(out_root, "quarantine", name)
    staged_path = os.path.join(out_root, "staged", name)
    publish(tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"), quarantine_path)
    publish(tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(), staged_path)
    return {
        "table_name": name,
        "rows_read": df.count(),
        "rows_quarantined": spark.read.parquet(quarantine_path).count(),
        "rows_staged": spark.read.parquet(staged_path).count(),
    }


def validate_exports(spark: SparkSession, location: str, out_root: str) -> DataFrame:
    """Validate and stage every export of ``location`` into ``out_root``; one summary row per table."""
    rows = [validate_table(spark, table_path(location, n), n, out_root) for n in TABLE_NAMES]
    summary = spark.createDataFrame(
        [(r["table_name"], r["rows_read"], r["rows_quarantined"], r["rows_staged"]) for r in rows],
        "table_name string, rows_read bigint, rows_quarantined bigint, rows_staged bigint",
    )
    return summary.select(
        "table_name",
        "rows_read",
        "rows_quarantined",
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_staged")).alias("repeats_dropped"),
        "rows_staged",
    )


def raw_ingest_validate(spark: SparkSession, location: str) -> DataFrame:
    """Validate and stage the exports of ``location`` under the output root."""
    return validate_exports(spark, location, table_location(spark, location, "ingest"))
