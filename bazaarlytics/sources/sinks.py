"""Sinks: published tables and the shared working folder.

Every run publishes a table into a version folder of its own, so queries that still read an
earlier one go on.  The catalog table of the same name leads to the last version.  The working
folder is the one the cluster names in ``spark.checkpoint.dir``; only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_SETTING = "bazaarlytics.output.dir"
COMPRESSION = "zstd"  # ids take half the room that they need with Spark's default


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets its own."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bazaarlytics-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder of published tables: ``bazaarlytics.output.dir`` or a folder in Spark's warehouse."""
    return spark.conf.get(OUTPUT_SETTING, None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "bazaarlytics-tables")


def table_location(spark: SparkSession, source: str, name: str) -> str:
    """A new version folder for the table ``name`` built from the exports at ``source``."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), tag, name, f"version-{time.time_ns()}")


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing a previous version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)


def publish_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` and return the published table, which has no lineage back to the inputs."""
    publish(df, path)
    return spark.read.schema(df.schema).parquet(path)


def name_table(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """Let the catalog table ``name`` of the current database lead to the Parquet files at ``path``.

    A table that has the same columns is switched to the new files in one step, so readers see
    either all old or all new rows.  The old files stay.
    """
    name = f"{spark.catalog.currentDatabase()}.{name}"  # a session view of that name stays apart
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} has other columns and owns its files; drop it before publishing")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet", schema)
    return spark.table(name)


def publish_table(df: DataFrame, source: str, name: str) -> DataFrame:
    """Write ``df`` into a new version folder, point the catalog table ``name`` to it and return that table."""
    path = table_location(df.sparkSession, source, name)
    publish(df, path)
    return name_table(df.sparkSession, name, path, df.schema)


def saved(df: DataFrame, by: str | None = None, buckets: int = 1) -> DataFrame:
    """Write an intermediate table into the shared folder once and read it back.

    The result is columnar, has no lineage back to the inputs and outlives lost executors.  With
    ``by`` its rows lie in buckets by that column, so grouping and joining by it moves no rows.
    Spark knows buckets only of catalog tables, so such a table gets a name of its own there.
    """
    spark, name = df.sparkSession, f"table_{uuid.uuid4().hex}"
    path = os.path.join(shared_dir(spark), name)
    if by is None:
        df.write.parquet(path, compression=COMPRESSION)
        return spark.read.schema(df.schema).parquet(path)
    table = f"{spark.catalog.currentDatabase()}.{name}"
    df.repartition(buckets, by).write.bucketBy(buckets, by).saveAsTable(table, format="parquet", path=path, compression=COMPRESSION)
    return spark.table(table)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL as session views under the given names (replacing older ones)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
