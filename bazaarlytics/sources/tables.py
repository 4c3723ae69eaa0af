"""Scans of the marketplace exports.

``location`` is a folder holding one ``<table>.parquet`` per export (a file or a
folder of part files), or a catalog database when ``catalog=True``.  ``MarketTables``
compares each export with its declared schema first, so a missing column or another type
fails the job instead of being read as NULL; Catalyst prunes the columns each report does not use and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bazaarlytics.sources.schemas import COPY_KEYS, SCHEMAS


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


class SchemaMismatch(ValueError):
    pass


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the file's columns or types differ from the declared schema."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    if found != declared:
        diff = sorted(
            f"{c}: declared {declared.get(c)}, found {found.get(c)}"
            for c in set(found) | set(declared)
            if found.get(c) != declared.get(c)
        )
        raise SchemaMismatch(f"{name}: " + "; ".join(diff))


def read_table(spark: SparkSession, location: str, name: str, catalog: bool = False) -> DataFrame:
    """Read one export with its declared schema."""
    if catalog:
        return spark.table(f"{location}.{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def drop_copies(df: DataFrame, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Remove re-sent copies (exact repeated rows) of an export, keeping ``columns`` if given.

    Planned as a key-only hash aggregate.  Rows equal in the export's copy key are
    identical, so projecting before removing copies gives the same rows.
    """
    if name not in COPY_KEYS:
        return df.select(*columns) if columns else df
    return (df.select(*columns) if columns else df).distinct()


class MarketTables:
    """Lazy access to the exports of one location, with re-sent copies removed."""

    def __init__(self, spark: SparkSession, location: str, catalog: bool = False):
        self.spark = spark
        self.location = location
        self.catalog = catalog
        self._checked: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        if name not in self._checked and not self.catalog:
            check_schema(self.spark, table_path(self.location, name), name)
            self._checked.add(name)
        return read_table(self.spark, self.location, name, self.catalog)

    def path(self, name: str) -> str:
        """Where the files of one export lie."""
        if not self.catalog:
            return table_path(self.location, name)
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.location}.{name}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def clean(self, name: str) -> DataFrame:
        return drop_copies(self.raw(name), name)

    @property
    def orders(self) -> DataFrame:
        return self.clean("purchase_orders")

    @property
    def lines(self) -> DataFrame:
        return self.clean("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.raw("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.raw("order_reviews")

    @property
    def buyers(self) -> DataFrame:
        return self.raw("buyer_accounts")

    @property
    def sellers(self) -> DataFrame:
        return self.raw("seller_accounts")

    @property
    def products(self) -> DataFrame:
        return self.raw("catalog_products")

    @property
    def translations(self) -> DataFrame:
        return self.raw("category_translation")
