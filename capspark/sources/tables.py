"""Read the capacity tables from a folder of Parquet tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from capspark.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and pins the column types the
    jobs rely on (decimals, zone-less timestamps, booleans).
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``root`` as a stream of the Parquet files arriving in it.

    A table stored as a folder streams that folder; a table stored as a single
    file streams ``root`` restricted to that file name.
    """
    from capspark.sources.store import is_directory
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.root, "capacity_events")

    @property
    def marks(self) -> DataFrame:
        return read_table(self.spark, self.root, "reconcile_marks")

    @property
    def config(self) -> DataFrame:
        return read_table(self.spark, self.root, "capacity_config")
