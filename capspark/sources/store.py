"""Append-only reconciliation marks and dashboard snapshots on shared storage.

A lasting ledger has one writer, see ``capspark.sources.ledger``; the tables kept here need
none, as their batches don't depend on one another.  Imported events do, as they are numbered:
``capspark.plans.ingestion.import_uploads`` adds them in order.  A base table (for
example the operational export) may sit beside them read-only.  Every write goes to its own
``batch=<name>`` folder; Spark's commit protocol makes a batch visible only once
it is complete, and a batch whose folder already holds ``_SUCCESS`` is never
written again, so replays after a failure append nothing twice.  The current
ledger is the rows with the marks applied on read.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capspark.schemas import LEDGER, LEDGER_COLUMNS, MARKS
from capspark.session import new_run_dir
from capspark.sources.tables import table_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_line(spark: SparkSession, path: str, line: str, replace: bool = False) -> bool:
    """Create a file holding ``line``; False when there is one already and it isn't to be replaced."""
    fs, p = _fs_path(spark, path)
    try:
        out = fs.create(p, replace)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    out.writeBytes(line + "\n")
    out.close()
    return True


def read_line(spark: SparkSession, path: str) -> str | None:
    """The line ``write_line`` put there, or None without such a file."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    opened = fs.open(p)
    try:
        return opened.readLine()
    finally:
        opened.close()


class LedgerStore:
    """Ledger rows and marks under ``root``, on top of optional read-only base tables."""

    def __init__(self, spark: SparkSession, root: str, base_ledger: str | None = None,
                 base_marks: str | None = None):
        self.spark = spark
        self.root = root
        self.base_ledger = base_ledger
        self.base_marks = base_marks

    @classmethod
    def over(cls, spark: SparkSession, tables: str, job: str, folder: str | None = None) -> LedgerStore:
        """The store in ``folder``, or a new one for this run of ``job``, on top of the ledger and marks in ``tables``."""
        return cls(spark, folder or new_run_dir(spark, job), base_ledger=table_path(tables, "capacity_events"),
                   base_marks=table_path(tables, "reconcile_marks"))

    def dataset(self, kind: str) -> str:
        return os.path.join(self.root, kind)

    def batch_path(self, kind: str, name: str) -> str:
        return os.path.join(self.dataset(kind), f"batch={name}")

    def committed(self, kind: str, name: str) -> bool:
        return path_exists(self.spark, os.path.join(self.batch_path(kind, name), "_SUCCESS"))

    def append(self, kind: str, name: str, rows: DataFrame) -> bool:
        """Write ``rows`` as batch ``name`` of ``kind`` unless it is already committed.

        A folder left by an interrupted attempt holds no committed files and is
        replaced.  Returns whether this call wrote the batch.
        """
        if self.committed(kind, name):
            return False
        rows.write.mode("overwrite").parquet(self.batch_path(kind, name))
        return True

    def batches(self, kind: str) -> list[str]:
        """Names of the committed batches of ``kind`` (a directory listing, no data read)."""
        fs, p = _fs_path(self.spark, self.dataset(kind))
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("batch=") and self.committed(kind, leaf[len("batch="):]):
                names.append(leaf[len("batch="):])
        return names

    def read(self, kind: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed batches of ``kind`` (those holding ``_SUCCESS``), with
        ``schema`` when given; None when nothing was committed.  A batch caught
        half-way through its commit is never read."""
        paths = [self.batch_path(kind, name) for name in self.batches(kind)]
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def _with_base(self, kind: str, schema: T.StructType, base: str | None) -> DataFrame:
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(schema).parquet(base))
        written = self.read(kind, schema)
        if written is not None:
            parts.append(written)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ledger(self) -> DataFrame:
        """Every stored ledger row, base and appended, with stored flags."""
        return self._with_base("capacity_events", LEDGER, self.base_ledger).select(*LEDGER_COLUMNS)

    def next_id(self) -> int:
        """The first id above all stored ones.  Only a run that no other writes beside may number rows from it."""
        return (self.ledger().agg(F.max("id")).first()[0] or 0) + 1

    def marks(self) -> DataFrame:
        return self._with_base("reconcile_marks", MARKS, self.base_marks)

    def current_ledger(self) -> DataFrame:
        """Ledger rows with all marks applied."""
        from capspark.operators.ledger import apply_marks
        return apply_marks(self.ledger(), self.marks())
