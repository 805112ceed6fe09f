"""Run the streaming jobs over a folder of tables until every file present is processed.

Each run uses a fresh store and checkpoint under the shared folder, reads the
folder's tables as file streams with ``availableNow`` and returns what the
stream appended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capspark.plans.capacity import open_tables
from capspark.schemas import LEDGER_COLUMNS, MARKS
from capspark.session import new_run_dir
from capspark.sources.ledger import Ledger
from capspark.sources.store import LedgerStore
from capspark.sources.tables import stream_table, table_path
from capspark.streaming import jobs

ONCE = {"availableNow": True}
# Store batches carry bookkeeping columns beside the ledger's own.
MARK_BATCH = T.StructType([*MARKS.fields, T.StructField("assetuniquename", T.StringType())])


def _store(spark: SparkSession, root: str, job: str) -> tuple[LedgerStore, str]:
    run = new_run_dir(spark, job)
    store = LedgerStore(spark, os.path.join(run, "store"), base_ledger=table_path(root, "capacity_events"),
                        base_marks=table_path(root, "reconcile_marks"))
    return store, os.path.join(run, "checkpoint")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def _written(store: LedgerStore, kind: str, schema: T.StructType) -> DataFrame:
    rows = store.read(kind, schema)
    return rows if rows is not None else store.spark.createDataFrame([], schema)


def run_stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    t, ledger = open_tables(spark, root), Ledger(spark, new_run_dir(spark, "stream-ingest"), root)
    _finish(jobs.stream_event_ingest(stream_table(spark, root, "upload_files"), ledger, lambda: t.inventory, ONCE))
    return ledger.latest().read("events").select(*LEDGER_COLUMNS)


def run_stream_manual_events(spark: SparkSession, root: str) -> DataFrame:
    t, ledger = open_tables(spark, root), Ledger(spark, new_run_dir(spark, "stream-manual"), root)
    _finish(jobs.stream_manual_events(stream_table(spark, root, "manual_requests"), ledger, lambda: t.inventory, ONCE))
    return ledger.latest().read("events").select("request_id", *LEDGER_COLUMNS)


def run_stream_reconcile(spark: SparkSession, root: str) -> DataFrame:
    store, checkpoint = _store(spark, root, "stream-reconcile")
    events, inventory = (stream_table(spark, root, name) for name in ("capacity_events", "inventory"))
    _finish(jobs.stream_reconcile(events, inventory, store, checkpoint, ONCE))
    return _written(store, "reconcile_marks", MARK_BATCH).select("id", "assetuniquename", "reconciled_at",
                                                                 "reconciled_by")


def run_stream_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    store, checkpoint = _store(spark, root, "stream-kpi")
    changes = (stream_table(spark, root, name) for name in ("capacity_events", "reconcile_marks", "inventory"))
    _finish(jobs.stream_kpi_refresh(*changes, store, lambda: t.config, checkpoint, ONCE))
    snapshots = store.read("kpi_snapshots")
    latest = snapshots.agg(F.max("refreshed_at").alias("refreshed_at"))
    return snapshots.join(latest, "refreshed_at").drop("refreshed_at")
