"""Bring one lasting ledger up to date from everything that has arrived."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capspark.operators.reconcile import auto_reconcile_marks
from capspark.plans.capacity import open_tables
from capspark.plans.maintenance import refresh_dashboard
from capspark.schemas import DEFAULT_NOW, LEDGER_COLUMNS, Thresholds
from capspark.session import new_run_dir
from capspark.sources.ledger import Ledger
from capspark.sources.tables import Tables, stream_table
from capspark.streaming.writer import update_once


def _reconciled(inventory: DataFrame, now: dt.datetime, thresholds: dict | None = None):
    """Marks for pending events whose server now shows in inventory."""
    def then(ledger: Ledger, folder: str) -> None:
        marks = auto_reconcile_marks(ledger.events(), ledger.marks(), inventory, now, Thresholds.of(thresholds))
        marks.drop("assetuniquename").write.parquet(os.path.join(folder, "marks"))
    return then


def _reconciled_and_refreshed(tables: Tables, now: dt.datetime, thresholds: dict | None = None):
    """Marks, then the dashboard's KPIs with alerts, trend, recent events and inventory listing."""
    mark = _reconciled(tables.inventory, now, thresholds)

    def then(ledger: Ledger, folder: str) -> None:
        mark(ledger, folder)
        refresh_dashboard(tables.inventory, ledger.current(), tables.config, os.path.join(folder, "dashboard"), now.date(), refreshed_at=now)
    return then


def update_ledger(spark: SparkSession, root: str, folder: str, now: dt.datetime = DEFAULT_NOW, thresholds: dict | None = None) -> Ledger:
    """Add new uploads and requests of ``root`` to the ledger in ``folder``, reconcile it and refresh the dashboard."""
    tables = open_tables(spark, root)
    streams = {kind: stream_table(spark, root, name) for kind, name in (("uploads", "upload_files"), ("requests", "manual_requests"))}
    return update_once(Ledger(spark, folder, root), lambda: tables.inventory, then=_reconciled_and_refreshed(tables, now, thresholds), **streams)


def run_update_ledger(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, store_folder: str | None = None) -> DataFrame:
    """The whole ledger after ``update_ledger``, kept in ``store_folder``, by default a fresh one."""
    return update_ledger(spark, root, store_folder or new_run_dir(spark, "ledger"), now).current()


def _added(spark: SparkSession, root: str, job: str, folder: str | None, **streams: DataFrame) -> DataFrame:
    """The events that a run adds to the ledger in ``folder``, by default a fresh one."""
    ledger = Ledger(spark, folder or new_run_dir(spark, job), root)
    last = ledger.last_id()
    return update_once(ledger, lambda: open_tables(spark, root).inventory, **streams).read("events").where(F.col("id") > last)


def run_import_csv_uploads(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Import the uploads that the ledger in ``store_folder``, by default a fresh one, doesn't have; returns their rows."""
    return _added(spark, root, "import-csv", store_folder, uploads=stream_table(spark, root, "upload_files")).select(LEDGER_COLUMNS)


def run_submit_manual_events(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Submit the form requests that the ledger in ``store_folder``, by default a fresh one, doesn't have; returns their rows."""
    return _added(spark, root, "submit-manual", store_folder, requests=stream_table(spark, root, "manual_requests")).select("request_id", *LEDGER_COLUMNS)


def run_auto_reconcile(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, thresholds: dict | None = None, store_folder: str | None = None) -> DataFrame:
    """Mark pending events that now match inventory in the ledger in ``store_folder``, by default a fresh one; returns the
    new marks.  While another run is writing that ledger this one is skipped and returns none."""
    ledger, inventory = Ledger(spark, store_folder or new_run_dir(spark, "auto-reconcile"), root), open_tables(spark, root).inventory
    after = update_once(ledger, lambda: inventory, then=_reconciled(inventory, now, thresholds), wait=False)
    marks = (after or ledger).read("marks", after.state.folders[-1:] if after else [])
    return marks.join(ledger.events().select("id", "assetuniquename"), "id").select("id", "assetuniquename", "reconciled_at", "reconciled_by")
