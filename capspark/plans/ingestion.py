"""Ingest jobs: uploaded change files and form requests on their way to the ledger, and imports into a store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from capspark.operators import ingest
from capspark.plans.capacity import open_tables
from capspark.schemas import UPLOAD_FILES
from capspark.sources.ledger import UPLOAD_REPORT
from capspark.sources.store import LedgerStore
from capspark.sources.uploads import read_event_uploads
from capspark.streaming.writer import ONCE, finish


def run_read_event_uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_event_uploads(open_tables(spark, root).upload_files)


def run_upload_validation(spark: SparkSession, root: str) -> DataFrame:
    return ingest.upload_validation(open_tables(spark, root).upload_files)


def run_clean_csv_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_csv_events(read_event_uploads(open_tables(spark, root).upload_files))


def run_upload_row_issues(spark: SparkSession, root: str) -> DataFrame:
    return ingest.upload_row_issues(read_event_uploads(open_tables(spark, root).upload_files))


def run_validate_manual_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_manual_events(open_tables(spark, root).manual_requests)


def run_to_ledger_units(spark: SparkSession, root: str) -> DataFrame:
    return ingest.to_ledger_units(open_tables(spark, root).manual_requests)


def run_flag_pending_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return ingest.flag_pending_inventory(t.manual_requests.select("request_id", "server"), t.inventory, "server")


def import_uploads(store: LedgerStore, files: DataFrame, inventory: DataFrame) -> None:
    """Add the events of those ``files`` that ``store`` has no report on, and a report on each file.

    The files are kept in the store first, and a stream over them adds the events.  Its checkpoint decides which files
    belong to which batch and lets one run at a time go on, so runs at once give no id twice, and a batch that was stopped
    is done again from the same files.
    """
    kept = store.dataset("uploads")

    def unreported(some: DataFrame) -> DataFrame:
        reports = store.read("import_reports", UPLOAD_REPORT)
        return some if reports is None else some.join(reports.select("upload_id"), "upload_id", "left_anti")

    def add(batch: DataFrame, number: int) -> None:
        new = unreported(batch).dropDuplicates(["upload_id"])
        store.append("capacity_events", f"uploads-{number}", ingest.import_csv_rows(new, inventory, store.next_id()))
        store.append("import_reports", f"uploads-{number}", ingest.upload_validation(new))

    unreported(files).write.parquet(os.path.join(kept, uuid.uuid4().hex))
    store.spark.conf.set("spark.sql.streaming.stopActiveRunOnRestart", "false")
    finish(lambda: store.spark.readStream.schema(UPLOAD_FILES).option("recursiveFileLookup", "true").parquet(kept).writeStream
           .foreachBatch(add).option("checkpointLocation", store.dataset("uploads_checkpoint")).trigger(**ONCE).start())


# Expected-result SQL (DuckDB) for the jobs above that need no CSV parsing.

VALIDATE_MANUAL_EVENTS_SQL = """
SELECT request_id, server,
       CASE WHEN server IS NULL OR regexp_matches(server, '^\\s*$') THEN 'server_required'
            WHEN COALESCE(cpu, 0) = 0 AND COALESCE(ram, 0) = 0 AND COALESCE(storage, 0) = 0 THEN 'no_delta' END
       AS reject_reason
FROM manual_requests
"""

TO_LEDGER_UNITS_SQL = """
SELECT request_id, server AS assetuniquename, CAST(COALESCE(cpu, 0) AS DECIMAL(20,4)) AS cpu_delta,
       CAST(COALESCE(ram * 1024, 0) AS DECIMAL(20,4)) AS ram_delta_gb,
       CAST(COALESCE(storage, 0) AS DECIMAL(20,4)) AS storage_delta_gb
FROM manual_requests
"""

FLAG_PENDING_INVENTORY_SQL = """
SELECT request_id, server,
       NOT EXISTS (SELECT 1 FROM inventory i WHERE i.assetuniquename = r.server) AS pending_inventory
FROM manual_requests r
"""

SUBMIT_MANUAL_EVENTS_SQL = f"""
WITH v AS ({VALIDATE_MANUAL_EVENTS_SQL}),
a AS (SELECT r.* FROM manual_requests r JOIN v ON r.request_id = v.request_id WHERE v.reject_reason IS NULL),
n AS (SELECT COALESCE(MAX(id), 0) + 1 AS first_id FROM capacity_events)
SELECT a.request_id,
       n.first_id + row_number() OVER (ORDER BY a.submitted_at ASC NULLS LAST, a.request_id) - 1 AS id,
       a.server AS assetuniquename, CAST(COALESCE(a.cpu, 0) AS DECIMAL(20,4)) AS cpu_delta,
       CAST(COALESCE(a.ram * 1024, 0) AS DECIMAL(20,4)) AS ram_delta_gb,
       CAST(COALESCE(a.storage, 0) AS DECIMAL(20,4)) AS storage_delta_gb, 'MANUAL' AS source,
       a.submitted_at AS event_time,
       NOT EXISTS (SELECT 1 FROM inventory i WHERE i.assetuniquename = a.server) AS pending_inventory,
       FALSE AS reconciled, CAST(NULL AS TIMESTAMP) AS reconciled_at, CAST(NULL AS VARCHAR) AS reconciled_by
FROM a, n
"""
