"""Ledger listing jobs and audits: ranges, queues, recent events, audits and review reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capspark.functions.units import listing_ram_gb
from capspark.operators import audits, ledger
from capspark.plans.capacity import open_tables
from capspark.schemas import DEFAULT_AS_OF, RECENT_LIMIT, RESOURCES, TREND_DAYS


def run_events_in_range(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, start=None,
                        end=None) -> DataFrame:
    return ledger.events_in_range(open_tables(spark, root).ledger, as_of, start, end)


def run_resource_deltas(spark: SparkSession, root: str, resources=RESOURCES) -> DataFrame:
    return ledger.resource_deltas(open_tables(spark, root).ledger, resources)


def run_pending_queue(spark: SparkSession, root: str) -> DataFrame:
    return ledger.pending_queue(open_tables(spark, root).ledger)


def run_recent_events(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, start=None, end=None,
                      limit: int = RECENT_LIMIT) -> DataFrame:
    return ledger.recent_events(open_tables(spark, root).ledger, as_of, start, end, limit)


def recent_events_report(recent: DataFrame) -> DataFrame:
    """Display labels: RAM guessed into GB, two decimals, no separators, ' GB'."""
    label = F.concat(F.call_function("format_number", listing_ram_gb(F.col("ram_delta_gb")), F.lit("0.00")),
                     F.lit(" GB"))
    return recent.select("id", "event_time", F.col("assetuniquename").alias("server"), "cpu_delta",
                         F.when(F.col("ram_delta_gb").isNotNull(), label).alias("ram_label"), "storage_delta_gb")


def run_recent_events_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, start=None, end=None,
                             limit: int = RECENT_LIMIT) -> DataFrame:
    return recent_events_report(run_recent_events(spark, root, as_of, start, end, limit))


def run_ledger_current_state(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return ledger.ledger_current_state(t.ledger, t.marks)


def run_event_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return audits.event_key_violations(open_tables(spark, root).ledger)


def run_ledger_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    return audits.ledger_integrity_checks(open_tables(spark, root).ledger)


def read_validated_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of ``root``, refused when its key or flags are broken."""
    return audits.validated_ledger(open_tables(spark, root).ledger)


def run_reconcile_marks_audit(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return audits.reconcile_marks_audit(t.marks, t.ledger)


def run_duplicate_event_groups(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_event_groups(open_tables(spark, root).ledger)


def run_ram_unit_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return audits.ram_unit_disagreements(open_tables(spark, root).ledger)


def run_server_open_totals(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return audits.server_open_totals(t.ledger, t.inventory)


def run_pending_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return audits.pending_orphans(t.ledger, t.inventory)


def run_top_growth_servers(spark: SparkSession, root: str, resource: str = "CPU", k: int = 20) -> DataFrame:
    return audits.top_growth_servers(run_server_open_totals(spark, root), resource, k)


def run_approx_delta_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_delta_quantiles(open_tables(spark, root).ledger)


def run_approx_daily_active_servers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                                    days: int = TREND_DAYS) -> DataFrame:
    return audits.approx_daily_active_servers(open_tables(spark, root).ledger, as_of, days)



def run_open_deltas_by_source(spark: SparkSession, root: str) -> DataFrame:
    return audits.open_deltas_by_source(open_tables(spark, root).ledger)


def run_pending_age_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return audits.pending_age_report(t.ledger, t.inventory, as_of)


def run_reconcile_history_daily(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return audits.reconcile_history_daily(ledger.ledger_current_state(t.ledger, t.marks))

# Expected-result SQL (DuckDB, default parameters) stating what the jobs above return.

EVENTS_IN_RANGE_SQL = """
SELECT * FROM capacity_events
WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
"""

RESOURCE_DELTAS_SQL = """
SELECT id, 'CPU' AS resource, CAST(COALESCE(cpu_delta, 0) AS DECIMAL(20,4)) AS delta, event_time, reconciled
FROM capacity_events
UNION ALL SELECT id, 'RAM', CAST(COALESCE(ram_delta_gb, 0) AS DECIMAL(20,4)), event_time, reconciled FROM capacity_events
UNION ALL SELECT id, 'STORAGE', CAST(COALESCE(storage_delta_gb, 0) AS DECIMAL(20,4)), event_time, reconciled
FROM capacity_events
"""

PENDING_QUEUE_SQL = """
SELECT id, row_number() OVER (ORDER BY event_time ASC NULLS LAST, id ASC) AS queue_position, assetuniquename,
       cpu_delta, ram_delta_gb, storage_delta_gb, event_time
FROM capacity_events WHERE pending_inventory AND NOT reconciled
"""

RECENT_EVENTS_SQL = f"""
SELECT id, event_time, assetuniquename, cpu_delta, ram_delta_gb, storage_delta_gb
FROM ({EVENTS_IN_RANGE_SQL}) ORDER BY event_time DESC, id DESC LIMIT 200
"""

RECENT_EVENTS_REPORT_SQL = f"""
WITH r AS ({RECENT_EVENTS_SQL}),
g AS (SELECT *, CASE WHEN abs(ram_delta_gb) > 2048 THEN ram_delta_gb * CAST(0.0009765625 AS DECIMAL(11,10))
                     ELSE CAST(ram_delta_gb AS DECIMAL(31,14)) END AS gb FROM r)
SELECT id, event_time, assetuniquename AS server, cpu_delta,
       CASE WHEN gb IS NOT NULL THEN (CASE WHEN gb < 0 THEN '-' ELSE '' END)
            || CAST(abs(round_even(gb, 2)) AS VARCHAR) || ' GB' END AS ram_label,
       storage_delta_gb
FROM g
"""

LEDGER_CURRENT_STATE_SQL = """
WITH m AS (
  SELECT id, reconciled_at AS mark_at, reconciled_by AS mark_by
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY reconciled_at, reconciled_by) AS rn
        FROM reconcile_marks) WHERE rn = 1
)
SELECT e.id, e.assetuniquename, e.cpu_delta, e.ram_delta_gb, e.storage_delta_gb, e.source, e.event_time,
       CASE WHEN m.mark_at IS NOT NULL AND NOT e.reconciled THEN FALSE ELSE e.pending_inventory END AS pending_inventory,
       CASE WHEN m.mark_at IS NOT NULL AND NOT e.reconciled THEN TRUE ELSE e.reconciled END AS reconciled,
       CASE WHEN m.mark_at IS NOT NULL AND NOT e.reconciled THEN m.mark_at ELSE e.reconciled_at END AS reconciled_at,
       CASE WHEN m.mark_at IS NOT NULL AND NOT e.reconciled THEN m.mark_by ELSE e.reconciled_by END AS reconciled_by
FROM capacity_events e LEFT JOIN m ON e.id = m.id
"""

EVENT_KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*) AS row_count FROM capacity_events GROUP BY id HAVING id IS NULL OR COUNT(*) >= 2
"""

LEDGER_INTEGRITY_CHECKS_SQL = """
WITH c AS (SELECT id, COUNT(*) AS n FROM capacity_events GROUP BY id)
SELECT 'id_not_null' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM capacity_events
UNION ALL SELECT 'id_unique', CAST(COALESCE(SUM(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) FROM c
UNION ALL SELECT 'flags_not_null', COUNT(*) FILTER (WHERE pending_inventory IS NULL OR reconciled IS NULL)
FROM capacity_events
UNION ALL SELECT 'reconciled_has_time', COUNT(*) FILTER (WHERE reconciled AND reconciled_at IS NULL) FROM capacity_events
UNION ALL SELECT 'reconciled_not_pending', COUNT(*) FILTER (WHERE reconciled AND pending_inventory) FROM capacity_events
UNION ALL SELECT 'open_has_no_time',
  COUNT(*) FILTER (WHERE NOT reconciled AND (reconciled_at IS NOT NULL OR reconciled_by IS NOT NULL))
FROM capacity_events
UNION ALL SELECT 'ram_in_mb', COUNT(*) FILTER (WHERE abs(ram_delta_gb) > 0 AND abs(ram_delta_gb) <= 1024)
FROM capacity_events
"""

RECONCILE_MARKS_AUDIT_SQL = """
WITH m AS (SELECT id, COUNT(*) AS mark_count, MIN(reconciled_at) AS first_reconciled_at FROM reconcile_marks GROUP BY id)
SELECT m.id, m.mark_count, m.first_reconciled_at,
       CASE WHEN e.id IS NULL THEN 'unknown_id' WHEN e.reconciled THEN 'already_reconciled'
            WHEN NOT e.pending_inventory THEN 'not_pending' WHEN m.mark_count > 1 THEN 'marked_again' END AS issue
FROM m LEFT JOIN capacity_events e ON m.id = e.id
"""

DUPLICATE_EVENT_GROUPS_SQL = """
SELECT assetuniquename, cpu_delta, ram_delta_gb, storage_delta_gb, source, event_time, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE NOT reconciled) AS open_count, MIN(id) AS first_id, MAX(id) AS last_id
FROM capacity_events GROUP BY ALL HAVING COUNT(*) >= 2
"""

RAM_UNIT_DISAGREEMENTS_SQL = """
WITH v AS (
  SELECT id, assetuniquename, ram_delta_gb,
         ram_delta_gb * CAST(0.0009765625 AS DECIMAL(11,10)) AS exact_gb,
         CASE WHEN abs(ram_delta_gb) > 1024 THEN ram_delta_gb ELSE ram_delta_gb * 1024 END AS reconciler_mb,
         CASE WHEN abs(ram_delta_gb) > 2048 THEN ram_delta_gb * CAST(0.0009765625 AS DECIMAL(11,10))
              ELSE ram_delta_gb END AS listing_gb
  FROM capacity_events WHERE ram_delta_gb IS NOT NULL
)
SELECT id, assetuniquename, ram_delta_gb, CAST(exact_gb AS DOUBLE) AS exact_gb,
       CAST(reconciler_mb AS DOUBLE) AS reconciler_mb, CAST(listing_gb AS DOUBLE) AS listing_gb
FROM v WHERE reconciler_mb <> ram_delta_gb OR listing_gb <> exact_gb
"""

SERVER_OPEN_TOTALS_SQL = """
WITH n AS (SELECT DISTINCT assetuniquename FROM inventory WHERE assetuniquename IS NOT NULL)
SELECT e.assetuniquename, COUNT(*) AS open_events,
       CAST(COALESCE(SUM(cpu_delta), 0) AS DECIMAL(30,4)) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DECIMAL(30,4)) AS ram_sum_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DECIMAL(30,4)) AS storage_sum,
       COUNT(*) FILTER (WHERE pending_inventory) AS pending_events,
       e.assetuniquename IN (SELECT assetuniquename FROM n) AND e.assetuniquename IS NOT NULL AS in_inventory
FROM capacity_events e WHERE NOT reconciled GROUP BY e.assetuniquename
"""

PENDING_ORPHANS_SQL = """
SELECT assetuniquename, COUNT(*) AS event_count, MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time,
       CAST(COALESCE(SUM(cpu_delta), 0) AS DECIMAL(30,4)) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DECIMAL(30,4)) AS ram_sum_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DECIMAL(30,4)) AS storage_sum
FROM capacity_events e
WHERE pending_inventory AND NOT reconciled
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.assetuniquename = e.assetuniquename)
GROUP BY assetuniquename
"""

TOP_GROWTH_SERVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cpu_sum DESC, assetuniquename ASC NULLS LAST) AS INTEGER) AS rank,
       assetuniquename, open_events, cpu_sum, ram_sum_raw, storage_sum
FROM ({SERVER_OPEN_TOTALS_SQL}) ORDER BY cpu_sum DESC, assetuniquename ASC NULLS LAST LIMIT 20
"""

OPEN_DELTAS_BY_SOURCE_SQL = """
SELECT source, COUNT(*) AS open_events, COUNT(*) FILTER (WHERE pending_inventory) AS pending_events,
       CAST(COALESCE(SUM(cpu_delta), 0) AS DECIMAL(30,4)) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DECIMAL(30,4)) AS ram_sum_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DECIMAL(30,4)) AS storage_sum
FROM capacity_events WHERE NOT reconciled GROUP BY source
"""

PENDING_AGE_REPORT_SQL = """
WITH p AS (
  SELECT e.*, DATE '2026-12-31' - CAST(e.event_time AS DATE) AS age,
         EXISTS (SELECT 1 FROM inventory i WHERE i.assetuniquename = e.assetuniquename) AS in_inventory
  FROM capacity_events e WHERE pending_inventory AND NOT reconciled
)
SELECT CASE WHEN event_time IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7d' WHEN age <= 30 THEN '8-30d'
            WHEN age <= 90 THEN '31-90d' ELSE '>90d' END AS age_bucket,
       in_inventory, COUNT(*) AS events, COUNT(DISTINCT assetuniquename) AS servers,
       CAST(COALESCE(SUM(cpu_delta), 0) AS DECIMAL(30,4)) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DECIMAL(30,4)) AS ram_sum_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DECIMAL(30,4)) AS storage_sum
FROM p GROUP BY ALL
"""

RECONCILE_HISTORY_DAILY_SQL = f"""
SELECT CAST(reconciled_at AS DATE) AS d, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE reconciled_by = 'AUTO') AS auto_events,
       CAST(COALESCE(SUM(cpu_delta), 0) AS DECIMAL(30,4)) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DECIMAL(30,4)) AS ram_sum_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DECIMAL(30,4)) AS storage_sum
FROM ({LEDGER_CURRENT_STATE_SQL}) WHERE reconciled AND reconciled_at IS NOT NULL GROUP BY 1
"""
