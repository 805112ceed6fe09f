"""Reconciliation jobs: lookups, sizes, matches, reports, sweeps and what-if KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from capspark.operators import reconcile
from capspark.operators.kpis import capacity_kpis
from capspark.operators.ledger import ledger_current_state, without_marked
from capspark.plans.capacity import lenient_size_sql, open_tables
from capspark.schemas import DEFAULT_BASELINE_AT, DEFAULT_NOW, DEFAULT_SCOPE, Scope, Thresholds


def run_lookup_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.lookup_inventory(reconcile.candidates(t.ledger), t.inventory)


def run_event_sizes_mb(spark: SparkSession, root: str, ram_unit: str = "infer") -> DataFrame:
    return reconcile.event_sizes_mb(open_tables(spark, root).ledger, ram_unit)


def run_reconcile_matches(spark: SparkSession, root: str, thresholds: dict | None = None,
                          ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.reconcile_matches(reconcile.candidates(t.ledger), t.inventory, Thresholds.of(thresholds), ram_unit)


def run_reconcile_match_report(spark: SparkSession, root: str, thresholds: dict | None = None,
                               ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.match_report(reconcile.candidates(t.ledger), t.inventory, Thresholds.of(thresholds), ram_unit)


def run_reconcile_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.threshold_sweep(reconcile.candidates(t.ledger), t.inventory)


def run_reconcile_dry_run(spark: SparkSession, root: str, thresholds: dict | None = None) -> DataFrame:
    """How many unmarked pending events would reconcile now, and which; writes nothing."""
    t = open_tables(spark, root)
    matches = reconcile.reconcile_matches(reconcile.candidates(t.ledger, t.marks), t.inventory,
                                          Thresholds.of(thresholds), "infer")
    return reconcile.reconcile_summary(matches)


def run_capacity_kpis_after_reconcile(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                                      scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """KPIs once existing marks and every current match are applied; writes nothing."""
    t = open_tables(spark, root)
    new_marks = reconcile.auto_reconcile_marks(t.ledger, t.marks, t.inventory, now).drop("assetuniquename")
    all_marks = t.marks.unionByName(new_marks)
    return capacity_kpis(t.inventory, without_marked(t.ledger, all_marks), t.config, scope, "infer")


# Expected-result SQL (DuckDB, default thresholds, ram_unit 'infer') stating what the jobs above return.

def run_server_name_suggestions(spark: SparkSession, root: str, thresholds: dict | None = None) -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.server_name_suggestions(t.ledger, t.inventory, Thresholds.of(thresholds))


def run_inventory_drift(spark: SparkSession, root: str, baseline_at: dt.datetime = DEFAULT_BASELINE_AT) -> DataFrame:
    t = open_tables(spark, root)
    return reconcile.inventory_drift(t.inventory, t.baseline_inventory, ledger_current_state(t.ledger, t.marks), baseline_at)


_CHOSEN = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY assetuniquename ORDER BY assetipaddress ASC NULLS LAST,
         servercores ASC NULLS LAST, servermemory ASC NULLS LAST, totaldisk ASC NULLS LAST) AS rn
  FROM inventory WHERE assetuniquename IS NOT NULL) WHERE rn = 1
"""

LOOKUP_INVENTORY_SQL = f"""
SELECT e.id, e.assetuniquename, i.servercores, i.servermemory, i.totaldisk
FROM capacity_events e JOIN ({_CHOSEN}) i ON e.assetuniquename = i.assetuniquename
WHERE e.pending_inventory AND NOT e.reconciled
"""

EVENT_SIZES_MB_SQL = """
SELECT id, CAST(COALESCE(cpu_delta, 0) AS DECIMAL(20,4)) AS cpu,
       CAST(CASE WHEN abs(COALESCE(ram_delta_gb, 0)) > 1024 THEN COALESCE(ram_delta_gb, 0)
                 ELSE COALESCE(ram_delta_gb, 0) * 1024 END AS DECIMAL(20,4)) AS ram_mb,
       CAST(COALESCE(storage_delta_gb, 0) AS DECIMAL(20,4)) AS storage_gb
FROM capacity_events
"""


def _compared(unmarked_only: bool) -> str:
    extra = " AND e.id NOT IN (SELECT id FROM reconcile_marks)" if unmarked_only else ""
    return f"""
SELECT e.id, e.assetuniquename, e.event_time, s.cpu AS event_cpu, s.ram_mb AS event_ram_mb,
       s.storage_gb AS event_storage_gb, i.assetuniquename IS NOT NULL AS has_inventory,
       {lenient_size_sql('i.servercores')} AS inv_cpu, {lenient_size_sql('i.servermemory')} AS inv_ram_mb,
       {lenient_size_sql('i.totaldisk')} AS inv_storage_gb
FROM capacity_events e JOIN ({EVENT_SIZES_MB_SQL}) s ON e.id = s.id
LEFT JOIN ({_CHOSEN}) i ON e.assetuniquename = i.assetuniquename
WHERE e.pending_inventory AND NOT e.reconciled{extra}
"""


def _ok(event: str, inv: str, abs_tol: str, pct: str = "0.20") -> str:
    return (f"(abs({event} - {inv}) <= GREATEST(CAST({abs_tol} AS DECIMAL(20,4)), "
            f"CAST({pct} AS DECIMAL(4,2)) * GREATEST(CAST(1 AS DECIMAL(20,4)), {inv})))")


def _all_ok(pct: str = "0.20") -> str:
    return (f"{_ok('event_cpu', 'inv_cpu', '1', pct)} AND {_ok('event_ram_mb', 'inv_ram_mb', '512', pct)} "
            f"AND {_ok('event_storage_gb', 'inv_storage_gb', '5', pct)}")


RECONCILE_MATCHES_SQL = f"""
SELECT id, assetuniquename, event_time, event_cpu, event_ram_mb, event_storage_gb, inv_cpu, inv_ram_mb,
       inv_storage_gb
FROM ({_compared(False)}) c WHERE has_inventory AND {_all_ok()}
"""

RECONCILE_MATCH_REPORT_SQL = f"""
SELECT id, assetuniquename, has_inventory,
       CAST(CASE WHEN has_inventory THEN event_cpu - inv_cpu END AS DECIMAL(20,4)) AS cpu_gap,
       CAST(CASE WHEN has_inventory THEN event_ram_mb - inv_ram_mb END AS DECIMAL(20,4)) AS ram_gap_mb,
       CAST(CASE WHEN has_inventory THEN event_storage_gb - inv_storage_gb END AS DECIMAL(20,4)) AS storage_gap_gb,
       CASE WHEN has_inventory THEN {_ok('event_cpu', 'inv_cpu', '1')} END AS cpu_ok,
       CASE WHEN has_inventory THEN {_ok('event_ram_mb', 'inv_ram_mb', '512')} END AS ram_ok,
       CASE WHEN has_inventory THEN {_ok('event_storage_gb', 'inv_storage_gb', '5')} END AS storage_ok,
       COALESCE(has_inventory AND {_all_ok()}, FALSE) AS matched
FROM ({_compared(False)}) c
"""

RECONCILE_THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({k / 100:.2f} AS DOUBLE) AS pct_tolerance, "
    f"COUNT(*) FILTER (WHERE has_inventory AND {_all_ok(f'{k / 100:.2f}')}) AS matched_count "
    f"FROM ({_compared(False)}) c"
    for k in range(0, 55, 5)
)

_NEW_MATCHES = f"SELECT * FROM ({_compared(True)}) c WHERE has_inventory AND {_all_ok()}"

RECONCILE_DRY_RUN_SQL = f"""
SELECT COUNT(*) AS matched_count,
       COALESCE(list(id ORDER BY event_time ASC NULLS LAST, id ASC), []) AS matched_ids
FROM ({_NEW_MATCHES}) m
"""

AUTO_RECONCILE_SQL = f"""
SELECT id, assetuniquename, TIMESTAMP '2027-01-01 00:00:00' AS reconciled_at, 'AUTO' AS reconciled_by
FROM ({_NEW_MATCHES}) m
"""

_AFTER_RECONCILE_LEDGER = f"""
WITH marks AS (
  SELECT id, reconciled_at, reconciled_by FROM reconcile_marks
  UNION ALL SELECT id, reconciled_at, reconciled_by FROM ({AUTO_RECONCILE_SQL})
), m AS (SELECT DISTINCT id FROM marks)
SELECT e.* REPLACE (e.reconciled OR m.id IS NOT NULL AS reconciled)
FROM capacity_events e LEFT JOIN m ON e.id = m.id
"""


def _kpis_over(ledger_sql: str) -> str:
    from capspark.plans.capacity import CAPACITY_KPIS_SQL
    return f"WITH capacity_events AS ({ledger_sql})\nSELECT * FROM ({CAPACITY_KPIS_SQL})"


CAPACITY_KPIS_AFTER_RECONCILE_SQL = _kpis_over(_AFTER_RECONCILE_LEDGER)

_TRIMMED = "lower(trim({}, chr(32) || chr(9) || chr(10) || chr(13)))"

# Each pair of alike spellings puts the ledger name's events under the inventory name, with ids of their own.
SERVER_NAME_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, e.id AS old_id, e.assetuniquename, i.assetuniquename AS inventory_name
           FROM capacity_events e JOIN (SELECT DISTINCT assetuniquename FROM inventory) i
             ON {_TRIMMED.format('e.assetuniquename')} = {_TRIMMED.format('i.assetuniquename')}
           WHERE e.pending_inventory AND NOT e.reconciled AND {_TRIMMED.format('e.assetuniquename')} <> ''
             AND e.assetuniquename NOT IN (SELECT assetuniquename FROM inventory WHERE assetuniquename IS NOT NULL)),
renamed AS (SELECT e.* REPLACE (p.n AS id, p.inventory_name AS assetuniquename) FROM capacity_events e JOIN p ON e.id = p.old_id),
m AS (WITH capacity_events AS (SELECT * FROM renamed) SELECT id FROM ({RECONCILE_MATCHES_SQL}))
SELECT p.assetuniquename, p.inventory_name, COUNT(*) AS event_count, COUNT(m.id) AS matching_events
FROM p LEFT JOIN m ON p.n = m.id GROUP BY 1, 2
"""


def _snapshot_sizes(table: str) -> str:
    return (f"SELECT assetuniquename, {lenient_size_sql('servercores')} AS cpu, {lenient_size_sql('servermemory')} AS ram_mb, "
            f"{lenient_size_sql('totaldisk')} AS storage_gb FROM ({_CHOSEN.replace('FROM inventory', 'FROM ' + table)})")


def _drift_sql() -> str:
    from capspark.plans.ledger_reports import LEDGER_CURRENT_STATE_SQL
    sizes = [f"COALESCE(b.{n}, 0) + COALESCE(l.{n}, 0) AS {n}_expected, COALESCE(i.{n}, 0) - COALESCE(b.{n}, 0) - COALESCE(l.{n}, 0) AS {n}_drift" for n in ("cpu", "ram_mb", "storage_gb")]
    return f"""
WITH i AS ({_snapshot_sizes('inventory')}), b AS ({_snapshot_sizes('baseline_inventory')}),
l AS (SELECT c.assetuniquename, SUM(s.cpu) AS cpu, SUM(s.ram_mb) AS ram_mb, SUM(s.storage_gb) AS storage_gb
      FROM ({LEDGER_CURRENT_STATE_SQL}) c JOIN ({EVENT_SIZES_MB_SQL}) s ON c.id = s.id
      WHERE c.reconciled AND c.reconciled_at >= TIMESTAMP '2026-07-01 00:00:00' AND c.assetuniquename IS NOT NULL GROUP BY 1),
n AS (SELECT assetuniquename FROM i UNION SELECT assetuniquename FROM b UNION SELECT assetuniquename FROM l)
SELECT * FROM (SELECT n.assetuniquename, b.assetuniquename IS NOT NULL AS in_baseline, i.assetuniquename IS NOT NULL AS in_inventory, {', '.join(sizes)}
  FROM n LEFT JOIN i USING (assetuniquename) LEFT JOIN b USING (assetuniquename) LEFT JOIN l USING (assetuniquename))
WHERE cpu_drift <> 0 OR ram_mb_drift <> 0 OR storage_gb_drift <> 0
"""


INVENTORY_DRIFT_SQL = _drift_sql()
