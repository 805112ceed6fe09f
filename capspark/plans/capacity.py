"""Capacity jobs: baseline, open totals, KPIs, report text, bands and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capspark.operators import inventory as inv_ops
from capspark.operators import kpis
from capspark.operators import ledger
from capspark.schemas import DEFAULT_SCOPE, Scope
from capspark.sources.tables import Tables


def open_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def run_inventory_scope(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_scope(open_tables(spark, root).inventory, scope)


def run_inventory_sizes_strict(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_sizes_strict(open_tables(spark, root).inventory, scope)


def run_inventory_sizes_lenient(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.inventory_sizes_lenient(open_tables(spark, root).inventory)


def run_inventory_baseline(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_baseline(open_tables(spark, root).inventory, scope)


def run_open_events(spark: SparkSession, root: str, since=None) -> DataFrame:
    return ledger.open_events(open_tables(spark, root).ledger, since)


def run_open_event_totals(spark: SparkSession, root: str) -> DataFrame:
    return kpis.open_event_totals(open_tables(spark, root).ledger)


def run_ram_total_gb(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return kpis.ram_total_gb(kpis.open_event_totals(t.ledger), inv_ops.inventory_baseline(t.inventory, scope), ram_unit)


def run_used_capacity(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return kpis.used_capacity(t.inventory, t.ledger, scope, ram_unit)


def run_capacity_kpis(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return kpis.capacity_kpis(t.inventory, t.ledger, t.config, scope, ram_unit)


def run_capacity_kpis_exact_units(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return run_capacity_kpis(spark, root, scope, ram_unit="mb")


def run_utilization_bands(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return kpis.utilization_bands(run_capacity_kpis(spark, root, scope))


def run_utilization_alerts(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return kpis.utilization_alerts(run_capacity_kpis(spark, root, scope))


def run_kpi_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return kpis.kpi_report(run_capacity_kpis(spark, root, scope))


def run_inventory_listing(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_listing(open_tables(spark, root).inventory, scope)


def run_inventory_scope_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_scope_summary(open_tables(spark, root).inventory, scope)


def run_inventory_baseline_by_location(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_baseline_by_location(open_tables(spark, root).inventory, scope)


def run_inventory_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.inventory_duplicate_names(open_tables(spark, root).inventory)


def run_inventory_size_quality(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return inv_ops.inventory_size_quality(open_tables(spark, root).inventory, scope)


# Expected-result SQL (DuckDB, tables as views under their names, default parameters)
# stating what each job above returns; the tests compare the jobs with it.

_SCOPE = ("assetstatus IN ('Running', 'Running/Not in Production') AND assetlocation = 'NJ Datacenter' "
          "AND assettype = 'Server/VM'")
_PLAIN = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

INVENTORY_SCOPE_SQL = f"SELECT * FROM inventory WHERE {_SCOPE}"

INVENTORY_SIZES_STRICT_SQL = f"""
SELECT assetuniquename,
       CAST(NULLIF(trim(servercores), '') AS DECIMAL(20,4)) AS cores,
       CAST(NULLIF(trim(servermemory), '') AS DECIMAL(20,4)) AS memory_mb,
       CAST(NULLIF(trim(totaldisk), '') AS DECIMAL(20,4)) AS disk_gb
FROM inventory WHERE {_SCOPE}
"""


def lenient_size_sql(col: str) -> str:
    """The lenient size rule as DuckDB SQL over one column."""
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({text}, {_PLAIN}) THEN CAST({text} AS DECIMAL(20,4)) "
            f"ELSE CAST(0 AS DECIMAL(20,4)) END")


INVENTORY_SIZES_LENIENT_SQL = f"""
SELECT assetuniquename, {lenient_size_sql('servercores')} AS cores, {lenient_size_sql('servermemory')} AS memory_mb,
       {lenient_size_sql('totaldisk')} AS disk_gb
FROM inventory
"""

INVENTORY_BASELINE_SQL = f"""
WITH s AS ({INVENTORY_SIZES_STRICT_SQL})
SELECT CAST(COALESCE(SUM(cores), 0) AS DOUBLE) AS cpu,
       CAST(COALESCE(SUM(memory_mb), 0) AS DOUBLE) / 1024.0 AS ram_gb,
       CAST(COALESCE(SUM(disk_gb), 0) AS DOUBLE) AS storage_gb
FROM s
"""

OPEN_EVENTS_SQL = "SELECT * FROM capacity_events WHERE NOT reconciled"

OPEN_EVENT_TOTALS_SQL = """
SELECT CAST(COALESCE(SUM(cpu_delta), 0) AS DOUBLE) AS cpu_sum,
       CAST(COALESCE(SUM(ram_delta_gb), 0) AS DOUBLE) AS ram_sum_raw,
       CAST(COALESCE(MAX(ABS(ram_delta_gb)), 0) AS DOUBLE) AS ram_max_raw,
       CAST(COALESCE(SUM(storage_delta_gb), 0) AS DOUBLE) AS storage_sum
FROM capacity_events WHERE NOT reconciled
"""


def _ram_total_sql(always_mb: bool) -> str:
    guess = "TRUE" if always_mb else "(t.ram_max_raw > 5120 OR (b.ram_gb > 0 AND t.ram_max_raw > 10 * b.ram_gb))"
    return f"""
WITH b AS ({INVENTORY_BASELINE_SQL}), t AS ({OPEN_EVENT_TOTALS_SQL})
SELECT t.ram_sum_raw, t.ram_max_raw, b.ram_gb AS baseline_ram_gb, {guess} AS converted,
       CASE WHEN {guess} THEN t.ram_sum_raw / 1024.0 ELSE t.ram_sum_raw END AS ram_gb
FROM b, t
"""


RAM_TOTAL_GB_SQL = _ram_total_sql(False)


def _used_capacity_sql(always_mb: bool) -> str:
    return f"""
WITH b AS ({INVENTORY_BASELINE_SQL}), t AS ({OPEN_EVENT_TOTALS_SQL}), r AS ({_ram_total_sql(always_mb)}),
u AS (
  SELECT 'CPU' AS resource, b.cpu AS baseline, t.cpu_sum AS deltas FROM b, t
  UNION ALL SELECT 'RAM', b.ram_gb, r.ram_gb FROM b, r
  UNION ALL SELECT 'STORAGE', b.storage_gb, t.storage_sum FROM b, t
)
SELECT resource, baseline, deltas, baseline + deltas AS used FROM u
"""


USED_CAPACITY_SQL = _used_capacity_sql(False)


def _capacity_kpis_sql(always_mb: bool) -> str:
    return f"""
WITH u AS ({_used_capacity_sql(always_mb)}),
c AS (SELECT resource, total * CASE WHEN resource = 'STORAGE' THEN 1024 ELSE 1 END AS total, reserved_fraction
      FROM capacity_config),
j AS (SELECT u.resource, GREATEST(u.used, 0) AS used, COALESCE(c.total, 0) AS total,
             COALESCE(c.total, 0) * COALESCE(c.reserved_fraction, 0) AS reserved
      FROM u LEFT JOIN c ON u.resource = c.resource),
k AS (SELECT resource, used, total, reserved, GREATEST(total - reserved, 0) AS usable FROM j)
SELECT resource, used, total, reserved, usable, GREATEST(usable - used, 0) AS available,
       CASE WHEN usable > 0 THEN used / usable * 100 ELSE 0 END AS pct
FROM k
"""


CAPACITY_KPIS_SQL = _capacity_kpis_sql(False)
CAPACITY_KPIS_EXACT_UNITS_SQL = _capacity_kpis_sql(True)

UTILIZATION_BANDS_SQL = f"""
SELECT resource, pct,
       CASE WHEN pct > 90 THEN 'danger' WHEN pct > 80 THEN 'warning' ELSE 'primary' END AS band,
       LEAST(pct, 100) AS progress
FROM ({CAPACITY_KPIS_SQL})
"""

UTILIZATION_ALERTS_SQL = f"""
SELECT resource, pct, 'High ' || resource || ' utilization (' || printf('%.1f', pct) || '%)' AS message
FROM ({CAPACITY_KPIS_SQL}) WHERE pct > 90
"""

INVENTORY_SCOPE_SUMMARY_SQL = f"""
SELECT assetstatus, assetlocation, assettype, COUNT(*) AS row_count, COUNT(DISTINCT assetuniquename) AS distinct_names,
       COALESCE({_SCOPE}, FALSE) AS in_scope
FROM inventory GROUP BY ALL
"""

INVENTORY_DUPLICATE_NAMES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY assetuniquename ORDER BY assetipaddress ASC NULLS LAST,
         servercores ASC NULLS LAST, servermemory ASC NULLS LAST, totaldisk ASC NULLS LAST,
         assetstatus ASC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY assetuniquename) AS row_count
  FROM inventory WHERE assetuniquename IS NOT NULL
),
d AS (SELECT assetuniquename, COUNT(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM inventory WHERE assetuniquename IS NOT NULL) GROUP BY assetuniquename)
SELECT r.assetuniquename, r.row_count, d.distinct_rows, r.assetipaddress, r.servercores, r.servermemory,
       r.totaldisk, r.assetstatus
FROM ranked r JOIN d USING (assetuniquename) WHERE r.rn = 1 AND r.row_count >= 2
"""

INVENTORY_SIZE_QUALITY_SQL = f"""
WITH v AS (
  SELECT COALESCE({_SCOPE}, FALSE) AS in_scope, u.column_name, u.raw
  FROM inventory,
       LATERAL (VALUES ('servercores', servercores), ('servermemory', servermemory), ('totaldisk', totaldisk))
       AS u(column_name, raw)
),
p AS (
  SELECT column_name, in_scope,
         CASE WHEN raw IS NULL THEN 'null' WHEN trim(raw) = '' THEN 'blank'
              WHEN NOT regexp_matches(trim(raw), {_PLAIN}) THEN 'malformed'
              WHEN trim(raw) <> raw THEN 'padded' END AS problem
  FROM v
)
SELECT column_name, problem, in_scope, COUNT(*) AS row_count FROM p WHERE problem IS NOT NULL GROUP BY ALL
"""

INVENTORY_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY assetuniquename ASC NULLS LAST, assetipaddress ASC NULLS LAST,
         servercores ASC NULLS LAST, servermemory ASC NULLS LAST, totaldisk ASC NULLS LAST,
         assetstatus ASC NULLS LAST, assetlocation ASC NULLS LAST, assettype ASC NULLS LAST) AS position,
       COALESCE(assetuniquename, 'N/A') AS server_name, COALESCE(assetipaddress, 'N/A') AS ip_address,
       COALESCE(servercores, 'N/A') AS cpu_cores,
       CAST(COALESCE(ROUND(CAST(NULLIF(trim(servermemory), '') AS DECIMAL(20,4))
                            * CAST(0.0009765625 AS DECIMAL(11,10)), 2), 0) AS DOUBLE) AS ram_gb,
       COALESCE(totaldisk, 'N/A') AS storage_gb, COALESCE(assetstatus, 'N/A') AS status
FROM inventory WHERE {_SCOPE}
"""

INVENTORY_BASELINE_BY_LOCATION_SQL = f"""
SELECT assetlocation, COUNT(*) AS assets,
       CAST(SUM({lenient_size_sql('servercores')}) AS DOUBLE) AS cpu,
       CAST(SUM({lenient_size_sql('servermemory')}) AS DOUBLE) / 1024.0 AS ram_gb,
       CAST(SUM({lenient_size_sql('totaldisk')}) AS DOUBLE) AS storage_gb,
       SUM((CASE WHEN regexp_replace(servercores, '^\\s+|\\s+$', '', 'g') <> ''
                  AND NOT regexp_matches(regexp_replace(servercores, '^\\s+|\\s+$', '', 'g'), {_PLAIN}) THEN 1 ELSE 0 END)
         + (CASE WHEN regexp_replace(servermemory, '^\\s+|\\s+$', '', 'g') <> ''
                  AND NOT regexp_matches(regexp_replace(servermemory, '^\\s+|\\s+$', '', 'g'), {_PLAIN}) THEN 1 ELSE 0 END)
         + (CASE WHEN regexp_replace(totaldisk, '^\\s+|\\s+$', '', 'g') <> ''
                  AND NOT regexp_matches(regexp_replace(totaldisk, '^\\s+|\\s+$', '', 'g'), {_PLAIN}) THEN 1 ELSE 0 END))
         AS unusable_sizes
FROM inventory
WHERE assetstatus IN ('Running', 'Running/Not in Production') AND assettype = 'Server/VM'
GROUP BY assetlocation
"""


def _card(value: str) -> str:
    return (f"CASE resource WHEN 'CPU' THEN format('{{:,.0f}}', {value}) || ' cores' "
            f"WHEN 'RAM' THEN format('{{:,.2f}}', {value}) || ' GB' "
            f"ELSE format('{{:,.2f}}', {value} / 1024.0) || ' TB' END")


KPI_REPORT_SQL = f"""
SELECT resource, {_card('used')} AS used_text, {_card('total')} AS total_text, {_card('reserved')} AS reserved_text,
       {_card('usable')} AS usable_text, {_card('available')} AS available_text,
       printf('%.1f', pct) || '%' AS pct_text
FROM ({CAPACITY_KPIS_SQL})
"""
