"""Trend jobs: daily deltas, the dense series, running usage, the capacity trend,
the runway to full capacity and the daily KPI backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capspark.operators import trends
from capspark.operators.inventory import inventory_baseline
from capspark.operators.kpis import capacity_kpis
from capspark.plans.capacity import open_tables
from capspark.schemas import DEFAULT_AS_OF, DEFAULT_SCOPE, TREND_DAYS, Scope

BACKFILL_START = dt.date(2026, 7, 1)


def run_daily_deltas(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS) -> DataFrame:
    return trends.daily_deltas(open_tables(spark, root).ledger, as_of, days)


def run_fill_daily_gaps(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        days: int = TREND_DAYS) -> DataFrame:
    daily = trends.daily_deltas(open_tables(spark, root).ledger, as_of, days)
    return trends.fill_daily_gaps(daily, as_of, days)


def run_rescale_ram_series(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS,
                           scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    dense = trends.fill_daily_gaps(trends.daily_deltas(t.ledger, as_of, days), as_of, days)
    return trends.rescale_ram_series(dense, inventory_baseline(t.inventory, scope), ram_unit)


def run_running_usage(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS,
                      scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    baseline = inventory_baseline(t.inventory, scope)
    dense = trends.fill_daily_gaps(trends.daily_deltas(t.ledger, as_of, days), as_of, days)
    return trends.running_usage(trends.rescale_ram_series(dense, baseline, ram_unit), baseline)


def run_capacity_trend(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, scope: Scope = DEFAULT_SCOPE,
                       ram_unit: str = "infer") -> DataFrame:
    t = open_tables(spark, root)
    return trends.capacity_trend_from(t.inventory, t.ledger, t.config, as_of, scope, ram_unit)


def run_headroom_runway(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return trends.headroom_runway(run_capacity_trend(spark, root, as_of, scope), as_of)


def run_kpi_backfill_daily(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                           as_of: dt.date = DEFAULT_AS_OF, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = open_tables(spark, root)
    return trends.kpi_backfill_daily(t.inventory, t.ledger, t.config, start, as_of, scope)


def run_trend_kpi_gap(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                      scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """KPI usage against the trend's last point (storage back in GB)."""
    t = open_tables(spark, root)
    kpi = capacity_kpis(t.inventory, t.ledger, t.config, scope).select("resource", F.col("used").alias("kpi_used"))
    trend = trends.capacity_trend_from(t.inventory, t.ledger, t.config, as_of, scope).filter(F.col("d") == F.lit(as_of))
    last = trend.select("resource", (F.col("used") * F.when(F.col("resource") == "STORAGE", F.lit(1024.0))
                                     .otherwise(F.lit(1.0))).alias("trend_used"))
    return kpi.join(last, "resource").select("resource", "kpi_used", "trend_used",
                                             (F.col("kpi_used") - F.col("trend_used")).alias("gap"))


def run_capacity_forecast_by_location(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return trends.capacity_forecast_by_location(t.inventory, t.ledger, t.location_capacity, as_of)


# Expected-result SQL (DuckDB, as_of 2026-12-31, 30 days) stating what the jobs above return.

_OPEN_DAYS = """
SELECT CAST(event_time AS DATE) AS d,
       SUM(COALESCE(cpu_delta, 0)) AS cpu, SUM(COALESCE(ram_delta_gb, 0)) AS ram,
       SUM(COALESCE(storage_delta_gb, 0)) AS storage
FROM capacity_events WHERE NOT reconciled AND event_time >= TIMESTAMP '2026-12-01 00:00:00' GROUP BY 1
"""

DAILY_DELTAS_SQL = f"""
WITH s AS ({_OPEN_DAYS})
SELECT 'CPU' AS resource, d, CAST(cpu AS DECIMAL(30,4)) AS v FROM s
UNION ALL SELECT 'RAM', d, CAST(ram AS DECIMAL(30,4)) FROM s
UNION ALL SELECT 'STORAGE', d, CAST(storage AS DECIMAL(30,4)) FROM s
"""

_CALENDAR = """
SELECT r.resource, CAST(g.d AS DATE) AS d
FROM (VALUES ('CPU'), ('RAM'), ('STORAGE')) r(resource),
     generate_series(TIMESTAMP '2026-12-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
"""

FILL_DAILY_GAPS_SQL = f"""
WITH c AS ({_CALENDAR}), dd AS ({DAILY_DELTAS_SQL})
SELECT c.resource, c.d, CAST(COALESCE(dd.v, 0) AS DECIMAL(30,4)) AS v
FROM c LEFT JOIN dd ON c.resource = dd.resource AND c.d = dd.d
"""

_BASELINE = """
SELECT CAST(COALESCE(SUM(CAST(NULLIF(trim(servercores), '') AS DECIMAL(20,4))), 0) AS DOUBLE) AS cpu,
       CAST(COALESCE(SUM(CAST(NULLIF(trim(servermemory), '') AS DECIMAL(20,4))), 0) AS DOUBLE) / 1024.0 AS ram_gb,
       CAST(COALESCE(SUM(CAST(NULLIF(trim(totaldisk), '') AS DECIMAL(20,4))), 0) AS DOUBLE) AS storage_gb
FROM inventory
WHERE assetstatus IN ('Running', 'Running/Not in Production') AND assetlocation = 'NJ Datacenter'
  AND assettype = 'Server/VM'
"""

RESCALE_RAM_SERIES_SQL = f"""
WITH f AS ({FILL_DAILY_GAPS_SQL}), b AS ({_BASELINE}),
m AS (SELECT MAX(ABS(CAST(v AS DOUBLE))) AS mx FROM f WHERE resource = 'RAM'),
g AS (SELECT CASE WHEN b.ram_gb > 0 THEN m.mx > 10 * b.ram_gb ELSE m.mx > 5120 END AS big FROM b, m)
SELECT f.resource, f.d,
       CASE WHEN f.resource = 'RAM' AND g.big THEN CAST(f.v AS DOUBLE) / 1024.0 ELSE CAST(f.v AS DOUBLE) END AS v,
       (f.resource = 'RAM' AND g.big) AS rescaled
FROM f, g
"""

RUNNING_USAGE_SQL = f"""
WITH r AS ({RESCALE_RAM_SERIES_SQL}), b AS ({_BASELINE}),
bl AS (SELECT 'CPU' AS resource, cpu AS baseline FROM b UNION ALL SELECT 'RAM', ram_gb FROM b
       UNION ALL SELECT 'STORAGE', storage_gb FROM b)
SELECT r.resource, r.d,
       bl.baseline + SUM(r.v) OVER (PARTITION BY r.resource ORDER BY r.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS used
FROM r JOIN bl ON r.resource = bl.resource
"""

CAPACITY_TREND_SQL = f"""
WITH u AS ({RUNNING_USAGE_SQL}), b AS ({_BASELINE}),
bl AS (SELECT 'CPU' AS resource, cpu AS baseline FROM b UNION ALL SELECT 'RAM', ram_gb FROM b
       UNION ALL SELECT 'STORAGE', storage_gb FROM b),
c AS (SELECT resource, GREATEST(total * CASE WHEN resource = 'STORAGE' THEN 1024 ELSE 1 END
                                 * (1 - reserved_fraction), 0) AS usable FROM capacity_config),
k AS (SELECT resource, CASE WHEN resource = 'STORAGE' THEN 1024.0 ELSE 1.0 END AS scale,
             CASE resource WHEN 'CPU' THEN 'cores' WHEN 'RAM' THEN 'GB' ELSE 'TB' END AS unit
      FROM (VALUES ('CPU'), ('RAM'), ('STORAGE')) v(resource))
SELECT u.resource, u.d, u.used / k.scale AS used, bl.baseline / k.scale AS baseline,
       CASE WHEN c.usable > 0 THEN c.usable / k.scale END AS usable, k.unit
FROM u JOIN bl ON u.resource = bl.resource JOIN k ON u.resource = k.resource LEFT JOIN c ON u.resource = c.resource
"""

HEADROOM_RUNWAY_SQL = f"""
WITH t AS ({CAPACITY_TREND_SQL}),
f AS (SELECT resource, MIN(unit) AS unit,
             regr_slope(used, CAST(d - DATE '2026-12-01' AS DOUBLE)) AS slope_per_day,
             regr_intercept(used, CAST(d - DATE '2026-12-01' AS DOUBLE)) AS intercept,
             MAX(CASE WHEN d = DATE '2026-12-31' THEN used END) AS used_now, MAX(usable) AS usable
      FROM t GROUP BY resource),
g AS (SELECT *, CASE WHEN usable IS NULL THEN NULL WHEN used_now >= usable THEN 0.0
                     WHEN slope_per_day IS NULL OR slope_per_day <= 0 THEN NULL
                     ELSE (usable - used_now) / slope_per_day END AS days_to_full FROM f)
SELECT resource, unit, slope_per_day, intercept, used_now, usable, days_to_full,
       CAST(DATE '2026-12-31' + CAST(ceil(days_to_full) AS INTEGER) AS DATE) AS full_date
FROM g
"""

KPI_BACKFILL_DAILY_SQL = f"""
WITH b AS ({_BASELINE}),
bl AS (SELECT 'CPU' AS resource, cpu AS baseline FROM b UNION ALL SELECT 'RAM', ram_gb FROM b
       UNION ALL SELECT 'STORAGE', storage_gb FROM b),
o AS (SELECT GREATEST(CAST(event_time AS DATE), DATE '2026-07-01') AS d,
             SUM(COALESCE(cpu_delta, 0)) AS cpu, SUM(COALESCE(ram_delta_gb, 0)) AS ram,
             SUM(COALESCE(storage_delta_gb, 0)) AS storage
      FROM capacity_events
      WHERE NOT reconciled AND event_time IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2026-12-31' GROUP BY 1),
l AS (SELECT 'CPU' AS resource, d, CAST(cpu AS DOUBLE) AS v FROM o
      UNION ALL SELECT 'RAM', d, CAST(ram AS DOUBLE) / 1024.0 FROM o
      UNION ALL SELECT 'STORAGE', d, CAST(storage AS DOUBLE) FROM o),
cal AS (SELECT r.resource, CAST(g.d AS DATE) AS d
        FROM (VALUES ('CPU'), ('RAM'), ('STORAGE')) r(resource),
             generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)),
s AS (SELECT cal.resource, cal.d,
             SUM(COALESCE(l.v, 0)) OVER (PARTITION BY cal.resource ORDER BY cal.d
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM cal LEFT JOIN l ON cal.resource = l.resource AND cal.d = l.d),
c AS (SELECT resource, GREATEST(total * CASE WHEN resource = 'STORAGE' THEN 1024 ELSE 1 END
                                 - total * CASE WHEN resource = 'STORAGE' THEN 1024 ELSE 1 END * reserved_fraction, 0)
             AS usable FROM capacity_config)
SELECT s.resource, s.d, GREATEST(bl.baseline + s.run, 0) AS used, c.usable,
       CASE WHEN c.usable > 0 THEN GREATEST(bl.baseline + s.run, 0) / c.usable * 100 ELSE 0 END AS pct
FROM s JOIN bl ON s.resource = bl.resource LEFT JOIN c ON s.resource = c.resource
"""


def _trend_kpi_gap_sql() -> str:
    from capspark.plans.capacity import CAPACITY_KPIS_SQL
    return f"""
WITH k AS ({CAPACITY_KPIS_SQL}), t AS ({CAPACITY_TREND_SQL})
SELECT k.resource, k.used AS kpi_used,
       t.used * CASE WHEN k.resource = 'STORAGE' THEN 1024.0 ELSE 1.0 END AS trend_used,
       k.used - t.used * CASE WHEN k.resource = 'STORAGE' THEN 1024.0 ELSE 1.0 END AS gap
FROM k JOIN t ON k.resource = t.resource AND t.d = DATE '2026-12-31'
"""


TREND_KPI_GAP_SQL = _trend_kpi_gap_sql()


def _forecast_sql() -> str:
    from capspark.plans.capacity import INVENTORY_BASELINE_BY_LOCATION_SQL
    parts = " UNION ALL ".join(
        f"SELECT c.assetlocation, '{r}' AS resource, '{u}' AS unit, COALESCE(b.{col}, 0) / {per} AS baseline, c.{total} * (1 - c.reserved_fraction) AS usable "
        f"FROM location_capacity c LEFT JOIN b ON b.assetlocation = c.assetlocation"
        for r, u, col, per, total in (("CPU", "cores", "cpu", 1, "cpu_total"), ("RAM", "GB", "ram_gb", 1, "ram_total_gb"), ("STORAGE", "TB", "storage_gb", 1024, "storage_total_tb")))
    return f"""
WITH b AS ({INVENTORY_BASELINE_BY_LOCATION_SQL}),
p AS (SELECT assetuniquename, assetlocation FROM (SELECT *, row_number() OVER (PARTITION BY assetuniquename ORDER BY assetipaddress ASC NULLS LAST,
        servercores ASC NULLS LAST, servermemory ASC NULLS LAST, totaldisk ASC NULLS LAST, assetlocation ASC NULLS LAST) AS rn FROM inventory) WHERE rn = 1),
e AS (SELECT p.assetlocation, CAST(event_time AS DATE) AS day, cpu_delta, ram_delta_gb, storage_delta_gb
      FROM capacity_events e JOIN p ON e.assetuniquename = p.assetuniquename WHERE NOT reconciled AND CAST(event_time AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'),
s AS (SELECT r.*, i, r.baseline + COALESCE((SELECT SUM(CAST(CASE r.resource WHEN 'CPU' THEN cpu_delta WHEN 'RAM' THEN ram_delta_gb ELSE storage_delta_gb END AS DOUBLE))
             FROM e WHERE e.assetlocation = r.assetlocation AND e.day <= DATE '2026-12-01' + CAST(i AS INTEGER)), 0) / CASE r.resource WHEN 'CPU' THEN 1 ELSE 1024 END AS used
      FROM ({parts}) r, range(31) g(i)),
f AS (SELECT assetlocation, resource, MIN(unit) AS unit, CASE WHEN MIN(used) = MAX(used) THEN 0 ELSE regr_slope(used, i) END AS slope_per_day,
             MAX(CASE WHEN i = 30 THEN used END) AS used_now, MAX(CASE WHEN usable > 0 THEN usable END) AS usable FROM s GROUP BY 1, 2),
d AS (SELECT *, CASE WHEN used_now >= usable THEN 0 WHEN slope_per_day > 0 THEN (usable - used_now) / slope_per_day END AS days_to_full FROM f)
SELECT *, CASE WHEN days_to_full <= 2912807 THEN CAST(DATE '2026-12-31' + CAST(ceil(days_to_full) AS INTEGER) AS DATE) END AS full_date FROM d
"""


CAPACITY_FORECAST_BY_LOCATION_SQL = _forecast_sql()
