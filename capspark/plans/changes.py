"""Jobs on how capacity changes: between inventories, and by announced events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from capspark.operators import outlook, snapshots
from capspark.operators.ledger import apply_marks
from capspark.plans.capacity import INVENTORY_BASELINE_SQL, _SCOPE, lenient_size_sql, open_tables
from capspark.plans.ledger_reports import LEDGER_CURRENT_STATE_SQL
from capspark.schemas import DEFAULT_BASELINE_AT, DEFAULT_NOW, INVENTORY
from capspark.sources.store import LedgerStore


def run_usage_counted_twice(spark: SparkSession, root: str, baseline_at: dt.datetime = DEFAULT_BASELINE_AT) -> DataFrame:
    t = open_tables(spark, root)
    return snapshots.usage_counted_twice(t.inventory, t.baseline_inventory, apply_marks(t.ledger, t.marks), baseline_at)


def run_baseline_changes(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return snapshots.baseline_changes(t.baseline_inventory, t.inventory)


def run_arrival_curve(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_NOW) -> DataFrame:
    t = open_tables(spark, root)
    return outlook.arrival_curve(apply_marks(t.ledger, t.marks), as_of)


def run_pending_capacity_fit(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return outlook.pending_capacity_fit(t.inventory, t.ledger, t.config)


def add_inventory_snapshot(store: LedgerStore, snapshot: DataFrame, at: dt.datetime) -> None:
    """Add the inventory as of ``at`` to the history kept in ``store``; a snapshot that it has is passed over.

    Each snapshot writes the rows valid from then on and those it ended; rows ended before stay where they are.
    """
    name, known = f"{at:%Y%m%dT%H%M%S%f}", sorted(store.batches("inventory_versions"))
    if name in known:
        return
    if known and known[-1] > name:
        raise ValueError(f"the history already has a snapshot later than {at}")
    versions = store.spark.createDataFrame([], snapshots.VERSIONS)
    if known:
        versions = store.spark.read.schema(snapshots.VERSIONS).parquet(store.batch_path("inventory_versions", known[-1]))
    store.append("inventory_versions", name, snapshots.next_versions(versions.where("valid_to is null"), snapshot, at))


def inventory_history(store: LedgerStore) -> DataFrame:
    """Every inventory row that ever was valid, with the times from and to which it was."""
    newest = store.batch_path("inventory_versions", max(store.batches("inventory_versions")))
    ended = store.read("inventory_versions", snapshots.VERSIONS).where("valid_to is not null")
    return snapshots.repeated(ended.union(store.spark.read.schema(snapshots.VERSIONS).parquet(newest).where("valid_to is null")))


def run_inventory_history(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, store_folder: str | None = None) -> DataFrame:
    """Add both inventories to the history in ``store_folder``, by default a fresh one, and return all of it."""
    t, store = open_tables(spark, root), LedgerStore.over(spark, root, "inventory-history", store_folder)
    if not store.batches("inventory_versions"):
        add_inventory_snapshot(store, t.baseline_inventory, DEFAULT_BASELINE_AT)
    add_inventory_snapshot(store, t.inventory, now)
    return inventory_history(store)


# Expected-result SQL (DuckDB, tables as views under their names, default parameters).

_SIZES = (("CPU", "servercores", "cpu_delta"), ("RAM", "servermemory", "ram_delta_gb"), ("STORAGE", "totaldisk", "storage_delta_gb"))


def _scope_sums(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT assetuniquename AS name, '{r}' AS resource, COUNT(*) AS n, COUNT(*) FILTER (WHERE {_SCOPE}) AS n_in, "
        f"COALESCE(SUM({lenient_size_sql(c)}) FILTER (WHERE {_SCOPE}), 0) AS size FROM {table} GROUP BY assetuniquename" for r, c, _ in _SIZES)


USAGE_COUNTED_TWICE_SQL = f"""
WITH l AS ({LEDGER_CURRENT_STATE_SQL}), d AS (
  {" UNION ALL ".join(f'''SELECT assetuniquename AS name, '{r}' AS resource,
    COALESCE(SUM({d}) FILTER (WHERE reconciled AND reconciled_at >= TIMESTAMP '2026-07-01'), 0) AS settled,
    COALESCE(SUM({d}) FILTER (WHERE NOT reconciled), 0) AS still_open FROM l GROUP BY assetuniquename''' for r, _, d in _SIZES)}),
i AS ({_scope_sums('inventory')}), b AS ({_scope_sums('baseline_inventory')}),
c AS (SELECT d.name, d.resource, COALESCE(i.size, 0) - COALESCE(b.size, 0) AS change, settled, still_open
      FROM d LEFT JOIN i USING (name, resource) LEFT JOIN b USING (name, resource) WHERE d.name IS NOT NULL),
t AS (SELECT *, CASE WHEN change > 0 AND change - settled > 0 AND still_open > 0 THEN LEAST(change, change - settled, still_open)
                     WHEN change < 0 AND change - settled < 0 AND still_open < 0 THEN GREATEST(change, change - settled, still_open) ELSE 0 END AS twice FROM c)
SELECT name AS assetuniquename, resource, change AS inventory_change, settled AS settled_deltas, still_open AS open_deltas, twice AS counted_twice
FROM t WHERE twice <> 0
"""

BASELINE_CHANGES_SQL = f"""
WITH o AS ({_scope_sums('baseline_inventory')}), n AS ({_scope_sums('inventory')}),
j AS (SELECT COALESCE(o.resource, n.resource) AS resource, COALESCE(o.size, 0) AS old_size, COALESCE(n.size, 0) AS new_size,
             CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' WHEN o.n_in = 0 THEN 'entered_scope'
                  WHEN n.n_in = 0 THEN 'left_scope' ELSE 'resized' END AS cause
      FROM o FULL JOIN n ON o.name IS NOT DISTINCT FROM n.name AND o.resource = n.resource),
s AS (SELECT resource, 'before' AS step, old_size AS amount FROM j UNION ALL SELECT resource, 'after', new_size FROM j
      UNION ALL SELECT resource, cause, new_size - old_size FROM j),
every AS (SELECT * FROM (VALUES ('CPU'), ('RAM'), ('STORAGE')) r(resource),
          (VALUES ('before'), ('added'), ('removed'), ('entered_scope'), ('left_scope'), ('resized'), ('after')) t(step))
SELECT resource, step, COUNT(*) FILTER (WHERE amount <> 0) AS servers,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) / CASE WHEN resource = 'RAM' THEN 1024 ELSE 1 END AS amount
FROM every LEFT JOIN s USING (resource, step) GROUP BY resource, step
"""

ARRIVAL_CURVE_SQL = f"""
WITH l AS ({LEDGER_CURRENT_STATE_SQL}),
e AS (SELECT reconciled AND reconciled_at <= TIMESTAMP '2027-01-01' AS here, event_time, reconciled_at FROM l
      WHERE (pending_inventory OR reconciled) AND event_time IS NOT NULL AND NOT (reconciled AND reconciled_at IS NULL)),
a AS (SELECT here, CAST(CASE WHEN here THEN reconciled_at ELSE TIMESTAMP '2027-01-01' END AS DATE) - CAST(event_time AS DATE) AS days FROM e),
c AS (SELECT d.days, (SELECT COUNT(*) FROM a WHERE a.days >= d.days) AS at_risk, (SELECT COUNT(*) FROM a WHERE here AND a.days = d.days) AS arrived
      FROM (SELECT DISTINCT days FROM a WHERE here AND days >= 0) d)
SELECT CAST(days AS INTEGER) AS days, at_risk, arrived, 1 - PRODUCT(1 - arrived / at_risk) OVER (ORDER BY days) AS share_arrived FROM c
"""

PENDING_CAPACITY_FIT_SQL = f"""
WITH b AS ({INVENTORY_BASELINE_SQL}),
s AS (SELECT {", ".join(f"COALESCE(SUM({d}), 0) AS {r}_start" for r, _, d in _SIZES)} FROM capacity_events WHERE NOT reconciled AND NOT pending_inventory),
u AS (SELECT {", ".join(f"COALESCE(MAX(GREATEST(total * (1 - reserved_fraction), 0)) FILTER (WHERE resource = '{r}'), 0) * {1024 if r == 'STORAGE' else 1} AS {r}_usable" for r, _, _ in _SIZES)}
      FROM capacity_config),
q AS (SELECT id, row_number() OVER w AS queue_position, {", ".join(f"SUM(COALESCE({d}, 0)) OVER w AS {r}_run" for r, _, d in _SIZES)}
      FROM capacity_events WHERE pending_inventory AND NOT reconciled WINDOW w AS (ORDER BY event_time ASC NULLS LAST, id ROWS UNBOUNDED PRECEDING)),
x AS (SELECT id, queue_position, u.*, GREATEST(cpu + CAST(CPU_start + CPU_run AS DOUBLE), 0) AS c,
             GREATEST(ram_gb + CAST(RAM_start + RAM_run AS DOUBLE) / 1024, 0) AS r, GREATEST(storage_gb + CAST(STORAGE_start + STORAGE_run AS DOUBLE), 0) AS s
      FROM q, b, s, u),
p AS (SELECT id, queue_position, CASE WHEN CPU_usable > 0 THEN c / CPU_usable * 100 ELSE 0 END AS cpu_pct,
             CASE WHEN RAM_usable > 0 THEN r / RAM_usable * 100 ELSE 0 END AS ram_pct, CASE WHEN STORAGE_usable > 0 THEN s / STORAGE_usable * 100 ELSE 0 END AS storage_pct,
             c <= CPU_usable AND r <= RAM_usable AND s <= STORAGE_usable AS fits FROM x)
SELECT *, cpu_pct > 90 OR ram_pct > 90 OR storage_pct > 90 AS alert FROM p
"""

_ROW = ", ".join(INVENTORY.names)
INVENTORY_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY {_ROW}) AS copy FROM baseline_inventory),
n AS (SELECT *, row_number() OVER (PARTITION BY {_ROW}) AS copy FROM inventory),
same AS (SELECT {_ROW}, copy FROM o INTERSECT SELECT {_ROW}, copy FROM n)
SELECT {_ROW}, TIMESTAMP '2026-07-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM same
UNION ALL SELECT {_ROW}, TIMESTAMP '2026-07-01', TIMESTAMP '2027-01-01' FROM (SELECT {_ROW}, copy FROM o EXCEPT SELECT * FROM same)
UNION ALL SELECT {_ROW}, TIMESTAMP '2027-01-01', NULL FROM (SELECT {_ROW}, copy FROM n EXCEPT SELECT * FROM same)
"""
