"""Capacity sums kept current from changes alone.

Open events are summed by day and counted by the size of their RAM delta, so when a mark reconciles the event with the
largest one, the next largest is known without reading the ledger again.  A few thousand rows stand for any ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capspark.operators.inventory import inventory_sizes_strict
from capspark.operators.kpis import capacity_kpis_from, with_bands_and_alerts
from capspark.operators.ledger import open_events
from capspark.operators.trends import capacity_trend_of, long_day_sums
from capspark.schemas import DEFAULT_SCOPE, DELTA, DELTA_COLUMN, RESOURCES, SUM_DELTA, TREND_DAYS, Scope

#: ``part`` is 'day' (open deltas of day ``d``), 'size' (open events whose RAM delta is ``size`` or minus that) or
#: 'inventory' (cores, MB and GB of all rows in scope); ``n`` counts the events or rows.
SUMS = T.StructType([T.StructField("part", T.StringType()), T.StructField("d", T.DateType()), T.StructField("size", DELTA),
                     *(T.StructField(r, SUM_DELTA) for r in RESOURCES), T.StructField("n", T.LongType())])


def _changes(rows: DataFrame, part: str, d: str, size: str, amounts: dict[str, str], n: int) -> DataFrame:
    values = {"part": f"'{part}'", "d": d, "size": size, **amounts, "n": str(n)}
    return rows.select(*(F.expr(values[f.name]).cast(f.dataType).alias(f.name) for f in SUMS))


def sum_changes(events: DataFrame, marks: DataFrame, inventory: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """What arriving ``events``, ``marks`` and ``inventory`` rows, as streams or tables, change in the sums.

    An event and its mark may arrive in either order; together they cancel out.  For that, a stream keeps the ids and
    deltas of open events and the ids of marks in its state.  Further marks of an id change nothing.
    """
    opened = open_events(events).select("id", F.to_date("event_time").alias("d"), *(F.coalesce(c, F.lit(0)).cast(DELTA).alias(r) for r, c in DELTA_COLUMN.items()))
    closed = opened.join(marks.select("id").dropDuplicates(["id"]), "id")
    sizes = inventory_sizes_strict(inventory, scope)
    changes = _changes(sizes, "inventory", "null", "null", {r: f"coalesce({c}, 0)" for r, c in zip(RESOURCES, ("cores", "memory_mb", "disk_gb"))}, 1)
    for rows, sign in ((opened, 1), (closed, -1)):
        changes = changes.unionByName(_changes(rows, "event", "d", "abs(RAM)", {r: f"{sign} * {r}" for r in RESOURCES}, sign))
    return changes


def updated_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """``sums`` after ``changes``; days and sizes without open events are left out."""
    none = {f.name: f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SUMS}
    zeros = ", ".join(f"cast(0 as {SUM_DELTA.simpleString()}) {r}" for r in RESOURCES)
    amounts = ", ".join(RESOURCES)
    # One expression for all parts: a stream's batch must be evaluated only once.
    rows = changes.selectExpr(f"""inline(if(part = 'event',
        array(struct('day' part, d, {none["size"]}, {amounts}, n), struct('size' part, {none["d"]}, size, {zeros}, n)),
        array(struct(part, d, size, {amounts}, n))))""")
    totals = sums.unionByName(rows).groupBy("part", "d", "size").agg(*(F.sum(r).cast(SUM_DELTA).alias(r) for r in RESOURCES), F.sum("n").alias("n"))
    return totals.where("n > 0")


def _baseline(sums: DataFrame) -> DataFrame:
    total = {r: F.coalesce(F.sum(r), F.lit(0)).cast("double") for r in RESOURCES}
    return sums.where("part = 'inventory'").agg(total["CPU"].alias("cpu"), (total["RAM"] / 1024.0).alias("ram_gb"), total["STORAGE"].alias("storage_gb"))


def kpis_from_sums(sums: DataFrame, config: DataFrame) -> DataFrame:
    """The KPI rows with bands and alerts, as a dashboard refresh computes them from the whole tables."""
    total = {r: F.coalesce(F.sum(r), F.lit(0)).cast("double") for r in RESOURCES}
    opened = sums.where("part <> 'inventory'").agg(total["CPU"].alias("cpu_sum"), total["RAM"].alias("ram_sum_raw"),
                                                   F.coalesce(F.max("size"), F.lit(0)).cast("double").alias("ram_max_raw"), total["STORAGE"].alias("storage_sum"))
    return with_bands_and_alerts(capacity_kpis_from(_baseline(sums), opened, config))


def trend_from_sums(sums: DataFrame, config: DataFrame, as_of: dt.date, days: int = TREND_DAYS) -> DataFrame:
    """The capacity trend of the ``days`` before ``as_of``, as computed from the whole tables."""
    recent = sums.where(F.col("d") >= F.lit(as_of - dt.timedelta(days=days)))
    return capacity_trend_of(long_day_sums(recent), _baseline(sums), config, as_of, days=days)
