"""What announced changes will mean: when they arrive, and whether they still fit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.operators.inventory import inventory_baseline
from capspark.operators.kpis import config_row
from capspark.operators.ledger import pending_queue
from capspark.schemas import DEFAULT_NOW, DEFAULT_SCOPE, DELTA_COLUMN, RESOURCES, SUM_DELTA, Scope

#: Queue positions summed by one task at a time.
_BLOCK = 1 << 16


def arrival_curve(current: DataFrame, as_of: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The share of announced changes that show in inventory within so many days (a Kaplan-Meier estimate).

    ``current`` is the ledger with its marks applied.  Events still awaited on ``as_of`` count for the days they have been
    waiting.  Events are counted by age first, so the running product sees one row for each number of days.
    """
    arrived = F.col("reconciled") & (F.col("reconciled_at") <= ntz(as_of))
    events = current.where((F.col("pending_inventory") | F.col("reconciled")) & F.col("event_time").isNotNull()
                           & ~(F.col("reconciled") & F.col("reconciled_at").isNull()))
    ages = events.select(F.datediff(F.when(arrived, F.col("reconciled_at")).otherwise(ntz(as_of)), "event_time").alias("days"), arrived.cast("long").alias("here"))
    counts = ages.where("days >= 0").groupBy("days").agg(F.count(F.lit(1)).alias("events"), F.sum("here").alias("arrived"))
    longer = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = counts.withColumn("at_risk", F.sum("events").over(longer)).where("arrived > 0")
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select("days", "at_risk", "arrived", (1 - F.product(1 - F.col("arrived") / F.col("at_risk")).over(upto)).alias("share_arrived"))


def pending_capacity_fit(inv: DataFrame, ev: DataFrame, cfg: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Utilization after each pending event, taken in the order of the queue; an event that doesn't fit still counts.

    Running sums go by blocks of positions: within each block, and over the sums of the blocks before it, so no task sees
    the whole queue.  RAM deltas are read as MB.
    """
    amounts = {r: F.coalesce(c, F.lit(0)).cast(SUM_DELTA).alias(r) for r, c in DELTA_COLUMN.items()}
    queue = pending_queue(ev).select("id", "queue_position", *amounts.values(), F.expr(f"(queue_position - 1) div {_BLOCK}").alias("_block"))
    blocks = queue.groupBy("_block").agg(*(F.sum(r).alias(f"{r}_sum") for r in RESOURCES))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", *(F.coalesce(F.sum(f"{r}_sum").over(before), F.lit(0)).alias(f"{r}_before") for r in RESOURCES))
    upto = Window.partitionBy("_block").orderBy("queue_position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = queue.select("id", "queue_position", "_block", *(F.sum(r).over(upto).alias(f"{r}_run") for r in RESOURCES)).join(blocks, "_block")

    counted = ev.where(~F.col("reconciled") & ~F.col("pending_inventory")).select(*amounts.values())
    start = counted.agg(*(F.coalesce(F.sum(r), F.lit(0)).alias(f"{r}_start") for r in RESOURCES)).crossJoin(inventory_baseline(inv, scope)).crossJoin(config_row(cfg))
    rows = running.crossJoin(start)
    for r, baseline, per in (("CPU", "cpu", 1.0), ("RAM", "ram_gb", 1024.0), ("STORAGE", "storage_gb", 1.0)):
        deltas = (F.col(f"{r}_start") + F.col(f"{r}_before") + F.col(f"{r}_run")).cast("double") / per
        rows = rows.withColumn(f"{r}_used", F.greatest(F.col(baseline) + deltas, F.lit(0.0)))
        rows = rows.withColumn(f"{r}_usable", F.greatest(F.col(f"{r}_total") - F.col(f"{r}_total") * F.col(f"{r}_fraction"), F.lit(0.0)))
    percent = [F.expr(f"case when {r}_usable > 0 then {r}_used / {r}_usable * 100D else 0D end").alias(f"{r.lower()}_pct") for r in RESOURCES]
    fits = F.expr(" and ".join(f"{r}_used <= {r}_usable" for r in RESOURCES))
    return rows.select("id", "queue_position", *percent, fits.alias("fits")).withColumn("alert", F.expr("greatest(cpu_pct, ram_pct, storage_pct) > 90"))
