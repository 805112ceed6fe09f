"""Ledger operators: open and ranged events, long form, queues and the current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.operators.ordering import with_consecutive_ids
from capspark.schemas import (DEFAULT_AS_OF, DELTA, DELTA_COLUMN, LEDGER_COLUMNS, RECENT_LIMIT, RESOURCES,
                              TREND_DAYS, check_resource)


def open_events(ev: DataFrame, since=None) -> DataFrame:
    """Events still counted in usage (reconciled false), optionally from ``since`` on."""
    cond = ~F.col("reconciled")
    if since is not None:
        cond = cond & (F.col("event_time") >= ntz(since))
    return ev.filter(cond)


def date_range(as_of: dt.date = DEFAULT_AS_OF, start: dt.date | None = None, end: dt.date | None = None,
               days: int = TREND_DAYS) -> tuple[dt.date, dt.date]:
    """Bounds that default independently to ``as_of - days`` and ``as_of``."""
    return (start if start is not None else as_of - dt.timedelta(days=days),
            end if end is not None else as_of)


def events_in_range(ev: DataFrame, as_of: dt.date = DEFAULT_AS_OF, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Events of any state whose calendar day lies in [start, end].

    The day test is written as timestamp bounds so it reaches the Parquet scan
    as pushed filters.
    """
    lo, hi = date_range(as_of, start, end)
    return ev.filter((F.col("event_time") >= ntz(lo)) & (F.col("event_time") < ntz(hi + dt.timedelta(days=1))))


def resource_deltas(ev: DataFrame, resources=RESOURCES) -> DataFrame:
    """Long form: one row per event and resource, NULL delta read as 0."""
    chosen = [check_resource(r) for r in resources]
    pairs = F.array(*[
        F.struct(F.lit(r).alias("resource"), F.coalesce(F.col(DELTA_COLUMN[r]), F.lit(0)).cast(DELTA).alias("delta"))
        for r in chosen
    ])
    return ev.select("id", F.inline(pairs), "event_time", "reconciled")


def pending_events(ev: DataFrame) -> DataFrame:
    """Events awaiting reconciliation: pending and not yet reconciled, as stored."""
    return ev.filter(F.col("pending_inventory") & ~F.col("reconciled"))


def pending_queue(ev: DataFrame) -> DataFrame:
    """Pending events oldest first (NULL times last, then id) with their queue position."""
    order = [F.col("event_time").asc_nulls_last(), F.col("id").asc()]
    numbered = with_consecutive_ids(pending_events(ev), "queue_position", order=order)
    return numbered.select("id", F.col("queue_position").cast("bigint"), "assetuniquename", "cpu_delta",
                           "ram_delta_gb", "storage_delta_gb", "event_time")


def recent_events(ev: DataFrame, as_of: dt.date = DEFAULT_AS_OF, start: dt.date | None = None,
                  end: dt.date | None = None, limit: int = RECENT_LIMIT) -> DataFrame:
    """The newest ``limit`` events in the day range, newest first, ties by id descending.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by a merge
    of at most n rows per partition.
    """
    return (
        events_in_range(ev, as_of, start, end)
        .orderBy(F.col("event_time").desc(), F.col("id").desc())
        .limit(limit)
        .select("id", "event_time", "assetuniquename", "cpu_delta", "ram_delta_gb", "storage_delta_gb")
    )


def earliest_marks(marks: DataFrame) -> DataFrame:
    """Per marked id, the earliest mark (ties: smallest actor in binary order).

    A grouped ``min`` of a struct aggregates map-side, so repeated marks of one
    id are folded before the shuffle.
    """
    return (
        marks.groupBy("id")
        .agg(F.min(F.struct("reconciled_at", "reconciled_by")).alias("_m"))
        .select("id", F.col("_m.reconciled_at").alias("mark_at"), F.col("_m.reconciled_by").alias("mark_by"))
    )


def apply_marks(ev: DataFrame, marks: DataFrame) -> DataFrame:
    """The ledger with marks applied on top of the stored flags.

    An unreconciled event with marks becomes reconciled, not pending, with the
    earliest mark's time and actor; reconciled events keep their values; marks
    of unknown ids are ignored.  Applying the same marks again changes nothing.
    """
    m = earliest_marks(marks)
    joined = ev.join(m, "id", "left")
    hit = F.col("mark_at").isNotNull() & ~F.col("reconciled")
    return joined.select(
        *[c for c in LEDGER_COLUMNS if c not in ("pending_inventory", "reconciled", "reconciled_at", "reconciled_by")],
        F.when(hit, F.lit(False)).otherwise(F.col("pending_inventory")).alias("pending_inventory"),
        F.when(hit, F.lit(True)).otherwise(F.col("reconciled")).alias("reconciled"),
        F.when(hit, F.col("mark_at")).otherwise(F.col("reconciled_at")).alias("reconciled_at"),
        F.when(hit, F.col("mark_by")).otherwise(F.col("reconciled_by")).alias("reconciled_by"),
    ).select(*LEDGER_COLUMNS)


def ledger_current_state(ev: DataFrame, marks: DataFrame) -> DataFrame:
    """Every event once, with reconciliation marks applied."""
    return apply_marks(ev, marks)


def without_marked(ev: DataFrame, marks: DataFrame) -> DataFrame:
    """The ledger less every marked event.

    For anything computed over open events this equals applying the marks (a
    marked event is reconciled either way), but it is an anti join on the
    distinct marked ids: the open filter still reaches the scan and a small
    marks log is broadcast instead of shuffling the ledger.
    """
    return ev.join(marks.select("id").distinct(), "id", "left_anti")
