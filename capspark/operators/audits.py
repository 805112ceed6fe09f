"""Audits and review reports over the ledger, the marks log and inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.functions.units import INV_1024
from capspark.operators.inventory import inventory_names
from capspark.operators.ledger import open_events, pending_events
from capspark.operators.trends import calendar
from capspark.schemas import DEFAULT_AS_OF, DELTA_COLUMN, RESOURCES, SUM_DELTA, TREND_DAYS, check_resource

INTEGRITY_RULES = ("id_not_null", "id_unique", "flags_not_null", "reconciled_has_time", "reconciled_not_pending",
                   "open_has_no_time", "ram_in_mb")
BLOCKING_RULES = ("id_not_null", "id_unique", "flags_not_null")


def event_key_violations(ev: DataFrame) -> DataFrame:
    """Ids that are NULL or held by two or more rows, with their row counts."""
    counts = ev.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.filter(F.col("id").isNull() | (F.col("row_count") >= 2))


def ledger_integrity_checks(ev: DataFrame) -> DataFrame:
    """Violating row counts for each ledger rule, one row per rule."""
    id_counts = ev.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    duplicated = id_counts.agg(F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))),
                                          F.lit(0)).cast("bigint").alias("id_unique"))
    rec, pend = F.col("reconciled"), F.col("pending_inventory")
    ram = F.abs(F.col("ram_delta_gb"))

    def count(cond: Column) -> Column:
        return F.count(F.when(cond, 1)).cast("bigint")
    per_row = ev.agg(
        count(F.col("id").isNull()).alias("id_not_null"),
        count(pend.isNull() | rec.isNull()).alias("flags_not_null"),
        count(rec & F.col("reconciled_at").isNull()).alias("reconciled_has_time"),
        count(rec & pend).alias("reconciled_not_pending"),
        count(~rec & (F.col("reconciled_at").isNotNull() | F.col("reconciled_by").isNotNull())).alias("open_has_no_time"),
        count((ram > 0) & (ram <= 1024)).alias("ram_in_mb"),
    )
    both = per_row.crossJoin(duplicated)
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in INTEGRITY_RULES
    ])))


class LedgerIntegrityError(ValueError):
    """The ledger breaks a rule that every job relies on."""


def validated_ledger(ev: DataFrame) -> DataFrame:
    """Return ``ev`` after checking its key and flags; raise when id is NULL or
    repeated, or a flag is NULL.  The check is one aggregation job whose
    seven-row result is all that reaches the driver."""
    counts = {r.rule: r.violations for r in ledger_integrity_checks(ev).collect()}
    broken = {rule: counts[rule] for rule in BLOCKING_RULES if counts[rule]}
    if broken:
        raise LedgerIntegrityError(f"ledger rejected: {broken}")
    return ev


def reconcile_marks_audit(marks: DataFrame, ev: DataFrame) -> DataFrame:
    """Per marked id: how often it is marked, the first mark and the first issue found."""
    per_id = marks.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("mark_count"),
        F.min("reconciled_at").alias("first_reconciled_at"),
    )
    # Only marked ledger rows matter: a semi join (the marked ids are small and
    # broadcast) filters the ledger before anything is shuffled.
    state = (ev.select("id", F.lit(True).alias("_known"), "reconciled", "pending_inventory")
             .join(marks.select("id").distinct(), "id", "left_semi"))
    joined = per_id.join(state, "id", "left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(F.col("reconciled"), F.lit("already_reconciled"))
        .when(~F.col("pending_inventory"), F.lit("not_pending"))
        .when(F.col("mark_count") > 1, F.lit("marked_again"))
    )
    return joined.select("id", "mark_count", "first_reconciled_at", issue.alias("issue"))


def duplicate_event_groups(ev: DataFrame) -> DataFrame:
    """Groups of events equal in server, deltas, source and time (NULLs equal)."""
    keys = ["assetuniquename", "cpu_delta", "ram_delta_gb", "storage_delta_gb", "source", "event_time"]
    return (
        ev.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count(F.when(~F.col("reconciled"), 1)).cast("bigint").alias("open_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        ).filter(F.col("row_count") >= 2)
    )


def ram_unit_disagreements(ev: DataFrame) -> DataFrame:
    """Events whose RAM value the reconciler or the listing reads in another unit
    than MB."""
    v = F.col("ram_delta_gb")
    exact_gb = v * F.lit(INV_1024)
    reconciler_mb = F.when(F.abs(v) > 1024, v).otherwise(v * 1024)
    listing_gb = F.when(F.abs(v) > 2048, v * F.lit(INV_1024)).otherwise(v)
    return ev.filter(v.isNotNull() & ((reconciler_mb != v) | (listing_gb != exact_gb))).select(
        "id", "assetuniquename", "ram_delta_gb",
        exact_gb.cast("double").alias("exact_gb"),
        reconciler_mb.cast("double").alias("reconciler_mb"),
        listing_gb.cast("double").alias("listing_gb"),
    )


def _delta_sums() -> list[Column]:
    return [
        F.coalesce(F.sum("cpu_delta"), F.lit(0)).cast(SUM_DELTA).alias("cpu_sum"),
        F.coalesce(F.sum("ram_delta_gb"), F.lit(0)).cast(SUM_DELTA).alias("ram_sum_raw"),
        F.coalesce(F.sum("storage_delta_gb"), F.lit(0)).cast(SUM_DELTA).alias("storage_sum"),
    ]


def server_open_totals(ev: DataFrame, inv: DataFrame) -> DataFrame:
    """Per server name (NULL as one group): open events, their delta sums, how
    many are pending, and whether inventory knows the name."""
    per_server = open_events(ev).groupBy("assetuniquename").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_events"),
        *_delta_sums(),
        F.count(F.when(F.col("pending_inventory"), 1)).cast("bigint").alias("pending_events"),
    )
    return (
        per_server.join(inventory_names(inv), "assetuniquename", "left")
        .withColumn("in_inventory", F.coalesce(F.col("in_inventory"), F.lit(False)))
    )


def pending_orphans(ev: DataFrame, inv: DataFrame) -> DataFrame:
    """Pending events whose name no inventory row carries, per name (NULL as one group)."""
    orphans = pending_events(ev).join(inventory_names(inv).hint("rebalance"), "assetuniquename", "left_anti")
    return orphans.groupBy("assetuniquename").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        *_delta_sums(),
    )


SUM_OF = {"CPU": "cpu_sum", "RAM": "ram_sum_raw", "STORAGE": "storage_sum"}


def top_growth_servers(totals: DataFrame, resource: str = "CPU", k: int = 20) -> DataFrame:
    """The k servers adding the most of one resource (ties by name, NULL last)."""
    measure = SUM_OF[check_resource(resource)]
    order = [F.col(measure).desc(), F.col("assetuniquename").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "assetuniquename", "open_events", "cpu_sum", "ram_sum_raw", "storage_sum",
    )


def approx_delta_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of open deltas per resource, with exact counts.

    ``percentile_approx`` merges per-partition sketches, so the three huge
    groups are summarized map-side; rank error is at most 1 / accuracy.
    """
    long = open_events(ev).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(DELTA_COLUMN[r]).cast("double").alias("v")) for r in RESOURCES
    ]))).filter(F.col("v").isNotNull())
    stats = long.groupBy("resource").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    wanted = ev.sparkSession.createDataFrame([(r,) for r in RESOURCES], "resource string")
    return wanted.join(stats, "resource", "left").select(
        "resource", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_daily_active_servers(ev: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct servers with events on each day of the window (0 on empty days)."""
    start = as_of - dt.timedelta(days=days)
    window = ev.filter((F.col("event_time") >= ntz(start)) & (F.col("event_time") < ntz(as_of + dt.timedelta(days=1))))
    per_day = window.groupBy(F.to_date("event_time").alias("d")).agg(
        F.approx_count_distinct("assetuniquename", rsd).alias("active_servers"))
    days_df = calendar(ev.sparkSession, start, as_of).select("d").distinct()
    return days_df.join(per_day, "d", "left").select(
        "d", F.coalesce(F.col("active_servers"), F.lit(0)).cast("bigint").alias("active_servers"))


def open_deltas_by_source(ev: DataFrame) -> DataFrame:
    """Open usage per exact ledger source (NULL as one group): which intake path
    (forms, uploads, legacy imports) drives consumption."""
    return open_events(ev).groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_events"),
        F.count(F.when(F.col("pending_inventory"), 1)).cast("bigint").alias("pending_events"),
        *_delta_sums(),
    )


AGE_BUCKETS = ((7, "0-7d"), (30, "8-30d"), (90, "31-90d"))


def pending_age_report(ev: DataFrame, inv: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pending, unreconciled events by age on ``as_of`` and by whether inventory
    knows the server: stale announcements that never showed up stand out."""
    age = F.datediff(F.lit(as_of), F.to_date("event_time"))
    bucket = F.when(F.col("event_time").isNull(), F.lit("unknown"))
    for days, label in AGE_BUCKETS:
        bucket = bucket.when(age <= days, F.lit(label))
    bucket = bucket.otherwise(F.lit(">90d"))
    flagged = pending_events(ev).join(inventory_names(inv).hint("rebalance"), "assetuniquename", "left")
    return flagged.groupBy(bucket.alias("age_bucket"),
                           F.coalesce(F.col("in_inventory"), F.lit(False)).alias("in_inventory")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("assetuniquename").cast("bigint").alias("servers"),
        *_delta_sums(),
    )


def reconcile_history_daily(current: DataFrame) -> DataFrame:
    """Per day of ``reconciled_at``: events reconciled and the usage they took out
    of the totals, from the ledger with marks applied."""
    done = current.filter(F.col("reconciled") & F.col("reconciled_at").isNotNull())
    return done.groupBy(F.to_date("reconciled_at").alias("d")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(F.col("reconciled_by") == "AUTO", 1)).cast("bigint").alias("auto_events"),
        *_delta_sums(),
    )
