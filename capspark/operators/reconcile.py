"""Reconciliation: match pending events against the inventory row their server
name points to, within per-resource tolerances, and mark the matches.

Every comparison is exact decimal arithmetic.  Candidates are joined once to a
table holding one chosen inventory row per name, so a name carried by many
events (or many inventory rows) never becomes a per-row lookup.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.functions.parsing import lenient_size
from capspark.functions.units import reconciler_ram_mb
from capspark.operators.inventory import chosen_inventory_rows
from capspark.operators.ledger import pending_events
from capspark.schemas import DEFAULT_BASELINE_AT, DEFAULT_NOW, DEFAULT_THRESHOLDS, DELTA, SUM_DELTA, Thresholds, check_ram_unit

#: What matching needs to know of an event.
PENDING_COLUMNS = ("id", "assetuniquename", "event_time", "cpu_delta", "ram_delta_gb", "storage_delta_gb", "pending_inventory", "reconciled")
SWEEP_TOLERANCES = [Decimal(k) / Decimal(100) for k in range(0, 55, 5)]


def candidates(ev: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Pending, unreconciled events; with ``marks``, only those not yet marked."""
    pending = pending_events(ev)
    if marks is not None:
        pending = pending.join(marks.select("id").distinct(), "id", "left_anti")
    return pending


def lookup_inventory(pending: DataFrame, inv: DataFrame) -> DataFrame:
    """Each candidate joined to the one inventory row its exact name points to;
    candidates without one are left out."""
    # Spark splits a server with very many events only if this side is dealt anew after its aggregation.
    chosen = chosen_inventory_rows(inv).hint("rebalance")
    return pending.select("id", "assetuniquename").join(chosen, "assetuniquename").select(
        "id", "assetuniquename", "servercores", "servermemory", "totaldisk")


def event_sizes_mb(ev: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """Event sizes as the reconciler reads them: NULL is 0, RAM guessed into MB."""
    return ev.select(
        "id",
        F.coalesce(F.col("cpu_delta"), F.lit(0)).cast(DELTA).alias("cpu"),
        reconciler_ram_mb(F.col("ram_delta_gb"), ram_unit).alias("ram_mb"),
        F.coalesce(F.col("storage_delta_gb"), F.lit(0)).cast(DELTA).alias("storage_gb"),
    )


def _within(event: str, inventory: str, abs_tol: Decimal, pct: Decimal) -> Column:
    """|event - inventory| <= max(abs_tol, pct * max(1, inventory)), exactly.

    Written as one SQL expression with decimal literals: the sweep builds 33 of
    these, and one expression object each keeps plan building cheap.
    """
    tol, rel = format(Decimal(abs_tol), "f"), format(Decimal(pct), "f")
    return F.expr(f"abs({event} - {inventory}) <= greatest({tol}BD, {rel}BD * greatest(1BD, {inventory}))")


def _sizes_of_events(ram_unit: str) -> tuple[Column, ...]:
    return (F.coalesce(F.col("cpu_delta"), F.lit(0)).cast(DELTA).alias("event_cpu"),
            reconciler_ram_mb(F.col("ram_delta_gb"), ram_unit).alias("event_ram_mb"),
            F.coalesce(F.col("storage_delta_gb"), F.lit(0)).cast(DELTA).alias("event_storage_gb"))


def _inventory_sizes() -> tuple[Column, ...]:
    return (lenient_size("servercores").alias("inv_cpu"), lenient_size("servermemory").alias("inv_ram_mb"),
            lenient_size("totaldisk").alias("inv_storage_gb"))


def compared(pending: DataFrame, inv: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """Candidates with event and inventory sizes side by side (left join: NULL
    inventory sizes when the name is unknown)."""
    check_ram_unit(ram_unit)
    chosen = chosen_inventory_rows(inv).hint("rebalance").select("assetuniquename", F.lit(True).alias("has_inventory"), *_inventory_sizes())
    sizes = pending.select("id", "assetuniquename", "event_time", *_sizes_of_events(ram_unit))
    return sizes.join(chosen, "assetuniquename", "left").withColumn(
        "has_inventory", F.coalesce(F.col("has_inventory"), F.lit(False)))


def _oks(t: Thresholds, pct=None) -> tuple[Column, Column, Column]:
    pct = t.pct_tolerance if pct is None else pct
    return (
        _within("event_cpu", "inv_cpu", t.cpu_abs, pct),
        _within("event_ram_mb", "inv_ram_mb", t.ram_mb_abs, pct),
        _within("event_storage_gb", "inv_storage_gb", t.storage_gb_abs, pct),
    )


def possible_matches(ev: DataFrame, inv: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, ram_unit: str = "infer",
                     parts: int = 16) -> DataFrame:
    """Pending events within tolerance of any inventory row of their server, one row for each such inventory row.

    Works on tables and on streams, where an arriving row meets only what is kept under its own server's name.  Which of
    several inventory rows counts for a name depends on all of them, so ``auto_reconcile_marks`` has the last word.
    Events of one server are dealt over ``parts`` keys, each with the server's inventory, so none holds a busy server.
    """
    check_ram_unit(ram_unit)
    events = pending_events(ev).where(F.col("assetuniquename").isNotNull()).select(
        *PENDING_COLUMNS, *_sizes_of_events(ram_unit), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("_part"))
    # Size texts are parsed before the rows are repeated, so once a row and not once a part.
    assets = inv.where(F.col("assetuniquename").isNotNull()).select("assetuniquename", *_inventory_sizes()).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    cpu_ok, ram_ok, storage_ok = _oks(thresholds)
    return events.join(assets, ["assetuniquename", "_part"]).where(cpu_ok & ram_ok & storage_ok).select(*PENDING_COLUMNS)


def match_report(pending: DataFrame, inv: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
                 ram_unit: str = "infer") -> DataFrame:
    """Every candidate: inventory presence, per-resource gaps and tolerances, and the verdict."""
    cpu_ok, ram_ok, storage_ok = _oks(thresholds)
    return compared(pending, inv, ram_unit).select(
        "id", "assetuniquename", "has_inventory",
        (F.col("event_cpu") - F.col("inv_cpu")).cast(DELTA).alias("cpu_gap"),
        (F.col("event_ram_mb") - F.col("inv_ram_mb")).cast(DELTA).alias("ram_gap_mb"),
        (F.col("event_storage_gb") - F.col("inv_storage_gb")).cast(DELTA).alias("storage_gap_gb"),
        cpu_ok.alias("cpu_ok"), ram_ok.alias("ram_ok"), storage_ok.alias("storage_ok"),
        F.coalesce(cpu_ok & ram_ok & storage_ok, F.lit(False)).alias("matched"),
    )


def reconcile_matches(pending: DataFrame, inv: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
                      ram_unit: str = "infer") -> DataFrame:
    """Candidates within tolerance on cores, RAM MB and storage GB alike."""
    cpu_ok, ram_ok, storage_ok = _oks(thresholds)
    return (
        compared(pending, inv, ram_unit)
        .filter(F.col("has_inventory") & cpu_ok & ram_ok & storage_ok)
        .select("id", "assetuniquename", "event_time", "event_cpu", "event_ram_mb", "event_storage_gb",
                "inv_cpu", "inv_ram_mb", "inv_storage_gb")
    )


def server_name_suggestions(ev: DataFrame, inv: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, ram_unit: str = "infer") -> DataFrame:
    """Inventory names that a pending event's unknown server name probably means, and how many events would then match.

    Names are alike when they are equal without white space around them and in lower case.  Every alike pair of spellings
    has a row: ``event_count`` pending events under the one, of which ``matching_events`` match the other's inventory.
    Events of one name and size are counted before the join, so a name in very many events is a few rows there.
    """
    key = F.lower(F.regexp_replace("name", r"^[ \t\r\n]++|[ \t\r\n]++$", ""))
    unknown = pending_events(ev).where(F.col("assetuniquename").isNotNull()).join(inv.select("assetuniquename"), "assetuniquename", "left_anti")
    sizes = unknown.select(
        F.col("assetuniquename").alias("name"), F.coalesce(F.col("cpu_delta"), F.lit(0)).cast(DELTA).alias("event_cpu"),
        reconciler_ram_mb(F.col("ram_delta_gb"), ram_unit).alias("event_ram_mb"), F.coalesce(F.col("storage_delta_gb"), F.lit(0)).cast(DELTA).alias("event_storage_gb"))
    sizes = sizes.groupBy(sizes.columns).count().withColumn("_key", key).where("_key <> ''")
    known = chosen_inventory_rows(inv).select(
        F.col("assetuniquename").alias("name"), lenient_size("servercores").alias("inv_cpu"), lenient_size("servermemory").alias("inv_ram_mb"),
        lenient_size("totaldisk").alias("inv_storage_gb")).withColumn("_key", key).withColumnRenamed("name", "inventory_name")
    cpu_ok, ram_ok, storage_ok = _oks(thresholds)
    return sizes.join(known.hint("rebalance"), "_key").groupBy(F.col("name").alias("assetuniquename"), "inventory_name").agg(
        F.sum("count").alias("event_count"), F.sum(F.when(cpu_ok & ram_ok & storage_ok, F.col("count")).otherwise(0)).alias("matching_events"))


def inventory_drift(inv: DataFrame, baseline: DataFrame, current: DataFrame, baseline_at: dt.datetime = DEFAULT_BASELINE_AT) -> DataFrame:
    """Servers whose inventory sizes aren't those of ``baseline`` plus what was reconciled since: edits past the ledger.

    ``current`` is the ledger with its marks applied.  Sizes are those of the row that lookups use for a name, 0 without
    one.  All three sides are stacked and summed by name, so a name may be missing on any of them.
    """
    def side(rows: DataFrame, sizes: tuple, kind: str) -> DataFrame:
        return rows.select("assetuniquename", F.lit(kind).alias("side"), *(s.cast(SUM_DELTA).alias(n) for s, n in zip(sizes, ("cpu", "ram_mb", "storage_gb"))))

    def snapshot(rows: DataFrame, kind: str) -> DataFrame:
        return side(chosen_inventory_rows(rows), (lenient_size("servercores"), lenient_size("servermemory"), lenient_size("totaldisk")), kind)

    settled = current.where(F.col("assetuniquename").isNotNull() & F.col("reconciled") & (F.col("reconciled_at") >= ntz(baseline_at)))
    zero = F.lit(0)
    events = side(settled, (F.coalesce("cpu_delta", zero), reconciler_ram_mb(F.col("ram_delta_gb"), "infer"), F.coalesce("storage_delta_gb", zero)), "ledger")
    every = snapshot(inv, "inventory").union(snapshot(baseline, "baseline")).union(events)
    now = F.col("side") == "inventory"
    names = ("cpu", "ram_mb", "storage_gb")
    sums = every.groupBy("assetuniquename").agg(
        F.max(F.col("side") == "baseline").alias("in_baseline"), F.max(now).alias("in_inventory"),
        *(F.sum(F.when(~now, F.col(n)).otherwise(0)).cast(SUM_DELTA).alias(f"{n}_expected") for n in names),
        *(F.sum(F.when(now, F.col(n)).otherwise(-F.col(n))).cast(SUM_DELTA).alias(f"{n}_drift") for n in names))
    return sums.where(" or ".join(f"{n}_drift <> 0" for n in names)).select(
        "assetuniquename", "in_baseline", "in_inventory", *(f"{n}_{what}" for n in names for what in ("expected", "drift")))


def threshold_sweep(pending: DataFrame, inv: DataFrame, tolerances=SWEEP_TOLERANCES,
                    thresholds: Thresholds = DEFAULT_THRESHOLDS, ram_unit: str = "infer") -> DataFrame:
    """Match counts at each relative tolerance, from one pass over the candidates."""
    rows = compared(pending, inv, ram_unit).filter(F.col("has_inventory"))
    counts = []
    for k, pct in enumerate(tolerances):
        cpu_ok, ram_ok, storage_ok = _oks(thresholds, Decimal(pct))
        counts.append(F.count(F.when(cpu_ok & ram_ok & storage_ok, 1)).alias(f"c{k}"))
    one_row = rows.agg(*counts)
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(float(pct)).alias("pct_tolerance"), F.col(f"c{k}").cast("bigint").alias("matched_count"))
        for k, pct in enumerate(tolerances)
    ])))


def reconcile_summary(matches: DataFrame) -> DataFrame:
    """One row: the match count and the matched ids by event time (NULLs last), then id.

    The id list is a single value by design; ``reconcile_matches`` is the
    distributed form for large runs.
    """
    key = F.struct(F.col("event_time").isNull().alias("n"), F.col("event_time").alias("t"), F.col("id").alias("id"))
    return matches.agg(
        F.count(F.lit(1)).cast("bigint").alias("matched_count"),
        F.transform(F.sort_array(F.collect_list(key)), lambda s: s["id"]).alias("matched_ids"),
    ).select("matched_count", F.coalesce(F.col("matched_ids"), F.array().cast("array<bigint>")).alias("matched_ids"))


def auto_reconcile_marks(ev: DataFrame, marks: DataFrame, inv: DataFrame, now: dt.datetime = DEFAULT_NOW,
                         thresholds: Thresholds = DEFAULT_THRESHOLDS, actor: str = "AUTO") -> DataFrame:
    """New marks for every unmarked pending event that now matches inventory."""
    matched = reconcile_matches(candidates(ev, marks), inv, thresholds, "infer")
    return matched.select(
        "id", "assetuniquename",
        ntz(now).alias("reconciled_at"),
        F.lit(actor).alias("reconciled_by"),
    )
