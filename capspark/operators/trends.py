"""Daily trends: per-day open deltas, a dense calendar, the RAM series guess,
running usage, the capacity trend and what is derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.functions.units import trend_ram_rescaled
from capspark.operators.inventory import SIZE_COLUMNS, inventory_baseline, inventory_baseline_by_location
from capspark.operators.kpis import config_totals
from capspark.operators.ledger import open_events
from capspark.schemas import (DEFAULT_AS_OF, DEFAULT_SCOPE, DELTA, DELTA_COLUMN, RESOURCES, SUM_DELTA, TREND_DAYS, Scope,
                              check_ram_unit)

UNITS = {"CPU": "cores", "RAM": "GB", "STORAGE": "TB"}


def _day_sums(events: DataFrame, day) -> DataFrame:
    """Per day: the three delta sums, NULL as 0.  Aggregating the three
    resources together keeps a single scan and a single partial aggregate."""
    return events.groupBy(day.alias("d")).agg(
        F.sum(F.coalesce(F.col("cpu_delta"), F.lit(0).cast(DELTA))).cast(SUM_DELTA).alias("CPU"),
        F.sum(F.coalesce(F.col("ram_delta_gb"), F.lit(0).cast(DELTA))).cast(SUM_DELTA).alias("RAM"),
        F.sum(F.coalesce(F.col("storage_delta_gb"), F.lit(0).cast(DELTA))).cast(SUM_DELTA).alias("STORAGE"),
    )


def long_day_sums(day_sums: DataFrame) -> DataFrame:
    return day_sums.select("d", F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(r).alias("v")) for r in RESOURCES
    ]))).select("resource", "d", "v")


def daily_deltas(ev: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS) -> DataFrame:
    """Sum of open deltas per resource and calendar day, from ``as_of - days`` on
    (no upper bound); RAM in stored units."""
    events = open_events(ev, since=as_of - dt.timedelta(days=days))
    return long_day_sums(_day_sums(events, F.to_date("event_time")))


def calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per resource and date in [start, end]."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(r) for r in RESOURCES])).alias("resource"),
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"),
    )


def fill_daily_gaps(daily: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS) -> DataFrame:
    """Dense series over [as_of - days, as_of]: missing days 0, later days dropped."""
    cal = calendar(daily.sparkSession, as_of - dt.timedelta(days=days), as_of)
    return (
        cal.join(daily, ["resource", "d"], "left")
        .select("resource", "d", F.coalesce(F.col("v"), F.lit(0).cast(SUM_DELTA)).cast(SUM_DELTA).alias("v"))
    )


def _baseline_long(baseline: DataFrame) -> DataFrame:
    return baseline.select(F.inline(F.array(
        F.struct(F.lit("CPU").alias("resource"), F.col("cpu").alias("baseline")),
        F.struct(F.lit("RAM").alias("resource"), F.col("ram_gb").alias("baseline")),
        F.struct(F.lit("STORAGE").alias("resource"), F.col("storage_gb").alias("baseline")),
    )))


def with_baseline(series: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each resource's baseline to its rows (a join with three rows)."""
    return series.join(_baseline_long(baseline), "resource")


def _rescaled(ram_unit: str):
    """(v, rescaled) for rows carrying ``v`` and ``baseline``: the RAM series is
    divided by 1024 when its largest |v| is judged to be MB."""
    check_ram_unit(ram_unit)
    series_max = F.max(F.abs(F.col("v").cast("double"))).over(Window.partitionBy("resource"))
    rescaled = (F.col("resource") == "RAM") & trend_ram_rescaled(series_max, F.col("baseline"), ram_unit)
    v = F.when(rescaled, F.col("v").cast("double") / 1024.0).otherwise(F.col("v").cast("double"))
    return v, rescaled


def _running_used():
    upto = Window.partitionBy("resource").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.col("baseline") + F.sum("v").over(upto)


def rescale_ram_series(dense: DataFrame, baseline: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """Divide the whole RAM series by 1024 when it is judged to be MB."""
    v, rescaled = _rescaled(ram_unit)
    return with_baseline(dense, baseline).select("resource", "d", v.alias("v"), rescaled.alias("rescaled"))


def running_usage(series: DataFrame, baseline: DataFrame) -> DataFrame:
    """used = baseline + running sum of the daily values up to each date; unfloored."""
    return with_baseline(series, baseline).select("resource", "d", _running_used().alias("used"))


def capacity_trend_from(inv: DataFrame, ev: DataFrame, cfg: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer", days: int = TREND_DAYS) -> DataFrame:
    """Daily used capacity per resource over ``days + 1`` days ending at ``as_of``.

    Only events inside the window count (later ones are dropped); storage is
    reported in TB; ``usable`` is NULL unless positive.  The inventory baseline
    is computed once and joined to the 93-row series once.
    """
    return capacity_trend_of(daily_deltas(ev, as_of, days), inventory_baseline(inv, scope), cfg, as_of, ram_unit, days)


def capacity_trend_of(daily: DataFrame, baseline: DataFrame, cfg: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      ram_unit: str = "infer", days: int = TREND_DAYS) -> DataFrame:
    """The capacity trend from daily deltas and a baseline computed before."""
    dense = fill_daily_gaps(daily, as_of, days)
    v, _ = _rescaled(ram_unit)
    series = with_baseline(dense, baseline).select("resource", "d", "baseline", v.alias("v"))
    used = series.select("resource", "d", "baseline", _running_used().alias("used"))
    scale = F.when(F.col("resource") == "STORAGE", F.lit(1024.0)).otherwise(F.lit(1.0))
    unit = F.create_map(*[x for r in RESOURCES for x in (F.lit(r), F.lit(UNITS[r]))])
    return (
        used.join(_usable(cfg), "resource", "left")
        .select(
            "resource", "d",
            (F.col("used") / scale).alias("used"),
            (F.col("baseline") / scale).alias("baseline"),
            F.when(F.col("_usable") > 0, F.col("_usable") / scale).alias("usable"),
            unit[F.col("resource")].alias("unit"),
        )
    )


def _usable(cfg: DataFrame) -> DataFrame:
    return config_totals(cfg).select(
        "resource", F.greatest(F.col("total") - F.col("total") * F.col("reserved_fraction"), F.lit(0.0)).alias("_usable"))


def kpi_backfill_daily(inv: DataFrame, ev: DataFrame, cfg: DataFrame, start: dt.date, as_of: dt.date,
                       scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each day's used capacity and percent: baseline plus open deltas dated up
    to that day (earlier dates included), RAM read as MB, floored at 0.

    Events before ``start`` are folded into ``start``'s bucket and later ones
    dropped, so the aggregate has at most one row per reported day.
    """
    day = F.to_date("event_time")
    events = open_events(ev).filter(F.col("event_time").isNotNull() & (day <= F.lit(as_of)))
    sums = long_day_sums(_day_sums(events, F.greatest(day, F.lit(start))))
    dense = fill_daily_gaps(sums, as_of, (as_of - start).days)
    ram_mb = F.when(F.col("resource") == "RAM", F.col("v").cast("double") / 1024.0).otherwise(F.col("v").cast("double"))
    baseline = inventory_baseline(inv, scope)
    used = running_usage(dense.select("resource", "d", ram_mb.alias("v")), baseline)
    totals = config_totals(cfg).select(
        "resource", F.greatest(F.col("total") - F.col("total") * F.col("reserved_fraction"), F.lit(0.0)).alias("usable"))
    floored = F.greatest(F.col("used"), F.lit(0.0))
    return used.join(totals, "resource", "left").select(
        "resource", "d", floored.alias("used"), "usable",
        F.when(F.col("usable") > 0, floored / F.col("usable") * 100.0).otherwise(F.lit(0.0)).alias("pct"),
    )


def headroom_runway(trend: DataFrame, as_of: dt.date, days: int = TREND_DAYS) -> DataFrame:
    """Least-squares line through each resource's trend and the days until usage
    reaches usable capacity along it.  ``full_date`` is NULL past the last date there is."""
    i = F.datediff(F.col("d"), F.lit(as_of - dt.timedelta(days=days))).cast("double")
    fit = trend.groupBy("resource").agg(
        F.first("unit").alias("unit"),
        F.regr_slope(F.col("used"), i).alias("slope_per_day"),
        F.regr_intercept(F.col("used"), i).alias("intercept"),
        F.max(F.when(F.col("d") == F.lit(as_of), F.col("used"))).alias("used_now"),
        F.max("usable").alias("usable"),
    )
    days_to_full = (
        F.when(F.col("usable").isNull(), F.lit(None).cast("double"))
        .when(F.col("used_now") >= F.col("usable"), F.lit(0.0))
        .when(F.col("slope_per_day").isNull() | (F.col("slope_per_day") <= 0), F.lit(None).cast("double"))
        .otherwise((F.col("usable") - F.col("used_now")) / F.col("slope_per_day"))
    )
    return fit.select("resource", "unit", "slope_per_day", "intercept", "used_now", "usable",
                      days_to_full.alias("days_to_full")).withColumn(
        "full_date", F.when(F.col("days_to_full") <= (dt.date.max - as_of).days,
                            F.date_add(F.lit(as_of), F.ceil(F.col("days_to_full")).cast("int"))))


def capacity_forecast_by_location(inv: DataFrame, ev: DataFrame, capacity: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = TREND_DAYS) -> DataFrame:
    """Days until each datacenter's cores, RAM (GB) and storage (TB) reach its usable capacity, from its own trend.

    An open event belongs to the location of the inventory row that lookups use for its server.  Deltas are summed by
    server and day before that join, so a server with very many events is a few rows there.  RAM deltas are read as MB.
    """
    first = as_of - dt.timedelta(days=days)
    recent = ev.where(~F.col("reconciled") & (F.col("event_time") >= ntz(first)) & (F.col("event_time") < ntz(as_of + dt.timedelta(days=1))))
    daily = recent.groupBy("assetuniquename", F.to_date("event_time").alias("d")).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DELTA_COLUMN.values()))
    place = F.min(F.struct(*(x for c in ("assetipaddress", *SIZE_COLUMNS, "assetlocation") for x in (F.col(c).isNull().alias(f"_{c}"), F.col(c))))).alias("_row")
    places = inv.where(F.col("assetuniquename").isNotNull()).groupBy("assetuniquename").agg(place).select("assetuniquename", F.col("_row.assetlocation").alias("assetlocation"))
    moved = daily.join(places, "assetuniquename").groupBy("assetlocation", "d").agg(*(F.sum(c).cast("double").alias(c) for c in DELTA_COLUMN.values()))
    units = (("CPU", "cores", "cpu", "cpu_delta", "cpu_total", 1.0, 1.0), ("RAM", "GB", "ram_gb", "ram_delta_gb", "ram_total_gb", 1.0, 1024.0),
             ("STORAGE", "TB", "storage_gb", "storage_delta_gb", "storage_total_tb", 1024.0, 1024.0))
    dates = capacity.withColumn("d", F.explode(F.sequence(F.lit(first), F.lit(as_of))))
    rows = dates.join(inventory_baseline_by_location(inv), "assetlocation", "left").join(moved, ["assetlocation", "d"], "left")
    zero = F.lit(0.0)
    each = F.array(*(F.struct(F.lit(r).alias("resource"), F.lit(u).alias("unit"), (F.coalesce(b, zero) / per).alias("baseline"), (F.coalesce(v, zero) / small).alias("v"),
                              (F.col(t) * (1 - F.col("reserved_fraction"))).alias("usable")) for r, u, b, v, t, per, small in units))
    series = rows.select("assetlocation", "d", F.inline(each))
    upto = Window.partitionBy("assetlocation", "resource").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = series.withColumn("used", F.col("baseline") + F.sum("v").over(upto)).withColumn("usable", F.when(F.col("usable") > 0, F.col("usable")))
    fit = used.groupBy("assetlocation", "resource").agg(
        F.first("unit").alias("unit"),
        F.when(F.min("used") == F.max("used"), 0.0).otherwise(F.regr_slope(F.col("used"), F.datediff("d", F.lit(first)).cast("double"))).alias("slope_per_day"),
        F.max(F.when(F.col("d") == F.lit(as_of), F.col("used"))).alias("used_now"), F.max("usable").alias("usable"))
    to_full = (F.when(F.col("used_now") >= F.col("usable"), 0.0)
               .when(F.col("slope_per_day") > 0, (F.col("usable") - F.col("used_now")) / F.col("slope_per_day")))
    return fit.withColumn("days_to_full", to_full).withColumn(
        "full_date", F.when(F.col("days_to_full") <= (dt.date.max - as_of).days, F.date_add(F.lit(as_of), F.ceil("days_to_full").cast("int"))))
