"""Capacity KPIs: open totals, the RAM unit guess, used capacity and headroom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.functions import formatting as fmt
from capspark.functions.units import kpi_ram_converted
from capspark.operators.inventory import inventory_baseline
from capspark.operators.ledger import open_events
from capspark.schemas import DEFAULT_SCOPE, RESOURCES, Scope, check_ram_unit

KPI_COLUMNS = ["resource", "used", "total", "reserved", "usable", "available", "pct"]


def open_event_totals(ev: DataFrame) -> DataFrame:
    """One row over open events of any date: delta sums and the largest |RAM delta|.

    The four aggregates share one scan; the filter on ``reconciled`` reaches Parquet.
    """
    return open_events(ev).agg(
        F.coalesce(F.sum("cpu_delta"), F.lit(0)).cast("double").alias("cpu_sum"),
        F.coalesce(F.sum("ram_delta_gb"), F.lit(0)).cast("double").alias("ram_sum_raw"),
        F.coalesce(F.max(F.abs("ram_delta_gb")), F.lit(0)).cast("double").alias("ram_max_raw"),
        F.coalesce(F.sum("storage_delta_gb"), F.lit(0)).cast("double").alias("storage_sum"),
    )


def _ram_gb(converted):
    return F.when(converted, F.col("ram_sum_raw") / 1024.0).otherwise(F.col("ram_sum_raw"))


def ram_total_gb(totals: DataFrame, baseline: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """Open RAM in GB: the raw sum divided by 1024 when it is judged to be MB."""
    check_ram_unit(ram_unit)
    both = totals.select("ram_sum_raw", "ram_max_raw").crossJoin(baseline.select(F.col("ram_gb").alias("baseline_ram_gb")))
    converted = kpi_ram_converted(F.col("ram_max_raw"), F.col("baseline_ram_gb"), ram_unit)
    return both.select("ram_sum_raw", "ram_max_raw", "baseline_ram_gb", converted.alias("converted"),
                       _ram_gb(converted).alias("ram_gb"))


def used_capacity_from(baseline: DataFrame, totals: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """Three rows: baseline, open deltas and their unfloored sum per resource.

    Both inputs are single rows; they are joined once, so the inventory and the
    ledger are each scanned once.
    """
    check_ram_unit(ram_unit)
    row = baseline.crossJoin(totals)
    ram_deltas = _ram_gb(kpi_ram_converted(F.col("ram_max_raw"), F.col("ram_gb"), ram_unit))
    per_resource = F.array(
        F.struct(F.lit("CPU").alias("resource"), F.col("cpu").alias("baseline"), F.col("cpu_sum").alias("deltas")),
        F.struct(F.lit("RAM").alias("resource"), F.col("ram_gb").alias("baseline"), ram_deltas.alias("deltas")),
        F.struct(F.lit("STORAGE").alias("resource"), F.col("storage_gb").alias("baseline"),
                 F.col("storage_sum").alias("deltas")),
    )
    return row.select(F.inline(per_resource)).withColumn("used", F.col("baseline") + F.col("deltas"))


def used_capacity(inv: DataFrame, ev: DataFrame, scope: Scope = DEFAULT_SCOPE, ram_unit: str = "infer") -> DataFrame:
    return used_capacity_from(inventory_baseline(inv, scope), open_event_totals(ev), ram_unit)


def config_row(cfg: DataFrame) -> DataFrame:
    """The configuration as one row: total (KPI units; storage TB to GB) and
    reserved fraction per resource, 0 when a resource is missing."""
    cols = []
    for r in RESOURCES:
        scale = 1024.0 if r == "STORAGE" else 1.0
        cols.append(F.expr(f"coalesce(max(CASE WHEN resource = '{r}' THEN total END), 0D) * {scale}D AS {r}_total"))
        cols.append(F.expr(f"coalesce(max(CASE WHEN resource = '{r}' THEN reserved_fraction END), 0D) AS {r}_fraction"))
    return cfg.agg(*cols)


def _per_resource(suffix: str):
    arms = " ".join(f"WHEN '{r}' THEN {r}_{suffix}" for r in RESOURCES)
    return F.expr(f"CASE resource {arms} END")


def config_totals(cfg: DataFrame) -> DataFrame:
    """Totals per resource in KPI units (storage TB to GB); a missing resource is 0."""
    return config_row(cfg).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(f"{r}_total").alias("total"),
                 F.col(f"{r}_fraction").alias("reserved_fraction")) for r in RESOURCES
    ])))


def headroom(used: DataFrame, cfg: DataFrame) -> DataFrame:
    """Reserved, usable, available and percent from used rows and the configuration."""
    joined = used.select("resource", "used").crossJoin(config_row(cfg)).select(
        "resource", "used", _per_resource("total").alias("total"), _per_resource("fraction").alias("reserved_fraction"))
    reserved = F.col("total") * F.col("reserved_fraction")
    usable = F.greatest(F.col("total") - reserved, F.lit(0.0))
    used_floor = F.greatest(F.col("used"), F.lit(0.0))
    return joined.select(
        "resource",
        used_floor.alias("used"),
        F.col("total"),
        reserved.alias("reserved"),
        usable.alias("usable"),
        F.greatest(usable - used_floor, F.lit(0.0)).alias("available"),
        F.when(usable > 0, used_floor / usable * 100.0).otherwise(F.lit(0.0)).alias("pct"),
    )


def capacity_kpis(inv: DataFrame, ev: DataFrame, cfg: DataFrame, scope: Scope = DEFAULT_SCOPE,
                  ram_unit: str = "infer") -> DataFrame:
    """Per resource: used against configured totals, with reserved, usable,
    available and utilization percent (not capped)."""
    return capacity_kpis_from(inventory_baseline(inv, scope), open_event_totals(ev), cfg, ram_unit)


def capacity_kpis_from(baseline: DataFrame, totals: DataFrame, cfg: DataFrame, ram_unit: str = "infer") -> DataFrame:
    """The KPIs from a baseline and open totals computed before."""
    return headroom(used_capacity_from(baseline, totals, ram_unit), cfg)


def band_column():
    """'danger' above 90 percent, 'warning' above 80, else 'primary' (exactly 90 is a warning)."""
    pct = F.col("pct")
    return F.when(pct > 90, F.lit("danger")).when(pct > 80, F.lit("warning")).otherwise(F.lit("primary"))


def utilization_bands(kpis: DataFrame) -> DataFrame:
    """Band and progress value (percent capped at 100) per resource."""
    return kpis.select("resource", "pct", band_column().alias("band"),
                       F.least(F.col("pct"), F.lit(100.0)).alias("progress"))


def utilization_alerts(kpis: DataFrame) -> DataFrame:
    """One alert per resource above 90 percent."""
    return kpis.filter(F.col("pct") > 90).select(
        "resource", "pct", fmt.alert_message(F.col("resource"), F.col("pct")).alias("message"))


def with_bands_and_alerts(kpis: DataFrame) -> DataFrame:
    """KPI rows with band, progress and an alert text (NULL when none)."""
    return kpis.select(
        *KPI_COLUMNS,
        band_column().alias("band"),
        F.least(F.col("pct"), F.lit(100.0)).alias("progress"),
        F.when(F.col("pct") > 90, fmt.alert_message(F.col("resource"), F.col("pct"))).alias("alert"),
    )


def kpi_report(kpis: DataFrame) -> DataFrame:
    """Card text: cores, GB or TB with separators, and the percent to one decimal."""
    r = F.col("resource")
    return kpis.select(
        "resource",
        *[fmt.resource_amount(r, F.col(c)).alias(f"{c}_text") for c in ("used", "total", "reserved", "usable", "available")],
        F.concat(fmt.percent_one_decimal(F.col("pct")), F.lit("%")).alias("pct_text"),
    )
