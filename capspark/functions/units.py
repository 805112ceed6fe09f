"""The RAM unit guesses made by each reader of the ledger.

The ledger stores RAM in MB, but older readers guess the unit from the data.
Each guess is kept separately so that every report matches what its reader
shows; ``ram_unit="mb"`` skips the guessing and is right for any ledger written
by this library.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from capspark.schemas import DELTA, check_ram_unit

# 1 / 1024 as an exact decimal, so MB-to-GB conversion of decimals loses nothing.
INV_1024 = Decimal("0.0009765625")


def kpi_ram_converted(ram_max_raw: Column, baseline_ram_gb: Column, ram_unit: str) -> Column:
    """Whether the open RAM sum is read as MB: its largest absolute delta is above
    5120, or above ten times a positive baseline."""
    if check_ram_unit(ram_unit) == "mb":
        return F.lit(True)
    return (ram_max_raw > 5120) | ((baseline_ram_gb > 0) & (ram_max_raw > baseline_ram_gb * 10))


def trend_ram_rescaled(series_abs_max: Column, baseline_ram_gb: Column, ram_unit: str) -> Column:
    """Whether the daily RAM series is read as MB: its largest absolute daily sum is
    above ten times the baseline, or above 5120 when the baseline is not positive."""
    if check_ram_unit(ram_unit) == "mb":
        return F.lit(True)
    return F.when(baseline_ram_gb > 0, series_abs_max > baseline_ram_gb * 10).otherwise(series_abs_max > 5120)


def reconciler_ram_mb(v: Column, ram_unit: str) -> Column:
    """RAM as the reconciler reads it: NULL is 0; kept when |v| > 1024, else GB times 1024."""
    v = F.coalesce(v, F.lit(0).cast(DELTA))
    if check_ram_unit(ram_unit) == "mb":
        return v.cast(DELTA)
    return F.when(F.abs(v) > 1024, v).otherwise(v * 1024).cast(DELTA)


def listing_ram_gb(v: Column) -> Column:
    """RAM as the recent-events list shows it, exact: |v| > 2048 is MB, else GB."""
    return F.when(F.abs(v) > 2048, v * F.lit(INV_1024)).otherwise(v)
