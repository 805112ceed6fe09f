"""Table schemas, scope defaults and matching thresholds shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import types as T

DELTA = T.DecimalType(20, 4)
SUM_DELTA = T.DecimalType(30, 4)

INVENTORY = T.StructType([
    T.StructField("assetuniquename", T.StringType()),
    T.StructField("assetipaddress", T.StringType()),
    T.StructField("servercores", T.StringType()),
    T.StructField("servermemory", T.StringType()),
    T.StructField("totaldisk", T.StringType()),
    T.StructField("assetstatus", T.StringType()),
    T.StructField("assetlocation", T.StringType()),
    T.StructField("assettype", T.StringType()),
])

LEGACY_LEDGER = T.StructType([
    T.StructField("assetuniquename", T.StringType()),
    T.StructField("cpu_delta", DELTA),
    T.StructField("ram_delta_gb", DELTA),
    T.StructField("storage_delta_gb", DELTA),
    T.StructField("source", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

LEDGER = T.StructType(
    [T.StructField("id", T.LongType())]
    + LEGACY_LEDGER.fields
    + [
        T.StructField("pending_inventory", T.BooleanType()),
        T.StructField("reconciled", T.BooleanType()),
        T.StructField("reconciled_at", T.TimestampNTZType()),
        T.StructField("reconciled_by", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

MARKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reconciled_at", T.TimestampNTZType()),
    T.StructField("reconciled_by", T.StringType()),
])

UPLOAD_FILES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

MANUAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("server", T.StringType()),
    T.StructField("cpu", T.DoubleType()),
    T.StructField("ram", T.DoubleType()),
    T.StructField("storage", T.DoubleType()),
])

CAPACITY_CONFIG = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("reserved_fraction", T.DoubleType()),
])

LOCATION_CAPACITY = T.StructType([
    T.StructField("assetlocation", T.StringType()),
    *(T.StructField(name, T.DoubleType()) for name in ("cpu_total", "ram_total_gb", "storage_total_tb", "reserved_fraction")),
])

TABLE_SCHEMAS = {
    "inventory": INVENTORY,
    "capacity_events": LEDGER,
    "legacy_capacity_events": LEGACY_LEDGER,
    "reconcile_marks": MARKS,
    "upload_files": UPLOAD_FILES,
    "manual_requests": MANUAL_REQUESTS,
    "capacity_config": CAPACITY_CONFIG,
    "baseline_inventory": INVENTORY,
    "location_capacity": LOCATION_CAPACITY,
}

# Resources in report order, with the ledger column that carries each one.
RESOURCES = ("CPU", "RAM", "STORAGE")
DELTA_COLUMN = {"CPU": "cpu_delta", "RAM": "ram_delta_gb", "STORAGE": "storage_delta_gb"}


@dataclass(frozen=True)
class Scope:
    """Which inventory rows count towards capacity; compared exactly."""

    statuses: tuple[str, ...] = ("Running", "Running/Not in Production")
    location: str = "NJ Datacenter"
    asset_type: str = "Server/VM"


DEFAULT_SCOPE = Scope()


@dataclass(frozen=True)
class Thresholds:
    """Reconciliation tolerances: absolute per resource and one relative fraction."""

    cpu_abs: Decimal = Decimal("1")
    ram_mb_abs: Decimal = Decimal("512")
    storage_gb_abs: Decimal = Decimal("5")
    pct_tolerance: Decimal = Decimal("0.20")

    @classmethod
    def of(cls, overrides: dict | None = None) -> "Thresholds":
        """Defaults with each given key replaced on its own."""
        if not overrides:
            return cls()
        unknown = set(overrides) - {"cpu_abs", "ram_mb_abs", "storage_gb_abs", "pct_tolerance"}
        if unknown:
            raise ValueError(f"unknown thresholds: {sorted(unknown)}")
        return replace(cls(), **{k: Decimal(str(v)) for k, v in overrides.items()})


DEFAULT_THRESHOLDS = Thresholds()

# Default clock for reports and writers; callers pass their own.
DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_BASELINE_AT = dt.datetime(2026, 7, 1)
TREND_DAYS = 30
RECENT_LIMIT = 200
RAM_UNITS = ("infer", "mb")


def check_ram_unit(ram_unit: str) -> str:
    if ram_unit not in RAM_UNITS:
        raise ValueError(f"ram_unit must be one of {RAM_UNITS}, got {ram_unit!r}")
    return ram_unit


def check_resource(resource: str) -> str:
    if resource not in RESOURCES:
        raise ValueError(f"unknown resource {resource!r}; expected one of {RESOURCES}")
    return resource
