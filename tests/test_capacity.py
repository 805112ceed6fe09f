"""Capacity jobs against their expected-result SQL, plus boundary cases on small built rows."""

from __future__ import annotations

import os

import pytest

from capspark.plans import capacity as C
from tests.compare import assert_same_rows

CASES = [
    ("inventory_scope", C.run_inventory_scope, C.INVENTORY_SCOPE_SQL),
    ("inventory_sizes_strict", C.run_inventory_sizes_strict, C.INVENTORY_SIZES_STRICT_SQL),
    ("inventory_sizes_lenient", C.run_inventory_sizes_lenient, C.INVENTORY_SIZES_LENIENT_SQL),
    ("inventory_baseline", C.run_inventory_baseline, C.INVENTORY_BASELINE_SQL),
    ("open_events", C.run_open_events, C.OPEN_EVENTS_SQL),
    ("open_event_totals", C.run_open_event_totals, C.OPEN_EVENT_TOTALS_SQL),
    ("ram_total_gb", C.run_ram_total_gb, C.RAM_TOTAL_GB_SQL),
    ("used_capacity", C.run_used_capacity, C.USED_CAPACITY_SQL),
    ("capacity_kpis", C.run_capacity_kpis, C.CAPACITY_KPIS_SQL),
    ("capacity_kpis_exact_units", C.run_capacity_kpis_exact_units, C.CAPACITY_KPIS_EXACT_UNITS_SQL),
    ("utilization_bands", C.run_utilization_bands, C.UTILIZATION_BANDS_SQL),
    ("utilization_alerts", C.run_utilization_alerts, C.UTILIZATION_ALERTS_SQL),
    ("inventory_scope_summary", C.run_inventory_scope_summary, C.INVENTORY_SCOPE_SUMMARY_SQL),
    ("inventory_duplicate_names", C.run_inventory_duplicate_names, C.INVENTORY_DUPLICATE_NAMES_SQL),
    ("inventory_size_quality", C.run_inventory_size_quality, C.INVENTORY_SIZE_QUALITY_SQL),
    ("inventory_listing", C.run_inventory_listing, C.INVENTORY_LISTING_SQL),
    ("inventory_baseline_by_location", C.run_inventory_baseline_by_location, C.INVENTORY_BASELINE_BY_LOCATION_SQL),
    ("kpi_report", C.run_kpi_report, C.KPI_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)
