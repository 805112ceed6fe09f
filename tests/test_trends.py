"""Trend jobs against their expected-result SQL and hand-worked RAM unit cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from capspark.operators import trends
from capspark.plans import trends as T
from tests.compare import assert_same_rows

CASES = [
    ("daily_deltas", T.run_daily_deltas, T.DAILY_DELTAS_SQL),
    ("fill_daily_gaps", T.run_fill_daily_gaps, T.FILL_DAILY_GAPS_SQL),
    ("rescale_ram_series", T.run_rescale_ram_series, T.RESCALE_RAM_SERIES_SQL),
    ("running_usage", T.run_running_usage, T.RUNNING_USAGE_SQL),
    ("capacity_trend", T.run_capacity_trend, T.CAPACITY_TREND_SQL),
    ("headroom_runway", T.run_headroom_runway, T.HEADROOM_RUNWAY_SQL),
    ("kpi_backfill_daily", T.run_kpi_backfill_daily, T.KPI_BACKFILL_DAILY_SQL),
    ("trend_kpi_gap", T.run_trend_kpi_gap, T.TREND_KPI_GAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("baseline,deltas,expected", [
    (100.0, [1024], 1.0),
    (100.0, [1000], 1000.0),
    (0.0, [5120], 5120.0),
    (0.0, [6144], 6.0),
    (1000.0, [12288], 12.0),
    (1000.0, [-8192], -8192.0),
])
def test_rescale_ram_series_cases(spark, baseline, deltas, expected):
    as_of = dt.date(2024, 1, 30)
    rows = [("RAM", as_of, Decimal(d)) for d in deltas]
    dense = spark.createDataFrame(rows, "resource string, d date, v decimal(30,4)")
    base = spark.createDataFrame([(0.0, baseline, 0.0)], "cpu double, ram_gb double, storage_gb double")
    out = trends.rescale_ram_series(dense, base).collect()
    assert sum(r.v for r in out) == pytest.approx(expected)


def test_empty_ledger_still_gives_every_day(spark):
    empty = spark.createDataFrame([], "id bigint, cpu_delta decimal(20,4), ram_delta_gb decimal(20,4), "
                                      "storage_delta_gb decimal(20,4), event_time timestamp_ntz, reconciled boolean")
    as_of = dt.date(2024, 1, 30)
    dense = trends.fill_daily_gaps(trends.daily_deltas(empty, as_of), as_of)
    rows = dense.collect()
    assert len(rows) == 93 and all(r.v == 0 for r in rows)
