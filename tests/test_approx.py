"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from capspark.plans import ledger_reports as L
from capspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_servers_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ev = read_table(spark, root, "capacity_events")
    exact = {r.d: r.n for r in ev.filter(F.col("event_time") >= "2026-12-01")
             .groupBy(F.to_date("event_time").alias("d")).agg(F.countDistinct("assetuniquename").alias("n")).collect()}
    got = L.run_approx_daily_active_servers(spark, root).collect()
    assert len(got) == 31
    for r in got:
        want = exact.get(r.d, 0)
        assert abs(r.active_servers - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delta_quantiles_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ev = read_table(spark, root, "capacity_events").filter(~F.col("reconciled"))
    got = {r.resource: r for r in L.run_approx_delta_quantiles(spark, root).collect()}
    for resource, col in (("CPU", "cpu_delta"), ("RAM", "ram_delta_gb"), ("STORAGE", "storage_delta_gb")):
        values = sorted(float(r[0]) for r in ev.select(col).collect() if r[0] is not None)
        n = len(values)
        assert got[resource].n == n
        for q, x in ((0.5, got[resource].p50), (0.9, got[resource].p90), (0.99, got[resource].p99)):
            at_most = sum(1 for v in values if v <= x)
            below = sum(1 for v in values if v < x)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n
