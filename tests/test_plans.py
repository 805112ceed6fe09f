"""Physical plans: filters reach the scan, top-k stays top-k, and no Python runs in any job."""

from __future__ import annotations

import pytest

from capspark.plans import capacity as C
from capspark.plans import ingestion as I
from capspark.plans import ledger_reports as L
from capspark.plans import reconciliation as R
from capspark.plans import trends as T


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_open_filter_is_pushed_to_parquet(spark, sf001, capsys):
    plan = _plan(C.run_open_event_totals(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(reconciled), Not(EqualTo(reconciled,true))]" in plan
    assert "ram_delta_gb" in plan and "assetuniquename" not in plan


def test_scope_filter_is_pushed_to_parquet(spark, sf001, capsys):
    plan = _plan(C.run_inventory_baseline(spark, sf001), capsys)
    assert "In(assetstatus, [Running,Running/Not in Production])" in plan
    assert "EqualTo(assetlocation,NJ Datacenter)" in plan


def test_day_range_becomes_timestamp_bounds(spark, sf001, capsys):
    plan = _plan(L.run_events_in_range(spark, sf001), capsys)
    assert "GreaterThanOrEqual(event_time,2026-12-01T00:00)" in plan
    assert "LessThan(event_time,2027-01-01T00:00)" in plan


def test_recent_events_is_a_top_k(spark, sf001, capsys):
    assert "TakeOrderedAndProject" in _plan(L.run_recent_events(spark, sf001), capsys)


def test_kpis_scan_each_table_once(spark, sf001, capsys):
    plan = _plan(C.run_capacity_kpis(spark, sf001), capsys)
    assert plan.count("capacity_events.parquet]") == 1
    assert plan.count("inventory.parquet]") == 1


@pytest.mark.parametrize("job", [C.run_capacity_kpis, T.run_capacity_trend, R.run_reconcile_matches,
                                 I.run_read_event_uploads, L.run_server_open_totals, T.run_kpi_backfill_daily])
def test_no_python_in_plans(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    from capspark.plans import trends as T2
    before = sorted(T2.run_capacity_trend(spark, sf001).collect())
    recent = sorted(L.run_recent_events(spark, sf001).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(T2.run_capacity_trend(spark, sf001).collect()) == before
        assert sorted(L.run_recent_events(spark, sf001).collect()) == recent
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
