"""Reconciliation and form-request jobs against expected-result SQL, and hand-worked matching cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from capspark.operators import reconcile
from capspark.plans import ingestion as I
from capspark.plans import reconciliation as R
from capspark.plans import updates as U
from capspark.schemas import INVENTORY, LEDGER
from tests.compare import assert_same_rows

CASES = [
    ("lookup_inventory", R.run_lookup_inventory, R.LOOKUP_INVENTORY_SQL),
    ("event_sizes_mb", R.run_event_sizes_mb, R.EVENT_SIZES_MB_SQL),
    ("reconcile_matches", R.run_reconcile_matches, R.RECONCILE_MATCHES_SQL),
    ("reconcile_match_report", R.run_reconcile_match_report, R.RECONCILE_MATCH_REPORT_SQL),
    ("reconcile_threshold_sweep", R.run_reconcile_threshold_sweep, R.RECONCILE_THRESHOLD_SWEEP_SQL),
    ("reconcile_dry_run", R.run_reconcile_dry_run, R.RECONCILE_DRY_RUN_SQL),
    ("auto_reconcile", U.run_auto_reconcile, R.AUTO_RECONCILE_SQL),
    ("capacity_kpis_after_reconcile", R.run_capacity_kpis_after_reconcile, R.CAPACITY_KPIS_AFTER_RECONCILE_SQL),
    ("server_name_suggestions", R.run_server_name_suggestions, R.SERVER_NAME_SUGGESTIONS_SQL),
    ("inventory_drift", R.run_inventory_drift, R.INVENTORY_DRIFT_SQL),
    ("validate_manual_events", I.run_validate_manual_events, I.VALIDATE_MANUAL_EVENTS_SQL),
    ("to_ledger_units", I.run_to_ledger_units, I.TO_LEDGER_UNITS_SQL),
    ("flag_pending_inventory", I.run_flag_pending_inventory, I.FLAG_PENDING_INVENTORY_SQL),
    ("submit_manual_events", U.run_submit_manual_events, I.SUBMIT_MANUAL_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)


def _inv(rows):
    """Made-up in-scope inventory rows for the test."""
    return [(n, "10.0.0.1", c, m, d, "Running", "NJ Datacenter", "Server/VM") for n, c, m, d in rows]


def _ev(i, name, cpu, ram, disk):
    """A made-up pending ledger row for the test."""
    t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
    return (i, name, cpu, ram, disk, "MANUAL", t, True, False, None, None)


D = Decimal

MATCH_CASES = [
    (("a", "10", "10240", "100"), (D(12), D(12288), D(120)), True, "infer"),
    (("a", "10", "10240", "100"), (D(13), D(10240), D(100)), False, "infer"),
    (("a", "2", "2048", "10"), (D(3), D(2560), D(15)), True, "infer"),
    (("a", "2", "2048", "10"), (D(2), D(2561), D(10)), False, "infer"),
    (("a", "2", "1024", "10"), (D(2), D(1024), D(10)), False, "infer"),
    (("a", "2", "1024", "10"), (D(2), D(1024), D(10)), True, "mb"),
    (("a", "abc", "", None), (D(1), D(0), D(5)), True, "infer"),
    (("a", "4", "8192", "100"), (D(-4), D(-8192), D(-100)), False, "infer"),
]


@pytest.mark.parametrize("inv_row,deltas,expected,unit", MATCH_CASES)
def test_match_boundaries(spark, inv_row, deltas, expected, unit):
    inv = spark.createDataFrame(_inv([inv_row]), INVENTORY)
    ev = spark.createDataFrame([_ev(1, "a", *deltas)], LEDGER)
    got = reconcile.reconcile_matches(reconcile.candidates(ev), inv, ram_unit=unit).count()
    assert got == (1 if expected else 0)


def test_duplicate_names_and_absent_servers(spark):
    inv = spark.createDataFrame(_inv([("b", "4", "8192", "100"), ("b", "64", "1", "1")]), INVENTORY)
    ev = spark.createDataFrame([_ev(1, "b", D(4), D(8192), D(100)), _ev(2, "b", D(4), D(8192), D(100)),
                                _ev(3, "gone", D(4), D(8192), D(100))], LEDGER)
    matched = sorted(r.id for r in reconcile.reconcile_matches(reconcile.candidates(ev), inv).collect())
    assert matched == [1, 2]


def test_possible_matches_parse_sizes_before_rows_are_repeated(spark, capsys):
    # Made-up rows for the test: null and absent names, a repeated id, repeated inventory rows, blank and malformed sizes.
    inv = spark.createDataFrame(_inv([("a", " 4", "8192", "100"), ("a", "4", "8192", "100"), ("a", "x", "", None), (None, "4", "8192", "100")]), INVENTORY)
    full, empty = (D(4), D(8192), D(100)), (None, None, None)
    ev = spark.createDataFrame([_ev(1, "a", *full), _ev(1, "a", *full), _ev(2, "a", *empty), _ev(3, None, *full), _ev(4, "gone", *full)], LEDGER)
    found = reconcile.possible_matches(ev, inv)
    assert sorted(row.id for row in found.collect()) == [1, 1, 1, 1, 2]
    capsys.readouterr()
    found.explain()
    after, before = capsys.readouterr().out.split("Generate explode", 1)
    assert "RLIKE" in before and "RLIKE" not in after


def test_wider_tolerance_never_loses_a_match(spark, sf001):
    counts = [r.matched_count for r in R.run_reconcile_threshold_sweep(spark, sf001).orderBy("pct_tolerance").collect()]
    assert counts == sorted(counts)
    assert counts[4] == R.run_reconcile_matches(spark, sf001).count()


def test_resubmitting_requests_adds_nothing(spark, sf001, tmp_path):
    from capspark.sources.ledger import Ledger
    folder = str(tmp_path / "ledger")
    assert U.run_submit_manual_events(spark, sf001, folder).count() > 0
    first = Ledger(spark, folder, sf001)
    assert U.run_submit_manual_events(spark, sf001, folder).count() == 0
    again = Ledger(spark, folder, sf001)
    for rows in (first, again):
        assert rows.read("requests").where("reject_reason is not null").count() == first.read("requests").where("reject_reason is not null").count() > 0
    assert again.events().count() == first.events().count()
