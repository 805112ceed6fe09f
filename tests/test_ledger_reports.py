"""Ledger listings, audits and review reports against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from capspark.plans import ledger_reports as L
from tests.compare import assert_same_rows

CASES = [
    ("events_in_range", L.run_events_in_range, L.EVENTS_IN_RANGE_SQL),
    ("resource_deltas", L.run_resource_deltas, L.RESOURCE_DELTAS_SQL),
    ("pending_queue", L.run_pending_queue, L.PENDING_QUEUE_SQL),
    ("recent_events", L.run_recent_events, L.RECENT_EVENTS_SQL),
    ("recent_events_report", L.run_recent_events_report, L.RECENT_EVENTS_REPORT_SQL),
    ("ledger_current_state", L.run_ledger_current_state, L.LEDGER_CURRENT_STATE_SQL),
    ("event_key_violations", L.run_event_key_violations, L.EVENT_KEY_VIOLATIONS_SQL),
    ("ledger_integrity_checks", L.run_ledger_integrity_checks, L.LEDGER_INTEGRITY_CHECKS_SQL),
    ("reconcile_marks_audit", L.run_reconcile_marks_audit, L.RECONCILE_MARKS_AUDIT_SQL),
    ("duplicate_event_groups", L.run_duplicate_event_groups, L.DUPLICATE_EVENT_GROUPS_SQL),
    ("ram_unit_disagreements", L.run_ram_unit_disagreements, L.RAM_UNIT_DISAGREEMENTS_SQL),
    ("server_open_totals", L.run_server_open_totals, L.SERVER_OPEN_TOTALS_SQL),
    ("pending_orphans", L.run_pending_orphans, L.PENDING_ORPHANS_SQL),
    ("top_growth_servers", L.run_top_growth_servers, L.TOP_GROWTH_SERVERS_SQL),
    ("open_deltas_by_source", L.run_open_deltas_by_source, L.OPEN_DELTAS_BY_SOURCE_SQL),
    ("pending_age_report", L.run_pending_age_report, L.PENDING_AGE_REPORT_SQL),
    ("reconcile_history_daily", L.run_reconcile_history_daily, L.RECONCILE_HISTORY_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)


def test_broken_ledger_is_refused(spark, sf001):
    from capspark.operators.audits import LedgerIntegrityError, validated_ledger
    from capspark.schemas import LEDGER
    assert validated_ledger(L.read_validated_ledger(spark, sf001)) is not None
    # Made-up ledger rows for the test: a repeated id, a NULL id and a NULL flag.
    rows = [(1, "a", None, None, None, "CSV", None, False, False, None, None),
            (1, "b", None, None, None, "CSV", None, False, False, None, None),
            (None, "c", None, None, None, "CSV", None, False, None, None, None)]
    bad = spark.createDataFrame(rows, LEDGER)
    with pytest.raises(LedgerIntegrityError) as err:
        validated_ledger(bad)
    assert "id_unique" in str(err.value) and "id_not_null" in str(err.value) and "flags_not_null" in str(err.value)


@pytest.mark.parametrize("resource,measure", [("RAM", "ram_sum_raw"), ("STORAGE", "storage_sum")])
def test_top_growth_for_other_resources(spark, sf001, resource, measure):
    sql = (f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, assetuniquename ASC NULLS LAST) AS INTEGER) "
           f"AS rank, assetuniquename, open_events, cpu_sum, ram_sum_raw, storage_sum "
           f"FROM ({L.SERVER_OPEN_TOTALS_SQL}) ORDER BY {measure} DESC, assetuniquename ASC NULLS LAST LIMIT 5")
    assert_same_rows(L.run_top_growth_servers(spark, sf001, resource, 5), sql, sf001) == 5


def test_unknown_resource_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        L.run_top_growth_servers(spark, sf001, "GPU")
    with pytest.raises(ValueError):
        L.run_resource_deltas(spark, sf001, ["CPU", "DISK"])
