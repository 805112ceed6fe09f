"""The ledger update against the jobs that it puts together, run one after another."""

from __future__ import annotations

import os

import pytest

from capspark.operators import ingest
from capspark.operators.ledger import ledger_current_state
from capspark.plans.updates import run_auto_reconcile, run_update_ledger, update_ledger
from capspark.schemas import LEDGER_COLUMNS
from capspark.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_equals_its_steps(spark, data_dir, tmp_path, folder):
    root, t = os.path.join(data_dir, folder), Tables(spark, os.path.join(data_dir, folder))
    after = run_update_ledger(spark, root, store_folder=str(tmp_path / "ledger"))
    assert after.columns == LEDGER_COLUMNS
    rows = sorted(map(str, after.collect()))
    matched = {r.id: r.reconciled_at for r in run_auto_reconcile(spark, root).collect()}
    old = {r.id: r for r in ledger_current_state(t.ledger, t.marks).collect()}
    kept = {r.id: r for r in after.collect() if r.id in old}
    assert kept.keys() == old.keys() and matched
    for i, row in old.items():
        new = row.asDict() | ({"reconciled": True, "pending_inventory": False, "reconciled_at": matched[i], "reconciled_by": "AUTO"} if i in matched else {})
        assert kept[i].asDict() == new
    content = [c for c in LEDGER_COLUMNS if c != "id"]
    added = after.where(after.id > max(old)).select(content)
    expected = ingest.import_csv_rows(t.upload_files, t.inventory, 1).select(content).union(ingest.submit_manual_events(t.manual_requests, t.inventory, 1).select(content))
    assert sorted(map(str, added.collect())) == sorted(map(str, expected.collect())) and len(rows) == len({r.id for r in after.collect()})
    again = update_ledger(spark, root, str(tmp_path / "ledger"))
    assert sorted(map(str, again.current().collect())) == rows
    dashboard = os.path.join(again.root, again.state.folders[-1], "dashboard")
    assert {spark.read.parquet(os.path.join(dashboard, name)).count() > 0 for name in ("kpis", "trend", "recent_events", "inventory_listing")} == {True}
