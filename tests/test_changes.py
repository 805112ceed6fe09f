"""Jobs on changing capacity against their expected-result SQL, and the kept inventory history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from capspark.functions.clock import ntz
from capspark.operators import outlook
from capspark.operators.kpis import capacity_kpis
from capspark.plans import changes
from capspark.schemas import INVENTORY
from capspark.sources.store import LedgerStore
from capspark.sources.tables import read_table
from tests.compare import assert_same_rows

JOBS = [(changes.run_usage_counted_twice, changes.USAGE_COUNTED_TWICE_SQL), (changes.run_baseline_changes, changes.BASELINE_CHANGES_SQL),
        (changes.run_arrival_curve, changes.ARRIVAL_CURVE_SQL), (changes.run_pending_capacity_fit, changes.PENDING_CAPACITY_FIT_SQL),
        (changes.run_inventory_history, changes.INVENTORY_HISTORY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert assert_same_rows(job(spark, root), sql, root) > 0


def test_queue_in_small_blocks_ends_at_the_kpis(spark, sf0001, monkeypatch):
    monkeypatch.setattr(outlook, "_BLOCK", 7)
    inventory, events, config = (read_table(spark, sf0001, n) for n in ("inventory", "capacity_events", "capacity_config"))
    last = outlook.pending_capacity_fit(inventory, events, config).orderBy(F.desc("queue_position")).first()
    kpis = {r.resource: r.pct for r in capacity_kpis(inventory, events, config, ram_unit="mb").collect()}
    assert (last.cpu_pct, last.ram_pct, last.storage_pct) == (kpis["CPU"], kpis["RAM"], kpis["STORAGE"])


def test_history_gives_back_every_snapshot(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    a, b, c = (("srv", None, cores, "1", "1", "Running", "NJ Datacenter", "Server/VM") for cores in ("1", "2", None))  # made up for the test
    loads = [[a, a, b], [a, a, a, c], [a, a, a, c], [a, b], [], [c, c]]
    times = [dt.datetime(2026, 1 + n, 1) for n in range(len(loads))]
    for rows, at in zip(loads, times):
        changes.add_inventory_snapshot(store, spark.createDataFrame(rows, INVENTORY), at)
    changes.add_inventory_snapshot(store, spark.createDataFrame([a], INVENTORY), times[-1])  # it has that one
    history = changes.inventory_history(store)
    for rows, at in zip(loads, times):
        valid = history.where((F.col("valid_from") <= ntz(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ntz(at))))
        assert sorted((tuple(r) for r in valid.select(*INVENTORY.names).collect()), key=str) == sorted(rows, key=str)
    assert history.count() == 3 + 2 + 0 + 1 + 0 + 2  # rows that each load starts
    with pytest.raises(ValueError):
        changes.add_inventory_snapshot(store, spark.createDataFrame([a], INVENTORY), dt.datetime(2026, 1, 15))
