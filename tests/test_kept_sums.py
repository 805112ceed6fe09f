"""KPIs kept from changes equal those computed from the whole tables, after every batch."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from capspark.operators.kpis import capacity_kpis, with_bands_and_alerts
from capspark.operators.ledger import apply_marks
from capspark.operators.trends import capacity_trend_from
from capspark.schemas import CAPACITY_CONFIG, INVENTORY, LEDGER, MARKS
from capspark.sources.store import LedgerStore
from capspark.sources.tables import read_table
from capspark.streaming import jobs

AS_OF = dt.date(2026, 12, 31)
SCHEMAS = {"events": LEDGER, "marks": MARKS, "inventory": INVENTORY}


def _event(number, ram, day=dt.datetime(2026, 12, 30, 5), reconciled=False):
    return number, "srv", Decimal(1), None if ram is None else Decimal(ram), Decimal(7), "CSV", day, True, reconciled, None, None


def _mark(number, hour=1):
    return number, dt.datetime(2027, 1, 1, hour), "AUTO"


def _server(cores, status="Running"):
    return "srv", None, cores, "2048", "100", status, "NJ Datacenter", "Server/VM"


# Made-up rows, by batch.
BATCHES = [
    {"events": [_event(1, 9000), _event(2, -300), _event(3, None, None), _event(4, 70000, reconciled=True)], "inventory": [_server("8"), _server(" ")], "marks": [_mark(6)]},
    {"marks": [_mark(1), _mark(1, 2), _mark(4), _mark(99)]},  # the largest open delta goes
    {"events": [_event(5, 6000), _event(5, 6000), _event(6, 80000)], "inventory": [_server("16"), _server("x", "Retired")]},  # event 6 was marked before
    {"marks": [_mark(1, 0), _mark(5), _mark(2), _mark(3)]},  # nothing stays open
]


@pytest.mark.parametrize("stores", [1, 4])
def test_every_batch_equals_a_recomputation(spark, tmp_path, monkeypatch, stores):
    """Also when the checkpoint began with four stores for each task of the join."""
    config = spark.createDataFrame([("CPU", 100.0, 0.1), ("RAM", 20.0, 0.0)], CAPACITY_CONFIG)
    store, seen = LedgerStore(spark, str(tmp_path / "store")), {name: [] for name in SCHEMAS}
    for name in SCHEMAS:
        (tmp_path / name).mkdir()

    def run():
        streams = (spark.readStream.schema(s).option("recursiveFileLookup", "true").parquet(str(tmp_path / n)) for n, s in SCHEMAS.items())
        query = jobs.stream_kpi_refresh(*streams, store, lambda: config, str(tmp_path / "checkpoint"), {"availableNow": True}, lambda: AS_OF)
        query.awaitTermination()
        kept = [state for progress in query.recentProgress for state in progress.stateOperators]
        assert sum(state.numRowsUpdated for state in kept) > 0 and all(state.numRowsTotal <= 0 for state in kept)  # changed, not counted

    def newest(kind):
        last = max(store.batches(kind), key=lambda name: int(name.rsplit("-", 1)[1]))
        return spark.read.parquet(store.batch_path(kind, last))

    keep_state = jobs._keep_state_on_disk

    def keep_state_in_four(session):
        keep_state(session)
        session.conf.set("spark.sql.streaming.join.stateFormatVersion", "2")

    for number, batch in enumerate(BATCHES):
        monkeypatch.setattr(jobs, "_keep_state_on_disk", keep_state_in_four if stores == 4 and number == 0 else keep_state)
        for name, rows in batch.items():
            seen[name] += rows
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(str(tmp_path / name), str(number)))
        run()
        events, marks, inventory = (spark.createDataFrame(seen[n], s) for n, s in SCHEMAS.items())
        current = apply_marks(events, marks)
        assert sorted(newest("kpi_snapshots").drop("refreshed_at").collect()) == sorted(with_bands_and_alerts(capacity_kpis(inventory, current, config)).collect())
        assert sorted(newest("trend_snapshots").collect(), key=str) == sorted(capacity_trend_from(inventory, current, config, AS_OF).collect(), key=str)
    assert len({path.name for path in (tmp_path / "checkpoint" / "state").glob("*/0/*-key*")}) == (4 if stores == 4 else 0)


def test_a_batch_done_again_counts_once(spark, sf0001, tmp_path):
    store, checkpoint = LedgerStore(spark, str(tmp_path / "store")), tmp_path / "checkpoint"
    tables = {name: read_table(spark, sf0001, name) for name in ("capacity_events", "reconcile_marks", "inventory", "capacity_config")}
    for name in ("capacity_events", "reconcile_marks", "inventory"):
        tables[name].repartition(2).write.parquet(str(tmp_path / name))

    def run(config):
        streams = (spark.readStream.schema(tables[n].schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / n)) for n in ("capacity_events", "reconcile_marks", "inventory"))
        query = jobs.stream_kpi_refresh(*streams, store, config, str(checkpoint), {"availableNow": True}, lambda: AS_OF)
        query.awaitTermination()

    def stopped():
        if len(store.batches("kpi_sums")) == 2:  # after the second batch's sums were written, before its snapshots
            raise InterruptedError("stopped for the test")
        return tables["capacity_config"]

    try:
        run(stopped)
        raise AssertionError("the run should have stopped")
    except Exception as error:
        assert "stopped for the test" in str(error)
    run(lambda: tables["capacity_config"])
    last = max(store.batches("kpi_snapshots"), key=lambda name: int(name.rsplit("-", 1)[1]))
    got = spark.read.parquet(store.batch_path("kpi_snapshots", last)).drop("refreshed_at")
    current = apply_marks(tables["capacity_events"], tables["reconcile_marks"])
    assert sorted(got.collect()) == sorted(with_bands_and_alerts(capacity_kpis(tables["inventory"], current, tables["capacity_config"])).collect())
