"""A ledger keeps every input once, whatever stops or runs beside its writer.  All inputs are made up."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from capspark.schemas import INVENTORY, LEDGER, MANUAL_REQUESTS, MARKS, UPLOAD_FILES
from capspark.sources.ledger import Ledger
from capspark.streaming import writer
from capspark.streaming.writer import update_once

DAY = dt.datetime(2026, 8, 1)


class Inputs:
    """Folders in which uploads and requests arrive, and a ledger of two events."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0
        old = [(i, f"old{i}", Decimal(4), Decimal(8192), Decimal(100), "CSV", DAY, True, False, None, None) for i in (1, 7)]
        spark.createDataFrame(old, LEDGER).write.parquet(str(folder / "tables/capacity_events.parquet"))
        spark.createDataFrame([], MARKS).write.parquet(str(folder / "tables/reconcile_marks.parquet"))
        for kind in ("uploads", "requests"):
            (folder / kind).mkdir()

    def arrive(self, uploads=(), requests=()):
        files = [(i, f"f{i}.csv", DAY, f"date,server,cpu,ram,storage\n2026-08-01,u{i},1,2,3\n2026-08-01,u{i},1,2,3\n") for i in uploads]
        forms = [(i, DAY, f"r{i}" if i % 5 else " ", 1.0, None, None) for i in requests]
        for kind, rows, schema in (("uploads", files, UPLOAD_FILES), ("requests", forms, MANUAL_REQUESTS)):
            self.n += 1
            self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(self.folder / kind / f"part{self.n}"))

    def update(self, then=None, **settings):
        streams = {kind: self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(self.folder / kind))
                   for kind, schema in (("uploads", UPLOAD_FILES), ("requests", MANUAL_REQUESTS))}
        ledger = Ledger(self.spark, str(self.folder / "ledger"), str(self.folder / "tables"))
        return update_once(ledger, lambda: self.spark.createDataFrame([], INVENTORY), then=then, **streams, **settings)

    def holds(self, uploads, requests):
        ledger = Ledger(self.spark, str(self.folder / "ledger"), str(self.folder / "tables"))
        rows = ledger.current().collect()
        names = sorted(["old1", "old7", *(f"u{i}" for i in uploads for _ in "12"), *(f"r{i}" for i in requests if i % 5)])
        ids = sorted(r.id for r in rows)
        return sorted(r.assetuniquename for r in rows) == names and ids[:2] == [1, 7] and ids[2:] == list(range(8, 6 + len(names)))


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, tmp_path)


def test_each_input_is_added_once(inputs):
    inputs.arrive([1, 2], [1, 5])
    ledger = inputs.update()
    assert inputs.holds([1, 2], [1, 5])
    assert {r.request_id: r.reject_reason for r in ledger.read("requests").collect()} == {1: None, 5: "server_required"}
    assert {(r.upload_id, r.accepted, r.imported_rows) for r in ledger.read("uploads").collect()} == {(1, True, 2), (2, True, 2)}
    inputs.arrive([2, 3], [1, 2])  # some are delivered again
    inputs.update()
    assert inputs.holds([1, 2, 3], [1, 2, 5])
    inputs.update()
    assert inputs.holds([1, 2, 3], [1, 2, 5])


@pytest.mark.parametrize("place", ["before rows", "before publishing", "after publishing"])
def test_a_stop_loses_and_repeats_nothing(inputs, monkeypatch, place):
    def stop(*_):
        raise RuntimeError("stopped")

    inputs.arrive([1], [1])
    if place == "after publishing":
        publish = Ledger.publish
        monkeypatch.setattr(Ledger, "publish", lambda self, state: publish(self, state) and stop())
    elif place == "before rows":
        monkeypatch.setattr(writer.ingest, "submit_manual_events", stop)
    with pytest.raises(Exception, match="stopped"):
        inputs.update(then=stop if place == "before publishing" else None)
    assert inputs.holds([1], [1]) == (place == "after publishing")
    monkeypatch.undo()
    inputs.arrive([2], [2])
    inputs.update()
    assert inputs.holds([1, 2], [1, 2])


def test_runs_at_once_take_turns(inputs):
    inputs.arrive([1, 2], [1, 2])
    failed = []

    def run():
        try:
            inputs.update()
        except Exception as error:
            failed.append(str(getattr(error, 'java_exception', error)))
    runs = [threading.Thread(target=run) for _ in range(3)]
    for r in runs:
        r.start()
    for r in runs:
        r.join(120)
    assert not failed and inputs.holds([1, 2], [1, 2])


def test_only_the_first_of_two_attempts_counts(inputs):
    ledger = inputs.update()
    mine, other = (ledger.extended(99, ledger.new_folder(99)) for _ in "12")
    assert mine.publish(mine.state) and not other.publish(other.state)
    assert ledger.latest().state == mine.state


def test_a_compacted_ledger_holds_the_same(inputs, monkeypatch):
    def mark(ledger, folder):
        marked = ledger.events().where("assetuniquename in ('old7', 'u1')").select("id", F.lit(DAY).cast("timestamp_ntz").alias("reconciled_at"), F.lit("AUTO").alias("reconciled_by"))
        marked.write.parquet(f"{folder}/marks")

    inputs.arrive([1], [1])
    before = inputs.update(then=mark)
    monkeypatch.setattr(writer, "COMPACT_EVERY", 1)
    after = inputs.update()
    assert len(after.state.folders) == 1 and not after.state.based
    assert sorted(after.current().collect()) == sorted(before.current().collect()) == sorted(after.events().select(before.current().columns).collect())
    assert {r.assetuniquename for r in after.events().where("not reconciled").collect()} == {"old1", "r1"}
    inputs.arrive([1, 2], [])
    inputs.update()
    assert inputs.holds([1, 2], [1])


def test_a_run_that_need_not_wait_is_skipped(inputs):
    skipped = []
    inputs.update(then=lambda *_: skipped.append(inputs.update(wait=False)))
    assert skipped == [None]
