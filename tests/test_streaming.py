"""Streams equal the batch jobs over any batch split, and a restart appends nothing twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from capspark.operators import ingest, reconcile
from capspark.plans import streams
from capspark.schemas import INVENTORY, LEDGER, LEDGER_COLUMNS, MANUAL_REQUESTS, UPLOAD_FILES
from capspark.sources.ledger import Ledger
from capspark.sources.store import LedgerStore
from capspark.sources.tables import read_table
from capspark.streaming import jobs

ONCE = {"availableNow": True}
CONTENT = [c for c in LEDGER_COLUMNS if c != "id"]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_ingest_equals_batch_and_restarts_cleanly(spark, sf001, tmp_path):
    files = read_table(spark, sf001, "upload_files")
    inv = read_table(spark, sf001, "inventory")
    landing = str(tmp_path / "landing")
    tagged = files.withColumn("_k", F.col("upload_id"))
    for i in range(3):
        tagged.filter(F.col("_k") % 3 == i).drop("_k").coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
    ledger = Ledger(spark, str(tmp_path / "ledger"), sf001)

    def start():
        stream = spark.readStream.schema(UPLOAD_FILES).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        return jobs.stream_event_ingest(stream, ledger, lambda: inv, ONCE)

    _run(start())
    appended = ledger.latest().read("events")
    batch = ingest.import_csv_rows(files, inv, 1).select(*LEDGER_COLUMNS)
    assert appended.select(*CONTENT).exceptAll(batch.select(*CONTENT)).count() == 0
    assert batch.select(*CONTENT).exceptAll(appended.select(*CONTENT)).count() == 0
    first_new = read_table(spark, sf001, "capacity_events").agg(F.max("id")).first()[0] + 1
    ids = [r.id for r in appended.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) == first_new
    assert ledger.latest().read("uploads").count() == files.count()
    _run(start())
    assert ledger.latest().read("events").count() == len(ids)


def test_stream_manual_events_equals_batch(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "manual_requests")
    inv = read_table(spark, sf001, "inventory")
    landing = str(tmp_path / "landing")
    requests.coalesce(1).write.parquet(os.path.join(landing, "all"))
    ledger = Ledger(spark, str(tmp_path / "ledger"), sf001)
    stream = spark.readStream.schema(MANUAL_REQUESTS).option("recursiveFileLookup", "true").parquet(landing)
    _run(jobs.stream_manual_events(stream, ledger, lambda: inv, ONCE))
    first_id = read_table(spark, sf001, "capacity_events").agg(F.max("id")).first()[0] + 1
    batch = ingest.submit_manual_events(requests, inv, first_id)
    got = ledger.latest().read("events").select(*batch.columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_reconcile_marks_a_server_that_arrives_later(spark, tmp_path):
    # Made-up ledger and inventory rows for the test.
    ledger_path = str(tmp_path / "ledger.parquet")
    spark.createDataFrame([(1, "late-01", 4, 8192, 100, "CSV", dt.datetime(2026, 1, 1), True, False, None, None),
                           (2, "never", 4, 8192, 100, "CSV", dt.datetime(2026, 1, 1), True, False, None, None)],
                          "id bigint, assetuniquename string, cpu_delta int, ram_delta_gb int, storage_delta_gb int, "
                          "source string, event_time timestamp_ntz, pending_inventory boolean, reconciled boolean, "
                          "reconciled_at timestamp_ntz, reconciled_by string") \
        .select([F.col(f.name).cast(f.dataType) for f in LEDGER.fields]).write.parquet(ledger_path)
    landing = str(tmp_path / "inventory")
    def row(n):
        return (n, None, "4", "8192", "100", "Running", "NJ Datacenter", "Server/VM")
    spark.createDataFrame([row("other")], INVENTORY).write.parquet(os.path.join(landing, "a"))
    store = LedgerStore(spark, str(tmp_path / "store"), base_ledger=ledger_path)
    checkpoint = str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(INVENTORY).option("recursiveFileLookup", "true").parquet(landing)
        events = spark.readStream.schema(LEDGER).parquet(ledger_path)
        _run(jobs.stream_reconcile(events, stream, store, checkpoint, ONCE, now=lambda: dt.datetime(2027, 1, 1)))

    run()
    assert store.marks().count() == 0
    spark.createDataFrame([row("late-01")], INVENTORY).write.parquet(os.path.join(landing, "b"))
    run()
    marked = [r.id for r in store.marks().collect()]
    assert marked == [1]
    run()
    assert store.marks().count() == 1
    state = {r.id: r.reconciled for r in store.current_ledger().collect()}
    assert state == {1: True, 2: False}


def test_stream_reconcile_compares_with_the_row_that_counts_so_far(spark, tmp_path):
    """Every batch marks what a comparison of all pending events with all inventory seen would mark."""
    # Made-up ledger and inventory rows for the test; "busy" is in most of them.
    columns = "id bigint, assetuniquename string, cpu_delta int, event_time timestamp_ntz, pending_inventory boolean, reconciled boolean"

    def events(first, *rows):
        typed = spark.createDataFrame([(first + i, name, cores, None, pending, False) for i, (name, cores, pending) in enumerate(rows)], columns)
        return typed.select(*(F.col(f.name).cast(f.dataType) if f.name in typed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER.fields))

    def assets(*rows):
        return spark.createDataFrame([(name, ip, cores, " 0", None, "Running", None, None) for name, ip, cores in rows], INVENTORY)

    steps = [
        (events(1, *[("busy", i % 40, True) for i in range(200)], ("two", 10, True), ("two", 30, True), (None, 1, True), ("busy", 8, False)), assets(("two", "9", "30"), (None, "1", "1"))),
        (events(300, ("two", 30, True), ("late", 5, True)), assets(("two", "5", "10"), ("two", None, "30"), ("busy", "1", "8"), ("busy", "1", "8"))),
        (events(400, ("two", 30, True), ("two", 10, True), ("busy", 8, True)), assets(("late", None, "x"), ("busy", "0", "20"))),
        (events(500, ("busy", 8, True), ("busy", 20, True)), assets(("late", "0", "5"))),
    ]
    ledger, inventory = str(tmp_path / "ledger"), str(tmp_path / "inventory")
    store = LedgerStore(spark, str(tmp_path / "store"))
    wanted = set()
    for i, (more, arrived) in enumerate(steps):
        more.write.parquet(os.path.join(ledger, str(i)))
        arrived.write.parquet(os.path.join(inventory, str(i)))
        whole = [spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path) for schema, path in ((LEDGER, ledger), (INVENTORY, inventory))]
        marked = spark.createDataFrame([(n,) for n in wanted], "id bigint")
        new = {row.id for row in reconcile.auto_reconcile_marks(whole[0], marked, whole[1]).collect()}
        assert new
        wanted |= new
        both = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path) for schema, path in ((LEDGER, ledger), (INVENTORY, inventory))]
        _run(jobs.stream_reconcile(*both, store, str(tmp_path / "checkpoint"), ONCE))
        assert sorted(row.id for row in store.marks().collect()) == sorted(wanted)


def test_stream_reconcile_equals_the_batch_job(spark, sf001, tmp_path):
    marks = streams.run_stream_reconcile(spark, sf001).select("id", "assetuniquename", "reconciled_by")
    tables = [read_table(spark, sf001, name) for name in ("capacity_events", "reconcile_marks", "inventory")]
    batch = reconcile.auto_reconcile_marks(*tables).select(marks.columns)
    assert marks.count() == batch.count() > 0
    assert marks.exceptAll(batch).count() == 0


def test_stream_reconcile_drops_repeated_events_in_one_place(spark, sf0001, monkeypatch, capsys):
    """The inventory that a batch needs is found by server name alone, without first sorting out repeated events."""
    plans = []

    def marks(possible, seen, theirs, *rest):
        capsys.readouterr()
        theirs.explain()
        plans.append(capsys.readouterr().out)
        return reconcile.auto_reconcile_marks(possible, seen, theirs, *rest)

    monkeypatch.setattr(jobs, "auto_reconcile_marks", marks)
    found = streams.run_stream_reconcile(spark, sf0001)
    assert found.count() == found.select("id").distinct().count() > 0
    assert plans and all("LeftSemi" in plan and "first(" not in plan for plan in plans)


def test_timer_retries_without_new_files(spark, tmp_path):
    # Made-up ledger and inventory rows for the test.
    ledger_path = str(tmp_path / "ledger.parquet")
    spark.createDataFrame([(1, "srv-a", 4, 8192, 100, "CSV", dt.datetime(2026, 1, 1), True, False, None, None)],
                          "id bigint, assetuniquename string, cpu_delta int, ram_delta_gb int, storage_delta_gb int, "
                          "source string, event_time timestamp_ntz, pending_inventory boolean, reconciled boolean, "
                          "reconciled_at timestamp_ntz, reconciled_by string") \
        .select([F.col(f.name).cast(f.dataType) for f in LEDGER.fields]).write.parquet(ledger_path)
    store = LedgerStore(spark, str(tmp_path / "store"), base_ledger=ledger_path)
    store.append("inventory_seen", "seed", spark.createDataFrame(
        [("srv-a", None, "4", "8192", "100", "Running", "NJ Datacenter", "Server/VM")], INVENTORY))
    query = jobs.reconcile_every(spark, store, str(tmp_path / "ckpt"), interval="1 second")
    try:
        deadline = dt.datetime.now() + dt.timedelta(seconds=60)
        while store.marks().count() == 0 and dt.datetime.now() < deadline:
            query.awaitTermination(2)
    finally:
        query.stop()
    assert [r.id for r in store.marks().collect()] == [1]


def test_stream_ingest_from_landed_csv_files(spark, sf001, tmp_path):
    from capspark.sources.uploads import upload_files_from_folder, upload_stream_from_folder
    files = read_table(spark, sf001, "upload_files").collect()
    inv = read_table(spark, sf001, "inventory")
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files:
        (landing / f"u{f.upload_id}.csv").write_bytes(f.body.encode("utf-8"))
    ledger = Ledger(spark, str(tmp_path / "ledger"), sf001)
    stream = upload_stream_from_folder(spark, str(landing), max_files=7)
    _run(jobs.stream_event_ingest(stream, ledger, lambda: inv, ONCE))
    appended = ledger.latest().read("events").select(*CONTENT)
    batch = ingest.import_csv_rows(upload_files_from_folder(spark, str(landing)), inv, 1).select(*CONTENT)
    assert appended.count() == batch.count() > 0
    assert appended.exceptAll(batch).count() == 0


def test_stream_manual_events_in_several_batches(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "manual_requests")
    inv = read_table(spark, sf001, "inventory")
    landing = str(tmp_path / "landing")
    for i in range(3):
        requests.filter(F.col("request_id") % 3 == i).coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
    ledger = Ledger(spark, str(tmp_path / "ledger"), sf001)
    stream = spark.readStream.schema(MANUAL_REQUESTS).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    _run(jobs.stream_manual_events(stream, ledger, lambda: inv, ONCE))
    got = ledger.latest().read("events")
    batch = ingest.submit_manual_events(requests, inv, 1)
    cols = ["request_id", *CONTENT]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(got.select(*cols)).count() == 0
    ids = [r.id for r in got.select("id").collect()]
    first = read_table(spark, sf001, "capacity_events").agg(F.max("id")).first()[0] + 1
    assert len(set(ids)) == len(ids) and min(ids) == first and max(ids) == first + len(ids) - 1
    assert len(ledger.latest().state.folders) >= 3
