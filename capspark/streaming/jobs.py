"""Streaming ingest, reconciliation and KPI refresh over file sources."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from capspark.functions.clock import ntz, utc_now
from capspark.operators.kpis import capacity_kpis, with_bands_and_alerts
from capspark.operators.inventory import inventory_listing
from capspark.operators.ledger import recent_events, without_marked
from capspark.operators.reconcile import PENDING_COLUMNS, auto_reconcile_marks, possible_matches
from capspark.operators.trends import capacity_trend_from
from capspark.plans.maintenance import reconcile_store
from capspark.schemas import DEFAULT_AS_OF, DEFAULT_SCOPE, INVENTORY, Scope, Thresholds
from capspark.sources.ledger import Ledger
from capspark.sources.store import LedgerStore, read_line, write_line
from capspark.streaming.kpis import SUMS, kpis_from_sums, sum_changes, trend_from_sums, updated_sums
from capspark.streaming.writer import write_ledger

RECONCILE_INTERVAL = "300 seconds"
REFRESH_INTERVAL = "300 seconds"


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _token(spark: SparkSession, checkpoint: str) -> str:
    """A name for this stream, kept in its checkpoint folder.

    Batch numbers start at 0 with every new checkpoint; with the token in front, a
    batch name means the same batch of the same stream for ever.
    """
    path = os.path.join(checkpoint, "stream_token")
    write_line(spark, path, uuid.uuid4().hex[:12])
    return read_line(spark, path)


def stream_event_ingest(uploads: DataFrame, ledger: Ledger, inventory: Callable[[], DataFrame], trigger: dict | None = None) -> StreamingQuery:
    """Import each arriving change file: cleaned, flagged against inventory as it
    is when the batch runs, appended whole, with a per-file import report."""
    return write_ledger(ledger, inventory, uploads=uploads, trigger=trigger)


def stream_manual_events(requests: DataFrame, ledger: Ledger, inventory: Callable[[], DataFrame], trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving form requests; append valid ones, keep rejects with reasons."""
    return write_ledger(ledger, inventory, requests=requests, trigger=trigger)


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Open events outgrow the executors' heap, where state is kept by default; batches save only what they changed in it.

    A task keeps all that its join knows in one store, not in four.  A checkpoint that began with four goes on with them.
    Rows in the state aren't counted, which would look up every key once more before it is written.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def stream_reconcile(events: DataFrame, inventory_rows: DataFrame, store: LedgerStore, checkpoint: str,
                     trigger: dict | None = None, now: Callable[[], dt.datetime] = utc_now,
                     thresholds: dict | None = None) -> StreamingQuery:
    """Mark pending events as the inventory catches up with them; both arrive as streams.

    Arriving inventory meets only the pending events of its own servers, and an arriving event only its own server's
    inventory: the stream keeps both by name.  The few events that come out as possible matches are then compared with
    the inventory row that counts for their name among all seen so far, and those not yet marked get their mark.  An event
    whose server never arrives stays pending.  The first batch runs at start-up, later ones every ``RECONCILE_INTERVAL``.
    """
    spark, limits = store.spark, Thresholds.of(thresholds)
    token = _token(spark, checkpoint)
    event, asset = F.struct(*PENDING_COLUMNS), F.struct(*INVENTORY.names)
    found = possible_matches(events, inventory_rows, limits).select(event.alias("event"), F.lit(None).cast(INVENTORY).alias("asset"))
    arrived = inventory_rows.select(F.lit(None).cast(found.schema["event"].dataType).alias("event"), asset.alias("asset"))

    def handle(batch: DataFrame, number: int) -> None:
        name = f"stream-reconcile-{token}-{number}"
        batch = batch.persist()
        try:
            # Also when a stopped run wrote all of the batch: the stream's own state comes from this.
            batch.write.format("noop").mode("overwrite").save()
            store.append("inventory_seen", name, batch.where("asset is not null").select("asset.*"))
            found = batch.where("event is not null").select("event.*")
            if found.isEmpty():
                return
            theirs = store.read("inventory_seen", INVENTORY).join(found.select("assetuniquename").distinct(), "assetuniquename", "left_semi")
            possible = found.dropDuplicates(["id"])
            store.append("reconcile_marks", name, auto_reconcile_marks(possible, store.marks(), theirs, now(), limits))
        finally:
            batch.unpersist()

    _keep_state_on_disk(spark)
    return _start(found.union(arrived), handle, checkpoint, trigger or {"processingTime": RECONCILE_INTERVAL}, "reconcile")


def every(spark: SparkSession, interval: str, action: Callable[[int], None], checkpoint: str,
          name: str) -> StreamingQuery:
    """Run ``action(batch_id)`` once per ``interval`` even when no file arrives.

    File streams run no batch while idle, so periodic work (retrying pending
    events, moving the KPI snapshot on a quiet day) is driven by Spark's rate
    source, which yields rows on every trigger.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        action(batch_id)
    return _start(ticks, handle, checkpoint, {"processingTime": interval}, name)


def reconcile_every(spark: SparkSession, store: LedgerStore, checkpoint: str, interval: str = RECONCILE_INTERVAL,
                    now: Callable[[], dt.datetime] = utc_now, thresholds: dict | None = None) -> StreamingQuery:
    """Retry all pending events against all inventory seen so far every ``interval``."""
    token = _token(spark, checkpoint)

    def action(batch_id: int) -> None:
        seen = store.read("inventory_seen", INVENTORY)
        if seen is not None:
            reconcile_store(store, seen, now(), thresholds, batch=f"tick-reconcile-{token}-{batch_id}")
    return every(spark, interval, action, checkpoint, "reconcile_timer")


def refresh_every(spark: SparkSession, store: LedgerStore, inventory: Callable[[], DataFrame],
                  config: Callable[[], DataFrame], checkpoint: str, interval: str = REFRESH_INTERVAL,
                  as_of: Callable[[], dt.date] = lambda: utc_now().date()) -> StreamingQuery:
    """Rerun the full dashboard refresh every ``interval``, moving the trend window with the date."""
    token = _token(spark, checkpoint)

    def action(batch_id: int) -> None:
        refresh_snapshot(store, inventory(), config(), f"tick-refresh-{token}-{batch_id}", as_of(), listings=True)
    return every(spark, interval, action, checkpoint, "kpi_refresh_timer")


def refresh_snapshot(store: LedgerStore, inventory: DataFrame, config: DataFrame, name: str,
                     as_of: dt.date = DEFAULT_AS_OF, scope: Scope = DEFAULT_SCOPE, listings: bool = False) -> str:
    """Write one refresh as batch ``name``: KPI rows (marks applied) with bands
    and alerts and the trend; with ``listings`` also the recent events and the
    inventory listing, as a full dashboard refresh does.

    The ledger and marks are listed once and shared by all four outputs, so they
    describe the same table contents.  KPIs and trend read only open events, so
    marked events are dropped with an anti join rather than materializing the
    whole current ledger.
    """
    ledger = store.ledger()
    open_view = without_marked(ledger, store.marks())
    kpis = with_bands_and_alerts(capacity_kpis(inventory, open_view, config, scope))
    store.append("kpi_snapshots", name, kpis.withColumn("refreshed_at", ntz(utc_now())))
    store.append("trend_snapshots", name, capacity_trend_from(inventory, open_view, config, as_of, scope))
    if listings:
        store.append("recent_snapshots", name, recent_events(ledger, as_of))
        store.append("listing_snapshots", name, inventory_listing(inventory, scope))
    return store.batch_path("kpi_snapshots", name)


def stream_kpi_refresh(events: DataFrame, marks: DataFrame, inventory: DataFrame, store: LedgerStore,
                       config: Callable[[], DataFrame], checkpoint: str, trigger: dict | None = None,
                       as_of: Callable[[], dt.date] = lambda: utc_now().date(), scope: Scope = DEFAULT_SCOPE) -> StreamingQuery:
    """Write KPIs with alerts and the trend after every batch of arriving events, marks and inventory rows.

    Only what arrives is read: each batch updates the sums that the one before it left in ``store``.  A clock among the
    inputs makes every trigger a batch, so the trend's window moves on when nothing else changes.  Recent events and the
    inventory listing come with ``refresh_every``.
    """
    spark = store.spark
    token = _token(spark, checkpoint)
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    ticks = clock.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SUMS))

    def handle(batch: DataFrame, number: int) -> None:
        def name(n: int) -> str:
            return f"refresh-{token}-{n}"

        def sums(n: int) -> DataFrame:
            return spark.read.schema(SUMS).parquet(store.batch_path("kpi_sums", name(n)))
        if store.committed("kpi_sums", name(number)):  # stopped after that: the stream's own state is still to be written
            batch.write.format("noop").mode("overwrite").save()
        else:
            store.append("kpi_sums", name(number), updated_sums(sums(number - 1) if number else spark.createDataFrame([], SUMS), batch).coalesce(1))
        now = sums(number)
        store.append("trend_snapshots", name(number), trend_from_sums(now, config(), as_of()))
        store.append("kpi_snapshots", name(number), kpis_from_sums(now, config()).withColumn("refreshed_at", ntz(utc_now())))

    _keep_state_on_disk(spark)
    return _start(sum_changes(events, marks, inventory, scope).unionByName(ticks), handle, checkpoint,
                  trigger or {"processingTime": REFRESH_INTERVAL}, "kpi_refresh")


__all__ = ["stream_event_ingest", "stream_manual_events", "stream_reconcile", "stream_kpi_refresh",
           "refresh_snapshot", "every", "reconcile_every", "refresh_every"]
