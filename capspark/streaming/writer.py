"""The one writer of a ledger: a stream over change files and form requests.

Spark's checkpoint decides which inputs belong to which batch and in which order batches come, and lets one run at a time
go on from it.  A batch that was stopped is done again from the same inputs; until it is published nobody sees any of it.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from capspark.operators import ingest
from capspark.schemas import MANUAL_REQUESTS, UPLOAD_FILES
from capspark.sources.ledger import EVENTS, Ledger

#: Batches after which a ledger is compacted.
COMPACT_EVERY = 20
ONCE = {"availableNow": True}


def _inputs(ledger: Ledger, uploads: DataFrame | None, requests: DataFrame | None) -> DataFrame:
    """All sources as one stream: an upload or a request in each row, or neither in the rows of the clock.

    The clock ticks once for each trigger and run, so that changes of the inventory are noticed when no input is new.
    """
    def rows(stream: DataFrame, kind: str) -> DataFrame:
        columns = {"upload": UPLOAD_FILES, "request": MANUAL_REQUESTS}
        return stream.select(*(F.struct(*schema.names).alias(k) if k == kind else F.lit(None).cast(schema).alias(k) for k, schema in columns.items()))

    def nothing(schema: StructType) -> DataFrame:
        return ledger.spark.readStream.schema(schema).parquet(ledger.empty_folder())

    every = rows(ledger.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load(), "clock")
    for stream, kind, schema in ((uploads, "upload", UPLOAD_FILES), (requests, "request", MANUAL_REQUESTS)):
        every = every.union(rows(nothing(schema) if stream is None else stream, kind))
    return every


def add_inputs(ledger: Ledger, folder: str, files: DataFrame, requests: DataFrame, inventory: DataFrame) -> None:
    """Write what new ``files`` and ``requests`` add to ``ledger``: their rows and a report on each of them.

    Those that the ledger has reported on are passed over, so a table that is delivered again adds only its new rows.
    """
    files = files.join(ledger.read("uploads").select("upload_id"), "upload_id", "left_anti").dropDuplicates(["upload_id"])
    requests = requests.join(ledger.read("requests").select("request_id"), "request_id", "left_anti").dropDuplicates(["request_id"])
    path = os.path.join(ledger.root, folder)
    ingest.upload_validation(files).write.parquet(os.path.join(path, "uploads"))
    ingest.validate_manual_events(requests).write.parquet(os.path.join(path, "requests"))
    first = ledger.last_id() + 1
    events = os.path.join(path, "events")
    imported = ingest.import_csv_rows(files, inventory, first).withColumn("request_id", F.lit(None).cast("long"))
    imported.select(EVENTS.names).write.parquet(events)
    first = (ledger.spark.read.schema(EVENTS).parquet(events).agg(F.max("id")).first()[0] or first - 1) + 1
    submitted = ingest.submit_manual_events(requests, inventory, first).withColumn("upload_id", F.lit(None).cast("long"))
    submitted.select(EVENTS.names).write.mode("append").parquet(events)


def write_ledger(ledger: Ledger, inventory: Callable[[], DataFrame], uploads: DataFrame | None = None, requests: DataFrame | None = None,
                 then: Callable[[Ledger, str], None] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start adding arriving ``uploads`` and ``requests`` (streams of those tables' rows) to ``ledger``.

    ``then`` gets the ledger with each batch's events before they are published, and the batch's folder, where it may
    write marks and other tables that are to appear with them.
    """
    def handle(batch: DataFrame, number: int) -> None:
        now = ledger.latest()
        if now.state.number >= number:  # a run stopped after it published this batch
            return
        folder = now.new_folder(number)
        inputs = [batch.where(f"{kind} is not null").select(f"{kind}.*") for kind in ("upload", "request")]
        add_inputs(now, folder, *inputs, inventory())
        added = now.extended(number, folder)
        if then is not None:
            then(added, os.path.join(ledger.root, folder))
        if len(added.state.folders) > COMPACT_EVERY:
            added = added.compacted(f"{folder}-compacted")
        added.publish(added.state)

    ledger.spark.conf.set("spark.sql.streaming.stopActiveRunOnRestart", "false")
    return (_inputs(ledger, uploads, requests).writeStream.queryName(f"ledger {ledger.root}").foreachBatch(handle)
            .option("checkpointLocation", os.path.join(ledger.root, "checkpoint")).trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def _other_run(error: Exception) -> bool:
    """Whether Spark refused a run, or ended it, because another one goes on from the same checkpoint."""
    said = str(getattr(error, "java_exception", error))
    return any(text in said for text in ("already active", "ConcurrentModification", "CONCURRENT_"))


def finish(start: Callable[[], StreamingQuery], wait: bool = True) -> bool:
    """Start a stream over all that has arrived and see it to its end.

    While another run goes on from the same checkpoint this one waits and then adds what is left, or is skipped without
    ``wait``.  Returns whether it ran.
    """
    while True:
        try:
            start().awaitTermination()
            return True
        except Exception as error:
            if not _other_run(error):
                raise
            if not wait:
                return False
            time.sleep(1)


def update_once(ledger: Ledger, *args: object, wait: bool = True, **settings: object) -> Ledger | None:
    """``write_ledger`` for all that has arrived; returns the ledger afterwards, or None if ``finish`` skipped the run."""
    ran = finish(lambda: write_ledger(ledger, *args, trigger=ONCE, **settings), wait)
    return ledger.latest() if ran else None
