"""A lasting ledger that one ordered writer extends.

``capspark.streaming.writer`` is the only writer.  Each of its batches goes to a folder of its own, and becomes part of
the ledger when a small file names it: the numbered states under ``states`` list the folders that make up the ledger, and
the highest number holds.  Readers take one state and aren't disturbed by what is added later.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capspark.operators.ledger import apply_marks
from capspark.schemas import LEDGER, LEDGER_COLUMNS, MARKS
from capspark.sources.tables import table_path

UPLOAD_REPORT = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("accepted", T.BooleanType()),
                              T.StructField("reason", T.StringType()), T.StructField("data_rows", T.LongType()), T.StructField("imported_rows", T.LongType())])
REQUEST_REPORT = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("server", T.StringType()), T.StructField("reject_reason", T.StringType())])
#: Ledger rows also tell which request or upload they came from.
EVENTS = T.StructType([*LEDGER.fields, T.StructField("request_id", T.LongType()), T.StructField("upload_id", T.LongType())])
TABLES = {"events": EVENTS, "marks": MARKS, "uploads": UPLOAD_REPORT, "requests": REQUEST_REPORT}


@dataclass(frozen=True)
class State:
    """Which folders make up the ledger after batch ``number``."""

    number: int = -1
    last_id: int | None = None
    folders: list[str] = field(default_factory=list)
    #: Whether the tables that the ledger began with still count; a compacted ledger holds their rows itself.
    based: bool = True


class Ledger:
    """The ledger under ``root``, which began with the ledger and marks in the folder ``tables``, if any."""

    def __init__(self, spark: SparkSession, root: str, tables: str | None = None, state: State | None = None):
        self.spark, self.root, self.tables = spark, root, tables
        self.state = state or self._latest()

    def _path(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _latest(self) -> State:
        path, fs = self._path("states")
        numbers = [int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()] if fs.exists(path) else []
        if not numbers:
            return State()
        return State(**json.loads(self.spark.read.text(os.path.join(self.root, "states", str(max(numbers)))).first()[0]))

    def latest(self) -> Ledger:
        """The ledger as it is now."""
        return Ledger(self.spark, self.root, self.tables)

    def new_folder(self, number: int) -> str:
        """A folder for one attempt at a batch."""
        return os.path.join("batches", f"{number}-{uuid.uuid4().hex[:12]}")

    def empty_folder(self) -> str:
        """A folder in which nothing ever arrives."""
        path, fs = self._path("nothing")
        fs.mkdirs(path)
        return path.toString()

    def publish(self, state: State) -> bool:
        """Make ``state`` the ledger's next; False if another run has published that batch already."""
        draft, fs = self._path("states", f"draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write((json.dumps(asdict(state)) + "\n").encode())
        out.close()
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        try:  # a rename without options fails if the name is taken
            files.rename(draft, self._path("states", str(state.number))[0], gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            fs.delete(draft, False)
            return False
        return True

    def read(self, kind: str, folders: list[str] | None = None) -> DataFrame:
        """The rows of ``kind`` (see ``TABLES``) that batches have added, or only those in ``folders``."""
        rows = self.spark.createDataFrame([], TABLES[kind])
        for folder in self.state.folders if folders is None else folders:
            path, fs = self._path(folder, kind)
            if fs.exists(path):
                rows = rows.unionByName(self.spark.read.schema(TABLES[kind]).parquet(path.toString()))
        return rows

    def _base(self, name: str, schema: T.StructType) -> DataFrame:
        if self.tables is None or not self.state.based:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(table_path(self.tables, name))

    def events(self) -> DataFrame:
        """Every event once, as stored: marks are not applied."""
        return self._base("capacity_events", LEDGER).unionByName(self.read("events"), allowMissingColumns=True)

    def marks(self) -> DataFrame:
        return self._base("reconcile_marks", MARKS).unionByName(self.read("marks"))

    def current(self) -> DataFrame:
        """Every event once, with the marks applied."""
        return apply_marks(self.events(), self.marks())

    def last_id(self) -> int:
        """The highest id given out so far."""
        if self.state.last_id is None:
            return self.events().agg(F.max("id")).first()[0] or 0
        return self.state.last_id

    def extended(self, number: int, folder: str) -> Ledger:
        """With the batch in ``folder``; not published yet."""
        new = self.read("events", [folder]).agg(F.max("id")).first()[0]
        state = replace(self.state, number=number, folders=[*self.state.folders, folder], last_id=new or self.last_id())
        return Ledger(self.spark, self.root, self.tables, state)

    def compacted(self, folder: str) -> Ledger:
        """With all rows rewritten to ``folder``; not published yet.

        Events are split by both flags with the marks applied, so readers of open events skip those reconciled, and the
        number of folders doesn't grow with that of batches.  States published before keep their folders.
        """
        apply = self.events().join(self.marks().groupBy("id").agg(F.min(F.struct("reconciled_at", "reconciled_by")).alias("_mark")), "id", "left")
        hit = F.col("_mark").isNotNull() & ~F.col("reconciled")
        events = apply.select("id", *LEDGER_COLUMNS[1:7], (F.col("pending_inventory") & ~hit).alias("pending_inventory"), (F.col("reconciled") | hit).alias("reconciled"),
                              F.when(hit, F.col("_mark.reconciled_at")).otherwise(F.col("reconciled_at")).alias("reconciled_at"),
                              F.when(hit, F.col("_mark.reconciled_by")).otherwise(F.col("reconciled_by")).alias("reconciled_by"), "request_id", "upload_id")
        events.write.partitionBy("reconciled", "pending_inventory").parquet(os.path.join(self.root, folder, "events"))
        for kind in ("uploads", "requests"):
            self.read(kind).write.parquet(os.path.join(self.root, folder, kind))
        return Ledger(self.spark, self.root, self.tables, replace(self.state, folders=[folder], based=False))
