"""Migration, ids, backups, marks and compaction: repeatable and lossless."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from capspark.operators import ledger as L
from capspark.schemas import LEDGER, MARKS
from capspark.sources.tables import read_table


def test_marks_apply_once(spark, sf001):
    ev = read_table(spark, sf001, "capacity_events")
    marks = read_table(spark, sf001, "reconcile_marks")
    once = L.apply_marks(ev, marks)
    twice = L.apply_marks(once, marks.unionByName(marks))
    assert once.count() == ev.count()
    assert once.exceptAll(twice).count() == 0


def test_earliest_mark_wins(spark):
    # Made-up ledger row and marks for the test.
    ev = spark.createDataFrame([(1, "a", None, None, None, "CSV", None, True, False, None, None)], LEDGER)
    marks = spark.createDataFrame([(1, dt.datetime(2026, 1, 2), "AUTO"), (1, dt.datetime(2026, 1, 1), "zed"),
                                   (1, dt.datetime(2026, 1, 1), "bob"), (9, dt.datetime(2026, 1, 1), "AUTO")], MARKS)
    row = L.apply_marks(ev, marks).collect()
    assert len(row) == 1
    assert (row[0].reconciled, row[0].pending_inventory, row[0].reconciled_by) == (True, False, "bob")
