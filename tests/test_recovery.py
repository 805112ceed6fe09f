"""Write jobs that stop, restart or run side by side."""

from __future__ import annotations

import datetime as dt

import pytest

from capspark.operators import ingest
from capspark.operators.trends import headroom_runway
from capspark.plans.updates import run_auto_reconcile, run_import_csv_uploads, run_submit_manual_events
from capspark.session import shared_dir
from capspark.sources.uploads import upload_files_from_folder


def test_file_in_another_encoding_is_rejected(spark, tmp_path):
    (tmp_path / "good.csv").write_text("date,server,cpu,ram,storage\n2026-08-01,a,1,2,3\n")
    (tmp_path / "bad.csv").write_bytes("date,server,cpu,ram,storage\n2026-08-01,grün,1,2,3\n".encode("latin-1"))
    report = {r.file_name: r for r in ingest.upload_validation(upload_files_from_folder(spark, str(tmp_path))).collect()}
    assert report["good.csv"].accepted and not report["bad.csv"].accepted and report["bad.csv"].reason


def test_almost_flat_trend_has_no_date(spark):
    as_of = dt.date(2026, 12, 31)
    rows = [("CPU", "cores", as_of - dt.timedelta(days=30 - i), 10 + i * 1e-9, 1000.0) for i in range(31)]
    row = headroom_runway(spark.createDataFrame(rows, "resource string, unit string, d date, used double, usable double"), as_of).first()
    assert row.days_to_full > 1e9 and row.full_date is None


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
