"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from capspark.__main__ import jobs, main


def test_cli_writes_result(spark, sf001, tmp_path):
    assert "capacity_kpis" in jobs() and "stream_reconcile" in jobs()
    out = str(tmp_path / "kpis")
    main(["capacity_kpis", sf001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.resource for r in rows) == ["CPU", "RAM", "STORAGE"]
