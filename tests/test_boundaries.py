"""Hand-worked boundary cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from capspark.operators import ingest, inventory, kpis, ledger
from capspark.schemas import CAPACITY_CONFIG, INVENTORY, LEDGER, MANUAL_REQUESTS


def _used(spark, used):
    return spark.createDataFrame([("CPU", float(used))], "resource string, used double")


def _cfg(spark, total):
    return spark.createDataFrame([("CPU", float(total), 0.25)], CAPACITY_CONFIG)


@pytest.mark.parametrize("total,used,exp_used,usable,available,pct,band,alert", [
    (400, 240, 240, 300, 60, 80, "primary", False),
    (400, 270, 270, 300, 30, 90, "warning", False),
    (400, 273, 273, 300, 27, 91, "danger", True),
    (400, 375, 375, 300, 0, 125, "danger", True),
    (400, -5, 0, 300, 300, 0, "primary", False),
    (0, 10, 10, 0, 0, 0, "primary", False),
])
def test_headroom_cases(spark, total, used, exp_used, usable, available, pct, band, alert):
    row = kpis.with_bands_and_alerts(kpis.headroom(_used(spark, used), _cfg(spark, total))) \
        .filter("resource = 'CPU'").first()
    assert (row.used, row.usable, row.available) == (exp_used, usable, available)
    assert row.pct == pytest.approx(pct)
    assert row.band == band and (row.alert is not None) == alert
    assert row.progress == min(pct, 100)


@pytest.mark.parametrize("resource,value,text", [
    ("CPU", 2.5, "2 cores"), ("CPU", 3.5, "4 cores"), ("CPU", 1234.5, "1,234 cores"),
    ("STORAGE", 1536.0, "1.50 TB"), ("RAM", 1234.5, "1,234.50 GB"), ("RAM", -0.001, "0.00 GB"),
    ("RAM", None, "0.00 GB"),
])
def test_kpi_text(spark, resource, value, text):
    from capspark.functions.formatting import resource_amount
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(resource, value)], "resource string, v double")
    assert df.select(resource_amount(F.col("resource"), F.col("v")).alias("t")).first().t == text


def test_alert_text(spark):
    df = spark.createDataFrame([("CPU", 96.35)], "resource string, pct double")
    assert kpis.utilization_alerts(df).first().message == "High CPU utilization (96.3%)"


# Made-up form submissions for the test, including blank and padded server names.
REQUESTS = [
    (1, dt.datetime(2026, 1, 1, 9), "   ", 0.0, 0.0, 0.0),
    (2, dt.datetime(2026, 1, 1, 10), "web-01", None, 0.0, None),
    (3, dt.datetime(2026, 1, 1, 11), "web-01", -2.0, None, None),
    (4, dt.datetime(2026, 1, 1, 12), "web-01 ", 0.0, 4.0, 0.0),
    (5, dt.datetime(2026, 1, 1, 13), "\tweb-02", 1.0, 0.0, 0.0),
    (6, dt.datetime(2026, 1, 1, 14), None, 1.0, 1.0, 1.0),
]


def test_manual_requests(spark):
    requests = spark.createDataFrame(REQUESTS, MANUAL_REQUESTS)
    inv = spark.createDataFrame([("web-01", None, "4", "8192", "100", "Running", "NJ Datacenter", "Server/VM")],
                                INVENTORY)
    reasons = {r.request_id: r.reject_reason for r in ingest.validate_manual_events(requests).collect()}
    assert reasons == {1: "server_required", 2: "no_delta", 3: None, 4: None, 5: None, 6: "server_required"}
    rows = {r.request_id: r for r in ingest.submit_manual_events(requests, inv, 50).collect()}
    assert sorted(rows) == [3, 4, 5]
    assert (rows[3].cpu_delta, rows[3].ram_delta_gb, rows[3].storage_delta_gb) == (Decimal(-2), 0, 0)
    assert rows[3].pending_inventory is False
    assert rows[4].assetuniquename == "web-01 " and rows[4].ram_delta_gb == Decimal(4096)
    assert rows[4].pending_inventory is True
    assert [rows[k].id for k in (3, 4, 5)] == [50, 51, 52]
    assert all(r.source == "MANUAL" and r.reconciled is False for r in rows.values())


def _event(i, when):
    """A made-up ledger row for the test."""
    return (i, "s", Decimal(1), Decimal(1), Decimal(1), "CSV", when, False, False, None, None)


def test_recent_events_limit_and_day_bounds(spark):
    end = dt.date(2026, 12, 31)
    base = dt.datetime(2026, 12, 20)
    rows = [_event(i, base + dt.timedelta(minutes=i)) for i in range(200)]
    rows.append(_event(1000, dt.datetime(2026, 12, 31, 23, 59, 59)))
    rows.append(_event(1001, dt.datetime(2027, 1, 1, 0, 0, 0)))
    rows.append(_event(1002, None))
    ev = spark.createDataFrame(rows, LEDGER)
    got = [r.id for r in ledger.recent_events(ev, end).collect()]
    assert len(got) == 200 and got[0] == 1000 and 0 not in got and 1001 not in got


def test_inventory_listing_values(spark):
    # Made-up inventory rows for the test, with blank and NULL texts.
    rows = [("b", None, "4", "128", "10", "Running", "NJ Datacenter", "Server/VM"),
            ("a", "", None, "  ", None, "Running", "NJ Datacenter", "Server/VM"),
            (None, "10.0.0.1", "2", "2048", "5", "Running", "NJ Datacenter", "Server/VM")]
    out = inventory.inventory_listing(spark.createDataFrame(rows, INVENTORY)).orderBy("position").collect()
    assert [r.server_name for r in out] == ["a", "b", "N/A"]
    assert [r.ram_gb for r in out] == [0.0, 0.13, 2.0]
    assert out[0].ip_address == "" and out[1].ip_address == "N/A" and out[0].cpu_cores == "N/A"


def test_malformed_size_in_scope_fails(spark):
    # A made-up in-scope row with deliberately malformed size text.
    rows = [("a", None, "8 vCPU", "1024", "10", "Running", "NJ Datacenter", "Server/VM")]
    with pytest.raises(Exception, match="malformed servercores"):
        inventory.inventory_baseline(spark.createDataFrame(rows, INVENTORY)).collect()


def test_kpis_do_not_depend_on_partitioning(spark, sf001):
    from capspark.plans.capacity import run_capacity_kpis
    before = sorted(run_capacity_kpis(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(run_capacity_kpis(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b in zip(before, after):
        assert a.resource == b.resource and a.used == pytest.approx(b.used)


def test_trend_end_equals_kpi_in_exact_units(spark):
    # Made-up ledger: every open event inside the window, usage positive.
    inv = spark.createDataFrame([("s", None, "8", "16384", "100", "Running", "NJ Datacenter", "Server/VM")], INVENTORY)
    day = dt.datetime(2026, 12, 30, 12)
    ev = spark.createDataFrame([(1, "s", Decimal(2), Decimal(2048), Decimal(10), "CSV", day, False, False, None, None),
                                (2, "s", Decimal(1), Decimal(512), Decimal(5), "CSV", day, False, False, None, None)],
                               LEDGER)
    cfg = spark.createDataFrame([("CPU", 100.0, 0.25), ("RAM", 100.0, 0.25), ("STORAGE", 1.0, 0.25)], CAPACITY_CONFIG)
    from capspark.operators.trends import capacity_trend_from
    k = {r.resource: r.used for r in kpis.capacity_kpis(inv, ev, cfg, ram_unit="mb").collect()}
    t = {r.resource: r.used * (1024 if r.resource == "STORAGE" else 1)
         for r in capacity_trend_from(inv, ev, cfg, dt.date(2026, 12, 31), ram_unit="mb")
         .filter("d = DATE'2026-12-31'").collect()}
    assert k == pytest.approx(t)
