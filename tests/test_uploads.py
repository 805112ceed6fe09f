"""Upload parsing, validation and import, checked against a plain-Python reading
of the same rules and against hand-made files with odd rows."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import threading

import pytest

from capspark.operators import ingest
from capspark.plans import ingestion as I
from capspark.schemas import INVENTORY, LEDGER, UPLOAD_FILES
from capspark.sources.store import LedgerStore
from capspark.sources.uploads import read_event_uploads

REQUIRED = ("date", "server", "cpu", "ram", "storage")


def python_records(upload_id: int, body: str):
    """The upload rules applied with Python's csv module, one line at a time."""
    lines = [ln for ln in re.split(r"\r?\n", body) if ln != ""]
    if not lines:
        return "empty_file", []
    rows = [next(csv.reader([ln])) for ln in lines]
    header = [h.lower() for h in rows[0]]
    if any(name not in header for name in REQUIRED):
        return "missing_headers", []
    if any(len(r) > len(header) for r in rows[1:]):
        return "bad_record", []
    pos = {name: header.index(name) for name in REQUIRED}
    out = []
    for i, r in enumerate(rows[1:], start=1):
        vals = [(r[pos[n]] if pos[n] < len(r) else None) for n in REQUIRED]
        out.append((upload_id, i, *[v if v != "" else None for v in vals]))
    return None, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_event_uploads_matches_python_csv(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = spark.read.parquet(os.path.join(root, "upload_files.parquet")).collect()
    expected, reasons = [], {}
    for f in files:
        reason, recs = python_records(f.upload_id, f.body)
        reasons[f.upload_id] = reason
        expected += recs
    got = [tuple(r) for r in I.run_read_event_uploads(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    report = {r.upload_id: r.reason for r in I.run_upload_validation(spark, root).collect()}
    assert report == reasons


def _files(spark, bodies):
    """Upload rows built by the test around the given bodies."""
    rows = [(i + 1, f"f{i}.csv", dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, UPLOAD_FILES)


# Made-up upload files for the test, including deliberately broken ones.
DIRTY = (
    'Storage,SERVER,Date,cpu,Ram,note\n'
    '100,web-01,2024-01-05,4,8,"extra, quoted"\n'
    ',web-02,2024-01-06,abc,0.5,bad numbers\n'
    '10,web-03,not-a-date,1,1,dropped\n'
    '0,web-04,2024-01-07,0,0,kept\n'
    '100,web-01,2024-01-05,4,8,duplicate\n'
)


def test_dirty_file_imports_four_rows(spark):
    inv = spark.createDataFrame([("web-01", None, "4", "8192", "100", "Running", "NJ Datacenter", "Server/VM")],
                                INVENTORY)
    rows = ingest.import_csv_rows(_files(spark, [DIRTY]), inv, 101).orderBy("id").collect()
    got = [(r.id, r.assetuniquename, float(r.cpu_delta), float(r.ram_delta_gb), float(r.storage_delta_gb),
            r.pending_inventory) for r in rows]
    assert got == [
        (101, "web-01", 4.0, 8192.0, 100.0, False),
        (102, "web-02", 0.0, 512.0, 0.0, True),
        (103, "web-04", 0.0, 0.0, 0.0, True),
        (104, "web-01", 4.0, 8192.0, 100.0, False),
    ]
    assert all(r.source == "CSV" and not r.reconciled for r in rows)


@pytest.mark.parametrize("body,reason", [
    ("date,server,cpu,storage\n2024-01-01,a,1,1\n", "missing_headers"),
    ("date,server,cpu, ram,storage\n2024-01-01,a,1,1,1\n", "missing_headers"),
    ("﻿date,server,cpu,ram,storage\n2024-01-01,a,1,1,1\n", "missing_headers"),
    ("", "empty_file"),
    ("date,server,cpu,ram,storage\n2024-01-01,a,1,1,1,extra\n", "bad_record"),
    ("date,server,cpu,ram,storage\r\n", None),
])
def test_header_rules(spark, body, reason):
    row = ingest.upload_validation(_files(spark, [body])).collect()[0]
    assert row.reason == reason and row.accepted == (reason is None)
    if reason is not None:
        assert row.data_rows == 0 and read_event_uploads(_files(spark, [body])).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("2026-07-19", dt.datetime(2026, 7, 19)),
    ("2026-07-19T08:00:00", dt.datetime(2026, 7, 19, 8)),
    ("2026-09-09 07:26", dt.datetime(2026, 9, 9, 7, 26)),
    ("7/8/2026 6:36", dt.datetime(2026, 7, 8, 6, 36)),
    ("11/19/2026 23:50:07", dt.datetime(2026, 11, 19, 23, 50, 7)),
    ("10/7/2026", dt.datetime(2026, 10, 7)),
    ("2026-13-01", None), ("TBD", None), ("2/30/2026", None), ("", None), ("2024", None),
])
def test_upload_dates(spark, text, expected):
    from capspark.functions.parsing import parse_upload_time
    got = spark.createDataFrame([(text,)], "d string").select(parse_upload_time("d").alias("t")).first().t
    assert got == expected


def test_import_is_all_or_nothing_per_run_and_not_repeated(spark, tmp_path):
    inv = spark.createDataFrame([], INVENTORY)
    base = str(tmp_path / "base.parquet")
    spark.createDataFrame([(7, "x", None, None, None, "CSV", None, False, False, None, None)], LEDGER) \
        .write.parquet(base)
    store = LedgerStore(spark, str(tmp_path / "store"), base_ledger=base)
    files = _files(spark, [DIRTY, "date,server,cpu,storage\n2024-01-01,a,1,1\n"])
    I.import_uploads(store, files, inv)
    first = store.ledger().count()
    I.import_uploads(store, files, inv)
    assert first == 5 and store.ledger().count() == 5
    reports = spark.read.option("recursiveFileLookup", "true").parquet(store.dataset("import_reports"))
    assert sorted(r.reason or "" for r in reports.collect()) == ["", "missing_headers"]
    ids = [r.id for r in store.ledger().collect()]
    assert len(set(ids)) == len(ids) and min(i for i in ids if i != 7) == 8


def test_imports_at_once_add_each_upload_once(spark, tmp_path):
    inv = spark.createDataFrame([], INVENTORY)
    store, failed = LedgerStore(spark, str(tmp_path / "store")), []
    # Made-up uploads; both runs get the first one.
    bodies = [f"date,server,cpu,ram,storage\n2026-08-01,{name},1,2,3\n" for name in ("a", "b", "c")]

    def run(ids):
        try:
            I.import_uploads(store, _files(spark, bodies).where(f"upload_id in {ids}"), inv)
        except Exception as error:
            failed.append(error)
    runs = [threading.Thread(target=run, args=(ids,)) for ids in ((1, 2), (1, 3))]
    for r in runs:
        r.start()
    for r in runs:
        r.join(120)
    rows = store.ledger().collect()
    assert not failed and sorted(r.assetuniquename for r in rows) == ["a", "b", "c"] and sorted(r.id for r in rows) == [1, 2, 3]


def test_a_stopped_import_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    inv = spark.createDataFrame([], INVENTORY)
    store = LedgerStore(spark, str(tmp_path / "store"))
    # Made-up uploads.
    files = _files(spark, [f"date,server,cpu,ram,storage\n2026-08-01,{name},1,2,3\n" for name in ("a", "b")])
    monkeypatch.setattr(I.ingest, "upload_validation", stop)  # after the events, before the reports
    with pytest.raises(Exception, match="stopped"):
        I.import_uploads(store, files.where("upload_id = 1"), inv)
    monkeypatch.undo()
    I.import_uploads(store, files, inv)
    assert sorted((r.id, r.assetuniquename) for r in store.ledger().collect()) == [(1, "a"), (2, "b")]
    assert sorted(r.upload_id for r in store.read("import_reports").collect()) == [1, 2]


def test_long_quoted_notes_parse(spark):
    # Made-up upload with a very long quoted note holding commas and doubled quotes.
    note = '"' + ('see log, ""ticket"" ' * 2000) + '"'
    body = f"date,server,cpu,ram,storage,note\n2024-01-05,web-01,4,8,100,{note}\n2024-01-06,web-02,1,1,1,short\n"
    rows = read_event_uploads(_files(spark, [body])).collect()
    assert [(r.line_no, r.server, r.cpu) for r in rows] == [(1, "web-01", "4"), (2, "web-02", "1")]


def test_csv_files_in_a_folder_parse_like_the_table(spark, sf001, tmp_path):
    from capspark.sources.uploads import upload_files_from_folder
    files = spark.read.parquet(os.path.join(sf001, "upload_files.parquet")).orderBy("upload_id").limit(12).collect()
    folder = tmp_path / "landing"
    folder.mkdir()
    for f in files:
        (folder / f"u{f.upload_id}.csv").write_bytes(f.body.encode("utf-8"))
    from_folder = upload_files_from_folder(spark, str(folder))
    by_name = {r.file_name: r.upload_id for r in from_folder.select("file_name", "upload_id").collect()}
    got = sorted((int(name[1:-4]), *r[1:]) for r in read_event_uploads(from_folder).collect()
                 for name, uid in by_name.items() if uid == r.upload_id)
    table = spark.createDataFrame([(f.upload_id, f.file_name, f.uploaded_at, f.body) for f in files], UPLOAD_FILES)
    want = sorted(tuple(r) for r in read_event_uploads(table).collect())
    assert got == want


def test_next_id_uses_high_water_records(spark, tmp_path):
    # Made-up ledger rows for the test.
    base = str(tmp_path / "base.parquet")
    spark.createDataFrame([(40, "x", None, None, None, "CSV", None, False, False, None, None)], LEDGER) \
        .write.parquet(base)
    store = LedgerStore(spark, str(tmp_path / "store"), base_ledger=base)
    assert store.next_id() == 41
    rows = spark.createDataFrame([(i, "y", None, None, None, "CSV", None, False, False, None, None)
                                  for i in (41, 42, 57)], LEDGER)
    store.append("capacity_events", "one", rows)
    assert store.batches("capacity_events") == ["one"]
    assert store.next_id() == 58
    # A batch committed without its record (a stop between the two writes) is scanned.
    rows.withColumn("id", rows.id + 100).write.parquet(store.batch_path("capacity_events", "two"))
    assert store.next_id() == 158


def _random_body(rng) -> str:
    """A made-up upload: shuffled and extra headers, quoted fields with commas and
    doubled quotes, CRLF or LF, blank lines, short rows and sometimes a long row."""
    names = ["date", "server", "cpu", "ram", "storage"]
    extra = rng.sample(["note", "ticket", "Requested By"], rng.randint(0, 2))
    header = [n.upper() if rng.random() < 0.3 else n for n in names + extra]
    if rng.random() < 0.1:
        header.remove(rng.choice(header))
    rng.shuffle(header)

    def field():
        kind = rng.random()
        if kind < 0.15:
            return ""
        if kind < 0.3:
            return '"' + rng.choice(["a, b", 'say ""hi""', "x", ""]) + '"'
        return rng.choice(["2026-01-05", "7/8/2026 6:36", "web-01", " 4 ", "abc", "1,5"]).replace(",", "")

    lines = [",".join(header)]
    for _ in range(rng.randint(0, 6)):
        width = len(header) - (1 if rng.random() < 0.15 else 0) + (1 if rng.random() < 0.05 else 0)
        lines.append(",".join(field() for _ in range(width)))
        if rng.random() < 0.1:
            lines.append("")
    sep = "\r\n" if rng.random() < 0.4 else "\n"
    return sep.join(lines) + (sep if rng.random() < 0.5 else "")


def test_random_uploads_match_python_csv(spark):
    import random
    rng = random.Random(20260109)
    bodies = [_random_body(rng) for _ in range(80)]
    expected, reasons = [], {}
    for i, body in enumerate(bodies, start=1):
        reason, recs = python_records(i, body)
        reasons[i] = reason
        expected += recs
    files = _files(spark, bodies)
    got = [tuple(r) for r in read_event_uploads(files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.upload_id: r.reason for r in ingest.upload_validation(files).collect()} == reasons


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?$")
_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$")
_PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def python_time(text):
    """The upload date rule in plain Python."""
    if text is None:
        return None
    t = text.strip(" ")
    for pattern, order in ((_ISO, (0, 1, 2)), (_US, (2, 0, 1))):
        m = pattern.match(t)
        if m:
            g = m.groups()
            try:
                frac = int((g[6] or "0").ljust(6, "0")[:6]) if pattern is _ISO else 0
                return dt.datetime(int(g[order[0]]), int(g[order[1]]), int(g[order[2]]), int(g[3] or 0),
                                   int(g[4] or 0), int(g[5] or 0), frac)
            except ValueError:
                return None
    return None


def python_number(text):
    t = (text or "").strip()
    return float(t) if _PLAIN.match(t) else 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_and_issues_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = I.run_read_event_uploads(spark, root).collect()
    want_clean, want_issues = [], []
    for r in raw:
        when = python_time(r.date)
        if when is not None:
            want_clean.append((r.upload_id, r.line_no, when, r.server, python_number(r.cpu), python_number(r.ram),
                               python_number(r.storage)))
        else:
            want_issues.append((r.upload_id, r.line_no, "date", "bad_date", r.date))
        if r.server is None:
            want_issues.append((r.upload_id, r.line_no, "server", "blank", None))
        for name in ("cpu", "ram", "storage"):
            v = getattr(r, name)
            if v is None or v.strip() == "":
                want_issues.append((r.upload_id, r.line_no, name, "blank", v))
            elif not _PLAIN.match(v.strip()):
                want_issues.append((r.upload_id, r.line_no, name, "bad_number", v))
    got_clean = [tuple(r) for r in I.run_clean_csv_events(spark, root).collect()]
    got_issues = [tuple(r) for r in I.run_upload_row_issues(spark, root).collect()]
    assert sorted(got_clean, key=str) == sorted(want_clean, key=str)
    assert sorted(got_issues, key=str) == sorted(want_issues, key=str)
