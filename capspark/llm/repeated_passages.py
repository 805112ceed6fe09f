"""Passages of a fixed number of bytes that also occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.storage import saved
from capspark.llm.textbytes import U64, Texts, sliced

_DIGIT = 24  # bytes of a suffix that the first pass orders by
_FLUSH = 12 << 20  # bytes of text whose suffixes a task groups before it sends them on
_MANY = 16  # different surroundings of one digit that a task sends on


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join([np.int64(len(columns[0])).tobytes(), *(np.ascontiguousarray(c).tobytes() for c in columns)]), 1)


def _unpack(packed: list[bytes], kinds: list[type]) -> list[np.ndarray]:
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for data in map(zstandard.decompress, packed):
        n, at = int(np.frombuffer(data, np.int64, 1)[0]), 8
        for k, part in zip(kinds, parts):
            part.append(np.frombuffer(data, k, n, at))
            at += n * np.dtype(k).itemsize
    return [np.concatenate(part) for part in parts]


def _anchored(texts: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``width`` bytes that share their anchor: first and last start, digit and hash of all their bytes.

    A window's anchor is its part of ``_DIGIT`` bytes with the lowest hash, so equal windows have equal anchors.
    """
    digits = texts.windows(_DIGIT)
    n, reach = len(texts.data) - width + 1, width - _DIGIT + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U64),) * 2
    low = np.full(n + reach - 1, ~U64(0))
    low[:len(digits)] = (digits[:len(low)] & ~U64(0xFFFFFFFF)) | np.arange(len(low), dtype=U64)[:len(digits)]
    span = 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < reach:
        low = np.minimum(low[:span - reach], low[reach - span:])
    anchor = (low[:n] & U64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n + 1, bool)  # false where a window would run over the end of its text
    for end in texts.offsets[1:].tolist():
        inside[max(0, end - width + 1):end] = False
    inside[n:] = False
    new = inside[:n].copy()
    new[1:] &= ~inside[:n - 1] | (anchor[1:] != anchor[:-1])
    last = inside[:n] & ~inside[1:]
    last[:-1] |= inside[:n - 1] & new[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    return first, last, digits[anchor[first]], texts.hashes(first, last + width)


def _settle(digit: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For suffixes: whether an earlier document has the same surroundings, and how many surroundings the digit has.

    Returns both in the order given, with the rank of a suffix's surroundings within its digit.
    """
    repeated, kinds, rank = np.zeros(len(doc), bool), np.ones(len(doc), np.int64), np.zeros(len(doc), np.int64)
    if not len(doc):
        return repeated, kinds, rank
    order = np.argsort(digit)
    same = digit[order[1:]] == digit[order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]]  # most digits occur once and need no more
    if not len(order):
        return repeated, kinds, rank
    order = order[np.lexsort((doc[order], around[order], digit[order]))]
    d, a, o = digit[order], around[order], doc[order]
    new_digit = np.r_[True, d[1:] != d[:-1]]
    new = new_digit | np.r_[True, a[1:] != a[:-1]]
    group = np.cumsum(new) - 1
    repeated[order] = o > o[new][group]
    at = np.cumsum(new_digit) - 1
    rank[order] = group - group[new_digit][at]
    kinds[order] = np.bincount(at, new)[at].astype(np.int64)
    return repeated, kinds, rank


def _sent(buckets: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Group a task's suffixes, then deal what other tasks must know out to buckets by digit.

    A suffix whose surroundings an earlier document of this task has is settled here.  Of a digit with very many
    surroundings all suffixes go to the next pass at once, and only a few are sent on, so that a phrase which many
    documents share doesn't fill a bucket.

    Half of the digit's hash is sent, and all of that of the surroundings: together with the bucket over 96 bits, so that
    different strings don't pass for equal among billions.
    """
    if not parts:
        return
    doc, first, last, digit, around = (np.concatenate(x) for x in zip(*parts))
    repeated, kinds, rank = _settle(digit, around, doc)
    crowded = ~repeated & (kinds > _MANY)
    bucket = ((digit >> U64(32)) % U64(buckets)).astype(np.min_scalar_type(buckets))  # small numbers sort faster
    order = np.argsort(bucket, kind="stable")
    done = order[(repeated | crowded)[order]]
    told = order[~(repeated | (crowded & (rank >= _MANY)))[order]]
    edges = np.arange(buckets + 1)
    done_cuts, told_cuts = np.searchsorted(bucket[done], edges), np.searchsorted(bucket[told], edges)
    length = (last - first).astype(np.uint32)
    done_columns = doc[done], first[done], length[done], repeated[done]
    told_columns = (doc[told], first[told], length[told], digit[told].astype(np.uint32), around[told], crowded[told])

    def packed(columns: tuple[np.ndarray, ...], begin: int, end: int) -> bytes:
        """Documents and first places are written as differences."""
        docs, places, *others = (c[begin:end] for c in columns)
        return _pack(np.diff(docs, prepend=0), np.diff(places, prepend=0).astype(np.int32), *others)

    rows: list[list] = [[], [], []]
    for b in np.flatnonzero(np.diff(done_cuts) + np.diff(told_cuts)).tolist():
        rows[0].append(b)
        rows[1].append(packed(told_columns, *told_cuts[b:b + 2]))
        rows[2].append(packed(done_columns, *done_cuts[b:b + 2]))
    yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())],
                                     names=["bucket", "told", "done"])


_SENT = "bucket int, told binary, done binary"
_FOUND = "doc_id long, first long, last long, repeated boolean"


def _found(table: pa.Table) -> pa.Table:
    """All suffixes of one bucket: those with an earlier copy, and those whose digit has other surroundings too."""
    def places(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Documents and first places, which each task has written as differences."""
        parts = [_unpack([x], [np.int64, np.int32]) for x in packed]
        return tuple(np.concatenate([np.zeros(0, np.int64), *(np.cumsum(p[i], dtype=np.int64) for p in parts)]) for i in (0, 1))

    told, done = table.column("told").to_pylist(), table.column("done").to_pylist()
    doc, first = places(told)
    _, _, length, digit, around, crowded = _unpack(told, [np.int64, np.int32, np.uint32, np.uint32, U64, bool])
    repeated, kinds, _ = _settle(digit, around, doc)
    out = (repeated | (kinds > 1)) & ~crowded  # the task that found a digit crowded has reported its suffixes itself
    more_doc, more_first = places(done)
    _, _, more_length, more_repeated = _unpack(done, [np.int64, np.int32, np.uint32, bool])
    return pa.table({
        "doc_id": np.concatenate([doc[out], more_doc]), "first": np.concatenate([first[out], more_first]),
        "last": np.concatenate([first[out] + length[out], more_first + more_length]),
        "repeated": np.concatenate([repeated[out], more_repeated])})


def _first_pass(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                first, last, digit, around = _anchored(texts, width)
                owner = np.searchsorted(texts.offsets, first, "right") - 1
                base = texts.offsets[owner]
                parts.append((part.column("doc_id").to_numpy(zero_copy_only=False)[owner], first - base, last - base, digit, around))
                size += len(texts.data)
                if size >= _FLUSH:
                    yield from _sent(buckets, parts)
                    parts, size = [], 0
        yield from _sent(buckets, parts)
    return run


def _covered(spans: pa.ListArray, more: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs that a row's spans cover, each from ``first`` up to ``last + more``: row, start and end, in order."""
    flat = spans.flatten()
    if not len(flat):
        return (np.zeros(0, np.int64),) * 3
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    first = flat.field("first").to_numpy() + (row << 40)  # places of different rows are far apart
    order = np.argsort(first)
    start, end = first[order], np.maximum.accumulate((flat.field("last").to_numpy() + (row << 40) + more)[order])
    new = np.r_[True, start[1:] > end[:-1]]
    start, end = start[new], end[np.r_[new[1:], True]]
    row = start >> 40
    return row, start - (row << 40), end - (row << 40)


def _bodies(batch: pa.RecordBatch, rows: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, Texts]]:
    """The texts of the given rows, about ``size`` bytes at a time."""
    taken, texts, held = [], [], 0
    for row in rows.tolist():
        taken.append(row)
        texts.append(zstandard.decompress(batch.column("body")[row].as_py()))
        held += len(texts[-1])
        if held >= size:
            yield np.array(taken), Texts.of(texts)
            taken, texts, held = [], [], 0
    if taken:
        yield np.array(taken), Texts.of(texts)


def _second_pass(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            row, start, end = _covered(batch.column("spans"), 1)
            for rows, texts in _bodies(batch, np.unique(row)):
                runs = slice(*np.searchsorted(row, [rows[0], rows[-1] + 1]))
                count = (end - start)[runs]
                first = np.repeat(start[runs] - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.repeat(np.searchsorted(rows, row[runs]), count)
                at = texts.offsets[text] + first
                parts.append((docs[rows][text], first, first, texts.hashes(at, at + width), texts.hashes(at, at + width, other=True)))
                size += len(first)
                if size >= _FLUSH // 16:
                    yield from _sent(buckets, parts)
                    parts, size = [], 0
        yield from _sent(buckets, parts)
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in sliced(batch, "text"):
            data = texts.data.tobytes()
            bodies = [zstandard.compress(data[a:b], 1) for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bodies, pa.binary())], names=["doc_id", "body"])


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end = _covered(batch.column("spans"), width)
            bounds = np.searchsorted(row, np.arange(len(batch) + 1))
            lengths, kept = [], []
            for i, body in enumerate(batch.column("body")):
                text, runs = zstandard.decompress(body.as_py()), slice(bounds[i], bounds[i + 1])
                lengths.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end[runs].tolist()], [*start[runs].tolist(), len(text)])))
            removed = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), removed),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return run


def without_repeats(docs: DataFrame, width: int = 50, buckets: int | None = None) -> DataFrame:
    """Each document without the bytes of any ``width``-byte string that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (the maximal removed runs, ``start`` and ``end`` in bytes) and ``kept`` (the remaining bytes, which can
    begin or end within a character).  Strings are judged on the input and never cross documents.  Null texts are
    empty, and texts shorter than ``width`` stay whole.

    Suffixes are ordered by their first ``width`` bytes only, the most significant digit first.  The first pass orders
    the suffixes at anchors, one for about 14 bytes: most digits occur in one document, and where whole surroundings
    repeat, all their windows do.  Only windows whose digit occurs in different surroundings are ordered by all bytes.
    ``buckets`` is the number of groups that suffixes are dealt to, by default four for each shuffle partition.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bodies = docs.mapInArrow(_packed, "doc_id long, body binary")

    def settled(sent: DataFrame) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(_found, _FOUND)

    found = saved(settled(docs.mapInArrow(_first_pass(width, buckets), _SENT)), "passages")
    spans = F.collect_list(F.struct("first", "last")).alias("spans")
    open_spans = found.where("not repeated").groupBy("doc_id").agg(spans)
    # A left join like the one below, so that Spark packs and shuffles the bodies once for both.
    rest = settled(bodies.join(open_spans, "doc_id", "left").select("doc_id", "body", "spans").mapInArrow(_second_pass(width, buckets), _SENT))
    repeats = found.union(rest).where("repeated").groupBy("doc_id").agg(spans)
    return (bodies.join(repeats, "doc_id", "left").select("doc_id", "body", "spans")
            .mapInArrow(_cut(width), "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"))
