"""Two tokenizers side by side: where their tokens end together, and which tokens meet most often."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from capspark.llm.packing import encoder, tokenizer_path
from capspark.llm.storage import saved

#: Links that a task sorts at a time, buckets that their pairs are dealt to, and stretches that a worker remembers.
_LINKS, _BUCKETS, _STRETCHES = 1 << 21, 128, 1 << 19
_LONG = 2000  # characters; the faster encoder fails on very long white space
_CUT = re.compile(r"(?<=\S)(?= .)", re.S)  # a space that ends the text stays with its word, as the second encoder adds none to an empty text


def pieces_path() -> str:
    """The default file of the second tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Aligner(dict):
    """Both tokenizers' tokens for stretches of text that begin with a space.

    A stretch gives its number of tokens on either side, the linked pairs (second id, then first id, 32 bits each) and its
    groups as text, or None if one side's bytes aren't the stretch's.  No token of either side reaches from a character into a space
    after it, so a text's tokens are those of its stretches, and each stretch is aligned once.
    """

    def __init__(self, vocabulary: str, pieces: str):
        super().__init__()
        self.first = encoder(vocabulary)
        self.values = {i: token for token, i in self.first.ranks.items()}
        self.whole = Tokenizer.from_file(vocabulary)
        self.whole.encode_special_tokens = True  # names of special tokens in a text are plain text
        self.second = SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.parts = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.cuts = not any(re.search("[^▁]▁", n) for n in names)

    def __missing__(self, stretch: str) -> tuple[int, int, bytes, str] | None:
        data = stretch.encode()
        a = self.whole.encode(stretch, add_special_tokens=False).ids if len(stretch) > _LONG else self.first.whole(stretch)
        b = self.second.encode(stretch[1:], num_threads=1)  # which puts the space back
        found = None
        if b"".join(map(self.values.__getitem__, a)) == data == b"".join(map(self.parts.__getitem__, b)):
            pairs, groups = array("q"), []
            at = i = j = left = right = 0
            while i < len(a):
                start, other = i, j
                at = left = left + len(self.values[a[i]])
                i += 1
                while at != right:  # take tokens on the side that lies behind until both end at one byte
                    if right < left:
                        right += len(self.parts[b[j]])
                        j += 1
                    else:
                        left += len(self.values[a[i]])
                        i += 1
                    at = left
                pairs.append(b[j - 1] << 32 | a[i - 1])
                groups.append(",".join(map(str, a[start:i])) + "|" + ",".join(map(str, b[other:j])))
            found = len(a), len(b), pairs.tobytes(), ";".join(groups)
        if len(stretch) <= 40:
            if len(self) >= _STRETCHES:
                self.clear()
            self[stretch] = found
        return found

    def of(self, text: str) -> tuple[int, int, bytes, str]:
        """The same for a whole text; nothing on either side if it is empty or can't be aligned."""
        parts = [self[x] for x in (_CUT.split(" " + text) if self.cuts else [" " + text])] if text else [None]
        if None in parts:
            return 0, 0, b"", ""
        a, b, pairs, groups = zip(*parts)
        return sum(a), sum(b), b"".join(pairs), ";".join(groups)


@cache
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """One per worker process."""
    return Aligner(vocabulary, pieces)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Columns of equal length."""
    data = zstandard.decompress(data)
    n, out, at = len(data) // sum(np.dtype(k).itemsize for k in kinds), [], 0
    for kind in kinds:
        out.append(np.frombuffer(data, kind, n, at))
        at += out[-1].nbytes
    return out


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                     ("run", pa.int64()), ("place", pa.int32()), ("bucket", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])


def _runs(vocabulary: str, pieces: str):
    """Rows of documents, and sorted runs of how often each holds each pair, cut into buckets by the pair's second id."""
    def rows(**columns: list) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)

    def spilled(run: int, links: list[bytes]) -> Iterator[pa.RecordBatch]:
        every = np.frombuffer(b"".join(links), np.int64)
        if not len(every):
            return
        pairs, which = np.unique((every >> 32) % _BUCKETS << 56 | every, return_inverse=True)
        which *= len(links)
        which += np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
        records, times = np.unique(which, return_counts=True)
        owner = records // len(links)
        first = np.searchsorted(owner, np.arange(len(pairs) + 1))
        total = np.add.reduceat(times, first[:-1])
        edges = np.searchsorted(pairs >> 56, np.arange(_BUCKETS + 1))
        found = [(k, x, y) for k, (x, y) in enumerate(zip(edges, edges[1:])) if x < y]
        yield rows(run=[run] * len(found), bucket=[k for k, *_ in found], pairs=[_packed(pairs[x:y], total[x:y]) for _, x, y in found],
                   records=[_packed(owner[(r := slice(first[x], first[y]))] - x, records[r] % len(links), times[r]) for _, x, y in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(vocabulary, pieces).of, TaskContext.get().partitionId() << 32
        links: list[bytes] = []
        held = 0
        for batch in batches:
            done: list[tuple] = []
            size = 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                a, b, pairs, groups = align(text.as_py() or "")
                done.append((doc, a, b, len(pairs) // 8, groups, number, len(links)))
                links.append(pairs)
                held += len(pairs) // 8
                size += len(groups)
                if held >= _LINKS:
                    yield from spilled(number, links)
                    links, held, number = [], 0, number + 1
                if size >= 1 << 24:
                    yield rows(**dict(zip(_SCHEMA.names, map(list, zip(*done)))))
                    done, size = [], 0
            if done:
                yield rows(**dict(zip(_SCHEMA.names, map(list, zip(*done)))))
        yield from spilled(number, links)
    return run


def _counted(table: pa.Table) -> pa.Table:
    """Merge one bucket's runs: for each run, the corpus-wide count of each of its pairs, negative if its second id has none higher."""
    def stream(place: int, data: bytes) -> Iterator[tuple[int, int, int]]:
        pairs, total = _unpacked(data, "i8", "i8")
        for i in range(0, len(pairs), 4096):
            yield from ((pair, place, n) for pair, n in zip(pairs[i:i + 4096].tolist(), total[i:i + 4096].tolist()))

    runs = table.column("run").to_pylist()
    back = [array("q") for _ in runs]
    merged = heapq.merge(*(stream(i, data) for i, data in enumerate(table.column("pairs").to_pylist())))
    for _, side in groupby(merged, lambda x: x[0] >> 32):
        met, counts = [], defaultdict(int)
        for pair, place, n in side:
            met.append((pair, place))
            counts[pair] += n
        highest = max(counts.values())
        for pair, place in met:
            back[place].append(-highest if counts[pair] == highest else counts[pair])
    return pa.table({"run": runs, "bucket": table.column("bucket"), "counts": pa.array([zstandard.compress(x.tobytes(), 1) for x in back], pa.binary())})


def _summed(table: pa.Table) -> pa.Table:
    """Bring the counts of one run's pairs back to its documents."""
    records, counts = {}, {}
    for bucket, r, c in zip(*(table.column(x).to_pylist() for x in ("bucket", "records", "counts"))):
        (records if r is not None else counts)[bucket] = r if r is not None else c
    best, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for bucket, data in records.items():
        pair, doc, times = _unpacked(data, "i8", "i8", "i8")
        count = _unpacked(counts[bucket], "i8")[0][pair]
        if (more := doc.max() + 1 - len(best)) > 0:
            best, total = np.pad(best, (0, more)), np.pad(total, (0, more))
        np.add.at(best, doc, times * (count < 0))
        np.add.at(total, doc, times * np.abs(count))
    return pa.table({"run": [table.column("run")[0].as_py()] * len(best), "place": pa.array(np.arange(len(best)), pa.int32()), "n_best": best, "count_sum": total})


def align_tokenizers(docs: DataFrame, groups: Column | None = None, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How a byte-level BPE (A) and a sentencepiece model (B) cut each text, and how common the pairs are that they link.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Both read the text with a space before it.
    Returns ``doc_id``; ``n_a`` and ``n_b``, tokens; ``groups``, the ids between places where tokens of both end
    (``a1,a2|b1;a3|b2,b3``); ``n_groups``; ``n_links``, tokens of A and B that end together; ``count_sum``, the links
    that hold the same pair anywhere in ``docs``, summed over this document's; ``n_best``, its links whose pair is the
    most frequent of all with that token of B, ties included.  Give ``groups`` as an expression over that column to keep only a digest of it.
    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens.  Repeated rows
    count and are returned each; an empty table gives no rows.

    Every task writes sorted, compressed runs of (pair, document) records, dealt to buckets by the token of B.  One merge
    for each bucket counts its pairs and sends the counts back to the runs.  Each run sends a pair once however many documents hold it, so a
    common token makes no large group, and the documents of a run are put together by run.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _runs(vocabulary or tokenizer_path(), pieces or pieces_path()),
        "doc_id long, n_a long, n_b long, n_links long, groups string, run long, place int, bucket int, pairs binary, records binary")
    rows = saved(rows.withColumn("groups", F.when(F.col("place").isNotNull(), F.col("groups") if groups is None else groups)), "alignment")
    runs = rows.where("bucket is not null")
    counts = runs.select("run", "bucket", "pairs").groupBy("bucket").applyInArrow(_counted, "run long, bucket int, counts binary")
    parts = runs.select("run", "bucket", "records", F.lit(None).cast("binary").alias("counts")).union(
        counts.select("run", "bucket", F.lit(None).cast("binary"), "counts"))
    sums = parts.groupBy("run").applyInArrow(_summed, "run long, place int, n_best long, count_sum long")
    zero = F.lit(0).cast("long")
    return rows.where("place is not null").join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups")
