"""Documents as token ids in training sequences of a fixed length, with next to no padding."""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, cached_property

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{9999}")  # the fast encoder fails on a million of them
_TOKENS = 1 << 22  # tokens that a task holds back to choose from
_WORDS = 1 << 19  # words whose ids a worker remembers


def tokenizer_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Unsafe(Exception):
    """Cutting at this space could change the ids."""


class Encoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers, by a byte-level BPE vocabulary file.

    A space before a word always opens a new piece, so a text's ids are those of its words joined, and each word is
    encoded once.  Texts with other white space beside a space are encoded whole.  Texts that contain one of the file's
    added tokens, such as an end marker, go through the slower ``tokenizers``, which gives those tokens their own ids;
    so do texts with very long white space.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        # The file writes printable bytes as themselves and the others as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        with open(vocabulary, encoding="utf-8") as file:
            data = json.load(file)
        self.vocabulary, self.added = vocabulary, [t["content"] for t in data["added_tokens"]]
        self.ranks = {bytes(byte[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in self.added}
        self.whole = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.vocabulary)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Unsafe
        if len(self) >= _WORDS:
            self.clear()
        self[word] = ids = array("I", self.whole(" " + word)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.added) or _LONG_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        try:
            return array("I", self.whole(first)).tobytes() + b"".join(map(self.__getitem__, words))
        except _Unsafe:
            return array("I", self.whole(text)).tobytes()


@cache
def encoder(vocabulary: str) -> Encoder:
    """One per worker process."""
    return Encoder(vocabulary)


def fillings(counts: Counter, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Multisets of lengths that together use up ``counts``, each with the number of sequences filled that way.

    Each starts with the longest length left.  A bitset of the sums that the others can reach shows the smallest
    slack possible; walking back through the bitsets tells which lengths make that sum.
    """
    counts = Counter({k: v for k, v in counts.items() if v > 0})
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        room = capacity - longest
        within = (1 << room + 1) - 1
        sums, taken = [1], []
        for length in reversed(lengths[:bisect_right(lengths, room)]):
            for _ in range(min(counts[length], room // length)):
                sums.append((sums[-1] | sums[-1] << length) & within)
                taken.append(length)
            if sums[-1] >> room & 1:
                break
        counts[longest] += 1
        used, at = Counter([longest]), sums[-1].bit_length() - 1
        for before, length in zip(reversed(sums[:-1]), reversed(taken)):
            if not before >> at & 1:
                used[length] += 1
                at -= length
        times = min(counts[length] // n for length, n in used.items())
        yield dict(used), times
        for length, n in used.items():
            counts[length] -= n * times
            if not counts[length]:
                lengths.remove(length)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _packed(vocabulary: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = encoder(vocabulary).ids, array("I", [end]).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = defaultdict(list)
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows: list[tuple] = []
            for lengths, times in fillings(Counter({k: len(v) for k, v in waiting.items()}), capacity):
                for _ in range(times):
                    offset = 0
                    for length, n in lengths.items():
                        for _ in range(n):
                            rows.append((*waiting[length].pop(), sequence, offset))
                            offset += length
                    sequence += 1
                if len(rows) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
            waiting.clear()

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + closing
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    waiting[len(piece) // 4].append((doc, start, len(piece) // 4, piece, total))
                held += total
                if held >= _TOKENS:
                    yield from placed()
                    held = 0
        yield from placed()
    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 0) -> DataFrame:
    """Token ids of all documents, each followed by the id ``end``, placed in sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there).  Null and empty texts hold only ``end``; repeated rows are
    packed once each; an empty table gives no rows.

    Documents are cut every ``capacity`` ids, and the remainders of the few thousand documents that a task holds are
    matched by length.  Nothing is shuffled: each task fills its own sequences and leaves at most its last few short.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _packed(vocabulary or tokenizer_path(), capacity, end),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
