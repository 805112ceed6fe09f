"""Near-duplicate documents by sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.components import connected_components
from capspark.llm.storage import saved
from capspark.llm.textbytes import U64, Texts, mix, sliced

_EMPTY = U64((1 << 64) - 1)
_FOLD = U64(0x9FB21C651E98DF25)
_TURNS = np.arange(1, 1 << 12, dtype=U64) * _FOLD


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, sorted, and where each text's hashes begin.

    Letters A-Z count as lower case.  A text with fewer words has one shingle, all its words; one without words none.
    """
    texts = texts.lowered()
    starts, ends, owner = texts.words
    words = texts.hashes(starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    # A shingle starts at every word with enough words after it, and at the first word of a short text.
    length = np.minimum(width, counts)[owner]
    at = np.flatnonzero((np.arange(len(words)) - first[owner] + length) <= counts[owner])
    length, owner = length[at], owner[at]
    out = words[at]
    for j in range(1, width):
        more = length > j
        out[more] = mix(out[more] * _FOLD + words[at[more] + j])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[keep], np.searchsorted(owner[keep], np.arange(len(texts) + 1))


def sketches(items: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; two sets agree in a bin with probability near their Jaccard similarity.

    In each round every item falls into one bin by hash and the smallest value of the earliest round stays.  Most sets
    fill all bins in a few rounds.  Rounds from ``bins`` on serve one bin each with all items, so none stays empty.
    """
    sets = len(bounds) - 1
    out = np.full((sets, bins), _EMPTY, U64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for turn in range(2 * bins):
        if not len(items):
            break
        value = mix(items + _TURNS[turn])
        into = (value & U64(0xFFFF)) % U64(bins) if turn < bins else np.full(len(items), turn - bins)
        np.minimum.at(out.reshape(-1), owner * bins + into.astype(np.int64), U64(turn << 48) | (value >> U64(16)))
        active = owner[np.r_[True, owner[1:] != owner[:-1]]]
        open_sets = np.zeros(sets, bool)
        open_sets[active] = (out[active] == _EMPTY).any(1)
        left = open_sets[owner]
        items, owner = items[left], owner[left]
    return out


def _sketched(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                items, bounds = shingle_sets(texts, width)
                sizes = np.diff(bounds)
                keys = np.zeros((len(part), bands), U64)
                for j, row in enumerate(sketches(items, bounds, bands * rows).reshape(-1, bands, rows).transpose(2, 0, 1)):
                    keys = mix(keys * _FOLD + row + U64(j))
                keys = mix(keys + np.arange(bands, dtype=U64))
                sums = [np.r_[U64(0), np.cumsum(mix(items * U64(k)))] for k in (3, 5)]
                sums = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                ends = np.arange(0, bands * len(part) + 1, bands, dtype=np.int32)
                data = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                    pa.array([packer.compress(data[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "body"])
    return run


def _verified(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64).to_pydict()
                bodies = dict(zip(part["a"] + part["b"], part["body_a"] + part["body_b"]))
                place = {doc: i for i, doc in enumerate(bodies)}
                items, bounds = shingle_sets(Texts.of([unpacker.decompress(x) for x in bodies.values()]), width)
                sets = [items[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
                linked = []
                for a, b in zip(part["a"], part["b"]):
                    x, y = sets[place[a]], sets[place[b]]
                    joint = np.sort(np.concatenate([x, y]))
                    both = int((joint[1:] == joint[:-1]).sum())
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_pydict({"a": part["a"], "b": part["b"], "linked": linked},
                                                 schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_())]))
    return run


def _linked_in_tiles(width: int, percent: int):
    """Links between components among the members of one bucket, or of two of its tiles."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        bucket, low, high = (k.as_py() for k in key)
        ids, groups, tile = (table.column(c).to_numpy() for c in ("doc_id", "component", "tile"))
        found: list[tuple[int, int]] = []
        if len(np.unique(groups)) > 1:
            bands = np.vstack(table.column("bands").to_numpy())
            band = np.argmax(bands == bucket, axis=1)[0]
            unpacker = zstandard.ZstdDecompressor()
            items, bounds = shingle_sets(Texts.of([unpacker.decompress(x) for x in table.column("body").to_pylist()]), width)
            sizes, order = np.diff(bounds), np.argsort(items, kind="stable")
            owners, items_sorted = np.repeat(np.arange(len(ids)), sizes)[order], items[order]
            begin, end = np.searchsorted(items_sorted, items, "left"), np.searchsorted(items_sorted, items, "right")
            for i in np.flatnonzero(tile == low).tolist():
                # Compared where both first meet: other bands that they share have a bucket of their own.
                other = (groups != groups[i]) & (tile == high) & ((ids > ids[i]) | (low != high)) & ~(bands[:, :band] == bands[i, :band]).any(1)
                other &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                if not other.any():
                    continue
                a, count = begin[bounds[i]:bounds[i + 1]], (end - begin)[bounds[i]:bounds[i + 1]]
                at = np.repeat(a - np.cumsum(count) + count, count) + np.arange(count.sum())
                both = np.bincount(owners[at], minlength=len(ids))
                for j in np.flatnonzero(other & (100 * both >= percent * (sizes + sizes[i] - both))).tolist():
                    found.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 32, rows: int = 5, tile: int = 1024) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, itself included) and ``kept`` (it is that
    smallest id).  Null, empty and wordless texts have no shingles and stay alone; an empty table gives no rows.

    Documents with equal sets are one node from the start.  Nodes that share a band of their sketches are candidates.
    Each band bucket first compares its members with its smallest one only.  Buckets that still hold several components
    then compare members of different ones, in groups of two tiles of about ``tile`` members, and report only links.  So
    each candidate pair is either compared on its full sets or already connected, and no table ever holds all pairs.  A pair at the
    threshold misses all bands with a probability of about ``(1 - 0.8 ** rows) ** bands``, 3 in a million.
    """
    every = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(
        _sketched(width, bands, rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, body binary"), "sketches")
    keys = ["set_a", "set_b", "n_shingles"]
    nodes = saved(every.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("node")), "nodes")
    own = every.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = own.select(F.explode("bands").alias("bucket"), "doc_id")
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(members.join(buckets.hint("rebalance"), "bucket"), "buckets")

    # Both sides of the joins below grow with the documents, so neither is ever broadcast.  A document has a lead for each
    # band at most, and travels once to meet them all and then once to each of them.
    leads = members.groupBy("doc_id").agg(F.collect_set("lead").alias("leads"))
    candidates = saved(every.select("doc_id", "bands", "body").join(leads.hint("merge"), "doc_id"), "candidates")
    lower = candidates.where("array_contains(leads, doc_id)").select(F.col("doc_id").alias("a"), F.col("body").alias("body_a"))
    upper = candidates.select(F.explode(F.array_remove("leads", F.col("doc_id"))).alias("a"), F.col("doc_id").alias("b"), F.col("body").alias("body_b"))
    first = saved(upper.join(lower.hint("merge"), "a").select("a", "b", "body_a", "body_b")
                  .mapInArrow(_verified(width, percent), "a long, b long, linked boolean"), "links")
    groups = connected_components(first.where("linked"))
    known = saved(
        members.join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
        .join(groups.select(F.col("node").alias("lead"), F.col("component").alias("lead_component")).hint("merge"), "lead", "left")
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                F.coalesce("lead_component", "lead").alias("lead_component")), "members")
    mixed = (known.groupBy("bucket").agg(F.max((F.col("component") != F.col("lead_component")).cast("int")).alias("open"), F.ceil(F.count("*") / tile).alias("tiles"))
             .where("open = 1").drop("open"))
    texts = saved(known.join(mixed.hint("rebalance"), "bucket").select("bucket", "doc_id", "component", "tiles"), "members")
    dealt = (texts.join(candidates.select("doc_id", "bands", "body").hint("merge"), "doc_id").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "doc_id", "component", "tile", "bands", "body"))
    second = saved(dealt.groupBy("bucket", "low", "high").applyInArrow(_linked_in_tiles(width, percent), "a long, b long"), "links")
    groups = connected_components(first.where("linked").select("a", "b").union(second))
    classes = nodes.join(groups, "node", "left").select(*keys, F.coalesce("component", "node").alias("component"))
    return (every.select("doc_id", *keys).join(classes, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))
