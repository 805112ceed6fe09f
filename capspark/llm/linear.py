"""Logistic regression over hashed words and character n-grams, and the bounded samples it learns from."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capspark.llm.textbytes import U64, Texts

_PARTS = 64  # of the rows with one value, each ranked by itself


def sampled_texts(docs: DataFrame, rows: DataFrame, most: int, longest: int = 50_000, each: str | None = None) -> list[tuple]:
    """Up to ``most`` rows of ``rows`` (``doc_id`` and others) with their document's text, as (others ..., text as bytes).

    Takes those whose hashed ids come first, so that the choice doesn't depend on how the tables are stored; with
    ``each``, the same number for each value of that column as far as they go.  Texts of more than ``longest`` bytes
    come after all others, and five passages from all over such a text stand for it; so the driver never holds more than
    ``most * longest`` bytes, and what only long texts show is learned too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long = docs.where(F.octet_length(text) > longest).select("doc_id").distinct().withColumn("_long", F.lit(True))
    ranked, order = rows.join(long, "doc_id", "left"), [F.col("_long").isNotNull(), F.xxhash64("doc_id"), *rows.columns]
    if each:
        # First within parts of a value's rows, so that no task ranks all rows of a frequent value.
        for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))], []):
            turn = F.row_number().over(Window.partitionBy(each, *part).orderBy(*order))
            ranked = ranked.withColumn("_turn", turn).where(F.col("_turn") <= most)
        order = ["_turn", each]
    chosen = ranked.orderBy(*order).limit(most).select(rows.columns)
    size = longest // 20 - 1  # characters of up to four bytes
    passages = f"concat_ws('\n', transform(sequence(0, 4), i -> substr(_text, cast(1 + i * (length(_text) - {size}) div 4 as int), {size})))"
    found = (docs.select("doc_id", text.alias("_text")).join(F.broadcast(chosen), "doc_id")
             .withColumn("_text", F.expr(f"encode(if(octet_length(_text) > {longest}, {passages}, _text), 'UTF-8')"))
             .select("doc_id", *(c for c in rows.columns if c != "doc_id"), "_text"))
    table = found.toArrow().to_pydict()
    return sorted(zip(*table.values()), key=lambda row: (row[0], str(row[1:-1])))


def runs_of(texts: list[bytes], size: int = 1 << 18, most: int | None = None) -> Iterator[slice]:
    """Runs of texts with about ``size`` bytes each, up to ``most`` texts; working memory is many times that of the texts at hand."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size or i - first == most:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


class Shares:
    """A matrix of each row's counts by their sum, with a factor for each column.

    The counts stay whole numbers in the fewest bytes that hold them, mostly one, and become floats a run of rows at a time.
    """

    __array_ufunc__ = None  # an array times this matrix is left to __rmatmul__

    def __init__(self, counts: list[np.ndarray]):
        self.counts = counts
        self.rows = 1 / np.maximum(np.concatenate([c.sum(1) for c in counts]), 1).astype(np.float32)
        self.shape = len(self.rows), counts[0].shape[1]
        self.columns = np.ones(self.shape[1], np.float32)
        self.parts = np.split(np.arange(len(self.rows)), np.cumsum([len(c) for c in counts])[:-1])

    def __len__(self) -> int:
        return len(self.rows)

    def __matmul__(self, v: np.ndarray) -> np.ndarray:
        v = v * self.columns
        return np.concatenate([c.astype(np.float32) @ v for c in self.counts]) * self.rows

    def __rmatmul__(self, v: np.ndarray) -> np.ndarray:
        v = v * self.rows
        return sum(v[part] @ c.astype(np.float32) for part, c in zip(self.parts, self.counts)) * self.columns

    def spread(self) -> np.ndarray:
        """The root of the mean square of each column."""
        return np.sqrt(sum(self.rows[part] ** 2 @ c.astype(np.float32) ** 2 for part, c in zip(self.parts, self.counts)) / len(self)) * self.columns


def fit(x: np.ndarray | Shares, y: np.ndarray, keep_small: float = 1e-3, pairs: np.ndarray | None = None, penalty: float = 0.0,
        steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression of ``y`` (0 to 1) on the rows of ``x``, by accelerated gradient steps.

    ``keep_small`` weighs the squared weights.  ``penalty`` weighs the mean squared change of the score over ``pairs``,
    rows of feature differences between texts that ought to score alike.
    """
    x, y = x if isinstance(x, Shares) else x.astype(np.float32, copy=False), y.astype(np.float32)
    small = np.append(np.full(x.shape[1], keep_small, np.float32), np.float32(0))  # the last weight is the offset
    pairs = None if pairs is None or not len(pairs) else np.hstack([pairs, np.zeros((len(pairs), 1))]).astype(np.float32)

    def back(errors: np.ndarray) -> np.ndarray:
        return np.append(errors @ x, errors.sum())

    def curved(v: np.ndarray) -> np.ndarray:
        out = back(x @ v[:-1] + v[-1]) / (4 * len(x)) + small * v
        return out if pairs is None else out + penalty * (pairs.T @ (pairs @ v)) / len(pairs)

    v = np.ones(len(small), np.float32)
    for _ in range(20):
        v = curved(v / np.linalg.norm(v))
    rate = 1 / (1.1 * np.linalg.norm(v) + 1e-9)
    w = before = np.zeros(len(small), np.float32)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        slope = back(1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30))) - y) / len(x) + small * ahead
        if pairs is not None:
            slope += penalty * (pairs.T @ (pairs @ ahead)) / len(pairs)
        w, before = ahead - rate * slope, w
    return w[:-1].astype(np.float64), float(w[-1])


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


@dataclass
class TextScorer:
    """A linear score of the shares that hashed words and three-byte runs have in a text."""

    weights: np.ndarray
    offset: float

    @staticmethod
    def places(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all words and three-byte runs in a table of ``size``, where their texts begin in either list.

        A word that repeats the one before it counts as place 0, whatever it is.  Runs from the last two bytes of a text
        cross into the next one; callers leave them out.
        """
        starts, ends, owner = texts.words
        hashes = texts.hashes(starts, ends)
        words = (hashes % U64(size)).astype(np.int64)
        words[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] = 0
        runs = np.zeros(len(texts.data), np.int64)
        windows = texts.windows(3)
        runs[:len(windows)] = (windows >> U64(20)) % U64(size)
        return words, np.searchsorted(owner, np.arange(len(texts) + 1)), runs

    @classmethod
    def counts(cls, texts: Texts, size: int) -> np.ndarray:
        """How often each place of a table of ``size`` comes up in each text."""
        out = []
        words, bounds, runs = cls.places(texts, size)
        for i in range(len(texts)):
            every = np.concatenate([words[bounds[i]:bounds[i + 1]], runs[texts.offsets[i]:max(texts.offsets[i], texts.offsets[i + 1] - 2)]])
            row = np.bincount(every, minlength=size)
            out.append(row.astype(np.min_scalar_type(row.max())))
        return np.stack(out)

    @classmethod
    def learned(cls, texts: list[bytes], y: np.ndarray, size: int = 4096) -> TextScorer:
        """From texts and the chance that each belongs to class 1."""
        if not texts:
            return cls(np.zeros(size), 0.0)
        x = Shares([cls.counts(Texts.of(texts[run]), size) for run in runs_of(texts, most=256)])  # the driver's largest table
        spread = x.spread()
        x.columns = (1 / (spread + spread.mean())).astype(np.float32)
        weights, offset = fit(x, y)
        return cls(weights * x.columns, offset)

    def scores(self, texts: Texts) -> np.ndarray:
        words, bounds, runs = self.places(texts, len(self.weights))
        ends = np.maximum(texts.offsets[:-1], texts.offsets[1:] - 2)
        total = np.append(0, np.cumsum(self.weights[words]))
        of_runs = np.append(0, np.cumsum(self.weights[runs]))
        count = np.diff(bounds) + ends - texts.offsets[:-1]
        return self.offset + (total[bounds[1:]] - total[bounds[:-1]] + of_runs[ends] - of_runs[texts.offsets[:-1]]) / np.maximum(count, 1)
