"""The language of a text: known words first, then shorter and shorter runs of letters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.linear import runs_of, sampled_texts
from capspark.llm.textbytes import U64, Texts, sliced

_SLOTS = 1 << 18
_RUNS = (5, 4, 3, 2, 1)


def _tally(texts: list[bytes], hashed: Callable[[Texts], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes that ``hashed`` finds in the texts and how often each occurs, counted a few texts at a time."""
    keys, times = np.zeros(0, U64), np.zeros(0, np.int64)
    for run in runs_of(texts, 1 << 20):
        more, n = np.unique(hashed(Texts.of(texts[run]).lowered()), return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
        times = np.bincount(place, np.concatenate([times, n]), len(keys)).astype(np.int64)
    return keys, times


@dataclass
class Frequencies:
    """Log frequency of hashed words or runs in each language, less its mean over the languages."""

    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def counted(cls, hashes: list[tuple[np.ndarray, np.ndarray]], most: int, least: int) -> Frequencies:
        """From the hashes seen in each language, with their counts: the ``most`` frequent of those seen ``least`` times or more.

        Each has a slot of its own in a table; of several that want one slot, the most frequent gets it.
        """
        every, place = np.unique(np.concatenate([known for known, _ in hashes]), return_inverse=True)
        total = np.bincount(place, np.concatenate([times for _, times in hashes]), len(every)).astype(np.int64)
        chosen = np.argsort(-total, kind="stable")[:most]
        chosen = every[chosen[total[chosen] >= least]]
        slots = (chosen % U64(_SLOTS)).astype(np.int64)
        _, first = np.unique(slots, return_index=True)
        keys, slots = chosen[first], slots[first]
        counts = np.zeros((len(keys), len(hashes)))
        for j, (known, times) in enumerate(hashes):
            at = np.searchsorted(known, keys)
            at[at == len(known)] = 0
            counts[:, j] = np.log((np.where(known[at] == keys, times[at], 0) + 0.1 if len(known) else 0.1) / (times.sum() + 1))
        table = np.zeros(_SLOTS, U64)
        table[slots] = keys
        logs = np.zeros((_SLOTS, len(hashes)), np.float32)
        logs[slots] = counts - counts.mean(1, keepdims=True)
        return cls(table, logs)

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which are known, and the logs of those."""
        slots = (hashes % U64(_SLOTS)).astype(np.int64)
        known = self.keys[slots] == hashes
        return known, self.logs[slots[known]]


def _runs(texts: Texts, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` characters within the words given, and the number of the word of each."""
    first, after = np.searchsorted(texts.characters, starts), np.searchsorted(texts.characters, ends)
    count = np.maximum(after - first - length + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return texts.hashes(texts.characters[at], texts.characters[at + length]), word


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies | None
    runs: dict[int, Frequencies]

    @classmethod
    def learned(cls, texts: dict[str, list[bytes]]) -> LanguageModel:
        """From texts by language."""
        languages = sorted(texts)
        if not languages:
            return cls([], None, {})
        every = [texts[name] for name in languages]
        words = Frequencies.counted([_tally(t, lambda x: x.hashes(*x.words[:2])) for t in every], 1 << 16, 2)
        return cls(languages, words, {n: Frequencies.counted([_tally(t, lambda x: _runs(x, *x.words[:2], n)[0]) for t in every], 1 << 16, 2) for n in _RUNS})

    def scores(self, texts: Texts) -> np.ndarray:
        """One row per text with the chance of each language.

        Each word adds its log frequencies.  An unknown word adds the mean of those of its known runs of five characters, or
        if it has none, of four, and so on.
        """
        texts = texts.lowered()
        starts, ends, owner = texts.words
        total = np.zeros((len(texts), len(self.languages)))

        def add(rows: np.ndarray, logs: np.ndarray) -> None:
            for j in range(total.shape[1]):
                total[:, j] += np.bincount(rows, logs[:, j], len(total))

        known, logs = self.words.of(texts.hashes(starts, ends))
        add(owner[known], logs)
        left = ~known
        for length, frequencies in self.runs.items():
            starts, ends, owner = starts[left], ends[left], owner[left]
            hashes, word = _runs(texts, starts, ends, length)
            known, logs = frequencies.of(hashes)
            found = np.bincount(word[known], minlength=len(starts))
            add(owner[word[known]], logs / found[word[known]][:, None])
            left = found == 0
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def languages_of(docs: DataFrame, labelled: DataFrame, most: int = 8000) -> DataFrame:
    """``doc_id``, ``language`` and ``score``, its probability, from each document's whole text alone.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labelled`` needs ``doc_id`` and ``lang``, of which up to ``most``
    rows are learned from, the same number of each language as far as they go.  Texts over 50,000 bytes are learned from
    by passages, and only where a language has too few shorter ones.  Null texts and those without a letter
    are ``und`` with score 0, and so is every text if no row has a language.  Repeated rows are scored each.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang")
    texts: dict[str, list[bytes]] = {}
    for _, lang, text in sampled_texts(docs, rows, most, each="lang"):
        texts.setdefault(lang, []).append(text)
    model = LanguageModel.learned(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages or ["und"], object)
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                scores = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lettered"), pa.array(names[scores.argmax(1)], pa.string()), pa.array(scores.max(1))],
                                                 names=["doc_id", "lettered", "language", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = rows.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, "doc_id long, lettered boolean, language string, score double")
    return scored.select("doc_id", F.when(F.col("lettered"), F.col("language")).otherwise("und").alias("language"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
