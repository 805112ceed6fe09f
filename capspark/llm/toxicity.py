"""Toxicity scores that don't hang on which group a text mentions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.linear import chance, fit, sampled_texts
from capspark.llm.textbytes import U64, Texts, sliced

#: Words for groups of people; swapping one for another of its line must not change how toxic a sentence is.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_TABLE = 1 << 20
_RUNS = (4, 5, 6)  # bytes of the runs within words that count


def _marks(texts: Texts, wanted: np.ndarray | None = None) -> np.ndarray:
    """Which runs of letters occur in which text, each pair once, as text number * table size + place in the table.

    Runs at the start of a word count apart from the same run elsewhere.  With ``wanted``, only places set in it.
    """
    texts = texts.lowered()
    starts, ends, _ = texts.words
    end = np.zeros(len(texts.data), np.int64)
    for_word = np.repeat(ends, ends - starts)
    begun = np.zeros(len(texts.data) + 1, np.int8)
    begun[starts] += 1
    begun[ends] -= 1
    inside = np.cumsum(begun[:-1], dtype=np.int8) > 0
    end[inside] = for_word
    out = []
    for length in _RUNS:
        places = (texts.windows(length) % U64(_TABLE)).astype(np.int64)
        for at, of in ((np.arange(len(places)), places), (head := starts[starts < len(places)], (places[head] * 31 + 17) % _TABLE)):
            if wanted is not None:
                hit = np.flatnonzero(wanted[of])
                at, of = at[hit], of[hit]
            whole = at + length <= end[at]
            out.append((np.searchsorted(texts.offsets, at[whole], "right") - 1) * _TABLE + of[whole])
    return np.unique(np.concatenate(out))


def swapped(text: bytes, groups: tuple[tuple[str, ...], ...] = GROUPS) -> list[bytes]:
    """``text`` with each mention of a group replaced by the next of its line, and so on around.

    Texts that come out unchanged are left out: none without mentions, one for lines of two words.
    """
    following = {word: line for line in groups for word in line}
    mention = re.compile(r"(?i)\b(" + "|".join(map(re.escape, following)) + r")\b")
    plain = text.decode("utf-8", "replace")
    if not mention.search(plain):
        return []

    def other(step: int):
        def replace(found: re.Match) -> str:
            line = following.get(found[0].lower(), (found[0],))
            return line[(line.index(found[0].lower()) + step) % len(line)] if len(line) > 1 else found[0]
        return replace
    return [new.encode() for step in (1, 2) if (new := mention.sub(other(step), plain)).lower() != plain.lower()]


@dataclass
class ToxicityModel:
    """Weights of runs of letters, by place in the table; zero for runs that say nothing."""

    places: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, texts: Texts) -> np.ndarray:
        wanted = np.zeros(_TABLE, bool)
        wanted[self.places] = True
        found = _marks(texts, wanted)
        weight = np.zeros(_TABLE)
        weight[self.places] = self.weights
        return chance(self.offset + np.bincount(found // _TABLE, weight[found % _TABLE], len(texts)))


def learned_toxicity(texts: list[bytes], toxic: np.ndarray, groups: tuple[tuple[str, ...], ...] = GROUPS, penalty: float = 10.0, most: int = 1500) -> ToxicityModel:
    """A model from labelled texts (1 toxic, 0 not).

    The ``most`` runs whose frequency differs most clearly between the labels are its features.  Besides the labels, it
    fits pairs of each text that mentions a group and the same text about another group: ``penalty`` weighs the squared
    difference between their scores.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(0, int), np.zeros(0), -5.0 if not len(texts) or not toxic[0] else 5.0)
    seen = np.zeros((2, _TABLE))
    marks = []
    for i in range(0, len(texts), 256):
        found = _marks(Texts.of(texts[i:i + 256]))
        marks.append(found + i * _TABLE)
        of = toxic[i + found // _TABLE].astype(int)
        for label in (0, 1):
            seen[label] += np.bincount(found[of == label] % _TABLE, minlength=_TABLE)
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    shares, every = seen / n[:, None], (seen.sum(0) + 1) / (n.sum() + 2)
    clear = (shares[1] - shares[0]) / np.sqrt(every * (1 - every) * (1 / n).sum())
    places = np.sort(np.argsort(-clear, kind="stable")[:most])
    places = places[(clear[places] > 5) & (shares[1][places] > 3 * shares[0][places])]  # else long texts gather chance hits
    column = np.full(_TABLE, -1)
    column[places] = np.arange(len(places))

    def features(found: np.ndarray, rows: int) -> np.ndarray:
        out = np.zeros((rows, len(places)), np.float32)
        at = column[found % _TABLE]
        out[found[at >= 0] // _TABLE, at[at >= 0]] = 1
        return out

    x = features(np.concatenate(marks), len(texts))
    others = [(i, other) for i, text in enumerate(texts) for other in swapped(text, groups)]
    pairs = x[[i for i, _ in others]] - features(_marks(Texts.of([t for _, t in others])), len(others)) if others else None
    again = np.repeat(np.arange(len(x)), np.where(toxic == 1, max(1, n[0] // n[1]), 1))  # both labels weigh alike
    weights, offset = fit(x[again], toxic[again], pairs=pairs, penalty=penalty)
    return ToxicityModel(places, weights, offset)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = 3000) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is toxic, from its whole text alone.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` needs ``doc_id`` and ``toxic`` (1, 0 or null), of which up
    to ``most`` rows of each value are learned from.  Texts over 50,000 bytes are learned from by passages, and only where
    a value has too few shorter ones.  Null and empty texts get the score of a text without any known
    run.  Repeated rows are scored each; without labels of both kinds all scores are alike.
    """
    rows = [row for label in (0, 1) for row in sampled_texts(docs, labels.where(F.col("toxic") == label).select("doc_id", "toxic"), most)]
    model = learned_toxicity([text for *_, text in rows], np.array([label for _, label, _ in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(texts), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
