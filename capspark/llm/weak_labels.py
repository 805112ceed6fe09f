"""Text quality learned without labels, from heuristics that vote."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from capspark.llm.linear import TextScorer, chance, sampled_texts
from capspark.llm.textbytes import Texts, sliced
from capspark.llm.textstats import text_stats

#: Each heuristic: a share of two counts, good up to the first limit and bad from the second on; between them no vote.
HEURISTICS = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.2),
    "marked words": ("n_marked", "n_words", 0.05, 0.3),
    "capitals": ("n_upper", "n_letters", 0.1, 0.4),
    "repeated words": ("n_repeat_words", "n_words", 0.2, 0.6),
    "long words": ("word_chars", "n_words", 6.0, 7.0),
    "repeated lines": ("n_dup_lines", "n_words", 0.01, 0.05),
}


def votes(texts: Texts) -> np.ndarray:
    """One column per heuristic: 1 good, 0 bad, 2 no vote.  Texts without a word get no votes."""
    stats = text_stats(texts)
    out = np.full((len(texts), len(HEURISTICS)), 2)
    for j, (part, whole, good, bad) in enumerate(HEURISTICS.values()):
        share = stats[part] / np.maximum(stats[whole], 1)
        out[share <= good, j] = 1
        out[share >= bad, j] = 0
    out[stats["n_words"] == 0] = 2
    return out


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance of good quality for each pattern of votes, by expectation maximisation.

    Takes turns in estimating how each heuristic votes on good and on bad texts, and how likely each pattern makes
    either.  Starts from a majority in which one vote against a text weighs as much as all others for it, since each
    heuristic looks for another kind of junk.
    """
    good = np.where((patterns == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        logs = np.log(weight.sum(1) + 1)[:, None].repeat(len(patterns), 1)
        for j in range(patterns.shape[1]):
            cast = np.stack([np.bincount(patterns[:, j], w, 3) + 0.1 for w in weight])
            logs += np.log(cast / cast.sum(1, keepdims=True))[:, patterns[:, j]]
        good = chance(logs[1] - logs[0])
    return good


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in sliced(batch, "text"):
            code = votes(texts) @ 3 ** np.arange(len(HEURISTICS))
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64())], names=["votes"])


def quality_scores(docs: DataFrame, most: int = 8000, least: float = 0.5) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is of good quality, and ``kept``, ``least`` or more.

    Needs ``doc_id`` and ``text``; other columns are carried along, but those two names are replaced.  Null and empty
    texts hold nothing to keep: probability 0.  Repeated rows are scored each; an empty table gives no rows.

    All documents vote, and only the count of each pattern of votes, at most 729, reaches the driver.  The patterns'
    posteriors label a sample of ``most`` documents, from which the scorer learns.
    """
    docs = docs.drop("quality", "kept")
    text = F.col("text").cast("string").alias("text")
    counts = docs.select(text).mapInArrow(_voted, "votes long").groupBy("votes").count().toPandas().sort_values("votes")
    codes = counts["votes"].to_numpy(np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    good = dict(zip(codes.tolist(), posteriors(patterns, counts["count"].to_numpy(float)))) if len(codes) else {}
    texts = [text for *_, text in sampled_texts(docs, docs.select("doc_id"), most) if text.strip()]
    coded = np.concatenate([np.zeros(0, int), *(votes(Texts.of([t])) @ 3 ** np.arange(len(HEURISTICS)) for t in texts)])
    scorer = TextScorer.learned(texts, np.array([good.get(int(c), 0.5) for c in coded]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                full = np.bincount(texts.words[2], minlength=len(texts)) > 0
                quality = pa.array(np.where(full, chance(scorer.scores(texts)), 0.0))
                yield pa.RecordBatch.from_arrays([*part.columns, quality], names=[*part.schema.names, "quality"])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, StructField("quality", DoubleType())])
    return docs.mapInArrow(run, schema).withColumn("kept", F.col("quality") >= least)
