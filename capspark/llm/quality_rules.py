"""Rules for text quality: fixed counts first, then a calibrated classifier learned from labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.linear import TextScorer, chance, fit, sampled_texts
from capspark.llm.textbytes import Texts, sliced
from capspark.llm.textstats import text_stats

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def learned_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> tuple[TextScorer, float, float]:
    """A scorer, and the slope and offset that turn its score into a probability, from ``most`` rows of each label.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).  Two thirds of the sample fit the
    scorer; the rest, which it hasn't seen, fits the probability.
    """
    rows = [row for label in (0, 1) for row in sampled_texts(docs, labels.where(F.col("quality") == label).select("doc_id", "quality"), most)]
    y = np.array([label for _, label, _ in rows], float)
    if len(set(y)) < 2:  # nothing to tell apart
        return TextScorer(np.zeros(4096), 0.0), 0.0, 10.0 if not len(y) or y[0] else -10.0
    third = np.arange(len(rows)) % 3 == 2
    texts = [text for *_, text in rows]
    scorer = TextScorer.learned([t for t, held in zip(texts, third) if not held], y[~third])
    if len(set(y[third])) < 2:
        return scorer, 1.0, 0.0
    scores = np.concatenate([scorer.scores(Texts.of([t])) for t, held in zip(texts, third) if held])
    slope, offset = fit(scores[:, None], y[third], keep_small=1e-4)
    return scorer, float(slope[0]), offset


def quality_verdicts(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: int = 50, least: float = 0.5) -> DataFrame:
    """Counts, probability of good quality and verdict for each document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns ``doc_id``; ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (see ``text_stats``); ``quality``, the
    probability; ``base_failed``, fewer than ``least_words`` words or more than ``most_repeated`` percent of them in
    repeated runs; and ``kept``, not failed and a probability of ``least`` or more.  Null texts are empty: no words, so
    they fail.  Repeated rows are judged each; without labels only the counts decide.  Texts over 50,000 bytes are learned
    from by passages, and only where a label has too few shorter ones.
    """
    scorer, slope, offset = learned_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in sliced(batch, "text"):
                stats = text_stats(texts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(stats[c], pa.int64()) for c in _COUNTS), pa.array(chance(slope * scorer.scores(texts) + offset))],
                                                 names=["doc_id", *_COUNTS, "quality"])

    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", quality double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
