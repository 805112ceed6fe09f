"""How the words of text sources stray from one another and from their language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capspark.llm.storage import saved

#: For every byte: A-Z in lower case, other letters and all bytes of other alphabets as they are, anything else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TERMS = 1 << 20  # counts that a task holds before it hands them on
_BLOCK = 1 << 12  # terms whose gaps are summed together


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each language and source with their occurrences and documents, summed over many texts at a time."""
    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, spread) in found.items():
            terms = pa.array(list(times), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(times.values(), pa.int64()),
                                              pa.array(map(spread.__getitem__, times), pa.int64())], names=["lang", "source", "term", "times", "docs"])
        found.clear()

    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            words = Counter(text.as_buffer().to_pybytes().translate(LETTERS).split())
            times, spread = found[lang, source]
            for word, n in words.items():
                times[word] += n
            spread.update(words.keys())
        if sum(len(times) for times, _ in found.values()) >= _TERMS:
            yield from told()
    yield from told()


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of ``total`` occurrences in billionths, rounded down, plus 1; exact whole numbers."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * 1000000000) div nullif({total} + 2 * n_terms, 0)")


def _gaps(key: tuple, table: pa.Table) -> pa.Table:
    """Sum the gaps between all sources of a language over one block of its terms.

    Rows without a term hold each source's share for terms that it doesn't have.
    """
    term, source, share = (table.column(c).to_numpy() for c in ("term", "source", "share"))
    absent = np.equal(term, None)
    place, names = pd.factorize(source)
    missing = np.zeros(len(names), np.int64)
    missing[place[absent]] = np.nan_to_num(share[absent].astype(float)).astype(np.int64)
    which = pd.factorize(term[~absent])[0]
    order = np.argsort(which, kind="stable")
    which, place, share = which[order], place[~absent][order], share[~absent][order].astype(np.int64)
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, (1 << 20) // len(names))
    for first in range(0, which[-1] + 1 if len(which) else 0, step):  # so many terms at a time
        part = slice(*np.searchsorted(which, [first, first + step]))
        shares = np.tile(missing[:, None], min(step, which[-1] + 1 - first))
        shares[place[part], which[part] - first] = share[part]
        for i in range(len(names) - 1):
            total[i, i + 1:] += ((shares[i] - shares[i + 1:]) ** 2 // (shares[i] + shares[i + 1:])).sum(1)
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(key[0], len(i)), "source": names[i], "item": names[j], "value": (total + total.T)[i, j]},
                    schema=pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """For each source of each language, how far every other source is from it and which terms it overuses.

    ``docs`` needs ``text``, ``lang`` and ``source``, nulls read as empty; other columns are ignored.  Terms are runs of letters;
    only A-Z are lower-cased, and a language keeps the terms of ``least_docs`` documents or more.  With p and q the
    smoothed shares of a term in billionths, the gap is ``(p - q) ** 2 / (p + q)``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``, the item is another
    source of the language and the value the sum of the gaps over all kept terms.  In part ``term`` it is one of the
    ``top`` terms more frequent here than in the language, by gap.  Equal values rank by item in UTF-8 order.  Repeated rows count each;
    a source without terms is compared too; an empty table gives no rows.

    Each text is counted by itself and added to its task's sums, so what is shuffled are distinct terms, not words.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*named)
    counts = saved(docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_tallied, "lang string, source string, term string, times long, docs long")
                   .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")), "terms")
    spread = counts.groupBy("lang", "term").agg(F.sum("times").alias("all_times"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    kept = saved(counts.drop("docs").join(spread, ["lang", "term"]), "terms")
    languages = kept.groupBy("lang", "term").agg(F.first("all_times").alias("n")).groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    sources = saved(docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                    .join(languages, "lang", "left").na.fill(0, ["total", "n_terms", "lang_total"]), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("times", "total"))

    blocks = F.floor(F.col("n_terms") / _BLOCK) + 1  # each makes a row for every two sources
    rows = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "share").union(
        sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)), "source", F.lit(None).cast("string"), _share("0", "total")))
    pairs = (rows.groupBy("lang", "block").applyInArrow(lambda key, table: _gaps([k.as_py() for k in key], table), "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    p, q = F.col("share"), F.col("usual")
    terms = shares.withColumn("usual", _share("all_times", "lang_total")).where(p > q).select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .union(terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top).select(columns)))
