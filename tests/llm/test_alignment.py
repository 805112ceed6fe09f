"""Alignment of two tokenizers against a plain reading of both.  All texts are made up."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from capspark.llm import alignment
from capspark.llm.alignment import align_tokenizers, pieces_path
from capspark.llm.packing import tokenizer_path

ODD = [None, "", " ", "  ", "\n", " lead", "tail  ", "a  b \n c", "é ß 漢字 \U0001f600 x", "▁x", "<|endoftext|> </s><s> <0x0A>", "x\x1c y\x00z", "　a\xa0b", "don't 'tis it's", "1234567 89", "a\tb\r\n", "é ﬁ", " " * 30_000, "ab-" * 3000]


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    with open(tokenizer_path(), encoding="utf-8") as file:
        vocabulary = {i: token for token, i in json.load(file)["model"]["vocab"].items()}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    first, second = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=pieces_path())
    first.encode_special_tokens = True
    out, links, count = {}, {}, Counter()
    for doc, text in texts.items():
        data = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        values = [bytes(byte[c] for c in vocabulary[i]) for i in a]
        parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(values) != data or b"".join(parts) != data:
            out[doc], links[doc] = (0, 0, 0, ""), []
            continue
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in ([values, parts] if len(data) < 2000 else [[], []])]
        if len(data) >= 2000:
            for side, to in ((values, ends[0]), (parts, ends[1])):
                for value in side:
                    to.append((to[-1] if to else 0) + len(value))
        groups, at = defaultdict(lambda: ([], [])), sorted(set(ends[0]) & set(ends[1]))
        for k, ids in enumerate((a, b)):
            place = 0
            for i, end in zip(ids, ends[k]):
                groups[place][k].append(i)
                place += end == at[min(place, len(at) - 1)]
        other = dict(zip(ends[1], b))
        links[doc] = [(i, other[end]) for i, end in zip(a, ends[0]) if end in other]
        count.update(links[doc])
        out[doc] = len(a), len(b), len(at), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for _, (x, y) in sorted(groups.items()))
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return {doc: (*out[doc][:3], len(links[doc]), sum(count[x] == highest[x[1]] for x in links[doc]), sum(count[x] for x in links[doc]), out[doc][3]) for doc in texts}


@pytest.mark.parametrize("links", [50, 1 << 21])
def test_alignment_equals_a_plain_reading(spark, monkeypatch, links):
    monkeypatch.setattr(alignment, "_LINKS", links)  # short runs: many are merged
    r = random.Random(4)
    texts = dict(enumerate(ODD + [" ".join("".join(r.choices("abcdeé-.'\n", k=r.randint(1, 9))) for _ in range(80)) for _ in range(30)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("run", F.lit("x")).repartition(4)
    got = {row.doc_id: tuple(row)[1:] for row in align_tokenizers(docs).collect()}
    assert got == _plain(texts)


def test_a_text_may_end_with_one_space(spark):
    texts = dict(enumerate(["word ", "two words ", "a. \n b ", "é ", "x", "<|endoftext|> "]))
    rows = align_tokenizers(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == _plain(texts) and all(row.n_a for row in rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the same text"), (1, "the same text")], "doc_id long, text string")
    rows = align_tokenizers(docs, F.sha2("groups", 256)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and len(rows[0].groups) == 64 and rows[0].count_sum == 2 * rows[0].n_links == 2 * rows[0].n_best
    assert align_tokenizers(docs.where("false")).count() == 0
