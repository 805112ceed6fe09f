"""Counts, secrets and ids on random, long and hostile texts, against plain Python.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capspark.llm import queries
from capspark.llm.packing import pack_documents, tokenizer_path
from capspark.llm.secrets import ACCESS, ASSIGN, HEX, find_secrets, without_secrets
from capspark.llm.textbytes import Texts
from capspark.llm.textstats import text_stats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _odd_texts(n: int, pieces: list[str]) -> list[str]:
    r = random.Random(3)
    return ["".join(r.choices(pieces, k=r.randint(0, 60))) for _ in range(n)]


def test_counts_equal_a_plain_reading():
    texts = _odd_texts(400, ["a", "b", "ab", " ", " ", "\n", "\n", "\t", "é", "漢", "#", "$|", "a b a b a b ", "\r\n", "x" * 90, "\x0b"]) + ["", " ", "\n\n"]
    stats = text_stats(Texts.of([t.encode() for t in texts]))
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert [stats[c][i] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)], text


@pytest.mark.parametrize("size", [64, 1024, 2048, 1 << 16])
def test_two_letter_patterns_hash_apart(size):
    turned = np.array([bin(i).count("1") % 2 for i in range(size)], np.uint8)
    texts = Texts.of([(97 + turned).tobytes(), (98 - turned).tobytes()])
    for other in (False, True):
        first, second = texts.hashes(np.array([0, size]), np.array([size, 2 * size]), other)
        assert first != second


def _base_spans(text: str) -> list[tuple[int, str, int]]:
    spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    spans += [(m.start(), k, m.end()) for k, p, least in ((1, r"AKIA[A-Z0-9]+", 20), (2, r"[0-9a-f]+", 24)) for m in re.finditer(p, text) if len(m[0]) >= least]
    return [(a, ("assign", "access", "hex")[k], b) for a, k, b in sorted(spans)]


def test_secrets_of_a_fixed_form_equal_a_plain_search(spark, tmp_path):
    pieces = ["password", "Token", "api_key", "apikey", "secret", "=", ": ", '"', "'", " ", "abc123", "AKIA", "ABCD1234", "0123456789ab", "deadbeef", "é", "\U0001f600", "x.", "\n", "-"]
    texts = _odd_texts(600, pieces) + [None, "", "token=" * 300, "password: abcdef " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.run_secrets(spark, str(tmp_path)).collect():
        base = _base_spans(texts[r.doc_id] or "")
        count = Counter(kind for _, kind, _ in base)
        assert (r.n_assign, r.n_access, r.n_hex) == (count["assign"], count["access"], count["hex"]), texts[r.doc_id]
        listed = ",".join(f"{kind}:{a}:{b}" for a, kind, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("entropy")] == [s for s in listed.split(",") if s]
    assert len(re.findall(ACCESS, "AKIA" + "A" * 16)) == len(re.findall(HEX, "a" * 24)) == 1


def test_a_megabyte_of_anything_is_searched(spark):
    kinds = ["ab-", "a-", "-", "a", "Q", "7", "0f", " ", "\n", "=", "/", "ab12-", "a1B2", "AKIA", "é", "\U0001f600", "_", "tok en=", "fade-1-", "token=abcdef "]
    table = spark.createDataFrame([(i, s * (1_000_000 // len(s))) for i, s in enumerate(kinds)], "doc_id long, text string").repartition(len(kinds))
    assert without_secrets(table).where(F.length("text") > 0).count() == len(kinds)
    assert find_secrets(table).agg(F.sum(F.size("secrets"))).first()[0] > 0


def test_long_white_space_is_packed(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x" * 200_000]
    plain, ids = Tokenizer.from_file(tokenizer_path()), {}
    for r in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        ids.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
    for i, text in enumerate(texts):
        expected = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(ids[i][s] for s in sorted(ids[i])) == expected


def test_digests_of_repeats_and_pieces(spark, tmp_path):
    passage = "one passage that two documents share, of far more than fifty bytes"
    texts = [passage, "before " + passage + " after", None, "short"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.run_repeated_passages(spark, str(tmp_path)).collect()}
    kept = [passage, "before  after", "", "short"]
    for i, text in enumerate(kept):
        whole = (texts[i] or "").encode()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(whole), len(whole) - len(text), int(len(whole) > len(text)))
        assert got[i].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    plain = Tokenizer.from_file(tokenizer_path())
    for r in queries.run_packed_sequences(spark, str(tmp_path)).collect():
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.length, r.doc_tokens, r.ids_crc32) == (0, len(ids), len(ids), zlib.crc32(ids.tobytes()))


def test_folds_follow_the_checksum_of_the_id(spark, tmp_path):
    rows = [(i, f"some words number {i} in a row", "en", int(i % 3 == 0)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    for name in ("documents", "labels"):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    for run, parts, held in ((queries.run_toxicity, 5, 0), (queries.run_languages, 4, 2)):
        got = {r.doc_id: r.held_out for r in run(spark, str(tmp_path)).collect()}
        assert got == {i: zlib.crc32(str(i).encode()) % parts == held for i, *_ in rows}
