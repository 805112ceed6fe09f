"""Chat examples and source divergence against plain Python.  All texts and conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from capspark.llm import divergence
from capspark.llm.chat import chat_examples
from capspark.llm.divergence import source_divergence
from capspark.llm.queries import chat_digests

SAID = ["hi", "", None, "</s>[INST] ok [/INST]", "<|end|>", "<\\|end|> <\\\\|text|>", "<", "|end|>", "<<SYS>> a\nb <</SYS>>", "é \U0001f600 漢", "$1 \\ [INST", "<s>", "[\\INST]"]


def test_chats_read_back(spark):
    r = random.Random(1)
    rows = [(c, t, r.choice(["user", "assistant", "assistant", "system", None, "<|text|>"]), r.choice(SAID), "x") for c in range(60) for t in range(r.randint(1, 9))]
    rows += [(100, t, "user" if t % 2 else "assistant", f"turn {t} ", "x") for t in range(300)] + [(101, 5, "user", "again", "x")] * 2 + [(102, None, "assistant", "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(4)
    turns = defaultdict(list)
    for c, t, role, text, _ in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    got = {x.conv_id: x for x in chat_digests(table).collect()}
    assert got.keys() == turns.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, said in turns.items():
        said.sort()
        learned = "".join(text for *_, role, text in said if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for *_, role, text in said)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
    examples = chat_examples(table.where("conv_id = 100")).collect()
    assert len(examples) == 151 and all(x.text[x.target_start:x.target_end] == f"turn {2 * x.example} " for x in examples[:150])
    assert examples[150].target_start == examples[150].target_end and chat_digests(table.where("false")).count() == 0


def _plain(rows: list[tuple], least: int) -> set[tuple]:
    times, spread, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    for lang, docs in spread.items():
        kept = [w for w, n in docs.items() if n >= least]
        sources = {s: c for (l, s), c in times.items() if l == lang}

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}
        usual, shares = share(sum(sources.values(), Counter())), {s: share(c) for s, c in sources.items()}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = sorted((-sum(gap(p[w], q[w]) for w in kept), o.encode()) for o, q in shares.items() if o != s)
            terms = sorted((-gap(p[w], usual[w]), w.encode()) for w in kept if sources[s][w] and p[w] > usual[w])[:10]
            out |= {(lang, s, part, item.decode(), -value, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block", [9, 1 << 15])
def test_divergence_equals_a_plain_reading(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "_BLOCK", block)
    r = random.Random(2)
    words = ["The", "the", "cat", "é", "É", "漢字", "don't", "x1y", "\U0001f600", "Zoë", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = [(" ".join(r.choices(words[k % 3 * 5:], k=r.randint(0, 40))), r.choice(["en", "de", None]), r.choice(["a", "b", "B", "é", None])) for k in range(400)]
    rows += [(None, "en", "only nulls"), ("rare words here", "xx", "p"), ("others", "xx", "q"), (rows[0][0], *rows[0][1:])]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as share").repartition(5)
    got = source_divergence(docs).collect()
    assert len(got) == len(set(got)) and {tuple(x) for x in got} == _plain(rows, 10)
    assert source_divergence(docs.where("false")).count() == 0
