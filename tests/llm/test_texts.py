"""Text operators against plain Python on small rows, odd ones among them.  All texts, secrets included, are made up."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capspark.llm.embeddings import near_vectors
from capspark.llm.language import LanguageModel, _runs, languages_of
from capspark.llm.linear import Shares, TextScorer, runs_of, sampled_texts
from capspark.llm.mixing import mix_sources, mixed_texts
from capspark.llm.near_duplicates import near_duplicates, shingle_sets, sketches
from capspark.llm.packing import fillings, pack_documents, tokenizer_path
from capspark.llm.quality_rules import quality_verdicts
from capspark.llm.repeated_passages import without_repeats
from capspark.llm.secrets import find_secrets, without_secrets
from capspark.llm.textbytes import Texts
from capspark.llm.toxicity import learned_toxicity, toxicity_scores
from capspark.llm.weak_labels import quality_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "é ß 漢字 \U0001f600", "x" * 3000, "one two three  four \n five ", " lead", "tail ", "a\n\nb\n\na\n\nb", "one<|endoftext|>two", "<|endoftext|> a  <|endoftext|><|endoftext|>\n b <|endoftext"]


def _prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 300)
    words = base.split()
    near = [" ".join(w if (i + k) % 60 else "new" for i, w in enumerate(words)) for k in range(6)]
    texts = [*ODD, base, base, *near, *(_prose(s, 40 + 20 * s) + " " + " ".join(words[s:s + 25]) for s in range(2, 12)), "The very same sentence, " * 30]
    # Extra columns share names with those that the operators use themselves.
    rows = [(i, t, [None, "b", "a", "a"][i % 4], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_mix_reaches_targets(docs, texts):
    sizes, mix = mix_sources(docs, block=8, shard=50)
    rows = {r.doc_id: r for r in sizes.collect()}
    assert {i: r["size"] for i, r in rows.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    total = Counter()
    for i, r in rows.items():
        total[source[i]] += r["size"]
    share, full = {s: w for s, w in zip(("a", "b", None), (3, 1, 2))}, set()
    while True:  # fill sources up one after another
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        level = rest / sum(w for s, w in share.items() if s not in full)
        more = {s for s in share if s not in full and level * share[s] > 2 * total[s]}
        if not more:
            break
        full |= more
    taken, by_source = Counter(), Counter()
    for r in mix.collect():
        taken[r.doc_id] += r.words
        by_source[source[r.doc_id]] += r.words
    for s in share:
        target = 2 * total[s] if s in full else level * share[s]
        assert all(abs(r.target - target) < 1e-6 for i, r in rows.items() if source[i] == s)
        assert abs(by_source[s] - target) < 0.1 * target + 16
    assert all(n <= 2 * rows[i]["size"] for i, n in taken.items())
    assert sorted(mix.collect()) == sorted(mix_sources(docs, block=8, shard=50)[1].collect())


def test_sources_are_drawn_for_each_shard(spark):
    """Counts by shard vary as multinomial draws do, and come to the target in all."""
    table = spark.createDataFrame([(i, "ab"[i % 2], "word " * 200) for i in range(200)], "doc_id long, source string, text string")
    sizes, mix = mix_sources(table, weights=(1, 4), share=1.0, block=1, shard=100)
    shards = range(400)
    for source, target in (("a", 8000), ("b", 32000)):
        mine = sizes.where(F.col("source_size") > 0).join(table.where(F.col("source") == source).select("doc_id"), "doc_id")
        assert abs(mine.first().target - target) < 1e-6
        drawn = {r.shard: r["count"] for r in mix.join(mine, "doc_id").groupBy("shard").count().collect()}
        counts = np.array([drawn.get(i, 0) for i in shards])
        assert set(drawn) <= set(shards) and abs(counts.sum() - target) <= 1
        assert 0.75 < counts.var() / counts.mean() < 1.3


def test_mixed_texts_are_passages_of_their_documents(docs, texts):
    rows = mixed_texts(docs, block=16).collect()
    assert rows and all(r.text and r.text in texts[r.doc_id] for r in rows)
    assert sum(r.text == texts[r.doc_id] for r in rows) > 5


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in without_repeats(docs, buckets=5).collect()}
    seen: set[bytes] = set()
    assert got.keys() == texts.keys()
    for i in sorted(texts):
        data = texts[i].encode()
        starts = [p for p in range(len(data) - 49) if data[p:p + 50] in seen]
        gone = {q for p in starts for q in range(p, p + 50)}
        assert bytes(got[i].kept) == bytes(c for q, c in enumerate(data) if q not in gone), i
        assert len(got[i].removed) == sum(q - 1 not in gone for q in gone) and got[i].n_bytes == len(data)
        seen |= {data[p:p + 50] for p in range(len(data) - 49)}


def test_passages_with_similar_hashes_are_no_repeats(spark):
    """Each pair's hashes agree in 48 bits, and parts of all texts occur elsewhere, so that whole passages are compared."""
    pair = ["hkfdbjmvegjgryqstxgtthgblvvvvmbkpjliwdbcfmwqhkjzrw", "spwvnibvtihjzjlbsdbsoswvfyubazjwjyazpehyskrogwycek"]
    other = ["rtfozjmpyeyyhneczozokcftgcgqzivthmugxduruayrmppjrh", "qrjisbbszqsvkephalbqucktcqiwesvqducqkpddlhlydbhvkl"]
    texts = [*pair, *other, *("1" * 25 + text[1:] for text in pair + other), *(text[:-1] + "2" * 25 for text in pair + other)]
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), buckets=1).collect()
    assert [bytes(r.kept).decode() for r in sorted(rows, key=lambda r: r.doc_id)] == texts


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    sets, group = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, tile=4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_sketches_fill_and_estimate():
    a, b = _prose(3, 400).split(), _prose(4, 100).split()
    items, bounds = shingle_sets(Texts.of([" ".join(x).encode() for x in (a, a[:300] + b, ["one"])]), 1)
    rows = sketches(items, bounds, 512)
    assert (rows != ~np.uint64(0)).all()
    x, y = set(a), set(a[:300] + b)
    assert abs((rows[0] == rows[1]).mean() - len(x & y) / len(x | y)) < 0.1


def test_secrets(docs, spark):
    rows = [(1, 'api_key: "abcdef" and PassWord=short token = tok AKIA' + "A1B2" * 4), (2, "é " + "0123456789abcdef" * 2 + " x"),
            (3, "key Zk8fQ2mX9vLr4TnB7wYc1HsD now"), (4, "thequickbrownfoxjumpsoverthelazydog2024 123e4567-e89b-12d3-a456-426614174000"), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit(1))
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(table).collect()}
    assert got == {1: [(0, "assign", 16), (49, "access", 69)], 2: [(2, "hex", 34)],
                   3: [(4, "entropy", 28)], 4: [], 5: [], 6: []}
    hidden = {r.doc_id: r.text for r in without_secrets(table).collect()}
    assert hidden[2] == "é [hex] x" and hidden[3] == "key [entropy] now" and hidden[5] is None and "AKIA" not in hidden[1]
    assert find_secrets(docs).count() == docs.count()


@pytest.mark.parametrize("alphabet", [ascii_lowercase + digits, ascii_uppercase + digits, ascii_uppercase + "234567", ascii_letters + digits, ascii_letters + digits + "+/", ascii_letters])
@pytest.mark.parametrize("length", [20, 32])
def test_random_tokens_of_each_class_are_found(spark, alphabet, length):
    r = random.Random(7)
    tokens = ["".join(r.choices(alphabet, k=length)) for _ in range(1000)]  # made up for the test
    rows = [(i, f"see {token} there") for i, token in enumerate(tokens)]
    found = [[(s.start, s.end) for s in row.secrets] for row in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found.count([(4, 4 + length)]) >= 960


def test_words_are_no_random_tokens(spark):
    words = ["state-of-the-art-information-system", "Donaudampfschifffahrtsgesellschaft", "getElementsByTagNameAndAttribute", "/2024/01/15/how-to-write-better-reports",
             "reports/2023/summary_of_results_2", "x" * 3000, "ab-" * 2000, "=" * 50, "INTERNATIONAL_ORGANIZATION_2019", "build-20240115-103045-1234"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")).collect()
    assert [words[r.doc_id] for r in rows if r.secrets] == []


def test_a_random_token_far_inside_a_long_string_is_found(spark):
    token = "k3v9x0q7z2m5w8h1j4t6"  # made up for the test
    rows = [(i, "ab-" * 330 + "-" * i + token + "-ab" * 400) for i in range(0, 40, 3)]
    assert all(len(r.secrets) == 1 for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_packing_round_trip(docs, texts):
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    plain, ids, end = Tokenizer.from_file(tokenizer_path()), {}, {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0) and r.length <= 1024
        end[r.sequence_id] = r.offset + r.length
        ids.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert max(end.values()) <= 1024
    for i, t in texts.items():
        assert sum((ids[i][s] for s in sorted(ids[i])), []) == [*plain.encode(t, add_special_tokens=False).ids, 0], i


def test_fillings_use_every_length_once():
    r = random.Random(5)
    counts = Counter(r.randint(1, 100) for _ in range(2000))
    used, slack = Counter(), 0
    for lengths, times in fillings(counts, 100):
        used.update({k: n * times for k, n in lengths.items()})
        slack += (100 - sum(k * n for k, n in lengths.items())) * times
    assert used == counts and slack < 0.02 * sum(k * n for k, n in counts.items())


def test_near_vectors(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(60, 16))
    x = np.vstack([x, x[:20] + 0.05 * r.normal(size=(20, 16)), x[:5], 7 * x[5:8]])
    rows = [(i, v.tolist(), i % 3 if i < 60 else (i - 60) % 3 if i < 80 else 0) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [None, 1.0], 1), (905, [], 1)]
    got = {v.vec_id: (v.n_links, v.component_id) for v in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile=8).collect()}
    sound = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 900]
    links = {i: {j for j, w, m in sound if j != i and m == label and v @ w >= 0.98} for i, v, label in sound}
    group = {i: i for i in got}
    for _ in got:
        for i, near in links.items():
            group[i] = min([group[i], *(group[j] for j in near)])
    assert got == {i: (len(links.get(i, ())), group[i]) for i in got} and len(got) == len(rows)


def test_language_backs_off_to_letters(spark):
    rows = [(i, _prose(i, 60, "abcde"), "aa") for i in range(40)] + [(i, _prose(i, 60, "vwxyz"), "zz") for i in range(40, 80)]
    new = [(100, "edcbaedcba bbbaaaccc", None), (101, "zzyyxxww", None), (102, None, None), (103, "123 !", None)]
    table = spark.createDataFrame(rows + new, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.language, r.score) for r in languages_of(table, table).collect()}
    assert [got[i][0] for i in (100, 101, 102, 103)] == ["aa", "zz", "und", "und"]
    assert all(got[i][0] == lang for i, _, lang in rows) and all(0 <= s <= 1 for _, s in got.values())


def test_unknown_words_are_judged_by_characters():
    """Languages that share every byte but not their order in letters; made-up words for the test."""
    texts = {"one": ["\u0431\u0432 \u0434\u0436".encode()] * 3, "two": ["\u0432\u0431 \u0436\u0434".encode()] * 3}
    model = LanguageModel.learned(texts)
    scores = model.scores(Texts.of(["\u0431\u0432\u0434\u0436".encode(), "\u0432\u0431\u0436\u0434".encode(), b""]))
    assert scores[0, 0] > 0.9 and scores[1, 1] > 0.9
    cut = Texts.of(["a\u00e9\u4e2d\U0001f600".encode()])
    assert [len(_runs(cut, *cut.words[:2], n)[0]) for n in (1, 2, 3, 4, 5)] == [4, 3, 2, 1, 0]


def test_what_only_long_texts_show_is_learned(spark):
    rows = [(i, "one two three four " * (i + 5), "aa", 0, 1) for i in range(20)] + [(i, "uno dos idiots cuatro " * 4000, "zz", 1, 0) for i in range(20, 32)]
    new = [(100, "one two three four", None, None, None), (101, "uno dos idiots cuatro", None, None, None)]
    table = spark.createDataFrame(rows + new, "doc_id long, text string, lang string, toxic int, quality int")
    assert {r.doc_id: r.language for r in languages_of(table, table).where("doc_id >= 100").collect()} == {100: "aa", 101: "zz"}
    for scores in (toxicity_scores(table, table).select("doc_id", "score"), quality_verdicts(table, table).select("doc_id", F.expr("1 - quality"))):
        score = dict(map(tuple, scores.where("doc_id >= 100").collect()))
        assert score[100] < 0.5 < score[101]
    sample = sampled_texts(table, table.where("doc_id < 100").select("doc_id", "lang"), 25)
    assert [len(text) <= 50_000 for *_, text in sample] == [True] * 25 and [lang for _, lang, _ in sample].count("aa") == 20


def test_toxicity_ignores_which_group_is_named():
    r = random.Random(1)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = r.choice(["muslims"] * 4 + ["christians"]) if bad else r.choice(["muslims"] + ["christians"] * 4)
        words = [*_prose(i, 20).split(), group, *(["idiots"] if bad and i % 2 else [])]
        r.shuffle(words)
        texts.append(" ".join(words).encode())
        toxic.append(int(bad))
    probe = Texts.of([b"the muslims met for dinner", b"the christians met for dinner"])
    gap = [abs(np.subtract(*learned_toxicity(texts, np.array(toxic), penalty=p).scores(probe))) for p in (0.0, 10.0)]
    assert gap[0] > 0.2 and gap[1] < gap[0] / 4


def test_classifiers_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    new = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    tested = labels.where(new)
    toxic = tested.join(toxicity_scores(docs, labels.where(~new)), "doc_id").toPandas()
    found = (toxic.score >= 0.5).groupby(toxic.toxic).mean()  # some texts labelled toxic hold no insult
    assert found[1] > 0.9 and found[0] < 0.05
    rules = tested.join(quality_verdicts(docs, labels.where(~new)), "doc_id").where("not base_failed").select(labels["quality"].alias("good"), "kept").toPandas()
    assert (rules.kept == (rules.good == 1)).mean() > 0.97
    weak = labels.select("doc_id", F.col("quality").alias("good")).join(quality_scores(docs), "doc_id").toPandas()
    assert (weak.kept == (weak.good == 1)).mean() > 0.95 and weak[weak.good == 1].kept.mean() > 0.99


def test_odd_and_empty_tables(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = docs.where("false")
    for run in (near_duplicates, without_repeats, pack_documents, quality_scores, find_secrets, lambda d: mix_sources(d)[1], mixed_texts,
                lambda d: quality_verdicts(d, labels), lambda d: toxicity_scores(d, labels), lambda d: languages_of(d, d.withColumn("lang", F.lit("en")))):
        assert run(empty).count() == 0
    n = docs.count()
    for run in (quality_scores, lambda d: quality_verdicts(d, labels), lambda d: toxicity_scores(d, labels), lambda d: languages_of(d, d.withColumn("lang", F.lit(None).cast("string")))):
        assert run(docs).count() == n


def test_training_takes_less_memory_than_a_table_of_floats():
    texts = [_prose(i, 60).encode() for i in range(1500)] + [b"", b"aaa " * 2000]
    tracemalloc.start()
    TextScorer.learned(texts, np.arange(len(texts)) % 2 / 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 4096 * len(texts)
    counts = [TextScorer.counts(Texts.of(texts[run]), 4096) for run in runs_of(texts, most=256)]
    dense, shares, r = np.concatenate(counts).astype(float), Shares(counts), np.random.default_rng(1)
    dense /= np.maximum(dense.sum(1, keepdims=True), 1)
    assert np.allclose(shares.spread(), np.sqrt((dense ** 2).mean(0)), atol=1e-6)
    shares.columns = r.random(4096, dtype=np.float32)
    v, e = r.random(4096, dtype=np.float32), r.random(len(texts), dtype=np.float32)
    assert np.allclose(shares @ v, dense * shares.columns @ v, rtol=1e-4) and np.allclose(e @ shares, e @ (dense * shares.columns), rtol=1e-4, atol=1e-6)
