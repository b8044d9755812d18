"""Toxicity, token alignment and collocations against brute force and held-out labels. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardline.llm import collocations, phrase_tries, token_alignment, toxicity

SCHEMA = "doc_id long, text string, lang string, key string, a int, w1 int"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ta", "re", "on", "is", "mu", "le"]) for _ in range(rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null, empty, blank, long, repeated and unusual texts, with columns whose names the operators use inside."""
    rng = random.Random(3)
    texts = [None, "", "  ", "\n", "One", "don't stop.  It's  odd \n  <|endoftext|> </s> <s> 12,345", "tab\t and\r\n breaks\x00 　 wide", "été à la  plage — ça 😀 va",
             " leading", "trailing  ", "one space ends it ", " ".join(prose(rng, 6000)), *[" ".join(prose(rng, 60)) + ", " + " ".join(prose(rng, 9)) + "." for _ in range(30)]]
    texts += texts[-5:] * 3
    return [(i, t, rng.choice(["en", "fr", None]), "x", None, 1) for i, t in enumerate(texts)] + [(None, "no id", "en", None, None, None), (4, "One", "en", None, 2, 2)]


def test_alignment_equals_brute_force(spark, rows):
    from tokenizers import Tokenizer
    import sentencepiece
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    aligner = token_alignment.PairAligner(*paths)

    def tokens(ids, pieces):
        ends = np.cumsum([len(pieces[i]) for i in ids]).tolist()
        return list(zip(ids, [0, *ends[:-1]], ends)), b"".join(pieces[i] for i in ids)

    links, groups = [], []
    for text in [row[1] for row in rows]:
        a, bytes_a = tokens(first.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.bytes_a)
        b, bytes_b = tokens(second.encode(text or ""), aligner.bytes_b)
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            links.append([])
            groups.append(None)
            continue
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        inside = lambda side, low, high: [t[0] for t in side if low < t[2] <= high]
        own = [(inside(a, low, high), inside(b, low, high)) for low, high in zip([0, *cuts], cuts)]
        groups.append((len(a), len(b), own))
        links.append([(x, y) for left, right in own for x in left for y in right])
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    text_of = lambda own: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
    want = [(row[0], *((0,) * 6 + ("",) if g is None else (g[0], g[1], len(g[2]), len(own), sum(count[p] == best[p[0]] for p in own),
                                                           sum(count[p] for p in own), hashlib.sha256(text_of(g[2]).encode()).hexdigest())))
            for row, g, own in zip(rows, groups, links)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = token_alignment.align_tokens(docs, *paths)
    assert got.columns[:5] == ["doc_id", "lang", "key", "a", "w1"]
    order = lambda row: (row[0] is None, row[0] or 0, row[-1])
    assert sorted(map(tuple, got.drop("lang", "key", "a", "w1").collect()), key=order) == sorted(want, key=order)
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0


def phrases(rows: list[tuple], least: int) -> list[tuple]:
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in found.items() if n >= least and len(p) > 2}
    out = defaultdict(list)
    for p, a in frequent.items():
        if any(len(q) > len(p) and q[0] == p[0] and p[1:] in (q[1:3], q[2:]) and 100 * b >= 50 * a for q, b in frequent.items()):
            continue
        cuts = [(found[p[:k]], found[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, i + 1, phrase.decode(), -a, x, y, total[lang], -score) for lang, own in out.items()
                  for i, (score, a, phrase, x, y) in enumerate(sorted(own)))


@pytest.mark.parametrize("most", [1 << 19, 40])
def test_collocations_equal_brute_force_in_one_pass_and_in_many(spark, rows, most):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = collocations.find_collocations(docs, least=6, most_phrases=most)
    want = phrases(rows, 6)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want
    if most == 40:
        assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_more_phrases_take_no_more_passes_over_the_texts(spark, rows, monkeypatch):
    docs, passes = spark.createDataFrame(rows, SCHEMA), []
    over = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, *args: passes.append(1) or over(df, *args))
    for most in (1 << 19, 40):
        assert collocations.find_collocations(docs, least=6, most_phrases=most).columns[0] == "lang"
    assert len(passes) == 6


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(left).alias("l"), F.lit(right).alias("r"))
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(5)
    table = np.unique(np.stack([rng.integers(1, 900, 4000), rng.integers(1, 40, 4000), rng.integers(0, 30, 4000)], 1), axis=0).astype(np.uint64)
    trie = phrase_tries.build_trie(table)
    words = rng.integers(1, 60, 20_000).astype(np.uint64)
    joined = rng.random(len(words)) < 0.8
    joined[-1] = False
    counts = trie.count(words, joined, 3)[trie.final]
    text = words.tolist()
    want = Counter((*text[i : i + 2], 0) for i in range(len(text) - 1) if joined[i])
    want.update(tuple(text[i : i + 3]) for i in range(len(text) - 2) if joined[i] and joined[i + 1])
    assert [want[tuple(row)] for row in table.tolist()] == counts.tolist()


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).where("held_out")
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("toxic", "score", "predicted").collect()
    toxic, clean = ([r for r in rows if r["toxic"] == label] for label in (1, 0))
    assert np.mean([r["predicted"] for r in toxic]) > 0.75 and np.mean([r["predicted"] for r in clean]) < 0.07
    assert np.mean([(a["score"] > b["score"]) + (a["score"] == b["score"]) / 2 for a in toxic for b in clean]) > 0.88


def test_toxicity_of_odd_rows_and_odd_training_sets(spark, rows):
    rng = random.Random(9)
    toxic = [i % 4 == 0 for i in range(400)]
    # insults stand anywhere in a text
    texts = [" ".join(word + rng.choice(["", "", "", " vile", " grubworm"]) * bad for word in prose(rng, 50)) for bad in toxic]
    model = toxicity.train_toxicity(texts, toxic)
    docs = spark.createDataFrame([*rows, (99, "ta reon is, grubworm mure! " + texts[1], "en", None, None, None)], SCHEMA).withColumn("score", F.lit("old"))
    got = toxicity.score_toxicity(docs, model)
    assert got.columns == ["doc_id", "lang", "key", "a", "w1", "score"] and got.count() == len(rows) + 1
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    assert scores[99] > 0.5 > scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    for few in (([], []), ([None, ""], [True, False]), (["a b"], [True])):
        assert toxicity.score_toxicity(docs, toxicity.train_toxicity(*few)).where("score between 0 and 1").count() == len(rows) + 1
