"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardline.llm import (benchmark_leaks, chat_format, line_quality, line_repeats, near_duplicates, packing, page_text,
                           secrets, sharding, token_counts)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, row int, n int"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty, blank, short, long and repeated texts, with columns whose names the operators use inside."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " \n\t ", "one", "One", " ".join(base), " ".join(base), " ".join(near), " ".join(prose(2, 5000)), "a b c d e", "a b c d e f"]
    return [(i, t, "x", None, 1) for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (3, "one", "x", None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(7), []
    for base in range(12):
        words = prose(base, rng.choice([8, 40, 200]))
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            rows.append((len(rows), " ".join(copy)))
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_of_odd_rows(docs):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[0, 0] == 0 and found[1, 0] == 1 and found[2, 0] == 2  # without words: linked with nothing
    assert found[3, 1] == found[4, 1] == 3 and found[None, 1] is None
    assert found[6, 116] == found[7, 116] == 5
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_line_quality(docs, spark):
    menu = "home | news | sport | video | shop | help"
    good = " ".join(prose(3, 40)) + "."
    rows = [(1, good + "\n" + menu, 0), (2, menu, 0), (3, good, 0)]
    out = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string, quality int")).collect()}
    assert out[1].text == good and out[1].quality.kept and out[1].quality.n_lines_removed == 1
    assert not out[2].quality.kept and out[3].text == good
    odd = line_quality.clean_lines(docs).collect()
    assert len(odd) == len(odd_rows()) and not any(r.quality.kept for r in odd if not (r.text or "").strip())
    assert line_quality.clean_lines(docs.limit(0)).count() == 0


def test_repeated_lines_go_but_for_their_first_place(docs, spark):
    passage = "\n".join(" ".join(prose(s, 20)) for s in (11, 12, 13))
    rows = [(1, "first\n" + passage, 9), (2, passage + "\nown line", 9), (3, "short line", 9), (4, "short line", 9)]
    out = {r.doc_id: r for r in line_repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == "own line" and out[2].lines_removed == 3 and out[2].row == 9
    assert out[3].text == out[4].text == "short line"
    odd = line_repeats.remove_repeated_lines(docs).collect()
    assert len(odd) == len(odd_rows()) and {r.doc_id: r.text for r in odd}[6] == "" and any(r.text is None for r in odd)
    assert line_repeats.remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_go_wherever_they_stand(spark):
    passage, own = prose(21, 60), [" ".join(prose(s, 30)) for s in range(22, 30)]
    broken = " ".join(passage[:33]) + "\n" + " ".join(passage[33:])
    # the first document shares a part that is too short, so that the passage's first place is not that of all its parts
    rows = [(0, " ".join(passage[5:50])), (1, f"{own[0]} {' '.join(passage)} {own[1]}"), (2, f"{own[2]} {broken} {own[3]}"), (3, f"{own[4]} {broken}\n{own[5]}"),
            (4, " ".join(passage[:49])), (5, f" {own[6]}\n{' '.join(passage[:50])}"), (6, "same " * 130)]
    out = {r.doc_id: r.text for r in line_repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i] for i in (0, 1, 4)] == [rows[i][1] for i in (0, 1, 4)]
    assert out[2] == f"{own[2]} {own[3]}" and out[3] == f"{own[4]}\n{own[5]}" and out[5] == f" {own[6]}" and out[6].split() == ["same"] * 50


def test_repeated_passages_equal_brute_force(spark):
    rng, parts = random.Random(3), [prose(s, n) for s, n in enumerate((5, 9, 14, 30, 3, 7))]
    rows = [(i, " ".join(w for _ in range(rng.randint(1, 6)) for w in rng.choice(parts))) for i in range(60)]
    for size in (1, 2, 7, 12):
        seen, expected = {}, {}
        for i, text in rows:
            words = text.split()
            gone = set()
            for p in range(len(words) - size + 1):
                doc, at = seen.setdefault(tuple(words[p : p + size]), (i, p))
                if doc != i or p >= at + size:
                    gone.update(range(p, p + size))
            expected[i] = [w for p, w in enumerate(words) if p not in gone]
        out = line_repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), words=size).collect()
        assert {r.doc_id: r.text.split() for r in out} == expected


def test_only_documents_with_repeats_are_moved(spark):
    docs = spark.range(0, 100_000, 1, 3).selectExpr("id", "monotonically_increasing_id() as row")
    few = docs.where("id % 1000 = 7 or id = 99999")
    among, others = line_repeats._parted(docs, few)
    assert sorted(r.id for r in among.collect()) == [*range(7, 100_000, 1000), 99_999]
    assert others.count() == 100_000 - 101 and others.join(few, "row").count() == 0
    assert "hashpartitioning(row" not in others._jdf.queryExecution().toString()


def test_packing_holds_every_token_once(docs, tokenizers_folder):
    from tokenizers import Tokenizer
    path = f"{tokenizers_folder}/word_bpe_49k.json"
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_sequences(docs, path, length=64).collect()
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in stream:
        assert p.sequence_id * 64 + p.offset == at and len(p.ids) == 4 * p.length
        at += p.length
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, *_ in odd_rows())
    whole, ids = [], []
    for p in stream:
        ids += np.frombuffer(bytes(p.ids), "<u4").tolist()
        if p.start + p.length == p.doc_tokens:
            whole.append(ids)
            ids = []
    assert sorted(whole) == expected
    assert packing.pack_sequences(docs.limit(0), path).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(docs, tokenizers_folder):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = [("▁", -3.0), *((c, -4.0) for c in "aeiourstln"), ("ar", -5.0), ("ra", -5.0), ("▁s", -4.0), ("st", -5.0), ("sta", -9.0), ("tar", -9.0), ("<unk>", -20.0)]
    reference = Tokenizer(models.Unigram(vocabulary, len(vocabulary) - 1, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    counter = token_counts.PieceCounter(vocabulary, by_bytes=False, slots=1 << 10)
    import pyarrow as pa
    texts = [" ".join(prose(s, 30)) for s in range(20)] + ["star  tsar", "xyz arx", " lead", "trail "]
    assert counter.count_texts(pa.array(texts)).tolist() == [len(reference.encode(t, add_special_tokens=False).ids) for t in texts]
    out = token_counts.count_tokens(docs, f"{tokenizers_folder}/piece_bpe_32k.model").collect()
    assert len(out) == len(odd_rows()) and {r.doc_id: r.n_tokens for r in out}[0] == 0


def test_secrets(docs, spark):
    key = "kJ8sQ2vN5xT9bR4mW7zL1pF6hD3gY0cA"  # made up, not a real key
    text = f"ü password = 'abcdefghijklmn' then {key} and 0123456789abcdef0123 and version-2024-10-release-notes-1"
    rows = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    found = {r.kind: text[r.start : r.end] for r in rows}
    assert found["assign"] == "password = 'abcdefghijklmn" and found["hex"] == "0123456789abcdef0123" and found["random"] == key
    assert secrets.randomness(b"0123456789abcdef" * 4) < 1e-3
    assert secrets.find_secrets(docs).count() == len(odd_rows()) and secrets.find_secrets(docs.limit(0)).count() == 0


def test_secrets_in_paths_and_without_digits(spark):
    keys = ["kJ8sQ2vN5xT9bR4mW7zL1pF6hD3gY0cA", "kJqsQwvNexTubRimWozLapFyhDrgYtcA"]  # made up, not real keys
    texts = [f"see example.com/my-files/{keys[0]} now", f"see {keys[1]} now"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    # a folder's name may belong to what looks random, the host may not
    assert len(found[0]) == 1 and found[0][0] in (keys[0], f"files/{keys[0]}") and found[1] == [keys[1]]


def test_benchmark_leaks(docs, spark):
    items = [(i, " ".join(prose(100 + i, 20)) + ". " + " ".join(prose(200 + i, 8)) + ".") for i in range(30)]
    benchmark = spark.createDataFrame([*items, (50, items[9][1].replace("a", "é")), (99, None), (98, ""), (97, "?!")], "item_id long, text string")
    rows = [(1, " ".join(prose(5, 300)) + " " + items[4][1].upper() + " " + " ".join(prose(6, 300))), (2, " ".join(prose(8, 500))), (3, items[7][1]),
            (4, items[9][1].replace("a", "é").upper().replace(" ", "!! ") + "!!")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (20_000, 10):
        found = benchmark_leaks.benchmark_leaks(texts, benchmark, most_items=most).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 4), (3, 7), (4, 50)}
    assert benchmark_leaks.benchmark_leaks(docs, benchmark).count() == 0
    assert benchmark_leaks.benchmark_leaks(texts, benchmark.limit(0)).count() == 0


def test_page_text(spark):
    page = ("<head><title>T</title></head><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One  two<br>three.<p>Four<script>'</p>'</script>"
            "<div class='comments'><p>Nice!</p></div></article><footer>f</footer>")
    rows = [(1, page, "old"), (2, None, None), (3, "", None), (4, "<p", None)]
    out = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert out[1] == "A & B\nOne two three.\nFour" and out[2] == out[3] == ""
    assert page_text.best_stretch([-1, 2, -1, 3, -5, 1]) == (1, 3) and page_text.best_stretch([-1.0]) == (0, -1)


def test_sections_named_like_furniture_stay():
    names = ("discussion", "related-work", "social-history", "search", "notice", "consent", "ad-hoc-methods")
    sections = "".join(f"<section id='{n}'><p>On {n}.</p></section>" for n in names)
    text = page_text.main_text(f"<article><p>Start of it.</p>{sections}<div class='box ad'><p>Buy!</p></div></article>", {})
    assert text.split("\n") == ["Start of it.", *(f"On {n}." for n in names)]


def test_whole_documents_move_to_their_shards(spark, small):
    found = sharding.document_shards(spark, small, 4)
    whole = sharding.assign_shards(sharding.read_corpus(spark, small, "documents"), 4).collect()
    assert {(r.doc_id, r.shard, r.slot, r.text_crc32) for r in found.collect()} == {
        (r.doc_id, r.shard, r.slot, zlib.crc32((r.text or "").encode())) for r in whole}
    assert found.select("shard", F.spark_partition_id()).distinct().count() == 4


def test_shards_are_even_and_reproducible(docs, spark):
    rows = spark.range(1003).select("id", (F.col("id") % 7).alias("slot"))
    once = sharding.assign_shards(rows, 10, rows_per_bucket=100).collect()
    slots = {k: sorted(r.slot for r in once if r.shard == k) for k in range(10)}
    assert all(v == list(range(len(v))) and len(v) in (100, 101) for v in slots.values())
    assert sorted(once) == sorted(sharding.assign_shards(rows.repartition(5), 10, rows_per_bucket=100).collect())
    assert sharding.assign_shards(docs, 4).count() == len(odd_rows()) and sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_repeated_rows_keep_their_places_however_they_are_moved(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (None, None), (None, None), (2, "b"), (None, "a")], "id long, text string").repartition(3)
    places = {(2, "b", 0, 0), (1, "a", 0, 1), (None, "a", 0, 2), (1, None, 0, 3), (None, None, 1, 0), (1, "a", 1, 1), (None, None, 1, 2)}
    plans, store = [], sharding.stored
    monkeypatch.setattr(sharding, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, name))
    for crowded in (0, 1):  # equal rows are counted first, or not
        monkeypatch.setattr(sharding, "CROWDED", crowded)
        assert {tuple(r) for r in sharding.assign_shards(rows, 2, rows_per_bucket=3).collect()} == places
    assert all("hashpartitioning" not in plan for plan in plans)  # whole rows are not moved to look for equal ones


def test_permutation(spark):
    for n in (1, 2, 3, 7, 100, 1000):
        assert sorted(r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 5)).collect()) == list(range(n))


def test_chats_can_be_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <|turn|> <\\\\|says|>", None, "", "plain [INST <s>"]
    turns = spark.createDataFrame([(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", None, "user", "assistant"], texts))],
                                  "conv_id long, turn int, role string, text string")
    chat = chat_format.read_back(chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))).first()
    assert [(t.role, t.text) for t in chat.turns] == [("user", texts[0]), ("assistant", texts[1]), ("", ""), ("user", ""), ("assistant", texts[4])]
    assert chat.learned == [texts[1], texts[4]]


def test_attachments_are_recorded_in_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    chat = chat_format.format_chats(turns).first()
    assert chat.formatted == "<|turn|>user<|says|>see <|image|><|audio|></s><|turn|>assistant<|says|></s>"
    assert [tuple(a) for a in chat.attachments] == [(0, "image", "a.png", 4), (0, "audio", "b.wav", 50)]


def test_checksum_of_packed_ids(spark, small):
    row = packing.packed_documents(spark, small).first()
    assert 0 <= row.ids_crc32 < 1 << 32 and zlib.crc32(b"") == 0
