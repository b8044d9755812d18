"""Results do not depend on block sizes, and parameters other than the usual ones keep their meaning. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from shardline.llm import benchmark_leaks, chat_format, near_duplicates


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(1, 6))) for _ in range(n))


def test_leaks_are_the_same_however_the_items_are_split(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(8, 60)) + ". " + prose(rng, 12) + ".") for i in range(60)]
    cut = lambda text: " ".join(text.split()[: rng.randint(6, 70)])
    docs = [(i, f"{prose(rng, 40)} {cut(rng.choice(items)[1])} {prose(rng, 30)}") for i in range(150)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = [sorted((r["doc_id"], r["item_id"], round(r["score"], 9)) for r in benchmark_leaks.benchmark_leaks(*frames, most_items=most).collect()) for most in (1000, 13)]
    assert found[0] == found[1] and 20 < len(found[0]) < 150


def test_short_texts_are_linked_at_a_lower_similarity(spark):
    texts = ["a b c d e", "a b c d e f", "a b c d e f g", "q r s t u", "x a b c d e f g h i j"]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=50).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}


def test_control_strings_over_the_border_of_parts_are_escaped(spark):
    part = lambda kind, text=None, ref=None: (kind, text, ref, 28, 28, None, None)
    parts = [part("text", "a <"), part("text", "/s> b"), part("image", ref="i"), part(None, "<|tu"), part("text", "rn|> ["), part("text", "INST]")]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [part("text", "ok")])],
                                  f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    row = chat_format.read_back(chat_format.format_chats(turns)).select("turns", "learned", F.size("attachments").alias("n")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "a </s> b<|image|><|turn|> [INST]"), ("assistant", "ok")]
    assert row["learned"] == ["ok"] and row["n"] == 1
