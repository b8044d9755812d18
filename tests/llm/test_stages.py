"""Pipeline stages on rows whose ids repeat or are missing, and page parts inside the main text. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from shardline.llm import benchmark_leaks, line_quality, near_duplicates, page_text


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(n))


ITEM = prose(50, 20) + ". " + prose(51, 8) + "."


def test_one_of_each_group_stays_when_ids_repeat(spark):
    near = prose(1, 100) + " changed"
    rows = [(5, prose(1, 100), "a"), (5, prose(1, 100), "b"), (None, near, "c"), (3, near, "d"), (7, prose(2, 60), "e"), (7, prose(3, 60), "f"),
            (None, prose(4, 60), "g"), (None, prose(4, 60), "h"), (8, None, "i"), (8, None, "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1)
    kept = near_duplicates.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.row for r in kept) == ["d", "e", "f", "g", "i", "j"] and list(kept[0].asDict()) == docs.columns
    plain = docs.where("row in ('a', 'd', 'e')")
    assert sorted(r.row for r in near_duplicates.keep_one_of_each_group(spark, plain, "").collect()) == ["d", "e"]
    assert near_duplicates.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_texts_on_one_template_are_not_linked(spark):
    rows = [(i, prose(9, 160) + " " + prose(100 + i, 40)) for i in range(100)] + [(200, prose(9, 160) + " " + prose(100, 39))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i == 200 else i for i, _ in rows}


def test_rows_with_test_items_go_whatever_their_id(spark):
    held = prose(5, 80) + " " + ITEM + " " + prose(6, 80)
    rows = [(None, held, "a"), (1, held, "b"), (1, prose(7, 80), "c"), (None, prose(8, 80), "d"), (2, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, ITEM), (2, prose(60, 30))], "item_id long, text string")
    for most in (1, 100):
        assert sorted(r.item_id for r in benchmark_leaks.without_leaks(docs, benchmark, most_items=most).collect()) == ["c", "d", "e"]
    assert benchmark_leaks.without_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_prose_may_hold_the_phrases_of_page_furniture(spark):
    good = "She wanted to read more about the old harbour\nWe had to log in the timber before the first snow of the year."
    rows = [(1, good), (2, good + "\nRead more\nPrivacy policy | Terms of use")]
    assert [r.text for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()] == [good, good]


PARTS = "".join(f"<div class='{c}'><p>Apart: {c}.</p></div>" for c in ("notice", "cookie-notice", "comment", "comments-list", "newsletter", "ad-box"))
PAGE = ("<body><nav><a>Home</a> <a>News</a></nav><div class='teaser'><p>Other pages here.</p></div><article><header class='post-header'><h1>Title</h1></header>"
        f"<p>First words of it.</p>{PARTS}<p class='advert'>Buy!</p><section id='notice'><h2>Notice</h2><p>Given in May.</p></section></article></body>")


def test_parts_of_another_kind_inside_the_main_text_go(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (2, None)], "page_id long, html string")
    weights = page_text.learn_weights(pages, most_pages=1)
    text = "Title\nFirst words of it.\nNotice\nGiven in May."
    assert page_text.main_text(PAGE, weights) == page_text.main_text(PAGE, {}) == text
    assert page_text.main_text(PAGE, {k: -v for k, v in weights.items()}) != text
    assert sorted(r.text for r in page_text.extract_main_text(pages).collect()) == ["", text, text]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, small, scratch, empty):
    kind = spark.read.parquet(f"{small}/documents.parquet").schema
    texts = [(1, prose(11, 90)), (1, prose(11, 90)), (2, prose(12, 90)), (None, prose(13, 60) + "\n" + ITEM), (3, "too short"), (4, None), (5, "")]
    rows = [tuple({"doc_id": i, "text": t}.get(f.name) for f in kind) for i, t in texts]
    spark.createDataFrame([] if empty else rows, kind).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}) == ([] if empty else [1, 2])
