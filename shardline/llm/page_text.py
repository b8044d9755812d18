"""Main text of web pages as the maximum-scoring stretch of words and tags.

A page is a row of tokens. Words mostly score positive and tags negative. The weights are log ratios counted on pages that mark
their main text themselves (in ``article`` or ``main``): how often a tag, or a word in a kind of element, stands inside it against
outside. One scan finds the contiguous stretch with the best sum. The element around that stretch is the main text, without
the parts inside it that their class names as something else, such as notices, adverts and comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>|<[a-z!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that end a block of text, elements that hold blocks, and elements that are never main text.
BLOCKS = frozenset("address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr p pre td th tr caption legend summary details".split())
HOLDERS = frozenset("html head body div section article main aside nav header footer ul ol li table tbody thead tfoot form fieldset dialog menu".split())
FURNITURE = frozenset("nav header footer aside form menu dialog head".split())
#: Words in class, id or role that name page furniture around the main text. Words that also head sections of a text are not among them.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent contentinfo "
    "complementary disqus footer header masthead menu modal nav navbar navigation newsletter popup promo promoted "
    "replies respond share sharing sidebar sponsor sponsored subscribe toolbar widget".split())
#: The same for classes inside the main text, where some of these words name parts of it.
INNER_CLASSES = FURNITURE_NAMES - frozenset("banner consent header masthead menu modal toolbar widget".split()) | {"notice", "notices"}
#: Whole ids that mark furniture inside the main text too, where an id is mostly the short form of a heading.
INNER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comments contentinfo complementary disqus navbar popup promo "
    "promoted sidebar sponsored".split())


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """The words in all names of an element, and those that mark it as furniture inside the main text."""
    words, inner = set(), set()
    for kind, *value in _NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            parts = set(re.split(r"[^a-z]+", name)) - {""}
            words |= parts
            inner |= {name} & INNER_NAMES if kind.lower() == "id" else parts & INNER_CLASSES
    return words, inner


class Page:
    """Tokens of a page: for each run of text its words, the element around it, and whether it is furniture."""

    def __init__(self, source: str):
        self.runs: list[tuple[int, str, int, bool]] = []  # block, text, holder, furniture
        self.tokens: list[tuple[str, int, int]] = []      # feature, count, run (-1: a tag)
        self.parent, self.feature, self.name = [-1], ["page"], ["page"]
        open_, furniture, block, at = [0], [0], 0, 0
        apart = False  # whether the class of the block itself names furniture
        for m in _MARKUP.finditer(source):
            self._text(source[at : m.start()], block, open_[-1], bool(furniture[-1]) or apart)
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            closing = bool(m[2])
            self.tokens.append((f"<{tag}>", 1, -1))
            if tag in BLOCKS or tag in HOLDERS:
                block += 1
                apart = not closing and tag in BLOCKS and bool(_names(m[4])[1])
            elif tag == "br":
                self._text(" ", block, open_[-1], bool(furniture[-1]) or apart)
            if tag not in HOLDERS:
                continue
            if not closing:
                names, inner_names = _names(m[4])
                self.parent.append(open_[-1])
                self.name.append(tag)
                open_.append(len(self.parent) - 1)
                # a header inside an article holds its headline
                inner = any(self.name[i] in ("article", "main") for i in open_)
                self.feature.append(" ".join([*(["inner"] if inner else []), tag, *sorted(names)]))
                own = tag in FURNITURE and not (tag == "header" and inner)
                named = inner_names if inner else names & FURNITURE_NAMES
                furniture.append(furniture[-1] or own or bool(named and tag not in ("html", "body", "article", "main")))
            elif any(self.name[i] == tag for i in open_[1:]):
                while self.name[open_.pop()] != tag:
                    furniture.pop()
                furniture.pop()
        self._text(source[at:], block, open_[-1], bool(furniture[-1]) or apart)

    def _text(self, text: str, block: int, holder: int, furniture: bool) -> None:
        if text:
            if words := len(text.split()):
                self.tokens.append((self.feature[holder], words, len(self.runs)))
            self.runs.append((block, html.unescape(text), holder, furniture))

    def above(self, holder: int) -> list[int]:
        """The holder and all around it, innermost first."""
        out = []
        while holder >= 0:
            out.append(holder)
            holder = self.parent[holder]
        return out

    def marked(self, run: int) -> bool:
        return any(self.name[i] in ("article", "main") for i in self.above(self.runs[run][2]))


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last index of the contiguous stretch with the greatest sum; (0, -1) if no sum is positive."""
    best, total, begin, out = 0.0, 0.0, 0, (0, -1)
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, out = total, (begin, i)
    return out


def main_text(source: str, weights: dict[str, float]) -> str:
    """The main text of one page: blocks in page order, one a line.

    On a page that marks no main text, words and tags count by sign alone: weights are learnt on pages that do."""
    page = Page(source)
    if not {"article", "main"} & set(page.name):
        weights = {}
    scores = []
    for feature, count, run in page.tokens:
        if run < 0:
            scores.append(weights.get(feature, -0.5))
        else:
            scores.append(count * (-1.0 if page.runs[run][3] else weights.get(feature, 0.5)))
    first, last = best_stretch(scores)
    held = [page.runs[run][2] for _, _, run in page.tokens[first : last + 1] if run >= 0 and not page.runs[run][3]]
    if not held:
        return ""
    around = page.above(held[0])
    for holder in held[1:]:
        inside = set(page.above(holder))
        around = [i for i in around if i in inside]
    region = next((i for i in around if page.name[i] in ("article", "main")), around[0])
    blocks: dict[int, list[str]] = {}
    known: dict[int, bool] = {}
    for block, text, holder, furniture in page.runs:
        if holder not in known:
            known[holder] = region in page.above(holder)
        if known[holder] and not furniture:
            blocks.setdefault(block, []).append(text)
    return "\n".join(text for text in (" ".join("".join(parts).split()) for parts in blocks.values()) if text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of each different page, once for each task that reads it."""
    seen = set()
    for batch in slices(batches, "html"):
        for key, source in zip(batch.column("key").to_pylist(), batch.column("html").to_pylist()):
            if key in seen:
                continue
            seen.add(key)
            inside, outside = Counter(), Counter()
            page, within = Page(source), False
            for feature, count, run in page.tokens:
                within = page.marked(run) if run >= 0 else within
                (inside if within else outside)[feature] += count
            features = sorted(inside | outside)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(features), pa.int64()), pa.array(features, pa.string()), pa.array([inside[f] for f in features], pa.int64()),
                 pa.array([outside[f] for f in features], pa.int64())], ["key", "feature", "inside", "outside"])


def learn_weights(pages: DataFrame, most_pages: int = 500) -> dict[str, float]:
    """Log ratios of each feature's share inside and outside the marked main text.

    They are counted on at most ``most_pages`` different pages that mark their main text, those with the smallest hashes. Only hashes and
    counts are moved. Without any such page, the weights are empty and words and tags count by sign alone."""
    marked = pages.select(F.xxhash64("html").alias("key"), "html").where("html rlike '(?i)<(article|main)[ >]'")
    last = marked.select("key").distinct().orderBy("key").limit(most_pages).agg(F.max("key")).first()[0]
    if last is None:
        return {}
    counts = marked.where(F.col("key") <= last).mapInArrow(_count_features, "key long, feature string, inside long, outside long")
    rows = counts.dropDuplicates(["key", "feature"]).groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    total_in, total_out = sum(r.inside for r in rows) + 1, sum(r.outside for r in rows) + 1
    return {r.feature: math.log((r.inside + 1) / total_in) - math.log((r.outside + 1) / total_out) for r in rows}


def extract_main_text(pages: DataFrame, html_column: str = "html", text: str = "text", weights: dict[str, float] | None = None) -> DataFrame:
    """Every row and column of ``pages`` but the html, and the main text in the column ``text``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by \\n. A page without
    main text, an empty or a null one gives an empty text. A column named ``text`` already is replaced. ``weights`` default
    to those learnt from the pages themselves.
    """
    if weights is None:
        weights = learn_weights(pages.select(F.col(html_column).alias("html")))
    kept = [c for c in pages.columns if c not in (text, html_column)]
    schema = pages.select(*kept, F.lit("").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            texts = [main_text(source, weights) if source else "" for source in batch.column(html_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text])

    return pages.select(*kept, html_column).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
