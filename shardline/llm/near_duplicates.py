"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their shingle sets have at least ``percent`` of the union in common. The join
is exact. It never compares documents that share no rare part:

1. Documents with equal sets are one class from the start.
2. Under any fixed order of all shingles, linked sets have their first common shingles near the front. A
   first pass orders by hash and keeps only classes with enough shared shingles among the first ones; texts
   of their own drop out here, which are most.
3. The remaining classes order their shingles from rare to frequent and are indexed by that prefix: rare
   shingles alone, frequent ones in pairs, for which the prefix is extended. Classes that meet in an index
   entry are candidates.
4. Candidates are verified on their whole sets: first each class against two pivots of its entry, which ties
   large groups of near copies together in linear work, then every pair of an entry that is still in
   different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.components import connected_components
from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.words import mix, text_bytes, window_hashes, word_hashes, word_spans

#: A shingle in more classes than this counts as frequent and is indexed in pairs only.
FREQUENT = 64


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and their number per text."""
    raw, at = text_bytes(texts)
    starts, ends, first = word_spans(raw, at)
    hashes, counts = window_hashes(word_hashes(raw, starts, ends), first, size)
    parts = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
    return np.concatenate(parts), np.array([len(x) for x in parts], np.int64)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def set_keys(sets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of each set."""
    one = mix(_segment_sums(mix(sets), counts) + counts.astype(np.uint64))
    two = mix(_segment_sums(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), counts))
    return one.view(np.int64), two.view(np.int64)


def least_common(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of n has in common with any set it is linked to."""
    return -(-n * percent // 100)


def _spare(common: np.ndarray) -> np.ndarray:
    """How many common shingles the first pass asks for, of those that are certain."""
    return np.maximum(1, common // 8)


def _keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, counts = shingle_sets(batch.column("text"), size)
            one, two = set_keys(sets, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.array(one), pa.array(two)], ["id", "n", "key", "key2"])
    return run


def _first_shingles(size: int, percent: int):
    """Rows (shingle, key, hits) of the first shingles by hash. A shingle that several classes of a batch have is one
    row without key, and its classes get it counted in a row of their own (hits). Six bytes of a hash are enough to
    find shared shingles: one taken for another by chance keeps a class that could have gone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets, counts = shingle_sets(batch.column("text"), size)
            keys, _ = set_keys(sets, counts)
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            common = least_common(counts, percent)
            # a set of n shingles can only be linked with another one if n of n + 1 are enough
            take = np.where(once & (100 * counts >= percent * (counts + 1)), np.minimum(counts, counts - common + _spare(common)), 0)
            inner = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
            tokens = sets[np.repeat(np.cumsum(counts) - counts, take) + inner]
            owner = np.repeat(np.arange(len(counts)), take)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            same = np.zeros(len(tokens) + 1, bool)
            same[1:-1] = tokens[1:] == tokens[:-1]
            lone, head = ~same[1:] & ~same[:-1], same[1:] & ~same[:-1]
            hits = np.bincount(owner[~lone], minlength=len(counts))
            own = np.flatnonzero(hits)
            none = np.zeros(int(head.sum()), np.int64)
            shingle = np.concatenate([tokens[lone], tokens[head], mix(keys[own].view(np.uint64))]) >> np.uint64(16)
            key = np.concatenate([keys[owner[lone]], none, keys[own]])
            is_head = np.repeat([False, True, False], [lone.sum(), len(none), len(own)])
            is_sum = np.repeat([False, True], [lone.sum() + len(none), len(own)])
            found = np.zeros(len(key), np.int32)
            found[is_sum] = hits[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(key, mask=is_head), pa.array(found, mask=~is_sum)], ["shingle", "key", "hits"])
    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, counts = shingle_sets(batch.column("text"), size)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            keys, _ = set_keys(sets, counts)
            out = pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(counts.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(sets.view(np.int64)))], ["key", "n", "shingles"])
            yield out.filter(pc.equal(out.column("key"), batch.column("key")))
    return run


def index_entries(n: int, shared: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set of n shingles, and for each entry the most shingles that the set can have in
    common with another set which it meets there first.

    ``shared`` holds the shingles that other sets have too and ``classes`` in how many sets each occurs; all
    others come first in the order from rare to frequent and need no entry. Linked sets have at least
    ``least_common`` shingles in common. The first of these lies in both prefixes of n - least_common + 1. If it
    is rare, it is an entry of both. If it is frequent, so are all common ones. These are dealt into g groups
    by hash, and with g more shingles in the prefix at least g + 1 of them are in it, two in one group: that
    pair is an entry of both. g follows the size, so that a group holds a handful of shingles; sets near a
    power of two use the g of either side.
    """
    order = np.lexsort((shared, classes))
    shared, frequent = shared[order], classes[order] > FREQUENT
    base = int(n - least_common(np.int64(n), percent) + 1) - (n - len(shared))
    rare = int((~frequent[: max(base, 0)]).sum())
    out, most = [shared[:rare]], [len(shared) - np.arange(rare)]
    if base <= 0:
        return out[0], most[0]
    if frequent[:base].any():
        for level in {int(n).bit_length(), int(n * 100 // percent).bit_length()}:
            groups = max(1, (1 << level) // 16)
            tokens = shared[: base + groups][frequent[: base + groups]]
            group = mix(tokens + np.uint64(level)) % np.uint64(groups)
            by = np.lexsort((tokens, group))
            tokens, group = tokens[by], group[by]
            for step in range(1, len(tokens)):
                pair = np.flatnonzero(group[step:] == group[:-step])
                if not len(pair):
                    break
                out.append(mix(mix(tokens[pair]) * np.uint64(3) + tokens[pair + step] + np.uint64(level)))
                most.append(np.full(len(pair), len(shared) - rare))
    return np.concatenate(out), np.concatenate(most)


def _entries(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            at = shared.offsets.to_numpy()
            tokens = shared.values.field("shingle").to_numpy().view(np.uint64)
            classes = shared.values.field("classes").to_numpy()
            n = batch.column("n").to_numpy()
            parts = [index_entries(int(n[i]), tokens[at[i] : at[i + 1]], classes[at[i] : at[i + 1]], percent)
                     for i in range(batch.num_rows)]
            counts = [len(x) for x, _ in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*(x for x, _ in parts), np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(batch.column("key").to_numpy(), counts)), pa.array(np.repeat(n, counts)),
                 pa.array(np.concatenate([*(x for _, x in parts), np.zeros(0, int)]).astype(np.int32)),
                 pa.array(np.repeat((1 - np.diff(at) / n).astype(np.float32), counts))],
                ["entry", "key", "n", "most", "own"])
    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with whether their whole sets are similar enough."""
    one = sets.select(F.col("key").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("key").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(two, "b").select("a", "b", (common * 100 >= union * percent).alias("linked"))


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (smaller key first) of classes x and y that met in an entry and whose sizes, and what they
    can have in common from there on, allow a link."""
    fits = (F.col("x.n") + F.col("y.n")) * percent <= F.least("x.most", "y.most") * (100 + percent)
    return (met.where((F.col("x.key") != F.col("y.key")) & fits)
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())


def _with_earlier(members: DataFrame, first: int = 16) -> DataFrame:
    """Members with ``earlier``: which of the first entries of their class come before this one.

    All classes have their entries in one order, in which ``most`` falls. Two classes that share an earlier entry have met
    there, where the bound on what they have in common is the widest, and need not be paired again. ``first`` only sets how
    many of these repeated meetings are seen: a pair's first meeting has no earlier one and is never left out.
    """
    order = Window.partitionBy("key").orderBy(F.desc("most"), "entry")
    heads = (members.select("key", "most", "entry", F.row_number().over(order).alias("place")).where(F.col("place") <= first)
             .groupBy("key").agg(F.collect_list(F.struct("most", "entry")).alias("head")))
    before = F.filter("head", lambda f: (f["most"] > F.col("most")) | (f["most"] == F.col("most")) & (f["entry"] < F.col("entry")))
    return members.join(heads, "key").withColumn("earlier", before["entry"]).drop("head")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Component of each document under the links described above.

    Returns one row for each row of ``docs``: the id column, ``n_shingles`` (size of the shingle set) and
    ``component_id``, the smallest id reachable over links. Words are lower-cased in A-Z. A text with fewer than
    ``size`` words has one shingle, all its words. A null or blank text has none and is linked with nothing. Rows
    may repeat. A row without id gets the component of the documents with the same set, null if there is none.
    Other columns are not read. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keys = stored(docs.mapInArrow(_keys(size), "id long, n long, key long, key2 long"), "set_keys")

    # classes with enough shingles in common with others among their first ones
    first = docs.mapInArrow(_first_shingles(size, percent), "shingle long, key long, hits int")
    plain = "if(hits is null, key, null)"
    alive = (first.selectExpr("key", "hits", f"""coalesce(min({plain}) over same != max({plain}) over same, false)
                              or max(key is null) over same as shared""".replace("over same", "over (partition by shingle)"))
             .where("key is not null and (hits is not null or shared)")
             .groupBy("key").agg(F.sum(F.coalesce("hits", F.lit(1))).alias("hits")))
    smallest = F.ceil(F.ceil(F.col("n") * percent / 100) * percent / 100)  # what the smallest set it can be linked to asks for
    chosen = (keys.where("id is not null").groupBy("key", "key2", "n").agg(F.min("id").alias("id")).join(alive, "key")
              .where(F.col("hits") >= F.greatest(F.lit(1), F.floor(smallest / 8))))
    sets = stored(docs.join(chosen.select("id", "key"), "id")
                  .mapInArrow(_whole_sets(size), "key long, n int, shingles array<long>"), "sets")

    # index entries
    tokens = sets.select("key", F.explode("shingles").alias("shingle"))
    classes = tokens.groupBy("shingle").agg(F.count("*").cast("int").alias("classes")).where("classes > 1")
    entries = stored(tokens.join(classes, "shingle").groupBy("key")
                     .agg(F.collect_set(F.struct("shingle", "classes")).alias("shared"))
                     .join(sets.select("key", "n").distinct(), "key").select("key", "n", "shared")
                     .where(F.size("shared") * 100 >= F.col("n") * percent)
                     .mapInArrow(_entries(percent), "entry long, key long, n int, most int, own float"), "entries")

    # each class against two pivots of its entries: the one with the smallest share of shingles of its own, which
    # among near copies is closest to all others, and any other
    rank = F.struct("own", "key", "n", "most")
    pivots = (entries.groupBy("entry").agg(F.min(rank).alias("low"), F.max(rank).alias("high"))
              .where("low.key != high.key").select("entry", F.explode(F.array("low", "high")).alias("y")))
    pairs = _pairs(entries.select("entry", F.struct("key", "n", "most").alias("x")).join(pivots, "entry"), percent)
    tried = stored(_linked(pairs, sets, percent), "pivot_links")
    roots = connected_components(tried.where("linked"))

    # what is left: pairs of an entry in different components, none of them inside its largest component
    members = stored(entries.join(roots.withColumnRenamed("node", "key"), "key", "left")
                     .select("entry", "key", "n", "most", F.coalesce("root", "key").alias("root")), "members")
    main = (members.groupBy("entry", "root").agg(F.count("*").alias("size"), F.min("n").alias("least"))
            .groupBy("entry").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("all"), F.count("*").alias("roots"),
                                  F.min("least").alias("least"))
            .where("roots > 1 and all > 2").select("entry", F.col("main.root").alias("main"), "least"))
    # a class that could not even be linked with the smallest set of an entry pairs with none there, as texts on one template
    able = (F.col("n") + F.col("least")) * percent <= F.col("most") * (100 + percent)
    open_ = _with_earlier(stored(members.join(main, "entry").where(able).drop("least"), "open_members"))
    side = F.struct("key", "n", "most", "root", "earlier")
    across = (open_.select("entry", "main", side.alias("x")).join(open_.where("root != main").select("entry", side.alias("y")), "entry")
              .where("(x.root = main or x.root < y.root) and not arrays_overlap(x.earlier, y.earlier)"))
    late = stored(_linked(_pairs(across, percent).join(tried, ["a", "b"], "left_anti"), sets, percent), "late_links")
    links = tried.where("linked").select("a", "b").union(late.where("linked").select("a", "b"))
    roots = connected_components(links)

    keyed = keys.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = keyed.groupBy("root").agg(F.min("id").alias("component_id"))
    return keyed.join(least, "root").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents without near duplicates: of each component the document with the smallest id stays.

    Rows that share an id or have none are documents of their own: they get numbers first. Of equal ids the first stored row stays,
    and a row without id only where its component has no other."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        groups = near_duplicates(docs)
        return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered_documents")
    groups = near_duplicates(rows.select("row", "doc.text"), "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
