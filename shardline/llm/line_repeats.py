"""Removal of repeated passages across documents, by winnowing over word hashes.

A passage is a run of words; line breaks and other white space between them do not matter, so it can begin and end inside
lines. Each text gets fingerprints: of every ``window`` neighbouring words, those whose hash is below a limit, or the one with the
smallest hash if none is, each with words that follow it within ``size``. Two texts that share a passage of ``size + window - 1``
words share a fingerprint, wherever the passage stands. Only around shared fingerprints are texts compared, and only such texts are
moved between machines: first in pieces from one fingerprint to the next, which settles most of a long repeat at once, then, in pieces that are not whole copies of an earlier one, by every run of full length. Each is compared with its first place in the
corpus, so no repeat is missed because the fingerprint stands elsewhere too.

Later copies of a whole text need none of this: nothing of them stays.

All steps are joins, aggregates and array functions. A run that stands in many documents is counted before it is moved, and
compared with its first place only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, stored

_SPACE = r"' \t\n\u000B\u000C\r'"
_WORDS = r"array_remove(split(text, '[ \\t\\n\\x0B\\f\\r]+'), '')"
#: Positions are kept in the low bits of a hash while the smallest is looked for, and of a document's number after that. So a text
#: has at most 2^28 words, and a corpus 2^35 documents.
_BITS = 28
_PLACES = (1 << _BITS) - 1

_COPIES = """
with firsts as (select digest, min(struct(id is null as unnamed, id, row)) as first from {docs} where digest is not null group by digest having count(*) > 1)
select row from {docs} join firsts using (digest) where row != first.row
"""

_PRINTS = """
select row, inline(flatten(transform(filter(array({text_words}), w -> size(w) >= {words}), w -> transform(
    array(array_compact(transform(w, (x, i) -> if(xxhash64(x) < {small} and i <= size(w) - {size}, i, null)))), s -> transform(
        concat(s, array_distinct(flatten(transform(
            filter(concat(s, array(size(w) - {size} + 1)), (end, i) -> end - if(i = 0, 0, s[i - 1] + 1) >= {window}),
            end -> transform(array(coalesce(array_max(filter(s, x -> x < end)) + 1, 0)), start -> transform(
                array(transform(slice(w, start + 1, end - start), (x, i) -> (xxhash64(x) & ~{places}) | (start + i))), h -> transform(
                    sequence(1, size(h) - {window} + 1), i -> cast(array_min(slice(h, i, {window})) & {places} as int)))[0])[0])))),
        p -> struct(p as pos, {print} as print)))[0])))
from {docs} where length(text) >= 2 * {words} - 1
"""

_NEAR = """
select row, number, sort_array(collect_list(pos)) as near from {prints} join {shared} using (print) join {order} using (row) group by row, number
"""

_PIECES = """
select place, runs, xxhash64(runs[0], element_at(runs, -1), size(runs)) as piece
from (select inline(transform(array({grams}), g -> transform(
        filter(transform(near, (a, i) -> struct(greatest(if(i = 0, 0, near[i - 1] + 1), a - {window} + 1) as low, least(a, size(g) - {words}) as high)), s -> s.low <= s.high),
        s -> struct(shiftleft(number, {bits}) + s.low as place, transform(sequence(s.low, s.high), p -> {run}) as runs)))[0])
      from {docs} join {near} using (row))
"""

_FIRST_PIECES = "select piece, min(place) as first from {pieces} group by piece having count(*) > 1"

_COMPARED = """
select place, size(runs) as many, if(again, null, runs) as runs
from (select place, runs, coalesce(shiftright(place, {bits}) != shiftright(first, {bits}) or place >= first + {words}, false) as again
      from {pieces} left join {firsts} using (piece))
"""

_RUNS = "select place + pos as place, run from (select place, posexplode(runs) as (pos, run) from {compared} where runs is not null)"

_ORIGINS = "select run, min(place) as origin from {runs} group by run having count(*) > 1"

_CUTS = """
select row, zip_with(filter(at, (p, i) -> i = 0 or p > at[i - 1] + {words}),
                     filter(at, (p, i) -> i = size(at) - 1 or at[i + 1] > p + {words}), (p, q) -> struct(p as first, q + {words} as last)) as cuts
from (select shiftright(place, {bits}) as number,
             array_sort(flatten(collect_list(sequence(cast(place & {places} as int), cast(place & {places} as int) + many - 1)))) as at
      from (select place, many from {compared} where runs is null
            union all select place, 1 as many from {runs} join {origins} using (run)
            where shiftright(place, {bits}) != shiftright(origin, {bits}) or place >= origin + {words}) group by 1) join {order} using (number)
"""

_REST = r"""
transform(array(regexp_extract_all(text, '[ \\t\\n\\x0B\\f\\r]*[^ \\t\\n\\x0B\\f\\r]+[ \\t\\n\\x0B\\f\\r]*', 0)), t -> concat(
  array_join(transform(cuts, (c, i) -> if(c.first = 0, '', concat(
    rtrim({space}, array_join(slice(t, if(i = 0, 0, cuts[i - 1].last) + 1, c.first - if(i = 0, 0, cuts[i - 1].last)), '')),
    regexp_extract(t[if(c.last < size(t) and contains(t[c.first - 1], '\n'), c.first, c.last) - 1], '[ \\t\\n\\x0B\\f\\r]*$', 0)))), ''),
  array_join(slice(t, element_at(cuts, -1).last + 1, size(t)), '')))[0]
""".replace("{space}", _SPACE)


def _joined(array: str, starts: Iterable[int]) -> str:
    """SQL for one hash of the items of ``array`` at ``p`` plus each of ``starts``."""
    return f"xxhash64({', '.join(f'get({array}, p + {i})' for i in starts)})"


def _filled(query: str, **values: object) -> str:
    for name, value in values.items():
        query = query.replace("{" + name + "}", str(value))
    return query


def _parted(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` whose ``row`` is among ``rows``, and the others. One bit for each document is broadcast, so no text is moved for this."""
    place = F.bitmap_bit_position("row")
    bits = rows.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(row) & 7 as int))")) != 0, F.lit(False))
    told = docs.withColumn("bucket", F.bitmap_bucket_number("row")).join(F.broadcast(bits), "bucket", "left")
    return told.where(among).select(docs.columns), told.where(~among).select(docs.columns)


def _numbered(rows: DataFrame) -> DataFrame:
    """``row`` and its ``number`` from 0 in the order of ``id``, rows without id last."""
    ordered = stored(rows.select("row", "id").orderBy(F.col("id").isNull(), "id", "row").select("row", F.monotonically_increasing_id().alias("place")), "order")
    part = F.shiftright("place", 33).alias("part")
    sizes = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("size"))  # one row for each sorted partition
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return ordered.select("row", part, "place").join(F.broadcast(starts), "part").select(
        "row", (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 50,
                          removed: str = "lines_removed") -> DataFrame:
    """Delete each passage of ``words`` words or more that stands earlier in the corpus, whole lines or parts of lines.

    Documents are ordered by id (rows without id last), then as they are stored; inside a document by word. The first
    place of a passage stays. A passage that overlaps its own first place inside one document is not a repeat there. Words are
    equal if all their characters are; white space between them counts nowhere, and goes when it stands inside a deleted
    passage. What stood before and after it stays on separate lines if a line break was at either end.

    Returns every row and column of ``docs`` with the text without its deleted passages, and ``removed``, how many lines fewer
    it has (a column that has this name already is replaced). A text of repeated passages alone becomes empty, without any line; a
    null text stays null. Repeated rows are documents of their own, so all but the first lose their long passages.
    """
    spark = docs.sparkSession
    docs = docs.drop(removed) if removed not in (id_column, text_column) else docs
    digest = F.when(F.length(text_column) >= 2 * words - 1, F.unhex(F.md5(F.col(text_column).cast("binary"))))
    base = stored(docs.select(F.monotonically_increasing_id().alias("row"), digest.alias("digest"), F.struct(*docs.columns).alias("doc")), "numbered")
    named = base.select("row", "digest", F.col("doc")[id_column].alias("id"), F.col("doc")[text_column].alias("text"))
    size = max(1, words // 3)
    window = words - size + 1
    # about three words in each window are fingerprints; that spares nearly all texts the search for the smallest hash
    small = -(1 << 63) + (1 << 64) // max(2, window // 3)
    copies = stored(spark.sql(_filled(_COPIES), docs=named), "copies")
    prints = stored(spark.sql(_filled(_PRINTS, text_words=_WORDS, print=_joined("w", range(0, size, max(1, size // 5))), small=small,
                                      window=window, places=_PLACES, size=size, words=words), docs=_parted(named, copies)[1]), "fingerprints")
    shared = stored(prints.groupBy("print").count().where("count > 1").select("print"), "shared_fingerprints")
    order = stored(_numbered(named), "numbers")
    grams, whole = f"transform({_WORDS}, w -> xxhash64(w))", 1
    while 4 * whole <= words:
        grams = f"transform(array({grams}), a -> transform(a, (x, p) -> {_joined('a', range(0, 4 * whole, whole))}))[0]"
        whole *= 4
    run = _joined("g", [*range(0, words - whole, whole), words - whole])
    near = stored(spark.sql(_NEAR, prints=prints, shared=shared, order=order), "near_fingerprints")
    pieces = stored(spark.sql(_filled(_PIECES, grams=grams, run=run, window=window, words=words, bits=_BITS),
                              docs=_parted(named, near)[0], near=near), "pieces")
    firsts = stored(spark.sql(_FIRST_PIECES, pieces=pieces), "first_pieces")
    compared = stored(spark.sql(_filled(_COMPARED, words=words, bits=_BITS), pieces=pieces, firsts=firsts), "compared_pieces")
    runs = spark.sql(_RUNS, compared=compared)
    origins = stored(spark.sql(_ORIGINS, runs=runs), "first_places")
    cuts = stored(spark.sql(_filled(_CUTS, words=words, bits=_BITS, places=_PLACES), compared=compared, runs=runs, origins=origins, order=order), "cuts")
    lines = lambda text: F.when(text == "", 0).otherwise(F.size(F.split(text, "\n", -1)))
    changed = cuts.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    touched, others = _parted(base, changed)
    text = F.col("doc")[text_column]
    long_copy = F.col("copy") & (F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")) >= words)
    rest = F.when(F.col("cuts").isNotNull(), F.expr(_REST)).when(long_copy, "")
    touched = touched.join(changed, "row").withColumn("text", text).select("doc", rest.alias("rest"))
    out = touched.unionByName(others.select("doc", F.lit(None).cast("string").alias("rest")))
    return out.select(
        *[(F.coalesce("rest", text) if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns],
        F.when(F.col("rest").isNull(), 0).otherwise(lines(text) - lines(F.col("rest"))).alias(removed))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without the runs of 50 words or more that earlier documents hold."""
    return remove_repeated_lines(read_corpus(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents without repeated runs, ``n_chars`` counted anew; one of which nothing is left goes."""
    out = remove_repeated_lines(docs, removed="_removed").where("_removed = 0 or trim(text) != ''").drop("_removed")
    return out.withColumn("n_chars", F.length("text").cast("long"))
