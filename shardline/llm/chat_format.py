"""Chat turns with typed content parts as training text.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them in order into text and
placeholders, and records for each attachment its reference and how many tokens its placeholder stands for. One
conversation becomes

    <|turn|>user<|says|>What is this? <|image|></s><|turn|>assistant<|says|>A bridge.</s>

Control strings inside roles and texts are escaped by one backslash after their first character, and those that have
backslashes there already get one more. So any text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the first character (< or [) of a control string.
_CONTROL = r"(?=(?:/?s>|/?INST\]|\|(?:turn|says|image|audio|document)\|>))"
PATCH, AUDIO_TOKENS, PAGE_TOKENS = 14, 25, 576

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def text_part(text: Column) -> Column:
    """Content of a single text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(nothing.alias(c) for c in ("ref", "width", "height", "seconds", "pages"))).cast(PART))


def _content(parts: Column) -> Column:
    """All parts in order, attachments as placeholders. Texts that follow each other are escaped as one text, since a control
    string can begin in one and end in the next."""
    attached = lambda p: p["type"].isin("image", "audio", "document")
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    step = lambda so_far, p: F.when(F.coalesce(attached(p), F.lit(False)), F.struct(
        F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), p["type"], F.lit("|>")).alias("done"), F.lit("").alias("text"))).otherwise(
        F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], F.coalesce(p["text"], F.lit(""))).alias("text")))
    return F.aggregate(parts, start, step, lambda end: F.concat(end["done"], escape(end["text"])))


def _tokens(part: Column) -> Column:
    """Tokens that an attachment takes: image patches, audio frames, or page images."""
    return F.coalesce(
        F.when(part["type"] == "image", F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH))
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
        .when(part["type"] == "document", part["pages"] * PAGE_TOKENS), F.lit(0)).cast("long")


def format_chats(turns: DataFrame, id_column: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """One row for each conversation.

    ``turns`` has the id column, ``turn``, ``role`` and ``parts`` (an array of ``PART``; see ``text_part``). Rows are ordered by
    turn, then role and content; rows without turn come last and repeated rows stay. Null roles, texts and contents are
    empty, parts of an unknown type are taken as text. Rows without id form one conversation. Other columns are not read.

    Returns the id column, ``formatted``, ``loss`` (spans of ``formatted`` that the model learns: the contents of the role
    ``learn``, as start and length in code points) and ``attachments`` (turn number from 0, type, reference and tokens, in order).
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin("image", "audio", "document")),
                           lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    flat = turns.select(
        F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        _content(parts).alias("content"), attached.alias("attached"))
    head = flat.withColumn("head", F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|says|>")))
    sized = head.withColumn("size", F.length("head") + F.length("content") + len("</s>"))
    order = "partition by id order by turn is null, turn, role, content, attached rows unbounded preceding"
    placed = sized.selectExpr("*", f"row_number() over ({order.removesuffix(' rows unbounded preceding')}) - 1 as at", f"sum(size) over ({order}) as upto")
    rows = F.array_sort(F.collect_list(F.struct(
        "at", F.concat("head", "content", F.lit("</s>")).alias("text"), (F.col("role") == learn).alias("learn"),
        (F.col("upto") - F.length("content") - len("</s>")).alias("start"), F.length("content").cast("long").alias("length"), "attached")))
    return placed.groupBy("id").agg(rows.alias("rows")).select(
        F.col("id").alias(id_column), F.array_join("rows.text", "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss"),
        F.flatten(F.transform("rows", lambda r: F.transform(r["attached"], lambda a: F.struct(
            r["at"].alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))).alias("attachments"))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns (role and text, in order) and the texts under the loss spans, parsed from the formatted text alone."""
    turns = F.transform(F.filter(F.split("formatted", "</s>"), lambda t: t != ""), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len("<|turn|>") + 1, 1 << 30), "<|says|>", 1)).alias("role"),
        unescape(F.substring_index(t, "<|says|>", -1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumns({"turns": turns, "learned": learned})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id, turn, role, text``) and digest what can be read back from the result."""
    chats = read_back(format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
