"""Column expressions shared by the jobs; all are built-in Spark functions, kept in whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_trim(col: str | Column) -> Column:
    """Trimmed, lower-cased text (event types, statuses, user countries)."""
    return F.lower(F.trim(_c(col)))


def upper_trim(col: str | Column) -> Column:
    """Trimmed, upper-cased text (two-letter event countries)."""
    return F.upper(F.trim(_c(col)))


def year_month(col: str | Column) -> Column:
    """year*100+month of a timestamp or date, as int (the month partition key)."""
    c = _c(col)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def mod_shard(key: str | Column, shards: int) -> Column:
    """1-based shard of an integer key: key mod n + 1."""
    return (F.pmod(_c(key), F.lit(shards)) + 1).cast("int")


def md5_prefix_value(key: str | Column) -> Column:
    """Integer value of the first 8 hex digits of the md5 of the key's UTF-8 text."""
    return F.conv(F.substring(F.md5(_c(key).cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_shard(key: str | Column, shards: int) -> Column:
    """1-based shard of a text key by md5: the same on every engine that has md5."""
    return (F.pmod(md5_prefix_value(key), F.lit(shards)) + 1).cast("int")


def hash_shard(key: str | Column, shards: int) -> Column:
    """1-based shard by xxhash64, for keys of any type."""
    return (F.pmod(F.xxhash64(_c(key)), F.lit(shards)) + 1).cast("int")


def random_shard(shards: int, seed: int | None = None) -> Column:
    """1-based random shard, as a random sharding expression spreads rows."""
    return (F.floor(F.rand(seed) * shards) + 1).cast("int")


# Plain decimal number text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?$"


def json_amount_text(data: str | Column, key: str = "amount") -> Column:
    """Text of a top-level JSON key when it reads wholly as a number, else null.

    ``get_json_object`` returns null for malformed or cut-short documents, and the text of a
    number or of a string value; objects, booleans and other text fail the number pattern.
    """
    raw = F.get_json_object(_c(data), f"$.{key}")
    return F.when(raw.rlike(NUMBER_TEXT), raw)


def json_amount(data: str | Column, key: str = "amount") -> Column:
    """Numeric JSON amount as double; 0 when missing, null, non-numeric or the document is bad."""
    return F.coalesce(json_amount_text(data, key).cast("double"), F.lit(0.0))


def json_is_object(data: str | Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.coalesce(F.json_object_keys(_c(data)).isNotNull(), F.lit(False))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round half away from zero, as double (Spark's round on double is HALF_UP)."""
    return F.round(value, scale).cast("double")


def percent_text(part: str | Column, whole: str | Column) -> Column:
    """Share as text with two decimals and a percent sign, e.g. '12.50%'."""
    return F.concat(F.format_string("%.2f", F.round(_c(part) * 100.0 / _c(whole), 2)), F.lit("%"))


# Units of a readable size, in powers of 1024.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB"]


def readable_size(bytes_col: str | Column) -> Column:
    """Byte count as text: the largest unit whose value is at least 1, two decimals, e.g. '1.50 MiB'."""
    b = _c(bytes_col).cast("double")
    exponent = F.least(
        F.lit(len(SIZE_UNITS) - 1),
        F.when(b < 1024, F.lit(0)).otherwise(F.floor(F.log(1024.0, b))).cast("int"),
    )
    # guard against log rounding just below an exact power of 1024
    exponent = F.when(b >= F.pow(F.lit(1024.0), exponent + 1), exponent + 1).otherwise(exponent)
    exponent = F.least(F.lit(len(SIZE_UNITS) - 1), exponent)
    value = F.round((b / F.pow(F.lit(1024.0), exponent)).cast("decimal(38,10)"), 2)
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), exponent + 1)
    return F.concat(F.format_string("%.2f", value.cast("double")), F.lit(" "), unit)


def with_shard(df, key: str, shards: int, fn: str = "mod", name: str = "shard"):
    """Add a 1-based shard number column: ``mod`` (key mod n + 1), ``md5``, ``hash`` or ``random``."""
    makers = {"mod": lambda: mod_shard(key, shards), "md5": lambda: md5_shard(key, shards),
              "hash": lambda: hash_shard(key, shards), "random": lambda: random_shard(shards)}
    if fn not in makers:
        raise ValueError(f"unknown shard function {fn!r}")
    return df.withColumn(name, makers[fn]())
