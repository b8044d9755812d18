"""Reading the stored tables against their declared schemas, and the cleaned views every report uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from shardline.functions.columns import lower_trim, upper_trim
from shardline.session import prepare
from shardline.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order; fail on a missing or retyped column."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table (a parquet file or folder named ``<name>.parquet`` under ``base``)."""
    prepare(spark)
    return check_schema(spark.read.parquet(table_path(base, name)), name)


def distinct_by(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows equal in that key are full copies.

    With ``columns`` only the key and those columns are kept and deduplicated as whole rows: a
    hash aggregate on the (narrow) rows, combined map-side before the shuffle, and exact because
    copies agree in every column. Without it every column is kept.
    """
    if columns is None:
        return df.dropDuplicates([key])
    return df.select(key, *[c for c in columns if c != key]).distinct()


def _normalised(df: DataFrame, upper_country: bool = False) -> DataFrame:
    if "event_type" in df.columns:
        df = df.withColumn("event_type", lower_trim("event_type"))
    if upper_country and "country" in df.columns:
        df = df.withColumn("country", upper_trim("country"))
    return df


def web_events(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Web events, one row per event_id, event_type trimmed and lower-cased."""
    return _normalised(distinct_by(read_table(spark, base, "web_events"), "event_id", columns))


def web_events_country(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """As web_events, with country trimmed and upper-cased ('' stays its own value)."""
    return _normalised(distinct_by(read_table(spark, base, "web_events"), "event_id", columns), True)


def app_events(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """App events, one row per id, event_type trimmed and lower-cased."""
    return _normalised(distinct_by(read_table(spark, base, "app_events"), "id", columns))


def shop_orders(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Orders, one row per order_id."""
    return distinct_by(read_table(spark, base, "shop_orders"), "order_id", columns)


def current_users(spark: SparkSession, base: str) -> DataFrame:
    """Current row per user_id (latest created_at), country trimmed and lower-cased.

    Rows equal in (user_id, created_at) are full copies, so the latest row is well defined.
    """
    from shardline.operators.versions import latest
    users = latest(read_table(spark, base, "site_users"), ["user_id"], ["created_at"])
    return users.withColumn("country", lower_trim("country"))
