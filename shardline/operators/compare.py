"""Row-by-row comparison of two tables with equal columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(source: DataFrame, copy: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key that differs: ``status`` is 'missing' (only in the source), 'extra' (only in the copy) or 'changed', and
    ``changed_columns`` names the columns that differ then, in order.

    The key is unique on both sides. Two nulls are equal, and a null differs from any value. If both sides are already partitioned by
    the key, as current views are, the join moves no row.
    """
    columns = sorted(c for c in source.columns if c != key and c not in ignore)
    side = lambda df, name: df.select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))
    both = side(source, "old").join(side(copy, "new"), F.col("old_key") == F.col("new_key"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    status = F.when(F.col("new_key").isNull(), "missing").when(F.col("old_key").isNull(), "extra").otherwise("changed")
    return (both.select(F.coalesce("old_key", "new_key").alias(key), status.alias("status"),
                        F.when(status == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("status") != "changed") | (F.size("changed_columns") > 0)))
