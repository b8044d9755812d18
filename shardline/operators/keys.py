"""Semi and anti joins of a large table with a set of keys, broadcast only when counted small.

A lookup (one person, one organisation, one upsert batch) touches few keys of a huge table. A plain
shuffle join would move every row of the table to find them; broadcasting the key set lets each
task filter its own rows instead. The key set is first stored with ``checkpoint`` and counted, so
the broadcast is chosen on a measured size against the session's broadcast threshold; a larger set
falls back to the shuffle join on the key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shardline.session import shared_root

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}

# Bytes a key column is taken to occupy in a broadcast hash relation: text keys (UUIDs and codes)
# with their length header, fixed-width keys, and the per-row overhead of the relation.
_STRING_KEY_BYTES = 64
_FIXED_KEY_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's autoBroadcastJoinThreshold in bytes; -1 when broadcasting is switched off."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m or m.group(2) not in _UNITS:
        return -1
    value = int(m.group(1))
    return value * _UNITS[m.group(2)] if value >= 0 else -1


def key_row_bytes(keys: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + sum(_STRING_KEY_BYTES if isinstance(f.dataType, StringType)
                                     else _FIXED_KEY_BYTES for f in keys.schema.fields)


def key_set(keys: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct non-null keys of ``keys``, stored; marked for broadcast when their counted size
    is within the broadcast threshold. Join it on ``cols`` with ``left_semi`` or ``left_anti``."""
    nonnull = F.lit(True)
    for c in cols:
        nonnull = nonnull & F.col(c).isNotNull()
    shared_root(keys.sparkSession)
    stored = keys.select(*cols).filter(nonnull).distinct().checkpoint(eager=True)
    limit = broadcast_threshold(keys.sparkSession)
    small = limit > 0 and stored.count() * key_row_bytes(stored) <= limit
    return F.broadcast(stored) if small else stored


def rows_with_keys(df: DataFrame, keys: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join)."""
    return df.join(key_set(keys, cols), list(cols), "left_semi")
