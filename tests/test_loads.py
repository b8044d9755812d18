"""Load jobs: declared schema, quarantine, layout and re-runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shardline.sources.layout import temporary_database
from shardline.sources.tables import SchemaMismatch, check_schema, read_table


def test_schema_mismatch_stops(spark, small):
    raw = read_table(spark, small, "web_events")
    with pytest.raises(SchemaMismatch):
        check_schema(raw.drop("browser"), "web_events")
    with pytest.raises(SchemaMismatch):
        check_schema(raw.withColumn("user_id", F.col("user_id").cast("string")), "web_events")


def test_temporary_database_leaves_no_files(spark):
    with temporary_database(spark, "short_lived") as db:
        spark.range(5).write.saveAsTable(f"{db}.numbers")
        folder = Path(spark.sql(f"DESCRIBE DATABASE {db}").filter("info_name = 'Location'").first()[1].removeprefix("file:"))
        assert any(folder.rglob("*.parquet"))
    assert not folder.exists() and not spark.catalog.databaseExists(db)


def _bloom_bytes(spark, table):
    """Per stored file, the bytes between the last data page and the footer: column and offset
    indexes take a few hundred, a bloom filter adds its bit set."""
    import glob
    import os
    import struct

    import pyarrow.parquet as pq
    loc = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()[1]
           .replace("file:", ""))
    out = []
    for path in glob.glob(os.path.join(loc, "**", "*.parquet"), recursive=True):
        size = os.path.getsize(path)
        with open(path, "rb") as fh:
            fh.seek(size - 8)
            footer = struct.unpack("<i", fh.read(4))[0]
        md = pq.ParquetFile(path).metadata
        end = 0
        for i in range(md.num_row_groups):
            for j in range(md.num_columns):
                c = md.row_group(i).column(j)
                start = c.dictionary_page_offset if c.has_dictionary_page else c.data_page_offset
                end = max(end, start + c.total_compressed_size)
        out.append(size - 8 - footer - end)
    return out
