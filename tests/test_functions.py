"""Column helpers on rows built here, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from shardline.functions.columns import (json_amount, json_amount_text, json_is_object, md5_shard,
                                         mod_shard, readable_size, year_month)


def test_json_amount_variants(spark):
    # made-up payloads: numbers, numeric strings, null, missing key, cut-short and empty documents
    rows = [('{"amount": 99.99}', 99.99, True), ('{"amount": "19.54"}', 19.54, True),
            ('{"currency": "EUR", "amount": 11.50}', 11.5, True), ('{"amount": null}', 0.0, False),
            ('{"currency": "EUR"}', 0.0, False), ('{"amount": 215.58', 0.0, False), ("", 0.0, False),
            ("{}", 0.0, False), ('{"amount": "abc"}', 0.0, False), ('{"amount": true}', 0.0, False),
            ('{"amount": {"x": 1}}', 0.0, False), ('{"amount": -5}', -5.0, True)]
    df = spark.createDataFrame([(r[0],) for r in rows], "data string")
    got = df.select(json_amount("data").alias("a"), json_amount_text("data").isNotNull().alias("ok")).collect()
    for (text, amount, readable), row in zip(rows, got):
        assert row["a"] == amount, text
        assert row["ok"] == readable, text


def test_json_is_object(spark):
    df = spark.createDataFrame([("{}",), ('{"a": 1}',), ('{"a": ',), ("",), ("[1]",), (None,)], "data string")
    assert [r[0] for r in df.select(json_is_object("data")).collect()] == [True, True, False, False, False, False]


def test_readable_size(spark):
    cases = [(0, "0.00 B"), (512, "512.00 B"), (1023, "1023.00 B"), (1024, "1.00 KiB"),
             (1536, "1.50 KiB"), (1024 ** 2 * 3 // 2, "1.50 MiB"), (1024 ** 3, "1.00 GiB"),
             (5 * 1024 ** 4, "5.00 TiB"), (2 * 1024 ** 5, "2.00 PiB"), (3 * 1024 ** 6, "3072.00 PiB")]
    df = spark.createDataFrame([(b,) for b, _ in cases], "b bigint")
    assert [r[0] for r in df.select(readable_size("b")).collect()] == [t for _, t in cases]


def test_month_and_shards(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59, 59), 7), (dt.datetime(2024, 2, 1, 0, 0), 9)],
                               "t timestamp, k bigint")
    rows = df.select(year_month("t").alias("ym"), mod_shard("k", 3).alias("s"),
                     md5_shard(F.col("k").cast("string"), 3).alias("m")).collect()
    assert [r["ym"] for r in rows] == [202401, 202402]
    assert [r["s"] for r in rows] == [2, 1]
    assert all(1 <= r["m"] <= 3 for r in rows)
