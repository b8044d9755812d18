"""Semi joins with a counted key set: same rows as a brute-force filter, broadcast only when small."""

from pyspark.sql import functions as F

from shardline.operators.keys import broadcast_threshold, key_set, rows_with_keys
from shardline.plans import services


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 5), ("d", 6)]
    df = spark.createDataFrame(rows, "id string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("c",), ("x",)], "id string")
    return rows, df, keys


def test_threshold_text_is_read_in_bytes(spark):
    for text, want in [("10485760b", 10485760), ("10MB", 10 << 20), ("1g", 1 << 30), ("-1", -1), ("0", 0)]:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
        assert broadcast_threshold(spark) == want
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_semi_join_matches_a_plain_filter_both_ways(spark):
    rows, df, keys = _frames(spark)
    want = sorted((i, v) for i, v in rows if i in {"a", "c", "x"})
    small = rows_with_keys(df, keys, ["id"])
    assert sorted(tuple(r) for r in small.collect()) == want
    assert "BroadcastHashJoin" in _plan(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = rows_with_keys(df, keys, ["id"])
        assert sorted(tuple(r) for r in large.collect()) == want
        assert "BroadcastHashJoin" not in _plan(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_anti_join_with_a_key_set_keeps_null_keys(spark):
    rows, df, keys = _frames(spark)
    got = sorted(df.join(key_set(keys, ["id"]), "id", "left_anti").collect(), key=lambda r: r["v"])
    assert [(r["id"], r["v"]) for r in got] == [("b", 3), (None, 4), ("d", 6)]


def test_person_lookup_filters_the_table_in_place(spark, small):
    ms = services.services(spark, small)
    person = ms.groupBy("person_id").count().orderBy(F.desc("count"), "person_id").first()["person_id"]
    df = services.person_lookup(spark, small, person_id=person)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert df.count() > 0
