"""Current-version rules, collapse, ties and upsert laws."""

import datetime as dt

from pyspark.sql import functions as F

from shardline.operators.versions import collapse, latest, latest_services, latest_with_ties, upsert
from shardline.plans.services import current_services, services

T0 = dt.datetime(2024, 1, 1)


def _rows(spark):
    # made-up versioned rows: a retried load with another cost, a version moving months, a tie on insert time
    data = [("r1", T0, 1, "a", dt.date(2024, 1, 5), 10.0), ("r2", T0 + dt.timedelta(hours=1), 2, "a", dt.date(2024, 2, 5), 20.0),
            ("r3", T0 + dt.timedelta(hours=2), 2, "a", dt.date(2024, 2, 5), 21.0), ("r4", T0, 1, "b", dt.date(2024, 3, 1), None),
            ("r6", T0, 3, "c", dt.date(2024, 3, 1), 1.0), ("r5", T0, 3, "c", dt.date(2024, 3, 1), 2.0)]
    return spark.createDataFrame(data, "id_clickhouse string, insert_date_clickhouse timestamp, version bigint, "
                                       "id string, service_date date, cost double")


def test_latest_picks_version_then_insert_then_row_id(spark):
    got = {r["id"]: r["id_clickhouse"] for r in latest_services(_rows(spark)).collect()}
    assert got == {"a": "r3", "b": "r4", "c": "r6"}


def test_latest_is_idempotent(spark, small):
    once = latest_services(services(spark, small))
    twice = latest_services(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_collapse_keeps_every_version(spark):
    kept = collapse(_rows(spark), ["id", "service_date", "version"]).select("id_clickhouse").collect()
    assert sorted(r[0] for r in kept) == ["r1", "r3", "r4", "r6"]


def test_ties_keep_retries(spark):
    got = sorted(r[0] for r in latest_with_ties(_rows(spark)).select("id_clickhouse").collect())
    assert got == ["r2", "r3", "r4", "r5", "r6"]


def test_upsert_equals_current_of_all_and_is_idempotent(spark, small):
    raw = services(spark, small)
    cut = raw.select(F.percentile_approx("insert_date_clickhouse", 0.5)).first()[0]
    before = latest_services(raw.filter(F.col("insert_date_clickhouse") < F.lit(cut)))
    batch = raw.filter(F.col("insert_date_clickhouse") >= F.lit(cut))
    once = upsert(before, batch)
    assert sorted(once.collect()) == sorted(current_services(spark, small).collect())
    assert sorted(upsert(once, batch).collect()) == sorted(once.collect())


def test_latest_by_other_keys(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "x", 7), (1, "y", 1)], "k bigint, t string, v bigint")
    assert sorted(tuple(r) for r in latest(df, ["k", "t"], ["v"]).collect()) == [(1, "x", 7), (1, "y", 1)]


def test_latest_with_ties_equals_brute_force_on_a_hot_key(spark):
    rows = [("hot", v % 4, f"r{v}") for v in range(60)]
    rows += [("hot", 3, "copy-a"), ("hot", 3, "copy-b"), ("a", 1, "a1"), ("a", 2, "a2"), ("b", None, "b0"),
             ("c", 5, "c5"), ("c", 5, "c5-again")]
    df = spark.createDataFrame(rows, "id string, version int, tag string")
    tops = {}
    for i, v, _ in rows:
        if v is not None:
            tops[i] = max(tops.get(i, v), v)
    want = sorted(r for r in rows if r[1] is not None and r[1] == tops.get(r[0]))
    got = sorted(tuple(r) for r in latest_with_ties(df, ["id"]).collect())
    assert got == want
