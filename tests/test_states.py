"""Tables whose source grows, moves or is compared: laws that hold whatever the rows are."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from compare import duck
from shardline.operators import lifecycle, migrate, reshard
from shardline.operators import versions as V
from shardline.operators.asof import last_before
from shardline.operators.compare import diff_rows
from shardline.plans import migration, services, streams
from shardline.sources.layout import run_database
from shardline.sources.schemas import APP_EVENTS
from shardline.sources.tables import app_events, read_table
from shardline.streaming import active_users as A
from shardline.streaming import rollup_stream as R

PERIOD = ("2023-06-01", "2024-03-01")


def _rows(spark, table):
    return sorted(map(str, spark.table(table).drop("ym", "shard").collect()))


def test_a_grown_source_reaches_the_target_as_in_one_migration(spark, odd):
    db = run_database(spark, "grown")
    source = read_table(spark, odd, "medical_services")
    old = source.where(F.col("insert_date_clickhouse") < F.lit("2024-01-01").cast("timestamp"))
    migration.copy_services(spark, old, f"{db}.twice", *PERIOD)
    copied = []
    report = migration.copy_services(spark, source, f"{db}.twice", *PERIOD, after_batch=copied.append).collect()
    assert 0 < len(copied) < len(report) and all(r["copied_rows"] == r["source_rows"] for r in report)
    migration.copy_services(spark, source, f"{db}.once", *PERIOD)
    assert _rows(spark, f"{db}.twice") == _rows(spark, f"{db}.once")
    again = migration.copy_services(spark, source, f"{db}.twice", *PERIOD, after_batch=lambda month: pytest.fail(month))
    assert again.collect() == report and _rows(spark, f"{db}.twice") == _rows(spark, f"{db}.once")


def test_several_months_are_copied_by_one_read_of_the_source(spark, odd, monkeypatch):
    jobs, arrange = [], migrate.arrange
    monkeypatch.setattr(migrate, "arrange", lambda *args: jobs.append(1) or arrange(*args))
    report = migration.copy_services(spark, read_table(spark, odd, "medical_services"), f"{run_database(spark, 'reads')}.services", *PERIOD)
    assert len(jobs) == 1 and sum(r["source_rows"] > 0 for r in report.collect()) > 1


def test_a_stop_in_the_collapse_loses_nothing(spark, odd, monkeypatch):
    db = run_database(spark, "stopped")
    source = read_table(spark, odd, "medical_services")
    rewrite = lifecycle.rewrite_partitions

    def stop_halfway(spark, table, specs, *args, **options):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (ym = {specs[0]['ym']})")
        raise RuntimeError("stopped")

    monkeypatch.setattr(lifecycle, "rewrite_partitions", stop_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        migration.copy_services(spark, source, f"{db}.services", *PERIOD)
    monkeypatch.setattr(lifecycle, "rewrite_partitions", rewrite)
    migration.copy_services(spark, source, f"{db}.services", *PERIOD)
    migration.copy_services(spark, source, f"{db}.whole", *PERIOD)
    assert _rows(spark, f"{db}.services") == _rows(spark, f"{db}.whole")
    assert len(migrate.finished_months(spark, f"{db}.services")) == 10


def test_differences_name_their_columns(spark):
    schema = "id string, a int, b string, seen int"
    left = spark.createDataFrame([("same", 1, None, 1), ("null", 1, None, 1), ("case", 1, "x", 1), ("both", 1, "x", 1), ("gone", 1, "x", 1)], schema)
    right = spark.createDataFrame([("same", 1, None, 2), ("null", 1, "", 1), ("case", 1, "X", 1), ("both", None, "y", 1), ("new", 1, "x", 1)], schema)
    found = {r["id"]: (r["status"], r["changed_columns"]) for r in diff_rows(left, right, "id", ["seen"]).collect()}
    assert found == {"null": ("changed", ["b"]), "case": ("changed", ["b"]), "both": ("changed", ["a", "b"]), "gone": ("missing", []), "new": ("extra", [])}
    swapped = {r["id"]: (r["status"], r["changed_columns"]) for r in diff_rows(right, left, "id", ["seen"]).collect()}
    assert swapped == found | {"gone": ("extra", []), "new": ("missing", [])}
    assert diff_rows(left, left, "id").isEmpty() and diff_rows(left.limit(0), left.limit(0), "id").isEmpty()


def test_last_event_before_each_moment(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    when = lambda: start + dt.timedelta(minutes=rng.randrange(0, 6000, 10))
    events = [(rng.randrange(4), when(), f"e{i:03}", f"c{i}") for i in range(300)] + [(9, start, "x", None)]
    moments = [(i, rng.randrange(6), when()) for i in range(200)] + [(200, 9, start)]
    got = last_before(spark.createDataFrame(moments, "n int, user int, t timestamp"), spark.createDataFrame(events, "user int, time timestamp, id string, value string"),
                      "user", "t", "time", "id", "value")
    want = {n: max(((t, i, v) for u, t, i, v in events if u == user and t <= at), default=(None,))[-1] for n, user, at in moments}
    assert {r["n"]: r["value"] for r in got.collect()} == want and got.count() == 201


def test_last_event_with_missing_keys_times_and_values(spark):
    time = lambda text: text and dt.datetime.fromisoformat(f"2024-01-01 {text}")
    events = [(None, "10:05", "a", "x"), (1, None, "b", "y"), (2, "10:00", "c", "z"), (2, "11:00", "d", None), (3, "10:00", "e", "low"), (3, "10:00", "f", "high"), (3, "10:00", None, "none")]
    # user, time, and the value that is found
    cases = [(None, "10:30", "x"), (None, "10:00", None), (None, "11:30", None), (1, None, "y"), (1, "12:00", "y"), (2, None, None), (2, "11:30", "z"), (2, "12:30", None),
             (3, "10:00", "high"), (3, "23:00", "high"), (3, "23:00", "high"), (4, "10:00", None)]
    rows = spark.createDataFrame([(user, time(t), i, v) for user, t, i, v in events * 2], "user int, time timestamp, id string, value string")
    moments = spark.createDataFrame([(n, user, time(t)) for n, (user, t, _) in enumerate(cases)], "n int, user int, t timestamp")
    found = last_before(moments, rows, "user", "t", "time", "id", "value")
    assert {r["n"]: r["value"] for r in found.collect()} == {n: value for n, (_, _, value) in enumerate(cases)} and found.count() == len(cases)

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only then is the whole plan known before it runs
    try:
        plan = last_before(moments, rows, "user", "t", "time", "id", "value")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Scan ExistingRDD") == 2 and plan.count("ReusedExchange") == 1  # events and moments are read and moved once
    assert not re.search(r"hashpartitioning\(k#\d+L?, h#", plan)  # the hour follows from the time: it is not moved, nor are rows once more by it


def test_resharded_tables_join_in_place_and_lost_rows_are_noticed(spark, odd, monkeypatch):
    db = run_database(spark, "shards")
    tables = {}
    for name, rows, key, date in (("s", services.services(spark, odd), "id", "service_date"),
                                  ("r", services.registers(spark, odd), "medical_service_id", "insert_date_clickhouse")):
        old = reshard.store_sharded(rows, f"{db}.{name}3", key, date, 3)
        reshard.reshard(spark, old, f"{db}.{name}4", key, date, 4)
        tables[name] = spark.table(f"{db}.{name}4")
        assert tables[name].drop("shard", "ym").exceptAll(rows).isEmpty() and tables[name].count() == rows.count()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables["s"].join(tables["r"], tables["s"]["id"] == tables["r"]["medical_service_id"])
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where(tables["s"]["shard"] != tables["r"]["shard"]).isEmpty() and not joined.isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    store = reshard.store_sharded
    monkeypatch.setattr(reshard, "store_sharded", lambda rows, *args: store(rows.limit(10), *args))
    with pytest.raises(reshard.RowsLost):
        reshard.reshard(spark, f"{db}.s3", f"{db}.s5", "id", "service_date", 5)


def test_small_sharded_tables_have_one_file_for_each_shard_and_month(spark, odd):
    table = reshard.store_sharded(services.services(spark, odd), f"{run_database(spark, 'files')}.s", "id", "service_date", 3)
    stored = spark.table(table)
    assert stored.select(F.input_file_name()).distinct().count() == stored.select("shard", "ym").distinct().count()


def test_history_holds_every_past_state(spark, odd):
    stored = services.services(spark, odd)
    history = V.history(stored)
    assert set(stored.columns) < set(history.columns)
    current = history.where("is_current").select(stored.columns)
    assert current.exceptAll(V.latest_services(stored)).isEmpty() and current.count() == stored.select("id").distinct().count()
    moment = F.lit("2024-02-01").cast("timestamp")
    then = V.latest_services(stored.where(F.col("insert_date_clickhouse") <= moment)).select("id", "version")
    first = stored.groupBy("id", "version").agg(F.min("insert_date_clickhouse").alias("t"))
    late = {r["id"] for r in first.join(first.toDF("id", "v2", "t2"), "id").where("version < v2 and t >= t2").collect()}
    past = {tuple(r) for r in V.as_of(history, moment).select("id", "version").collect() if r["id"] not in late}
    assert past == {tuple(r) for r in then.collect() if r["id"] not in late} and past


def test_active_users_survive_batches_replays_merges_and_restarts(spark, odd, scratch):
    events, target = read_table(spark, odd, "app_events"), f"{scratch}/summaries"
    part = lambda k: events.where(F.pmod(F.xxhash64("id", "user_id"), F.lit(4)) == k)
    part(0).write.parquet(f"{scratch}/in")
    run = lambda: A.start_summaries(R.file_stream(spark, f"{scratch}/in", APP_EVENTS, 1), target, f"{scratch}/ck").awaitTermination()
    run()
    part(1).union(part(0)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")  # earlier events come again
    run()
    A.merge_summaries(spark, target)
    last = R.read_partials(spark, target).agg(F.max("batch_id")).first()[0]
    for batch_id, rows in ((last + 1, part(2)), (last + 2, part(3)), (last + 2, part(3))):  # the last one is replayed
        A.write_summaries(target)(R.new_events(rows, batch_id, f"{target}_ids", "id"), batch_id)
    got = {r["day"]: tuple(r) for r in A.active_users(spark, target).collect()}
    want = {r[0]: r for r in duck(odd).execute(streams.ACTIVE_USERS_SQL).fetchall()}
    assert got.keys() == want.keys() and sum(r[1] for r in got.values()) == app_events(spark, odd).count()
    assert all(got[d][1] == want[d][1] and all(abs(x - y) <= 0.05 * y for x, y in zip(got[d][2:], want[d][2:])) for d in want)
