"""Stream rollups equal the batch rollup whatever the batches, stops and replays."""

from pyspark.sql import functions as F

from shardline.operators.rollup import hourly
from shardline.sources.schemas import APP_EVENTS, WEB_EVENTS
from shardline.sources.tables import app_events, read_table, web_events_country
from shardline.operators.rollup import daily_stats
from shardline.streaming import rollup_stream as R


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, each a slice of the rows, plus a file of repeated rows."""
    sliced = df.withColumn("_p", F.pmod(F.xxhash64("id" if "id" in df.columns else "event_id"), F.lit(parts)))
    for p in range(parts):
        sliced.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    df.limit(50).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hourly_stream_with_restart_equals_batch(spark, small, scratch):
    raw = read_table(spark, small, "app_events")
    source, target, ck = f"{scratch}/src", f"{scratch}/partials", f"{scratch}/ck"
    _split(raw.limit(600), source, 2)
    q = R.hourly_rollup_stream(R.file_stream(spark, source, APP_EVENTS, max_files=1), target, ck)
    q.awaitTermination()
    _split(raw.subtract(raw.limit(600)), source, 3)  # more files arrive; the stream restarts on its checkpoint
    q = R.hourly_rollup_stream(R.file_stream(spark, source, APP_EVENTS, max_files=1), target, ck)
    q.awaitTermination()
    got = R.read_rollup(spark, target, R.HOURLY_GROUP)
    want = hourly(app_events(spark, small), ["event_type", "country"])
    cols = ["event_hour", "event_type", "country", "total_events", "unique_users"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_replayed_batch_replaces_its_partials(spark, small, scratch):
    events = read_table(spark, small, "app_events").dropDuplicates(["id"])
    write = R.partial_writer(f"{scratch}/p", R.HOURLY_GROUP, "event_hour", R._hourly_batch)
    write(events, 7)
    write(events, 7)
    got = R.read_rollup(spark, f"{scratch}/p", R.HOURLY_GROUP).agg(F.sum("total_events")).first()[0]
    assert got == events.count()


def test_merged_batches_leave_the_rollup_unchanged(spark, small, scratch):
    events = read_table(spark, small, "app_events").dropDuplicates(["id"]).withColumn("_p", F.pmod(F.xxhash64("id"), F.lit(5)))
    target = f"{scratch}/m"
    write = R.partial_writer(target, R.HOURLY_GROUP, "event_hour", R._hourly_batch)
    batch = lambda k: write(events.filter(F.col("_p") == k).drop("_p"), k)
    rollup = lambda: sorted(R.read_rollup(spark, target, R.HOURLY_GROUP).collect())
    for k in range(3):
        batch(k)
    before = rollup()
    R.merge_batches(spark, target, R.HOURLY_GROUP)
    assert R.read_partials(spark, target).select("batch_id").distinct().count() == 2 and rollup() == before
    batch(2)  # the newest batch is replayed
    assert rollup() == before
    batch(3)
    batch(4)
    R.merge_batches(spark, target, R.HOURLY_GROUP)
    R.merge_batches(spark, target, R.HOURLY_GROUP)
    want = hourly(app_events(spark, small), ["event_type", "country"])
    cols = ["event_hour", "event_type", "country", "total_events", "unique_users"]
    assert _sorted(R.read_rollup(spark, target, R.HOURLY_GROUP), cols) == _sorted(want, cols)


def test_daily_stream_equals_batch(spark, small, scratch):
    raw = read_table(spark, small, "web_events")
    source = f"{scratch}/src"
    _split(raw, source, 3)
    q = R.daily_stats_stream(R.file_stream(spark, source, WEB_EVENTS, max_files=2), f"{scratch}/t", f"{scratch}/c")
    q.awaitTermination()
    got = R.read_rollup(spark, f"{scratch}/t", R.DAILY_GROUP)
    want = daily_stats(web_events_country(spark, small))
    cols = ["stat_date", "country", "event_type", "total_events", "unique_users"]
    assert _sorted(got, cols) == _sorted(want, cols)
