"""Lookups, slices, file reports and shard functions against values worked out from the raw rows."""

import datetime as dt
from pathlib import Path

import pytest
from compare import duck, rows_equal
from pyspark.sql import functions as F

from shardline.functions.columns import with_shard
from shardline.plans import app, migration, services, synth
from shardline.sources.tables import read_table

#: Ids whose current row, by greatest version, then insert time, then row id, is picked by sorting the rows of each.
CURRENT = """(SELECT unnest(list(s ORDER BY version DESC, insert_date_clickhouse DESC, id_clickhouse DESC)[1:1], recursive := true)
              FROM medical_services s GROUP BY s.id)"""


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def _same(df, con, sql, ordered=False):
    ok, message = rows_equal(df.collect(), con.execute(sql).fetchall(), ordered=ordered)
    assert ok, message


def test_superseded_rows(spark, odd, con):
    _same(services.superseded_rows(spark, odd), con, """
        SELECT id, version, service_date, cost, id_clickhouse, 'medical_services.parquet' FROM medical_services
        WHERE id IN (SELECT id FROM medical_services GROUP BY id HAVING count(*) > 1)""")


def test_person_lookup_and_services(spark, odd, con):
    person = con.execute("SELECT person_id FROM medical_services GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0]
    current = f"(SELECT * FROM {CURRENT} WHERE person_id = '{person}' AND service_date >= DATE '2023-01-01')"
    found = services.person_lookup(spark, odd, limit=1000)
    _same(found.select("id", "id_clickhouse", "service_date"), con, f"SELECT id, id_clickhouse, service_date FROM {current}")
    assert found.count() > 0
    _same(services.person_services(spark, odd), con, f"""
        SELECT s.id, coalesce(r.id, ''), s.service_date, s.service_code, s.cost, s.person_id, coalesce(r.payment_type_code, ''),
               coalesce(r.cost, 0), coalesce(r.count, 0)
        FROM {current} s LEFT JOIN (
            SELECT * FROM service_registers QUALIFY row_number() OVER (PARTITION BY medical_service_id, id
            ORDER BY version DESC, insert_date_clickhouse DESC, id_clickhouse DESC) = 1) r ON r.medical_service_id = s.id""")


def test_person_services_rank_only_the_persons_registers(spark, small):
    plan = services.person_services(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("LeftSemi") > plan.rindex("Window")  # below it


def test_service_search_by_function_and_by_sql(spark, odd, con):
    org, code = con.execute("""SELECT customer_org_id, service_code FROM medical_services WHERE service_code IS NOT NULL AND year(service_date) = 2024
                               GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1""").fetchone()
    for wanted in ("", code):
        sql = f"""SELECT id, service_date, person_id, service_code, cost, customer_org_id, performer_org_id FROM {CURRENT}
                  WHERE '{org}' IN (customer_org_id, performer_org_id) AND year(service_date) = 2024 AND '{wanted}' IN ('', service_code)"""
        _same(services.service_search(spark, odd, org, service_code=wanted), con, sql)
        _same(services.service_search_sql(spark, odd, org, dt.date(2024, 1, 1), dt.date(2024, 12, 31), wanted), con, sql)


def test_user_lookup(spark, odd, con):
    _same(app.user_lookup(spark, odd, 777).select("id"), con, "SELECT DISTINCT id FROM app_events WHERE user_id = 777")


def test_preview_and_sample_hold_stored_rows(spark, odd):
    stored = set(read_table(spark, odd, "medical_services").select("id_clickhouse", "version").collect())
    some = services.preview(spark, odd, 7).select("id_clickhouse", "version").collect()
    assert len(some) == 7 and set(some) <= stored
    march = migration.batch_read(spark, odd)
    assert migration.sample_slice(spark, odd, limit=3).count() == min(3, march.count())
    assert migration.sample_slice(spark, odd).exceptAll(march).count() == 0


def test_generated_rows_are_appended_to_the_stored_ones(spark, small):
    generated = synth.synth_orders(spark, small, 50)
    database = max((d for d in spark.catalog.listDatabases("synth_shop_orders*")), key=lambda d: Path(d.locationUri.removeprefix("file:")).stat().st_mtime)
    stored = spark.table(f"{database.name}.shop_orders")
    assert generated.count() == 50 and stored.count() == read_table(spark, small, "shop_orders").count() + 50
    assert generated.select("order_id").exceptAll(stored.select("order_id")).count() == 0


def test_daily_users_come_from_stored_summaries(spark, odd):
    table = app.store_user_summaries(spark, odd)
    first = app.rollup_users_sketch(spark, odd, table)
    assert "app_events" not in first._jdf.queryExecution().executedPlan().toString()
    rows = first.collect()
    app.store_user_summaries(spark, odd, table)
    assert app.rollup_users_sketch(spark, odd, table).collect() == rows


@pytest.mark.parametrize("function", ["mod", "md5", "hash", "random"])
def test_shard_functions_spread_all_rows(spark, function):
    rows = with_shard(spark.range(3000), "id", 3, function).groupBy("shard").count().orderBy("shard").collect()
    assert [r["shard"] for r in rows] == [1, 2, 3] and all(850 < r["count"] < 1150 for r in rows)


def test_equal_keys_share_a_shard(spark):
    keys = spark.range(200).select(F.concat(F.lit("k"), F.pmod("id", F.lit(20))).alias("key"))
    assert with_shard(keys, "key", 4, "hash").distinct().count() == 20
    with pytest.raises(ValueError):
        with_shard(keys, "key", 4, "other")
