"""Generators, storage reports and approximate counts."""

import datetime as dt

from pyspark.sql import functions as F

from shardline.plans import app, synth, web
from shardline.sources.tables import app_events, web_events

AS_OF = dt.datetime(2024, 6, 1, 12, 0, 0)


def test_synth_orders_rules(spark, small):
    rows = {r["k"]: r for r in synth.synth_orders(spark, small, n=40, as_of=AS_OF).collect()}
    r = rows[17]
    assert (r["user_id"], r["product_id"], r["product_name"], r["category"], r["quantity"]) == (17, 18, "Tablet", "Computers", 3)
    assert float(r["price"]) == 27.5 and float(r["total_amount"]) == 82.5
    assert r["order_date"] == AS_OF - dt.timedelta(days=17, hours=17)
    assert len({x["order_id"] for x in rows.values()}) == 40


def test_synth_users_and_events_rules(spark, small):
    u = {r["user_id"]: r for r in synth.synth_users(spark, small, n=20, as_of=AS_OF).collect()}
    assert u[10]["is_active"] is False and u[11]["city"] == "Houston" and u[9]["email"] == "user9@example.com"
    e = {r["k"]: r for r in synth.synth_events(spark, small, n=100, as_of=AS_OF).collect()}
    assert e[63]["ip_address"] == "192.168.64.64" and e[63]["referrer"] == "https://google.com/search?q=63"
    assert e[8]["country"] == "Japan" and e[8]["city"] == "Tokyo" and e[4]["user_agent"] == "Mozilla/5.0 (iPad)"
    assert e[61]["event_time"] == AS_OF - dt.timedelta(days=1, hours=13, minutes=1)


def test_uniq_approx_within_five_percent(spark, odd):
    exact = {r["event_type"]: r["u"] for r in web_events(spark, odd).groupBy("event_type")
             .agg(F.count_distinct("user_id").alias("u")).collect()}
    for r in web.uniq_approx(spark, odd).collect():
        assert abs(r["users_estimate"] - exact[r["event_type"]]) <= 0.05 * exact[r["event_type"]]


def test_sketch_users_per_day(spark, odd):
    ev = app_events(spark, odd)
    exact = {r["d"]: r["u"] for r in ev.groupBy(F.to_date("event_time").alias("d"))
             .agg(F.count_distinct("user_id").alias("u")).collect()}
    for r in app.rollup_users_sketch(spark, odd).collect():
        assert abs(r["users_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
        assert r["users_sum"] >= exact[r["day"]]
