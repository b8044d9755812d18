"""Table lifecycle in the session catalog: DDL, inserts, defaults, truncate, listings, layout."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from shardline.sources.layout import append_rows, run_database, save_layout
from shardline.sources.tables import read_table


def test_ddl_roundtrip_and_listing(spark):
    db = run_database(spark, "ddl")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.users (user_id BIGINT, country STRING, ym INT) USING parquet PARTITIONED BY (ym)")
    spark.sql(f"CREATE TABLE {db}.users_copy LIKE {db}.users")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.users_view AS SELECT * FROM {db}.users")
    names = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {db} LIKE 'users*'").collect()}
    assert names == {"users", "users_copy", "users_view"}
    assert [c.name for c in spark.catalog.listColumns(f"{db}.users_copy")] == ["user_id", "country", "ym"]
    assert spark.sql(f"DESCRIBE TABLE {db}.users").count() >= 3
    spark.sql(f"DROP VIEW IF EXISTS {db}.users_view")
    spark.sql(f"DROP TABLE IF EXISTS {db}.users_copy")
    assert {t.name for t in spark.catalog.listTables(db)} == {"users"}
    spark.sql(f"DROP DATABASE {db} CASCADE")
    assert not spark.catalog.databaseExists(db)


def test_literal_rows_select_insert_defaults_and_truncate(spark, small):
    db = run_database(spark, "inserts")
    spark.sql(f"""CREATE TABLE {db}.events (id STRING, user_id BIGINT, event_type STRING,
                  created_at TIMESTAMP DEFAULT current_timestamp()) USING parquet""")
    # made-up literal rows, the way sample data is appended by hand
    spark.sql(f"INSERT INTO {db}.events (id, user_id, event_type) VALUES ('e1', 1, 'page_view'), ('e2', 2, 'click')")
    assert spark.table(f"{db}.events").filter(F.col("created_at").isNull()).count() == 0
    src = read_table(spark, small, "web_events").select(F.col("event_id").alias("id"), "user_id", "event_type",
                                                      F.col("created_at"))
    append_rows(spark, src, f"{db}.events")
    assert spark.table(f"{db}.events").count() == 2 + src.count()
    spark.sql(f"TRUNCATE TABLE {db}.events")
    assert spark.table(f"{db}.events").count() == 0


def test_like_filters(spark, small):
    ev = read_table(spark, small, "web_events")
    checkout = ev.filter(F.col("page_url").like("%checkout%")).count()
    rest = ev.filter(~F.col("page_url").like("%checkout%")).count()
    assert checkout + rest == ev.count()


def test_month_partitions_prune(spark, small):
    db = run_database(spark, "prune")
    df = read_table(spark, small, "shop_orders").withColumn("ym", (F.year("order_date") * 100 + F.month("order_date")).cast("int"))
    table = save_layout(df, db, "orders", ["ym"], ("user_id", "order_date"))
    q = spark.table(table).filter(F.col("ym") == 202402)
    q.collect()
    assert "PartitionFilters: [isnotnull(ym" in q._jdf.queryExecution().executedPlan().toString()
    assert dt.date(2024, 2, 1) <= q.agg(F.min(F.to_date("order_date"))).first()[0]
