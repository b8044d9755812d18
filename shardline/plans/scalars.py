"""The scalar expressions of the demo reports, applied to every distinct order.

One row per order with text building, substrings, list lookup, rounding, conditional labels, date
parts and arithmetic, hashes and the readable size and percent texts, all as built-in Spark
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import md5_shard, mod_shard, percent_text, readable_size, year_month
from shardline.sources.tables import shop_orders

WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def scalar_functions(spark: SparkSession, base: str) -> DataFrame:
    o = shop_orders(spark, base, ["user_id", "product_name", "order_date", "price", "quantity", "product_id"])
    return o.select(
        "order_id",
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_label"),
        F.substring("product_name", 1, 3).alias("product_prefix"),
        F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek("order_date")).alias("weekday"),
        F.round(F.col("price") * F.lit(1.1), 2).cast("decimal(18,2)").alias("price_with_tax"),
        F.when(F.col("quantity") > 2, F.lit("bulk")).otherwise(F.lit("single")).alias("size_class"),
        F.to_date("order_date").alias("order_day"),
        F.date_trunc("hour", "order_date").alias("order_hour"),
        F.hour("order_date").cast("bigint").alias("hour_of_day"),
        year_month("order_date").alias("ym"),
        (F.col("order_date") - F.expr("INTERVAL 3 DAYS")).alias("three_days_before"),
        mod_shard("user_id", 3).alias("shard"),
        md5_shard("order_id", 4).alias("md5_shard"),
        readable_size(F.col("quantity") * F.lit(1536) * F.col("product_id")).alias("size_text"),
        percent_text(F.col("quantity"), F.lit(7)).alias("quantity_share"),
    )


SCALAR_FUNCTIONS_SQL = """
SELECT order_id, 'user_' || CAST(user_id AS VARCHAR) AS user_label, substr(product_name, 1, 3) AS product_prefix,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek(order_date) + 1] AS weekday,
       round(price * 1.1, 2)::DECIMAL(18,2) AS price_with_tax,
       CASE WHEN quantity > 2 THEN 'bulk' ELSE 'single' END AS size_class,
       order_date::DATE AS order_day, date_trunc('hour', order_date) AS order_hour,
       hour(order_date)::BIGINT AS hour_of_day, (year(order_date) * 100 + month(order_date))::INTEGER AS ym,
       order_date - INTERVAL 3 DAY AS three_days_before, (user_id % 3 + 1)::INTEGER AS shard,
       (('0x' || substr(md5(order_id), 1, 8))::BIGINT % 4 + 1)::INTEGER AS md5_shard,
       CASE WHEN quantity * 1536 * product_id < 1024 THEN printf('%.2f B', (quantity * 1536 * product_id)::DOUBLE)
            ELSE printf('%.2f %s', round((quantity * 1536 * product_id) / pow(1024, least(5, floor(log(quantity * 1536 * product_id) / log(1024)))), 2),
                 ['B', 'KiB', 'MiB', 'GiB', 'TiB', 'PiB'][least(5, floor(log(quantity * 1536 * product_id) / log(1024)))::INT + 1]) END AS size_text,
       printf('%.2f', round(quantity * 100.0 / 7, 2)) || '%' AS quantity_share
FROM (SELECT DISTINCT * FROM shop_orders)
"""
