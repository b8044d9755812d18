"""Reports over shop orders and users.

Orders count once per order_id (the table holds full repeated deliveries). Users are taken at their
current row (latest created_at), countries trimmed and lower-cased. Joins of orders with users first
aggregate orders per user, so the join moves one row per user instead of one per order, and both
sides arrive hash-partitioned by user_id, which the join then reuses without another shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import lower_trim, mod_shard
from shardline.plans.common import as_of_or_max, midnight_days_before, n_rows
from shardline.sources.tables import current_users, read_table, shop_orders


def _per_user(orders: DataFrame, count_name: str = "orders", sum_name: str = "total_spent") -> DataFrame:
    return orders.groupBy("user_id").agg(n_rows(count_name), F.sum("total_amount").alias(sum_name))


def spend_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Orders and total spend per registered user, largest spenders first."""
    users = current_users(spark, base).select("user_id", "username", "country")
    return (_per_user(shop_orders(spark, base, ["user_id", "total_amount"])).join(users, "user_id")
            .select("user_id", "username", "country", "orders", "total_spent")
            .orderBy(F.desc("total_spent"), "user_id"))


_ORDERS_CTE = "o AS (SELECT DISTINCT * FROM shop_orders)"
_USERS_CTE = ("u AS (SELECT * EXCLUDE (country), lower(trim(country)) AS country FROM site_users "
              "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC) = 1)")

SPEND_BY_USER_SQL = f"""
WITH {_ORDERS_CTE}, {_USERS_CTE}
SELECT o.user_id, u.username, u.country, count(*)::BIGINT AS orders, sum(o.total_amount)::DECIMAL(20,2) AS total_spent
FROM o JOIN u ON o.user_id = u.user_id
GROUP BY o.user_id, u.username, u.country ORDER BY total_spent DESC, o.user_id
"""


def top_users_inner(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The registered users with the highest total spend, with username, email and country."""
    users = current_users(spark, base).select("user_id", "username", "email", "country")
    return (_per_user(shop_orders(spark, base, ["user_id", "total_amount"])).join(users, "user_id")
            .select("user_id", "username", "email", "country", "orders", "total_spent")
            .orderBy(F.desc("total_spent"), "user_id").limit(top))


TOP_USERS_INNER_SQL = f"""
WITH {_ORDERS_CTE}, {_USERS_CTE}
SELECT o.user_id, u.username, u.email, u.country, count(*)::BIGINT AS orders,
       sum(o.total_amount)::DECIMAL(20,2) AS total_spent
FROM o JOIN u ON o.user_id = u.user_id
GROUP BY o.user_id, u.username, u.email, u.country ORDER BY total_spent DESC, o.user_id LIMIT 10
"""


def top_users_left(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The order user ids with the highest spend; profile text '' where no user row exists."""
    users = current_users(spark, base).select("user_id", "username", "email")
    return (_per_user(shop_orders(spark, base, ["user_id", "total_amount"]), "order_count").join(users, "user_id", "left")
            .select("user_id", F.coalesce("username", F.lit("")).alias("username"),
                    F.coalesce("email", F.lit("")).alias("email"), "order_count", "total_spent")
            .orderBy(F.desc("total_spent"), "user_id").limit(top))


TOP_USERS_LEFT_SQL = f"""
WITH {_ORDERS_CTE}, {_USERS_CTE}
SELECT o.user_id, coalesce(u.username, '') AS username, coalesce(u.email, '') AS email,
       count(*)::BIGINT AS order_count, sum(o.total_amount)::DECIMAL(20,2) AS total_spent
FROM o LEFT JOIN u ON o.user_id = u.user_id
GROUP BY o.user_id, u.username, u.email ORDER BY total_spent DESC, o.user_id LIMIT 10
"""


def basket_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Orders, revenue and average order value per user country."""
    users = current_users(spark, base).select("user_id", "country")
    joined = _per_user(shop_orders(spark, base, ["user_id", "total_amount"])).join(users, "user_id")
    return (joined.groupBy("country")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("total_spent").cast("decimal(20,2)").alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))
            .orderBy(F.desc("revenue"), "country"))


BASKET_BY_COUNTRY_SQL = f"""
WITH {_ORDERS_CTE}, {_USERS_CTE}
SELECT u.country, count(*)::BIGINT AS orders, sum(o.total_amount)::DECIMAL(20,2) AS revenue,
       sum(o.total_amount)::DOUBLE / count(*) AS avg_order_value
FROM o JOIN u ON o.user_id = u.user_id GROUP BY u.country ORDER BY revenue DESC, u.country
"""


def daily_orders(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                 days: int = 30) -> DataFrame:
    """Orders, revenue, average order value and distinct buyers per UTC day of the last 30 days."""
    raw = read_table(spark, base, "shop_orders")
    since = midnight_days_before(as_of_or_max(raw, "order_date", as_of), days)
    orders = shop_orders(spark, base, ["user_id", "total_amount", "order_date"]).filter(F.col("order_date") >= since)
    return (orders.groupBy(F.to_date("order_date").alias("date"))
            .agg(n_rows("orders_count"), F.sum("total_amount").alias("revenue"),
                 F.count_distinct("user_id").alias("unique_users"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders_count"))
            .select("date", "orders_count", "revenue", "avg_order_value", "unique_users")
            .orderBy(F.desc("date")))


DAILY_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT order_date::DATE AS date, count(*)::BIGINT AS orders_count, sum(total_amount)::DECIMAL(20,2) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value, count(DISTINCT user_id)::BIGINT AS unique_users
FROM o WHERE order_date >= (SELECT (max(order_date)::DATE - 30)::TIMESTAMPTZ FROM shop_orders)
GROUP BY 1 ORDER BY 1 DESC
"""


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per category as stored: orders, units sold, revenue and mean unit price."""
    orders = shop_orders(spark, base, ["category", "quantity", "total_amount", "price"])
    return (orders.groupBy("category")
            .agg(n_rows("orders"), F.sum("quantity").alias("units_sold"),
                 F.sum("total_amount").alias("revenue"), F.sum("price").alias("_price_sum"))
            .withColumn("avg_price", F.col("_price_sum").cast("double") / F.col("orders"))
            .drop("_price_sum").orderBy(F.desc("revenue"), "category"))


CATEGORY_STATS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT category, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount)::DECIMAL(20,2) AS revenue, sum(price)::DOUBLE / count(*) AS avg_price
FROM o GROUP BY category ORDER BY revenue DESC, category
"""


def rfm(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None, top: int = 20) -> DataFrame:
    """Recency in UTC day borders, frequency and monetary value per user; the top 20 by value."""
    raw = read_table(spark, base, "shop_orders")
    ref = as_of_or_max(raw, "order_date", as_of)
    per_user = (shop_orders(spark, base, ["user_id", "order_date", "total_amount"]).groupBy("user_id")
                .agg(F.max("order_date").alias("_last"), n_rows("order_frequency"),
                     F.sum("total_amount").alias("total_monetary_value")))
    return (per_user
            .withColumn("days_since_last_order",
                        F.datediff(F.to_date(ref), F.to_date("_last")).cast("bigint"))
            .select("user_id", "days_since_last_order", "order_frequency", "total_monetary_value")
            .orderBy(F.desc("total_monetary_value"), "user_id").limit(top))


RFM_SQL = f"""
WITH {_ORDERS_CTE}
SELECT user_id, ((SELECT max(order_date) FROM shop_orders)::DATE - max(order_date)::DATE)::BIGINT AS days_since_last_order,
       count(*)::BIGINT AS order_frequency, sum(total_amount)::DECIMAL(20,2) AS total_monetary_value
FROM o GROUP BY user_id ORDER BY total_monetary_value DESC, user_id LIMIT 20
"""


def recent_orders(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most recent orders by order_date with product, amount and normalised status."""
    return (shop_orders(spark, base, ["user_id", "product_name", "total_amount", "order_status", "order_date"])
            .select("order_id", "user_id", "product_name", "total_amount",
                    lower_trim("order_status").alias("order_status"), "order_date")
            .orderBy(F.desc("order_date"), "order_id").limit(top))


RECENT_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT order_id, user_id, product_name, total_amount, lower(trim(order_status)) AS order_status, order_date
FROM o ORDER BY order_date DESC, order_id LIMIT 10
"""


def top_orders(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The orders with the largest total amount."""
    return (shop_orders(spark, base, ["user_id", "product_name", "total_amount", "order_date"])
            .select("order_id", "user_id", "product_name", "total_amount", "order_date")
            .orderBy(F.desc("total_amount"), "order_id").limit(top))


TOP_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT order_id, user_id, product_name, total_amount, order_date FROM o
ORDER BY total_amount DESC, order_id LIMIT 10
"""


def users_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Users per country of their current row."""
    return (current_users(spark, base).groupBy("country")
            .agg(F.count_distinct("user_id").alias("users")).orderBy(F.desc("users"), "country"))


USERS_BY_COUNTRY_SQL = f"""
WITH {_USERS_CTE}
SELECT country, count(DISTINCT user_id)::BIGINT AS users FROM u GROUP BY country ORDER BY users DESC, country
"""


def users_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Users per activity status ('Active' / 'Inactive') and country."""
    users = current_users(spark, base)
    status = F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive"))
    return (users.groupBy(status.alias("status"), "country")
            .agg(F.count_distinct("user_id").alias("users"))
            .orderBy("status", F.desc("users"), "country"))


USERS_BY_STATUS_SQL = f"""
WITH {_USERS_CTE}
SELECT CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status, country,
       count(DISTINCT user_id)::BIGINT AS users
FROM u GROUP BY 1, 2 ORDER BY status, users DESC, country
"""


def order_users_missing(spark: SparkSession, base: str) -> DataFrame:
    """Order user ids that have no user row, with their order count and amount."""
    known = read_table(spark, base, "site_users").select("user_id")
    return (shop_orders(spark, base, ["user_id", "total_amount"]).groupBy("user_id")
            .agg(n_rows("orders"), F.sum("total_amount").alias("total_amount"))
            .join(known, "user_id", "left_anti")
            .orderBy(F.desc("orders"), "user_id"))


ORDER_USERS_MISSING_SQL = f"""
WITH {_ORDERS_CTE}
SELECT user_id, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS total_amount
FROM o WHERE user_id NOT IN (SELECT user_id FROM site_users)
GROUP BY user_id ORDER BY orders DESC, user_id
"""


def shard_users(spark: SparkSession, base: str, shards: int = 3) -> DataFrame:
    """Users and distinct countries per shard (user_id mod n + 1)."""
    return (current_users(spark, base).groupBy(mod_shard("user_id", shards).alias("shard"))
            .agg(n_rows("users_count"), F.count_distinct("country").alias("countries"))
            .orderBy("shard"))


SHARD_USERS_SQL = f"""
WITH {_USERS_CTE}
SELECT (user_id % 3 + 1)::INTEGER AS shard, count(*)::BIGINT AS users_count,
       count(DISTINCT country)::BIGINT AS countries
FROM u GROUP BY 1 ORDER BY 1
"""


def shard_revenue(spark: SparkSession, base: str, shards: int = 3) -> DataFrame:
    """Orders and revenue per shard (user_id mod n + 1)."""
    return (shop_orders(spark, base, ["user_id", "total_amount"]).groupBy(mod_shard("user_id", shards).alias("shard"))
            .agg(n_rows("orders_count"), F.sum("total_amount").alias("total_revenue"))
            .orderBy("shard"))


SHARD_REVENUE_SQL = f"""
WITH {_ORDERS_CTE}
SELECT (user_id % 3 + 1)::INTEGER AS shard, count(*)::BIGINT AS orders_count,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM o GROUP BY 1 ORDER BY 1
"""
