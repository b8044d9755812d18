"""Deterministic demo-data generators: rows k = 0..n-1 from fixed modulo rules, relative to as_of.

Every value but the UUID ids is a function of k and as_of, so a generated set is reproducible;
``spark.range`` spreads the rows over tasks, so n may be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value lists of the demo generators, in their fixed order (chosen by k mod the list length).
FIRST_NAMES = ["John", "Jane", "Bob", "Alice", "Mike", "Sarah", "Tom", "Emma"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis"]
CITIES = ["New York", "Los Angeles", "Chicago", "Houston", "Phoenix", "Philadelphia", "San Antonio", "San Diego"]
COUNTRIES = ["USA", "UK", "Canada", "Germany", "France", "Spain", "Italy", "Netherlands"]
PRODUCTS = ["Laptop", "Smartphone", "Tablet", "Headphones", "Monitor", "Keyboard", "Mouse", "Webcam",
            "Speaker", "Charger", "Cable", "Case", "Stand", "Adapter", "Battery"]
CATEGORIES = ["Electronics", "Accessories", "Computers", "Audio", "Video"]
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer", "cash"]
EVENT_TYPES = ["page_view", "click", "scroll", "search", "add_to_cart", "purchase", "signup", "login"]
PAGES = ["home", "products", "about", "contact", "blog", "cart", "checkout"]
AGENT_PLATFORMS = ["Windows NT 10.0", "Macintosh", "X11; Linux x86_64", "iPhone", "iPad"]
EVENT_PLACES = [("USA", "New York"), ("UK", "London"), ("Canada", "Toronto"), ("Germany", "Berlin"),
                ("France", "Paris"), ("Spain", "Madrid"), ("Italy", "Rome"), ("Netherlands", "Amsterdam"),
                ("Japan", "Tokyo"), ("China", "Beijing")]
DEVICES = ["desktop", "mobile", "tablet"]
BROWSERS = ["Chrome", "Firefox", "Safari", "Edge", "Opera"]


def pick(values: list[str], k: Column) -> Column:
    """The (k mod len)-th value of a fixed list, counted from 0."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(k, F.lit(len(values))) + 1).cast("int"))


def _days(n: Column) -> Column:
    return F.make_dt_interval(days=n.cast("int"))


def _hours(n: Column) -> Column:
    return F.make_dt_interval(hours=n.cast("int"))


def _minutes(n: Column) -> Column:
    return F.make_dt_interval(mins=n.cast("int"))


def synth_users(spark: SparkSession, n: int, as_of: Column) -> DataFrame:
    k = F.col("id")
    return spark.range(n).select(
        k.alias("user_id"),
        F.concat(F.lit("user_"), k.cast("string")).alias("username"),
        F.concat(F.lit("user"), k.cast("string"), F.lit("@example.com")).alias("email"),
        pick(FIRST_NAMES, k).alias("first_name"), pick(LAST_NAMES, k).alias("last_name"),
        pick(CITIES, k).alias("city"), pick(COUNTRIES, k).alias("country"),
        (as_of - _days(k % 365)).alias("registration_date"),
        (as_of - _days(k % 7)).alias("last_login"),
        (k % 10 != 0).alias("is_active"),
        as_of.alias("created_at"))


def synth_orders(spark: SparkSession, n: int, as_of: Column) -> DataFrame:
    k = F.col("id")
    price = ((k % 1000).cast("decimal(10,2)") + F.lit(10.50).cast("decimal(10,2)")).cast("decimal(10,2)")
    quantity = k % 5 + 1
    return spark.range(n).select(
        k.alias("k"), F.expr("uuid()").alias("order_id"), (k % 1000).alias("user_id"),
        (k % 100 + 1).alias("product_id"), pick(PRODUCTS, k).alias("product_name"),
        pick(CATEGORIES, k).alias("category"), quantity.alias("quantity"), price.alias("price"),
        (quantity * price).cast("decimal(10,2)").alias("total_amount"),
        pick(ORDER_STATUSES, k).alias("order_status"),
        (as_of - _days(k % 90) - _hours(k % 24)).alias("order_date"),
        pick(PAYMENT_METHODS, k).alias("payment_method"), as_of.alias("created_at"))


def synth_events(spark: SparkSession, n: int, as_of: Column) -> DataFrame:
    k = F.col("id")
    place = F.element_at(F.array(*[F.struct(F.lit(c).alias("country"), F.lit(t).alias("city"))
                                   for c, t in EVENT_PLACES]), (k % len(EVENT_PLACES) + 1).cast("int"))
    octet = (k % 255 + 1).cast("string")
    return spark.range(n).select(
        k.alias("k"), F.expr("uuid()").alias("event_id"), (k % 1000).alias("user_id"),
        F.concat(F.lit("session_"), (k % 500).cast("string")).alias("session_id"),
        pick(EVENT_TYPES, k).alias("event_type"),
        F.concat(F.lit("https://example.com/"), pick(PAGES, k)).alias("page_url"),
        F.when(k % 3 == 0, F.concat(F.lit("https://google.com/search?q="), k.cast("string")))
        .otherwise(F.lit("")).alias("referrer"),
        F.concat(F.lit("Mozilla/5.0 ("), pick(AGENT_PLATFORMS, k), F.lit(")")).alias("user_agent"),
        F.concat(F.lit("192.168."), octet, F.lit("."), octet).alias("ip_address"),
        place["country"].alias("country"), place["city"].alias("city"),
        pick(DEVICES, k).alias("device_type"), pick(BROWSERS, k).alias("browser"),
        (as_of - _days(k % 30) - _hours(k % 24) - _minutes(k % 60)).alias("event_time"),
        (k % 300 + 1).alias("duration_seconds"), as_of.alias("created_at"))
