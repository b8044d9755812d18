"""Declared schemas of the stored tables.

Every load reads its files against these schemas and stops on a missing column or a column of
another type, so a changed upstream export never silently becomes nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object, bool]]) -> StructType:
    return StructType([StructField(name, kind, nullable) for name, kind, nullable in spec])


S, L, TS, D, B, I = StringType(), LongType(), TimestampType(), DateType(), BooleanType(), IntegerType()
MONEY10 = DecimalType(10, 2)
MONEY18 = DecimalType(18, 2)

SITE_USERS = _struct([
    ("user_id", L, False), ("username", S, False), ("email", S, False), ("first_name", S, False),
    ("last_name", S, False), ("city", S, False), ("country", S, False),
    ("registration_date", TS, False), ("last_login", TS, False), ("is_active", B, False),
    ("created_at", TS, False),
])

SHOP_ORDERS = _struct([
    ("order_id", S, False), ("user_id", L, False), ("product_id", L, False),
    ("product_name", S, False), ("category", S, False), ("quantity", L, False),
    ("price", MONEY10, False), ("total_amount", MONEY10, False), ("order_status", S, False),
    ("order_date", TS, False), ("payment_method", S, False), ("created_at", TS, False),
])

WEB_EVENTS = _struct([
    ("event_id", S, False), ("user_id", L, False), ("session_id", S, False),
    ("event_type", S, False), ("page_url", S, False), ("referrer", S, False),
    ("user_agent", S, False), ("ip_address", S, False), ("country", S, False), ("city", S, False),
    ("device_type", S, False), ("browser", S, False), ("event_time", TS, False),
    ("duration_seconds", L, False), ("created_at", TS, False),
])

APP_EVENTS = _struct([
    ("id", S, False), ("event_time", TS, False), ("user_id", L, False), ("event_type", S, False),
    ("page_url", S, False), ("session_id", S, False), ("country", S, False),
    ("device_type", S, False), ("data", S, False), ("created_at", TS, False),
])

HOUR_PARTIALS = _struct([
    ("event_hour", TS, False), ("event_type", S, False), ("country", S, False),
    ("total_events", L, False), ("unique_users", L, False),
])

MEDICAL_SERVICES = _struct([
    ("id_clickhouse", S, False), ("insert_date_clickhouse", TS, False), ("version", L, False),
    ("id", S, False), ("service_date", D, False), ("eps_id", L, True),
    ("customer_org_id", S, False), ("performer_org_id", S, False), ("customer_dep_id", S, False),
    ("performer_dep_id", S, False), ("customer_emp_id", S, False), ("performer_emp_id", S, False),
    ("original_service_id", S, True), ("person_id", S, False), ("finance_source_code", S, True),
    ("visit_kind_code", S, True), ("cost", MONEY18, True), ("count", MONEY18, True),
    ("is_main", B, True), ("leasing", S, True), ("icd10_id", S, True),
    ("service_cds_kind", S, True), ("payment_type_code", S, True), ("confirmation_date", D, True),
    ("result_id", S, True), ("service_code", S, True), ("removal_date", D, True),
    ("place_code", S, True), ("active_visit_type_code", S, True),
    ("screening_group_code", S, True), ("parent_id", S, False), ("diagnosis_type", S, True),
    ("datasource", S, True), ("fsms_finance_source_code", S, True), ("refferal_id", S, True),
    ("created_date", D, True), ("updated_date", D, True), ("treatment_reason_id", S, True),
    ("person_age", I, True), ("medical_care_sub_type_code", S, True), ("register_id", S, True),
])

SERVICE_REGISTERS = _struct([
    ("id_clickhouse", S, False), ("insert_date_clickhouse", TS, False), ("version", L, False),
    ("id", S, False), ("medical_service_id", S, False), ("payment_type_code", S, False),
    ("customer_org_id", S, False), ("performer_org_id", S, False), ("customer_dep_id", S, True),
    ("performer_dep_id", S, True), ("customer_emp_id", S, True), ("performer_emp_id", S, True),
    ("count", MONEY18, False), ("cost", MONEY18, False), ("income_date", TS, True),
    ("created_date", TS, True), ("updated_date", TS, True), ("service_date", TS, True),
    ("register_id", S, True), ("service_cds_kind", S, True), ("date_verified", TS, True),
])

QUERY_LOG = _struct([
    ("query_id", S, False), ("event_date", D, False), ("event_time", TS, False), ("type", S, False),
    ("query", S, False), ("query_duration_ms", L, False), ("read_bytes", L, False),
    ("memory_usage", L, False), ("result_rows", L, False),
])

SCHEMAS: dict[str, StructType] = {
    "site_users": SITE_USERS,
    "shop_orders": SHOP_ORDERS,
    "web_events": WEB_EVENTS,
    "app_events": APP_EVENTS,
    "hour_partials": HOUR_PARTIALS,
    "medical_services": MEDICAL_SERVICES,
    "service_registers": SERVICE_REGISTERS,
    "query_log": QUERY_LOG,
}
