"""Reports over the versioned outpatient services and their payment registers.

Every report reads the *current* rows: per service id (per (medical_service_id, id) for registers)
the row with the greatest version, ties to the latest insert and then the greatest row id. Joins of
services with registers aggregate the registers per service first, so the join is one-to-one and
moves one row per service; sums that the reporting convention takes once per register multiply the
service cost by its register count instead of repeating the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import md5_prefix_value, md5_shard, year_month
from shardline.operators import versions as V
from shardline.operators.keys import rows_with_keys
from shardline.operators.reshard import bucket_count, reshard, store_sharded
from shardline.plans.common import n_rows, to_date_lit
from shardline.sources.layout import run_database, save_layout
from shardline.sources.tables import read_table

_CURRENT_SERVICES_CTE = ("ms AS (SELECT * FROM medical_services QUALIFY row_number() OVER (PARTITION BY id "
                         "ORDER BY version DESC, insert_date_clickhouse DESC, id_clickhouse DESC) = 1)")
_CURRENT_REGISTERS_CTE = ("msr AS (SELECT * FROM service_registers QUALIFY row_number() OVER (PARTITION BY "
                          "medical_service_id, id ORDER BY version DESC, insert_date_clickhouse DESC, "
                          "id_clickhouse DESC) = 1)")


def services(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "medical_services")


def registers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "service_registers")


def current_services(spark: SparkSession, base: str) -> DataFrame:
    return V.latest_services(services(spark, base))


def current_registers(spark: SparkSession, base: str) -> DataFrame:
    return V.latest_registers(registers(spark, base))


def current_of_matching(df: DataFrame, condition: F.Column) -> DataFrame:
    """Current rows of the ids that have any stored row matching ``condition``.

    A lookup by person or organisation must judge the current row, yet ranking the whole table is
    wasteful: the ids touched by the condition are found from the pushed-down filter, their rows are
    taken by a semi join (broadcast when the id set is counted small, so the table is filtered in
    place rather than shuffled), and only those are ranked. The caller filters the current rows again.
    """
    return V.latest_services(rows_with_keys(df, df.filter(condition), ["id"]))


def _register_totals(regs: DataFrame) -> DataFrame:
    """Per service id: number of current registers and their summed cost."""
    return (regs.groupBy(F.col("medical_service_id").alias("id"))
            .agg(n_rows("register_rows"), F.sum("cost").alias("register_cost")))


def latest_services(spark: SparkSession, base: str) -> DataFrame:
    """Current view of the services: all 41 columns of each id's current row."""
    return current_services(spark, base)


LATEST_SERVICES_SQL = f"WITH {_CURRENT_SERVICES_CTE} SELECT * FROM ms ORDER BY id"


def latest_registers(spark: SparkSession, base: str) -> DataFrame:
    """Current view of the registers: all 21 columns of each (medical_service_id, id)'s current row."""
    return current_registers(spark, base)


LATEST_REGISTERS_SQL = f"WITH {_CURRENT_REGISTERS_CTE} SELECT * FROM msr ORDER BY medical_service_id, id"


def collapse_sort_key(spark: SparkSession, base: str) -> DataFrame:
    """Rows equal on the storage key (id, service_date, version) collapsed to the newest insert."""
    return V.collapse(services(spark, base), ["id", "service_date", "version"])


COLLAPSE_SORT_KEY_SQL = """
SELECT * FROM medical_services QUALIFY row_number() OVER (PARTITION BY id, service_date, version
    ORDER BY insert_date_clickhouse DESC, id_clickhouse DESC) = 1
"""


def latest_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row at its id's greatest version, retried copies included."""
    return V.latest_with_ties(services(spark, base))


LATEST_WITH_TIES_SQL = """
SELECT * FROM medical_services WHERE (id, version) IN (SELECT (id, max(version)) FROM medical_services GROUP BY id)
"""


def versions_vs_latest(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct ids of all stored versions against the current view."""
    ms = services(spark, base)
    return (V.rows_and_ids(ms, "type", "all_versions")
            .unionByName(V.rows_and_ids(V.latest_services(ms), "type", "latest_versions_only")))


VERSIONS_VS_LATEST_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}
SELECT 'all_versions' AS type, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS unique_ids FROM medical_services
UNION ALL
SELECT 'latest_versions_only', count(*)::BIGINT, count(DISTINCT id)::BIGINT FROM ms
"""


def duplicate_report(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ids with the most stored rows, with row count and greatest version."""
    return V.duplicate_report(services(spark, base), top)


DUPLICATE_REPORT_SQL = """
SELECT id, count(*)::BIGINT AS version_count, max(version)::BIGINT AS latest_version FROM medical_services
GROUP BY id HAVING count(*) > 1 ORDER BY version_count DESC, id LIMIT 10
"""


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Ids stored in more than one row, and rows beyond one per id."""
    return V.duplicate_count(services(spark, base))


DUPLICATE_COUNT_SQL = """
SELECT count_if(n > 1)::BIGINT AS duplicate_ids, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT id, count(*) AS n FROM medical_services GROUP BY id)
"""


def version_stats(spark: SparkSession, base: str) -> DataFrame:
    return V.version_stats(services(spark, base))


VERSION_STATS_SQL = """
SELECT max(version)::BIGINT AS max_version, min(version)::BIGINT AS min_version,
       count(DISTINCT version)::BIGINT AS version_count FROM medical_services
"""


def superseded_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row of ids with more than one row, with its file name."""
    return V.superseded_rows(services(spark, base))


def version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """(id, version) groups stored more than once, and whether their costs disagree."""
    return V.version_conflicts(services(spark, base))


VERSION_CONFLICTS_SQL = """
SELECT id, version, count(*)::BIGINT AS rows,
       (count(DISTINCT cost) + max(CASE WHEN cost IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_costs,
       min(insert_date_clickhouse) AS first_insert, max(insert_date_clickhouse) AS last_insert,
       (count(DISTINCT cost) + max(CASE WHEN cost IS NULL THEN 1 ELSE 0 END)) > 1 AS conflict
FROM medical_services GROUP BY id, version HAVING count(*) > 1 ORDER BY id, version
"""


def services_by_month(spark: SparkSession, base: str, since: dt.date | str = "2023-01-01") -> DataFrame:
    """Current services per month of service_date from ``since``: count, total and mean cost."""
    ms = current_services(spark, base).filter(F.col("service_date") >= to_date_lit(since))
    return (ms.groupBy(year_month("service_date").cast("bigint").alias("month"))
            .agg(n_rows("service_count"), F.sum("cost").alias("total_cost"),
                 (F.sum("cost").cast("double") / F.count("cost")).alias("avg_cost"))
            .orderBy("month"))


SERVICES_BY_MONTH_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}
SELECT (year(service_date) * 100 + month(service_date))::BIGINT AS month, count(*)::BIGINT AS service_count,
       sum(cost)::DECIMAL(28,2) AS total_cost, (sum(cost)::DOUBLE / count(cost))::DOUBLE AS avg_cost
FROM ms WHERE service_date >= DATE '2023-01-01' GROUP BY 1 ORDER BY 1
"""


def org_pairs(spark: SparkSession, base: str, start: dt.date | str = "2024-01-01",
              end: dt.date | str = "2024-12-31", min_count: int = 100, top: int = 50) -> DataFrame:
    """Customer/performer pairs with more than ``min_count`` current services in the period."""
    ms = current_services(spark, base).filter(
        F.col("service_date").between(to_date_lit(start), to_date_lit(end)))
    return (ms.groupBy("customer_org_id", "performer_org_id")
            .agg(n_rows("service_count"), F.sum("cost").alias("total_cost"))
            .filter(F.col("service_count") > min_count)
            .orderBy(F.desc_nulls_last("total_cost"), "customer_org_id", "performer_org_id")
            .limit(top))


ORG_PAIRS_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}
SELECT customer_org_id, performer_org_id, count(*)::BIGINT AS service_count, sum(cost)::DECIMAL(28,2) AS total_cost
FROM ms WHERE service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2 HAVING count(*) > 100
ORDER BY total_cost DESC NULLS LAST, customer_org_id, performer_org_id LIMIT 50
"""


def org_costs(spark: SparkSession, base: str, since: dt.date | str = "2024-01-01", top: int = 20) -> DataFrame:
    """Per customer organisation over joined current rows: services, service cost once per register,
    register cost; the top 20 by service cost."""
    ms = current_services(spark, base).filter(F.col("service_date") >= to_date_lit(since))
    return _org_costs(ms, current_registers(spark, base), top)


def _org_costs(ms: DataFrame, regs: DataFrame, top: int) -> DataFrame:
    """Per-service register totals joined one-to-one with the services, then summed per customer
    organisation; the service cost is weighted by its register count."""
    joined = ms.join(_register_totals(regs), "id")
    return (joined.groupBy("customer_org_id")
            .agg(n_rows("service_count"),
                 F.sum(F.col("cost") * F.col("register_rows")).cast("decimal(28,2)").alias("total_service_cost"),
                 F.sum("register_cost").cast("decimal(28,2)").alias("total_register_cost"))
            .orderBy(F.desc_nulls_last("total_service_cost"), "customer_org_id").limit(top))


ORG_COSTS_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE}
SELECT ms.customer_org_id, count(DISTINCT ms.id)::BIGINT AS service_count,
       sum(ms.cost)::DECIMAL(28,2) AS total_service_cost, sum(msr.cost)::DECIMAL(28,2) AS total_register_cost
FROM ms JOIN msr ON ms.id = msr.medical_service_id WHERE ms.service_date >= DATE '2024-01-01'
GROUP BY 1 ORDER BY total_service_cost DESC NULLS LAST, customer_org_id LIMIT 20
"""


def org_costs_distinct(spark: SparkSession, base: str, since: dt.date | str = "2024-01-01") -> DataFrame:
    """As org_costs with each service's cost counted once, for services that have registers."""
    ms = current_services(spark, base).filter(F.col("service_date") >= to_date_lit(since))
    joined = ms.join(_register_totals(current_registers(spark, base)), "id")
    return (joined.groupBy("customer_org_id")
            .agg(n_rows("service_count"), F.sum("cost").cast("decimal(28,2)").alias("total_service_cost"),
                 F.sum("register_cost").cast("decimal(28,2)").alias("total_register_cost"))
            .orderBy(F.desc_nulls_last("total_service_cost"), "customer_org_id"))


ORG_COSTS_DISTINCT_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE},
r AS (SELECT medical_service_id, sum(cost) AS register_cost FROM msr GROUP BY 1)
SELECT ms.customer_org_id, count(*)::BIGINT AS service_count, sum(ms.cost)::DECIMAL(28,2) AS total_service_cost,
       sum(r.register_cost)::DECIMAL(28,2) AS total_register_cost
FROM ms JOIN r ON ms.id = r.medical_service_id WHERE ms.service_date >= DATE '2024-01-01'
GROUP BY 1 ORDER BY total_service_cost DESC NULLS LAST, customer_org_id
"""


def _busiest(df: DataFrame, col: str) -> str:
    row = df.groupBy(col).agg(n_rows()).orderBy(F.desc("n"), col).limit(1).first()
    return row[col] if row else ""


def person_services(spark: SparkSession, base: str, person_id: str | None = None,
                    start: dt.date | str = "2023-01-01") -> DataFrame:
    """One person's current services from ``start``, each with its current registers (defaults
    '' and 0.00 for a service without one), newest first. The busiest person by default."""
    ms_all = services(spark, base)
    person = _busiest(ms_all, "person_id") if person_id is None else person_id
    ms = (current_of_matching(ms_all, F.col("person_id") == F.lit(person))
          .filter((F.col("person_id") == F.lit(person)) & (F.col("service_date") >= to_date_lit(start))))
    own = rows_with_keys(registers(spark, base), ms.select(F.col("id").alias("medical_service_id")), ["medical_service_id"])
    regs = V.latest_registers(own).select(
        F.col("medical_service_id").alias("id"), F.col("id").alias("register_id"), "payment_type_code",
        F.col("cost").alias("register_cost"), F.col("count").alias("register_count"))
    zero = F.lit(0).cast("decimal(18,2)")
    return (ms.select(F.col("id"), "service_date", "service_code", F.col("cost").alias("service_cost"), "person_id")
            .join(regs, "id", "left")
            .select(F.col("id").alias("service_id"), F.coalesce("register_id", F.lit("")).alias("register_id"),
                    "service_date", "service_code", "service_cost", "person_id",
                    F.coalesce("payment_type_code", F.lit("")).alias("payment_type_code"),
                    F.coalesce("register_cost", zero).alias("register_cost"),
                    F.coalesce("register_count", zero).alias("register_count"))
            .orderBy(F.desc("service_date"), "service_id", "register_id"))


def org_monthly(spark: SparkSession, base: str, start: dt.date | str = "2024-01-01",
                end: dt.date | str = "2024-12-31") -> DataFrame:
    """Per (customer org, performer org, month): services, patients, service cost once per register
    (once for a service without one) and register cost, over services left-joined to registers."""
    ms = current_services(spark, base).filter(
        F.col("service_date").between(to_date_lit(start), to_date_lit(end)))
    joined = ms.join(_register_totals(current_registers(spark, base)), "id", "left")
    times = F.coalesce(F.col("register_rows"), F.lit(1))
    return (joined.groupBy("customer_org_id", "performer_org_id",
                           year_month("service_date").cast("bigint").alias("month"))
            .agg(n_rows("service_count"), F.count_distinct("person_id").alias("patient_count"),
                 F.sum(F.col("cost") * times).cast("decimal(28,2)").alias("total_service_cost"),
                 F.sum(F.coalesce(F.col("register_cost"), F.lit(0).cast("decimal(18,2)")))
                 .cast("decimal(28,2)").alias("total_register_cost"))
            .orderBy(F.desc("month"), F.desc_nulls_last("total_service_cost"),
                     "customer_org_id", "performer_org_id"))


ORG_MONTHLY_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE}
SELECT ms.customer_org_id, ms.performer_org_id,
       (year(ms.service_date) * 100 + month(ms.service_date))::BIGINT AS month,
       count(DISTINCT ms.id)::BIGINT AS service_count, count(DISTINCT ms.person_id)::BIGINT AS patient_count,
       sum(ms.cost)::DECIMAL(28,2) AS total_service_cost, sum(coalesce(msr.cost, 0))::DECIMAL(28,2) AS total_register_cost
FROM ms LEFT JOIN msr ON ms.id = msr.medical_service_id
WHERE ms.service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3 ORDER BY month DESC, total_service_cost DESC NULLS LAST, customer_org_id, performer_org_id
"""


def join_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Joined rows, matched services and registers, services without registers, orphan registers.

    One full outer join of the current service ids with per-service register counts answers all
    five figures in a single aggregate.
    """
    ids = current_services(spark, base).select("id", F.lit(True).alias("_svc"))
    both = ids.join(_register_totals(current_registers(spark, base)), "id", "full_outer")
    svc, reg = F.col("_svc").isNotNull(), F.col("register_rows").isNotNull()
    return both.agg(
        F.coalesce(F.sum(F.when(svc & reg, F.col("register_rows"))), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.count_if(svc & reg).cast("bigint").alias("matched_services"),
        F.coalesce(F.sum(F.when(svc & reg, F.col("register_rows"))), F.lit(0)).cast("bigint").alias("matched_registers"),
        F.count_if(svc & ~reg).cast("bigint").alias("services_without_register"),
        F.coalesce(F.sum(F.when(~svc, F.col("register_rows"))), F.lit(0)).cast("bigint").alias("orphan_registers"))


JOIN_RECONCILE_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE},
j AS (SELECT ms.id, msr.medical_service_id, msr.id AS rid FROM ms JOIN msr ON ms.id = msr.medical_service_id)
SELECT (SELECT count(*) FROM j)::BIGINT AS joined_rows,
       (SELECT count(DISTINCT id) FROM j)::BIGINT AS matched_services,
       (SELECT count(DISTINCT (medical_service_id, rid)) FROM j)::BIGINT AS matched_registers,
       (SELECT count(*) FROM ms WHERE id NOT IN (SELECT medical_service_id FROM msr))::BIGINT AS services_without_register,
       (SELECT count(*) FROM msr WHERE medical_service_id NOT IN (SELECT id FROM ms))::BIGINT AS orphan_registers
"""


def service_search(spark: SparkSession, base: str, org_id: str | None = None,
                   start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31",
                   service_code: str = "", limit: int = 1000) -> DataFrame:
    """Current services of one organisation, as customer or performer, in a date range, optionally
    of one service code; newest ``limit``. Parameters are bound as values, never pasted into text.
    The busiest customer organisation by default."""
    ms_all = services(spark, base)
    org = _busiest(ms_all, "customer_org_id") if org_id is None else org_id
    matches = (F.col("customer_org_id") == F.lit(org)) | (F.col("performer_org_id") == F.lit(org))
    ms = current_of_matching(ms_all, matches).filter(
        matches & F.col("service_date").between(to_date_lit(start), to_date_lit(end)))
    if service_code:
        ms = ms.filter(F.col("service_code") == F.lit(service_code))
    return (ms.select("id", "service_date", "person_id", "service_code", "cost", "customer_org_id",
                      "performer_org_id")
            .orderBy(F.desc("service_date"), "id").limit(limit))


def person_lookup(spark: SparkSession, base: str, person_id: str | None = None,
                  since: dt.date | str = "2023-01-01", limit: int = 100) -> DataFrame:
    """Newest current services of one person from ``since``, all 41 columns."""
    ms_all = services(spark, base)
    person = _busiest(ms_all, "person_id") if person_id is None else person_id
    ms = current_of_matching(ms_all, F.col("person_id") == F.lit(person)).filter(
        (F.col("person_id") == F.lit(person)) & (F.col("service_date") >= to_date_lit(since)))
    return ms.orderBy(F.desc("service_date"), "id").limit(limit)


def id_checksum(spark: SparkSession, base: str, first: int | None = None) -> DataFrame:
    """Order-free checksum of the current services: md5-prefix sum of ids, cost sum, row count."""
    ms = current_services(spark, base)
    if first is not None:
        ms = ms.orderBy("id").limit(first)
    return ms.agg(F.coalesce(F.sum(md5_prefix_value("id")), F.lit(0)).cast("bigint").alias("id_checksum"),
                  F.sum("cost").alias("total_cost"), n_rows("row_count"))


ID_CHECKSUM_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}
SELECT coalesce(sum(('0x' || substr(md5(id), 1, 8))::BIGINT), 0)::BIGINT AS id_checksum,
       sum(cost)::DECIMAL(28,2) AS total_cost, count(*)::BIGINT AS row_count FROM ms
"""


def shard_profile(spark: SparkSession, base: str, shards: int = 3) -> DataFrame:
    """Per md5 shard of the id: stored rows, distinct ids and service date range."""
    ms = services(spark, base)
    return (ms.groupBy(md5_shard("id", shards).alias("shard"))
            .agg(n_rows("total_rows"), F.count_distinct("id").alias("unique_ids"),
                 F.min("service_date").alias("min_date"), F.max("service_date").alias("max_date"))
            .orderBy("shard"))


SHARD_PROFILE_SQL = """
SELECT (('0x' || substr(md5(id), 1, 8))::BIGINT % 3 + 1)::INTEGER AS shard, count(*)::BIGINT AS total_rows,
       count(DISTINCT id)::BIGINT AS unique_ids, min(service_date) AS min_date, max(service_date) AS max_date
FROM medical_services GROUP BY 1 ORDER BY 1
"""


def copy_progress(spark: SparkSession, base: str, shards: int = 3) -> DataFrame:
    """Rows and distinct ids copied per (month of service_date, md5 shard of id)."""
    ms = services(spark, base)
    return (ms.groupBy(year_month("service_date").alias("ym"), md5_shard("id", shards).alias("shard"))
            .agg(n_rows("rows"), F.count_distinct("id").alias("unique_ids")).orderBy("ym", "shard"))


COPY_PROGRESS_SQL = """
SELECT (year(service_date) * 100 + month(service_date))::INTEGER AS ym,
       (('0x' || substr(md5(id), 1, 8))::BIGINT % 3 + 1)::INTEGER AS shard,
       count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS unique_ids
FROM medical_services GROUP BY 1, 2 ORDER BY 1, 2
"""


def preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` stored rows of the service table, without ordering."""
    return services(spark, base).limit(n)


def verify_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct ids of raw and current services and registers."""
    ms, msr = services(spark, base), registers(spark, base)
    parts = [(ms, "services_raw"), (V.latest_services(ms), "services_current"),
             (msr, "registers_raw"), (V.latest_registers(msr), "registers_current")]
    out = None
    for df, label in parts:
        one = V.rows_and_ids(df, "check_name", label, rows_name="total_rows")
        out = one if out is None else out.unionByName(one)
    return out


VERIFY_COUNTS_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE}
SELECT 'services_raw' AS check_name, count(*)::BIGINT AS total_rows, count(DISTINCT id)::BIGINT AS unique_ids FROM medical_services
UNION ALL SELECT 'services_current', count(*), count(DISTINCT id) FROM ms
UNION ALL SELECT 'registers_raw', count(*), count(DISTINCT id) FROM service_registers
UNION ALL SELECT 'registers_current', count(*), count(DISTINCT id) FROM msr
"""


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct ids, date range (as timestamps) and greatest version of both source tables."""
    def profile(df: DataFrame, label: str, date_col: str) -> DataFrame:
        d = F.col(date_col).cast("timestamp")
        return df.agg(n_rows("total_rows"), F.count_distinct("id").alias("unique_ids"),
                      F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                      F.max("version").alias("max_version")).select(F.lit(label).alias("table"), "*")
    return (profile(services(spark, base), "medical_services", "service_date")
            .unionByName(profile(registers(spark, base), "medical_service_registers", "insert_date_clickhouse")))


SOURCE_PROFILE_SQL = """
SELECT 'medical_services' AS "table", count(*)::BIGINT AS total_rows, count(DISTINCT id)::BIGINT AS unique_ids,
       min(service_date)::TIMESTAMPTZ AS min_date, max(service_date)::TIMESTAMPTZ AS max_date,
       max(version)::BIGINT AS max_version FROM medical_services
UNION ALL
SELECT 'medical_service_registers', count(*), count(DISTINCT id), min(insert_date_clickhouse),
       max(insert_date_clickhouse), max(version) FROM service_registers
"""


def store_current(spark: SparkSession, base: str, buckets: int | None = None) -> tuple[str, str]:
    """Store the current services bucketed by id and the current registers bucketed by
    medical_service_id, with equal bucket counts, so joins on the service id move no rows."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = run_database(spark, "current_views")
    svc = save_layout(current_services(spark, base), db, "services_current", sort_by=("id",), buckets=(n, "id"))
    reg = save_layout(current_registers(spark, base), db, "registers_current",
                      sort_by=("medical_service_id",), buckets=(n, "medical_service_id"))
    return svc, reg


def join_current(spark: SparkSession, services_table: str, registers_table: str,
                 since: dt.date | str = "2024-01-01") -> DataFrame:
    """Pairs of current services from ``since`` and their current registers, from bucketed tables."""
    ms = spark.table(services_table).filter(F.col("service_date") >= to_date_lit(since)).select(
        "id", "service_date", "person_id", F.col("cost").alias("service_cost"))
    regs = spark.table(registers_table).select(
        F.col("medical_service_id").alias("id"), F.col("id").alias("register_id"), "payment_type_code",
        F.col("cost").alias("register_cost"), F.col("count").alias("register_count"))
    return ms.join(regs, "id").select("id", "register_id", "service_date", "person_id", "service_cost",
                                      "payment_type_code", "register_cost", "register_count")


def service_register_join(spark: SparkSession, base: str, since: dt.date | str = "2024-01-01",
                          buckets: int | None = None) -> DataFrame:
    """Current services from ``since`` with their current registers, cost side by side; both sides
    stored bucketed by the service id so the join is co-located."""
    svc, reg = store_current(spark, base, buckets)
    return join_current(spark, svc, reg, since)


SERVICE_REGISTER_JOIN_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE}
SELECT ms.id, msr.id AS register_id, ms.service_date, ms.person_id, ms.cost AS service_cost, msr.payment_type_code,
       msr.cost AS register_cost, msr.count AS register_count
FROM ms JOIN msr ON ms.id = msr.medical_service_id WHERE ms.service_date >= DATE '2024-01-01'
"""


def latest_by_subquery(spark: SparkSession, base: str) -> DataFrame:
    """The older current-version read: rows whose (id, version) is the id's greatest, by a semi join
    on the per-id maximum; retried copies of the greatest version all stay."""
    return V.latest_by_subquery(services(spark, base))


LATEST_BY_SUBQUERY_SQL = """
SELECT * FROM medical_services WHERE (id, version) IN (SELECT (id, max(version)) FROM medical_services GROUP BY id)
"""

# A service search written as SQL text with named parameters: values are bound, never pasted.
SERVICE_SEARCH_TEMPLATE = """
SELECT id, service_date, person_id, service_code, cost, customer_org_id, performer_org_id
FROM {current}
WHERE (customer_org_id = :org_id OR performer_org_id = :org_id)
  AND service_date BETWEEN :start AND :end
  AND (:service_code = '' OR service_code = :service_code)
ORDER BY service_date DESC, id
LIMIT :limit
"""


def service_search_sql(spark: SparkSession, base: str, org_id: str, start: dt.date, end: dt.date,
                       service_code: str = "", limit: int = 1000) -> DataFrame:
    """The service search as parameterised Spark SQL over the current view."""
    return spark.sql(SERVICE_SEARCH_TEMPLATE,
                     args={"org_id": org_id, "start": start, "end": end, "service_code": service_code,
                           "limit": limit},
                     current=current_services(spark, base))


def colocated_org_costs(spark: SparkSession, base: str, since: dt.date | str = "2024-01-01", top: int = 20,
                        buckets: int | None = None) -> DataFrame:
    """org_costs over the current services and registers stored bucketed by the service id.

    The per-service register totals and their join with the services run inside the buckets with
    no exchange; only the per-organisation partial sums cross the network. The result equals
    org_costs over the plain tables.
    """
    svc, reg = store_current(spark, base, buckets)
    ms = spark.table(svc).filter(F.col("service_date") >= to_date_lit(since))
    return _org_costs(ms, spark.table(reg), top)


COLOCATED_ORG_COSTS_SQL = ORG_COSTS_SQL


def services_without_register(spark: SparkSession, base: str) -> DataFrame:
    """Current services that no current register points at, by id.

    A register key (medical_service_id, id) has a current row exactly when it has any stored row,
    so the anti join reads only the registers' service id column and ranks no register versions; the
    ids are deduplicated on the map side before they are shuffled.
    """
    regs = registers(spark, base).select(F.col("medical_service_id").alias("id")).distinct()
    return (current_services(spark, base).join(regs, "id", "left_anti")
            .select("id", "service_date", "person_id", "service_code", "customer_org_id", "performer_org_id",
                    "cost", "version")
            .orderBy("id"))


SERVICES_WITHOUT_REGISTER_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}
SELECT id, service_date, person_id, service_code, customer_org_id, performer_org_id, cost, version
FROM ms WHERE NOT EXISTS (SELECT 1 FROM service_registers r WHERE r.medical_service_id = ms.id)
ORDER BY id
"""


def service_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of the services with their validity periods; any past state can be read with ``versions.as_of``."""
    first = ["id", "version", "version_no", "valid_from", "valid_to", "is_current", "id_clickhouse", "service_date", "cost", "cost_change"]
    out = V.history(services(spark, base))
    return out.select(*first, *[c for c in out.columns if c not in first])


#: The first ten columns; the others are those of the stored row.
SERVICE_HISTORY_SQL = """
WITH v AS (SELECT id, version, min(insert_date_clickhouse) AS valid_from,
                  arg_max(id_clickhouse, {'t': insert_date_clickhouse, 'i': id_clickhouse}) AS id_clickhouse FROM medical_services GROUP BY 1, 2)
SELECT v.id, v.version, row_number() OVER w AS version_no, valid_from, lead(valid_from) OVER w AS valid_to, lead(v.version) OVER w IS NULL AS is_current,
       v.id_clickhouse, m.service_date, m.cost, m.cost - lag(m.cost) OVER w AS cost_change
FROM v JOIN (SELECT DISTINCT id, version, id_clickhouse, service_date, cost FROM medical_services) m USING (id, version, id_clickhouse)
WINDOW w AS (PARTITION BY v.id ORDER BY v.version)
"""


def billing_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each current service beside the sum of its current registers, with the registers of unknown services."""
    totals = current_registers(spark, base).groupBy(F.col("medical_service_id").alias("billed")).agg(n_rows("registers"), F.sum("cost").alias("total"))
    known = current_services(spark, base).select("id", F.col("cost").alias("service_cost"))
    difference = F.col("register_cost") - F.col("service_cost")
    status = (F.when(F.col("id").isNull(), "no_service").when(F.col("registers") == 0, "no_register").when(F.col("service_cost").isNull(), "no_cost")
              .when(difference == 0, "equal").when(difference < 0, "under").otherwise("over"))
    return (known.join(totals, F.col("id") == F.col("billed"), "full")
            .withColumn("registers", F.coalesce("registers", F.lit(0)).cast("bigint"))
            .withColumn("register_cost", F.coalesce("total", F.lit(0)).cast("decimal(28,2)"))
            .select(F.coalesce("id", "billed").alias("service_id"), "service_cost", "registers", "register_cost",
                    difference.cast("decimal(28,2)").alias("difference"), status.alias("status")))


BILLING_RECONCILE_SQL = f"""
WITH {_CURRENT_SERVICES_CTE}, {_CURRENT_REGISTERS_CTE},
rows AS (SELECT id AS service_id, 1 AS known, cost AS service_cost, 0 AS registers, 0 AS register_cost FROM ms
         UNION ALL SELECT medical_service_id, 0, NULL, 1, cost FROM msr),
b AS (SELECT service_id, max(known) AS known, max(service_cost) AS service_cost, sum(registers) AS registers, sum(register_cost) AS register_cost
      FROM rows GROUP BY 1)
SELECT service_id, service_cost, registers, register_cost, register_cost - service_cost AS difference,
       CASE WHEN known = 0 THEN 'no_service' WHEN registers = 0 THEN 'no_register' WHEN service_cost IS NULL THEN 'no_cost'
            WHEN register_cost = service_cost THEN 'equal' WHEN register_cost < service_cost THEN 'under' ELSE 'over' END AS status FROM b
"""


def reshard_outpatient(spark: SparkSession, base: str, old: int = 3, new: int = 4) -> DataFrame:
    """Store all services and registers in ``old`` shards of the service id, move them to ``new`` shards, and report what moved."""
    db, out = run_database(spark, "reshard"), None
    buckets = bucket_count(services(spark, base), registers(spark, base))
    for name, rows, key, date in (("medical_services", services(spark, base), "id", "service_date"),
                                  ("medical_service_registers", registers(spark, base), "medical_service_id", "insert_date_clickhouse")):
        table = store_sharded(rows, f"{db}.{name}_{old}", key, date, old, buckets)
        moved = reshard(spark, table, f"{db}.{name}_{new}", key, date, new, buckets).select(F.lit(name).alias("table"), "*")
        out = moved if out is None else out.unionByName(moved)
    return out


RESHARD_OUTPATIENT_SQL = """
WITH k AS (SELECT 'medical_services' AS "table", id AS key FROM medical_services
           UNION ALL SELECT 'medical_service_registers', medical_service_id FROM service_registers),
h AS (SELECT *, ('0x' || md5(key)[1:8])::BIGINT AS h FROM k)
SELECT "table", (h % 3 + 1)::INT AS old_shard, (h % 4 + 1)::INT AS new_shard, count(*) AS rows, count(DISTINCT key) AS service_ids FROM h GROUP BY 1, 2, 3
"""
