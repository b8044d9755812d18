"""Physical plans: co-located join, pushed filters, partial aggregation."""

from shardline.plans import migration, services, shop


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_moves_no_rows(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        svc, reg = services.store_current(spark, small, buckets=4)
        plan = _plan(services.join_current(spark, svc, reg))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
    assert "Bucketed: true" in plan


def test_batch_read_pushes_the_range(spark, small):
    plan = _plan(migration.batch_read(spark, small))
    assert "GreaterThanOrEqual(service_date,2024-03-01)" in plan
    assert "LessThan(service_date,2024-04-01)" in plan


def test_orders_are_aggregated_before_the_user_join(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(shop.spend_by_user(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "partial_sum" in plan and "SortMergeJoin" in plan


def test_colocated_org_costs_shuffles_only_the_organisation_partials(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(services.colocated_org_costs(spark, small, buckets=4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("customer_org_id" in line for line in exchanges)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_bucketed_tables_hold_one_file_per_bucket(spark, small):
    from pyspark.sql import functions as F
    svc, reg = services.store_current(spark, small, buckets=3)
    for table in (svc, reg):
        files = spark.table(table).select(F.input_file_name()).distinct().count()
        assert files <= 3
