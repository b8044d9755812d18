"""Sharded-warehouse analytics on Spark.

Tables of a web shop (users, orders, web and app events, hourly rollup partials), a versioned
outpatient-services warehouse (services and their payment registers) and a statement log, processed
as DataFrame and Spark SQL jobs: loads with month partitions and user shards, analytic reports,
rollups kept current by Structured Streaming, latest-version views and compaction of versioned
tables, retention, restartable month-by-month migration with verification, and storage reports.
"""

__all__ = ["session"]
