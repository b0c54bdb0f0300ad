"""Reports over the audit log of load runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def audit_summary(runs: DataFrame) -> DataFrame:
    """Per feed and calendar day of the start: runs, failures, rows loaded and rows rejected.

    Only successful runs load rows; a run without a status was stopped and counts as a run alone.
    """
    succeeded, failed = F.col("status") == "SUCCESS", F.col("status") == "FAILED"

    def total(name: str, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(name))), F.lit(0)).cast(T.LongType())

    return runs.groupBy("feed_id", F.to_date("started_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, 1)).alias("failures"),
        total("source_count", succeeded).alias("rows_loaded"),
        total("rejected_count", succeeded | failed).alias("rows_rejected"),
    )


def overlapping_loads(runs: DataFrame) -> DataFrame:
    """Pairs of successful runs that wrote to one destination at the same time, with the span they share.

    Runs logged twice count once, under their smallest id. Each run is looked up in the hours that it spans by the hour
    in which the other one starts, so every pair is found exactly once and a destination's runs never meet all others.
    """
    timed = runs.where("status = 'SUCCESS' AND destination IS NOT NULL AND started_at <= ended_at")
    once = timed.groupBy(*[c for c in runs.columns if c != "log_id"]).agg(F.min("log_id").alias("log_id"))
    once = once.select("destination", "log_id", "started_at", "ended_at")

    def hour(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(3_600_000_000))

    first = once.select("destination", *[F.col(c).alias(f"first_{c}") for c in once.columns[1:]],
                        F.explode(F.sequence(hour("started_at"), hour("ended_at"))).alias("_hour"))
    second = once.withColumn("_hour", hour("started_at"))
    in_order = F.struct("first_started_at", "first_log_id") < F.struct("started_at", "log_id")
    meet = (F.col("first_started_at") < F.col("ended_at")) & (F.col("started_at") < F.col("first_ended_at"))
    return first.join(second, ["destination", "_hour"]).where(in_order & meet).select(
        "destination", "first_log_id", F.col("log_id").alias("second_log_id"), F.col("started_at").alias("overlap_from"),
        F.least("ended_at", "first_ended_at").alias("overlap_to"))


def feed_outages(runs: DataFrame) -> DataFrame:
    """One row per unbroken series of failed runs of a feed, with the successful run that ended it.

    Failed runs of one outage share the next success of their feed. It is looked up within the day first and then over
    one row per later day, so that a feed with very many runs is never ordered in one task.
    """
    tried = runs.where(F.col("status").isin("SUCCESS", "FAILED") & F.col("feed_id").isNotNull()
                       & F.col("started_at").isNotNull()).select(
        "feed_id", "log_id", "started_at", "status", "error_message", F.to_date("started_at").alias("_day"))
    run = F.struct("started_at", "log_id")
    success = F.when(F.col("status") == "SUCCESS", run)
    later_today = Window.partitionBy("feed_id", "_day").orderBy(F.desc("started_at"), F.desc("log_id"))
    later_days = Window.partitionBy("feed_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = tried.groupBy("feed_id", "_day").agg(F.min(success).alias("_first")).select(
        "feed_id", "_day", F.last("_first", ignorenulls=True).over(later_days).alias("_later"))
    failures = tried.withColumn("_today", F.last(success, ignorenulls=True).over(later_today)).where("status = 'FAILED'")
    outages = failures.join(days, ["feed_id", "_day"]).groupBy(
        "feed_id", F.coalesce("_today", "_later").alias("_recovery")).agg(
        F.min(F.struct("started_at", "log_id", "error_message")).alias("_first"),
        F.max("started_at").alias("last_failed_at"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.countDistinct("error_message").alias("distinct_errors"),
    )
    return outages.select(
        "feed_id",
        F.col("_first.log_id").alias("first_log_id"),
        F.col("_first.started_at").alias("failed_from"),
        "last_failed_at",
        F.col("_recovery.started_at").alias("recovered_at"),
        "failed_runs",
        F.col("_first.error_message").alias("first_error"),
        "distinct_errors",
    )


# Reference SQL (DuckDB) for the daily summary.
AUDIT_SUMMARY_SQL = """
SELECT feed_id, CAST(started_at AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failures,
       CAST(coalesce(sum(source_count) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(rejected_count) FILTER (status IN ('SUCCESS', 'FAILED')), 0) AS BIGINT) AS rows_rejected
FROM ingestion_log GROUP BY ALL
"""

# Reference SQL (DuckDB) for outages: failed runs with as many successes before them form one series.
FEED_OUTAGES_SQL = """
WITH tried AS (
  SELECT *, count(*) FILTER (status = 'SUCCESS') OVER w AS successes,
         lead(started_at) OVER (PARTITION BY feed_id ORDER BY started_at, log_id) AS next_start
  FROM ingestion_log
  WHERE status IN ('SUCCESS', 'FAILED') AND feed_id IS NOT NULL AND started_at IS NOT NULL
  WINDOW w AS (PARTITION BY feed_id ORDER BY started_at, log_id ROWS UNBOUNDED PRECEDING))
SELECT feed_id, first(log_id ORDER BY started_at, log_id) AS first_log_id, min(started_at) AS failed_from,
       max(started_at) AS last_failed_at, last(next_start ORDER BY started_at, log_id) AS recovered_at,
       count(*) AS failed_runs, first(error_message ORDER BY started_at, log_id) AS first_error,
       count(DISTINCT error_message) AS distinct_errors
FROM tried WHERE status = 'FAILED' GROUP BY feed_id, successes
"""


# Reference SQL (DuckDB) for overlapping loads.
OVERLAPPING_LOADS_SQL = """
WITH once AS (
  SELECT min(log_id) AS id, destination AS d, started_at AS s, ended_at AS e
  FROM ingestion_log WHERE status = 'SUCCESS' AND destination IS NOT NULL AND started_at <= ended_at
  GROUP BY feed_id, source, destination, stage, file_format, load_type, started_at, ended_at, source_count,
           rejected_count, destination_count, status, error_message)
SELECT a.d, a.id, b.id, b.s, least(a.e, b.e) FROM once a JOIN once b ON a.d = b.d AND a.s < b.e AND b.s < a.e AND (a.s, a.id) < (b.s, b.id)
"""
