"""Buying customers per month, quarter and year, counted exactly from stored monthly parts.

A part holds, for one month and one area, the customers who ordered as a set of bits: customer keys fall into buckets of
32,768, each a bitmap of at most 4 kB. Bitmaps of several months or parts can be joined without the orders behind them,
so any range of months is counted from its parts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.tracking import current_rows
from feedhouse.sinks.warehouse import Warehouse

PARTS = "customer_activity_parts"
AREA = ("area_level", "region_name", "nation_name")
# Months that each figure spans, the month itself included.
SPANS = {"customers_month": 1, "customers_quarter": 3, "customers_year": 12}


def monthly_parts(raw_orders: DataFrame, raw_customers: DataFrame, raw_nations: DataFrame, raw_regions: DataFrame) -> DataFrame:
    """One row per area, month and bucket: who ordered (``buyers``) and who did so for the first time there (``starters``)."""
    orders = current_rows(raw_orders).where("o_orderdate IS NOT NULL").select("o_custkey", F.trunc("o_orderdate", "month").alias("month"))
    customers = current_rows(raw_customers).select("c_custkey", "c_nationkey").distinct()
    nations = current_rows(raw_nations).select("n_nationkey", F.col("n_name").alias("nation"), "n_regionkey")
    regions = current_rows(raw_regions).select("r_regionkey", F.col("r_name").alias("region"))
    # A customer's many orders of a month become one row before any join. Rows stay as narrow as their keys until they are
    # bitmaps or one row per customer; only then do they get their areas.
    bought = orders.distinct().join(customers, F.col("o_custkey") == F.col("c_custkey")).select("c_custkey", "c_nationkey", "month")
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(level).alias("area_level"), region.alias("region_name"), nation.alias("nation_name"))
                       for level, region, nation in (("nation", F.col("region"), F.col("nation")), ("region", F.col("region"), none), ("all", none, none))])

    def by_area(rows: DataFrame) -> DataFrame:
        """Every row once per area that its nation belongs to."""
        placed = rows.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
        return placed.select(*rows.drop("c_nationkey").columns, F.inline(levels))

    bucket = F.bitmap_bucket_number("c_custkey").alias("bucket")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("c_custkey")).alias("bits")
    buyers = by_area(bought.groupBy("c_nationkey", "month", bucket).agg(bits)).groupBy(*AREA, "month", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    first = by_area(bought.groupBy("c_nationkey", "c_custkey").agg(F.min("month").alias("month"))).groupBy(*AREA, "c_custkey").agg(F.min("month").alias("month"))
    starters = first.groupBy(*AREA, "month", bucket).agg(bits)
    return buyers.withColumn("starter", F.lit(False)).unionByName(starters.withColumn("starter", F.lit(True)))


def active_customers(parts: DataFrame) -> DataFrame:
    """Per area and calendar month, from the first month with an order to the last: distinct and new customers."""
    first, last = parts.agg(F.min("month"), F.max("month")).first()
    month, later = F.col("month"), F.lit(last).cast("date")
    reach = F.sequence(month, F.least(F.add_months(month, max(SPANS.values()) - 1), later), F.expr("interval 1 month"))
    spread = parts.where("NOT starter").select(*AREA, "bucket", "bits", month.alias("bought"), F.explode(reach).alias("month"))
    months_ago = F.months_between("month", "bought")
    joined = spread.groupBy(*AREA, "month", "bucket").agg(*[F.bitmap_or_agg(F.when(months_ago < n, F.col("bits"))).alias(name) for name, n in SPANS.items()])
    counts = joined.select(*AREA, "month", *[F.bitmap_count(name).alias(name) for name in SPANS])
    new = parts.where("starter").select(*AREA, "month", F.bitmap_count("bits").alias("new_customers"))
    every = parts.select(*AREA).distinct().withColumn("month", F.explode(F.sequence(F.lit(first).cast("date"), later, F.expr("interval 1 month"))))
    figures = [*SPANS, "new_customers"]
    rows = counts.unionByName(new, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)
    return rows.groupBy(*AREA, "month").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in figures])


def publish_activity(wh: Warehouse, *raw: DataFrame) -> DataFrame:
    """Store the monthly parts and count from them."""
    wh.publish(PARTS, monthly_parts(*raw))
    return active_customers(wh.read(PARTS))


# Reference SQL (DuckDB) for active customers.
ACTIVE_CUSTOMERS_SQL = """
WITH bought AS (
  SELECT DISTINCT c_custkey, date_trunc('month', o_orderdate)::DATE AS m, r_name, n_name
  FROM raw_orders o JOIN raw_customers c ON o_custkey = c_custkey JOIN raw_nations n ON c_nationkey = n_nationkey JOIN raw_regions r ON n_regionkey = r_regionkey
  WHERE o.current_flag AND c.current_flag AND n.current_flag AND r.current_flag AND o_orderdate IS NOT NULL),
seen AS (
  SELECT 'nation' AS lv, r_name AS r, n_name AS n, m, c_custkey FROM bought
  UNION SELECT 'region', r_name, NULL, m, c_custkey FROM bought
  UNION SELECT 'all', NULL, NULL, m, c_custkey FROM bought),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM bought),
areas AS (SELECT DISTINCT lv, r, n FROM seen),
firsts AS (SELECT lv, r, n, c_custkey, min(m) AS m FROM seen GROUP BY ALL)
SELECT a.lv, a.r, a.n, month,
       count(DISTINCT CASE WHEN s.m = month THEN c_custkey END),
       count(DISTINCT CASE WHEN s.m > month - INTERVAL 3 MONTH THEN c_custkey END),
       count(DISTINCT c_custkey),
       (SELECT count(*) FROM firsts f WHERE f.lv = a.lv AND f.r IS NOT DISTINCT FROM a.r AND f.n IS NOT DISTINCT FROM a.n AND f.m = month)
FROM areas a CROSS JOIN months LEFT JOIN seen s
  ON s.lv = a.lv AND s.r IS NOT DISTINCT FROM a.r AND s.n IS NOT DISTINCT FROM a.n AND s.m <= month AND s.m > month - INTERVAL 12 MONTH
GROUP BY a.lv, a.r, a.n, month
"""
