"""A star schema of orders and customers whose integer customer ids last for good.

The map from customer key to id is a table of its own that only grows. Ids are given out load by load: the tracked
customers, then the orders, then each change batch. An order may name a customer that nobody has delivered yet: its key
gets an id and a placeholder in the customer dimension, which a later batch fills. Orders without a customer point to id 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.tracking import current_rows
from feedhouse.operators.dedup import one_row_per_key
from feedhouse.operators.keys import assign_surrogate_keys, next_id
from feedhouse.plans.models import CUSTOMER_COLUMNS
from feedhouse.sinks.warehouse import Warehouse

IDS, DIMENSION, FACTS = "customer_ids", "dim_customer_star", "fact_orders_star"
UNKNOWN_ID = 0
# Order of the loads that bring customer keys; change batch n is load n + ORDERS_LOAD.
CUSTOMERS_LOAD, ORDERS_LOAD = 0, 1


def issue_ids(wh: Warehouse, loads: DataFrame) -> DataFrame:
    """Give every key that has no id yet the next one, by its first load and then by key; returns the whole map.

    ``loads`` has ``c_custkey`` and ``load``. Keys are reduced to their first load before anything is sorted.
    """
    first = loads.where("c_custkey IS NOT NULL").groupBy("c_custkey").agg(F.min("load").alias("load"))
    if wh.exists(IDS):
        held = wh.read(IDS)
        first, start = first.join(held, "c_custkey", "left_anti"), next_id(held, "customer_id")
        if first.isEmpty():
            return held
    else:
        start = UNKNOWN_ID + 1
    new = assign_surrogate_keys(first, [F.col("load"), F.col("c_custkey")], start=start, id_col="customer_id")
    wh.append(IDS, new.select("c_custkey", "customer_id"))
    return wh.read(IDS)


def customer_dimension(ids: DataFrame, raw_customers: DataFrame, batches: DataFrame) -> DataFrame:
    """Every id with its key, the batch since which the customer is known, and the customer's latest values.

    ``known_from_batch`` is 0 for customers of the tracked table and NULL for placeholders. The row for orders without a
    customer is always there.
    """
    values = CUSTOMER_COLUMNS[1:]
    tracked = raw_customers.select(*CUSTOMER_COLUMNS, F.lit(0).cast("long").alias("batch_id"), "current_flag", F.col("start_date").alias("at"))
    changed = batches.select(*CUSTOMER_COLUMNS, "batch_id", F.lit(True).alias("current_flag"), F.col("extracted_at").alias("at"))
    rows = tracked.unionByName(changed).where("c_custkey IS NOT NULL")
    known = rows.groupBy("c_custkey").agg(F.min("batch_id").alias("known_from_batch"))
    newest = [F.desc("batch_id"), F.desc_nulls_last("current_flag"), F.desc_nulls_last("at"), *(F.asc_nulls_first(v) for v in values)]
    latest = one_row_per_key(rows, ["c_custkey"], newest).select(*CUSTOMER_COLUMNS)
    found = ids.join(known, "c_custkey", "left").join(latest, "c_custkey", "left")
    unknown = ids.sparkSession.range(1).select(F.lit(UNKNOWN_ID).cast("long").alias("customer_id"))
    return found.unionByName(unknown, allowMissingColumns=True).select("customer_id", "c_custkey", "known_from_batch", *values)


def load_star(wh: Warehouse, raw_customers: DataFrame, raw_orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Load the id map, the customer dimension and the order facts; returns each id's number and value of orders."""
    orders = current_rows(raw_orders)
    loads = raw_customers.select("c_custkey", F.lit(CUSTOMERS_LOAD).cast("long").alias("load"))
    loads = loads.unionByName(orders.select(F.col("o_custkey").alias("c_custkey"), F.lit(ORDERS_LOAD).cast("long").alias("load")))
    loads = loads.unionByName(batches.select("c_custkey", (F.col("batch_id") + ORDERS_LOAD).alias("load")))
    ids = issue_ids(wh, loads)
    wh.publish(DIMENSION, customer_dimension(ids, raw_customers, batches))
    keyed = orders.join(ids.withColumnRenamed("c_custkey", "o_custkey"), "o_custkey", "left")
    wh.publish(FACTS, keyed.withColumn("customer_id", F.coalesce("customer_id", F.lit(UNKNOWN_ID).cast("long"))).drop("o_custkey"))
    sums = wh.read(FACTS).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total_price"))
    dimension = wh.read(DIMENSION).select("customer_id", "c_custkey", "known_from_batch")
    return dimension.join(sums, "customer_id", "left").select(
        "customer_id", "c_custkey", "known_from_batch", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_price", F.lit(0)).cast("decimal(22,2)").alias("total_price"))


# Reference SQL (DuckDB) for the orders and value of every customer id.
ORDER_STAR_SQL = """
WITH loads AS (
  SELECT c_custkey, -1 AS load FROM raw_customers
  UNION ALL SELECT o_custkey, 0 FROM raw_orders WHERE current_flag
  UNION ALL SELECT c_custkey, batch_id FROM customer_batches),
ids AS (
  SELECT c_custkey, row_number() OVER (ORDER BY min(load), c_custkey) AS customer_id
  FROM loads WHERE c_custkey IS NOT NULL GROUP BY c_custkey),
known AS (
  SELECT c_custkey, min(b) AS b FROM (SELECT c_custkey, 0 AS b FROM raw_customers UNION ALL SELECT c_custkey, batch_id FROM customer_batches)
  GROUP BY c_custkey),
facts AS (
  SELECT coalesce(customer_id, 0) AS customer_id, o_totalprice FROM raw_orders LEFT JOIN ids ON o_custkey = c_custkey WHERE current_flag),
dim AS (
  SELECT customer_id, ids.c_custkey, b FROM ids LEFT JOIN known ON ids.c_custkey = known.c_custkey UNION ALL SELECT 0, NULL, NULL)
SELECT d.customer_id, d.c_custkey, d.b, count(f.customer_id), coalesce(sum(o_totalprice), 0)
FROM dim d LEFT JOIN facts f ON d.customer_id = f.customer_id GROUP BY ALL
"""
