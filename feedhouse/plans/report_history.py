"""The regional sales report as it stood after every change batch, from one pass over the orders.

Each customer version is current from one batch to another, and so are the report's order-level rows that it takes part
in. Every such row gives two events: it comes with one batch and goes with another. Sums follow by adding up events in
batch order. Distinct customers and orders follow from when the first row of each comes and the last one goes. So the
work depends on the rows that changed, not on the number of batches times the size of the report.

Events are counted per customer before they meet the orders: a version that replaces one with the same name and nation
changes nothing in the report. Regions and nations are numbered, so that their texts do not go along with every order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.tracking import current_rows
from feedhouse.operators.history import FROM_UNIT, TO_UNIT

GROUP = ("region_name", "nation_name")
# A report row's number by region and nation name, and a number that also tells apart keys and comments behind equal names.
GROUP_NO, PLACE_NO = "_group", "_place"
# What tells the report's order-level rows apart.
BASE_ROW = (GROUP_NO, PLACE_NO, "c_custkey", "customer_name", "o_orderkey", "o_orderdate", "o_totalprice")
# Stands for the time before the first batch.
BEFORE = -(1 << 62)
REPORT_TYPES = {"total_customers": "bigint", "total_orders": "bigint", "total_revenue": "decimal(22,2)",
                "total_quantity": "decimal(32,2)", "total_extendedprice": "decimal(32,2)"}
# How many known values are behind each sum; a sum over none is NULL.
KNOWN = {"total_revenue": "_prices", "total_quantity": "_quantities", "total_extendedprice": "_extended"}
SUMMED = REPORT_TYPES | dict.fromkeys(KNOWN.values(), "bigint")


def order_totals(raw_orders: DataFrame, raw_lineitems: DataFrame) -> DataFrame:
    """Current orders that have current line items, with the items' summed quantity and extended price."""
    lines = current_rows(raw_lineitems).groupBy("l_orderkey").agg(F.sum("l_quantity").alias("_qty"), F.sum("l_extendedprice").alias("_ext"))
    orders = current_rows(raw_orders).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    return orders.join(lines, orders.o_orderkey == lines.l_orderkey).drop("l_orderkey")


def places(raw_nations: DataFrame, raw_regions: DataFrame) -> DataFrame:
    """Current nations with their region, numbered."""
    nations = current_rows(raw_nations).select("n_nationkey", F.col("n_name").alias("nation_name"), "n_regionkey")
    regions = current_rows(raw_regions).select("r_regionkey", F.col("r_name").alias("region_name"), F.col("r_comment").alias("region_comment"))
    joined = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    return joined.select("n_nationkey", *GROUP, F.dense_rank().over(Window.orderBy(*GROUP)).alias(GROUP_NO), F.dense_rank().over(
        Window.orderBy(*GROUP, "n_nationkey", "r_regionkey", "region_comment")).alias(PLACE_NO))


def customer_events(versions: DataFrame, placed: DataFrame) -> DataFrame:
    """When customers come to a name and place, or leave it: by how many ``rows`` their number changes with a batch."""
    live = versions.where(F.col("c_custkey").isNotNull() & (F.col("current_flag") | F.col(FROM_UNIT).isNotNull() | F.col(TO_UNIT).isNotNull()))
    comes = F.struct(F.coalesce(F.col(FROM_UNIT), F.lit(BEFORE)).alias("batch_id"), F.lit(1).alias("rows"))
    goes = F.when(F.col(TO_UNIT).isNotNull(), F.struct(F.col(TO_UNIT).alias("batch_id"), F.lit(-1).alias("rows")))
    events = live.select("c_custkey", F.col("c_name").alias("customer_name"), "c_nationkey", F.inline(F.array_compact(F.array(comes, goes))))
    changed = events.groupBy("c_custkey", "customer_name", "c_nationkey", "batch_id").agg(F.sum("rows").alias("rows")).where("rows <> 0")
    return changed.join(placed.drop(*GROUP), F.col("c_nationkey") == F.col("n_nationkey")).drop("c_nationkey", "n_nationkey")


def presence(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """When each key comes and goes: events whose ``rows`` are 1 where its first row comes and -1 where its last one goes."""
    at = events.groupBy(*keys, "batch_id").agg(F.sum("rows").alias("rows"))
    held = F.sum("rows").over(Window.partitionBy(*keys).orderBy("batch_id"))
    there = at.withColumn("held", held).select(*keys, "batch_id", (F.col("held") > 0).cast("long").alias("now"), ((F.col("held") - F.col("rows")) > 0).cast("long").alias("was"))
    return there.select(*keys, "batch_id", (F.col("now") - F.col("was")).alias("rows")).where("rows <> 0")


def report_by_batch(versions: DataFrame, batch_ids: Sequence[int], totals: DataFrame, raw_nations: DataFrame, raw_regions: DataFrame) -> DataFrame:
    """One row per batch, region and nation that the report holds after that batch.

    ``versions`` comes from :func:`feedhouse.operators.history.versions_by_unit`, ``totals`` from :func:`order_totals`.
    """
    placed = places(raw_nations, raw_regions)
    events = totals.join(customer_events(versions, placed), F.col("o_custkey") == F.col("c_custkey"))
    events = events.groupBy(*BASE_ROW, "batch_id").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("_qty") * F.col("rows")).alias("_qty"), F.sum(F.col("_ext") * F.col("rows")).alias("_ext"),
        F.sum(F.when(F.col("_qty").isNotNull(), F.col("rows"))).alias("_quantities"), F.sum(F.when(F.col("_ext").isNotNull(), F.col("rows"))).alias("_extended"))
    base = presence(events, BASE_ROW)

    def change(df: DataFrame, **figures) -> DataFrame:
        zeros = {name: F.lit(0) for name in SUMMED}
        return df.select(GROUP_NO, "batch_id", *[F.coalesce(v, F.lit(0)).cast(SUMMED[n]).alias(n) for n, v in (zeros | figures).items()])

    changes = change(events, total_quantity=F.col("_qty"), total_extendedprice=F.col("_ext"), _quantities=F.col("_quantities"), _extended=F.col("_extended"))
    changes = changes.unionByName(change(base, total_revenue=F.col("o_totalprice") * F.col("rows"),
                                         _prices=F.when(F.col("o_totalprice").isNotNull(), F.col("rows"))))
    changes = changes.unionByName(change(presence(base.where("customer_name IS NOT NULL"), [GROUP_NO, "customer_name"]), total_customers=F.col("rows")))
    changes = changes.unionByName(change(presence(base, [GROUP_NO, "o_orderkey"]), total_orders=F.col("rows")))
    sums = [F.sum(n).cast(t).alias(n) for n, t in SUMMED.items()]
    changes = changes.groupBy(GROUP_NO, "batch_id").agg(*sums)
    every = changes.select(GROUP_NO).distinct().withColumn("batch_id", F.explode(F.array(*[F.lit(b).cast("long") for b in batch_ids])))
    changes = changes.unionByName(change(every)).groupBy(GROUP_NO, "batch_id").agg(*sums)
    so_far = Window.partitionBy(GROUP_NO).orderBy("batch_id")
    held = changes.select("batch_id", GROUP_NO, *[F.sum(n).over(so_far).cast(t).alias(n) for n, t in SUMMED.items()])
    figures = [F.when(F.col(KNOWN[n]) > 0, F.col(n)).alias(n) if n in KNOWN else F.col(n) for n in REPORT_TYPES]
    held = held.where((F.col("total_orders") > 0) & (F.col("batch_id") != BEFORE))
    return held.join(placed.select(GROUP_NO, *GROUP).distinct(), GROUP_NO).select("batch_id", *GROUP, *figures)
