"""Regional sales report: an order-level base table and an aggregate view over it.

The base has one row per order that has line items, carrying its region,
nation and customer; the report then counts distinct customers and orders and
sums revenue, quantity and extended price per region and nation. The
order-level step matters: summing order prices over the line join directly
would count each order once per line.

Lines are summed per order before any join (map-side partial aggregation), so
the largest table is reduced to one row per order before it is shuffled. Nation
and region are small dimensions that Spark broadcasts from their file sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.tracking import current_rows, rows_valid_at

BASE_COLUMNS = (
    "r_regionkey",
    "region_name",
    "region_comment",
    "n_nationkey",
    "nation_name",
    "c_custkey",
    "customer_name",
    "o_orderkey",
    "o_orderdate",
    "o_totalprice",
)

# Sketch size for approximate distinct counts: 2^14 registers, about 0.8%
# relative standard error, and exact counting while a group holds few values.
HLL_LG_K = 14


def region_base_from(regions: DataFrame, nations: DataFrame, customers: DataFrame, orders: DataFrame,
                     lineitems: DataFrame) -> DataFrame:
    """The order-level base over row sets already restricted to the wanted versions."""
    lines = lineitems.groupBy("l_orderkey").agg(
        F.sum("l_quantity").alias("_qty"),
        F.sum("l_extendedprice").alias("_ext"),
    )
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    c = customers.select("c_custkey", F.col("c_name").alias("customer_name"), "c_nationkey")
    n = nations.select("n_nationkey", F.col("n_name").alias("nation_name"), "n_regionkey")
    r = regions.select("r_regionkey", F.col("r_name").alias("region_name"), F.col("r_comment").alias("region_comment"))
    joined = (
        o.join(lines, o.o_orderkey == lines.l_orderkey, "inner")
        .join(c, o.o_custkey == c.c_custkey, "inner")
        .join(n, c.c_nationkey == n.n_nationkey, "inner")
        .join(r, n.n_regionkey == r.r_regionkey, "inner")
    )
    return joined.groupBy(*BASE_COLUMNS).agg(
        F.sum("_qty").cast(T.DecimalType(22, 2)).alias("total_quantity"),
        F.sum("_ext").cast(T.DecimalType(22, 2)).alias("total_extendedprice"),
    )


def region_analytics_base(raw_regions: DataFrame, raw_nations: DataFrame, raw_customers: DataFrame,
                          raw_orders: DataFrame, raw_lineitems: DataFrame) -> DataFrame:
    """The base over the current rows of the five tracked raw tables."""
    return region_base_from(*(current_rows(t) for t in (raw_regions, raw_nations, raw_customers, raw_orders,
                                                         raw_lineitems)))


def region_report(base: DataFrame) -> DataFrame:
    """Distinct customer names, distinct orders and sums per region and nation."""
    return base.groupBy("region_name", "nation_name").agg(
        F.countDistinct("customer_name").alias("total_customers"),
        F.countDistinct("o_orderkey").alias("total_orders"),
        F.sum("o_totalprice").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_extendedprice").alias("total_extendedprice"),
    )


# The report as a view over the published base table, so it always reflects it.
REPORT_VIEW_SQL = """
SELECT region_name, nation_name,
       count(DISTINCT customer_name) AS total_customers,
       count(DISTINCT o_orderkey) AS total_orders,
       sum(o_totalprice) AS total_revenue,
       sum(total_quantity) AS total_quantity,
       sum(total_extendedprice) AS total_extendedprice
FROM {base}
GROUP BY region_name, nation_name
"""


def approx_region_report(base: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The report with mergeable HLL sketches in place of exact distinct counts.

    Names get a prefix, since sketches ignore empty text.
    """
    return base.groupBy("region_name", "nation_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "customer_name"), lg_k)).alias("total_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("o_orderkey", lg_k)).alias("total_orders"),
        F.sum("o_totalprice").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_extendedprice").alias("total_extendedprice"),
    )


def region_report_as_of(raw_regions: DataFrame, raw_nations: DataFrame, raw_customers: DataFrame,
                        raw_orders: DataFrame, raw_lineitems: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The report as the raw tables stood at ``at``, from each row's validity interval."""
    tables = (raw_regions, raw_nations, raw_customers, raw_orders, raw_lineitems)
    return region_report(region_base_from(*(rows_valid_at(t, at) for t in tables)))


def region_report_changes(raw_regions: DataFrame, raw_nations: DataFrame, raw_customers: DataFrame,
                          raw_orders: DataFrame, raw_lineitems: DataFrame, before: dt.datetime | str,
                          after: dt.datetime | str) -> DataFrame:
    """How revenue changed between two moments: orders that came, went or changed price, per region and nation.

    An order whose customer moved counts as removed from one nation and added to the other. The revenue before, plus
    added, minus removed, plus revised, is the revenue after.
    """
    tables = (raw_regions, raw_nations, raw_customers, raw_orders, raw_lineitems)
    price = F.coalesce(F.col("o_totalprice"), F.lit(0))

    def moment(at: dt.datetime | str, later: bool) -> DataFrame:
        base = region_base_from(*(rows_valid_at(t, at) for t in tables))
        return base.select("region_name", "nation_name", "o_orderkey", F.lit(later).alias("_later"), price.alias("_price"))

    both = moment(before, False).unionByName(moment(after, True))
    orders = both.groupBy("region_name", "nation_name", "o_orderkey").agg(
        F.sum(F.when(~F.col("_later"), F.col("_price"))).alias("_old"),
        F.sum(F.when(F.col("_later"), F.col("_price"))).alias("_new"),
    )
    old, new = F.col("_old"), F.col("_new")
    added, removed, revised = old.isNull(), new.isNull(), old != new

    def total(value: Column, of: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if of is None else F.when(of, value)), F.lit(0)).cast(T.DecimalType(22, 2))

    return orders.groupBy("region_name", "nation_name").agg(
        F.count(F.when(added, 1)).alias("orders_added"),
        F.count(F.when(removed, 1)).alias("orders_removed"),
        F.count(F.when(revised, 1)).alias("orders_revised"),
        total(old).alias("revenue_before"),
        total(new, added).alias("revenue_added"),
        total(old, removed).alias("revenue_removed"),
        total(new - old, revised).alias("revenue_revised"),
        total(new).alias("revenue_after"),
    )


# Reference SQL (DuckDB) for the base over the raw tables' current rows.
REGION_ANALYTICS_BASE_SQL = """
SELECT r.r_regionkey, r.r_name AS region_name, r.r_comment AS region_comment,
       n.n_nationkey, n.n_name AS nation_name, c.c_custkey, c.c_name AS customer_name,
       o.o_orderkey, o.o_orderdate, o.o_totalprice,
       CAST(sum(l.l_quantity) AS DECIMAL(22,2)) AS total_quantity,
       CAST(sum(l.l_extendedprice) AS DECIMAL(22,2)) AS total_extendedprice
FROM (SELECT * FROM raw_regions WHERE current_flag) r
JOIN (SELECT * FROM raw_nations WHERE current_flag) n ON n.n_regionkey = r.r_regionkey
JOIN (SELECT * FROM raw_customers WHERE current_flag) c ON c.c_nationkey = n.n_nationkey
JOIN (SELECT * FROM raw_orders WHERE current_flag) o ON o.o_custkey = c.c_custkey
JOIN (SELECT * FROM raw_lineitems WHERE current_flag) l ON l.l_orderkey = o.o_orderkey
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the report computed from the base.
REGION_ANALYTICS_REPORT_SQL = f"""
WITH base AS ({REGION_ANALYTICS_BASE_SQL})
SELECT region_name, nation_name,
       CAST(count(DISTINCT customer_name) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT o_orderkey) AS BIGINT) AS total_orders,
       CAST(sum(o_totalprice) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_quantity) AS DECIMAL(32,2)) AS total_quantity,
       CAST(sum(total_extendedprice) AS DECIMAL(32,2)) AS total_extendedprice
FROM base GROUP BY region_name, nation_name
"""


def _valid_sql(table: str, at: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE (start_date IS NULL OR start_date <= TIMESTAMP '{at}') "
        f"AND (end_date IS NULL OR end_date > TIMESTAMP '{at}') "
        f"AND NOT (current_flag = false AND end_date IS NULL))"
    )


def region_base_as_of_sql(at: str) -> str:
    """Reference SQL (DuckDB) for the base over the rows valid at ``at``."""
    base = REGION_ANALYTICS_BASE_SQL
    for t in ("raw_regions", "raw_nations", "raw_customers", "raw_orders", "raw_lineitems"):
        base = base.replace(f"(SELECT * FROM {t} WHERE current_flag)", _valid_sql(t, at))
    return base


def region_report_as_of_sql(at: str) -> str:
    """Reference SQL (DuckDB) for the report over the rows valid at ``at``."""
    return REGION_ANALYTICS_REPORT_SQL.replace(REGION_ANALYTICS_BASE_SQL, region_base_as_of_sql(at))


def region_report_changes_sql(before: str, after: str) -> str:
    """Reference SQL (DuckDB) for the changes of the report between two moments."""
    def orders(at: str) -> str:
        return (f"SELECT coalesce(region_name, '-') AS r, coalesce(nation_name, '-') AS n, coalesce(o_orderkey, -1) AS k, "
                f"region_name, nation_name, sum(coalesce(o_totalprice, 0)) AS p FROM ({region_base_as_of_sql(at)}) GROUP BY ALL")

    return f"""
WITH o AS ({orders(before)}), a AS ({orders(after)}),
b AS (SELECT coalesce(o.region_name, a.region_name) AS region_name, coalesce(o.nation_name, a.nation_name) AS nation_name,
             o.p AS old, a.p AS new FROM o FULL JOIN a USING (r, n, k))
SELECT region_name, nation_name, count(*) FILTER (old IS NULL) AS orders_added,
       count(*) FILTER (new IS NULL) AS orders_removed, count(*) FILTER (old <> new) AS orders_revised,
       coalesce(sum(old), 0) AS revenue_before, coalesce(sum(new) FILTER (old IS NULL), 0) AS revenue_added,
       coalesce(sum(old) FILTER (new IS NULL), 0) AS revenue_removed,
       coalesce(sum(new - old) FILTER (old <> new), 0) AS revenue_revised, coalesce(sum(new), 0) AS revenue_after
FROM b GROUP BY ALL"""
