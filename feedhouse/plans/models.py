"""Dimension and fact models over the tracked raw tables.

Each model is a pure function from the raw tables to the rows it loads; the
jobs upsert or reload those rows into the model's table. Models read only the
current version of every raw row. Small dimensions (nations, regions) are
broadcast by Spark from their file sizes; every other join shuffles on its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.tracking import current_rows

CUSTOMER_COLUMNS = ("c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
                    "c_comment")
NATION_ATTRIBUTES = ("n_name", "n_regionkey", "n_comment")
PART_COLUMNS = ("p_partkey", "p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container", "p_retailprice",
                "p_comment")
SUPPLIER_COLUMNS = ("s_suppkey", "s_name", "s_address", "s_nationkey", "s_phone", "s_acctbal", "s_comment")
LINEITEM_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                    "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate",
                    "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment")
ORDER_COLUMNS = ("o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
                 "o_shippriority", "o_comment")

DIM_CUSTOMER_KEYS = ("c_custkey",)
DIM_LOCATION_KEYS = ("n_nationkey",)
DIM_PART_KEYS = ("p_partkey", "ps_suppkey")
DIM_SUPPLIER_KEYS = ("s_suppkey",)
FACT_LINEITEM_KEYS = ("l_orderkey", "l_linenumber")
ENRICHED_ORDER_KEYS = ("o_orderkey",)


def dim_customer(raw_customers: DataFrame, raw_nations: DataFrame) -> DataFrame:
    """Current customers with their nation's name, region key and comment."""
    c = current_rows(raw_customers)
    n = current_rows(raw_nations).select("n_nationkey", *NATION_ATTRIBUTES)
    return c.join(n, c.c_nationkey == n.n_nationkey, "inner").select(*CUSTOMER_COLUMNS, *NATION_ATTRIBUTES)


def dim_customer_history(history: DataFrame, raw_nations: DataFrame) -> DataFrame:
    """Every customer version with its nation attributes and validity interval."""
    n = current_rows(raw_nations).select("n_nationkey", *NATION_ATTRIBUTES)
    return history.join(n, history.c_nationkey == n.n_nationkey, "inner").select(
        *CUSTOMER_COLUMNS,
        *NATION_ATTRIBUTES,
        F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        F.col("current_flag").alias("is_current"),
    )


def dim_location(raw_nations: DataFrame, raw_regions: DataFrame) -> DataFrame:
    """Current nations with their region's name and comment."""
    n = current_rows(raw_nations).select("n_nationkey", "n_name", "n_regionkey", "n_comment")
    r = current_rows(raw_regions).select("r_regionkey", "r_name", "r_comment")
    return n.join(r, n.n_regionkey == r.r_regionkey, "inner").select(
        "n_nationkey", "n_name", "n_regionkey", "n_comment", "r_name", "r_comment"
    )


def dim_part(raw_parts: DataFrame, raw_partsupps: DataFrame, min_qty: int = 100) -> DataFrame:
    """Each current part paired with each current offer holding more than ``min_qty`` units."""
    p = current_rows(raw_parts).select(*PART_COLUMNS)
    ps = current_rows(raw_partsupps).where(F.col("ps_availqty") > F.lit(min_qty))
    return p.join(ps, p.p_partkey == ps.ps_partkey, "inner").select(
        *PART_COLUMNS, "ps_suppkey", "ps_availqty", "ps_supplycost", "ps_comment"
    )


def dim_supplier(raw_suppliers: DataFrame, nation_key: int = 5) -> DataFrame:
    """Current suppliers of one nation."""
    return current_rows(raw_suppliers).where(F.col("s_nationkey") == F.lit(nation_key)).select(*SUPPLIER_COLUMNS)


def fact_lineitem(raw_lineitems: DataFrame, date_from: dt.date | str = "1995-01-01",
                  date_to: dt.date | str = "1995-12-31") -> DataFrame:
    """Current line items shipped within ``[date_from, date_to]``."""
    ship = F.col("l_shipdate").cast(T.DateType())
    lo, hi = F.lit(str(date_from)).cast(T.DateType()), F.lit(str(date_to)).cast(T.DateType())
    return current_rows(raw_lineitems).where(ship.between(lo, hi)).select(*LINEITEM_COLUMNS)


# Declared schema of the enriched-orders fact: keys as NUMBER(38,0), money as
# NUMBER(12,2), and bounded text, each with its maximum length in characters.
ENRICHED_ORDERS_SCHEMA = (
    ("c_custkey", T.DecimalType(38, 0), None),
    ("c_name", T.StringType(), 100),
    ("c_address", T.StringType(), 200),
    ("c_nationkey", T.DecimalType(38, 0), None),
    ("c_phone", T.StringType(), 50),
    ("c_acctbal", T.DecimalType(12, 2), None),
    ("c_mktsegment", T.StringType(), 50),
    ("c_comment", T.StringType(), 500),
    ("o_orderkey", T.DecimalType(38, 0), None),
    ("o_orderstatus", T.StringType(), 1),
    ("o_totalprice", T.DecimalType(12, 2), None),
    ("o_orderdate", T.DateType(), None),
    ("o_orderpriority", T.StringType(), 50),
    ("o_clerk", T.StringType(), 50),
    ("o_shippriority", T.DecimalType(38, 0), None),
    ("o_comment", T.StringType(), 500),
    ("n_name", T.StringType(), 50),
    ("n_regionkey", T.DecimalType(38, 0), None),
    ("n_comment", T.StringType(), 255),
    ("region_name", T.StringType(), 50),
    ("region_comment", T.StringType(), 255),
)


def enriched_orders_struct() -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t, _ in ENRICHED_ORDERS_SCHEMA])


def fact_customer_orders_enriched(raw_orders: DataFrame, raw_customers: DataFrame, raw_nations: DataFrame,
                                  raw_regions: DataFrame) -> DataFrame:
    """One row per current order with its customer, nation and region, in the declared types."""
    o = current_rows(raw_orders).select("o_custkey", *ORDER_COLUMNS)
    c = current_rows(raw_customers).select(*CUSTOMER_COLUMNS)
    n = current_rows(raw_nations).select("n_nationkey", *NATION_ATTRIBUTES)
    r = current_rows(raw_regions).select(
        "r_regionkey", F.col("r_name").alias("region_name"), F.col("r_comment").alias("region_comment")
    )
    joined = (
        o.join(c, o.o_custkey == c.c_custkey, "inner")
        .join(n, c.c_nationkey == n.n_nationkey, "inner")
        .join(r, n.n_regionkey == r.r_regionkey, "inner")
    )
    return joined.select([F.col(name).cast(dtype).alias(name) for name, dtype, _ in ENRICHED_ORDERS_SCHEMA])


LENGTH_VIOLATION = "a value exceeds its declared length"


def _too_long(bounds: dict[str, int]):
    cond = F.lit(False)
    for name, bound in bounds.items():
        cond = cond | F.coalesce(F.char_length(F.col(name)) > F.lit(bound), F.lit(False))
    return cond


def enforce_lengths(df: DataFrame, bounds: dict[str, int]) -> DataFrame:
    """The rows unchanged, but any job computing them fails on a value longer than its declared bound.

    The check rides along with the write itself, so a violation aborts the write
    before it commits and the rows are computed only once.
    """
    first = next(iter(bounds))
    checked = F.when(_too_long(bounds), F.raise_error(F.lit(LENGTH_VIOLATION)).cast(df.schema[first].dataType))
    return df.withColumn(first, checked.otherwise(F.col(first)))


def fact_customer_total_orders(raw_customers: DataFrame, raw_orders: DataFrame,
                               date_from: dt.date | str = "1992-01-01",
                               date_to: dt.date | str = "1992-12-31") -> DataFrame:
    """Order count and summed order price per customer for orders dated within the range.

    Orders are summed per customer key before the join, so the join sees one
    row per customer key instead of one per order.
    """
    lo, hi = F.lit(str(date_from)).cast(T.DateType()), F.lit(str(date_to)).cast(T.DateType())
    o = current_rows(raw_orders).where(F.col("o_orderdate").cast(T.DateType()).between(lo, hi))
    per_key = o.groupBy("o_custkey").agg(
        F.count("o_orderkey").alias("_orders"),
        F.sum("o_totalprice").alias("_price"),
    )
    c = current_rows(raw_customers).select(*CUSTOMER_COLUMNS)
    joined = c.join(per_key, c.c_custkey == per_key.o_custkey, "inner")
    return joined.groupBy(*CUSTOMER_COLUMNS).agg(
        F.sum("_orders").cast(T.LongType()).alias("customer_total_orders"),
        F.sum("_price").cast(T.DecimalType(22, 2)).alias("customer_total_price"),
    )


def _current(t: str) -> str:
    return f"(SELECT * EXCLUDE (current_flag, start_date, end_date) FROM {t} WHERE current_flag)"


# Reference SQL (DuckDB) for each model's first load into an empty target.
DIM_CUSTOMER_SQL = f"""
SELECT c.*, n.n_name, n.n_regionkey, n.n_comment
FROM {_current('raw_customers')} c JOIN {_current('raw_nations')} n ON c.c_nationkey = n.n_nationkey
"""

DIM_LOCATION_SQL = f"""
SELECT n.n_nationkey, n.n_name, n.n_regionkey, n.n_comment, r.r_name, r.r_comment
FROM {_current('raw_nations')} n JOIN {_current('raw_regions')} r ON n.n_regionkey = r.r_regionkey
"""

DIM_PART_SQL = f"""
SELECT p.*, ps.ps_suppkey, ps.ps_availqty, ps.ps_supplycost, ps.ps_comment
FROM {_current('raw_parts')} p JOIN {_current('raw_partsupps')} ps ON p.p_partkey = ps.ps_partkey
WHERE ps.ps_availqty > 100
"""

DIM_SUPPLIER_SQL = f"SELECT * FROM {_current('raw_suppliers')} s WHERE s_nationkey = 5"

FACT_LINEITEM_SQL = f"""
SELECT * FROM {_current('raw_lineitems')} l
WHERE CAST(l_shipdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'
"""

FACT_CUSTOMER_ORDERS_ENRICHED_SQL = f"""
SELECT CAST(c.c_custkey AS DECIMAL(38,0)) AS c_custkey, c.c_name, c.c_address,
       CAST(c.c_nationkey AS DECIMAL(38,0)) AS c_nationkey, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_comment,
       CAST(o.o_orderkey AS DECIMAL(38,0)) AS o_orderkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate,
       o.o_orderpriority, o.o_clerk, CAST(o.o_shippriority AS DECIMAL(38,0)) AS o_shippriority, o.o_comment,
       n.n_name, CAST(n.n_regionkey AS DECIMAL(38,0)) AS n_regionkey, n.n_comment,
       r.r_name AS region_name, r.r_comment AS region_comment
FROM {_current('raw_orders')} o
JOIN {_current('raw_customers')} c ON o.o_custkey = c.c_custkey
JOIN {_current('raw_nations')} n ON c.c_nationkey = n.n_nationkey
JOIN {_current('raw_regions')} r ON n.n_regionkey = r.r_regionkey
"""


def fact_customer_total_orders_sql(date_from: str = "1992-01-01", date_to: str = "1992-12-31") -> str:
    """Reference SQL (DuckDB) for the per-customer order totals over a date range."""
    return f"""
SELECT c.c_custkey, c.c_name, c.c_address, c.c_nationkey, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_comment,
       CAST(count(o.o_orderkey) AS BIGINT) AS customer_total_orders,
       CAST(sum(o.o_totalprice) AS DECIMAL(22,2)) AS customer_total_price
FROM {_current('raw_customers')} c
JOIN {_current('raw_orders')} o ON o.o_custkey = c.c_custkey
WHERE CAST(o.o_orderdate AS DATE) BETWEEN DATE '{date_from}' AND DATE '{date_to}'
GROUP BY ALL
"""


FACT_CUSTOMER_TOTAL_ORDERS_SQL = fact_customer_total_orders_sql()
