"""Health checks and rankings over the tracked raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.operators.dedup import all_keys_present

# Referential relations of the raw layer: child table and column, parent table and column.
RELATIONS = (
    ("raw_nations", "n_regionkey", "raw_regions", "r_regionkey"),
    ("raw_customers", "c_nationkey", "raw_nations", "n_nationkey"),
    ("raw_suppliers", "s_nationkey", "raw_nations", "n_nationkey"),
    ("raw_partsupps", "ps_partkey", "raw_parts", "p_partkey"),
    ("raw_partsupps", "ps_suppkey", "raw_suppliers", "s_suppkey"),
    ("raw_orders", "o_custkey", "raw_customers", "c_custkey"),
    ("raw_lineitems", "l_orderkey", "raw_orders", "o_orderkey"),
    ("raw_lineitems", "l_partkey", "raw_parts", "p_partkey"),
    ("raw_lineitems", "l_suppkey", "raw_suppliers", "s_suppkey"),
)

# Key columns of each tracked raw table.
RAW_KEYS = {
    "raw_regions": ("r_regionkey",),
    "raw_nations": ("n_nationkey",),
    "raw_customers": ("c_custkey",),
    "raw_suppliers": ("s_suppkey",),
    "raw_parts": ("p_partkey",),
    "raw_partsupps": ("ps_partkey", "ps_suppkey"),
    "raw_orders": ("o_orderkey",),
    "raw_lineitems": ("l_orderkey", "l_linenumber"),
}


def relation_name(child: str, col: str, parent: str, pcol: str) -> str:
    return f"{child}.{col}->{parent}.{pcol}"


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation: current child rows, NULL references, orphan rows and distinct orphan keys.

    Each table is read once as a child and once as a parent. Child rows are counted per reference before the join, so
    a reference that many rows share, NULL included, is one row there.
    """
    references = []
    for child in dict.fromkeys(relation[0] for relation in RELATIONS):
        refs = [F.struct(F.lit(relation_name(*r)).alias("relation"), F.lit(r[2]).alias("parent"), F.col(r[1]).cast("long").alias("ref"))
                for r in RELATIONS if r[0] == child]
        references.append(tables[child].where("current_flag").select(F.inline(F.array(*refs))))
    counted = reduce(DataFrame.unionByName, references).groupBy("relation", "parent", "ref").agg(F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionByName, [
        tables[parent].where(F.col("current_flag") & F.col(key).isNotNull()).select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("ref"))
        for parent, key in dict.fromkeys(relation[2:] for relation in RELATIONS)]).distinct().withColumn("found", F.lit(True))
    orphan = F.col("ref").isNotNull() & F.col("found").isNull()
    measured = counted.join(known, ["parent", "ref"], "left").groupBy("relation").agg(
        F.sum("n").alias("child_rows"),
        F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_refs"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    )
    names = counted.sparkSession.createDataFrame([(relation_name(*r),) for r in RELATIONS], "relation string")
    return names.join(measured, "relation", "left").na.fill(0)


def raw_key_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, current rows, NULL-key rows, distinct keys, multi-current keys, repeats.

    Equal rows are counted first, then rows per key, so each table is read once.
    """
    parts = []
    for name, keys in RAW_KEYS.items():
        table, present = tables[name], all_keys_present(keys)
        per_key = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(
            F.sum("_n").alias("_rows"),
            F.sum(F.when(F.col("current_flag"), F.col("_n")).otherwise(0)).alias("_current"),
            F.sum(F.col("_n") - 1).alias("_repeats"),
        )
        parts.append(per_key.agg(
            F.sum("_rows").alias("total_rows"),
            F.sum("_current").alias("current_rows"),
            F.sum(F.when(~present, F.col("_rows"))).alias("null_key_rows"),
            F.count(F.when(present, 1)).alias("distinct_keys"),
            F.count(F.when(present & (F.col("_current") > 1), 1)).alias("multi_current_keys"),
            F.sum("_repeats").alias("repeated_rows"),
        ).na.fill(0).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def top_suppliers_by_revenue(raw_lineitems: DataFrame, raw_suppliers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the greatest summed extended price over current line items."""
    totals = (
        raw_lineitems.where(F.col("current_flag") & F.col("l_suppkey").isNotNull())
        .groupBy("l_suppkey")
        .agg(F.sum("l_extendedprice").alias("total_extendedprice"), F.count(F.lit(1)).alias("line_count"))
    )
    ranking = [F.col("total_extendedprice").desc_nulls_last(), F.col("l_suppkey").asc()]
    top = totals.orderBy(*ranking).limit(k)
    suppliers = raw_suppliers.where("current_flag").select("s_suppkey", "s_name", "s_nationkey")
    named = (
        top.join(suppliers, top.l_suppkey == suppliers.s_suppkey, "left")
        .groupBy("l_suppkey", "total_extendedprice", "line_count")
        .agg(F.min(F.struct(F.col("s_name").isNull().alias("_no_name"), "s_name", "s_nationkey")).alias("_s"))
    )
    return named.select(
        F.row_number().over(Window.orderBy(*ranking)).cast(T.IntegerType()).alias("rank"),
        "l_suppkey",
        F.col("_s.s_name").alias("s_name"),
        F.col("_s.s_nationkey").alias("s_nationkey"),
        F.col("total_extendedprice").cast(T.DecimalType(22, 2)),
        F.col("line_count").cast(T.LongType()),
    )


# -- reference SQL (DuckDB) -------------------------------------------------------
ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{relation_name(c, col, p, pcol)}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE ch.{col} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE ch.{col} IS NOT NULL AND pa.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT ch.{col}) FILTER (WHERE ch.{col} IS NOT NULL AND pa.k IS NULL) AS BIGINT) AS orphan_keys
FROM (SELECT * FROM {c} WHERE current_flag) ch
LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {p} WHERE current_flag) pa ON ch.{col} = pa.k"""
    for c, col, p, pcol in RELATIONS
)


def _profile_sql(name: str, keys: tuple[str, ...]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    klist = ", ".join(keys)
    return f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE current_flag) AS BIGINT) AS current_rows,
       CAST(count(*) FILTER (WHERE NOT ({present})) AS BIGINT) AS null_key_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {klist} FROM {name} WHERE {present})) AS distinct_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {klist} FROM {name} WHERE {present} AND current_flag
          GROUP BY {klist} HAVING count(*) > 1)) AS multi_current_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows
FROM {name}"""


RAW_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n, k) for n, k in RAW_KEYS.items())

TOP_SUPPLIERS_BY_REVENUE_SQL = """
WITH t AS (
  SELECT l_suppkey, sum(l_extendedprice) AS total, count(*) AS line_count
  FROM raw_lineitems WHERE current_flag AND l_suppkey IS NOT NULL GROUP BY l_suppkey),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, l_suppkey) AS rank FROM t),
s AS (SELECT s_suppkey, arg_min(s_name, (s_name IS NULL, s_name, s_nationkey)) AS s_name,
             arg_min(s_nationkey, (s_name IS NULL, s_name, s_nationkey)) AS s_nationkey
      FROM raw_suppliers WHERE current_flag GROUP BY s_suppkey)
SELECT CAST(rank AS INTEGER) AS rank, l_suppkey, s.s_name, s.s_nationkey,
       CAST(total AS DECIMAL(22,2)) AS total_extendedprice, CAST(line_count AS BIGINT) AS line_count
FROM r LEFT JOIN s ON r.l_suppkey = s.s_suppkey WHERE rank <= 10
"""
