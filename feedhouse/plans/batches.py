"""Customer change batches merged into the tracked customer table.

A change batch carries customer rows extracted together. Before merging, a
batch keeps one row per customer key: the latest ``extracted_at`` wins, ties go
to the smallest remaining values in column order (NULLs first), and rows with a
NULL key all stay. A batch's ``as_of`` is its latest ``extracted_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.tracking import TRACKING_COLUMNS, current_rows, rows_valid_at, ts_literal, valid_at
from feedhouse.operators.dedup import one_row_per_key, survivor_order
from feedhouse.operators.history import change_summary, replay_type2
from feedhouse.operators.merge import merge_scd2, merge_tracked, upsert
from feedhouse.plans.models import CUSTOMER_COLUMNS
from feedhouse.sinks.warehouse import Warehouse

CUSTOMER_KEYS = ("c_custkey",)
CUSTOMER_VALUES = CUSTOMER_COLUMNS[1:]


def batch_order():
    """Survivor order within a batch: latest extraction, then smallest values, NULLs first."""
    return survivor_order(["extracted_at"], CUSTOMER_VALUES)


def latest_batch(batches: DataFrame) -> int:
    return batches.agg(F.max("batch_id")).first()[0]


def batch_as_of(batches: DataFrame, batch_id: int) -> dt.datetime:
    return batches.where(F.col("batch_id") == batch_id).agg(F.max("extracted_at")).first()[0]


def batch_source(batches: DataFrame, batch_id: int) -> DataFrame:
    """One batch reduced to one row per customer key, without the batch columns."""
    rows = batches.where(F.col("batch_id") == batch_id)
    return one_row_per_key(rows, CUSTOMER_KEYS, batch_order()).select(*CUSTOMER_COLUMNS)


def merge_batch(raw_customers: DataFrame, batches: DataFrame, mode: str, batch_id: int | None = None,
                as_of: dt.datetime | str | None = None) -> DataFrame:
    """The tracked customer table after merging one batch in a load mode.

    ``mode`` is UPSERT (Type 1 over current rows, tracking columns dropped),
    FULL, INCREMENTAL, BULK, APPEND (every batch row, repeats included) or TYPE2.
    """
    batch_id = latest_batch(batches) if batch_id is None else batch_id
    as_of = batch_as_of(batches, batch_id) if as_of is None else as_of
    mode = mode.upper()
    if mode == "UPSERT":
        return upsert(current_rows(raw_customers), batch_source(batches, batch_id), CUSTOMER_KEYS)
    if mode == "APPEND":
        rows = batches.where(F.col("batch_id") == batch_id).select(*CUSTOMER_COLUMNS)
        return merge_tracked(raw_customers, rows, CUSTOMER_KEYS, "APPEND", ts_literal(as_of))
    source = batch_source(batches, batch_id)
    if mode == "TYPE2":
        return merge_scd2(raw_customers, source, CUSTOMER_KEYS, ts_literal(as_of))
    return merge_tracked(raw_customers, source, CUSTOMER_KEYS, mode, ts_literal(as_of))


def replay_batches(raw_customers: DataFrame, batches: DataFrame) -> DataFrame:
    """Full customer history after every batch, in batch order, through the Type 2 merge."""
    return replay_type2(raw_customers, batches, CUSTOMER_KEYS, "batch_id", "extracted_at", batch_order())


def replay_into(wh: Warehouse, name: str, batches: DataFrame) -> DataFrame:
    """Bring a lasting history forward through ``batches``, which may have columns that it lacks.

    Such a column joins the table first, NULL in every version so far; that alone opens no version. From then on it is
    compared like the others, so a delivered value changes a current version that holds NULL.
    """
    held, given = wh.read(name), [f for f in batches.schema.fields if f.name not in ("batch_id", "extracted_at")]
    held = held.withColumns({f.name: F.lit(None).cast(f.dataType) for f in given if f.name not in held.columns})
    order = survivor_order(["extracted_at"], [f.name for f in given if f.name not in CUSTOMER_KEYS])
    wh.publish(name, replay_type2(held, batches, CUSTOMER_KEYS, "batch_id", "extracted_at", order))
    return wh.read(name)


def batch_change_summary(raw_customers: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: rows arrived, kept, NULL keys, new keys, changed, unchanged and late."""
    return change_summary(raw_customers, batches, CUSTOMER_KEYS, "batch_id", "extracted_at", batch_order())


def customer_snapshot_as_of(raw_customers: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The version of each customer row valid at ``at``."""
    return rows_valid_at(raw_customers, at).select(*CUSTOMER_COLUMNS)


def orders_with_customer_as_loaded(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each current order with the customer version valid when the order was loaded.

    An equi-join on the customer key with the validity interval as an extra
    condition; an order loaded at an unknown time takes the current versions.
    """
    o = raw_orders.where(F.col("current_flag")).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", F.col("start_date").alias("order_loaded_at")
    )
    c = raw_customers.select(
        "c_custkey", "c_name", "c_nationkey", "c_mktsegment", "c_acctbal",
        *[F.col(t).alias(f"_c_{t}") for t in TRACKING_COLUMNS],
    )
    loaded = o["order_loaded_at"]
    as_loaded = F.when(loaded.isNull(), F.coalesce(c["_c_current_flag"], F.lit(False))).otherwise(
        valid_at(loaded, prefix="_c_")
    )
    j = o.join(c, (o.o_custkey == c.c_custkey) & as_loaded, "left")
    return j.select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "order_loaded_at",
        "c_name", "c_nationkey", "c_mktsegment", "c_acctbal", F.col("_c_start_date").alias("customer_valid_from"),
    )


# -- reference SQL (DuckDB) -------------------------------------------------------
_VALS = ", ".join(CUSTOMER_VALUES)
_COLS = ", ".join(CUSTOMER_COLUMNS)
_ORDER = ", ".join(f"{v} ASC NULLS FIRST" for v in CUSTOMER_VALUES)
_DIFF = " OR ".join(f"t.{v} IS DISTINCT FROM s.{v}" for v in CUSTOMER_VALUES)

_BATCH_CTE = f"""
WITH b AS (SELECT * FROM customer_batches WHERE batch_id = (SELECT max(batch_id) FROM customer_batches)),
bt AS (SELECT max(extracted_at) AS t FROM b),
src AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY extracted_at DESC, {_ORDER}) AS rn
    FROM b WHERE c_custkey IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT {_COLS} FROM b WHERE c_custkey IS NULL)
"""

MERGE_UPSERT_BATCH_SQL = _BATCH_CTE + f"""
SELECT t.c_custkey, {", ".join(f"CASE WHEN s.c_custkey IS NOT NULL THEN s.{v} ELSE t.{v} END AS {v}"
                               for v in CUSTOMER_VALUES)}
FROM (SELECT * FROM raw_customers WHERE current_flag) t LEFT JOIN src s ON t.c_custkey = s.c_custkey
UNION ALL
SELECT s.* FROM src s
WHERE s.c_custkey IS NULL OR s.c_custkey NOT IN (SELECT c_custkey FROM raw_customers WHERE current_flag
                                                 AND c_custkey IS NOT NULL)
"""


def _tracked_merge_sql(overwrite: str, close: str, insert_when: str) -> str:
    vals = ", ".join(f"CASE WHEN {overwrite} THEN s.{v} ELSE t.{v} END AS {v}" for v in CUSTOMER_VALUES)
    return _BATCH_CTE + f"""
SELECT t.c_custkey, {vals},
       CASE WHEN {close} THEN false ELSE t.current_flag END AS current_flag, t.start_date,
       CASE WHEN {close} THEN bt.t ELSE t.end_date END AS end_date
FROM raw_customers t LEFT JOIN src s ON t.c_custkey = s.c_custkey, bt
UNION ALL
SELECT s.*, true, bt.t, CAST(NULL AS TIMESTAMP) FROM src s, bt WHERE {insert_when}
"""


_NO_TARGET_ROW = ("s.c_custkey IS NULL OR NOT EXISTS "
                  "(SELECT 1 FROM raw_customers t WHERE t.c_custkey = s.c_custkey)")
_HIT = "s.c_custkey IS NOT NULL"
MERGE_FULL_BATCH_SQL = _tracked_merge_sql(f"{_HIT} AND ({_DIFF})", f"{_HIT} AND ({_DIFF})", _NO_TARGET_ROW)
MERGE_INCREMENTAL_BATCH_SQL = _tracked_merge_sql(
    f"{_HIT} AND t.current_flag AND ({_DIFF})", f"{_HIT} AND t.current_flag AND ({_DIFF})", _NO_TARGET_ROW
)
MERGE_BULK_BATCH_SQL = _tracked_merge_sql("false", f"{_HIT} AND t.current_flag", _NO_TARGET_ROW)
MERGE_SCD2_SQL = _tracked_merge_sql(
    "false",
    f"{_HIT} AND t.current_flag AND ({_DIFF})",
    "s.c_custkey IS NULL"
    " OR NOT EXISTS (SELECT 1 FROM raw_customers t WHERE t.c_custkey = s.c_custkey AND t.current_flag)"
    f" OR EXISTS (SELECT 1 FROM raw_customers t WHERE t.c_custkey = s.c_custkey AND t.current_flag AND ({_DIFF}))",
)
MERGE_APPEND_BATCH_SQL = f"""
WITH b AS (SELECT * FROM customer_batches WHERE batch_id = (SELECT max(batch_id) FROM customer_batches)),
bt AS (SELECT max(extracted_at) AS t FROM b)
SELECT * FROM raw_customers
UNION ALL
SELECT {_COLS}, true, bt.t, CAST(NULL AS TIMESTAMP) FROM b, bt
"""


def customer_snapshot_as_of_sql(at: str) -> str:
    """Reference SQL (DuckDB) for the customer rows valid at ``at``."""
    return f"""
SELECT {_COLS} FROM raw_customers
WHERE (start_date IS NULL OR start_date <= TIMESTAMP '{at}') AND (end_date IS NULL OR end_date > TIMESTAMP '{at}')
  AND NOT (current_flag = false AND end_date IS NULL)
"""


ORDERS_WITH_CUSTOMER_AS_LOADED_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, o.start_date AS order_loaded_at,
       c.c_name, c.c_nationkey, c.c_mktsegment, c.c_acctbal, c.start_date AS customer_valid_from
FROM (SELECT * FROM raw_orders WHERE current_flag) o
LEFT JOIN raw_customers c ON o.o_custkey = c.c_custkey AND (
  CASE WHEN o.start_date IS NULL THEN coalesce(c.current_flag, false)
       ELSE (c.start_date IS NULL OR c.start_date <= o.start_date)
            AND (c.end_date IS NULL OR c.end_date > o.start_date)
            AND NOT (c.current_flag = false AND c.end_date IS NULL) END)
"""
