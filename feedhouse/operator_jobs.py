"""One job per building block: each runs a single operator over the input tables.

These jobs show, and let a team check, each operator on its own: reading a
table, one CSV dialect setting, a filter, a join, an aggregate, a merge step or
a column function. Each takes a session and the folder holding the input
tables, like the jobs in :mod:`feedhouse.jobs`, and reads those tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse import jobs
from feedhouse.functions.compare import differs
from feedhouse.functions.tracking import current_rows, stamp_new, ts_literal, with_missing_tracking
from feedhouse.functions.types import parse_type
from feedhouse.operators.dedup import one_row_per_key
from feedhouse.plans import batches
from feedhouse.plans.models import CUSTOMER_COLUMNS
from feedhouse.sources.feeds import load_feeds, normalised_headers
from feedhouse.sources.landed import FILE_COLUMNS, decoded, feed_files, parse_feed
from feedhouse.sources.tables import read_table


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return current_rows(read_table(spark, root, name))


# -- scans and sources ------------------------------------------------------------
def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Read a tracked raw table by name through a warehouse (the customers)."""
    return jobs.new_warehouse(spark, root, "scan").read("raw_customers")


def _accepted(spark: SparkSession, root: str, feed_id: int) -> DataFrame:
    feed, landed = jobs._feed(spark, root, feed_id)
    return parse_feed(landed, feed).accepted


def csv_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Semicolon-delimited, unquoted, headerless files (the nations feed) as typed rows."""
    return _accepted(spark, root, 7)


def csv_quoted(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-delimited files whose fields may be enclosed in double quotes (the part-supplier feed)."""
    return _accepted(spark, root, 6)


def csv_skip_header(spark: SparkSession, root: str) -> DataFrame:
    """Comma-delimited files with one header line skipped per file (the regions feed)."""
    return _accepted(spark, root, 8)


def csv_gzip(spark: SparkSession, root: str) -> DataFrame:
    """Gzip-compressed comma-delimited files (the line-item feed)."""
    return _accepted(spark, root, 3)


def csv_null_if(spark: SparkSession, root: str) -> DataFrame:
    """Accepted order-file rows holding an empty field, which reads as NULL."""
    feed, landed = jobs._feed(spark, root, 2)
    rows = parse_feed(landed, feed).accepted
    any_null = F.lit(False)
    for c in feed.columns:
        any_null = any_null | F.col(c.name).isNull()
    return rows.where(any_null)


def list_stage_files(spark: SparkSession, root: str) -> DataFrame:
    """Each active feed's files on its stage: paths under ``@<stage>/<source_path>``."""
    headers, columns, landed = jobs._control(spark, root)
    listing = landed.select("file_id", "stage_name", "path", "length")
    parts = [feed_files(listing, f).select(F.lit(f.feed_id).cast(T.LongType()).alias("feed_id"), "file_id", "path",
                                           "length")
             for f in load_feeds(headers, columns) if f.active]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def copy_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """The customer feed's rejected records, kept with path, line text and reason."""
    feed, landed = jobs._feed(spark, root, 1)
    return parse_feed(landed, feed).rejected


def scan_positional(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the orders-by-date feed bound by position, with no field-count check.

    A value that does not fit its type reads as NULL; ``record`` keeps the raw text, and ``reason`` and
    ``column_name`` say what is wrong. A file that cannot be read has one row with the reason ``file``.
    """
    feed, landed = jobs._feed(spark, root, 16)
    unread = decoded(feed_files(landed, feed)).where("file_rejected").select(*FILE_COLUMNS, F.lit("file").alias("reason"))
    return parse_feed(landed, feed, check_count=False).checked.drop("_ok").unionByName(unread, allowMissingColumns=True)


# -- sinks and schema ----------------------------------------------------------------
def table_from_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The typed schema each feed's active mapping declares, one row per column.

    As in a load, one unusable row (no position, name or known type, or a shared position) voids its feed's mapping.
    """
    headers, columns, _ = jobs._control(spark, root)
    active = columns.where(F.coalesce("is_active", F.lit(False)))
    types = active.select("column_type").distinct().withColumn("data_type", _spark_type("column_type"))
    feed = Window.partitionBy("feed_id")
    usable = F.col("column_order").isNotNull() & F.col("column_name").isNotNull() & F.col("data_type").isNotNull()
    typed = active.join(types, "column_type", "left").withColumns({
        "position": F.row_number().over(feed.orderBy("column_order")),
        "_shared": F.count("*").over(Window.partitionBy("feed_id", "column_order")) > 1,
    }).withColumn("_void", F.max(~usable | F.col("_shared")).over(feed))
    mapped = typed.where(~F.col("_void")).withColumnRenamed("feed_id", "_feed_id")
    return headers.select("feed_id").join(mapped, F.col("feed_id").eqNullSafe(F.col("_feed_id"))).select(
        F.col("feed_id").cast(T.LongType()), "position",
        F.lower(F.trim("column_name", F.lit(" \t\n\r\f\v"))).alias("column_name"), "data_type")


@F.udf(T.StringType())
def _spark_type(text: str | None) -> str | None:
    """The Spark type that a mapping's type text names, or NULL when it names none."""
    try:
        return None if text is None else parse_type(text).spark_type.simpleString()
    except ValueError:
        return None


def add_tracking_columns(spark: SparkSession, root: str) -> DataFrame:
    """Change-batch rows with the tracking columns added: flag TRUE, both dates NULL."""
    return with_missing_tracking(read_table(spark, root, "customer_batches"))


# -- projections, filters, joins, aggregates ---------------------------------------------
def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Current customers projected and renamed through chained selections."""
    c = _current(spark, root, "raw_customers").select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
    named = c.select(F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"),
                     F.col("c_nationkey").alias("nation_key"), "c_mktsegment")
    return named.select("*", F.col("c_mktsegment").alias("segment")).drop("c_mktsegment")


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Current supplier offers holding more than 100 units."""
    return _current(spark, root, "raw_partsupps").where(F.col("ps_availqty") > 100)


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Current orders dated in 1995, both ends inclusive."""
    d = F.col("o_orderdate").cast(T.DateType())
    return _current(spark, root, "raw_orders").where(d.between(F.lit("1995-01-01").cast("date"),
                                                               F.lit("1995-12-31").cast("date")))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the latest change batch whose current row differs from it, NULL compared as a value."""
    raw, changes = read_table(spark, root, "raw_customers"), read_table(spark, root, "customer_batches")
    source = batches.batch_source(changes, batches.latest_batch(changes))
    cur = current_rows(raw).select([F.col(c).alias(f"t_{c}") for c in CUSTOMER_COLUMNS])
    j = source.join(cur, source.c_custkey == cur.t_c_custkey, "inner")
    diff = differs([F.col(c) for c in CUSTOMER_COLUMNS[1:]], [F.col(f"t_{c}") for c in CUSTOMER_COLUMNS[1:]])
    return j.where(diff).select("c_custkey").distinct()


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Current customers paired with their current nation."""
    c = _current(spark, root, "raw_customers").select("c_custkey", "c_name", "c_nationkey")
    n = _current(spark, root, "raw_nations").select("n_nationkey", "n_name")
    return c.join(n, c.c_nationkey == n.n_nationkey, "inner").select("c_custkey", "c_name", "n_name")


def join_chain(spark: SparkSession, root: str) -> DataFrame:
    """Current orders through customer, nation and region."""
    o = _current(spark, root, "raw_orders").select("o_orderkey", "o_custkey")
    c = _current(spark, root, "raw_customers").select("c_custkey", "c_nationkey")
    n = _current(spark, root, "raw_nations").select("n_nationkey", "n_name", "n_regionkey")
    r = _current(spark, root, "raw_regions").select("r_regionkey", "r_name")
    return (o.join(c, o.o_custkey == c.c_custkey).join(n, c.c_nationkey == n.n_nationkey)
            .join(r, n.n_regionkey == r.r_regionkey).select("o_orderkey", "c_custkey", "n_name", "r_name"))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer with its count of current 1995 orders, zero when it has none."""
    c = _current(spark, root, "raw_customers").select("c_custkey", "c_name")
    o = filter_date_range(spark, root).groupBy("o_custkey").agg(F.count("o_orderkey").alias("orders_1995"))
    j = c.join(o, c.c_custkey == o.o_custkey, "left")
    return j.select("c_custkey", "c_name", F.coalesce("orders_1995", F.lit(0)).cast(T.LongType()).alias("orders_1995"))


def join_merge_match(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the latest batch and the current customers, classed matched, source only or target only."""
    changes = read_table(spark, root, "customer_batches")
    s = batches.batch_source(changes, batches.latest_batch(changes)).select(
        F.col("c_custkey").alias("s_key"), F.lit(True).alias("in_source"))
    t = _current(spark, root, "raw_customers").select(F.col("c_custkey").alias("t_key")).distinct().withColumn(
        "in_target", F.lit(True))
    j = s.join(t, s.s_key == t.t_key, "full_outer")
    side = (F.when(F.col("in_source") & F.col("in_target"), "matched")
            .when(F.col("in_source"), "source_only").otherwise("target_only"))
    return j.select(F.coalesce("s_key", "t_key").alias("c_custkey"), side.alias("side"))


def agg_count_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per order status and priority: orders with a key, and summed total price."""
    return _current(spark, root, "raw_orders").groupBy("o_orderstatus", "o_orderpriority").agg(
        F.count("o_orderkey").alias("orders"), F.sum("o_totalprice").alias("total_price"))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per order priority: distinct customers and distinct orders beside the summed price."""
    return _current(spark, root, "raw_orders").groupBy("o_orderpriority").agg(
        F.countDistinct("o_custkey").alias("customers"), F.countDistinct("o_orderkey").alias("orders"),
        F.sum("o_totalprice").alias("total_price"))


def agg_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per active feed: files, records read and records accepted, summed over its files."""
    counts = jobs.landed_file_counts(spark, root)
    return counts.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"), F.sum("accepted").alias("accepted"))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One change row per customer key over all batches: the latest extraction wins."""
    return one_row_per_key(read_table(spark, root, "customer_batches"), ["c_custkey"], batches.batch_order())


def sort_limit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k current orders with the highest total price, ties by order key."""
    return _current(spark, root, "raw_orders").orderBy(
        F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc_nulls_last()).limit(k)


# -- functions ----------------------------------------------------------------------
def stamp_load_time(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch's rows stamped as current versions loaded at the batch's time."""
    changes = read_table(spark, root, "customer_batches")
    b = batches.latest_batch(changes)
    rows = changes.where(F.col("batch_id") == b).select(*CUSTOMER_COLUMNS)
    return stamp_new(rows, ts_literal(batches.batch_as_of(changes, b)))


def scalar_cast_concat(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: a text label from its id and name, and the next free mapping position."""
    headers = read_table(spark, root, "feed_headers")
    cols = read_table(spark, root, "feed_columns").groupBy("feed_id").agg(F.max("column_order").alias("_top"))
    j = headers.join(cols, "feed_id", "left")
    return j.select("feed_id", F.concat(F.col("feed_id").cast("string"), F.lit("_"), F.col("feed_name")).alias("label"),
                    (F.coalesce(F.col("_top"), F.lit(0)) + 1).alias("next_position"))


def normalize_feed_config(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's load mode and key list as they are run: upper-cased mode, trimmed lower-case keys."""
    return normalised_headers(read_table(spark, root, "feed_headers")).select(
        "feed_id", "load_mode", "key_list", "runs")


# -- reference SQL (DuckDB) ------------------------------------------------------------
def _cur(t: str) -> str:
    return f"(SELECT * EXCLUDE (current_flag, start_date, end_date) FROM {t} WHERE current_flag)"


SCAN_TABLE_SQL = "SELECT * FROM raw_customers"
LIST_STAGE_FILES_SQL = """
SELECT CAST(h.feed_id AS BIGINT) AS feed_id, f.file_id, f.path, f.length
FROM feed_headers h JOIN landed_files f ON starts_with(f.path, '@' || h.stage_name || '/' || h.source_path)
WHERE h.is_active
"""
ADD_TRACKING_COLUMNS_SQL = ("SELECT *, true AS current_flag, CAST(NULL AS TIMESTAMP) AS start_date, "
                            "CAST(NULL AS TIMESTAMP) AS end_date FROM customer_batches")
PROJECT_ALIAS_SQL = (f"SELECT c_custkey AS customer_key, c_name AS customer_name, c_nationkey AS nation_key, "
                     f"c_mktsegment AS segment FROM {_cur('raw_customers')}")
FILTER_COMPARE_SQL = f"SELECT * FROM {_cur('raw_partsupps')} WHERE ps_availqty > 100"
FILTER_DATE_RANGE_SQL = (f"SELECT * FROM {_cur('raw_orders')} "
                         f"WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'")
JOIN_INNER_SQL = (f"SELECT c.c_custkey, c.c_name, n.n_name FROM {_cur('raw_customers')} c "
                  f"JOIN {_cur('raw_nations')} n ON c.c_nationkey = n.n_nationkey")
JOIN_CHAIN_SQL = f"""
SELECT o.o_orderkey, c.c_custkey, n.n_name, r.r_name FROM {_cur('raw_orders')} o
JOIN {_cur('raw_customers')} c ON o.o_custkey = c.c_custkey
JOIN {_cur('raw_nations')} n ON c.c_nationkey = n.n_nationkey
JOIN {_cur('raw_regions')} r ON n.n_regionkey = r.r_regionkey
"""
JOIN_LEFT_SQL = f"""
SELECT c.c_custkey, c.c_name, CAST(coalesce(o.n, 0) AS BIGINT) AS orders_1995
FROM {_cur('raw_customers')} c
LEFT JOIN (SELECT o_custkey, count(o_orderkey) AS n FROM ({FILTER_DATE_RANGE_SQL}) GROUP BY o_custkey) o
  ON c.c_custkey = o.o_custkey
"""
AGG_COUNT_SUM_SQL = (f"SELECT o_orderstatus, o_orderpriority, CAST(count(o_orderkey) AS BIGINT) AS orders, "
                     f"CAST(sum(o_totalprice) AS DECIMAL(22,2)) AS total_price FROM {_cur('raw_orders')} "
                     f"GROUP BY ALL")
AGG_COUNT_DISTINCT_SQL = (f"SELECT o_orderpriority, CAST(count(DISTINCT o_custkey) AS BIGINT) AS customers, "
                          f"CAST(count(DISTINCT o_orderkey) AS BIGINT) AS orders, "
                          f"CAST(sum(o_totalprice) AS DECIMAL(22,2)) AS total_price FROM {_cur('raw_orders')} "
                          f"GROUP BY ALL")
SORT_LIMIT_SQL = (f"SELECT * FROM {_cur('raw_orders')} "
                  f"ORDER BY o_totalprice DESC NULLS LAST, o_orderkey ASC NULLS LAST LIMIT 10")
SCALAR_CAST_CONCAT_SQL = """
SELECT h.feed_id, CAST(h.feed_id AS VARCHAR) || '_' || h.feed_name AS label, coalesce(c.top, 0) + 1 AS next_position
FROM feed_headers h LEFT JOIN (SELECT feed_id, max(column_order) AS top FROM feed_columns GROUP BY feed_id) c
  ON h.feed_id = c.feed_id
"""
