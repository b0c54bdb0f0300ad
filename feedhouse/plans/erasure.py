"""Erasing customers for good: from tables, from the files that would bring them back, and from what was published.

Customers disappear from the tracked table and the change batches, their orders stay without a customer, and landed
files are written anew without their records. Raw tables are published last, so a run that stops half-way can be
repeated: the customers to erase are still found there.

Older snapshots and staged files still hold the customers until the storage's retention rule drops them.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.types import NUMBER_FORM
from feedhouse.runtime import shared_scratch
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed
from feedhouse.sources.landed import PLAIN_RECORD, quoted_record, raw_fields, unpacked

CUSTOMER, ORDERER = "c_custkey", "o_custkey"
#: The files that the last run changed, with their new content.
CLEANED_FILES = "cleaned_files"
#: Tables that are handled by name; every other published table is searched for customers.
SOURCES = ("raw_customers", "customer_batches", "raw_orders", "landed_files", CLEANED_FILES)
#: Keeps every byte of a file as one character, whatever its encoding.
BYTES = "ISO-8859-1"
REPORT = "place string, file_id bigint, removed bigint, unlinked bigint, remaining bigint"


@F.pandas_udf(T.BinaryType())
def gzipped(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else gzip.compress(b, mtime=0))


def closed_customers(customers: DataFrame) -> DataFrame:
    """Keys of customers who have closed rows only, as ``customer``."""
    return (customers.where(F.col(CUSTOMER).isNotNull()).groupBy(F.col(CUSTOMER).alias("customer"))
            .agg(F.bool_or("current_flag").alias("current")).where("NOT current").select("customer"))


def marked(rows: DataFrame, key: Column, erased: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``, which tells whether ``key`` is an erased customer.

    Rows without a key are spread by their other values, so that they do not meet in one task.
    """
    nobody = F.concat(F.lit("none "), F.xxhash64(*rows.columns).cast("string"))
    known = erased.select(F.col("customer").cast("decimal(38,0)").cast("string").alias("_key"), F.lit(True).alias(flag))
    return (rows.withColumn("_key", F.coalesce(key.cast("decimal(38,0)").cast("string"), nobody)).join(known, "_key", "left")
            .drop("_key").withColumn(flag, F.coalesce(flag, F.lit(False))))


def position(feed: Feed, column: str) -> int | None:
    return next((i for i, c in enumerate(feed.columns) if c.name == column), None)


class CustomerFiles:
    """Where the records of landed files name a customer.

    A file is read as the feed that picks it up maps it, active or not; of several feeds, the one with the smallest id.
    """

    def __init__(self, feeds: Sequence[Feed]):
        self.mapped = sorted((f for f in feeds if f.columns and f.readable and f.prefix is not None), key=lambda f: f.feed_id)
        self.naming = [f for f in self.mapped if position(f, CUSTOMER) is not None or position(f, ORDERER) is not None]

    def taken(self, rows: DataFrame) -> DataFrame:
        """Rows with ``_feed``, the feed that reads their ``path``, or NULL where it names no customer."""
        feed = F.coalesce(*[F.when(F.col("path").startswith(f.prefix), F.lit(f.feed_id)) for f in self.mapped], F.lit(None))
        return rows.withColumn("_feed", F.when(feed.isin([f.feed_id for f in self.naming]), feed))

    def by_feed(self, value: Callable[[Feed], Column]) -> Column:
        return F.coalesce(*[F.when(F.col("_feed") == f.feed_id, value(f)) for f in self.naming], F.lit(None))

    def key(self, record: Column, column: str) -> Column:
        """The number that the record holds in ``column``."""
        def value(feed: Feed) -> Column:
            at = position(feed, column)
            text = F.get(raw_fields(record, feed.dialect), F.lit(at)) if at is not None else F.lit(None).cast("string")
            text = F.regexp_replace(text, '^"([^"]*)"\\z', "$1") if feed.dialect.quoted else text
            return F.when(text.rlike(NUMBER_FORM), text.try_cast("decimal(38,0)"))

        return self.by_feed(value)

    def unlinked(self, record: Column) -> Column:
        """The record with an empty field in place of the customer who ordered."""
        def value(feed: Feed) -> Column:
            at = position(feed, ORDERER)
            emptied = F.transform(raw_fields(record, feed.dialect), lambda x, i: F.when(i == F.lit(at), "").otherwise(x))
            return record if at is None else F.array_join(emptied, feed.dialect.delimiter)

        return self.by_feed(value)

    def marked(self, rows: DataFrame, record: str, erased: DataFrame) -> DataFrame:
        """Rows with ``_removed`` and ``_unlinked``, and without the customer in the record of an order."""
        rows = marked(rows, self.key(F.col(record), CUSTOMER), erased, "_removed")
        rows = marked(rows, self.key(F.col(record), ORDERER), erased, "_unlinked")
        return rows.withColumns({"_unlinked": F.col("_unlinked") & ~F.col("_removed"),
                                 record: F.when(F.col("_unlinked"), self.unlinked(F.col(record))).otherwise(F.col(record))})

    def records(self, files: DataFrame) -> DataFrame:
        """Every record of readable files after the header: its place, text and line end. The header has ``_header``."""
        text = F.decode("_bytes", BYTES)
        pieces = self.by_feed(lambda f: F.regexp_extract_all(
            text, F.lit(quoted_record(f.dialect.delimiter) if f.dialect.quoted else PLAIN_RECORD), F.lit(0)))
        split = unpacked(files).select("file_id", "path", "_feed", F.posexplode(pieces).alias("_pos", "_piece"))
        ends = F.col("_piece").endswith("\n")
        return split.select(
            "file_id", "path", "_pos", (F.col("_pos") < self.by_feed(lambda f: F.lit(f.dialect.skip_header))).alias("_header"),
            F.when(ends, F.expr("left(_piece, length(_piece) - 1)")).otherwise(F.col("_piece")).alias("_record"),
            F.when(ends, "\n").otherwise("").alias("_end"),
            F.when(F.col("_pos") >= self.by_feed(lambda f: F.lit(f.dialect.skip_header)), F.col("_feed")).alias("_feed"))

    def cleaned(self, landed: DataFrame, erased: DataFrame) -> DataFrame:
        """The files that name an erased customer, rewritten: ``file_id``, ``path``, ``content`` and counts of records.

        Only the keys of all files are compared at first; the texts of those that change are then put together again.
        """
        files = self.taken(landed).where(F.col("_feed").isNotNull())
        named = self.marked(self.records(files), "_record", erased).where(F.col("_removed") | F.col("_unlinked"))
        changing = files.join(named.select("file_id").distinct(), "file_id", "left_semi")
        parts = self.marked(self.records(changing), "_record", erased)
        kept = F.when(~F.col("_removed"), F.struct("_pos", F.concat("_record", "_end").alias("text")))
        whole = F.array_join(F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["text"]), "")
        content = F.encode("text", BYTES)
        return parts.groupBy("file_id", "path").agg(
            whole.alias("text"), F.count_if("_removed").alias("removed"), F.count_if("_unlinked").alias("unlinked"),
            F.count_if(~F.col("_removed") & ~F.col("_header")).alias("remaining"),
        ).withColumn("_zipped", gzipped(F.when(F.lower("path").endswith(".gz"), content))).select(
            "file_id", "path", F.coalesce("_zipped", content).alias("content"), "removed", "unlinked", "remaining")


def without(rows: DataFrame, erased: DataFrame, seen: Observation) -> DataFrame:
    """Rows of a table without the erased customers: customers' rows go, and an order's ``o_custkey`` becomes NULL."""
    column = CUSTOMER if CUSTOMER in rows.columns else ORDERER
    found = marked(rows, F.col(column), erased, "_erased").observe(seen, F.count_if("_erased").alias("n"))
    if column == CUSTOMER:
        return found.where("NOT _erased").select(*rows.columns)
    return found.withColumn(ORDERER, F.when(~F.col("_erased"), F.col(ORDERER))).select(*rows.columns)


def clean_published(wh: Warehouse, files: CustomerFiles, erased: DataFrame) -> None:
    """Erase customers from every other table: by their key columns, and from the raw text of quarantined records."""
    for name in wh.tables():
        rows = wh.read(name)
        text = next((c for c in ("record", "raw_text") if c in rows.columns and "path" in rows.columns), None)
        if name in SOURCES or not (text or {CUSTOMER, ORDERER} & set(rows.columns)):
            continue
        if text:
            found = files.marked(files.taken(rows), text, erased)
            if not found.where("_removed OR _unlinked").isEmpty():
                wh.publish(name, found.where("NOT _removed").select(*rows.columns))
        else:
            column = CUSTOMER if CUSTOMER in rows.columns else ORDERER
            if not marked(rows, F.col(column), erased, "_erased").where("_erased").isEmpty():
                wh.publish(name, without(rows, erased, Observation()))


def erase_customers(wh: Warehouse, feeds: Sequence[Feed], erased: DataFrame | None = None) -> DataFrame:
    """Erase the customers whose keys ``erased`` lists as ``customer``; by default, those with closed rows only.

    Returns one row for each of the three tables and for each file that changed: ``place`` (table or path), ``file_id``
    (NULL for tables), and how many rows or records were ``removed``, ``unlinked`` from their customer, and remain.
    """
    spark = wh.spark
    shared_scratch(spark)
    erased = (closed_customers(wh.read("raw_customers")) if erased is None else erased.dropna().distinct()).checkpoint()
    files = CustomerFiles(feeds)
    landed = wh.read("landed_files")
    wh.publish(CLEANED_FILES, files.cleaned(landed, erased))
    cleaned = wh.read(CLEANED_FILES)
    if not cleaned.isEmpty():
        fresh = landed.drop("content", "length").join(cleaned.select("file_id", "content"), "file_id").withColumn(
            "length", F.octet_length("content").cast("long"))
        wh.publish("landed_files", landed.join(cleaned.select("file_id"), "file_id", "left_anti").unionByName(fresh))
    clean_published(wh, files, erased)
    report = []
    for name in ("customer_batches", "raw_orders", "raw_customers"):
        seen = Observation()
        remaining = wh.publish(name, without(wh.read(name), erased, seen))
        found = int(seen.get["n"])
        report.append((name, None, *((0, found) if name == "raw_orders" else (found, 0)), remaining))
    return spark.createDataFrame(report, REPORT).unionByName(
        cleaned.select(F.col("path").alias("place"), "file_id", "removed", "unlinked", "remaining"))
