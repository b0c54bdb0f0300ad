"""Erased customers leave tables and files, and nothing brings them back. All customers are made up for the tests."""

import datetime as dt
import gzip

import pytest

from feedhouse import jobs
from feedhouse.plans.erasure import CustomerFiles, erase_customers
from feedhouse.runtime import new_run_folder
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed, MappedColumn, load_feeds
from feedhouse.sources.landed import parse_feed
from feedhouse.sources.tables import read_table

AT = dt.datetime(2025, 6, 1)
LANDED = "file_id bigint, stage_name string, path string, landed_at timestamp_ntz, length bigint, content binary"


def feed(feed_id, folder, file_format, *columns, active=True):
    mapped = tuple(MappedColumn(*c.split()) for c in columns)
    return Feed(feed_id, None, folder, "RAW.X", "S", f"S3_CSV_{file_format}", "FULL", (), active, mapped)


FEEDS = [
    feed(1, "people/", "COMMA_WITH_DOUBLE_QUOTES_SKIP_HEADER_1", "c_custkey NUMBER", "c_name VARCHAR(9)"),
    feed(2, "people/", "PIPE_WO_DOUBLE_QUOTES_SKIP_HEADER_0", "c_name VARCHAR", "c_custkey NUMBER"),
    feed(3, "orders/", "PIPE_WITH_DOUBLE_QUOTES_SKIP_HEADER_0", "o_orderkey NUMBER", "o_custkey NUMBER", active=False),
    feed(4, "packed/", "PIPE_WO_DOUBLE_QUOTES_SKIP_HEADER_0", "o_custkey NUMBER", "o_comment VARCHAR"),
    feed(5, "parts/", "COMMA_WO_DOUBLE_QUOTES_SKIP_HEADER_0", "p_partkey NUMBER"),
]


def listing(spark, files):
    return spark.createDataFrame([(i, "S", f"@S/{p}", AT, len(b), b) for i, (p, b) in enumerate(files.items())], LANDED)


def test_files_keep_every_other_byte(spark):
    files = {
        "people/a.csv": b'7,header\n7,"a\n7,b"\n"7",x\n+07.0,much too long a name\n8,"7"\n\xff7,y\n\n7,extra,"field"\n7',
        "people/same.csv": b"7,header\n8,\xc3\xa9",
        "orders/b.csv": b'1|7|"more|"\n"7"|"7"\n3|8\r\n4| 7\n5|"7',
        "packed/c.csv.gz": gzip.compress(b"7|seven\n77|\xe9\n|7\n"),
        "packed/broken.csv.gz": b"7|not packed",
        "parts/d.csv": b"7\n",
        "elsewhere/e.csv": b"7\n",
    }
    erased = spark.createDataFrame([(7,), (99,)], "customer bigint")
    got = {r["path"][3:]: r for r in CustomerFiles(FEEDS).cleaned(listing(spark, files), erased).collect()}
    assert {p: tuple(r)[3:] for p, r in got.items()} == {
        "people/a.csv": (5, 0, 3), "orders/b.csv": (0, 2, 5), "packed/c.csv.gz": (0, 1, 3)}
    assert got["people/a.csv"]["content"] == b'7,header\n8,"7"\n\xff7,y\n\n'
    assert got["orders/b.csv"]["content"] == b'1||"more|"\n"7"|\n3|8\r\n4| 7\n5|"7'
    assert gzip.decompress(got["packed/c.csv.gz"]["content"]) == b"|seven\n77|\xe9\n|7\n"


def test_tables_and_what_was_published(spark):
    wh = Warehouse(spark, new_run_folder(spark, "erase"))
    tracked = "c_custkey bigint, c_name string, current_flag boolean"
    wh.publish("raw_customers", spark.createDataFrame([(1, "a", True), (1, "b", False), (2, "c", False), (2, "c", False), (None, "d", False)], tracked))
    wh.publish("customer_batches", spark.createDataFrame([(1, 2), (2, 3), (3, None)], "batch_id bigint, c_custkey bigint"))
    wh.publish("raw_orders", spark.createDataFrame([(1, 2), (2, 1), (3, None), (4, 2)], "o_orderkey bigint, o_custkey bigint"))
    wh.publish("landed_files", listing(spark, {"people/a.csv": b"k,n\n1,a\n2,c\n", "parts/b.csv": b"2\n"}))
    wh.publish("dim_customer", spark.sql("SELECT * FROM VALUES (1BD, 'a'), (2BD, 'c') AS t(c_custkey, c_name)"))
    wh.publish("dim_part", spark.createDataFrame([(2,)], "p_partkey bigint"))
    wh.publish("quarantine", spark.createDataFrame([("@S/people/a.csv", "2,x,y"), ("@S/people/a.csv", "1,x,y"), ("@S/parts/b.csv", "2")], "path string, raw_text string"))
    report = sorted(tuple(r) for r in erase_customers(wh, FEEDS).collect())
    assert report == [("@S/people/a.csv", 0, 1, 0, 1), ("customer_batches", None, 1, 0, 2), ("raw_customers", None, 2, 0, 3), ("raw_orders", None, 0, 2, 4)]
    assert sorted(r[1] for r in wh.read("raw_customers").collect()) == ["a", "b", "d"]
    assert {tuple(r) for r in wh.read("raw_orders").collect()} == {(1, None), (2, 1), (3, None), (4, None)}
    assert {r["path"]: (bytes(r["content"]), r["length"]) for r in wh.read("landed_files").collect()} == {
        "@S/people/a.csv": (b"k,n\n1,a\n", 8), "@S/parts/b.csv": (b"2\n", 2)}
    assert [r["c_name"] for r in wh.read("dim_customer").collect()] == ["a"]
    assert sorted(r["raw_text"] for r in wh.read("quarantine").collect()) == ["1,x,y", "2"]
    assert len(wh.snapshots("dim_part")) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_later_load_brings_them_back(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    gone = [r[0] for r in read_table(spark, root, "raw_customers").where("c_custkey IS NOT NULL").select("c_custkey").distinct().orderBy("c_custkey").limit(5).collect()]
    place = new_run_folder(spark, "erase")
    first = jobs.erase_customers(spark, root, gone, place)
    assert first.where("file_id IS NULL AND removed + unlinked > 0").count() >= 2
    wh = jobs.new_warehouse(spark, root, "erase", place)
    for f in load_feeds(read_table(spark, root, "feed_headers"), read_table(spark, root, "feed_columns")):
        for column in {"c_custkey", "o_custkey"} & {c.name for c in f.columns}:
            assert parse_feed(wh.read("landed_files"), f).accepted.where(f"{column} IN ({','.join(map(str, gone))})").isEmpty()
    loaded = jobs.load_full(spark, root, warehouse=place)
    assert loaded.count() and loaded.where(loaded["c_custkey"].isin(gone)).isEmpty()
    again = jobs.erase_customers(spark, root, gone, place).collect()
    assert [(r["place"], r["removed"], r["unlinked"]) for r in again] == [("customer_batches", 0, 0), ("raw_orders", 0, 0), ("raw_customers", 0, 0)]
