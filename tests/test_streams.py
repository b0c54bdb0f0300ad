"""Streams survive stops: two runs over a growing input equal the batch replay."""

import dataclasses
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedhouse.plans import batches, ingest
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import raw_seeds, read_table
from feedhouse.streaming import batch_units, file_units
from feedhouse.streaming.sources import stream_table
from tests.helpers import rows_of_spark

COLS = ("c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment",
        "current_flag", "start_date", "end_date")


def _rows(df):
    return Counter(tuple(r[c] for c in COLS) for r in df.collect())


def test_change_batch_stream_resumes(spark, sf0001):
    initial = read_table(spark, sf0001, "raw_customers")
    changes = read_table(spark, sf0001, "customer_batches")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{work}/inbox"
    # The change rows arrive as two files: early batches, then the rest.
    cut = 20
    changes.where(F.col("batch_id") <= cut).write.parquet(f"{inbox}/part=1")
    wh = Warehouse(spark, f"{work}/wh")
    wh.publish("history", initial, tag="initial")
    checkpoint = f"{work}/checkpoint"

    first = stream_table(spark, inbox)
    q = batch_units.start_batch_stream(spark, wh, first, "history", checkpoint)
    q.awaitTermination()
    applied_after_first = batch_units.applied_batches(wh, "history")
    assert applied_after_first and max(applied_after_first) < cut

    changes.where(F.col("batch_id") > cut).write.parquet(f"{inbox}/part=2")
    second = stream_table(spark, inbox)
    got = batch_units.run_until_drained(spark, wh, second, "history", checkpoint)
    assert _rows(got) == _rows(batches.replay_batches(initial, changes))

    # Replaying the drained stream applies nothing twice.
    again = batch_units.run_until_drained(spark, wh, stream_table(spark, inbox), "history", checkpoint)
    assert _rows(again) == _rows(got)


def test_rows_that_arrive_after_their_batch_are_not_lost(spark, sf0001):
    initial = read_table(spark, sf0001, "raw_customers")
    changes = read_table(spark, sf0001, "customer_batches").where("batch_id <= 4")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = F.col("batch_id").isin(1, 3) & (F.pmod(F.xxhash64("c_custkey", "c_address"), F.lit(2)) == 0)
    wh = Warehouse(spark, f"{work}/wh")
    wh.publish("history", initial, tag="initial")
    for n, part in enumerate([changes.where(~F.coalesce(late, F.lit(False))), changes.where(late)]):
        assert part.count() > 0
        part.write.parquet(f"{work}/inbox/part={n}")
        got = batch_units.run_until_drained(spark, wh, stream_table(spark, f"{work}/inbox"), "history", f"{work}/checkpoint")
    assert _rows(got) == _rows(batches.replay_batches(initial, changes))


def test_single_file_stream_reads_only_that_file(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = spark.range(3).coalesce(1)
    written.write.parquet(f"{work}/source")
    import glob
    import shutil

    [file] = glob.glob(f"{work}/source/part-*")
    for name in ("t.parquet", "t.parquet.old"):
        shutil.copy(file, f"{work}/{name}")
    query = stream_table(spark, f"{work}/t.parquet").writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_file").count() == 3


def test_file_stream_resumes_and_applies_each_file_once(spark, sf01):
    from feedhouse import jobs
    from feedhouse.sources.feeds import feed_by_id
    from feedhouse.streaming import file_units

    headers, columns, landed = jobs._control(spark, sf01)
    feed = feed_by_id(headers, columns, 1)
    files = landed.where(F.col("path").startswith(feed.prefix)).orderBy("landed_at", "path")
    paths = [r.path for r in files.select("path", "landed_at").collect()]
    assert len(paths) >= 2
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{work}/inbox"
    # The listing arrives in two parts: the earliest file first, then the rest.
    landed.where(F.col("path") == paths[0]).write.parquet(f"{inbox}/part=1")
    checkpoint = f"{work}/checkpoint"

    def run(wh):
        q = file_units.start_file_stream(spark, wh, stream_table(spark, inbox), feed, checkpoint)
        q.awaitTermination()

    wh = jobs.new_warehouse(spark, sf01, "file-stream")
    run(wh)
    landed.where(F.col("path").isin(paths[1:])).write.parquet(f"{inbox}/part=2")
    run(wh)
    run(wh)
    got = _rows(wh.read(feed.table))

    # The same files applied one after another in landing order, without a stream.
    ref = jobs.new_warehouse(spark, sf01, "file-batch")
    for r in files.select("path", "landed_at").collect():
        file_units.apply_files(spark, ref, landed.where(F.col("path") == r.path), feed)
    assert got == _rows(ref.read(feed.table))
    assert len(wh.tags(feed.table)) == len(paths)


@pytest.mark.parametrize("mode", ["FULL", "INCREMENTAL", "BULK", "APPEND"])
@pytest.mark.parametrize("part_bytes", [1 << 30, 500])
def test_files_of_a_micro_batch_load_together_as_one_after_another(spark, sf0001, tmp_path, mode, part_bytes):
    from tests.test_lasting_warehouse import _feeds, _landed

    [regions], _ = _feeds(spark, sf0001, 8)
    feed = dataclasses.replace(regions, load_mode=mode)
    # Made-up files: repeated, returning, unchanged, keyless and bad records, and files without any.
    texts = ["1,ONE,x\n7,SEVEN,a\n7,SEVEN,b\n", "1,ONE,x\n7,SEVEN,a\n,NONE,x\n", "", "bad,X,x\n", "7,SEVEN,c\n8,EIGHT,\nbad,X,x\n", "7,SEVEN,a\n8,EIGHT,\n,NONE,x\n2,TWO,y\n"]
    landed = _landed(spark, *[(f"@RAW_STAGE/regions/{n}", f"h\n{text}") for n, text in enumerate(texts)])
    together, apart = (Warehouse(spark, str(tmp_path / place), raw_seeds(sf0001), part_bytes=part_bytes) for place in ("together", "apart"))
    if mode != "APPEND":
        for wh in (together, apart):  # lays a table of more than one part out by key
            wh.publish(feed.table, wh.read(feed.table), tag="initial", keys=["r_regionkey"])
    want = []
    for file in landed.orderBy("landed_at").collect():
        attempt = ingest.attempt_feed(spark, apart, landed.where(F.col("path") == file.path), feed, file.landed_at, f"alone{file.file_id}")
        want.append(attempt[2:])
    before = len(together.snapshots(feed.table))
    file_units.apply_files(spark, together, landed, feed)
    assert rows_of_spark(together.read(feed.table)) == rows_of_spark(apart.read(feed.table))
    assert [tuple(r)[9:] for r in together.read(ingest.AUDIT_TABLE).orderBy("log_id").collect()] == want
    assert len(together.snapshots(feed.table)) == before + 1
    assert file_units.apply_files(spark, together, landed, feed) == []
