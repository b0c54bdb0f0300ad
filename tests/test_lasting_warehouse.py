"""Tables that build up over many loads: parts, new columns, schedules, published changes and the stream of all stages."""

import dataclasses
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators.merge import merge_tracked, split_matchable
from feedhouse.plans import  ingest, schedule
from feedhouse.functions.tracking import ts_literal
from feedhouse.sinks import warehouse
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import MappedColumn, load_feeds
from feedhouse.sources.landed import list_stage_files
from feedhouse.sources.tables import raw_seeds
from feedhouse.streaming import stage_units
from feedhouse.streaming.sources import stream_table

FILE = "file_id bigint, stage_name string, path string, landed_at timestamp_ntz, length bigint, content binary"
NOON = dt.datetime(2025, 3, 1, 12)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _feeds(spark, root, *ids):
    headers, columns, landed = jobs._control(spark, root)
    return [f for f in load_feeds(headers, columns) if f.feed_id in ids], landed


def _landed(spark, *files_):
    """Made-up files: path and text of each, landed a minute apart."""
    rows = [(i, "RAW_STAGE", path, NOON + dt.timedelta(minutes=i), len(text), text if isinstance(text, bytes) else text.encode()) for i, (path, text) in enumerate(files_)]
    return spark.createDataFrame(rows, FILE)


def test_a_merge_rewrites_only_the_parts_it_changes(spark, sf0001, tmp_path):
    feeds, landed = _feeds(spark, sf0001, 3)
    [lines] = feeds
    wh = Warehouse(spark, str(tmp_path / "parts"), raw_seeds(sf0001), part_bytes=4000)
    flat = Warehouse(spark, str(tmp_path / "flat"), raw_seeds(sf0001))
    for w in (wh, flat):
        ingest.load_feed(spark, w, landed, lines, NOON, "first")
    layout = wh.layout(lines.table)
    assert layout.parts > 5 and layout.keys == ("l_orderkey", "l_linenumber") and flat.layout(lines.table) is None
    assert _rows(wh.read(lines.table)) == _rows(flat.read(lines.table))

    table = wh.read(lines.table)
    row = table.where("current_flag AND l_orderkey IS NOT NULL").orderBy("l_orderkey", "l_linenumber").first()
    batch = spark.createDataFrame([row], table.schema).drop("current_flag", "start_date", "end_date")
    known = [[c for c in table.columns if c.lower() == k][0] for k in lines.keys]
    later = ts_literal(NOON + dt.timedelta(days=1))
    want = merge_tracked(table, batch, known, "BULK", later)
    expected = _rows(want)
    ingest.merge_into(wh, lines, table, batch, known, later, "second")
    assert _rows(wh.read(lines.table)) == expected
    assert len(wh._part_folders([s for s in wh.snapshots(lines.table) if s.tag == "second"])) == 1
    # All rows of that key are closed now, so the same batch changes nothing and writes no part.
    ingest.merge_into(wh, lines, wh.read(lines.table), batch, known, later, "third")
    assert _rows(wh.read(lines.table)) == expected
    assert not wh._part_folders([s for s in wh.snapshots(lines.table) if s.tag == "third"])
    assert _rows(wh.read(lines.table, tag="first")) == _rows(flat.read(lines.table))
    # Rows without a key are inserted into a part of their own.
    keyless = batch.withColumn("l_linenumber", F.lit(None).cast("int"))
    ingest.merge_into(wh, lines, wh.read(lines.table), keyless, known, later, "fourth")
    assert wh.read(lines.table).count() == sum(expected.values()) + 1
    assert wh.superseded(lines.table) == []


@pytest.mark.parametrize("part_bytes", [1 << 30, 500])
def test_a_column_added_to_the_mapping_joins_the_table(spark, sf0001, tmp_path, part_bytes):
    [regions], _ = _feeds(spark, sf0001, 8)
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_seeds(sf0001), part_bytes=part_bytes)
    path = "@RAW_STAGE/regions/a.csv"
    ingest.load_feed(spark, wh, _landed(spark, (path, "h\n1,ONE,old\n")), regions, NOON)
    before = _rows(wh.read(regions.table))
    wider = dataclasses.replace(regions, columns=(*regions.columns, MappedColumn("r_area", "NUMBER(9,0)")))
    ingest.load_feed(spark, wh, _landed(spark, (path, "h\n1,ONE,new,7\n77,NEW,x,8\n")), wider, NOON + dt.timedelta(days=1))
    after = wh.read(regions.table)
    assert after.columns[-1] == "r_area"
    assert {(r.r_regionkey, r.r_area) for r in after.where("r_area IS NOT NULL").collect()} == {(1, 7), (77, 8)}
    assert after.count() == sum(before.values()) + 1
    # A feed without the column still loads, and leaves it as it is.
    ingest.load_feed(spark, wh, _landed(spark, (path, "h\n78,NEWER,x\n")), regions, NOON + dt.timedelta(days=2))
    assert {(r.r_regionkey, r.r_area) for r in wh.read(regions.table).where("r_area IS NOT NULL").collect()} == {(1, 7), (77, 8)}


def test_the_audit_log_copies_the_feed(spark, sf0001, tmp_path):
    feeds, landed = _feeds(spark, sf0001, 8, 12)
    odd = dataclasses.replace(feeds[0], feed_id=99, file_format=None, source_path=None, destination="RAW.NOWHERE")
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_seeds(sf0001))
    rows = ingest.ingest_feeds(spark, wh, landed, [*feeds, odd], NOON).orderBy("log_id").collect()
    assert [tuple(r)[:7] + (r.status,) for r in rows] == [
        (1, 8, "regions/", "RAW.REGION", "RAW_STAGE", "S3_CSV_COMMA_WO_DOUBLE_QUOTES_SKIP_HEADER_1", "FULL", "SUCCESS"),
        (2, 12, "legacy/lineitems/", "RAW.LINEITEM_LEGACY", "RAW_STAGE", "S3_CSV_PIPE_WO_DOUBLE_QUOTES_SKIP_HEADER_0", "BULK", "FAILED"),
        (3, 99, None, "RAW.NOWHERE", "RAW_STAGE", None, "FULL", "FAILED")]


def test_scheduled_runs_build_on_each_other_and_resume(spark, sf0001, tmp_path, monkeypatch):
    feeds, landed = _feeds(spark, sf0001, 3, 9, 12)
    times = schedule.landing_days(landed)
    assert len(times) > 1
    whole = Warehouse(spark, str(tmp_path / "whole"), raw_seeds(sf0001))
    want = _rows(schedule.run_schedule(whole, landed, feeds, times))
    assert len(want) == len(times) * 3
    assert _rows(schedule.run_schedule(whole, landed, feeds, times)) == want
    rows = {(r[0], r[1]): r for r in want}
    appended = [rows[t, 9][5] for t in times]
    assert appended == sorted(appended) and appended[-1] == 2 * appended[-2] > 0  # old files are appended again
    assert rows[times[-1], 12][4:] == ("FAILED", 0, 0)

    stopped = Warehouse(spark, str(tmp_path / "stopped"), raw_seeds(sf0001))
    record, calls = schedule.record_turn, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        record(*args)

    monkeypatch.setattr(schedule, "record_turn", stop)
    with pytest.raises(KeyboardInterrupt):
        schedule.run_schedule(stopped, landed, feeds, times)
    assert _rows(schedule.run_schedule(stopped, landed, feeds, times)) == want
    assert stopped.read(ingest.AUDIT_TABLE).count() == len(want)


def test_the_stage_stream_loads_every_unit_once_over_a_stop(spark, sf0001, tmp_path, monkeypatch):
    feeds, landed = _feeds(spark, sf0001, 3, 7, 9, 12)
    names = ["path", "feed_id", "file_id", "landed_at", "length", "load_type", "status", "loaded", "destination_count"]
    taken = landed.where(F.col("path").rlike("lineitems|nations|order_status"))
    taken.unionByName(taken.withColumn("landed_at", F.expr("landed_at + interval 1 hour"))).coalesce(1).write.parquet(str(tmp_path / "listing"))

    def run(place):
        wh = Warehouse(spark, str(tmp_path / place), raw_seeds(sf0001))
        query = stage_units.start_stage_stream(wh, stream_table(spark, str(tmp_path / "listing")), feeds, str(tmp_path / f"{place}-progress"))
        query.awaitTermination()
        return wh

    whole = run("whole")
    want = _rows(stage_units.loaded_units(whole).select(*names))
    assert len(want) == taken.count() and {r[6] for r in want} == {"SUCCESS", "FAILED"}
    real, calls = stage_units.attempt_feed, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("stopped by the test")
        return real(*args)

    monkeypatch.setattr(stage_units, "attempt_feed", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        run("stopped")
    resumed = run("stopped")
    assert _rows(stage_units.loaded_units(resumed).select(*names)) == want
    for f in feeds[:3]:
        assert _rows(resumed.read(f.table)) == _rows(whole.read(f.table))
    assert resumed.read(ingest.AUDIT_TABLE).count() == len(want)


def test_files_that_land_in_a_stage_folder_are_loaded(spark, sf0001, tmp_path):
    [regions], _ = _feeds(spark, sf0001, 8)
    folder = tmp_path / "stage" / "regions"
    folder.mkdir(parents=True)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for n in (1, 2):
        (folder / f"{n}.csv").write_text(f"h\n{n},made up,x\n")
        listing = list_stage_files(spark, str(tmp_path / "stage"), "RAW_STAGE", stream=True)
        stage_units.start_stage_stream(wh, listing, [regions], str(tmp_path / "progress")).awaitTermination()
        assert {r.r_regionkey for r in wh.read(regions.table).collect()} == set(range(1, n + 1))
    assert [r.destination_count for r in stage_units.loaded_units(wh).orderBy("path").collect()] == [1, 2]


def test_the_stage_stream_publishes_a_table_once_for_many_files(spark, sf0001, tmp_path):
    [regions], _ = _feeds(spark, sf0001, 8)
    other = dataclasses.replace(regions, feed_id=99, source_path="areas/")
    # Made-up files; those of the second feed land between the others and go to the same table.
    landed = _landed(spark, ("@RAW_STAGE/regions/a", "h\n1,A,x\n2,A,x\n"), ("@RAW_STAGE/regions/b", "h\n2,B,x\n3,B,x\n"),
                     ("@RAW_STAGE/areas/c", "h\n3,C,x\n4,C,x\n"), ("@RAW_STAGE/regions/d", "h\n4,D,x\n"))
    landed.write.parquet(str(tmp_path / "listing"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stage_units.start_stage_stream(wh, stream_table(spark, str(tmp_path / "listing")), [regions, other], str(tmp_path / "progress")).awaitTermination()
    assert [(r.feed_id, r.loaded, r.destination_count) for r in stage_units.loaded_units(wh).orderBy("landed_at").collect()] == [
        (8, 2, 2), (8, 2, 3), (99, 2, 4), (8, 1, 4)]
    assert {r.r_regionkey: r.r_name for r in wh.read(regions.table).collect()} == {1: "A", 2: "B", 3: "C", 4: "D"}
    assert len(wh.snapshots(regions.table)) == 3


@pytest.mark.parametrize("mode", ["FULL", "INCREMENTAL", "BULK"])
@pytest.mark.parametrize("part_bytes", [1 << 30, 500])
def test_a_large_table_is_merged_only_where_the_source_may_have_its_keys(spark, sf0001, tmp_path, monkeypatch, mode, part_bytes):
    [regions], _ = _feeds(spark, sf0001, 8)
    feed = dataclasses.replace(regions, load_mode=mode)
    # Made-up files: a changed, a new and a keyless record.
    landed = _landed(spark, ("@RAW_STAGE/regions/a.csv", "h\n1,ONE,x\n77,NEW,y\n,NONE,z\n"))
    found = {}
    for name, size in (("whole", 1 << 60), ("split", 0)):
        monkeypatch.setattr(ingest, "SPLIT_BYTES", size)
        wh = Warehouse(spark, str(tmp_path / name), raw_seeds(sf0001), part_bytes=part_bytes)
        ingest.load_feed(spark, wh, landed, feed, NOON, "first", record_changes=True)
        found[name] = _rows(wh.read(feed.table)), _rows(wh.read(ingest.change_table(feed)))
    assert found["split"] == found["whole"]

    table = wh.read(feed.table)
    near, far = split_matchable(table, spark.createDataFrame([(77,)], "r_regionkey long").select(F.col("r_regionkey").cast(table.schema["r_regionkey"].dataType)), ["r_regionkey"])
    assert [r.r_regionkey for r in near.collect()] == [77] and far.count() == table.count() - 1
    # A load that changes no row writes none.
    ingest.load_feed(spark, wh, _landed(spark, ("@RAW_STAGE/regions/b.csv", "h\n1,ONE,x\n")), feed, NOON, "second")
    assert _rows(wh.read(feed.table)) == found["split"][0]
    assert wh.read_units(feed.table, ["second"]).count() == 0


@pytest.mark.parametrize("part_files", [64, 0])
def test_a_patch_shuffles_only_the_rows_that_the_source_may_match(spark, sf0001, tmp_path, monkeypatch, part_files):
    [lines], landed = _feeds(spark, sf0001, 3)
    monkeypatch.setattr(ingest, "SPLIT_BYTES", 0)
    monkeypatch.setattr(warehouse, "PART_FILES", part_files, raising=False)
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_seeds(sf0001), part_bytes=40_000)
    ingest.load_feed(spark, wh, landed, lines, NOON, "first")
    table, layout = wh.read(lines.table), wh.layout(lines.table)
    row = table.where("current_flag AND l_orderkey IS NOT NULL").orderBy("l_orderkey", "l_linenumber").first()
    batch = spark.createDataFrame([row], table.schema).drop("current_flag", "start_date", "end_date")
    later = ts_literal(NOON + dt.timedelta(days=1))
    expected = _rows(merge_tracked(table, batch, layout.keys, "BULK", later))

    shuffled, write = [], Warehouse._write
    monkeypatch.setattr(Warehouse, "_write", staticmethod(lambda df, *rest: shuffled.append(df.count()) or write(df, *rest)))
    ingest.merge_into(wh, lines, table, batch, list(layout.keys), later, "second")
    assert _rows(wh.read(lines.table)) == expected
    same_key = table.where((F.col("l_orderkey") == row.l_orderkey) & (F.col("l_linenumber") == row.l_linenumber)).count()
    whole_part = wh.read_units(lines.table, ["second"]).count()
    # A part in too many files is dealt out anew.
    assert same_key < whole_part and shuffled == [same_key if part_files else whole_part]
