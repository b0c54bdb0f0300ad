"""Reading stage files in place agrees with parsing the landed-file table."""

from collections import Counter
from pathlib import Path
import tempfile

import pytest

from feedhouse.sources.feeds import load_feeds
from feedhouse.sources.landed import parse_feed
from feedhouse.sources.stage import stage_accepted_and_rejected
from feedhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def stage(spark, sf001):
    """The landed files of the sf0.01 listing written out as a folder per stage."""
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for r in read_table(spark, sf001, "landed_files").select("path", "content").collect():
        target = folder / r.path.lstrip("@")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r.content))
    return folder


@pytest.mark.parametrize("feed_id", [1, 2, 3, 4, 6, 8, 16])
def test_stage_reader_matches_landed_parser(spark, sf001, stage, feed_id):
    feeds = {f.feed_id: f for f in load_feeds(read_table(spark, sf001, "feed_headers"),
                                              read_table(spark, sf001, "feed_columns"))}
    feed = feeds[feed_id]
    names = [c.name for c in feed.columns]
    landed = parse_feed(read_table(spark, sf001, "landed_files"), feed).accepted.select(*names)
    accepted, rejected = stage_accepted_and_rejected(spark, f"file://{stage}/{feed.stage}", feed)
    assert Counter(tuple(r) for r in accepted.select(*names).collect()) == Counter(tuple(r) for r in landed.collect())
    assert rejected.count() == parse_feed(read_table(spark, sf001, "landed_files"), feed).rejected.count()


def test_listing_a_stage_folder_parses_like_the_table(spark, sf001, stage):
    from feedhouse.sources.landed import list_stage_files

    feeds = {f.feed_id: f for f in load_feeds(read_table(spark, sf001, "feed_headers"),
                                              read_table(spark, sf001, "feed_columns"))}
    listing = list_stage_files(spark, f"file://{stage}/RAW_STAGE", "RAW_STAGE")
    for feed_id in (1, 3):
        feed = feeds[feed_id]
        names = [c.name for c in feed.columns]
        got = parse_feed(listing, feed).accepted.select(*names)
        want = parse_feed(read_table(spark, sf001, "landed_files"), feed).accepted.select(*names)
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
