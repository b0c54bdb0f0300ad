"""Parsing landed files: golden malformed rows, every dialect, and a brute-force split check."""

import csv
import datetime as dt
import decimal
import gzip
import io

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.types import parse_type
from feedhouse.sources.dialects import DIALECTS, dialect
from feedhouse.sources.feeds import Feed, MappedColumn, load_feeds, normalised_headers
from feedhouse.sources.landed import decoded, fields, parse_feed, records
from feedhouse.sources.tables import read_table

LANDED_SCHEMA = "file_id bigint, stage_name string, path string, landed_at timestamp_ntz, length bigint, content binary"

# A made-up file for the test, holding one example of each malformed-row case.
MALFORMED = (
    'id,name,amount\n'
    '1,plain,1.50\n'
    '2,,2.00\n'
    '3,"",3.00\n'
    '4,"x,y",4.00\n'
    '5,"p""q",5.00\n'
    'x,bad key,6.00\n'
    '7,short\n'
    '8,long,8.00,extra\n'
    '9,bad amount,abc\n'
    '10, padded ,10.005\n'
)

COLUMNS = (MappedColumn("id", "NUMBER(38,0)"), MappedColumn("name", "VARCHAR(20)"), MappedColumn("amount", "NUMBER(12,2)"))


def _feed(fmt, mode="FULL"):
    return Feed(1, "test", "in/", "RAW.TEST", "ST", fmt, mode, ("id",), True, COLUMNS)


def _landed(spark, files):
    rows = [(i + 1, "ST", p, dt.datetime(2025, 1, 1, 0, 0, i), len(b), b) for i, (p, b) in enumerate(files)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_malformed_quoted(spark):
    landed = _landed(spark, [("@ST/in/a.csv", MALFORMED.encode())])
    parsed = parse_feed(landed, _feed("S3_CSV_COMMA_WITH_DOUBLE_QUOTES_SKIP_HEADER_1"))
    got = {int(r.id): (r.name, r.amount) for r in parsed.accepted.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[2][0] is None and got[3][0] is None
    assert got[4][0] == "x,y" and got[5][0] == 'p"q'
    assert got[10] == (" padded ", decimal.Decimal("10.01"))
    assert parsed.rejected.count() == 4
    counts = parsed.file_counts.collect()[0]
    assert (counts.records, counts.accepted, counts.rejected, counts.file_rejected) == (10, 6, 4, False)


def test_malformed_unquoted(spark):
    landed = _landed(spark, [("@ST/in/a.csv", MALFORMED.encode())])
    parsed = parse_feed(landed, _feed("S3_CSV_COMMA_WO_DOUBLE_QUOTES_SKIP_HEADER_1"))
    got = {int(r.id): r.name for r in parsed.accepted.collect()}
    assert sorted(got) == [1, 2, 3, 5, 10]
    assert got[3] == '""'
    assert parsed.rejected.count() == 5


def test_append_binds_without_count_check(spark):
    landed = _landed(spark, [("@ST/in/a.csv", MALFORMED.encode())])
    parsed = parse_feed(landed, _feed("S3_CSV_COMMA_WITH_DOUBLE_QUOTES_SKIP_HEADER_1", "APPEND"), check_count=False)
    ids = sorted(r.id for r in parsed.accepted.collect())
    assert len(ids) == 8  # rows x and 9 fail their types; 7 and 8 bind by position
    row7 = parsed.accepted.where("id = 7").first()
    assert row7.amount is None


@pytest.mark.parametrize("name", sorted(DIALECTS))
def test_every_dialect_round_trips(spark, name):
    d = dialect(name)
    sep = d.delimiter
    rows = [(1, "alpha", "1.25"), (2, "beta", "2.50"), (3, "", "3.00")]
    parts = []
    for k in range(2):
        text = (f"id{sep}name{sep}amount\n" if d.skip_header else "")
        for r in rows:
            name_field = f'"{r[1]}"' if d.quoted and r[1] else r[1]
            text += f"{r[0] + 10 * k}{sep}{name_field}{sep}{r[2]}\n"
        raw = text.encode()
        parts.append((f"@ST/in/part{k}.csv" + (".gz" if d.gzip else ""), gzip.compress(raw) if d.gzip else raw))
    parsed = parse_feed(_landed(spark, parts), _feed(name))
    got = sorted((int(r.id), r.name, str(r.amount)) for r in parsed.accepted.collect())
    assert got == sorted((r[0] + 10 * k, r[1] or None, r[2]) for k in range(2) for r in rows)
    assert parsed.rejected.count() == 0


def test_compressed_without_suffix_is_rejected(spark):
    raw = "1,a,1.00\n".encode()
    landed = _landed(spark, [("@ST/in/a.csv", gzip.compress(raw)), ("@ST/in/b.csv", b""), ("@ST/in/c.csv", raw)])
    parsed = parse_feed(landed, _feed("S3_CSV_COMMA_WO_DOUBLE_QUOTES_GZIP_SKIP_HEADER_0"))
    counts = {r.path: (r.records, r.accepted, r.file_rejected) for r in parsed.file_counts.collect()}
    assert counts == {"@ST/in/a.csv": (0, 0, True), "@ST/in/b.csv": (0, 0, False), "@ST/in/c.csv": (1, 1, False)}


def test_type_forms(spark):
    cases = [
        ("NUMBER(12,2)", ["10.005", " 1.00", "1e3", "-0.5", "abc"], [True, False, False, True, False]),
        ("DATE", ["2025-01-05", "2025-13-45", " 2025-01-05", "2025-1-5"], [True, False, False, False]),
        ("TIMESTAMP_NTZ(9)", ["2025-06-03 04:15:41.446130", "2025-06-03"], [True, False]),
        ("BOOLEAN", ["TRUE", "false", "yes"], [True, True, False]),
        ("varchar(3)", ["abc", "abcd"], [True, False]),
    ]
    for type_text, values, want in cases:
        ft = parse_type(type_text)
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(ft.fits(F.col("v"))).collect()]
        assert got == want, type_text


def test_feed_normalisation(spark, sf001):
    headers = normalised_headers(read_table(spark, sf001, "feed_headers"))
    rows = {r.feed_id: r for r in headers.collect()}
    assert rows[6].key_list == ["ps_partkey", "ps_suppkey"]
    assert rows[5].load_mode == "FULL"
    assert rows[2].load_mode == "INCREMENTAL"
    assert rows[14].runs is False


def _python_records(text, d):
    """Brute-force split with Python's csv module."""
    if d.quoted:
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=d.delimiter, quotechar='"', doublequote=True,
                            strict=True)
    else:
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=d.delimiter, quoting=csv.QUOTE_NONE)
    out = []
    for row in reader:
        out.append(tuple(v if v != "" else None for v in row) if row else (None,))
    return out[d.skip_header:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_python_csv(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    landed = read_table(spark, root, "landed_files")
    feeds = load_feeds(read_table(spark, root, "feed_headers"), read_table(spark, root, "feed_columns"))
    for feed in feeds:
        if not feed.stage:
            continue
        d = feed.dialect
        files = decoded(landed.where(F.col("path").startswith(feed.prefix)))
        recs = records(files, d)
        vals, ok = fields(F.col("record"), d)
        got = {}
        for r in recs.select("path", "record_no", vals.alias("v"), ok.alias("ok")).collect():
            got.setdefault(r.path, []).append((r.record_no, tuple(r.v), r.ok))
        for f in files.where("NOT file_rejected").select("path", "text").collect():
            want = _python_records(f.text, d)
            mine = [v for _, v, _ in sorted(got.get(f.path, []))]
            assert mine == want, (feed.feed_id, f.path)


def test_stray_quotes_line_ends_and_damaged_bytes(spark):
    """Lines made up to hold a quote inside a field, a carriage return after a number, and a byte that is not UTF-8."""
    text = b'1|5" bolt|1\n2|"a\nb"|2\n3|plain|3\n4|caf\xe9|4\n'
    parsed = parse_feed(_landed(spark, [("@ST/in/a.csv", text)]), _feed("S3_CSV_PIPE_WITH_DOUBLE_QUOTES_SKIP_HEADER_0"))
    assert {int(r.id): r.name for r in parsed.accepted.collect()} == {1: '5" bolt', 2: "a\nb", 3: "plain"}
    assert [r.reason for r in parsed.rejected.collect()] == ["encoding"]
    number = parse_type("NUMBER(12,2)")
    fits = spark.createDataFrame([("1.00",), ("1.00\r",), ("1.00\n",)], "t string").select(number.fits(F.col("t")).alias("ok"))
    assert [r.ok for r in fits.collect()] == [True, False, False]
