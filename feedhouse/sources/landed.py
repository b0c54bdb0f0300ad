"""Parsing landed delimited files into typed rows, with rejected records set aside.

Landed files arrive as a listing with their bytes: ``file_id``, ``stage_name``,
``path``, ``landed_at``, ``length`` and ``content`` (the same shape Spark's
``binaryFile`` source gives for files in object storage, see
:func:`list_stage_files`). Parsing runs as Spark expressions, one file per row:

1. pick the feed's files by path prefix ``@<stage>/<source_path>``;
2. gunzip ``.gz`` files; a gzip file without that suffix is rejected whole;
3. split the text into records at ``\\n`` (outside quotes, for quoted dialects)
   and drop the header line when the dialect has one;
4. split each record into fields and bind them by position to the feed's
   active mapping columns, checking each value against its declared type.

A record is accepted when its field count matches and every value fits.
:func:`records_by_feed` does this for many feeds in one pass.
Gunzip is the only step that runs in Python; the rest stays in the JVM.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.sources.dialects import DIALECTS, CsvDialect
from feedhouse.sources.feeds import Feed, MappedColumn

FILE_COLUMNS = ("file_id", "path", "landed_at")
# What Spark's binary-file source gives; a stream has to declare it.
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def quoted_field(delimiter: str) -> str:
    """A pattern for one field that may be quoted.

    Quotes open only at the start of a field; a quoted field may hold newlines,
    and an unclosed one runs to the end of the text.
    """
    d = re.escape(delimiter)
    return rf'(?:"(?:[^"]++|"")*+(?:"|\z)[^{d}\n]*+|(?!")[^{d}\n]*+)'


def quoted_record(delimiter: str) -> str:
    """A pattern for whole records whose fields may be quoted."""
    d, field = re.escape(delimiter), quoted_field(delimiter)
    return rf"(?=[\s\S])({field}(?:{d}{field})*+)(?:\n|\z)"


PLAIN_RECORD = r"(?=[\s\S])([^\n]*+)(?:\n|\z)"

_GZIP_MAGIC = bytes([0x1F, 0x8B])

# What bytes that are not UTF-8 read as, and what stands for a genuine such character in a file that has such bytes.
REPLACEMENT, GENUINE = "\ufffd", "\ufdd0"


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompressed bytes of each gzip file, or NULL when they are not valid gzip."""

    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(b)
        except (OSError, EOFError, zlib.error):
            return None

    return content.map(one)


# Kept in place by the optimizer, so that each file is decompressed once.
gunzip = gunzip.asNondeterministic()


def list_stage_files(spark: SparkSession, uri: str, stage_name: str, stream: bool = False) -> DataFrame:
    """A landed-file listing of every file under ``uri``, shaped like the landed table.

    Paths become ``@<stage_name>/<path below uri>``, so feeds select them by prefix. As a stream, the listing goes on
    with the files that land later.
    """
    reader = (spark.readStream.schema(BINARY_FILES) if stream else spark.read).format("binaryFile")
    files = reader.option("recursiveFileLookup", "true").load(uri)
    # Spark reports each file under the folder's qualified name, so strip that form.
    folder = spark._jvm.org.apache.hadoop.fs.Path(uri)
    qualified = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    base = qualified.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^" + re.escape(base), "")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(stage_name).alias("stage_name"),
        F.concat(F.lit(f"@{stage_name}/"), rel).alias("path"),
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("landed_at"),
        "length",
        "content",
    )


def feed_files(landed: DataFrame, feed: Feed) -> DataFrame:
    """The landed files a feed picks up: paths under ``@<stage>/<source_path>``."""
    if feed.prefix is None:
        return landed.where(F.lit(False))
    return landed.where(F.col("path").startswith(feed.prefix))


def unpacked(files: DataFrame) -> DataFrame:
    """Files with their decompressed bytes as ``_bytes``, NULL for a file that is rejected whole.

    A ``.gz`` path is gunzipped; gzip bytes under any other name, or a ``.gz`` path that does not decompress, reject
    the file.
    """
    gz_name = F.lower(F.col("path")).endswith(".gz")
    magic = F.coalesce(F.substring(F.col("content"), 1, 2) == F.lit(_GZIP_MAGIC), F.lit(False))
    return files.withColumn("_unzipped", gunzip(F.when(gz_name, F.col("content")))).withColumn(
        "_bytes", F.when(gz_name, F.col("_unzipped")).when(~magic, F.col("content")))


def decoded(files: DataFrame) -> DataFrame:
    """Files with ``text`` (decompressed, UTF-8), ``damaged`` and ``file_rejected``.

    Bytes that are not UTF-8 read as U+FFFD and mark the file ``damaged``;
    :func:`with_damage` then tells which records they are in.
    """
    keep = [c for c in files.columns if c != "content"]
    text = F.coalesce(F.col("_bytes").cast("string"), F.lit(""))
    damaged = ~F.is_valid_utf8(text)
    return unpacked(files).select(
        *keep,
        F.col("_bytes").isNull().alias("file_rejected"),
        damaged.alias("damaged"),
        F.when(damaged, F.make_valid_utf8(F.replace(text, F.lit(REPLACEMENT), F.lit(GENUINE)))).otherwise(text).alias("text"),
    )


def with_damage(recs: DataFrame) -> DataFrame:
    """Turn ``damaged`` from a property of the file into one of the record, and restore the record's own characters."""
    return recs.withColumns({
        "damaged": F.coalesce(F.col("damaged") & F.contains("record", F.lit(REPLACEMENT)), F.lit(False)),
        "record": F.when(F.col("damaged"), F.replace("record", F.lit(GENUINE), F.lit(REPLACEMENT))).otherwise(F.col("record")),
    })


def split_records(text: Column, dialect: CsvDialect) -> Column:
    """The text's records after the header, in order."""
    pattern = quoted_record(dialect.delimiter) if dialect.quoted else PLAIN_RECORD
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    return F.slice(found, dialect.skip_header + 1, F.size(found)) if dialect.skip_header else found


def records(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """One row per record: the file columns, ``record_no`` (1-based, after the header) and ``record``."""
    keep = [c for c in files.columns if c not in ("text", "file_rejected")]
    exploded = files.where(~F.col("file_rejected")).select(
        *keep, F.posexplode(split_records(F.col("text"), dialect)).alias("_pos", "record"))
    return with_damage(exploded.select(*keep, (F.col("_pos") + 1).alias("record_no"), "record"))


def fields(record: Column, dialect: CsvDialect) -> tuple[Column, Column]:
    """The record's field texts (empty as NULL) and whether its quoting is well formed."""
    d = re.escape(dialect.delimiter)
    if not dialect.quoted:
        raw = F.split(record, d, -1)
        return F.transform(raw, lambda x: F.when(x == "", None).otherwise(x)), F.lit(True)
    piece = rf'("(?:[^"]|"")*+"|(?:[^{d}"][^{d}]*+)?){d}'
    padded = F.concat(record, F.lit(dialect.delimiter))
    pieces = F.regexp_extract_all(padded, F.lit(piece), F.lit(1))
    covered = F.aggregate(pieces, F.lit(0), lambda acc, p: acc + F.length(p) + 1)
    well_formed = covered == F.length(padded)

    def unquote(p: Column) -> Column:
        inner = F.regexp_replace(p.substr(F.lit(2), F.length(p) - 2), '""', '"')
        value = F.when(p.startswith('"'), inner).otherwise(p)
        return F.when(value == "", None).otherwise(value)

    return F.transform(pieces, unquote), well_formed


def raw_fields(record: Column, dialect: CsvDialect) -> Column:
    """The record's fields as they stand in the file, quotes included; joined by the delimiter they give the record."""
    if not dialect.quoted:
        return F.split(record, re.escape(dialect.delimiter), -1)
    piece = f"{re.escape(dialect.delimiter)}({quoted_field(dialect.delimiter)})"
    return F.regexp_extract_all(F.concat(F.lit(dialect.delimiter), record), F.lit(piece), F.lit(1))


@dataclass(frozen=True)
class Parsed:
    """One feed's parsed records, split into accepted and rejected, and per-file counts."""

    checked: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    file_counts: DataFrame


def first_problem(columns: Sequence[MappedColumn], count_ok: Column, unreadable: Column | None = None) -> Column:
    """Why a record is rejected: ``reason`` and ``column_name`` in a struct that is NULL for an accepted record.

    Reasons, the first that applies: ``mapping`` (there is no active mapping), ``encoding`` (not UTF-8),
    ``field_count`` (the record does not split into the mapped fields), and for the first bad field ``type`` or
    ``length``, with the field's column.
    """
    def problem(reason: str, column: str | None = None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast(T.StringType()).alias("column_name"))

    if not columns:
        return problem("mapping")
    found = F.when(F.lit(False) if unreadable is None else unreadable, problem("encoding"))
    found = found.when(~(F.col("_well_formed") & count_ok), problem("field_count"))
    for i, col in enumerate(columns):
        rule = "length" if isinstance(col.field_type.spark_type, T.StringType) else "type"
        found = found.when(~col.field_type.fits(F.get(F.col("_fields"), i)), problem(rule, col.name))
    return found


def check_fields(staged: DataFrame, columns: Sequence[MappedColumn], count_ok: Column,
                 unreadable: Column | None = None) -> DataFrame:
    """Typed mapping columns, ``_problem`` and ``_ok`` for rows holding ``_fields`` and ``_well_formed``.

    ``_fields`` holds the field texts by position; a missing field is NULL and
    an extra one is ignored. ``_problem`` is as in :func:`first_problem`.
    """
    typed = {c.name: c.field_type.convert(F.get(F.col("_fields"), i)).cast(c.field_type.spark_type)
             for i, c in enumerate(columns)}
    out = staged.withColumn("_problem", first_problem(columns, count_ok, unreadable))
    return (out.withColumns(typed) if typed else out).withColumn("_ok", F.col("_problem").isNull())


def checked_columns(names: Sequence[str]) -> list[Column | str]:
    """The columns of checked records: file, number, typed values, raw text and why a record is rejected."""
    return [*FILE_COLUMNS, "record_no", *names, "record", F.col("_problem.reason").alias("reason"),
            F.col("_problem.column_name").alias("column_name"), "_ok"]


def bind(recs: DataFrame, dialect: CsvDialect, columns: Sequence[MappedColumn], check_count: bool = True
         ) -> DataFrame:
    """Records split into fields and checked against the mapping.

    With ``check_count`` a record whose field count differs from the mapping
    is rejected; without it fields bind by position regardless.
    """
    vals, well_formed = fields(F.col("record"), dialect)
    staged = recs.withColumns({"_fields": vals, "_well_formed": well_formed})
    count_ok = F.size("_fields") == F.lit(len(columns)) if check_count else F.lit(True)
    return check_fields(staged, columns, count_ok, F.col("damaged"))


def records_by_feed(landed: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Every feed's records from one pass over the landed files, each file read and decompressed once.

    One row per file, feed that picks it up and record, with ``_problem`` as in :func:`first_problem`. A file without
    records, or rejected whole, has one row with a NULL ``record_no``. A feed whose file format is unknown reads none of
    its files: they count as rejected whole for it.
    """
    feeds = [f for f in feeds if f.prefix is not None]
    if not feeds:
        return landed.sparkSession.createDataFrame(
            [], "file_id bigint, path string, file_rejected boolean, feed_id bigint, record_no bigint, record string, "
                "_problem struct<reason: string, column_name: string>")

    def by_feed(setting: Callable, value: Callable) -> Column:
        """``value`` of the setting of the row's feed; feeds with the same setting share one branch."""
        groups: dict = {}
        for f in feeds:
            groups.setdefault(setting(f), []).append(f.feed_id)
        return F.coalesce(*[F.when(F.col("feed_id").isin(ids), value(s)) for s, ids in groups.items()])

    unknown = [f.feed_id for f in feeds if not f.readable]

    def dialect_of(f: Feed) -> CsvDialect:
        return f.dialect if f.readable else DIALECTS["S3_CSV_COMMA_WO_DOUBLE_QUOTES_SKIP_HEADER_0"]

    takers = F.array_compact(F.array(*[F.when(F.col("path").startswith(f.prefix), F.lit(f.feed_id).cast(T.LongType()))
                                       for f in feeds]))
    taken = landed.withColumn("_takers", takers).where(F.size("_takers") > 0)
    files = decoded(taken).withColumn("feed_id", F.explode("_takers"))
    if unknown:
        files = files.withColumn("file_rejected", F.col("file_rejected") | F.col("feed_id").isin(unknown))
    split = by_feed(dialect_of, lambda d: split_records(F.col("text"), d))
    keep = ["file_id", "path", "file_rejected", "damaged", "feed_id"]
    recs = files.select(*keep, F.posexplode_outer(F.when(~F.col("file_rejected"), split)).alias("_pos", "record"))
    staged = with_damage(recs).withColumns({
        "record_no": (F.col("_pos") + 1).cast(T.LongType()),
        "_fields": by_feed(dialect_of, lambda d: fields(F.col("record"), d)[0]),
        "_well_formed": by_feed(dialect_of, lambda d: fields(F.col("record"), d)[1]),
    })
    return staged.withColumn("_problem", F.when(F.col("record").isNotNull(), by_feed(
        lambda f: f.columns, lambda cols: first_problem(cols, F.size("_fields") == len(cols), F.col("damaged")))))


def parse_feed(landed: DataFrame, feed: Feed, check_count: bool = True) -> Parsed:
    """Parse every landed file of ``feed`` in its dialect by its active column mapping."""
    files = decoded(feed_files(landed, feed))
    recs = records(files, feed.dialect)
    bound = bind(recs, feed.dialect, feed.columns, check_count)
    names = [c.name for c in feed.columns]
    checked = bound.select(*checked_columns(names))
    accepted, rejected = split_checked(checked, names)
    per_file = bound.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_ok"), 1)).alias("accepted")
    )
    counts = (
        files.select("file_id", "path", "file_rejected")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            F.lit(feed.feed_id).cast(T.LongType()).alias("feed_id"),
            "path",
            F.coalesce(F.col("records"), F.lit(0)).cast(T.LongType()).alias("records"),
            F.coalesce(F.col("accepted"), F.lit(0)).cast(T.LongType()).alias("accepted"),
            (F.coalesce(F.col("records"), F.lit(0)) - F.coalesce(F.col("accepted"), F.lit(0)))
            .cast(T.LongType()).alias("rejected"),
            "file_rejected",
        )
    )
    return Parsed(checked, accepted, rejected, counts)


def split_checked(checked: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted typed rows and rejected records (with path, raw text and reason) of checked records."""
    accepted = checked.where("_ok").select(*FILE_COLUMNS, *names)
    rejected = checked.where("NOT _ok").select(*FILE_COLUMNS, "record_no", "record", "reason", "column_name")
    return accepted, rejected
