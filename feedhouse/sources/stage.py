"""Reading a feed's files in place from a stage folder with Spark's CSV reader.

For stages in object storage this is the scalable path: Spark splits large
uncompressed files without quoting into many tasks, where the landed-file
table holds each file as one row. Every field is read as text and checked
against the mapping exactly as :mod:`feedhouse.sources.landed` checks it; a
record whose field count differs from the schema is reported by Spark in a
corrupt-record column, which keeps its raw text for the quarantine.

Differences from the landed-file parser: Spark skips blank lines, and a gzip
file is recognised by its ``.gz`` suffix only. Record numbers are not known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.sources.feeds import Feed
from feedhouse.sources.landed import check_fields, checked_columns, split_checked

CORRUPT = "_corrupt_record"


def read_stage_feed(spark: SparkSession, stage_uri: str, feed: Feed, check_count: bool = True) -> DataFrame:
    """Checked records of every file under ``<stage_uri>/<source_path>``, shaped like a landed-file parse."""
    d = feed.dialect
    width = max(len(feed.columns), 1)
    texts = [f"_c{i}" for i in range(width)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in texts] + [T.StructField(CORRUPT, T.StringType())])
    options = {**d.reader_options(), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "recursiveFileLookup": "true"}
    raw = spark.read.options(**options).schema(schema).csv(f"{stage_uri.rstrip('/')}/{feed.source_path}")
    staged = raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("landed_at"),
        F.lit(None).cast(T.LongType()).alias("record_no"),
        F.col(CORRUPT).alias("record"),
        F.array(*[F.col(c) for c in texts]).alias("_fields"),
        F.lit(True).alias("_well_formed"),
    )
    count_ok = F.col("record").isNull() if check_count else F.lit(True)
    bound = check_fields(staged, feed.columns, count_ok)
    names = [c.name for c in feed.columns]
    return bound.select(*checked_columns(names))


def stage_accepted_and_rejected(spark: SparkSession, stage_uri: str, feed: Feed, check_count: bool = True
                                ) -> tuple[DataFrame, DataFrame]:
    """Accepted typed rows and quarantined records of a feed read in place."""
    return split_checked(read_stage_feed(spark, stage_uri, feed, check_count), [c.name for c in feed.columns])
