"""Exact duplicates by splitting documents by their bytes, from the first one on, until every group is settled.

Documents of one length start in one group. Each round reads the next run of bytes of every document that still shares its
group, and splits the groups by it. A document alone in its group is unique; documents that end together are copies. Texts are
compared byte by byte, never by a digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written

#: Bytes that the first round splits by, and how much longer each further round's run is. Most texts that differ do so early.
FIRST_BYTES, GROWTH = 64, 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def with_single_spaces(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def split_once(active: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Split groups by the next ``width`` bytes: the rows of groups that ended together, and those that go on.

    Groups are counted before any row moves, so a group of any size costs one small row for each task that holds some of
    it. Only counts of groups with several rows are joined back. A merge join moves each text once at any size, and Spark
    splits it where one group is hot.
    """
    keys = ["group", "digit"]
    split = active.withColumns({"digit": F.substring("rest", 1, width), "ended": F.length("rest") <= width})
    counts = split.groupBy(*keys).agg(F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    shared = written(counts.where("copies > 1").withColumn("part", F.monotonically_increasing_id()), "shared-prefixes")
    found = split.join(shared.hint("merge"), keys)
    on = found.select("row", "doc_id", "part", "copies", "first", "ended", F.when(~F.col("ended"), F.expr(f"substring(rest, {width + 1})")).alias("rest"))
    on = written(on, "split-documents")
    settled = on.where("ended").select("row", "copies", "first")
    return settled, on.where("not ended").select("row", "doc_id", F.col("part").alias("group"), "rest")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once white space is normalised (:func:`with_single_spaces`).

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group), ``group_size``,
    ``kept`` (exactly one row of each group; of rows that repeat that ``doc_id`` too, any one) and ``text_sha256`` of the
    normalised text. A null text counts as empty. Rows with a null ``doc_id`` are kept only in groups without others.
    Other columns are not read.
    """
    text = with_single_spaces(F.col("text"))
    start = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    start = written(start.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.encode("text", "UTF-8").alias("rest")), "normalised-texts")
    active, width, settled = start.select("row", "doc_id", F.length("rest").cast("long").alias("group"), "rest"), FIRST_BYTES, []
    while not active.isEmpty():
        ended, active = split_once(active, width)
        settled.append(ended)
        width *= GROWTH
    rows = start.select("row", "doc_id", "text_sha256")
    if not settled:
        return rows.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    found = rows.join(reduce(DataFrame.unionByName, settled), "row", "left")
    return found.select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` stays, with all their columns; ``doc_id`` must be set and unique."""
    gone = mark_copies(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def copied_documents(spark, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet"))
