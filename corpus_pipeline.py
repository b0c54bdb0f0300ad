"""From raw documents to packed training sequences, in stages that each work on all that the stage before has kept.

Every stage takes the session, its documents and the folder of the input tables. :func:`run` writes each result as
Parquet in the session's shared folder and reads it back for the next stage. Extra columns of the documents stay, unless
an operator gives its own result that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written
from feedhouse.llm.language import UNDETERMINED, identify_languages
from feedhouse.llm.mixing import mix_sources
from feedhouse.llm.near_duplicates import drop_near_duplicates
from feedhouse.llm.packing import pack_documents
from feedhouse.llm.repeats import remove_repeats

#: From this score on, a predicted language replaces a given label. Nearly all rightly labelled texts score higher.
CLEAR_SCORE = 0.3


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language; label the others by their text, but keep a given label in close calls."""
    found = identify_languages(docs, docs, docs.columns).where(F.col("lang_pred") != UNDETERMINED)
    label = F.when(F.col("score") >= CLEAR_SCORE, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))
    return found.withColumn("lang", label).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that several documents share; a document that held nothing else goes."""
    changed = F.size("removed") > 0
    # Characters that a cut has halved go; a genuine "\ufffd" steps aside for that moment.
    mark, aside, text = F.lit("\ufffd"), F.lit("\ufdd0"), F.col("kept").cast("string")
    left = F.replace(F.replace(F.make_valid_utf8(F.replace(text, mark, aside)), mark, F.lit("")), aside, mark)
    cut = remove_repeats(docs).where(~changed | F.col("kept").cast("string").rlike("\\S"))
    return cut.withColumn("text", F.when(changed, left).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that sources weigh more evenly."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("keep languages", keep_languages),
    ("drop near-duplicates", keep_one_of_each_group),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
