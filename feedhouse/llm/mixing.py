"""Mixing sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written, unused

#: Exponent on a source's share of documents: 1 keeps the shares, 0 makes all sources equal.
TEMPERATURE = 0.5


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE, epochs: float = 1.0) -> DataFrame:
    """The mean number of copies that each source's documents need: columns ``source`` and ``rate``.

    A source's share of the mix follows ``weights`` (``source``, ``weight``; one row per source; missing, null and
    negative ones count as 0) or, without weights, its number of documents to the power ``temperature``. The mix holds
    about ``epochs`` times as many rows as ``docs``. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("documents", F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
        sizes = sizes.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
    sizes = written(sizes, "source-sizes")
    whole = sizes.agg(F.sum("documents").alias("documents"), F.sum("weight").alias("weight")).first()
    scale = epochs * whole["documents"] / whole["weight"] if whole["weight"] else 0.0
    return sizes.select("source", (F.lit(scale) * F.col("weight") / F.col("documents")).alias("rate"))


def poisson_table(rate) -> F.Column:
    """Cumulative probabilities of a Poisson distribution as an array, from 0 copies to where the rest is below 1e-15."""
    most = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(state, k):
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.array_append(state["cdf"], F.element_at(state["cdf"], -1) + F.exp(log_p)).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, add)["cdf"]).otherwise(F.array(F.lit(2.0)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat and drop documents so that sources reach their weights, in a globally shuffled order.

    Each document's number of copies inverts a Poisson distribution, whose mean is its source's rate
    (:func:`source_rates`), at a hash of the seed, its id and its text. The same input gives the same copies after a
    lost executor or in a later run; rows repeated in full get equal numbers of copies. Returns the columns of
    ``docs`` and ``copy`` (from 1), which replaces a column of that name. Null ids, texts and sources are values like
    any other; an empty table stays empty.
    """
    columns = [name for name in docs.columns if name.lower() != "copy"]
    mix, chance, copies, place = (unused(name, columns) for name in ("mix", "chance", "copies", "place"))
    rates = source_rates(docs, weights, temperature, epochs)
    tables = rates.select(F.struct("source", poisson_table(F.col("rate")).alias("cdf")).alias(mix))
    identity = (F.lit(seed), "doc_id", "text")
    at = F.shiftrightunsigned(F.xxhash64(*identity), 11) / F.lit(float(1 << 53))
    return (
        docs.select(*columns, at.alias(chance))
        .join(tables, F.col("source").eqNullSafe(F.col(mix)["source"]))
        .withColumn(copies, F.size(F.filter(F.col(mix)["cdf"], lambda p: p <= F.col(chance)))).where(F.col(copies) > 0)
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias("copy"))
        .withColumn(place, F.xxhash64(*identity, "copy"))
        .repartition(place).sortWithinPartitions(place).drop(place)
    )


def mixed_documents(spark, root: str) -> DataFrame:
    """All documents mixed so that each source's share is flattened towards equal shares."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
