"""Streaming reads of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table given as a folder or as a single file.

    A single file is matched by a pattern that only its own name fits, since the file source
    wants a folder or a pattern. New files under the table are picked up once.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path if is_dir else f"{path[:-1]}[{path[-1]}]")
