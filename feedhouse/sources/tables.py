"""Reading the input tables of a warehouse root folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_regions",
    "raw_nations",
    "raw_customers",
    "raw_suppliers",
    "raw_parts",
    "raw_partsupps",
    "raw_orders",
    "raw_lineitems",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def raw_seeds(root: str) -> dict[str, str]:
    """Seed locations of the tracked raw tables and what they are loaded from, read in place by a warehouse."""
    return {name: table_path(root, name) for name in (*RAW_TABLES, "customer_batches", "landed_files")}
