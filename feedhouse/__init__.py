"""feedhouse: metadata-driven file ingestion and warehouse modelling on Spark.

Control tables describe feeds; the engine parses each feed's landed delimited
files into typed rows, quarantines records that do not fit, keeps one row per
key, applies the feed's load mode (FULL, INCREMENTAL, BULK, APPEND or true
Type 2 history) to a tracked table, and audits every run. Dimension, fact and
report models are built on top of the tracked raw tables.
"""

__version__ = "0.1.0"
