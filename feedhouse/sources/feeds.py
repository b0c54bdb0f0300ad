"""Feed control tables: one header row per feed and its ordered column mapping.

Headers are normalised as column expressions: the load mode is the upper-cased
``load_type`` with NULL meaning FULL, and the key list is ``unique_keys`` split
on commas, trimmed, lower-cased, with empty names dropped. Only the small
control tables are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.types import FieldType, parse_type
from feedhouse.sources.dialects import CsvDialect, dialect

LOAD_MODES = ("FULL", "INCREMENTAL", "BULK", "APPEND")

# Raw destinations that exist as tracked raw tables.
RAW_DESTINATIONS = {
    "RAW.CUSTOMER": "raw_customers",
    "RAW.ORDERS": "raw_orders",
    "RAW.LINEITEM": "raw_lineitems",
    "RAW.PART": "raw_parts",
    "RAW.SUPPLIER": "raw_suppliers",
    "RAW.PARTSUPP": "raw_partsupps",
    "RAW.NATION": "raw_nations",
    "RAW.REGION": "raw_regions",
}


def destination_table(destination: str) -> str:
    """The warehouse table a ``RAW.<NAME>`` destination loads."""
    d = destination.strip().upper()
    if d in RAW_DESTINATIONS:
        return RAW_DESTINATIONS[d]
    return "raw_" + d.split(".")[-1].lower()


def normalised_headers(headers: DataFrame) -> DataFrame:
    """Headers with ``load_mode``, ``key_list`` and ``runs`` (active flag set and TRUE)."""
    keys = F.filter(F.transform(F.split(F.coalesce(F.col("unique_keys"), F.lit("")), ","),
                                lambda k: F.lower(F.trim(k))), lambda k: k != "")
    return headers.withColumns(
        {
            "load_mode": F.coalesce(F.upper(F.col("load_type")), F.lit("FULL")),
            "key_list": keys,
            "runs": F.coalesce(F.col("is_active"), F.lit(False)),
        }
    )


@dataclass(frozen=True)
class MappedColumn:
    name: str
    type_text: str

    @property
    def field_type(self) -> FieldType:
        return parse_type(self.type_text)


@dataclass(frozen=True)
class Feed:
    feed_id: int
    name: str | None
    source_path: str | None
    destination: str | None
    stage: str | None
    file_format: str | None
    load_mode: str
    keys: tuple[str, ...]
    active: bool
    columns: tuple[MappedColumn, ...] = field(default=())
    mapping_error: str | None = None

    @property
    def prefix(self) -> str | None:
        """Paths of this feed's files start with ``@<stage>/<source_path>``; a feed without either picks up none."""
        return None if self.stage is None or self.source_path is None else f"@{self.stage}/{self.source_path}"

    @property
    def dialect(self) -> CsvDialect:
        return dialect(self.file_format or "")

    @property
    def readable(self) -> bool:
        """Whether the feed names a known file format."""
        try:
            return bool(self.dialect)
        except ValueError:
            return False

    @property
    def table(self) -> str:
        return destination_table(self.destination or "")


def load_feeds(headers: DataFrame, columns: DataFrame) -> list[Feed]:
    """Every feed with its active mapping rows in column order."""
    mapping: dict[int, list[tuple[int, str, str]]] = {}
    active_cols = columns.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "feed_id", "column_order", "column_name", "column_type")
    for r in active_cols.collect():
        mapping.setdefault(r.feed_id, []).append((r.column_order, r.column_name, r.column_type))
    feeds = []
    for h in normalised_headers(headers).orderBy("feed_id").collect():
        cols, error = _mapped_columns(mapping.get(h.feed_id, []))
        feeds.append(
            Feed(h.feed_id, h.feed_name, h.source_path, h.destination, h.stage_name, h.file_format, h.load_mode, tuple(h.key_list), bool(h.runs), cols, error)
        )
    return feeds


def _mapped_columns(rows: list[tuple[int, str, str]]) -> tuple[tuple[MappedColumn, ...], str | None]:
    """Active mapping rows in column order; an unusable row invalidates the whole mapping.

    Fields bind by position, so a row without position, name or a known type
    cannot be skipped without shifting every later field.
    """
    if any(o is None or n is None or t is None for o, n, t in rows):
        return (), "an active mapping row lacks its position, name or type"
    positions = [o for o, _, _ in rows]
    if len(set(positions)) != len(positions):
        return (), "two active mapping rows share a position"
    cols = tuple(MappedColumn(n.strip().lower(), t) for _, n, t in sorted(rows))
    for c in cols:
        try:
            c.field_type
        except ValueError as e:
            return (), str(e)
    return cols, None


def feed_by_id(headers: DataFrame, columns: DataFrame, feed_id: int) -> Feed:
    for f in load_feeds(headers.where(F.col("feed_id") == feed_id), columns.where(F.col("feed_id") == feed_id)):
        return f
    raise LookupError(f"no feed {feed_id}")
