"""Tables as folders of immutable Parquet snapshots.

Spark's plain Parquet tables cannot be merged into, updated or overwritten
while being read, so every change publishes a new snapshot folder under the
table's location and readers pick the newest committed one:

* ``full-<seq>[-<tag>]`` replaces everything before it;
* ``append-<seq>[-<tag>]`` adds rows to the snapshot before it;
* ``patch-<seq>[-<tag>]`` replaces some parts of a table laid out by key.

A full snapshot of a large table that is merged by key may be laid out in parts by a hash of that key
(``full-<seq>-p<parts>.<keys>``). A merge then reads and writes only the parts it touches; the snapshots before it keep
serving the others. Parts of older snapshots may lack columns that newer ones have, which read as NULL.

A snapshot is committed once Spark's job commit has written ``_SUCCESS`` in
it, so a failed or interrupted write is never visible. The optional tag names
the unit of work that produced the snapshot (a file, a change batch, a run),
which lets a replayed unit be recognised and skipped. A table with no
snapshot yet may start from a seed location, read in place without copying.

Each table has one writer at a time. Old snapshots are never removed here, as
readers may still use them: :meth:`Warehouse.superseded` lists the folders that
the storage's own retention rule may drop.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"^(full|append|patch)-(\d{8})(?:-p(\d+)\.([\w.]+))?(?:-(.+))?$")
# Column that holds a row's part while it is written; it names the part's folder and is not part of the table.
PART = "_part"
# Bytes that a part should hold when a table is laid out, and the most parts of a table.
PART_BYTES, MAX_PARTS = 1 << 30, 2000
# Files that a part may have before all its rows are dealt out anew, which joins small files.
PART_FILES = 64


@dataclass(frozen=True)
class Layout:
    """How a table is dealt into parts: by a hash of its key columns."""

    parts: int
    keys: tuple[str, ...]

    def part(self) -> Column:
        """The part of a row. Rows without a key, which no merge ever matches, have one of their own after the others."""
        known = F.lit(True)
        for k in self.keys:
            known = known & F.col(k).isNotNull()
        return F.when(known, F.pmod(F.xxhash64(*self.keys), F.lit(self.parts))).otherwise(F.lit(self.parts)).cast("int")


@dataclass(frozen=True)
class Snapshot:
    kind: str
    seq: int
    tag: str | None
    path: str
    layout: Layout | None = None


class Warehouse:
    """A root folder holding one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None,
                 part_bytes: int = PART_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.part_bytes = part_bytes
        self._registered: set[str] = set()

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _is_committed(self, path: str) -> bool:
        p, fs = self._fs(f"{path}/_SUCCESS")
        return bool(fs.exists(p))

    def committed_folders(self, path: str) -> list[str]:
        """Sub-folders of ``path`` whose Spark write committed, oldest first by name."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        subs = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
        return [f"{path}/{n}" for n in subs if self._is_committed(f"{path}/{n}")]

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def tables(self) -> list[str]:
        """Names of the tables that have a snapshot here; folders for work in progress start with an underscore."""
        p, fs = self._fs(self.root)
        names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []
        return sorted(n for n in names if not n.startswith("_") and self.snapshots(n))

    def snapshots(self, name: str) -> list[Snapshot]:
        """Committed snapshots of a table, oldest first."""
        p, fs = self._fs(self.location(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            if not status.isDirectory():
                continue
            m = _SNAPSHOT.match(status.getPath().getName())
            if m is None:
                continue
            path = f"{self.location(name)}/{status.getPath().getName()}"
            if self._is_committed(path):
                layout = Layout(int(m.group(3)), tuple(m.group(4).split("."))) if m.group(3) else None
                found.append(Snapshot(m.group(1), int(m.group(2)), m.group(5), path, layout))
        return sorted(found, key=lambda s: s.seq)

    def _live(self, name: str, tag: str | None = None) -> list[Snapshot]:
        """The snapshots that make up the newest state of the table, or the state that the tagged one left."""
        snaps = self.snapshots(name)
        if tag is not None:
            snaps = snaps[: 1 + max(i for i, s in enumerate(snaps) if s.tag == tag)]
        fulls = [i for i, s in enumerate(snaps) if s.kind == "full"]
        return snaps[fulls[-1]:] if fulls else snaps

    def superseded(self, name: str) -> list[str]:
        """Folders of snapshots that the newest state of the table no longer reads, oldest first."""
        live = self._live(name)
        return [s.path for s in self.snapshots(name) if not live or s.seq < live[0].seq]

    def layout(self, name: str) -> Layout | None:
        """How the table is dealt into parts, or None when it must be rewritten whole."""
        live = self._live(name)
        return live[0].layout if live and all(s.kind != "append" for s in live) else None

    def _part_folders(self, live: Sequence[Snapshot]) -> dict[int, str]:
        """The newest folder of each part."""
        found = {}
        for snap in live:
            p, fs = self._fs(snap.path)
            for status in fs.listStatus(p):
                folder = status.getPath().getName()
                if folder.startswith(f"{PART}="):
                    found[int(folder.split("=")[1])] = f"{snap.path}/{folder}"
        return found

    def size(self, name: str) -> int:
        """Bytes of the table's newest state."""
        total = 0
        for path in self._paths(name):
            p, fs = self._fs(path)
            total += fs.getContentSummary(p).getLength()
        return total

    def tags(self, name: str) -> set[str]:
        """Tags of every committed snapshot: the units already applied to a table."""
        return {s.tag for s in self.snapshots(name) if s.tag}

    def committed_at(self, name: str, tag: str) -> dt.datetime:
        """When the newest snapshot with this tag was committed."""
        path = [s.path for s in self.snapshots(name) if s.tag == tag][-1]
        p, fs = self._fs(f"{path}/_SUCCESS")
        return dt.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000)

    # -- reading -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.snapshots(name)) or name in self.seeds

    def _paths(self, name: str, parts: Iterable[int] | None = None, tag: str | None = None) -> list[str]:
        """Folders that hold the table's newest state, or only the given parts of it."""
        live = self._live(name, tag)
        if not live:
            if name in self.seeds:
                return [self.seeds[name]]
            raise LookupError(f"table {name} does not exist")
        if live[0].layout:
            folders = self._part_folders([s for s in live if s.kind != "append"])
            wanted = sorted(folders) if parts is None else [n for n in parts if n in folders]
            return [folders[n] for n in wanted] + [s.path for s in live if s.kind == "append"]
        seed = [self.seeds[name]] if live[0].kind == "append" and name in self.seeds else []
        return seed + [s.path for s in live]

    def read(self, name: str, parts: Iterable[int] | None = None, tag: str | None = None) -> DataFrame:
        """The table as of its newest committed snapshot, or only the given parts of a table that has them.

        With ``tag``, the table as the work unit of that name left it. The newest snapshot that holds data decides the
        columns.
        """
        paths = self._paths(name, parts, tag)
        if len(paths) == 1 and parts is None:
            return self.spark.read.parquet(paths[0])
        return self.spark.read.schema(self.schema(name)).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema(name))

    def read_units(self, name: str, tags: Iterable[str]) -> DataFrame:
        """The rows that the snapshots with the given tags hold; none for tags that the table does not know."""
        wanted = set(tags)
        paths = [s.path for s in self.snapshots(name) if s.tag in wanted]
        return self.spark.read.schema(self.schema(name)).parquet(*paths) if paths else self.read(name).limit(0)

    def read_first(self, name: str) -> DataFrame:
        """The table as its first committed snapshot left it."""
        return self.spark.read.parquet(self.snapshots(name)[0].path)

    def schema(self, name: str) -> T.StructType:
        """The columns of the newest snapshot that holds data."""
        for snap in reversed(self._live(name)):
            p, fs = self._fs(snap.path)
            data = [st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith("_SUCCESS")]
            if data:
                first = f"{snap.path}/{data[0]}" if data[0].startswith(PART) else snap.path
                return self.spark.read.parquet(first).schema
        return self.spark.read.parquet(self.seeds[name]).schema

    # -- writing -----------------------------------------------------------
    def _next_path(self, name: str, kind: str, tag: str | None, layout: Layout | None = None) -> str:
        snaps = self.snapshots(name)
        p, fs = self._fs(self.location(name))
        seq = 1 + max([s.seq for s in snaps], default=0)
        if fs.exists(p):
            for status in fs.listStatus(p):
                m = _SNAPSHOT.match(status.getPath().getName())
                if m is not None:
                    seq = max(seq, int(m.group(2)) + 1)
        suffix = (f"-p{layout.parts}.{'.'.join(layout.keys)}" if layout else "") + (f"-{tag}" if tag else "")
        return f"{self.location(name)}/{kind}-{seq:08d}{suffix}"

    @staticmethod
    def _write(df: DataFrame, path: str, layout: Layout | None = None, in_place: DataFrame | None = None) -> int:
        """Write ``df`` to ``path`` and return the rows written, observed during the write.

        Rows given as ``in_place`` were read from parts of this layout and are written without a shuffle.
        """
        seen = Observation("written")
        if layout:
            # Spark evens out the files of the parts: it splits large ones and joins small ones.
            df = df.withColumn(PART, layout.part()).hint("rebalance", PART)
            if in_place is not None:
                df = df.unionByName(in_place.withColumn(PART, layout.part()))
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        (writer.partitionBy(PART) if layout else writer).parquet(path)
        return int(seen.get["rows"])

    def publish(self, name: str, df: DataFrame, tag: str | None = None, keys: Sequence[str] = ()) -> int:
        """Write ``df`` as the table's new full snapshot; returns its row count.

        The snapshot becomes visible only once its write has committed. Where the table has outgrown one part and is
        merged by ``keys``, the snapshot is laid out in parts.
        """
        parts = min(-(-self.size(name) // self.part_bytes), MAX_PARTS) if keys and self.exists(name) else 1
        layout = Layout(parts, tuple(keys)) if parts > 1 and all(re.fullmatch(r"\w+", k) for k in keys) else None
        rows = self._write(df, self._next_path(name, "full", tag, layout), layout)
        self._refresh(name)
        return rows

    def patch(self, name: str, df: DataFrame | None, tag: str | None = None, untouched: DataFrame | None = None) -> int:
        """Replace the parts that ``df`` holds rows of; None records the tag and leaves the table as it is.

        ``df`` must hold all rows of these parts, but for those that were read from them and did not change: these may be
        given as ``untouched``, and are then copied without a shuffle. Returns the rows written.
        """
        if df is None:
            return self._write(self.read(name).limit(0), self._next_path(name, "append" if self.layout(name) is None else "patch", tag))
        layout = self.layout(name)
        if untouched is not None and len(untouched.inputFiles()) > PART_FILES * layout.parts:
            df, untouched = df.unionByName(untouched), None
        rows = self._write(df, self._next_path(name, "patch", tag), layout, untouched)
        self._refresh(name)
        return rows

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> int:
        """Add the rows of ``df`` as an append snapshot; returns rows added.

        Columns take the table's types, missing ones are NULL, and new ones join the table.
        """
        if self.exists(name):
            have, held = {c.lower(): c for c in df.columns}, self.schema(name)
            known = {f.name.lower() for f in held.fields}
            df = df.select(
                *[(F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in held.fields],
                *[c for c in df.columns if c.lower() not in known])
        rows = self._write(df, self._next_path(name, "append", tag))
        self._refresh(name)
        return rows

    def compact(self, name: str, max_parts: int = 64) -> bool:
        """Rewrite a table read from many append snapshots as one full snapshot."""
        if len(self._live(name)) <= max_parts:
            return False
        self.publish(name, self.read(name), tag="compacted")
        return True

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table with the declared schema; False if it already exists."""
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True

    # -- views -------------------------------------------------------------
    def view_name(self, name: str) -> str:
        """What the session calls this warehouse's view; other warehouses open in the session have their own."""
        return f"{name}_{zlib.crc32(self.root.encode()):08x}"

    def register(self, name: str) -> str:
        """Expose the table as a temporary view that follows later snapshots; returns the view's name."""
        self._registered.add(name)
        self.read(name).createOrReplaceTempView(self.view_name(name))
        return self.view_name(name)

    def _refresh(self, name: str) -> None:
        if name in self._registered:
            self.register(name)

    def publish_view(self, name: str, sql: str) -> DataFrame:
        """Publish a live view; it re-reads the views it names whenever it is queried.

        The plain ``name`` leads to the view of the warehouse that published last, :meth:`view_name` always to this one's.
        """
        own = self.view_name(name)
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {own} AS {sql}")
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM {own}")
        return self.spark.table(own)
