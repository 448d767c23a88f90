"""Layer storage: the bronze, silver and gold tables of a run, as versioned Parquet folders.

Every write goes to a new folder ``<root>/<table>/<seq>-<id>`` and is recorded in a
small append-only commit log (``<root>/_commits``). A table is its latest ``replace``
commit plus every ``append`` commit after it. So:

* replacing silver or gold never deletes the previous version (a failed write leaves
  an unreferenced folder and the old version stays current);
* several tables can change in one commit: readers see all new ones or all old ones;
* the append-only raw layer is the list of its appended segments. Segments can be divided
  into folders by a value, so that a reader who knows the values opens only their folders;
* many small segments can be packed into large files. Earlier versions stay readable until
  their retention ends;
* an existing table elsewhere (e.g. a raw layer an earlier system wrote) can be
  registered as the base version without copying it;
* a commit may carry a tag (a stream's batch id), so a replayed batch can see that
  it was already committed.

Assumes one writer per root, like any single-table Parquet layout without a
transaction log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from tallyforge.session import shared_dir

COMMIT_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("table_name", StringType()),
        StructField("mode", StringType()),
        StructField("path", StringType()),
        StructField("rows", LongType()),
        StructField("tag", StringType()),
        StructField("committed_at", TimestampType()),
        StructField("folders", ArrayType(StringType())),
    ]
)


@dataclass(frozen=True)
class Commit:
    """One table's change. ``folders`` are the parts of a divided segment, None for an undivided one."""

    seq: int
    table_name: str
    mode: str
    path: str
    rows: int | None
    tag: str | None
    committed_at: dt.datetime
    folders: tuple[str, ...] | None = None

    def paths(self, values: Collection[str] | None = None) -> list[str]:
        """The Parquet folders that hold its rows, or those rows that can have one of the dividing values."""
        if self.folders is None:
            return [self.path] if self.path else []
        wanted = None if values is None else {f"part={value}" for value in values}
        return [f"{self.path}/{f}" for f in self.folders if wanted is None or f in wanted]


@dataclass(frozen=True)
class Packed:
    """How many files a table had before and after packing, and the version that still has the old ones."""

    files_before: int
    files_after: int
    earlier_version: int


class LayerStore:
    """Versioned tables under one root folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str, empty: bool = False):
        """Open the store at ``root``; ``empty`` skips reading the log of a root known to be new."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = [] if empty else self._load_log()
        self._made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "layers") -> "LayerStore":
        """A new, empty store in the session's shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}", empty=True)

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _hadoop(self, path: str):
        """A path and its file system, of whatever scheme the cluster knows."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _load_log(self) -> list[Commit]:
        log, system = self._hadoop(self.log_path)
        if not system.exists(log):
            return []
        rows = self.spark.read.schema(COMMIT_LOG).parquet(self.log_path).collect()
        commits = (Commit(r.seq, r.table_name, r.mode, r.path, r.rows, r.tag, r.committed_at, r.folders and tuple(r.folders)) for r in rows)
        return sorted(commits, key=lambda c: c.seq)

    @property
    def version(self) -> int:
        """The number of the last commit; tables can be read as they were after any commit."""
        return self._commits[-1].seq if self._commits else 0

    def _record(self, *changes: tuple) -> None:
        """Log the changes ``table, mode, path, rows, tag[, folders]`` as one commit: one file, so all or none of them count."""
        now = dt.datetime.now()
        new = [Commit(self.version + 1, *change[:5], now, *change[5:]) for change in changes]
        rows = [(c.seq, c.table_name, c.mode, c.path, c.rows, c.tag, c.committed_at, c.folders) for c in new]
        self.spark.createDataFrame(rows, COMMIT_LOG).coalesce(1).write.mode("append").parquet(self.log_path)
        self._commits += new

    def commits(self, table: str | None = None) -> list[Commit]:
        return [c for c in self._commits if table is None or c.table_name == table]

    def has_tag(self, tag: str) -> bool:
        return any(c.tag == tag for c in self._commits)

    def register(self, table: str, path: str) -> None:
        """Use existing Parquet data at ``path`` as the table's current version (read only)."""
        self.register_together({table: path})

    def register_together(self, paths: dict[str, str]) -> None:
        """Use existing Parquet data as the current versions of several tables, in one commit."""
        self._record(*((table, "replace", path, None, None) for table, path in paths.items()))

    def _write(self, table: str, df: DataFrame, divide_by: Column | None = None) -> tuple[str, int, tuple[str, ...] | None]:
        path = f"{self.root}/{table}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        counter = Observation(f"rows_{table}_{uuid.uuid4().hex[:12]}")
        if divide_by is not None:
            # Rebalancing gives each value few files of an even size, and a very common one several.
            df = df.withColumn("part", divide_by).hint("rebalance", "part")
        # Counted on top, as adaptive execution may cut off what lies below an empty shuffle.
        writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        self._made.add(path)
        if divide_by is None:
            writer.parquet(path)
            return path, int(counter.get.get("rows", 0)), None
        writer.partitionBy("part").parquet(path)
        folder, system = self._hadoop(path)
        folders = tuple(sorted(s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory()))
        return path, int(counter.get.get("rows", 0)), folders

    def replace(self, table: str, df: DataFrame, tag: str | None = None, divide_by: Column | None = None) -> int:
        """Write ``df`` as the table's new whole content; returns its row count."""
        path, rows, folders = self._write(table, df, divide_by)
        self._record((table, "replace", path, rows, tag, folders))
        return rows

    def replace_together(self, tables: dict[str, DataFrame], tag: str | None = None) -> dict[str, int]:
        """Give several tables new contents in one commit, once all are written; returns their row counts."""
        written = {table: self._write(table, df) for table, df in tables.items()}
        self._record(*((table, "replace", path, rows, tag) for table, (path, rows, _) in written.items()))
        return {table: rows for table, (_, rows, _) in written.items()}

    def append(self, table: str, df: DataFrame, tag: str | None = None, divide_by: Column | None = None) -> int:
        """Add ``df``'s rows to the table; returns their number. An empty append commits nothing but its tag."""
        path, rows, folders = self._write(table, df, divide_by)
        if rows or tag is not None:
            self._record((table, "append", path, rows, tag, folders))
        return rows

    def drop(self, table: str) -> None:
        """Make the table empty (earlier versions stay on disk, unreferenced)."""
        self._record((table, "drop", "", 0, None))

    def _segments(self, table: str, version: int | None = None) -> list[Commit]:
        current: list[Commit] = []
        for c in self.commits(table):
            if version is not None and c.seq > version:
                break
            current = [*current, c] if c.mode == "append" else [c]
        return current

    def paths(self, table: str, version: int | None = None, values: Collection[str] | None = None) -> list[str]:
        return [path for c in self._segments(table, version) for path in c.paths(values)]

    def exists(self, table: str) -> bool:
        return bool(self.paths(table))

    def read(self, table: str, schema: StructType, version: int | None = None, values: Collection[str] | None = None) -> DataFrame:
        """The table's rows, now or as of an earlier ``version``; an empty DataFrame when it was never written.

        With ``values``, divided segments give only the rows that have one of these dividing
        values, and the folders of others are not opened. Undivided segments give all rows.
        """
        return self._read_paths(self.paths(table, version, values), schema)

    def _read_paths(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_commits(self, commits: Collection[Commit], schema: StructType) -> DataFrame:
        """The rows that some commits wrote, all in one scan."""
        return self._read_paths([path for c in commits for path in c.paths()], schema)

    def last_commit(self, table: str) -> Commit | None:
        found = self.commits(table)
        return found[-1] if found else None

    def pack(self, table: str, schema: StructType, divide_by: Column | None = None) -> Packed:
        """Rewrite a table of many segments as few large files with the same rows.

        The packed files count only once they are all written. The version before stays
        readable until :meth:`remove_expired` finds its retention over.
        """
        earlier, rows = self.version, self.read(table, schema)
        before = len(rows.inputFiles())
        self.replace(table, rows if divide_by is not None else rows.hint("rebalance"), divide_by=divide_by)
        return Packed(before, len(self.read(table, schema).inputFiles()), earlier)

    def remove_expired(self, keep: dt.timedelta, now: dt.datetime | None = None) -> list[str]:
        """Remove the data of versions that were replaced longer than ``keep`` ago.

        Only folders that this store object has written itself are removed; the others are
        returned, for whoever owns them to remove. Data that any younger version uses stays.
        """
        oldest = (now or dt.datetime.now()) - keep
        used: set[str] = set()
        for table in {c.table_name for c in self._commits}:
            replaced = [c for c in self.commits(table) if c.mode != "append"]
            # The last version that was already replaced by then is over, like all before it.
            started = max((c.seq for c in replaced if c.committed_at <= oldest), default=0)
            used |= {c.path for c in self.commits(table) if c.seq >= started}
        expired = {c.path for c in self._commits if c.path} - used
        for path in expired & self._made:
            folder, system = self._hadoop(path)
            system.delete(folder, True)
        self._made -= expired
        return sorted(path for path in expired if self._exists(path))

    def _exists(self, path: str) -> bool:
        folder, system = self._hadoop(path)
        return system.exists(folder)
