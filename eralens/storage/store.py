"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A commit then adds one small file to ``_log`` that lists the
folders of each table, and readers use the latest log entry. A job that fails midway therefore
leaves the last committed state readable, and nothing is ever overwritten or deleted. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from eralens.plans.joins import prepare_lookup
from eralens.storage.locations import Location

# The newest folders of a table are compacted when it has more than this many.
_MAX_FOLDERS = 16

_COMMIT_NO = "_commit_no"
_REMOVED = "_removed"


@dataclass
class _TableMetadata:
    """Commit log metadata for one table. ``folders`` maps name to size in bytes, oldest first."""

    schema: dict = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, int] = field(default_factory=dict)
    version: list[str] = field(default_factory=list)

    def rank(self) -> Column:
        """Rank a key's rows by latest commit or, if versioned, highest version then earliest commit."""
        return (
            struct(*self.version, -col(_COMMIT_NO)) if self.version else col(_COMMIT_NO)
        )

    def due_for_merging(self) -> list[str]:
        """Return the folders to compact, or an empty list if compaction is not due.

        Compaction starts at the oldest folder that is smaller than all later ones combined, so it
        at least doubles the size of a row's folder. A row is therefore rewritten only a
        logarithmic number of times, and small changes never cause a large base to be rewritten.
        """
        names = list(self.folders)
        sizes = list(self.folders.values())
        start_indices = [
            i for i, size in enumerate(sizes) if sum(sizes[i + 1 :]) > size
        ]
        if len(names) > _MAX_FOLDERS or (
            self.keys and len(names) > 2 and 0 in start_indices
        ):
            return names[min(start_indices, default=-2) :]
        return []


class Snapshot:
    """A consistent view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: Location, number: int, entry: dict):
        self._spark = spark
        self._root = root
        self._number = number
        self._tables = {
            name: _TableMetadata(**table) for name, table in entry["tables"].items()
        }
        self.stream_batch: int = entry["stream_batch"]
        # Small values committed atomically with the tables, such as a count of dropped lines.
        self.notes: dict = entry.get("notes", {})

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[Location]:
        """Return the folders that make up a table, oldest first."""
        return [self._root / f"{name}/{folder}" for folder in self._table(name).folders]

    def read(
        self, name: str, matching: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read a table, optionally keeping only rows that match a row of ``matching``.

        ``matching`` is applied at the scan, so looking up a batch does not shuffle the table. Its
        columns must be keys or be determined by the keys. ``within`` is a partition filter. If it
        holds for a row, it must also hold for any row that replaces or deletes that one.
        """
        table = self._table(name)
        if not table.folders:
            return self._spark.createDataFrame([], StructType.fromJson(table.schema))
        lookup_df = None if matching is None else prepare_lookup(matching.distinct())
        return self._visible(
            name, self._newest_rows(name, list(table.folders), lookup_df, within)
        )

    def _newest_rows(
        self,
        name: str,
        folders: list[str],
        lookup_df: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the rows and tombstones that are not superseded within these folders."""
        table = self._tables[name]
        key_conditions = [
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in table.keys
        ]

        def scan(folders: Sequence[str]) -> DataFrame:
            df = self._scan(name, folders)
            df = df if within is None else df.filter(within)
            return (
                df
                if lookup_df is None
                else df.join(lookup_df, lookup_df.columns, "left_semi")
            )

        def prepare_build_side(keys_df: DataFrame) -> DataFrame:
            return (prepare_lookup(keys_df) if lookup_df is None else keys_df).alias(
                "new"
            )

        df, delta_folders = scan(folders), folders[1:]
        if table.keys and delta_folders:
            df, candidates = df.alias("old"), scan(delta_folders)
            if table.version:
                # A late-arriving change can have a lower version than a row in the base folder.
                changed_keys = prepare_build_side(
                    candidates.select(*table.keys).distinct()
                )
                candidates = (
                    scan(folders)
                    .alias("old")
                    .join(changed_keys, key_conditions, "left_semi")
                )
            max_ranks = prepare_build_side(
                candidates.groupBy(*table.keys).agg(F.max(table.rank()).alias("_best"))
            )
            df = df.join(
                max_ranks, [*key_conditions, table.rank() < col("_best")], "left_anti"
            )
        return df.select(*StructType.fromJson(table.schema).names)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise LookupError(f"{self._root.uri} has no table named {name!r}")
        return self._tables[name]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        table_root = self._root / name
        reader = self._spark.read.schema(StructType.fromJson(self._tables[name].schema))
        return reader.option("basePath", table_root.uri).parquet(
            *(f"{table_root.pattern}/{folder}" for folder in folders)
        )

    def _visible(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        df = df.select(*StructType.fromJson(table.schema).names)
        return (
            df.filter(~col(_REMOVED)).drop(_COMMIT_NO, _REMOVED) if table.keys else df
        )


class Commit(Snapshot):
    """An open transaction. Changes are visible to its own ``read``, and to others once committed.

    Write methods return their rows read back from storage, so reusing them avoids recomputation.
    """

    def declare(self, name: str, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty keyed table, so that it can be read before it has rows."""
        self._tables[name] = _TableMetadata(schema.jsonValue(), list(keys))

    def append(
        self, name: str, df: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table."""
        self._tables.setdefault(name, _TableMetadata(partition_by=list(partition_by)))
        return self._extend(name, df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a table with ``df``."""
        self._tables[name] = _TableMetadata()
        return self._write(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        *,
        remove: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df``, superseding all earlier rows whose keys appear in it or in ``remove``.

        Only the delta is written, and it is merged with the older folders on read.
        """
        self._tables.setdefault(
            name, _TableMetadata(keys=list(keys), partition_by=list(partition_by))
        )
        delta_df = self._stamped(df)
        if remove is not None:
            delta_df = delta_df.unionByName(
                self._stamped(remove, True), allowMissingColumns=True
            )
        return self._extend(name, delta_df)

    def add_versions(
        self, name: str, df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
    ) -> DataFrame:
        """Add one row per key to a table that exposes each key's highest version by ``version_cols``.

        No stored row is looked up. Reads and compactions resolve versions, with null ranking lowest.
        """
        self._tables.setdefault(name, _TableMetadata(keys=list(keys))).version = list(
            version_cols
        )
        return self._extend(name, self._stamped(df))

    def _extend(self, name: str, df: DataFrame) -> DataFrame:
        written_df = self._write(name, df)
        table = self._tables[name]
        if folders_to_compact := table.due_for_merging():
            compacted_df = self._newest_rows(name, folders_to_compact)
            if table.keys and len(folders_to_compact) == len(table.folders):
                compacted_df = compacted_df.filter(~col(_REMOVED))
            for folder in folders_to_compact:
                del table.folders[folder]
            self._write(name, compacted_df)
        return written_df

    def _stamped(self, df: DataFrame, removed: bool = False) -> DataFrame:
        return df.withColumns({_COMMIT_NO: lit(self._number), _REMOVED: lit(removed)})

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        target = (self._root / name).fresh_child(f"write={self._number}-")
        df.write.partitionBy(*table.partition_by).parquet(target.uri)
        folder = target.uri.rpartition("/")[2]
        table.folders[folder] = target.byte_count()
        table.schema = df.schema.jsonValue()
        return self._visible(name, self._scan(name, [folder]))

    def log_entry(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        progress = {"stream_batch": self.stream_batch, "notes": self.notes}
        return json.dumps({**progress, "tables": tables})


class TableStore:
    """A folder of tables maintained by a single job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.root = Location(spark, path)
        entries = [
            name for name in (self.root / "_log").names() if name.endswith(".json")
        ]
        self._last_seen = max(
            (int(name.removesuffix(".json")) for name in entries), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed state. Use one snapshot for consistent reads across tables."""
        number, entry = self._newest()
        return Snapshot(self._spark, self.root, number, entry)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all changes made in the ``with`` block, or none if the block fails."""
        number, entry = self._newest()
        commit = Commit(self._spark, self.root, number + 1, entry)
        yield commit
        self._log_file(number + 1).write_text(commit.log_entry())

    def unused_folders(self) -> list[str]:
        """List superseded folders and those left by failed writes, for a retention policy to delete.

        Call this only while no writer is running, as an in-progress commit looks like a failed one.
        """
        _, entry = self._newest()
        return [
            f"{self.root.uri}/{name}/{folder}"
            for name, table in entry["tables"].items()
            for folder in (self.root / name).names()
            if folder not in table["folders"]
        ]

    def _log_file(self, number: int) -> Location:
        return self.root / f"_log/{number:012d}.json"

    def _newest(self) -> tuple[int, dict]:
        number = self._last_seen
        while self._log_file(number + 1).exists():
            number += 1
        self._last_seen = number
        if number == 0:
            return 0, {"stream_batch": -1, "tables": {}}
        return number, json.loads(self._log_file(number).read_text())
