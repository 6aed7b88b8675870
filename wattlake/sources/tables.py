"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, exposes partial writes and does not enforce a schema on
append. Each change is therefore a regular Spark write to a new folder, committed by a small version file that lists
the table's current folders. A change that fails before that file is created is never visible to readers.

Appends can run concurrently. Any other change fails if another writer commits first.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.errors import MissingInputError, SchemaConflictError
from wattlake.sources import files
from wattlake.sources.layouts import DailyPartitioning


class WriteId(NamedTuple):
    """Idempotency key for a write: a writer name and a sequence number that increases with each of its writes."""

    writer: str
    number: int = 0


class Snapshot(NamedTuple):
    """A table's ``rows`` and custom metadata (``notes``) at a single ``version``."""

    version: int
    rows: DataFrame
    notes: Mapping


@dataclass(frozen=True)
class _VersionMetadata:
    """Contents of a version file. ``folders`` maps each folder to its approximate row count.

    ``writers`` maps each writer to the sequence number of its last write, and ``counts`` to that write's row count.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    writers: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class _WriteResult(NamedTuple):
    schema: StructType
    folders: list[str]
    rows: int


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a DataFrame to ``schema`` by column name, filling missing columns with nulls.

    Raises ``SchemaConflictError`` for an extra column or a type mismatch, even if the values could be cast.
    """
    expected_types = {column.name: column.dataType.simpleString() for column in schema}
    conflicts = {
        name: (
            f"is {dtype}, not {expected_types[name]}"
            if name in expected_types
            else "is not a column of the table"
        )
        for name, dtype in df.dtypes
        if expected_types.get(name) != dtype
    }
    if conflicts:
        raise SchemaConflictError(conflicts)
    missing_cols = {
        column.name: F.lit(None).cast(column.dataType)
        for column in schema
        if column.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.names)


class Table:
    """A versioned Parquet table. Write methods return the number of rows written, or the original count on a retry.

    An append that leaves a partition with more than ``max_folders`` folders compacts the small ones. If ``free_after``
    is set, folders written by this instance are deleted once they have been unreferenced for that long, so reads must
    finish within that time. Nothing else is deleted; ``unused_folders`` lists what a retention job can remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: DailyPartitioning | None = None,
        *,
        max_folders: int = 16,
        free_after: timedelta | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.max_folders = max_folders
        self.free_after = free_after
        self._known: _VersionMetadata | None = None
        # Maps each folder committed by this instance to the time it became unreferenced (infinity while in use).
        self._own_folders: dict[str, float] = {}

    @property
    def version(self) -> int:
        """The current version, which equals the number of commits."""
        return self._current().number

    @property
    def size(self) -> int:
        """The approximate row count, taken from metadata without scanning the table."""
        return sum(self._current().folders.values())

    @property
    def notes(self) -> Mapping:
        """Custom metadata that writers have committed along with their data."""
        return self._current().notes

    @property
    def schema(self) -> StructType:
        """The table schema, which is enforced on append."""
        schema_json = self._current().schema
        if schema_json is None:
            raise MissingInputError(f"there is no table at {self.path}")
        return StructType.fromJson(schema_json)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether the write identified by ``write_id`` has already been committed."""
        return (
            write_id is not None
            and self._current().writers.get(write_id.writer, -1) >= write_id.number
        )

    def folders(self) -> list[str]:
        """List the Parquet folders in the current version, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def unused_folders(self) -> list[str]:
        """List the folders that belong only to earlier versions or uncommitted writes."""
        active = {folder.partition("/")[0] for folder in self._current().folders}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path, "data-")
            if name not in active
        ]

    def read(self, pruning_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions that the rows of ``pruning_df`` fall in.

        Later commits do not affect the returned DataFrame.
        """
        folders = self._current().folders
        return self._scan(folders.keys() - self._untouched(folders, pruning_df))

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of the current version's rows and custom metadata."""
        current = self._current()
        return Snapshot(current.number, self._scan(current.folders), current.notes)

    def overwrite(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        check: Callable[[DataFrame], object] | None = None,
        **notes,
    ) -> int:
        """Overwrite the data and schema. ``check`` validates the staged rows first and can raise to abort."""
        if self.has_applied(write_id):
            return self._count_of(write_id)
        base = self._current()
        staged = self._write(df)
        if check:
            check(self._scan(staged.folders, df.schema))
        return self._publish(base, staged, {}, write_id, notes)

    def append(self, df: DataFrame, write_id: WriteId | None = None, **notes) -> int:
        """Append rows, or raise ``SchemaConflictError`` and write nothing. The first write sets the schema."""
        if self.has_applied(write_id):
            return self._count_of(write_id)
        staged = self._write(
            conform_to_schema(df, self.schema) if self.exists() else df
        )
        while True:
            base = self._current()
            with suppress(FileExistsError):
                self._publish(base, staged, base.folders, write_id, notes)
                break
        # On a commit conflict, leave compaction to the next append.
        with suppress(FileExistsError):
            self._pack()
        return staged.rows

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        pruning_df: DataFrame | None = None,
        write_id: WriteId | None = None,
        **notes,
    ) -> int:
        """Replace the rows of ``read(pruning_df)`` with their ``transform``, leaving other partitions unchanged."""
        if self.has_applied(write_id):
            return self._count_of(write_id)
        base = self._current()
        retained_folders = self._untouched(base.folders, pruning_df)
        updated_df = transform(self._scan(base.folders.keys() - retained_folders))
        return self._publish(
            base,
            self._write(conform_to_schema(updated_df, self.schema)),
            retained_folders,
            write_id,
            notes,
        )

    def compact(self) -> int:
        """Rewrite the table into one folder per partition."""
        return self.rewrite(lambda df: df)

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self._publish(self._current(), _WriteResult(self.schema, [], 0), {}, None, {})

    def _count_of(self, write_id: WriteId) -> int:
        """Return a committed write's row count. Only a writer's last write can be retried, so older ones return 0."""
        current = self._current()
        return (
            current.counts.get(write_id.writer, 0)
            if current.writers[write_id.writer] == write_id.number
            else 0
        )

    def _write(self, df: DataFrame) -> _WriteResult:
        """Stage rows in a new folder that is invisible to readers until it is committed."""
        folder = f"data-{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        observation = Observation()
        row_count = F.count("*").alias("rows")
        if not self.layout:
            df.observe(observation, row_count).write.parquet(target)
            return _WriteResult(df.schema, [folder], observation.get["rows"])
        partition_col = f"{self.layout.column}_part"
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        balanced_df = (
            df.withColumn(partition_col, self.layout.label())
            .hint("rebalance", partition_col)
            .observe(observation, row_count)
        )
        balanced_df.sortWithinPartitions(
            partition_col, self.layout.column
        ).write.partitionBy(partition_col).parquet(target)
        partitions = files.list_names(self.spark, target, f"{partition_col}=")
        return _WriteResult(
            df.schema,
            [f"{folder}/{name}" for name in partitions],
            observation.get["rows"],
        )

    def _publish(
        self,
        base: _VersionMetadata,
        staged: _WriteResult,
        retained_folders: dict[str, int],
        write_id: WriteId | None,
        notes: dict,
    ) -> int:
        """Commit a new version. Raises ``FileExistsError`` if another writer has committed since ``base``."""
        new_folders = {
            folder: math.ceil(staged.rows / len(staged.folders))
            for folder in staged.folders
            if staged.rows
        }
        writers = base.writers | (
            {write_id.writer: write_id.number} if write_id else {}
        )
        counts = base.counts | ({write_id.writer: staged.rows} if write_id else {})
        schema = staged.schema.jsonValue()
        version = _VersionMetadata(
            base.number + 1,
            schema,
            retained_folders | new_folders,
            writers,
            counts,
            base.notes | notes,
        )
        files.create_file(
            self.spark,
            self._version_path(version.number),
            json.dumps(asdict(version)).encode(),
        )
        self._known = version
        if self.free_after is not None:
            self._own_folders |= dict.fromkeys(staged.folders, math.inf)
            self._free_own_folders()
        return staged.rows

    def _free_own_folders(self) -> None:
        now = time.monotonic()
        for folder in set(self._own_folders) - self._current().folders.keys():
            self._own_folders[folder] = min(self._own_folders[folder], now)
            if now - self._own_folders[folder] >= self.free_after.total_seconds():
                files.remove_owned_folder(self.spark, f"{self.path}/{folder}")
                del self._own_folders[folder]

    def _pack(self) -> None:
        """Compact small folders. Skipping any larger than all smaller ones combined limits rewrites to O(log n) per row."""
        base, by_partition, to_compact = self._current(), defaultdict(list), []
        for folder in sorted(base.folders, key=base.folders.get):
            by_partition[folder.partition("=")[2]].append(folder)
        for folders in by_partition.values():
            if len(folders) > self.max_folders:
                while len(folders) > 2 and base.folders[folders[-1]] > sum(
                    map(base.folders.get, folders[:-1])
                ):
                    folders.pop()
                to_compact += folders
        if to_compact:
            retained_folders = {
                folder: base.folders[folder]
                for folder in base.folders.keys() - to_compact
            }
            self._publish(
                base, self._write(self._scan(to_compact)), retained_folders, None, {}
            )

    def _untouched(
        self, folders: dict[str, int], pruning_df: DataFrame | None
    ) -> dict[str, int]:
        """Return the folders that can be pruned. An unpartitioned folder may hold any row, so it is never pruned."""
        if (
            pruning_df is None
            or not self.layout
            or self.layout.column not in pruning_df.columns
        ):
            return {}
        partitions = {folder: folder.partition("=")[2] for folder in folders}
        affected = (
            self.layout.labels_of(pruning_df) if any(partitions.values()) else set()
        )
        return {
            folder: folders[folder]
            for folder, partition in partitions.items()
            if partition and partition not in affected
        }

    def _scan(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in sorted(folders))
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/_versions/v{version:010d}.json"

    def _current(self) -> _VersionMetadata:
        if self._known is None or files.exists(
            self.spark, self._version_path(self._known.number + 1)
        ):
            latest = files.get_last_entry_name(
                self.spark, f"{self.path}/_versions", "v"
            )
            metadata = (
                json.loads(
                    files.read_bytes(self.spark, f"{self.path}/_versions/{latest}")
                )
                if latest
                else {}
            )
            self._known = _VersionMetadata(**metadata)
        return self._known
