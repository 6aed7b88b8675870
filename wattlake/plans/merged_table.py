"""A merge-on-read table, where the cost of a merge scales with the size of the changes rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.errors import WattlakeError
from wattlake.operators.merge import ARRIVED, ISSUED, PRIORITY, replay_changes
from wattlake.sources.scratch import MaterializedFrame, get_broadcast_limit
from wattlake.sources.tables import Table, WriteId, conform_to_schema

MERGE_NO = "_merge_no"
LOAD_NO = "_load_no"


class MergeOnReadSnapshot(NamedTuple):
    """A point-in-time snapshot of a ``MergeOnReadTable``, identified by its counts of ``loads`` and ``merges``."""

    loads: int
    merges: int
    stored: DataFrame
    pending: MaterializedFrame | None = None
    keys: Sequence[str] = ()
    previous: Mapping[str, str] | None = None

    def merged(self) -> DataFrame:
        """Return the base rows with the pending changes applied."""
        if self.pending is None:
            return self.stored
        return replay_changes(
            self.stored, self.pending, self.keys, previous=self.previous
        ).select(*self.stored.columns)


class MergeOnReadTable:
    """A base table plus a small change log that is applied at read time.

    A change affects only rows that arrived no later than it was issued. By default this is determined by call order,
    so loads and merges can run concurrently. Once the pending changes exceed ``fold_share`` of the base rows, or are
    too large to broadcast, the next write compacts them into the base table.

    Alternatively, every call supplies event times for its rows or changes, which makes the result independent of call
    order. Such changes are never compacted, because a row they apply to may still arrive late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        fold_share: float = 0.1,
        free_after: timedelta | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fold_share = fold_share
        self.stored = Table(spark, self.path, free_after=free_after)
        self.changes = Table(spark, f"{self.path}/changes", free_after=free_after)

    @property
    def version(self) -> int:
        """The total number of commits to the base table and the change log."""
        return self.stored.version + self.changes.version

    @property
    def schema(self) -> StructType:
        """The schema that appended rows must match."""
        return StructType(
            [
                column
                for column in self.stored.schema
                if column.name not in (ARRIVED, LOAD_NO)
            ]
        )

    def exists(self) -> bool:
        """Return whether the base table exists."""
        return self.stored.exists()

    def unused_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions or uncommitted writes."""
        return self.stored.unused_folders() + self.changes.unused_folders()

    def read(self) -> DataFrame:
        """Return the current table with all merges applied. Later writes do not affect the returned DataFrame."""
        return self.view().merged().drop(ARRIVED, LOAD_NO)

    def view(self) -> MergeOnReadSnapshot:
        """Snapshot the base rows and pending changes. Changes are read first so that a concurrent compaction loses none."""
        changes = self.changes.snapshot() if self.changes.exists() else None
        base = self.stored.snapshot()
        compacted_merges = base.notes.get("folded", 0)
        if changes is None or changes.notes["merges"] <= compacted_merges:
            return MergeOnReadSnapshot(base.version, compacted_merges, base.rows)
        merge_spec = changes.notes["how"]
        pending = MaterializedFrame(
            changes.rows.filter(F.col(MERGE_NO) > compacted_merges),
            *changes.notes["size"],
        )
        return MergeOnReadSnapshot(
            base.version,
            changes.notes["merges"],
            base.rows,
            pending,
            merge_spec["keys"],
            merge_spec["previous"],
        )

    def overwrite(
        self, df: DataFrame, *, check: Callable[[DataFrame], object] | None = None
    ) -> int:
        """Replace the data and schema, discarding all merges. See ``Table.overwrite`` for ``check``."""
        check_data_columns = check and (
            lambda written: check(written.drop(ARRIVED, LOAD_NO))
        )
        return self.stored.overwrite(
            self._stamped(df),
            check=check_data_columns,
            folded=self._merges(),
            timed=False,
        )

    def append(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        *,
        arrived: str | None = None,
    ) -> int:
        """Append rows like ``Table.append``. With event-time ordering, ``arrived`` names their timestamp column."""
        self._check_clock(timed=arrived is not None)
        count = self.stored.append(
            self._stamped(df, arrived), write_id, timed=arrived is not None
        )
        self._fold_if_due()
        return count

    def merge(
        self,
        source: MaterializedFrame,
        keys: Sequence[str],
        previous: Mapping[str, str] | None = None,
        write_id: WriteId | None = None,
        *,
        issued: str | None = None,
    ) -> int:
        """Record an ``upsert`` in the change log and return the number of changes.

        With event-time ordering, ``issued`` names the timestamp column of the changes. Any number of changes may then
        share a key, and among those that apply to a row, the one with the highest ``seq`` wins.
        """
        self._check_clock(timed=issued is not None)
        columns = [name for name in self.schema.names if name in source.frame.columns]
        conform_to_schema(source.frame.select(*columns), self.schema)
        merge_spec = {
            "keys": list(keys),
            "previous": dict(previous or {}),
            "columns": columns,
        }
        if self._has_pending() and self.changes.notes["how"] != merge_spec:
            self.fold()

        merge_no = self._merges() + 1
        merge_no_col = F.lit(merge_no).cast("long")
        ordering_columns = (
            {ISSUED: F.unix_micros(issued), PRIORITY: F.col("seq")}
            if issued
            else {ISSUED: merge_no_col, PRIORITY: merge_no_col}
        )
        change_records = source.frame.withColumns(
            {**ordering_columns, MERGE_NO: merge_no_col}
        ).select(*columns, *ordering_columns, MERGE_NO)
        has_pending = self._has_pending()
        pending_rows, pending_bytes = (
            self.changes.notes["size"] if has_pending else (0, 0)
        )
        write = self.changes.append if has_pending else self.changes.overwrite
        count = write(
            change_records,
            write_id,
            merges=merge_no,
            how=merge_spec,
            size=[pending_rows + source.rows, pending_bytes + source.bytes],
        )
        self._fold_if_due()
        return count

    def fold(self) -> int:
        """Compact the table: rewrite all rows with the pending changes applied, so readers no longer have to merge them."""
        self._check_clock(timed=False)
        snapshot = self.view()
        if snapshot.pending is None:
            return 0

        def apply_pending_changes(_: DataFrame) -> DataFrame:
            if self.stored.version != snapshot.loads:
                raise FileExistsError(
                    f"{self.path} has changed since its merges were read"
                )
            return snapshot.merged()

        return self.stored.rewrite(apply_pending_changes, folded=snapshot.merges)

    def _merges(self) -> int:
        return self.changes.notes.get("merges", 0)

    def _has_pending(self) -> bool:
        return self._merges() > self.stored.notes.get("folded", 0)

    def _stamped(self, df: DataFrame, arrived: str | None = None) -> DataFrame:
        metadata_columns: dict[str, Column] = {
            ARRIVED: (
                F.unix_micros(arrived)
                if arrived
                else F.lit(self._merges() + 1).cast("long")
            ),
            LOAD_NO: F.lit(self.stored.version + 1).cast("long"),
        }
        return df.withColumns(metadata_columns)

    def _check_clock(self, timed: bool) -> None:
        if self.stored.notes.get("timed", timed) != timed:
            raise WattlakeError(
                f"{self.path} orders its rows and changes by {'calls' if timed else 'their own times'}"
            )

    def _fold_if_due(self) -> None:
        if self._has_pending() and not self.stored.notes.get("timed"):
            pending_rows, pending_bytes = self.changes.notes["size"]
            if (
                pending_rows > self.fold_share * self.stored.size
                or pending_bytes > get_broadcast_limit(self.spark)
            ):
                # On a write conflict, the concurrent writer runs the compaction instead.
                with suppress(FileExistsError):
                    self.fold()
