from datetime import timedelta

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import MissingInputError, SchemaConflictError
from wattlake.session import run_concurrently
from wattlake.sources.layouts import DailyPartitioning
from wattlake.sources.standard_tables import StandardTable
from wattlake.sources.tables import Table, WriteId

SCHEMA = "id long, name string"


@pytest.fixture
def table(spark, lake):
    names_table = lake.table("names")
    names_table.overwrite(frame(spark, SCHEMA, [(1, "one")]))
    return names_table


def test_missing_table_raises_descriptive_error(lake):
    with pytest.raises(MissingInputError, match="there is no table"):
        lake.silver.read()


def test_overwrite_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    assert table.overwrite(snapshot_df.withColumn("id", F.col("id") + 1)) == 1
    assert_rows_equal(Table(spark, table.path).read(), [(2, "one")])
    assert_rows_equal(snapshot_df, [(1, "one")])
    assert table.unused_folders() == snapshot_folders


def test_append_matches_columns_by_name(spark, table):
    table.append(frame(spark, "name string, id long", [("two", 2)]))
    table.append(frame(spark, "id long", [(3,)]))
    table.compact()
    assert_rows_equal(table.read(), [(1, "one"), (2, "two"), (3, None)])
    assert len(table.folders()) == 1


def test_append_rejects_type_mismatches_and_extra_columns(spark, table):
    with pytest.raises(SchemaConflictError) as exc_info:
        table.append(
            frame(spark, "id int, name string, extra string", [(2, "two", "")])
        )
    assert list(exc_info.value.conflicts) == ["extra", "id"]
    assert_rows_equal(table.read(), [(1, "one")])


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost a task"):
        table.rewrite(
            lambda df: df.union(df.filter(F.raise_error(F.lit("lost a task")).isNull()))
        )
    assert_rows_equal(table.read(), [(1, "one")])


def test_append_is_idempotent_per_write_id(spark, table):
    df = frame(spark, SCHEMA, [(2, "two")])
    write_ids = [
        WriteId("a", 0),
        WriteId("a", 1),
        WriteId("a", 0),
        WriteId("a", 1),
        WriteId("b", 0),
    ]
    assert [
        Table(spark, table.path).append(df, write_id) for write_id in write_ids
    ] == [1, 1, 0, 1, 1]
    assert table.read().count() == 4


def test_reopened_table_resolves_latest_version(spark, table):
    for _ in range(11):
        table.clear()
    assert Table(spark, table.path).version == 12


def test_rewrite_fails_on_concurrent_commit(spark, table):
    def commit_conflicting_append(df):
        Table(spark, table.path).append(frame(spark, SCHEMA, [(2, "two")]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(commit_conflicting_append)
    assert_rows_equal(table.read(), [(1, "one"), (2, "two")])


def test_rewrite_reads_only_affected_partitions(spark, lake):
    partitioned_table = lake.table("days", DailyPartitioning("time"))
    partitioned_table.overwrite(
        frame(spark, "time timestamp", [(at(1),), (at(23.9),), (at(24),), (None,)])
    )
    partitioned_table.rewrite(
        lambda df: df.limit(0), frame(spark, "time timestamp", [(at(12),), (None,)])
    )
    assert_rows_equal(partitioned_table.read(), [(at(24),)])


def test_concurrent_appends_all_commit(spark, table):
    df = frame(spark, SCHEMA, [(2, "two")])
    run_concurrently(spark, *[lambda: Table(spark, table.path).append(df)] * 6)
    assert table.read().count() == 7


def test_streaming_appends_auto_compact_and_delete_only_their_own_folders(spark, table):
    preexisting_folders = table.folders()
    sink = Table(spark, table.path, free_after=timedelta(0))
    for batch_id in range(100):
        sink.append(
            spark.range(batch_id + 2, batch_id + 3, numPartitions=1),
            WriteId("stream", batch_id),
        )
    assert (
        len(sink.folders()) <= sink.max_folders
        and sink.unused_folders() == preexisting_folders
    )
    assert_rows_equal(sink.read().select("id"), zip(range(1, 102)))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_standard_table_is_readable_directly_by_path(spark, lake, table_format):
    table = StandardTable(spark, lake.path("plain"), table_format)
    for _ in range(2):
        table.overwrite(frame(spark, SCHEMA, [(1, "one")]))
        table.append(frame(spark, "id long", [(2,)]))
        table.rewrite(lambda df: df.withColumn("id", -F.col("id")))
    with pytest.raises(Exception, match="lost a task"):
        table.rewrite(
            lambda df: df.filter(F.raise_error(F.lit("lost a task")).isNull())
        )
    assert_rows_equal(
        pyarrow.dataset.dataset(table.path, format=table_format).to_table(),
        [(-1, "one"), (-2, None)],
    )
    assert len(table.unused_folders()) >= 3


def test_extreme_timestamps_round_trip(spark, lake):
    rows = [(at(days=-700_000),), (at(days=-50_000, micros=1),), (at(days=2_000_000),)]
    lake.bronze.overwrite(frame(spark, "time timestamp", rows))
    assert_rows_equal(lake.bronze.read(), rows)
