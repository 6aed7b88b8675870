from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import SchemaConflictError, WattlakeError
from wattlake.plans.merged_table import MergeOnReadTable
from wattlake.sources.scratch import materialize

SCHEMA = "seq long, key int, value int"


def reference_upsert(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    updates = {key: value for _, key, value in changes if key is not None}
    existing_keys = {key for _, key, _ in rows if key is not None}
    return [(seq, key, updates.get(key, value)) for seq, key, value in rows] + [
        c for c in changes if c[1] not in existing_keys
    ]


def test_merge_writes_only_changes_until_compaction(spark, lake):
    df = spark.range(20_000).select(
        F.col("id").alias("seq"), F.col("id").alias("key"), F.lit(0).alias("value")
    )
    lake.silver.overwrite(df)
    base_dirs = lake.silver.stored.folders()
    lake.silver.merge(
        materialize(df.filter("key % 200 = 0").withColumn("value", F.lit(1))), ["key"]
    )
    assert lake.silver.stored.folders() == base_dirs and lake.silver.changes.size == 100
    lake.silver.merge(
        materialize(df.filter("key % 8 = 1").withColumn("value", F.lit(2))), ["key"]
    )
    assert lake.silver.view().pending is None
    assert_rows_equal(
        lake.silver.read().groupBy("value").count(), [(0, 17_400), (1, 100), (2, 2500)]
    )


@pytest.mark.parametrize("fold_share", [100, 0.7])
def test_interleaved_writes_and_merges_apply_in_order(spark, lake, fold_share):
    rng = Random(0)
    table = MergeOnReadTable(spark, lake.path("merged"), fold_share=fold_share)
    expected = []
    for step, operation in enumerate("OMMAMAMOAMM"):
        keys = rng.sample([None, *range(9)], 4)
        rows = [
            (10 * step + n, key, rng.choice([None, step])) for n, key in enumerate(keys)
        ]
        batch_df = frame(spark, SCHEMA, rows).coalesce(1)
        if operation == "M":
            table.merge(materialize(batch_df), ["key"])
            expected = reference_upsert(expected, rows)
        else:
            (table.overwrite if operation == "O" else table.append)(batch_df)
            expected = rows if operation == "O" else expected + rows
        assert_rows_equal(table.read(), expected)


def test_merges_on_different_keys_apply_in_order(spark, lake):
    table = MergeOnReadTable(spark, lake.path("merged"), fold_share=100)
    table.overwrite(frame(spark, SCHEMA, [(1, 1, 0), (2, 2, 0)]))
    table.merge(materialize(frame(spark, SCHEMA, [(3, 1, 5)])), ["key"])
    table.merge(materialize(frame(spark, SCHEMA, [(4, 9, 5)])), ["value"])
    with pytest.raises(SchemaConflictError):
        table.merge(
            materialize(frame(spark, "key int, value string", [(2, "text")])), ["key"]
        )
    assert_rows_equal(table.read(), [(1, 9, 5), (2, 2, 0)])


def test_event_time_merge_applies_highest_seq_change_issued_since_arrival(either, lake):
    rng = Random(1)
    table = MergeOnReadTable(either, lake.path("timed"))
    rows, changes = (
        [(seq, max(0, seq - 70), seq, at(rng.randrange(9))) for seq in range(n)]
        for n in (80, 84)
    )
    changes = [(seq, key - key % 2, -value, time) for seq, key, value, time in changes]
    for batch_slice in (slice(0, None, 2), slice(1, None, 2)):
        table.append(
            frame(either, f"{SCHEMA}, came timestamp", rows[batch_slice]),
            arrived="came",
        )
        table.merge(
            materialize(
                frame(either, f"{SCHEMA}, issued timestamp", changes[batch_slice])
            ),
            ["key"],
            issued="issued",
        )

    def get_applicable_values(key, time):
        return [
            value
            for _, change_key, value, issued_at in changes
            if change_key == key and issued_at >= time
        ]

    expected = [
        (key, [value, *get_applicable_values(key, time)][-1])
        for _, key, value, time in rows
    ]
    for key in {change[1] for change in changes}:
        first_issued_at = min(change[3] for change in changes if change[1] == key)
        if not any(row[1] == key and row[3] <= first_issued_at for row in rows):
            expected.append((key, get_applicable_values(key, first_issued_at)[-1]))
    assert_rows_equal(table.read().select("key", "value"), expected)
    with pytest.raises(WattlakeError, match="their own times"):
        table.fold()
