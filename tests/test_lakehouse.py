import pytest

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import AmbiguousMergeError
from wattlake.operators import medallion, merge
from wattlake.operators.gate import QualityGate
from wattlake.plans import lakehouse
from wattlake.plans.incremental import DailySilver, correct_and_refresh_gold
from wattlake.schemas import LANDED_READING_SCHEMA, READING_SCHEMA


def readings(spark, *rows):
    return frame(
        spark,
        f"seq long, {READING_SCHEMA}",
        [(seq, *row) for seq, row in enumerate(rows)],
    )


def test_correction_overwrites_all_readings_for_meter(spark, lake):
    replayed = [
        (*row, at(micros=n))
        for n in range(6)
        for row in [("A", "Hall A", 18.5), ("B", "Hall B", 22.1)]
    ]
    corrections = readings(
        spark,
        ("A", "Hall A", 45.3, at(1)),
        ("E", "Hall E", 27.8, at(1)),
        ("B", None, 1.0, at(1)),
    )
    lakehouse.run_lakehouse(
        readings(spark, *replayed, (None, "Hall A", 1.0, at())), corrections, lake
    )
    report = QualityGate().enforce(lake.silver.read())
    assert (report.row_count, report.duplicate_meter_ids) == (13, 10)
    assert (
        lake.incomplete_readings.read().count()
        == lake.incomplete_corrections.read().count()
        == 1
    )
    assert_rows_equal(
        lake.gold.read(),
        [
            ("Hall A", 6, 45.3, 271.8, 45.3, 45.3),
            ("Hall B", 6, 22.1, 132.6, 22.1, 22.1),
            ("Hall E", 1, *[27.8] * 4),
        ],
    )


def test_strict_bronze_load_parses_timestamps_and_raises_on_null(spark):
    schema = "seq long, meter_id string, building string, consumption_kwh double, timestamp string, note string"
    rows = [
        (1, "", "Hall", -8.0, "2026-03-02T00:00:00.000001", "x"),
        (2, "A", None, 1.0, "2026-03-02T00:00:00", ""),
    ]
    assert_rows_equal(
        medallion.to_bronze(frame(spark, schema, rows[:1]), "timestamp"),
        [(1, "", "Hall", -8.0, at(micros=1))],
    )
    with pytest.raises(Exception, match="reading 2 is incomplete"):
        medallion.to_bronze(frame(spark, schema, rows), "timestamp").count()


def test_silver_deduplicates_before_filtering_invalid_readings(spark):
    rows = [
        ("A", "Hall", -1.0, at()),
        ("A", "Hall", 2.0, at()),
        ("", "", 3.0, None),
        ("", "", 4.0, None),
    ]
    assert_rows_equal(
        medallion.to_silver(readings(spark, *rows)), [(2, "", "", 3.0, None)]
    )


def test_upsert_follows_sql_merge_semantics(either):
    target = frame(
        either, "key string, value int", [("M1", 1), ("M1", 2), ("M2", 3), (None, 4)]
    )
    source = frame(
        either, "key string, value int", [("M1", None), ("M5", 5), ("M5", 6), (None, 7)]
    )
    expected = [
        ("M1", None, "updated"),
        ("M1", None, "updated"),
        ("M2", 3, "kept"),
        (None, 4, "kept"),
    ]
    expected += [("M5", 5, "inserted"), ("M5", 6, "inserted"), (None, 7, "inserted")]
    assert_rows_equal(merge.upsert(target, source, ["key"]), expected)


def test_merge_is_ambiguous_only_when_duplicate_source_keys_match_target(spark, lake):
    lakehouse.build_silver(readings(spark, ("A", "Hall", 1.0, at())), lake.silver)
    with pytest.raises(AmbiguousMergeError) as exc_info:
        lakehouse.merge_into(
            lake.silver,
            readings(spark, *[("A", "Hall", 2.0, at())] * 2),
            latest_wins=False,
        )
    assert_rows_equal(exc_info.value.conflicts, [("A", 2, 1, 0, 1)])
    assert lake.silver.version == 1
    assert (
        lakehouse.merge_into(
            lake.silver,
            readings(spark, *[("B", "Hall", 2.0, at())] * 2),
            latest_wins=False,
        )
        == 2
    )
    assert lake.silver.read().count() == 3


def test_appends_continue_after_rejected_batch(spark, lake):
    batch = readings(spark, ("A", "Hall", 1.0, at()))
    lake.silver.overwrite(batch)
    batches = [batch.withColumn("note", batch.building), batch.drop("reading_ts")]
    assert_rows_equal(
        lakehouse.try_append_batches(lake.silver, batches),
        [(1, False, "note", 1, 0), (2, True, "", 2, 1)],
    )


def test_failing_batch_is_quarantined_in_full(spark, lake):
    rows = [
        (1, 1, "A", "Hall", 1.0),
        (2, 1, "B", "Hall", 0.0),
        (3, 2, "A", "Hall", 5.0),
    ]
    lakehouse.promote_passing_batches(
        frame(spark, LANDED_READING_SCHEMA, [(*row, at(), at()) for row in rows]), lake
    )
    assert_rows_equal(
        lake.quarantine.read().select("seq", "verdict"),
        [(1, "bad_values"), (2, "bad_values")],
    )
    assert_rows_equal(lake.silver.read().select("seq"), [(3,)])


def test_incremental_load_is_idempotent_and_rewrites_only_partitions_with_superseded_rows(
    spark, lake
):
    def make_landed_readings(*rows):
        return frame(
            spark,
            LANDED_READING_SCHEMA,
            [(seq, 0, "A", "Hall", kwh, time, at(days=9)) for seq, kwh, time in rows],
        )

    silver = DailySilver(spark, lake.path("daily"))
    silver.add(
        make_landed_readings((2, 1.0, at()), (3, -1.0, at(24)), (4, 1.0, at(26)))
    )
    first_day_dirs = {
        path for path in silver.first_copies.folders() if path.endswith("2026-03-02")
    }
    for _ in range(2):
        silver.add(
            make_landed_readings((5, 2.0, at(24)), (6, 3.0, at(1)), (1, 4.0, at(26)))
        )
        assert_rows_equal(silver.read().select("seq"), [(1,), (2,), (6,)])
    assert first_day_dirs and first_day_dirs < set(silver.first_copies.folders())


def test_replacing_duplicate_keeps_other_readings_with_same_seq(spark, lake):
    silver = DailySilver(spark, lake.path("daily"))
    for rows in ([(5, "A")], [(5, "B")], [(1, "A")]):
        silver.add(
            frame(
                spark,
                LANDED_READING_SCHEMA,
                [(seq, 0, meter, "Hall", 1.0, at(), at()) for seq, meter in rows],
            )
        )
    assert_rows_equal(silver.read().select("seq", "meter_id"), [(1, "A"), (5, "B")])


def test_interrupted_gold_refresh_recovers_on_retry(spark, lake, monkeypatch):
    lakehouse.build_silver(
        readings(spark, ("A", "Old", 1.0, at()), ("B", "Other", 2.0, at())), lake.silver
    )
    lakehouse.build_gold(lake.silver, lake.gold)
    correction = readings(spark, ("A", None, 3.0, at()))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(lake.gold, "rewrite", None)
        correct_and_refresh_gold(correction, lake)
    gold = correct_and_refresh_gold(correction, lake).select(
        "building", "total_consumption", "refreshed"
    )
    assert_rows_equal(gold, [(None, 3.0, True), ("Other", 2.0, False)])
