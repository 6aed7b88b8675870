"""Tests that hot keys are split across tasks and that results match a plain window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan, collect_tuples
from wattlake.operators import ordered
from wattlake.operators.skew import SkewProfile, detect_skew, lookup_join, salted_join
from wattlake.sources.scratch import materialize


@pytest.fixture(scope="module")
def rows(cramped):
    """Return skewed data in which a third of the rows share one key and another third have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, "hot").when(
        id_col % 3 == 1, (id_col % 200).cast("string")
    )
    return materialize(
        cramped.range(1800).select(key.alias("key"), F.hash("id").alias("place"), "id")
    )


@pytest.fixture(scope="module")
def groups(rows):
    return detect_skew(rows, ["key"])


def test_detect_skew_flags_only_large_groups(groups):
    assert len(groups.hot) == 2


def test_range_slices_are_bounded_and_ordered(rows, groups):
    sliced_df = ordered.assign_range_slices(rows, groups, ["place"], "slice")
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        <= 2 * groups.slice_rows
        < 600
    )
    slice_ids = [
        slice_id
        for (slice_id,) in collect_tuples(
            sliced_df.filter("key = 'hot'").orderBy("place").select("slice")
        )
    ]
    assert slice_ids == sorted(slice_ids)


@pytest.mark.parametrize("order", [["place"], ["id % 7", "place"]])
def test_sliced_windows_match_unsliced_windows(rows, groups, order):
    id_col = F.col("id")
    sort_keys = list(map(F.expr, order))
    window_columns = {
        "before": ordered.previous_non_null(F.when(id_col % 400 < 3, id_col)),
        "after": ordered.next_value(id_col),
        "so_far": ordered.running_sum(id_col),
        "overall": ordered.group_sum(id_col),
    }
    expected_df = ordered.with_window_columns(
        rows, SkewProfile(["key"]), sort_keys, **window_columns
    )
    assert_rows_equal(
        ordered.with_window_columns(rows, groups, sort_keys, **window_columns),
        collect_tuples(expected_df),
    )


def test_row_numbers_and_medians_of_hot_keys_match_builtins(rows, groups):
    ranks_df = rows.frame.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    assert_rows_equal(
        ordered.with_row_number(rows, groups, ["place"], "rank"),
        collect_tuples(ranks_df),
    )
    medians_df = ordered.compute_median_bounds(rows.frame, groups, "id").selectExpr(
        "key", "(lower_middle + upper_middle) / 2"
    )
    assert_rows_equal(
        medians_df, collect_tuples(rows.frame.groupBy("key").agg(F.median("id")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, groups, how):
    lookup_df = rows.frame.filter("id < 9").select("key", F.col("id").alias("other"))
    assert_rows_equal(
        salted_join(rows.frame, lookup_df, groups, how),
        collect_tuples(rows.frame.join(lookup_df, "key", how)),
    )


def test_salted_join_partitions_by_key_and_salt(rows, groups):
    joined_df = salted_join(rows.frame, rows.frame.select("key").distinct(), groups)
    assert "hashpartitioning(key" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)


def test_lookup_join_broadcasts_only_below_threshold(spark, cramped):
    plans = [
        get_physical_plan(lookup_join(session.range(9), session.range(9), ["id"]))
        for session in (spark, cramped)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_materialize_reports_uncompressed_size(spark):
    nested_col = F.array(F.struct(F.repeat(F.lit("x"), 10_000).alias("text")))
    assert (
        materialize(spark.range(100).select(nested_col.alias("nested"))).bytes
        > 1_000_000
    )
