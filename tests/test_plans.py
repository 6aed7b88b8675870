"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from wattlake.operators import medallion, merge, validation
from wattlake.operators.chunking import with_chunk_ids
from wattlake.operators.postings import build_inverted_index
from wattlake.queries import documents, ingestion, quality, search
from wattlake.session import temporary_settings
from wattlake.sources.datasets import read_dataset


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_validation_parses_json_once_in_jvm_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        validation.accepted(
            validation.validate(read_dataset(spark, odd_dir, "reading_feed"))
        )
    )
    assert (
        plan.count("from_json") == 1
        and count_shuffles(plan) == 0
        and "Python" not in plan
    )


def test_prefilter_is_pushed_down_to_scan(spark, odd_dir):
    plan = get_physical_plan(ingestion.prefilter_readings(spark, odd_dir))
    assert re.search(r"PushedFilters: \[IsNotNull", plan) and "ingested_at" not in plan


def test_silver_deduplicates_map_side_before_single_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        medallion.to_silver(read_dataset(spark, odd_dir, "meter_readings"))
    )
    assert count_shuffles(plan) == 1 and re.search(r"WindowGroupLimit .* Partial", plan)


def test_small_merge_does_not_shuffle_target(spark, odd_dir):
    target, source = (
        read_dataset(spark, odd_dir, name)
        for name in ("meter_readings", "reading_corrections")
    )
    plan = get_physical_plan(
        merge.upsert(target, source, ["meter_id"]).filter("change_type != 'inserted'")
    )
    assert count_shuffles(plan) == 0


def test_null_ratios_use_single_scan(spark, odd_dir):
    assert (
        get_physical_plan(quality.gate_null_ratios(spark, odd_dir)).count("FileScan")
        == 1
    )


def test_chunking_and_inverted_index_do_not_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        build_inverted_index(with_chunk_ids(documents.chunk_documents(spark, odd_dir)))
    )
    assert (
        count_shuffles(plan) == 0
        and plan.count("ArrowEvalPython") == plan.count("sort_array") == 1
    )


def test_vector_search_shuffles_only_top_k_hits(spark, odd_dir):
    plan = get_physical_plan(search.dense_top_k(spark, odd_dir))
    assert count_shuffles(plan) == 1 and re.search(r"WindowGroupLimit .* Partial", plan)
    assert "Join" not in plan and "chunk_text" not in plan


def test_bm25_search_pushes_down_term_filter_and_avoids_shuffle_join(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(search.bm25_top_k(spark, odd_dir))
    assert re.search(r"PushedFilters: \[[^\]]*In\(term", plan)
    assert count_shuffles(plan) == 2 and re.search(r"WindowGroupLimit .* Partial", plan)
    assert "Join" not in plan and "chunk_text" not in plan
