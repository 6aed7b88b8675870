from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_preserves_columns,
    make_document_rows,
    documents,
    make_edge_case_texts,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    read_dataset_rows,
    frame,
    records,
    collect_tuples,
)
from wattlake.llm import queries
from wattlake.llm.corpus import plan_standard_mix
from wattlake.llm.mixing import plan_mix


def reference_mix_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 2.0 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def assert_is_standard_mix(usage_df, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source, _ in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_mix_targets(source_sizes)
    actual = usage_df.toArrow()
    expected = [
        (doc_id, size, source_sizes[source], targets[source], source)
        for doc_id, size, source in doc_sizes
    ]
    assert_rows_equal(actual.drop_columns("taken"), expected)
    for row in actual.to_pylist():
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def make_docs_by_source(spark, **counts: int):
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * (1 + doc_id % 23), source)
        for doc_id, source in enumerate(sources)
    ]
    return frame(spark, "doc_id long, text string, source string", rows)


def test_query_matches_reference_on_sample_data(spark):
    sf_dir = data_dir("sf0.01")
    rows = [tuple(row.values()) for row in read_dataset_rows(sf_dir, "documents")]
    assert_is_standard_mix(queries.source_mix(spark, sf_dir), rows)


@pytest.mark.parametrize(
    "texts", [make_edge_case_texts(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_and_empty_input(spark, texts):
    assert_is_standard_mix(
        plan_standard_mix(documents(spark, texts)).usage(), make_document_rows(texts)
    )


def test_handles_many_sources_and_skew_with_broadcast_disabled(cramped):
    docs = make_docs_by_source(
        cramped, hot=150, **{f"é{i}": 1 + i % 4 for i in range(40)}
    )
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, text, source in collect_tuples(docs)
    ]
    assert_is_standard_mix(plan_standard_mix(docs).usage(), rows)


def test_schedule_prefixes_follow_weights_and_blocks_have_equal_size(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    segments = records(
        plan_mix(
            make_docs_by_source(spark, a=300, b=300, c=300, unlisted=9),
            weights,
            block_words=16,
        ).schedule()
    )
    blocks_by_slot = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment["slot"], segment["offset"])
    ):
        assert segment["offset"] == sum(
            previous["n_words"] for previous in blocks_by_slot[segment["slot"]]
        )
        blocks_by_slot[segment["slot"]].append(segment)
    assert sum(
        sum(segment["n_words"] for segment in block) != 16
        for block in blocks_by_slot.values()
    ) <= len(weights)
    running_counts = Counter()
    for n_blocks, block in enumerate(blocks_by_slot.values(), start=1):
        (source,) = {segment["source"] for segment in block}
        running_counts[source] += 1
        assert abs(running_counts[source] - n_blocks * weights[source]) <= 4


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_docs_by_source(spark, a=40, b=40)
    runs = ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    baseline, repartitioned, reseeded = (
        sorted(collect_tuples(plan_mix(df, [1], budget=0.5, seed=seed).schedule()))
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_returns_whole_document_each_time_it_is_sampled(spark):
    input_df = documents(spark, make_edge_case_texts())
    mixed_df = plan_mix(input_df, [1], budget=5).documents()
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        2 * [row for row in make_edge_case_texts() if (row[1] or "").split()],
    )
    assert_preserves_columns(mixed_df, input_df)
