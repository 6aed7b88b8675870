from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    assert_preserves_columns,
    assert_matches_sql,
    documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_rows_equal, data_dir, frame
from wattlake.llm import queries, queries_sql
from wattlake.llm.components import connected_components
from wattlake.llm.minhash import MinHasher
from wattlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_near_dedup(texts: list[tuple]) -> list[tuple]:
    shingle_sets, labels = [shingles(text) for _, text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    id_label_pairs = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(texts, labels)
        if doc_id is not None
    )
    canonical_ids = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    rows = zip(texts, shingle_sets, map(canonical_ids.get, labels))
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingle_set, canonical_id in rows
    ]


def replace_random_words(text: str, n_replacements: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = generate_text(rng.randrange(10**6), 1)
    return " ".join(words)


def shares_lsh_bucket(hasher: MinHasher, left: np.ndarray, right: np.ndarray) -> bool:
    return any(((left ^ right) & mask == 0).any() for mask in hasher.masks)


@pytest.mark.parametrize(
    "hasher",
    [MinHasher(), MinHasher(chunks=5, chunk_symbols=12, bits=1, chunk_errors=2)],
)
def test_signatures_share_lsh_bucket_within_radius_for_evenly_spread_errors(hasher):
    signature = hasher.signature(hasher.shingles(generate_text(0, 50).encode()))
    perturbed = signature.copy()
    for n_errors in range(hasher.radius + 1):
        assert shares_lsh_bucket(hasher, signature, perturbed)
        round_index, chunk = divmod(n_errors, hasher.chunks)
        perturbed[chunk] ^= 1 << (
            (chunk + round_index) % hasher.chunk_symbols * hasher.bits
        )
    assert not shares_lsh_bucket(hasher, signature, perturbed)


def test_hamming_distances_at_threshold_match_binomial_model():
    hasher, distances = MinHasher(), []
    for seed in range(1500):
        words = generate_text(seed, 74).encode().split()
        left, right = (
            hasher.signature(hasher.shingles(b" ".join(doc_words)))
            for doc_words in (words[:64], words[10:])
        )
        assert shares_lsh_bucket(hasher, left, right)
        distances.append((hasher.symbols(left) != hasher.symbols(right)).sum())
    jaccard_distance = 1 - 50 / 70
    assert (
        np.mean(distances) == pytest.approx(144 * jaccard_distance, rel=0.02)
        and max(distances) <= hasher.max_distance
    )
    assert np.var(distances) == pytest.approx(
        144 * jaccard_distance * (1 - jaccard_distance), rel=0.15
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text(0, 200).split()
    texts = [(1, words[:104]), (2, words[:79]), (3, words[100:]), (4, words[125:])]
    texts += [
        (30 - step, generate_text(1, 300).split()[8 * step : 8 * step + 90])
        for step in range(20)
    ]
    texts = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in texts]
    expected = reference_near_dedup(texts)
    assert [row[2] for row in expected] == [1, 1, 3, 4, *[11] * 20]
    assert_rows_equal(find_near_duplicates(documents(spark, texts)), expected)


def test_large_group_with_near_misses_matches_reference_with_small_tiles(cramped):
    rng = Random(2)
    texts = [
        (
            doc_id,
            replace_random_words(
                generate_text(doc_id % 7 // 6, 100), rng.randrange(6), rng
            ),
        )
        for doc_id in range(150)
    ]
    assert_rows_equal(
        find_near_duplicates(documents(cramped, texts)), reference_near_dedup(texts)
    )


@pytest.mark.parametrize("texts", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, texts):
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts)), reference_near_dedup(texts)
    )


def test_drop_keeps_one_row_per_group_and_all_rows_without_words(spark):
    input_df = documents(spark, [*make_edge_case_texts(), (2, "")])
    deduped_df = drop_near_duplicates(input_df)
    assert_rows_equal(
        deduped_df.select("doc_id"),
        zip([1, 2, 2, 3, 4, 6, 7, 8, -9, None, None, 10, 2**63 - 1]),
    )
    assert_preserves_columns(deduped_df, input_df)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 140), 200)
    ]
    assert_rows_equal(
        connected_components(frame(spark, "a long, b long", edges)).frame, expected
    )


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sf_dir),
        sf_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )
