import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import assert_matches_sql, documents, make_edge_case_texts
from tests.support import assert_rows_equal, data_dir
from wattlake.llm import exact_dedup, queries, queries_sql
from wattlake.llm.exact_dedup import find_exact_duplicates
from wattlake.llm.trie import PatriciaTrie


def reference_exact_dedup(texts, normalize=bytes, select_canonical=min):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[normalize((text or "").encode())].append(doc_id)
    for content, ids in groups.items():
        canonical_id = select_canonical(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                hashlib.sha256(content).hexdigest(),
            )
            for doc_id in ids
        )


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab", max_size=7).map(str.encode)))
def test_trie_grouping_matches_dict(keys):
    trie, expected = PatriciaTrie(), defaultdict(list)
    for i, key in enumerate(keys):
        trie.insert(key, [-i])
        expected[key].append(-i)
    actual = {key: (terminal.members, terminal.owner) for key, terminal in trie.drain()}
    assert actual == {key: (members, min(members)) for key, members in expected.items()}
    assert trie.size == 0 and not list(trie.drain())


@pytest.mark.parametrize("texts", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_matches_reference_with_and_without_ignore_case_and_keep_largest(spark, texts):
    docs = documents(spark, texts)
    assert_rows_equal(find_exact_duplicates(docs), reference_exact_dedup(texts))
    assert_rows_equal(
        find_exact_duplicates(docs, ignore_case=True, keep_largest=True),
        reference_exact_dedup(texts, bytes.lower, max),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_content_hash", lambda content: F.lit(-1).cast("long")
    )
    texts = [(doc_id, f"text {doc_id % 17:02}") for doc_id in range(60)]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), trie_bytes=1),
        reference_exact_dedup(texts),
    )


def test_skewed_group_is_salted_and_merged(cramped):
    texts = [
        (doc_id, "the same" if doc_id % 2 else f"text {doc_id % 40}")
        for doc_id in range(300)
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(cramped, texts), trie_bytes=2000),
        reference_exact_dedup(texts),
    )


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sf_dir),
        sf_dir,
        queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    )
