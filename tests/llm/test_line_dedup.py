from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_texts,
    generate_text,
    read_corpus_texts,
)
from tests.support import assert_rows_equal, data_dir, frame, get_physical_plan
from wattlake.llm import edit_join, queries
from wattlake.llm.edit_distance import MAX_EDITS, bounded_edit_distance
from wattlake.llm.line_dedup import dedup_lines


def within(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_index = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if mismatch_index is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        within(left[mismatch_index + a :], right[mismatch_index + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def reference_line_dedup(texts: list[tuple], max_edits: int = 2) -> list[tuple]:
    seen, results = defaultdict(set), []
    for doc_id, text in sorted(texts):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            lengths = (
                range(max(20, len(line) - max_edits), len(line) + max_edits + 1)
                if len(line) >= 20
                else ()
            )
            if line not in seen[len(line)] and not any(
                within(line, seen_line, max_edits)
                for n in lengths
                for seen_line in seen[n]
            ):
                kept_lines.append(line)
            if line.strip():
                seen[len(line)].add(line)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def add_typos(line: str, n_edits: int, rng: Random, alphabet: str = "abé😀") -> str:
    """Apply up to ``n_edits`` random character insertions, deletions or substitutions to a line."""
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice([*alphabet, ""])
            + line[position + rng.randrange(2) :]
        )
    return line


def run_line_dedup(spark, texts, **options):
    return dedup_lines(documents(spark, texts), **options).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def test_bounded_edit_distance_matches_levenshtein_within_limit(spark):
    rng = Random(0)
    lines = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 9, 90])))
        for _ in range(2000)
    ]
    pairs_df = frame(
        spark,
        "a string, b string",
        [(line, add_typos(line, rng.randrange(8), rng)) for line in lines],
    )
    limits = range(MAX_EDITS + 1)
    expected_distance = F.levenshtein("a", "b")
    result_df = pairs_df.select(
        "*",
        *(
            bounded_edit_distance(F.col("a"), F.col("b"), limit).alias(f"d{limit}")
            for limit in limits
        ),
    )
    assert_rows_equal(
        result_df,
        pairs_df.select(
            "*",
            *(
                F.when(expected_distance <= limit, expected_distance)
                for limit in limits
            ),
        ),
    )


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_finds_all_near_duplicates_at_each_threshold(spark, edits):
    rng = Random(edits)
    base_lines = [generate_text(seed, rng.randint(2, 9)) for seed in range(60)] + [
        "ab" * 12,
        "a" * 21,
    ]
    lines = [
        add_typos(rng.choice(base_lines), rng.randrange(4), rng) for _ in range(480)
    ]
    texts = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    assert_rows_equal(
        run_line_dedup(spark, texts, max_edits=edits),
        reference_line_dedup(texts, edits),
    )


def test_large_clusters_of_similar_lines_match_reference(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_MAX_BLOCKS", 2)
    rng = Random(1)
    words = generate_text(1, 12).split()
    lines = [
        f"Posted in the archive as entry {rng.randrange(10**7)} by the editors"
        for _ in range(400)
    ]
    lines += [
        add_typos("All the news that fits on a single page", 3, rng, "etaoin")
        for _ in range(300)
    ]
    lines += [
        " ".join(
            generate_text(seed, 1) if i == seed % 12 else word
            for i, word in enumerate(words)
        )
        for seed in range(300)
    ]
    rng.shuffle(lines)
    texts = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    assert_rows_equal(run_line_dedup(spark, texts), reference_line_dedup(texts))


def test_keeps_boilerplate_line_once_with_broadcast_disabled(cramped):
    texts = [
        (
            doc_id,
            f"{generate_text(doc_id, 5)}\nSubscribe to our newsletter{'!' * (doc_id % 3)}",
        )
        for doc_id in range(90)
    ]
    assert_rows_equal(run_line_dedup(cramped, texts), reference_line_dedup(texts))


def test_short_lines_require_exact_match_and_blank_lines_are_kept(spark):
    texts = [(1, "Menu\n\nx\n \nMenu"), (2, "Menu\n\nx\n \nMenus\ny")]
    assert_rows_equal(
        run_line_dedup(spark, texts),
        [(1, "Menu\n\nx\n ", 5, 1), (2, "\n \nMenus\ny", 6, 2)],
    )


def test_handles_edge_case_input(spark):
    input_df = documents(spark, make_edge_case_texts())
    result_df = dedup_lines(input_df)
    duplicate_row = (None, generate_text(2, 80))
    expected = [
        (row[0], "", 7) if row == duplicate_row else (*row, 0)
        for row in make_edge_case_texts()
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_removed"), expected)
    assert_preserves_columns(result_df, input_df, "n_removed")
    assert "Python" not in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    assert_rows_equal(run_line_dedup(spark, []), [])


def test_query_matches_reference_on_sample_data(spark):
    sf_dir = data_dir("sf0.001")
    assert_rows_equal(
        queries.deduplicated_lines(spark, sf_dir),
        reference_line_dedup(read_corpus_texts(sf_dir)),
    )
