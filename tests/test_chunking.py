import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from wattlake.operators.chunking import Chunker

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "bb", "😀", "x" * 9, " ", "\n", "\n\n", "\t", " "]),
    max_size=60,
).map("".join)


@pytest.mark.parametrize(
    "text, chunks",
    [
        ("aaa bbb ccc ddd", ["aaa bbb", "bbb ccc", "ccc ddd"]),
        ("abcdefghijkl", ["abcdefghij", "ghijkl"]),
        ("aa\nbbb ccc ddd\nee", ["aa", "bbb ccc", "ccc ddd", "ee"]),
        (" \n 　", []),
        ("", []),
    ],
)
def test_split_returns_expected_chunks(text, chunks):
    assert Chunker(size=10, overlap=4).split(text) == chunks


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(2, 24), st.floats(0, 0.99))
def test_chunks_match_reference(text, size, overlap_ratio):
    overlap = int(size * overlap_ratio)
    chunks = Chunker(size, overlap).split(text)
    assert chunks == brute_force.chunks(text, size, overlap)
    assert all(0 < len(chunk) <= size for chunk in chunks)


def test_overlap_must_be_smaller_than_chunk_size():
    with pytest.raises(ValueError):
        Chunker(size=10, overlap=10)
