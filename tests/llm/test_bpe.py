import hashlib
import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_texts, read_corpus_texts
from tests.support import assert_rows_equal, data_dir, frame
from wattlake.llm import queries
from wattlake.llm.bpe import BytePairEncoder
from wattlake.llm.byte_codec import ByteCodec
from wattlake.llm.corpus import TOKENIZER_FILE

# Synthetic fragments that exercise boundary cases in the split pattern, special tokens and UTF-8 handling.
FRAGMENTS = [
    *"aae 0'.\n\t",
    "  ",
    "'ll",
    "'s",
    "the",
    "é",
    "倉",
    "😀",
    " ",
    "　",
    "\x1c",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def true_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_text(rng: Random, length: int) -> str:
    return "".join(
        rng.choices(
            rng.sample(FRAGMENTS, rng.choice([1, 1, 2, 3, len(FRAGMENTS)])), k=length
        )
    )


def test_concatenated_encodings_match_reference_at_any_split_point(path, true_ids):
    codec = ByteCodec(Path(path).read_text())
    rng = Random(0)
    for _ in range(1500):
        text = generate_edge_case_text(rng, rng.choice([0, 3, 200, 900]))
        split_index = rng.randint(0, len(text))
        token_ids = codec.concatenate(
            codec.encode(text[:split_index]), codec.encode(text[split_index:])
        )
        assert token_ids.tolist() == true_ids(text) and codec.decode(token_ids) == text


def test_deep_merge_tree_matches_whole_text_encoding(spark, path, true_ids):
    rng = Random(1)
    texts = [(doc_id, generate_edge_case_text(rng, 700)) for doc_id in range(30)]
    encoded_df = BytePairEncoder(spark, Path(path).as_uri(), leaf_chars=37).encode(
        documents(spark, texts)
    )
    assert_rows_equal(encoded_df, [(doc_id, true_ids(text)) for doc_id, text in texts])


@pytest.mark.parametrize("texts", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_round_trips_edge_case_and_empty_input(spark, path, true_ids, texts):
    encoder = BytePairEncoder(spark, path, leaf_chars=400)
    encoded_df = encoder.encode(documents(spark, texts), round_trip=True)
    assert_rows_equal(
        encoded_df, [(doc_id, true_ids(text), text or "") for doc_id, text in texts]
    )
    assert_rows_equal(
        encoder.decode(encoded_df), [(doc_id, text or "") for doc_id, text in texts]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (doc_id, rng.choices([*range(90, 260), 50256, 60000], k=doc_id % 9))
        for doc_id in range(300)
    ]
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in rows
    ]
    encoded_df = frame(
        spark,
        "doc_id long, token_ids array<int>",
        [*rows, (-1, None), (-2, [None, 64])],
    )
    assert_rows_equal(
        BytePairEncoder(spark, path).decode(encoded_df),
        [*expected, (-1, ""), (-2, "a")],
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_on_sample_data(spark, true_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sf_dir = data_dir("sf0.01")
    encoded_rows = [
        (doc_id, text, true_ids(text)) for doc_id, text in read_corpus_texts(sf_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded_rows
    ]
    assert_rows_equal(queries.token_digests(spark, sf_dir), expected)
