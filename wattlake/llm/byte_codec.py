"""Byte-level BPE codec that encodes and decodes text chunks and concatenates their encodings exactly."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Splitting here is safe: no token spans a non-whitespace character and the space that follows it.
_WORD_SEPARATOR = re.compile(r" (?<=\S )")
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
# The pre-tokenizer regex needs at most this many bytes of context on either side of a boundary.
_PATTERN_CONTEXT_SIZE = 16


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is lossless and its token boundaries depend only on local context."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config.get("added_tokens", [])
    )
    if (
        model.get("type", "BPE") != "BPE"
        or not is_byte_level
        or changes_text
        or consumes_whitespace
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that leave their text unchanged are supported"
        )


class _WordCache(dict):
    """Bounded cache of word encodings. Most words in a text are repeats, so the hit rate is high."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        encoded = self._encode(f" {word}")
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = encoded
        return encoded


class ByteCodec:
    """Tokenizer built from the contents of a ``tokenizer.json``. It does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._packed = lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        ).tobytes()
        self._words = _WordCache(self._packed)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        bytes_by_id = _spellings(tokenizer.get_vocab(), added_tokens)
        self._spellings = pa.array(bytes_by_id, pa.large_binary())
        self._continues_character = [
            bool(token_bytes) and token_bytes[0] & 0xC0 == 0x80
            for token_bytes in bytes_by_id
        ]
        self._margin = (
            _PATTERN_CONTEXT_SIZE + max(map(len, added_tokens.values()), default=0) + 1
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        first_word, *other_words = _WORD_SEPARATOR.split(text)
        return np.frombuffer(
            self._packed(first_word)
            + b"".join(map(self._words.__getitem__, other_words)),
            np.int32,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes the replacement character."""
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        return (
            token_bytes.buffers()[2]
            .to_pybytes()[: token_bytes.total_values_length]
            .decode(errors="replace")
        )

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two texts into the encoding of their concatenation.

        A window around the boundary is re-encoded, doubling in size until its outer half on each side is unchanged.
        The result is exact: each such half contains a token beyond the pre-tokenizer's context range from both the
        boundary and the window edge, and a sequence is the BPE encoding of its text if every adjacent token pair is.
        """
        margin = self._margin
        while True:
            start = max(0, len(left) - 2 * margin)
            end = min(len(right), 2 * margin)
            while start > 0 and self._continues_character[left[start]]:
                start -= 1
            while end < len(right) and self._continues_character[right[end]]:
                end += 1
            window = self.encode(
                self.decode(np.concatenate([left[start:], right[:end]]))
            )
            expected_prefix = left[start:-margin]
            expected_suffix = right[margin:end]
            prefix_matches = start == 0 or np.array_equal(
                window[: len(expected_prefix)], expected_prefix
            )
            suffix_matches = end == len(right) or np.array_equal(
                window[-len(expected_suffix) :], expected_suffix
            )
            if prefix_matches and suffix_matches:
                return np.concatenate([left[:start], window, right[end:]])
            margin *= 2


def _spellings(
    vocabulary: dict[str, int], added_tokens: dict[int, bytes]
) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    In the vocabulary, printable Latin-1 bytes other than space map to themselves and the rest to code points from 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin_1 = {256 + offset: byte for offset, byte in enumerate(remapped_bytes)}
    bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        bytes_by_id[token_id] = added_tokens.get(token_id) or token.translate(
            to_latin_1
        ).encode("latin-1")
    return bytes_by_id
