"""Shingling, b-bit MinHash signatures (Li and Koenig, 2010), and index keys for those signatures."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import xxhash

# Odd multipliers with good bit dispersion.
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_SHINGLE_BATCH_SIZE = 2048
_MAX_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures for a given shingle size, Jaccard similarity threshold and signature layout.

    A signature consists of ``chunks`` 64-bit words, each packing ``chunk_symbols`` symbols. A symbol is ``bits`` bits
    of one MinHash value. Signatures are compared by Hamming distance over symbols. By the pigeonhole principle, two
    signatures within ``radius`` have a chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet,
    2012), so that chunk matches under one of the ``masks``. Most pairs beyond the radius also have such a chunk: with
    the defaults, the false negative rate for a pair exactly at the similarity threshold is about 1e-7.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 24
    chunk_symbols: int = 6
    bits: int = 10
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 16 or self.chunk_symbols * self.bits > 63:
            raise ValueError("a symbol has 1 to 16 bits, and a chunk at most 63")
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "chunk_errors must be below chunk_symbols, and min_percent between 1 and 100"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share an index key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def max_distance(self) -> int:
        """The Hamming distance above which a pair is so unlikely to be similar that it can be pruned."""
        num_symbols = self.chunks * self.chunk_symbols
        mismatch_prob = 1 - self.min_percent / 100
        tail_prob = 0.0
        for distance in range(num_symbols, self.radius, -1):
            tail_prob += (
                math.comb(num_symbols, distance)
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (num_symbols - distance)
            )
            if tail_prob > _MAX_FALSE_NEGATIVE_RATE:
                return distance
        return self.radius

    @cached_property
    def masks(self) -> list[int]:
        """Bitmasks of the symbols that must match, one per combination of allowed mismatch positions in a chunk."""
        symbol_subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        return [self._bits_of(symbol_indexes) for symbol_indexes in symbol_subsets]

    @cached_property
    def parts(self) -> list[int]:
        """Bitmasks that split a chunk into ``chunk_errors + 1`` disjoint parts."""
        num_parts = self.chunk_errors + 1
        return [
            self._bits_of(range(start, self.chunk_symbols, num_parts))
            for start in range(num_parts)
        ]

    def part_under(self, mask: int) -> int:
        """Return the index of the first part fully covered by ``mask``."""
        return next(i for i, part in enumerate(self.parts) if mask & part == part)

    def first_shared_parts(
        self, signatures: np.ndarray, signature: np.ndarray
    ) -> np.ndarray:
        """Return the part index, across all chunks, of the first key each of ``signatures`` shares with ``signature``."""
        shares_key = (signatures ^ signature)[..., None] & self.masks == 0
        chunk_index, mask_index = np.divmod(
            shares_key.reshape(-1, self.chunks * len(self.masks)).argmax(axis=1),
            len(self.masks),
        )
        return chunk_index * len(self.parts) + np.take(
            [self.part_under(mask) for mask in self.masks], mask_index
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of UTF-8 text. Text shorter than a shingle yields one."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
            ) * _HASH_MULTIPLIERS[0]
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        shingle_hashes.sort()
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty shingle set as an array of packed chunks."""
        values = shingles.astype(np.uint32)
        batch_starts = range(0, len(values), _SHINGLE_BATCH_SIZE)
        batch_minima = [
            (self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            )
            for start in batch_starts
        ]
        symbols = (
            np.min(batch_minima, axis=0).astype(np.uint64) * _HASH_MULTIPLIERS[1]
        ) >> np.uint64(64 - self.bits)
        return (symbols.astype(np.int64).reshape(self.chunks, -1) << self._shifts).sum(
            axis=1
        )

    def symbols(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack one or more signatures into symbols along the last axis."""
        unpacked = (signatures[..., None] >> self._shifts) & ((1 << self.bits) - 1)
        return unpacked.astype(np.uint16).reshape(*signatures.shape[:-1], -1)

    def is_similar(
        self,
        intersection_sizes: np.ndarray,
        candidate_sizes: np.ndarray,
        query_size: int,
    ) -> np.ndarray:
        """Return whether each candidate set's Jaccard similarity to the query set meets the threshold."""
        return 100 * intersection_sizes >= self.min_percent * (
            candidate_sizes + query_size - intersection_sizes
        )

    def _bits_of(self, symbol_indexes: Iterable[int]) -> int:
        return sum(((1 << self.bits) - 1) << (i * self.bits) for i in symbol_indexes)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the 32-bit integers."""
        shape = (self.chunks * self.chunk_symbols, 1)
        return np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        ) | np.uint32(1)

    @cached_property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.bits
