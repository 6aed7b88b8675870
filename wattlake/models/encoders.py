"""Text embedding encoders.

An encoder is any function from a text column to an ``array<float>`` column. Encoders must tolerate null texts,
which mark rows that need no embedding.
"""

from __future__ import annotations

import hashlib
import io
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import MissingInputError
from wattlake.functions.pieces import iter_text_batches
from wattlake.functions.text import lower_case
from wattlake.functions.vectors import (
    from_matrix,
    is_valid_nonzero_vector,
    to_matrix,
    normalize_rows,
)
from wattlake.models.sums import sum_matrices
from wattlake.schemas import EMBEDDING_SIZE
from wattlake.sources import files
from wattlake.sources.scratch import materialize

Encoder = Callable[[Column], Column]
BatchModel = Callable[[Sequence[str]], np.ndarray]

_FULL_WEIGHT_LENGTH = 8
_EXACT_TEXT_WEIGHT = 0.125
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]"
_PROBE_TEXT = "Meters record how much energy each building uses."
_ENCODE_BATCH_SIZE = 2048
# Norm of each shared (hashed) feature's random initial vector, relative to a learned vector.
_SHARED_INIT_WEIGHT = 0.01


@dataclass(frozen=True)
class NamedEncoder:
    """An encoder with an ``identity``, which a saved index uses to record the encoder that produced its vectors."""

    identity: str
    encode: Encoder

    def __call__(self, text: Column) -> Column:
        return self.encode(text)


def content_fingerprint(kind: str, *contents: bytes) -> str:
    """Return a model identity based on a hash of its content, independent of file location."""
    return f"{kind}:{hashlib.sha256(b''.join(contents)).hexdigest()[:16]}"


def get_encoder_identity(spark: SparkSession, encoder: Encoder) -> str:
    """Return the encoder's ``identity``, falling back to a fingerprint of its embedding of a fixed probe text."""
    if hasattr(encoder, "identity"):
        return encoder.identity
    (vector,) = (
        spark.range(1, numPartitions=1).select(encoder(F.lit(_PROBE_TEXT))).first()
    )
    return content_fingerprint(
        "function", np.rint(1000 * np.array(vector)).astype(np.int64).tobytes()
    )


def batch_encoder(load_model: Callable[[], BatchModel]) -> Encoder:
    """Wrap a model that maps a list of texts to a matrix as an encoder.

    ``load_model`` is called once per task. Texts are deduplicated within each Arrow batch and passed to the model in
    mini-batches. Nulls are never passed to the model.
    """

    def encode(text: Column) -> Column:
        @F.arrow_udf("array<float>")
        def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                yield from _embed_batch(model, texts)

        return embedding(text)

    return encode


def _embed_batch(model: BatchModel, texts: pa.Array) -> Iterator[pa.Array]:
    dict_encoded = texts.dictionary_encode()
    vectors, offset = np.empty((0, 0), np.float32), 0
    for batch in iter_text_batches(dict_encoded.dictionary):
        batch_vectors = np.asarray(model(batch.to_pylist()), dtype=np.float32)
        if not offset:
            vectors = np.empty(
                (len(dict_encoded.dictionary), batch_vectors.shape[1]), np.float32
            )
        vectors[offset : offset + len(batch)] = batch_vectors
        offset += len(batch)
    return map(from_matrix(vectors).take, iter_text_batches(dict_encoded.indices))


def hashed_vectors(texts: Sequence[str], size: int = EMBEDDING_SIZE) -> np.ndarray:
    """Embed texts as unit vectors using signed feature hashing of words (Weinberger et al., 2009).

    Short words, which are mostly stop words, are down-weighted. The exact text is added as a low-weight feature, which
    distinguishes texts with the same bag of words and gives texts with no words a nonzero vector.
    """
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_lower(pa.array(texts, pa.large_string()))
    )
    tokens = token_lists.flatten().dictionary_encode()
    words = [
        word.strip(string.punctuation) or word for word in tokens.dictionary.to_pylist()
    ]
    buckets, signs = _hash_features(words, size, count=2)
    weights = (
        np.array([min(len(word), _FULL_WEIGHT_LENGTH) for word in words], dtype=float)[
            :, None
        ]
        * signs
    )

    token_ids = tokens.indices.to_numpy()
    flat_indices = (
        pc.list_parent_indices(token_lists).to_numpy()[:, None] * size
        + buckets[token_ids]
    )
    vectors = np.bincount(
        flat_indices.ravel(), weights[token_ids].ravel(), len(texts) * size
    ).reshape(-1, size)
    text_buckets, text_signs = _hash_features(texts, size, count=3)
    vectors[np.arange(len(texts))[:, None], text_buckets] += (
        _EXACT_TEXT_WEIGHT * text_signs
    )
    return normalize_rows(vectors)


def _hash_features(
    features: Sequence[str], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    digests = b"".join(
        hashlib.blake2b(feature.encode(), digest_size=4 * count).digest()
        for feature in features
    )
    hashes = np.frombuffer(digests, dtype="<u4").reshape(-1, count).astype(np.int64)
    return hashes // 2 % size, hashes % 2 * 2 - 1


hashing_encoder = NamedEncoder("hashing", batch_encoder(lambda: hashed_vectors))
"""The default encoder. It needs no model files or training, and captures lexical rather than semantic similarity."""


def words(text: Column) -> Column:
    """Tokenize a text into lowercase runs of letters and digits."""
    return F.array_remove(
        F.split(lower_case(F.coalesce(text, F.lit(""))), _WORD_SEPARATOR_PATTERN), ""
    )


def _feature_counts(
    texts: pa.Array, vocabulary: Sequence[str], num_features: int
) -> Iterator[np.ndarray]:
    """Yield a term frequency matrix with ``num_features`` columns for each mini-batch of tokenized texts.

    Each vocabulary word has a dedicated feature. Out-of-vocabulary words are mapped to two of the remaining features
    by signed hashing.
    """
    vocab_array = pa.array(vocabulary, pa.string())
    num_buckets = num_features - len(vocabulary)
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts.slice(start, _ENCODE_BATCH_SIZE)
        tokens = batch.flatten().dictionary_encode()
        buckets, signs = _hash_features(
            tokens.dictionary.to_pylist(), num_buckets, count=2
        )
        signs[buckets[:, 0] == buckets[:, 1]] = 1
        vocab_ids = (
            pc.index_in(tokens.dictionary, vocab_array)
            .fill_null(-1)
            .to_numpy()[:, None]
        )
        columns = np.where(vocab_ids < 0, len(vocabulary) + buckets, vocab_ids)
        weights = np.where(vocab_ids < 0, signs, 1) / 2
        token_ids = tokens.indices.to_numpy()
        flat_indices = (
            pc.list_parent_indices(batch).to_numpy()[:, None] * num_features
            + columns[token_ids]
        )
        yield np.bincount(
            flat_indices.ravel(), weights[token_ids].ravel(), len(batch) * num_features
        ).reshape(-1, num_features)


@dataclass(frozen=True)
class LearnedEncoder:
    """A bag-of-words encoder that sums learned word vectors and L2-normalizes the result.

    The first rows of ``vectors`` correspond to ``vocabulary``. The rest are hash buckets for out-of-vocabulary words.
    """

    vocabulary: Sequence[str]
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        chunks: DataFrame,
        own_features: int = 1024,
        shared_features: int = 512,
        ridge: float = 1.0,
        size: int = EMBEDDING_SIZE,
    ) -> LearnedEncoder:
        """Distill the model that produced the stored embeddings, using ridge regression on TF-IDF features.

        The most frequent words get dedicated features so that they don't dominate rare words in the shared hash
        buckets. Every chunk with non-null text and a valid nonzero embedding is used for training. Tasks accumulate
        the normal equations, whose size depends on the number of features, not the number of rows.
        """
        valid_chunks = chunks.filter(
            F.col("chunk_text").isNotNull()
            & is_valid_nonzero_vector(F.col("embedding"), size)
        )
        examples = materialize(
            valid_chunks.select(words(F.col("chunk_text")).alias("words"), "embedding")
        )
        doc_freqs = (
            examples.frame.select(F.explode(F.array_distinct("words")).alias("word"))
            .groupBy("word")
            .count()
        )
        top_words = (
            doc_freqs.orderBy(F.desc("count"), "word").limit(own_features).collect()
        )
        # Random initialization lets words unseen in training still distinguish texts.
        init_vectors = _SHARED_INIT_WEIGHT * normalize_rows(
            np.random.default_rng(0).normal(size=(shared_features, size))
        )
        if not top_words:
            return cls([], init_vectors)
        vocabulary, counts = map(list, zip(*top_words))
        idf = np.log(
            (1 + examples.rows) / np.array(counts + counts[-1:] * shared_features)
        )

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            targets = normalize_rows(to_matrix(batch["embedding"]))
            total = 0
            for term_freqs in _feature_counts(batch["words"], vocabulary, len(idf)):
                features, (batch_targets, targets) = normalize_rows(
                    term_freqs * idf
                ), np.vsplit(targets, [len(term_freqs)])
                total += np.hstack([features.T @ features, features.T @ batch_targets])
            return total

        gram, moments = np.hsplit(
            sum_matrices(examples.frame, compute_normal_equations), [len(idf)]
        )
        vectors = np.linalg.solve(gram + ridge * np.eye(len(idf)), moments)
        vectors[len(vocabulary) :] += init_vectors
        return cls(vocabulary, idf[:, None] * vectors)

    @property
    def identity(self) -> str:
        """The content fingerprint that identifies this encoder in a saved index."""
        return content_fingerprint(
            "learned", " ".join(self.vocabulary).encode(), self.vectors.tobytes()
        )

    def __call__(self, text: Column) -> Column:
        vocabulary = self.vocabulary
        vectors = self.vectors

        def embed(texts: pa.Array) -> pa.Array:
            # Sum each text separately so that its vector does not depend on the rest of the batch.
            rows = (
                row
                for term_freqs in _feature_counts(texts, vocabulary, len(vectors))
                for row in term_freqs
            )
            sums = [
                (row[row != 0, None] * vectors[row != 0]).sum(axis=0) for row in rows
            ]
            return from_matrix(normalize_rows(np.array(sums)).astype(np.float32))

        @F.arrow_udf("array<float>")
        def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from map(embed, iter_text_batches(texts))

        return embedding(words(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            vocabulary=np.frombuffer(" ".join(self.vocabulary).encode(), np.uint8),
            vectors=self.vectors,
        )
        files.create_file(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedEncoder:
        """Load an encoder written by ``save``."""
        if not files.exists(spark, path):
            raise MissingInputError(f"there is no encoder at {path}")
        arrays = np.load(io.BytesIO(files.read_bytes(spark, path)))
        return cls(arrays["vocabulary"].tobytes().decode().split(), arrays["vectors"])
