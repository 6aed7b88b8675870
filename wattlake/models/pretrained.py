"""Run pretrained sentence encoders and cross-encoders on Spark columns, and resolve models by name.

An ONNX model is a directory containing ``model.onnx`` and ``tokenizer.json``. It is broadcast to each executor once.
Texts longer than the model's context window are split across multiple windows rather than truncated.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from wattlake.errors import MissingInputError, WattlakeError
from wattlake.functions.vectors import normalize_rows
from wattlake.models.encoders import (
    BatchModel,
    Encoder,
    LearnedEncoder,
    NamedEncoder,
    batch_encoder,
    content_fingerprint,
    hashing_encoder,
)
from wattlake.models.reranker import LearnedScorer
from wattlake.operators.chunking import Chunker
from wattlake.operators.rerank import (
    BatchScorer,
    PairModel,
    PairScorer,
    TokenOverlapScorer,
)
from wattlake.sources import files

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_MAX_FILE_BYTES = 512 * 1024 * 1024
_WINDOWS_PER_CALL = 32


@dataclass(frozen=True)
class OnnxModel:
    """A tokenizer that splits its input into windows, and a function that runs inference on their token arrays."""

    tokenizer: Any
    run: Callable[[dict[str, np.ndarray]], np.ndarray]

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Mean-pool the token embeddings of each text and L2-normalize the result."""
        text_indices, window_sums = [], []
        for batch_indices, mask, output in self._outputs(texts):
            text_indices.append(batch_indices)
            window_sums.append((mask[:, None, :].astype(output.dtype) @ output)[:, 0])
        totals = np.zeros((len(texts), window_sums[0].shape[1]))
        np.add.at(
            totals,
            np.concatenate(text_indices),
            np.concatenate(window_sums).astype(np.float64),
        )
        return normalize_rows(totals)

    def score(self, pairs: Sequence[tuple[str, str]]) -> np.ndarray:
        """Return the maximum score across all windows of each pair."""
        max_scores = np.full(len(pairs), -np.inf)
        for pair_indices, _, output in self._outputs(pairs):
            np.maximum.at(
                max_scores, pair_indices, output.reshape(len(pair_indices), -1)[:, -1]
            )
        return max_scores

    def _outputs(
        self, inputs: Sequence
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (input indices, attention mask, output) per batch of windows, batched by length to minimize padding."""
        encodings = self.tokenizer.encode_batch(list(inputs))
        windows = [
            (index, window)
            for index, first in enumerate(encodings)
            for window in (first, *first.overflowing)
        ]
        windows.sort(key=lambda entry: len(entry[1]))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            indices, batch = zip(*windows[start : start + _WINDOWS_PER_CALL])
            ids, type_ids, mask = np.zeros(
                (3, len(batch), max(len(batch[-1]), 1)), dtype=np.int64
            )
            for row, window in enumerate(batch):
                token_span = (row, slice(len(window)))
                ids[token_span], type_ids[token_span], mask[token_span] = (
                    window.ids,
                    window.type_ids,
                    1,
                )
            yield np.array(indices), mask, self.run(
                {"input_ids": ids, "token_type_ids": type_ids, "attention_mask": mask}
            )


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no model file at {path}")
    if files.size_in_bytes(spark, path) > _MAX_FILE_BYTES:
        raise WattlakeError(
            f"{path} is too large to broadcast; let the executors load the model by name instead"
        )
    return files.read_bytes(spark, path)


def _distribute_model(
    spark: SparkSession, model_dir: str, max_length: int
) -> tuple[str, Callable[[], OnnxModel]]:
    """Broadcast the model files, and return their fingerprint and a function that loads the model on an executor."""
    contents = {
        name: _read_model_file(spark, f"{model_dir}/{name}")
        for name in (NETWORK_FILE, TOKENIZER_FILE)
    }
    broadcast_files = spark.sparkContext.broadcast(contents)

    def load_model() -> OnnxModel:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(broadcast_files.value[TOKENIZER_FILE])
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_length)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        session = onnxruntime.InferenceSession(
            broadcast_files.value[NETWORK_FILE], options
        )
        input_names = [model_input.name for model_input in session.get_inputs()]
        return OnnxModel(
            tokenizer,
            lambda arrays: session.run(
                None, {name: arrays[name] for name in input_names}
            )[0],
        )

    return content_fingerprint(f"onnx-{max_length}", *contents.values()), load_model


def onnx_encoder(spark: SparkSession, model_dir: str, max_length: int = 256) -> Encoder:
    """Create a sentence encoder from an ONNX model whose first output is the token embeddings."""
    identity, load_model = _distribute_model(spark, model_dir, max_length)
    return NamedEncoder(identity, batch_encoder(lambda: load_model().embed))


def onnx_scorer(
    spark: SparkSession, model_dir: str, max_length: int = 512
) -> PairScorer:
    """Create a pair scorer from an ONNX cross-encoder whose first output is the relevance score."""
    _, load_model = _distribute_model(spark, model_dir, max_length)
    return BatchScorer(lambda: load_model().score)


def _pieces(texts: Sequence[str]) -> tuple[list[int], list[str]]:
    """Split texts into segments that fit a model's context window; return their source text indices and the segments."""
    segments = [
        (index, segment)
        for index, text in enumerate(texts)
        for segment in Chunker().split(text) or [""]
    ]
    return [index for index, _ in segments], [segment for _, segment in segments]


def transformer_encoder(name: str) -> Encoder:
    """Create a sentence encoder that executors load by name using ``sentence-transformers``."""

    def load_model() -> BatchModel:
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(name)

        def embed(texts: Sequence[str]) -> np.ndarray:
            indices, segments = _pieces(texts)
            return normalize_rows(
                np.add.reduceat(
                    model.encode(segments), np.searchsorted(indices, range(len(texts)))
                )
            )

        return embed

    return NamedEncoder(f"published:{name}", batch_encoder(load_model))


def transformer_scorer(name: str) -> PairScorer:
    """Create a cross-encoder scorer that executors load by name using ``sentence-transformers``."""

    def load_model() -> PairModel:
        from sentence_transformers import CrossEncoder

        model = CrossEncoder(name)

        def score(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
            pair_indices, chunk_segments = _pieces([chunk for _, chunk in pairs])
            segment_indices, question_segments = _pieces(
                [pairs[i][0] for i in pair_indices]
            )
            scores = model.predict(
                [
                    (question, chunk_segments[i])
                    for i, question in zip(segment_indices, question_segments)
                ]
            )
            return np.maximum.reduceat(
                scores,
                np.searchsorted(
                    np.take(pair_indices, segment_indices), range(len(pairs))
                ),
            )

        return score

    return BatchScorer(load_model)


def resolve_encoder(spark: SparkSession, name: str | None) -> Encoder:
    """Resolve ``name`` to a saved ``.npz`` encoder, an ONNX directory or a published model; default to hashing."""
    if not name:
        return hashing_encoder
    if name.endswith(".npz"):
        return LearnedEncoder.load(spark, name)
    return (
        onnx_encoder(spark, name)
        if files.exists(spark, name)
        else transformer_encoder(name)
    )


def resolve_scorer(spark: SparkSession, name: str | None) -> PairScorer:
    """Resolve ``name`` to a saved ``.json`` scorer, an ONNX directory or a published model; default to token overlap."""
    if not name:
        return TokenOverlapScorer()
    if name.endswith(".json"):
        return LearnedScorer.load(spark, name)
    return (
        onnx_scorer(spark, name)
        if files.exists(spark, name)
        else transformer_scorer(name)
    )
