"""Stub models for tests: single-layer ONNX networks with the inputs and outputs of a BERT export."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from wattlake.models.pretrained import NETWORK_FILE, TOKENIZER_FILE

_SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
_FLOAT, _INT64 = 1, 7


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in protobuf wire format, since the ``onnx`` package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: Sequence[str], output: str, **attributes: int | str
) -> bytes:
    encoded_attributes = [
        _encode_message(
            (1, name),
            *(
                ((3, value), (20, 2))
                if isinstance(value, int)
                else ((4, value), (20, 3))
            ),
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, attribute) for attribute in encoded_attributes),
    )


def _encode_model(
    vectors: np.ndarray, inputs: Sequence[str], nodes: Sequence[bytes]
) -> bytes:
    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    dims = [(1, size) for size in vectors.shape]
    initializer = _encode_message(
        *dims, (2, _FLOAT), (8, "vectors"), (9, vectors.astype("<f4").tobytes())
    )
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "stand_in"),
        (5, initializer),
        *((11, encode_value_info(name, _INT64)) for name in inputs),
        (12, encode_value_info("output", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def sentence_network(vectors: np.ndarray) -> bytes:
    """Build an ONNX model that outputs the embedding of each token."""
    return _encode_model(
        vectors,
        ["input_ids"],
        [_encode_node("Gather", ["vectors", "input_ids"], "output")],
    )


def pair_network(vectors: np.ndarray) -> bytes:
    """Build an ONNX model that outputs the scalar projection of the summed question embedding onto the chunk's."""
    nodes = [
        _encode_node("Gather", ["vectors", "input_ids"], "tokens"),
        _encode_node("Cast", ["attention_mask"], "present", to=_FLOAT),
        _encode_node("Cast", ["token_type_ids"], "in_chunk", to=_FLOAT),
        _encode_node("Sub", ["present", "in_chunk"], "in_question"),
        _encode_node(
            "Einsum", ["in_question", "tokens"], "question", equation="bt,btd->bd"
        ),
        _encode_node("Einsum", ["in_chunk", "tokens"], "chunk", equation="bt,btd->bd"),
        _encode_node("Einsum", ["question", "chunk"], "product", equation="bd,bd->b"),
        _encode_node("Einsum", ["chunk", "chunk"], "square", equation="bd,bd->b"),
        _encode_node("Sqrt", ["square"], "length"),
        _encode_node("Div", ["product", "length"], "output"),
    ]
    return _encode_model(
        vectors, ["input_ids", "attention_mask", "token_type_ids"], nodes
    )


def write_model(
    folder: Path, vocabulary: Sequence[str], vectors: np.ndarray, build_network
) -> str:
    """Write the tokenizer and ONNX model to a new directory and return its path."""
    token_ids = {
        token: token_id
        for token_id, token in enumerate([*_SPECIAL_TOKENS, *vocabulary])
    }
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    template_tokens = [(token, token_ids[token]) for token in ("[CLS]", "[SEP]")]
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A [SEP]", "[CLS] $A [SEP] $B:1 [SEP]:1", template_tokens
    )
    special_vectors = np.zeros((len(_SPECIAL_TOKENS), vectors.shape[1]))
    special_vectors[token_ids["[SEP]"], 0] = 1e-3

    folder.mkdir()
    (folder / TOKENIZER_FILE).write_text(tokenizer.to_str())
    (folder / NETWORK_FILE).write_bytes(
        build_network(np.vstack([special_vectors, vectors]))
    )
    return str(folder)
