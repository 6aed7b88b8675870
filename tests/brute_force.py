"""Brute-force reference implementations for checking library logic that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np

from wattlake.schemas import EMBEDDING_SIZE

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)
_NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _string_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def _number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _parse_iso_timestamp(value) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(_ISO_TIMESTAMP_PATTERN.fullmatch(value)[0])
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_timestamp(value) -> datetime | None:
    if type(value) is not int:
        return _parse_iso_timestamp(value)
    try:
        return datetime.fromtimestamp(0, UTC) + timedelta(
            milliseconds=value if value > 2e10 else 1000 * value
        )
    except OverflowError:
        return None


def validate_payload(payload: str | None) -> tuple:
    """Return the four parsed field values of a raw record, followed by its validation errors."""
    record = _parse_json_object(payload)
    if record is None:
        return None, None, None, None, "record:malformed"
    parsers = {
        "meter_id": _string_or_none,
        "building": _string_or_none,
        "consumption_kwh": lambda value: (
            float(value)
            if _NUMBER_PATTERN.fullmatch(_string_or_none(value) or "")
            else _number(value)
        ),
        "timestamp": _parse_timestamp,
    }
    values, errors = [], []
    for name, parse in parsers.items():
        value = parse(record.get(name))
        checks = {
            "missing": record.get(name) is None,
            "type": value is None,
            "empty": value == "",
            "not_positive": isinstance(value, float) and value <= 0,
        }
        violations = [f"{name}:{rule}" for rule, failed in checks.items() if failed]
        values.append(None if violations else value)
        errors += violations[:1]
    return *values, ";".join(errors)


def decoded(text: str | None) -> tuple:
    """Decode a message and return its status, followed by its four field values."""
    record = _parse_json_object(text)
    if record is None:
        return "undecodable", None, None, None, None
    parsers = {
        "meter_id": _string_or_none,
        "building": _string_or_none,
        "consumption_kwh": _number,
        "timestamp": _parse_iso_timestamp,
    }
    values = [parse(record.get(name)) for name, parse in parsers.items()]
    return ("unfit", None, None, None, None) if None in values else ("ok", *values)


def chunks(
    text: str, size: int = 500, overlap: int = 100, separators=("\n\n", "\n", " ")
) -> list[str]:
    matching_separators = [separator for separator in separators if separator in text]
    first, *rest = text.split(matching_separators[0]) if matching_separators else [""]
    splits = (
        [first, *(matching_separators[0] + split for split in rest)]
        if matching_separators
        else list(text)
    )
    result, buffer = [], []
    for split in splits:
        if len(split) >= size:
            result += [
                "".join(buffer),
                *chunks(split, size, overlap, matching_separators[1:]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            result.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(split)):
                del buffer[0]
        buffer.append(split)
    return [chunk.strip() for chunk in [*result, "".join(buffer)] if chunk.strip()]


def chunk_documents(documents: list[dict]) -> dict[tuple[int, int, int], str]:
    return {
        (document["doc_id"], page, chunk_index): chunk
        for document in documents
        for page, text in enumerate((document["body"] or "").split("\f"))
        for chunk_index, chunk in enumerate(chunks(text))
    }


def get_latest_documents(documents: list[dict]) -> dict[str, dict]:
    return {
        row["file_path"]: row
        for row in sorted(documents, key=lambda row: (row["loaded_at"], row["doc_id"]))
    }


class BM25Scorer:
    """Compute BM25 scores over a mapping of id to text."""

    def __init__(self, texts: dict):
        self.counts = {
            key: Counter((text or "").lower().split()) for key, text in texts.items()
        }
        doc_freqs = Counter(term for counts in self.counts.values() for term in counts)
        raw_idf = {
            term: math.log((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
            for term, doc_freq in doc_freqs.items()
        }
        idf_floor = sum(raw_idf.values()) / len(raw_idf) / 4
        self.idf = {
            term: weight if weight >= 0 else idf_floor
            for term, weight in raw_idf.items()
        }
        mean_length = sum(counts.total() for counts in self.counts.values()) / len(
            texts
        )
        self.damping = {
            key: 0.375 + 1.125 * counts.total() / mean_length
            for key, counts in self.counts.items()
        }

    def of_matching(self, query: str) -> dict:
        """Return the scores of the texts that share at least one token with the query."""
        scores = Counter()
        for term, query_freq in Counter(query.lower().split()).items():
            for key, counts in self.counts.items():
                if term in counts:
                    scores[key] += (
                        query_freq
                        * self.idf[term]
                        * counts[term]
                        * 2.5
                        / (counts[term] + self.damping[key])
                    )
        return scores


def get_valid_vectors(rows: list[dict], id_column: str) -> dict[int, np.ndarray]:
    full_length_rows = [
        row for row in rows if len(row["embedding"] or []) == EMBEDDING_SIZE
    ]
    vectors = {
        row[id_column]: np.array(row["embedding"], dtype=float)
        for row in full_length_rows
    }
    return {
        row_id: vector
        for row_id, vector in vectors.items()
        if np.isfinite(vector).all()
    }
