"""Helpers for splitting an Arrow batch into smaller batches of bounded size.

Tokens, float64 matrices and match lists use many times the memory of their input rows. Computing them one small batch
at a time keeps a task's memory usage independent of Spark's batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_MAX_BATCH_TEXTS = 1024
_MAX_BATCH_TEXT_BYTES = 512 * 1024


def iter_batches[T: (pa.Array, pa.Table)](
    rows: T, max_rows: int, max_bytes: int
) -> Iterator[T]:
    """Yield all rows in order as non-empty zero-copy slices within both limits. A row over ``max_bytes`` is yielded alone."""
    if len(rows) > 1 and (len(rows) > max_rows or rows.nbytes > max_bytes):
        midpoint = len(rows) // 2
        yield from iter_batches(rows.slice(0, midpoint), max_rows, max_bytes)
        yield from iter_batches(rows.slice(midpoint), max_rows, max_bytes)
    elif len(rows):
        yield rows


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Call ``iter_batches`` with limits suited to splitting or embedding texts or token lists."""
    return iter_batches(texts, _MAX_BATCH_TEXTS, _MAX_BATCH_TEXT_BYTES)
