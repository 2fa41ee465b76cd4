"""Utilities for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `chunk_bytes` of a string or binary column, never splitting a row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        for start, stop in iter_runs((np.cumsum(lengths) - lengths) // chunk_bytes):
            yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end of each run of consecutive equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[dict]]:
    """Group the rows of batches already sorted by `keys`. Intended for many small groups."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        list(group)
        for _, group in groupby(rows, lambda row: [row[key] for key in keys])
    )
