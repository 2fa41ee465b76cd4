"""Vectorised 64-bit hashing of words and word sequences over batches of texts."""

from collections.abc import Iterable, Sequence

import numpy as np

from lotlake.llm.batches import spans

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one unsigned value to each sequence."""
    return mix(hashes + values + GOLDEN_GAMMA)


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute one hash per row from unsigned integer columns."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes = extend_hashes(hashes, column)
    return hashes


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.diff(np.searchsorted(starts, text_starts))

    # Read each word in 8-byte chunks, shifting the last chunk to drop bytes past the word's end.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_ends = np.cumsum(chunk_counts)
    chunk_indices = spans(np.zeros_like(chunk_counts), chunk_counts)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    chunks[chunk_ends - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    sums = np.cumsum(mix(chunks + chunk_indices.astype(np.uint64) * GOLDEN_GAMMA))[
        chunk_ends - 1
    ]
    return (
        extend_hashes(np.diff(sums, prepend=np.uint64(0)), lengths.astype(np.uint64)),
        counts,
    )
