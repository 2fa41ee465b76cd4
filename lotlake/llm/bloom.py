"""Duplicate candidate detection using a pair of Bloom filters for seen-once and seen-twice hashes.

Both filters are split into fixed-size shards. Each task builds its own pair and shuffles only the
set bits. Merging is lossless: a bit is seen-twice if it is seen-twice in either pair or seen-once
in both. The merged seen-twice shards are written to the shared folder rather than collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.arrays import (
    mmap_arrays,
    create_array_folder,
    pack,
    unpack,
    write_arrays,
)
from lotlake.llm.batches import iter_runs
from lotlake.llm.hashing import mix

SHARD_BITS = 1 << 23
MAX_FILTER_BYTES = 4 << 30
# These settings give a false positive rate of about 1 in 200 for values that occur once.
BITS_PER_VALUE, PROBES = 16, 3

HashFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class DuplicateFilter:
    """A table's seen-twice Bloom filter. Only the shards in `stored` have any bits set."""

    folder: str
    shards: int
    stored: frozenset[int]

    def open(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a task-side predicate for possible duplicate hashes, with no false negatives."""
        shard_cache = {}

        def is_candidate(hashes: np.ndarray) -> np.ndarray:
            mask = np.zeros(len(hashes), bool)
            for shard, indices in _group_by_shard(hashes, self.shards):
                if shard in self.stored:
                    if shard not in shard_cache:
                        shard_cache[shard] = mmap_arrays(f"{self.folder}/{shard}")[
                            "twice"
                        ]
                    bits = _bit_positions(hashes[indices])
                    mask[indices] = (
                        shard_cache[shard][bits >> 3] >> (bits & 7) & 1
                    ).all(axis=0)
            return mask

        return is_candidate


def build_duplicate_filter(
    rows: DataFrame,
    hashes: HashFunction,
    values: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DuplicateFilter:
    """Build a duplicate filter over the 64-bit hashes that `hashes` computes from `rows`.

    The filter is sized in whole shards for `values`, the expected hash count, up to `max_bytes`.
    Beyond that limit the false positive rate rises, but there are still no false negatives.
    """
    shards = max(1, math.ceil(min(values * BITS_PER_VALUE, 8 * max_bytes) / SHARD_BITS))
    folder = create_array_folder(rows.sparkSession, "bloom")
    stored = (
        rows.mapInArrow(
            partial(_build_partial_filters, hashes, shards), "shard long, bits binary"
        )
        .groupBy("shard")
        .applyInArrow(_make_filter_merger(folder), "shard long")
    )
    return DuplicateFilter(
        folder, shards, frozenset(shard for (shard,) in stored.collect())
    )


def might_be_duplicate(value: Column, hashes: DataFrame) -> Column:
    """Test whether `value` is duplicated in single-column `hashes`, with rare false positives."""

    def iter_unsigned_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (batch[0].to_numpy().view(np.uint64) for batch in batches)

    duplicate_filter = build_duplicate_filter(
        hashes, iter_unsigned_hashes, hashes.count()
    )

    @F.arrow_udf("boolean")
    def is_candidate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_candidate = duplicate_filter.open()
        for values in batches:
            yield pa.array(is_candidate(values.to_numpy().view(np.uint64)))

    return is_candidate_udf(value)


def might_contain(value: Column, hashes: DataFrame) -> Column:
    """Test whether `value` occurs in single-column `hashes`, with rare false positives."""
    return might_be_duplicate(value, hashes.union(hashes))


def _group_by_shard(
    hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = hashes % np.uint64(shards)
    order = np.argsort(shard_ids)
    return (
        (int(shard_ids[order[start]]), order[start:stop])
        for start, stop in iter_runs(shard_ids[order])
    )


def _bit_positions(hashes: np.ndarray) -> np.ndarray:
    """Compute each hash's bit position within its shard for every probe, using double hashing."""
    mixed = mix(hashes)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (mixed + probes * (mixed >> 32 | 1)) % np.uint64(SHARD_BITS)


def _build_partial_filters(
    hashes: HashFunction, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse filter pairs as delta-encoded seen-once bit positions with seen-twice flags."""
    for batch_hashes in hashes(batches):
        filters = []
        for shard, indices in _group_by_shard(batch_hashes, shards):
            bits, counts = np.unique(
                _bit_positions(batch_hashes[indices]), return_counts=True
            )
            deltas = np.diff(bits, prepend=np.uint64(0))
            filters.append({"shard": shard, "bits": pack([deltas, counts > 1])})
        if filters:
            yield pa.RecordBatch.from_pylist(filters)


def _make_filter_merger(folder: str) -> Callable:
    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, SHARD_BITS), bool)
        for packed in (
            value for batch in batches for value in batch["bits"].to_pylist()
        ):
            deltas, partial_seen_twice = unpack(packed)
            bits = np.cumsum(deltas, dtype=np.int64)
            seen_twice[bits] |= seen_once[bits] | (partial_seen_twice > 0)
            seen_once[bits] = True
        if seen_twice.any():
            shard = key[0].as_py()
            write_arrays(
                f"{folder}/{shard}",
                {"twice": np.packbits(seen_twice, bitorder="little")},
            )
            yield pa.record_batch({"shard": [shard]})

    return merge
