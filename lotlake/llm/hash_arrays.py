"""Read-only lookup tables from 64-bit hashes to rows of counts, as sorted memory-mapped arrays.

The upper 32 bits of a hash select a shard and a bucket of about 8 entries within it, so a lookup
reads a few adjacent bytes instead of searching the array. Entries therefore only need to store the
lower 32 bits, at a cost of two false positives per billion lookups. Identical rows are stored once.
"""

from collections.abc import Sequence

import numpy as np

from lotlake.llm.arrays import mmap_arrays, narrowed, write_arrays
from lotlake.llm.batches import iter_runs
from lotlake.llm.hashing import hash_rows

_ENTRIES_PER_BUCKET = 8


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that shard ids are non-decreasing in hash order."""
    return ((hashes >> 32) * shards >> 32).view(np.int64)


def factorize_rows(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Dictionary-encode rows, returning the codes followed by the columns of the distinct rows."""
    unique_hashes, codes = np.unique(
        hash_rows(columns, len(columns[0])), return_inverse=True
    )
    unique_indices = np.zeros(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return [narrowed(codes), *(column[unique_indices] for column in columns)]


def write_shard(
    folder: str,
    shard: int,
    shards: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    whole_hashes: bool = False,
) -> None:
    """Write a shard's sorted, distinct hashes and their column values."""
    num_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
    sizes = np.bincount(
        _assign_buckets(hashes, shards, num_buckets) + 1, minlength=num_buckets + 1
    )
    codes, *unique_row_columns = factorize_rows(columns)
    arrays = {
        "buckets": narrowed(np.cumsum(sizes)),
        "hashes": hashes if whole_hashes else hashes.astype(np.uint32),
        "codes": codes,
        "rows": narrowed(np.column_stack(unique_row_columns).ravel()),
        "width": np.array([len(columns)]),
    }
    write_arrays(f"{folder}/{shard}", arrays)


class HashArray:
    """A task-local view of a lookup table. Each shard is memory-mapped on first access."""

    def __init__(self, folder: str, shards: int) -> None:
        self._folder, self._shards = folder, shards
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def lookup(self, hashes: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the first `num_columns` columns for the hashes, with zeros for missing hashes."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        values = np.zeros((len(unique_hashes), num_columns), np.uint64)
        shard_ids = assign_shards(unique_hashes, self._shards)
        for start, stop in iter_runs(shard_ids) if self._shards else ():
            shard = self._shard(int(shard_ids[start]))
            entries = self._search(shard, unique_hashes[start:stop])
            hits = np.flatnonzero(entries >= 0)
            values[start + hits] = shard["rows"][
                shard["codes"][entries[hits]], :num_columns
            ]
        return narrowed(values).take(inverse, axis=0).T

    def first_column(self, shard_id: int) -> np.ndarray:
        """Return the first column's value for every entry in a shard."""
        shard = self._shard(shard_id)
        return shard["rows"][shard["codes"], 0]

    def _shard(self, shard_id: int) -> dict[str, np.ndarray]:
        if shard_id not in self._mapped:
            arrays = mmap_arrays(f"{self._folder}/{shard_id}")
            self._mapped[shard_id] = arrays | {
                "rows": arrays["rows"].reshape(-1, arrays["width"][0])
            }
        return self._mapped[shard_id]

    def _search(self, shard: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Return each hash's entry index, or -1 if missing, using a vectorised bucket scan."""
        offsets = shard["buckets"]
        stored_hashes = shard["hashes"]
        bucket_ids = _assign_buckets(hashes, self._shards, len(offsets) - 1)
        positions = offsets[bucket_ids].astype(np.int64)
        ends = offsets[bucket_ids + 1]
        query_hashes = hashes.astype(stored_hashes.dtype)
        entries = np.full(len(hashes), -1)
        pending = np.flatnonzero(positions < ends)
        positions = positions[pending]
        while len(pending):
            is_match = stored_hashes[positions] == query_hashes[pending]
            entries[pending[is_match]] = positions[is_match]
            should_advance = ~is_match & (positions + 1 < ends[pending])
            pending = pending[should_advance]
            positions = positions[should_advance] + 1
        return entries


def _assign_buckets(hashes: np.ndarray, shards: int, num_buckets: int) -> np.ndarray:
    position_in_shard = (hashes >> 32) * shards & 0xFFFFFFFF
    return (position_in_shard * num_buckets >> 32).view(np.int64)
