"""Count n-grams in Spark, from the highest order down, and write one hash array per order.

Each task pre-aggregates its n-grams and shuffles them as compressed blocks, one per shard. N-grams
are partitioned by the hash of all their words, so frequent words and phrases don't cause skew. The
task that aggregates a shard writes it and emits partial counts for the next lower order.

Below the highest order, an n-gram has five counts: the number of distinct preceding words; then, as
a context, the total count of its continuations and how many of those have a count of 1, 2 and 3+.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotlake.llm.arrays import narrowed, pack, unpack
from lotlake.llm.batches import iter_chunks, find_run_starts, spans, to_utf8_bytes
from lotlake.llm.hash_arrays import (
    HashArray,
    factorize_rows,
    assign_shards,
    write_shard,
)
from lotlake.llm.hashing import hash_rows, hash_words

VOCABULARY_TABLE = "words"
# Hash of the end-of-text token and id of the start padding token. Unknown words have id 0.
_END_HASH, _START_ID = 0, 1
_BLOCKS_SCHEMA = "shard long, block binary"
_CHUNK_BYTES = 12 << 20


def count_ngrams(texts: DataFrame, order: int, folder: str, shards: int) -> None:
    """Write `VOCABULARY_TABLE` (token counts and ids) and the n-gram tables `1` to `order`."""

    def apply_per_shard(blocks: DataFrame, func: Callable) -> DataFrame:
        return blocks.groupBy("shard").applyInArrow(
            lambda table: func(table), _BLOCKS_SCHEMA
        )

    word_blocks = texts.mapInArrow(partial(_count_words, shards), _BLOCKS_SCHEMA)
    _run_and_clean_shuffles(
        apply_per_shard(word_blocks, partial(_store_words, folder, shards))
    )
    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, order, folder, shards), _BLOCKS_SCHEMA
    )
    for length in range(order, 0, -1):
        blocks = apply_per_shard(blocks, partial(_store_ngrams, length, folder, shards))
    _run_and_clean_shuffles(blocks)


def hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes (words plus an end token) and the token count of each `text`."""
    hashed = [
        hash_words(to_utf8_bytes(chunk["text"]))
        for chunk in iter_chunks([batch], "text")
    ]
    hashes, word_counts = map(np.concatenate, zip(*hashed))
    return np.insert(hashes, np.cumsum(word_counts), _END_HASH), word_counts + 1


def look_up_tokens(vocabulary: HashArray, hashes: np.ndarray) -> np.ndarray:
    """Return each token's training count and id; both are 0 for out-of-vocabulary tokens."""
    return vocabulary.lookup(hash_rows([hashes], len(hashes)), 2)


def padded(
    ids: np.ndarray, token_counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with `order - 1` start ids; return the result and positions of `ids`."""
    positions = spans(np.cumsum(token_counts + order - 1) - token_counts, token_counts)
    padded_ids = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded_ids[positions] = ids
    return padded_ids, positions


def _run_and_clean_shuffles(df: DataFrame) -> None:
    """Evaluate `df` to write its output files, then delete its equally large shuffle files.

    Spark would keep them until the next garbage collection, and only exposes this cleanup on RDDs.
    """
    rdd = df.rdd
    rdd.count()
    rdd.cleanShuffleDependencies(blocking=True)


class _Totals:
    """Counts summed per distinct row of the `ids` columns, sorted by the rows' `hashes`."""

    def __init__(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> None:
        hashes = hash_rows(ids, len(ids[0]))
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        first_rows = order[starts]
        self.hashes = hashes[first_rows]
        self.ids = [column[first_rows] for column in ids]
        sums = (
            np.add.reduceat(column[order], starts, dtype=np.uint64) for column in counts
        )
        self.counts = list(map(narrowed, sums))

    @classmethod
    def of_blocks(cls, table: pa.Table, length: int) -> "_Totals":
        """Decode and aggregate a shard's blocks, whose first `length` columns are ids."""
        blocks = [unpack(block.as_py()) for block in table["block"]]
        for block in blocks:
            block[0] = narrowed(np.cumsum(block[0], dtype=np.uint64))
            block[length:] = [
                dictionary[block[length]] for dictionary in block[length + 1 :]
            ]
        columns = list(map(np.concatenate, zip(*blocks)))
        return cls(columns[:length], columns[length:])

    def blocks(self, shards: int) -> pa.Table:
        """Encode one block per shard, sorted by the first id so that it delta-encodes compactly."""
        blocks = []
        boundaries = np.searchsorted(
            assign_shards(self.hashes, shards), np.arange(shards + 1)
        )
        for start, stop in pairwise(boundaries):
            rows = start + np.argsort(self.ids[0][start:stop])
            first, *rest = (column[rows] for column in self.ids)
            counts = factorize_rows([column[rows] for column in self.counts])
            blocks.append(
                pack([np.diff(first, prepend=first.dtype.type(0)), *rest, *counts])
            )
        return pa.table({"shard": np.arange(shards), "block": blocks})


def _count_words(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        hashes, counts = np.unique(hash_tokens(batch)[0], return_counts=True)
        yield from _Totals([hashes], [narrowed(counts)]).blocks(shards).to_batches()


def _store_words(folder: str, shards: int, table: pa.Table) -> pa.Table:
    """Write a vocabulary shard, interleaving ids across shards so frequent words get small ids."""
    shard = table["shard"][0].as_py()
    words = _Totals.of_blocks(table, 1)
    ranks = np.argsort(np.argsort(words.counts[0], kind="stable")[::-1])
    columns = [words.counts[0], narrowed(_START_ID + 1 + ranks * shards + shard)]
    write_shard(
        f"{folder}/{VOCABULARY_TABLE}",
        shard,
        shards,
        words.hashes,
        columns,
        whole_hashes=True,
    )
    return table.schema.empty_table()


def _count_highest_order_ngrams(
    order: int, folder: str, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashArray(f"{folder}/{VOCABULARY_TABLE}", shards)
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        hashes, token_counts = hash_tokens(batch)
        padded_ids, positions = padded(
            look_up_tokens(vocabulary, hashes)[1], token_counts, order
        )
        ids = [padded_ids[positions - lag] for lag in reversed(range(order))]
        yield from _Totals(ids, [np.ones(len(positions), np.uint8)]).blocks(
            shards
        ).to_batches()


def _store_ngrams(length: int, folder: str, shards: int, table: pa.Table) -> pa.Table:
    shard = table["shard"][0].as_py()
    ngrams = _Totals.of_blocks(table, length)
    write_shard(f"{folder}/{length}", shard, shards, ngrams.hashes, ngrams.counts)
    if length == 1:
        return table.schema.empty_table()

    # Each observed n-gram contributes to two lower-order n-grams: its suffix and its context.
    is_observed = ngrams.counts[0] > 0
    ids = [column[is_observed] for column in ngrams.ids]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = [*ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
    contexts = [*ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    columns = list(map(np.concatenate, zip(suffixes, contexts)))
    return _Totals(columns[: length - 1], columns[length - 1 :]).blocks(shards)
