"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition as a stream, so there is no shuffle and the number
of sequences held in memory is bounded.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotlake.llm.batches import iter_chunks
from lotlake.llm.columns import text_or_empty
from lotlake.llm.tokenizing import CHUNK_BYTES, TOKEN, Codec

_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEGMENTS_PER_BATCH = 2048


class Segment(NamedTuple):
    """A slice of `length` token ids from a document, beginning at token offset `start`."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 4096,
    documents_per_task: int = 8192,
) -> DataFrame:
    """Pack each document's token ids, plus `end_id`, into sequences of at most `capacity` tokens.

    `tokenizer` is a JSON definition. Only documents longer than `capacity` are split, and every
    segment after the first is full-length. Returns one row per segment with its `doc_id`, index
    (`piece`), `start` in the document, `length`, `token_ids`, `sequence_id` and gapless `offset`
    within that sequence.

    Null or empty text yields just `end_id`. Every row is packed, including duplicates, and other
    columns are dropped. Each task leaves a few sequences partly filled, so small partitions are
    coalesced to about `documents_per_task` documents each. Partitions are sorted by document id so
    that packing is deterministic across task retries.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins have to be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pack_partition = partial(_pack_partition, tokenizer, end_id, capacity, open_bins)
    return (
        texts.coalesce(max(1, math.ceil(texts.count() / documents_per_task)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA))
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and segment `doc_ids` and `offsets`."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    parts = F.col("parts")
    ids = F.aggregate(parts.token_ids, F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .withColumns(
            {"token_ids": ids, "doc_ids": parts.doc_id, "offsets": parts.offset}
        )
        .drop("parts")
    )


def pack_best_fit(
    segments: Iterable[Segment], capacity: int, open_bins: int
) -> Iterator[list[Segment]]:
    """Pack segments by best fit, yielding each bin as it closes.

    A segment goes to the open bin with the least free space that fits it; ties go to the most
    recently used bin. If it needs a new bin while `open_bins` are open, the fullest closes first.
    Bit `n` of a bitmask is set when some bin has room for exactly `n` tokens, so both searches
    reduce to a shift and finding the lowest set bit.
    """
    bins_by_free_space: list[list[list[Segment]]] = [[] for _ in range(capacity)]
    free_mask = num_open = 0

    def pop_best_fit(min_free: int) -> tuple[int, list[Segment]]:
        nonlocal free_mask, num_open
        fit_mask = free_mask >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        contents = bins_by_free_space[free].pop()
        if not bins_by_free_space[free]:
            free_mask ^= 1 << free
        num_open -= 1
        return free, contents

    for segment in segments:
        free, contents = (
            pop_best_fit(segment.length)
            if free_mask >> segment.length
            else (capacity, [])
        )
        contents.append(segment)
        free -= segment.length
        if not free:
            yield contents
            continue
        if num_open == open_bins:
            yield pop_best_fit(0)[1]
        bins_by_free_space[free].append(contents)
        free_mask |= 1 << free
        num_open += 1
    while num_open:
        yield pop_best_fit(0)[1]


def _pack_partition(
    tokenizer: str,
    end_id: int,
    capacity: int,
    open_bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = _sort_longest_first(
        _split_into_segments(Codec(tokenizer), end_id, capacity, batches), open_bins
    )
    rows = _iter_packed_rows(
        pack_best_fit(segments, capacity, open_bins),
        TaskContext.get().partitionId() << 32,
    )
    while batch := list(islice(rows, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_PACKED_SCHEMA)


def _split_into_segments(
    codec: Codec, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Segment]:
    end_token = np.array([end_id], TOKEN).tobytes()
    width = TOKEN.itemsize
    for batch in iter_chunks(batches, "text", CHUNK_BYTES):
        encoded = codec.encode(batch["text"].to_pylist())
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids += end_token
            start, total = 0, len(ids) // width
            for index, stop in enumerate(
                range(total % capacity or capacity, total + 1, capacity)
            ):
                yield Segment(
                    doc_id,
                    index,
                    start,
                    stop - start,
                    ids[start * width : stop * width],
                )
                start = stop


def _sort_longest_first(
    segments: Iterator[Segment], lookahead: int
) -> Iterator[Segment]:
    """Sort each buffer of `lookahead` segments longest first, so that short ones fill the gaps."""
    while buffer := list(islice(segments, lookahead)):
        yield from sorted(buffer, key=lambda segment: -segment.length)


def _iter_packed_rows(
    bins: Iterable[list[Segment]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, segments in enumerate(bins, first_sequence_id):
        offset = 0
        for segment in segments:
            yield *segment, sequence_id, offset
            offset += segment.length
