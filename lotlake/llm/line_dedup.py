"""Line-level deduplication across documents.

Bloom filters identify candidate duplicate lines. Only these candidates are shuffled, as SHA-256
digests, to compute their exact document frequency and find their first occurrence.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.batches import iter_chunks, to_utf8_bytes
from lotlake.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateFilter,
    build_duplicate_filter,
    might_contain,
)
from lotlake.llm.columns import (
    document_key,
    text_or_empty,
    with_lookup_columns,
    remove_lines,
)
from lotlake.operators.groups import with_group_totals
from lotlake.session import materialize_for_join

_CHUNK_BYTES = 8 << 20
_CANDIDATES_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, number int, digest binary"
)


def dedupe_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    A line's key is the line ASCII-lowercased and trimmed of ASCII whitespace. A line is removed if
    its key has at least `min_chars` code points and occurs in at least `min_documents` documents.
    With `keep_first`, the first occurrence in the document with the lowest id is kept.

    A null or empty text counts as one empty line and is unchanged. Duplicate rows count as one
    document and all get the same result. `max_filter_bytes` caps the size of the filter that each
    worker memory-maps and does not affect the result.
    """
    if min_documents < 2:
        raise ValueError("a line repeats only if at least 2 documents have it")
    texts = docs.select(document_key().alias("document"), "text")
    total_lines = texts.agg(F.sum(_line_count())).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        texts.select("text"),
        partial(_hash_line_keys, min_chars),
        total_lines,
        max_filter_bytes,
    )
    candidates = materialize_for_join(
        texts.mapInArrow(
            partial(_find_candidate_lines, duplicate_filter, min_chars),
            _CANDIDATES_SCHEMA,
        )
    )
    lines_to_drop = materialize_for_join(
        _find_lines_to_drop(candidates, min_documents, keep_first)
    )

    def build_output_columns(line_numbers: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(F.col("text"), line_numbers),
            "n_lines": _line_count(),
            "n_dropped": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long"),
        }

    # Prefilter with a Bloom filter so only documents that may have lines to drop enter the join.
    maybe_affected = might_contain(
        document_key().text_hash, lines_to_drop.select("document.text_hash")
    )
    unchanged_docs = docs.filter(~maybe_affected).withColumns(
        build_output_columns(F.lit(None).cast("array<int>"))
    )
    deduped_docs = with_lookup_columns(
        docs.filter(maybe_affected), document_key(), lines_to_drop, build_output_columns
    )
    return deduped_docs.union(unchanged_docs)


def _line_count() -> Column:
    text = text_or_empty()
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line numbers to drop for each affected `document`."""
    per_document = candidates.groupBy("digest", "document").agg(
        F.collect_set("number").alias("numbers")
    )
    occurrence = F.struct("document", F.array_min("numbers").alias("number"))
    with_doc_counts = with_group_totals(
        per_document,
        ["digest"],
        ["document"],
        total=(F.sum, F.lit(1)),
        first=(F.min, occurrence),
    )
    duplicates = with_doc_counts.filter(F.col("total") >= min_documents)
    lines = duplicates.withColumn("number", F.explode("numbers"))
    if keep_first:
        lines = lines.filter(F.struct("document", "number") != F.col("first"))
    return lines.groupBy("document").agg(F.collect_list("number"))


class _LineKeys:
    """Line keys of at least `min_chars` code points, each with its row index, line number and hash."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        entries = [
            (row, line_number, key)
            for row, text in enumerate(to_utf8_bytes(texts))
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            )
            if len(key) >= 4 * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        ]
        rows, line_numbers, self.keys = zip(*entries) if entries else ((), (), ())
        self.rows = np.array(rows, np.int64)
        self.numbers = np.array(line_numbers, np.int32)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.keys), np.uint64)


def _hash_line_keys(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        yield _LineKeys(batch["text"], min_chars).hashes


def _find_candidate_lines(
    repeats: DuplicateFilter, min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_candidate = repeats.open()
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        lines = _LineKeys(batch["text"], min_chars)
        candidate_indices = np.flatnonzero(is_candidate(lines.hashes))
        digests = [hashlib.sha256(lines.keys[i]).digest() for i in candidate_indices]
        yield pa.record_batch(
            {
                "document": batch["document"].take(lines.rows[candidate_indices]),
                "number": lines.numbers[candidate_indices],
                "digest": pa.array(digests, pa.binary()),
            }
        )
