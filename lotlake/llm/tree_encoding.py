"""BPE encoding that parallelizes long documents across tasks, and the matching decoding.

A long text is recursively split at its midpoint, regardless of token boundaries, and the leaves are
encoded in parallel. Their token ids are then merged bottom-up. Splitting changes the tokens near a
boundary, so each boundary is re-encoded in a window that doubles until it matches both sides.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.llm.batches import iter_groups, iter_chunks, to_utf8_bytes
from lotlake.llm.columns import text_or_empty
from lotlake.llm.tokenizing import TOKEN, Codec

LEAF_CHARS = 16_384
# Initial number of characters on each side of a boundary; longer than any special token.
INITIAL_WINDOW_SIZE = 128
# Number of consecutive tokens that must match between the window and the node it is spliced to.
MIN_MATCHING_TOKENS = 4

_LEAF_SCHEMA = "doc_id long, text_hash long, leaf long, text string"
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


class Node(NamedTuple):
    """A text segment and its token ids when encoded independently."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, equivalent to encoding each text unsplit.

    `tokenizer` is a JSON definition, and ids are packed as bytes (see `tokenizing`). Null or empty
    text yields no tokens. Duplicate rows are preserved and other columns are dropped. Only texts
    longer than `leaf_chars` characters are shuffled. If `decode` is set, the ids are also decoded
    as in `decode_documents`, in the same Python worker.
    """

    def apply_step(df: DataFrame, step: Callable) -> DataFrame:
        schema = "doc_id long, token_ids binary" + (", text string" if decode else "")
        return df.mapInArrow(partial(_run_with_codec, tokenizer, step, decode), schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = F.length("text") > leaf_chars
    leaves = (
        texts.filter(is_long)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(partial(_split_into_leaves, leaf_chars), _LEAF_SCHEMA)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "leaf", "text")
        .agg(F.count("*").alias("copies"))
    )
    encode_leaves = partial(
        _run_with_codec, tokenizer, partial(_encode_batches, leaves.columns), False
    )
    sorted_leaves = (
        leaves.mapInArrow(
            encode_leaves, f"{_LEAF_SCHEMA}, copies long, token_ids binary"
        )
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS, "leaf")
    )
    short_docs = apply_step(
        texts.filter(~is_long), partial(_encode_batches, ["doc_id"])
    )
    return short_docs.union(apply_step(sorted_leaves, _merge_leaves))


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Add a `text` column decoded from `token_ids`. Null ids decode to an empty string."""

    @F.arrow_udf("string")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tokenizer)
        for batch in iter_chunks(
            (pa.record_batch({"ids": ids}) for ids in batches), "ids"
        ):
            yield codec.decode(to_utf8_bytes(batch["ids"]))

    return encoded_df.withColumn("text", decode_tokens("token_ids"))


def concatenate(codec: Codec, leaves: Sequence[Node]) -> Node:
    """Recursively merge the leaves into a single node covering their full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = concatenate(codec, leaves[:middle])
    right = concatenate(codec, leaves[middle:])
    width = INITIAL_WINDOW_SIZE
    while (ids := _splice_tokens(codec, left, right, width)) is None:
        width *= 2
    return Node(left.text + right.text, ids)


def _splice_tokens(
    codec: Codec, left: Node, right: Node, width: int
) -> np.ndarray | None:
    """Return the token ids of the concatenated texts, or None if the window is too narrow.

    Each half of the window is also encoded independently. Its outer tokens that match the window
    are unaffected by the boundary, and its inner tokens that match the node are unaffected by the
    window's edge. Where those two runs overlap, the window and node match at the same offset.
    """
    left_suffix = left.text[-width:]
    right_prefix = right.text[:width]
    encoded = codec.encode([left_suffix, right_prefix, left_suffix + right_prefix])
    tail, head, window = (np.frombuffer(ids, TOKEN) for ids in encoded)
    prefix_len = _common_prefix_length(tail, window)
    suffix_len = _common_prefix_length(head[::-1], window[prefix_len:][::-1])

    def can_splice(context: str, node: Node, overlap: int) -> bool:
        """Check one side. Combining marks act at any distance, so they alone are inconclusive."""
        has_base = not all(
            map(unicodedata.combining, unicodedata.normalize("NFD", context))
        )
        return len(context) == len(node.text) or (
            has_base and overlap >= MIN_MATCHING_TOKENS
        )

    left_overlap = (
        prefix_len + _common_prefix_length(tail[::-1], left.ids[::-1]) - len(tail)
    )
    right_overlap = suffix_len + _common_prefix_length(head, right.ids) - len(head)
    if not (
        can_splice(left_suffix, left, left_overlap)
        and can_splice(right_prefix, right, right_overlap)
    ):
        return None
    return np.concatenate(
        [
            left.ids[: len(left.ids) - len(tail) + prefix_len],
            window[prefix_len : len(window) - suffix_len],
            right.ids[len(head) - suffix_len :],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _split_into_leaves(
    leaf_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Halve each text until no leaf has more than `leaf_chars` characters."""
    for batch in iter_chunks(batches, "text"):
        row_indices, leaf_ids, leaves = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            num_leaves = 1 << ((len(text) - 1) // leaf_chars).bit_length()
            offsets = (len(text) * i // num_leaves for i in range(num_leaves + 1))
            leaves += [text[start:stop] for start, stop in pairwise(offsets)]
            row_indices += [row_index] * num_leaves
            leaf_ids += range(num_leaves)
        keys = batch.select(_DOCUMENT_KEY_COLUMNS).take(row_indices)
        yield keys.append_column("leaf", pa.array(leaf_ids)).append_column(
            "text", pa.array(leaves)
        )


def _run_with_codec(
    tokenizer: str, step: Callable, decode: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(tokenizer)
    for batch in step(codec, iter_chunks(batches, "text")):
        if decode:
            batch = batch.append_column(
                "text", codec.decode(to_utf8_bytes(batch["token_ids"]))
            )
        yield batch


def _encode_batches(
    kept: list[str], codec: Codec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = pa.array(codec.encode(batch["text"].to_pylist()), pa.binary())
        yield batch.select(kept).append_column("token_ids", ids)


def _merge_leaves(
    codec: Codec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.binary()})
    for leaves in iter_groups(batches, _DOCUMENT_KEY_COLUMNS):
        nodes = [
            Node(leaf["text"], np.frombuffer(leaf["token_ids"], TOKEN))
            for leaf in leaves
        ]
        ids = concatenate(codec, nodes).ids.tobytes()
        for _ in range(leaves[0]["copies"]):
            yield pa.record_batch([[leaves[0]["doc_id"]], [ids]], schema=schema)
