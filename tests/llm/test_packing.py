import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotlake.llm.packing import (
    Segment,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from lotlake.llm.queries import packed_pieces
from lotlake.llm.tokenizing import TOKEN, read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    get_executed_plan,
    stored_rows,
)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer("byte_bpe_50k.json")


def expected_pieces(tokenizer: str, rows, capacity: int) -> list[tuple]:
    reference = Tokenizer.from_str(tokenizer)
    segments = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], TOKEN
        )
        for segment_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            segments.append(
                (doc_id, segment_index, start, stop - start, ids[start:stop].tobytes())
            )
    return segments


def sequence_lengths(segments) -> list[int]:
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan_of_open_bins(open_bins):
    lengths = random.Random(6).choices(range(1, 101), k=2000)
    open_loads, closed_loads = [], []
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 100), default=0)
        if load:
            open_loads.remove(load)
        if load + length == 100:
            closed_loads.append(100)
            continue
        if len(open_loads) == open_bins:
            closed_loads.append(max(open_loads))
            open_loads.remove(max(open_loads))
        open_loads.append(load + length)
    bins = pack_best_fit(
        (Segment(0, 0, 0, length, b"") for length in lengths), 100, open_bins
    )
    actual = [sum(segment.length for segment in segments) for segments in bins]
    assert actual == closed_loads + sorted(open_loads, reverse=True)


def test_edge_case_documents_are_packed_and_assembled_without_token_loss(
    spark, tokenizer
):
    rows = edge_case_documents() + [(n, " the" * n) for n in (62, 63, 64, 127, 128)]
    packed = pack_documents(
        documents(spark, rows), tokenizer, 2, 64, 2, documents_per_task=4
    )
    segments = packed.collect()
    assert_same_rows(
        [segment[:5] for segment in segments], expected_pieces(tokenizer, rows, 64)
    )
    assert max(sequence_lengths(segments)) == 64
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for segment in segments:
        sequence = sequences[segment.sequence_id]
        assert sequence.token_ids[4 * segment.offset :].startswith(segment.token_ids)
        assert (
            sequence.doc_ids[sequence.offsets.index(segment.offset)] == segment.doc_id
        )
    assert pack_documents(documents(spark, []), tokenizer, 2).isEmpty()


def test_sample_is_packed_efficiently_without_shuffle(spark, sample_zone, tokenizer):
    result = packed_pieces(spark, sample_zone)
    segments = result.collect()
    rows = stored_rows(sample_zone, "documents", "doc_id", "text")
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(tokenizer, rows, 1024)
    ]
    assert_same_rows([segment[:5] for segment in segments], expected)
    lengths = sequence_lengths(segments)
    assert max(lengths) <= 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)
    assert "Exchange" not in get_executed_plan(result)
