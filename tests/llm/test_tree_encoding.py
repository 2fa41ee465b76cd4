import hashlib
import json
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotlake.llm import tokenizing
from lotlake.llm.queries import token_digests
from lotlake.llm.tokenizing import TOKEN, Codec, read_tokenizer
from lotlake.llm.tree_encoding import (
    Node,
    concatenate,
    decode_documents,
    encode_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    stored_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
# Fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    *"ab'st 0.\n\r\x1c\x85\xa0\u2029\u3000é中😀İΣ\u0301\u0316\u1100\u1161",
    *("ll", "<|endoftext|>"),
]
fragment_runs = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 7, 150, 333])
)
texts = st.lists(fragment_runs, max_size=25).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@cache
def tools(name: str) -> tuple[Codec, Tokenizer]:
    return Codec(read_tokenizer(name)), Tokenizer.from_str(read_tokenizer(name))


def run_reference_tokenizer(name: str, text: str | None) -> tuple[bytes, str]:
    tokenizer = tools(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, TOKEN).tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def encode_and_concatenate(codec: Codec, chunks: list[str]) -> bytes:
    leaves = list(
        map(Node, chunks, (np.frombuffer(ids, TOKEN) for ids in codec.encode(chunks)))
    )
    return concatenate(codec, leaves).ids.tobytes()


@parametrize_tokenizers
@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(texts | st.text(), st.lists(st.floats(0, 1), max_size=7))
def test_chunked_encoding_matches_full_text_encoding(name, text, split_fractions):
    boundaries = sorted(
        int(fraction * len(text)) for fraction in [0, *split_fractions, 1]
    )
    chunks = [text[start:stop] for start, stop in pairwise(boundaries)]
    assert (
        encode_and_concatenate(tools(name)[0], chunks)
        == run_reference_tokenizer(name, text)[0]
    )


def test_combining_accent_composes_across_chunk_boundary():
    chunks = ["a" + "\u0316" * 1000, "\u0316" * 1000 + "\u0301 b"]
    assert (
        encode_and_concatenate(tools(WORD_BPE)[0], chunks)
        == run_reference_tokenizer(WORD_BPE, "".join(chunks))[0]
    )


@parametrize_tokenizers
def test_chunk_boundary_in_long_word_reencodes_only_small_window(name):
    class SpyCodec(Codec):
        def encode(self, texts):
            lengths.extend(map(len, texts))
            return super().encode(texts)

    lengths = []
    word = "".join(generate_prose(1, 8000).split())
    ids = encode_and_concatenate(
        SpyCodec(read_tokenizer(name)), [word[:15_000], word[15_000:]]
    )
    assert ids == run_reference_tokenizer(name, word)[0]
    assert max(lengths[2:]) <= 512


def test_fast_encoder_matches_reference_on_all_tokens_and_latin_characters():
    codec, tokenizer = tools(BYTE_BPE)
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    texts += [
        f"a{char}a 1{char}1 .{char}.  {char}  x" for char in map(chr, range(0x250))
    ]
    assert codec.encode(texts) == [
        run_reference_tokenizer(BYTE_BPE, text)[0] for text in texts
    ]


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 10)
    codec = Codec(read_tokenizer(BYTE_BPE))
    for text in (generate_prose(1, 100), generate_prose(2, 100)):
        assert codec.encode([text]) == [run_reference_tokenizer(BYTE_BPE, text)[0]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "first\nsecond  third"
    config_json = json.dumps(config)
    expected = np.array(
        Tokenizer.from_str(config_json).encode(text).ids, TOKEN
    ).tobytes()
    assert Codec(config_json).encode([text]) == [expected]


@parametrize_tokenizers
def test_edge_case_documents_match_reference_tokenizer(spark, name):
    rows = [*edge_case_documents(), (1, "a" * 5000), (2, " " * 999)]
    tokenizer = read_tokenizer(name)
    encoded = encode_documents(documents(spark, rows), tokenizer, leaf_chars=200)
    expected = [(doc_id, *run_reference_tokenizer(name, text)) for doc_id, text in rows]
    assert_same_rows(decode_documents(encoded, tokenizer).collect(), expected)


def test_byte_level_round_trip_is_lossless(spark):
    rows = edge_case_documents()
    tokenizer = read_tokenizer(BYTE_BPE)
    decoded = decode_documents(
        encode_documents(documents(spark, rows), tokenizer), tokenizer
    )
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(decoded.select("doc_id", "text").collect(), expected)
    assert decode_documents(
        encode_documents(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_sample_digests_match_reference_tokenizer(spark, sample_zone):
    expected = []
    for doc_id, text in stored_rows(sample_zone, "documents", "doc_id", "text"):
        ids, decoded = run_reference_tokenizer(WORD_BPE, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(token_digests(spark, sample_zone).collect(), expected)
