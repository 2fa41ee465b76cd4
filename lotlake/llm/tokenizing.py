"""Encode and decode text inside a Spark task, matching the output of the `tokenizers` library.

Token ids are serialized as bytes: one little-endian unsigned 32-bit integer per token.
"""

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN = np.dtype("<u4")
CACHED_WORDS = 500_000
CHUNK_BYTES = 2 << 20
_WORDS_PER_BATCH = 10_000

# Pre-tokenization pattern for byte-level vocabularies.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokenization pattern for lowercase vocabularies with end-of-word suffixes.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Codec:
    """A tokenizer that adds no special tokens, and neither truncates nor pads.

    If the definition guarantees that no token spans a word and the whitespace after it, each
    distinct word is encoded once and cached, which is several times faster on prose.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the serialized token ids of each text."""
        can_encode_by_word, fast_encoder = self._shortcuts
        if not can_encode_by_word:
            return self._encode_whole(texts)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        words, text_offsets = _words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached = [word for word in distinct if word not in self._known]
        for start in range(0, len(uncached), _WORDS_PER_BATCH):
            batch = uncached[start : start + _WORDS_PER_BATCH]
            if fast_encoder:
                self._known.update(fast_encoder.encode(batch))
                batch = [word for word in batch if word not in self._known]
            self._known.update(zip(batch, self._encode_whole(batch)) if batch else ())
        ids = pa.array(list(map(self._known.get, distinct)), pa.large_binary()).take(
            words.indices
        )
        ids_by_text = pa.LargeListArray.from_arrays(text_offsets, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def decode(self, encoded: Sequence[bytes]) -> pa.Array:
        """Decode each sequence of token ids to text, including special tokens."""
        if self._tokenizer.decoder is not None:
            ids = [np.frombuffer(tokens, TOKEN).tolist() for tokens in encoded]
            return pa.array(self._tokenizer.decode_batch(ids, False), pa.string())
        offsets = np.cumsum([0, *map(len, encoded)]) // TOKEN.itemsize
        tokens = self._spellings.take(np.frombuffer(b"".join(encoded), TOKEN))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _shortcuts(self) -> tuple[bool, "_RankedBytes | None"]:
        """Whether words can be encoded independently, and a faster word encoder if available."""
        definition = json.loads(self._definition)
        by_word = _preserves_word_boundaries(definition)
        return by_word, (
            _RankedBytes(definition)
            if by_word and _is_rank_ordered_bpe(definition)
            else None
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token strings indexed by id. Without a decoder, the library joins these with spaces."""
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def _encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings]


class _RankedBytes:
    """A byte-level BPE encoder using `tiktoken`, which produces the same tokens five times as fast.

    It only encodes Latin-script words that contain no added tokens, since the two libraries may
    support different Unicode versions.
    """

    _SEPARATOR = "\uffff"

    def __init__(self, definition: dict) -> None:
        # The vocabulary maps visible bytes to themselves, and the others to code points from 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        added = [token["content"] for token in definition["added_tokens"]]
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in added
        }
        self._separator_id = max(ranks.values()) + 1
        self._is_unsafe = re.compile(
            "|".join([r"[^\x00-\u024f]", *map(re.escape, added)])
        ).search
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={self._SEPARATOR: self._separator_id},
        )

    def encode(self, words: Sequence[str]) -> dict[str, bytes]:
        """Map each word that is safe to encode with `tiktoken` to its token ids."""
        safe_words = [word for word in words if not self._is_unsafe(word)]
        text = self._SEPARATOR.join([*safe_words, ""])
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(TOKEN)
        ends = np.flatnonzero(ids == self._separator_id) * TOKEN.itemsize
        data = ids.tobytes()
        bounds = pairwise([-TOKEN.itemsize, *ends.tolist()])
        return dict(
            zip(safe_words, [data[prev + TOKEN.itemsize : end] for prev, end in bounds])
        )


def _words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before word-ending whitespace; return the words and each text's word offset.

    Some characters whose UTF-8 encoding starts with C2 or E1 to E3 are Unicode whitespace, so a
    text is never split after a character with one of those lead bytes.
    """
    encoded = [text.encode() for text in texts]
    joined = b"".join(encoded)
    data = np.frombuffer(bytes(3) + joined, np.uint8)
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    last, second_last, third_last = (data[spaces - lag] for lag in (1, 2, 3))
    after_letter = (second_last > 0xC2) | (third_last == 0xE0) | (third_last > 0xE3)
    text_starts = np.cumsum([0, *map(len, encoded)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[spaces[after_letter | ((last > 0x20) & (last < 0x80))] - 3] = (
        is_boundary[text_starts]
    ) = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, joined))
    )
    return words, np.searchsorted(offsets, text_starts)


def _is_rank_ordered_bpe(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with token ids assigned in merge order."""
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    is_byte_level = definition["pre_tokenizer"]["type"] == "ByteLevel"
    return is_byte_level and merge_ids == list(range(256, 256 + len(merge_ids)))


def _preserves_word_boundaries(definition: dict) -> bool:
    """Return whether every step before the model is known to process words independently."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition[component]
        return step.get(sequence_key, [step]) if step else []

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        pattern = {"Regex": _WORD_END_SPLIT}
        return step == {
            "type": "Split",
            "pattern": pattern,
            "behavior": "Removed",
            "invert": True,
        }

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(step in safe_normalizers for step in get_steps("normalizer", "normalizers"))
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )
