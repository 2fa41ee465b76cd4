"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Texts are tokenised into ASCII-lowercased words followed by an end-of-text token. N-grams are not
pruned. The model is stored in a shared folder as sorted hash arrays, which workers memory-map to
score texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.llm.arrays import create_array_folder
from lotlake.llm.batches import iter_chunks
from lotlake.llm.columns import text_or_empty, with_struct_fields
from lotlake.llm.hash_arrays import HashArray
from lotlake.llm.hashing import extend_hashes
from lotlake.llm.ngram_counts import (
    VOCABULARY_TABLE,
    count_ngrams,
    look_up_tokens,
    padded,
    hash_tokens,
)
from lotlake.sources.folders import exists, full_uri

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# N-grams are binned by count: one class each for 0 to 4, and one for 5+.
_NUM_COUNT_CLASSES = 6
_CHUNK_BYTES = 6 << 20
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Table location and summary statistics of a trained model.

    `tokens` is the total number of training tokens and `vocabulary` the number of distinct ones.
    `discounts` holds three values per order. `empty_context` holds the statistics of the unigram
    context: the total count, then the number of unigrams with a count of 1, 2 and 3+.
    """

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    discounts: tuple[tuple[float, ...], ...]
    empty_context: tuple[int, ...]


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    text_bytes_per_shard: int = 8 << 20,
    folder: str | None = None,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens in the `text` column.

    A null or empty text contributes only the end-of-text token. Rows are not deduplicated. Empty
    input produces a model that assigns probability 1 to the unknown token. The tables last until
    the application ends; to keep them, pass a new `folder` that all executors can access.
    """
    if order < 1:
        raise ValueError("order has to be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    if folder and exists(spark, folder):
        raise FileExistsError(folder)
    folder = full_uri(spark, folder) if folder else create_array_folder(spark, "model")
    total_bytes = texts.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0
    shards = math.ceil(total_bytes / text_bytes_per_shard)
    count_ngrams(texts, order, folder, shards)

    ngram_table_names = [str(length) for length in range(1, order + 1)]
    class_stats = (
        spark.range(shards)
        .mapInArrow(
            partial(
                _aggregate_count_classes,
                folder,
                shards,
                [VOCABULARY_TABLE, *ngram_table_names],
            ),
            "name string, class long, ngrams long, total long",
        )
        .groupBy("name", "class")
        .agg(F.sum("ngrams"), F.sum("total"))
    )
    counts_of_counts = defaultdict(lambda: [0] * _NUM_COUNT_CLASSES)
    totals = defaultdict(int)
    for name, count_class, num_ngrams, total in class_stats.collect():
        counts_of_counts[name][count_class] = num_ngrams
        totals[name] += total
    return LanguageModel(
        folder,
        shards,
        tokens=totals[VOCABULARY_TABLE],
        vocabulary=sum(counts_of_counts[VOCABULARY_TABLE]),
        discounts=tuple(
            _estimate_discounts(counts_of_counts[name]) for name in ngram_table_names
        ),
        empty_context=(
            totals["1"],
            *counts_of_counts["1"][1:3],
            sum(counts_of_counts["1"][3:]),
        ),
    )


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text without a shuffle.

    Adds `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability under the
    model), per-token `perplexity` and `base_score` (log10 probability under the smoothed unigram
    baseline). A null or empty text is scored as a single end-of-text token.
    """

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [VOCABULARY_TABLE, *range(1, len(model.discounts) + 1)]
        tables = [HashArray(f"{model.folder}/{name}", model.shards) for name in names]
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in iter_chunks(record_batches, "text", _CHUNK_BYTES):
            yield _score_batch(model, tables, batch).to_struct_array()

    return with_struct_fields(docs, score_texts("text"))


def _aggregate_count_classes(
    folder: str, shards: int, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the number of n-grams and their total count per table, input shard and count class."""
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for name in names:
            counts = (
                HashArray(f"{folder}/{name}", shards)
                .first_column(shard)
                .astype(np.int64)
            )
            count_classes = np.minimum(counts, _NUM_COUNT_CLASSES - 1)
            yield pa.record_batch(
                {
                    "name": [name] * _NUM_COUNT_CLASSES,
                    "class": np.arange(_NUM_COUNT_CLASSES),
                    "ngrams": np.bincount(count_classes, minlength=_NUM_COUNT_CLASSES),
                    "total": np.bincount(
                        count_classes, counts, _NUM_COUNT_CLASSES
                    ).astype(np.int64),
                }
            )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts[1:5]):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    estimates = [
        n - (n + 1) * scale * counts_of_counts[n + 1] / counts_of_counts[n]
        for n in (1, 2, 3)
    ]
    return tuple(estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _score_batch(
    model: LanguageModel, tables: Sequence[HashArray], batch: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, doc_lengths = hash_tokens(batch)
    counts, token_ids = look_up_tokens(tables[0], hashes)
    offsets = np.cumsum(doc_lengths) - doc_lengths
    unigram_probs = (counts + BASE_SMOOTHING) / (
        model.tokens + BASE_SMOOTHING * (model.vocabulary + 1)
    )
    score = np.add.reduceat(
        np.log10(_compute_token_probabilities(model, tables, token_ids, doc_lengths)),
        offsets,
    )
    return pa.record_batch(
        {
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(counts > 0, offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), offsets),
            "score": score,
            "perplexity": 10 ** (-score / doc_lengths),
        }
    )


def _compute_token_probabilities(
    model: LanguageModel,
    tables: Sequence[HashArray],
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
) -> np.ndarray:
    """Compute token probabilities, interpolating from the uniform distribution up to the top order.

    A token's context at the next order is the n-gram ending at the previous position, so one lookup
    per position and order returns both the n-gram count and the context statistics.
    """
    order = len(model.discounts)
    padded_ids, positions = padded(token_ids, doc_lengths, order)
    hashes = np.zeros(len(padded_ids), np.uint64)
    probs = np.full(len(token_ids), 1 / (model.vocabulary + 1))
    context_total, *continuation_counts = model.empty_context
    for length, discounts in enumerate(model.discounts, 1):
        hashes = extend_hashes(np.roll(hashes, 1), padded_ids)
        counts, *context_stats = tables[length].lookup(
            hashes, 1 if length == order else 5
        )
        ngram_counts = counts[positions]
        discounted_counts = (
            ngram_counts - np.array([0, *discounts])[np.minimum(ngram_counts, 3)]
        )
        backoff_mass = sum(
            discount * count for discount, count in zip(discounts, continuation_counts)
        )
        interpolated = (discounted_counts + backoff_mass * probs) / np.maximum(
            context_total, 1
        )
        probs = np.where(context_total > 0, interpolated, probs)
        if context_stats:
            context_total, *continuation_counts = (
                column[positions - 1] for column in context_stats
            )
    return probs
