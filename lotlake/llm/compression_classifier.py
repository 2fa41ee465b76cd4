"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.llm.batches import to_utf8_bytes
from lotlake.llm.columns import document_key, text_or_empty
from lotlake.session import materialize_for_join

COMPRESSION_LEVEL = 3
_NUM_FOLDS = 5
_SAMPLE_BYTES = 1024
# Smoothing term added to feature denominators so that very short texts aren't strong evidence.
_DAMPING_BYTES = 128
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for good and bad text, with logistic calibration weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, based on its full content."""
        return _sigmoid(_compute_features(self.good, self.bad, texts) @ self.weights)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 16 << 10,
) -> CompressionClassifier:
    """Train on the documents that `labels` (`doc_id`, `label`) marks as 1 (good) or 0 (bad).

    Training uses a pseudo-random sample, capped at `max_rows` and `max_bytes`, that preserves
    class proportions. Calibration is cross-fitted: each text's features come from dictionaries
    trained on the other folds. Other labels, including null, are ignored. With no labels every
    score is 0.5, and with a single class all scores are biased towards that class.
    """
    sample = (
        _sample_training_docs(docs, labels, max_rows, max_bytes)
        .toArrow()
        .sort_by("rank")
    )
    texts = np.array(to_utf8_bytes(sample["text"]), object)
    is_good = sample["label"].to_numpy() == 1

    def train_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        texts_by_class = texts[train_mask & is_good], texts[train_mask & ~is_good]
        return [
            _train_dictionary(class_texts, dictionary_bytes)
            for class_texts in texts_by_class
        ]

    folds = np.arange(len(texts)) % _NUM_FOLDS
    fold_features = [
        _compute_features(*train_dictionaries(folds != fold), texts[folds == fold])
        for fold in range(_NUM_FOLDS)
    ]
    weights = _fit_calibration(
        np.vstack(fold_features), is_good[np.argsort(folds, kind="stable")]
    )
    return CompressionClassifier(
        *train_dictionaries(folds >= 0), tuple(weights.tolist())
    )


def with_quality_score(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add a `quality_score` between 0 and 1, computed from the full text alone without a shuffle.

    Null text is scored as an empty string, and identical texts get identical scores.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(classifier.scores(to_utf8_bytes(texts)))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on the score.
    return docs.withColumn("quality_score", score.asNondeterministic()("text"))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return `rank`, `label` and `text` for a sample drawn using only document keys and sizes."""
    docs = docs.select(
        "doc_id", document_key().alias("document"), text_or_empty().alias("text")
    )
    sort_keys = [F.xxhash64("document"), "document", "label"]
    window = Window.orderBy(*sort_keys)
    sampled_keys = materialize_for_join(
        docs.select("doc_id", "document", F.octet_length("text").alias("bytes"))
        .join(labels.select("doc_id", "label").filter("label IN (0, 1)"), "doc_id")
        .filter(F.col("bytes") <= max_bytes)
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumns(
            {"rank": F.row_number().over(window), "bytes": F.sum("bytes").over(window)}
        )
        .filter(F.col("bytes") <= max_bytes)
    )
    sampled_docs = docs.join(F.broadcast(sampled_keys), "document")
    return sampled_docs.select("rank", "label", "text").distinct()


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    samples = [
        text[start : start + _SAMPLE_BYTES]
        for text in texts
        for start in range(0, len(text), _SAMPLE_BYTES)
    ]
    if sum(map(len, samples)) <= max(size, 8 * _SAMPLE_BYTES):
        return b"".join(samples)
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compute_features(
    good_dict: bytes, bad_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return an intercept, normalised compressed size difference and compression ratio per text.

    Highly repetitive text compresses to almost nothing with any dictionary. The ratio lets the
    calibration distinguish it from ordinary text that both dictionaries compress equally well.
    """
    good_sizes = _compressed_sizes(good_dict, texts)
    bad_sizes = _compressed_sizes(bad_dict, texts)
    min_sizes = np.minimum(good_sizes, bad_sizes)
    raw_sizes = np.array([len(text) for text in texts], float)
    difference = (bad_sizes - good_sizes) / (min_sizes + _DAMPING_BYTES)
    ratio = (min_sizes + _DAMPING_BYTES / 2) / (raw_sizes + _DAMPING_BYTES)
    return np.column_stack([np.ones(len(texts)), 10 * difference, 10 * (ratio - 0.5)])


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(text)) for text in texts], float)


def _fit_calibration(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with light L2 regularisation, using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (predicted - is_good) + _L2_PENALTY * weights
        hessian = (features.T * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
