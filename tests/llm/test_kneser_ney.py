import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotlake.llm.kneser_ney import train_language_model, with_perplexity
from lotlake.llm.queries import perplexities
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_documents,
    generate_prose,
    split_words,
)

START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


class ReferenceKneserNeyModel:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n, discounts = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                scale = n[1] / (n[1] + 2 * n[2])
                discounts = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]
        self.base_total = self.words.total() + 0.1 * (len(self.words) + 1)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.freed[ngram[:-1]] * lower_order_prob) / self.totals[
            ngram[:-1]
        ]

    def scores(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / self.base_total) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_prose(n, 200) for n in range(20)], 3)
    for context in [
        (START, START),
        model.ngrams(generate_prose(1, 200))[9][:2],
        ("never", "seen"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    training = edge_case_documents() + [
        (n, generate_prose(n % 30, 20 * n)) for n in range(50)
    ]
    rows = training + [
        (100, generate_prose(100, 300)),
        (101, "NEVER seen words"),
        (102, "x" * 999),
    ]
    model = train_language_model(
        documents(spark, training), order, text_bytes_per_shard=70_000
    )
    reference = ReferenceKneserNeyModel([text for _, text in training], order)
    result = with_perplexity(documents(spark, rows), model)
    actual = result.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert model.shards > 3
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    corpora.assert_other_columns_preserved(result)


@pytest.mark.parametrize("training", [[], [None], ["a a a a a a a a"]])
def test_handles_empty_shards_from_tiny_training_sets(spark, training):
    model = train_language_model(
        documents(spark, enumerate(training)), text_bytes_per_shard=2
    )
    result = with_perplexity(documents(spark, [(1, "a b")]), model)
    scores = result.select("n_tokens", "n_known", "base_score", "score").collect()
    assert_same_rows(scores, [ReferenceKneserNeyModel(training, 3).scores("a b")])
    assert with_perplexity(documents(spark, []), model).isEmpty()


def test_saves_model_to_new_directory_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, [(1, "a b a")])
    model_dir = tmp_path / "a model"
    model = train_language_model(docs, order=2, folder=str(model_dir))
    assert sorted(table.name for table in model_dir.iterdir()) == ["1", "2", "words"]
    assert with_perplexity(docs, model).first().n_known == 4
    with pytest.raises(FileExistsError):
        train_language_model(docs, folder=str(model_dir))


def test_model_outperforms_unigram_baseline_on_sample(spark, sample_zone):
    rows = corpora.stored_rows(sample_zone, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    actual = perplexities(spark, sample_zone).collect()
    assert_same_rows(
        [(*row[:4], row.base_score, row.score) for row in actual],
        [
            (doc_id, doc_id in held_out, *reference.scores(text))
            for doc_id, text in rows
        ],
    )
    assert {row.train_tokens for row in actual} == {reference.words.total()}
    score, base_score = np.sum(
        [(row.score, row.base_score) for row in actual if row.held_out], axis=0
    )
    assert score > base_score
