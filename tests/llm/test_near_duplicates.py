import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lotlake.llm.hashing import GOLDEN_GAMMA, mix
from lotlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lotlake.llm.probminhash import Shingles
from lotlake.llm.queries import duplicate_classes
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_documents,
    generate_prose,
    split_words,
)


def count_shingles(text: str | None) -> Counter:
    words = split_words(ascii_lower(text))
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    """Compute the exact probability Jaccard similarity, grouping shingles with equal weights."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(a / x_i, b / y_i) for (a, b), n in weight_pairs.items())
        for (x_i, y_i), count in weight_pairs.items()
        if x_i and y_i
    )


def brute_force_near_duplicates(rows) -> list[tuple]:
    bags = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(row_index)
    pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    labels = list(range(len(rows)))
    for i, j in pairs:
        overlap = sum(bags[i][shingle] for shingle in bags[i].keys() & bags[j].keys())
        if 2 * overlap > bags[i].total() and similarity(bags[i], bags[j]) >= 0.8 - 1e-9:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        clusters[label].append(doc_id)
    return [
        (n, None if None in ids else min(ids)) for ids in clusters.values() for n in ids
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(2)}"
    return " ".join(words)


def make_repetitive_texts() -> list[str]:
    rng = random.Random(8)
    return [
        " ".join(rng.choices("ab", [1, n + 1], k=40 + 30 * n)) for n in range(6)
    ] + ["a", ""]


def test_early_termination_does_not_change_signatures():
    shingles = Shingles(
        [text.encode() for text in [*make_repetitive_texts(), generate_prose(1, 300)]],
        5,
    )
    for i, signature in enumerate(shingles.signatures(16)):
        doc_slice = slice(shingles.starts[i], shingles.starts[i] + shingles.sizes[i])
        random_bits = mix(
            shingles.hashes[doc_slice, None]
            + np.arange(1, 999, dtype=np.uint64) * GOLDEN_GAMMA
        )
        intervals = (
            -np.log(((random_bits >> 24) + 0.5) / 2**40)
            / shingles.weights[doc_slice, None]
        )
        arrival_times, slots = intervals.cumsum(axis=1), (random_bits & 0xFFFFFF) >> 20
        min_indices = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=1).argmin()
            for slot in range(16)
        ]
        assert signature.tolist() == shingles.hashes[doc_slice][min_indices].tolist()


def test_signatures_approximate_exact_weighted_similarity():
    texts = make_repetitive_texts()[:-2]
    shingles = Shingles([text.encode() for text in texts], 5)
    signatures = shingles.signatures(2048)
    for i, j in combinations(range(len(texts)), 2):
        exact = similarity(count_shingles(texts[i]), count_shingles(texts[j]))
        assert shingles.similarity(i, j) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.04)
        assert list(shingles.possibly_similar(i, np.array([j]), exact)) == [j]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("block_texts", [3, 512])
def test_clusters_near_similarity_threshold_match_brute_force(spark, block_texts):
    rows = [
        (n, mutate_text(generate_prose(n % 2, 70), n, 1 + n % 3 // 2))
        for n in range(120)
    ]
    rows += (
        [(n, generate_prose(2, 50)) for n in range(200, 260)]
        + edge_case_documents()
        + [(300, "ONE")]
    )
    rows += [
        (400 + n, " ".join(split_words(generate_prose(3, 200))[9 * n :][:100]))
        for n in range(10)
    ]
    result = cluster_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(block_texts=block_texts)
    )
    assert_same_rows(result.collect(), brute_force_near_duplicates(rows))


def test_keeps_one_complete_row_per_cluster(spark):
    text = generate_prose(1, 200)
    rows = [
        (3, text),
        (2, mutate_text(text, 1, 1)),
        (2, mutate_text(text, 1, 1)),
        (4, mutate_text(text, 2, 30)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows + edge_case_documents()))
    expected = {rows[1], rows[3], *edge_case_documents()[3:]}
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)
    corpora.assert_other_columns_preserved(deduplicated)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_zone):
    rows = corpora.stored_rows(sample_zone, "documents", "doc_id", "text")
    assert_same_rows(
        duplicate_classes(spark, sample_zone).collect(),
        brute_force_near_duplicates(rows),
    )
