import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlake.llm.learned_partitions import partition_graph, build_knn_graph
from lotlake.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from lotlake.llm.queries import similar_vectors
from lotlake.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import stored_rows


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = rng.normal(rng.normal(size=(20, 16))[np.arange(count) % 20], 0.3)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, rows):
    vectors = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return vectors.withColumns(
        {name: F.lit("x") for name in ("part", "score", "rank", "count")}
    )


def brute_force_neighbours(rows, query_stride: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    result = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        top_k = [
            candidate for candidate in np.lexsort((ids, -scores)) if candidate != query
        ][:5]
        for rank, neighbour in enumerate(top_k, 1):
            result.append(
                (int(ids[query]), rank, int(ids[neighbour]), float(scores[neighbour]))
            )
    return result


def test_partitions_are_balanced_and_cut_few_edges():
    sample = make_clustered_vectors(2000)
    graph = build_knn_graph(sample)
    labels = partition_graph(sample, graph, 10)
    assert 180 <= np.bincount(labels).min() and np.bincount(labels).max() <= 221
    assert (labels[graph] != labels[:, None]).mean() < 0.15


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = table(spark, list(enumerate(make_clustered_vectors(4000).tolist())))
    recalls = measure_recall(build_index(vectors), vectors, k=5)
    assert len(recalls) == 32 and recalls[3] > 0.96 and recalls[-1] == 1


def test_index_trained_on_small_sample_covers_all_rows_with_high_recall(spark):
    rows = list(enumerate(np.random.default_rng(7).normal(size=(3000, 16)).tolist()))
    vectors = table(spark, rows)
    index = build_index(vectors, sample_rows=640)
    actual = find_nearest_neighbours(index, vectors.filter("vec_id % 2 = 0")).collect()
    exact = {
        (query, neighbour) for query, _, neighbour, _ in brute_force_neighbours(rows, 2)
    }
    assert (index.router.parts, index.vectors.count()) == (20, 3000)
    assert len(exact & {(row.query_id, row.vec_id) for row in actual}) > 0.93 * len(
        exact
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_probing_all_partitions_matches_brute_force_with_skew_and_invalid_rows(spark):
    embeddings = make_clustered_vectors(300).tolist()
    rows = [
        (n, embeddings[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(embeddings)
    ]
    invalid_vectors = [None, [], [0.0] * 16, [1.0]]
    invalid_vectors += [[1.0] * 15 + [last] for last in (None, math.nan, -math.inf)]
    invalid_rows = [(1000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors = table(spark, [*rows, *invalid_rows, (None, embeddings[1]), rows[1]])
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 10 = 0")
    result = find_nearest_neighbours(
        index, queries, probes=index.router.parts, block_rows=16
    )
    assert index.vectors.count() == 300
    assert_same_rows(result.collect(), brute_force_neighbours(rows, 10))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 0.0])], [(0, [1.0, 0.0]), (1, [-2.0, 0.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors = table(spark, rows)
    result = find_nearest_neighbours(build_index(vectors), vectors).collect()
    assert_same_rows(result, brute_force_neighbours(rows, 1) if rows else [])


@pytest.mark.parametrize("zone", ["sample_zone", "large_zone"])
def test_sample_recall_meets_threshold(spark, request, zone):
    data_dir = request.getfixturevalue(zone)
    exact = brute_force_neighbours(
        stored_rows(data_dir, "embeddings", "vec_id", "embedding"), 50
    )
    rows = similar_vectors(spark, data_dir).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in rows}
    expected = {(query, neighbour): score for query, _, neighbour, score in exact}
    hits = [(actual[pair], expected[pair]) for pair in actual.keys() & expected.keys()]
    assert len(actual) == len(exact) and len(hits) >= 0.9 * len(exact)
    assert all(math.isclose(*scores, abs_tol=1e-14) for scores in hits)
