"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Input DataFrames have an integer `vec_id` and an array `embedding`. A row is skipped if its id or
vector is null, or if the vector is all zeros, contains a null or non-finite value, or differs from
the most common dimension among the indexed vectors. Rows are deduplicated by id, keeping the vector
that sorts first. Other columns are ignored, and empty input returns no neighbours.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.learned_partitions import Router, train_router
from lotlake.operators.groups import dedupe_by_key, top_per_group
from lotlake.session import materialize_for_join

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, part long, score double"
# Rounding varies between matrix products, so candidates this close to the top k are also rescored.
_ROUNDING_TOLERANCE = 1e-12
_SAMPLE_ROWS_PER_PART = 32


@dataclass(frozen=True)
class VectorIndex:
    """All valid `vectors` with their partition id (`part`), and the router that assigned it."""

    vectors: DataFrame
    router: Router

    @property
    def dimensions(self) -> int:
        return len(self.router.weights)


def build_index(
    vectors: DataFrame, num_partitions: int | None = None, sample_rows: int = 16_384
) -> VectorIndex:
    """Learn partitions from at most `sample_rows` vectors and index every valid row.

    `num_partitions` defaults to half the square root of the row count and is capped at one
    partition per 32 sampled vectors.
    """
    length_counts = (
        vectors.filter(_is_valid_vector())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _get_valid_vectors(vectors, dimensions)
    # Downsample first so that each task does not return a full-size sample of its own.
    downsampled = valid_vectors.filter(
        F.xxhash64("vec_id") % max(num_rows // (2 * sample_rows), 1) == 0
    )
    sample = _to_unit_vectors(
        _sample_vectors(downsampled, sample_rows)["embedding"], dimensions
    )
    num_partitions = min(
        num_partitions or round(math.sqrt(num_rows) / 2),
        len(sample) // _SAMPLE_ROWS_PER_PART,
    )
    router = train_router(sample, max(num_partitions, 1))
    return VectorIndex(
        materialize_for_join(
            valid_vectors.withColumn("part", _predict_partitions(router, 1)[0])
        ),
        router,
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, sample_queries: int = 256
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes, measured against brute-force search on sampled queries."""
    sample = _sample_vectors(
        _get_valid_vectors(queries, index.dimensions), sample_queries
    )
    if not len(sample):
        return np.ones(index.router.parts)
    ground_truth = _top_k_per_query(
        index.vectors.mapInArrow(
            partial(_search_batches, sample, k), _NEIGHBOURS_SCHEMA
        ),
        k,
    ).collect()
    query_vectors = _to_unit_vectors(sample["embedding"], index.dimensions)
    partition_ranks = np.argsort(
        index.router.route(query_vectors, index.router.parts), axis=1
    )
    ranks_by_query = dict(zip(sample["vec_id"].to_pylist(), partition_ranks))
    probe_ranks = [
        ranks_by_query[neighbour.query_id][neighbour.part] for neighbour in ground_truth
    ] or [0]
    return np.cumsum(np.bincount(probe_ranks, minlength=index.router.parts)) / len(
        probe_ranks
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    probes: int | None = None,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, excluding the query itself.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Scores are exact cosine
    similarities in double precision, with ties broken by the lower id.

    Each query is compared with all rows in its top `probes` partitions. `probes` defaults to the
    smallest value at which `measure_recall` reaches `recall`. A partition's rows and queries are
    compared in blocks of about `block_rows`, which spreads a skewed partition across many tasks.
    """
    probes = (
        probes
        or int(np.argmax(measure_recall(index, queries, k) >= min(recall, 1))) + 1
    )
    routed_queries = _get_valid_vectors(queries, index.dimensions).withColumn(
        "parts", _predict_partitions(index.router, probes)
    )
    query_probes = materialize_for_join(routed_queries).select(
        "vec_id", "embedding", F.explode("parts").alias("part")
    )

    def count_blocks(df: DataFrame) -> Column:
        row_counts = dict(df.groupBy("part").count().collect())
        block_counts = [
            math.ceil(row_counts.get(part, 1) / block_rows)
            for part in range(index.router.parts)
        ]
        return F.lit(block_counts)[F.col("part").cast("int")]

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return df.withColumn(
            block_col, F.pmod(F.hash("vec_id"), num_blocks[block_col])
        ).withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), num_blocks[other_block_col] - 1)),
        )

    num_blocks = {
        "query_block": count_blocks(query_probes),
        "row_block": count_blocks(index.vectors),
    }
    tile_keys = ["part", *num_blocks]
    candidates = (
        assign_tiles(query_probes, "query_block", "row_block")
        .groupBy(*tile_keys)
        .cogroup(
            assign_tiles(index.vectors, "row_block", "query_block").groupBy(*tile_keys)
        )
        .applyInArrow(
            lambda query_block, row_block: _exact_knn(query_block, row_block, k),
            _NEIGHBOURS_SCHEMA,
        )
    )
    return _top_k_per_query(candidates, k).select("query_id", "rank", "vec_id", "score")


def _is_valid_vector() -> Column:
    """Check that a row has a non-null id and a finite, non-zero embedding.

    Spark orders NaN above infinity, so the comparison with infinity also rejects NaN.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("vec_id").isNotNull() & is_finite & is_nonzero


def _get_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(
        _is_valid_vector() & (F.size("embedding") == dimensions)
    )
    return dedupe_by_key(
        valid_vectors.select(F.col("vec_id").cast("long"), "embedding"), ["vec_id"]
    )


def _sample_vectors(vectors: DataFrame, num_rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(num_rows).toArrow()


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalise the embeddings.

    Scaling by the largest absolute component first prevents overflow and underflow when squaring.
    """
    vectors = (
        pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dimensions)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _predict_partitions(router: Router, probes: int) -> Column:
    """Return the `probes` most probable partitions for each `embedding`."""

    @F.arrow_udf("array<long>")
    def route_embeddings(embeddings: pa.Array) -> pa.Array:
        partitions = router.route(
            _to_unit_vectors(embeddings, len(router.weights)), probes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(partitions) + 1) * partitions.shape[1], partitions.ravel()
        )

    return route_embeddings("embedding")


def _search_batches(
    queries: pa.Table, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _exact_knn(queries, pa.table(batch), k).to_batches()


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact `k` nearest neighbours in `rows`."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_indices = []
    neighbour_indices = []
    scores = []
    if len(queries) and len(rows):
        dimensions = len(rows["embedding"][0])
        query_vectors, row_vectors = (
            _to_unit_vectors(table["embedding"], dimensions)
            for table in (queries, rows)
        )
        similarities = query_vectors @ row_vectors.T
        similarities[query_ids[:, None] == vec_ids] = -np.inf
        kth = max(len(vec_ids) - k, 0)
        thresholds = (
            np.maximum(np.partition(similarities, kth, axis=1)[:, kth], -1)
            - _ROUNDING_TOLERANCE
        )
        for query_index, (approx_scores, threshold) in enumerate(
            zip(similarities, thresholds)
        ):
            candidates = np.flatnonzero(approx_scores >= threshold)
            exact_scores = (row_vectors[candidates] * query_vectors[query_index]).sum(
                axis=1
            )
            top_k = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
            query_indices += [query_index] * len(top_k)
            neighbour_indices += candidates[top_k].tolist()
            scores += exact_scores[top_k].tolist()
    partitions = rows["part"].to_numpy()
    columns = [
        query_ids[query_indices],
        vec_ids[neighbour_indices],
        partitions[neighbour_indices],
        np.array(scores, float),
    ]
    return pa.table(columns, ["query_id", "vec_id", "part", "score"])


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
