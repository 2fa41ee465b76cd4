"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Nodes whose signatures match in a band share a
bucket. Each bucket is verified in bounded-size blocks, without materialising its candidate pairs:

1. The nodes in each block are compared with each other and with the bucket's anchor node. This
   takes linear time and merges a large group of near duplicates into one cluster.
2. If a bucket still has multiple clusters, nodes outside the largest cluster are compared with all
   other nodes, one block pair at a time. This ensures that no edge within a bucket is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.batches import iter_groups, iter_chunks, to_utf8_bytes
from lotlake.llm.bloom import might_contain, might_be_duplicate
from lotlake.llm.columns import document_key, temp_column_name, text_or_empty
from lotlake.llm.hashing import hash_rows
from lotlake.llm.probminhash import Shingles
from lotlake.operators.components import connected_components
from lotlake.operators.groups import (
    salted_join,
    collect_salt_bitmask,
    with_group_totals,
)
from lotlake.session import materialize_for_join

_SIGNATURE_SCHEMA = "document struct<doc_id: long, text_hash: long>, digest binary, bytes int, bands array<long>"
_SIGNING_BYTES, _SIGNING_ROWS = 1 << 18, 512
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and search settings for near-duplicate detection.

    Two texts match if their shingles of `words` words have a similarity of at least `threshold`.
    With the default bands, LSH misses one pair in 30,000 at a similarity of 0.8 and one in
    4 million at 0.85. A block holds about `block_texts` texts or `block_bytes` bytes, whichever is
    smaller; these two settings limit task memory and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 26
    slots_per_band: int = 5
    block_texts: int = 512
    block_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the lowest id in its connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle only
    matches texts with the same words, so all null, empty and blank texts form one cluster. Null ids
    sort first. Duplicate rows are preserved; other columns are dropped.
    """
    clusters = _assign_clusters(docs, rule)
    return clusters.select(
        "document.doc_id", F.col("representative.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one full row with the lowest id from each cluster (see `cluster_near_duplicates`).

    Documents known to have no duplicates bypass the shuffle.
    """
    clusters = materialize_for_join(_assign_clusters(docs, rule))
    duplicates = clusters.filter(F.col("document") != F.col("representative"))
    text_hashes = clusters.union(duplicates).select("document.text_hash")
    maybe_duplicate = might_be_duplicate(document_key().text_hash, text_hashes)
    key_col = temp_column_name()
    representatives = (
        docs.filter(maybe_duplicate)
        .withColumn(key_col, document_key())
        .join(duplicates.select(F.col("document").alias(key_col)), key_col, "anti")
        .dropDuplicates([key_col])
    )
    return docs.filter(~maybe_duplicate).union(representatives.drop(key_col))


def _assign_clusters(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each row's `document` key and the key of its cluster's `representative`."""
    texts = docs.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )
    metadata_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "bytes": F.octet_length("text"),
    }
    signatures = materialize_for_join(
        texts.withColumns(metadata_columns).mapInArrow(
            partial(_compute_band_hashes, rule), _SIGNATURE_SCHEMA
        )
    )
    nodes = materialize_for_join(
        signatures.groupBy("digest", "bytes", "bands")
        .agg(F.min("document").alias("first"), collect_salt_bitmask("document"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, rule).join(
        nodes.select("node", "first"), "node"
    )
    clustered_nodes = with_group_totals(
        components, ["component"], ["node"], leader=(F.min, "first")
    )
    representatives = nodes.join(
        clustered_nodes.select("node", "leader"), "node", "left"
    ).select("digest", "salts", F.coalesce("leader", "first").alias("representative"))
    doc_digests = signatures.select("document", "digest")
    return salted_join(doc_digests, representatives, "digest", "document").drop(
        "digest"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    members = materialize_for_join(_find_bucket_members(nodes, rule))
    candidate_nodes = nodes.join(members, "node", "semi").select(
        "node", F.col("first").alias("document")
    )
    candidate_texts = materialize_for_join(
        _with_text(materialize_for_join(candidate_nodes), texts)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_keys = ["bucket", "low", "high"]
        return materialize_for_join(
            tiles.select(*tile_keys, "block", "node", "component")
            .join(candidate_texts, "node")
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, "block", "node")
            .mapInArrow(
                partial(_find_edges_in_tiles, rule, tile_keys),
                "source long, target long",
            )
        )

    edges = find_edges(_build_single_block_tiles(members))
    components = connected_components(edges)
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    labelled_members = multi_block_members.join(components, "node", "left").select(
        "bucket", "node", "bytes", F.coalesce("component", "node").alias("component")
    )
    extra_edges = find_edges(
        _build_block_pair_tiles(materialize_for_join(labelled_members), rule)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _count_blocks(
    num_texts: Column, num_bytes: Column, rule: NearDuplicateConfig
) -> Column:
    return F.ceil(
        F.greatest(
            num_texts / rule.block_texts,
            F.least(num_bytes / rule.block_bytes, num_texts),
        )
    )


def _find_bucket_members(nodes: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's `anchor` and number of `blocks`.

    Similar texts match in many bands, so buckets with identical members are deduplicated.
    """
    members = nodes.select("node", "bytes", F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("nodes"),
            F.min("node").alias("anchor"),
            F.bit_xor(F.xxhash64("node")).alias("contents"),
            _count_blocks(F.count("*"), F.sum("bytes"), rule).alias("blocks"),
            collect_salt_bitmask("node"),
        )
        .filter("nodes > 1")
        .groupBy("nodes", "anchor", "contents", "blocks", "salts")
        .agg(F.min("bucket").alias("bucket"))
        .drop("nodes", "contents")
    )
    return salted_join(members, buckets, "bucket", "node")


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each `node` to its `text`, using a Bloom filter to keep other texts out of the shuffle."""
    hashes = nodes.select("document.text_hash")
    candidate_texts = texts.filter(might_contain(F.col("document.text_hash"), hashes))
    return (
        candidate_texts.dropDuplicates(["document"])
        .join(nodes, "document")
        .select("node", "text")
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's anchor into each."""
    node, num_blocks = F.col("node"), F.col("blocks")
    assigned_block = F.array(F.pmod(F.xxhash64("bucket", node), num_blocks))
    block_ids = F.when(
        node == F.col("anchor"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(assigned_block)
    return members.withColumn("block", F.explode(block_ids)).withColumns(
        {"low": F.col("block"), "high": F.col("block"), "component": node}
    )


def _build_block_pair_tiles(members: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Build one tile per block pair (`low`, `high`), unless both are in the bucket's largest cluster."""
    main_cluster = F.max(F.struct("nodes", "bytes", "component"))
    other_totals = (
        F.sum("nodes") - main_cluster.nodes,
        F.sum("bytes") - main_cluster.bytes,
    )
    buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("nodes"),
            F.sum("bytes").alias("bytes"),
            collect_salt_bitmask("node"),
        )
        .groupBy("bucket")
        .agg(
            main_cluster.component.alias("main"),
            _count_blocks(main_cluster.nodes, main_cluster.bytes, rule).alias("inside"),
            _count_blocks(*other_totals, rule).alias("outside"),
            F.bit_or("salts").alias("salts"),
        )
        .filter("outside > 0")
    )
    main_blocks = F.col("inside")
    other_blocks = F.col("outside")
    node_hash = F.xxhash64("bucket", "node")
    is_main = F.col("component") == F.col("main")
    block = F.when(is_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    num_paired_blocks = F.when(is_main, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    return (
        salted_join(members, buckets, "bucket", "node")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _compute_band_hashes(
    rule: NearDuplicateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with the LSH band hashes of its signature."""
    for chunk in iter_chunks(batches, "text", _SIGNING_BYTES):
        for start in range(0, len(chunk), _SIGNING_ROWS):
            batch = chunk.slice(start, _SIGNING_ROWS)
            shingles = Shingles(to_utf8_bytes(batch["text"]), rule.words)
            signatures = shingles.signatures(rule.bands * rule.slots_per_band)
            slots = signatures.reshape(-1, rule.slots_per_band)
            band_ids = np.tile(np.arange(rule.bands, dtype=np.uint64), len(batch))
            hashes = hash_rows([band_ids, *slots.T], len(slots)).view(np.int64)
            bands = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * rule.bands, hashes
            )
            yield batch.drop_columns("text").append_column("bands", bands)


def _find_edges_in_tiles(
    rule: NearDuplicateConfig, tile: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = iter_groups(iter_chunks(batches, "text"), tile)
    edges = (edge for rows in tiles for edge in _find_verified_edges(rule, rows))
    while batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _find_verified_edges(rule: NearDuplicateConfig, rows: list[dict]) -> Iterator[dict]:
    """Yield verified edges between a tile's blocks, skipping pairs already in the same cluster."""
    shingles = Shingles([row["text"] for row in rows], rule.words)
    cluster_ids = np.array([row["component"] for row in rows])
    low_block_size = sum(row["block"] == row["low"] for row in rows)
    high_block_start = sum(row["block"] < row["high"] for row in rows)
    for i in range(low_block_size):
        start = max(i + 1, high_block_start)
        candidates = start + np.flatnonzero(cluster_ids[start:] != cluster_ids[i])
        if not len(candidates):
            continue
        for j in shingles.possibly_similar(i, candidates, rule.threshold):
            in_different_clusters = cluster_ids[j] != cluster_ids[i]
            if in_different_clusters and shingles.are_similar(i, j, rule.threshold):
                cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                yield {"source": rows[i]["node"], "target": rows[j]["node"]}
