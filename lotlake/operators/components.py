"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.operators.groups import (
    join_large_lookup,
    salted_join,
    collect_salt_bitmask,
)
from lotlake.session import materialize_for_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that appears as an edge's `source` or `target`.

    Each round ranks nodes by a newly seeded hash and contracts every node into its leader, the
    lowest-ranked among itself and its neighbours. The graph shrinks by a constant factor on
    average, so even a chain takes only O(log n) rounds. Every join is salted, so neither a hub's
    edges nor a large component's nodes end up in a single partition.
    """
    edges = materialize_for_join(edges.select("source", "target"))
    rounds = [_select_leaders(edges, seed=0)]
    while not (edges := _contract_edges(edges, rounds[-1])).isEmpty():
        rounds.append(_select_leaders(edges, seed=len(rounds)))

    # Resolve labels in reverse order so each join is only as large as the graph in that round.
    components = rounds.pop().drop("salts")
    for leaders in reversed(rounds):
        final_labels = materialize_for_join(components.toDF("component", "later"))
        joined = join_large_lookup(
            leaders.drop("salts"), final_labels, "component", "node", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return materialize_for_join(components)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader as `component`, along with the `salts` bitmask of its edges."""
    source, target = F.col("source"), F.col("target")
    source_rank, target_rank = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in (source, target)
    )
    candidates = edges.select(
        F.explode(F.array(source, target)).alias("node"),
        F.when(source_rank < target_rank, source).otherwise(target).alias("leader"),
        F.least(source_rank, target_rank).alias("rank"),
        _edge_hash(),
    )
    leader = F.min_by("leader", "rank").alias("component")
    return materialize_for_join(
        candidates.groupBy("node").agg(leader, collect_salt_bitmask("link"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabeled = edges.select("*", _edge_hash())
    for endpoint, leader in (("source", "one"), ("target", "other")):
        relabeled = salted_join(
            relabeled, leaders.toDF(endpoint, leader, "salts"), endpoint, "link"
        )
    return materialize_for_join(
        relabeled.filter("one != other")
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def _edge_hash() -> Column:
    return F.xxhash64("source", "target").alias("link")
