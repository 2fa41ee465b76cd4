"""Iteratively propagate values along the edges of a graph until they converge.

Nodes and edges stay distributed. Each cycle runs several steps as one Spark plan and materializes
the result to shared storage, so plans stay short and losing an executor costs at most one cycle.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.session import materialize, materialize_for_join

# A node whose out-degree exceeds this is a hub, and its edges are split into shards of this size.
EDGES_PER_SHARD = 100_000
STEPS_PER_CYCLE = 6
# Lower bound on the denominator when computing relative changes.
NEGLIGIBLE_THRESHOLD = 1e-12
# Estimated convergence rates below this are attributed to floating-point noise.
MIN_CONVERGENCE_RATE = 1e-4


class PropagationGraph:
    """A graph of `nodes` with a `supply`, and `edges` from `source` to `target` with a `weight`.

    Every node also gets a self-loop that carries its state between steps.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
    ) -> None:
        self_loops = nodes.selectExpr(
            "node AS source", "node AS target", "0D AS weight", "supply"
        )
        edges = materialize_for_join(
            edges.unionByName(self_loops, allowMissingColumns=True)
        )
        num_shards = F.ceil(F.count("*") / edges_per_shard).alias("shards")
        hubs = edges.groupBy("source").agg(num_shards).filter("shards > 1")
        self._has_hubs = not hubs.isEmpty()
        if self._has_hubs:
            edges = materialize_for_join(
                edges.join(materialize_for_join(hubs), "source", "left").fillna(
                    {"shards": 1}
                )
            )
        else:
            edges = edges.withColumn("shards", F.lit(1))
        self._nodes = edges.filter("supply IS NOT NULL").select(
            "source", "shards", "supply"
        )
        shard = F.pmod(F.xxhash64("target"), "shards")
        self._edges = edges.withColumn("shard", shard).drop("shards")

    def equilibrium(self, tolerance: float = 1e-8, max_cycles: int = 500) -> DataFrame:
        """Solve for each `node`'s `value`: its supply plus the weighted values of its sources.

        A fixed point exists if values decay around every loop in the graph. Reduced rank
        extrapolation after each cycle of steps saves most of the iterations. Stops once all
        remaining steps would change no value by more than the relative `tolerance`, and raises if
        that takes more than `max_cycles`.
        """
        value_cols = [f"value_{step}" for step in range(STEPS_PER_CYCLE + 1)]
        deltas = [
            f"({curr} - {prev})" for prev, curr in zip(value_cols, value_cols[1:])
        ]
        step_aggregates = [
            [
                *map(_self_loop_value, value_cols[:step]),
                F.expr(f"sum(supply) + sum(weight * {prev}) AS {curr}"),
            ]
            for step, (prev, curr) in enumerate(
                zip(value_cols, value_cols[1:]), start=1
            )
        ]
        state = self._nodes.withColumnRenamed("supply", value_cols[0])
        min_squared_norm = np.inf
        for _ in range(max_cycles):
            for aggregates in step_aggregates:
                state = self._step(state, *aggregates)
            state = materialize(state)
            max_relative_delta, gram = _compute_convergence_stats(
                state, deltas, value_cols[-1]
            )
            if max_relative_delta <= tolerance * _estimate_convergence_rate(gram):
                return state.selectExpr("source AS node", f"{value_cols[-1]} AS value")
            estimate = value_cols[-1]
            # Plain iteration always converges, so fall back to it when the deltas stop shrinking.
            if gram[-1, -1] < min_squared_norm:
                min_squared_norm = gram[-1, -1]
                terms = zip(_compute_extrapolation_weights(gram), deltas[1:])
                estimate += "".join(
                    f" + {weight!r}D * {delta}" for weight, delta in terms
                )
            state = state.selectExpr(
                "source", "shards", f"{estimate} AS {value_cols[0]}"
            )
        raise RuntimeError(
            f"the values haven't settled after {max_cycles} cycles of steps"
        )

    def distances(self) -> DataFrame:
        """Return each `node`'s hop `distance` from the nearest supply node; null if unreachable."""
        min_distance = F.expr("min(distance + int(supply IS NULL)) AS distance")
        state = self._nodes.selectExpr(
            "source", "shards", "IF(supply > 0, 0, NULL) AS distance"
        )
        hops = 0
        while hops == 0 or not state.filter(F.col("distance") == hops).isEmpty():
            for _ in range(STEPS_PER_CYCLE):
                state = self._step(state, min_distance)
            state = materialize(state)
            hops += STEPS_PER_CYCLE
        return state.selectExpr("source AS node", "distance")

    def _step(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each node's state along its outgoing edges and aggregate the messages per target.

        Without hubs, the output is already partitioned on the next join key, so a step needs only
        one shuffle. A hub's state must first be replicated to each of its shards.
        """
        join_keys = ["source"]
        if self._has_hubs:
            state = state.withColumn(
                "shard", F.explode(F.expr("sequence(0, shards - 1)"))
            )
            join_keys.append("shard")
        return (
            self._edges.join(state.hint("shuffle_hash"), join_keys)
            .groupBy(F.col("target").alias("source"))
            .agg(_self_loop_value("shards"), *aggregates)
        )


def _self_loop_value(column: str) -> Column:
    """Return an aggregate that selects `column` from the node's self-loop."""
    return F.expr(f"max(IF(supply IS NULL, NULL, {column})) AS {column}")


def _compute_convergence_stats(
    state: DataFrame, deltas: list[str], value_col: str
) -> tuple[float, np.ndarray]:
    """Return the last step's maximum relative delta and the Gram matrix of all deltas."""
    pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    max_relative_delta, *inner_products = state.selectExpr(
        f"coalesce(max(abs({deltas[-1]}) / greatest(abs({value_col}), {NEGLIGIBLE_THRESHOLD}D)), 0)",
        *(f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in pairs),
    ).first()
    gram = np.zeros((len(deltas), len(deltas)))
    for (i, j), product in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = product
    if not np.isfinite(gram).all():
        raise ArithmeticError(
            "the values grow without bound; the weights are too large"
        )
    return max_relative_delta, gram


def _estimate_convergence_rate(gram: np.ndarray) -> float:
    """Estimate the deltas' fractional decay per step. A lower rate means more remaining error."""
    prev_norm, last_norm = np.sqrt(gram.diagonal()[-2:])
    return max(1 - last_norm / prev_norm, MIN_CONVERGENCE_RATE) if prev_norm else 1.0


def _compute_extrapolation_weights(gram: np.ndarray) -> list[float]:
    """Return a weight for each delta after the first, chosen to minimize the next delta.

    Adding the weighted deltas gives the combination of the cycle's iterates with the smallest
    residual. Returns an empty list unless that residual is well below the last delta.
    """
    norms = np.sqrt(gram.diagonal())
    regularized = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    coefficients = np.linalg.solve(regularized, norms[-1] / norms) / norms
    coefficients /= coefficients.sum()
    if coefficients @ gram @ coefficients < gram[-1, -1] / 4:
        return (-np.cumsum(coefficients)[:-1]).tolist()
    return []
