"""Graph analysis of site navigation, with pages as nodes and page transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.numbers import total
from lotlake.functions.times import seconds_between
from lotlake.operators.groups import with_group_totals
from lotlake.operators.ordering import BLOCK, with_previous_row
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.operators.propagation import PropagationGraph
from lotlake.operators.sessions import time_slot_index
from lotlake.plans.traffic.requests import ORDER_CONFIRMED, page
from lotlake.plans.traffic.sessions import MAX_PAUSE
from lotlake.session import materialize, run_concurrently


def page_views(requests: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """Return one row per visitor, timestamp and page, with the request count in `copies`.

    `next_page` is the visitor's next page and `pause` is the gap to it in seconds; both are null
    at the end of a session. Requests in the same second are ordered by page.
    """
    timestamp = F.col("timestamp")
    views = (
        filter_valid_timestamps(requests)
        .groupBy("ip", timestamp, page())
        .agg(F.count("*").alias("copies"))
        .withColumn(BLOCK, time_slot_index(timestamp, max_pause))
    )
    desc_order = [timestamp.desc(), F.desc("page")]
    pause = seconds_between(timestamp, F.col("next.timestamp"))
    return with_previous_row(
        views, ["ip"], desc_order, ["timestamp", "page"], name="next"
    ).select(
        "ip",
        "timestamp",
        "page",
        "copies",
        F.when(pause <= max_pause, F.col("next.page")).alias("next_page"),
        F.when(pause <= max_pause, pause).alias("pause"),
    )


def count_page_transitions(
    requests: DataFrame, max_pause: int = MAX_PAUSE
) -> DataFrame:
    """Count transitions between pages; a null `to_page` marks a session exit."""
    next_transition = F.struct(
        F.col("next_page").alias("to_page"), F.lit(1).alias("moves")
    )
    reloads = F.struct(
        F.col("page").alias("to_page"), (F.col("copies") - 1).alias("moves")
    )
    return (
        page_views(requests, max_pause)
        .select(
            F.col("page").alias("from_page"),
            F.inline(F.array(next_transition, reloads)),
        )
        .filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )


def with_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each row's `share` of the input transitions with the same `from_page`."""
    return (
        with_group_totals(
            transitions, ["from_page"], spread_by=["to_page"], leaving=(F.sum, "moves")
        )
        .withColumn("share", F.col("moves") / F.col("leaving"))
        .drop("leaving")
    )


def page_importance(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank, using transitions between different pages as weighted edges.

    Teleportation is uniform, including from dangling nodes, so it only affects the scale of the
    solution. Ranks are therefore solved with a supply of 1 per page, then normalized to sum to 1.
    """
    transitions = materialize(transitions)
    links = transitions.filter(F.col("to_page") != F.col("from_page"))
    graph = PropagationGraph(
        nodes=_page_nodes(transitions).withColumn("supply", F.lit(1.0)),
        edges=with_transition_shares(links).select(
            F.col("from_page").alias("source"),
            F.col("to_page").alias("target"),
            (damping * F.col("share")).alias("weight"),
        ),
    )
    ranks = graph.equilibrium()
    inbound = links.groupBy(F.col("to_page").alias("node")).agg(
        F.sum("moves").alias("moves_in")
    )
    return ranks.join(inbound, "node", "left").select(
        F.col("node").alias("page"),
        F.coalesce("moves_in", F.lit(0)).alias("moves_in"),
        (F.col("value") / ranks.agg(total("value")).scalar()).alias("importance"),
    )


def checkout_probability(
    transitions: DataFrame, goal_page: str = ORDER_CONFIRMED
) -> DataFrame:
    """Compute each page's probability of ever reaching `goal_page` and the shortest path length.

    Probabilities propagate along reversed edges. Reloads are excluded, since self-loops only delay
    the outcome.
    """
    transitions = materialize(transitions)
    is_reload = F.col("to_page").eqNullSafe(F.col("from_page"))
    shares = with_transition_shares(
        transitions.filter(~is_reload & (F.col("from_page") != goal_page))
    )
    graph = PropagationGraph(
        nodes=_page_nodes(transitions).withColumn(
            "supply", (F.col("node") == goal_page).cast("double")
        ),
        edges=shares.dropna(subset="to_page").select(
            F.col("to_page").alias("source"),
            F.col("from_page").alias("target"),
            F.col("share").alias("weight"),
        ),
    )
    probabilities, distances = run_concurrently(
        transitions.sparkSession, graph.equilibrium, graph.distances
    )
    return probabilities.join(distances, "node").select(
        F.col("node").alias("page"),
        F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias("order_probability"),
        F.col("distance").alias("fewest_moves"),
    )


def _page_nodes(transitions: DataFrame) -> DataFrame:
    return transitions.select(F.col("from_page").alias("node")).distinct()
