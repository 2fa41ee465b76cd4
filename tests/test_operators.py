"""Compare the skew-safe operators with Python reference implementations on skewed data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlake.operators.components import connected_components
from lotlake.operators.groups import (
    dedupe_by_key,
    with_duplicate_flag,
    with_group_totals,
)
from lotlake.operators.medians import upper_median_by
from lotlake.operators.ordering import (
    with_range_blocks,
    with_previous_row,
    with_rank,
    with_preceding_weight,
)
from lotlake.operators.propagation import PropagationGraph
from lotlake.operators.schemas import merge_schemas
from lotlake.operators.sessions import sessionize
from lotlake.operators.spelling import find_single_edit_edges
from lotlake.operators.validation import (
    allowed,
    check_rules,
    compare_tables,
    in_range,
    not_null,
    unique,
)
from lotlake.session import create_small_dataframe
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

random = Random(3)
KEYS = ["hot"] * 6 + ["a", "b", None]
ROWS = [
    (n, random.choice(KEYS), random.choice([5, random.randrange(40)]))
    for n in range(300)
]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, "id int, key string, value int")


def get_rows_for_key(key):
    return [row for row in ROWS if row[1] == key]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(
            source, frozenset([source])
        ) | component_by_node.get(target, frozenset([target]))
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_dedupe_keeps_first_row_per_key(rows):
    keys = {key for _, key, _ in ROWS}
    assert_same_rows(
        dedupe_by_key(rows, ["key"]).collect(),
        [min(get_rows_for_key(key)) for key in keys],
    )
    latest_df = dedupe_by_key(rows, ["key"], [F.desc("id")])
    assert_same_rows(latest_df.collect(), [max(get_rows_for_key(key)) for key in keys])
    assert dedupe_by_key(rows.select("key"), ["key"]).count() == len(keys)


def test_duplicate_flag_marks_all_but_one_identical_row(rows):
    flagged_rows = with_duplicate_flag(
        rows.drop("id"), ["key"], [F.abs(F.col("value") - 5)]
    ).collect()
    assert len(flagged_rows) == len(ROWS)
    deduplicated_rows = [row[:2] for row in flagged_rows if not row.is_duplicate]
    assert_same_rows(deduplicated_rows, [("hot", 5), ("a", 5), ("b", 5), (None, 5)])


def test_group_totals(rows):
    actual_df = with_group_totals(
        rows, ["key"], ["id"], all=(F.sum, "value"), last=(F.max, "id")
    )
    expected = [
        (
            *row,
            sum(value for *_, value in get_rows_for_key(row[1])),
            max(get_rows_for_key(row[1]))[0],
        )
        for row in ROWS
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_preceding_weight_accumulates_across_blocks_and_is_equal_for_ties(rows):
    actual_df = with_preceding_weight(
        rows, ["key"], [F.desc("value")], F.col("id"), size=(F.sum, F.lit(1))
    )
    expected = [
        (
            n,
            key,
            value,
            sum(m for m, _, v in get_rows_for_key(key) if v > value),
            len(get_rows_for_key(key)),
        )
        for n, key, value in ROWS
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_rank_with_many_tied_rows(rows):
    expected = [(*row, 1 + sum(value > row[2] for *_, value in ROWS)) for row in ROWS]
    assert_same_rows(with_rank(rows, "value", ["id"], "rank").collect(), expected)


def test_previous_row_is_found_across_blocks(rows):
    lagged_df = with_previous_row(
        with_range_blocks(rows, ["key", "id"]), ["key"], ["id"], ["id"]
    )
    expected = [
        (n, max((m for m, *_ in get_rows_for_key(key) if m < n), default=None))
        for n, key, _ in ROWS
    ]
    assert_same_rows(lagged_df.select("id", "previous.id").collect(), expected)


def test_upper_median_per_group(rows):
    groups = {
        key: sorted(value for *_, value in get_rows_for_key(key)) for _, key, _ in ROWS
    }
    expected = [
        (key, values[len(values) // 2], len(values)) for key, values in groups.items()
    ]
    assert_same_rows(upper_median_by(rows, ["key"], "value").collect(), expected)


@pytest.mark.parametrize("max_pause", [1, 7])
def test_sessionize_with_subsecond_timestamps(spark, max_pause):
    gaps = Random(max_pause).choices(
        [0, 0.5, max_pause, max_pause + 0.25, 3 * max_pause], k=200
    )
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=offset) for offset in np.cumsum(gaps)
    ]
    expected_sessions = [[timestamps[0]]]
    for previous_ts, ts in pairwise(timestamps):
        if (ts - previous_ts).total_seconds() > max_pause:
            expected_sessions.append([])
        expected_sessions[-1].append(ts)
    events_df = create_small_dataframe(
        spark, [("k", ts) for ts in timestamps], "key string, timestamp timestamp_ntz"
    )
    sessions_df = sessionize(events_df, "key", max_pause, size=(F.sum, F.lit(1)))
    assert_same_rows(
        sessions_df.select("session_start", "session_end", "size").collect(),
        [(session[0], session[-1], len(session)) for session in expected_sessions],
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = Random(5)
    texts = sorted(
        {"".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(150)}
    )

    def is_single_edit(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        shorter, longer = sorted([left, right], key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    node_rows = [*((n, "x", text) for n, text in enumerate(texts)), (-1, "y", texts[1])]
    nodes_df = create_small_dataframe(
        spark, node_rows, "node int, zone string, text string"
    )
    edges = find_single_edit_edges(nodes_df, "node", "text", ["zone"]).collect()
    pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(texts), 2)
        if is_single_edit(a, b)
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert find_connected_components(edges) == find_connected_components(pairs)


def test_connected_components_with_chain_star_and_duplicate_edges(spark):
    edges = [
        *pairwise(range(150)),
        *((1000, n) for n in range(1001, 1100)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    nodes_by_component = defaultdict(set)
    for row in connected_components(
        create_small_dataframe(spark, edges, "source int, target int")
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.mark.parametrize(
    "edges_per_shard", [1000, 4], ids=["without hubs", "with hubs"]
)
def test_propagation_matches_exact_solution(spark, edges_per_shard):
    num_nodes = 24
    # A chain from 0 to 7 ends in a hub with incoming and outgoing edges; the last node is isolated.
    edges = [
        *pairwise(range(8)),
        *((7, n) for n in range(8, 23)),
        *((n, 7) for n in range(8, 20)),
    ]
    out_degrees = Counter(source for source, _ in edges)
    weighted_edges = [
        (source, target, 0.9 / out_degrees[source]) for source, target in edges
    ]
    graph = PropagationGraph(
        create_small_dataframe(
            spark,
            [(n, float(n == 0)) for n in range(num_nodes)],
            "node int, supply double",
        ),
        create_small_dataframe(
            spark, weighted_edges, "source int, target int, weight double"
        ),
        edges_per_shard,
    )
    coefficients = np.eye(num_nodes)
    for source, target, weight in weighted_edges:
        coefficients[target, source] -= weight
    exact_solution = np.linalg.solve(coefficients, np.eye(num_nodes)[0])
    assert_same_rows(graph.equilibrium().collect(), enumerate(exact_solution.tolist()))
    assert_same_rows(
        graph.distances().collect(), enumerate([*range(8), *[8] * 15, None])
    )


def test_propagation_raises_on_non_convergence(spark):
    nodes_df = create_small_dataframe(
        spark, [(0, 1.0), (1, 1.0)], "node int, supply double"
    )
    cycle_df = create_small_dataframe(
        spark, [(0, 1, 1.0), (1, 0, 1.0)], "source int, target int, weight double"
    )
    with pytest.raises(RuntimeError, match="settled"):
        PropagationGraph(nodes_df, cycle_df).equilibrium(max_cycles=1)


def test_merge_schemas_pads_with_nulls(spark):
    batches = create_small_dataframe(
        spark, [(1, "a")], "id int, old string"
    ), spark.sql("SELECT 'b' new, 2 id")
    assert_same_rows(
        merge_schemas(*batches).collect(), [(1, "a", None), (2, None, "b")]
    )


def test_rule_on_missing_column_fails_without_affecting_other_rules(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (9, None), (None, "a")], "id int, kind string"
    )
    rules = [
        not_null("gone"),
        unique("id"),
        in_range("id", 1, None),
        allowed("kind", ["a"]),
    ]
    assert check_rules(df, rules).collect() == [
        ("gone", "not_null", 4, None, False),
        ("id", "unique", 4, 1, False),
        ("id", "range", 4, 0, True),
        ("kind", "allowed", 4, 2, False),
    ]


def test_compare_tables_detects_shifted_nulls_and_changed_duplicate_rows(spark):
    schema = "day string, a int, b int"
    expected = [
        (None, 1, 2),
        ("moved", 1, None),
        ("lost", 1, 1),
        *[("swapped", 1, 1)] * 2,
    ]
    stored = [(None, 1, 2), ("moved", None, 1), *[("swapped", 2, 2)] * 2]
    dfs = (
        create_small_dataframe(spark, records, schema) for records in (expected, stored)
    )
    mismatches = [("moved", 1, 1), ("lost", 1, 0), ("swapped", 2, 2)]
    assert_same_rows(
        compare_tables(*dfs, "day").collect(),
        [(None, 1, 1, True), *((*counts, False) for counts in mismatches)],
    )
