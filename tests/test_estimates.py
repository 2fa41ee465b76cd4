"""Tests comparing sketch estimates and iterative algorithms against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from lotlake.definitions import definition
from lotlake.plans.sales import queries as sales
from lotlake.plans.traffic import queries as traffic
from lotlake.plans.traffic.estimates import frequent_pages
from tests.comparing import sql_rows


@pytest.fixture(params=["sample_zone", "odd_zone"])
def zone(request):
    return request.getfixturevalue(request.param)


def query_requests(zone):
    return sql_rows(
        zone, f"SELECT timestamp::DATE, ip, page FROM ({definition('dated_requests')})"
    )


def build_transition_matrix(zone):
    """Return the pages, transition count matrix and outgoing totals per page, including exits."""
    transitions = sql_rows(zone, definition("page_transitions"))
    page_index = {
        page: i for i, page in enumerate(sorted({row[0] for row in transitions}))
    }
    transition_counts = np.zeros((len(page_index), len(page_index)))
    outgoing_totals = np.zeros(len(page_index))
    for source, target, count, _ in transitions:
        outgoing_totals[page_index[source]] += count
        if target is not None:
            transition_counts[page_index[source], page_index[target]] = count
    return list(page_index), transition_counts, outgoing_totals


def test_visitor_estimates_are_within_five_percent(spark, lake, zone):
    ips_by_period = defaultdict(list)
    for day, ip, _ in query_requests(zone):
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in [*period_starts.items(), ("all", None)]:
            ips_by_period[period].append(ip)
    estimates = traffic.approx_unique_visitors(spark, zone, lake).collect()
    assert {row[:2]: row.requests for row in estimates} == {
        k: len(v) for k, v in ips_by_period.items()
    }
    for row in estimates:
        assert row.visitors == pytest.approx(
            len(set(ips_by_period[row[:2]])), rel=0.05, abs=2
        )
    num_days = sum(grain == "day" for grain, _ in ips_by_period)
    assert lake.read("daily_visitor_sketches").count() == num_days


def test_frequent_pages_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    # Synthetic traffic: one page above the threshold, one below, and a long tail of pages seen once.
    endpoint_expr = "IF(id % 500 = 0, '/in', IF(id % 1010 = 1, '/out', string(id)))"
    requests_df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-07 09:00:00' AS timestamp",
        f"{endpoint_expr} AS endpoint",
    )
    (row,) = frequent_pages(requests_df).collect()
    assert (row.page, row.month_requests) == ("/in", 300_000)
    assert row.requests == pytest.approx(600, abs=300)


def test_frequent_pages_has_no_false_negatives_and_bounded_error(spark, zone):
    exact_counts = Counter(
        (day.replace(day=1), page) for day, _, page in query_requests(zone)
    )
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    estimates = {
        row[:2]: row for row in traffic.approx_frequent_pages(spark, zone).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * monthly_totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.month_requests == monthly_totals[row.month]
        assert (
            abs(row.requests - exact_counts[key])
            <= 0.001 * row.month_requests
            <= exact_counts[key]
        )


def test_price_percentiles_are_within_one_percent_rank_error(spark, zone):
    prices_sql = "SELECT car_name, list(amount ORDER BY amount) FROM ({}) WHERE amount > 0 GROUP BY 1"
    prices = dict(sql_rows(zone, prices_sql.format(definition("clean_transactions"))))
    estimates = sales.approx_amount_quantiles(spark, zone).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 6 * len(prices)
    for make, percentile, row_count, amount in estimates:
        assert row_count == len(prices[make]) and amount in prices[make]
        assert (
            bisect_left(prices[make], amount) <= (percentile + 1) / 100 * row_count + 1
        )
        assert (
            bisect_right(prices[make], amount) >= (percentile - 1) / 100 * row_count - 1
        )


def test_page_importance_matches_exact_pagerank(spark, zone):
    pages, transition_counts, _ = build_transition_matrix(zone)
    np.fill_diagonal(transition_counts, 0)
    num_pages = len(pages)
    transition_probs = np.array(
        [
            row / row.sum() if row.any() else np.full(num_pages, 1 / num_pages)
            for row in transition_counts
        ]
    )
    expected = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_probs.T,
        np.full(num_pages, 0.15 / num_pages),
    )
    actual = sorted(traffic.page_importance(spark, zone).collect())
    assert [row[:2] for row in actual] == list(
        zip(pages, transition_counts.sum(axis=0))
    )
    assert [row.importance for row in actual] == pytest.approx(expected, rel=1e-8)


def test_checkout_probability_matches_absorbing_markov_chain_solution(spark, zone):
    pages, transition_counts, outgoing_totals = build_transition_matrix(zone)
    is_goal = np.array(pages) == "/checkout/confirm"
    transition_probs = transition_counts / outgoing_totals[:, None] * ~is_goal[:, None]
    expected = np.linalg.solve(
        np.eye(len(pages)) - transition_probs, is_goal.astype(float)
    )
    shortest_distances, frontier = {}, is_goal
    for distance in range(len(pages)):
        shortest_distances = {
            i: distance for i in np.flatnonzero(frontier)
        } | shortest_distances
        frontier = transition_counts @ frontier > 0
    actual = sorted(traffic.checkout_probability(spark, zone).collect())
    assert [(row.page, row.fewest_moves) for row in actual] == [
        (page, shortest_distances.get(i)) for i, page in enumerate(pages)
    ]
    assert [row.order_probability for row in actual] == pytest.approx(
        expected, rel=1e-8
    )
    assert all(row.order_probability == 0 for row in actual if row.fewest_moves is None)
