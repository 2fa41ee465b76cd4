"""Tests that every query expressible in SQL returns the same result as its SQL definition."""

import pytest

from lotlake.definitions import definition, definition_files
from lotlake.lake.partitions import MONTH, with_month
from lotlake.plans import all_queries, inputs
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL_DEFINITIONS = sorted(QUERIES.keys() & definition_files().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, sample_zone, name):
    assert_matches_sql(QUERIES[name](spark, sample_zone), sample_zone, definition(name))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_on_edge_cases(spark, odd_zone, name):
    assert_matches_sql(QUERIES[name](spark, odd_zone), odd_zone, definition(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_on_empty_tables(spark, empty_zone, name):
    assert_matches_sql(QUERIES[name](spark, empty_zone), empty_zone, definition(name))


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL_DEFINITIONS))
)
def test_query_without_sql_definition_returns_no_rows_on_empty_tables(
    spark, empty_zone, name
):
    assert QUERIES[name](spark, empty_zone).collect() == []


def test_reports_match_sql_on_partitioned_lake_tables(spark, lake, odd_zone):
    for load_query in ("scan_table", "upsert_transactions", "backfill_late_logs"):
        QUERIES[load_query](spark, odd_zone, lake)
    lake.replace(inputs.read_lexicon(spark, odd_zone), "sentiment_lexicon")
    for table, reader in {
        "ad_events": inputs.ad_events,
        "social_posts": inputs.posts,
    }.items():
        lake.append(with_month(reader(spark, odd_zone)), table, "all", MONTH)
    for name in (
        "make_monthly_overview",
        "payment_status_mix",
        "traffic_trend",
        "checkout_funnel",
    ):
        assert_matches_sql(QUERIES[name](spark, lake), odd_zone, definition(name))
