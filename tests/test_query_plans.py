"""Tests for the physical plan properties that the jobs need to scale."""

import re

import pytest

from lotlake.plans import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_zone, like_a_cluster, capsys):
    """Provide a function that runs a query and returns its final physical plan."""

    def get_final_plan(name, zone=sample_zone):
        df = QUERIES[name](spark, zone)
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("clean_web_logs", 1, 0),
        ("clean_social_posts", 1, 0),
        ("locate_malformed_log_lines", 1, 0),
        ("clean_ad_events", 1, 1),
        ("clean_transactions", 1, 1),
        ("diff_transaction_versions", 1, 1),
        ("infer_csv_schemas", 1, 1),
        ("sentiment_trend", 1, 1),
        ("word_frequencies", 1, 1),
        ("approx_frequent_pages", 1, 1),
        ("campaign_kpis", 1, 2),
        ("conversion_last_click", 1, 2),
        ("duplicate_key_conflicts", 1, 2),
        ("visitor_sessions", 1, 2),
        ("page_error_rates", 1, 2),
        ("checkout_funnel", 1, 3),
        ("request_bursts", 1, 3),
        ("quality_report", 3, 4),
    ],
)
def test_reports_have_expected_scans_and_shuffles_without_python_udfs_or_joins(
    plan_of, name, scans, shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange\b", plan))) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Arrow|Join|CartesianProduct", plan)


def test_clean_web_logs_does_not_shuffle_large_input(plan_of, large_zone):
    assert "Exchange" not in plan_of("clean_web_logs", large_zone)


def test_page_transitions_branches_share_one_scan(plan_of):
    assert plan_of("page_transitions").count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["clean_ad_events", "top_complaints_by_make", "trending_hashtags"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(name))


def test_log_line_and_timestamp_are_parsed_once(plan_of):
    plan = plan_of("traffic_trend")
    assert (plan.count("regexp_extract("), plan.count("RLIKE(")) == (1, 1)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(file_name,web_logs.txt)" in plan_of("locate_malformed_log_lines")
    assert "country" not in plan_of("campaign_kpis")
    assert "ReadSchema: struct<post_content:string>" in plan_of("word_frequencies")
