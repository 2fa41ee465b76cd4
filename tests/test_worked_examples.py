"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from datetime import date, datetime

import pytest

from lotlake.plans import all_queries
from tests.comparing import assert_same_rows
from tests.rows import ad, make_log_row, log_line, make_post, make_sale, write_raw_zone

THURSDAY = date(2024, 3, 7)


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{THURSDAY} {time_of_day}")


TABLES = {
    "ad_events": [
        *(ad(timestamp=f"2024-03-07 09:0{minute}:00") for minute in range(4)),
        ad(timestamp="03/07/2024 09:00", cost="9"),
        ad(timestamp="2024-03-07T10:00:00Z", event_type="Click", cost="2"),
        ad(timestamp="2024-03-07 11:00:00", event_type="conversion", cost="N/A"),
        ad(ad_id="AD-2", campaignid="CMP-2", event_type=" click"),
        ad(campaignid=None),
    ],
    "car_transactions": [
        make_sale(transaction_id=1, amount="100", transaction_date="1/31/2024"),
        make_sale(transaction_id=1, amount="300", transaction_date="1/31/2024"),
        make_sale(transaction_id=2, amount="150"),
        make_sale(transaction_id=3, amount="-1"),
        make_sale(transaction_id=4, transaction_date="2/30/2024"),
    ],
    "web_logs": [
        make_log_row(log_line(at("09:00:00"))),
        make_log_row(log_line(at("09:30:00"), status=404)),
        make_log_row(log_line(at("10:00:01"), status=301)),
        make_log_row(log_line(at("10:00:01"), status=301)),
        make_log_row(log_line("2024-13-07 09:00:00")),
        make_log_row("junk"),
    ],
    "social_posts": [
        make_post(post_content="Great, GREAT car"),
        make_post(post_content="bad car"),
        make_post(post_content=None),
        make_post(post_content="great", timestamp="soon"),
    ],
    "sentiment_lexicon": [
        {"word": "great", "weight": 3},
        {"word": "bad", "weight": -3},
    ],
}
EXPECTED = {
    "campaign_kpis": (
        "campaignid events impressions clicks conversions spend ctr conversion_rate",
        [("CMP-1", 6, 4, 1, 1, 4.0, 0.25, 1.0), ("CMP-2", 1, 0, 0, 0, 0.5, None, None)],
    ),
    "quarantine_ad_events": (
        "reason cost",
        [("duplicate", 9.0), ("missing_campaignid", 0.5)],
    ),
    "duplicate_key_conflicts": (
        "timestamp row_count versions differing_columns lost_event_types",
        [(at("09:00:00"), 2, 2, "cost", "")],
    ),
    "sales_trend": (
        "month transactions revenue previous_revenue growth",
        [
            (date(2024, 1, 1), 1, 100.0, None, None),
            (date(2024, 3, 1), 2, 150.0, 100.0, 0.5),
        ],
    ),
    "visitor_sessions": (
        "session_start duration_seconds requests errors",
        [(at("09:00:00"), 1800, 2, 1), (at("10:00:01"), 0, 2, 0)],
    ),
    "traffic_trend": (
        "status_category requests share",
        [("Success", 1, 0.25), ("Client Error", 1, 0.25), ("Other", 2, 0.5)],
    ),
    "sentiment_trend": (
        "day posts positive_posts negative_posts mean_score",
        [(THURSDAY, 3, 1, 1, 1.0)],
    ),
    "reconcile_row_counts": (
        "dataset raw_rows rejected_rows duplicate_rows loaded_rows undated_rows",
        [
            ("ad_events", 9, 1, 1, 7, 0),
            ("car_transactions", 5, 0, 1, 4, 1),
            ("web_logs", 6, 1, 0, 5, 1),
            ("social_posts", 4, 0, 0, 4, 1),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tmp_path, name):
    columns, expected_rows = EXPECTED[name]
    report_df = all_queries()[name](spark, write_raw_zone(tmp_path, **TABLES))
    assert_same_rows(report_df.select(*columns.split()).collect(), expected_rows)
