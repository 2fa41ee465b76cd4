"""Tests for each feed's cleaning rules. All rows, including malformed ones, are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lotlake.feeds.ads import clean_ad_events
from lotlake.feeds.passengers import clean_numeric_features
from lotlake.feeds.posts import clean_social_posts
from lotlake.feeds.transactions import clean_transactions
from lotlake.feeds.web_logs import clean_web_logs
from lotlake.functions.times import parse_timestamp
from lotlake.operators.cleaning import MissingColumnsError
from tests.rows import (
    ad,
    make_log_row,
    log_line,
    make_passenger,
    make_post,
    create_raw_df,
    make_sale,
)

EVENT_TIMESTAMP = datetime(2024, 3, 7, 9, 5)


def collect_cleaned_ads(spark, column, values):
    rows = [ad(ad_id=f"{i:02d}", **{column: value}) for i, value in enumerate(values)]
    return (
        clean_ad_events(create_raw_df(spark, "ad_events", rows))
        .orderBy("ad_id")
        .collect()
    )


def collect_cleaned_sale_values(spark, column, values):
    rows = [
        make_sale(transaction_id=i, **{column: value}) for i, value in enumerate(values)
    ]
    cleaned_df = clean_transactions(create_raw_df(spark, "car_transactions", rows))
    return [row[column] for row in cleaned_df.orderBy("transaction_id").collect()]


def collect_cleaned_posts(spark, column, values):
    rows = [make_post(**{column: value}) for value in values]
    return clean_social_posts(create_raw_df(spark, "social_posts", rows)).collect()


def collect_cleaned_logs(spark, lines):
    return clean_web_logs(
        create_raw_df(spark, "web_logs", [make_log_row(line) for line in lines])
    ).collect()


def test_ad_timestamps_must_strictly_match_a_supported_format(spark):
    cases = {
        "03/07/2024 09:05": EVENT_TIMESTAMP,
        "2024-03-07T09:05:00Z": EVENT_TIMESTAMP,
        "2024-03-07 09:05:00": EVENT_TIMESTAMP,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "01/02/2024 10:00:59": None,
        "13/01/2024 10:00": None,
        "2024-03-07T09:05:00": None,
        "2024-03-07 24:00:00": None,
        "2024-03-07 23:59:60": None,
        "0000-01-01 00:00:00": None,
    }
    assert [
        row.timestamp for row in collect_cleaned_ads(spark, "timestamp", cases)
    ] == [*cases.values()]


def test_ad_costs_are_parsed_with_single_precision(spark):
    cases = {
        "N/A": 0,
        None: 0,
        "1f": 0,
        "-2": -2,
        " 1.1 ": 1.100000023841858,
        "1e99": math.inf,
    }
    *costs, nan_cost = (
        row.cost for row in collect_cleaned_ads(spark, "cost", [*cases, "NaN"])
    )
    assert costs == [*cases.values()]
    assert math.isnan(nan_cost)


def test_whitespace_padded_event_types_set_no_flag(spark):
    rows = collect_cleaned_ads(spark, "event_type", ["Click", " click", "conversion"])
    flags = [(row.impression, row.click, row.conversion) for row in rows]
    assert flags == [(0, 1, 0), (0, 0, 0), (0, 0, 1)]


def test_ad_events_are_deduplicated_by_ad_id_and_timestamp(spark):
    rows = [
        ad(timestamp="03/07/2024 09:05", event_type="impression"),
        ad(timestamp="2024-03-07T09:05:00Z", event_type="click", cost="NaN"),
        ad(event_type="click", cost="9", device_type=None),
        ad(event_type="click", cost="9", device_type="tablet"),
        ad(campaignid=None, event_type="a"),
        ad(timestamp="soon"),
        ad(timestamp="13/01/2024 10:00"),
    ]
    events_df = clean_ad_events(create_raw_df(spark, "ad_events", rows)).orderBy(
        "timestamp"
    )
    assert events_df.select(
        "timestamp", "event_type", "cost", "device_type"
    ).collect() == [
        (None, "IMPRESSION", 0.5, "MOBILE"),
        (EVENT_TIMESTAMP, "CLICK", 9.0, "TABLET"),
    ]


def test_extra_columns_pass_through_and_missing_columns_raise(spark):
    raw_df = create_raw_df(spark, "ad_events", [ad()]).withColumnRenamed(
        "campaignid", "campaignID"
    )
    row = clean_ad_events(raw_df.withColumn("slot.no", F.lit(3))).first()
    assert (row["campaignid"], row["slot.no"]) == ("CMP-1", 3)
    with pytest.raises(MissingColumnsError, match=r"\['cost', 'country'\]"):
        clean_ad_events(raw_df.drop("cost", "country"))


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        ("amount", {None: 0, "": None, "NaN": None, "-1": None}),
        ("amount", {"100000003": 1e8, "100000005": None}),
        ("car_model_year", {"1885": None, "1886": 1886, "2024.9": 2024}),
        ("car_model_year", {"2025": None, "1e99": None}),
        (
            "transaction_date",
            {"3/7/2024": date(2024, 3, 7), "2/30/2024": None, "3/7/24": None},
        ),
        (
            "country",
            {None: "Unknown", "  ": "", " france ": "france", "peru\t": "peru\t"},
        ),
        ("zip_code", {None: "00000", "": "", "01234 ": "01234 "}),
    ],
)
def test_transaction_cleaning_rules(spark, column, cases):
    assert collect_cleaned_sale_values(spark, column, cases) == [*cases.values()]


def test_malformed_log_lines_are_dropped_and_invalid_timestamps_become_null(spark):
    (row,) = collect_cleaned_logs(
        spark, ["garbage", "", log_line(status=20), log_line("2024-13-45 00:00:00")]
    )
    assert (row.timestamp, row.date, row.hour, row.action) == (None, None, None, "GET")


def test_user_agent_is_parsed_to_last_quote_and_fields_use_first_match(spark):
    edge_user_agent = "Mozilla/5.0 (X11; Linux) AppleWebKit/537.36 Chrome/90.0 Safari/537.36 Edge/18.1"
    lines = [
        log_line(agent=edge_user_agent),
        log_line(agent=""),
        f'x {log_line()} "more" tail',
    ]
    parsed_fields = [
        (row.user_agent, row.platform, row.os_device, row.browser_engine, row.browser)
        for row in collect_cleaned_logs(spark, lines)
    ]
    assert parsed_fields == [
        (
            edge_user_agent,
            "Mozilla/5.0",
            "X11; Linux",
            "AppleWebKit/537.36",
            "Chrome/90.0",
        ),
        ("", "", "", "", ""),
        ('curl/8.0" "more', 'curl/8.0"', "", "", ""),
    ]


def test_status_categories(spark):
    cases = {
        101: "Other",
        204: "Success",
        301: "Other",
        404: "Client Error",
        599: "Server Error",
    }
    rows = collect_cleaned_logs(spark, [log_line(status=status) for status in cases])
    assert {row.status: row.status_category for row in rows} == cases


def test_engagement_metrics_are_zero_when_missing_and_null_above_limit(spark):
    metrics = [None, *({"likes": likes} for likes in (None, -5, 1000, 1001))]
    rows = collect_cleaned_posts(spark, "engagement_metrics", metrics)
    assert [row.likes for row in rows] == [0, 0, -5, 1000, None]


def test_unrecognized_post_actions_become_unknown(spark):
    rows = collect_cleaned_posts(
        spark, "action", [" Liked_Post ", "liked_post\t", "retweet", None]
    )
    assert [row.action for row in rows] == [
        "liked_post",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_post_timestamps_require_one_to_three_fractional_digits(spark):
    timestamps = [
        f"2024-03-07T09:05:00{suffix}" for suffix in (".1", ".123456", "", ".123Z")
    ]
    rows = collect_cleaned_posts(spark, "timestamp", timestamps)
    assert [row.timestamp for row in rows] == [
        EVENT_TIMESTAMP.replace(microsecond=100_000),
        *[None] * 3,
    ]


def test_missing_values_are_imputed_with_upper_median(spark):
    rows = [
        make_passenger(age=age, parch=None)
        for age in (1.0, 2.0, 3.0, 4.0, None, math.nan)
    ]
    imputed_rows = clean_numeric_features(
        create_raw_df(spark, "passengers", rows)
    ).collect()
    assert [row.age for row in imputed_rows] == [1, 2, 3, 4, 3, 3]
    assert {row.parch for row in imputed_rows} == {None}


def test_parse_timestamp_rejects_unsupported_format_fields(spark):
    with pytest.raises(ValueError, match="MMM"):
        parse_timestamp(F.col("text"), "d MMM yyyy")
