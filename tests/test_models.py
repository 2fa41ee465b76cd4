"""Tests for the ML models: holdout accuracy, data leakage and edge cases.

The small inputs are synthetic.
"""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random
from statistics import median
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlake.definitions import definition
from lotlake.feeds.ads import clean_ad_events
from lotlake.feeds.posts import clean_social_posts
from lotlake.feeds.transactions import clean_transactions
from lotlake.feeds.web_logs import clean_web_logs
from lotlake.plans.marketing import click_rates
from lotlake.plans.marketing import queries as marketing
from lotlake.plans.sales import forecast, valuation
from lotlake.plans.sales import queries as sales
from lotlake.plans.social import classifier, topics
from lotlake.plans.social import queries as social
from lotlake.plans.traffic import automation, segments
from lotlake.plans.traffic import queries as traffic
from lotlake.session import create_small_dataframe
from lotlake.sources.raw import read_raw
from tests.comparing import assert_matches_sql, assert_same_rows, sql_rows
from tests.rows import ad, make_log_row, log_line, make_post, create_raw_df, make_sale

OCTOBER_START = date(2024, 10, 1)


def select(zone, columns, source, clauses=""):
    return sql_rows(zone, f"SELECT {columns} FROM ({definition(source)}) {clauses}")


def transactions(spark, rows):
    rows_with_ids = [{**row, "transaction_id": index} for index, row in enumerate(rows)]
    return clean_transactions(create_raw_df(spark, "car_transactions", rows_with_ids))


def test_price_model_halves_error_of_median_baseline(spark, sample_zone):
    valid_filter = "WHERE amount > 0 AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL"
    rows = select(
        sample_zone,
        "transaction_id, amount, transaction_date",
        "clean_transactions",
        valid_filter,
    )
    median_price = median(amount for _, amount, day in rows if day < OCTOBER_START)
    predictions = sales.predict_sale_amount(spark, sample_zone).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [row[:2] for row in rows if row[2] >= OCTOBER_START],
    )
    error = median(abs(row.predicted_amount / row.amount - 1) for row in predictions)
    assert (
        error <= median(abs(median_price / row.amount - 1) for row in predictions) / 2
    )


@pytest.mark.parametrize("earlier", [[], ["500"], ["500"] * 30 + ["90000000"]])
def test_unseen_car_prediction_uses_only_plausible_training_prices(spark, earlier):
    unseen_features = {
        "car_name": None,
        "car_model": "New",
        "car_model_year": None,
        "country": "Else",
    }
    holdout_sale = make_sale(
        transaction_date="10/1/2024", amount="7777777", **unseen_features
    )
    sales_df = transactions(
        spark, [*(make_sale(amount=amount) for amount in earlier), holdout_sale]
    )
    (prediction,) = valuation.predict_sale_amount(sales_df, OCTOBER_START).collect()
    assert prediction.predicted_amount == (pytest.approx(500) if earlier else None)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_zone):
    start = date(2024, 12, 4)
    counts = Counter(
        select(sample_zone, "country, transaction_date", "clean_transactions")
    )
    countries = {country for country, day in counts if day and day < start}
    days = [start + timedelta(offset) for offset in range(28)]
    rows = sales.forecast_daily_sales(spark, sample_zone).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, day, counts[c, day]) for c in countries for day in days],
    )

    def predict_seasonal_naive(row):
        return counts[row.country, start + timedelta((row.day - start).days % 7 - 7)]

    error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert error <= 0.85 * sum(
        (predict_seasonal_naive(row) - row.actual) ** 2 for row in rows
    )


def test_future_sales_do_not_leak_into_forecast(spark):
    def get_forecasts(num_future_sales):
        rows = [
            make_sale(transaction_date="9/30/2024"),
            *[make_sale(transaction_date="10/1/2024")] * num_future_sales,
        ]
        forecast_df = forecast.forecast_daily_sales(
            transactions(spark, rows), OCTOBER_START
        )
        return [row.forecast for row in forecast_df.orderBy("day").collect()]

    baseline = get_forecasts(0)
    assert baseline == get_forecasts(50) and all(0 < value < 2 for value in baseline)


def test_click_rate_model_beats_global_rate_baseline(spark, sample_zone):
    training_filter = f"WHERE timestamp < '{OCTOBER_START}'"
    ((global_rate,),) = select(
        sample_zone, "sum(click) / sum(impression)", "clean_ad_events", training_filter
    )
    observed = select(
        sample_zone,
        "campaignid, device_type, sum(impression) AS shown, sum(click)",
        "clean_ad_events",
        f"WHERE timestamp >= '{OCTOBER_START}' GROUP BY ALL HAVING shown > 0",
    )
    rows = marketing.predict_click_rate(spark, sample_zone).collect()
    assert_same_rows([row[:4] for row in rows], observed)
    loss = sum(
        impressions * (rate - clicks / impressions) ** 2
        for *_, impressions, clicks, rate in rows
    )
    assert loss <= 0.8 * sum(
        impressions * (global_rate - clicks / impressions) ** 2
        for *_, impressions, clicks in observed
    )


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [
        ([], 0),
        (["impression"] * 4 + ["click"], 0.25),
        (["impression", "click", "click"], 1),
    ],
)
def test_unseen_campaign_falls_back_to_historical_click_rate(spark, earlier, expected):
    new_campaign = {
        "campaignid": "new",
        "device_type": None,
        "timestamp": "2024-10-01 00:00:00",
    }
    rows = [
        *(
            ad(ad_id=str(index), event_type=event_type)
            for index, event_type in enumerate(earlier)
        ),
        *(
            ad(ad_id=event_type, event_type=event_type, **new_campaign)
            for event_type in ("impression", "click")
        ),
    ]
    events_df = clean_ad_events(create_raw_df(spark, "ad_events", rows))
    assert click_rates.predict_click_rate(events_df, OCTOBER_START).collect() == [
        ("new", None, 1, 1, expected)
    ]


@pytest.mark.parametrize(
    ("zone", "accuracy"), [("sample_zone", 0.65), ("large_zone", 0.78)]
)
def test_sentiment_model_is_trained_saved_and_applied(
    spark, lake, request, zone, accuracy
):
    zone = request.getfixturevalue(zone)
    holdout_rows = social.classify_post_sentiment(spark, zone, lake).collect()
    assert {row.rating_id % 5 for row in holdout_rows} == {0}
    assert np.mean([row.predicted == row.sentiment for row in holdout_rows]) >= accuracy

    labelled_df = lake.read(classifier.LABELLED_POSTS)
    assert_matches_sql(
        labelled_df.drop("predicted"), zone, definition("clean_social_posts")
    )
    stored_df = labelled_df.withColumnRenamed("predicted", "stored")
    rescored_df = classifier.with_predictions(stored_df, classifier.load_model(lake))
    assert rescored_df.filter("stored IS DISTINCT FROM predicted").isEmpty()


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (
            {"Fine": "positive", "not fine": "negative", "x": "unsure"},
            ["positive", "negative"],
        ),
        ({None: "negative"}, ["negative", "negative"]),
        ({}, ["neutral", "neutral"]),
    ],
)
def test_holdout_ratings_are_excluded_from_training(spark, lake, training, expected):
    holdout_rows = [
        (5 * n, text, "neutral") for n, text in enumerate(["FINE", "Not Fine"] * 5)
    ]
    rows = [
        *((n, *example) for n, example in enumerate(training.items(), start=1)),
        *holdout_rows,
    ]
    ratings_df = create_small_dataframe(
        spark, rows, "rating_id int, post_content string, sentiment string"
    )
    result_df = classifier.train_and_label(
        lake, ratings_df, ratings_df.select("post_content")
    )
    assert [
        row.predicted for row in result_df.orderBy("rating_id").collect()
    ] == expected * 5


def test_topic_model_recovers_synthetic_topics_despite_spam(spark):
    rng = Random(1)
    words_by_make = {
        make: [f"{make[0]}{a}{b}x" for a in "abcdef" for b in "abcdef"]
        for make in ("P", "Q")
    }
    noise_words = [f"z{a}{b}" for a in "abcde" for b in "abcdef"]

    def generate_text(words):
        return f"Honestly the Mini: {' '.join(rng.sample(words, 5) + rng.sample(noise_words, 3))}"

    rows = [
        make_post(car_make=make, post_content=generate_text(words))
        for make, words in words_by_make.items()
        for _ in range(150)
    ]
    rows += [
        make_post(car_make="Spam", post_content="Win cash https://spam.example")
    ] * 500
    posts_df = clean_social_posts(create_raw_df(spark, "social_posts", rows))
    topic_rows = topics.discover_post_topics(posts_df, topics=2).collect()
    assert sum(row.posts for row in topic_rows) == len(rows)
    dominant_topics = {
        row.car_make: row for row in topic_rows if row.share_of_make > 0.9
    }
    assert dominant_topics["Spam"].topic is None
    for make in words_by_make:
        assert {word[0] for word in dominant_topics[make].top_words.split(", ")} == {
            make.lower()
        }


@pytest.mark.parametrize("zone", ["sample_zone", "odd_zone"])
def test_visitor_segments_have_low_within_cluster_variance(spark, request, zone):
    zone = request.getfixturevalue(zone)
    count_exprs = "count(*), count(DISTINCT session_start), count(DISTINCT page)"
    visitors = traffic.segment_visitors(spark, zone).collect()
    expected = select(
        zone,
        f"ip, {count_exprs}, countif(page = '/cart')",
        "session_requests",
        "GROUP BY ip",
    )
    assert_same_rows([row[:5] for row in visitors], expected)

    features = np.log1p([row[1:5] for row in visitors])
    labels = np.array([row.segment for row in visitors])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * features.var(
        axis=0
    ).sum() * len(features)
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@pytest.mark.parametrize(
    ("sizes", "expected"), [([1, 1], [0, 0]), ([9, 1, 3, 1], [2, 0, 1, 0])]
)
def test_fewer_distinct_feature_vectors_than_segments(spark, sizes, expected):
    lines = [
        make_log_row(log_line(ip=str(n)))
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]
    visitors_df = segments.segment_visitors(
        clean_web_logs(create_raw_df(spark, "web_logs", lines))
    )
    assert [row.segment for row in visitors_df.orderBy("ip").collect()] == expected


def test_segmentation_raises_on_empty_clusters(spark, odd_zone, monkeypatch):
    monkeypatch.setattr(
        segments.KMeans, "fit", lambda *_: Mock(summary=Mock(clusterSizes=[1, 0]))
    )
    with pytest.raises(RuntimeError, match="empty"):
        traffic.segment_visitors(spark, odd_zone)


def test_flags_fast_and_slow_crawlers_with_spoofed_user_agent(spark, sample_zone):
    start = datetime(2024, 11, 5)
    user_agent = "Mozilla/5.0 (X11; Linux) Firefox/130.0"
    crawler_rows = [
        make_log_row(
            log_line(
                start + timedelta(seconds=n * interval),
                ip,
                f"/listing/{n}",
                200,
                user_agent,
            )
        )
        for ip, interval in (("fast", 1), ("steady", 25), ("slow", 900))
        for n in range(60)
    ]
    raw_df = read_raw(spark, sample_zone, "web_logs").union(
        create_raw_df(spark, "web_logs", crawler_rows)
    )
    scored_rows = automation.score_automated_sessions(clean_web_logs(raw_df)).collect()
    flagged_ips = [row.ip for row in scored_rows if row.automated]
    assert {"fast", "steady", "slow"} <= set(flagged_ips)
    assert len(flagged_ips) < 0.01 * len(scored_rows)


def test_flags_crawlers_with_irregular_intervals_and_mixed_sections(spark, large_zone):
    """Use self-identified bots in the outlet logs as labels; scoring ignores the user agent."""
    requests_df = clean_web_logs(read_raw(spark, large_zone, "outlet_logs"))
    is_declared_bot = F.bool_and(F.col("user_agent").rlike("(?i)bot")).alias("named")
    ip_labels_df = requests_df.groupBy("ip").agg(is_declared_bot)
    scored_df = automation.score_automated_sessions(requests_df).filter(
        "requests >= 10"
    )
    rates_df = (
        scored_df.join(ip_labels_df, "ip")
        .groupBy("named")
        .agg(F.expr("avg(int(automated))"))
    )
    flagged_rates = dict(rates_df.collect())
    assert flagged_rates[True] > 0.8 and flagged_rates[False] < 0.2


def test_every_session_gets_a_score(spark, odd_zone):
    scored_rows = traffic.score_automated_sessions(spark, odd_zone).collect()
    expected = sql_rows(odd_zone, definition("visitor_sessions"))
    assert_same_rows([row[:5] for row in scored_rows], [row[:5] for row in expected])
    assert all(math.isfinite(row.score) and 0 <= row.score <= 1 for row in scored_rows)
