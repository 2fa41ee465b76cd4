"""Traffic report queries, run against a lake or a raw zone."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.lake.tables import Lake
from lotlake.plans import inputs
from lotlake.plans.inputs import Source
from lotlake.plans.traffic import (
    automation,
    bursts,
    estimates,
    navigation,
    retention,
    segments,
    sessions,
    volume,
)


def traffic_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests and visitors per weekday and hour."""
    return volume.traffic_heatmap(inputs.requests(spark, source))


def traffic_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily requests by status category."""
    return volume.traffic_trend(inputs.requests(spark, source))


def browser_share(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weekly traffic by browser family and operating system."""
    return volume.browser_share(inputs.requests(spark, source))


def page_error_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute traffic and error rates per page, to find broken links and failing endpoints."""
    return volume.page_error_rates(inputs.requests(spark, source))


def approx_unique_visitors(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly, monthly and total visitors."""
    lake = lake or Lake.scratch(spark)
    sketches = estimates.daily_visitor_sketches(inputs.requests(spark, source))
    lake.replace(sketches, "daily_visitor_sketches")
    return estimates.estimate_unique_visitors(lake.read("daily_visitor_sketches"))


def approx_frequent_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's most requested pages, with approximate counts."""
    return estimates.frequent_pages(inputs.requests(spark, source))


def visitor_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each visitor's requests, splitting on gaps of more than 30 minutes."""
    return sessions.visitor_sessions(inputs.requests(spark, source))


def landing_page_bounce(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions, bounces and orders by landing page."""
    return sessions.landing_page_bounce(inputs.requests(spark, source))


def checkout_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily sessions reaching each funnel stage: listing, cart, checkout and order."""
    return sessions.checkout_funnel(inputs.requests(spark, source))


def page_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transition counts and shares from each page, including session exits."""
    return navigation.with_transition_shares(
        navigation.count_page_transitions(inputs.requests(spark, source))
    )


def page_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each page's PageRank from visitor navigation."""
    return navigation.page_importance(
        navigation.count_page_transitions(inputs.requests(spark, source))
    )


def checkout_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the probability that a session converts to an order from each page."""
    return navigation.checkout_probability(
        navigation.count_page_transitions(inputs.requests(spark, source))
    )


def visitor_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention rates for each weekly cohort of new visitors."""
    return retention.visitor_retention(inputs.requests(spark, source))


def request_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find IP addresses that sent 20 or more requests within a minute."""
    return bursts.request_bursts(inputs.requests(spark, source))


def segment_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster all visitors into five segments by browsing behaviour."""
    return segments.segment_visitors(inputs.requests(spark, source))


def score_automated_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Score each session for bot-like behaviour."""
    return automation.score_automated_sessions(inputs.requests(spark, source))
