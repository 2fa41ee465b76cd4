"""Traffic volume by time and browser, and error rates by page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.times import truncate_to_week
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.plans.traffic.requests import (
    is_client_error,
    is_error,
    is_server_error,
    page,
)


def requests_and_visitors() -> list[Column]:
    """Return aggregates for exact request and distinct visitor counts.

    Spark partitions a distinct count by the counted values, so large groups don't cause skew.
    """
    return [F.count("*").alias("requests"), F.count_distinct("ip").alias("visitors")]


def traffic_heatmap(requests: DataFrame) -> DataFrame:
    """Count requests and visitors per weekday (0 is Monday) and hour."""
    weekday = F.weekday(F.to_date("timestamp")).alias("weekday")
    return (
        filter_valid_timestamps(requests)
        .groupBy(weekday, "hour")
        .agg(*requests_and_visitors())
    )


def status_totals(requests: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Count requests per date, status category and any extra grouping columns in `by`."""
    grouped = filter_valid_timestamps(requests).groupBy("date", "status_category", *by)
    return grouped.agg(F.count("*").alias("requests"))


def with_share_of_date(totals: DataFrame) -> DataFrame:
    """Add each category's share of daily requests to the output of `status_totals`."""
    return totals.withColumn("share", _request_share("date"))


def traffic_trend(requests: DataFrame) -> DataFrame:
    """Count requests per date and status category, with each category's daily share."""
    return with_share_of_date(status_totals(requests))


def browser_share(requests: DataFrame) -> DataFrame:
    """Compute weekly requests, visitors and request share per browser family and OS family."""
    return (
        filter_valid_timestamps(requests)
        .groupBy(
            truncate_to_week("timestamp").alias("week"),
            _family("browser", "/").alias("browser_family"),
            _family("os_device", ";").alias("os_family"),
        )
        .agg(*requests_and_visitors())
        .withColumn("share", _request_share("week"))
    )


def page_error_rates(requests: DataFrame) -> DataFrame:
    """Compute traffic and error metrics per page, including its most frequent error status.

    Grouping sets count each page's requests by visitor and by error status in a single scan.
    """
    status, count = F.col("status"), F.col("count")
    return (
        requests.select(page(), "ip", F.when(is_error(), status).alias("status"))
        .groupingSets([["page", "ip"], ["page", "status"]], "page", "ip", "status")
        .count()
        .groupBy("page")
        .agg(
            F.sum(F.when(F.col("ip").isNotNull(), count)).alias("requests"),
            F.count("ip").alias("visitors"),
            F.sum(F.when(is_client_error(), count).otherwise(0)).alias("client_errors"),
            F.sum(F.when(is_server_error(), count).otherwise(0)).alias("server_errors"),
            F.min(F.when(is_error(), F.struct(-count, status))).alias("commonest"),
        )
        .withColumns(
            {
                "error_rate": F.expr("(client_errors + server_errors) / requests"),
                "top_error_status": F.col("commonest.status"),
            }
        )
        .drop("commonest")
    )


def _request_share(period: str) -> Column:
    return F.col("requests") / F.sum("requests").over(Window.partitionBy(period))


def _family(column: str, separator: str) -> Column:
    name = F.substring_index(column, separator, 1)
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown"))
