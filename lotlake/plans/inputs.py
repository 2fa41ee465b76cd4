"""Read cleaned feeds for reports, either from lake tables or directly from a raw zone."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotlake.feeds.ads import clean_ad_events
from lotlake.feeds.posts import clean_social_posts
from lotlake.feeds.transactions import clean_transactions
from lotlake.feeds.web_logs import clean_web_logs
from lotlake.lake.tables import Lake
from lotlake.plans.deliveries.transaction_table import TABLE, stored_transactions
from lotlake.plans.deliveries.versions import current_transactions
from lotlake.sources.raw import read_feed, read_raw

# A loaded lake, or the path to a raw zone whose rows are cleaned on read.
Source = Lake | str


def ad_events(
    spark: SparkSession, source: Source, last_column: str | None = None
) -> DataFrame:
    """Read the ad events. `last_column` is the rightmost feed column that the caller needs."""
    return _read_cleaned_table(
        spark, source, "ad_events", lambda raw: clean_ad_events(raw, last_column)
    )


def transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full-load transactions, falling back to the upserted table if the lake has only that."""
    if (
        isinstance(source, Lake)
        and source.exists(TABLE)
        and not source.exists("car_transactions")
    ):
        return stored_transactions(source)
    return _read_cleaned_table(spark, source, "car_transactions", clean_transactions)


def read_latest_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest delivered version of each transaction."""
    if isinstance(source, Lake):
        return stored_transactions(source)
    return current_transactions(read_raw(spark, source, "car_transactions"))


def requests(spark: SparkSession, source: Source) -> DataFrame:
    """Read the requests from the web logs."""
    return _read_cleaned_table(spark, source, "web_logs", clean_web_logs)


def posts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the social posts."""
    return _read_cleaned_table(spark, source, "social_posts", clean_social_posts)


def read_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the posts with manually labeled sentiment."""
    return _read_cleaned_table(spark, source, "rated_posts")


def read_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Read the sentiment lexicon of weighted words used to score posts."""
    return _read_cleaned_table(spark, source, "sentiment_lexicon")


def _read_cleaned_table(
    spark: SparkSession,
    source: Source,
    name: str,
    clean: Callable[[DataFrame], DataFrame] = lambda raw: raw,
) -> DataFrame:
    return (
        source.read(name)
        if isinstance(source, Lake)
        else clean(read_feed(spark, source, name))
    )
