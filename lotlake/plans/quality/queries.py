"""Data quality reports that run against a raw zone."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotlake.feeds import ads, posts, web_logs
from lotlake.lake.tables import Lake
from lotlake.operators.validation import Rule
from lotlake.plans.quality import expectations, losses
from lotlake.sources.raw import read_raw

TABULAR_FEEDS = ("ad_events", "car_transactions", "social_posts")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Sequence[Rule]] | None = None,
) -> DataFrame:
    """Report rule violations per raw table, using `expectations.feed_rules` by default."""
    rules = rules or expectations.feed_rules()
    tables = {name: read_raw(spark, data_dir, name) for name in rules}
    if "social_posts" in tables:
        tables["social_posts"] = posts.with_counters(tables["social_posts"])
    return expectations.quality_report(tables, rules)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and loaded rows for each of the four raw feeds."""
    return losses.reconcile_row_counts(
        _read_raw_tables(spark, data_dir, [*TABULAR_FEEDS, "web_logs"])
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys where deduplicating events by ad and timestamp drops conflicting rows."""
    return losses.duplicate_key_conflicts(read_raw(spark, data_dir, "ad_events"))


def quarantine_ad_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the ad feed, quarantine discarded rows and return them with their rejection reasons."""
    raw = read_raw(spark, data_dir, "ad_events")
    quarantine = losses.load_with_quarantine(lake or Lake.scratch(spark), raw)
    return quarantine.select("reason", *ads.COLUMNS)


def _read_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in names}
