"""The ad feed: impressions, clicks and conversions, delivered as CSV."""

from pyspark.sql import DataFrame

from lotlake.operators import cleaning, parsing
from lotlake.operators.groups import dedupe_by_key

COLUMNS = (
    "ad_id",
    "campaignid",
    "event_type",
    "timestamp",
    "cost",
    "device_type",
    "car_name",
    "country",
)
SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)

# Rows missing any of these fields are dropped.
REQUIRED_COLUMNS = ("ad_id", "campaignid", "event_type", "timestamp")
# Timestamp formats used by the ad servers.
TIME_FORMATS = ("MM/dd/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd HH:mm:ss")
DEFAULT_COST = 0.0
UPPERCASE_COLUMNS = ("event_type", "device_type")
# Maps each 0/1 indicator column to its event type.
EVENT_FLAGS = {"impression": "IMPRESSION", "click": "CLICK", "conversion": "CONVERSION"}

# The timestamp comes first because it sorts faster than ids with a common prefix.
KEY = ("timestamp", "ad_id")
VALUES = tuple(name for name in COLUMNS if name not in KEY)


def as_delivered(raw: DataFrame) -> DataFrame:
    """Put the feed's columns first and convert empty strings to null."""
    return cleaning.require_columns(raw, COLUMNS).transform(
        cleaning.empty_to_null, COLUMNS
    )


def standardize_values(rows: DataFrame) -> DataFrame:
    """Parse the timestamp and cost and uppercase the categories, without dropping rows."""
    return (
        rows.transform(parsing.parse_mixed_timestamps, "timestamp", TIME_FORMATS)
        .transform(cleaning.coerce_numeric, "cost", DEFAULT_COST)
        .transform(cleaning.uppercase_columns, UPPERCASE_COLUMNS)
    )


def get_complete_ad_events(raw: DataFrame) -> DataFrame:
    """Return the standardized rows that have all required fields, including duplicates.

    A row whose timestamp is present but unparseable is kept with a null timestamp.
    """
    return standardize_values(
        cleaning.drop_missing_keys(as_delivered(raw), REQUIRED_COLUMNS)
    )


def with_event_flags(events_df: DataFrame) -> DataFrame:
    """Add the 0/1 indicator columns `impression`, `click` and `conversion`."""
    return cleaning.with_indicator_columns(events_df, "event_type", EVENT_FLAGS)


def clean_ad_events(raw: DataFrame, last_column: str | None = None) -> DataFrame:
    """Clean, deduplicate by ad and timestamp, and flag events. Null timestamps compare equal.

    Ties are broken column by column from the left, so columns after `last_column` can't affect
    those up to it. Pass `last_column` to prune them from the scan and the shuffle.
    """
    events_df = get_complete_ad_events(raw)
    if last_column:
        events_df = events_df.select(*COLUMNS[: COLUMNS.index(last_column) + 1])
    return with_event_flags(dedupe_by_key(events_df, KEY))
