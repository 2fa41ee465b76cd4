"""The social feed: posts about cars and reactions to them, delivered as multi-line JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.operators import cleaning, parsing

UNKNOWN = "unknown"
# Author demographics and car attributes.
CATEGORICAL_COLUMNS = ("age_group", "gender", "location", "car_make", "car_model")
# Allowed values of `action`.
ACTIONS = (
    "viewed_post",
    "liked_post",
    "commented_on_post",
    "shared_post",
    "bookmarked_post",
)
# Maximum valid value of each counter.
COUNTER_LIMITS = {"likes": 1000, "comments": 500, "shares": 200}

METRICS_COLUMN = "engagement_metrics"
COUNTERS = tuple(COUNTER_LIMITS)
TEXT_COLUMNS = ("timestamp", "action", *CATEGORICAL_COLUMNS, "post_content")
COLUMNS = (*TEXT_COLUMNS, *COUNTERS)
DEFAULTS = {**dict.fromkeys(CATEGORICAL_COLUMNS, UNKNOWN), **dict.fromkeys(COUNTERS, 0)}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def json_schema(counter_type: str) -> str:
    """Return the DDL schema of a post, with counters of the given type."""
    counter_fields = ", ".join(f"{name}: {counter_type}" for name in COUNTERS)
    text_fields = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
    return f"{text_fields}, {METRICS_COLUMN} struct<{counter_fields}>"


# Read counters as variants so that one malformed value doesn't make the whole file unparseable.
SCHEMA = json_schema("variant")


def with_counters(raw: DataFrame) -> DataFrame:
    """Flatten the metrics struct into numeric columns; non-numeric values become null."""
    return (
        cleaning.require_columns(raw, [*TEXT_COLUMNS, METRICS_COLUMN])
        .transform(cleaning.flatten_struct, METRICS_COLUMN, COUNTERS)
        .withColumns({name: F.col(name).try_cast("bigint") for name in COUNTERS})
    )


def clean_social_posts(raw: DataFrame) -> DataFrame:
    """Return one flattened, validated row per post, including duplicates.

    Defaults are applied first: a missing counter becomes 0 and one above its limit null, and a
    missing category becomes 'unknown' while a blank one becomes ''.
    """
    return (
        with_counters(raw)
        .transform(cleaning.fill_defaults, DEFAULTS)
        .transform(cleaning.null_above_limit, COUNTER_LIMITS)
        .transform(cleaning.trim_columns, [*CATEGORICAL_COLUMNS, "post_content"])
        .transform(parsing.parse_timestamp, "timestamp", TIME_FORMAT)
        .transform(cleaning.normalize_category, "action")
        .transform(cleaning.restrict_to_values, "action", ACTIONS, UNKNOWN)
    )
