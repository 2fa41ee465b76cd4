"""Individual cleaning steps and full pipelines, run against a raw zone without writing output.

A step that modifies a column also returns the original value as `raw_<column>`. This is the
quickest way to see how a rule affects real data before changing the rule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.feeds import ads, passengers, posts, transactions, web_logs
from lotlake.operators import cleaning, groups, medians, parsing
from lotlake.operators.schemas import union_with_label
from lotlake.plans import inputs
from lotlake.sources.raw import read_feed


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the passenger feed."""
    raw = read_feed(spark, data_dir, "passengers")
    return cleaning.project_columns(raw, list(passengers.FEATURES))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw ad events that are missing a required field."""
    raw = ads.as_delivered(read_feed(spark, data_dir, "ad_events"))
    return cleaning.drop_missing_keys(raw, ads.REQUIRED_COLUMNS)


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format timestamps of ad events."""
    raw = _select_with_raw_columns(read_feed(spark, data_dir, "ad_events"), "timestamp")
    return parsing.parse_mixed_timestamps(raw, "timestamp", ads.TIME_FORMATS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each ad event's cost to a number."""
    raw = _select_with_raw_columns(read_feed(spark, data_dir, "ad_events"), "cost")
    return cleaning.coerce_numeric(raw, "cost", ads.DEFAULT_COST)


def uppercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the event type and device type of each ad event."""
    raw = _select_with_raw_columns(
        read_feed(spark, data_dir, "ad_events"), *ads.UPPERCASE_COLUMNS
    )
    return cleaning.uppercase_columns(raw, ads.UPPERCASE_COLUMNS)


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive indicator columns from each ad event's type."""
    return ads.with_event_flags(uppercase_columns(spark, data_dir).select("event_type"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing transaction values with defaults."""
    raw = read_feed(spark, data_dir, "car_transactions")
    return cleaning.fill_defaults(
        _select_with_raw_columns(raw, *transactions.DEFAULTS), transactions.DEFAULTS
    )


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each transaction's amount and model year to numeric types."""
    raw = _select_with_raw_columns(
        read_feed(spark, data_dir, "car_transactions"), *transactions.NUMERIC_TYPES
    )
    return cleaning.enforce_types(raw, transactions.NUMERIC_TYPES)


def null_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set out-of-range transaction amounts and model years to null."""
    return cleaning.null_outside_range(
        enforce_types(spark, data_dir), transactions.VALID_RANGES
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's date."""
    raw = _select_with_raw_columns(
        read_feed(spark, data_dir, "car_transactions"), "transaction_date"
    )
    return parsing.parse_date(raw, "transaction_date", transactions.DATE_FORMAT)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each transaction's name columns."""
    raw = read_feed(spark, data_dir, "car_transactions")
    return cleaning.trim_columns(
        _select_with_raw_columns(raw, *transactions.TRIM_COLUMNS),
        transactions.TRIM_COLUMNS,
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions by transaction ID."""
    return groups.dedupe_by_key(
        read_feed(spark, data_dir, "car_transactions"), [transactions.KEY]
    )


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into fields, all of which are null for malformed lines."""
    return web_logs.parse_log_lines(read_feed(spark, data_dir, "web_logs"))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines and drop the malformed ones."""
    return web_logs.drop_malformed(parse_log_lines(spark, data_dir))


def parse_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's user agent into its components."""
    return web_logs.parse_user_agent(
        drop_malformed(spark, data_dir).select("user_agent")
    )


def bucket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's status code to its category."""
    return web_logs.with_status_category(
        drop_malformed(spark, data_dir).select("status")
    )


def derive_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date and hour partition columns from each request's timestamp."""
    timestamps = inputs.requests(spark, data_dir).select("timestamp")
    return parsing.derive_date_hour(timestamps, "timestamp")


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested counters of raw posts into top-level columns."""
    raw = read_feed(spark, data_dir, "social_posts")
    return cleaning.flatten_struct(raw, posts.METRICS_COLUMN, posts.COUNTERS)


def null_above_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set post counters that exceed their limits to null."""
    raw = _select_with_raw_columns(flatten_struct(spark, data_dir), *posts.COUNTERS)
    return cleaning.null_above_limit(raw, posts.COUNTER_LIMITS)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's timestamp."""
    raw = _select_with_raw_columns(
        read_feed(spark, data_dir, "social_posts"), "timestamp"
    )
    return parsing.parse_timestamp(raw, "timestamp", posts.TIME_FORMAT)


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each post's action."""
    raw = _select_with_raw_columns(read_feed(spark, data_dir, "social_posts"), "action")
    return cleaning.normalize_category(raw, "action")


def restrict_to_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize post actions and replace unrecognized values with 'unknown'."""
    actions = normalize_category(spark, data_dir)
    return cleaning.restrict_to_values(actions, "action", posts.ACTIONS, posts.UNKNOWN)


def upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact upper median of each numeric column in the passenger feed."""
    return medians.upper_median(
        read_feed(spark, data_dir, "passengers"), list(passengers.FEATURES)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the passenger feed with the column medians."""
    raw = read_feed(spark, data_dir, "passengers")
    return medians.impute_median(raw, list(passengers.FEATURES))


def clean_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the ad events."""
    return inputs.ad_events(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the transactions."""
    return inputs.transactions(spark, data_dir)


def clean_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the web logs."""
    return inputs.requests(spark, data_dir)


def clean_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the posts."""
    return inputs.posts(spark, data_dir)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a full load of each feed would write."""
    cleaned = {
        "ad_events": inputs.ad_events(spark, data_dir, last_column="timestamp"),
        "car_transactions": inputs.transactions(spark, data_dir),
        "web_logs": inputs.requests(spark, data_dir),
        "social_posts": inputs.posts(spark, data_dir),
    }
    row_count = F.count("*").alias("row_count")
    return union_with_label(
        "dataset", {name: df.agg(row_count) for name, df in cleaned.items()}
    )


def _select_with_raw_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*(F.col(name).alias(f"raw_{name}") for name in columns), *columns)
