"""The sales feed: car purchases and their corrections, delivered as SQLite files."""

from pyspark.sql import DataFrame

from lotlake.operators import cleaning, parsing
from lotlake.operators.groups import dedupe_by_key

KEY = "transaction_id"
VALUES = (
    "first_name",
    "last_name",
    "country",
    "zip_code",
    "car_name",
    "car_model",
    "car_model_year",
    "amount",
    "payment_method",
    "transaction_status",
    "transaction_date",
)
COLUMNS = (KEY, *VALUES)
SCHEMA = ", ".join([f"{KEY} bigint", *(f"{name} string" for name in VALUES)])

# Defaults for missing values.
DEFAULTS = {
    "country": "Unknown",
    "zip_code": "00000",
    "payment_method": "unknown",
    "transaction_status": "unknown",
    "amount": 0.0,
}
# Types and valid ranges (inclusive) of the numeric columns.
NUMERIC_TYPES = {"amount": "float", "car_model_year": "int"}
VALID_RANGES = {"amount": (0, 100_000_000), "car_model_year": (1886, 2024)}
DATE_FORMAT = "M/d/yyyy"
TRIM_COLUMNS = ("first_name", "last_name", "country", "car_name", "car_model")


def standardize_transactions(raw: DataFrame) -> DataFrame:
    """Fill defaults, parse numbers and dates, and trim names, without dropping rows.

    Defaults apply first: a missing amount becomes 0, an unparseable or out-of-range one null.
    """
    return (
        cleaning.require_columns(raw, COLUMNS)
        .transform(cleaning.fill_defaults, DEFAULTS)
        .transform(cleaning.enforce_types, NUMERIC_TYPES)
        .transform(cleaning.null_outside_range, VALID_RANGES)
        .transform(parsing.parse_date, "transaction_date", DATE_FORMAT)
        .transform(cleaning.trim_columns, TRIM_COLUMNS)
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Standardize transactions and deduplicate by id. Null ids compare equal."""
    return dedupe_by_key(standardize_transactions(raw), [KEY])
