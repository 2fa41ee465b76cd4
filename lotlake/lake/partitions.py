"""Helpers for Hive-style partitions, named like `date=2024-03-07/_lotlake_batch=monday`."""

from collections.abc import Collection
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier, quote_literal
from lotlake.functions.times import truncate_to_day, truncate_to_month

DAY, MONTH = "day", "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_day(df: DataFrame) -> DataFrame:
    """Add the partition column `DAY`, which is null for rows without a `timestamp`."""
    return df.withColumn(DAY, truncate_to_day("timestamp"))


def with_month(df: DataFrame) -> DataFrame:
    """Add the partition column `MONTH`, which is null for rows without a `timestamp`."""
    return df.withColumn(MONTH, truncate_to_month("timestamp"))


def format_partition_name(column: str, value: str | None) -> str:
    """Return the URL-encoded `column=value` partition name."""
    return f"{quote(column, safe='')}={_NULL_PARTITION if value is None else quote(value, safe='')}"


def parse_partition_values(partition: str) -> dict[str, str | None]:
    """Parse a partition name into a mapping of column to string value, with None for null."""
    pairs = (part.split("=", 1) for part in partition.split("/"))
    return {
        unquote(column): None if value == _NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def clause(partition: str) -> str:
    """Build the SQL `PARTITION (...)` clause for a partition name."""
    assignments = (
        f"{identifier(name)} = {quote_literal(value)}"
        for name, value in parse_partition_values(partition).items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def get_affected_partitions(df: DataFrame, column: str) -> set[str | None]:
    """Return the distinct values of a partition column as strings, one per partition folder."""
    return {
        value
        for (value,) in df.select(F.col(column).cast("string")).distinct().collect()
    }


def partition_filter(column: str, values: Collection[str | None]) -> Column:
    """Build a predicate on the given partition values that Spark can use for partition pruning."""
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.col(column).isNull() if None in values else predicate
