"""Parse string columns into timestamps, dates and fields. Malformed input never fails a job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions import times


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row.

    Spark inlines a column's expression into every filter on that column, which repeats expensive
    parsing. Generators can't be inlined, so the expression is wrapped in a single-row generator.
    """
    return F.explode_outer(F.array(expr))


def parse_mixed_timestamps(
    rows: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    """Parse timestamps in any of the given formats. Unparseable values become null."""
    return rows.withColumn(column, times.parse_timestamp(F.col(column), *formats))


def parse_timestamp(rows: DataFrame, column: str, time_format: str) -> DataFrame:
    """Parse timestamps in a single format. Unparseable values become null."""
    return parse_mixed_timestamps(rows, column, [time_format])


def parse_date(rows: DataFrame, column: str, date_format: str) -> DataFrame:
    """Parse dates in a single format. Unparseable values become null."""
    return rows.withColumn(column, times.parse_date(F.col(column), date_format))


def filter_valid_timestamps(rows: DataFrame, column: str = "timestamp") -> DataFrame:
    """Keep rows whose parsed timestamp or date is not null, without parsing it a second time."""
    return rows.withColumn(column, evaluate_once(F.col(column))).filter(
        F.col(column).isNotNull()
    )


def derive_date_hour(rows: DataFrame, column: str) -> DataFrame:
    """Add `date` (yyyy-MM-dd) and `hour` (HH) string columns derived from a timestamp."""
    return rows.withColumns(
        {
            "date": times.truncate_to_day(column).cast("string"),
            "hour": F.lpad(F.hour(column).cast("string"), 2, "0"),
        }
    )


def extract_fields(
    rows: DataFrame, column: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Add a column per regex with capture group 1 of its first match, or '' if there is none."""
    return rows.withColumns(
        {
            name: F.regexp_extract(column, pattern, 1)
            for name, pattern in patterns.items()
        }
    )
