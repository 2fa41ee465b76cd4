"""Row-level cleaning rules. None requires a shuffle, and all support streaming DataFrames."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.numbers import FLOAT_PATTERN, parse_number
from lotlake.functions.quoting import identifier


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` first, using the given casing, followed by any remaining columns.

    Raises `MissingColumnsError` listing every missing column. Matching is case-insensitive.
    """
    present = {name.lower() for name in rows.columns}
    if missing := [name for name in columns if name.lower() not in present]:
        raise MissingColumnsError(
            f"required columns {missing} are absent from {rows.columns}"
        )
    required = {name.lower() for name in columns}
    extras = [name for name in rows.columns if name.lower() not in required]
    return rows.selectExpr(
        *(f"{name} AS {name}" for name in map(identifier, [*columns, *extras]))
    )


def project_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select only the given columns, all of which must exist."""
    return require_columns(rows, columns).select(*map(identifier, columns))


def empty_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null, matching the CSV reader's behavior."""
    return rows.withColumns({name: F.nullif(name, F.lit("")) for name in columns})


def drop_missing_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    return rows.dropna(subset=list(columns))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Replace null and NaN with each column's default."""
    return rows.fillna(dict(defaults))


def flatten_struct(rows: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Promote the given struct fields to top-level columns and drop the struct."""
    return rows.withColumns({field: F.col(column)[field] for field in fields}).drop(
        column
    )


def null_outside_range(
    rows: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Set values outside an inclusive range to null without dropping the row."""
    return rows.withColumns(
        {
            name: F.when(F.col(name).between(*bounds), F.col(name))
            for name, bounds in ranges.items()
        }
    )


def null_above_limit(rows: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Set values above a limit to null without dropping the row."""
    return rows.withColumns(
        {
            name: F.when(F.col(name) <= limit, F.col(name))
            for name, limit in limits.items()
        }
    )


def restrict_to_values(
    rows: DataFrame, column: str, allowed: Collection[str], default: str
) -> DataFrame:
    """Replace nulls and values not in `allowed` with the default."""
    value = F.col(column)
    return rows.withColumn(
        column, F.when(value.isin(*allowed), value).otherwise(default)
    )


def with_indicator_columns(
    rows: DataFrame, column: str, values: Mapping[str, str]
) -> DataFrame:
    """Add an indicator column per entry in `values`: 1 where `column` equals the value, else 0."""
    return rows.withColumns(
        {
            name: F.col(column).eqNullSafe(value).cast("int")
            for name, value in values.items()
        }
    )


def bucket_ranges(
    rows: DataFrame,
    column: str,
    output_col: str,
    buckets: Mapping[str, tuple[int, int]],
    default: str,
) -> DataFrame:
    """Add `output_col` with the label of the first matching inclusive range, or the default."""
    labels = (
        F.when(F.col(column).between(*bounds), label)
        for label, bounds in buckets.items()
    )
    return rows.withColumn(output_col, F.coalesce(*labels, F.lit(default)))


def coerce_numeric(rows: DataFrame, column: str, default: float) -> DataFrame:
    """Parse strings as float and widen to double, using the default for null or non-numeric input.

    NaN and positive or negative infinity are treated as valid numbers.
    """
    number = parse_number(F.col(column), "float", FLOAT_PATTERN)
    return rows.withColumn(column, F.coalesce(number.cast("double"), F.lit(default)))


def enforce_types(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types. Invalid decimals and values that don't fit become null."""
    return rows.withColumns(
        {
            name: parse_number(F.col(name), data_type)
            for name, data_type in types.items()
        }
    )


def uppercase_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to uppercase without trimming them."""
    return rows.withColumns({name: F.upper(name) for name in columns})


def trim_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def normalize_category(rows: DataFrame, column: str) -> DataFrame:
    """Trim and lowercase the column so that variants of a category compare equal."""
    return rows.withColumn(column, F.lower(F.trim(column)))
