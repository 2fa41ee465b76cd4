"""Exact upper medians: the value at zero-based index n // 2 of n sorted values.

Spark's exact percentiles collect all distinct values of a group in one task. These operators
compute value counts first and sort them across the cluster, so they scale to any group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.operators.ordering import with_preceding_weight


def median_of_counts(
    counts: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's median row and `group_rows`, given distinct values and their `count`."""
    median_index = F.expr("group_rows div 2")
    rows_before = F.col("rows_before")
    count = F.col("count")
    return (
        with_preceding_weight(
            counts, group_by, order_by, count, group_rows=(F.sum, count)
        )
        .filter((rows_before <= median_index) & (median_index < rows_before + count))
        .drop("rows_before", "count")
    )


def upper_median_by(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the median of `column` and the value count (`group_rows`) per group with values."""
    counts = df.dropna(subset=column).groupBy(*group_by, column).count()
    return median_of_counts(counts, group_by, [column])


def upper_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's median, preserving types and using a single scan.

    Null and NaN are ignored; a column with no other values yields null.
    """
    counts = (
        df.select(*(_nan_to_null(df, name).alias(name) for name in columns))
        .groupingSets([[name] for name in columns], *columns)
        .agg(F.grouping_id().alias("_column"), F.count("*").alias("count"))
        .dropna(how="all", subset=list(columns))
    )
    medians = median_of_counts(counts, ["_column"], columns)
    return medians.agg(*(F.max(name).alias(name) for name in columns))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN in each column with its median."""
    medians = upper_median(df, columns).first()
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(
                _nan_to_null(df, name), F.lit(medians[name]).cast(types[name])
            )
            for name in columns
        }
    )


def _nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    if dict(df.dtypes)[name] in ("float", "double"):
        return F.when(~F.isnan(name), F.col(name))
    return F.col(name)
