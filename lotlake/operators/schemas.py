"""Infer types for string columns and union DataFrames with different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier

# Matches fractional numbers and standard scientific notation, without padding or leading zeros.
_DECIMAL_PATTERN = r"^-?(?:(?:0|[1-9]\d*)\.\d+|\d(?:\.\d+[eE][+-]?|e[+-])\d\d?)\z"
# Limit of a double's exact integer range, and its maximum number of printed significant digits.
_EXACT_WHOLE, _DOUBLE_DIGITS = 2**53, 17


def infer_lossless_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of int, bigint and double that preserves all values.

    Codes like `00123`, timestamps, numbers with too many digits and empty columns remain strings.
    """
    if not df.columns:
        return df
    columns = [F.col(identifier(name)) for name in df.columns]
    cast_flags = df.agg(*map(_lossless_cast_flags, columns)).first()
    types = [
        next(filter(flags.get, flags), "string")
        for flags in map(Row.asDict, cast_flags)
    ]
    return df.select(*map(Column.cast, columns, types)).toDF(*df.columns)


def merge_schemas(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union like `merge_schemas`, prepending `label_col` with the name of each row's source."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in sources.items()
    )
    return merge_schemas(*labeled_dfs)


def _lossless_cast_flags(text: Column) -> Column:
    """Return an aggregate that flags, per numeric type, whether all values cast losslessly."""
    integer = text.try_cast("decimal(19, 0)").try_cast("bigint")
    is_integer = integer.cast("string").eqNullSafe(text)
    digits = F.trim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    is_decimal = text.rlike(_DECIMAL_PATTERN) & (F.length(digits) <= _DOUBLE_DIGITS)
    is_double = text.isin("NaN", "Infinity", "-Infinity") | is_decimal
    checks = {
        "int": is_integer & integer.between(-(2**31), 2**31 - 1),
        "bigint": is_integer,
        "double": (is_integer & integer.between(-_EXACT_WHOLE, _EXACT_WHOLE))
        | is_double,
    }
    not_null = text.isNotNull()
    return F.struct(
        *(F.bool_and(F.when(not_null, checks[dtype])).alias(dtype) for dtype in checks)
    )
