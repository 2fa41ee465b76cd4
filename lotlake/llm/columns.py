"""Column expressions and join helpers shared by document operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add each of its fields as a column."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup` and add the columns that `build_columns` derives from the joined value.

    `lookup` has two columns, a unique key and a value. Unmatched rows get a null value. The join
    key is computed before the join, so its source text is shuffled only if it is used downstream.
    """
    key_name = temp_column_name()
    value_name = temp_column_name()
    joined = df.withColumn(key_name, key).join(
        lookup.toDF(key_name, value_name), key_name, "left"
    )
    return joined.withColumns(build_columns(F.col(value_name))).drop(
        key_name, value_name
    )


def transform_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may filter rows and rewrite `text`, returning only the input columns.

    Columns other than `doc_id` and `text` are temporarily renamed so they can't be overwritten.
    """
    names = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given distinct, zero-based indices. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
