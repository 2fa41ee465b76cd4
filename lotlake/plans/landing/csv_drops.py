"""Parse CSV drops using each file's own header. For duplicate column names, the first is used."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.documents import (
    split_csv_fields,
    parse_csv_header,
    split_csv_lines,
)
from lotlake.functions.numbers import DECIMAL, INTEGER, is_number
from lotlake.functions.text import join_sorted
from lotlake.lake.tables import LOAD_BATCH_COLUMN
from lotlake.operators.ordering import with_range_blocks, with_previous_row
from lotlake.operators.parsing import evaluate_once
from lotlake.session import materialize

DATASET = ["sender", "file_name"]
# Ordered from narrowest to widest: each type can hold all values of the preceding types.
TYPES = ("int", "bigint", "double", "string")


def merge_csv_files(
    files: DataFrame, known: Sequence[str] = (), reserved: Collection[str] = ()
) -> DataFrame:
    """Return one row per record: `file_id`, then the `known` columns and all others as strings.

    An underscore is appended to any header name that is empty, `file_id` or `reserved`, ignoring
    trailing underscores. This maps each name to the same column in every batch.
    """
    headers = files.select(
        F.explode(parse_csv_header(split_csv_lines("content")))
    ).distinct()
    names = [*known, *sorted({name for (name,) in headers.collect()}.difference(known))]
    reserved_names = {"", "file_id", LOAD_BATCH_COLUMN, *reserved}
    columns = [
        f"{name}_" if name.rstrip("_") in reserved_names else name for name in names
    ]
    positions = F.transform(
        F.lit(names).cast("array<string>"),
        lambda name: F.array_position("header", name) - 1,
    )
    fields = (
        _field_at(F.col("positions")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    return (
        _with_header(files)
        .withColumn("positions", evaluate_once(positions))
        .transform(_parse_csv_lines)
        .filter("line_index > 0")
        .select("file_id", *fields)
    )


def infer_csv_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per sender and dataset."""
    is_header = F.col("line_index") == 0
    cells = (
        _parse_csv_lines(_with_header(files))
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .filter(
            F.array_position("header", F.col("column_name")) == F.col("position") + 1
        )
        .withColumn("value", F.when(~is_header, _field_at(F.col("position"))))
    )
    widest_type_index = F.max(_narrowest_type_index(F.col("value")))
    return cells.groupBy(*DATASET, "column_name").agg(
        F.count_if(is_header).alias("files"),
        F.count("value").alias("filled_values"),
        F.coalesce(F.get(F.lit(list(TYPES)), widest_type_index), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Report files with added, removed or reordered columns relative to the dataset's previous file."""
    order_by = ["landed_on", "file_id"]
    headers = materialize(
        files.select(
            *DATASET,
            *order_by,
            parse_csv_header(split_csv_lines("content")).alias("header"),
        )
    ).dropna(subset="header")
    blocks = with_range_blocks(headers, [*DATASET, *order_by])
    current = F.col("header")
    previous = F.col("previous.header")
    return (
        with_previous_row(blocks, DATASET, order_by, ["file_id", "header"])
        .filter(current != previous)
        .select(
            "file_id",
            *DATASET,
            "landed_on",
            F.col("previous.file_id").alias("previous_file_id"),
            join_sorted(F.array_except(current, previous)).alias("added"),
            join_sorted(F.array_except(previous, current)).alias("removed"),
            (
                F.array_intersect(current, previous)
                != F.array_intersect(previous, current)
            ).alias("reordered"),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Replace each file's `content` column with its `lines` and parsed `header`."""
    return (
        files.withColumn("lines", evaluate_once(split_csv_lines("content")))
        .withColumn("header", evaluate_once(parse_csv_header("lines")))
        .drop("content")
    )


def _parse_csv_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per line with its parsed `fields`. The header has `line_index` 0."""
    return (
        files.select("*", F.posexplode("lines").alias("line_index", "line"))
        .withColumn("fields", split_csv_fields(F.col("line")))
        .drop("lines")
    )


def _field_at(position: Column) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    return F.nullif(F.get("fields", position.cast("int")), F.lit(""))


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that fits the value, or null for null input."""
    integer_value = F.when(is_number(value, INTEGER), value.try_cast("bigint"))
    return (
        F.when(integer_value.between(-(2**31), 2**31 - 1), TYPES.index("int"))
        .when(integer_value.isNotNull(), TYPES.index("bigint"))
        .when(is_number(value, f"{DECIMAL}|NaN"), TYPES.index("double"))
        .when(value.isNotNull(), TYPES.index("string"))
    )
