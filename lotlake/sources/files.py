"""CSV, JSON and text readers. A path may be a file, a folder, or a list of either."""

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lotlake.functions.quoting import identifier
from lotlake.operators.cleaning import MissingColumnsError, require_columns
from lotlake.operators.schemas import infer_lossless_types
from lotlake.session import create_small_dataframe
from lotlake.sources.folders import Paths
from lotlake.sources.json_arrays import convert_to_json_lines

# Fail on a header mismatch instead of reading values into the wrong columns.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false"}
# Fail on malformed JSON instead of returning a row of nulls.
JSON_OPTIONS = {"multiLine": "true", "mode": "FAILFAST"}
# Don't treat a lone carriage return as a line separator.
TEXT_OPTIONS = {"lineSep": "\n"}


class Scan(NamedTuple):
    """A DataFrame and an optional validator to call after an action, which raises on bad input."""

    rows: DataFrame
    verify: Callable[[], None] | None = None


def scan_csv(
    spark: SparkSession, path: Paths, schema: str | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header, using the options from `detect_csv_options`.

    Without a schema, an extra pass infers numeric types where the cast is lossless. With a schema,
    its columns are required and matched by name, and any other columns are kept as strings.
    """
    df = spark.read.options(**detect_csv_options(spark, path, options)).csv(path)
    if schema is None:
        return infer_lossless_types(df)
    schema_df = create_small_dataframe(spark, [], schema)
    if not df.columns:
        return schema_df
    return require_columns(df, schema_df.columns).withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in schema_df.schema
        }
    )


def detect_csv_options(
    spark: SparkSession, path: Paths, options: Mapping[str, str]
) -> dict[str, str]:
    """Return CSV reader options that keep files splittable unless a record spans multiple lines.

    Lines containing a quote are scanned for quoted fields with line breaks. Only if one is found
    is each file read by a single task. Set `multiLine` explicitly to skip this scan.
    """
    user_options = {name.lower(): value for name, value in options.items()}
    if "multiline" in user_options:
        return {**CSV_OPTIONS, **options}
    quote_char = user_options.get("quote") or '"'
    quote = re.escape(quote_char)
    escape = re.escape(user_options.get("escape") or "\\")
    separator = re.escape(
        user_options.get("sep") or user_options.get("delimiter") or ","
    )
    open_field = (
        f"{quote}(?:[^{quote}{escape}]++|{quote}{quote}|(?!{quote}){escape}.?)*+"
    )
    field = f"(?:{open_field}{quote}|(?!{quote}))(?:(?!{separator}).)*+"
    line = F.col("value")
    has_open_quote = line.contains(quote_char) & line.rlike(
        rf"(?s)^(?:{field}{separator})*+{open_field}\z"
    )
    is_multiline = spark.read.text(path).filter(has_open_quote).count() > 0
    return {**CSV_OPTIONS, **options, "multiLine": str(is_multiline).lower()}


def scan_json_multiline(
    spark: SparkSession,
    path: Paths,
    schema: str | None = None,
    other_members: str = "false",
    split_array: str = "false",
    **options: str,
) -> Scan:
    """Read JSON files that each contain an array of objects or a single object.

    With a schema, only its fields are read, in one pass, and `verify` reports those missing from
    all files. Without one, or with `other_members="true"`, an extra pass infers all fields.
    Each file is read by one task; `split_array="true"` splits a single large, consistently
    indented array across tasks. Pass `multiLine="false"` to read JSON Lines.
    """
    options = JSON_OPTIONS | options
    if split_array == "true":
        path, options = convert_to_json_lines(spark, path), options | {
            "multiLine": "false"
        }

    def read(read_schema: StructType | None = None) -> DataFrame:
        return spark.read.options(**options).json(path, read_schema)

    if schema is None:
        return Scan(read())
    declared = StructType.fromDDL(schema)
    if other_members == "true":
        return Scan(
            require_columns(
                read(_merge_inferred_fields(declared, read())), declared.names
            )
        )
    non_null_counts = Observation()

    def verify() -> None:
        """Raise on missing fields. Schema inference only runs if a column is entirely null."""
        null_columns = [
            name for name, count in non_null_counts.get.items() if not count
        ]
        source_columns = read().columns if null_columns else []
        if missing := [name for name in null_columns if name not in source_columns]:
            raise MissingColumnsError(
                f"required columns {missing} are absent from {source_columns}"
            )

    count_exprs = (F.count(identifier(name)).alias(name) for name in declared.names)
    return Scan(read(declared).observe(non_null_counts, *count_exprs), verify)


def scan_text(spark: SparkSession, path: Paths, **options: str) -> DataFrame:
    """Read one row per line into the `value` column, stripping the trailing LF or CRLF."""
    lines = spark.read.options(**(TEXT_OPTIONS | options)).text(path)
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.withColumn("value", stripped_line)


def _merge_inferred_fields(declared: StructType, inferred_df: DataFrame) -> StructType:
    """Merge declared and inferred fields, using the source files' casing as the reader requires."""
    if not inferred_df.columns:
        return declared
    extra_fields = require_columns(inferred_df, declared.names).schema[len(declared) :]
    source_names = {name.lower(): name for name in inferred_df.columns}
    fields = [
        StructField(source_names[field.name.lower()], field.dataType)
        for field in declared
    ]
    return StructType([*fields, *extra_fields])
