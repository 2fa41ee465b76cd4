"""File exports for external applications.

An export folder exposes only the current export. New files are staged in a hidden folder, so a
failed export replaces nothing. The previous files are then moved to the hidden `_replaced` folder
for a retention job, and the new files are moved into place. `_SUCCESS` is absent only during this
swap.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from lotlake.lake.tables import Lake
from lotlake.sources import folders
from lotlake.sources.files import detect_csv_options

# Preserve leading and trailing whitespace, which Spark's CSV writer trims by default.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Include null fields in every record and write timestamps with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_SUCCESS_MARKER = "_SUCCESS"


def export_csv(df: DataFrame, folder: str) -> str:
    """Export `df` as CSV files with headers, replacing any previous export. Returns `folder`."""
    return _write_export(
        df.sparkSession, df.write.format("csv").options(**CSV_OPTIONS), folder
    )


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`. Multiline parsing is only needed for string columns."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    options = detect_csv_options(
        spark, folder, {} if has_string_columns else {"multiLine": "false"}
    )
    return spark.read.options(**options).csv(folder, schema)


def export_json_records(lake: Lake, table: str, folder: str) -> str:
    """Export a full table as JSON Lines, replacing any previous export. Returns `folder`."""
    writer = lake.read(table).write.format("json").options(**JSON_OPTIONS)
    return _write_export(lake.spark, writer, folder)


def _write_export(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    existing_files = (
        folders.list_names(spark, folder) if folders.exists(spark, folder) else []
    )
    if unexpected_files := [
        name for name in existing_files if not name.startswith("part-")
    ]:
        raise FileExistsError(
            f"{folder} holds more than an export, such as {unexpected_files[0]!r}"
        )
    run_id = uuid.uuid4().hex
    staging_folder = f"{folder}/_drafts/{run_id}"
    writer.save(staging_folder)

    if folders.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        existing_files.insert(0, _SUCCESS_MARKER)
    for name in existing_files:
        folders.move(spark, f"{folder}/{name}", f"{folder}/_replaced/{run_id}/{name}")
    for name in folders.list_names(spark, staging_folder):
        folders.move(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    folders.create_file_atomically(spark, f"{folder}/{_SUCCESS_MARKER}", b"")
    return folder
