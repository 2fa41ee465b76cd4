"""Decide whether to load or skip each landing file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.ingest.datasets import FORMATS
from lotlake.operators.groups import with_group_totals
from lotlake.session import materialize


def route_files(files: DataFrame) -> DataFrame:
    """Return each file's target table and routing decision: load it, or the reason to skip it.

    A file is a duplicate if its sender has already delivered the same content under the same name.
    Contents are read once and compared by their SHA-256 `digest`, so they are never shuffled.
    """
    name = F.col("file_name")
    extension = F.substring_index(name, ".", -1)
    file_format = F.when(name.contains(".") & extension.isin(*FORMATS), extension)
    fingerprints = materialize(
        files.withColumns(
            {
                "format": file_format,
                "table_name": F.left(name, F.length(name) - F.length(file_format) - 1),
                "size_bytes": F.octet_length("content").cast("bigint"),
                "digest": F.sha2("content", 256),
            }
        ).drop("content")
    )
    decision = (
        F.when(F.col("format").isNull(), "unsupported")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("first.file_id") != F.col("file_id"), "repeat")
        .otherwise("load")
    )
    return (
        with_group_totals(
            fingerprints,
            ["sender", "file_name", "digest"],
            spread_by=["file_id"],
            first=(F.min, F.struct("landed_on", "file_id")),
        )
        .withColumns({"first_file_id": F.col("first.file_id"), "decision": decision})
        .drop("first")
    )
