"""Parse JSON drops, handling schema drift and malformed files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlake.feeds import posts
from lotlake.functions.documents import parse_json_objects
from lotlake.lake.tables import Lake
from lotlake.operators.cleaning import flatten_struct
from lotlake.operators.parsing import evaluate_once
from lotlake.session import materialize

POST_SCHEMA = f"struct<{posts.json_schema('bigint')}, channel string>"
BROKEN_FILES = "broken_json_files"
# Inferred types that are preserved. Other fields are stored as strings, JSON-encoded if needed.
_PRIMITIVE_TYPES = ("BIGINT", "BOOLEAN", "DECIMAL", "DOUBLE")


def scan_json_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Return one uncleaned row per post, with its `file_id`. Each file is parsed once.

    A malformed file yields no rows; the whole file is quarantined in the `BROKEN_FILES` table.
    """
    content = F.col("content")
    with_posts = files.withColumn(
        "posts", evaluate_once(parse_json_objects(content, POST_SCHEMA))
    )
    parsed = materialize(
        with_posts.withColumn("content", F.when(F.isnull("posts"), content))
    )
    lake.replace(parsed.filter(F.isnull("posts")).drop("posts"), BROKEN_FILES)
    nested = parsed.select("file_id", F.inline("posts"))
    return flatten_struct(nested, posts.METRICS_COLUMN, posts.COUNTERS)


def parse_objects(files: DataFrame) -> DataFrame:
    """Return each `file_id` with its `objects` as maps of all their fields, or null if malformed."""
    objects = parse_json_objects(F.col("content"), "map<string, variant>")
    return files.select("file_id", objects.alias("objects"))


def flatten_json_objects(
    parsed: DataFrame, known_schema: str | None = None, reserved: Collection[str] = ()
) -> DataFrame:
    """Flatten `parse_objects` output to one row per object, with `file_id` and a column per JSON key.

    Fields in `known_schema` come first and use its types. Underscores are appended to any name that
    is `reserved` or differs from an earlier name only in case.
    """
    objects = parsed.select("file_id", F.explode("objects").alias("object"))
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(known_schema)}
        if known_schema
        else {}
    )
    values_by_key = objects.select(F.explode("object")).groupBy("key")
    for key, data_type in sorted(
        values_by_key.agg(F.schema_of_variant_agg("value")).collect()
    ):
        types.setdefault(
            key, data_type if data_type.startswith(_PRIMITIVE_TYPES) else "string"
        )

    columns = []
    used_names = {"", "file_id", *reserved}
    for key, data_type in types.items():
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(F.col("object")[key].try_cast(data_type).alias(name))
    return objects.select("file_id", *columns)
