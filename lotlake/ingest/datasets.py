"""Dataset configuration: a file's extension selects its reader, and its stem its cleaning rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotlake.feeds import ads, posts, transactions, web_logs
from lotlake.sources.files import Scan, scan_csv, scan_json_multiline, scan_text
from lotlake.sources.sqlite import scan_database_table

# Supported file extensions (case-sensitive).
FORMATS = ("csv", "db", "txt", "json")


@dataclass(frozen=True)
class Dataset:
    """Ingestion settings for files with a given stem. The defaults load a file as is.

    `options` are passed to the reader in `sources.files`. `source_table` selects the table to read
    from database files that contain more than one.
    """

    schema: str | None = None
    clean: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    source_table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


KNOWN_DATASETS = {
    "ad_events": Dataset(ads.SCHEMA, ads.clean_ad_events),
    "car_transactions": Dataset(
        transactions.SCHEMA,
        transactions.clean_transactions,
        source_table="car_transactions",
    ),
    "web_logs": Dataset(web_logs.SCHEMA, web_logs.clean_web_logs),
    "social_posts": Dataset(posts.SCHEMA, posts.clean_social_posts),
}


def split_stem_and_format(path: str) -> tuple[str, str] | tuple[None, None]:
    """Split a file or folder name into (stem, extension), or (None, None) if unsupported."""
    stem, dot, extension = path.rstrip("/").rpartition("/")[2].rpartition(".")
    return (stem, extension) if dot and extension in FORMATS else (None, None)


def read_dataset(spark: SparkSession, path: str, dataset: Dataset) -> Scan:
    """Read and clean a file, or a folder of files whose name has a supported extension."""
    _, file_format = split_stem_and_format(path)
    match file_format:
        case "csv":
            scan = Scan(scan_csv(spark, path, dataset.schema, **dataset.options))
        case "db":
            scan = Scan(
                scan_database_table(spark, path, dataset.source_table, dataset.schema)
            )
        case "txt":
            scan = Scan(scan_text(spark, path, **dataset.options))
        case "json":
            scan = scan_json_multiline(spark, path, dataset.schema, **dataset.options)
        case _:
            raise ValueError(f"{path} has none of the extensions {FORMATS}")
    return scan._replace(rows=dataset.clean(scan.rows)) if dataset.clean else scan
