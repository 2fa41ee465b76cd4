"""End-to-end ingestion of landing files into lake tables, with audit counts covering every record."""

import hashlib
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import ads, posts, web_logs
from lotlake.functions.numbers import total
from lotlake.functions.text import lines
from lotlake.lake.tables import Lake
from lotlake.operators.schemas import merge_schemas
from lotlake.plans.landing.csv_drops import merge_csv_files
from lotlake.plans.landing.json_drops import flatten_json_objects, parse_objects
from lotlake.plans.landing.routing import route_files
from lotlake.session import (
    materialize,
    materialize_for_join,
    new_work_folder,
    run_concurrently,
)

ADS = "ad_events.csv"
LOGS = "web_logs.txt"
POSTS = "social_posts.json"
_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    ADS: ads.clean_ad_events,
    LOGS: web_logs.clean_web_logs,
    POSTS: posts.clean_social_posts,
}
_COUNTS = ("broken", "records", "complete", "stored")


def ingest_drops(lake: Lake, files: DataFrame) -> DataFrame:
    """Overwrite one table per file name with the rows of its files and return per-file audit counts.

    Files are selected by `route_files`. Ads, logs and posts are cleaned like their feeds; other
    files are stored as is. Every row keeps its `file_id` and all its columns. A file's `records`
    are split into `rejected`, `duplicates` and `stored`. Malformed files yield no records, nor do
    database files, which can't be represented as text. A table with no rows to load is unchanged.
    """
    spark = lake.spark
    routed = materialize_for_join(
        route_files(files).select("file_id", "format", "decision")
    )
    to_load = files.join(
        routed.filter("decision = 'load' AND format != 'db'"), "file_id", "semi"
    )

    # Partition the files by name in one pass, so each table's load reads only its own partition.
    staging_dir = new_work_folder(spark, "drops")
    staged = to_load.select(
        "file_id", "file_name", "content", F.md5("file_name").alias("part")
    )
    staged.write.parquet(staging_dir, partitionBy="part")
    staged = spark.read.schema(staged.schema).parquet(staging_dir)
    load_jobs = (
        partial(_load_files, lake, name, staged.filter(F.col("part") == partition))
        for name, partition in staged.select("file_name", "part").distinct().collect()
    )
    placeholder_counts = routed.withColumns(
        dict.fromkeys(_COUNTS, F.lit(None).cast("long"))
    )
    counts = merge_schemas(placeholder_counts, *run_concurrently(spark, *load_jobs))

    is_unreadable = (F.max("format") == "db") | (total("broken") > 0)
    load_status = F.when(is_unreadable, "broken").otherwise("loaded")
    complete_count = F.coalesce(F.sum("complete"), total("stored"))
    return counts.groupBy("file_id").agg(
        F.when(F.max("decision") == "load", load_status)
        .otherwise(F.max("decision"))
        .alias("outcome"),
        total("records").alias("records"),
        (total("records") - complete_count).alias("rejected"),
        (complete_count - total("stored")).alias("duplicates"),
        total("stored").alias("stored"),
    )


def table_name_for_file(file_name: str) -> str:
    """Derive a table name. A hash suffix distinguishes names differing only in case or punctuation."""
    table = "dropped_" + re.sub(r"\W", "_", file_name[:80], flags=re.ASCII).lower()
    if re.fullmatch(r"[a-z0-9_]{0,70}\.[a-z]+", file_name):
        return table
    return f"{table}_{hashlib.sha256(file_name.encode()).hexdigest()[:12]}"


def _load_files(lake: Lake, name: str, files: DataFrame) -> DataFrame:
    """Load files that share a name and return rows with a `file_id` and one `_COUNTS` metric each."""
    dfs_by_metric = {}
    match name.rpartition(".")[2]:
        case "csv":
            known, reserved = (
                (ads.COLUMNS, ads.EVENT_FLAGS) if name == ADS else ((), ())
            )
            records = merge_csv_files(files, known, reserved)
        case "txt":
            records = files.select(
                "file_id", F.explode(lines("content")).alias("value")
            )
        case _:
            parsed = materialize(parse_objects(files))
            dfs_by_metric["broken"] = parsed.filter(F.isnull("objects"))
            known, reserved = (
                (posts.SCHEMA, posts.COUNTERS) if name == POSTS else (None, ())
            )
            records = flatten_json_objects(parsed, known, reserved)
    dfs_by_metric["records"] = records = materialize(records)
    if name == ADS:
        dfs_by_metric["complete"] = ads.get_complete_ad_events(records)
    cleaned = _CLEANERS[name](records) if name in _CLEANERS else records
    if lake.replace_unless_empty(cleaned, table_name_for_file(name)):
        dfs_by_metric["stored"] = lake.read(table_name_for_file(name))
    return merge_schemas(
        *(
            df.groupBy("file_id").agg(F.count("*").alias(metric))
            for metric, df in dfs_by_metric.items()
        )
    )
