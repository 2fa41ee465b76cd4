"""Incremental file ingestion from feed folders, with exactly-once writes per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotlake.feeds import ads, posts, web_logs
from lotlake.lake.tables import Lake
from lotlake.sources.files import JSON_OPTIONS, TEXT_OPTIONS, scan_csv
from lotlake.sources.folders import exists, list_names, escape_glob_path

# By default, Spark skips files modified more than a week before the newest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_request_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream cleaned requests from a folder of log files, passing `options` to Spark's reader."""
    reader = spark.readStream.options(**(TEXT_OPTIONS | NO_FILE_AGE_LIMIT | options))
    return web_logs.clean_web_logs(reader.text(folder))


def read_post_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream cleaned posts from a folder of JSON files. Missing fields are read as null."""
    reader = spark.readStream.schema(posts.SCHEMA).options(
        **(JSON_OPTIONS | NO_FILE_AGE_LIMIT | options)
    )
    return posts.clean_social_posts(reader.json(folder))


def process_new_ad_events(
    lake: Lake,
    table: str,
    folder: str,
    store: Callable[[DataFrame, str], None],
    **options: str,
) -> None:
    """Pass complete, standardized ad events from new CSV files to `store`, without deduplicating.

    See `process_available_batches` for checkpointing and delivery guarantees.
    """

    def ingest_files(files: list[str], batch: str) -> None:
        raw_df = scan_csv(lake.spark, files, ads.SCHEMA, **options)
        store(ads.get_complete_ad_events(raw_df.select(*ads.COLUMNS)), batch)

    process_new_files(lake, table, folder, ingest_files, **options)


def process_new_files(
    lake: Lake,
    table: str,
    folder: str,
    store: Callable[[list[str], str], None],
    **options: str,
) -> None:
    """Pass each micro-batch's file paths to `store`, so they can be loaded with any reader.

    See `process_available_batches` for checkpointing and delivery guarantees.
    """

    def process_batch(files_df: DataFrame, batch: str) -> None:
        if not lake.has_batch(table, batch):
            store([escape_glob_path(path) for (path,) in files_df.collect()], batch)

    reader = lake.spark.readStream.options(
        recursiveFileLookup="true", **(NO_FILE_AGE_LIMIT | options)
    )
    process_available_batches(
        lake,
        table,
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select("path"),
        process_batch,
    )


def process_available_batches(
    lake: Lake,
    table: str,
    stream_df: DataFrame,
    store: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `store` with each available micro-batch and its batch name, then stop the query.

    Spark tracks processed files in a checkpoint in the table's folder and replays an unfinished
    batch under the same name. The lake commits each name only once, giving exactly-once writes.
    """
    checkpoint = f"{lake.folder(table)}/_checkpoint"
    _validate_checkpoint_consistency(lake, table, checkpoint)
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: store(batch_df, _batch_name(batch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _batch_name(batch_id: int) -> str:
    return f"stream-{batch_id}"


def _validate_checkpoint_consistency(lake: Lake, table: str, checkpoint: str) -> None:
    """Raise if the table or checkpoint has lost its history, which would silently skip files."""

    def has_entries(log_name: str) -> bool:
        folder = f"{checkpoint}/{log_name}"
        return exists(lake.spark, folder) and bool(list_names(lake.spark, folder))

    if not lake.has_batch(table, _batch_name(0)):
        if has_entries("commits"):
            raise RuntimeError(
                f"{checkpoint} lists files as loaded that the table {table!r} lacks"
            )
    elif not has_entries("offsets"):
        raise RuntimeError(
            f"the table {table!r} can't be continued: {checkpoint} is gone"
        )
