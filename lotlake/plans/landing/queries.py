"""Landing file jobs that read from a raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.feeds import ads
from lotlake.lake.tables import Lake
from lotlake.plans.landing import csv_drops, intake, json_drops, log_drops, routing
from lotlake.sources.raw import read_raw, split_by_landing

AGENCY_AD_COLUMNS = (*ads.COLUMNS, "placement", "creative_version")


def route_landing_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route each landing file and write the decisions to the `files_seen` table."""
    lake = lake or Lake.scratch(spark)
    lake.replace(routing.route_files(_files(spark, data_dir)), "files_seen")
    return lake.read("files_seen").select(
        "file_id", "format", "table_name", "size_bytes", "first_file_id", "decision"
    )


def ingest_agency_drops(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all landing files into cleaned tables and return per-file audit counts."""
    return intake.ingest_drops(lake or Lake.scratch(spark), _files(spark, data_dir))


def merge_csv_schemas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, runs: int = 2
) -> DataFrame:
    """Load all agency ad files into the `agency_ad_events` table, one period at a time.

    The schema evolves as new columns appear. Only the columns known to the ad team are returned.
    """
    lake = lake or Lake.scratch(spark)
    table = "agency_ad_events"
    periods = split_by_landing(
        _read_files_by_name(spark, data_dir, "ad_events.csv"), runs
    )
    for index, (name, files) in enumerate(periods.items()):
        write = lake.append if index else lake.replace
        write(csv_drops.merge_csv_files(files, AGENCY_AD_COLUMNS), table, batch=name)
    return lake.read(table).select("file_id", *AGENCY_AD_COLUMNS)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sender's CSV datasets from all their values."""
    return csv_drops.infer_csv_schemas(_read_csv_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deliveries in which a sender added, removed or reordered CSV columns."""
    return csv_drops.schema_drift_report(_read_csv_files(spark, data_dir))


def scan_json_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Read the posts from all JSON landing files, quarantining malformed files in the lake."""
    files = _read_files_by_name(spark, data_dir, "social_posts.json")
    return json_drops.scan_json_files(lake or Lake.scratch(spark), files)


def locate_malformed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and line number of every malformed log line in the landing files."""
    return log_drops.locate_malformed_log_lines(
        _read_files_by_name(spark, data_dir, "web_logs.txt")
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "landing_files")


def _read_files_by_name(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _files(spark, data_dir).filter(F.col("file_name") == name)


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).filter(F.col("file_name").endswith(".csv"))
