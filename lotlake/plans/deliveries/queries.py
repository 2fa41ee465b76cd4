"""Table jobs that read from a raw zone. Jobs write to a scratch lake if no `lake` is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.lake import exports
from lotlake.lake.tables import Lake
from lotlake.operators.validation import compare_tables
from lotlake.plans import inputs
from lotlake.plans.deliveries import log_table, transaction_table, versions
from lotlake.session import new_shared_folder
from lotlake.sources.raw import read_raw


def upsert_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, runs: int = 3
) -> DataFrame:
    """Upsert newly landed transactions one period at a time and return the updated table."""
    lake = lake or Lake.scratch(spark)
    transaction_table.merge_landed(
        lake, read_raw(spark, data_dir, "car_transactions"), runs
    )
    return transaction_table.stored_transactions(lake)


def refresh_sales_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, runs: int = 3
) -> DataFrame:
    """Upsert transactions and return the incrementally updated monthly sales summary."""
    lake = lake or Lake.scratch(spark)
    raw = read_raw(spark, data_dir, "car_transactions")
    transaction_table.merge_landed(lake, raw, runs, with_summary=True)
    return transaction_table.stored_summary(lake)


def transaction_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return every version of each transaction with its validity period (SCD Type 2)."""
    lake = lake or Lake.scratch(spark)
    history = versions.transaction_history(
        read_raw(spark, data_dir, "car_transactions")
    )
    lake.replace(history, "transaction_history")
    return lake.read("transaction_history")


def transactions_as_of(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    day: date = date(2024, 6, 30),
) -> DataFrame:
    """Return a snapshot of the transactions as of `day`, for reproducing historical reports."""
    return versions.snapshot_as_of(transaction_history(spark, data_dir, lake), day)


def diff_transaction_versions(
    spark: SparkSession, data_dir: str, old_state_on: date = date(2024, 6, 30)
) -> DataFrame:
    """Return transactions inserted or updated after `old_state_on`, with the changed columns."""
    raw = read_raw(spark, data_dir, "car_transactions")
    return versions.diff_transaction_versions(raw, old_state_on)


def write_partitioned_logs(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the requests partitioned by date; returns what each date holds."""
    lake = lake or Lake.scratch(spark)
    log_table.replace_logs(lake, read_raw(spark, data_dir, "web_logs"))
    return log_table.daily_summary(lake)


def backfill_late_logs(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: date = date(2024, 12, 1),
) -> DataFrame:
    """Backfill missing log lines and count the rows added per date by deliveries from `since` on."""
    lake = lake or Lake.scratch(spark)
    deliveries = log_table.backfill_logs(
        lake, read_raw(spark, data_dir, "web_logs"), since
    )
    return log_table.delivery_summary(lake, deliveries)


def verify_log_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile each date partition of the log table with the raw lines to find dates to reload.

    If the table doesn't exist, it is first created by `backfill_late_logs`.
    """
    lake = lake or Lake.scratch(spark)
    if not lake.exists(log_table.TABLE):
        backfill_late_logs(spark, data_dir, lake)
    stored = lake.read(log_table.TABLE)
    return compare_tables(inputs.requests(spark, data_dir), stored, log_table.PARTITION)


def query_lake_table(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    statement: str = "SELECT car_name, country FROM ad_events",
) -> DataFrame:
    """Write the ad events to the `ad_events` table, then run a SQL statement against the lake."""
    lake = lake or Lake.scratch(spark)
    lake.replace(inputs.ad_events(spark, data_dir), "ad_events")
    return lake.sql(statement)


def scan_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the transactions to `car_transactions`, then read the full table back by name."""
    lake = lake or Lake.scratch(spark)
    lake.replace(inputs.transactions(spark, data_dir), "car_transactions")
    return lake.read("car_transactions")


def export_json_records(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Store the transactions, export them as JSON and return each `record` with its parsed fields."""
    lake = lake or Lake.scratch(spark)
    schema = scan_table(spark, data_dir, lake).schema
    folder = folder or new_shared_folder(spark, "exports")
    records = spark.read.text(
        exports.export_json_records(lake, "car_transactions", folder)
    )
    return records.select(
        F.inline(F.array(F.from_json("value", schema))), F.col("value").alias("record")
    )


def export_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the cleaned ad events as CSV and return the rows read back from the export."""
    events = inputs.ad_events(spark, data_dir)
    files = exports.export_csv(events, folder or new_shared_folder(spark, "exports"))
    return exports.read_csv_export(spark, files, events.schema)
