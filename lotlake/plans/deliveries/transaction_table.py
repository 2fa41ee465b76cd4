"""Upsert deliveries into the transactions table and keep the sales summary in sync.

The table is partitioned by each transaction's first landing date. A delivery writes its own
partition and rewrites other partitions only if it changes a row in them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds.transactions import KEY
from lotlake.functions.numbers import total
from lotlake.functions.times import truncate_to_month
from lotlake.lake import partitions
from lotlake.lake.tables import Lake
from lotlake.lake.totals import RunningTotals
from lotlake.plans.deliveries.versions import (
    FIRST_LANDED,
    current_transactions,
    get_latest_versions,
)
from lotlake.session import materialize, materialize_for_join
from lotlake.sources.raw import LANDED_ON, Landings, parse_batch_periods

TABLE = "current_transactions"
QUARANTINE = "transactions_without_id"
# Staging table for the delivery being merged, so the next run can resume an interrupted merge.
ARRIVALS = "arriving_transactions"
PARTITION = "first_landed_day"

# Store revenue as a decimal so that retracting an amount leaves no rounding error.
EXACT_MONEY = "decimal(38, 16)"
SUMMARY = RunningTotals(
    "sales_summary",
    keys=["month", "car_name", "transaction_status"],
    merges={"transactions": F.sum, "revenue": F.sum},
    finish=lambda totals: totals.filter("transactions > 0"),
    partition_by="month",
)


def merge_delivery(
    lake: Lake, raw: DataFrame, delivery: str, with_summary: bool = False
) -> None:
    """Upsert a delivery's transactions, keeping the stored version where it is newer.

    Rows without an id go to `QUARANTINE`. Deliveries may arrive out of order or be replayed.
    `with_summary` creates `SUMMARY` if it is missing; once it exists, every merge updates it.
    """
    _upsert_arrivals(lake, with_summary)
    if not lake.has_batch(TABLE, delivery):
        lake.append(raw.filter(F.col(KEY).isNull()), QUARANTINE, delivery)
        lake.replace(
            _with_partition(current_transactions(raw)), ARRIVALS, batch=delivery
        )
        _upsert_arrivals(lake, with_summary)


def merge_landed(
    lake: Lake, raw: DataFrame, runs: int = 1, with_summary: bool = False
) -> None:
    """Merge the landing dates in `raw` that are new or have grown, in up to `runs` deliveries.

    Merging is idempotent, so only rows that are already quarantined need to be excluded.
    """
    _upsert_arrivals(lake, with_summary)
    landings = Landings(raw)
    merged_periods = list(
        filter(landings.is_unchanged, parse_batch_periods(lake.batches(TABLE)))
    )
    pending_days = landings.days_outside(merged_periods)
    for period in (
        landings.split(pending_days, runs) if pending_days or not merged_periods else []
    ):
        df = landings.rows(period)
        if lake.exists(QUARANTINE):
            quarantined = lake.read(QUARANTINE).filter(
                F.col(LANDED_ON) >= period.first.isoformat()
            )
            without_id = df.filter(F.col(KEY).isNull()).exceptAll(
                quarantined.to(df.schema)
            )
            df = df.filter(F.col(KEY).isNotNull()).union(without_id)
        merge_delivery(lake, df, period.name, with_summary)


def stored_transactions(lake: Lake) -> DataFrame:
    """Read the current version of every transaction."""
    return lake.read(TABLE).drop(PARTITION)


def stored_summary(lake: Lake) -> DataFrame:
    """Read the transaction count and revenue per month, make and status."""
    return lake.read(SUMMARY.table).select(
        *SUMMARY.keys, "transactions", F.col("revenue").cast("double")
    )


def _upsert_arrivals(lake: Lake, with_summary: bool) -> None:
    """Upsert the delivery staged in `ARRIVALS`, unless it has already been applied."""
    for delivery in lake.batches(ARRIVALS):
        if lake.has_batch(TABLE, delivery):
            continue
        df = lake.read(ARRIVALS)
        affected_partitions = set()
        if lake.exists(TABLE):
            before, after = _find_changed_versions(lake, df)
            affected_partitions = partitions.get_affected_partitions(
                before.unionByName(after), PARTITION
            )
            existing = lake.read(TABLE).filter(
                partitions.partition_filter(PARTITION, affected_partitions)
            )
            df = after.unionByName(existing.join(after, KEY, "anti"))
            # Update the summary first, so a retry can recompute the changes from the unmodified table.
            if lake.exists(SUMMARY.table):
                SUMMARY.add(
                    lake, materialize(_compute_summary_deltas(before, after)), delivery
                )
        lake.rewrite(df, TABLE, delivery, PARTITION, affected_partitions)
    if with_summary and lake.exists(TABLE) and not lake.exists(SUMMARY.table):
        stored = lake.read(TABLE)
        SUMMARY.add(lake, _compute_summary_deltas(stored.limit(0), stored), "start")


def _find_changed_versions(
    lake: Lake, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows that `incoming` changes, and the new or updated rows to write."""
    stored = _read_stored_versions(lake, incoming)
    latest = _with_partition(get_latest_versions(stored.unionByName(incoming)))
    after = materialize_for_join(latest.subtract(stored))
    return stored.join(after, KEY, "semi"), after


def _read_stored_versions(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Read the stored rows whose ids appear in `incoming`.

    Ids mostly increase over time, so the range predicate lets the scan skip nearly all older files.
    """
    in_range = F.col(KEY).between(*incoming.agg(F.min(KEY), F.max(KEY)).first())
    return materialize_for_join(
        lake.read(TABLE).filter(in_range).join(incoming, KEY, "semi")
    )


def _with_partition(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(PARTITION, F.col(FIRST_LANDED))


def _compute_summary_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each affected group's count and revenue deltas when `after` replaces `before`."""
    sign = F.col("sign")
    return (
        after.withColumn("sign", F.lit(1))
        .unionByName(before.withColumn("sign", F.lit(-1)))
        .withColumn("month", truncate_to_month("transaction_date"))
        .groupBy(*SUMMARY.keys)
        .agg(
            F.sum(sign).alias("transactions"),
            total((sign * F.col("amount").cast("double")).cast(EXACT_MONEY)).alias(
                "revenue"
            ),
        )
        .filter("transactions != 0 OR revenue != 0")
    )
