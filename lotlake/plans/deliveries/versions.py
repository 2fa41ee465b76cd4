"""Transaction versioning, where later deliveries supersede earlier ones.

`raw` refers to raw rows with their `landed_on` column. Rows without an id can't be matched and are
ignored. Rows with the same id and landing date are deduplicated by the same rule as in a full load.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.feeds.transactions import COLUMNS, KEY, VALUES, standardize_transactions
from lotlake.functions.text import join_matching_names
from lotlake.operators.groups import dedupe_by_key, survivor_key
from lotlake.sources.raw import LANDED_ON

FIRST_LANDED = "first_landed_on"
LAST_LANDED = "last_landed_on"


def current_transactions(raw: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, with its first and last landing dates."""
    return get_latest_versions(_versions(raw))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate rows with the `current_transactions` schema to the latest version per id.

    Row order and duplicates don't affect the result, so deliveries are safe to reorder or replay.
    """
    return (
        versions.groupBy(KEY)
        .agg(
            F.min(_latest_first_sort_key())["values"].alias("newest"),
            F.min(FIRST_LANDED).alias(FIRST_LANDED),
            F.max(LAST_LANDED).alias(LAST_LANDED),
        )
        .select(KEY, *(f"newest.{name}" for name in VALUES), FIRST_LANDED, LAST_LANDED)
    )


def transaction_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each transaction by landing date. `valid_to` is exclusive.

    Rows are first deduplicated by id and date, so even a hot key has only a short history to sort.
    """
    daily_versions = dedupe_by_key(
        _versions(raw).select(*COLUMNS, F.col(LAST_LANDED).alias("valid_from")),
        [KEY, "valid_from"],
    )
    window = Window.partitionBy(KEY).orderBy("valid_from")
    values = F.struct(*VALUES)
    return (
        daily_versions.withColumn(
            "is_resend", values.eqNullSafe(F.lag(values).over(window))
        )
        .filter(~F.col("is_resend"))
        .select(
            *COLUMNS,
            F.row_number().over(window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def snapshot_as_of(history: DataFrame, day: datetime.date) -> DataFrame:
    """Return a point-in-time snapshot of `transaction_history` as of the end of `day`."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > day)
    return history.filter((F.col("valid_from") <= day) & still_valid).select(*COLUMNS)


def diff_transaction_versions(raw: DataFrame, old_state_on: datetime.date) -> DataFrame:
    """Return inserts and updates after `old_state_on`, computing both states in a single shuffle."""
    in_old_state = F.col(LAST_LANDED) <= old_state_on
    states = (
        _versions(raw)
        .groupBy(KEY)
        .agg(
            F.min(F.when(in_old_state, _latest_first_sort_key()))["values"].alias(
                "old"
            ),
            F.min(F.when(~in_old_state, _latest_first_sort_key()))["values"].alias(
                "new"
            ),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = join_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in VALUES}
    )
    return states.filter(new.isNotNull() & ~new.eqNullSafe(old)).select(
        KEY,
        F.when(old.isNull(), "insert").otherwise("update").alias("change"),
        F.when(old.isNotNull(), changed_columns).alias("changed_columns"),
        old["amount"].alias("old_amount"),
        new["amount"].alias("new_amount"),
        old["transaction_status"].alias("old_status"),
        new["transaction_status"].alias("new_status"),
    )


def _versions(raw: DataFrame) -> DataFrame:
    landed_on = F.col(LANDED_ON)
    return standardize_transactions(raw.filter(F.col(KEY).isNotNull())).select(
        *COLUMNS, landed_on.alias(FIRST_LANDED), landed_on.alias(LAST_LANDED)
    )


def _latest_first_sort_key() -> Column:
    return F.struct(-F.unix_date(LAST_LANDED), survivor_key(VALUES).alias("values"))
