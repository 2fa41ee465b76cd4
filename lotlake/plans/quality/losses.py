"""Quarantine and reconciliation of raw rows dropped during ingestion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import ads, posts, transactions, web_logs
from lotlake.functions.numbers import total
from lotlake.functions.text import join_matching_names, join_sorted
from lotlake.lake.tables import Lake
from lotlake.operators.groups import dedupe_by_key, survivor_key, with_stable_row_id
from lotlake.operators.parsing import parse_timestamp
from lotlake.operators.schemas import union_with_label
from lotlake.session import materialize_for_join, run_concurrently

AD_TABLE = "ad_events"
AD_QUARANTINE = "ad_events_quarantine"


def load_with_quarantine(lake: Lake, raw: DataFrame) -> DataFrame:
    """Load valid, deduplicated ad events, quarantine the rest and return the quarantine table.

    Deduplication ignores raw values, as in a regular load. The quarantine holds every row whose
    id wasn't loaded, standardized, with its `raw` values and the `reason` it was discarded.
    """
    raw_with_id = with_stable_row_id(raw, "_row")
    events = ads.get_complete_ad_events(raw_with_id.select(*ads.COLUMNS, "_row"))
    deduped = materialize_for_join(dedupe_by_key(events, ads.KEY))
    missing_reasons = (
        F.when(F.col(name).isNull(), f"missing_{name}") for name in ads.REQUIRED_COLUMNS
    )
    quarantined = (
        raw_with_id.join(deduped, "_row", "anti")
        .drop("_row")
        .select(*ads.COLUMNS, F.struct("*").alias("raw"))
        .transform(ads.as_delivered)
        .withColumn("reason", F.coalesce(*missing_reasons, F.lit("duplicate")))
        .transform(ads.standardize_values)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.replace_unless_empty(
            ads.with_event_flags(deduped.drop("_row")), AD_TABLE
        ),
        lambda: lake.replace(quarantined, AD_QUARANTINE),
    )
    return lake.read(AD_QUARANTINE)


def duplicate_key_conflicts(raw: DataFrame) -> DataFrame:
    """Report ad keys with conflicting duplicates, their differing columns and lost event types.

    Both steps use map-side partial aggregation, so a key's raw rows are never shuffled to one task.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    survivor = F.min(survivor_key(ads.VALUES))
    lost_types = F.array_remove(F.collect_set("event_type"), survivor["event_type"])
    return (
        ads.get_complete_ad_events(raw)
        .groupBy(*ads.KEY, *ads.VALUES)
        .count()
        .groupBy(*ads.KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            join_matching_names(
                {name: has_conflict(name) for name in ads.VALUES}
            ).alias("differing_columns"),
            join_sorted(lost_types).alias("lost_event_types"),
        )
        .filter("versions > 1")
        .select(
            "ad_id",
            "timestamp",
            "row_count",
            "versions",
            "differing_columns",
            "lost_event_types",
        )
    )


def reconcile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected, duplicate and loaded rows for each of the four raw feeds."""
    counts_by_feed = {
        "ad_events": _count_ad_outcomes(tables["ad_events"]),
        "car_transactions": _count_transaction_outcomes(tables["car_transactions"]),
        "web_logs": _count_log_outcomes(tables["web_logs"]),
        "social_posts": _count_load_outcomes(
            posts.clean_social_posts(tables["social_posts"])
        ),
    }
    return union_with_label("dataset", counts_by_feed)


def _count_ad_outcomes(raw: DataFrame) -> DataFrame:
    events = ads.as_delivered(raw).withColumn(
        "rejected", _any_null(ads.REQUIRED_COLUMNS)
    )
    key_counts = ads.standardize_values(events).groupBy(*ads.KEY, "rejected").count()
    return _count_load_outcomes(key_counts, rows="count", rejected="rejected")


def _count_transaction_outcomes(raw: DataFrame) -> DataFrame:
    key_counts = (
        transactions.standardize_transactions(raw)
        .groupBy(transactions.KEY)
        .agg(
            F.count("*").alias("count"),
            F.min(survivor_key(transactions.VALUES)).alias("kept"),
        )
    )
    return _count_load_outcomes(key_counts, rows="count", time="kept.transaction_date")


def _count_log_outcomes(raw: DataFrame) -> DataFrame:
    parsed_logs = parse_timestamp(
        web_logs.parse_log_lines(raw), "timestamp", web_logs.TIME_FORMAT
    )
    return _count_load_outcomes(parsed_logs, rejected="ip IS NULL")


def _count_load_outcomes(
    groups: DataFrame, rows: str = "1", rejected: str = "false", time: str = "timestamp"
) -> DataFrame:
    """Count outcomes over groups of `rows` raw rows. Each non-`rejected` group loads as one row."""
    group_size = F.expr(rows)
    is_rejected = F.expr(rejected)
    return groups.agg(
        total(group_size).alias("raw_rows"),
        total(F.when(is_rejected, group_size)).alias("rejected_rows"),
        total(F.when(~is_rejected, group_size - 1)).alias("duplicate_rows"),
        F.count_if(~is_rejected).alias("loaded_rows"),
        F.count_if(~is_rejected & F.isnull(time)).alias("undated_rows"),
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*map(F.isnull, columns))
