"""Data skew tests: rows that share a hot key must still be distributed across many tasks."""

import pytest
from pyspark.sql import functions as F

from lotlake.operators import groups, ordering
from lotlake.operators.components import connected_components
from lotlake.operators.sessions import aggregate_slot_spans
from lotlake.plans.marketing.attribution import conversion_last_click
from lotlake.plans.social.sentiment import with_scores
from lotlake.plans.traffic.navigation import page_views
from lotlake.session import clone_session
from tests.files import shuffles

OPERATORS = {
    "duplicate flag": lambda df: groups.with_duplicate_flag(
        df, ["ip"], [F.col("endpoint")]
    ),
    "ranges of one first key": lambda df: groups.dedupe_in_ranges(df, ["ip", "id"]),
    "group totals": lambda df: groups.with_group_totals(
        df, ["ip"], ["id"], all=(F.sum, "id")
    ),
    "lookup": lambda df: groups.join_salted_lookup(
        df, df.groupBy("ip").count(), ["ip"], ["id"]
    ),
    "large lookup": lambda df: groups.join_large_lookup(
        df, df.groupBy("ip").count(), "ip", "id"
    ),
    "rank in one tie": lambda df: ordering.with_rank(df, "ip", ["id"], "rank"),
    "rows before": lambda df: ordering.with_preceding_weight(
        df, ["ip"], ["id"], F.lit(1)
    ),
    "next page": page_views,
    "last click": lambda df: conversion_last_click(df, lookback_seconds=3600),
    "large lexicon": lambda df: with_scores(
        df, df.sparkSession.sql("SELECT 'hot' AS word, 1 AS weight"), max_inline_words=0
    ),
}


@pytest.fixture
def one_key(spark, like_a_cluster):
    """Return synthetic events for a single IP address and ad, every 10 seconds for two days."""
    string_columns = (
        "ip",
        "endpoint",
        "ad_id",
        "campaignid",
        "device_type",
        "country",
        "post_content",
    )
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "16"})
    return session.range(0, 17_280, 1, 16).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2024-03-07 00:00:00' + id * INTERVAL 10 SECONDS AS timestamp",
        "int(id % 2) AS click",
        "int(1 - id % 2) AS conversion",
        *(f"IF(id < 0, 'other', 'hot') AS {column}" for column in string_columns),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_partitions(one_key, name):
    arrow_table = (
        OPERATORS[name](one_key).withColumn("task", F.spark_partition_id()).toArrow()
    )
    partition_sizes = arrow_table["task"].value_counts().field("counts").to_pylist()
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_events_are_preaggregated_to_one_span_per_slot(one_key):
    assert aggregate_slot_spans(one_key, "ip", 1800).count() == 2 * 48


@pytest.mark.parametrize("hot", [0, None])
def test_hot_key_is_deduplicated_before_range_partitioning(spark, one_key, hot):
    skewed_df = one_key.select(
        F.when(F.col("id") % 100 == 1, F.col("id")).otherwise(hot), "id"
    )
    with shuffles(spark) as shuffle_sizes:
        deduped_rows = groups.dedupe_in_ranges(
            skewed_df.toDF("key", "id"), ["key"]
        ).collect()
    assert deduped_rows == [
        (hot, 0),
        *((row_id, row_id) for row_id in range(1, 17_280, 100)),
    ]
    assert sum(shuffle_sizes) < 2 * len(deduped_rows)


def test_large_component_is_distributed_across_partitions(one_key):
    star_edges_df = one_key.selectExpr("-1L AS source", "id AS target")
    components_df = connected_components(star_edges_df)
    rows_per_file = [
        row_count
        for _, row_count in components_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert components_df.select("component").distinct().count() == 1
    assert (
        sum(rows_per_file) == one_key.count() + 1
        and max(rows_per_file) < sum(rows_per_file) / 3
    )
