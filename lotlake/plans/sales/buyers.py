"""Buyer reports. Transactions have no customer id, so buyers are keyed by name and zip code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds.transactions import DEFAULTS
from lotlake.functions.numbers import total
from lotlake.operators.components import connected_components
from lotlake.operators.groups import with_group_totals
from lotlake.operators.ordering import with_rank
from lotlake.operators.spelling import find_single_edit_edges
from lotlake.plans.sales.revenue import filter_dated_transactions
from lotlake.session import materialize

BUYER_KEY = ["first_name", "last_name", "zip_code"]


def buyer_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Compute each buyer's lifetime revenue, purchase frequency and revenue rank."""
    buyers = (
        filter_dated_transactions(_filter_named_buyers(transactions))
        .withColumns(
            {"first_name": F.lower("first_name"), "last_name": F.lower("last_name")}
        )
        .groupBy(*BUYER_KEY)
        .agg(
            F.count("*").alias("purchases"),
            total("amount").alias("revenue"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
        )
        .withColumn(
            "mean_gap_days",
            F.try_divide(
                F.datediff("last_purchase", "first_purchase"), F.col("purchases") - 1
            ),
        )
    )
    return with_rank(buyers, "revenue", spread_by=BUYER_KEY, name="revenue_rank")


def link_buyer_records(transactions: DataFrame) -> DataFrame:
    """Link buyer records by fuzzy matching names within each zip code.

    Names one edit apart are linked, and each connected component is one buyer. The spelling with
    the most transactions becomes the canonical name.
    """
    full_name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    records = materialize(
        _filter_named_buyers(transactions)
        .filter(~F.col("zip_code").isin("", DEFAULTS["zip_code"]))
        .groupBy("zip_code", full_name.alias("full_name"))
        .agg(F.count("*").alias("transactions"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        find_single_edit_edges(records, "node", "full_name", ["zip_code"])
    )
    linked_records = records.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return with_group_totals(
        linked_records,
        ["component"],
        spread_by=["node"],
        commonest=(F.min, F.struct(-F.col("transactions"), "full_name")),
        buyer_records=(F.sum, F.lit(1)),
    ).select(
        "zip_code",
        "full_name",
        "transactions",
        F.col("commonest.full_name").alias("buyer_name"),
        "buyer_records",
    )


def _filter_named_buyers(transactions: DataFrame) -> DataFrame:
    return transactions.filter((F.col("first_name") != "") & (F.col("last_name") != ""))
