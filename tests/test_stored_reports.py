"""Tests for materialized report refreshes after inserts, updates and interrupted runs."""

import pytest
from pyspark.sql import functions as F

from lotlake.lake.reports import MaterializedReport
from lotlake.session import create_small_dataframe
from tests.files import Stop, list_table_files, stopped_at, unreadable


def revenue_by_shop(sales, prices, by):
    revenue = F.sum(F.col("units") * F.col("price")).alias("revenue")
    return sales.join(prices, "shop").groupBy("shop", *by).agg(revenue)


REPORT = MaterializedReport(
    "revenue", "sales", ["shop"], revenue_by_shop, lambda df: df, ["prices"]
)


def sales(spark, *rows):
    return create_small_dataframe(spark, rows, "day string, shop string, units bigint")


def set_price(lake, price):
    rows = [("north", price), ("south", price)]
    lake.replace(
        create_small_dataframe(lake.spark, rows, "shop string, price bigint"), "prices"
    )


def collect_refreshed_report(lake):
    REPORT.refresh(lake)
    return dict(lake.read("revenue").collect())


@pytest.fixture
def shops(spark, lake):
    set_price(lake, 1)
    initial_df = sales(
        spark, ("mon", "north", 1), ("tue", "south", 10), (None, "north", 100)
    )
    lake.rewrite(initial_df, "sales", "first", "day")
    assert collect_refreshed_report(lake) == {"north": 101, "south": 10}
    return lake


def test_refresh_reads_only_changed_partitions(spark, shops):
    shops.rewrite(sales(spark, ("tue", "south", 20)), "sales", "corrected", "day")
    shops.rewrite(sales(spark, ("wed", "north", 2)), "sales", "added", "day")
    with unreadable(
        list_table_files(shops, "sales", "=mon")
        | list_table_files(shops, "sales", "=__")
    ):
        assert collect_refreshed_report(shops) == {"north": 103, "south": 20}


def test_refresh_handles_emptied_and_null_partitions(spark, shops):
    shops.rewrite(
        sales(spark, (None, "north", 200)), "sales", "moved", "day", replacing=["tue"]
    )
    assert collect_refreshed_report(shops) == {"north": 201}
    shops.rewrite(sales(spark), "sales", "nothing", "day")
    assert collect_refreshed_report(shops) == {"north": 201}


def test_replacing_lookup_or_source_table_triggers_full_refresh(spark, shops):
    set_price(shops, 2)
    assert collect_refreshed_report(shops) == {"north": 202, "south": 20}
    shops.replace(sales(spark, ("fri", "south", 4)), "sales")
    assert collect_refreshed_report(shops) == {"south": 8}
    shops.rewrite(sales(spark, ("sat", "north", 3)), "sales", "unpartitioned")
    assert collect_refreshed_report(shops) == {"north": 6}


@pytest.mark.parametrize("stop", ["revenue_subtotals RENAME", "revenue SET"])
def test_retrying_interrupted_refresh_does_not_double_count(spark, shops, stop):
    shops.rewrite(sales(spark, ("wed", "south", 5)), "sales", "added", "day")
    with stopped_at(containing=stop), pytest.raises(Stop):
        REPORT.refresh(shops)
    assert collect_refreshed_report(shops) == {"north": 101, "south": 15}
