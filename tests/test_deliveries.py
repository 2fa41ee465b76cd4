"""Tests for incremental loads with late, replayed, out-of-order and interrupted deliveries."""

import json
from datetime import date

import pytest

from lotlake.definitions import definition
from lotlake.feeds.posts import clean_social_posts
from lotlake.feeds.transactions import COLUMNS
from lotlake.lake.compaction import compact
from lotlake.lake.partitions import MONTH, with_month
from lotlake.plans.deliveries import log_table, queries, transaction_table, versions
from lotlake.plans.deliveries.post_table import compact_posts
from lotlake.plans.deliveries.transaction_table import merge_delivery
from lotlake.sources.raw import read_raw, split_by_landing
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.files import Stop, list_table_files, stopped_at
from tests.rows import (
    make_log_row,
    log_line,
    make_post,
    create_raw_df,
    make_sale,
    write_raw_zone,
)

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def sales(spark, *rows):
    return create_raw_df(spark, "car_transactions", list(rows))


def test_merge_is_idempotent_and_order_independent(spark, lake, odd_zone):
    early_df, middle_df, late_df = split_by_landing(
        read_raw(spark, odd_zone, "car_transactions"), 3
    ).values()
    for name, delivery_df in {
        "late": late_df,
        "early": early_df,
        "middle": middle_df,
        "again": early_df,
    }.items():
        merge_delivery(lake, delivery_df, name, with_summary=True)
    read_transactions = transaction_table.stored_transactions
    read_summary = transaction_table.stored_summary
    assert_matches_sql(
        read_transactions(lake), odd_zone, definition("upsert_transactions")
    )
    assert_matches_sql(
        read_summary(lake), odd_zone, definition("refresh_sales_summary")
    )


@pytest.mark.parametrize(
    "stop",
    [
        "arriving_transactions RENAME",
        "sales_summary DROP",
        "current_transactions SET",
        "current_transactions ADD",
    ],
)
def test_retrying_interrupted_merge_does_not_double_count(spark, lake, stop):
    unchanged_sale = make_sale(
        transaction_id=3, transaction_date="5/1/2024", landed_on=MAY
    )
    merge_delivery(
        lake, sales(spark, make_sale(), unchanged_sale), "first", with_summary=True
    )
    tables = ("sales_summary", "current_transactions")
    may_files = {
        file
        for table in tables
        for file in lake.read(table).inputFiles()
        if f"={MAY}" in file
    }
    april_overrides = {"transaction_date": "4/2/2024", "landed_on": APRIL}
    updates_df = sales(
        spark,
        make_sale(**april_overrides),
        make_sale(transaction_id=2, **april_overrides),
        make_sale(transaction_id=None),
    )

    with stopped_at(containing=stop), pytest.raises(Stop):
        merge_delivery(lake, updates_df, "second", with_summary=True)
    merge_delivery(lake, updates_df, "second", with_summary=True)

    summary_df = transaction_table.stored_summary(lake).select(
        "month", "transactions", "revenue"
    )
    assert_same_rows(summary_df.collect(), [(APRIL, 2, 2000.0), (MAY, 1, 1000.0)])
    assert transaction_table.stored_transactions(lake).count() == 3
    assert lake.read(transaction_table.QUARANTINE).count() == 1
    assert len(may_files) == 2
    assert may_files < {
        file for table in tables for file in lake.read(table).inputFiles()
    }


def test_summary_enabled_after_initial_load_covers_all_deliveries(spark, lake):
    for delivery_id in (1, 2, 3):
        merge_delivery(
            lake,
            sales(spark, make_sale(transaction_id=delivery_id)),
            str(delivery_id),
            delivery_id == 2,
        )
    summary_df = transaction_table.stored_summary(lake)
    assert summary_df.collect() == [(MARCH, "Zorbo", "completed", 3, 3000)]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, lake):
    unchanged_sale = make_sale(transaction_id=2, landed_on=date(2024, 3, 9))
    merge_delivery(lake, sales(spark, make_sale(), unchanged_sale), "first")
    files_before = list_table_files(lake, transaction_table.TABLE, "=2024-03-09")
    merge_delivery(
        lake,
        sales(spark, make_sale(amount="5", landed_on=APRIL), unchanged_sale),
        "second",
    )
    assert len(files_before) == 1 and files_before < list_table_files(
        lake, transaction_table.TABLE
    )
    assert sorted(
        row.amount for row in lake.read(transaction_table.TABLE).collect()
    ) == [5, 1000]


def test_incremental_merges_pick_up_new_raw_rows(spark, lake, tmp_path):
    def make_sales_landed_on(month, day, *ids):
        return [
            make_sale(transaction_id=key, landed_on=date(2024, month, day))
            for key in ids
        ]

    rows, january_rows = [], make_sales_landed_on(1, 1, 1, None) + make_sales_landed_on(
        1, 31, 2
    )
    for new_rows in (
        january_rows,
        make_sales_landed_on(2, 1, 3),
        make_sales_landed_on(1, 1, 4, None),
        [],
    ):
        rows += new_rows
        zone = write_raw_zone(tmp_path, car_transactions=rows)
        for name in ("refresh_sales_summary", "upsert_transactions"):
            assert_matches_sql(
                getattr(queries, name)(spark, zone, lake), zone, definition(name)
            )
        null_id_rows = [row for row in rows if row["transaction_id"] is None]
        assert lake.read(transaction_table.QUARANTINE).count() == len(null_id_rows)


@pytest.mark.parametrize(
    "first_job", [queries.backfill_late_logs, queries.write_partitioned_logs]
)
def test_incremental_backfills_pick_up_new_raw_rows(spark, lake, tmp_path, first_job):
    rows = [make_log_row(landed_on=MARCH), make_log_row(landed_on=MAY)]
    first_job(spark, write_raw_zone(tmp_path, web_logs=rows), lake)
    for landing_date, cutoff_date in [
        (date(2024, 5, 2), APRIL),
        (date(2024, 1, 1), MAY),
        (MAY, MARCH),
    ]:
        files_before = list_table_files(lake, log_table.TABLE)
        rows.append(make_log_row(landed_on=landing_date))
        zone = write_raw_zone(tmp_path, web_logs=rows)
        for _ in range(2):
            (counts,) = queries.backfill_late_logs(
                spark, zone, lake, cutoff_date
            ).collect()
            assert counts.rows_after == len(rows)
        assert files_before < list_table_files(lake, log_table.TABLE)


def test_new_logs_for_loaded_landing_dates_are_appended_to_matching_deliveries(
    spark, lake
):
    def run_backfill(*log_dates):
        rows = [
            make_log_row(log_line(f"2024-02-{day} 10:00:00"), landed_on)
            for day, landed_on in log_dates
        ]
        late_deliveries = log_table.backfill_logs(
            lake, create_raw_df(spark, "web_logs", rows), APRIL
        )
        return log_table.delivery_summary(lake, late_deliveries).collect()

    initial_logs = [("01", MARCH), ("02", MAY)]
    run_backfill(*initial_logs)
    files_before = list_table_files(lake, log_table.TABLE)
    all_logs = [*initial_logs, ("01", MARCH), ("01", MAY), ("99", MAY)]
    for _ in range(2):
        assert_same_rows(
            run_backfill(*all_logs),
            [("2024-02-01", 2, 1, 3), ("2024-02-02", 0, 1, 1), (None, 0, 1, 1)],
        )
    assert files_before < list_table_files(lake, log_table.TABLE)


def test_backfill_after_compaction_loads_each_row_once(spark, lake):
    rows = [make_log_row(landed_on=MARCH), make_log_row(landed_on=MAY)]
    log_table.backfill_logs(lake, create_raw_df(spark, "web_logs", rows), APRIL)
    compact(lake, log_table.TABLE, log_table.PARTITION)
    log_table.backfill_logs(
        lake, create_raw_df(spark, "web_logs", [*rows, rows[0]]), APRIL
    )
    assert lake.read(log_table.TABLE).count() == 3


@pytest.mark.parametrize("days", [["01"], ["01", "03", "03"]])
def test_deleted_raw_rows_trigger_full_reload(spark, lake, days):
    for event_days in (["01", "02"], days):
        rows = [make_log_row(log_line(f"2024-02-{day} 10:00:00")) for day in event_days]
        log_table.backfill_logs(lake, create_raw_df(spark, "web_logs", rows), APRIL)
    assert sorted(row.date[-2:] for row in lake.read(log_table.TABLE).collect()) == days


def test_history_supports_point_in_time_snapshots(spark):
    history_df = versions.transaction_history(
        sales(spark, make_sale(), make_sale(amount="2", landed_on=APRIL))
    )
    as_of_dates = (MARCH, date(2024, 3, 31), APRIL)
    amounts = [
        [row.amount for row in versions.snapshot_as_of(history_df, day).collect()]
        for day in as_of_dates
    ]
    assert amounts == [[], [1000], [2]]


def test_appending_late_logs_after_full_load_is_idempotent(spark, lake):
    def create_logs_df(*days):
        rows = [make_log_row(log_line(f"2024-03-{day} 10:00:00")) for day in days]
        return create_raw_df(spark, "web_logs", rows)

    log_table.replace_logs(lake, create_logs_df("01", "02"))
    files_before = set(lake.read(log_table.TABLE).inputFiles())
    for _ in range(2):
        log_table.add_log_delivery(
            lake, create_logs_df("01", "01", "99").select("value"), "late"
        )
    assert_same_rows(
        log_table.delivery_summary(lake, ["late"]).collect(),
        [("2024-03-01", 1, 2, 3), ("2024-03-02", 1, 0, 1), (None, 0, 1, 1)],
    )
    assert files_before < set(lake.read(log_table.TABLE).inputFiles())


def test_compact_posts_reports_stats_per_month(spark, lake):
    posts_df = with_month(
        clean_social_posts(
            create_raw_df(spark, "social_posts", [make_post(), make_post(timestamp="")])
        )
    )
    for run_id in ("one", "two"):
        lake.append(posts_df, "social_posts", run_id, MONTH)
    report_df = compact_posts(lake).drop("first_post", "last_post")
    assert_same_rows(report_df.collect(), [(MARCH, 2, 2, 2, 1), (None, 2, 2, 2, 1)])


def test_exported_json_records_round_trip(spark, odd_zone):
    exported_df = queries.export_json_records(spark, odd_zone)
    assert_matches_sql(
        exported_df.drop("record"), odd_zone, definition("clean_transactions")
    )
    for row in exported_df.collect():
        record = json.loads(row.record)
        assert tuple(record) == COLUMNS
        assert (record["transaction_id"], record["last_name"]) == (
            row[0],
            row.last_name,
        )
