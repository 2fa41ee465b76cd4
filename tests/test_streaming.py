"""Tests for incremental jobs, restarted for each batch of files. All test data is synthetic."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lotlake.definitions import definition
from lotlake.feeds import web_logs
from lotlake.lake.compaction import compact
from lotlake.plans.sales.queries import sales_trend
from lotlake.session import create_small_dataframe
from lotlake.streaming.appends import (
    append_ad_events,
    append_social_posts,
    append_web_logs,
)
from lotlake.streaming.dashboards import (
    update_brand_sentiment,
    update_campaign_kpis,
    update_error_alerts,
)
from lotlake.streaming.refresh import LEXICON, refresh_lake
from lotlake.streaming.sessions import END_DAY, update_visitor_sessions
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.files import (
    list_table_files,
    shuffles,
    stopped_at,
    unreadable,
    write_csv,
    write_json,
    write_lines,
    write_sales,
)
from tests.odd_rows import make_edge_case_tables
from tests.rows import ad, log_line, make_post, make_sale

BASE_TIMESTAMP = datetime(2024, 3, 7, 9)


def run_with_restart(job, lake, input_dir, table, **options):
    """Interrupt the job between the table write and the checkpoint commit, then rerun it."""
    with (
        stopped_at(containing=f"{table} SET TBLPROPERTIES"),
        pytest.raises(StreamingQueryException, match="Stop"),
    ):
        job(lake, str(input_dir), **options)
    job(lake, str(input_dir), **options)


def test_log_files_are_appended_exactly_once(lake, tmp_path, odd_zone):
    lines = [row["value"] for row in make_edge_case_tables()["web_logs"]]
    write_lines(tmp_path / "0.txt", lines[::3])
    write_lines(tmp_path / "1.txt", lines[1::3])
    append_web_logs(lake, str(tmp_path), maxFilesPerTrigger="1")
    compact(lake, "web_logs", "date")
    write_lines(tmp_path / "2.txt", lines[2::3])
    run_with_restart(append_web_logs, lake, tmp_path, "web_logs")
    append_web_logs(lake, str(tmp_path))
    logs_df = lake.read("web_logs").select(*web_logs.COLUMNS)
    assert_matches_sql(logs_df, odd_zone, definition("clean_web_logs"))


def test_post_files_are_appended_exactly_once_even_with_missing_fields(lake, tmp_path):
    write_json(tmp_path / "0.json", [make_post(), make_post()])
    append_social_posts(lake, str(tmp_path))
    write_json(tmp_path / "1.json", [make_post(), {"action": "shared_post"}])
    write_json(tmp_path / "2.json", [])
    run_with_restart(append_social_posts, lake, tmp_path, "social_posts")
    assert_same_rows(
        lake.read("social_posts").select("action", "gender", "likes").collect(),
        [*[("liked_post", "female", 1)] * 3, ("shared_post", "unknown", 0)],
    )


def test_malformed_post_file_fails_job_unless_mode_is_dropmalformed(lake, tmp_path):
    write_json(tmp_path / "whole.json", [make_post()])
    (tmp_path / "cut_off.json").write_text('[{"action": "liked_post"}, {"act')
    with pytest.raises(StreamingQueryException, match="cut_off.json"):
        append_social_posts(lake, str(tmp_path))
    append_social_posts(lake, str(tmp_path), mode="DROPMALFORMED")
    assert lake.read("social_posts").count() == 1


def test_files_are_loaded_regardless_of_modification_time(lake, tmp_path):
    write_lines(tmp_path / "new.txt", [log_line()])
    append_web_logs(lake, str(tmp_path))
    os.utime(
        write_lines(tmp_path / "from_the_archive.txt", [log_line()]), (10**9, 10**9)
    )
    append_web_logs(lake, str(tmp_path))
    assert lake.read("web_logs").count() == 2


def test_resume_fails_with_stale_checkpoint_after_table_is_replaced(
    spark, lake, tmp_path
):
    write_lines(tmp_path / "0.txt", [log_line()])
    append_web_logs(lake, str(tmp_path))
    lake.replace(spark.range(1), "web_logs")
    with pytest.raises(RuntimeError, match="lacks"):
        append_web_logs(lake, str(tmp_path))


def test_resume_fails_when_checkpoint_is_missing(spark, lake, tmp_path):
    lake.append(spark.range(1), "web_logs", "stream-0")
    with pytest.raises(RuntimeError, match="is gone"):
        append_web_logs(lake, str(tmp_path))


def test_existing_ad_events_are_unchanged_and_late_keys_are_inserted(lake, tmp_path):
    write_csv(
        tmp_path / "0.csv", [ad(cost="2"), ad(cost="2"), ad(timestamp="soon", cost="3")]
    )
    append_ad_events(lake, str(tmp_path))
    duplicates = [
        ad(timestamp="03/07/2024 09:05", cost="1"),
        ad(timestamp="later", cost="1"),
    ]
    write_csv(
        tmp_path / "1.csv", [*duplicates, ad(timestamp="2020-01-01 00:00:00", cost="4")]
    )
    run_with_restart(append_ad_events, lake, tmp_path, "ad_events")
    assert sorted(row.cost for row in lake.read("ad_events").collect()) == [2, 3, 4]


@pytest.mark.parametrize(
    "stop_after", ["hourly_campaign_kpis_events", "hourly_campaign_kpis"]
)
def test_hourly_kpis_include_late_events_and_ignore_duplicates(
    lake, tmp_path, stop_after
):
    write_csv(
        tmp_path / "0.csv",
        [ad(), ad(ad_id="AD-2"), ad(timestamp="2024-04-01 00:00:00")],
    )
    update_campaign_kpis(lake, str(tmp_path))
    write_csv(
        tmp_path / "1.csv", [ad(cost="9"), ad(event_type="Click"), ad(timestamp="soon")]
    )
    run_with_restart(update_campaign_kpis, lake, tmp_path, stop_after)
    assert_same_rows(
        lake.read("hourly_campaign_kpis").drop("campaignid", "day").collect(),
        [
            (BASE_TIMESTAMP, 3, 2, 1, 0, 0.5, 0.0),
            (datetime(2024, 4, 1), 1, 1, 0, 0, 0.0, None),
        ],
    )


def test_late_log_lines_trigger_and_clear_alerts(lake, tmp_path):
    def collect_alerts():
        return sorted(
            lake.read("error_alerts").select("window_start", "requests").collect()
        )

    def timestamp_at(minute):
        return BASE_TIMESTAMP + timedelta(minutes=minute)

    write_lines(tmp_path / "0.txt", [log_line(timestamp_at(10), status=500)] * 4)
    update_error_alerts(lake, str(tmp_path))
    assert collect_alerts() == []
    write_lines(
        tmp_path / "1.txt",
        [log_line(timestamp_at(14), status=599), *[log_line(timestamp_at(0))] * 20],
    )
    run_with_restart(update_error_alerts, lake, tmp_path, "error_alerts")
    assert collect_alerts() == [
        (timestamp_at(0), 25),
        (timestamp_at(5), 5),
        (timestamp_at(10), 5),
    ]
    write_lines(tmp_path / "2.txt", [log_line(timestamp_at(4))])
    update_error_alerts(lake, str(tmp_path))
    assert collect_alerts() == [(timestamp_at(5), 5), (timestamp_at(10), 5)]


def test_brand_sentiment_keeps_latest_event_time_regardless_of_arrival_order(
    spark, lake, tmp_path
):
    lake.replace(
        create_small_dataframe(
            spark, [("great", 2), ("bad", -3)], "word string, weight int"
        ),
        "sentiment_lexicon",
    )
    write_json(
        tmp_path / "0.json",
        [make_post(timestamp="2024-03-07T09:00:00.0"), make_post(car_model=None)],
    )
    update_brand_sentiment(lake, str(tmp_path))
    late_post = make_post(timestamp="2024-01-01T00:00:00.0", post_content=None)
    write_json(
        tmp_path / "1.json",
        [late_post, late_post, make_post(timestamp=None, post_content="Bad, bad")],
    )
    run_with_restart(update_brand_sentiment, lake, tmp_path, "brand_sentiment")
    row = lake.read("brand_sentiment").filter("car_model = 'Mini'").first()
    assert (row.posts, row.positive_posts, row.negative_posts) == (4, 1, 1)
    assert (row.mean_score, row.last_post) == (-1.0, BASE_TIMESTAMP)


def test_sessionization_is_independent_of_batch_boundaries(lake, tmp_path, odd_zone):
    lines = [row["value"] for row in make_edge_case_tables()["web_logs"]]
    write_lines(tmp_path / "0.txt", lines[::3])
    update_visitor_sessions(lake, str(tmp_path))
    for batch_index in (1, 2):
        write_lines(tmp_path / f"{batch_index}.txt", lines[batch_index::3])
        run_with_restart(update_visitor_sessions, lake, tmp_path, "visitor_sessions")
    sessions_df = lake.read("visitor_sessions").drop(END_DAY)
    assert_matches_sql(sessions_df, odd_zone, definition("visitor_sessions"))


def test_late_log_line_merges_sessions_spanning_weeks(lake, tmp_path):
    timestamps = [BASE_TIMESTAMP + timedelta(minutes=30 * step) for step in range(1200)]
    write_lines(tmp_path / "0.txt", map(log_line, timestamps[:5] + timestamps[6:]))
    update_visitor_sessions(lake, str(tmp_path))
    assert lake.read("visitor_sessions").count() == 2
    write_lines(tmp_path / "1.txt", [log_line(timestamps[5])])
    update_visitor_sessions(lake, str(tmp_path))
    sessions_df = lake.read("visitor_sessions").select(
        "session_start", "session_end", "requests"
    )
    assert sessions_df.collect() == [(timestamps[0], timestamps[-1], 1200)]


@pytest.mark.parametrize(
    "job", [append_ad_events, update_campaign_kpis, update_visitor_sessions]
)
def test_late_row_does_not_read_or_rewrite_earlier_partitions(lake, tmp_path, job):
    def ingest_and_list_files(filename, *timestamps):
        if job is update_visitor_sessions:
            write_lines(tmp_path / filename, map(log_line, timestamps))
        else:
            write_csv(
                tmp_path / filename,
                [ad(timestamp=timestamp) for timestamp in timestamps],
            )
        job(lake, str(tmp_path))
        return {
            file for table in lake.tables() for file in list_table_files(lake, table)
        }

    files_before = ingest_and_list_files(
        "first [1]", BASE_TIMESTAMP - timedelta(1), BASE_TIMESTAMP
    )
    previous_day_files = {file for file in files_before if "=2024-03-06" in file}
    with unreadable(previous_day_files):
        files_after = ingest_and_list_files(
            "late", BASE_TIMESTAMP + timedelta(minutes=1)
        )
    assert previous_day_files < files_after != files_before


def test_refresh_lake_updates_tables_and_dashboards(spark, lake, tmp_path):
    def write_landing_files(landing_date, ads, sales, log_lines, posts):
        feeds = {
            "ad_events.csv": (write_csv, ads),
            "car_transactions.db": (write_sales, sales),
            "web_logs.txt": (write_lines, log_lines),
            "social_posts.json": (write_json, posts),
        }
        for feed_dir, (writer, rows) in feeds.items():
            (partition_dir := tmp_path / feed_dir / f"landed_on={landing_date}").mkdir(
                parents=True
            )
            writer(partition_dir / "part", rows)

    def refresh_and_get_metrics():
        return [row[1:] for row in refresh_lake(lake, str(tmp_path)).collect()]

    lake.replace(
        create_small_dataframe(spark, [("great", 2)], "word string, weight int"),
        LEXICON,
    )
    assert refresh_and_get_metrics() == [(0, 0, 0, 0)] * 4
    write_landing_files(
        "2024-03-08",
        [ad(), ad(ad_id=None)],
        [make_sale()],
        [log_line(), "junk"],
        [make_post()],
    )
    assert refresh_and_get_metrics() == [
        (2, 1, 1, 0),
        (1, 1, 1, 1000),
        (2, 1, 1, 1),
        (1, 1, 1, 1),
    ]
    write_landing_files(
        "2024-04-01",
        [ad(event_type="click")],
        [make_sale(amount=1200)],
        [log_line()],
        [make_post()],
    )
    with stopped_at(containing="ad_events ADD"), pytest.raises(StreamingQueryException):
        refresh_and_get_metrics()
    assert refresh_and_get_metrics() == [
        (0, 1, 1, 1),
        (0, 1, 1, 1200),
        (0, 2, 1, 2),
        (0, 2, 1, 2),
    ]
    assert (
        sales_trend(spark, lake).collect()
        == lake.sql("SELECT * FROM sales_trend").collect()
    )
    versions = list(map(lake.version, lake.tables()))
    refresh_and_get_metrics()
    assert list(map(lake.version, lake.tables())) == versions


def test_refresh_lake_shuffles_each_ad_event_once(spark, lake, tmp_path):
    def ingest_events(landing_date, events):
        (
            partition_dir := tmp_path / "ad_events.csv" / f"landed_on={landing_date}"
        ).mkdir(parents=True)
        write_csv(partition_dir / "part", events)
        with shuffles(spark) as shuffle_row_counts:
            metrics = refresh_lake(lake, str(tmp_path)).first()
        return metrics[1:], sum(shuffle_row_counts)

    ad_ids = [f"AD-{i}" for i in range(2000)]
    metrics, shuffled_rows = ingest_events(
        "2024-03-08", [ad(ad_id=ad_id, country="a\nb") for ad_id in ad_ids]
    )
    assert metrics == (2000, 2000, 1, 0) and 2000 <= shuffled_rows < 2100
    late_events = [ad(ad_id=ad_id, event_type="click") for ad_id in ad_ids[:1000]]
    metrics, shuffled_rows = ingest_events(
        "2024-04-01", [*late_events, ad(timestamp="soon"), ad(timestamp="later")]
    )
    assert metrics == (1002, 2001, 1, 1000) and 3000 <= shuffled_rows < 3100
