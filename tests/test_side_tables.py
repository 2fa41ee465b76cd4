"""Tests for the side tables that jobs write in addition to their main output.

All files and rows, including the malformed ones, are synthetic.
"""

from datetime import date

from lotlake.definitions import definition
from lotlake.plans import inputs
from lotlake.plans.landing import csv_drops, intake, json_drops
from lotlake.plans.landing.queries import merge_csv_schemas
from lotlake.plans.quality import losses
from lotlake.plans.social.sentiment import with_scores
from lotlake.sources.raw import read_raw
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import ad, make_landing_file, create_raw_df, write_raw_zone


def files(spark, *contents):
    rows = [
        make_landing_file(file_id=file_id, content=text)
        for file_id, text in enumerate(contents)
    ]
    return create_raw_df(spark, "landing_files", rows)


def test_load_with_quarantine_keeps_same_rows_as_standard_load(spark, lake, odd_zone):
    losses.load_with_quarantine(
        lake, read_raw(spark, odd_zone, "ad_events").repartition(5, "cost")
    )
    assert_matches_sql(
        lake.read(losses.AD_TABLE), odd_zone, definition("clean_ad_events")
    )


def test_quarantine_preserves_raw_values(spark, lake):
    rows = [
        ad(cost="$1"),
        ad(cost="2.0"),
        ad(campaignid="", timestamp=None, cost="N/A"),
    ]
    quarantine_df = losses.load_with_quarantine(
        lake, create_raw_df(spark, "ad_events", rows)
    )
    assert_same_rows(
        quarantine_df.select("reason", "raw.campaignid", "raw.cost").collect(),
        [("duplicate", "CMP-1", "2.0"), ("missing_campaignid", "", "N/A")],
    )


def test_malformed_json_files_are_quarantined_in_full(spark, lake):
    landing_df = files(spark, '{"action": "a"}', '[{"action": "b"}, {"act', "", "[]")
    assert json_drops.scan_json_files(lake, landing_df).select(
        "file_id", "action"
    ).collect() == [(0, "a")]
    assert_same_rows(
        lake.read(json_drops.BROKEN_FILES).select("file_id", "content").collect(),
        [(1, '[{"action": "b"}, {"act'), (2, "")],
    )


def test_type_mismatch_does_not_invalidate_json_file(spark, lake):
    content = '[{"action": "a", "engagement_metrics": {"likes": "x"}}, {"engagement_metrics": 3}]'
    posts_df = json_drops.scan_json_files(lake, files(spark, content))
    assert posts_df.select("action", "likes").collect() == [("a", None), (None, None)]


def test_every_header_name_becomes_a_column(spark):
    wide_header = ",".join(f"c{index}" for index in range(510))
    landing_df = files(
        spark,
        f"{wide_header}\n{wide_header}",
        "C509,file_id,file_id_,,load_batch\na,b,c,d,e",
    )
    merged_df = csv_drops.merge_csv_files(landing_df, known=["absent"])
    assert len(merged_df.columns) == 2 + 510 + 4
    selected_columns = ["file_id", "c509", "file_id_", "file_id__", "_", "load_batch"]
    assert merged_df.select(selected_columns).collect() == [
        (0, "c509", None, None, None, None),
        (1, "a", "b", "c", "d", "e"),
    ]


def test_ingestion_accounts_for_every_landing_file_record(spark, lake):
    event = "AD-1,CMP-1,click,2024-03-07 09:05:00"
    landing_files = [
        (
            "ad_events.csv",
            f"ad_id,campaignid,event_type,timestamp,click\n{event},x\nAD-2\n",
        ),
        ("ad_events.csv", f"ad_id,campaignid,event_type,timestamp\n{event}"),
        ("ad_events.csv", f"ad_id,campaignid,event_type,timestamp\n{event}"),
        (
            "social_posts.json",
            '{"Gender": 7, "engagement_metrics": {"likes": 3}, "tags": [1]}',
        ),
        ("social_posts.json", "[{"),
        ("web_logs.txt", "junk\n\n"),
        ("web_logs.v2.txt", "junk\njunk"),
        ("a.db", "x"),
    ]
    rows = [
        make_landing_file(file_id=file_id, file_name=name, content=text)
        for file_id, (name, text) in enumerate(landing_files)
    ]
    lake.replace(spark.range(7), intake.table_name_for_file("web_logs.txt"))
    assert sorted(
        intake.ingest_drops(lake, create_raw_df(spark, "landing_files", rows)).collect()
    ) == [
        (0, "loaded", 2, 1, 0, 1),
        (1, "loaded", 1, 0, 1, 0),
        (2, "repeat", 0, 0, 0, 0),
        (3, "loaded", 1, 0, 0, 1),
        (4, "broken", 0, 0, 0, 0),
        (5, "loaded", 2, 2, 0, 0),
        (6, "loaded", 2, 0, 0, 2),
        (7, "broken", 0, 0, 0, 0),
    ]
    events_df = lake.sql("SELECT file_id, click, click_ FROM dropped_ad_events_csv")
    assert events_df.collect() == [(0, 1, "x")]
    posts_df = lake.sql(
        "SELECT gender, Gender_, likes, shares, tags FROM dropped_social_posts_json"
    )
    assert posts_df.collect() == [("unknown", 7, 3, 0, "[1]")]
    assert lake.read("dropped_web_logs_txt").count() == 7


def test_merged_table_schema_evolves_with_new_columns(spark, lake, tmp_path):
    landing_files = [
        make_landing_file(file_id=1, content="ad_id,early\n1,a"),
        make_landing_file(
            file_id=2, content="Late,ad_id\nb,2", landed_on=date(2024, 12, 1)
        ),
    ]
    merge_csv_schemas(
        spark, write_raw_zone(tmp_path, landing_files=landing_files), lake
    )
    stored_df = lake.read("agency_ad_events").select("ad_id", "early", "late")
    assert_same_rows(stored_df.collect(), [("1", "a", None), ("2", None, "b")])


def test_lexicon_too_large_to_inline_gives_same_scores(spark, odd_zone):
    posts_df = inputs.posts(spark, odd_zone)
    lexicon = inputs.read_lexicon(spark, odd_zone)
    scored_df = with_scores(posts_df, lexicon, max_inline_words=2)
    assert_matches_sql(scored_df, odd_zone, definition("scored_posts"))
