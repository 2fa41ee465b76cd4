"""Tests that lake tables stay consistent, even when a job fails or is interrupted."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lotlake.lake import exports
from lotlake.lake.catalog import Entry
from lotlake.lake.compaction import compact
from lotlake.lake.inventory import build_column_inventory
from lotlake.lake.publishing import CatalogTarget
from lotlake.lake.tables import LOAD_BATCH_COLUMN, Lake, UnknownTableError
from lotlake.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.files import Stop, stopped_at


def days(spark, *rows):
    return create_small_dataframe(spark, rows, "value int, day string")


def contents(lake, table="t"):
    return sorted(row.value for row in lake.read(table).collect())


def inject_failure(df):
    return df.withColumn("value", F.raise_error("made to fail").cast("int"))


def run_with_injected_failures(job):
    """Interrupt `job` at each catalog change in turn, yielding the new table used by each run."""
    for command_index in count():
        try:
            job(f"t{command_index}", lambda: stopped_at(command_index))
        except Stop:
            yield f"t{command_index}"
        else:
            assert command_index > 1
            return


def test_replace_updates_rows_schema_and_partitioning(spark, lake):
    lake.replace(spark.range(3), "t")
    lake.replace(days(spark, (1, "01"), (2, None), (3, "a/b=c'")), "t", "day")
    assert_same_rows(lake.read("t").collect(), [(1, "01"), (2, None), (3, "a/b=c'")])
    lake.replace(lake.read("t").filter("day IS NULL").select("value"), "t")
    assert lake.read("t").collect() == [(2,)]
    assert lake.tables() == ["t"]
    assert len(lake.unused_folders("t")) == 2


def test_failed_and_empty_writes_leave_table_unchanged(spark, lake):
    df = days(spark, (1, "a"))
    lake.append(df, "t", "first", "day")
    for write in (lake.replace, lambda *args: lake.append(*args, "second", "day")):
        with pytest.raises(Exception, match="made to fail"):
            write(inject_failure(df).withColumn("more", F.lit(1)), "t")
    assert not lake.replace_unless_empty(df.filter("value < 0"), "t", "day")
    assert lake.read("t").collect() == [(1, "a")]


def test_latest_write_is_visible_to_other_sessions(spark, lake):
    reader_lake = Lake(spark.newSession(), lake.database)
    for value in (1, 2):
        lake.replace(days(spark, (value, "a")), "t")
        assert contents(reader_lake) == [value]


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = session.range(0, 200_000, 1, 4).selectExpr(
        "id", "IF(id = 0, 'rare', 'hot') AS day"
    )
    lake.replace(df, "t", "day")
    assert sum("day=hot" in file for file in lake.read("t").inputFiles()) == 4


def test_unknown_table_raises(spark, lake):
    with pytest.raises(UnknownTableError, match="nothing"):
        lake.read("nothing")
    with pytest.raises(UnknownTableError):
        exports.export_json_records(lake, "nothing", "unused")
    with pytest.raises(AnalysisException, match="nothing"):
        lake.sql("SELECT * FROM nothing")
    assert spark.catalog.currentDatabase() == "default"


def test_replace_rejects_managed_table(spark, lake):
    days(spark, (1, "a")).write.saveAsTable(str(lake.entry("t")))
    with pytest.raises(ValueError, match="external"):
        lake.replace(days(spark, (2, "a")), "t")
    assert contents(lake) == [1]


def test_partition_filter_prunes_other_partitions(spark, lake):
    lake.replace(days(spark, (1, "a"), (2, "b")), "t", "day")
    (pruned_file,) = (file for file in lake.read("t").inputFiles() if "day=b" in file)
    # Corrupt the file on purpose so that the query fails if it reads it.
    Path(pruned_file.removeprefix("file://")).write_text("not parquet")
    assert lake.sql("SELECT value FROM t WHERE day = 'a'").collect() == [(1,)]


def test_append_evolves_schema_without_rewriting_files(spark, lake):
    lake.append(spark.sql("SELECT 1 AS id, 'x' AS old"), "t", "first")
    original_files = set(lake.read("t").inputFiles())
    for _ in range(2):
        lake.append(spark.sql("SELECT 2.5D AS new, 2 AS ID"), "t", "second")
    with pytest.raises(TypeError, match="stored as int"):
        lake.append(spark.sql("SELECT 'three' AS id"), "t", "third")
    assert_same_rows(lake.read("t").collect(), [(1, "x", None), (2, None, 2.5)])
    assert original_files < set(lake.read("t").inputFiles())


def test_writes_with_mismatched_partitioning_are_rejected(spark, lake):
    df = days(spark, (1, "a"))
    lake.append(df, "t", "first", "day")
    with pytest.raises(ValueError, match="partitioned by"):
        lake.append(df, "t", "second")
    with pytest.raises(ValueError, match="partitioned by"):
        lake.rewrite(df, "t", "second", "day")
    assert contents(lake) == [1]


def test_replace_interrupted_during_catalog_update_recovers_on_next_read(spark, lake):
    def job(table, failure_context):
        lake.replace(days(spark, (1, "a")), table)
        with failure_context():
            lake.replace(days(spark, (2, "b")), table, "day")

    for table in run_with_injected_failures(job):
        assert contents(lake, table) == [2] and table in lake.tables()
        lake.replace(days(spark, (3, "b")), table, "day")
        assert contents(lake, table) == [3]


def test_interrupted_append_is_applied_exactly_once_on_retry(spark, lake):
    late_df = days(spark, (2, "a"), (3, None))

    def job(table, failure_context):
        lake.append(days(spark, (1, "a")), table, "first", "day")
        with failure_context():
            lake.append(late_df, table, "late", "day")

    for table in run_with_injected_failures(job):
        lake.append(late_df, table, "late", "day")
        assert contents(lake, table) == [1, 2, 3]


def test_interrupted_rewrite_is_applied_exactly_once_on_retry(spark, lake):
    def rewrite_partitions(table):
        updated_df = (
            lake.read(table)
            .filter("day IS NULL OR day = 'a'")
            .selectExpr("value + 10 AS value")
        )
        df = updated_df.withColumn("day", F.expr("IF(value = 11, 'a', 'c')"))
        lake.rewrite(df, table, "move", "day", replacing={"a", None})

    def job(table, failure_context):
        lake.rewrite(days(spark, (1, "a"), (2, None), (3, "b")), table, "first", "day")
        with failure_context():
            rewrite_partitions(table)

    for table in run_with_injected_failures(job):
        rewrite_partitions(table)
        assert_same_rows(lake.read(table).collect(), [(11, "a"), (12, "c"), (3, "b")])


def test_compaction_skips_single_file_partitions_and_preserves_batch_history(
    spark, tmp_path
):
    lake = Lake(spark, "with_odd_location", str(tmp_path / "a lake %20"))
    batches = {
        "one": [(1, "a"), (2, None), (3, "b:c")],
        "hourly-token.2": [(1, "a"), (4, None)],
    }
    for batch, rows in batches.items():
        lake.append(days(spark, *rows), "t", batch, "day")
    (untouched_file,) = (
        file for file in lake.read("t").inputFiles() if "day=b" in file
    )

    assert_same_rows(
        compact(lake, "t", "day").collect(), [("a", 2, 1), (None, 2, 1), ("b:c", 1, 1)]
    )
    files = lake.read("t").inputFiles()
    assert len(files) == 3 and untouched_file in files
    lake.append(days(spark, *batches["hourly-token.2"]), "t", "hourly-token.2", "day")
    lake.append(days(spark, (5, "a")), "t", "three", "day")
    assert compact(lake, "t", "day").filter("day = 'a'").collect() == [("a", 2, 1)]
    assert contents(lake) == [1, 1, 2, 3, 4, 5]


def test_compaction_splits_large_partition_of_identical_rows(spark, lake):
    for batch in range(6):
        lake.append(days(spark, *[(1, "a")] * 50), "t", str(batch), "day")
    file_size = (
        Path(lake.read("t").inputFiles()[0].removeprefix("file://")).stat().st_size
    )
    assert compact(lake, "t", "day", target_bytes=3 * file_size).collect() == [
        ("a", 6, 2)
    ]
    assert contents(lake) == [1] * 300


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, lake):
    def job(table, failure_context):
        for batch in range(2):
            lake.append(
                days(spark, (batch, "a"), (batch, "b")), table, str(batch), "day"
            )
        with failure_context():
            compact(lake, table, "day")

    for table in run_with_injected_failures(job):
        assert contents(lake, table) == [0, 0, 1, 1]
        assert {row.files_after for row in compact(lake, table, "day").collect()} == {1}
        assert contents(lake, table) == [0, 0, 1, 1]


def test_compaction_aborts_on_concurrent_append(spark, lake, monkeypatch):
    for batch in range(2):
        lake.append(days(spark, (batch, "a")), "t", str(batch), "day")
    other_writer = Lake(spark, lake.database)

    def new_folder_with_concurrent_append(table):
        other_writer.append(days(spark, (2, "a")), table, "meanwhile", "day")
        return other_writer.new_folder(table)

    monkeypatch.setattr(lake, "new_folder", new_folder_with_concurrent_append)
    with pytest.raises(RuntimeError, match="written to"):
        compact(lake, "t", "day")
    assert contents(lake) == [0, 1, 2]


def test_json_export_preserves_nulls_precision_and_special_characters(
    spark, lake, tmp_path
):
    row = (
        2**63 - 1,
        'a\t"é"\n',
        "",
        None,
        date(2024, 3, 7),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    schema = (
        "id bigint, text string, blank string, gap int, day date, time timestamp_ntz"
    )
    lake.replace(create_small_dataframe(spark, [row], schema), "t")
    folder = Path(exports.export_json_records(lake, "t", str(tmp_path)))
    (line,) = (
        line for file in folder.glob("*.json") for line in file.read_text().splitlines()
    )
    assert [*json.loads(line).values()] == [
        *row[:4],
        "2024-03-07",
        "2024-03-10T02:30:00.000001",
    ]


def test_export_folder_exposes_only_last_successful_export(spark, lake, tmp_path):
    folder = str(tmp_path / "out")
    df = days(spark, (1, " a "))
    exports.export_csv(df.union(df), folder)
    exports.export_csv(df, folder)
    with pytest.raises(Exception, match="made to fail"):
        exports.export_csv(inject_failure(df.repartition(2)), folder)
    for recursive in (False, True):
        exported_df = spark.read.csv(folder, header=True, recursiveFileLookup=recursive)
        assert exported_df.collect() == [("1", " a ")]
    lake.replace(spark.range(1), "t")
    assert spark.read.json(
        exports.export_json_records(lake, "t", folder)
    ).collect() == [(0,)]
    with pytest.raises(FileExistsError, match="out"):
        exports.export_csv(df, str(tmp_path))


def test_read_does_not_hide_user_columns(spark, lake):
    lake.append(spark.sql("SELECT 1 AS id, 'x' AS load_batch"), "appended", "first")
    lake.replace(spark.sql(f"SELECT 1 AS id, 'x' AS {LOAD_BATCH_COLUMN}"), "replaced")
    assert (
        lake.read("appended").collect() == lake.read("replaced").collect() == [(1, "x")]
    )
    with pytest.raises(ValueError, match="reserved"):
        lake.append(lake.read("replaced"), "appended", "second")


def test_writes_do_not_list_all_partitions_or_batches(spark, lake, monkeypatch):
    monkeypatch.delattr(Entry, "partitions")
    monkeypatch.delattr(Entry, "properties")
    for batch in ("a", "b", "b"):
        lake.append(days(spark, (1, batch)), "appended", batch, "day")
        lake.rewrite(
            days(spark, (1, batch)), "rewritten", batch, "day", replacing={"a"}
        )
    assert (contents(lake, "appended"), contents(lake, "rewritten")) == ([1, 1], [1])


def test_lake_reopened_from_location_supports_reads_and_appends(spark, lake):
    lake.replace(spark.range(9), "plain")
    lake.replace(days(spark, (1, None)), "plain")
    lake.append(days(spark, (1, "01")), "grown", "first", "day")
    lake.append(
        days(spark, (2, None)).withColumn("more", F.lit(0.5)), "grown", "second", "day"
    )
    lake.rewrite(days(spark, (1, "a/b"), (2, "c")), "moved", "first", "day")
    lake.rewrite(days(spark, (3, "c")), "moved", "second", "day", replacing={"a/b"})
    with pytest.raises(Exception, match="made to fail"):
        lake.replace(inject_failure(days(spark, (1, "a")).repartition(2)), "unfinished")

    reopened = Lake.open(spark, lake.location)
    assert reopened.sql("SELECT * FROM moved").collect() == [(3, "c")]
    assert build_column_inventory(reopened).filter(
        "table_name != 'moved'"
    ).collect() == [
        ("grown", "value", "int", 2, 0),
        ("grown", "more", "double", 2, 1),
        ("grown", "day", "string", 2, 1),
        ("plain", "value", "int", 1, 0),
        ("plain", "day", "string", 1, 1),
    ]
    for batch in ("second", "third"):
        reopened.append(days(spark, (3, "01")), "grown", batch, "day")
    assert contents(reopened, "grown") == contents(lake, "grown") == [1, 2, 3]
    with pytest.raises(UnknownTableError):
        reopened.read("unfinished")
    with pytest.raises(FileNotFoundError):
        Lake.open(spark, f"{lake.location}-nowhere")


def test_tables_are_replaced_in_configured_catalog_and_format(spark):
    target = CatalogTarget(spark, "spark_catalog", "published", "orc")
    spark.range(5).write.saveAsTable(target.name("t"), "parquet")
    old_files = spark.table(target.name("t")).inputFiles()
    assert not target.replace_unless_empty(days(spark), "t")
    with pytest.raises(Exception, match="no_such_format"):
        CatalogTarget(
            spark, "spark_catalog", "published", "no_such_format"
        ).replace_unless_empty(days(spark), "t")
    assert target.inventory().collect() == [("t", "parquet", 5, "id")]
    for _ in range(2):
        assert target.replace_unless_empty(days(spark, (1, "a")), "t")
        assert target.inventory().collect() == [("t", "orc", 1, "day,value")]
    assert spark.read.parquet(*old_files).count() == 5
    days(spark, (1, "a")).write.saveAsTable(target.name("parts"), partitionBy="day")
    with pytest.raises(ValueError, match="would delete"):
        target.replace_unless_empty(days(spark, (2, "b")), "parts")
    with pytest.raises(ValueError, match="no_such_catalog"):
        CatalogTarget(spark, "no_such_catalog", "published", "orc")


def test_small_batch_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(20_000).selectExpr("xxhash64(id) AS value", "id % 12 AS day")
    lake.replace(df, "spread", "day")
    files = lake.read("spread").inputFiles()
    task_ids = {file.rpartition("/part-")[2][:5] for file in files}
    assert len(files) == 12 and len(task_ids) > 1
