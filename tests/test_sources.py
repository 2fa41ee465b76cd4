"""Tests for the file and database readers. All test data, including corrupt files, is synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lotlake.operators.cleaning import MissingColumnsError
from lotlake.sources import sqlite
from lotlake.sources.files import scan_csv, scan_json_multiline, scan_text
from lotlake.sources.raw import read_raw, split_by_landing
from lotlake.sources.sqlite import scan_database_table
from tests.comparing import assert_same_rows
from tests.files import unreadable, write_csv, write_database, write_json, write_lines
from tests.odd_rows import EDGE_CASE_TEXTS

TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)
NESTED_RECORDS = [
    {"id": i, "text": f"{text}\n  {{ ],", "parts": [{"size": 1}, {"size": 2}]}
    for i, text in enumerate(EDGE_CASE_TEXTS * 5)
]


def test_csv_types_are_inferred_from_all_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["id,price,code", "1,2,3"])
    write_lines(tmp_path / "b.csv", ["id,price,code", "2,2.5,x"])
    df = scan_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("price", "double"), ("code", "string")]


def test_csv_infers_numeric_types_only_when_lossless(spark, tmp_path):
    string_cases = ["00123", "09:05", "2024-03-07", " 1", "+1", "12E3", "true", "1f"]
    string_cases += ["9" * 20, "0." + "1" * 18]
    numeric_cases = {
        "3000000000": 3_000_000_000,
        "7.250": 7.25,
        "1.0E-5": 1e-5,
        "-Infinity": -1e999,
    }
    header = [f"c.{i}" for i in range(len(string_cases) + len(numeric_cases))]
    lines = [
        header,
        [*string_cases, *numeric_cases],
        ["1"] * len(header),
        [""] * len(header),
    ]
    df = scan_csv(spark, write_lines(tmp_path / "a.csv", map(",".join, lines)))
    assert df.first() == (*string_cases, *numeric_cases.values())


def test_csv_files_are_split_unless_they_have_multiline_fields(
    splitting_session, tmp_path
):
    lines = ["size,text", *['5" disk,"a, \\"b\\""'] * 500]
    single_line_df = scan_csv(splitting_session, write_lines(tmp_path / "a.csv", lines))
    assert single_line_df.rdd.getNumPartitions() > 5 and single_line_df.count() == 500
    multiline_df = scan_csv(
        splitting_session, write_lines(tmp_path / "b.csv", [*lines, '5","c', 'd"'])
    )
    assert multiline_df.collect()[499:] == [('5" disk', 'a, "b"'), ('5"', "c\nd")]


def test_csv_schema_columns_are_resolved_by_name(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["extra,ZIP,id", "e,007,1", "f,,x"])
    df = scan_csv(spark, path, "id int, zip string")
    assert df.collect() == [(1, "007", "e"), (None, None, "f")]
    with pytest.raises(MissingColumnsError, match="price"):
        scan_csv(spark, path, "id int, price double")


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["one,two", "1,2"])
    write_lines(tmp_path / "b.csv", ["two,one", "2,1"])
    with pytest.raises(TASK_FAILURE_ERRORS, match="header"):
        scan_csv(spark, str(tmp_path), "one int, two int").collect()


def test_quoted_csv_fields_are_read_verbatim(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        [{"text": text, "padded": " x "} for text in EDGE_CASE_TEXTS],
    )
    rows = scan_csv(spark, path).collect()
    assert rows == [(text, " x ") for text in EDGE_CASE_TEXTS]


def test_json_schema_fields_must_exist_in_at_least_one_file(spark, tmp_path):
    write_json(tmp_path / "a.json", [{"id": i} for i in range(9)])
    (tmp_path / "b.json").write_text('{"id": 9,\n "box": {"size": 2}}')
    df, verify = scan_json_multiline(
        spark, str(tmp_path), "id int, box struct<size: int>"
    )
    assert dict(df.select("id", "box.size").collect()) == {
        **dict.fromkeys(range(9)),
        9: 2,
    }
    assert scan_json_multiline(spark, str(tmp_path)).rows.columns == ["box", "id"]
    partial_schema_df = scan_json_multiline(
        spark, str(tmp_path), "ID int", other_members="true"
    ).rows
    assert partial_schema_df.filter("ID = 9").first().asDict(True) == {
        "ID": 9,
        "box": {"size": 2},
    }
    missing_field_scan = scan_json_multiline(
        spark, str(tmp_path), "id int, name string"
    )
    missing_field_scan.rows.collect()
    with pytest.raises(MissingColumnsError, match="name"):
        missing_field_scan.verify()
    with unreadable(df.inputFiles()):
        verify()


def test_json_scan_with_schema_is_lazy_and_allows_all_null_fields(spark, tmp_path):
    path = write_json(tmp_path / "a.json", [{"id": None}])
    with unreadable([path]):
        scan_json_multiline(spark, path, "id int")
    df, verify = scan_json_multiline(spark, path, "id int")
    assert df.collect() == [(None,)]
    verify()


def test_large_unindented_json_is_read_in_full(spark, tmp_path):
    record = {"parts": [{"text": "x" * 10_000}, {"text": "y"}]}
    (tmp_path / "a.json").write_text(json.dumps([record] * 3600, indent=0))
    assert scan_json_multiline(spark, str(tmp_path / "a.json")).rows.count() == 3600


def test_truncated_json_file_raises(spark, tmp_path):
    write_json(tmp_path / "a.json", [{"id": i} for i in range(9)])
    (tmp_path / "b.json").write_text('[{"id": 1}, {"id"')
    with pytest.raises(TASK_FAILURE_ERRORS):
        scan_json_multiline(spark, str(tmp_path), "id int").rows.collect()


@pytest.fixture
def splitting_session(spark):
    """Return a session with a low maxPartitionBytes so that even small files are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    return session


def read_split_json_array(session, path):
    return scan_json_multiline(session, str(path), split_array="true").rows


@pytest.mark.parametrize(
    "text",
    [
        json.dumps(NESTED_RECORDS, indent=2, ensure_ascii=False),
        json.dumps(NESTED_RECORDS, indent="\t").replace("\n", "\r\n") + "\r\n",
        "[\n"
        + ",\n".join(map(json.dumps, NESTED_RECORDS)).replace(",\n", ",", 3)
        + "]",
    ],
    ids=["spaces", "tabs", "uneven lines"],
)
def test_json_array_is_split_across_tasks_when_enabled(
    splitting_session, tmp_path, text
):
    (tmp_path / "a.json").write_bytes(text.encode())
    df = read_split_json_array(splitting_session, tmp_path / "a.json")
    assert len(df.inputFiles()) > 1
    assert [row.asDict(True) for row in df.orderBy("id").collect()] == NESTED_RECORDS


def test_single_line_json_array_cannot_be_split(spark, tmp_path):
    with pytest.raises(ValueError, match="can't be split"):
        read_split_json_array(
            spark, write_lines(tmp_path / "a.json", [json.dumps(NESTED_RECORDS)])
        )


@pytest.mark.parametrize("end", ["\n  },", '"text"', "\n    ]"])
def test_truncated_json_array_raises_when_split(splitting_session, tmp_path, end):
    text = json.dumps(NESTED_RECORDS, indent=2)
    (tmp_path / "a.json").write_text(text[: text.rindex(end) + len(end)])
    with pytest.raises((ValueError, *TASK_FAILURE_ERRORS), match="cut off|MALFORMED"):
        read_split_json_array(splitting_session, tmp_path / "a.json").collect()


def test_text_scan_strips_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree\nfour")
    lines = [row.value for row in scan_text(spark, str(tmp_path)).collect()]
    assert lines == ["one", "", "two\rthree", "four"]


def test_database_range_partitions_cover_each_row_exactly_once(spark, tmp_path):
    rows = [(n * n - 500, f"row {n}" * 10) for n in range(1000)]
    db_dir = tmp_path / "odd name #1"
    db_dir.mkdir()
    path = write_database(
        db_dir / "a.db", "items (id INTEGER PRIMARY KEY, label TEXT)", rows
    )
    df = scan_database_table(spark, path, "items", split_bytes=16_384)
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(df.collect(), rows)


@pytest.mark.parametrize(
    "definition",
    [
        "t (id INTEGER PRIMARY KEY)",
        "t (id INTEGER PRIMARY KEY) WITHOUT ROWID",
        "t (_rowid_ INT)",
    ],
)
def test_database_scan_handles_extreme_or_missing_rowids(spark, tmp_path, definition):
    rows = [(-(2**63),), (0,), (2**63 - 1,)]
    write_database(tmp_path / "a.db", definition, rows)
    write_database(tmp_path / "empty.db", definition, [])
    assert_same_rows(
        scan_database_table(spark, str(tmp_path), split_bytes=3000).collect(), rows
    )


def test_mixed_type_database_columns_must_be_read_as_strings(spark, tmp_path):
    rows = [(1, 2.5, 7, b"\x00"), ("two", None, "007", None), (3.5, 4, 1.5, None)]
    path = write_database(
        tmp_path / "a.db", "t (id INT, price REAL, code, photo BLOB)", rows
    )
    with pytest.raises(TASK_FAILURE_ERRORS, match="id isn't all bigint"):
        scan_database_table(spark, path).collect()
    assert scan_database_table(spark, path, schema="ID string").collect() == [
        ("1", 2.5, "7", b"\x00"),
        ("two", None, "007", None),
        ("3.5", 4.0, "1.5", None),
    ]


@pytest.fixture
def in_an_object_store(monkeypatch):
    monkeypatch.setattr(sqlite, "full_uri", lambda spark, path: "s3a://made-up/folder")


@pytest.mark.usefixtures("in_an_object_store")
@pytest.mark.parametrize("head_bytes", [200, 8192])
def test_remote_databases_are_read_as_binary_files(
    spark, tmp_path, monkeypatch, head_bytes
):
    monkeypatch.setattr(sqlite, "_HEAD_BYTES", head_bytes)
    if head_bytes > 4096:
        monkeypatch.delattr(sqlite, "_describe")
    rows = [(i, "x" * 20_000) for i in range(3)]
    for row in rows:
        write_database(tmp_path / f"{row[0]}.db", "t (id INT, text TEXT)", [row])
    assert_same_rows(scan_database_table(spark, str(tmp_path)).collect(), rows)


@pytest.mark.usefixtures("in_an_object_store")
def test_remote_database_scan_rejects_schema_mismatch_and_oversized_files(
    spark, tmp_path, monkeypatch
):
    write_database(tmp_path / "a.db", "t (id INT)", [])
    write_database(tmp_path / "b.db", "t (id INT, more TEXT)", [])
    with pytest.raises(TASK_FAILURE_ERRORS, match="differs"):
        scan_database_table(spark, str(tmp_path)).collect()
    monkeypatch.setattr(sqlite, "MAX_REMOTE_BYTES", 100)
    with pytest.raises(ValueError, match="mounted"):
        scan_database_table(spark, str(tmp_path))


def test_task_copies_one_remote_database_at_a_time(tmp_path):
    write_database(tmp_path / "a.db", "t (text TEXT)", [["x" * 500_000]])
    content = (tmp_path / "a.db").read_bytes()
    batch = pa.record_batch({"content": [content] * 20})
    tracemalloc.start()
    try:
        text_lengths = [
            connection.execute("SELECT length(text) FROM t").fetchall()
            for _, connection in sqlite._connections([batch])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert text_lengths == [[(500_000,)]] * 20 and peak_bytes < 4 * len(content)


@pytest.mark.usefixtures("in_an_object_store")
def test_remote_databases_are_read_in_size_limited_batches(
    spark, tmp_path, monkeypatch
):
    sizes = list(enumerate([1_000_000] * 48 + [0, 1, 5_000]))
    for i, size in sizes:
        write_database(tmp_path / f"{i}.db", "t (id INT, text TEXT)", [(i, "x" * size)])
    original_connections = sqlite._connections

    def connect_with_batch_size_check(batches):
        for batch in batches:
            if batch.nbytes > 7_000_000:
                raise MemoryError(f"{batch.nbytes} bytes in one batch")
            yield from original_connections([batch])

    monkeypatch.setattr(sqlite, "_connections", connect_with_batch_size_check)
    df = scan_database_table(spark, str(tmp_path), path_column="file")
    actual_rows = df.selectExpr(
        "id", "length(text)", "substring_index(file, '/', -1)"
    ).collect()
    assert_same_rows(actual_rows, [(i, size, f"{i}.db") for i, size in sizes])


def test_database_scan_rejects_ambiguous_missing_or_mismatched_tables(spark, tmp_path):
    write_database(tmp_path / "a.db", "t (id INT)", [])
    write_database(tmp_path / "a.db", "other (id INT)", [])
    write_database(tmp_path / "b.db", "t (id INT, more TEXT)", [])
    for table, error_pattern in {
        None: "one table",
        "other": "'other'",
        "t": "differ",
    }.items():
        with pytest.raises(ValueError, match=error_pattern):
            scan_database_table(spark, str(tmp_path), table)


def test_landing_periods_cover_every_row_in_order(spark, sample_zone):
    raw_df = read_raw(spark, sample_zone, "car_transactions")
    period_stats = [
        period_df.selectExpr("min(landed_on)", "max(landed_on)", "count(*)").first()
        for period_df in split_by_landing(raw_df, 3).values()
    ]
    assert sum(row_count for *_, row_count in period_stats) == raw_df.count()
    assert (
        period_stats[0][1] < period_stats[1][0]
        and period_stats[1][1] < period_stats[2][0]
    )
