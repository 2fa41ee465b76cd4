"""Tests for full loads from a landing folder. All files, including corrupt ones, are synthetic."""

from pathlib import Path

import pytest

from lotlake.ingest.databases import load_database_tables
from lotlake.ingest.datasets import Dataset
from lotlake.ingest.features import export_numeric_features
from lotlake.ingest.loading import ingest_folder, load_dataset
from lotlake.operators.cleaning import MissingColumnsError
from tests.files import write_csv, write_database, write_json, write_lines, write_sales
from tests.rows import ad, log_line, make_passenger, make_post, make_sale


def collect_statuses(report_df):
    return {row.entry: (row.status, row.rows_written) for row in report_df.collect()}


def test_ingest_folder_loads_mixed_formats_idempotently(lake, tmp_path):
    write_csv(
        tmp_path / "ad_events.csv", [ad(), ad(), ad(ad_id=None), ad(ad_id="AD-2")]
    )
    write_sales(
        tmp_path / "car_transactions.db",
        [make_sale(), make_sale(amount=900), make_sale(transaction_id=2)],
    )
    write_lines(tmp_path / "web_logs.txt", [log_line(), "junk", log_line()])
    (tmp_path / "social_posts.json").mkdir()
    for part, likes in enumerate([7, "12", "many"]):
        rows = [make_post(engagement_metrics={"likes": likes})]
        write_json(tmp_path / "social_posts.json" / f"{part}.json", rows)
    write_lines(tmp_path / "stock.csv", ["model,units", "Mini,3", "Mini,3"])
    write_database(tmp_path / "dealers.db", "anything (id INTEGER)", [(1,)])
    write_lines(tmp_path / "returns.csv", ["id,reason"])
    for name in (
        "blank.csv",
        "blank_db.db",
        "blank_json.json",
        "notes.xml",
        "old.CSV",
        "csv",
    ):
        (tmp_path / name).touch()

    for _ in range(2):
        assert collect_statuses(ingest_folder(lake, str(tmp_path))) == {
            **dict.fromkeys(["ad_events.csv", "car_transactions.db"], ("written", 2)),
            **dict.fromkeys(["web_logs.txt", "stock.csv"], ("written", 2)),
            "social_posts.json": ("written", 3),
            "dealers.db": ("written", 1),
            **dict.fromkeys(["returns.csv", "blank.csv"], ("empty", 0)),
            **dict.fromkeys(["blank_db.db", "blank_json.json"], ("empty", 0)),
            **dict.fromkeys(["notes.xml", "old.CSV", "csv"], ("unsupported", 0)),
        }
    assert len(lake.tables()) == 6
    assert lake.read("stock").dtypes == [("model", "string"), ("units", "int")]
    assert lake.sql("SELECT sum(amount) FROM car_transactions").first()[0] == 1900
    assert sorted(row.likes for row in lake.read("social_posts").collect()) == [
        0,
        7,
        12,
    ]


def test_failed_and_empty_loads_preserve_tables_and_do_not_block_other_loads(
    lake, tmp_path
):
    write_csv(tmp_path / "ad_events.csv", [ad()])
    write_json(tmp_path / "social_posts.json", [make_post()])
    write_lines(tmp_path / "web_logs.txt", [log_line()])
    ingest_folder(lake, str(tmp_path))

    write_lines(tmp_path / "ad_events.csv", ["ad_id", "AD-1"])
    (tmp_path / "social_posts.json").write_text('[{"action": ')
    for name in ("web_logs.txt", "twin.txt", "Twin.csv", "no good.txt", "fine.txt"):
        write_lines(tmp_path / name, ["junk"])
    report_df = ingest_folder(lake, str(tmp_path))

    failed_files = [
        "ad_events.csv",
        "social_posts.json",
        "twin.txt",
        "Twin.csv",
        "no good.txt",
    ]
    assert collect_statuses(report_df) == {
        **dict.fromkeys(failed_files, ("failed", 0)),
        "web_logs.txt": ("empty", 0),
        "fine.txt": ("written", 1),
    }
    assert "campaignid" in report_df.filter("entry = 'ad_events.csv'").first().error
    assert {
        table: lake.read(table).count() for table in lake.tables()
    } == dict.fromkeys(["ad_events", "fine", "social_posts", "web_logs"], 1)


@pytest.mark.parametrize(
    ("name", "write", "row"),
    [
        ("ad_events.csv", write_csv, ad()),
        ("car_transactions.db", write_sales, make_sale()),
        ("social_posts.json", write_json, make_post()),
    ],
)
def test_missing_column_error_includes_column_name(lake, tmp_path, name, write, row):
    missing_column = list(row)[1]
    path = write(
        tmp_path / name, [{key: row[key] for key in row if key != missing_column}]
    )
    with pytest.raises(MissingColumnsError, match=missing_column):
        load_dataset(lake, path)


def test_non_numeric_ids_fail_load_instead_of_being_deduplicated(lake, tmp_path):
    write_sales(
        tmp_path / "car_transactions.db",
        [make_sale(transaction_id=key) for key in "ab"],
    )
    assert collect_statuses(ingest_folder(lake, str(tmp_path))) == {
        "car_transactions.db": ("failed", 0)
    }


def test_custom_dataset_applies_transform_and_partitioning(lake, tmp_path):
    path = write_lines(tmp_path / "stock.csv", ["model;units", "Mini;3", "Maxi;0"])
    in_stock_dataset = Dataset(
        "model string, units int",
        lambda df: df.filter("units > 0"),
        partition_by="model",
        options={"sep": ";"},
    )
    loaded_df = load_dataset(lake, path, {"stock": in_stock_dataset})
    assert loaded_df.select("model", "units").collect() == [("Mini", 3)]
    assert lake.entry("stock").partitions() == {"model=Mini"}


def test_imputed_features_overwrite_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "exports")
    for ages in ([1, 2, None], [10, 20, 30, 40, None]):
        path = write_csv(
            tmp_path / "passengers.csv", [make_passenger(age=age) for age in ages]
        )
        exported_df = export_numeric_features(spark, path, export_dir)
    assert sorted(row.age for row in exported_df.collect()) == [10, 20, 30, 30, 40]
    (csv_file,) = Path(export_dir).glob("*.csv")
    assert csv_file.read_text().splitlines()[::5] == [
        "age,fare,parch,pclass,sibsp,survived",
        "30.0,7.25,0,3,0,0",
    ]


def test_default_load_preserves_multiline_csv_fields(lake, tmp_path):
    path = write_csv(tmp_path / "ad_events.csv", [ad(car_name="Two\nLines")])
    assert load_dataset(lake, path).select("car_name", "country").collect() == [
        ("Two\nLines", "Farland")
    ]


def test_requested_tables_are_loaded_from_multiple_database_files(
    spark, lake, tmp_path
):
    for name in ("a.db", "b.db"):
        write_sales(tmp_path / name, [make_sale(first_name=None)])
        write_database(
            tmp_path / name, "notes (id INT, text TEXT)", [(2**63 - 1, ""), (1, None)]
        )
        write_database(tmp_path / name, "returns (id INT)", [])
        write_database(tmp_path / name, "unnamed (id INT)", [(1,)])
    for table in ("dealers", "returns"):
        lake.replace(spark.range(7), table)
    requested_tables = ["dealers", "car_transactions", "notes", "returns"]
    assert load_database_tables(lake, str(tmp_path), requested_tables).collect() == [
        ("dealers", "missing", 0, 0, 0, 0),
        ("car_transactions", "written", 2, 1, 12, 1),
        ("notes", "written", 4, 4, 2, 2),
        ("returns", "empty", 0, 0, 0, 0),
    ]
    assert [lake.read(table).count() for table in lake.tables()] == [1, 7, 4, 7]
    assert (2**63 - 1, "") in lake.read("notes").collect()
