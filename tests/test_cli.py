"""End-to-end tests that run CLI commands in sequence on one lake. All input files are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

import lotlake
from lotlake.cli import main
from tests.files import write_database, write_lines, write_sales
from tests.rows import log_line, make_sale


@pytest.fixture
def run(lake, capsys):
    def run_command(*args):
        exit_code = main(["--database", lake.database, *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_ingest_query_and_export(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_sales(
        landing_dir / "shop.db",
        [make_sale(country=None), make_sale(country=None)],
        table="purchases",
    )
    assert run("ingest", landing_dir, "--feed", "shop", "car_transactions")[0] == 0
    assert run("tables") == (0, "shop\n")
    assert run("sql", "SELECT country FROM shop")[1].count("Unknown") == 1
    for file_format in ("json", "csv"):
        _, export_dir = run("export", "shop", tmp_path / "out", "--format", file_format)
        assert any(
            "Unknown" in file.read_text()
            for file in Path(export_dir.strip()).glob("part-*")
        )


def test_failures_return_nonzero_exit_code(run, tmp_path):
    write_lines(tmp_path / "ad_events.csv", ["ad_id", "1"])
    assert run("ingest", tmp_path)[0] == 1
    assert run("export", "nothing", tmp_path / "out")[0] == 1
    assert run("sql", "SELECT * FROM nothing")[0] == 1


def test_follow_and_compact(run, lake, tmp_path):
    for name in ("a.txt", "b.txt"):
        write_lines(tmp_path / name, [log_line()])
    run("follow", "web_logs", tmp_path, "--option", "maxFilesPerTrigger", 1)
    assert len(lake.read("web_logs").inputFiles()) == 2
    run("compact", "web_logs", "date")
    assert (lake.read("web_logs").count(), len(lake.read("web_logs").inputFiles())) == (
        2,
        1,
    )


def test_merge_refreshes_sales_summary(run, lake, tmp_path):
    run("merge", write_sales(tmp_path / "a.db", [make_sale()]), "2024-03-08")
    run("merge", write_sales(tmp_path / "b.db", [make_sale(amount=1200)]), "2024-03-09")
    assert lake.sql("SELECT transactions, revenue FROM sales_summary").collect() == [
        (1, 1200)
    ]


def test_report_can_be_saved_as_table(run, lake, sample_zone):
    assert run("report", "word_frequencies", sample_zone, "--into", "words") == (0, "")
    assert lake.read("words").count() == 100


def test_reports_read_from_lake_unless_raw_zone_is_required(run, tmp_path):
    write_sales(tmp_path / "car_transactions.db", [make_sale(amount=4321)])
    run("ingest", tmp_path)
    assert "4321.0" in run("report", "sales_trend")[1]
    with pytest.raises(SystemExit, match="raw zone"):
        run("report", "quality_report")


def test_job_persists_tables_only_with_keep_tables_flag(run, lake, sample_zone):
    run("report", "route_landing_files", sample_zone)
    assert lake.tables() == []
    run("report", "route_landing_files", sample_zone, "--keep-tables")
    assert lake.tables() == ["files_seen"]


def test_ingest_accepts_reader_options_and_source_tables(run, lake, tmp_path):
    write_lines(tmp_path / "stock.csv", ["model;units", "Mini;3"])
    write_sales(tmp_path / "shop.db", [make_sale(country=None)], table="purchases")
    db_path = write_database(tmp_path / "shop.db", "other (id INT)", [(1,)])
    ingest_args = (
        "--feed",
        "shop",
        "car_transactions",
        "--source-table",
        "shop",
        "purchases",
    )
    assert (
        run("ingest", tmp_path, "--option", "stock", "sep", ";", *ingest_args)[0] == 0
    )
    assert lake.read("stock").collect() == [("Mini", 3)]
    load_args = ("--feed", "purchases", "car_transactions")
    assert run("load-tables", db_path, "purchases", "absent", *load_args)[0] == 1
    assert (
        lake.read("shop").first().country
        == lake.read("purchases").first().country
        == "Unknown"
    )
    assert (
        "model,units"
        in run("publish", "from_the_command_line", "stock", "--format", "orc")[1]
    )


def test_follow_resumes_from_checkpoint_in_new_process(
    run, lake, tmp_path, monkeypatch
):
    (landing_dir := tmp_path / "inbox").mkdir()
    write_lines(landing_dir / "a.txt", [log_line()])
    run("follow", "web_logs", landing_dir)
    write_lines(landing_dir / "b.txt", [log_line()])
    monkeypatch.setenv("PYTHONPATH", str(Path(lotlake.__file__).parents[1]))
    command = [
        "-m",
        "lotlake",
        "--location",
        lake.location,
        "follow",
        "web_logs",
        landing_dir,
    ]
    subprocess.run([sys.executable, *command], cwd=tmp_path, check=True, timeout=600)
    assert lake.sql("SELECT count(*) FROM web_logs").collect() == [(2,)]
