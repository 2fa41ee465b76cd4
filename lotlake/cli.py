"""Load, update, query and export the lake from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.feeds import transactions
from lotlake.ingest.databases import STATUS_MISSING, load_database_tables
from lotlake.ingest.datasets import KNOWN_DATASETS, Dataset
from lotlake.ingest.loading import FAILED, ingest_folder
from lotlake.lake import exports
from lotlake.lake.compaction import compact
from lotlake.lake.inventory import build_column_inventory
from lotlake.lake.publishing import SESSION_CATALOG, CatalogTarget
from lotlake.lake.tables import Lake, UnknownTableError
from lotlake.plans import all_queries
from lotlake.plans.deliveries.transaction_table import merge_delivery
from lotlake.session import build_session
from lotlake.sources.raw import LANDED_ON
from lotlake.sources.sqlite import scan_database_table
from lotlake.streaming import appends, dashboards, sessions
from lotlake.streaming.refresh import refresh_lake

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 50
INCREMENTAL_JOBS = {
    "web_logs": appends.append_web_logs,
    "social_posts": appends.append_social_posts,
    "ad_events": appends.append_ad_events,
    "visitor_sessions": sessions.update_visitor_sessions,
    "hourly_campaign_kpis": dashboards.update_campaign_kpis,
    "error_alerts": dashboards.update_error_alerts,
    "brand_sentiment": dashboards.update_brand_sentiment,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return arguments.run(spark, arguments) or 0
    except (AnalysisException, UnknownTableError) as error:
        logger.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lotlake", description=__doc__)
    parser.add_argument(
        "--database", default="lake", help="the lake's database in the catalog"
    )
    parser.add_argument(
        "--location", help="the lake's folder; by default in Spark's warehouse"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_repeatable_option(
        subparser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
    ) -> None:
        metavars = tuple(metavar.split())
        subparser.add_argument(
            flag,
            nargs=len(metavars),
            action="append",
            default=[],
            metavar=metavars,
            help=help_text,
        )

    feeds = ", ".join(KNOWN_DATASETS)
    ingest = add_command("ingest", _ingest)
    ingest.add_argument("folder")
    add_repeatable_option(
        ingest,
        "--feed",
        "STEM FEED",
        f"clean files with this stem like one of: {feeds}",
    )
    add_repeatable_option(
        ingest,
        "--option",
        "STEM NAME VALUE",
        "a reader option for them, such as sep ';'",
    )
    add_repeatable_option(
        ingest, "--source-table", "STEM TABLE", "the table to read from these databases"
    )

    load_tables = add_command("load-tables", _load_tables)
    load_tables.add_argument("files", help="a SQLite file or a folder of them")
    load_tables.add_argument("tables", nargs="+")
    add_repeatable_option(
        load_tables, "--feed", "TABLE FEED", f"clean this table like one of: {feeds}"
    )

    add_command("refresh", _refresh).add_argument("folder")

    follow = add_command("follow", _append_feed)
    follow.add_argument("table", choices=INCREMENTAL_JOBS)
    follow.add_argument("folder")
    add_repeatable_option(
        follow,
        "--option",
        "NAME VALUE",
        "a reader option, such as maxBytesPerTrigger 500g",
    )

    merge = add_command("merge", _merge)
    merge.add_argument("files", help="a SQLite file or a folder of them")
    merge.add_argument(
        "landed_on", type=date.fromisoformat, help="the day on which they arrived"
    )
    merge.add_argument(
        "--source-table", help="the table to read, if the files hold several"
    )
    merge.add_argument(
        "--name", help="tells deliveries of one day apart; a name is merged once"
    )

    compaction = add_command("compact", _compact)
    compaction.add_argument("table")
    compaction.add_argument("partition_by")

    tables = add_command("tables", _list_tables)
    tables.add_argument(
        "--columns", action="store_true", help="with their columns, rows and nulls"
    )

    publish = add_command("publish", _publish)
    publish.add_argument("namespace")
    publish.add_argument("tables", nargs="+")
    publish.add_argument(
        "--catalog", default=SESSION_CATALOG, help="any catalog of the session"
    )
    publish.add_argument(
        "--format", default="parquet", help="the format of the new tables"
    )

    export = add_command("export", _export)
    export.add_argument("table")
    export.add_argument("folder")
    export.add_argument("--format", choices=["json", "csv"], default="json")

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")

    report = add_command("report", _run_report)
    report.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument(
        "data_dir", nargs="?", help="a raw zone to read instead of the lake"
    )
    report.add_argument(
        "--keep-tables",
        action="store_true",
        help="store the tables that the job builds in this lake rather than in a scratch one",
    )

    for query_parser in (sql, report):
        query_parser.add_argument(
            "--into", help="store all rows as this table instead of a preview"
        )
    return parser


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load each entry of a landing folder, overwriting its table."""
    datasets = _get_datasets(arguments)
    for stem, table in arguments.source_table:
        datasets[stem] = replace(datasets.get(stem, Dataset()), source_table=table)
    for stem, name, value in arguments.option:
        dataset = datasets.get(stem, Dataset())
        datasets[stem] = replace(dataset, options={**dataset.options, name: value})
    report_df = ingest_folder(_get_lake(spark, arguments), arguments.folder, datasets)
    _show_all(report_df)
    return 0 if report_df.filter(F.col("status") == FAILED).isEmpty() else 1


def _load_tables(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the given tables from SQLite files, overwriting their lake tables."""
    lake = _get_lake(spark, arguments)
    report_df = load_database_tables(
        lake, arguments.files, arguments.tables, _get_datasets(arguments)
    )
    _show_all(report_df)
    return 0 if report_df.filter(F.col("status") == STATUS_MISSING).isEmpty() else 1


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest new files from all four feeds and refresh their dashboards."""
    _show_all(refresh_lake(_get_lake(spark, arguments), arguments.folder))


def _append_feed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update a table from the new files in a feed's folder."""
    job = INCREMENTAL_JOBS[arguments.table]
    job(_get_lake(spark, arguments), arguments.folder, **dict(arguments.option))


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a delivery of transactions into their table and the sales summary."""
    source_df = scan_database_table(
        spark, arguments.files, arguments.source_table, transactions.SCHEMA
    )
    delivery_df = source_df.withColumn(LANDED_ON, F.lit(arguments.landed_on))
    delivery_name = arguments.name or arguments.landed_on.isoformat()
    merge_delivery(
        _get_lake(spark, arguments), delivery_df, delivery_name, with_summary=True
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small files of an append-only table."""
    file_counts_df = compact(
        _get_lake(spark, arguments), arguments.table, arguments.partition_by
    )
    file_counts_df.orderBy(arguments.partition_by).show(file_counts_df.count())


def _list_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the lake's tables."""
    if arguments.columns:
        _show_all(build_column_inventory(_get_lake(spark, arguments)))
    else:
        print(*_get_lake(spark, arguments).tables(), sep="\n")


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy tables into a catalog, namespace and format where other engines can query them."""
    lake = _get_lake(spark, arguments)
    target = CatalogTarget(
        spark, arguments.catalog, arguments.namespace, arguments.format
    )
    for table in arguments.tables:
        target.replace_unless_empty(lake.read(table), table)
    _show_all(target.inventory())


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a full table to a folder, overwriting the previous export, and print the path."""
    lake = _get_lake(spark, arguments)
    if arguments.format == "json":
        print(exports.export_json_records(lake, arguments.table, arguments.folder))
    else:
        print(exports.export_csv(lake.read(arguments.table), arguments.folder))


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL statement against the lake's tables."""
    _save_or_show(_get_lake(spark, arguments).sql(arguments.statement), arguments)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report on the lake or on a raw zone."""
    query = all_queries()[arguments.name]
    parameters = inspect.signature(query).parameters
    if "data_dir" in parameters and not arguments.data_dir:
        raise SystemExit(f"{arguments.name} works on uncleaned rows; name a raw zone")
    if "lake" in parameters and arguments.keep_tables:
        query = partial(query, lake=_get_lake(spark, arguments))
    _save_or_show(
        query(spark, arguments.data_dir or _get_lake(spark, arguments)), arguments
    )


def _get_datasets(arguments: argparse.Namespace) -> dict[str, Dataset]:
    if unknown_feeds := {feed for _, feed in arguments.feed} - KNOWN_DATASETS.keys():
        raise SystemExit(
            f"{sorted(unknown_feeds)} aren't among the feeds {list(KNOWN_DATASETS)}"
        )
    overrides = {
        name: replace(KNOWN_DATASETS[feed], source_table=None)
        for name, feed in arguments.feed
    }
    return KNOWN_DATASETS | overrides


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.into:
        _get_lake(df.sparkSession, arguments).replace(df, arguments.into)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _get_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    return Lake(spark, arguments.database, arguments.location)
