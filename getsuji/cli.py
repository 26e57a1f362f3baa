"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import SparkSession

from getsuji.operators.ordered_export import export_in_order
from getsuji.plans.loading.extract import land_datasets, select_cells
from getsuji.plans.loading.load import (
    RAW,
    append_raw,
    replace_raw,
    replace_raw_by_header,
)
from getsuji.plans.mart import publish, refresh
from getsuji.plans.mart.exports import EXPORT_ORDER
from getsuji.plans.quality.files import validate_files
from getsuji.queries import QUERIES
from getsuji.session import create_session
from getsuji.sources.archive import (
    NATIONAL_AREA_CODE,
    SALES_TAB_CODE,
    read_table,
    stream_table,
)
from getsuji.sources.landing import list_hidden_names, read_whole_files
from getsuji.sources.scratch import temporary_scratch
from getsuji.sources.warehouse import Warehouse
from getsuji.streaming import figures, ingest, mart, monitors

RETRY_DELAY_SECONDS = 5 * 60

# Streaming job name -> (source table, function that starts the query).
STREAMS = {
    "staged": ("landed_files", ingest.maintain_staged),
    "mart": ("observations", mart.maintain_mart),
    "category-totals": ("observations", figures.maintain_category_totals),
    "revision-alerts": ("observations", figures.maintain_revision_alerts),
    "confirmations": ("observations", figures.maintain_confirmations),
    "label-register": ("observations", monitors.maintain_label_register),
    "daily-volume": ("observations", monitors.maintain_daily_volume),
    "feed-spells": ("load_log", monitors.maintain_feed_spells),
}

_PATH_OPTIONS = {
    "data": "folder of the input tables",
    "landing": "folder of the landed CSV files",
    "warehouse": "folder of the published tables",
}


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract one table and area from the provider's datasets to CSV files in the landing folder."""
    cells = select_cells(
        read_table(spark, args.data, "source_cells"), args.tab_code, args.area_code
    )
    land_datasets(cells, args.landing)


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Validate landed files before loading. Fail on hidden files, invalid headers, bad lines or files with no rows."""
    invalid_files = validate_files(read_whole_files(spark, args.landing)).where(
        "verdict != 'ok'"
    )
    for name in (hidden_names := list_hidden_names(spark, args.landing)):
        print(f"hidden from loads: {name}")
    if count := invalid_files.count() + len(hidden_names):
        invalid_files.select("object_name", "verdict", "good_lines", "bad_lines").show(
            truncate=False
        )
        raise SystemExit(f"unsound files: {count}")


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the landed files into the raw table and print its row count."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.append:
        print(append_raw(warehouse, args.landing))
    elif args.by_header:
        print(
            replace_raw_by_header(
                warehouse, read_whole_files(spark, args.landing)
            ).count()
        )
    else:
        print(replace_raw(warehouse, args.landing).count())


def _run_stage(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the staged table from the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    publish.publish_staged(warehouse, warehouse.table(RAW).read())


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh from the landed files to the mart and print a summary of each table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.extract_from:
        cells = select_cells(read_table(spark, args.extract_from, "source_cells"))
        refresh.refresh_from_source(warehouse, cells, args.landing, args.retry_delay)
    elif args.one_step:
        refresh.refresh_in_one_step(warehouse, args.landing, args.retry_delay)
    else:
        refresh.refresh_step_by_step(warehouse, args.landing, args.retry_delay)
    refresh.summarise_tables(warehouse).show()


def _run_expose(spark: SparkSession, args: Namespace) -> None:
    """Register a catalog view that always points to the latest version of a table."""
    Warehouse(spark, args.warehouse).table(args.table).expose(args.view)


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a published table to a new folder, sorted and numbered."""
    export_in_order(
        Warehouse(spark, args.warehouse).table(args.table).read(),
        EXPORT_ORDER[args.table],
        args.folder,
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update tables from an input table, resuming from the job's last checkpoint."""
    table, start_query = STREAMS[args.job]
    start_query(
        stream_table(spark, args.data, table),
        Warehouse(spark, args.warehouse),
        args.every,
    ).awaitTermination()


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Stage new and overwritten files from the landing folder, processing each file version once."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.every:
        ingest.watch_landing_folder(
            warehouse, args.landing, args.every
        ).awaitTermination()
    else:
        ingest.stage_new_versions(warehouse, args.landing)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the input tables and show its first rows or write the full result to Parquet."""
    query = QUERIES[args.name]
    if args.warehouse and "warehouse" not in signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores no tables; use --output to keep its result"
        )
    result = (
        query(spark, args.data, Warehouse(spark, args.warehouse))
        if args.warehouse
        else query(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List warehouse folders from earlier runs that no table or view references. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).obsolete_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="getsuji",
        description="Load, publish, audit and analyse monthly statistics.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_OPTIONS[path_arg])
        return subparser

    extract_parser = add_command("extract", _run_extract, "data", "landing")
    extract_parser.add_argument(
        "--tab-code", default=SALES_TAB_CODE, help="the table to take (default: sales)"
    )
    extract_parser.add_argument(
        "--area-code",
        default=NATIONAL_AREA_CODE,
        help="the area to take (default: the nation)",
    )

    add_command("check", _run_check, "landing")
    load_mode = add_command(
        "load", _run_load, "landing", "warehouse"
    ).add_mutually_exclusive_group()
    load_mode.add_argument(
        "--by-header",
        action="store_true",
        help="find the columns by name instead of by position",
    )
    load_mode.add_argument(
        "--append", action="store_true", help="keep the rows of earlier loads"
    )
    add_command("stage", _run_stage, "warehouse")

    refresh_parser = add_command("refresh", _run_refresh, "landing", "warehouse")
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before the one retry",
    )
    refresh_mode = refresh_parser.add_mutually_exclusive_group()
    refresh_mode.add_argument(
        "--one-step", action="store_true", help="retry the four tables as one unit"
    )
    refresh_mode.add_argument(
        "--extract-from",
        metavar="DATA",
        help="first land national sales from these input tables",
    )

    expose_parser = add_command("expose", _run_expose, "warehouse")
    expose_parser.add_argument("table")
    expose_parser.add_argument("view")

    export_parser = add_command("export", _run_export, "warehouse")
    export_parser.add_argument("table", choices=EXPORT_ORDER)
    export_parser.add_argument("folder")

    stream_parser = add_command("stream", _run_stream, "data", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    for command_parser in (
        stream_parser,
        add_command("watch", _run_watch, "landing", "warehouse"),
    ):
        command_parser.add_argument(
            "--every",
            help='an interval such as "5 minutes" (default: stop when caught up)',
        )

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    query_parser.add_argument(
        "--warehouse",
        help="where a query that stores tables keeps them (default: scratch space)",
    )
    add_command("obsolete", _run_obsolete, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("getsuji").setLevel(logging.INFO)
    with temporary_scratch():
        args.run(spark or create_session(), args)
