"""The command line. A scheduler of your choice decides when these commands run."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeromart.functions.parsing import ISO_DATE_FORMAT
from aeromart.jobs import all_jobs
from aeromart.loading import increments, star, takeover
from aeromart.schemas import FEEDS
from aeromart.session import build_session
from aeromart.sources.csv_export import write_csv
from aeromart.sources.database import Database
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming import ingest, monitors
from aeromart.streaming.runner import finish

STREAM_STARTERS = {
    "files": ingest.stage_files,
    "bookings": ingest.type_first_bookings,
    "flights": ingest.extend_flight_dimension,
    "status-board": monitors.keep_status_board,
    "hourly-operations": monitors.count_hourly_operations,
    "feedback-alerts": monitors.raise_feedback_alerts,
    "disruptions": monitors.explain_disruptions,
}
TABLES = {
    table.name: table
    for table in (
        *star.WAREHOUSE_TABLES,
        *increments.MERGED_TABLES,
        *monitors.LIVE_TABLES,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aeromart", description="An airline passenger-experience warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function, needs_warehouse: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        if needs_warehouse:
            added.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        return added

    command(_jobs, needs_warehouse=False)

    run = command(_run, needs_warehouse=False)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--data",
        required=True,
        help="folder with the input tables, or a loaded warehouse",
    )
    run.add_argument(
        "--warehouse", help="where the job keeps its tables; scratch space by default"
    )
    run.add_argument("--load-nbr", type=int)
    run.add_argument("--jdbc-url")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    load = command(_load)
    load.add_argument(
        "--input",
        required=True,
        help="folder with passengers/, flights/, operations/ and delays/",
    )
    load.add_argument("--load-nbr", type=int, required=True)
    load.add_argument("--dob-format", default=ISO_DATE_FORMAT)
    load.add_argument(
        "--crlf",
        action="store_true",
        help="records end with CRLF, which occurs in no field",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on a faulty record instead of setting it aside",
    )

    take_over = command(_import)
    take_over.add_argument("--jdbc-url", required=True)
    take_over.add_argument("--dob-format", default=ISO_DATE_FORMAT)
    for feed in FEEDS:
        take_over.add_argument(
            f"--{feed.name}",
            required=True,
            metavar="TABLE",
            help="the feed's staging table",
        )

    command(_calendar).add_argument("--year", type=int, required=True)

    watch = command(_watch)
    watch.add_argument("stream", choices=STREAM_STARTERS)
    watch.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    watch.add_argument(
        "--every",
        help='interval such as "1 minute"; by default, handle what has arrived and end',
    )

    export = command(_export)
    export.add_argument("tables", nargs="+", choices=TABLES, metavar="table")
    target = export.add_mutually_exclusive_group(required=True)
    target.add_argument("--csv", help="folder in which each table gets a new subfolder")
    target.add_argument("--jdbc-url")

    command(_compact).add_argument("tables", nargs="+", choices=TABLES, metavar="table")
    return parser


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    print(
        "\n".join(
            f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Run one job."""
    job = all_jobs()[options.job]
    offered = {
        "warehouse_dir": options.warehouse,
        "load_nbr": options.load_nbr,
        "database": options.jdbc_url,
    }
    given = {name: value for name, value in offered.items() if value is not None}
    if unusable := given.keys() - inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unusable))}")
    spark = _get_session(options)
    if options.jdbc_url:
        given["database"] = Database(spark, options.jdbc_url)
    result = job(spark, options.data, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _load(options: argparse.Namespace) -> None:
    """Take a delivery of CSV files through staging, the typed layer and the star schema."""
    warehouse = star.load_delivery(
        _get_session(options),
        options.input,
        options.warehouse,
        options.load_nbr,
        line_end="\r\n" if options.crlf else None,
        dob_format=options.dob_format,
        strict=options.strict,
    )
    _show(star.warehouse_totals(warehouse))


def _import(options: argparse.Namespace) -> None:
    """Take over a database's all-text staging tables into staging and the typed layer."""
    database = Database(_get_session(options), options.jdbc_url)
    tables = {feed.name: getattr(options, feed.name) for feed in FEEDS}
    _show(
        takeover.import_staging(database, tables, options.warehouse, options.dob_format)
    )


def _calendar(options: argparse.Namespace) -> None:
    """Add a year to the date dimension."""
    days = star.load_calendar_year(_open_warehouse(options), options.year)
    _show(days.groupBy("year").count().orderBy("year"))


def _watch(options: argparse.Namespace) -> None:
    """Keep tables current from the files that appear in an inbox."""
    finish(
        STREAM_STARTERS[options.stream](
            _open_warehouse(options), options.inbox, options.every
        )
    )


def _export(options: argparse.Namespace) -> None:
    """Copy stored tables to CSV folders or append them to a database."""
    warehouse = _open_warehouse(options)
    for table in map(TABLES.get, options.tables):
        if options.csv:
            write_csv(warehouse.read(table), table, options.csv)
        else:
            Database(warehouse.spark, options.jdbc_url).append(
                table, warehouse.read(table)
            )


def _compact(options: argparse.Namespace) -> None:
    """Gather the loads of tables into one folder each, which makes them faster to read."""
    for name in options.tables:
        _open_warehouse(options).compact(TABLES[name])


def _get_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse.at(_get_session(options), options.warehouse)


def _show(rows: DataFrame) -> None:
    rows.show(40, truncate=40)
