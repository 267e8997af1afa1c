"""Run flight punctuality and route-network jobs on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skylag.catalog import discover_queries
from skylag.jobs.delay_report import run_delay_report
from skylag.jobs.inputs import CsvInputs
from skylag.jobs.network_report import run_network_report
from skylag.presets import STUDY_YEAR
from skylag.sources import tables
from skylag.sources.sinks import Publisher, write_result
from skylag.sources.views import run_sql
from skylag.streaming.corrections import DailyUpdateCounts, LatestFlightState
from skylag.streaming.delays import MonthlyAirportDelay, RouteDelayLeaderboard
from skylag.streaming.episodes import DelayEpisodes
from skylag.streaming.feeds import flight_feed, update_feed
from skylag.streaming.services import ServiceRegistry
from skylag.timetable.fleet import run_fleet_report
from skylag.warehouse.corrected_flights import CorrectedFlights
from skylag.warehouse.delay_summary import CarrierDelaySummary
from skylag.warehouse.history import FlightHistory
from skylag.warehouse.ingest import FlightIngest
from skylag.warehouse.mart import FlightMart
from skylag.warehouse.yearly_table import YearlyFlightTable

_MAX_DISPLAY_ROWS = 200

# Streaming job name -> (job class, source stream reader, lookup table loaders).
_STREAMS = {
    "monthly-delay": (MonthlyAirportDelay, flight_feed, [tables.load_carriers]),
    "route-board": (RouteDelayLeaderboard, flight_feed, []),
    "services": (
        ServiceRegistry,
        flight_feed,
        [tables.load_carriers, tables.load_airports],
    ),
    "episodes": (DelayEpisodes, flight_feed, []),
    "daily-updates": (DailyUpdateCounts, update_feed, []),
    "latest-state": (LatestFlightState, update_feed, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.run(args)


def _cmd_delay_report(args: argparse.Namespace) -> None:
    """Run the nine delay analyses on CSV input and write the results and report."""
    _show(run_delay_report(_spark(), _build_csv_inputs(args), _build_publisher(args)))


def _cmd_network_report(args: argparse.Namespace) -> None:
    """Run the four network analyses on one year of CSV input and write the results and report."""
    _show(
        run_network_report(
            _spark(), _build_csv_inputs(args), args.year, _build_publisher(args)
        )
    )


def _cmd_fleet_report(args: argparse.Namespace) -> None:
    """Write each aircraft's flight legs and the utilization report."""
    _show(
        run_fleet_report(
            tables.load_flights(_spark(), args.data), _build_publisher(args)
        )
    )


def _cmd_list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a named query."""
    _write_or_show(discover_queries()[args.name](_spark(), args.data), args)


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run SQL over flights, carriers, airports, late_arrivals and late_departures."""
    _write_or_show(
        run_sql(tables.FlightTables.load(_spark(), args.data), args.question), args
    )


def _cmd_ingest(args: argparse.Namespace) -> None:
    """Ingest unprocessed CSV files from the inbox directory."""
    processed_count = FlightIngest(_spark(), args.table).load(
        args.inbox, args.max_files
    )
    print(f"files handled: {processed_count}")


def _cmd_build_table(args: argparse.Namespace) -> None:
    """Build the typed flights table partitioned by year, or reload a single year."""
    spark = _spark()
    table = YearlyFlightTable(spark, args.table)
    flights = tables.load_raw_flights(spark, args.data)
    if args.reload_year is None:
        table.create(flights)
    else:
        table.reload_year(flights, args.reload_year)


def _cmd_merge(args: argparse.Namespace) -> None:
    """Merge corrections into the flights table, creating it first if needed."""
    spark = _spark()
    flights = CorrectedFlights(spark, args.table)
    if not flights.table.version:
        flights.create(tables.load_flights(spark, args.data))
    flights.merge(tables.load_updates(spark, args.data))


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Apply corrections to the carrier delay summary table, creating it first if needed."""
    spark = _spark()
    summary = CarrierDelaySummary(spark, args.table)
    if not summary.totals.version:
        summary.create(tables.load_flights(spark, args.data))
    summary.apply(tables.load_updates(spark, args.data))


def _cmd_history(args: argparse.Namespace) -> None:
    """Apply corrections to the flight history table, creating it first if needed."""
    spark = _spark()
    history = FlightHistory(spark, args.table)
    if not history.table.version:
        history.create(tables.load_flights(spark, args.data))
    history.apply(tables.load_updates(spark, args.data))


def _cmd_publish_mart(args: argparse.Namespace) -> None:
    """Publish flights with carrier, airport and date dimensions, replacing any existing mart."""
    spark = _spark()
    FlightMart(spark, args.table).publish(tables.FlightTables.load(spark, args.data))


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming Parquet files."""
    job_class, read_stream, lookup_loaders = _STREAMS[args.job]
    if lookup_loaders and not args.data:
        raise SystemExit(f"the {args.job} stream needs --data for its lookups")
    spark = _spark()
    job = job_class(
        spark, args.table, *(load(spark, args.data) for load in lookup_loaders)
    )
    job.start(
        read_stream(spark, args.inbox, **dict(args.option)), every=args.every
    ).awaitTermination()


def _spark() -> SparkSession:
    """Get or create the session, leaving master, checkpoint directory, etc. to the deployment."""
    return (
        SparkSession.builder.appName("skylag")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _build_csv_inputs(args: argparse.Namespace) -> CsvInputs:
    return CsvInputs(args.flights, args.carriers, args.airports, args.null_text)


def _build_publisher(args: argparse.Namespace) -> Publisher:
    return Publisher(args.output, args.format, dict(args.option), args.mode)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_result(
            result, args.format, args.output, mode=args.mode, **dict(args.option)
        )
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skylag", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    add_command("delay-report", _cmd_delay_report, _add_report_arguments)
    network = add_command("network-report", _cmd_network_report, _add_report_arguments)
    network.add_argument("--year", type=int, default=STUDY_YEAR)
    fleet = add_command(
        "fleet-report", _cmd_fleet_report, _add_data_argument, _add_format_arguments
    )
    fleet.add_argument("--output", required=True, help="folder for the results")
    add_command("list", _cmd_list)
    query = add_command("query", _cmd_query, _add_data_argument, _add_result_arguments)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    add_command(
        "sql", _cmd_sql, _add_data_argument, _add_result_arguments
    ).add_argument("question")
    ingest = add_command(
        "ingest", _cmd_ingest, _add_inbox_argument, _add_table_argument
    )
    ingest.add_argument("--max-files", type=int, help="stop after this many files")
    build = add_command(
        "build-table", _cmd_build_table, _add_data_argument, _add_table_argument
    )
    build.add_argument("--reload-year", type=int, metavar="YEAR")
    add_command("merge", _cmd_merge, _add_data_argument, _add_table_argument)
    add_command("refresh", _cmd_refresh, _add_data_argument, _add_table_argument)
    add_command("history", _cmd_history, _add_data_argument, _add_table_argument)
    add_command(
        "publish-mart", _cmd_publish_mart, _add_data_argument, _add_table_argument
    )
    stream = add_command(
        "stream",
        _stream,
        _add_inbox_argument,
        _add_table_argument,
        _add_option_argument,
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--data", help="folder with the lookup tables")
    stream.add_argument("--every", help='keep running, at intervals such as "1 minute"')
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--flights", required=True, help="folder of <year>.csv files")
    parser.add_argument("--carriers", required=True, help="carrier lookup CSV file")
    parser.add_argument("--airports", required=True, help="airport lookup CSV file")
    parser.add_argument(
        "--null-text", default="", help="the field that means a missing value"
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    _add_format_arguments(parser)


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="folder for the result; else its start is shown"
    )
    _add_format_arguments(parser)


def _add_format_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    parser.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default="errorifexists",
        help="replace results that exist already",
    )
    _add_option_argument(parser)


def _add_option_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's writer or, for a stream, its reader",
    )


def _add_data_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of <table>.parquet")


def _add_inbox_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--inbox", required=True, help="folder in which files arrive")


def _add_table_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the stored table")
