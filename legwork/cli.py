"""Command-line interface: one subcommand per job, and `query NAME` for named queries.

Options are derived from each function's signature, so jobs can be registered without a wrapper.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from legwork.jobs import (
    dimensions,
    exports,
    ingest,
    legs,
    migration,
    network,
    rebuild,
    streams,
    sync,
    vehicles,
)
from legwork.plans.catalog import discover_queries
from legwork.runtime.scratch import tidying
from legwork.runtime.session import build_session
from legwork.schemas import WATCH_LIST_SCHEMA
from legwork.sources.database import Database
from legwork.sources.staging import StagingArea
from legwork.sources.timetable_feed import TimetableFeed
from legwork.sources.warehouse import Warehouse
from legwork.streaming.sinks import Progress

JOBS = (
    migration.migrate,
    migration.bootstrap,
    dimensions.snapshot_cities,
    dimensions.snapshot_routes,
    dimensions.load_snapshots,
    dimensions.refresh_dimensions,
    dimensions.rekey_cities,
    dimensions.build_route_history,
    ingest.list_pending,
    ingest.parse_responses,
    ingest.stage_responses,
    ingest.load_staged,
    ingest.load_changed,
    ingest.daily_ingest,
    rebuild.rebuild_from_responses,
    vehicles.upsert_vehicles,
    vehicles.sketch_vehicles,
    exports.export_clean_pings,
    exports.export_ordered_pings,
    exports.export_timetable,
    exports.check_timetable,
    network.audit_responses,
    network.build_stops,
    network.merge_stops,
    network.build_roads,
    network.merge_roads,
    network.check_roads,
    legs.detect_legs,
    legs.detect_legs_from_map_responses,
    legs.load_and_refresh_legs,
    legs.build_paths,
    legs.train_leg_times,
    sync.sync_database,
    streams.stream_staged_files,
    streams.stream_responses,
    streams.stream_legs,
    streams.stream_positions,
    streams.stream_route_speeds,
    streams.stream_sessions,
    streams.stream_stop_activity,
)

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "source": {
        "metavar": "DIR",
        "help": "folder of the tables to read; may be the warehouse itself",
    },
    "warehouse": {"metavar": "DIR", "help": "folder of the tables to write"},
    "staging": {"metavar": "DIR", "help": "folder of staged CSV files"},
    "progress": {
        "metavar": "DIR",
        "help": "folder in which the stream remembers how far it has come",
    },
    "feed": {"metavar": "DIR", "help": "folder of the timetable feed"},
    "interval": {
        "metavar": "DURATION",
        "help": 'keep running, with a micro-batch every "1 minute", say',
    },
    "database": {"metavar": "URL", "help": "JDBC url of the database"},
    "watch_list": {
        "nargs": "+",
        "metavar": "CITY",
        "help": "cities whose pings are fetched",
    },
    "data_dir": {"metavar": "DIR", "help": "folder of the tables to read"},
    "staging_dir": {
        "metavar": "DIR",
        "help": "folder of staged CSV files, in place of the table staged_files",
    },
    "legs_dir": {
        "metavar": "DIR",
        "help": "warehouse whose stored legs are used, in place of computing them",
    },
    "url": {"help": "JDBC url of the database"},
    "today": {**_DATE, "help": "date of the run"},
    "menu_day": {**_DATE, "help": "day whose route menus are read"},
    "since": {**_DATE, "help": "first day to look at"},
    "day": _DATE,
    "days": {**_DATE, "nargs": "+", "help": "days to process; all by default"},
    "cities": {"nargs": "+", "metavar": "CITY"},
    "update_cities": {"action": argparse.BooleanOptionalAction},
    "update_routes": {"action": argparse.BooleanOptionalAction},
    "radius": {
        "type": float,
        "metavar": "METRES",
        "help": "how far from a stop or road a ping may be",
    },
    "stopping_speed": {
        "type": int,
        "metavar": "KMH",
        "help": "highest speed that counts as stopping",
    },
    "change_seconds": {
        "type": int,
        "metavar": "SECONDS",
        "help": "least time for changing vehicles",
    },
    "walking_metres": {
        "type": float,
        "metavar": "METRES",
        "help": "how far people walk to a stop",
    },
    "tolerance": {"type": float, "metavar": "METRES"},
    "max_silence": {
        "type": int,
        "metavar": "SECONDS",
        "help": "longest gap between pings that a path bridges",
    },
    "clip": {
        "action": argparse.BooleanOptionalAction,
        "help": "cut the roads to the city limits",
    },
    "min_route_days": {
        "type": int,
        "help": "vehicle days that a route needs to be its own norm",
    },
    "tags": {"nargs": "+", "metavar": "TAG"},
    "count": {"type": int, "help": "rows per city and day"},
    "max_delay": {
        "metavar": "DURATION",
        "help": 'how late a ping may come, such as "4 days"; any by default',
    },
}


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name == "spark":
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            required=required,
            default=parameter.default,
            **OPTIONS[parameter.name],
        )
        if parameter.name == "progress":
            subparser.add_argument("--interval", **OPTIONS["interval"])
    return subparser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="legwork", description="Public-transport GPS analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_subparsers = subparsers.add_parser(
        "query", help="Run a named query."
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        subparser = _add_command(query_subparsers, name, query)
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="new folder for the result; without it a sample is shown",
        )
    return parser


def _resolve_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    factories = {
        "source": lambda path: Warehouse(spark, path),
        "warehouse": lambda path: Warehouse(spark, path),
        "staging": lambda path: StagingArea(spark, path),
        "progress": lambda path: Progress(path, args.interval),
        "feed": lambda path: TimetableFeed(spark, path),
        "database": lambda url: Database(spark, url),
        "watch_list": lambda cities: spark.createDataFrame(
            [(city,) for city in cities], WATCH_LIST_SCHEMA
        ),
    }
    available_args = vars(args) | {"spark": spark}
    kwargs = {
        name: available_args[name]
        for name in inspect.signature(args.function).parameters
    }
    return {
        name: factories[name](value) if name in factories else value
        for name, value in kwargs.items()
    }


def _handle_result(result: object, args: argparse.Namespace) -> None:
    """Await a stream's termination, or write or show a query's result. Batch jobs need no further handling."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif "output" not in args:
        return
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with tidying(spark):
        _handle_result(args.function(**_resolve_arguments(spark, args)), args)
