"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from furrow.catalog import QUERIES
from furrow.plans.daily import reconcile_zones, run_day
from furrow.plans.repair import repair_day
from furrow.plans.satellite import land_catalogue, run_satellite
from furrow.plans.scene_download import run_imagery
from furrow.plans.warehouse import build_warehouse, check_warehouse
from furrow.sources.database import Database
from furrow.sources.folder import Folder, Source
from furrow.sources.http import HttpClient
from furrow.sources.imagery import HttpImageryService, RecordedImageryService
from furrow.sources.services import HttpService, RecordedService, Service
from furrow.sources.stored import StoredTable
from furrow.sources.tiff import read_bands
from furrow.streaming.conditions import DailyWeather, FrostEvents, LatestSoilClimate
from furrow.streaming.payloads import FeedPairing, HourlyFlattening, RawPromotion
from furrow.streaming.scenes import SceneStatistics
from furrow.streaming.tasks import TaskTotals
from furrow.zones import STAGING_SCHEMAS, Zones

STREAM_JOBS = {
    "landing_to_raw": RawPromotion,
    "hourly_weather": HourlyFlattening,
    "daily_weather": DailyWeather,
    "latest_soil_climate": LatestSoilClimate,
    "feed_pairing": FeedPairing,
    "frost_events": FrostEvents,
    "vegetation_statistics": SceneStatistics,
    "task_totals": TaskTotals,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="furrow", description="A farm data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, uses_zones: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if uses_zones:
            subparser.add_argument(
                "--zones", required=True, help="the folder that holds the zones"
            )
            subparser.add_argument(
                "--staging-database", type=Path, help="a connection file"
            )
        return subparser

    def add_http_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--concurrency", type=int, default=8, help="calls at the same time"
        )
        subparser.add_argument(
            "--backoff", type=float, default=1.0, help="first pause, in seconds"
        )

    daily = add_command("daily", _daily, uses_zones=True)
    repair = add_command("repair", _repair, uses_zones=True)
    for day_parser in (daily, repair):
        day_parser.add_argument("--date", type=date.fromisoformat, required=True)
        source_group = day_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source-folder", help="a folder of source tables")
        source_group.add_argument(
            "--source-database", type=Path, help="a connection file"
        )
        service_group = day_parser.add_mutually_exclusive_group(required=True)
        service_group.add_argument(
            "--recorded", help="a folder that holds api_responses.parquet"
        )
        service_group.add_argument(
            "--services", type=Path, help="a file of addresses and the access key"
        )
        add_http_options(day_parser)
    daily.add_argument("--attempts", type=int, default=1, help="tries per service call")
    daily.add_argument(
        "--strict", action="store_true", help="stop on a bad name or payload"
    )

    satellite = add_command("satellite", _satellite, uses_zones=True)
    satellite.add_argument(
        "--files", required=True, help="what the scenes' paths are relative to"
    )
    satellite.add_argument(
        "--branch", default="", help="the only path to search for landed files"
    )
    satellite.add_argument(
        "--catalogue", help="land the scenes listed in this Parquet table first"
    )

    imagery = add_command("imagery", _imagery, uses_zones=True)
    imagery.add_argument(
        "--files", required=True, help="the folder in which images land"
    )
    service_group = imagery.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--recorded", help="a folder that holds imagery_responses.parquet"
    )
    service_group.add_argument("--service", type=Path, help="a file of url and token")
    add_http_options(imagery)
    for scene_parser in (satellite, imagery):
        scene_parser.add_argument(
            "--time", type=datetime.fromisoformat, required=True, help="in UTC"
        )
        scene_parser.add_argument(
            "--decoder",
            type=resolve_name,
            default=read_bands,
            metavar="MODULE:FUNCTION",
        )

    warehouse = add_command("warehouse", _warehouse, uses_zones=True)
    warehouse.add_argument(
        "--models", required=True, help="the folder that holds the models"
    )
    warehouse.add_argument("--season", type=int, required=True)

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--data", required=True, help="holds a folder of arriving files per table"
    )
    stream.add_argument(
        "--folder", required=True, help="holds the job's tables and progress"
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; else it ends once caught up'
    )

    tidy = add_command("tidy", _tidy, uses_zones=True)
    tidy.add_argument("--compact", nargs="+", default=[], metavar="ZONE/TABLE")

    tidy_stream = add_command("tidy-stream", _tidy_stream)
    tidy_stream.add_argument("name", choices=STREAM_JOBS)
    tidy_stream.add_argument(
        "--folder", required=True, help="holds the job's tables and progress"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="a folder of source tables")
    query.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )

    add_command("list", _list)
    return parser


def _daily(options: argparse.Namespace) -> None:
    """Run or resume the daily pipeline for one date, from the sources to staging."""
    zones = _build_zones(options)
    run_day(
        *_build_inputs(options), zones, options.date, options.attempts, options.strict
    )
    reconcile_zones(zones).show()


def _repair(options: argparse.Namespace) -> None:
    """Retry a day's failed API calls and backfill rows skipped because of later loads."""
    zones = _build_zones(options)
    repair_day(*_build_inputs(options), zones, options.date)
    reconcile_zones(zones).show()


def _satellite(options: argparse.Namespace) -> None:
    """Promote the landed scenes and compute any missing scene statistics."""
    zones = _build_zones(options)
    if options.catalogue:
        land_catalogue(zones.spark.read.parquet(options.catalogue), zones, options.time)
    measured_count = run_satellite(
        zones, options.files, options.time, options.branch, options.decoder
    )
    print(f"{measured_count} scenes measured")


def _imagery(options: argparse.Namespace) -> None:
    """Fetch each field's image for the past week and load its statistics into staging."""
    zones = _build_zones(options)
    if options.recorded:
        service = RecordedImageryService(
            Folder(zones.spark, options.recorded)["imagery_responses"]
        )
    else:
        client = _configure_http_client(HttpImageryService.client, options)
        service = HttpImageryService(**_load_settings(options.service), client=client)
    fields = zones.exploration["farm_fields"].read()
    staged_count = run_imagery(
        fields, service, zones, options.files, options.time, options.decoder
    )
    print(f"{staged_count} scenes staged")


def _warehouse(options: argparse.Namespace) -> int:
    """Build the models from staging and test them; fail if a key constraint is violated."""
    models = build_warehouse(_build_zones(options), options.models, options.season)
    results = sorted(check_warehouse(models).collect())
    for model, test, row_count, failed_count, outcome in results:
        print(f"{outcome:8} {model}.{test}: {failed_count} of {row_count} rows")
    return int(any(result.outcome == "error" for result in results))


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[options.name](
        _get_spark_session(), options.folder, options.interval
    )
    job.follow(Folder(job.spark, options.data)).awaitTermination()


def _tidy(options: argparse.Namespace) -> None:
    """Compact the given tables, then list unused folders without deleting them."""
    _run_table_maintenance(_build_zones(options).stored_tables(), options.compact)


def _tidy_stream(options: argparse.Namespace) -> None:
    """Compact all tables of a stopped stream, then list unused folders."""
    tables = STREAM_JOBS[options.name](
        _get_spark_session(), options.folder
    ).stored_tables()
    _run_table_maintenance(tables, list(tables))


def _run_table_maintenance(
    tables: dict[str, StoredTable], names_to_compact: Sequence[str]
) -> None:
    for name in names_to_compact:
        tables[name].compact()
    for table in tables.values():
        for folder in table.unused_folders():
            print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of source tables."""
    result = QUERIES[options.name](_get_spark_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("furrow").getOrCreate()


def _build_zones(options: argparse.Namespace) -> Zones:
    zones = Zones.under(_get_spark_session(), options.zones)
    if options.staging_database:
        return replace(
            zones, staging=_database(options.staging_database).tables(STAGING_SCHEMAS)
        )
    return zones


def _build_inputs(options: argparse.Namespace) -> tuple[Source, Service]:
    if options.source_folder:
        source = Folder(_get_spark_session(), options.source_folder)
    else:
        source = _database(options.source_database)
    if options.recorded:
        return source, RecordedService(
            Folder(_get_spark_session(), options.recorded)["api_responses"]
        )
    client = _configure_http_client(HttpService.client, options)
    return source, HttpService(**_load_settings(options.services), client=client)


def _configure_http_client(
    client: HttpClient, options: argparse.Namespace
) -> HttpClient:
    return replace(client, concurrency=options.concurrency, backoff=options.backoff)


def _database(config_path: Path) -> Database:
    properties = _load_settings(config_path)
    return Database(
        _get_spark_session(),
        properties.pop("url"),
        properties.pop("schema"),
        properties,
    )


def _load_settings(config_path: Path) -> dict[str, str]:
    """Parse ``name=value`` lines. Secrets are read from files to keep them out of process lists."""
    pairs = (
        line.partition("=")
        for line in config_path.read_text(encoding="utf-8").splitlines()
    )
    return {
        name.strip(): value.strip() for name, separator, value in pairs if separator
    }
