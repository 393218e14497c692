"""Manage a data lake and its warehouse, or run a built-in job on a data directory."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from ridelake.functions.clock import TimeRange
from ridelake.plans.bronze.compaction import compact_lake, get_active_day
from ridelake.plans.bronze.tables import set_up_bronze
from ridelake.plans.ingest.collector import poll
from ridelake.plans.ingest.landing import get_landing_log
from ridelake.plans.ingest.run import ingest
from ridelake.plans.silver.lake_loads import (
    bad_lines,
    catch_up,
    load_changed_files,
    rebuild,
)
from ridelake.plans.silver.merge import DEFAULT_LOOKBACK
from ridelake.plans.silver.quarantine import DEFAULT_CORRECTIONS, replay_quarantined
from ridelake.plans.silver.upkeep import compact_table
from ridelake.plans.warehouse import Warehouse
from ridelake.registry import get_all_jobs
from ridelake.session import build_session
from ridelake.sources.client import FeedClient
from ridelake.sources.datasets import SCHEMAS
from ridelake.sources.lake import Lake
from ridelake.streaming.silver import load_lake_incrementally

_TABLE_NAME_DEFAULTS = {
    field.name: field.default for field in fields(Warehouse) if field.name != "folder"
}
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _get_lake(options: Namespace) -> Lake:
    return Lake(_get_session(options), options.lake)


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        options.warehouse,
        **{name: getattr(options, name) for name in _TABLE_NAME_DEFAULTS},
    )


def _cmd_setup(options: Namespace) -> None:
    """Define both bronze tables over the lake."""
    set_up_bronze(
        _get_lake(options),
        options.raw_namespace,
        options.raw_queue,
        options.raw_parks,
        options.strict,
    )


def _cmd_ingest(options: Namespace) -> None:
    """Land fetched responses and publish both silver tables."""
    responses = (
        _get_session(options)
        .read.schema(SCHEMAS["api_responses"])
        .parquet(options.responses, **_RECURSIVE_READ_OPTIONS)
    )
    ingest(
        responses,
        _get_lake(options),
        _get_warehouse(options),
        options.strict,
        options.incremental,
    )


def _cmd_poll(options: Namespace) -> None:
    """Poll the feed once, land the responses and publish both silver tables."""
    responses = poll(
        _get_session(options),
        FeedClient(options.feed, connections=options.connections),
        options.responses,
    )
    ingest(
        responses,
        _get_lake(options),
        _get_warehouse(options),
        options.strict,
        options.incremental,
    )


def _cmd_refresh(options: Namespace) -> None:
    """Rebuild both silver tables from the whole lake."""
    rebuild(_get_lake(options), _get_warehouse(options), strict=options.strict)


def _cmd_backfill(options: Namespace) -> None:
    """Rebuild both silver tables for a range of UTC dates."""
    time_range = TimeRange.of_days(options.first_day, options.last_day)
    rebuild(_get_lake(options), _get_warehouse(options), time_range, options.strict)


def _cmd_update(options: Namespace) -> None:
    """Incrementally load lake data past the silver tables' watermarks."""
    catch_up(
        _get_lake(options), _get_warehouse(options), options.lookback, options.strict
    )


def _cmd_follow(options: Namespace) -> None:
    """Load all new or replaced files, regardless of partition age."""
    lake = _get_lake(options)
    warehouse = _get_warehouse(options)
    for step in warehouse.steps(lake.spark):
        load_lake_incrementally(
            lake, step, f"{warehouse.folder}/_checkpoints/{step.name}"
        )
        if not options.landed_only:
            load_changed_files(lake, step)
        warehouse.expose(step)


def _cmd_release(options: Namespace) -> None:
    """Replay quarantined rides into the queue table where the corrections resolve them."""
    warehouse = _get_warehouse(options)
    queue_step, _ = warehouse.steps(_get_session(options))
    replay_quarantined(queue_step.table, options.corrections)
    warehouse.expose(queue_step)


def _cmd_compact(options: Namespace) -> None:
    """Compact small files for completed days in the lake and the silver tables."""
    lake = _get_lake(options)
    warehouse = _get_warehouse(options)
    cutoff_date = options.before or get_active_day(lake)
    compact_lake(lake, cutoff_date)
    compact_table(get_landing_log(lake), cutoff_date)
    for step in warehouse.steps(lake.spark):
        compact_table(step.ledger, cutoff_date)
        compact_table(step.table, cutoff_date)
        warehouse.expose(step)


def _cmd_status(options: Namespace) -> None:
    """Show each silver table's watermark and counts of rows, quarantined rows, bad lines and unused directories."""
    for step in _get_warehouse(options).steps(_get_session(options)):
        status = {
            "table": step.name,
            "watermark": step.table.watermark(),
            "rows": step.table.read().count(),
            "quarantined_rows": step.table.quarantine().count(),
            "bad_lines": bad_lines(step.ledger).count(),
            "unused_folders": len(step.table.unused_folders()),
        }
        print(json.dumps(status, default=str))


def _cmd_jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _cmd_run(options: Namespace) -> None:
    """Run a built-in job on a data directory."""
    result = get_all_jobs()[options.job](_get_session(options), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _build_parser() -> ArgumentParser:
    lake, warehouse, strict, incremental = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, help="the folder that holds layer=bronze"
    )
    for name, default in _TABLE_NAME_DEFAULTS.items():
        lake.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            metavar="NAME",
            help=f"default: {default}",
        )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder that holds the silver tables"
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad data instead of setting it aside",
    )
    incremental.add_argument(
        "--incremental", action="store_true", help="load only what has changed"
    )

    parser = ArgumentParser(prog="ridelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("setup", _cmd_setup, lake, strict)
    subparser = add_command("poll", _cmd_poll, lake, warehouse, strict, incremental)
    subparser.add_argument("feed", help="the feed's base URL")
    subparser.add_argument("responses", help="the folder that keeps every response")
    subparser.add_argument(
        "--connections",
        type=int,
        default=FeedClient.connections,
        help="requests at the same time",
    )
    subparser = add_command("ingest", _cmd_ingest, lake, warehouse, strict, incremental)
    subparser.add_argument(
        "responses",
        help="Parquet with the columns of api_responses, holding whole runs",
    )
    add_command("refresh", _cmd_refresh, lake, warehouse, strict)
    subparser = add_command("backfill", _cmd_backfill, lake, warehouse, strict)
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)
    subparser = add_command("update", _cmd_update, lake, warehouse, strict)
    subparser.add_argument(
        "--lookback",
        type=_parse_minutes,
        default=DEFAULT_LOOKBACK,
        help="minutes that snapshots may be late",
    )
    subparser = add_command("follow", _cmd_follow, lake, warehouse)
    subparser.add_argument(
        "--landed-only",
        action="store_true",
        help="skip the search for files of other collectors",
    )
    subparser = add_command("release", _cmd_release, lake, warehouse)
    subparser.add_argument(
        "--corrections",
        type=json.loads,
        default=DEFAULT_CORRECTIONS,
        help='as {"is_open": {"yes": true}}',
    )
    subparser = add_command("compact", _cmd_compact, lake, warehouse)
    subparser.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the first day to leave alone; default: the latest",
    )
    add_command("status", _cmd_status, lake, warehouse)
    add_command("jobs", _cmd_jobs)
    subparser = add_command("run", _cmd_run)
    subparser.add_argument("job", choices=get_all_jobs(), metavar="job")
    subparser.add_argument("data_dir", help="the folder that holds <dataset>.parquet")
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, configure logging and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    options.action(options)
