"""Load, audit and analyse water-meter readings.

Secrets are taken from the environment, never from arguments: METERFLOW_EXPORT_USER and
METERFLOW_EXPORT_PASSWORD for `export` and `pull`; METERFLOW_JDBC_URL and, if needed,
METERFLOW_JDBC_USER and METERFLOW_JDBC_PASSWORD for `publish`.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from meterflow.catalog import all_queries
from meterflow.historian import feed
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.pull_windows import (
    DAY,
    MONTH,
    PullWindow,
    period_windows,
    range_windows,
)
from meterflow.operators.ranges import HISTORY_START, default_range
from meterflow.operators.zones import DEFAULT_ZONE
from meterflow.plans.backfill import run_backfill, process_backfill_requests
from meterflow.plans.compaction import compact
from meterflow.plans.export import export_to_table
from meterflow.plans.pull import pull_reports
from meterflow.plans.refresh import refresh
from meterflow.plans.site import Site
from meterflow.session import build_session
from meterflow.sources.export_service import MAX_PARALLEL, ExportClient
from meterflow.sources.file_streams import stream_messages
from meterflow.sources.inbox import Inbox, read_deliveries
from meterflow.sources.jdbc import Database, publish_jdbc
from meterflow.sources.live_exports import LiveExports
from meterflow.sources.readings_table import upsert_table
from meterflow.streaming.loaders import stream_upsert
from meterflow.streaming.messages import DistrictDemand, SilentMeters, UsageSessions
from meterflow.streaming.reports import DailyTotals, LeakAlerts

_REPORT_STREAMS = {"daily-totals": DailyTotals, "leak-alerts": LeakAlerts}
_MESSAGE_STREAMS = {"usage-sessions": UsageSessions, "silent-meters": SilentMeters}
_DISTRICT_DEMAND = "district-demand"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    options.run(build_session(f"meterflow {options.command}"), options)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Fetch a date range, or the windows of a period, and load every report that comes of it."""
    client = ExportClient(
        options.url, _get_secret("EXPORT_USER"), _get_secret("EXPORT_PASSWORD")
    )
    pulled_at = options.pulled_at or datetime.combine(options.run_date, time())
    source = LiveExports(spark, client, pulled_at, options.max_parallel)
    export_to_table(spark, source, _windows(spark, options), options.site)


def _pull(spark: SparkSession, options: Namespace) -> None:
    """Fetch a date range, or the windows of a period, from the export service into the inbox."""
    pull_reports(
        spark,
        options.url,
        _windows(spark, options),
        options.site.inbox,
        pulled_at=datetime.now(),
        user=_get_secret("EXPORT_USER"),
        password=_get_secret("EXPORT_PASSWORD"),
        max_parallel=options.max_parallel,
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load a date range from the inbox into the stored table; by default the last seven weeks."""
    refresh(spark, options.site, options.run_date, options.start, options.end)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a period of days or months from the inbox again, and keep its cleaned reports."""
    delivered = options.site.open_inbox(spark).deliveries(options.start)
    period = (options.start, options.amount, options.unit, options.parallel)
    run_backfill(delivered, options.site, *period)


def _serve_requests(spark: SparkSession, options: Namespace) -> None:
    """Serve a Parquet table of per-account backfill requests from the inbox."""
    delivered = options.site.open_inbox(spark).deliveries()
    process_backfill_requests(
        delivered, spark.read.parquet(options.requests), options.site
    )


def _ingest_files(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of downloaded CSV reports, setting malformed ones aside."""
    quarantine = f"{options.site.quarantine}/files"
    delivered = read_deliveries(spark, options.downloads, quarantine=quarantine)
    upsert_table(parse_valid_readings(delivered), options.site.table)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Upsert the reports that have reached the inbox since the last call."""
    site = options.site
    progress = f"{site.progress}/table"
    quarantine = f"{site.quarantine}/catch-up"
    stream_upsert(spark, site.inbox, site.table, progress, options.start, quarantine)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Reduce the stored table to one row per key."""
    compact(spark, options.site)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Upsert the inbox's readings into a table of a SQL database."""
    login = {
        name: os.getenv(f"METERFLOW_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    given = {name: value for name, value in login.items() if value}
    database = Database(_get_secret("JDBC_URL"), given)
    readings = parse_valid_readings(options.site.open_inbox(spark).deliveries())
    publish_jdbc(readings, database, options.table)


def _historian_feed(spark: SparkSession, options: Namespace) -> None:
    """Write the historian's feed of a load date from the inbox."""
    readings = parse_valid_readings(options.site.open_inbox(spark).deliveries())
    meters = spark.read.parquet(options.meters)
    assets = spark.read.parquet(options.assets)
    feed.write_feed(
        readings,
        meters,
        assets,
        options.out,
        options.load_date,
        options.zone,
        options.quality,
    )


def _live(spark: SparkSession, options: Namespace) -> None:
    """Bring a live table up to date with a folder of CSV reports or of Parquet radio messages."""
    if options.name in _REPORT_STREAMS:
        table = _REPORT_STREAMS[options.name](spark, options.out)
        inbox = Inbox(
            spark,
            options.source,
            f"{options.out}/received",
            f"{options.out}/quarantine",
        )
        table.update(inbox.stream())
        return
    if options.name in _MESSAGE_STREAMS:
        table = _MESSAGE_STREAMS[options.name](spark, options.out)
    elif options.meters:
        table = DistrictDemand(spark, options.out, spark.read.parquet(options.meters))
    else:
        raise SystemExit(f"{_DISTRICT_DEMAND} needs --meters")
    table.update(stream_messages(spark, options.source))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data folder; write its rows as Parquet, or show the first."""
    result = all_queries()[options.name](spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def _windows(spark: SparkSession, options: Namespace) -> list[PullWindow]:
    start, end = default_range(options.run_date, options.start, options.end)
    if options.amount is None:
        return range_windows(start, end)
    return period_windows(spark, start, options.amount, options.unit, options.parallel)


def _get_secret(name: str) -> str:
    if value := os.getenv(f"METERFLOW_{name}"):
        return value
    raise SystemExit(f"Set the environment variable METERFLOW_{name}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], site: bool = True
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if site:
            added.add_argument(
                "--site", type=Site.under, required=True, help="the root folder"
            )
        return added

    export = command(_export)
    export.add_argument(
        "--pulled-at",
        type=datetime.fromisoformat,
        help="names this pull, so that a repeat resumes it; the run date by default",
    )
    for pull in (export, command(_pull)):
        pull.add_argument("--url", required=True, help="where exports are submitted")
        pull.add_argument(
            "--max-parallel", type=int, default=MAX_PARALLEL, help="exports at once"
        )
        _add_range_arguments(pull)
        _add_period_arguments(pull, required=False)

    _add_range_arguments(command(_refresh))

    backfill = command(_backfill)
    backfill.add_argument("--start", type=date.fromisoformat, required=True)
    _add_period_arguments(backfill, required=True)

    command(_serve_requests).add_argument("--requests", required=True)
    command(_ingest_files).add_argument("--downloads", required=True)
    command(_catch_up).add_argument(
        "--start", type=date.fromisoformat, default=HISTORY_START
    )
    command(_compact)
    command(_publish).add_argument("--table", required=True)

    historian = command(_historian_feed)
    for path in ("--meters", "--assets", "--out"):
        historian.add_argument(path, required=True)
    historian.add_argument("--load-date", type=date.fromisoformat, default=date.today())
    historian.add_argument(
        "--zone", default=DEFAULT_ZONE, help="for meters without one"
    )
    historian.add_argument("--quality", default=feed.DEFAULT_QUALITY)

    live = command(_live, site=False)
    live.add_argument(
        "name", choices=[*_REPORT_STREAMS, *_MESSAGE_STREAMS, _DISTRICT_DEMAND]
    )
    live.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    live.add_argument(
        "--out", required=True, help="the folder of the table and its progress"
    )
    live.add_argument("--meters", help="the meter list, as Parquet")

    commands.add_parser("queries", help="List the ready-made queries.")
    query = command(_query, site=False)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see `queries`"
    )
    query.add_argument("--data", required=True, help="a folder of Parquet tables")
    query.add_argument("--out", help="a folder that does not exist yet")
    return parser


def _add_range_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    parser.add_argument(
        "--end", type=date.fromisoformat, help="excluded; the run date by default"
    )
    start = parser.add_mutually_exclusive_group()
    start.add_argument(
        "--start", type=date.fromisoformat, help="seven weeks back by default"
    )
    start.add_argument(
        "--full",
        dest="start",
        action="store_const",
        const=HISTORY_START,
        help="from %(const)s",
    )


def _add_period_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--amount", type=int, required=required, help="days or months from --start"
    )
    parser.add_argument("--unit", choices=[DAY, MONTH], default=MONTH)
    parser.add_argument(
        "--parallel", action="store_true", help="take the following month as well"
    )
