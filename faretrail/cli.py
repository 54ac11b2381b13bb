"""Command-line interface with one subcommand per job. Run ``python -m faretrail --help`` to list them."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faretrail import plans
from faretrail.runtime import build_session
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, Site
from faretrail.sources import exports, landing
from faretrail.sources.countries import load_iso_countries
from faretrail.sources.dataset import read_url_rules
from faretrail.sources.jdbc import JdbcSessionTable
from faretrail.streaming.bookings import BookingsPerDay
from faretrail.streaming.landing import FolderWatcher
from faretrail.warehouse import (
    Loader,
    LoadReport,
    Warehouse,
    integrity,
    maintenance,
    publishing,
)
from faretrail.warehouse.daily_summary import DailySummary
from faretrail.warehouse.quarantine import quarantine_lines
from faretrail.warehouse.retention import Retention

ARGUMENTS = {
    "folder": {"help": "the landing folder with the daily CSV exports"},
    "warehouse": {"help": "the folder that holds the warehouse's tables"},
    "output": {"help": "a folder that does not exist yet"},
    "statement": {"help": "Spark SQL over sessions, load_ledger and funnel_steps"},
    "url": {"help": "a JDBC URL"},
    "name": {"help": "a function in faretrail.plans, such as funnel_conversion"},
    "data_dir": {"help": "a data set folder"},
    "days": {
        "type": int,
        "help": "how many local dates to keep, ending with the latest session's",
    },
    "--max-files": {
        "type": int,
        "default": 7,
        "help": "the most files to load (default: %(default)s)",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of showing its first rows"
    },
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a subcommand, plus the objects configured from them."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def site(self) -> Site:
        return Site(
            file_pattern=self.args.file_pattern,
            file_date_position=self.args.file_date_position,
            timestamp_format=self.args.timestamp_format,
            quoted_line_breaks=self.args.quoted_line_breaks,
            offset_hours=self.args.offset_hours,
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def loader(self) -> Loader:
        rules = (
            read_url_rules(self.spark, self.args.url_rules)
            if self.args.url_rules
            else DEFAULT_URL_RULES
        )
        return Loader(self.warehouse, self.args.folder, rules, self.site)


COMMANDS: dict[str, tuple[Callable[[Invocation], object], tuple[str, ...]]] = {}


def command(*arg_names: str):
    """Register the decorated function as a subcommand of the same name. ``arg_names`` are keys of ``ARGUMENTS``."""

    def register(handler):
        COMMANDS[handler.__name__] = (handler, arg_names)
        return handler

    return register


@command("warehouse")
def setup(ctx: Invocation) -> str:
    """Create any missing warehouse tables and seed the funnel steps."""
    return f"rows inserted: {ctx.warehouse.set_up()}"


@command("folder", "warehouse", "--save")
def discover(ctx: Invocation) -> DataFrame:
    """List the files in the landing folder with their status: loaded, unreadable or pending."""
    ledger = ctx.warehouse.ledger
    return landing.discover_files(
        ctx.spark, ctx.args.folder, ledger.read() if ledger.exists() else None, ctx.site
    )


@command("folder", "warehouse")
def load(ctx: Invocation) -> LoadReport:
    """Load the next pending file."""
    return ctx.loader.load_next_file()


@command("folder", "warehouse", "--max-files")
def backfill(ctx: Invocation) -> LoadReport:
    """Load several pending files at once."""
    return ctx.loader.backfill(ctx.args.max_files)


@command("folder", "warehouse")
def reload(ctx: Invocation) -> LoadReport:
    """Reload files that have changed since they were loaded."""
    return ctx.loader.reload_changed()


@command("folder", "warehouse")
def rebuild(ctx: Invocation) -> LoadReport:
    """Drop the warehouse's tables and load every daily file."""
    return ctx.loader.rebuild()


@command("warehouse")
def drop(ctx: Invocation) -> str:
    """Drop the three warehouse tables and their data."""
    return f"rows dropped: {ctx.warehouse.drop()}"


@command("warehouse", "days")
def expire(ctx: Invocation) -> str:
    """Remove old sessions, keeping their daily funnel counts."""
    return f"files changed: {len(Retention(ctx.warehouse, ctx.site).expire(ctx.args.days))}"


@command("warehouse", "--every")
def follow(ctx: Invocation) -> DataFrame:
    """Keep the daily bookings report current; without --every, stop once caught up and show it."""
    job = BookingsPerDay(ctx.warehouse, ctx.site)
    job.start(job.arrivals(), ctx.args.every).awaitTermination()
    return job.read()


@command("folder", "warehouse", "--every")
def watch(ctx: Invocation) -> None:
    """Load files as they appear; without --every, stop once caught up."""
    watcher = FolderWatcher(ctx.loader, on_load=print)
    watcher.start(watcher.arrivals(), ctx.args.every).awaitTermination()


@command("folder", "warehouse")
def quarantine(ctx: Invocation) -> DataFrame:
    """Quarantine input lines excluded from sessionization, and count them by file and reason."""
    rejected_lines = quarantine_lines(
        ctx.warehouse.database, ctx.args.folder, ctx.site
    ).read()
    return (
        rejected_lines.groupBy("source_file", "reason")
        .count()
        .orderBy("source_file", "reason")
    )


@command("folder", "output")
def extract(ctx: Invocation) -> None:
    """Write the hits from all daily files to Parquet as input for hit-level analyses."""
    exports.read_hits(ctx.spark, ctx.args.folder, ctx.site).write.parquet(
        ctx.args.output
    )


@command("warehouse", "output")
def report(ctx: Invocation) -> DataFrame:
    """Write all standard reports and show the chart data."""
    return publishing.build_chart_values(
        publishing.publish_reports(ctx.warehouse, ctx.args.output, site=ctx.site)
    )


@command("warehouse", "output")
def export(ctx: Invocation) -> None:
    """Write one denormalized row per session for dashboards."""
    sessions = ctx.warehouse.sessions.read()
    steps = ctx.warehouse.steps.read()
    publishing.export_session_details(
        sessions, steps, load_iso_countries(ctx.spark), ctx.args.output, ctx.site
    )


@command("warehouse")
def summarise(ctx: Invocation) -> str:
    """Refresh the daily summary to reflect the latest loads."""
    return f"dates rewritten: {len(DailySummary(ctx.warehouse, ctx.site).refresh())}"


@command("warehouse", "--save")
def check(ctx: Invocation) -> DataFrame:
    """Count key and integrity constraint violations in the warehouse."""
    warehouse = ctx.warehouse
    return integrity.check_constraints(
        warehouse.sessions.read(), warehouse.ledger.read(), warehouse.steps.read()
    )


@command("folder", "warehouse", "--save")
def reconcile(ctx: Invocation) -> DataFrame:
    """Find interrupted, duplicate, empty and pending loads."""
    listing = landing.list_folder(ctx.spark, ctx.args.folder, ctx.site)
    return integrity.reconcile_ledger(
        ctx.warehouse.sessions.read(), ctx.warehouse.ledger.read(), listing, ctx.site
    )


@command("warehouse")
def migrate(ctx: Invocation) -> str:
    """Write a cleaned copy of the sessions table with duplicate loads removed."""
    return maintenance.migrate_sessions(
        ctx.warehouse.sessions.read(), ctx.warehouse.database
    ).location


@command("warehouse")
def compact(ctx: Invocation) -> str:
    """Write a compacted copy of the sessions table, organized by start date and last step."""
    return maintenance.compact_sessions(
        ctx.warehouse.sessions.read(), ctx.warehouse.database
    ).location


@command("warehouse", "url")
def copy(ctx: Invocation) -> str:
    """Sync the sessions table to a JDBC database, including changes from reloaded and expired files."""
    sessions = ctx.warehouse.sessions.attach()
    ledger = ctx.warehouse.ledger.attach()
    table = JdbcSessionTable(ctx.spark, ctx.args.url).create()
    counts = table.write(
        sessions.read(), whole_files=sessions.partitions() | ledger.partitions()
    )
    return f"rows before: {counts.before}, after: {counts.after}"


@command("warehouse", "statement", "--save")
def sql(ctx: Invocation) -> DataFrame:
    """Run an ad hoc SQL statement against the warehouse."""
    return ctx.warehouse.sql(ctx.args.statement)


@command("name", "data_dir", "--save")
def query(ctx: Invocation) -> DataFrame:
    """Run a predefined query against a dataset folder."""
    queries = discover_queries()
    if ctx.args.name not in queries:
        raise SystemExit(
            f"no query is called {ctx.args.name}; there are: {', '.join(sorted(queries))}"
        )
    return queries[ctx.args.name](ctx.spark, ctx.args.data_dir)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in the :mod:`faretrail.plans` modules, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "faretrail.plans.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Global Spark and site options must precede the subcommand."""
    parser = argparse.ArgumentParser(
        prog="faretrail", description="Clickstream analytics for a booking site."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--file-pattern",
        default=DEFAULT_SITE.file_pattern,
        help="regular expression for daily names",
    )
    parser.add_argument(
        "--file-date-position",
        type=int,
        default=DEFAULT_SITE.file_date_position,
        help="where their date begins",
    )
    parser.add_argument(
        "--timestamp-format",
        help="Spark datetime pattern of the exports, if they are not ISO 8601",
    )
    parser.add_argument(
        "--quoted-line-breaks", action="store_true", help="quoted fields may span lines"
    )
    parser.add_argument(
        "--offset-hours",
        type=int,
        default=DEFAULT_SITE.offset_hours,
        help="reporting clock minus UTC",
    )
    parser.add_argument(
        "--url-rules",
        help="a Parquet table of URL rules to use instead of the built-in ones",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="rows of a result to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler, save=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("faretrail").setLevel(logging.INFO)
    conf = dict(pair.split("=", 1) for pair in args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, conf)
    result = args.function(Invocation(spark, args))
    if args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)
