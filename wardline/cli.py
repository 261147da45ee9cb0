"""The command line: create a store, load files into it, and ask it questions."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, localtimestamp

from wardline.catalog import QUERIES
from wardline.plans.feeds import inbox
from wardline.plans.feeds.cleaning import read_pending_rows
from wardline.plans.loads import corrections, files, quarantine, routine
from wardline.plans.reports import publishing
from wardline.schema import CAPACITY, FEEDS, QUALITY
from wardline.session import start_session
from wardline.sources.csv import CsvPaths
from wardline.sources.scratch import Scratch
from wardline.sources.store import Store, open_tables
from wardline.streaming import ingest, matching, monitors
from wardline.streaming.landing import Landing
from wardline.streaming.watcher import watch_folder

Arguments = argparse.Namespace

# Each streaming job, and the feeds that it reads.
STREAM_JOBS = {
    "capacity": (ingest.ingest_job, CAPACITY),
    "quality": (ingest.ingest_job, QUALITY),
    "hospitals": (ingest.hospital_job, CAPACITY, QUALITY),
    "totals": (monitors.totals_job, CAPACITY),
    "reject-rates": (monitors.reject_rates_job, CAPACITY),
    "alerts": (monitors.alerts_job, CAPACITY),
    "ratings": (matching.matching_job, CAPACITY, QUALITY),
}


class UsageError(Exception):
    """A mistake in the arguments that the parser cannot see."""


def _open_store(args: Arguments) -> Store:
    store = Store(start_session(), args.store)
    if not store.version:
        raise UsageError(
            f"There is no store at {args.store}; make one with create-store"
        )
    return store


def _show_or_save(rows: DataFrame, args: Arguments) -> None:
    if getattr(args, "save", None):
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=False)


def _report_loads(loads: DataFrame, args: Arguments) -> int:
    _show_or_save(loads.orderBy("load_id"), args)
    return 0 if loads.filter(isnotnull("cause")).isEmpty() else 1


def create_store(args: Arguments) -> None:
    """Set up a store, or reset one, with four empty tables or copies of existing ones."""
    store = Store.create(start_session(), args.store)
    if args.copy_of:
        store.import_tables(open_tables(store.spark, args.copy_of))


def load_capacity(args: Arguments) -> int:
    """Load weekly capacity CSV files, each all or nothing."""
    return _report_loads(files.load_csv(_open_store(args), CAPACITY, args.paths), args)


def load_quality(args: Arguments) -> int:
    """Load hospital quality CSV files as dated snapshots, each all or nothing."""
    return _report_loads(
        files.load_csv(_open_store(args), QUALITY, args.paths, args.date), args
    )


def load_waiting(args: Arguments) -> int:
    """Load, or go on loading, the files that wait in a data folder's feed tables."""
    store = _open_store(args)
    earlier = store.read(files.LEDGER)
    job = routine.load_and_report if args.report else routine.load_waiting
    job(store, open_tables(store.spark, args.data))
    return _report_loads(
        store.read(files.LEDGER).join(earlier, "load_id", "left_anti"), args
    )


def backfill(args: Arguments) -> None:
    """Load a data folder's whole backlog of one feed, quarantining bad rows."""
    store, feed = _open_store(args), FEEDS[args.feed]
    quarantine.backfill(
        store, {feed: read_pending_rows(open_tables(store.spark, args.data), feed)}
    )
    _show_or_save(
        quarantine.read_row_outcomes(store, feed).groupBy("outcome").count(), args
    )


def correct(args: Arguments) -> None:
    """Let a data folder's capacity rows add or replace facts, the newest valid row winning."""
    store = _open_store(args)
    corrections.apply_corrections(
        store, open_tables(store.spark, args.data).read(CAPACITY.raw)
    )
    _show_or_save(
        store.read(corrections.LAST_CORRECTIONS).groupBy("action").count(), args
    )


def watch(args: Arguments) -> None:
    """Load the CSV files that are new in a folder, once or at an interval."""
    store = _open_store(args)
    feed = FEEDS.get(args.feeds)
    watch_folder(
        store.spark, store.root, feed, args.folder, args.every
    ).awaitTermination()


def deliver(args: Arguments) -> int:
    """Hand CSV files to the streaming jobs, numbered from a load id that is not used yet."""
    spark, feed = start_session(), FEEDS[args.feed]
    with Scratch(spark) as scratch:
        csv = CsvPaths(spark, args.paths, scratch)
        listed, raw = inbox.as_delivery(csv, feed, args.load_id, args.date)
        received = raw[feed].withColumn("received_at", localtimestamp())
        Landing(spark, f"{args.landing}/{feed.name}", feed).deliver(received)
        return _report_loads(listed, args)


def stream(args: Arguments) -> None:
    """Run a streaming job on what has been delivered, once or at an interval."""
    store, (job, *feeds) = _open_store(args), STREAM_JOBS[args.job]
    landings = [
        Landing(store.spark, f"{args.landing}/{feed.name}", feed) for feed in feeds
    ]
    job(*landings).start(store.root, args.every).awaitTermination()


def show(args: Arguments) -> None:
    """Print one of a store's tables, or without a name list them."""
    store = _open_store(args)
    if args.table in store.table_names:
        _show_or_save(store.table(args.table), args)
    elif args.table:
        raise UsageError(f"{args.store} has no table named {args.table}")
    else:
        print(*store.table_names, sep="\n")


def unused(args: Arguments) -> None:
    """List the folders that the store's newest version no longer reads."""
    print(*_open_store(args).unused_folders(), sep="\n")


def report(args: Arguments) -> None:
    """Publish the weekly report below the store, and print its tables."""
    store = _open_store(args)
    published = publishing.publish_report(
        store, store.folder / publishing.REPORTS, args.week
    )
    for name in publishing.REPORT_KEYS:
        print(name)
        _show_or_save(published.table(name), args)
    print(f"Published at {published.root}")


def sql(args: Arguments) -> None:
    """Run SQL over the four tables, with values for its ? or :name markers."""
    if args.values and args.named:
        raise UsageError("Give either positional values or --set, not both")
    parameters = dict(args.named) if args.named else args.values or None
    _show_or_save(
        open_tables(start_session(), args.data).sql(args.statement, parameters), args
    )


def run(args: Arguments) -> None:
    """Run a named query on a store or a data folder."""
    query = QUERIES[args.query]
    options = {
        name: value
        for name in ("week", "state", "output")
        if (value := vars(args)[name])
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{args.query} does not take --{min(unknown)}")
    _show_or_save(query(start_session(), args.data, **options), args)


def queries(_: Arguments) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def day(text: str) -> date:
    """A date argument as year-month-day."""
    return datetime.strptime(text, "%Y-%m-%d").date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a table to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    choices = {
        "feed": FEEDS,
        "feeds": [*FEEDS, "both"],
        "query": QUERIES,
        "job": STREAM_JOBS,
    }

    def command(
        action: Callable[[Arguments], int | None], *names: str
    ) -> argparse.ArgumentParser:
        title = action.__name__.replace("_", "-")
        text = action.__doc__
        sub = commands.add_parser(title, help=text, description=text)
        sub.set_defaults(action=action)
        for name in names:
            sub.add_argument(name, metavar=name, choices=choices.get(name))
        return sub

    week = {"type": day, "help": "YYYY-MM-DD; the newest loaded week by default"}
    paths = {"nargs": "+", "help": "CSV files, or folders of them"}
    dated = {
        "type": day,
        "help": "the date of quality files; by default from each file's name",
    }
    every = {"metavar": "INTERVAL", "help": 'keep running, such as every "5 minutes"'}
    save = {"metavar": "PATH", "help": "write the result to a new Parquet folder"}

    command(create_store, "store").add_argument("--copy-of", metavar="DATA")
    command(load_capacity, "store").add_argument("paths", **paths)
    quality = command(load_quality, "store")
    quality.add_argument("paths", **paths)
    quality.add_argument("--date", **dated)
    waiting = command(load_waiting, "store", "data")
    waiting.add_argument(
        "--report", action="store_true", help="then publish the weekly report"
    )
    command(backfill, "store", "feed", "data")
    command(correct, "store", "data")
    command(watch, "store", "feeds", "folder").add_argument("--every", **every)
    delivery = command(deliver, "landing", "feed")
    delivery.add_argument("load_id", type=int)
    delivery.add_argument("paths", **paths)
    delivery.add_argument("--date", **dated)
    command(stream, "store", "job", "landing").add_argument("--every", **every)
    command(show, "store").add_argument("table", nargs="?")
    command(unused, "store")
    command(report, "store").add_argument("--week", **week)
    asked = command(sql, "data", "statement")
    asked.add_argument("values", nargs="*")
    asked.add_argument(
        "--set", dest="named", nargs=2, action="append", metavar=("NAME", "VALUE")
    )
    asked.add_argument("--save", **save)
    named = command(run, "query", "data")
    named.add_argument("--week", **week)
    named.add_argument("--state")
    named.add_argument(
        "--output", help="the store for the tables and models that it writes"
    )
    named.add_argument("--save", **save)
    command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if a file failed to load and 2 for wrong arguments."""
    args = _build_parser().parse_args(argv)
    try:
        return args.action(args) or 0
    except (UsageError, AnalysisException, publishing.WeekNotLoadedError) as mistake:
        print(mistake, file=sys.stderr)
        return 2
