"""The command line: `python -m tramyard --help`."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from tramyard.ingest.database_drain import drain_to_database
from tramyard.ingest.database_journal import database_runs
from tramyard.ingest.drain import drain_landing
from tramyard.ingest.job import replay_archive
from tramyard.ingest.journal import journaled, run_summaries
from tramyard.ingest.loader import LoadResult
from tramyard.ingest.maintenance import compact, expire_history
from tramyard.ingest.records import expire_records, get_pending_loads
from tramyard.ingest.settings import Settings
from tramyard.ingest.timetable import load_timetable
from tramyard.plans.catalog import JOBS
from tramyard.plans.upkeep import database_export
from tramyard.session import get_session
from tramyard.sources.database import Database
from tramyard.sources.landing import LandingZone
from tramyard.sources.text_tables import UnusableFileError
from tramyard.storage.feed_database import FeedDatabase
from tramyard.storage.feed_store import FeedStore
from tramyard.storage.space import find_unused_dirs
from tramyard.storage.sql_names import NameTakenError
from tramyard.storage.table_set import ConcurrentWriteError, MissingTableError
from tramyard.storage.timetable import Timetable


def _jobs(_args: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data folder or a store, and show or save its result."""
    job = JOBS[args.job]
    if args.output:
        if "output" not in inspect.signature(job).parameters:
            raise SystemExit(f"tramyard: {args.job} has no tables to keep; use --save")
        job = partial(job, output=args.output)
    result = job(get_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _ingest(args: argparse.Namespace) -> None:
    """Load the files that are new in a landing folder into a store."""
    store = FeedStore(get_session(), args.store)
    settings = Settings.from_toml(args.settings)
    _print_load_summary(
        drain_landing(store, settings, args.landing, lambda: args.watch)
    )


def _load(args: argparse.Namespace) -> None:
    """Load the files that are new in a landing folder straight into a database."""
    settings = _load_database_settings(args.settings)
    _print_load_summary(
        drain_to_database(get_session(), settings, args.landing, lambda: args.watch)
    )


def _loads(args: argparse.Namespace) -> None:
    """Show the latest runs of the load job on a database."""
    target = FeedDatabase(
        get_session(), _load_database_settings(args.settings).database
    )
    target.ensure_tables(create=False, with_runs=True)
    database_runs(target).orderBy("run_no", ascending=False).show(
        args.last, truncate=40
    )


def _load_database_settings(path: str) -> Settings:
    settings = Settings.from_toml(path)
    if not settings.database:
        raise SystemExit(f"tramyard: {path} names no database")
    return settings


def _print_load_summary(result: LoadResult) -> None:
    rows = ", ".join(f"{n_rows} {table}" for table, n_rows in result.rows.items())
    print(f"{result.committed} loads committed, {result.rejected} rejected: {rows}")


def _runs(args: argparse.Namespace) -> None:
    """Show the latest runs of the ingest job on a store."""
    summaries = run_summaries(FeedStore(get_session(), args.store).view())
    summaries.orderBy("run_no", ascending=False).show(args.last, truncate=40)


def _timetable(args: argparse.Namespace) -> None:
    """Replace a store's timetable by the files in the setting timetable_folder."""
    folder = Settings.from_toml(args.settings).timetable_folder
    if not folder:
        raise SystemExit(f"tramyard: {args.settings} names no timetable_folder")
    load_timetable(Timetable(get_session(), args.store), folder)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the small files of a store into few."""
    store = FeedStore(get_session(), args.store)
    settings = Settings.from_toml(args.settings)
    compact(store, settings.target_file_bytes)


def _expire(args: argparse.Namespace) -> None:
    """Remove the history and the bookkeeping that are older than the setting interval."""
    store = FeedStore(get_session(), args.store)
    settings = Settings.from_toml(args.settings)
    expire_history(store, settings.interval)
    listed = LandingZone(store.spark, args.landing).files() if args.landing else None
    removed = expire_records(store, settings.interval, still_landed=listed)
    print(
        "Removed", ", ".join(f"{n_rows} {table}" for table, n_rows in removed.items())
    )


def _pending(args: argparse.Namespace) -> None:
    """Show the loads of a store that have waited longest for a file."""
    waiting = get_pending_loads(FeedStore(get_session(), args.store).view())
    waiting.orderBy("last_fetched_at", "load_id").show(args.first, truncate=False)


def _replay(args: argparse.Namespace) -> None:
    """Load archived files into a store."""
    store = FeedStore(get_session(), args.store)
    step = timedelta(hours=args.hours_per_commit)
    settings = Settings.from_toml(args.settings)
    store.ensure_tables(settings.create_tables)
    with journaled(store) as run:
        _print_load_summary(
            replay_archive(store, settings, args.first, args.last, step, run)
        )


def _export(args: argparse.Namespace) -> None:
    """Replace the five tables in a relational database."""
    properties = (
        tomllib.loads(args.properties.read_text("utf-8")) if args.properties else {}
    )
    database = Database(args.url, args.schema, args.connections, properties)
    database_export(get_session(), args.data_dir, database).show()


def _unused(args: argparse.Namespace) -> None:
    """List the folders of a store that no table has used for a while, and that can be deleted."""
    spark = get_session()
    grace = timedelta(hours=args.grace_hours)
    for tables in (FeedStore(spark, args.store), Timetable(spark, args.store)):
        for unused in find_unused_dirs(tables, grace).toLocalIterator():
            print(unused.folder)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tramyard")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    command(_jobs)
    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result here as Parquet"
    )
    run.add_argument(
        "--output", metavar="FOLDER", help="keep the tables that the job writes here"
    )
    ingest = command(_ingest, "settings", "landing", "store")
    for drain in (ingest, command(_load, "settings", "landing")):
        drain.add_argument(
            "--watch", action="store_true", help="keep polling instead of stopping"
        )
    command(_loads, "settings").add_argument(
        "--last", type=int, default=20, help="how many runs"
    )
    command(_runs, "store").add_argument(
        "--last", type=int, default=20, help="how many runs"
    )
    command(_timetable, "settings", "store")
    command(_compact, "settings", "store")
    expire = command(_expire, "settings", "store")
    expire.add_argument(
        "--landing", metavar="FOLDER", help="forget the files that have left it"
    )
    command(_pending, "store").add_argument(
        "--first", type=int, default=20, help="how many loads"
    )
    replay = command(_replay, "settings", "store")
    replay.add_argument(
        "--first", type=_utc_time, help="earliest fetch time, ISO format, UTC"
    )
    replay.add_argument(
        "--last", type=_utc_time, help="latest fetch time, ISO format, UTC"
    )
    replay.add_argument(
        "--hours-per-commit", type=int, default=24, help="0 for a single commit"
    )
    export = command(_export, "data_dir", "url", "schema")
    export.add_argument("--connections", type=int, default=8, help="per table")
    export.add_argument(
        "--properties", type=Path, help="TOML file with user, password and so on"
    )
    unused = command(_unused, "store")
    unused.add_argument(
        "--grace-hours", type=float, default=24, help="longer than any job takes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tramyard").setLevel(logging.INFO)
    try:
        args.action(args)
    except (
        MissingTableError,
        ConcurrentWriteError,
        NameTakenError,
        UnusableFileError,
    ) as error:
        raise SystemExit(f"tramyard: {error}") from error
