"""Command-line interface with one subcommand per warehouse job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.instants import as_utc
from strongroom.layout import LAYOUTS, plan_bucket_counts, find_underbucketed_tables
from strongroom.operators.frames import format_for_display
from strongroom.plans.audits import vault_checks
from strongroom.plans.loads import loader
from strongroom.plans.loads.day_by_day import backfill_keys, load_each_date
from strongroom.plans.loads.inventory import summarize_tables
from strongroom.plans.loads.runs import (
    DEFAULT_SOURCE_NAME,
    RETRACTION,
    Run,
    RunBook,
    StaleLoadError,
    parse_load_date,
)
from strongroom.plans.loads.schedule import read_schedule, run_schedule
from strongroom.plans.maintenance import compaction
from strongroom.plans.maintenance.erasure import erase_customers
from strongroom.plans.maintenance.history_changes import (
    repair_late_extract,
    retract_load,
)
from strongroom.plans.marts.daily_run import run_daily_pipeline
from strongroom.plans.marts.orders_by_geo import rebuild_mart, refresh_mart
from strongroom.plans.serving.tables import (
    rebuild_customer_dimension,
    rebuild_order_line_bridge,
    rebuild_order_pit,
)
from strongroom.queries import discover_queries
from strongroom.session import build_session, concurrent_jobs, map_concurrently
from strongroom.sources.conforming import PlainDatabase
from strongroom.sources.landing import Extracts, SourceSchemaError
from strongroom.sources.tables import MissingTableError, TableStore
from strongroom.streaming.runner import Landing, await_streams
from strongroom.streaming.vault_streams import start_vault_stream
from strongroom.vault import Vault
from strongroom.wholesale import CONTROL_TOTAL_COLUMNS, WHOLESALE_MODEL

Arguments = argparse.Namespace
PLAIN_DATABASE_READERS = {
    "folder": PlainDatabase.in_folder,
    "catalog": PlainDatabase.in_catalog,
}


def utc_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


OPTIONS = {
    "--source": {"required": True, "help": "folder of landed source tables"},
    "--vault": {"required": True, "help": "root folder of the vault"},
    "--plain": {
        "choices": list(PLAIN_DATABASE_READERS),
        "help": "the source is a plain order database of this kind",
    },
    "--reset": {"action": "store_true", "help": "empty every table of the vault"},
    "--layout": {
        "choices": LAYOUTS,
        "default": LAYOUTS[0],
        "help": "how to lay out new tables (default: %(default)s)",
    },
    "--late": {
        "choices": loader.LATE_EXTRACT_POLICIES,
        "default": loader.LATE_EXTRACT_POLICIES[0],
        "help": "what to do with extracts that are late or have grown (default: %(default)s)",
    },
    "--schema": {"required": True, "help": "name of the schema in Spark's catalog"},
    "--keys": {
        "required": True,
        "help": "Parquet table with the c_custkey of the customers to erase",
    },
    "--src-name": {
        "default": DEFAULT_SOURCE_NAME,
        "help": "record source to stamp on rows",
    },
    "--load-ts": {
        "type": utc_instant,
        "help": "load time, in UTC unless it names a zone (default: the extract's)",
    },
    "--extract-ts": {
        "type": utc_instant,
        "required": True,
        "help": "time of the late extract",
    },
    "--detect-deletes": {
        "action": "store_true",
        "help": "record tombstones for keys that an extract lacks",
    },
    "--date": {
        "type": parse_load_date,
        "help": "order date as YYYY-MM-DD (default: all dates)",
    },
    "--first": {"type": parse_load_date, "help": "first order date"},
    "--last": {"type": parse_load_date, "help": "last order date"},
    "--refresh": {
        "action": "store_true",
        "help": "merge only the changed groups, and show those",
    },
    "--table": {
        "action": "append",
        "choices": [table.name for table in WHOLESALE_MODEL.tables],
        "metavar": "NAME",
    },
    "--buckets": {"type": int, "help": "new number of buckets; 0 for none"},
    "--interval": {
        "help": "keep running and look for files this often, as in '1 minute'"
    },
    "--into": {
        "help": "root folder in which the query replaces or continues its tables"
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
    "load_time": {"type": utc_instant, "help": "time of the load to take back"},
    "statement": {"help": "Spark SQL over the vault's tables"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
LOAD_OPTIONS = ("--source", "--vault", "--layout", "--src-name")
OUTPUT_OPTIONS = ("--output", "--rows")


def create(spark: SparkSession, args: Arguments) -> None:
    """Create the vault tables, with bucket counts based on source size unless the layout is plain."""
    _open_vault(spark, args)


def load_full(spark: SparkSession, args: Arguments) -> None:
    """Run a full load of each table's latest extract."""
    _print_runs(loader.load_full(*_open_vault(spark, args), _build_load_options(args)))


def load_pending(spark: SparkSession, args: Arguments) -> None:
    """Load all pending extracts, or resume an interrupted load."""
    _print_runs(
        loader.load_pending(
            *_open_vault(spark, args), _build_load_options(args), late=args.late
        )
    )


def load_date(spark: SparkSession, args: Arguments) -> None:
    """Load one day's orders and all records they reference."""
    _print_runs(
        loader.load_by_date(
            *_open_vault(spark, args), args.date, _build_load_options(args)
        )
    )


def load_days(spark: SparkSession, args: Arguments) -> None:
    """Load a range of order dates, each as a separate run with its own load timestamp."""
    _print_runs(
        load_each_date(
            *_open_vault(spark, args), args.first, args.last, _build_load_options(args)
        )
    )


def schedule(spark: SparkSession, args: Arguments) -> None:
    """Run the unfinished date-based loads listed in the load_runs table."""
    _print_runs(
        run_schedule(*_open_vault(spark, args), read_schedule(spark, args.source))
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill hubs and links for a range of order dates."""
    _print_runs(
        backfill_keys(
            *_open_vault(spark, args), args.first, args.last, _build_load_options(args)
        )
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Merge a late-arriving extract into the history after newer extracts have been loaded."""
    repair_late_extract(
        *_open_vault(spark, args), args.extract_ts, _build_load_options(args)
    )


def retract(spark: SparkSession, args: Arguments) -> None:
    """Roll back a faulty load, as if its extracts had never landed."""
    retract_load(*_open_vault(spark, args), args.load_time, _build_load_options(args))


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the given customers' personal data and list the retired directories that still contain it."""
    for location in erase_customers(
        Vault(spark, args.vault, WHOLESALE_MODEL), spark.read.parquet(args.keys)
    ):
        print(f"remove to finish the erasure: {location}")


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the vault tables and staging views to a catalog schema that stays in sync with later jobs."""
    Vault(spark, args.vault, WHOLESALE_MODEL).publish(args.schema)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Stream extract files into the vault as they land."""
    vault, _ = _open_vault(spark, args)
    landing = Landing(spark, args.source, args.interval)
    await_streams(
        *(
            start_vault_stream(landing, vault, source, args.src_name)
            for source in vault.model.sources
        )
    )


def daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one day and rebuild the orders-by-geography mart."""
    return run_daily_pipeline(
        spark,
        args.source,
        args.vault,
        args.date,
        _build_load_options(args),
        args.layout,
    )


def mart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild or incrementally refresh the orders-by-geography mart from the stored vault."""
    return (refresh_mart if args.refresh else rebuild_mart)(
        Vault(spark, args.vault, WHOLESALE_MODEL)
    )


def serve(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the point-in-time table (for all finished loads), the customer dimension and the order line bridge."""
    vault = Vault(spark, args.vault, WHOLESALE_MODEL)
    runs = RunBook(vault.store).finished
    snapshots = {run.last_ts for run in runs} - {
        run.last_ts for run in runs if run.kind == RETRACTION
    }
    with concurrent_jobs(spark) as submit:
        submit(rebuild_order_pit, vault, sorted(snapshots))
        submit(rebuild_customer_dimension, vault)
        submit(rebuild_order_line_bridge, vault)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact tables (all by default) into fewer files and list the retired directories."""
    vault = Vault(spark, args.vault, WHOLESALE_MODEL)
    tables = [
        table
        for table in WHOLESALE_MODEL.tables
        if not args.table or table.name in args.table
    ]
    compactions = map_concurrently(
        spark,
        lambda table: compaction.compact_table(vault, table, args.buckets),
        tables,
    )
    if not args.table:
        compactions += compaction.compact_auxiliary_tables(vault)
    for result in compactions:
        print(
            f"{result.table_name}: {result.files_before} files, now {result.files_after}"
        )
    for location in vault.store.retired_locations():
        print(f"retired: {location}")


def status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the size of every table and list those that need more buckets."""
    vault = Vault(spark, args.vault, WHOLESALE_MODEL)
    for table, buckets in find_underbucketed_tables(vault).items():
        print(
            f"{table.name} has outgrown its layout: compact --table {table.name} --buckets {buckets}"
        )
    return summarize_tables(vault).orderBy("table_name")


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count duplicate keys, hash mismatches and missing audit values in every table."""
    return vault_checks.check_invariants(Vault(spark, args.vault, WHOLESALE_MODEL))


def orphans(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count link rows whose parent is missing or was loaded later."""
    return vault_checks.check_link_parents(Vault(spark, args.vault, WHOLESALE_MODEL))


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconstruct each non-retracted extract from the vault and compare it with the landed data."""
    vault = Vault(spark, args.vault, WHOLESALE_MODEL)
    extracts = RunBook(vault.store).standing(
        Extracts.read(spark, args.source, WHOLESALE_MODEL.sources)
    )
    return vault_checks.reconcile(vault, extracts, CONTROL_TOTAL_COLUMNS)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query over the vault."""
    Vault(spark, args.vault, WHOLESALE_MODEL).publish_views()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a directory of source tables."""
    query_fn = discover_queries()[args.name]
    if args.into is None:
        return query_fn(spark, args.source)
    if "root" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} cannot keep its tables in a given folder; use --output for its result"
        )
    return query_fn(spark, args.source, root=args.into)


COMMANDS: dict[
    Callable[[SparkSession, Arguments], DataFrame | None], tuple[str, ...]
] = {
    create: ("--source", "--vault", "--layout", "--plain", "--reset"),
    load_full: (*LOAD_OPTIONS, "--plain", "--load-ts", "--detect-deletes"),
    load_pending: (*LOAD_OPTIONS, "--late", "--detect-deletes"),
    load_date: (*LOAD_OPTIONS, "--plain", "--load-ts", "--date"),
    load_days: (*LOAD_OPTIONS, "--load-ts", "--first", "--last"),
    schedule: ("--source", "--vault", "--layout"),
    backfill: (*LOAD_OPTIONS, "--first", "--last"),
    repair: (*LOAD_OPTIONS, "--extract-ts", "--detect-deletes"),
    retract: ("load_time", *LOAD_OPTIONS, "--detect-deletes"),
    erase: ("--vault", "--keys"),
    publish: ("--vault", "--schema"),
    stream: (*LOAD_OPTIONS, "--interval"),
    daily: (*LOAD_OPTIONS, "--load-ts", "--date", *OUTPUT_OPTIONS),
    mart: ("--vault", "--refresh", *OUTPUT_OPTIONS),
    serve: ("--vault",),
    compact: ("--vault", "--table", "--buckets"),
    status: ("--vault", *OUTPUT_OPTIONS),
    check: ("--vault", *OUTPUT_OPTIONS),
    orphans: ("--vault", *OUTPUT_OPTIONS),
    reconcile: ("--source", "--vault", *OUTPUT_OPTIONS),
    sql: ("statement", "--vault", *OUTPUT_OPTIONS),
    query: ("name", "--source", "--into", *OUTPUT_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="strongroom",
        description="Load, maintain and query a Data Vault with Spark.",
    )
    parser.set_defaults(plain=False, reset=False, load_ts=None, detect_deletes=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or write its result, if any."""
    args = build_parser().parse_args(argv)
    try:
        result_df = args.command(
            SparkSession.getActiveSession() or build_session(), args
        )
    except (MissingTableError, SourceSchemaError, StaleLoadError) as error:
        raise SystemExit(f"strongroom: {error}") from error
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        format_for_display(result_df).show(args.rows, truncate=40)


def _open_vault(spark: SparkSession, args: Arguments) -> tuple[Vault, Extracts]:
    """Return the vault and its source extracts, creating the vault if it does not exist."""
    if args.plain:
        database = PLAIN_DATABASE_READERS[args.plain](spark, args.source)
        model = database.model
        extracts = database.extract(
            database.model.sources, args.load_ts or datetime.now(UTC)
        )
    else:
        model = WHOLESALE_MODEL
        extracts = Extracts.read(
            spark, args.source, model.sources, record_in=TableStore(spark, args.vault)
        )
    buckets = plan_bucket_counts(extracts, args.layout)
    return (
        Vault.create(spark, args.vault, model, reset=args.reset, buckets=buckets),
        extracts,
    )


def _build_load_options(args: Arguments) -> loader.LoadOptions:
    return loader.LoadOptions(
        args.src_name, args.load_ts, detect_deletes=args.detect_deletes
    )


def _print_runs(runs: Sequence[Run]) -> None:
    print(
        "\n".join(f"run {run.run_id} loaded as of {run.load_ts}" for run in runs)
        or "nothing to load"
    )
