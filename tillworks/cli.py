"""Command-line interface. Exits with status 1 if a run or its data quality checks fail."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks import queries
from tillworks.plans import ingest, trial
from tillworks.plans.increment import IncrementalRun
from tillworks.plans.scheduled import STEPS, ScheduledRun
from tillworks.quality.checks import Check
from tillworks.quality.full_suite import get_table_resolver, build_declared_checks
from tillworks.session import create_session
from tillworks.settings import Settings
from tillworks.sources.lines import read_lines
from tillworks.sources.schemas import RAW_SCHEMAS
from tillworks.sources.store import TableStore
from tillworks.streaming.runner import StreamOptions
from tillworks.tables import TABLES_BY_NAME
from tillworks.warehouse import Warehouse

FLAT_TABLES = [name for name, schema in RAW_SCHEMAS.items() if "<" not in schema]
_QUERY_OPTIONS = (
    "warehouse_dir",
    "trial_dir",
    "customer_id",
    "region",
    "lookback",
    "since",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    return args.command(args)


def _cmd_list(_: argparse.Namespace) -> int:
    for name, query in queries.get_queries_by_name().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0].replace('``', '')}")
    return 0


def _run(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    store = TableStore(spark, args.warehouse_dir)
    if args.target != trial.PRODUCTION_TARGET:
        trial_dir = f"{store.folder}_{args.target}"
        store = trial.create_trial_store(
            spark, trial_dir, (args.raw_dir, args.warehouse_dir)
        )
    row_limit = trial.get_row_limit(args.target)
    run = ScheduledRun(spark, args.raw_dir, store, _build_settings(args), row_limit)
    return 0 if run.run([args.step] if args.step else STEPS).is_success else 1


def _cmd_increment(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    run = IncrementalRun(spark, args.raw_dir, TableStore(spark, args.warehouse_dir))
    return 1 if run.call(args.cutoff, args.lookback).failed else 0


def _check(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    run = ScheduledRun(
        spark,
        args.raw_dir,
        TableStore(spark, args.warehouse_dir),
        _build_settings(args),
    )
    if args.rows_of:
        table_resolver = get_table_resolver(run.published(list(TABLES_BY_NAME)))
        _write_or_show(args.rows_of.violations(table_resolver), args)
        return 0
    report = run.test_everything()
    _write_or_show(
        report.results.filter("status in ('fail', 'warn')").orderBy(
            "status", "check_name"
        ),
        args,
    )
    return 1 if report.failed else 0


def _cmd_sql(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    Warehouse(spark, args.raw_dir).stg.publish()
    TableStore(spark, args.warehouse_dir).register()
    _write_or_show(spark.sql(args.statement), args)
    return 0


def _cmd_query(args: argparse.Namespace) -> int:
    query = queries.get_queries_by_name()[args.name]
    failures = []
    query_params = inspect.signature(query).parameters
    options = {name: getattr(args, name) for name in _QUERY_OPTIONS}
    if args.files_per_batch or args.interval:
        options["pace"] = StreamOptions(args.files_per_batch, args.interval)
    if args.as_of or args.listed_terms:
        options["settings"] = _build_settings(args)
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := [
        name.replace("_", "-") for name in kwargs if name not in query_params
    ]:
        raise SystemExit(
            f"tillworks query: {args.name} takes no {' or '.join(unsupported)}"
        )
    implicit_kwargs = {"settings": _build_settings(args), "on_failure": failures.extend}
    kwargs |= {
        name: value for name, value in implicit_kwargs.items() if name in query_params
    }
    _write_or_show(query(_get_or_create_session(), args.raw_dir, **kwargs), args)
    return 1 if failures else 0


def _cmd_seed(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    store = TableStore(spark, args.raw_dir)
    loaded_df = ingest.load_csv(read_lines(spark, args.files), args.table, store)
    rejected_df = store.read(f"{args.table}_rejects")
    print(
        f"{args.table}: {loaded_df.count()} lines loaded, {rejected_df.count()} rejected"
    )
    return 0


def _cmd_append(args: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    store = TableStore(spark, args.raw_dir)
    rejected_df = ingest.append_json(read_lines(spark, args.files), args.table, store)
    print(f"{args.table}: {rejected_df.count()} lines rejected")
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=48)


def _build_settings(args: argparse.Namespace) -> Settings:
    today = datetime.combine(datetime.now(UTC).date(), time())
    return Settings(args.as_of or today, listed_terms=args.listed_terms)


def _parse_days(written: str) -> timedelta:
    return timedelta(days=float(written))


def _lookup_check(name: str) -> Check:
    for check in build_declared_checks():
        if check.name == name:
            return check
    raise argparse.ArgumentTypeError(f"there is no check {name}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    settings_args = argparse.ArgumentParser(add_help=False)
    settings_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the date at which recency and expiry are measured (default: today, UTC)",
    )
    settings_args.add_argument(
        "--listed-terms",
        action="store_true",
        help="take the fee and tiers from their sources",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    output_args.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
    )
    output_args.add_argument("--show", type=int, default=20, metavar="ROWS")
    dir_args = argparse.ArgumentParser(add_help=False)
    dir_args.add_argument("raw_dir")
    dir_args.add_argument("warehouse_dir")
    ingest_args = argparse.ArgumentParser(add_help=False)
    ingest_args.add_argument("table", choices=FLAT_TABLES, metavar="table")
    ingest_args.add_argument("files", help="a file, folder or pattern")
    ingest_args.add_argument("raw_dir")

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command(
        "run",
        _run,
        "take the snapshots, build all tables and test",
        dir_args,
        settings_args,
    )
    run.add_argument("--step", choices=STEPS, help="run only this step")
    run.add_argument(
        "--target",
        default=trial.PRODUCTION_TARGET,
        help="any other than prod caps the sources and writes to <warehouse_dir>_<target>",
    )
    increment = add_command(
        "increment", _cmd_increment, "merge new extracts and events once", dir_args
    )
    increment.add_argument(
        "--lookback",
        type=int,
        default=0,
        metavar="DAYS",
        help="also take events this late",
    )
    increment.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="see only what arrived before this time",
    )
    check = add_command(
        "check",
        _check,
        "run the full suite of checks",
        dir_args,
        settings_args,
        output_args,
    )
    check.add_argument(
        "--rows-of",
        type=_lookup_check,
        metavar="CHECK",
        help="list what fails this one instead",
    )
    sql = add_command(
        "sql",
        _cmd_sql,
        "run Spark SQL on staged views and built tables",
        dir_args,
        output_args,
    )
    sql.add_argument("statement")

    add_command("list", _cmd_list, "list the named queries, jobs and streams")
    query = add_command(
        "query", _cmd_query, "run one of them", settings_args, output_args
    )
    query.add_argument("name", choices=queries.get_queries_by_name(), metavar="name")
    query.add_argument("raw_dir")
    query.add_argument(
        "--warehouse-dir", help="where a job keeps its tables between runs"
    )
    query.add_argument("--trial-dir", help="where a trial build writes")
    query.add_argument(
        "--lookback",
        type=_parse_days,
        metavar="DAYS",
        help="also merge events this late",
    )
    query.add_argument(
        "--since", type=datetime.fromisoformat, help="sum up runs from this time on"
    )
    query.add_argument(
        "--interval", help="keep a stream running, such as every '1 minute'"
    )
    query.add_argument(
        "--files-per-batch", type=int, help="the size of a stream's micro-batches"
    )
    query.add_argument("--customer-id", help="the customer to drill down on")
    query.add_argument("--region", help="the region of the inventory report")

    add_command("seed", _cmd_seed, "replace a flat raw table by CSV files", ingest_args)
    add_command(
        "append",
        _cmd_append,
        "append files of JSON lines to a flat raw table",
        ingest_args,
    )
    return parser
