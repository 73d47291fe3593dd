"""Run ledger jobs against a warehouse directory. Dates and times are UTC, in ISO format."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.periods import LOOKBACK_DAYS, RETENTION_DAYS
from adledger.plans import catch_up, corrections, hourly, housekeeping, ingest, rebuild
from adledger.quality.events import run_quality_gate
from adledger.registry import all_queries
from adledger.session import build_session
from adledger.sources import statements
from adledger.sources.frames import validate_constraints
from adledger.sources.results import WRITE_MODES, write_result
from adledger.sources.schemas import ALL_TABLES, LANDING_RECORDS, MAPPING_EDITS
from adledger.sources.warehouse import Warehouse
from adledger.streaming import ingest as stream_ingest
from adledger.streaming import (
    ledger,
    matches,
    monitor,
    restatement,
    retention,
    rollup,
    visits,
)
from adledger.streaming.runner import Pace

STREAMS = {
    "reconciled-ledger": ledger.keep_ledger_reconciled,
    "hourly-rollup": rollup.roll_up_events,
    "open-hours": rollup.roll_up_open_hours,
    "gam-actuals": restatement.restate_gam_revenue,
    "partner-reports": restatement.restate_partner_revenue,
    "daily-feeds": restatement.load_daily_feeds,
    "source-ingest": stream_ingest.ingest_records,
    "event-dedup": stream_ingest.drop_resent_events,
    "gam-match": matches.match_actuals,
    "visits": visits.track_visits,
    "network-windows": monitor.monitor_networks,
}

Command = Callable[[Warehouse, Warehouse, Namespace], int | None]


def _first_build(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Truncate the warehouse tables, load the landing records in --sources and run the first hourly job."""
    _print_control_totals(
        ingest.bootstrap_warehouse(
            sources.read(LANDING_RECORDS), target, hourly.Run(args.date, args.hour)
        )
    )


def _ingest(sources: Warehouse, target: Warehouse, _: Namespace) -> None:
    """Append landing records in --sources to the source tables or quarantine, skipping those already ingested."""
    ingest.append_records(sources.read(LANDING_RECORDS), target)


def _load(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Load typed Parquet tables from --sources into the warehouse, partitioned by date."""
    selected_specs = [spec for spec in ALL_TABLES if spec.name in args.tables]
    validate_constraints([(spec, sources.read(spec)) for spec in selected_specs])
    for spec in selected_specs:
        write_result(target, spec.name, sources.read(spec), args.mode)


def _run(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Run the hourly job."""
    steps = hourly.steps_due(args.hour) if args.due else args.steps
    options = {
        "cross_midnight": args.cross_midnight,
        "lookback_days": args.lookback_days,
        "pricing": args.pricing,
    }
    report = hourly.hourly_run(
        sources,
        target,
        hourly.Run(args.date, args.hour, steps, **options),
        audited=True,
    )
    hourly.store_audit(target, report)
    _print_control_totals(report)


def _catch_up(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Catch up on runs missed since the last recorded run."""
    catch_up.catch_up(sources, target, args.until)


def _backfill(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Rebuild and reconcile a range of full days."""
    rebuild.backfill(sources, target, args.first, args.last, args.pricing)


def _close(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Publish the daily close for the day before the deadline, flagging revenue that is still estimated."""
    rebuild.close_day(sources, target, args.deadline)


def _gate(sources: Warehouse, target: Warehouse, args: Namespace) -> int:
    """Run data quality checks on a date's events and exit with status 1 if any check fails."""
    results_df = run_quality_gate(sources, target, [args.date])
    results_df.orderBy("rule_name").show(truncate=False)
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def _correct(_: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Delete or update ledger rows matching a SQL condition, binding :name parameters."""
    values = {name: corrections.Sql(text) for name, text in args.set or []}
    params = dict(args.value)
    change = (
        corrections.Delete(args.where, params)
        if args.delete
        else corrections.Update(args.where, values, params)
    )
    report = corrections.apply_corrections(target, [change])
    print(f"{report.rows_deleted} rows deleted, {report.rows_updated} rows updated")


def _apply_edits(sources: Warehouse, target: Warehouse, _: Namespace) -> None:
    """Upsert the line item edits in --sources into the mapping table and restate ledger advertisers."""
    edits_df = sources.read(MAPPING_EDITS)
    housekeeping.upsert_mapping(target, edits_df)
    corrections.restate_advertisers(target, edits_df)


def _purge(_: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Delete raw events and streaming state older than the retention period."""
    housekeeping.purge_events(target, args.date, args.days)
    retention.purge_side_tables(target, args.date, args.days)


def _seal(_: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Compact the ledger's closed dates into fewer, larger files."""
    housekeeping.compact_ledger_files(target, args.before)


def _compact(_: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Roll up hourly ledger rows to daily grain for dates past the event retention period."""
    housekeeping.compact_ledger(target, args.date, args.days)


def _stream(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Run a streaming query until all available files are processed, or indefinitely with --every."""
    STREAMS[args.name](sources, target, Pace(every=args.every)).awaitTermination()


def _prepare_sql(sources: Warehouse, target: Warehouse, args: Namespace) -> str:
    """Register the tables as views and return the SQL from --text or --file."""
    for warehouse in (sources, target):
        warehouse.register_views()
    return statements.read_sql(target.spark, args.file) if args.file else args.text


def _sql(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Run a SQL query against the tables, binding :name parameters."""
    _save_or_show(
        statements.query(
            target.spark, _prepare_sql(sources, target, args), dict(args.value)
        ),
        target,
        args,
    )


def _execute(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Run an INSERT into a warehouse table, or any statement on a catalog table, binding :name parameters."""
    sql = _prepare_sql(sources, target, args)
    specs_by_name = {spec.name: spec for spec in ALL_TABLES}
    table = (
        target.open(specs_by_name[args.table])
        if args.table in specs_by_name
        else args.table
    )
    print(
        f"{statements.execute(target.spark, sql, dict(args.value), table=table)} rows written"
    )


def _query(sources: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Run a named report, check, model or dry run on --sources."""
    query = all_queries()[args.name]
    defaults = query.__kwdefaults__ or {}
    parsers = {
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        str: str,
        type(None): str,
    }
    option_parsers = {
        name: parsers[type(value)]
        for name, value in defaults.items()
        if type(value) in parsers
    }
    if not {name for name, _ in args.value} <= set(option_parsers):
        raise SystemExit(
            f"{args.name} takes these values: {', '.join(option_parsers) or 'none'}"
        )
    options = {name: option_parsers[name](text) for name, text in args.value}
    _save_or_show(query(sources.spark, sources.root, **options), target, args)


def _save_or_show(result_df: DataFrame, target: Warehouse, args: Namespace) -> None:
    if args.save_as:
        write_result(target, args.save_as, result_df, args.mode)
    else:
        result_df.show(args.rows, truncate=False)


def _print_control_totals(report: hourly.RunReport) -> None:
    print(
        f"{'step':<12}{'deleted':>12}{'inserted':>12}{'updated':>12}{'ledger rows':>14}{'revenue':>24}"
    )
    for (
        _,
        step,
        deleted,
        inserted,
        updated,
        row_count,
        revenue,
    ) in report.control_totals():
        print(
            f"{step:<12}{deleted:>12}{inserted:>12}{updated:>12}{row_count:>14}{revenue:>24.9f}"
        )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name.strip(), value


def build_parser() -> ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None)
    parser = ArgumentParser(prog="adledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.add_argument(
            "--warehouse", required=True, help="the folder that holds the ledger"
        )
        sub.add_argument(
            "--sources",
            help="the folder to read input from, if it is not the warehouse",
        )
        sub.set_defaults(command=command)
        return sub

    first_build = add_command("first-build", _first_build)
    run = add_command("run", _run)
    gate = add_command("gate", _gate)
    purge = add_command("purge", _purge)
    compact = add_command("compact", _compact)
    backfill = add_command("backfill", _backfill)
    for sub in (first_build, run, gate, purge, compact):
        sub.add_argument(
            "--date", type=date.fromisoformat, required=True, help="the run date"
        )
    for sub in (first_build, run):
        sub.add_argument(
            "--hour", type=int, choices=range(24), required=True, metavar="0..23"
        )
    for sub in (purge, compact):
        sub.add_argument(
            "--days", type=int, default=RETENTION_DAYS, help="dates of events to retain"
        )
    for sub in (run, backfill):
        sub.add_argument(
            "--pricing",
            choices=("sum", "mean"),
            default="sum",
            help="for repeated transfer rows",
        )
    steps_group = run.add_mutually_exclusive_group()
    steps_group.add_argument(
        "--steps", nargs="+", choices=hourly.STEPS, default=hourly.STEPS
    )
    steps_group.add_argument(
        "--due",
        action="store_true",
        help="run only the steps that are due at this hour",
    )
    run.add_argument(
        "--cross-midnight",
        action="store_true",
        help="let hour 0 refresh yesterday's hour 23",
    )
    run.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    add_command("catch-up", _catch_up).add_argument(
        "--until", type=datetime.fromisoformat, default=now
    )
    add_command("close", _close).add_argument(
        "--deadline", type=datetime.fromisoformat, required=True
    )
    add_command("seal", _seal).add_argument(
        "--before", type=date.fromisoformat, required=True, help="the first open date"
    )
    add_command("ingest", _ingest)
    add_command("apply-edits", _apply_edits)

    load = add_command("load", _load)
    load.add_argument(
        "tables", nargs="+", choices=[spec.name for spec in ALL_TABLES], metavar="TABLE"
    )

    correct = add_command("correct", _correct)
    correct.add_argument("--where", required=True, metavar="CONDITION")
    action_group = correct.add_mutually_exclusive_group(required=True)
    action_group.add_argument("--delete", action="store_true")
    action_group.add_argument(
        "--set", type=_parse_assignment, action="append", metavar="COLUMN=EXPRESSION"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")

    sql = add_command("sql", _sql)
    execute = add_command("execute", _execute)
    query = add_command("query", _query)
    for sub in (sql, execute):
        sql_source_group = sub.add_mutually_exclusive_group(required=True)
        sql_source_group.add_argument("--text")
        sql_source_group.add_argument("--file")
    execute.add_argument(
        "--table", required=True, help="the table that the statement writes"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    for sub in (sql, execute, query, correct):
        sub.add_argument(
            "--value",
            type=_parse_assignment,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    for sub in (sql, query):
        sub.add_argument(
            "--save-as", metavar="TABLE", help="store the result in the warehouse"
        )
        sub.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to show when the result is not stored",
        )
    for sub in (load, sql, query):
        sub.add_argument(
            "--mode",
            choices=WRITE_MODES,
            default="fail",
            help="what to do if the table exists",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:<34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adledger").setLevel(logging.INFO)
    spark = spark or build_session()
    sources = Warehouse(spark, args.sources or args.warehouse)
    target = Warehouse(spark, args.warehouse)
    return args.command(sources, target, args) or 0
