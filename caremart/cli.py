"""Load, watch and query a hospital data warehouse on Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.catalog import discover_queries, discover_streams
from caremart.files import Folder
from caremart.functions.times import DayRange
from caremart.plans.configuration import resolve_settings, read_stored_settings
from caremart.plans.ingest import ingest_deliveries, read_quarantine
from caremart.plans.publish import publish
from caremart.plans.refresh import (
    STAR_TABLES,
    nightly_snapshot,
    refresh,
    refresh_from_dump,
)
from caremart.plans.staging import STAGING_TABLES
from caremart.reports.dashboards import DASHBOARDS
from caremart.reports.marts import UnsuitableRules
from caremart.scratch import temporary_steps
from caremart.session import build_session
from caremart.settings import CLASSIC, CORRECTED, Settings
from caremart.sizing import tune_shuffle_partitions
from caremart.sources.csv_files import CsvFormat
from caremart.sources.delivered_files import read_delivered_lines
from caremart.sources.tables import Sources
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import compact

_MAX_DISPLAY_ROWS = 60
_TABLES = {table.name: table for table in (*STAR_TABLES, *STAGING_TABLES.values())}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; `arguments` default to those of the process."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caremart").setLevel(logging.INFO)
    args = _build_parser().parse_args(arguments)
    if "sources" in args:
        spark = _create_session(args)
        tune_shuffle_partitions(spark, Folder(spark, args.sources).size())
    args.run(args)


def _refresh(args: Namespace) -> None:
    """Take all sources through staging, the dimensions and both marts."""
    csv_format = CsvFormat(multiline=args.multiline, time_format=args.time_format)
    job = partial(refresh_from_dump, csv_format=csv_format) if args.csv else refresh
    settings = _resolve_settings(args, _open_warehouse(args), default=CLASSIC)
    warehouse = job(
        _create_session(args), args.sources, args.warehouse, args.at, settings=settings
    )
    warehouse.row_counts(STAR_TABLES).orderBy("table_name").show(truncate=False)


def _nightly(args: Namespace) -> None:
    """Recompute the last days of the ICU fluid snapshot."""
    settings = _resolve_settings(
        args, _open_existing_warehouse(args), default=CORRECTED
    )
    nightly_snapshot(
        _create_session(args), args.sources, args.warehouse, args.at, settings=settings
    )


def _ingest(args: Namespace) -> None:
    """Route the records of delivered CSV files to typed tables or to quarantine."""
    warehouse = _open_warehouse(args).for_job("ingest")
    with temporary_steps(warehouse.spark):
        ingest_deliveries(warehouse, read_delivered_lines(warehouse, args.deliveries))
    read_quarantine(warehouse).groupBy("file_name", "reason").count().show(
        truncate=False
    )


def _stream(args: Namespace) -> None:
    """Work off what has arrived for a stream, or keep it running."""
    sources = Sources(_create_session(args), args.sources)
    warehouse = Warehouse.for_size(
        sources.spark, args.warehouse, sources.size()
    ).for_job("stream")
    resolve_settings(
        warehouse,
        _resolve_settings(args, warehouse, default=CORRECTED),
        default=CORRECTED,
    )
    start = discover_streams()[args.name]
    options = {name: _parse_query_option(start, name, text) for name, text in args.set}
    start(sources, warehouse, args.every, **options).awaitTermination()


def _report(args: Namespace) -> None:
    """Compute a dashboard from a stored warehouse."""
    try:
        _write_or_show(DASHBOARDS[args.name](_open_existing_warehouse(args)), args)
    except UnsuitableRules as refusal:
        raise SystemExit(str(refusal)) from refusal


def _sql(args: Namespace) -> None:
    """Run a SQL statement on the dimensions and facts of a stored warehouse."""
    publish(_open_existing_warehouse(args))
    _write_or_show(_create_session(args).sql(args.statement), args)


def _publish(args: Namespace) -> None:
    """Export the dimensions and facts as one folder of plain Parquet each."""
    publish(_open_existing_warehouse(args), args.export)


def _query(args: Namespace) -> None:
    """Run a ready-made query on a source folder."""
    query = discover_queries()[args.name]
    options = {name: _parse_query_option(query, name, text) for name, text in args.set}
    _write_or_show(query(_create_session(args), args.sources, **options), args)


def _queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{_get_docstring_summary(query)}")


def _status(args: Namespace) -> None:
    """Show each table's last load, or the whole audit log."""
    warehouse = _open_existing_warehouse(args)
    _write_or_show(
        (warehouse.audit_log() if args.log else warehouse.status()).orderBy("log_id"),
        args,
    )


def _compact(args: Namespace) -> None:
    """Rewrite the parts of a table that many small loads have scattered."""
    size = _open_existing_warehouse(args).folder.size()
    warehouse = Warehouse.for_size(_create_session(args), args.warehouse, size)
    compact(warehouse.for_job("compact"), _TABLES[args.name])


def _unused(args: Namespace) -> None:
    """List the folders of replaced and uncommitted rows. Nothing is deleted."""
    for folder in _open_existing_warehouse(args).unused_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="caremart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument("--conf", **_key_value_option_kwargs("a Spark setting"))
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Namespace], None], *folders: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="NAME", help="one of: %(choices)s"
            )
        for folder in folders:
            added.add_argument(
                folder, metavar=folder.upper(), help=f"the folder of the {folder}"
            )
        return added

    full = command(_refresh, "sources", "warehouse")
    full.add_argument(
        "--csv", action="store_true", help="the sources are the sixteen CSV files"
    )
    full.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    full.add_argument(
        "--time-format", help="the pattern of the files' times, if not ISO"
    )
    nightly = command(_nightly, "sources", "warehouse")
    command(_ingest, "deliveries", "warehouse")
    stream = command(_stream, "sources", "warehouse", names=sorted(discover_streams()))
    stream.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 hour'"
    )
    stream.add_argument(
        "--set", **_key_value_option_kwargs("a parameter, such as state_partitions")
    )
    report = command(_report, "warehouse", names=list(DASHBOARDS))
    sql = command(_sql, "warehouse")
    sql.add_argument("statement", metavar="STATEMENT")
    command(_publish, "warehouse", "export")
    query = command(_query, "sources", names=sorted(discover_queries()))
    query.add_argument("--set", **_key_value_option_kwargs("a parameter of the query"))
    command(_queries)
    status = command(_status, "warehouse")
    status.add_argument("--log", action="store_true", help="show every load so far")
    command(_compact, "warehouse", names=list(_TABLES))
    command(_unused, "warehouse")

    for scheduled in (full, nightly):
        scheduled.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the time of the run",
        )
    for loading in (full, nightly, stream):
        _add_settings_arguments(loading)
    for with_result in (report, sql, query, status):
        with_result.add_argument(
            "--output", help="write the whole result to a new Parquet folder"
        )
    return parser


def _add_settings_arguments(parser: ArgumentParser) -> None:
    as_time = datetime.fromisoformat
    as_days = DayRange.fromisoformat
    kept = parser.add_argument_group(
        "settings, which the warehouse keeps for later runs"
    )
    kept.add_argument(
        "--rules", choices=[CLASSIC.rules, CORRECTED.rules], help="the fact rules"
    )
    kept.add_argument("--calendar", type=as_days, help="its days, as FIRST/LAST")
    kept.add_argument(
        "--time-floor", type=as_time, help="the time after which staging starts"
    )
    kept.add_argument(
        "--lookback-days", type=int, help="how many days the snapshot does again"
    )


def _key_value_option_kwargs(what: str) -> dict[str, object]:
    """The keywords of an option that takes NAME=VALUE and may be repeated."""

    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return dict(
        action="append", default=[], type=assignment, metavar="NAME=VALUE", help=what
    )


def _parse_query_option(query: Callable, name: str, text: str) -> object:
    """A parameter's value, read as the type of its default."""
    parameter = inspect.signature(query).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{query.__name__} has no parameter '{name}' to set")
    kind = type(parameter.default)
    return getattr(kind, "fromisoformat", kind)(text)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _resolve_settings(
    args: Namespace, warehouse: Warehouse, default: Settings
) -> Settings:
    """The warehouse's settings, changed by the options that were given."""
    options = {
        "calendar": args.calendar,
        "time_floor": args.time_floor,
        "lookback_days": args.lookback_days,
        "corrected": args.rules and args.rules == CORRECTED.rules,
    }
    given = {name: value for name, value in options.items() if value is not None}
    return replace(read_stored_settings(warehouse) or default, **given)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse)


def _open_existing_warehouse(args: Namespace) -> Warehouse:
    warehouse = _open_warehouse(args)
    if not warehouse.control.table_names():
        raise SystemExit(f"There is no warehouse in {args.warehouse}")
    return warehouse


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
