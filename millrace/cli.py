"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace import object_store, plain_buckets, plans
from millrace.jobs import (
    backups,
    dashboards,
    intake,
    migrations,
    models,
    registered,
    upkeep,
    workflows,
)
from millrace.jobs.settings import load_workflow
from millrace.logs import parsing, selection
from millrace.operators.sales import Selection
from millrace.session import build_session
from millrace.sinks import mutations
from millrace.sinks.files import write_parquet
from millrace.sinks.rules import TableExistsError
from millrace.sinks.warehouse import Warehouse
from millrace.sources.configured import MockSource
from millrace.sources.files import read_parquet, stream_log_files, stream_parquet
from millrace.sources.replay import filter_landed_uploads
from millrace.sources.tables import SCHEMAS, read_table, register_tables, list_tables
from millrace.statements import sql_query
from millrace.streaming import logs as log_streams
from millrace.streaming import records as record_streams
from millrace.streaming.runtime import Pace

# Maps each stream name to its job and the table that defines its input schema.
STREAMS = {
    "records": (record_streams.stream_records, "raw_workflow_data"),
    "summary": (record_streams.stream_daily_summary, "raw_workflow_data"),
    "shipping": (log_streams.stream_logs, "scraped_lines"),
    "metrics": (log_streams.stream_log_metrics, "log_entries"),
    "alerts": (log_streams.stream_error_alerts, "log_entries"),
    "requests": (log_streams.stream_hanging_requests, "log_entries"),
}

LOG_DASHBOARDS = {
    "application": dashboards.APPLICATION_DASHBOARD,
    "cli": dashboards.CLI_DASHBOARD,
}


class TestsFailedError(Exception):
    """At least one data test failed."""


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`millrace.plans` that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters) == ["spark", "data_dir"]:
                    queries[name] = member
    return dict(sorted(queries.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (
        AnalysisException,
        FileNotFoundError,
        LookupError,
        TableExistsError,
        TestsFailedError,
        ValueError,
        workflows.RunFailedError,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_parquet(df, options.output)
    else:
        df.show(options.rows, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over the input tables."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the input tables and a warehouse."""
    if options.data:
        register_tables(spark, options.data, *list_tables(spark, options.data))
    execute_sql = (
        Warehouse(spark, options.warehouse).execute
        if options.warehouse
        else partial(sql_query, spark)
    )
    _write_or_show(execute_sql(options.statement, dict(options.param)), options)


def _update_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set columns of the rows of a table that meet a SQL condition."""
    warehouse = Warehouse(spark, options.warehouse)
    updated_count = mutations.update_rows(
        warehouse, options.table, options.where, dict(options.set), dict(options.param)
    )
    print(json.dumps({"updated": updated_count}))


def _delete_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the rows of a table that meet a SQL condition."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        json.dumps(
            {
                "deleted": mutations.delete_rows(
                    warehouse, options.table, options.where, dict(options.param)
                )
            }
        )
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a table's pending migrations from a folder of numbered SQL files."""
    steps = migrations.load_migrations(options.folder)
    print(
        json.dumps(
            {
                "applied": migrations.migrate(
                    Warehouse(spark, options.warehouse), options.table, steps
                )
            }
        )
    )


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Back up all tables of a warehouse to a folder."""
    print(
        json.dumps(backups.back_up(Warehouse(spark, options.warehouse), options.folder))
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a warehouse's tables by those of a backup."""
    print(
        json.dumps(backups.restore(Warehouse(spark, options.warehouse), options.folder))
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the workflow that a settings file describes."""
    workflow = load_workflow(options.settings)
    if options.mock is not None:
        workflow = replace(workflow, source=MockSource(options.mock))
    print(
        json.dumps(
            asdict(
                workflows.run_pipeline(Warehouse(spark, options.warehouse), workflow)
            )
        )
    )


def _run_registered(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all registered workflows, or one by name."""
    report_df = registered.run_registered_workflows(
        Warehouse(spark, options.warehouse),
        read_table(spark, options.data, "workflows"),
        read_table(spark, options.data, "workflow_runs"),
        read_table(spark, options.data, "api_responses"),
        filter_landed_uploads(
            read_table(spark, options.data, "object_uploads"), "application/json"
        ),
        options.name,
    )
    _write_or_show(report_df.orderBy("workflow_id"), options)


def _project(spark: SparkSession, options: argparse.Namespace) -> models.Project:
    register_tables(spark, options.data, models.SOURCE)
    return models.summary_project(Warehouse(spark, options.warehouse))


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build all models, or a selected one."""
    print(json.dumps(_project(spark, options).build(options.select)))


def _test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data tests of all tables, or of a selected one."""
    report = _project(spark, options).test(options.select)
    _write_or_show(report.results, options)
    if not report.passed:
        raise TestsFailedError(f"see the table {models.TEST_RESULTS}")


def _rerun(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the stored summary for a date or a range of dates."""
    raw_df = read_table(spark, options.data, models.SOURCE)
    models.rerun_summary_dates(
        Warehouse(spark, options.warehouse), raw_df, options.first, options.last
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take newly landed rows into the incremental summary."""
    raw_df = read_table(spark, options.data, models.SOURCE)
    dates = models.update_incremental_summary(
        Warehouse(spark, options.warehouse), raw_df
    )
    print(json.dumps({"dates": dates}))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the landed records into the table of each id's current state."""
    raw_df = read_table(spark, options.data, models.SOURCE)
    print(
        json.dumps(
            {
                "changed": upkeep.merge_records(
                    Warehouse(spark, options.warehouse), raw_df
                )
            }
        )
    )


def _upload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put the uploaded files into an object store."""
    uploads_df = read_table(spark, options.data, "object_uploads")
    print(
        json.dumps(
            intake.upload_objects(
                Warehouse(spark, options.warehouse), uploads_df, options.store
            )
        )
    )


def _objects(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a bucket's objects, or those whose key starts with a prefix."""
    list_objects = (
        plain_buckets.list_plain_objects if options.plain else object_store.list_objects
    )
    _write_or_show(
        list_objects(spark, options.store, options.bucket, options.prefix), options
    )


def _download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download the buckets that another tool wrote as plain files."""
    objects_df = plain_buckets.download_plain_objects(
        spark, options.store, options.target, options.bucket, options.prefix
    )
    print(json.dumps({"downloaded": objects_df.count()}))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the tables behind a dashboard."""
    warehouse = Warehouse(spark, options.warehouse)
    match options.name:
        case "workflow":
            dashboards.refresh_workflow_dashboard(warehouse)
        case "success" | "sales" if not options.data:
            raise ValueError(f"The {options.name} dashboard needs --data")
        case "success":
            raw_df = read_table(spark, options.data, models.SOURCE)
            dashboards.refresh_success_dashboard(warehouse, raw_df)
        case "sales":
            orders_df = read_table(spark, options.data, "shop_orders")
            sales_filter = Selection(options.category, options.year)
            dashboards.refresh_sales_dashboard(warehouse, orders_df, sales_filter)
        case name:
            logs_df = _read_live_logs(spark, options)
            time_range = _build_time_range(options)
            step = timedelta(minutes=options.step_minutes)
            dashboards.refresh_log_dashboard(
                warehouse, logs_df, LOG_DASHBOARDS[name], step, time_range
            )


def _logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show log entries by label and time, newest first."""
    logs_df = _read_live_logs(spark, options)
    filtered_df = selection.select_logs(
        logs_df, options.matchers, _build_time_range(options)
    )
    _write_or_show(
        filtered_df.orderBy(*selection.ENTRY_ORDER, ascending=False), options
    )


def _tail(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the last log lines of some services, or of all."""
    logs_df = _read_live_logs(spark, options)
    lines_df = selection.tail_logs(logs_df, options.services or None, options.lines)
    _write_or_show(lines_df.orderBy("service", "position"), options)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move expired entries from the log store to its archive."""
    warehouse = Warehouse(spark, options.warehouse)
    retention = timedelta(days=options.days)
    archived_count = upkeep.archive_expired_logs(
        warehouse, options.now or datetime.now(UTC), retention
    )
    print(json.dumps({"moved": archived_count}))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, table = STREAMS[options.name]
    stream_df = stream_parquet(spark, options.inbox, SCHEMAS[table])
    job(
        stream_df, Warehouse(spark, options.warehouse), pace=_build_trigger(options)
    ).awaitTermination()


def _ship(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ship the plain log files that arrive in a folder to the log store."""
    lines_df = stream_log_files(spark, options.inbox, options.host, options.kind)
    log_streams.stream_logs(
        lines_df, Warehouse(spark, options.warehouse), _build_trigger(options)
    ).awaitTermination()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Collect services' last lines before an instant, and every line received since, in a table."""
    history_df = read_parquet(spark, options.inbox, SCHEMAS["log_entries"])
    stream_df = stream_parquet(spark, options.inbox, history_df.schema)
    warehouse = Warehouse(spark, options.warehouse)
    services = options.services or None
    query = log_streams.follow_logs(
        stream_df,
        history_df,
        warehouse,
        options.since,
        services,
        options.lines,
        _build_trigger(options),
    )
    query.awaitTermination()


def _build_trigger(options: argparse.Namespace) -> Pace:
    return Pace(None if options.once else options.interval)


def _read_live_logs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data:
        return read_table(spark, options.data, "log_entries")
    return Warehouse(spark, options.warehouse).read(upkeep.LIVE_LOGS)


def _build_time_range(options: argparse.Namespace) -> selection.TimeRange | None:
    return options.until and selection.TimeRange(
        options.until, timedelta(hours=options.hours)
    )


def _matcher(text: str) -> selection.Matcher:
    match = re.fullmatch(r"(\w+)(=~|!~|!=|=)(.*)", text, re.DOTALL)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a matcher such as level=error, not {text!r}"
        )
    return selection.Matcher(*match.groups())


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key.strip(), value


def _build_parser() -> argparse.ArgumentParser:
    (
        data_args,
        warehouse_args,
        log_args,
        output_args,
        time_range_args,
        stream_args,
        param_args,
        mutation_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    data_args.add_argument("--data", required=True, help="folder of the input tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    log_source_group = log_args.add_mutually_exclusive_group(required=True)
    log_source_group.add_argument(
        "--data", help="read the log entries among these input tables"
    )
    log_source_group.add_argument(
        "--warehouse", help="read the log store of this warehouse"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=100, help="rows to print otherwise"
    )
    time_range_args.add_argument(
        "--until", type=datetime.fromisoformat, help="end of a time range, in UTC"
    )
    time_range_args.add_argument(
        "--hours", type=float, default=1, help="length of that range"
    )
    stream_args.add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    stream_args.add_argument(
        "--interval", default=Pace().interval, help="how often to look for them"
    )
    stream_args.add_argument("--once", action="store_true", help="catch up and stop")
    param_args.add_argument(
        "--param",
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help="fills :NAME",
    )
    mutation_args.add_argument("table")
    mutation_args.add_argument("--where", required=True, help="SQL condition")

    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("query", _query, data_args, output_args)(
        "name", choices=named_queries(), metavar="NAME"
    )
    add_command(
        "run-registered", _run_registered, data_args, warehouse_args, output_args
    )("--name")
    add_command("build", _build, data_args, warehouse_args)("--select", metavar="MODEL")
    add_command("test", _test, data_args, warehouse_args, output_args)(
        "--select", metavar="TABLE"
    )
    add_command("update", _update, data_args, warehouse_args)
    add_command("merge", _merge, data_args, warehouse_args)
    add_command("delete-rows", _delete_rows, warehouse_args, mutation_args, param_args)
    add_command("backup", _backup, warehouse_args)("folder")
    add_command("restore", _restore, warehouse_args)("folder")
    add_command("upload", _upload, data_args, warehouse_args)(
        "store", help="folder of the object store"
    )
    add_command("logs", _logs, log_args, time_range_args, output_args)(
        "matchers", nargs="*", type=_matcher
    )

    add_argument = add_command("run", _run, warehouse_args)
    add_argument("settings", help="YAML or JSON file")
    add_argument(
        "--mock",
        type=int,
        nargs="?",
        const=20,
        metavar="COUNT",
        help="use invented records instead",
    )

    add_argument = add_command(
        "update-rows", _update_rows, warehouse_args, mutation_args, param_args
    )
    add_argument(
        "--set", action="append", required=True, type=_pair, metavar="COLUMN=SQL"
    )

    add_argument = add_command("migrate", _migrate, warehouse_args)
    add_argument("table")
    add_argument(
        "folder", help="files such as 001_add_date.sql, each a SELECT from `previous`"
    )

    add_argument = add_command("download", _download)
    add_argument("store", help="folder that holds one folder per bucket")
    add_argument("target")
    add_argument("--bucket")
    add_argument("--prefix")

    add_argument = add_command("sql", _sql, output_args, param_args)
    add_argument("statement")
    add_argument("--data", help="folder of input tables, which get their own names")
    add_argument(
        "--warehouse", help="folder of stored tables, named <folder name>.<table>"
    )

    add_argument = add_command("rerun", _rerun, data_args, warehouse_args)
    add_argument("first", type=date.fromisoformat)
    add_argument("last", type=date.fromisoformat, nargs="?")

    add_argument = add_command("objects", _objects, output_args)
    add_argument("store", help="folder of the object store")
    add_argument("bucket")
    add_argument("prefix", nargs="?")
    add_argument(
        "--plain",
        action="store_true",
        help="another tool wrote the store, as plain files",
    )

    add_argument = add_command("dashboard", _dashboard, warehouse_args, time_range_args)
    add_argument(
        "--data",
        help="folder of the input tables; without it, logs come from the warehouse",
    )
    add_argument("name", choices=["workflow", "success", "sales", *LOG_DASHBOARDS])
    add_argument("--step-minutes", type=float, default=60)
    add_argument("--category", default="%")
    add_argument("--year", default="%")

    add_argument = add_command("tail", _tail, log_args, output_args)
    add_argument("services", nargs="*")
    add_argument("--lines", type=int, default=selection.TAIL_LINES)

    add_argument = add_command("archive", _archive, warehouse_args)
    add_argument("--days", type=float, default=upkeep.RETENTION.days)
    add_argument("--now", type=datetime.fromisoformat)

    add_command("stream", _stream, warehouse_args, stream_args)("name", choices=STREAMS)

    add_argument = add_command("ship", _ship, warehouse_args, stream_args)
    add_argument("--host", required=True, help="the host that wrote the files")
    add_argument(
        "--kind", choices=parsing.JOB_LABELS, default=parsing.APPLICATION_SCRAPE
    )

    add_argument = add_command("follow", _follow, warehouse_args, stream_args)
    add_argument("services", nargs="*")
    add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the same at every restart",
    )
    add_argument("--lines", type=int, default=selection.TAIL_LINES)
    return parser
