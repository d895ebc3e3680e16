"""Command-line interface."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.catalog import FACTS_BY_NAME, QUERIES, register_views
from funnelhouse.models.staging import Staging
from funnelhouse.plans.deployment import deploy
from funnelhouse.plans.ingestion import events_ingest, ingest_report
from funnelhouse.plans.nightly import warehouse_run
from funnelhouse.plans.repair import repair_facts
from funnelhouse.plans.versions import record_versions
from funnelhouse.plans.warehouse import CONTROL_TABLE, DEFAULT_TARGET, Warehouse
from funnelhouse.session import build_session
from funnelhouse.sources.readers import stream_source
from funnelhouse.sources.schemas import FEED_SOURCES, SOURCE_SCHEMAS
from funnelhouse.streaming import alerts, landing, leads, prospects, sessions

# Maps each job name to its function and streaming sources.
_STREAM_JOBS = {
    "land-events": (landing.land_events, ["opportunity_events"]),
    "count-hourly": (landing.count_hourly, ["opportunity_events"]),
    "track-status": (prospects.track_status, ["opportunity_events"]),
    "track-cost-center": (prospects.track_cost_center, ["opportunity_events"]),
    "maintain-fact": (prospects.maintain_fact, ["opportunity_events"]),
    "watch-assignments": (alerts.watch_assignments, ["opportunity_events"]),
    "enrich-inbound": (leads.enrich_inbound, ["inbound_calls"]),
    "match-calls": (leads.match_calls, ["opportunity_events", "inbound_calls"]),
    "track-sessions": (sessions.track_sessions, ["dialer_contacts"]),
}
_JOBS_WITH_OTHER_SOURCES = (prospects.maintain_fact, leads.enrich_inbound)

# Query parameter parsers, keyed by the type of the parameter's default. Durations are in days.
_PARAMETER_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(days=float(text)),
}

_MAX_DISPLAY_ROWS = 60


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "type": _assignment,
    "metavar": "NAME=VALUE",
}


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    as_of = options.as_of or datetime.now(UTC).replace(tzinfo=None)
    return warehouse_run(
        spark,
        options.sources,
        options.warehouse,
        options.target,
        as_of,
        options.full_refresh,
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.target)
    facts = [FACTS_BY_NAME[name] for name in options.facts]
    repair_facts(warehouse, Staging.over(spark, options.sources), facts)
    return warehouse.control.read()


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.target)
    record_versions(warehouse, Staging.over(spark, options.sources), options.run)
    return warehouse.control.read()


def _deploy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    defaults = {
        name: f"{options.raw}.{name}"
        for name in (*SOURCE_SCHEMAS, *FEED_SOURCES.values())
    }
    tables = {
        name: table
        for name, table in defaults.items()
        if spark.catalog.tableExists(table)
    }
    tables |= dict(options.source)
    deploy(
        spark, tables, options.staging, options.main, options.warehouse, options.target
    )
    return spark.table(f"{options.main}.{CONTROL_TABLE}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    events_ingest(spark, options.sources, options.warehouse)
    return ingest_report(spark, options.warehouse).read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, source_names = _STREAM_JOBS[options.job]
    streams = [stream_source(spark, options.sources, name) for name in source_names]
    extra_args = [options.sources] if job in _JOBS_WITH_OTHER_SOURCES else []
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = job(*streams, f"{options.warehouse}/{job.__name__}", *extra_args)
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.name]
    defaults = {
        name: param.default
        for name, param in inspect.signature(query).parameters.items()
    }
    query_kwargs = {}
    for name, text in options.set:
        parse = _PARAMETER_PARSERS.get(type(defaults.get(name)))
        if parse is None:
            raise SystemExit(
                f"{options.name} has no parameter '{name}' that can be set here"
            )
        query_kwargs[name] = parse(text)
    return query(spark, options.sources, **query_kwargs)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tokens = set(re.findall(r"\w+", options.statement.lower()))
    register_views(spark, tokens, options.sources, options.warehouse)
    return spark.sql(options.statement)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelhouse")
    parser.add_argument("--conf", help="a Spark setting", **_ASSIGNMENT_ARG_OPTIONS)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    def add_write_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary)
        command.add_argument(
            "--sources", required=True, help="folder of the raw sources"
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        command.set_defaults(action=action, output=None)
        return command

    run = add_write_command(
        "run", _run, "check the sources and bring both facts up to date"
    )
    run.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time to judge freshness at"
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts from scratch"
    )
    repair = add_write_command(
        "repair", _repair, "make facts exact, however late their rows came"
    )
    repair.add_argument("facts", nargs="+", choices=FACTS_BY_NAME)
    versions = add_write_command(
        "versions", _versions, "add a run to the history of visits"
    )
    versions.add_argument("run", type=int, help="the run's number, such as 20250131")

    publish = commands.add_parser("deploy", help="load from and publish to the catalog")
    publish.add_argument("--raw", required=True, help="namespace of the sources")
    publish.add_argument(
        "--source", help="a source with another table name", **_ASSIGNMENT_ARG_OPTIONS
    )
    publish.add_argument("--staging", required=True, help="namespace for the views")
    publish.add_argument("--main", required=True, help="namespace for the tables")
    publish.add_argument(
        "--warehouse", required=True, help="folder of the tables' files"
    )
    publish.set_defaults(action=_deploy, output=None)
    for command in (run, repair, versions, publish):
        command.add_argument(
            "--target", default=DEFAULT_TARGET, help="name for the control table"
        )
    add_write_command("ingest", _ingest, "store the lifecycle feeds as typed events")
    stream = add_write_command(
        "stream", _stream, "run a streaming job on arriving source files"
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--sources", required=True, help="folder of the raw sources")
    query.add_argument(
        "--set",
        help="a parameter of the query, such as as_of",
        **_ASSIGNMENT_ARG_OPTIONS,
    )
    query.set_defaults(action=_query)
    sql = commands.add_parser("sql", help="run SQL on queries and stored tables")
    sql.add_argument("statement")
    sql.add_argument(
        "--sources", help="folder of the raw sources, to use queries as views"
    )
    sql.add_argument(
        "--warehouse", help="folder of the stored tables, to use them as views"
    )
    sql.set_defaults(action=_sql)
    for command in (query, sql):
        command.add_argument("--output", help="new Parquet folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    result = options.action(spark, options)
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
