"""Command-line interface, run with ``python -m gatetally <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatetally import endpoints, publishing
from gatetally.operators.documents import chart_series
from gatetally.operators.topic_health import get_latest_messages
from gatetally.plans import accounts, audits, counting, indexes, messages, traffic
from gatetally.session import build_session
from gatetally.sinks.console import preview
from gatetally.sinks.tables import KeyedTable, Table
from gatetally.sources.synthetic import generate_logins
from gatetally.sources.tables import MESSAGE_COLUMNS
from gatetally.streaming import monthly
from gatetally.streaming.runs import StreamRun

_TOPIC_HELP = "kafka://host:port/name, or a Parquet path"
_REGISTRY_HELP = "schema registry URL, Parquet table or 'builtin'; without it the topic is taken to hold JSON"
_INDEX_HELP = "https://host:port/index, or a Parquet path"


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``gatetally.plans``, keyed by name."""
    return {
        name: function
        for module in (counting, messages, audits, indexes, traffic, accounts)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in get_plans().items():
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
    else:
        options.action(SparkSession.getActiveSession() or build_session(), options)


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    generate_logins(spark, options.count, options.seed).write.parquet(options.output)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.schema_files and not options.registry:
        raise SystemExit(
            "--schema-files needs --registry, which gives the schemas their ids"
        )
    logins = spark.read.parquet(options.logins)
    topic = endpoints.open_topic(spark, options.topic)
    quarantine = Table(spark, options.quarantine)
    if options.registry:
        registry = endpoints.open_registry(spark, options.registry, topic.name)
        if options.schema_files:
            schema_table = (
                Table(spark, options.schema_table) if options.schema_table else None
            )
            registry = publishing.schemas_from_files(
                *options.schema_files, registry, schema_table
            )
        publishing.publish_avro(logins, registry, topic, quarantine, options.batch)
    else:
        publishing.publish_json(logins, topic, quarantine, options.batch)


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.registry and (
        options.strict or options.latest_only or options.replay
    ):
        raise SystemExit(
            "--strict, --latest-only and --replay read Avro, which needs --registry"
        )
    topic = endpoints.open_topic(spark, options.topic)
    stream = topic.stream(**dict(options.option))
    index = endpoints.open_store(
        spark, options.index, monthly.MONTHLY_TOTALS_SCHEMA, ["month"]
    )
    run = StreamRun(options.checkpoint, options.until_caught_up, options.every)
    quarantine_path = options.quarantine or run.folder("quarantine")
    if not options.registry:
        monthly.count_json(
            stream,
            index,
            Table(spark, quarantine_path, monthly.MONTHLY_TOTALS_SCHEMA),
            run,
        )
        return
    registry = endpoints.open_registry(spark, options.registry, topic.name)
    quarantine = Table(spark, quarantine_path, monthly.QUARANTINE_SCHEMA)
    if options.strict:
        monthly.count_avro_strictly(stream, registry, index, run)
    elif options.replay:
        monthly.count_with_replay(stream, registry, index, quarantine, run)
    else:
        monthly.count_avro(
            stream, registry, index, quarantine, run, options.latest_only
        )


def _series(spark: SparkSession, options: argparse.Namespace) -> None:
    index = endpoints.open_store(
        spark, options.index, monthly.MONTHLY_TOTALS_SCHEMA, ["month"]
    )
    chart_series(index.read(), options.months).show(options.months)


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    latest_messages = get_latest_messages(
        endpoints.open_topic(spark, options.topic).read(), options.per_partition
    )
    preview(latest_messages, options.rows)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Table(spark, options.table)
    columns = table.read().columns
    if "_version" in columns and not options.key:
        raise SystemExit("this table is keyed; name its key with --key")
    if columns == MESSAGE_COLUMNS:
        raise SystemExit(
            "a topic cannot be compacted, since its readers would get every message again"
        )
    if options.key:
        KeyedTable(spark, options.table, None, options.key).compact()
    else:
        table.compact(lambda df: df.orderBy(options.order) if options.order else df)
    for path in table.superseded():
        print(path)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = get_plans()[options.plan]
    parameters = inspect.signature(plan).parameters
    plan_kwargs = {}
    for name, raw_value in options.set:
        if name not in parameters:
            raise SystemExit(f"{options.plan} takes no setting {name!r}")
        plan_kwargs[name] = (
            raw_value
            if isinstance(parameters[name].default, str | None)
            else json.loads(raw_value)
        )
    result = plan(spark, options.data, **plan_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        preview(result, options.rows)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatetally", description="Login-event jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    kv_options = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, action: Callable | None, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    generate = add_command(
        "generate", _generate, "write synthetic logins to a new Parquet folder"
    )
    generate.add_argument("--count", type=int, required=True)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--output", required=True)

    publish = add_command("publish", _publish, "publish login records to a topic")
    publish.add_argument("--logins", required=True, help="Parquet path of the records")
    publish.add_argument("--topic", required=True, help=_TOPIC_HELP)
    publish.add_argument("--registry", help=_REGISTRY_HELP)
    publish.add_argument(
        "--schema-files",
        nargs=2,
        metavar=("KEY", "VALUE"),
        help=".avsc files to publish under",
    )
    publish.add_argument(
        "--schema-table",
        help="table that gets the registry's schemas and those new in the files",
    )
    publish.add_argument(
        "--quarantine", required=True, help="table for the records that cannot be sent"
    )
    publish.add_argument(
        "--batch", help="a name that makes it safe to repeat the command"
    )

    count = add_command(
        "count", _count, "keep an index at the monthly login totals of a topic"
    )
    count.add_argument("--topic", required=True, help=_TOPIC_HELP)
    count.add_argument("--registry", help=_REGISTRY_HELP)
    count.add_argument("--index", required=True, help=_INDEX_HELP)
    count.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress alone"
    )
    count.add_argument(
        "--quarantine",
        help="table for rejects; by default inside the checkpoint folder",
    )
    mode = count.add_mutually_exclusive_group()
    mode.add_argument(
        "--latest-only",
        action="store_true",
        help="read every value as the latest schema",
    )
    mode.add_argument(
        "--strict",
        action="store_true",
        help="fail on a value that the latest schema cannot read",
    )
    mode.add_argument(
        "--replay",
        action="store_true",
        help="count parked messages once their schema is known",
    )
    count.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop at the current end of the topic",
    )
    count.add_argument(
        "--every",
        default=StreamRun.every,
        help='time between batches, such as "1 minute"',
    )
    count.add_argument(
        "--option", help="source option, such as maxOffsetsPerTrigger", **kv_options
    )

    series = add_command("series", _series, "print the monthly series of an index")
    series.add_argument("--index", required=True, help=_INDEX_HELP)
    series.add_argument("--months", type=int, default=12)

    preview_parser = add_command(
        "preview", _preview, "print the newest messages of each partition of a topic"
    )
    preview_parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    preview_parser.add_argument("--per-partition", type=int, default=5)
    preview_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )

    compact = add_command(
        "compact",
        _compact,
        "fold a table's writes into one and list the folders no longer needed",
    )
    compact.add_argument("--table", required=True)
    compact.add_argument(
        "--key", nargs="*", default=[], help="the key columns of a keyed table"
    )
    compact.add_argument(
        "--order", help="the time or offset column by which a history table is searched"
    )

    run = add_command("run", _run, "run one of the listed plans over a data folder")
    run.add_argument("plan", choices=get_plans(), metavar="PLAN")
    run.add_argument("--data", required=True, help="folder that holds the tables")
    run.add_argument(
        "--set",
        help="argument of the plan, such as work_dir; numbers and lists as JSON",
        **kv_options,
    )
    run.add_argument(
        "--output", help="new Parquet folder for the result; by default it is printed"
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")

    add_command("list", None, "list the plans")
    return parser
