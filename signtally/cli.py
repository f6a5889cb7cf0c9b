"""Publish registration logs, count them, manage consumer offsets, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from signtally import schemas, settings
from signtally.functions.times import HOUR_SECONDS
from signtally.jobs.counting import CountingJob
from signtally.jobs.publishing import (
    publish_log_folder,
    publish_records,
    publish_uploads,
    republish_missing,
)
from signtally.jobs.upkeep import repair_offsets, rewind_group
from signtally.operators.offsets import compute_consumer_lag
from signtally.operators.windows import SlidingWindow
from signtally.plans.catalog import QUERIES
from signtally.session import build_session
from signtally.sources.brokers import (
    Broker,
    FolderBroker,
    MessageSource,
    ProducerSettings,
    ParquetMessageSource,
)
from signtally.sources.inputs import read_log, stream_files
from signtally.sources.jdbc import LEDGER_TABLE, SETTINGS_PREFIX, Database, SqlLedger
from signtally.sources.kafka import KafkaBroker
from signtally.sources.ledger import FolderLedger, Ledger
from signtally.streaming.intake import RateLimit
from signtally.streaming.outputs import land_registrations, registration_table
from signtally.streaming.reports import ClockReports
from signtally.streaming.runner import Schedule

Arguments = argparse.Namespace
AddCommand = Callable[[str, Callable[[Arguments], None]], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("signtally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ValueError as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_publisher_commands(add_command)
    _add_consumer_commands(add_command)
    _add_offset_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_publisher_commands(add_command: AddCommand) -> None:
    publish = add_command("publish", _publish)
    publish.add_argument("log_folder", help="folder of UTF-8 text files")
    publish.add_argument("--topic", default=settings.TOPIC)
    publish.add_argument(
        "--lost-only", action="store_true", help="send only what the topic lacks"
    )
    _add_producer_args(publish)

    uploads = add_command("publish-uploads", _publish_uploads)
    uploads.add_argument(
        "uploads", help="folder in which Parquet files of uploads arrive"
    )
    uploads.add_argument("folder", help="shared folder for the job's progress")
    uploads.add_argument("--topic", default=settings.TOPIC)
    _add_producer_args(uploads)
    _add_schedule_args(uploads)

    records = add_command("publish-records", _publish_records)
    records.add_argument("records", help="Parquet file or folder of queued records")
    records.add_argument(
        "--installments", type=int, default=1, help="send in this many steps"
    )
    _add_producer_args(records, acks="all")


def _add_consumer_commands(add_command: AddCommand) -> None:
    count = add_command("count", _count)
    count.add_argument(
        "folder", help="shared folder for the job's checkpoint and counts"
    )
    count.add_argument("--group", default=settings.GROUP)
    _add_source_args(count)
    _add_offset_store_args(count)
    count.add_argument("--window-seconds", type=int, default=settings.WINDOW_SECONDS)
    count.add_argument("--slide-seconds", type=int, default=settings.SLIDE_SECONDS)
    count.add_argument(
        "--by-arrival",
        action="store_true",
        help="place messages in windows by when the job takes them, not by their own time",
    )
    count.add_argument(
        "--max-rate",
        type=int,
        default=settings.MAX_RATE,
        help="messages per second and partition; 0 lifts the cap (default: %(default)s)",
    )
    count.add_argument(
        "--adaptive", action="store_true", help="shrink batches that take too long"
    )
    count.add_argument(
        "--rebuild", action="store_true", help="first recount consumed messages"
    )
    _add_schedule_args(count)

    watch = add_command("watch", _watch)
    watch.add_argument(
        "folder", help="shared folder for the job's checkpoint and reports"
    )
    _add_source_args(watch)
    _add_schedule_args(watch)

    land = add_command("land", _ingest)
    land.add_argument("folder", help="shared folder for the job's checkpoint and table")
    _add_source_args(land)
    _add_schedule_args(land)

    compact = add_command("compact", _compact)
    compact.add_argument(
        "folder", help="the folder of a 'land' job that is not running"
    )


def _add_offset_commands(add_command: AddCommand) -> None:
    for name, command in (("lag", _report_lag), ("repair", _repair)):
        subparser = add_command(name, command)
        _add_message_args(subparser)
        _add_offset_store_args(subparser)
        _add_output_args(subparser)

    rewind = add_command("rewind", _rewind)
    rewind.add_argument("--group", default=settings.GROUP)
    rewind.add_argument(
        "--hours", type=float, default=24, help="before the newest message"
    )
    _add_source_args(rewind)
    _add_offset_store_args(rewind)
    _add_output_args(rewind)


def _add_query_commands(add_command: AddCommand) -> None:
    run = add_command("run", _run_query)
    run.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name that 'list' prints"
    )
    run.add_argument("data_dir", help="folder of the Parquet input tables")
    _add_output_args(run)
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the query, such as folder=hdfs:///jobs/totals or cap=1000",
    )

    add_command("list", _list_queries)


def _add_broker_args(parser: argparse.ArgumentParser):
    parser.add_argument(
        "--partitions",
        type=int,
        default=settings.PARTITIONS,
        help="per topic of a broker folder",
    )
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--broker-folder", help="shared folder that holds the topics"
    )
    return broker_group


def _add_producer_args(
    parser: argparse.ArgumentParser, acks: str = ProducerSettings.acks
) -> None:
    _add_broker_args(parser)
    parser.add_argument("--acks", choices=["0", "1", "all"], default=acks)
    parser.add_argument("--batch-bytes", type=int, default=ProducerSettings.batch_bytes)
    parser.add_argument("--linger-ms", type=int, default=ProducerSettings.linger_ms)
    parser.add_argument(
        "--buffer-bytes", type=int, default=ProducerSettings.buffer_bytes
    )


def _add_message_args(parser: argparse.ArgumentParser) -> None:
    _add_broker_args(parser).add_argument(
        "--messages", help="Parquet file or folder of messages"
    )


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topics", nargs="+", default=[settings.TOPIC])
    _add_message_args(parser)


def _add_offset_store_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--ledger-folder", help="keep offsets here instead of in a SQL database"
    )
    parser.add_argument("--ledger-table", default=LEDGER_TABLE)


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--batch-seconds", type=int, default=settings.BATCH_SECONDS)
    parser.add_argument(
        "--once", action="store_true", help="end when the backlog is worked off"
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_broker(arguments: Arguments) -> Broker:
    if arguments.kafka:
        return KafkaBroker(_get_session(), arguments.kafka)
    return FolderBroker(_get_session(), arguments.broker_folder, arguments.partitions)


def _build_source(arguments: Arguments) -> MessageSource:
    if arguments.messages:
        return ParquetMessageSource(_get_session(), arguments.messages)
    return _build_broker(arguments)


def _build_producer_settings(arguments: Arguments) -> ProducerSettings:
    return ProducerSettings(
        arguments.acks,
        arguments.batch_bytes,
        arguments.linger_ms,
        arguments.buffer_bytes,
    )


def _build_offset_store(arguments: Arguments) -> Ledger:
    if arguments.ledger_folder:
        return FolderLedger(_get_session(), arguments.ledger_folder)
    database = Database.configured(_get_session())
    if database is None:
        raise ValueError(f"give --ledger-folder, or set {SETTINGS_PREFIX}url")
    return SqlLedger(database, arguments.ledger_table)


@contextmanager
def _managed_schedule(arguments: Arguments) -> Iterator[Schedule]:
    """Yield a schedule that stops gracefully after the current batch on SIGTERM or Ctrl-C."""
    schedule = Schedule(
        follow=not arguments.once, batch_seconds=arguments.batch_seconds
    )
    stop_signals = (signal.SIGTERM, signal.SIGINT)
    old_handlers = [
        signal.signal(sig, lambda *_: schedule.stop.set()) for sig in stop_signals
    ]
    try:
        yield schedule
    finally:
        for sig, handler in zip(stop_signals, old_handlers):
            signal.signal(sig, handler)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(settings.PREVIEW_ROWS, truncate=False)


def _publish(arguments: Arguments) -> None:
    """Publish every line in a log folder to a topic."""
    broker = _build_broker(arguments)
    folder = arguments.log_folder
    producer_settings = _build_producer_settings(arguments)
    if arguments.lost_only:
        republish_missing(
            read_log(broker.spark, folder), broker, arguments.topic, producer_settings
        )
    else:
        publish_log_folder(folder, broker, arguments.topic, producer_settings)


def _publish_uploads(arguments: Arguments) -> None:
    """Publish the lines of uploaded log files as they arrive, skipping duplicate uploads."""
    broker = _build_broker(arguments)
    producer_settings = _build_producer_settings(arguments)
    uploads = stream_files(broker.spark, arguments.uploads, schemas.UPLOADS_SCHEMA)
    with _managed_schedule(arguments) as schedule:
        publish_uploads(
            uploads,
            broker,
            arguments.folder,
            arguments.topic,
            producer_settings,
            schedule,
        )


def _publish_records(arguments: Arguments) -> None:
    """Publish queued records that are not yet in their topics."""
    records = (
        _get_session().read.schema(schemas.RECORDS_SCHEMA).parquet(arguments.records)
    )
    publish_records(
        records,
        _build_broker(arguments),
        arguments.installments,
        _build_producer_settings(arguments),
    )


def _count(arguments: Arguments) -> None:
    """Consume topics, maintain sliding-window and all-time counts per app, and commit offsets."""
    batch_limit = arguments.max_rate * arguments.batch_seconds
    if arguments.adaptive and not batch_limit:
        raise ValueError("--adaptive needs a --max-rate to stay under")
    sliding = SlidingWindow(
        arguments.window_seconds, arguments.slide_seconds, arguments.batch_seconds
    )
    job = CountingJob(
        _build_source(arguments),
        _build_offset_store(arguments),
        arguments.folder,
        group=arguments.group,
        topics=arguments.topics,
        intake=RateLimit(batch_limit, arguments.adaptive) if batch_limit else None,
        sliding=sliding,
        by_arrival=arguments.by_arrival,
    )
    if arguments.rebuild:
        job.rebuild()
    with _managed_schedule(arguments) as schedule:
        job.run(schedule)


def _watch(arguments: Arguments) -> None:
    """Print and store totals and counts for the last wall-clock minute, even while idle."""
    messages = _build_source(arguments).stream(arguments.topics)
    with _managed_schedule(arguments) as schedule:
        ClockReports(messages, arguments.folder).run(schedule)


def _ingest(arguments: Arguments) -> None:
    """Append labelled registrations from the topics to a table partitioned by day."""
    messages = _build_source(arguments).stream(arguments.topics)
    with _managed_schedule(arguments) as schedule:
        land_registrations(messages, arguments.folder, schedule)


def _compact(arguments: Arguments) -> None:
    """Compact the small files of an ingested table and list its obsolete folders."""
    table = registration_table(_get_session(), arguments.folder)
    table.compact()
    for path in table.retired():
        print(path)


def _report_lag(arguments: Arguments) -> None:
    """Report consumer lag per group and partition, largest first."""
    lag = compute_consumer_lag(
        _build_offset_store(arguments).read(), _build_source(arguments).read()
    )
    _output_result(lag.orderBy("n_pending", ascending=False), arguments)


def _repair(arguments: Arguments) -> None:
    """Reset out-of-range committed offsets to the earliest available offset."""
    report = repair_offsets(
        _build_offset_store(arguments), _build_source(arguments).read()
    )
    _output_result(report.filter("status != 'ok'"), arguments)


def _rewind(arguments: Arguments) -> None:
    """Rewind a consumer group's offsets to replay the last N hours."""
    messages = _build_source(arguments).read(arguments.topics)
    lookback = arguments.hours * HOUR_SECONDS
    offset_changes = rewind_group(
        _build_offset_store(arguments),
        messages,
        arguments.group,
        arguments.topics,
        round(lookback),
    )
    _output_result(offset_changes, arguments)


def _run_query(arguments: Arguments) -> None:
    """Run a named query on the input tables, and show or write its result."""
    query = QUERIES[arguments.query]
    parameters = dict(arguments.set)
    if unknown := sorted(set(parameters) - set(_get_query_parameters(query))):
        raise ValueError(f"{arguments.query} has no parameter {', '.join(unknown)}")
    _output_result(query(_get_session(), arguments.data_dir, **parameters), arguments)


def _list_queries(arguments: Arguments) -> None:
    """Print the named queries with their parameters."""
    for name, query in QUERIES.items():
        summary = inspect.getdoc(query).splitlines()[0]
        print(f"{name}({', '.join(_get_query_parameters(query))})\n    {summary}")
