"""Aircraft telemetry on Spark: batch jobs, streaming services and reports."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wakeline.catalog import discover_queries
from wakeline.plans import adhoc, dashboard, flights, polls, quality, serving, topic
from wakeline.session import build_session
from wakeline.sinks.external import to_jdbc, to_kafka
from wakeline.sinks.tables import AppendLog
from wakeline.sources.documents import stream_documents, read_documents
from wakeline.sources.feeds import FLIGHT_EVENTS, POLL_RESPONSES, TOPIC_MESSAGES
from wakeline.sources.kafka import follow_topic
from wakeline.sources.replay import BATCH_SPAN
from wakeline.storage import Location, write_table
from wakeline.streaming.aircraft import AircraftSessions, AircraftStates, LostContacts
from wakeline.streaming.alerts import Alerts
from wakeline.streaming.dedup import EventDeduplicator
from wakeline.streaming.flights import FlightsUpsert, LiveDashboard, LivePanels
from wakeline.streaming.producer import Producer
from wakeline.streaming.proximity import ProximityAlerts
from wakeline.streaming.service import Service
from wakeline.streaming.telemetry import RawSink, Telemetry, TopicConsumer
from wakeline.streaming.windows import CountryWindows, SlidingAircraftCounts

SERVICES: dict[str, type[Service]] = {
    "producer": Producer,
    "telemetry": Telemetry,
    "raw-sink": RawSink,
    "alerts": Alerts,
    "country-windows": CountryWindows,
    "flights-upsert": FlightsUpsert,
    "live-dashboard": LiveDashboard,
    "live-panels": LivePanels,
    "dedup": EventDeduplicator,
    "aircraft-states": AircraftStates,
    "aircraft-sessions": AircraftSessions,
    "lost-contacts": LostContacts,
    "proximity": ProximityAlerts,
    "sliding-counts": SlidingAircraftCounts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.run(args) or 0


def _list(args: argparse.Namespace) -> None:
    """List the named queries and streaming services."""
    for heading, entries in (("Queries", discover_queries()), ("Services", SERVICES)):
        print(f"{heading}:")
        for name, entry in sorted(entries.items()):
            print(f"  {name:32}{_get_doc_summary(entry)}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the feeds in a data directory."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data_dir), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the views flights (merged) and flights_raw (as appended)."""
    flights_df = _read_flights(args.stored_dir)
    _write_or_show(adhoc.query_flights(flights_df, args.statement), args)


def _pack(args: argparse.Namespace) -> None:
    """Ingest landed JSON documents, named <epoch microseconds>.json, as poll responses."""
    write_table(read_documents(build_session(), args.documents_dir), args.polls_dir)


def _publish(args: argparse.Namespace) -> None:
    """Convert landed poll responses to topic messages and log each poll's outcome."""
    polls.publish_polls(
        build_session(), args.polls_dir, args.topic_dir, args.log_dir, args.cap
    )


def _decode(args: argparse.Namespace) -> None:
    """Split a topic into decoded events and rejected messages."""
    messages_df = TOPIC_MESSAGES.read(build_session(), args.topic_dir)
    topic.split_decoded(topic.decode(messages_df), args.target_dir, args.strict)


def _check_contract(args: argparse.Namespace) -> int:
    """Check that every message has exactly the event fields; exit with 1 if not."""
    report_df = topic.contract_report(
        TOPIC_MESSAGES.read(build_session(), args.topic_dir)
    ).cache()
    _write_or_show(report_df, args)
    passed = topic.contract_holds(report_df)
    print("PASS" if passed else "FAIL")
    return 0 if passed else 1


def _validate(args: argparse.Namespace) -> None:
    """Separate valid events from those with invalid values."""
    quality.split_by_validity(
        FLIGHT_EVENTS.read(build_session(), args.events_dir), args.target_dir
    )


def _replay_topic(args: argparse.Namespace) -> None:
    """Upsert a topic into a flights table and report the action taken for each key."""
    spark = build_session()
    if args.start_from:
        table = flights.FlightsTable(Location(spark, args.table_dir))
        table.start_from(_read_flights(args.start_from))
    paths = args.topic_dir, args.table_dir, args.audit_dir
    flights.replay_topic(spark, *paths, start=args.from_offset).groupBy(
        "action"
    ).count().show()


def _compact(args: argparse.Namespace) -> None:
    """Compact stored flights to one row per key, sorted by key."""
    flights.compact(_read_flights(args.stored_dir), args.target_dir)


def _downsample(args: argparse.Namespace) -> None:
    """Copy stored flights, downsampling older rows to one per aircraft per minute."""
    flights.downsample(_read_flights(args.stored_dir), args.target_dir)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild all dashboard panels from a single snapshot of the stored flights."""
    spark = build_session()
    refresh = serving.make_dashboard_refresher(
        Location(spark, args.stored_dir), Location(spark, args.dashboard_dir)
    )
    with _stop_on_signal() as stop_event:
        refresh()
        while args.every and not stop_event.wait(args.every):
            refresh()


def _end_to_end(args: argparse.Namespace) -> None:
    """Run the full pipeline: poll responses, topic, flights table and dashboard metrics."""
    metrics_df = dashboard.run_end_to_end(
        build_session(), args.polls_dir, args.home, args.cap
    )
    metrics_df.show(truncate=False)


def _stream(args: argparse.Namespace) -> int:
    """Run a streaming service, resuming from any checkpoint in its home directory."""
    service_cls = SERVICES[args.service]
    settings = dict(args.settings)
    if args.to_kafka:
        settings["forward"] = to_kafka(*args.to_kafka, dict(args.sink_option))
    if args.to_jdbc:
        settings["forward"] = to_jdbc(*args.to_jdbc, dict(args.sink_option))
    _validate_service_args(service_cls, settings, args)

    service = service_cls(Location(build_session(), args.home), **settings)
    if args.start_from:
        service.flights.start_from(_read_flights(args.start_from))
    if args.archive:
        service.catch_up(args.archive, args.span)
        return 0
    with _stop_on_signal() as stop_event:
        service.run(_build_live_source(service, args), args.interval, stop_event)
    # A signal is a normal shutdown for a long-running service, but leaves a bounded run incomplete.
    return 1 if stop_event.is_set() and not args.interval else 0


def _tail(args: argparse.Namespace) -> None:
    """Print the ALERT and COUNTRY-WINDOW lines from a service's latest batches."""
    home = Location(build_session(), args.home)
    for name in home.names("{alerts,counts}"):
        log = AppendLog(home / name, "label string, message string")
        lines_df = log.read(after=log.next_step() - args.batches - 1).dropna()
        for label, message in lines_df.take(args.rows):
            print(f"{label}> {message}")


def _validate_service_args(
    service_cls: type[Service], settings: dict, args: argparse.Namespace
) -> None:
    unsupported = sorted(
        settings.keys() - inspect.signature(service_cls).parameters.keys() - {"forward"}
    )
    if args.to_kafka and service_cls is not Producer:
        unsupported.append("--to-kafka")
    if args.to_jdbc and not issubclass(service_cls, TopicConsumer):
        unsupported.append("--to-jdbc")
    if args.start_from and service_cls not in (FlightsUpsert, LiveDashboard):
        unsupported.append("--start-from")
    if args.source_option and not args.kafka:
        unsupported.append("--source-option without --kafka")
    if args.sink_option and "forward" not in settings:
        unsupported.append("--sink-option without --to-kafka or --to-jdbc")
    if service_cls.feed is POLL_RESPONSES and (args.kafka or args.topic_dir):
        unsupported.append("a topic as its source")
    if service_cls.feed is not POLL_RESPONSES and args.documents:
        unsupported.append("--documents")
    if unsupported:
        raise SystemExit(f"{args.service} does not take {', '.join(unsupported)}")


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so signals do not interrupt JVM calls."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_live_source(service: Service, args: argparse.Namespace) -> DataFrame:
    spark, feed = service.home.spark, service.feed
    if args.follow:
        return feed.follow(spark, args.follow)
    if args.documents:
        return stream_documents(spark, args.documents)
    if args.kafka:
        options = dict(args.source_option)
        messages_df = follow_topic(spark, *args.kafka, args.messages_per_batch, options)
    else:
        messages_df = TOPIC_MESSAGES.follow(spark, args.topic_dir)
    return (
        messages_df
        if feed is TOPIC_MESSAGES
        else topic.accepted_events(topic.decode(messages_df))
    )


def _read_flights(path: str) -> DataFrame:
    return flights.read_flights(Location(build_session(), path))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parse_limit(text: str) -> int | None:
    if text != "off" and not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a number of states or 'off'")
    return None if text == "off" else int(text)


def _parse_setting(text: str) -> tuple[str, float | None]:
    name, _, value = text.partition("=")
    return name, None if value == "off" else json.loads(value)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", _list)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir", help="folder that holds <feed>.parquet")
    sql = add_command("sql", _sql, "stored_dir", "statement")
    check = add_command("check-contract", _check_contract, "topic_dir")
    for report_parser in (query, sql, check):
        report_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        report_parser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )

    add_command("pack", _pack, "documents_dir", "polls_dir")
    publish = add_command("publish", _publish, "polls_dir", "topic_dir", "log_dir")
    publish.add_argument(
        "--cap",
        type=_parse_limit,
        default=polls.DEFAULT_CAP,
        help="states per poll, or 'off'",
    )
    end_to_end = add_command("end-to-end", _end_to_end, "polls_dir", "home")
    end_to_end.add_argument(
        "--cap", type=_parse_limit, help="states per poll; by default all"
    )

    decode = add_command("decode", _decode, "topic_dir", "target_dir")
    decode.add_argument("--strict", action="store_true", help="fail at a bad message")
    add_command("validate", _validate, "events_dir", "target_dir")
    replay = add_command(
        "replay-topic", _replay_topic, "topic_dir", "table_dir", "audit_dir"
    )
    replay.add_argument("--from-offset", type=int, help="default: the earliest")
    replay.add_argument(
        "--start-from", metavar="STORED_DIR", help="rows that a new table gets"
    )
    add_command("compact", _compact, "stored_dir", "target_dir")
    add_command("downsample", _downsample, "stored_dir", "target_dir")
    refresh = add_command("refresh", _refresh, "stored_dir", "dashboard_dir")
    refresh.add_argument(
        "--every", type=float, metavar="SECONDS", help="repeat until stopped"
    )

    _add_stream_arguments(add_command("stream", _stream))
    tail = add_command("tail", _tail, "home")
    tail.add_argument(
        "--batches", type=int, default=3, help="how many batches to look back"
    )
    tail.add_argument(
        "--rows", type=int, default=50, help="lines to print under each label"
    )
    return parser


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "service", choices=SERVICES, metavar="service", help="see 'list'"
    )
    parser.add_argument("home", help="folder for the service's tables and checkpoints")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--follow", metavar="DIR", help="follow a folder of the service's own feed"
    )
    source_group.add_argument(
        "--archive", metavar="PATH", help="replay an archive of that feed in order"
    )
    source_group.add_argument(
        "--documents", metavar="DIR", help="follow JSON documents; see 'pack'"
    )
    source_group.add_argument(
        "--topic-dir", metavar="DIR", help="follow a topic folder"
    )
    source_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="follow a topic"
    )
    parser.add_argument(
        "--messages-per-batch", type=int, metavar="N", help="limit for --kafka"
    )
    parser.add_argument(
        "--span",
        type=int,
        default=BATCH_SPAN,
        help="seconds of --archive per batch (%(default)s)",
    )
    parser.add_argument(
        "--start-from", metavar="STORED_DIR", help="rows that a new table gets"
    )
    parser.add_argument(
        "--interval",
        help="such as '30 seconds'; without it, end after the input there is now",
    )
    parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the service, such as threshold=8 or cap=off",
    )
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--to-kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="for messages"
    )
    sink_group.add_argument(
        "--to-jdbc", nargs=2, metavar=("URL", "TABLE"), help="for flight rows"
    )
    for connector_role, example in (
        ("source", "kafka.group.id=alerts"),
        ("sink", "user=loader"),
    ):
        parser.add_argument(
            f"--{connector_role}-option",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help=f"passed on to the {connector_role}'s connector, such as {example}",
        )
