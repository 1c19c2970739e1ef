"""Test the CLI commands, chained so that each reads the previous command's output."""

import os
import signal
from unittest.mock import patch

import pytest

from tests.builders import (
    MIDNIGHT,
    Inbox,
    archive,
    make_event,
    message,
    make_poll,
    state,
    values,
)
from wakeline.catalog import discover_queries
from wakeline.cli import SERVICES, main
from wakeline.sources.feeds import POLL_RESPONSES, TOPIC_MESSAGES
from wakeline.streaming.dedup import EventDeduplicator
from wakeline.streaming.service import Branch

POLLS = [
    make_poll(
        [
            state(make_event("abc123", time, altitude, origin_country="Aland")),
            state(make_event("b", time)),
        ]
    )
    for time, altitude in ((60, 0), (70, 70), (70, 70), (200, 2000))
]


@pytest.fixture
def wakeline(spark, monkeypatch):
    monkeypatch.setattr("wakeline.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def read(spark):
    return lambda path, *columns: values(spark.read.parquet(str(path)), *columns)


def test_list_prints_all_queries_and_services(wakeline, capsys):
    assert wakeline("list") == 0
    assert {*discover_queries(), *SERVICES} <= set(capsys.readouterr().out.split())


def test_query_prints_results(wakeline, awkward_dir, capsys):
    assert wakeline("query", "top_countries_10", awkward_dir) == 0
    assert "Aland" in capsys.readouterr().out


def test_batch_pipeline_produces_validated_events_and_table(
    wakeline, read, tmp_path, capsys
):
    topic_dir = tmp_path / "topic"
    decoded_dir = tmp_path / "decoded"
    wakeline(
        "publish", archive(tmp_path, POLL_RESPONSES, POLLS), topic_dir, tmp_path / "log"
    )
    assert wakeline("check-contract", topic_dir) == 0
    assert "PASS" in capsys.readouterr().out

    wakeline("decode", topic_dir, decoded_dir, "--strict")
    wakeline("validate", decoded_dir / "verdict=accepted", tmp_path / "checked")
    assert read(tmp_path / "checked/verdict=accepted", "arrival_seq") == [0, 2, 4, 6]

    wakeline(
        "replay-topic",
        topic_dir,
        tmp_path / "table",
        tmp_path / "audit",
        "--from-offset",
        6,
    )
    assert (
        read(tmp_path / "audit/report", "time_position", "action")
        == [(200, "inserted")] * 2
    )


def test_landing_files_are_ingested_in_batch_or_streaming_mode(
    wakeline, read, tmp_path
):
    landing_dir = tmp_path / "landed"
    body = POLLS[0]["body"].replace(", ", ",\n")
    landing_dir.mkdir()
    (landing_dir / f"{MIDNIGHT}000007.json").write_text(body)
    (landing_dir / "unfinished.json").write_text(body[:20])

    wakeline("pack", landing_dir, tmp_path / "polls")
    assert read(tmp_path / "polls", "poll_id", "body") == [(MIDNIGHT * 10**6 + 7, body)]
    wakeline("stream", "producer", tmp_path / "producer", "--documents", landing_dir)
    assert read(tmp_path / "producer/topic", "msg_key") == [b"abc123", b"b"]


def test_end_to_end_applies_cap(wakeline, read, tmp_path):
    wakeline(
        "end-to-end",
        archive(tmp_path, POLL_RESPONSES, POLLS),
        tmp_path / "run",
        "--cap",
        1,
    )
    assert read(tmp_path / "run/flights", "icao24") == ["abc123"] * 3


def test_streaming_pipeline_from_polls_to_dashboard(
    spark, wakeline, read, tmp_path, capsys
):
    Inbox(spark, POLL_RESPONSES, tmp_path / "polls").deliver(POLLS)
    topic_dir = tmp_path / "producer/topic"
    flights_dir = tmp_path / "job/flights"
    wakeline(
        "stream",
        "producer",
        topic_dir.parent,
        "--follow",
        tmp_path / "polls",
        "--set",
        "cap=off",
    )
    wakeline(
        "stream",
        "telemetry",
        flights_dir.parent,
        "--topic-dir",
        topic_dir,
        "--set",
        "threshold=8",
    )
    wakeline("tail", flights_dir.parent)
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "ALERT> CLIMBING icao24=abc123 callsign=? rate=14.8 m/s alt=2000 m",
        "COUNTRY-WINDOW> country=Aland count=3",
        "COUNTRY-WINDOW> country=Unknown count=3",
    ]

    wakeline("stream", "dedup", tmp_path / "dedup", "--topic-dir", topic_dir)
    assert read(tmp_path / "dedup/events", "last_contact") == [60, 60, 70, 70, 200, 200]

    wakeline("compact", flights_dir, tmp_path / "compacted")
    wakeline("downsample", tmp_path / "compacted", tmp_path / "thinned")
    assert read(tmp_path / "thinned", "stands_for") == [1] * 6
    wakeline("refresh", flights_dir, tmp_path / "dashboard")
    assert ("total_flights", 6) in read(tmp_path / "dashboard", "panel", "amount")
    wakeline(
        "sql",
        flights_dir,
        "SELECT count(*) AS n FROM flights_raw",
        "--output",
        tmp_path / "answer",
    )
    assert read(tmp_path / "answer", "n") == [8]


def test_commands_read_latest_row_after_upsert_with_tied_version(
    wakeline, read, inbox, tmp_path
):
    table_dir = tmp_path / "upsert/flights"
    dashboard_dir = tmp_path / "dashboard"
    for altitude in (100, 200):
        inbox.deliver([make_event("a", MIDNIGHT, altitude)])
        wakeline("stream", "flights-upsert", table_dir.parent, "--follow", inbox.folder)
        wakeline("refresh", table_dir, dashboard_dir)
    assert ("avg_cruise_altitude", 200) in read(dashboard_dir, "panel", "amount")
    wakeline(
        "sql",
        table_dir,
        "SELECT baro_altitude FROM flights",
        "--output",
        tmp_path / "answer",
    )
    wakeline("compact", table_dir, tmp_path / "compacted")
    for path in (table_dir, tmp_path / "answer", tmp_path / "compacted"):
        assert read(path, "baro_altitude") == [200]


def test_rejects_flight_rows_missing_insert_seq(wakeline, inbox):
    inbox.deliver([make_event("a", 1)])
    with pytest.raises(ValueError, match="lacks the columns insert_seq"):
        wakeline("sql", inbox.folder, "SELECT 1")


def test_connector_options_are_passed_to_kafka_source_and_jdbc_sink(
    spark, wakeline, read, tmp_path
):
    topic_df = Inbox(spark, TOPIC_MESSAGES, tmp_path / "topic").deliver(
        [message(make_event("a", 1))]
    )
    source_args = (
        "--kafka",
        "broker:1",
        "events",
        "--source-option",
        "kafka.group.id=a=b",
    )
    sink_args = (
        "--to-jdbc",
        "url",
        "flights",
        "--sink-option",
        "driver=org.example.Driver",
    )
    with patch("wakeline.cli.follow_topic", return_value=topic_df) as mock_follow_topic:
        with patch("wakeline.cli.to_jdbc") as mock_to_jdbc:
            wakeline(
                "stream", "live-dashboard", tmp_path / "home", *source_args, *sink_args
            )
    mock_follow_topic.assert_called_once_with(
        spark, "broker:1", "events", None, {"kafka.group.id": "a=b"}
    )
    mock_to_jdbc.assert_called_once_with(
        "url", "flights", {"driver": "org.example.Driver"}
    )
    mock_to_jdbc.return_value.assert_called_once()
    assert ("total_flights", 1) in read(tmp_path / "home/dashboard", "panel", "amount")


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_running_service(
    spark, wakeline, home, inbox, monkeypatch, number
):
    def fake_branches(self, stream):
        return [
            Branch(
                "signal",
                stream,
                lambda batch_df, batch_id: os.kill(os.getpid(), number),
            )
        ]

    monkeypatch.setattr(EventDeduplicator, "branches", fake_branches)
    original_handler = signal.getsignal(number)
    inbox.deliver([{}])
    stream_args = "--follow", inbox.folder, "--interval", "1 second"
    assert wakeline("stream", "dedup", home.path, *stream_args) == 0
    assert spark.streams.active == []
    assert signal.getsignal(number) is original_handler


def test_check_contract_fails_on_contract_violation(wakeline, awkward_dir, capsys):
    assert wakeline("check-contract", TOPIC_MESSAGES.path(awkward_dir)) == 1
    assert "FAIL" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("service", "options", "complaint"),
    [
        ("dedup", ["--follow", "in", "--set", "threshold=8"], "threshold"),
        ("alerts", ["--follow", "in", "--to-jdbc", "url", "table"], "--to-jdbc"),
        ("producer", ["--topic-dir", "in"], "a topic as its source"),
    ],
)
def test_rejects_unsupported_service_options(
    wakeline, home, service, options, complaint
):
    with pytest.raises(SystemExit, match=f"{service} does not take {complaint}"):
        wakeline("stream", service, home.path, *options)
    assert not home.exists()
