"""Test the streaming services per micro-batch. Running a new instance restarts from the checkpoint."""

import shutil
from itertools import chain, count, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import (
    MIDNIGHT,
    Inbox,
    archive,
    events,
    make_event,
    message,
    make_poll,
    make_position_event,
    state,
    make_flights_df,
    values,
)
from wakeline.plans.flights import replay_topic
from wakeline.sources.feeds import FLIGHT_EVENTS, POLL_RESPONSES, TOPIC_MESSAGES
from wakeline.streaming.aircraft import AircraftSessions, LostContacts
from wakeline.streaming.dedup import EventDeduplicator
from wakeline.streaming.flights import FlightsUpsert, LivePanels
from wakeline.streaming.producer import Producer
from wakeline.streaming.proximity import ProximityAlerts
from wakeline.streaming.service import Branch, Service


def run_and_count_input_rows(service, stream) -> list[int]:
    """Run a service and return the number of source rows read per micro-batch, including re-reads."""
    with service.running(stream) as (query,):
        query.awaitTermination()
    return [progress.numInputRows for progress in query.recentProgress]


class Recorder(Service):
    feed = FLIGHT_EVENTS.only()

    def __init__(self, home):
        super().__init__(home)
        self.batches = {}

    def branches(self, stream):
        return [Branch("record", stream, self._record)]

    def _record(self, batch_df, batch_id):
        self.batches[batch_id] = values(batch_df, "arrival_seq")


def test_catch_up_replays_each_archive_once_and_removes_staged_files(
    home, tmp_path_factory
):
    service = Recorder(home)
    for seq in (1, 2):
        path = archive(
            tmp_path_factory.mktemp("day"), FLIGHT_EVENTS, [{"arrival_seq": seq}]
        )
        service.catch_up(path).catch_up(f"file://{path}")
    assert list(chain(*service.batches.values())) == [1, 2]
    assert home.names("replay-*/*/span=*") == []


def test_service_processes_live_stream_after_catch_up(home, inbox, tmp_path):
    service = Recorder(home).catch_up(
        archive(tmp_path, FLIGHT_EVENTS, [{"arrival_seq": -1}])
    )
    service.run(inbox.deliver([{}, {}]))
    assert list(chain(*service.batches.values())) == [-1, 0, 1]


def test_running_service_processes_newly_arrived_events(home, inbox):
    service = Recorder(home)
    with service.running(inbox.deliver([{}]), interval="100 milliseconds") as (query,):
        query.processAllAvailable()
        inbox.deliver([{}, {}])
        for _ in range(2):
            query.processAllAvailable()
    assert service.batches == {0: [0], 1: [1, 2]}
    assert not query.isActive


def test_query_failure_stops_service_and_restores_session_config(spark, home, inbox):
    class FailingRecorder(Recorder):
        def branches(self, stream):
            return [
                *super().branches(stream),
                Branch("broken", stream, lambda batch_df, _: 1 / 0),
            ]

    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        FailingRecorder(home).run(inbox.deliver([{}]), interval="100 milliseconds")
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_rejects_service_directory_with_missing_checkpoints(home, inbox):
    Recorder(home).run(inbox.deliver([{}]))
    shutil.rmtree((home / "checkpoints").path)
    with pytest.raises(ValueError, match="checkpoints"):
        Recorder(home).run(inbox.deliver([{}]))


def test_rejects_directory_owned_by_another_service(home, inbox):
    stream = inbox.deliver([{}])
    Recorder(home).run(stream)
    with pytest.raises(ValueError, match="Recorder"):
        EventDeduplicator(home).run(stream)


def test_producer_applies_cap_only_when_configured(spark, home, tmp_path, caplog):
    stream = Inbox(spark, POLL_RESPONSES, tmp_path / "polls").deliver(
        [make_poll([state({})] * 250)]
    )
    assert Producer(home / "all").run(stream).topic.read().count() == 250
    assert Producer(home / "capped", cap=200).run(stream).topic.read().count() == 200
    assert "The cap dropped 50 states" in caplog.text


def test_upsert_scans_batch_once_to_prepare_and_once_to_merge(home, inbox):
    batch = [make_event(f"{n}", MIDNIGHT + 100 * n) for n in range(99)]
    service = FlightsUpsert(home)
    assert run_and_count_input_rows(
        service, inbox.deliver([*batch, make_event(None, 5)], batch[:1])
    ) == [2 * 100, 2]
    assert service.flights.read().count() == 99
    assert values(service.quarantine.read(), "arrival_seq") == [99]


def test_edge_case_events_rewrite_only_affected_partitions_without_data_loss(
    spark, home, inbox
):
    service = FlightsUpsert(home)
    service.flights.start_from(
        make_flights_df(spark, *(make_event("old", t, 1) for t in (0, MIDNIGHT, 2**62)))
    )
    invalid_events = [
        make_event(None, MIDNIGHT, 7, callsign="WKL1 ", arrival_seq=-1)
    ] * 2
    invalid_events.append({"arrival_seq": None, "arrived_at": None})
    service.run(
        inbox.deliver(
            [make_event("", None, 2)] * 2,
            [],
            invalid_events,
            [make_event("far", 2**61, 3)],
        )
    )

    assert values(
        service.flights.read(), "icao24", "time_position", "baro_altitude"
    ) == [
        ("", 0, 2),
        ("far", 2**61, 3),
        ("old", 0, 1),
        ("old", MIDNIGHT, 1),
        ("old", 2**62, 1),
    ]
    assert service.flights.partitions()[MIDNIGHT // 3600] == 0
    columns = FLIGHT_EVENTS.schema.names
    assert values(service.quarantine.read(), *columns) == values(
        events(spark, *invalid_events), *columns
    )


def test_topic_can_be_replayed_into_table_of_stopped_service(
    spark, home, inbox, tmp_path
):
    table_dir = (
        FlightsUpsert(home)
        .run(inbox.deliver([make_event("before", 1)]))
        .flights.home.path
    )
    topic_dir = archive(tmp_path, TOPIC_MESSAGES, [message(make_event("replayed", 2))])
    replay_topic(spark, topic_dir, table_dir, f"{tmp_path}/audit")
    flights_df = (
        FlightsUpsert(home).run(inbox.deliver([make_event("after", 3)])).flights.read()
    )
    assert values(flights_df, "time_position") == [1, 2, 3]


def test_live_panels_write_no_more_rows_than_batch_size(home, inbox):
    def list_data_files() -> set[Path]:
        return set(Path(home.path).glob("versions/part=*/*/*.parquet"))

    LivePanels(home).run(
        inbox.deliver([make_event(f"{n}", MIDNIGHT + n, 10) for n in range(2000)])
    )
    files_before = list_data_files()
    updates = [make_event(f"{n}", MIDNIGHT + n, 30) for n in range(100)]
    metrics_df = LivePanels(home).run(inbox.deliver(updates)).figures.read()
    assert files_before < list_data_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in list_data_files() - files_before
        )
        == 100
    )
    assert values(metrics_df, "flights", "avg_altitude") == [(2000, 11)]


def test_deduplication_state_expires_after_retention_period(home, inbox):
    arrivals = [("a", 0), ("a", 50), ("b", 500), ("c", 510), ("a", 520)]
    stream = inbox.deliver(
        *([make_event(icao24, 1, at=MIDNIGHT + offset)] for icao24, offset in arrivals)
    )
    deduplicated_df = (
        EventDeduplicator(home, memory_seconds=60).run(stream).events.read()
    )
    assert values(deduplicated_df, "icao24") == ["a", "a", "b", "c"]


def test_late_event_merges_two_sessions(home, inbox):
    def run_batch(*offsets):
        batch = [make_event("a", MIDNIGHT + offset, offset) for offset in offsets]
        sessions_df = AircraftSessions(home).run(inbox.deliver(batch)).sessions.read()
        return values(sessions_df, "max_altitude", "events")

    assert run_batch(-1, 3599, 5400) == [(-1, 1), (3599, 1), (5400, 1)]
    assert run_batch(1799) == [(3599, 3), (5400, 1)]
    assert run_batch(7200, 7200) == [(3599, 3), (7200, 3)]


def test_late_event_rewrites_single_hourly_session_partition(home, inbox):
    hourly_events = [make_event("a", MIDNIGHT + 3600 * hour) for hour in range(48)]
    sessions = (
        AircraftSessions(home)
        .run(inbox.deliver(hourly_events, [make_event("a", 0)]))
        .sessions
    )
    assert [hour for hour, step in sessions.partitions().items() if step == 1] == [0]
    assert sessions.read().count() == 49


def test_any_event_advances_clock_for_lost_contact_timeout(home, inbox):
    def run_batch(*batch):
        return values(
            LostContacts(home).run(inbox.deliver(list(batch))).notices.read(), "icao24"
        )

    initial_events = [make_event("a", 0), make_event("parked", 0, on_ground=True)]
    assert (
        run_batch(*initial_events, make_event(None, 0, at=MIDNIGHT + 300 - 1e-6)) == []
    )
    assert run_batch(make_event(None, 0, at=MIDNIGHT + 300)) == ["a"]
    assert run_batch(make_event("a", 0, at=MIDNIGHT + 300)) == ["a"]


def make_nearby_event(icao24, arrival_offset=0, **overrides):
    return (
        make_position_event(
            icao24, 0, 0.0, 0.0, altitude=100, at=MIDNIGHT + arrival_offset
        )
        | overrides
    )


def test_proximity_scans_batch_once_each_for_search_pair_expansion_and_state_update(
    home, inbox
):
    distant_events = [
        make_position_event(f"{n}", 0, 1 + n / 4, 0.0, altitude=100) for n in range(98)
    ]
    service = ProximityAlerts(home)
    stream = inbox.deliver(
        [*distant_events, make_nearby_event("b", 40), make_nearby_event("a", 41)],
        [make_nearby_event("c", 71)] * 10,
    )
    assert run_and_count_input_rows(service, stream) == [3 * 100, 3 * 10]
    expected_pairs = [
        (98, 99),
        *((99, duplicate_seq) for duplicate_seq in range(100, 110)),
    ]
    assert values(service.alerts.read(), "seq_a", "seq_b") == expected_pairs
    assert values(service.recent.read(), "arrival_seq") == list(range(99, 110))


def test_expired_reports_are_evicted_even_in_batches_without_alerts(home, inbox):
    def run_batch(*batch):
        service = ProximityAlerts(home).run(inbox.deliver(list(batch)))
        return values(service.recent.read(), "fix.icao24")

    assert run_batch() == []
    assert run_batch(
        make_nearby_event("a"), make_nearby_event("b", 100, latitude=50.0)
    ) == ["b"]
    assert run_batch(make_nearby_event(None, 200)) == ["b"]
    assert run_batch(make_nearby_event("c", 300), make_nearby_event("d", 331)) == ["d"]
    assert ProximityAlerts(home).alerts.read().isEmpty()


def test_edge_case_reports_are_paired_when_arrival_order_is_known(home, inbox):
    duplicates = [make_nearby_event("b", arrival_seq=1)] * 2
    edge_cases = [
        make_nearby_event("a", arrival_seq=1),
        make_nearby_event("", arrival_seq=2, latitude=-0.0),
        make_nearby_event("tied", arrival_seq=None),
        make_nearby_event(None),
        make_nearby_event("untimed", arrived_at=None),
        make_nearby_event("unplaced", longitude=None),
    ]
    stream = inbox.deliver(
        duplicates + edge_cases, [make_nearby_event("b", 1, arrival_seq=None)]
    )
    alerts_df = ProximityAlerts(home).run(stream).alerts.read()
    assert values(alerts_df, "icao24_a", "icao24_b", "seq_a", "seq_b") == [
        ("", "b", 2, None),
        ("a", "", 1, 2),
        ("a", "b", 1, None),
        ("b", "", 1, 2),
        ("b", "", 1, 2),
        ("tied", "b", None, None),
    ]


def test_retried_alert_write_does_not_evict_reports_early(home, inbox, monkeypatch):
    original_write = DataFrameWriter.parquet
    attempts = count()

    def fail_first_write(writer, path):
        if next(attempts) == 0:
            Path(path).mkdir()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_first_write)
    stream = inbox.deliver(
        [make_nearby_event("a"), make_nearby_event("b", 20)],
        [make_nearby_event("c", 50)],
    )
    service = ProximityAlerts(home).run(stream)
    assert values(service.alerts.read(), "icao24_a", "icao24_b") == [
        ("a", "b"),
        ("b", "c"),
    ]
    assert values(service.recent.read(), "fix.icao24") == ["b", "c"]
