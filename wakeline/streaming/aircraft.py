"""Streaming per-aircraft tracking: last known state, sessions and lost-contact notices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.events import event_time, has_address, is_airborne
from wakeline.functions.times import HOUR, MICROS, MINUTE, floor_to, hour_number
from wakeline.operators.latest import get_latest_records
from wakeline.sinks.tables import AppendLog, PartitionedTable, SnapshotTable
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import Location
from wakeline.streaming.service import Branch, Service, cached

_NOTICE_COLUMNS = (
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "on_ground",
)

_STATE_SCHEMA = (
    "icao24 string, events long, last_contact long, callsign string, latitude double, "
    "longitude double, baro_altitude double, on_ground boolean"
)
_SESSION_SCHEMA = "icao24 string, first_contact long, last_contact long, events long, max_altitude double"
_NOTICE_SCHEMA = (
    "arrival_seq long, icao24 string, callsign string, latitude double, longitude double, "
    "baro_altitude double, lost_at long"
)


class AircraftStates(Service):
    """Maintains one row per aircraft with the latest non-null value of each field; see ``table``.

    Each micro-batch appends only the changed aircraft to a changelog. Every ``fold_every`` batches,
    the changelog is compacted into a full snapshot to keep reads cheap.
    """

    feed = FLIGHT_EVENTS.only("last_contact", *_NOTICE_COLUMNS)

    def __init__(self, home: Location, fold_every: int = 60):
        super().__init__(home)
        self.fold_every = fold_every
        self.changes = AppendLog(home / "changes", _STATE_SCHEMA)
        self.snapshot = SnapshotTable(home / "snapshot", _STATE_SCHEMA)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        def latest_non_null(col_name: str, *required_cols: str) -> Column:
            is_populated = F.col(col_name).isNotNull()
            for required_col in required_cols:
                is_populated &= F.col(required_col).isNotNull()
            sort_key = F.struct(event_time(), "arrival_seq")
            return F.max_by(col_name, F.when(is_populated, sort_key)).alias(col_name)

        states_df = (
            stream_df.filter(has_address())
            .groupBy("icao24")
            .agg(
                F.count("*").alias("events"),
                F.max(event_time()).alias("last_contact"),
                latest_non_null("callsign"),
                latest_non_null("latitude", "longitude"),
                latest_non_null("longitude", "latitude"),
                latest_non_null("baro_altitude"),
                latest_non_null("on_ground"),
            )
        )
        return [Branch("states", states_df, self._record, "update")]

    def table(self) -> DataFrame:
        """Return the current state of each aircraft."""
        snapshot_step = self.snapshot.last_step()
        versions_df = self.snapshot.read().unionByName(
            self.changes.read(after=snapshot_step)
        )
        return get_latest_records(versions_df, ["icao24"], ["events"])

    def _record(self, states_df: DataFrame, batch_id: int) -> None:
        self.changes.append(states_df, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.snapshot.replace(self.table(), batch_id)
            self.changes.forget(before=batch_id)


class AircraftSessions(Service):
    """Groups each aircraft's events into ``sessions``, split by inactivity longer than ``gap``.

    Arbitrarily late events can extend a session or merge two, so a watermark cannot be used. The
    table is partitioned by session end hour, and a micro-batch rewrites only the partitions of its
    own events and of the sessions they affect.
    """

    feed = FLIGHT_EVENTS.only("icao24", "last_contact", "baro_altitude")

    def __init__(self, home: Location, gap: int = 30 * MINUTE):
        super().__init__(home)
        self.gap = gap
        self.sessions = PartitionedTable(
            home / "sessions", _SESSION_SCHEMA, hour_number(F.col("last_contact"))
        )

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        events_df = stream_df.dropna(subset=["icao24", "last_contact"]).select(
            "icao24",
            F.col("last_contact").alias("first_contact"),
            "last_contact",
            F.lit(1).alias("events"),
            F.col("baro_altitude").alias("max_altitude"),
        )
        return [Branch("sessions", events_df, self._extend)]

    def _extend(self, events_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate: events in the same gap-sized time bucket always share a session.
        with cached(
            _merge_sessions(events_df, floor_to(events_df.last_contact, self.gap))
        ) as new_df:
            hours = self.sessions.partitions_of(new_df)
            if not hours:
                return
            hours |= self.sessions.partitions_of(self._reached_by(new_df, hours))
            partial_sessions_df = self.sessions.read(hours).unionByName(new_df)
            self.sessions.rewrite(
                self._join_neighbours(partial_sessions_df), batch_id, hours
            )

    def _reached_by(self, new_df: DataFrame, hours: set[int]) -> DataFrame:
        """Return stored sessions within ``gap`` of the new sessions, which end in ``hours``."""
        min_hour = min(hours) - (2 * self.gap + HOUR - 1) // HOUR
        existing_df = self.sessions.read(
            [hour for hour in self.sessions.partitions() if hour >= min_hour]
        )
        is_within_gap = (
            (existing_df.icao24 == new_df.icao24)
            & (existing_df.first_contact - new_df.last_contact <= self.gap)
            & (new_df.first_contact - existing_df.last_contact <= self.gap)
        )
        return existing_df.join(new_df, is_within_gap, "semi")

    def _join_neighbours(self, partial_sessions_df: DataFrame) -> DataFrame:
        aircraft_window = Window.partitionBy("icao24").orderBy("first_contact")
        preceding_window = aircraft_window.rangeBetween(Window.unboundedPreceding, -1)
        previous_end = F.max("last_contact").over(preceding_window)
        numbered_df = partial_sessions_df.withColumn(
            "after_silence", F.col("first_contact") - previous_end > self.gap
        ).withColumn("session_no", F.count_if("after_silence").over(aircraft_window))
        return _merge_sessions(numbered_df, F.col("session_no"))


def _merge_sessions(partial_sessions_df: DataFrame, session_key: Column) -> DataFrame:
    merged_df = partial_sessions_df.groupBy("icao24", session_key.alias("session")).agg(
        F.min("first_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
        F.sum("events").alias("events"),
        F.max("max_altitude").alias("max_altitude"),
    )
    return merged_df.drop("session")


class LostContacts(Service):
    """Appends to ``notices`` when an airborne aircraft sends no events for ``silence`` seconds.

    Each period of contact is a session window over arrival time. Any event advances the watermark,
    and Spark emits a session once the watermark passes its end, without waiting for another event
    from that aircraft.
    """

    feed = FLIGHT_EVENTS.only("arrived_at", *_NOTICE_COLUMNS)

    def __init__(self, home: Location, silence: int = 5 * MINUTE):
        super().__init__(home)
        self.silence = silence
        self.notices = AppendLog(home / "notices", _NOTICE_SCHEMA)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        # Watermarks have millisecond precision but arrivals use microseconds, so scale time 1000x.
        # Shorten the gap by one microsecond because Spark merges sessions whose boundaries touch.
        scaled_time = F.timestamp_millis(F.unix_micros("arrived_at"))
        gap = f"{self.silence * MICROS * 1000 - 1} microseconds"
        sessions_df = (
            stream_df.withColumn("clock", scaled_time)
            .withWatermark("clock", "0 seconds")
            .groupBy("icao24", F.session_window("clock", gap))
            .agg(
                F.max_by(F.struct(*stream_df.columns), "arrival_seq").alias(
                    "last_event"
                )
            )
        )
        notices_df = (
            sessions_df.select("last_event.*")
            .filter(has_address() & is_airborne())
            .withColumn("lost_at", F.unix_seconds("arrived_at") + self.silence)
        )
        return [Branch("notices", notices_df, self.notices.append)]


def aircraft_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return each aircraft's last known state."""
    return AircraftStates.in_work_folder(spark).replay(data_dir).table()


def aircraft_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return tracking sessions, split by gaps longer than 30 minutes."""
    return AircraftSessions.in_work_folder(spark).replay(data_dir).sessions.read()


def lost_contact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return lost-contact notices for airborne aircraft."""
    return LostContacts.in_work_folder(spark).replay(data_dir).notices.read()
