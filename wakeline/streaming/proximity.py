"""Streaming alerts for aircraft whose reported positions violate minimum separation."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import MICROS, floor_to
from wakeline.plans.encounters import requires_separation, find_separation_violations
from wakeline.plans.tracks import is_position_report
from wakeline.sinks.tables import AppendLog, SnapshotTable
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import Location
from wakeline.streaming.service import Branch, Service, cached

_FIX_COLUMNS = ("icao24", "time_position", "latitude", "longitude", "baro_altitude")
# Latitude goes first: sort-merge joins compare the leading key first, and it is nearly unique.
_FIX_KEY = [
    "latitude",
    "longitude",
    "baro_altitude",
    "icao24",
    "time_position",
    "period",
]

_ALERT_SCHEMA = (
    "seq_a long, seq_b long, icao24_a string, icao24_b string, distance_m double"
)
_REPORT_SCHEMA = (
    "arrival_seq long, arrived long, fix struct<icao24: string, time_position: long, "
    "latitude: double, longitude: double, baro_altitude: double, period: long>"
)


class ProximityAlerts(Service):
    """Appends to ``alerts`` for each pair of reports from different aircraft that are too close.

    Two reports are compared if they arrived within ``max_wait`` seconds of each other and their
    position times differ by at most ``max_offset``. Only the last ``max_wait`` seconds of reports
    are kept as state between micro-batches.

    Reports are deduplicated into distinct position fixes before the proximity search. A
    stream-stream join cannot do that and would compare all duplicates pairwise.
    """

    feed = FLIGHT_EVENTS.only("arrived_at", "on_ground", *_FIX_COLUMNS)

    def __init__(self, home: Location, max_wait: int = 30, max_offset: int = 5):
        super().__init__(home)
        self.max_wait_us = max_wait * MICROS
        self.max_offset = max_offset
        self.alerts = AppendLog(home / "alerts", _ALERT_SCHEMA)
        self.recent = SnapshotTable(home / "recent", _REPORT_SCHEMA)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        arrival_us = F.unix_micros("arrived_at")
        fix = F.struct(
            *_FIX_COLUMNS, floor_to(arrival_us, self.max_wait_us).alias("period")
        )
        reports_df = stream_df.filter(
            is_position_report() & requires_separation()
        ).select("arrival_seq", arrival_us.alias("arrived"), fix.alias("fix"))
        return [Branch("alerts", reports_df, self._match)]

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("is_fresh", F.lit(True))
        reports_df = self.recent.read().unionByName(
            flagged_df, allowMissingColumns=True
        )
        observation = Observation()
        max_arrival = F.max("arrived").alias("now")
        # Cache the result so that a retried write does not repeat the proximity search.
        with cached(self._close_fixes(reports_df)) as fix_pairs_df:
            alerts_df = self._pairs_of_reports(
                fix_pairs_df, reports_df.observe(observation, max_arrival)
            )
            self.alerts.append(alerts_df, batch_id)
        # After a failed attempt the observed maximum may lag, which only delays eviction one batch.
        if (now_us := _get_observed_metrics(observation).get("now")) is None:
            now_us = reports_df.agg(max_arrival).scalar()
        self.recent.replace(
            reports_df.filter(now_us - F.col("arrived") <= self.max_wait_us), batch_id
        )

    def _close_fixes(self, reports_df: DataFrame) -> DataFrame:
        """Return the distinct pairs of position fixes that violate minimum separation."""
        a, b = F.col("a"), F.col("b")
        fixes_df = reports_df.select("fix.*").distinct()
        return find_separation_violations(
            fixes_df, near=[(F.col("time_position"), self.max_offset)]
        ).filter(
            (a.icao24 < b.icao24)
            & (F.abs(a.time_position - b.time_position) <= self.max_offset)
            & (F.abs(a.period - b.period) <= self.max_wait_us)
        )

    def _pairs_of_reports(
        self, fix_pairs_df: DataFrame, reports_df: DataFrame
    ) -> DataFrame:
        """Expand fix pairs into report pairs, each emitted in the batch of its later report.

        Both joins use the same input and join key, so they share one scan and one shuffle.
        Each join runs in its own stage, which lets Spark split heavily duplicated fixes over tasks.
        """
        a, b = F.col("a"), F.col("b")
        flattened_df = reports_df.select("fix.*", "arrived", "arrival_seq", "is_fresh")
        report = F.struct("arrived", "arrival_seq", "icao24", "is_fresh")
        return (
            fix_pairs_df.select("a.*", "b", "distance_m")
            .join(flattened_df, _FIX_KEY)
            .select(report.alias("a"), "b.*", "distance_m")
            .join(flattened_df, _FIX_KEY)
            .select("a", report.alias("b"), "distance_m")
            .filter(self._is_due(a, b) | self._is_due(b, a))
            .withColumns({"a": F.least(a, b), "b": F.greatest(a, b)})
            .select(a.arrival_seq, b.arrival_seq, a.icao24, b.icao24, "distance_m")
            .toDF(*self.alerts.schema.names)
        )

    def _is_due(self, first: Column, second: Column) -> Column:
        """Check that ``second`` is in this batch and arrived within ``max_wait`` after ``first``."""
        delay_us = second.arrived - first.arrived
        # Offsets are not ordered across Kafka partitions, so they are only used as a tiebreaker.
        is_later = (delay_us > 0) | (
            (delay_us == 0) & (first.arrival_seq < second.arrival_seq)
        )
        return second.is_fresh & is_later & (delay_us <= self.max_wait_us)


def _get_observed_metrics(observation: Observation) -> dict:
    """Return a finished query's metrics, or ``{}`` if Spark short-circuited it as empty."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def proximity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the pairs of reports that violate minimum separation."""
    return ProximityAlerts.in_work_folder(spark).replay(data_dir).alerts.read()
