"""Streaming upserts into the flights table and incremental updates of its derived metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import has_address
from wakeline.functions.totals import subtotal_increments
from wakeline.operators.latest import get_latest_records
from wakeline.plans.adhoc import query_flights
from wakeline.plans.dashboard import as_panel
from wakeline.plans.flights import FlightsTable, to_flight_rows, position_hour
from wakeline.plans.serving import Dashboard
from wakeline.schema import FLIGHT_DEFAULTS, FLIGHT_KEY
from wakeline.sinks.external import Forward
from wakeline.sinks.tables import AppendLog, PartitionedTable, SnapshotTable
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS
from wakeline.storage import Location
from wakeline.streaming.service import Branch, Service, cached, cached_split
from wakeline.streaming.telemetry import TopicConsumer

# Steps between batches are reserved for the initial load and for replays while the service is down.
_STEPS_PER_BATCH = 1_000_000

_VERSION_COLUMNS = ["last_contact", "arrival_seq"]
_METRICS_SCHEMA = (
    "origin_country string, flights long, in_air long, avg_altitude double"
)
_MANTISSA_TYPE = "decimal(38, 17)"
_TOTALS_SCHEMA = (
    "origin_country string, exponent long, flights long, in_air long, altitudes long, "
    f"digits {_MANTISSA_TYPE}"
)
_TOP_COUNTRIES_SQL = """
    SELECT *, row_number() OVER (ORDER BY flights DESC, origin_country) AS place
    FROM (
        SELECT origin_country, count(*) AS flights FROM flights
        GROUP BY origin_country ORDER BY flights DESC, origin_country LIMIT 10
    )
"""


def _batch_id_to_step(batch_id: int) -> int:
    return (batch_id + 1) * _STEPS_PER_BATCH


class FlightsUpsert(Service):
    """Upserts each micro-batch into ``flights`` and quarantines events without an ICAO address."""

    feed = FLIGHT_EVENTS

    def __init__(self, home: Location):
        super().__init__(home)
        self.flights = FlightsTable(home / "flights")
        self.quarantine = AppendLog(home / "quarantine", FLIGHT_EVENTS.schema)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        return [Branch("flights", stream_df, self._upsert)]

    def _upsert(self, events_df: DataFrame, batch_id: int) -> None:
        with cached_split(events_df, ~has_address(), ["time_position"]) as (
            times_df,
            invalid_df,
        ):
            hours = self.flights.partitions_of(
                times_df.fillna(FLIGHT_DEFAULTS["time_position"])
            )
            self.write_together(
                lambda: self.quarantine.append(invalid_df, batch_id),
                lambda: self.flights.upsert(
                    events_df, _batch_id_to_step(batch_id), hours
                ),
            )


class LiveDashboard(TopicConsumer):
    """Upserts the topic's events into ``flights`` and refreshes ``dashboard`` after every batch."""

    def __init__(self, home: Location, forward: Forward | None = None):
        super().__init__(home, forward)
        self.flights = FlightsTable(home / "flights")
        self.dashboard = Dashboard(self.flights, home / "dashboard")

    def accept(self, events_df: DataFrame, batch_id: int) -> None:
        self.flights.upsert(events_df, _batch_id_to_step(batch_id))
        self.dashboard.refresh()

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement against the current table, exposed as ``flights``."""
        return query_flights(self.flights.read(), statement)


class LivePanels(Service):
    """Incrementally maintains the dashboard's per-country flight metrics in ``figures``.

    Each micro-batch looks up the rows it replaces and applies the deltas to ``totals``. Altitudes
    are stored as decimal mantissas summed per base-10 exponent, so retracting a row leaves no
    rounding error, even for extreme outliers. Only rows that become the latest version of their key
    are appended to ``versions``. Every ``fold_every`` batches, the hourly partitions being written
    are compacted to remove superseded versions.
    """

    feed = FLIGHT_EVENTS.only(
        *FLIGHT_KEY, "last_contact", "origin_country", "baro_altitude", "on_ground"
    )

    def __init__(self, home: Location, fold_every: int = 60):
        super().__init__(home)
        self.fold_every = fold_every
        self.versions = PartitionedTable(
            home / "versions", self.feed.schema, position_hour()
        )
        self.totals = SnapshotTable(home / "totals", _TOTALS_SCHEMA)
        self.figures = SnapshotTable(home / "figures", _METRICS_SCHEMA)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        return [Branch("figures", to_flight_rows(stream_df), self._update)]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._replacements(batch_df)) as changes_df:
            deltas_df = _compute_deltas(changes_df, "new", 1).unionByName(
                _compute_deltas(changes_df, "old", -1)
            )
            totals_df = (
                deltas_df.unionByName(self.totals.read())
                .groupBy("origin_country", "exponent")
                .agg(
                    *(F.sum(name).alias(name) for name in self.totals.schema.names[2:])
                )
            )
            self.totals.replace(totals_df.filter(F.col("flights") > 0), batch_id)
            self.write_together(
                lambda: self.figures.replace(
                    _compute_country_metrics(self.totals.read()), batch_id
                ),
                lambda: self._record(changes_df.select("new.*"), batch_id),
            )

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        def merge_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return get_latest_records(
                existing_df.unionByName(new_df), FLIGHT_KEY, _VERSION_COLUMNS
            )

        if (batch_id + 1) % self.fold_every:
            self.versions.append(self.versions.clustered(updates_df), batch_id)
        else:
            self.versions.merge(updates_df, batch_id, merge_latest)

    def _replacements(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``old`` row (null for inserts) and the ``new`` row of each changed key."""

        def latest_row(condition: Column) -> Column:
            return F.max_by(
                F.struct(*batch_df.columns),
                F.when(condition, F.struct(*_VERSION_COLUMNS)),
            )

        existing_df = self.versions.read(self.versions.partitions_of(batch_df))
        existing_df = existing_df.join(
            batch_df.select(*FLIGHT_KEY).distinct(), list(FLIGHT_KEY), "semi"
        )
        return (
            batch_df.withColumn("is_known", F.lit(False))
            .unionByName(existing_df.withColumn("is_known", F.lit(True)))
            .groupBy(*FLIGHT_KEY)
            .agg(
                latest_row(F.col("is_known")).alias("old"),
                latest_row(F.lit(True)).alias("new"),
            )
            .filter(~F.col("new").eqNullSafe(F.col("old")))
        )


def _compute_deltas(changes_df: DataFrame, struct_col: str, sign: int) -> DataFrame:
    deltas = {name: value * sign for name, value in subtotal_increments().items()}
    altitude = deltas.pop("altitude_sum")
    exponent = F.floor(F.log10(F.greatest(F.abs(altitude), F.lit(1e-300))))
    deltas |= {
        "exponent": exponent,
        "digits": (altitude / F.pow(10.0, exponent)).cast(_MANTISSA_TYPE),
    }
    flights_df = changes_df.filter(F.col(struct_col).isNotNull()).select(
        f"{struct_col}.*"
    )
    return flights_df.withColumns(deltas).select("origin_country", *deltas)


def _compute_country_metrics(totals_df: DataFrame) -> DataFrame:
    altitude_sum = F.sum(F.col("digits").cast("double") * F.pow(10.0, "exponent"))
    return totals_df.groupBy("origin_country").agg(
        F.sum("flights").alias("flights"),
        F.sum("in_air").alias("in_air"),
        F.try_divide(altitude_sum, F.sum("altitudes")).alias("avg_altitude"),
    )


def flights_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a flights table with the stored rows, upsert the replayed events and return it."""
    service = FlightsUpsert.in_work_folder(spark)
    service.flights.start_from(STORED_FLIGHTS.load(spark, data_dir))
    return service.replay(data_dir).flights.read().drop("insert_seq")


def topic_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into the stored flights and return the final panels and an ad hoc result."""
    service = LiveDashboard.in_work_folder(spark)
    service.flights.start_from(STORED_FLIGHTS.load(spark, data_dir))
    panels_df = service.replay(data_dir).dashboard.refresh()
    adhoc_df = service.sql(_TOP_COUNTRIES_SQL)
    return panels_df.unionByName(
        as_panel(adhoc_df, "adhoc_countries", "origin_country", "flights")
    )


def live_panels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events through ``LivePanels`` and return the final per-country metrics."""
    return LivePanels.in_work_folder(spark).replay(data_dir).figures.read()
