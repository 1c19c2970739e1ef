"""Incremental dashboard refresh, at a cost that does not grow with the table's history."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.totals import SUBTOTALS_SCHEMA, subtotal_increments
from wakeline.plans.dashboard import (
    FEED_SIZE,
    PANEL_SCHEMA,
    build_all_panels,
    feed_sort_order,
    has_callsign,
    refresh,
    compute_subtotals,
)
from wakeline.plans.flights import (
    FlightsTable,
    position_hour,
    read_flights,
    validate_flights_schema,
)
from wakeline.sinks.retry import with_retries
from wakeline.sinks.tables import AppendLog, SnapshotTable
from wakeline.storage import Location

# An hourly summary has three row types: one row per country, one per altitude band, and one for
# each of the hour's most recent contacts. Columns that belong to the other row types are null.
_SUMMARY_SCHEMA = (
    f"hour long, origin_country string, bucket_start long, bucket_end long, {SUBTOTALS_SCHEMA}, "
    "icao24 string, time_position long, last_contact long"
)


class Dashboard:
    """Dashboard ``panels`` for a flights table, stored in ``home`` with small hourly summaries.

    A refresh reads only the hourly partitions that have changed since the previous refresh.
    """

    def __init__(self, flights: FlightsTable, home: Location):
        self.flights = flights
        self.panels = SnapshotTable(home, PANEL_SCHEMA)
        self._summaries = SnapshotTable(
            _get_source_folder("summaries", flights.home, home), _SUMMARY_SCHEMA
        )
        self._shown_step: int | None = None

    def refresh(self) -> DataFrame:
        """Update all panels to the table's latest step, and return them."""
        step = with_retries(self._summarize_changes)
        if step is None or step != self._shown_step:
            summaries = self._summaries.read()
            panels = build_all_panels(
                summaries, summaries.filter(F.col("icao24").isNotNull())
            )
            self.panels.replace(panels, self.panels.next_step())
            self._shown_step = step
        return self.panels.read()

    def _summarize_changes(self) -> int | None:
        next_step = self._summaries.next_step()
        with self.flights.at_rest() as step:
            changed_hours = [
                hour
                for hour, last_step in self.flights.partitions().items()
                if last_step >= next_step
            ]
            changed_rows = self.flights.read(changed_hours)
        if changed_hours:
            unchanged_summaries = self._summaries.read().filter(
                ~F.col("hour").isin(changed_hours)
            )
            self._summaries.replace(
                unchanged_summaries.unionByName(_summarize(changed_rows)).hint(
                    "rebalance"
                ),
                step,
            )
        return step


def _summarize(flights: DataFrame) -> DataFrame:
    flights = flights.withColumn("hour", position_hour())
    by_country = ["hour", "origin_country"]
    by_band = ["hour", "bucket_start", "bucket_end"]
    subtotals = (
        compute_subtotals(flights, keep=["hour"])
        .groupingSets([by_country, by_band], *by_country, *by_band[1:])
        .agg(*(F.sum(name).alias(name) for name in subtotal_increments()))
    )
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(*feed_sort_order()))
    recent_flights = (
        flights.filter(has_callsign())
        .withColumn("place", rank)
        .filter(f"place <= {FEED_SIZE}")
    )
    contacts = recent_flights.select("hour", "icao24", "time_position", "last_contact")
    return subtotals.unionByName(contacts, allowMissingColumns=True)


def _get_source_folder(prefix: str, source: Location, home: Location) -> Location:
    """Return a hidden folder unique to ``source``, in case ``home`` is reused for another one."""
    return home / f"_{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, source.uri()).hex}"


def make_dashboard_refresher(
    source: Location, home: Location
) -> Callable[[], DataFrame]:
    """Return a function that refreshes the dashboard in ``home`` from any folder of flight rows.

    For a flights table, it reads only the changed hours. For a service's append log, it merges the
    new steps into its own flights table. Any other folder is read in full.
    """

    @cache
    def get_table_dashboard() -> Dashboard:
        return Dashboard(FlightsTable(source, read_only=True), home)

    @cache
    def get_log_dashboard() -> Dashboard:
        return Dashboard(
            FlightsTable(_get_source_folder("flights", source, home)), home
        )

    def refresh_dashboard() -> DataFrame:
        if source.numbers("part"):
            return get_table_dashboard().refresh()
        if not (steps := source.numbers("step")):
            return refresh(read_flights(source), home.path)
        merged_table = get_log_dashboard().flights
        if new_steps := steps[bisect_left(steps, merged_table.next_step()) :]:
            merged_table.absorb(
                AppendLog(source, merged_table.schema).read_steps(new_steps), steps[-1]
            )
        return get_log_dashboard().refresh()

    for latest_step_dir in (source.names("step=*") + source.names("part=*/step=*"))[
        -1:
    ]:
        validate_flights_schema(source / latest_step_dir)
    return refresh_dashboard
