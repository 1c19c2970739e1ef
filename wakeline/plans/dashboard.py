"""Queries for the dashboard panels.

Panels take flight rows or the output of ``compute_subtotals``. The named queries pass the merged
table; passing the raw stored rows instead gives the metrics before versions are deduplicated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import is_aloft
from wakeline.functions.times import DAY, floor_to
from wakeline.functions.totals import (
    subtotal_increments,
    mean_altitude_from_subtotals,
    subtotal_aggregates,
)
from wakeline.operators.ranking import rank_top_n
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.flights import compact, merge_events, merge_stored_flights
from wakeline.plans.polls import DEFAULT_CAP, publish_polls
from wakeline.plans.topic import decode_addressed, split_decoded
from wakeline.schema import FLIGHT_KEY
from wakeline.sinks.tables import SnapshotTable
from wakeline.sources.feeds import POLL_RESPONSES, STORED_FLIGHTS
from wakeline.storage import Location, materialize, new_work_folder_path, write_table

SAMPLE_SIZE = 5000
FEED_SIZE = 50
FEED_COLUMNS = (
    "icao24",
    "callsign",
    "origin_country",
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "on_ground",
    "last_contact",
)

# All panels share one schema, so that a refresh writes a single table.
PANEL_SCHEMA = "panel string, place int, label string, amount double"


def _has_country_name() -> Column:
    return F.col("origin_country") != ""


def has_callsign() -> Column:
    """Check for a non-null callsign, which the live feed requires. Blank callsigns pass."""
    return F.col("callsign").isNotNull()


def feed_sort_order() -> list[Column]:
    """Return the live feed's sort order, most recent contact first."""
    return [F.desc("last_contact"), F.asc("icao24"), F.desc("time_position")]


def compute_subtotals(
    flights: DataFrame, bucket_width: int = 250, keep: Iterable[str] = ()
) -> DataFrame:
    """Return each row's metric increments with its country and, if aloft, its altitude bucket.

    ``bucket_width`` is in metres. The increments are additive, so pre-aggregating them by country
    and bucket does not change any panel.
    """
    start = F.when(is_aloft(), floor_to(F.floor("baro_altitude"), bucket_width))
    end = F.try_add(start, F.lit(bucket_width))
    columns = {"bucket_start": start, "bucket_end": end, **subtotal_increments()}
    return flights.withColumns(columns).select(*keep, "origin_country", *columns)


def _headline_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("flights"), F.lit(0)).alias("total_flights"),
        F.coalesce(F.sum("in_air"), F.lit(0)).alias("in_air"),
        F.count_distinct("origin_country").alias("countries"),
        F.bround(mean_altitude_from_subtotals()).alias("avg_altitude"),
    ]


def compute_headline_metrics(subtotals: DataFrame) -> DataFrame:
    """Return the single-value metrics as one row. Spark prunes any that are not selected."""
    return subtotals.agg(*_headline_aggregates())


def get_top_countries(
    subtotals: DataFrame, n: int = 15, unnamed: bool = False
) -> DataFrame:
    """Return the top ``n`` countries by row count; ``unnamed`` includes the empty country name."""
    counts = subtotals.groupBy("origin_country").agg(F.sum("flights").alias("flights"))
    candidates = counts if unnamed else counts.filter(_has_country_name())
    return rank_top_n(candidates, n, F.desc("flights"), "origin_country")


def _sampling_hash() -> Column:
    """Hash the flight key to a uniform value between 0 and 1 for deterministic sampling."""
    return F.xxhash64(*FLIGHT_KEY) / 2.0**64 + 0.5


def sample_altitudes(flights: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return a uniform, deterministic sample of the rows that are aloft, ranked by altitude."""
    aloft = flights.filter(is_aloft()).select(*FLIGHT_KEY, "baro_altitude")
    sampled = aloft.withColumn("ticket", _sampling_hash()).orderBy("ticket").limit(size)
    return rank_top_n(sampled, size, "baro_altitude", *FLIGHT_KEY).select(
        "place", *aloft.columns
    )


def merge_sample_candidates(
    raw_flights: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Merge only the keys that ``sample_altitudes`` needs: those with the lowest sampling hashes.

    All versions of a key have the same hash, so the sample matches that of the fully merged table.
    """
    fraction = 3 * size / max(raw_flights.count(), 1)
    while fraction < 1:
        candidates = merge_stored_flights(
            raw_flights.filter(_sampling_hash() < fraction)
        )
        if candidates.filter(is_aloft()).count() >= size:
            return candidates
        fraction *= 10
    return merge_stored_flights(raw_flights)


def build_altitude_histogram(subtotals: DataFrame) -> DataFrame:
    """Count the rows aloft in each non-empty altitude bucket."""
    aloft = subtotals.filter(F.col("bucket_start").isNotNull())
    return aloft.groupBy("bucket_start", "bucket_end").agg(
        F.sum("flights").alias("flights")
    )


def get_latest_contacts(flights: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the most recent rows with a non-null callsign, including blank ones."""
    return rank_top_n(flights.filter(has_callsign()), size, *feed_sort_order()).select(
        "place", *FEED_COLUMNS
    )


def merge_recent_contacts(raw_flights: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Merge only the recent rows that ``get_latest_contacts`` needs.

    A key's current version is the one with the latest contact time, so filtering by a cutoff before
    the merge gives the same rows as filtering after it. This avoids shuffling the whole table, but
    falls back to a full merge if too few of those rows have a callsign.
    """
    contact_times = raw_flights.filter(has_callsign()).select("last_contact").distinct()
    latest_times = contact_times.orderBy(F.desc("last_contact")).limit(2 * size)
    (cutoff,) = latest_times.agg(F.min("last_contact")).first()
    recent = merge_stored_flights(raw_flights.filter(F.col("last_contact") >= cutoff))
    return (
        recent
        if recent.filter(has_callsign()).count() >= size
        else merge_stored_flights(raw_flights)
    )


def look_up_tracks(flights: DataFrame, addresses: Iterable[str]) -> DataFrame:
    """Return the numbered track points for a small set of aircraft.

    The address filter is pushed down to Parquet and checked against its statistics, so most of a
    table sorted by key is skipped.
    """
    detail_cols = ["callsign", "longitude", "latitude", "baro_altitude", "on_ground"]
    points = flights.filter(F.col("icao24").isin(sorted(addresses))).select(
        *FLIGHT_KEY, *detail_cols
    )
    window = SlicedWindow.periodic(
        ["icao24"], ["time_position"], floor_to(F.col("time_position"), DAY)
    )
    numbered = window.annotate(points, earlier=window.sum_before(F.lit(1)))
    return numbered.select(
        *FLIGHT_KEY, (F.col("earlier") + 1).alias("point_no"), *detail_cols
    )


def as_panel(df: DataFrame, name: str, label_col: str, amount_col: str) -> DataFrame:
    """Project a DataFrame with a ``place`` column onto ``PANEL_SCHEMA``."""
    return df.select(
        F.lit(name).alias("panel"),
        F.col("place").cast("int"),
        F.col(label_col).cast("string").alias("label"),
        F.col(amount_col).cast("double").alias("amount"),
    )


def _materialize_subtotals(flights: DataFrame) -> DataFrame:
    """Pre-aggregate the table in one scan and materialize the result for all aggregate panels."""
    grouped = compute_subtotals(flights).groupBy(
        "origin_country", "bucket_start", "bucket_end"
    )
    return materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in subtotal_increments()))
    )


def _build_summary_panels(subtotals: DataFrame) -> DataFrame:
    panel_names = {
        "in_air": "in_air_now",
        "countries": "countries_represented",
        "avg_altitude": "avg_cruise_altitude",
    }
    metrics = compute_headline_metrics(subtotals).withColumnsRenamed(panel_names)
    metric_rows = metrics.unpivot([], metrics.columns, "panel", "amount")
    countries = as_panel(
        get_top_countries(subtotals), "top_countries", "origin_country", "flights"
    )
    return metric_rows.withColumns({"place": F.lit(1), "label": F.lit("")}).unionByName(
        countries
    )


def _build_histogram_panel(subtotals: DataFrame) -> DataFrame:
    window = SlicedWindow.periodic(
        [], ["bucket_start"], floor_to(F.col("bucket_start"), 1_000_000)
    )
    buckets = window.annotate(
        build_altitude_histogram(subtotals), lower=window.sum_before(F.lit(1))
    )
    ranked = buckets.withColumn("place", F.col("lower") + 1)
    return as_panel(ranked, "altitude_histogram", "bucket_start", "flights")


def build_all_panels(subtotals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build all seven panels from aggregated ``subtotals`` and the live feed's ``contacts``.

    A subtotal row may have a country, an altitude bucket or both. ``contacts`` may be any superset
    of the live feed's rows.
    """
    countries = subtotals.filter(F.col("origin_country").isNotNull())
    feed = as_panel(
        rank_top_n(contacts, FEED_SIZE, *feed_sort_order()),
        "live_feed",
        "icao24",
        "last_contact",
    )
    return (
        _build_summary_panels(countries)
        .unionByName(_build_histogram_panel(subtotals))
        .unionByName(feed)
    )


def _publish(panels: DataFrame, dashboard_dir: str) -> DataFrame:
    dashboard = SnapshotTable(
        Location(panels.sparkSession, dashboard_dir), PANEL_SCHEMA
    )
    dashboard.replace(panels, dashboard.next_step())
    return dashboard.read()


def refresh(raw_flights: DataFrame, dashboard_dir: str) -> DataFrame:
    """Atomically replace all panels in ``dashboard_dir``.

    The panels reflect one consistent snapshot of the table: a file-based DataFrame keeps its
    initial file listing, so concurrent appends are not visible.
    """
    subtotals = _materialize_subtotals(merge_stored_flights(raw_flights))
    return _publish(
        build_all_panels(
            subtotals, merge_recent_contacts(raw_flights).filter(has_callsign())
        ),
        dashboard_dir,
    )


def run_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str, cap: int | None = None
) -> DataFrame:
    """Process poll responses through the topic, events and flights table into the summary panels.

    Each stage writes a new directory under ``output_dir``, which the next stage reads.
    """
    topic = publish_polls(
        spark, input_dir, f"{output_dir}/topic", f"{output_dir}/polls", cap
    )
    events = split_decoded(decode_addressed(topic), f"{output_dir}/events").accepted
    flights = write_table(merge_events(events), f"{output_dir}/flights")
    return _publish(
        _build_summary_panels(compute_subtotals(flights)), f"{output_dir}/dashboard"
    )


def build_summary_row(flights: DataFrame, basis: str) -> DataFrame:
    """Return the headline metrics and top country as one row, scanning ``flights`` once."""
    countries = flights.groupBy("origin_country").agg(*subtotal_aggregates())
    rank_key = F.when(
        _has_country_name(), F.struct(-F.col("flights"), "origin_country")
    )
    return countries.agg(
        F.lit(basis).alias("basis"),
        *_headline_aggregates(),
        F.min_by("origin_country", rank_key).alias("top_country"),
        F.min_by("flights", rank_key).alias("top_country_flights"),
    )


def _load_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_subtotals(merge_stored_flights(STORED_FLIGHTS.load(spark, data_dir)))


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the position records in the flights table."""
    return compute_headline_metrics(_load_subtotals(spark, data_dir)).select(
        "total_flights"
    )


def in_air_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airborne records in the flights table."""
    return compute_headline_metrics(_load_subtotals(spark, data_dir)).select("in_air")


def countries_represented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct countries in the flights table."""
    return compute_headline_metrics(_load_subtotals(spark, data_dir)).select(
        "countries"
    )


def avg_cruise_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean altitude of the airborne records, rounded to whole metres."""
    return compute_headline_metrics(_load_subtotals(spark, data_dir)).select(
        "avg_altitude"
    )


def top_countries_15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by record count, excluding the empty country name."""
    return get_top_countries(_load_subtotals(spark, data_dir), 15)


def top_countries_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by record count, including the empty country name."""
    return get_top_countries(_load_subtotals(spark, data_dir), 10, unnamed=True)


def altitude_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of up to 5,000 airborne altitudes."""
    return sample_altitudes(
        merge_sample_candidates(STORED_FLIGHTS.load(spark, data_dir))
    )


def altitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of all airborne altitudes in 250-metre buckets."""
    return build_altitude_histogram(_load_subtotals(spark, data_dir))


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent records that have a callsign."""
    return get_latest_contacts(
        merge_recent_contacts(STORED_FLIGHTS.load(spark, data_dir))
    )


def live_feed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full stored track of each aircraft in the live feed by key."""
    flights = compact(
        STORED_FLIGHTS.load(spark, data_dir), new_work_folder_path(spark, "compacted")
    )
    feed_addresses = {
        address
        for (address,) in get_latest_contacts(flights).select("icao24").collect()
    }
    return look_up_tracks(flights, feed_addresses)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven panels from one consistent snapshot of the flights table."""
    return refresh(
        STORED_FLIGHTS.load(spark, data_dir), new_work_folder_path(spark, "dashboard")
    )


def polls_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from poll responses to dashboard metrics."""
    output_dir = new_work_folder_path(spark, "end-to-end")
    return run_end_to_end(
        spark, POLL_RESPONSES.path(data_dir), output_dir, DEFAULT_CAP
    ).drop("place")


def panels_before_and_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard metrics before and after deduplicating row versions."""
    raw_flights = STORED_FLIGHTS.load(spark, data_dir)
    return build_summary_row(raw_flights, "raw").unionByName(
        build_summary_row(merge_stored_flights(raw_flights), "merged")
    )
