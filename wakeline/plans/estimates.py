"""Aggregates computed from compact per-group summaries: distinct counts, quantiles and top N."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.events import country, has_address, is_aloft
from wakeline.functions.times import HOUR, floor_to
from wakeline.plans.flights import merge_stored_flights
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS
from wakeline.storage import new_work_folder_path, write_table

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def aircraft_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of aircraft addresses per country and hour."""
    hour = floor_to(F.col("last_contact"), HOUR)
    # Hash first: the sketch would skip an empty string, which counts as a valid address.
    address_hash = F.xxhash64("icao24")
    return (
        events.filter(has_address() & F.col("last_contact").isNotNull())
        .groupBy(country().alias("country"), hour.alias("hour_start"))
        .agg(F.hll_sketch_agg(address_hash, _SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Union sketches to estimate distinct aircraft by country and hour, by each, and overall."""
    is_all_countries = F.col("country").isNull()
    is_all_hours = F.col("hour_start").isNull()
    grain = (
        F.when(is_all_countries & is_all_hours, "all")
        .when(is_all_countries, "hour")
        .when(is_all_hours, "country")
        .otherwise("country_hour")
    )
    return (
        sketches.cube("country", "hour_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"))
        .select(grain.alias("grain"), "country", "hour_start", "aircraft")
        .fillna({"country": "", "hour_start": -1})
    )


def estimate_altitude_quantiles(
    flights: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate altitude percentiles of airborne records per country."""
    fractions = [percentile / 100 for percentile in percentiles]
    country_stats = (
        flights.filter(is_aloft())
        .groupBy("origin_country")
        .agg(
            F.count("*").alias("flights"),
            F.percentile_approx("baro_altitude", fractions, _PERCENTILE_ACCURACY).alias(
                "altitude"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded_df = country_stats.select(
        "origin_country", "flights", F.inline(F.arrays_zip("pct", "altitude"))
    )
    return exploded_df.select("origin_country", "pct", "flights", "altitude")


def get_top_addresses(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` addresses by event count for each arrival hour.

    The counts are exact. A frequent-items sketch would find a factory-default address, but could
    not rank ordinary aircraft, whose counts all fall below its error bound. Partial aggregation
    before the shuffle and a per-task top-N limit make the exact result nearly as cheap.
    """
    hour = floor_to(F.unix_seconds("arrived_at"), HOUR)
    counts = (
        events.filter(has_address())
        .groupBy(hour.alias("hour_start"), "icao24")
        .agg(F.count("*").alias("events"))
    )
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("events"), "icao24")
    ranked_df = counts.withColumn("place", F.row_number().over(rank_window))
    top_addresses = ranked_df.filter(F.col("place") <= top_n)
    hourly_totals = counts.groupBy("hour_start").agg(
        F.sum("events").alias("hour_events")
    )
    return top_addresses.join(hourly_totals, "hour_start").select(
        "hour_start", "place", "icao24", "events", "hour_events"
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per country and hour, then estimate distinct aircraft from the sketches."""
    sketches = aircraft_sketches(FLIGHT_EVENTS.load(spark, data_dir))
    return estimate_distinct_aircraft(
        write_table(sketches, new_work_folder_path(spark, "aircraft-sketches"))
    )


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's altitude percentiles over all its airborne records."""
    return estimate_altitude_quantiles(
        merge_stored_flights(STORED_FLIGHTS.load(spark, data_dir))
    )


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's top addresses by event count, to spot faulty transponders and hot keys."""
    return get_top_addresses(FLIGHT_EVENTS.load(spark, data_dir))
