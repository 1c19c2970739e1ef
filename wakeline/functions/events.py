"""Column expressions for event fields, including their null handling."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.times import floor_to

# Duration of the tumbling windows used for per-country counts.
WINDOW_SECONDS = 60
# Watermark delay: a window stays open until an event this far past its end has arrived.
MAX_OUT_OF_ORDER_SECONDS = 5


def event_time() -> Column:
    """Return the event time in epoch seconds: ``last_contact``, or 0 if it is null."""
    return F.coalesce("last_contact", F.lit(0))


def window_start() -> Column:
    """Return the start of the tumbling window that contains the event."""
    return floor_to(event_time(), WINDOW_SECONDS)


def country() -> Column:
    """Return the origin country, or ``Unknown`` if it is null. Empty strings are preserved."""
    return F.coalesce("origin_country", F.lit("Unknown"))


def format_count_line(country_name: Column, event_count: Column) -> Column:
    """Format the output line for a country's event count in one window."""
    return F.format_string("country=%s count=%d", country_name, event_count)


def has_address() -> Column:
    """Return whether the aircraft address is non-null. An empty string counts as an address."""
    return F.col("icao24").isNotNull()


def has_position() -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def is_airborne() -> Column:
    """Return whether the aircraft is airborne, treating a null ``on_ground`` as airborne."""
    return ~F.col("on_ground").eqNullSafe(True)


def is_aloft() -> Column:
    """Return whether the aircraft is airborne at a known altitude above zero."""
    return is_airborne() & (F.col("baro_altitude") > 0)


def normalized_callsign() -> Column:
    """Return the trimmed callsign with ASCII letters uppercased, or null if it is blank."""
    callsign = F.translate(
        F.trim("callsign"), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(F.trim("callsign") != "", callsign)
