"""The event schema shared by all pipeline stages."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Event fields, in the same order as in a polled state vector.
# Times are in epoch seconds, angles in degrees, altitudes in metres and speeds in metres per second.
EVENT_SCHEMA = StructType(
    [
        StructField("icao24", StringType()),
        StructField("callsign", StringType()),
        StructField("origin_country", StringType()),
        StructField("time_position", LongType()),
        StructField("last_contact", LongType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("baro_altitude", DoubleType()),
        StructField("on_ground", BooleanType()),
        StructField("velocity", DoubleType()),
        StructField("true_track", DoubleType()),
        StructField("vertical_rate", DoubleType()),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.fieldNames())

# Primary key of the flights table. The row with the latest ``last_contact`` is the current version.
FLIGHT_KEY = ("icao24", "time_position")

# Defaults that replace nulls in the flights table. All other fields remain nullable.
FLIGHT_DEFAULTS = {
    "origin_country": "",
    "time_position": 0,
    "last_contact": 0,
    "on_ground": False,
}
