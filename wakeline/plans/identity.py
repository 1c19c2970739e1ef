"""Aircraft identity resolution: relationships between addresses and callsigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import normalized_callsign, has_address
from wakeline.functions.times import MINUTE, floor_to
from wakeline.operators.graph import connected_components
from wakeline.operators.timeline import SlicedWindow
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize


def build_callsign_history(events: DataFrame) -> DataFrame:
    """Build each aircraft's SCD Type 2 callsign history, each version valid until the next."""
    callsign_events = (
        events.filter(has_address() & F.col("last_contact").isNotNull())
        .withColumn("callsign", F.trim("callsign"))
        .filter(F.col("callsign") != "")
    )
    window = SlicedWindow.balanced(
        callsign_events, ["icao24"], ["last_contact", "arrival_seq"]
    )
    runs = window.runs(
        callsign_events,
        ["callsign"],
        breaks=lambda prev, curr: prev.callsign != curr.callsign,
        events=(F.sum, F.lit(1)),
    )
    # A shared address changes callsign on nearly every event, so the runs are skewed too and
    # also need the sliced window.
    versions = window.annotate(
        materialize(runs.select("icao24", "first.*", "events")),
        earlier=window.sum_before(F.lit(1)),
        following=window.following("last_contact"),
    )
    return versions.select(
        "icao24",
        (F.col("earlier") + 1).alias("version_no"),
        "callsign",
        F.col("last_contact").alias("valid_from"),
        F.col("following.last_contact").alias("valid_to"),
        "events",
    )


def find_conflicting_addresses(events: DataFrame) -> DataFrame:
    """Find addresses that reported multiple callsigns within the same minute."""
    minute = floor_to(F.col("last_contact"), MINUTE)
    callsign_counts = (
        events.select(
            "icao24", minute.alias("minute"), normalized_callsign().alias("name")
        )
        .dropna()
        .groupBy("icao24", "minute")
        .agg(F.count_distinct("name").alias("callsigns"))
    )
    has_conflict = F.col("callsigns") > 1
    address_stats = callsign_counts.groupBy("icao24").agg(
        F.count("*").alias("active_minutes"),
        F.count_if(has_conflict).alias("contested_minutes"),
        F.max("callsigns").alias("max_callsigns"),
        F.min(F.when(has_conflict, F.col("minute"))).alias("first_contested"),
    )
    return address_stats.filter(F.col("contested_minutes") > 0)


def group_linked_addresses(events: DataFrame) -> DataFrame:
    """Group addresses into connected components linked by shared callsigns.

    Each address is linked only to the smallest address that used the same callsign. This gives
    the same components as linking every pair.
    """
    address_callsigns = materialize(
        events.filter(has_address())
        .select(F.col("icao24").alias("src"), normalized_callsign().alias("name"))
        .distinct()
    )
    representatives = materialize(
        address_callsigns.dropna()
        .groupBy("name")
        .agg(F.min("src").alias("dst"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    components = connected_components(address_callsigns.join(representatives, "name"))
    addresses = address_callsigns.select(F.col("src").alias("node")).distinct()
    return addresses.join(components, "node", "left").select(
        F.col("node").alias("icao24"),
        F.coalesce("component", "node").alias("group_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
    )


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each aircraft's callsigns with their validity intervals."""
    return build_callsign_history(FLIGHT_EVENTS.load(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses used by multiple aircraft at the same time."""
    return find_conflicting_addresses(FLIGHT_EVENTS.load(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses by shared callsigns to identify fleets and corrupted address variants."""
    return group_linked_addresses(FLIGHT_EVENTS.load(spark, data_dir))
