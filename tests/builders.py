"""Builders for small test feeds. Rows are dicts of the relevant fields; the rest default to null."""

import json
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.schema import EVENT_FIELDS, FLIGHT_DEFAULTS
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS, Feed

# 2025-03-30 00:00 UTC.
MIDNIGHT = 1_743_292_800


def make_table(feed: Feed, rows: Iterable[dict], first: int = 0) -> pa.Table:
    """Build a feed table numbered from ``first``. ``at`` is a row's arrival time in epoch seconds."""
    schema = to_arrow_schema(feed.schema)
    timestamp_cols = [
        field.name for field in schema if pa.types.is_timestamp(field.type)
    ]
    records = [
        {
            feed.order: index,
            **dict.fromkeys(timestamp_cols, round(row.get("at", MIDNIGHT) * 1e6)),
            **row,
        }
        for index, row in enumerate(rows, first)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_table(feed, rows))


def archive(data_dir: Path, feed: Feed, rows: Iterable[dict]) -> str:
    """Write rows to the feed's Parquet file in ``data_dir`` and return its path."""
    pq.write_table(make_table(feed, rows), feed.path(data_dir))
    return feed.path(data_dir)


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, FLIGHT_EVENTS, rows)


def make_flights_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STORED_FLIGHTS, ({**FLIGHT_DEFAULTS, **row} for row in rows))


def make_event(
    icao24: str | None, time: int | None, altitude: float | None = None, **overrides
) -> dict:
    """Build an event with ``time_position`` and ``last_contact`` both set to ``time``."""
    timestamps = {"time_position": time, "last_contact": time}
    return {"icao24": icao24, **timestamps, "baro_altitude": altitude, **overrides}


def make_position_event(
    icao24: str, time: int, latitude: float, longitude: float, **overrides
) -> dict:
    """Build an event at the given coordinates."""
    return make_event(icao24, time, latitude=latitude, longitude=longitude, **overrides)


def message(event: dict) -> dict:
    """Serialize an event as a topic message."""
    value = json.dumps({name: event.get(name) for name in EVENT_FIELDS})
    key = event.get("icao24") or ""
    return {
        "at": event.get("at", MIDNIGHT),
        "msg_key": key.encode(),
        "msg_value": value.encode(),
    }


def state(event: dict, squawk: str | None = None) -> list:
    """Convert an event to the state vector format used in poll responses."""
    return [*(event.get(name) for name in EVENT_FIELDS), [7, 8], None, squawk, False, 0]


def make_poll(states: object, **overrides) -> dict:
    """Build a successful poll response with the given ``states``."""
    return {
        "http_status": 200,
        "body": json.dumps({"time": MIDNIGHT, "states": states}),
        **overrides,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


class Inbox:
    """A streaming source directory that tests write a feed to, one micro-batch at a time."""

    def __init__(self, spark: SparkSession, feed: Feed, source_dir: Path):
        self.spark = spark
        self.feed = feed
        self.folder = source_dir
        self._batches = self._rows = 0
        source_dir.mkdir()

    def deliver(self, *batches: list[dict]) -> DataFrame:
        """Append the batches and return a streaming DataFrame over all batches written so far."""
        for rows in batches:
            path = self.folder / f"{self._batches}.parquet"
            pq.write_table(make_table(self.feed, rows, first=self._rows), path)
            os.utime(path, (MIDNIGHT, MIDNIGHT + self._batches))
            self._batches, self._rows = self._batches + 1, self._rows + len(rows)
        return self.feed.follow(self.spark, str(self.folder), files_per_batch=1)
