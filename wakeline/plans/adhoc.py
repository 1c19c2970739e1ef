"""Ad hoc SQL over the flights table."""

from pyspark.sql import DataFrame

from wakeline.plans.flights import merge_stored_flights
from wakeline.schema import EVENT_FIELDS


def query_flights(raw_flights: DataFrame, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the flights table, exposed as two temporary views.

    ``flights`` has the latest row for each key, and ``flights_raw`` has every appended row.
    """
    merge_stored_flights(raw_flights).createOrReplaceTempView("flights")
    raw_flights.select(*EVENT_FIELDS).createOrReplaceTempView("flights_raw")
    return raw_flights.sparkSession.sql(statement)
