"""Aggregate expressions for traffic metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne

SUBTOTALS_SCHEMA = "flights long, in_air long, altitude_sum double, altitudes long"


def _airborne_altitude() -> Column:
    return F.when(is_airborne(), F.col("baro_altitude"))


def in_air() -> Column:
    """Count the airborne rows."""
    return F.count_if(is_airborne())


def mean_airborne_altitude() -> Column:
    """Return the mean of the non-null altitudes of airborne rows, or null if there are none."""
    return F.avg(_airborne_altitude())


def subtotal_increments() -> dict[str, Column]:
    """Return the current row's contribution to each column of ``SUBTOTALS_SCHEMA``."""
    return {
        "flights": F.lit(1),
        "in_air": is_airborne().cast("int"),
        "altitude_sum": _airborne_altitude(),
        "altitudes": _airborne_altitude().isNotNull().cast("int"),
    }


def subtotal_aggregates() -> list[Column]:
    """Return the traffic metrics as additive partial aggregates that can be rolled up."""
    return [F.sum(value).alias(name) for name, value in subtotal_increments().items()]


def mean_altitude_from_subtotals() -> Column:
    """Return the mean airborne altitude over rows produced by ``subtotal_aggregates``."""
    return F.try_divide(F.sum("altitude_sum"), F.sum("altitudes"))
