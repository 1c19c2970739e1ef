"""Test that samples and approximate aggregates stay within their error bounds."""

import numpy as np
import pytest

from tests.comparison import run_sql
from wakeline.catalog import load_equivalent_sql


def load_aloft_flights(data_dir):
    flights = run_sql(load_equivalent_sql("merged_flights"), data_dir).to_pandas()
    return flights[~flights.on_ground & (flights.baro_altitude > 0)]


@pytest.mark.parametrize("query", ["altitude_sample"])
def test_sample_matches_population_distribution(result, data_dir):
    sample = result.to_pandas().sort_values("place")
    population = load_aloft_flights(data_dir)
    join_keys = ["icao24", "time_position", "baro_altitude"]
    assert list(sample.place) == list(range(1, min(5000, len(population)) + 1))
    assert sample.baro_altitude.is_monotonic_increasing
    assert len(
        sample[join_keys].drop_duplicates().merge(population, on=join_keys)
    ) == len(sample)

    def compute_ecdf(df):
        ranks = np.searchsorted(
            np.sort(df.baro_altitude), population.baro_altitude, side="right"
        )
        return ranks / len(df)

    assert np.all(np.abs(compute_ecdf(sample) - compute_ecdf(population)) <= 0.05)


@pytest.mark.parametrize("query", ["approx_altitude_quantiles"])
def test_quantile_rank_error_is_within_one_percent(result, data_dir):
    altitudes_by_country = dict(
        list(load_aloft_flights(data_dir).groupby("origin_country").baro_altitude)
    )
    rows = result.to_pylist()
    assert sorted((row["origin_country"], row["pct"]) for row in rows) == [
        (country, pct)
        for country in sorted(altitudes_by_country)
        for pct in (5, 25, 50, 75, 95)
    ]
    for row in rows:
        altitudes = np.sort(altitudes_by_country[row["origin_country"]])
        ranks = np.flatnonzero(altitudes == row["altitude"]) + 1
        assert row["flights"] == len(altitudes)
        assert (
            np.abs(ranks - len(altitudes) * row["pct"] / 100).min()
            <= len(altitudes) / 100 + 1
        )


@pytest.mark.parametrize("query", ["approx_distinct_aircraft"])
def test_distinct_counts_are_within_five_percent_at_every_grain(result, data_dir):
    violations_sql = """
        WITH heard AS (
            SELECT coalesce(origin_country, 'Unknown') AS name,
                floor(last_contact / 3600)::BIGINT * 3600 AS hour,
                icao24
            FROM flight_events
            WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
        ), grains (grain, country, hour_start, icao24) AS (
            SELECT 'country_hour', name, hour, icao24 FROM heard
            UNION SELECT 'country', name, -1, icao24 FROM heard
            UNION SELECT 'hour', '', hour, icao24 FROM heard
            UNION SELECT 'all', '', -1, icao24 FROM heard
        )
        FROM (SELECT grain, country, hour_start, count(*) AS exact FROM grains GROUP BY ALL)
        FULL JOIN result USING (grain, country, hour_start)
        WHERE (abs(aircraft - exact) <= greatest(2, 0.05 * exact)) IS NOT TRUE
    """
    assert run_sql(violations_sql, data_dir, result=result).to_pylist() == []
