"""Tests that sketch estimates stay within their stated error bounds."""

from collections import defaultdict
from datetime import date
from random import Random

import pytest

from flightmart.analytics import sketches
from flightmart.schemas import CARRIER, DEST, FLIGHT_KEY, FLIGHT_NUMBER, ORIGIN
from tests.awkward import generate_edge_case_tables
from tests.samples import flight, create_flight_df


@pytest.fixture(scope="module")
def flights() -> list[dict]:
    """Return edge-case rows plus one group whose distinct services exceed the sketch capacity."""
    rng = Random(1)
    high_cardinality_rows = [
        flight(
            n, fl_date=date(2024, 2 + n % 2, 1), arr_delay=int(rng.expovariate(0.002))
        )
        for n in range(40_000)
    ]
    return generate_edge_case_tables()["stored_flights"] + high_cardinality_rows


def group_by_month_and_overall(
    flights: list[dict], key: str, *required_columns: str
) -> dict:
    groups = defaultdict(list)
    for row in flights:
        if all(row[name] is not None for name in (key, "fl_date", *required_columns)):
            groups[row[key], row["fl_date"].replace(day=1)].append(row)
            groups[row[key], None].append(row)
    return groups


def test_quantiles_are_observed_values_within_rank_error(spark, flights):
    groups = group_by_month_and_overall(flights, CARRIER, "arr_delay")
    result_rows = sketches.arrival_delay_quantiles(
        create_flight_df(spark, flights)
    ).collect()
    assert len(result_rows) == len(groups)
    for carrier, month, count, *estimates in result_rows:
        delays = [row["arr_delay"] for row in groups[carrier, month]]
        assert count == len(delays)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) <= (quantile + 0.01) * count
            )
            assert (
                sum(delay <= estimate for delay in delays) >= (quantile - 0.01) * count
            )


def test_distinct_service_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, flights
):
    def collect_estimates(df) -> dict:
        result_rows = sketches.distinct_services(
            sketches.service_sketches(df)
        ).collect()
        return {(row.airport, row.month_start): row.services for row in result_rows}

    exact_counts = {
        group: len({(row[CARRIER], row[FLIGHT_NUMBER], row[DEST]) for row in rows})
        for group, rows in group_by_month_and_overall(
            flights, ORIGIN, *FLIGHT_KEY
        ).items()
    }
    flights_df = create_flight_df(spark, flights)
    assert collect_estimates(flights_df) == pytest.approx(exact_counts, rel=0.03)
    assert collect_estimates(
        flights_df.union(flights_df.filter("id % 3 = 0")).repartition(5)
    ) == collect_estimates(flights_df)
