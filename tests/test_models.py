"""Tests for the five data models and their build, with hand-computed expected results."""

from dataclasses import replace

import pytest
from flightmart.plans import models
from tests.samples import (
    create_airport_df,
    flight,
    create_flight_df,
    collect_rows,
)


def test_null_delay_is_not_late_and_ranks_last(spark):
    rows = [flight(1, dep_delay=None), flight(2, op_unique_carrier="XB", dep_delay=50)]
    flights_df = create_flight_df(spark, rows)
    assert collect_rows(models.label_late_flights(flights_df), "id", "is_late") == [
        (1, 0),
        (2, 1),
    ]
    least_delay_df = models.find_least_delay_airline_per_airport(
        flights_df, create_airport_df(spark, "AAA")
    )
    assert collect_rows(least_delay_df) == [("AAA", "AAA City, AAA State", "XB", 50.0)]
