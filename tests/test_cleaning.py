"""Tests for raw record cleaning, with hand-computed expected results."""

from flightmart.plans import cleaning
from flightmart.quality.profiling import compute_cleaning_funnel
from flightmart.quality.repairs import recover_flights
from flightmart.schemas import FLIGHT_NUMBER
from tests.samples import (
    WORKED_EXAMPLE,
    create_raw_df,
    make_record,
    collect_rows,
    collect_values,
)


def test_worked_example_yields_nine_flights_and_one_rejected_record(spark):
    raw_df = create_raw_df(spark, WORKED_EXAMPLE)
    delays = dict(
        collect_rows(cleaning.clean_flights(raw_df), FLIGHT_NUMBER, "dep_delay")
    )
    assert delays == dict(zip("123456789", [10, -4, 3, 0, -3, 1, 20, 5, 99]))
    rejected = collect_rows(
        cleaning.get_rejected_flights(raw_df), FLIGHT_NUMBER, "is_valid", "failed_rules"
    )
    assert rejected == [("14", False, ["taxi_out", "distance"])]
    assert collect_rows(compute_cleaning_funnel(raw_df).groupBy().sum()) == [
        (14, 12, 11, 10, 9, 1)
    ]


def test_airport_dimension_uses_completed_records_even_if_later_dropped(spark):
    airports_df = cleaning.build_airport_dimension(create_raw_df(spark, WORKED_EXAMPLE))
    assert collect_values(airports_df, "id") == [letter * 3 for letter in "ABCDEFGIJ"]


def test_city_names_are_truncated_at_first_comma_before_deduplication(spark):
    records = [
        make_record(origin_city_name=city) for city in ("Town, AB", "Town, CD", "Town")
    ]
    airports_df = cleaning.build_airport_dimension(create_raw_df(spark, records))
    assert collect_rows(airports_df, "id", "city") == [
        ("AAA", "Town"),
        ("BBB", "BBB City"),
    ]


def test_completeness_check_applies_only_to_retained_columns(spark):
    records = [
        make_record(1, taxi_out="-0.5"),
        make_record(2, cancelled="0.0"),
        make_record(3, origin_city_name=None, dep_time=None),
        make_record(4, diverted=None),
        make_record(5, cancelled="0.5"),
        make_record(6, dest=None, distance="NaN", fl_date="2024-02-30"),
    ]
    raw_df = create_raw_df(spark, records)
    assert collect_values(cleaning.clean_flights(raw_df), FLIGHT_NUMBER) == [
        "1",
        "2",
        "3",
    ]
    incomplete = collect_rows(
        cleaning.incomplete_records(raw_df), "missing_columns", "unreadable_columns"
    )
    assert incomplete == [(["dest"], ["distance", "fl_date"])]


def test_single_missing_time_is_derived_from_other_columns(spark):
    records = [
        make_record(1, air_time=None, actual_elapsed_time="65.0"),
        make_record(2, arr_delay="n/a", actual_elapsed_time="4.0"),
        make_record(3, air_time=None),
        make_record(4, air_time=None, taxi_in=None, actual_elapsed_time="65.0"),
    ]
    recovered_df = recover_flights(create_raw_df(spark, records))
    assert collect_rows(
        recovered_df, FLIGHT_NUMBER, "derived_column", "air_time", "arr_delay"
    ) == [
        ("1", "air_time", 45, 10),
        ("2", "arr_delay", 10, 4),
    ]
