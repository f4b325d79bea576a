"""Tests for the data quality audits, using inputs small enough to verify by hand."""

from functools import partial

import pytest

from flightmart.schemas import DELAY_CAUSES, FLIGHT_NUMBER
from tests.samples import (
    airport,
    assert_rows,
    day,
    flight,
    make_flights_with_delays,
    make_record,
    make_report,
)
from tests.worked import run_on

KNOWN_AIRPORTS = [airport("AAA"), airport("BBB")]


@pytest.fixture
def run(spark, tmp_path):
    return partial(run_on, spark, tmp_path)


def test_airport_key_violations_compare_city_and_state_and_deduplicate_reports(run):
    reports = [
        *[make_report(1, 0)] * 2,
        make_report(
            2, 0, origin="BBB", dest="AAA", origin_city_name="BBB City, other ending"
        ),
        make_report(3, 0, origin_state_nm=None),
        make_report(4, 0, origin=None),
        make_report(5, 0, dest_city_name="Renamed", cancelled="1"),
    ]
    expected = [
        (None, "None City", "None State", "null_key", 1, 1),
        ("AAA", "AAA City", None, "repeated_key", 1, 2),
        ("AAA", "AAA City", "AAA State", "repeated_key", 2, 2),
    ]
    assert_rows(run("airport_key_violations", flight_reports=reports), expected)


def test_orphan_flights_list_each_unmatched_foreign_key_and_ignore_nulls(run):
    flights = [
        flight(1),
        flight(2, None, None),
        flight(3, "aaa", "BBB "),
        flight(4, dest=""),
    ]
    expected = [
        (3, "dest_airport_id", "BBB "),
        (3, "origin_airport_id", "aaa"),
        (4, "dest_airport_id", ""),
    ]
    assert_rows(
        run("orphan_flights", stored_flights=flights, stored_airports=KNOWN_AIRPORTS),
        expected,
    )


def test_check_rules_flag_negative_measures_but_allow_zero_null_and_early_flights(run):
    flights = [
        flight(1, taxi_in=0, distance=None, dep_delay=-9, arr_delay=-9),
        flight(2, taxi_in=-1, nas_delay=-4),
        flight(3, taxi_in=-2),
    ]
    expected = [(2, "nas_delay", -4, 1), (2, "taxi_in", -1, 2), (3, "taxi_in", -2, 2)]
    assert_rows(run("check_rule_violations", stored_flights=flights), expected)


def test_repeated_keys_distinguish_exact_duplicates_from_conflicting_versions(run):
    records = [make_record(42), make_record(42), make_record(op_carrier_fl_num="0042")]
    records += [make_record(42, distance="10.9")]
    records += [
        make_record(42, distance=None, cancelled="1"),
        make_record(42, distance="n/a"),
    ]
    records += [
        make_record(7),
        make_record(7, "aaa"),
        make_record(8, None),
        make_record(8, None),
    ]
    expected = [(day(1), "XA", "42", "AAA", "BBB", 6, 5, 2)]
    assert_rows(run("repeated_flight_keys", raw_flights=records), expected)


def test_raw_column_profile_computes_exact_counts_on_strings(run):
    records = [
        make_record(distance=text)
        for text in ("9", "9", "10", "10", "3e10", "zwölf", None)
    ]
    profile_df = run("raw_column_profile", raw_flights=records)
    assert profile_df.count() == 35
    expected = [
        ("cancellation_code", 7, 0, None, None, None, None),
        ("distance", 1, 4, 5, "10", 2, 2),
        ("fl_date", 0, 1, 10, "2024-01-01", 7, 0),
    ]
    assert_rows(
        profile_df.filter(profile_df.column_name.isin([row[0] for row in expected])),
        expected,
    )


def test_timing_audit_flags_mismatches_and_checks_causes_only_for_delays_of_15_minutes_or_more(
    run,
):
    def make_timed_flight(flight_id: int, delay: int, **values) -> dict:
        times = {
            "actual_elapsed_time": 30,
            "crs_elapsed_time": 30,
            **dict.fromkeys(DELAY_CAUSES, 0),
        }
        return flight(flight_id, dep_delay=delay, arr_delay=delay, **times) | values

    flights = [
        make_timed_flight(1, 14),
        make_timed_flight(2, 15),
        make_timed_flight(3, 15, nas_delay=None),
        make_timed_flight(4, 15, nas_delay=15),
    ]
    flights += [
        make_timed_flight(5, 0, actual_elapsed_time=31),
        make_timed_flight(6, 0, taxi_in=None, air_time=99),
    ]
    expected = [(2, "causes", 15, 0), (5, "arrival", 0, 1), (5, "elapsed", 31, 30)]
    assert_rows(run("timing_consistency_audit", stored_flights=flights), expected)


def test_air_time_outliers_exceed_six_deviations_on_routes_with_at_least_ten_flights(
    run,
):
    air_times = {
        "BBB": [43, 44, *[50] * 6, 56, 57],
        "CCC": [*[50] * 8, 999, None],
        "DDD": [96, 98, 98, 99, 100, 102, 104, 106, 112, 113],
    }
    flights = [
        flight(1, dest=dest, air_time=minutes)
        for dest in air_times
        for minutes in air_times[dest]
    ]
    expected = [("BBB", 43, 50, 0), ("BBB", 57, 50, 0), ("DDD", 113, 100, 2)]
    outliers_df = run("air_time_outliers", stored_flights=flights)
    assert_rows(outliers_df.drop("id", "origin_airport_id"), expected)


def test_reconciliation_compares_latest_reports_on_dates_present_in_both_sources(run):
    reports = [
        make_report(1, 0, number=1, dep_delay="99"),
        make_report(2, 0, number=1, dep_delay="10.7"),
    ]
    reports += [
        make_report(3, 0, number=2),
        make_report(4, 0, number=3),
        make_report(5, 0, fl_date="2024-01-02"),
    ]
    records = [
        make_record(1),
        make_record(1, dep_delay="5"),
        *[make_record(2, cancelled="1")] * 2,
        make_record(4),
    ]
    records += [make_record(fl_date="2024-01-03")]
    findings_df = run(
        "reconcile_reports_with_file", flight_reports=reports, raw_flights=records
    )
    expected = [
        ("2", "differs", 3, 2),
        ("3", "reports_only", 4, 0),
        ("4", "file_only", None, 1),
    ]
    assert_rows(
        findings_df, expected, FLIGHT_NUMBER, "finding", "report_id", "file_rows"
    )


def test_reporting_lag_counts_calendar_days_to_latest_report(run):
    reports = [
        make_report(1, -1, number=1),
        make_report(2, 1439, number=2),
        make_report(3, 0, number=3),
    ]
    reports += [
        make_report(4, 0, number=4),
        *[make_report(5, 1440, number=4, cancelled="1")] * 2,
    ]
    expected = [("XA", -1, 1, 0.25), ("XA", 0, 2, 0.75), ("XA", 1, 1, 1.0)]
    assert_rows(run("reporting_lag", flight_reports=reports), expected)


def test_service_gap_requires_at_least_seven_days_without_flights(run):
    flights = [flight(n, fl_date=day(n)) for n in (1, 8, 8, 16)]
    flights += [flight(20, "BBB", "AAA", fl_date=day(12)), flight(21, fl_date=None)]
    expected = [("XA", "AAA", "BBB", day(9), day(15), 7)]
    assert_rows(run("service_gaps", stored_flights=flights), expected)


def test_discarded_columns_are_validated_against_retained_columns_across_midnight(run):
    clock_times = {
        "crs_dep_time": "2350",
        "dep_time": "2400",
        "wheels_off": "10",
        "wheels_on": "100",
    }
    valid_record = make_record(
        year="2024", **clock_times, crs_arr_time="100", arr_time="110"
    )
    records = [
        valid_record,
        valid_record | {"day_of_week": "7", "wheels_off": "11", "arr_time": "160"},
    ]
    expected = [
        ("arr_time", 1, 0),
        ("day_of_month", 2, 0),
        ("day_of_week", 2, 1),
        ("dep_time", 2, 0),
        ("month", 2, 0),
        ("wheels_off", 2, 1),
        ("wheels_on", 1, 0),
        ("year", 2, 0),
    ]
    audit_df = run("discarded_column_audit", raw_flights=records)
    assert_rows(audit_df, expected, "column_name", "checked", "contradictions")


def test_drift_is_kolmogorov_smirnov_statistic(run):
    baseline_flights = make_flights_with_delays("AAA", "BBB", "XA", [1, 2, 3, 4, None])
    new_records = [make_record(n, dep_delay=str(n), distance="16") for n in (4, 5)]
    drift_df = run(
        "measure_drift", stored_flights=baseline_flights, raw_flights=new_records
    )
    expected = [
        ("air_time", 5, 2, 10, 10, 0.0),
        ("dep_delay", 4, 2, 2, 4, 0.75),
        ("distance", 5, 2, 10, 16, 1.0),
    ]
    assert_rows(
        drift_df.filter(drift_df.measure.isin([row[0] for row in expected])), expected
    )


def test_airport_code_repair_is_suggested_only_for_unambiguous_match(run):
    flights = [flight(1, " aaa"), flight(2, " aaa", " aaa"), flight(3, "Bbb", "ZZZ")]
    airports = [*KNOWN_AIRPORTS, airport("bbb")]
    expected = [(" aaa", 2, 1, "AAA"), ("Bbb", 1, 0, None), ("ZZZ", 0, 1, None)]
    repairs_df = run(
        "airport_code_repairs", stored_flights=flights, stored_airports=airports
    )
    assert_rows(repairs_df, expected)
