"""Tests that incremental jobs are idempotent and modify only the affected data."""

from datetime import date
from itertools import permutations

import pytest

from flightmart.incremental import backfill, hub_delays
from flightmart.incremental.airports import build_name_history, upsert_airports
from flightmart.incremental.files import PROCESSED_FILES, load_new_files
from flightmart.incremental.flights import UNAPPLIED_REPORTS, merge_reports
from flightmart.schemas import AIRPORTS, FLIGHT_NUMBER, FLIGHTS
from flightmart.sources.files import Folder
from flightmart.sources.warehouse import Warehouse
from tests.samples import (
    create_airport_df,
    flight,
    create_flight_df,
    create_raw_df,
    make_record,
    make_report,
    create_report_df,
    collect_rows,
    collect_values,
)


def stop_before_publishing(job, *args) -> None:
    """Run a job and simulate a failure after it writes its data but before it commits."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create", raise_interrupted)
        job(*args)


def test_merge_applies_updates_inserts_and_deletes_idempotently(spark, warehouse):
    stored = [
        flight(1),
        flight(7, op_carrier_fl_num="1"),
        flight(2),
        flight(3),
        flight(4, None),
    ]
    warehouse.create_tables(UNAPPLIED_REPORTS)
    warehouse.replace(FLIGHTS, create_flight_df(spark, stored))
    reports = [
        make_report(11, 9, number=1, dep_delay="55.0"),
        make_report(12, 5, number=1, cancelled="1"),
        make_report(13, 5, number=2, diverted="1"),
        make_report(14, 5, number=3, distance="-1"),
        make_report(15, 5, number=5, dep_delay="-2"),
        *[make_report(16, 5, fl_date=None)] * 2,
    ]
    stop_before_publishing(merge_reports, create_report_df(spark, reports), warehouse)
    assert collect_values(warehouse.read(FLIGHTS), "id") == [1, 2, 3, 4, 7]

    merge_reports(create_report_df(spark, reports), warehouse)
    merged = collect_rows(warehouse.read(FLIGHTS), "id", FLIGHT_NUMBER, "dep_delay")
    new_id = merged[-1][0]
    assert merged == [(1, "1", 55), (3, "3", 10), (4, "4", 10), (new_id, "5", -2)]
    assert new_id > 7

    merge_reports(create_report_df(spark, reports), warehouse)
    assert (
        collect_rows(warehouse.read(FLIGHTS), "id", FLIGHT_NUMBER, "dep_delay")
        == merged
    )
    assert collect_rows(warehouse.read(UNAPPLIED_REPORTS), "report_id", "reason") == [
        (14, "incomplete_or_invalid"),
        (16, "no_flight_key"),
    ]


def test_upsert_retains_existing_airports_and_skips_conflicts(spark, warehouse):
    warehouse.replace(AIRPORTS, create_airport_df(spark, "AAA", "BBB", "OLD"))
    records = [
        make_record(1, "AAA", "NEW", origin_city_name="Renamed, ST"),
        make_record(2, "BBB", "ODD"),
        make_record(3, "BBB", "ODD", origin_city_name=None, dest_state_nm="Elsewhere"),
    ]
    outcomes_df = upsert_airports(create_raw_df(spark, records), warehouse)
    assert collect_rows(outcomes_df, "id", "city", "outcome") == [
        ("AAA", "Renamed", "updated"),
        ("BBB", "BBB City", "conflict"),
        ("NEW", "NEW City", "inserted"),
        ("ODD", None, "conflict"),
        ("OLD", "OLD City", "unchanged"),
    ]
    expected = collect_rows(outcomes_df.filter("id != 'ODD'").drop("outcome"))
    assert collect_rows(warehouse.read(AIRPORTS)) == expected
    upsert_airports(create_raw_df(spark, records), warehouse)
    assert collect_rows(warehouse.read(AIRPORTS)) == expected


def test_reverting_to_previous_name_creates_new_scd2_version(spark):
    city_by_day = {1: "Old", 2: "Old", 5: "New", 9: "Old"}
    reports = [
        make_report(day, 0, fl_date=f"2024-01-0{day}", origin_city_name=city)
        for day, city in city_by_day.items()
    ]
    history_df = build_name_history(create_report_df(spark, reports)).filter(
        "id = 'AAA'"
    )
    assert collect_rows(
        history_df.selectExpr("version", "city", "day(valid_from)", "day(valid_to)")
    ) == [
        (1, "Old", 1, 5),
        (2, "New", 5, 9),
        (3, "Old", 9, None),
    ]


def test_backfill_overwrites_only_partitions_with_clean_flights(spark, warehouse):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    provisional = [
        make_record(1),
        make_record(2),
        make_record(3, fl_date=str(second_day)),
    ]
    official = [
        make_record(4, dep_delay="7"),
        make_record(5, fl_date=str(second_day), cancelled="1"),
    ]
    backfill.replace_days(create_raw_df(spark, provisional), "reports", warehouse)
    original_files = warehouse.read(backfill.FLIGHTS_BY_DAY, [second_day]).inputFiles()
    for _ in range(2):
        backfill.replace_days(create_raw_df(spark, official), "file", warehouse)
    summary = collect_rows(backfill.summarize_by_day(warehouse))
    assert summary == [(first_day, "file", 1, 7), (second_day, "reports", 1, 10)]
    assert (
        warehouse.read(backfill.FLIGHTS_BY_DAY, [second_day]).inputFiles()
        == original_files
    )


def test_new_hub_includes_historical_flights_and_monthly_upsert_is_idempotent(
    spark, warehouse
):
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    airports_df = create_airport_df(spark, *codes)
    stored = [
        flight(number, code, op_unique_carrier=code[0])
        for number, code in enumerate(codes)
    ]
    hub_delays.upsert_flight_totals(
        create_flight_df(spark, stored), "stored", airports_df, warehouse
    )
    assert collect_values(
        warehouse.read(hub_delays.HUB_DELAYS), "airline_code"
    ) == list("ABCDE")

    days = [date(2024, 1, 9), date(2024, 2, 9), None]
    monthly_flights = [
        flight(9, "FFF", op_unique_carrier="F", dep_delay=30, fl_date=day)
        for day in days
    ]
    hub_delays.upsert_monthly_totals(
        create_flight_df(spark, monthly_flights[:1]), airports_df, warehouse
    )
    for _ in range(2):
        hub_delays.upsert_monthly_totals(
            create_flight_df(spark, monthly_flights), airports_df, warehouse
        )
    actual = collect_rows(warehouse.read(hub_delays.HUB_DELAYS))
    assert actual == [*[(airline, 1, 10.0) for airline in "ABCD"], ("F", 4, 25.0)]


def test_each_month_commits_separately_and_redelivery_replaces_its_totals(
    spark, warehouse, monkeypatch
):
    airports_df = create_airport_df(spark, "AAA")
    publish_calls = []
    original_publish = Warehouse._publish
    monkeypatch.setattr(
        Warehouse,
        "_publish",
        lambda *args: publish_calls.append(original_publish(*args)),
    )
    monthly_flights = [
        flight(n, fl_date=date(2020 + n // 12, 1 + n % 12, 1)) for n in range(25)
    ]
    hub_delays.upsert_monthly_totals(
        create_flight_df(spark, monthly_flights), airports_df, warehouse
    )
    assert len(publish_calls) == 25

    redelivered = [
        monthly_flights[0],
        flight(99, fl_date=date(2020, 1, 31), dep_delay=36),
    ]
    hub_delays.upsert_monthly_totals(
        create_flight_df(spark, redelivered), airports_df, warehouse
    )
    assert collect_rows(warehouse.read(hub_delays.HUB_DELAYS)) == [("XA", 26, 11.0)]


# Flight 1 is corrected, 2 cancelled and 3 reinstated. The latest reports for 4 and 5 are incomplete.
EARLY_REPORTS = [make_report(n, 0, number=n, dep_delay="5") for n in (1, 2, 4, 5)]
MIDDLE_REPORTS = [make_report(11, 1, number=1, dep_delay="90")]
MIDDLE_REPORTS += [make_report(10 + n, 1, number=n, cancelled="1") for n in (2, 3, 4)]
LATE_REPORTS = [
    make_report(23, 1, number=3, dep_delay="7"),
    make_report(26, 2, number=6),
]
LATE_REPORTS += [make_report(20 + n, 2, number=n, distance=None) for n in (4, 5)]


@pytest.mark.parametrize(
    "batches",
    [
        [EARLY_REPORTS + MIDDLE_REPORTS + LATE_REPORTS, EARLY_REPORTS],
        *permutations([EARLY_REPORTS, MIDDLE_REPORTS, LATE_REPORTS]),
    ],
)
def test_merge_is_independent_of_report_order_and_batching(spark, warehouse, batches):
    stored = [
        *map(flight, (1, 2, 3, 4)),
        flight(8, op_carrier_fl_num="4", dep_delay=None),
    ]
    warehouse.replace(FLIGHTS, create_flight_df(spark, stored))
    for batch in batches:
        merge_reports(create_report_df(spark, batch), warehouse)
    merged_df = warehouse.read(FLIGHTS).selectExpr(
        FLIGHT_NUMBER, "dep_delay", "least(id, 9)"
    )
    expected = [("1", 90, 1), ("3", 7, 3), ("4", None, 8), ("4", 10, 4), ("6", 10, 9)]
    assert collect_rows(merged_df) == expected


def test_reports_are_reapplied_after_full_reload(spark, warehouse):
    for _ in range(2):
        warehouse.replace(FLIGHTS, create_flight_df(spark, [flight(1), flight(2)]))
        merge_reports(create_report_df(spark, MIDDLE_REPORTS), warehouse)
        assert collect_rows(warehouse.read(FLIGHTS), "id", "dep_delay") == [(1, 90)]
