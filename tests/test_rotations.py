"""Tests that late-aircraft delays are traced to the same root as a leg-by-leg traversal."""

from itertools import pairwise
from random import Random

import pytest

from flightmart.analytics.rotations import (
    aircraft_delay_chains,
    delay_carryover,
    delay_chains,
)
from flightmart.schemas import DELAY_CAUSES, RAW_DDL
from tests.samples import day, create_df, create_raw_df, make_record, collect_rows


def make_leg(
    number: int, origin: str, dest: str, hour: int, arr_delay: int = 0, **causes: int
) -> dict:
    delay_minutes = {"arr_delay": arr_delay, **dict.fromkeys(DELAY_CAUSES, 0), **causes}
    raw_values = {name: str(value) for name, value in delay_minutes.items()}
    return make_record(number, origin, dest, crs_dep_time=f"{hour}00", **raw_values)


def test_chain_stops_at_first_leg_with_own_delay_cause(spark):
    records = [
        make_leg(1, "AAA", "BBB", 6, 60, weather_delay=50, nas_delay=10),
        make_leg(1, "BBB", "CCC", 9, 40, late_aircraft_delay=40),
        *[make_leg(1, "CCC", "AAA", 12, 20, late_aircraft_delay=20)] * 2,
        make_leg(1, "CCC", "AAA", 12, 15, late_aircraft_delay=15),
        make_leg(1, "DDD", "CCC", 11, 99, carrier_delay=99) | {"cancelled": "1"},
        make_leg(1, "DDD", "CCC", 10, 99, carrier_delay=99) | {"crs_dep_time": None},
        make_leg(2, "EEE", "AAA", 9, 30, late_aircraft_delay=30),
    ]
    chains_df = delay_chains(create_raw_df(spark, records))
    columns = [
        "origin_airport_id",
        "late_aircraft_delay",
        "legs_back",
        "root_origin",
        "root_cause",
    ]
    assert collect_rows(chains_df, *columns) == [
        ("BBB", 40, 1, "AAA", "weather_delay"),
        ("CCC", 20, 2, "AAA", "weather_delay"),
        ("EEE", 30, 0, "EEE", "untraced"),
    ]


def test_long_chains_match_sequential_traversal(spark):
    rng, records, expected = Random(1), [], []
    for number in range(20):
        root_hour = None
        for hour, (origin, dest) in enumerate(pairwise("ABC" * 8)):
            is_late = rng.random() < 0.95
            inherits_delay = rng.random() < 0.9
            records.append(
                make_leg(
                    number,
                    origin,
                    dest,
                    hour,
                    +is_late,
                    late_aircraft_delay=+inherits_delay,
                )
            )
            root_hour = root_hour if inherits_delay and root_hour is not None else hour
            if inherits_delay:
                expected.append((str(number), hour, hour - root_hour, root_hour))
            root_hour = root_hour if is_late else None
    chains_df = delay_chains(create_raw_df(spark, records)).selectExpr(
        "op_carrier_fl_num",
        "hour(scheduled_departure) AS departs",
        "legs_back",
        "hour(root_scheduled_departure) AS root_departs",
    )
    assert collect_rows(chains_df) == sorted(expected)


def test_leg_with_null_cause_or_arrival_delay_stays_in_chain(spark):
    records = [
        make_leg(1, "AAA", "BBB", 6, 60, carrier_delay=60) | {"nas_delay": None},
        make_leg(1, "BBB", "CCC", 9, 40, late_aircraft_delay=40)
        | {"weather_delay": None},
        make_leg(1, "CCC", "DDD", 12, 20, late_aircraft_delay=20) | {"arr_delay": None},
    ]
    chains_df = delay_chains(create_raw_df(spark, records))
    assert collect_rows(
        chains_df, "origin_airport_id", "legs_back", "root_origin", "root_cause"
    ) == [
        ("BBB", 1, "AAA", "carrier_delay"),
        ("CCC", 2, "AAA", "carrier_delay"),
    ]


def make_aircraft_leg(
    tail_number: str | None,
    origin: str,
    dest: str,
    hour: int,
    arr_delay: int = 0,
    **causes,
) -> dict:
    """Build a leg departing ``hour`` hours into 2024, using ``hour`` as its flight number."""
    overrides = {"tail_number": tail_number, "fl_date": str(day(1 + hour // 24))}
    return make_leg(hour, origin, dest, hour % 24, arr_delay, **causes) | overrides


def compute_delay_chains(spark, records: list[dict]):
    records_with_ids = [
        row | {"record_id": record_id} for record_id, row in enumerate(records)
    ]
    ddl = f"record_id bigint, tail_number string, {RAW_DDL}"
    return aircraft_delay_chains(create_df(spark, records_with_ids, ddl))


def test_aircraft_chains_handle_corrections_gaps_and_diversions(spark):
    records = [
        make_aircraft_leg("T1", "AAA", "BBB", 20, 60, carrier_delay=60),
        make_aircraft_leg("T1", "DDD", "BBB", 21, 99, nas_delay=99),
        make_aircraft_leg(" t1", "BBB", "CCC", 23, 50, late_aircraft_delay=50)
        | {"cancelled": None},
        *[make_aircraft_leg("T1", "CCC", "AAA", 25, 40, late_aircraft_delay=40)] * 2,
        make_aircraft_leg("T1", "AAA", "BBB", 20, 60, weather_delay=60),
        make_aircraft_leg("T1", "DDD", "BBB", 21) | {"cancelled": "1"},
        # The leg from AAA to CCC has no record.
        make_aircraft_leg("T1", "CCC", "BBB", 30, 30, late_aircraft_delay=30),
        make_aircraft_leg("T2", "AAA", "BBB", 6) | {"diverted": "1", "arr_delay": None},
        make_aircraft_leg("T2", "BBB", "AAA", 30, 20, late_aircraft_delay=20),
        make_aircraft_leg("T2", "AAA", "BBB", 55, 10, late_aircraft_delay=10),
        make_aircraft_leg(None, "BBB", "AAA", 22, 5, late_aircraft_delay=5),
    ]
    columns = [
        "late_aircraft_delay",
        "tail_number",
        "legs_back",
        "root_origin",
        "root_cause",
    ]
    assert collect_rows(compute_delay_chains(spark, records), *columns) == [
        (10, "T2", 0, "AAA", "untraced"),
        (20, "T2", 1, "AAA", "diversion"),
        (30, "T1", 0, "CCC", "untraced"),
        (40, "T1", 2, "AAA", "weather_delay"),
        (50, "T1", 1, "AAA", "weather_delay"),
    ]
    assert compute_delay_chains(spark, []).collect() == []


def test_delay_propagates_across_days_on_shuttle_route(spark):
    onward_legs = [
        make_aircraft_leg("T1", origin, dest, 2 * n, 30, late_aircraft_delay=n)
        for n, (origin, dest) in enumerate(pairwise("BA" * 20), 1)
    ]
    chains_df = compute_delay_chains(
        spark,
        [*onward_legs, make_aircraft_leg("T1", "A", "B", 0, 30, security_delay=30)],
    )
    expected = [(n, n, "security_delay") for n in range(1, 40)]
    assert (
        collect_rows(chains_df, "late_aircraft_delay", "legs_back", "root_cause")
        == expected
    )


@pytest.mark.parametrize("crowd", [0, 500])
def test_carryover_counts_leg_versions_but_skips_duplicates_and_incomplete_records(
    spark, crowd
):
    records = []
    for number in range(1000):
        records += [
            make_leg(number, "AAA", "BBB", 6, 30),
            make_leg(number, "BBB", "CCC", 9),
        ]
    inbound, onward = records[:2]
    records += [onward | {"dep_time": str(2 + n)} for n in range(crowd)] + [
        onward
    ] * crowd

    # Inject dirty data: duplicates, a zero-padded flight number, a conflicting arrival and nulls.
    key_columns = [
        "fl_date",
        "op_unique_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
    ]
    records += [
        onward | {name: None}
        for name in (*key_columns, "crs_dep_time", "dep_delay", "arr_delay")
    ]
    records += [
        *records[:20],
        onward | {"op_carrier_fl_num": "000"},
        inbound | {"arr_delay": "-5"},
    ]
    expected_legs = 1000 + crowd + 1
    result_df = delay_carryover(create_raw_df(spark, records))
    assert collect_rows(result_df) == [
        ("XA", expected_legs, expected_legs, expected_legs, 10 * expected_legs)
    ]
