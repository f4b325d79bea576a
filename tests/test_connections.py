"""Tests that connection counts match a brute-force self-join for different layover windows."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from random import Random

import pytest

from flightmart.analytics.connections import missed_connections
from tests.samples import create_raw_df, make_record, collect_rows


@pytest.mark.parametrize(("shortest", "longest"), [(45, 120), (30, 30), (10, 90)])
def test_running_sums_match_brute_force_join(spark, shortest, longest):
    rng = Random(longest)
    records = []
    arrivals = []
    departures = []
    for number in range(400):
        origin, dest = rng.choices(["HUB", "HUB", "AAA", "BBB", ""], k=2)
        dep_minute = rng.randrange(1200, 1700)
        duration = rng.randrange(1, 90)
        dep_delay = rng.randrange(-10, 60)
        arr_delay = rng.randrange(-20, 120)
        day, minute_of_day = divmod(dep_minute, 24 * 60)
        times = {
            "crs_elapsed_time": duration,
            "dep_delay": dep_delay,
            "arr_delay": arr_delay,
        }
        times |= {
            "fl_date": f"1969-12-{30 + day}",
            "crs_dep_time": minute_of_day // 60 * 100 + minute_of_day % 60,
        }
        records.append(
            make_record(
                number, origin, dest, **{name: str(times[name]) for name in times}
            )
        )
        departures.append((origin, dest, dep_minute, dep_minute + dep_delay))
        arrivals.append(
            (dest, origin, dep_minute + duration, dep_minute + duration + arr_delay)
        )

    connections, missed = Counter(), Counter()
    for (in_dest, in_origin, sched_arr, actual_arr), (
        out_origin,
        out_dest,
        sched_dep,
        actual_dep,
    ) in product(arrivals, departures):
        if (
            out_origin == in_dest
            and out_dest != in_origin
            and shortest <= sched_dep - sched_arr <= longest
        ):
            connections[in_dest] += 1
            missed[in_dest] += actual_dep - actual_arr < 30

    dirty_records = [
        *records[:50],
        make_record(dep_delay=None),
        make_record(crs_elapsed_time="0"),
    ]
    result_df = missed_connections(
        create_raw_df(spark, records + dirty_records), shortest, longest
    )
    assert collect_rows(result_df, "airport", "connections", "missed") == sorted(
        (airport, count, missed[airport]) for airport, count in connections.items()
    )


@pytest.mark.parametrize("crowd", [0, 400])
def test_connections_are_counted_once_across_time_buckets_with_or_without_skew(
    spark, crowd
):
    rng, records, flights = Random(crowd), [], []
    for number in range(1200):
        origin, dest = rng.choices(["HUB", "AAA", "BBB", ""], k=2)
        dep_minute = rng.randrange(-40_000, 40_000)
        duration = rng.randrange(1, 90)
        dep_delay = rng.choice([-5, 0, 40])
        arr_delay = rng.choice([-10, 30, 90])
        if number < crowd:
            origin, dest = rng.sample(["HUB", dest], 2)
            dep_minute = rng.randrange(-200, 200, 10)
        scheduled_at = datetime(1970, 1, 1) + timedelta(minutes=dep_minute)
        times = {
            "crs_elapsed_time": duration,
            "dep_delay": dep_delay,
            "arr_delay": arr_delay,
        }
        times |= {
            "fl_date": scheduled_at.date(),
            "crs_dep_time": f"{scheduled_at:%H%M}",
        }
        records.append(
            make_record(
                number, origin, dest, **{name: str(times[name]) for name in times}
            )
        )
        flights.append(
            (origin, dest, dep_minute, dep_minute + duration, dep_delay, arr_delay)
        )

    connections, missed = Counter(), Counter()
    for in_origin, in_dest, _, sched_arr, _, arr_delay in flights:
        for out_origin, out_dest, sched_dep, _, dep_delay, _ in flights:
            if (
                out_origin == in_dest
                and out_dest != in_origin
                and 45 <= sched_dep - sched_arr <= 120
            ):
                connections[in_dest] += 1
                missed[in_dest] += sched_dep + dep_delay - sched_arr - arr_delay < 30

    # Inject synthetic bad data: duplicates and records with a missing or unparseable value.
    required_columns = ["op_unique_carrier", "origin", "dest", *times]
    dirty_records = [
        row | {name: None} for row, name in product(records[:5], required_columns)
    ]
    dirty_records += [*records[:50], *(records[0] | {name: "n/a"} for name in times)]
    result_df = missed_connections(create_raw_df(spark, records + dirty_records))
    assert collect_rows(result_df, "airport", "connections", "missed") == sorted(
        (airport, count, missed[airport]) for airport, count in connections.items()
    )
