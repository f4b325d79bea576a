"""Generate a small dataset of the edge cases that the input schemas allow.

It covers nulls, ties, duplicates, hot keys, extreme values and near-identical codes. All data,
including the deliberately corrupted text, is synthetic.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from flightmart.schemas import (
    AIRPORTS,
    DELAY_CAUSES,
    FLAGS,
    FLIGHT_COLUMNS,
    FLIGHTS,
    MEASURES,
    RAW_COLUMNS,
    RAW_DDL,
    REPORT_DDL,
)
from flightmart.sources.datasets import get_table_path
from tests.samples import (
    airport,
    to_csv_lines,
    flight,
    create_df,
    make_record,
    make_report,
)

INPUT_TABLES = {
    "raw_flights": RAW_DDL,
    "flight_csv_lines": "file_name string, line_no bigint, line_text string",
    "flight_reports": REPORT_DDL,
    "stored_flights": FLIGHTS.ddl,
    "stored_airports": AIRPORTS.ddl,
}

_AIRPORT_WEIGHTS = {
    "AAA": 40,
    "BBB": 20,
    "CCC": 10,
    "DDD": 10,
    "EEE": 5,
    "FFF": 5,
    "ZZZ": 5,
}
_AIRPORT_WEIGHTS |= dict.fromkeys(
    ["aaa", "AAA ", " bbb", "", "\uff21X", "\U0001d538X", None], 1
)
_CARRIER_WEIGHTS = {"XA": 40, "XB": 25, "XC": 25, "xa": 2, "XA ": 2, "": 1, None: 2}
_EDGE_CASE_NUMBERS = (
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.0",
    "3e10",
    "1d",
    "0x10",
    "\t5.0",
    "\u0665",
    "--1.0",
    "-0.5",
    "3.7",
    "-7",
    " 12 ",
    "+5.",
    ".5e1",
    "0042.0",
    "2147483647.9",
    "2147483648",
    "-99999",
    "2400",
    "2360",
)
_EDGE_CASE_VALUES = {
    "fl_date": (
        "2024-02-30",
        "2024-1-7",
        "20240107",
        " 2024-01-01",
        "2024-03-10",
        "1999-12-31",
    ),
    "origin_city_name": ("Renamed, ST", "No Comma", "Zürich, A, B", ""),
    "dest_state_nm": ("Other State",),
    "cancellation_code": ("a", "weather " * 300),
    **dict.fromkeys(FLAGS, ("0.0", "1.0", " 0 ", "-0", "0.5", "2", "N", "false")),
    **dict.fromkeys(
        [*MEASURES, "op_carrier_fl_num", "crs_dep_time", "dep_time", "year"],
        _EDGE_CASE_NUMBERS,
    ),
}


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write each input table as several Parquet files. Omitted tables are written empty."""
    for name, ddl in INPUT_TABLES.items():
        df = create_df(spark, tables.get(name, []), ddl)
        df.coalesce(3).write.parquet(get_table_path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = Random(seed)
    airports = [
        airport(code) for code in ("AAA", "BBB", "FFF", "UNUSED", "", "\uff21X")
    ]
    airports += [airport("CCC", city=None), airport("DDD", state=None)]
    airports += [airport("EEE", city="AAA City"), airport("AAA", id="AAA ")]
    return {
        "raw_flights": _generate_records(rng, 2000, date(2023, 12, 30)),
        "flight_csv_lines": _generate_csv_archive(rng),
        "flight_reports": _generate_reports(rng),
        "stored_flights": _generate_stored_flights(rng),
        "stored_airports": airports,
    }


def _weighted_choice(rng: Random, weights: dict):
    return rng.choices(list(weights), list(weights.values()))[0]


def _generate_measures(rng: Random) -> dict[str, int]:
    """Generate consistent measures from few values, so that ties and boundary cases are common."""
    dep_delay = rng.choice([-5, 0, 1, 15, 15, 30, 90])
    taxi_out = rng.choice([0, 15, 30, 45])
    air_time = rng.choice([40, 41, 45])
    scheduled_elapsed = rng.choice([60, 75])
    actual_elapsed = taxi_out + air_time + 5
    return {cause: rng.choice([0, 0, 20]) for cause in DELAY_CAUSES} | {
        "dep_delay": dep_delay,
        "taxi_out": taxi_out,
        "taxi_in": 5,
        "arr_delay": dep_delay + actual_elapsed - scheduled_elapsed,
        "crs_elapsed_time": scheduled_elapsed,
        "actual_elapsed_time": actual_elapsed,
        "air_time": air_time,
        "distance": rng.randrange(100, 900, 50),
    }


def _generate_records(rng: Random, count: int, start_date: date) -> list[dict]:
    """Generate five days of raw records. About 20% share a flight key and 10% are identical."""
    records = []
    for _ in range(count):
        route = _weighted_choice(rng, _AIRPORT_WEIGHTS), _weighted_choice(
            rng, _AIRPORT_WEIGHTS
        )
        row = make_record(rng.choice([1, 2, 9, 10]), *route)
        row["fl_date"] = str(start_date + timedelta(rng.randrange(5)))
        row["op_unique_carrier"] = _weighted_choice(rng, _CARRIER_WEIGHTS)
        if rng.random() < 0.2:
            row = make_record()
        row |= {name: f"{value}.0" for name, value in _generate_measures(rng).items()}
        row["crs_dep_time"] = str(rng.randrange(24) * 100 + rng.choice([0, 15, 30, 45]))
        if rng.random() < 0.1:
            row |= {rng.choice(FLAGS): "1", "cancellation_code": rng.choice("ABCDE")}
        for name in RAW_COLUMNS:
            if rng.random() < 0.02:
                row[name] = rng.choice([None, *_EDGE_CASE_VALUES.get(name, ())])
        records.append(row)
    return records + rng.sample(records, count // 20) + [make_record(2)] * (count // 10)


def _generate_reports(rng: Random) -> list[dict]:
    """Generate reports at 30-minute intervals, so that many are exactly an hour or a day apart."""
    records = _generate_records(rng, 1200, date(2023, 12, 28))
    reports = []
    for report_id, row in zip(rng.sample(range(-50, 5000), len(records)), records):
        in_flight_overrides = {"arr_delay": None} if rng.random() < 0.4 else {}
        reports.append(
            make_report(report_id, 30 * rng.randrange(-100, 100))
            | row
            | in_flight_overrides
        )
    return reports + rng.sample(reports, 100) + reports[:1] * 300


def _generate_stored_flights(rng: Random) -> list[dict]:
    flights = []
    for flight_id in rng.sample(range(-100, 10_000), 3000):
        row = flight(
            flight_id,
            _weighted_choice(rng, _AIRPORT_WEIGHTS),
            _weighted_choice(rng, _AIRPORT_WEIGHTS),
        )
        row["fl_date"] = date(2024, 1, 1) - timedelta(
            rng.randrange(rng.choice([4, 40, 200]))
        )
        row["op_unique_carrier"] = _weighted_choice(rng, _CARRIER_WEIGHTS)
        row["op_carrier_fl_num"] = rng.choice(["1", "1", "2", "10"])
        row |= _generate_measures(rng)
        for name in FLIGHT_COLUMNS:
            if rng.random() < 0.01:
                extreme_values = (
                    (-3, 0, 5000, 2**31 - 1, -(2**31)) if name in MEASURES else ()
                )
                row[name] = rng.choice([None, *extreme_values])
        flights.append(row)
    return flights + [row | {"id": 2**40 + row["id"]} for row in flights[:100]]


def _generate_csv_archive(rng: Random) -> list[dict]:
    records = _generate_records(rng, 300, date(2025, 1, 30))
    shuffled_columns = rng.sample(RAW_COLUMNS, len(RAW_COLUMNS))
    ragged_lines = to_csv_lines(records[200:250])
    records_with_note = [row | {"note": "a, b"} for row in records[150:220]]
    files = {
        "plain.csv": to_csv_lines(records[:100]),
        "again/plain.csv": to_csv_lines(records[:100], shuffled_columns),
        "Quoted [1] 100%.csv": [
            "",
            "  ",
            *to_csv_lines(records[80:160], shuffled_columns, quote_all=True),
        ],
        "remarks.csv": to_csv_lines(
            records_with_note, ["note", "", *shuffled_columns, "note", "Origin"]
        ),
        "_ragged.csv": [
            *ragged_lines,
            "",
            ragged_lines[1] + ",surplus",
            ragged_lines[2].rpartition(",")[0],
            ",,",
        ],
        "lacking.csv": to_csv_lines(records[250:], shuffled_columns[2:]),
        "header only.csv": to_csv_lines([]),
        "blank.csv": ["", " "],
    }
    lines = [
        {"file_name": name, "line_no": 3 * index + 1, "line_text": text}
        for name, file_lines in files.items()
        for index, text in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))
