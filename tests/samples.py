"""Test data builders and assertion helpers. All airports, carriers and flights are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightmart.schemas import (
    AIRPORTS,
    FLIGHTS,
    MEASURES,
    RAW_COLUMNS,
    RAW_DDL,
    REPORT_DDL,
    Table,
)
from flightmart.sources.scratch import create_literal_df


def make_record(
    number: int = 1, origin: str | None = "AAA", dest: str | None = "BBB", **values
) -> dict:
    """Build a raw record for a completed, valid flight. ``values`` override the defaults."""
    row = dict.fromkeys(RAW_COLUMNS, "1") | dict.fromkeys(MEASURES, "10.0")
    row.update(
        fl_date="2024-01-01", op_unique_carrier="XA", op_carrier_fl_num=f"{number}.0"
    )
    row.update(cancelled="0", diverted="0", cancellation_code=None)
    for endpoint, code in (("origin", origin), ("dest", dest)):
        row[endpoint] = code
        row[f"{endpoint}_city_name"], row[f"{endpoint}_state_nm"] = (
            f"{code} City, ST",
            f"{code} State",
        )
    return row | values


def make_report(report_id: int, offset_minutes: float, **values) -> dict:
    """Build a flight report timestamped ``offset_minutes`` after the start of 2024."""
    reported_at = datetime(2024, 1, 1) + timedelta(minutes=offset_minutes)
    return make_record(**values) | {"report_id": report_id, "reported_at": reported_at}


def flight(
    flight_id: int, origin: str | None = "AAA", dest: str | None = "BBB", **values
) -> dict:
    """Build a flight table row, the cleaned equivalent of ``make_record(flight_id)``."""
    row = dict.fromkeys(MEASURES, 10)
    row.update(id=flight_id, fl_date=date(2024, 1, 1), op_unique_carrier="XA")
    row.update(
        op_carrier_fl_num=str(flight_id), origin_airport_id=origin, dest_airport_id=dest
    )
    return row | values


def make_flights_with_delays(
    origin: str | None,
    dest: str | None,
    carrier: str | None,
    delays: Iterable,
    **values,
) -> list[dict]:
    """Build one flight per departure delay for a single service, with ids starting at 1."""
    shared_values = {"op_unique_carrier": carrier, "op_carrier_fl_num": "1", **values}
    return [
        flight(n, origin, dest, dep_delay=delay, **shared_values)
        for n, delay in enumerate(delays, 1)
    ]


def day(number: int) -> date:
    """Return the date of day ``number`` of 2024, where day 1 is January 1."""
    return date(2023, 12, 31) + timedelta(number)


def airport(code: str, **values) -> dict:
    """Build an airport dimension row whose city and state match ``make_record``."""
    return {"id": code, "city": f"{code} City", "state": f"{code} State"} | values


def _make_example_record(
    number: int, origin: str, dest: str, carrier: str, delay: str, **values
) -> dict:
    return make_record(
        number, origin, dest, op_unique_carrier=carrier, dep_delay=delay, **values
    )


# Small enough to verify by hand. Only the first nine records remain after cleaning.
WORKED_EXAMPLE = [
    _make_example_record(1, "AAA", "BBB", "XA", "10.0"),
    _make_example_record(2, "AAA", "CCC", "XA", "-4.0"),
    _make_example_record(3, "AAA", "BBB", "XB", "3.9"),
    _make_example_record(4, "BBB", "AAA", "XA", "0.0"),
    _make_example_record(5, "BBB", "AAA", "XB", "-3.9"),
    _make_example_record(6, "CCC", "GGG", "XB", "1.0"),
    _make_example_record(7, "DDD", "AAA", "XC", "20.0"),
    _make_example_record(8, "EEE", "AAA", "XC", "5.0"),
    _make_example_record(9, "FFF", "AAA", "XD", "99.0"),
    _make_example_record(
        10, "AAA", "BBB", "XA", "10.4", op_carrier_fl_num="1", dep_time="2"
    ),
    _make_example_record(11, "AAA", "HHH", "XA", "1.0", cancelled="1"),
    _make_example_record(12, "AAA", "HHH", "XA", "1.0", diverted="1"),
    _make_example_record(13, "AAA", "III", "XA", "1.0", op_carrier_fl_num=None),
    _make_example_record(
        14, "AAA", "JJJ", "XA", "1.0", taxi_out="-1.0", distance="-5.0"
    ),
]


def create_df(spark: SparkSession, rows: Iterable[Mapping], ddl: str) -> DataFrame:
    columns = Table("sample", ddl).schema.names
    return create_literal_df(
        spark, [[row[name] for name in columns] for row in rows], ddl
    )


def create_raw_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, records, RAW_DDL)


def create_report_df(spark: SparkSession, reports: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, reports, REPORT_DDL)


def create_flight_df(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, flights, FLIGHTS.ddl)


def create_airport_df(spark: SparkSession, *codes: str) -> DataFrame:
    return create_df(spark, map(airport, codes), AIRPORTS.ddl)


def to_csv_lines(
    records: Iterable[Mapping],
    columns: Sequence[str] = RAW_COLUMNS,
    quote_all: bool = False,
) -> list[str]:
    """Serialize records as CSV lines, starting with a header."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    )
    writer.writerows(
        [columns, *([row.get(name) for name in columns] for row in records)]
    )
    return buffer.getvalue().splitlines()


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted ascending with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def assert_rows(df: DataFrame, expected: Sequence[tuple], *columns: str) -> None:
    """Assert that ``collect_rows`` returns ``expected``, rounding floats to 9 decimal places."""

    def round_floats(row: tuple) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    assert list(map(round_floats, collect_rows(df, *columns))) == list(
        map(round_floats, expected)
    )
