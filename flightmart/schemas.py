"""Schemas for raw and cleaned flight records, and the data mart's core table definitions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Columns of a raw flight record, in the order of the yearly source file. All are strings.
RAW_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "origin_city_name",
    "origin_state_nm",
    "dest",
    "dest_city_name",
    "dest_state_nm",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
RAW_AIRPORT_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name.startswith(("origin", "dest"))
)

CARRIER = "op_unique_carrier"
FLIGHT_NUMBER = "op_carrier_fl_num"
ORIGIN = "origin_airport_id"
DEST = "dest_airport_id"

# A flight was completed if both flags are 0.
FLAGS = ("cancelled", "diverted")

# Natural key of a flight. Not guaranteed to be unique in either the sources or the flight table.
FLIGHT_KEY = ("fl_date", CARRIER, FLIGHT_NUMBER, ORIGIN, DEST)

# Minutes of arrival delay by cause; "nas" is the National Airspace System.
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Whole minutes, except for distance, which is in miles.
MEASURES = (
    "dep_delay",
    "taxi_out",
    "taxi_in",
    "arr_delay",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
    *DELAY_CAUSES,
)

# A flight can depart or arrive early; no other measure can be negative.
NON_NEGATIVE_MEASURES = tuple(
    name for name in MEASURES if name not in ("dep_delay", "arr_delay")
)

FLIGHT_COLUMNS = (*FLIGHT_KEY, *MEASURES)

RAW_DDL = ", ".join(f"{name} string" for name in RAW_COLUMNS)
REPORT_DDL = f"report_id bigint, reported_at timestamp_ntz, {RAW_DDL}"
FLIGHT_KEY_DDL = "fl_date date, " + ", ".join(
    f"{name} string" for name in FLIGHT_KEY[1:]
)
FLIGHT_DDL = f"{FLIGHT_KEY_DDL}, " + ", ".join(f"{name} int" for name in MEASURES)


@dataclass(frozen=True)
class Table:
    """A table definition. Setting ``date_column`` enables reading and overwriting by date."""

    name: str
    ddl: str
    date_column: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


AIRPORTS = Table("airports_table", "id string, city string, state string")
FLIGHTS = Table("silver_table", f"id bigint, {FLIGHT_DDL}", date_column="fl_date")
