"""Repairs inferred from the data and suggested for manual review. No table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, isnull, trim, upper, when

from flightmart.functions.flights import flight_validation_rules
from flightmart.functions.rules import all_of, matching_condition_names
from flightmart.plans.cleaning import parse_flights
from flightmart.plans.models import compute_airport_traffic
from flightmart.schemas import FLIGHT_COLUMNS

# Each identity maps columns to coefficients whose weighted sum is 0. Elapsed time is taxi time plus
# air time, and arrival delay is departure delay plus actual minus scheduled elapsed time.
_TIMING_IDENTITIES = (
    {"taxi_out": 1, "air_time": 1, "taxi_in": 1, "actual_elapsed_time": -1},
    {"dep_delay": 1, "actual_elapsed_time": 1, "crs_elapsed_time": -1, "arr_delay": -1},
)


def airport_code_repairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return airport codes missing from the dimension, with flight counts and a suggested code.

    ``suggested_code`` is the unique known code that matches after trimming and uppercasing. It is
    null if several codes match, or if none does and the dimension needs a new airport.
    """
    traffic = compute_airport_traffic(flights)
    unmatched = traffic.join(airports, col("airport") == col("id"), "left_anti")
    code_lookup = airports.groupBy(_normalize_code("id").alias("tidied")).agg(
        when(count("*") == 1, F.min("id")).alias("suggested_code")
    )
    return unmatched.join(
        code_lookup, _normalize_code("airport") == col("tidied"), "left"
    ).drop("tidied")


def recover_flights(raw: DataFrame) -> DataFrame:
    """Recover records that cleaning drops for one missing timing value derivable from the others.

    Returns the deduplicated repaired flights that pass validation, with ``derived_column`` naming
    the column that was filled in.
    """
    imputed_cols = {}
    for identity in _TIMING_IDENTITIES:
        for name in identity:
            imputed_cols.setdefault(
                name, coalesce(name, _solve_for_unknown(identity, name))
            )
    missing_names = matching_condition_names(
        {name: col(name).isNull() for name in imputed_cols}
    )
    candidates = parse_flights(raw).filter(
        sum(isnull(name).cast("int") for name in imputed_cols) == 1
    )
    repaired = candidates.withColumns(
        {**imputed_cols, "derived_column": get(missing_names, 0)}
    )
    return (
        repaired.dropna(subset=FLIGHT_COLUMNS)
        .filter(all_of(flight_validation_rules().values()))
        .distinct()
    )


def _solve_for_unknown(identity: dict[str, int], unknown_col: str) -> Column:
    known_terms = [
        sign * col(name).cast("long")
        for name, sign in identity.items()
        if name != unknown_col
    ]
    return (-identity[unknown_col] * sum(known_terms)).try_cast("int")


def _normalize_code(code_col: str) -> Column:
    return upper(trim(code_col))
