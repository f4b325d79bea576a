"""Data quality checks for invalid, inconsistent and outlying flight values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    dayofmonth,
    greatest,
    inline,
    lit,
    month,
    stack,
    struct,
    weekday,
    when,
    year,
)

from flightmart.functions.flights import flight_validation_rules, parse_measures
from flightmart.functions.parsing import MINUTES_PER_DAY, parse_clock, parse_date
from flightmart.operators.integrity import check_violations
from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.projection import select_once
from flightmart.operators.quantiles import build_histogram, with_percentiles
from flightmart.schemas import (
    CARRIER,
    DELAY_CAUSES,
    DEST,
    NON_NEGATIVE_MEASURES,
    ORIGIN,
)
from flightmart.sources.scratch import materialize

# Carriers only break down an arrival delay by cause when it is at least this many minutes.
_MIN_DELAY_FOR_CAUSES = 15

# Maps each clock time to (reference time at the same airport, sign, offset column in minutes).
_CLOCK_TIMES = {
    "dep_time": ("crs_dep_time", +1, "dep_delay"),
    "wheels_off": ("dep_time", +1, "taxi_out"),
    "wheels_on": ("arr_time", -1, "taxi_in"),
    "arr_time": ("crs_arr_time", +1, "arr_delay"),
}


def check_rule_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and negative measure, with the rule's total violation count."""
    violations = materialize(
        check_violations(flights, flight_validation_rules())
        .unpivot(
            ["id", "failed_rules"],
            list(NON_NEGATIVE_MEASURES),
            "measure",
            "measure_value",
        )
        .filter(array_contains("failed_rules", col("measure")))
        .drop("failed_rules")
    )
    # One row per rule, so at most eleven rows are broadcast.
    violation_counts = violations.groupBy("measure").agg(
        count("*").alias("rule_violations")
    )
    return violations.join(broadcast(violation_counts), "measure").select(
        "id", "measure", "measure_value", "rule_violations"
    )


def find_timing_inconsistencies(flights: DataFrame) -> DataFrame:
    """Return recorded durations and delays that disagree with the flight's other measures."""

    def sum_columns(*names: str) -> Column:
        return sum(col(name).cast("bigint") for name in names)

    arr_delay = sum_columns("arr_delay")
    rules = {
        "elapsed": (
            sum_columns("actual_elapsed_time"),
            sum_columns("taxi_out", "air_time", "taxi_in"),
        ),
        "arrival": (
            arr_delay,
            sum_columns("dep_delay", "actual_elapsed_time")
            - sum_columns("crs_elapsed_time"),
        ),
        "causes": (
            arr_delay,
            when(arr_delay >= _MIN_DELAY_FOR_CAUSES, sum_columns(*DELAY_CAUSES)),
        ),
    }
    stack_args = [expr for name, pair in rules.items() for expr in (lit(name), *pair)]
    checks = stack(lit(len(rules)), *stack_args).alias(
        "rule_name", "recorded", "expected"
    )
    return flights.select("id", checks).filter(col("recorded") != col("expected"))


def discarded_column_audit(raw_df: DataFrame) -> DataFrame:
    """Count, per carrier, mismatches between each calendar or clock column and the retained values.

    Cleaning drops these columns without parsing them, but they are the only cross-check on a
    flight's date and delays. A record is ``checked`` for a column if all the values involved parse.
    """
    flight_date = col("fl_date")
    date_parts = {
        "year": year(flight_date),
        "month": month(flight_date),
        "day_of_month": dayofmonth(flight_date),
        "day_of_week": weekday(flight_date) + 1,
    }
    expected = dict(date_parts)
    parsed = parse_measures(date_parts)
    for name, (ref_time, sign, offset) in _CLOCK_TIMES.items():
        parsed |= {
            name: parse_clock(name),
            ref_time: parse_clock(ref_time),
            **parse_measures([offset]),
        }
        expected[name] = col(ref_time) + sign * col(offset).cast("bigint")
    diffs = {name: col(name).cast("bigint") - value for name, value in expected.items()}
    diffs |= {name: diffs[name] % MINUTES_PER_DAY for name in _CLOCK_TIMES}

    parsed_df = select_once(
        raw_df, {"fl_date": parse_date("fl_date"), **parsed}, CARRIER
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(diff).alias("checked"),
            count_if(diff != 0).alias("contradictions"),
        )
        for name, diff in diffs.items()
    ]
    carrier_stats = parsed_df.groupBy(CARRIER).agg(
        array(*column_stats).alias("findings")
    )
    return carrier_stats.select(CARRIER, inline("findings"))


def air_time_outliers(
    flights: DataFrame, min_flights: int = 10, mad_threshold: int = 6
) -> DataFrame:
    """Return flights whose air time is more than ``mad_threshold`` MADs from their route's median.

    The median and median absolute deviation (MAD) are robust to outliers. Both are computed exactly
    from each route's histogram, and only the outlying values are joined back to the flights.
    """
    route_key = [ORIGIN, DEST]
    air_times = flights.select("id", *route_key, "air_time").dropna()
    histogram = with_percentiles(
        build_histogram(air_times, route_key, "air_time"),
        route_key,
        "air_time",
        {"median_air_time": 50},
    )
    deviation = F.abs(col("air_time").cast("bigint") - col("median_air_time"))
    histogram = with_percentiles(
        histogram.withColumn("deviation", deviation),
        route_key,
        "deviation",
        {"median_deviation": 50},
    )
    is_outlier = col("deviation") > mad_threshold * greatest("median_deviation", lit(1))
    outlier_bins = histogram.filter(
        is_outlier & (col("group_size") >= min_flights)
    ).select(*route_key, "air_time", "median_air_time", "median_deviation")
    outliers = air_times.join(
        broadcast_if_small(materialize(outlier_bins)), [*route_key, "air_time"]
    )
    return outliers.select("id", *outlier_bins.columns)
