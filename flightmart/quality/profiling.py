"""Column profiles of raw data and row counts at each cleaning stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, struct, when

from flightmart.functions.flights import (
    flight_validation_rules,
    is_completed,
    parse_flight_key,
    parse_measures,
)
from flightmart.functions.parsing import parse_date, parse_int
from flightmart.functions.rules import all_of
from flightmart.operators.projection import select_once
from flightmart.schemas import (
    CARRIER,
    FLAGS,
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER,
    MEASURES,
    RAW_COLUMNS,
)
from flightmart.sources.scratch import create_literal_df

_NUMERIC_COLUMNS = (FLIGHT_NUMBER, *FLAGS, *MEASURES)


def compute_cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count each carrier's rows remaining after each cleaning stage, in a single scan."""
    parsed = select_once(
        raw, {**parse_flight_key(), **parse_measures(), "completed": is_completed()}
    )
    version_counts = parsed.groupBy("completed", *FLIGHT_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    completed = col("completed")
    row_count = col("copies")
    is_populated = completed & all_of(col(name).isNotNull() for name in FLIGHT_COLUMNS)
    is_valid = all_of(flight_validation_rules().values())
    return version_counts.groupBy(CARRIER).agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(when(completed, row_count).otherwise(0)).alias("completed_rows"),
        F.sum(when(is_populated, row_count).otherwise(0)).alias("filled_rows"),
        count_if(is_populated).alias("distinct_rows"),
        count_if(is_populated & is_valid).alias("valid_rows"),
        count_if(is_populated & ~is_valid).alias("rejected_rows"),
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, exact distinct and unparseable counts, max length and mode per raw column.

    Cells are grouped by column and value first, so each distinct value is measured and parsed once.
    """
    unpivoted = raw.unpivot([], list(RAW_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("cells")
    )
    # Zero-count rows ensure every column appears in the profile even when the input is empty.
    placeholders = create_literal_df(
        raw.sparkSession,
        [(name, None, 0) for name in RAW_COLUMNS],
        "column_name string, value string, cells bigint",
    )
    column_name = col("column_name")
    value = col("value")
    count = col("cells")
    is_unparseable = when(column_name == "fl_date", parse_date("value").isNull()).when(
        column_name.isin(*_NUMERIC_COLUMNS), parse_int("value").isNull()
    )
    non_null_count = when(value.isNotNull(), count).otherwise(0)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("minus_cells"), value))
    )
    return (
        value_counts.union(placeholders)
        .groupBy(column_name)
        .agg(
            F.sum(count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["minus_cells"]).alias("top_count"),
            F.sum(is_unparseable.cast("int") * non_null_count).alias(
                "unreadable_count"
            ),
        )
    )
