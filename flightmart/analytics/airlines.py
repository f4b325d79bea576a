"""Airline comparisons by punctuality, delay cause and cancellation rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    avg,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from flightmart.functions.flights import late_flag, month_start, positive_part
from flightmart.functions.parsing import parse_date, parse_number
from flightmart.operators.projection import select_from_distinct
from flightmart.operators.quantiles import build_histogram
from flightmart.plans.models import (
    compute_airline_delay_per_airport,
    get_hubs,
    with_location,
)
from flightmart.schemas import CARRIER, DELAY_CAUSES, ORIGIN, RAW_COLUMNS

# Maps each cancellation_code value to its reason.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}


def monthly_punctuality(flights: DataFrame) -> DataFrame:
    """Return each airline's monthly late-departure share, rank and previous month's share."""
    monthly_stats = (
        flights.dropna(subset=[CARRIER, "fl_date"])
        .groupBy(CARRIER, month_start())
        .agg(
            F.count("*").alias("flights"),
            avg(late_flag()).alias("late_share"),
            avg("dep_delay").alias("avg_dep_delay"),
        )
    )
    carrier_window = Window.partitionBy(CARRIER).orderBy("month_start")
    has_prev_month = lag("month_start").over(carrier_window) == add_months(
        "month_start", -1
    )
    return monthly_stats.select(
        "*",
        rank()
        .over(Window.partitionBy("month_start").orderBy("late_share"))
        .alias("month_rank"),
        when(has_prev_month, lag("late_share").over(carrier_window)).alias(
            "previous_late_share"
        ),
    )


def ranking_per_airport(
    flights: DataFrame, airports: DataFrame, min_flights: int = 20
) -> DataFrame:
    """Rank the airlines with at least ``min_flights`` at each airport by mean departure delay."""
    delays = compute_airline_delay_per_airport(
        flights.dropna(subset=[CARRIER, "dep_delay"])
    )
    rank_window = Window.partitionBy("airport").orderBy(
        "average_departure_delay", "airline"
    )
    eligible = delays.filter(col("flights") >= min_flights)
    return with_location(
        eligible.withColumn("airline_rank", row_number().over(rank_window)), airports
    )


def best_airline_margins(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the least-delayed airline's margin over the runner-up at each hub, with a z-score.

    The model has no minimum sample size, so the lead may not be statistically significant.
    ``z_score`` is ``margin`` divided by its standard error (Welch's); below about 2, the ranking
    could be due to chance. It is null if either airline has only one non-null delay or if both have
    zero variance.
    """
    airline_stats = flights.groupBy(
        col(ORIGIN).alias("airport"), col(CARRIER).alias("airline")
    ).agg(
        F.count("*").alias("departures"),
        F.count("dep_delay").alias("flights"),
        avg("dep_delay").alias("mean"),
        try_divide(var_samp("dep_delay"), F.count("dep_delay")).alias("squared_error"),
    )
    airport_window = Window.partitionBy("airport")
    rank_window = airport_window.orderBy(
        asc_nulls_last("mean"), asc_nulls_last("airline")
    )
    margin = lead("mean").over(rank_window) - col("mean")
    std_error = sqrt(lead("squared_error").over(rank_window) + col("squared_error"))
    ranked = airline_stats.withColumns(
        {
            "flights_from": F.sum("departures").over(airport_window),
            "rank": row_number().over(rank_window),
            "runner_up": lead("airline").over(rank_window),
            "margin": margin,
            "z_score": try_divide(margin, std_error),
        }
    )
    return get_hubs(with_location(ranked.filter("rank = 1"), airports)).select(
        "airport", "location", "airline", "flights", "runner_up", "margin", "z_score"
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Return each airline's delayed flights, delay minutes and share of minutes by cause."""
    totals = flights.groupBy(CARRIER).agg(
        *[count_if(col(cause) > 0).alias(f"{cause}_flights") for cause in DELAY_CAUSES],
        *[F.sum(positive_part(cause)).alias(cause) for cause in DELAY_CAUSES],
    )
    total_minutes = sum(col(cause) for cause in DELAY_CAUSES)
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            col(f"{cause}_flights").alias("flights"),
            col(cause).alias("delay_minutes"),
            try_divide(cause, total_minutes).alias("minutes_share"),
        )
        for cause in DELAY_CAUSES
    ]
    return totals.select(CARRIER, inline(array(*cause_structs)))


def cancellation_rates(raw_flights: DataFrame) -> DataFrame:
    """Count cancellations (by reason) and diversions per airline and month."""
    code = col("cancellation_code")
    columns = {
        CARRIER: col(CARRIER),
        "fl_date": parse_date("fl_date"),
        "cancelled": parse_number("cancelled"),
        "diverted": parse_number("diverted"),
        # Null out unknown codes to avoid shuffling the long free text this column can contain.
        "cancellation_code": when(code.isin(*CANCELLATION_REASONS), code),
    }
    records = (
        select_from_distinct(raw_flights, RAW_COLUMNS, columns)
        .dropna(subset=[CARRIER, "fl_date"])
        .filter(col("cancelled").isin(0, 1) & col("diverted").isin(0, 1))
    )
    is_cancelled = col("cancelled") == 1
    return records.groupBy(CARRIER, month_start()).agg(
        F.count("*").alias("flights"),
        count_if(is_cancelled).alias("cancelled_flights"),
        count_if(~is_cancelled & (col("diverted") == 1)).alias("diverted_flights"),
        *[
            count_if(is_cancelled & (code == reason_code)).alias(f"by_{reason}")
            for reason_code, reason in CANCELLATION_REASONS.items()
        ],
        count_if(is_cancelled & code.isNull()).alias("by_other"),
        avg("cancelled").alias("cancelled_share"),
    )


def delay_vs_peers(flights: DataFrame) -> DataFrame:
    """Compare each airline's departure delay with other airlines' at the same airport and day.

    Peer totals are the airport's daily totals minus the airline's own, which avoids a self-join.
    """
    airport_day_key = [ORIGIN, "fl_date"]
    valid_flights = flights.dropna(subset=[*airport_day_key, CARRIER, "dep_delay"])
    bins = build_histogram(valid_flights, [*airport_day_key, CARRIER], "dep_delay")
    count = col("frequency")
    delay = col("dep_delay")
    peer_mean = col("peer_mean")
    for prefix, keys in (
        ("all", airport_day_key),
        ("own", [*airport_day_key, CARRIER]),
    ):
        window = Window.partitionBy(*keys)
        bins = bins.withColumns(
            {
                f"{prefix}_flights": F.sum(count).over(window),
                f"{prefix}_minutes": F.sum(count * delay).over(window),
            }
        )
    peer_mean_expr = try_divide(
        col("all_minutes") - col("own_minutes"), col("all_flights") - col("own_flights")
    )
    return (
        bins.withColumn("peer_mean", peer_mean_expr)
        .dropna(subset="peer_mean")
        .groupBy(CARRIER)
        .agg(
            F.sum(count).alias("flights"),
            (F.sum(count * delay) / F.sum(count)).alias("own_delay"),
            (F.sum(count * peer_mean) / F.sum(count)).alias("peer_delay"),
            F.sum(when(delay < peer_mean, count).otherwise(0)).alias("better_flights"),
        )
    )
