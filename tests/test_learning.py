"""Tests for the statistical models, using holdout data or closed-form reference solutions."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from flightmart.learning import arrival_delay, block_time, late_departure, queries
from flightmart.learning.effects import estimate_delay_effects
from flightmart.learning.peer_groups import (
    PROFILE_FEATURES,
    build_airport_profiles,
    cluster_airports,
)
from flightmart.schemas import CARRIER, ORIGIN
from tests.awkward import generate_edge_case_tables
from tests.samples import flight, create_flight_df

MODELS = {
    late_departure: "late_probability",
    arrival_delay: "predicted_arr_delay",
    block_time: "recommended_minutes",
}
EDGE_CASE_FLIGHTS = [
    flight(1),
    flight(2, None, None, op_unique_carrier=None, op_carrier_fl_num=None),
    flight(3, "NEW", "aaa", distance=2**31 - 1, taxi_out=-(2**31), dep_delay=2**31 - 1),
]


def held_out(spark, query, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training flights and the scored holdout flights with all source columns."""
    flights = pd.read_parquet(data_dir / "stored_flights.parquet").set_index("id")
    month = pd.to_datetime(flights.fl_date).dt.month
    scored = query(spark, str(data_dir)).toArrow().to_pandas().set_index("id")
    assert scored.index.is_unique and (month[scored.index] >= 10).all()
    return flights[month <= 9], scored.combine_first(flights.loc[scored.index])


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(("data", "least_area"), [("sf0.01", 0.56), ("sf0.1", 0.60)])
def test_late_departure_classifier_meets_minimum_auc_and_is_calibrated(
    spark, data_root, data, least_area
):
    _, scored = held_out(spark, queries.late_departure_classifier, data_root / data)
    assert compute_roc_auc(scored.late_probability, scored.dep_delay > 0) >= least_area
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.08
    )


def test_arrival_delay_regression_beats_constant_offset_baseline(spark, data_root):
    training, scored = held_out(
        spark, queries.arrival_delay_regression, data_root / "sf0.01"
    )
    baseline = scored.dep_delay + (training.arr_delay - training.dep_delay).mean()
    mae = (scored.predicted_arr_delay - scored.arr_delay).abs().mean()
    assert mae <= 0.85 * (baseline - scored.arr_delay).abs().mean()


def test_recommended_block_time_covers_80_percent_of_flights(spark, data_root):
    training, scored = held_out(
        spark, queries.block_time_recommendation, data_root / "sf0.01"
    )

    def compute_pinball_loss(predicted_minutes) -> float:
        residual = scored.actual_elapsed_time - predicted_minutes
        return np.maximum(0.8 * residual, -0.2 * residual).mean()

    assert (
        0.74
        <= (scored.actual_elapsed_time <= scored.recommended_minutes).mean()
        <= 0.86
    )
    baseline_minutes = training.actual_elapsed_time.quantile(0.8)
    assert compute_pinball_loss(
        scored.recommended_minutes
    ) <= 0.3 * compute_pinball_loss(baseline_minutes)


@pytest.mark.parametrize("training", [[], EDGE_CASE_FLIGHTS], ids=["untrained", "odd"])
@pytest.mark.parametrize("model", MODELS, ids=MODELS.values())
def test_every_flight_gets_a_finite_prediction(spark, tmp_path, model, training):
    model.fit(create_flight_df(spark, training), str(tmp_path / "model"))
    scored = model.score(
        create_flight_df(spark, EDGE_CASE_FLIGHTS), str(tmp_path / "model")
    ).collect()
    assert [np.isfinite(row[MODELS[model]]) for row in scored] == [True] * len(
        EDGE_CASE_FLIGHTS
    )


def test_feature_contributions_sum_to_prediction_and_recover_injected_effect(
    spark, tmp_path
):
    rng = Random(1)
    late_rate = {"XA": 0.1, "XB": 0.9}
    rows = []
    for number in range(1500):
        carrier = rng.choice(["XA", "XB"])
        route = rng.sample("ABCDEF", 2)
        day = date(2024, 1, 1 + number % 28)
        delay = int(rng.random() < late_rate[carrier])
        rows.append(
            flight(
                number, *route, op_unique_carrier=carrier, fl_date=day, dep_delay=delay
            )
        )
    model_path = str(tmp_path / "model")
    holdout_df = create_flight_df(spark, rows[1200:] + EDGE_CASE_FLIGHTS)
    late_departure.fit(create_flight_df(spark, rows[:1200]), model_path)

    explained = (
        late_departure.explain(holdout_df, model_path)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    scored = (
        late_departure.score(holdout_df, model_path)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    log_odds = explained.base_log_odds + explained.filter(like="_effect").sum(axis=1)
    assert np.allclose(1 / (1 + np.exp(-log_odds)), scored.late_probability)
    assert np.allclose(explained.late_probability, scored.late_probability)
    with_effect = explained.loc[1200:]
    assert set(with_effect.main_factor) == {"airline"}
    assert ((with_effect.airline_effect > 0) == (with_effect[CARRIER] == "XB")).all()


def test_delay_effects_match_closed_form_ridge_regression(spark):
    rows = generate_edge_case_tables()["stored_flights"]
    flights = pd.DataFrame(rows).dropna(subset=[CARRIER, ORIGIN, "dep_delay"])
    design = pd.get_dummies(
        flights[[CARRIER, ORIGIN]], ["carrier", "airport"], dtype=float
    )
    mean = flights.dep_delay.mean()
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (flights.dep_delay - mean))
    result = estimate_delay_effects(create_flight_df(spark, rows)).collect()
    adjusted_delays = {f"{row.kind}_{row.code}": row.adjusted_delay for row in result}
    assert adjusted_delays == pytest.approx(
        dict(zip(design.columns, mean + effects)), rel=1e-8
    )


@pytest.mark.parametrize("flights", [0, 3])
def test_constant_delay_or_empty_input_yields_no_effects(spark, flights):
    result = estimate_delay_effects(
        create_flight_df(spark, map(flight, range(flights)))
    ).collect()
    assert [row.adjusted_delay for row in result] == ([10.0, 10.0] if flights else [])


def test_airports_are_assigned_to_nearest_centroid(spark, data_root):
    airports = queries.airport_delay_clusters(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    profiles = airports[list(PROFILE_FEATURES)]
    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled.groupby(airports.cluster_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == airports.cluster_id).all()
    assert squared_distances.min(axis=1).sum() <= 0.55 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("delays", "groups"), [([], 0), ([1, 1, 9], 2), ([1] * 9 + [*range(6)], 5)]
)
def test_cluster_count_is_capped_by_number_of_distinct_profiles(spark, delays, groups):
    rows = [
        flight(number, f"A{number}", dep_delay=delay)
        for number, delay in enumerate(delays)
    ]
    result = cluster_airports(
        build_airport_profiles(create_flight_df(spark, rows), min_flights=1)
    ).collect()
    assert len(result) == len(delays)
    assert {row.cluster_id for row in result} == set(range(groups))


def test_null_origin_is_treated_as_unseen_category_and_non_convergence_is_logged(
    spark, tmp_path, caplog
):
    late = [
        flight(n, op_unique_carrier="XB", op_carrier_fl_num="1") for n in range(200)
    ]
    on_time = [flight(n, dep_delay=0, op_carrier_fl_num="1") for n in range(200)]
    late_departure.fit(
        create_flight_df(spark, late + on_time), str(tmp_path / "m"), max_iterations=2
    )
    assert "not converged" in caplog.text
    flights = [flight(1, origin, op_unique_carrier="XB") for origin in (None, "NEW")]
    explained_df = late_departure.explain(
        create_flight_df(spark, flights), str(tmp_path / "m")
    )
    null_origin_row, unseen_origin_row = explained_df.select(
        "airline_effect", "airport_effect"
    ).collect()
    assert null_origin_row == unseen_origin_row
    assert null_origin_row.airline_effect > 0 == null_origin_row.airport_effect
