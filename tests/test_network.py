"""Tests for the graph algorithms against reference solutions on small graphs with edge cases."""

from collections import Counter
from itertools import combinations, pairwise, product
from math import inf
from random import Random

import numpy as np
import pytest

from flightmart.network.communities import communities
from flightmart.network.components import find_carrier_components
from flightmart.network.journeys import shortest_journeys
from flightmart.network.pagerank import pagerank
from tests.samples import flight, create_flight_df, collect_rows


def network(seed: int) -> list[tuple[str, str, int]]:
    """Generate ``(origin, dest, miles)`` edges for a random graph.

    The graph has three loosely connected regions, a directed chain and a disconnected component.
    """
    rng = Random(seed)
    regions = [[f"{region}{number}" for number in range(6)] for region in "ABC"]
    pairs = [rng.sample(rng.choice(regions), 2) for _ in range(90)]
    pairs += [rng.sample(sum(regions, []), 2) for _ in range(15)]
    pairs += [
        *pairwise(["A0", "T1", "T2", "T3", "a0"]),
        ("Y", "Z"),
        ("Z", "Y"),
        ("X", "Y"),
    ]
    return [(origin, dest, rng.randrange(1, 900)) for origin, dest in pairs]


def create_network_df(spark, legs):
    """Create a flights DataFrame from ``legs``, adding a self-loop and rows with null endpoints."""
    edge_cases = [("A0", "A0", 5), (None, "A1", 5), ("LONE", None, 5)]
    rows = [
        flight(n, a, b, distance=miles)
        for n, (a, b, miles) in enumerate([*legs, *edge_cases])
    ]
    return create_flight_df(spark, rows)


def get_airport_codes(legs) -> list[str]:
    return sorted({code for leg in legs for code in leg[:2]})


def modularity(legs, membership: dict[str, str]) -> float:
    internal_edges = sum(
        membership[origin] == membership[dest] for origin, dest, _ in legs
    )
    community_degrees = Counter(membership[code] for leg in legs for code in leg[:2])
    return internal_edges / len(legs) - sum(
        (degree / len(legs) / 2) ** 2 for degree in community_degrees.values()
    )


@pytest.mark.parametrize("legs", [network(1), [("A", "B", 1), ("B", "A", 1)]])
def test_pagerank_matches_random_walk_stationary_distribution(spark, legs):
    codes = get_airport_codes(legs)
    counts = Counter(leg[:2] for leg in legs)
    adjacency = np.array([[counts[origin, dest] for origin in codes] for dest in codes])
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(codes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes)))
    scores = dict(pagerank(create_network_df(spark, legs)).collect())
    assert scores == pytest.approx(dict(zip(codes, expected)), abs=1e-9)


def test_shortest_journeys_match_floyd_warshall(spark):
    legs = [*network(2), ("a0", "FAR", 2**31 - 1)]
    codes = get_airport_codes(legs)
    hops = {}
    miles = {}
    for origin, dest, distance in legs:
        hops[origin, dest], miles[origin, dest] = 1, min(
            distance, miles.get((origin, dest), inf)
        )
    for cost, via, origin, dest in product([hops, miles], codes, codes, codes):
        candidate_cost = cost.get((origin, via), inf) + cost.get((via, dest), inf)
        if origin != dest and candidate_cost < cost.get((origin, dest), inf):
            cost[origin, dest] = candidate_cost
    invalid_legs = [("Z", "A0", 0), ("Z", "B0", -5), ("Z", "C0", None)]
    result_df = shortest_journeys(create_network_df(spark, legs + invalid_legs))
    assert collect_rows(result_df) == sorted(
        (*pair, hops[pair], miles[pair]) for pair in hops
    )


@pytest.mark.parametrize(
    "legs", [network(3), [(a, b, 1) for a, b in pairwise("ABCDEFGHIJKLA")]]
)
def test_no_node_move_or_community_merge_improves_modularity(spark, legs):
    result = communities(create_network_df(spark, legs)).collect()
    membership = {row.airport: row.community for row in result}
    labels = set(membership.values())
    actual_modularity = modularity(legs, membership)
    degrees = Counter(code for leg in legs for code in leg[:2])
    assert {row.airport: row.flights for row in result} == degrees
    assert all(row.modularity == pytest.approx(actual_modularity) for row in result)
    assert all(
        label == min(code for code in degrees if membership[code] == label)
        for label in labels
    )
    assert actual_modularity > 0.3

    moves = [
        membership | {code: label}
        for code, label in product(membership, [*labels, "new"])
    ]
    merges = [
        {
            code: target if label == source else label
            for code, label in membership.items()
        }
        for target, source in combinations(labels, 2)
    ]
    assert (
        max(modularity(legs, candidate) for candidate in moves + merges)
        <= actual_modularity + 0.001
    )


def test_long_chain_forms_single_connected_component(spark):
    codes = Random(4).sample([f"C{number:03}" for number in range(200)], 200)
    result_df = find_carrier_components(
        create_network_df(spark, [(a, b, 1) for a, b in pairwise(codes)])
    )
    assert collect_rows(result_df, "airport", "component", "component_size") == [
        ("A0", "A0", 1),
        *[(code, "C000", 200) for code in sorted(codes)],
    ]


@pytest.mark.parametrize("algorithm", [pagerank, shortest_journeys, communities])
def test_graph_without_edges_returns_no_rows(spark, algorithm):
    assert algorithm(create_network_df(spark, [])).collect() == []
