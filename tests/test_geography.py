"""Tests for nearest-circuit search and distance clustering against a brute-force pairwise reference."""

import numpy as np
import pytest

from pitwall.plans.geography import (
    get_circuit_positions,
    cluster_circuits_by_distance,
    find_nearest_circuits,
)
from tests.comparison import to_multiset, to_tuples
from tests.rows import make_df, make_records
from tests.sphere import pairwise_distances_km, to_unit_vectors

NAN = float("nan")
MILLIMETRE_KM = 1e-6


def make_edge_case_positions() -> np.ndarray:
    """Return sparse, dense, polar, antimeridian and duplicate positions, and clusters just in or out of range."""
    rng = np.random.default_rng(3)

    def sample_around(
        latitude: float, longitude: float, spread_degrees: float, count: int
    ) -> np.ndarray:
        return [latitude, longitude] + rng.uniform(
            -spread_degrees, spread_degrees, (count, 2)
        )

    return np.concatenate(
        [
            rng.uniform([-90, -180], [90, 180], (80, 2)),
            sample_around(48, 11, 0.12, 250),
            sample_around(10, 20, 1e-6, 60),
            *(
                sample_around(-30 + offset, 40 + offset, 0.002, 150)
                for offset in (0, 0.0102, 0.0215)
            ),
            sample_around(5, 179.997, 0.003, 6),
            sample_around(5, -179.997, 0.003, 6),
            [[89.997, longitude] for longitude in (-170, -50, 70)],
            [[20 + 0.0089 * step, 60] for step in range(40)],
            [[0, 0]] * 400,
            [[-90, 0], [0.02, 0]],
        ]
    )


def make_circuits_df(spark, positions: np.ndarray):
    rows = [
        (circuit_id, *position)
        for circuit_id, position in enumerate(positions.tolist())
    ]
    return make_df(
        spark,
        "circuits",
        make_records("circuit_id latitude longitude", *rows, *rows[::7]),
    )


def test_selects_minimum_valid_position_per_circuit(spark):
    rows = [
        (1, 5.0, 9.0),
        (1, 5.0, 8.0),
        (1, -91.0, 0.0),
        (1, 6.0, 1.0),
        (2, NAN, 1.0),
        (3, 1.0, None),
        (None, 1, 1),
    ]
    circuits_df = make_df(
        spark, "circuits", make_records("circuit_id latitude longitude", *rows)
    )
    assert to_tuples(get_circuit_positions(circuits_df)) == [(1, 5.0, 8.0)]


@pytest.mark.usefixtures("as_if_large")
def test_nearest_circuits_match_brute_force(spark):
    positions = make_edge_case_positions()
    distances = pairwise_distances_km(
        to_unit_vectors(positions), to_unit_vectors(positions)
    )
    np.fill_diagonal(distances, np.inf)
    ids, nearest_ids, nearest_km = map(
        list,
        zip(
            *sorted(
                to_tuples(find_nearest_circuits(make_circuits_df(spark, positions)))
            )
        ),
    )
    assert ids == list(range(len(positions)))
    assert nearest_km == pytest.approx(distances[ids, nearest_ids], abs=1e-9)
    assert nearest_km == pytest.approx(distances.min(axis=1), abs=MILLIMETRE_KM)
    for circuit_id, nearest_id in zip(ids, nearest_ids):
        assert nearest_id == min(
            set(np.flatnonzero((positions == positions[nearest_id]).all(axis=1)))
            - {circuit_id}
        )


def test_nearest_circuit_search_handles_antipodes_and_single_circuit(spark):
    antipodes = np.array([[30.0, 10.0], [-30.0, -170.0]])
    antipodal_km = pytest.approx(np.pi * 6371)
    assert sorted(
        to_tuples(find_nearest_circuits(make_circuits_df(spark, antipodes)))
    ) == [(0, 1, antipodal_km), (1, 0, antipodal_km)]
    assert to_tuples(find_nearest_circuits(make_circuits_df(spark, antipodes[:1]))) == [
        (0, None, None)
    ]


@pytest.mark.parametrize("radius_km", [1.0, 900.0])
def test_clusters_match_brute_force_connected_components(spark, radius_km):
    positions = make_edge_case_positions()
    adjacency = (
        pairwise_distances_km(to_unit_vectors(positions), to_unit_vectors(positions))
        <= radius_km
    )
    cluster_ids = np.arange(len(positions))
    while (
        (
            min_cluster_ids := np.where(adjacency, cluster_ids, len(cluster_ids)).min(
                axis=1
            )
        )
        != cluster_ids
    ).any():
        cluster_ids = min_cluster_ids
    expected = list(
        zip(
            range(len(cluster_ids)),
            cluster_ids.tolist(),
            np.bincount(cluster_ids)[cluster_ids].tolist(),
        )
    )
    assert to_multiset(
        cluster_circuits_by_distance(make_circuits_df(spark, positions), radius_km)
    ) == to_multiset(expected)
