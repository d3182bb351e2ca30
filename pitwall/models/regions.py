"""Cluster circuits into geographic regions using spherical k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import AXES, chord_length, unit_vector
from pitwall.plans.geography import get_circuit_positions
from pitwall.scratch import materialize

Position = tuple[float, float]

# The initial fit rounds coordinates to whole degrees: at most about 65,000 weighted points, so few partitions suffice.
_COARSE_PARTITIONS = 4
# Clustering has converged once every centre is within this distance of the mean of its circuits.
_CONVERGENCE_KM = 25.0
# Positions closer than this can't be the centres of different regions.
_DISTINCT_KM = 0.001
_MAX_ITERATIONS = 200


def learn_regions(circuits: DataFrame, k: int = 12, seed: int = 0) -> DataFrame:
    """Assign each circuit to the nearest of `k` cluster centres (fewer only if there are fewer distinct positions)."""
    points = materialize(get_circuit_positions(circuits).withColumns(unit_vector()))
    centres = _refine_centres(points, _fit_coarse_centres(points, k, seed), k)
    latitudes, longitudes = (F.lit(list(coordinates)) for coordinates in zip(*centres))
    return _assign_nearest_centre(points, centres).select(
        "circuit_id",
        "region_no",
        F.get(latitudes, "region_no").alias("centre_latitude"),
        F.get(longitudes, "region_no").alias("centre_longitude"),
    )


def _fit_coarse_centres(points: DataFrame, k: int, seed: int) -> list[Position]:
    """Run the many early k-means iterations on a small aggregate, partitioned and sorted deterministically."""
    if k == 1 or points.isEmpty():
        return [(0.0, 0.0)]
    coordinate_cols = ("latitude", "longitude")
    coarse = (
        points.groupBy(*(F.round(name).alias(name) for name in coordinate_cols))
        .count()
        .repartition(_COARSE_PARTITIONS, *coordinate_cols)
        .sortWithinPartitions(*coordinate_cols)
        .withColumn("features", array_to_vector(F.array(*unit_vector().values())))
    )
    model = KMeans(
        k=k,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="count",
        maxIter=50,
        tol=1e-6,
    ).fit(coarse)
    return sorted(_to_position(centre) for centre in model.clusterCenters())


def _refine_centres(
    points: DataFrame, centres: list[Position], k: int
) -> list[Position]:
    """Run k-means on all points until convergence, reseeding missing or empty clusters from outlying points."""
    for _ in range(_MAX_ITERATIONS):
        regions = (
            _assign_nearest_centre(points, centres)
            .groupBy("region_no")
            .agg(
                F.array(*(F.sum(axis) for axis in AXES)).alias("direction"),
                F.max("squared_chord").alias("spread"),
                F.max_by(
                    F.struct("latitude", "longitude"),
                    F.struct("squared_chord", "circuit_id"),
                ).alias("outlier"),
            )
            .collect()
        )
        means = {
            region["region_no"]: _to_position(region["direction"]) for region in regions
        }
        by_spread_desc = sorted(
            ((region["spread"], tuple(region["outlier"])) for region in regions),
            reverse=True,
        )
        outliers = [
            outlier
            for spread, outlier in by_spread_desc
            if spread > chord_length(_DISTINCT_KM) ** 2
        ]
        reseeded = outliers[: k - len(means)]
        shifts = [
            math.dist(_to_unit_vector(centres[index]), _to_unit_vector(mean))
            for index, mean in means.items()
        ]
        if not regions or (
            len(means) == len(centres)
            and not reseeded
            and max(shifts) <= chord_length(_CONVERGENCE_KM)
        ):
            return centres
        centres = sorted([*means.values(), *reseeded])
    raise RuntimeError(f"The regions did not settle in {_MAX_ITERATIONS} passes")


def _assign_nearest_centre(points: DataFrame, centres: Sequence[Position]) -> DataFrame:
    """Add the index of each point's nearest centre as `region_no`, and the squared Euclidean distance to it."""
    distances = (
        F.expr(
            " + ".join(
                f"pow({axis} - ({value}D), 2)"
                for axis, value in zip(AXES, _to_unit_vector(centre))
            )
        )
        for centre in centres
    )
    return (
        points.withColumn("distances", F.array(*distances))
        .withColumn("squared_chord", F.array_min("distances"))
        .withColumn(
            "region_no",
            (F.array_position("distances", F.col("squared_chord")) - 1).cast("int"),
        )
    )


def _to_unit_vector(position: Position) -> tuple[float, float, float]:
    latitude, longitude = map(math.radians, position)
    return (
        math.cos(latitude) * math.cos(longitude),
        math.cos(latitude) * math.sin(longitude),
        math.sin(latitude),
    )


def _to_position(direction: Sequence[float]) -> Position:
    """Convert a vector to (latitude, longitude), rounded to six decimals to remove summation-order noise."""
    x, y, z = direction
    return round(math.degrees(math.atan2(z, math.hypot(x, y))), 6), round(
        math.degrees(math.atan2(y, x)), 6
    )
