"""Exact nearest-neighbour search on the globe, at any distance and any point density.

Points are sorted along a Z-order curve. A point's neighbours on the curve give an upper bound on the distance
to its nearest neighbour, and it then probes a grid whose cell size matches that search radius. No other point
can share a much smaller cell with it, or one would be adjacent on the curve. So only a bounded number of points
probe any one cell, and the number of candidate pairs grows linearly rather than quadratically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import AXES, great_circle_km, squared_length, unit_vector
from pitwall.operators.joins import join_skewed
from pitwall.operators.walks import with_running_columns
from pitwall.scratch import materialize

# Unit vectors are snapped to a lattice of 2**36 steps per Earth radius, about a tenth of a millimetre each.
_LATTICE_STEPS = 2**36
# Snapping changes a distance by less than two steps, and a comparison involves two distances.
_TOLERANCE_STEPS = 4
# A lattice coordinate has 38 bits, so the Z-order key takes two words of 3 x 19 bits.
_WORD_BITS = 19


def nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return (id, nearest_id, distance_km) for each (id, latitude, longitude) row. IDs must be unique.

    Points that snap to the same lattice position are treated as colocated, with ties broken by smallest ID.
    A point with no neighbour gets nulls.
    """
    snapped_df = materialize(
        points.select(
            F.struct("id", "latitude", "longitude").alias("point"),
            *(
                F.round((value + 1) * _LATTICE_STEPS).cast("bigint").alias(axis)
                for axis, value in unit_vector().items()
            ),
        )
    )
    grouped_df = snapped_df.groupBy(*AXES).agg(
        F.min("point").alias("first"), F.count("*").alias("occupants")
    )
    positions = materialize(
        grouped_df.withColumn(
            "curve", F.struct(_z_order_word(_WORD_BITS), _z_order_word(0), *AXES)
        )
    )
    fallback_df = positions.select(F.col("first").alias("point"))
    candidates = (
        _pairs_within_positions(snapped_df, positions)
        .unionByName(_pairs_between_positions(positions))
        .unionByName(fallback_df, allowMissingColumns=True)
    )
    distance = great_circle_km("point", "other").alias("distance_km")
    candidate = F.when(
        F.isnotnull("other"), F.struct(distance, F.col("other.id").alias("nearest_id"))
    )
    nearest_df = candidates.groupBy(F.col("point.id").alias("id")).agg(
        F.min(candidate).alias("best")
    )
    return nearest_df.select("id", "best.nearest_id", "best.distance_km")


def _pairs_within_positions(snapped_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Pair the first point at each shared position with every other point there, in both directions."""
    colocated_df = join_skewed(
        snapped_df, positions.filter("occupants > 1").drop("curve"), AXES
    ).filter("point.id <> first.id")
    return colocated_df.select(
        F.stack(F.lit(2), "point", "first", "first", "point").alias("point", "other")
    )


def _pairs_between_positions(positions: DataFrame) -> DataFrame:
    """Pair each point at an unshared position with the first point of every position within its search radius."""
    radius = (
        F.ceil(
            F.least(
                _lattice_distance(F.col("previous")),
                _lattice_distance(F.col("following")),
            )
        )
        + _TOLERANCE_STEPS
    )
    query_points = materialize(
        with_running_columns(positions, [], "curve", is_stored=True)
        .filter((F.col("occupants") == 1) & radius.isNotNull())
        .select(
            F.col("first").alias("point"),
            F.struct(*AXES).alias("origin"),
            radius.alias("reach"),
        )
        # Cell sizes are powers of four and at least twice the radius, so two cells per axis cover the search area.
        .withColumn(
            "edge_bits", (2 * F.ceil(F.log2(2 * F.col("reach")) / 2)).cast("int")
        )
    )

    probes = query_points
    for axis in AXES:
        first, last = (
            _cell_index(F.col("origin")[axis] + sign * F.col("reach"))
            for sign in (-1, 1)
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(first, last)))
    probes = probes.select(
        "point", "origin", "reach", F.xxhash64("edge_bits", *AXES).alias("cell")
    )

    grid_levels = [
        bits for (bits,) in query_points.select("edge_bits").distinct().collect()
    ]
    grid_index = positions.withColumn(
        "edge_bits", F.explode(F.lit(grid_levels).cast("array<int>"))
    ).select(
        F.col("first").alias("other"),
        *AXES,
        F.xxhash64("edge_bits", *(_cell_index(F.col(axis)) for axis in AXES)).alias(
            "cell"
        ),
    )
    is_in_radius = (F.col("other.id") != F.col("point.id")) & (
        _lattice_distance(F.col("origin")) <= F.col("reach")
    )
    return (
        join_skewed(grid_index, probes, "cell")
        .filter(is_in_radius)
        .select("point", "other")
    )


def _z_order_word(lowest_bit: int) -> Column:
    """Interleave one word's bits of the three coordinates. Parsing binary digits as octal spaces them three bits apart."""
    spread_bits = (
        F.conv(
            F.bin(F.shiftright(axis, lowest_bit).bitwiseAND(2**_WORD_BITS - 1)), 8, 10
        )
        for axis in AXES
    )
    return sum(
        F.shiftleft(bits.cast("bigint"), offset)
        for offset, bits in enumerate(spread_bits)
    )


def _cell_index(coordinate: Column) -> Column:
    return F.call_function("shiftright", coordinate, F.col("edge_bits"))


def _lattice_distance(position: Column) -> Column:
    return F.sqrt(
        squared_length((F.col(axis) - position[axis]).cast("double") for axis in AXES)
    )
