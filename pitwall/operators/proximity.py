"""Exact single-linkage clustering of points within a distance threshold, without comparing all pairs.

Space is divided into grid cells small enough that any two points in a cell are neighbours. Two nearby cells
are linked if any of their points are neighbours. Bounding boxes and one representative point per cell resolve
most cell pairs. The rest are subdivided into smaller boxes, and finally into points, until they are resolved.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import AXES, chord_length, squared_length, unit_vector
from pitwall.operators.components import group_members
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize

# Nearby cells are joined on blocks of this many cells per axis, which bounds the number of cells per join key.
_CELLS_PER_BLOCK = 8
# An unresolved box is split into its points if it has at most this many, otherwise into this many parts per axis.
_SMALL_BOX_POINTS = 32
_PARTS_PER_AXIS = 4


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Return (id, group_id, group_size) for each (id, latitude, longitude) row. IDs must be unique."""
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    max_chord = chord_length(radius_km)
    box_size = 0.999 * max_chord / math.sqrt(3)
    binned_df = materialize(
        points.withColumns(unit_vector()).select(
            "id", *AXES, _grid_box(box_size).alias("box")
        )
    )
    cells = materialize(_summarise_boxes(binned_df))

    pairs = _evaluate_box_pairs(
        _candidate_cell_pairs(cells, max_chord, box_size * _CELLS_PER_BLOCK), max_chord
    )
    edges = pairs.filter("is_linked")
    members = binned_df
    while not (unresolved_df := _unresolved_pairs(pairs)).isEmpty():
        box_size /= _PARTS_PER_AXIS
        members = _split_boxes(members, unresolved_df, box_size)
        pairs = _evaluate_box_pairs(
            _expand_to_child_pairs(unresolved_df, _summarise_boxes(members, "parent")),
            max_chord,
        )
        edges = edges.unionByName(pairs.filter("is_linked"))

    nodes = join_skewed(
        binned_df.select("id", "box"),
        cells.select("box", F.col("summary.id").alias("node")),
        "box",
    )
    return group_members(nodes.drop("box"), edges)


def _grid_box(box_size: float) -> Column:
    return F.struct(
        F.lit(box_size).alias("edge"),
        *(F.rint(F.col(axis) / box_size).alias(axis) for axis in AXES),
    )


def _summarise_boxes(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each box's point count, bounds and representative point (the one with the smallest ID)."""
    summary = F.struct(
        F.min("id").alias("id"),
        F.count("*").alias("points"),
        *(F.min_by(axis, "id").alias(axis) for axis in AXES),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    return members.groupBy("box", *extra_keys).agg(summary.alias("summary"))


def _box_summary_struct() -> Column:
    return F.col("summary").withField("box", F.col("box"))


def _candidate_cell_pairs(
    cells: DataFrame, max_chord: float, block_size: float
) -> DataFrame:
    """Return the unique pairs of cells that may contain neighbours. A cell is identified by its smallest point ID."""
    block_index = cells.select(
        _box_summary_struct().alias("b"),
        *(F.floor(F.col(f"summary.{axis}") / block_size).alias(axis) for axis in AXES),
    )
    # A cell is indexed by its representative point, which may be one cell width further away than its nearest point.
    margin = max_chord + 1.001 * block_size / _CELLS_PER_BLOCK
    probes = cells.select(_box_summary_struct().alias("a"))
    for axis in AXES:
        lower = F.col(f"a.low_{axis}") - margin
        upper = F.col(f"a.high_{axis}") + margin
        probes = probes.withColumn(
            axis,
            F.explode(
                F.sequence(F.floor(lower / block_size), F.floor(upper / block_size))
            ),
        )
    pairs = probes.join(block_index, list(AXES)).filter(F.col("a.id") < F.col("b.id"))
    return pairs.select(
        F.col("a.id").alias("source"), F.col("b.id").alias("target"), "a", "b"
    )


def _evaluate_box_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Drop box pairs more than `max_chord` apart, and flag those whose representative points are within that distance."""
    gaps = (
        F.expr(
            f"greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"
        )
        for axis in AXES
    )
    is_linked = (
        squared_length(F.expr(f"a.{axis} - b.{axis}") for axis in AXES) <= max_chord**2
    )
    sides = (F.struct(f"{side}.box", f"{side}.points").alias(side) for side in "ab")
    nearby_pairs = pairs.filter(squared_length(gaps) <= max_chord**2)
    return materialize(
        nearby_pairs.select("source", "target", *sides, is_linked.alias("is_linked"))
    )


def _unresolved_pairs(pairs: DataFrame) -> DataFrame:
    linked_pairs = pairs.filter("is_linked").select("source", "target").distinct()
    return pairs.join(linked_pairs, linked_pairs.columns, "left_anti")


def _split_boxes(
    members: DataFrame, unresolved_df: DataFrame, box_size: float
) -> DataFrame:
    """Assign each point in an unresolved box to a smaller child box, keeping the previous box as `parent`."""
    boxes_to_split = unresolved_df.select(F.inline(F.array("a", "b"))).distinct()
    point_box = F.struct(F.lit(0.0).alias("edge"), *AXES)
    child_box = F.when(F.col("points") <= _SMALL_BOX_POINTS, point_box).otherwise(
        _grid_box(box_size)
    )
    matched_df = join_skewed(members, boxes_to_split, "box")
    return materialize(
        matched_df.select(
            "id", *AXES, F.col("box").alias("parent"), child_box.alias("box")
        )
    )


def _expand_to_child_pairs(
    unresolved_df: DataFrame, child_boxes: DataFrame
) -> DataFrame:
    """Replace both boxes of each pair with their children. The number of children per box is bounded."""
    pairs = unresolved_df
    for side in "ab":
        parents = pairs.withColumn("parent", F.col(f"{side}.box")).drop(side)
        pairs = parents.join(
            child_boxes.select("parent", _box_summary_struct().alias(side)), "parent"
        ).drop("parent")
    return pairs
