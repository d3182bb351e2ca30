"""Geospatial analysis and entity resolution for circuits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.calendars import extract_calendar_url
from pitwall.functions.geo import great_circle_km, has_valid_position
from pitwall.functions.values import truncated_abs_diff
from pitwall.operators.components import group_members
from pitwall.operators.joins import join_skewed
from pitwall.operators.nearest import nearest_neighbours
from pitwall.operators.proximity import cluster_by_distance
from pitwall.operators.walks import with_running_columns
from pitwall.plans.silver import DEFAULT_RULES, SilverRules, filter_eligible_races


def get_circuit_positions(circuits: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the minimum valid position of each circuit_id that has one, with `agg_exprs` over all its rows."""
    position = F.min(
        F.when(has_valid_position(), F.struct("latitude", "longitude"))
    ).alias("position")
    per_circuit = (
        circuits.filter(F.col("circuit_id").isNotNull())
        .groupBy("circuit_id")
        .agg(position, *agg_exprs)
    )
    return (
        per_circuit.filter(F.col("position").isNotNull())
        .select("*", "position.*")
        .drop("position")
    )


def find_nearest_circuits(circuits: DataFrame) -> DataFrame:
    """Return each circuit's nearest neighbour and the distance to it."""
    return nearest_neighbours(_get_circuit_points(circuits)).withColumnRenamed(
        "id", "circuit_id"
    )


def cluster_circuits_by_distance(
    circuits: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Group circuits into sites by single-linkage clustering, linking those at most `radius_km` apart."""
    return cluster_by_distance(_get_circuit_points(circuits), radius_km).toDF(
        "circuit_id", "site_id", "site_size"
    )


def resolve_circuit_identities(circuits: DataFrame) -> DataFrame:
    """Group circuit IDs into venues: the connected components formed by shared refs or URLs.

    Each ID is linked only to the smallest ID with the same value, so a common value produces a star graph
    instead of an edge for every pair.
    """
    with_id = circuits.filter(F.col("circuit_id").isNotNull()).withColumnRenamed(
        "circuit_id", "source"
    )
    match_keys = with_id.unpivot(
        "source", ["circuit_ref", "url"], "kind", "value"
    ).filter(F.col("value") != "")
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter(F.col("target") < F.col("last"))
    )
    ids = with_id.select(
        F.col("source").alias("id"), F.col("source").alias("node")
    ).distinct()
    return group_members(
        ids, join_skewed(match_keys, shared_keys, ["kind", "value"])
    ).withColumnRenamed("id", "circuit_id")


def compute_calendar_legs(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Compute travel legs between consecutive stops of each calendar. Duplicate rounds use the smallest circuit ID."""
    scheduled = (
        filter_eligible_races(races, rules)
        .filter(F.col("url").contains("/") & F.col("round").isNotNull())
        .select(
            "circuit_id", extract_calendar_url(F.col("url")).alias("calendar"), "round"
        )
    )
    # A circuit has one position here, so all three values come from one row without sorting by a struct.
    stop = F.struct(
        "round",
        F.min("circuit_id").alias("circuit_id"),
        *(
            F.min_by(name, "circuit_id").alias(name)
            for name in ("latitude", "longitude")
        ),
    )
    with_positions = join_skewed(
        scheduled, get_circuit_positions(circuits), "circuit_id"
    )
    stops = with_positions.groupBy("calendar", "round").agg(stop.alias("stop"))
    legs = with_running_columns(stops, ["calendar"], "round", "stop").filter(
        F.col("previous").isNotNull()
    )
    return legs.select(
        "calendar",
        "round",
        F.col("previous.round").alias("from_round"),
        F.col("previous.circuit_id").alias("from_circuit_id"),
        "stop.circuit_id",
        truncated_abs_diff(F.col("stop.latitude"), F.col("previous.latitude")).alias(
            "lat_diff"
        ),
        great_circle_km("previous", "stop").alias("distance_km"),
    )


def _get_circuit_points(circuits: DataFrame) -> DataFrame:
    return get_circuit_positions(circuits).withColumnRenamed("circuit_id", "id")
