"""Distance, spatial clustering and entity resolution queries for circuits."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import geography
from pitwall.plans.mart import VenueMart
from pitwall.queries.workspace import create_scratch_layers, load_races_and_circuits
from pitwall.sources.snapshot import load_table


def calendar_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latitude difference and travel distance between consecutive rounds of each racing calendar."""
    return geography.compute_calendar_legs(*load_races_and_circuits(spark, data_dir))


CALENDAR_LEGS_SQL = """
WITH stops AS (
    SELECT regexp_replace(r.url, '/[^/]*$', '') AS calendar, round, circuit_id, latitude, longitude
    FROM races r JOIN circuits USING (circuit_id)
    WHERE race_year > 1978 AND contains(r.url, '/') AND round IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY calendar, round ORDER BY circuit_id, latitude, longitude) = 1
)
SELECT calendar, round, origin.round AS from_round, origin.circuit_id AS from_circuit_id, circuit_id,
       trunc(abs(latitude - origin.latitude))::INT AS lat_diff,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(latitude - origin.latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(origin.latitude)) * sin(radians(longitude - origin.longitude) / 2) ^ 2
       ))) AS distance_km
FROM (SELECT *, lag(stops) OVER (PARTITION BY calendar ORDER BY round) AS origin FROM stops)
WHERE origin IS NOT NULL"""


def nearest_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each circuit's nearest neighbor to identify substitute venues or likely duplicates."""
    return geography.find_nearest_circuits(load_table(spark, data_dir, "circuits"))


def circuit_site_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Cluster nearby circuits, such as different track layouts at one complex, into sites."""
    return geography.cluster_circuits_by_distance(
        load_table(spark, data_dir, "circuits"), radius_km
    )


def circuit_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group circuit IDs that refer to the same venue, linked through shared refs or URLs."""
    return geography.resolve_circuit_identities(load_table(spark, data_dir, "circuits"))


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT a.circuit_id AS source, b.circuit_id AS target FROM circuits a JOIN circuits b USING (url) WHERE url <> ''
    UNION
    SELECT a.circuit_id, b.circuit_id FROM circuits a JOIN circuits b USING (circuit_ref) WHERE circuit_ref <> ''
),
reached AS (
    SELECT DISTINCT circuit_id, circuit_id AS origin FROM circuits WHERE circuit_id IS NOT NULL
    UNION SELECT target, origin FROM reached JOIN links ON source = circuit_id WHERE origin < target
)
SELECT circuit_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY circuit_id"""


def venue_race_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venue data mart and return every race with its venue, plus venues with no races."""
    layers = create_scratch_layers(spark)
    return (
        VenueMart.at(spark, layers.catalog, layers.golden)
        .rebuild(*load_races_and_circuits(spark, data_dir))
        .read()
    )


RACES_AND_VENUES_SQL = f"""
WITH venue_ids AS (SELECT circuit_id, group_id AS venue_id FROM ({IDENTITY_GROUPS_SQL})),
venues AS (
    SELECT venue_id, any_value(name ORDER BY ingestion_date DESC, name DESC) AS venue_name,
           any_value(country ORDER BY ingestion_date DESC, country DESC) AS country,
           any_value(altitude ORDER BY ingestion_date DESC, altitude DESC) AS altitude
    FROM circuits JOIN venue_ids USING (circuit_id) GROUP BY venue_id
),
latest AS (
    SELECT race_id, race_year, round, circuit_id FROM races WHERE race_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY race_id ORDER BY ingestion_date DESC, race_year DESC, round DESC, circuit_id DESC
    ) = 1
)
SELECT * FROM latest LEFT JOIN venue_ids USING (circuit_id) FULL JOIN venues USING (venue_id)"""
