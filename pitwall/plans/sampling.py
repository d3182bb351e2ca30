"""Stratified sampling of bronze for development, preserving referential integrity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.values import floor_divide
from pitwall.operators.joins import join_skewed
from pitwall.plans.layers import CIRCUITS_TABLE, RACES_TABLE
from pitwall.plans.quality import count_rows_per_circuit
from pitwall.scratch import materialize
from pitwall.session import get_parallelism
from pitwall.sources.tables import Table

_SAMPLING_KEY = ["race_year", "race_id", "circuit_id"]

# Limits a bucket to 1/16 of the average rows per task, even if all races fall in a single season.
_BUCKETS_PER_TASK = 16


def sample_races(
    races: DataFrame, circuits: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(count / `one_in_n`) of each season's distinct races that have a matching circuit.

    Races are selected in seeded hash order, so the sample depends on the seed and not on row order. To avoid
    sorting entire seasons, races are bucketed by the hash's leading bits. Bucket counts determine which buckets
    are included in full, and only the cutoff bucket, where the sample size is reached, is ranked.
    """
    bucket_bits = (_BUCKETS_PER_TASK * get_parallelism(races.sparkSession)).bit_length()
    race_keys = races.select(*_SAMPLING_KEY).dropna().distinct()
    population = (
        materialize(
            join_skewed(
                race_keys,
                count_rows_per_circuit(circuits),
                "circuit_id",
                keyed_like=races,
            )
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), *_SAMPLING_KEY))
        .withColumn("bucket", F.shiftright("lot", 64 - bucket_bits))
    )
    with_cutoffs = join_skewed(
        population, materialize(_find_cutoff_buckets(population, one_in_n)), "race_year"
    )
    rank = F.row_number().over(
        Window.partitionBy("race_year").orderBy("lot", "race_id", "circuit_id")
    )
    cutoff_sample = (
        with_cutoffs.filter("bucket = last_bucket")
        .withColumn("rank", rank)
        .filter("rank <= still_wanted")
    )
    sample = with_cutoffs.filter("bucket < last_bucket").unionByName(
        cutoff_sample.drop("rank")
    )
    return sample.select(*_SAMPLING_KEY, "season_units", "circuit_rows")


def populate_development_schema(
    races: DataFrame,
    circuits: DataFrame,
    catalog: str,
    schema: str,
    one_in_n: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write the sampled races and the circuits they reference as bronze tables in `schema`, and return the sample."""
    spark = races.sparkSession
    sample = materialize(sample_races(races, circuits, one_in_n, seed))
    sampled_races = join_skewed(
        races, sample.select(*_SAMPLING_KEY), _SAMPLING_KEY, "left_semi"
    )
    referenced_circuits = join_skewed(
        circuits, sample.select("circuit_id").distinct(), "circuit_id", "left_semi"
    )
    Table(spark, catalog, schema, RACES_TABLE).overwrite(
        sampled_races.select(*races.columns)
    )
    Table(spark, catalog, schema, CIRCUITS_TABLE).overwrite(
        referenced_circuits.select(*circuits.columns)
    )
    return sample


def _find_cutoff_buckets(population: DataFrame, one_in_n: int) -> DataFrame:
    """Return each season's population size, cutoff bucket and number of rows to sample from that bucket."""
    season_window = Window.partitionBy("race_year")
    counts = population.groupBy("race_year", F.col("bucket").alias("last_bucket")).agg(
        F.count("*").alias("units")
    )
    preceding_count = F.sum("units").over(season_window.orderBy("last_bucket")) - F.col(
        "units"
    )
    sample_size = floor_divide(F.col("season_units") + (one_in_n - 1), one_in_n)
    return (
        counts.withColumn("season_units", F.sum("units").over(season_window))
        .withColumn("still_wanted", sample_size - preceding_count)
        .filter("still_wanted BETWEEN 1 AND units")
    )
