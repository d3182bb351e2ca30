"""Sketch-based estimates and sampling. Results are bounded rather than exact, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import estimates, sampling
from pitwall.queries.workspace import create_scratch_layers, load_races_and_circuits
from pitwall.sources.snapshot import load_table


def approx_distinct_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable sketches per season and use them to estimate distinct circuits and races at three grains."""
    layers = create_scratch_layers(spark)
    sketches = estimates.write_season_sketches(
        *load_races_and_circuits(spark, data_dir), layers.catalog, layers.golden
    )
    return estimates.estimate_distinct_counts(sketches.read())


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude percentiles per season, supplementing gold's min and max for evaluating band thresholds."""
    return estimates.estimate_altitude_percentiles(
        *load_races_and_circuits(spark, data_dir)
    )


def approx_busiest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuits that host at least 1% of all races and therefore cause join skew."""
    return estimates.find_frequent_circuits(load_table(spark, data_dir, "races"))


def sample_dev_races(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Copy a reproducible 10% sample of each season's races, with their circuits, to the development schema."""
    layers = create_scratch_layers(spark)
    races, circuits = load_races_and_circuits(spark, data_dir)
    return sampling.populate_development_schema(
        races, circuits, layers.catalog, layers.exploratory, seed=seed
    )
