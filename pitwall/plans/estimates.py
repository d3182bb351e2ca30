"""Approximate aggregations that merge small, fixed-size sketches instead of shuffling every row."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.sizing import frequent_values
from pitwall.plans.quality import count_rows_per_circuit
from pitwall.plans.silver import DEFAULT_RULES, SilverRules, filter_eligible_races
from pitwall.sources.tables import Table

SKETCH_TABLE = "season_sketches"
PERCENTILES = (5, 25, 50, 75, 95)

# 2**14 HyperLogLog buckets: 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative error of a percentile rank is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def write_season_sketches(
    races: DataFrame,
    circuits: DataFrame,
    catalog: str,
    schema: str,
    rules: SilverRules = DEFAULT_RULES,
) -> Table:
    """Overwrite the sketch table with each season's silver row count and HLL sketches of its circuit and race IDs."""
    eligible_races = filter_eligible_races(races, rules).select(
        "circuit_id", "race_year", "race_id"
    )
    sketches = (
        join_skewed(eligible_races, count_rows_per_circuit(circuits), "circuit_id")
        .groupBy("race_year")
        .agg(
            F.sum("circuit_rows").alias("row_count"),
            F.hll_sketch_agg("circuit_id", _SKETCH_BITS).alias("circuits"),
            F.hll_sketch_agg("race_id", _SKETCH_BITS).alias("races"),
        )
    )
    return Table(races.sparkSession, catalog, schema, SKETCH_TABLE).overwrite(sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct circuit and race counts per season, per decade and overall, using only the stored sketches."""
    year = F.col("race_year")
    grain = (
        F.when(F.grouping("decade") == 1, "total")
        .when(F.grouping(year) == 1, "decade")
        .otherwise("year")
    )
    merged = (
        sketches.withColumn("decade", year - F.pmod(year, F.lit(10)))
        .rollup("decade", "race_year")
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("circuits")).alias(
                "circuit_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("races")).alias("race_estimate"),
        )
    )
    first_year = F.coalesce(year, "decade").alias("first_year")
    return merged.select(
        "grain", first_year, "row_count", "circuit_estimate", "race_estimate"
    )


def estimate_altitude_percentiles(
    races: DataFrame,
    circuits: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate altitude percentiles over each season's silver rows, to within 0.1 percentage points of rank."""
    eligible_races = filter_eligible_races(races, rules).select(
        "circuit_id", "race_year"
    )
    silver = join_skewed(
        eligible_races, circuits.select("circuit_id", "altitude").dropna(), "circuit_id"
    )
    estimates = F.percentile_approx(
        "altitude", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    seasons = silver.groupBy("race_year").agg(
        F.count("*").alias("row_count"), estimates.alias("estimates")
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "altitude_estimate")
    return seasons.select("*", exploded).select(
        "race_year", "pct", "row_count", "altitude_estimate"
    )


def find_frequent_circuits(races: DataFrame, support: float = 0.01) -> DataFrame:
    """Find, in one pass, circuits whose share of the races with a circuit ID is approximately `support` or more.

    The sketch error is under `support` / 6, so no circuit at `support` is missed and none below half of it is returned.
    """
    candidates = frequent_values(
        races.dropna(subset="circuit_id"), F.col("circuit_id"), math.ceil(2 / support)
    )
    is_frequent = F.col("row_estimate") >= 0.75 * support * F.col("total_rows")
    return candidates.filter(is_frequent).withColumnRenamed("value", "circuit_id")
