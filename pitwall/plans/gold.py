"""Gold layer: one summary row per season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.layers import GOLD_TABLE, SILVER_TABLE
from pitwall.plans.silver import DEFAULT_RULES, SilverRules, build_weighted_silver
from pitwall.sources.tables import Table

_STRING_MAX_COLUMNS = ("country", "race_type", "near_equator")


def merge_summaries(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates into gold rows, grouped by season and the `by` columns.

    The maxima of the three string columns are computed independently and may come from different races.
    """
    return partials.groupBy(*by, "race_year").agg(
        F.sum("conteo").alias("conteo"),
        F.max("max_altitude").alias("max_altitude"),
        F.min("min_altitude").alias("min_altitude"),
        *(F.max(name).alias(name) for name in _STRING_MAX_COLUMNS),
    )


def summarize_seasons(
    silver: DataFrame, weight_col: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `silver` by season. `conteo` counts rows with a location, weighted by `weight_col` if given."""
    # A max over strings would make Spark sort every silver row. Grouping by these low-cardinality columns
    # keeps the large step a hash aggregate and defers the maxima to its small result.
    weight = F.when(
        F.col("location").isNotNull(), F.col(weight_col) if weight_col else 1
    ).otherwise(0)
    partials = silver.groupBy(*by, "race_year", *_STRING_MAX_COLUMNS).agg(
        F.sum(weight).alias("conteo"),
        F.max("altitude").alias("max_altitude"),
        F.min("altitude").alias("min_altitude"),
    )
    return merge_summaries(partials, by)


def summarize_bronze(
    races: DataFrame,
    circuits: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute gold rows directly from bronze, without building the intermediate silver rows."""
    labelled = circuits.select(
        "circuit_id",
        "location",
        "country",
        "altitude",
        rules.race_type(),
        rules.near_equator(),
    )
    return summarize_seasons(
        build_weighted_silver(races, labelled, rules, by), "silver_rows", by
    )


def sort_by_season_desc(gold: DataFrame) -> DataFrame:
    return gold.orderBy(F.desc("race_year"))


def load_gold(
    spark: SparkSession,
    catalog: str,
    source_schema: str,
    sink_schema: str,
    name: str = GOLD_TABLE,
) -> Table:
    """Overwrite the gold table `name` from the silver table. Existing rows stay visible until the write completes."""
    silver = Table(spark, catalog, source_schema, SILVER_TABLE).read()
    return Table(spark, catalog, sink_schema, name).overwrite(
        sort_by_season_desc(summarize_seasons(silver))
    )


def backfill_seasons(
    gold: Table,
    races: DataFrame,
    circuits: DataFrame,
    first_year: int,
    last_year: int,
    rules: SilverRules = DEFAULT_RULES,
) -> Table:
    """Recompute the gold rows from `first_year` to `last_year`, reading only those seasons of `races`."""
    in_range = F.col("race_year").between(first_year, last_year)
    recomputed = summarize_bronze(races.filter(in_range), circuits, rules)
    return gold.overwrite(
        sort_by_season_desc(gold.read().filter(~in_range).unionByName(recomputed))
    )
