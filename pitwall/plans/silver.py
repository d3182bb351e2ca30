"""Silver layer: races after the cutoff year, joined with their circuits and enriched with derived columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import labels
from pitwall.functions.values import apply_rule, truncated_abs_diff
from pitwall.operators.cleaning import drop_empty_rows, drop_keyless_rows
from pitwall.operators.joins import join_in_order, join_skewed
from pitwall.operators.ordering import number_rows, range_partition
from pitwall.operators.sizing import fits_broadcast
from pitwall.plans.bronze import CIRCUIT_VALUE_COLUMNS, RACE_COLUMNS
from pitwall.plans.layers import CIRCUITS_TABLE, RACES_TABLE, SILVER_TABLE
from pitwall.session import session_settings, get_parallelism
from pitwall.sources import storage
from pitwall.sources.tables import Table

_RACE_SIDE_COLUMNS = (
    "race_id",
    "round",
    "circuit_id",
    "name_race",
    "ingestion_date",
    "race_year",
)
EXPORT_ORDER = ("race_id", "race_year", "circuit_id", "name_race", "circuit_ref")

# Marker file that signals a completed export and lists its sort columns.
_EXPORT_MARKER_FILE = "_SORTED_BY"

# Spark pads part file numbers to five digits, so filename order matches row order only up to this many files.
_MAX_EXPORT_FILES = 100_000


@dataclass(frozen=True)
class SilverRules:
    """Filtering and labelling rules for the silver layer.

    Races up to and including `cutoff_year` are excluded. Race age is relative to `run_year`, which defaults to
    the current year. `altitude_rule` is an optional Python function that maps an altitude to a label and
    overrides the bands defined by `altitude_limits`.
    """

    cutoff_year: int = 1978
    run_year: int | None = None
    altitude_limits: tuple[int, int] = labels.ALTITUDE_LIMITS
    altitude_rule: Callable[[int], str | None] | None = None
    international_refs: tuple[str, ...] = labels.INTERNATIONAL_REFS
    equator_degrees: float = labels.EQUATOR_DEGREES

    def is_after_cutoff(self) -> Column:
        return F.col("race_year") > self.cutoff_year

    def race_age(self) -> Column:
        run_year = (
            F.year(F.current_date()) if self.run_year is None else F.lit(self.run_year)
        )
        return F.try_subtract(run_year, F.col("race_year")).alias("years_diferences")

    def altitude_category(self) -> Column:
        if self.altitude_rule is not None:
            return apply_rule(self.altitude_rule, F.col("altitude")).alias(
                "altitude_category"
            )
        return labels.altitude_category(F.col("altitude"), self.altitude_limits).alias(
            "altitude_category"
        )

    def race_type(self) -> Column:
        return labels.race_type(F.col("circuit_ref"), self.international_refs).alias(
            "race_type"
        )

    def near_equator(self) -> Column:
        return labels.near_equator(F.col("latitude"), self.equator_degrees).alias(
            "near_equator"
        )


DEFAULT_RULES = SilverRules()


def clean_circuits(circuits: DataFrame) -> DataFrame:
    """Drop rows that are empty or missing both circuit_id and circuit_ref."""
    return drop_keyless_rows(drop_empty_rows(circuits), "circuit_id", "circuit_ref")


def clean_races(races: DataFrame) -> DataFrame:
    """Drop rows that are empty or missing both race_id and circuit_id."""
    return drop_keyless_rows(drop_empty_rows(races), "race_id", "circuit_id")


def filter_eligible_races(
    races: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Keep races after the cutoff year with a non-null circuit_id. Both predicates are pushed down to the scan."""
    return races.filter(rules.is_after_cutoff() & F.col("circuit_id").isNotNull())


def join_with_circuits(
    races: DataFrame, circuits: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Inner join races with circuits on circuit_id, renaming the race's name column to name_race.

    The join key and any other shared columns, such as the ingestion timestamp, are taken from `races`.
    """
    return join_skewed(
        *_disambiguate_columns(races, circuits), "circuit_id", keyed_like=keyed_like
    )


def _disambiguate_columns(
    races: DataFrame, circuits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    races = races.withColumnRenamed("name", "name_race")
    circuit_columns = [name for name in circuits.columns if name not in races.columns]
    return races, circuits.select("circuit_id", *circuit_columns)


def enrich(
    races: DataFrame,
    circuits: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Build silver rows from bronze `races` and `circuits`.

    `races` may be a streaming DataFrame. In that case, stored races can be passed as `keyed_like` to detect key skew.
    """
    return _add_derived_columns(
        join_with_circuits(*_prepare_join_inputs(races, circuits, rules), keyed_like),
        rules,
    )


def _prepare_join_inputs(
    races: DataFrame, circuits: DataFrame, rules: SilverRules
) -> tuple[DataFrame, DataFrame]:
    # Cleaning references every column, so prune the columns that silver doesn't need first to avoid reading them.
    eligible_races = filter_eligible_races(
        clean_races(races.select(*RACE_COLUMNS)), rules
    )
    labelled_circuits = clean_circuits(
        circuits.select("circuit_id", *CIRCUIT_VALUE_COLUMNS)
    ).select("*", rules.altitude_category())
    return eligible_races, labelled_circuits


def _add_derived_columns(joined: DataFrame, rules: SilverRules) -> DataFrame:
    return joined.select(
        *_RACE_SIDE_COLUMNS,
        *CIRCUIT_VALUE_COLUMNS,
        "altitude_category",
        rules.race_age(),
        # The published lat_diff compares latitude with itself; see calendar legs for the change between races.
        truncated_abs_diff(F.col("latitude"), F.col("latitude")).alias("lat_diff"),
        rules.race_type(),
        rules.near_equator(),
    )


def enrich_in_id_order(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Build silver rows sorted by race_id ascending, nulls first."""
    if not fits_broadcast(circuits):
        join_inputs = _disambiguate_columns(
            *_prepare_join_inputs(races, circuits, rules)
        )
        return _add_derived_columns(
            join_in_order(*join_inputs, on="circuit_id", order="race_id"), rules
        )
    # A broadcast join preserves partitioning, so shuffle the races before the join widens the rows.
    partitioned_races = range_partition(
        filter_eligible_races(races, rules).select(*RACE_COLUMNS), "race_id"
    )
    return enrich(partitioned_races, F.broadcast(circuits), rules).sortWithinPartitions(
        "race_id"
    )


def build_weighted_silver(
    races: DataFrame,
    circuits: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build pre-aggregated silver data for reports, with one row per circuit row and season.

    `silver_rows` is the number of silver rows that each row represents, and `identified_rows` counts those with
    a non-null race_id. Races are aggregated before the join, so even a skewed circuit key has one row per season.
    `by` lists additional race columns to group by.
    """
    race_counts = (
        filter_eligible_races(races, rules)
        .groupBy("circuit_id", "race_year", *by)
        .agg(
            F.count("*").alias("silver_rows"),
            F.count("race_id").alias("identified_rows"),
        )
    )
    return join_skewed(
        circuits.filter(F.col("circuit_id").isNotNull()), race_counts, "circuit_id"
    )


def transform_silver(
    spark: SparkSession,
    catalog: str,
    source_schema: str,
    sink_schema: str,
    rules: SilverRules = DEFAULT_RULES,
    sort: bool = True,
) -> Table:
    """Rebuild the silver table from the bronze races and circuits tables.

    Sorting by race_id lets lookups by id skip most files but requires a shuffle. Pass `sort=False` to avoid it.
    """
    races = Table(spark, catalog, source_schema, RACES_TABLE).read()
    circuits = Table(spark, catalog, source_schema, CIRCUITS_TABLE).read()
    silver = (
        enrich_in_id_order(races, circuits, rules)
        if sort
        else enrich(races, circuits, rules)
    )
    return Table(spark, catalog, sink_schema, SILVER_TABLE).overwrite(silver)


def export_sorted(
    silver: DataFrame, output_dir: str, sort_columns: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Overwrite the Parquet export in `output_dir` with numbered rows, sorted ascending within and across files.

    Raises FileExistsError if the directory is non-empty and has no export marker, so a mistyped path can't lose data.
    """
    spark = silver.sparkSession
    existing_files = set(storage.list_names(spark, output_dir)) - {"_temporary"}
    if existing_files and _EXPORT_MARKER_FILE not in existing_files:
        raise FileExistsError(f"{output_dir} is not empty and holds no earlier export")
    num_partitions = min(get_parallelism(spark), _MAX_EXPORT_FILES)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        numbered = number_rows(silver, *sort_columns)
    numbered.write.parquet(output_dir, mode="overwrite")
    storage.create_text_file(
        spark, f"{output_dir}/{_EXPORT_MARKER_FILE}", ",".join(sort_columns)
    )
    return spark.read.schema(numbered.schema).parquet(output_dir)
