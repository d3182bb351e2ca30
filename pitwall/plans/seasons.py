"""Reports on silver data by season, country and circuit.

Reports read from bronze and reduce the races before joining, so they never build the full silver dataset.
Window functions run over the seasons of a country or circuit, never over individual races.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.functions.labels import ALTITUDE_BANDS, INTERNATIONAL, NEAR_EQUATOR
from pitwall.operators.joins import join_skewed
from pitwall.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    filter_eligible_races,
    build_weighted_silver,
)

# Cube grain labels, indexed by Spark's grouping_id for (country, race_year).
_CUBE_GRAINS = ["country_year", "country", "year", "total"]


def races_per_circuit(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Count the silver rows with a non-null race_id by country and circuit_ref."""
    silver = build_weighted_silver(
        races, circuits.select("circuit_id", "country", "circuit_ref"), rules
    )
    race_count = F.sum("identified_rows").alias(f"num_races_{rules.cutoff_year}")
    return silver.groupBy("country", "circuit_ref").agg(race_count)


def highest_circuits(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return each season's highest-altitude circuit row. Ties are broken in ascending order, nulls last."""
    candidates = circuits.filter(F.col("altitude").isNotNull()).select(
        "circuit_id",
        "circuit_ref",
        "country",
        "altitude",
        rules.race_type(),
        rules.near_equator(),
    )
    sort_key = F.struct(
        -F.col("altitude").cast("bigint"),
        "circuit_id",
        *(
            field
            for name in ("circuit_ref", "country")
            for field in (F.isnull(name), name)
        ),
        "near_equator",
    )
    highest = F.min_by(F.struct(*candidates.columns), sort_key).alias("circuit")
    return (
        build_weighted_silver(races, candidates, rules)
        .groupBy("race_year")
        .agg(highest)
        .select("race_year", "circuit.*")
    )


def country_season_cube(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of gold measures by country and season. `grain` distinguishes subtotals from null countries."""
    silver = build_weighted_silver(
        races, circuits.select("circuit_id", "country", "location", "altitude"), rules
    )
    cube = silver.cube("country", "race_year").agg(
        F.get(F.lit(_CUBE_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("silver_rows").alias("row_count"),
        _count_silver_rows_if(F.col("location").isNotNull()).alias("conteo"),
        F.count_distinct("circuit_id").alias("circuit_count"),
        F.max("altitude").alias("max_altitude"),
        F.min("altitude").alias("min_altitude"),
    )
    return cube.select("grain", *cube.drop("grain").columns)


def label_mix(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return each season's row counts by altitude band, international and near-equator shares, and mean altitude."""
    labelled_circuits = circuits.select(
        "circuit_id",
        F.col("altitude").cast("double"),
        rules.altitude_category().alias("band"),
        (rules.race_type() == INTERNATIONAL).alias("is_international"),
        (rules.near_equator() == NEAR_EQUATOR).alias("is_near_equator"),
    )
    altitude = F.col("altitude")
    total_rows = F.sum("silver_rows")
    mean_altitude = F.try_divide(
        F.sum(altitude * F.col("silver_rows")),
        _count_silver_rows_if(altitude.isNotNull()),
    )
    return (
        build_weighted_silver(races, labelled_circuits, rules)
        .groupBy("race_year")
        .agg(
            *(
                _count_silver_rows_if(F.col("band") == band).alias(band.lower())
                for band in ALTITUDE_BANDS
            ),
            _count_silver_rows_if(altitude.isNull()).alias("no_altitude"),
            (_count_silver_rows_if(F.col("is_international")) / total_rows).alias(
                "international_share"
            ),
            (_count_silver_rows_if(F.col("is_near_equator")) / total_rows).alias(
                "equator_share"
            ),
            mean_altitude.alias("mean_altitude"),
        )
    )


def top_circuits(
    races: DataFrame,
    circuits: DataFrame,
    top: int = 3,
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each country's `top` circuits by distinct race count, with their share of the country's races."""
    race_counts = (
        filter_eligible_races(races, rules)
        .filter(F.col("race_id").isNotNull())
        .groupBy("circuit_id")
        .agg(F.count_distinct("race_id").alias("race_count"))
    )
    joined = race_counts.join(
        circuits.select("circuit_id", "country").dropna().distinct(), "circuit_id"
    )
    country_totals = joined.groupBy("country").agg(
        F.sum("race_count").alias("country_races")
    )
    # Spark applies the row_number limit in each task before the shuffle, which keeps this cheap for large countries.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("race_count"), "circuit_id")
    )
    top_ranked = joined.withColumn("place", rank).filter(F.col("place") <= top)
    share = (F.col("race_count") / F.col("country_races")).alias("country_share")
    return top_ranked.join(country_totals, "country").select(
        "country", "place", "circuit_id", "race_count", share
    )


def country_growth(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct races by country and season, with year-over-year change, 5-year rolling mean and running total.

    Seasons without races produce no row but count as 0 in the metrics of later seasons.
    """
    countries = circuits.select("circuit_id", "country").distinct()
    eligible_races = filter_eligible_races(races, rules).select(
        "circuit_id", "race_year", "race_id"
    )
    joined = join_skewed(eligible_races, countries, "circuit_id")
    season_counts = joined.groupBy("country", "race_year").agg(
        F.count_distinct("race_id").alias("race_count")
    )
    country_window = Window.partitionBy("country").orderBy("race_year")

    def sum_races_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("race_count").over(
                country_window.rangeBetween(start_offset, end_offset)
            ),
            F.lit(0),
        )

    return season_counts.withColumns(
        {
            "year_change": F.col("race_count") - sum_races_between(-1, -1),
            "mean_5": sum_races_between(-4, 0) / 5,
            "running_total": sum_races_between(Window.unboundedPreceding, 0),
        }
    )


def hosting_streaks(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return each circuit's streaks of consecutive seasons, with the number of seasons missed before each streak."""
    year = F.col("race_year")
    gap = F.col("gap_before")
    streak_start = F.when(~gap.eqNullSafe(0), F.struct(year.alias("first_year"), gap))
    streak = F.last(streak_start, ignorenulls=True).over(_circuit_season_window())
    hosted_seasons = _get_hosted_seasons(races, circuits, rules).withColumn(
        "run", streak
    )
    return hosted_seasons.filter(~F.col("hosts_next")).select(
        "circuit_id",
        "run.first_year",
        year.alias("last_year"),
        (year - F.col("run.first_year") + 1).alias("season_count"),
        "run.gap_before",
    )


def season_turnover(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Count each season's new, retained, returning and dropped host circuits."""
    year = F.col("race_year")
    gap = F.col("gap_before")
    host_status = (
        F.when(gap.isNull(), "new").when(gap == 0, "kept").otherwise("returned")
    )
    dropped_status = F.when(~F.col("hosts_next"), "dropped")
    transitions = _get_hosted_seasons(races, circuits, rules).select(
        F.stack(
            F.lit(2), year, host_status, F.try_add(year, F.lit(1)), dropped_status
        ).alias("race_year", "move")
    )
    active_statuses = ("new", "kept", "returned")
    counts = transitions.groupBy("race_year").agg(
        F.count_if(F.col("move").isin(*active_statuses)).alias("host_count"),
        *(
            F.count_if(F.col("move") == status).alias(f"{status}_count")
            for status in (*active_statuses, "dropped")
        ),
    )
    return counts.filter(F.col("host_count") > 0)


def _circuit_season_window() -> WindowSpec:
    return Window.partitionBy("circuit_id").orderBy("race_year")


def _get_hosted_seasons(
    races: DataFrame, circuits: DataFrame, rules: SilverRules
) -> DataFrame:
    """Return one row per circuit and hosted season, with `gap_before` (seasons missed) and a `hosts_next` flag."""
    year = F.col("race_year")
    hosted_seasons = (
        filter_eligible_races(races, rules).select("circuit_id", "race_year").distinct()
    )
    return hosted_seasons.join(
        circuits.select("circuit_id").distinct(), "circuit_id"
    ).withColumns(
        {
            "gap_before": year - F.lag(year).over(_circuit_season_window()) - 1,
            "hosts_next": (
                F.lead(year).over(_circuit_season_window()) - year
            ).eqNullSafe(1),
        }
    )


def _count_silver_rows_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("silver_rows")).otherwise(0))
