"""Data quality checks on the bronze tables, including the downstream impact on silver and gold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.calendars import extract_calendar_url
from pitwall.functions.cells import is_blank
from pitwall.functions.times import is_clock_time, utc_timestamp
from pitwall.operators.joins import join_skewed
from pitwall.plans.silver import DEFAULT_RULES, SilverRules
from pitwall.sources.tables import Table

REJECTED_RACES_TABLE = "rejected_races"

# Sentinel values that the source uses for a missing race time.
_NULL_TIME_VALUES = ("", r"\N")


def find_rejected_races(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return the race rows excluded from silver, each with the first matching rejection reason."""
    not_null_checks = [
        F.col(name).isNotNull() for name in races.columns if name != "ingestion_date"
    ]
    output_columns = ("race_id", "race_year", "round", "circuit_id", "name")
    projected_races = races.select(
        *output_columns, F.greatest(*not_null_checks).alias("has_value")
    )
    joined = join_skewed(
        projected_races, count_rows_per_circuit(circuits), "circuit_id", "left"
    )
    reason = (
        F.when(~F.col("has_value"), "empty")
        .when(F.col("race_id").isNull() & F.col("circuit_id").isNull(), "no_keys")
        .when(F.col("circuit_id").isNull(), "no_circuit_id")
        .when(F.col("circuit_rows").isNull(), "unknown_circuit")
        .when(F.col("race_year").isNull(), "no_year")
        .when(~rules.is_after_cutoff(), "before_cutoff")
    )
    return joined.select(*output_columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def write_rejected_races(
    races: DataFrame,
    circuits: DataFrame,
    catalog: str,
    schema: str,
    rules: SilverRules = DEFAULT_RULES,
) -> Table:
    """Overwrite the rejected races table with the output of `find_rejected_races`."""
    table = Table(races.sparkSession, catalog, schema, REJECTED_RACES_TABLE)
    return table.overwrite(find_rejected_races(races, circuits, rules))


def count_rows_per_circuit(circuits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the rows for each non-null circuit_id as `circuit_rows`, the fan-out of the join with races."""
    circuits_with_id = circuits.filter(F.col("circuit_id").isNotNull())
    return circuits_with_id.groupBy("circuit_id").agg(
        F.count("*").alias("circuit_rows"), *extra_aggs
    )


def reconcile_layers(
    races: DataFrame, circuits: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile row counts across layers by season, showing dropped rows and fan-out from duplicate circuits."""
    counts = races.groupBy("race_year", "circuit_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("race_id") & F.isnull("circuit_id")).alias("keyless"),
    )
    joined = counts.join(
        count_rows_per_circuit(circuits, F.count("location").alias("located")),
        "circuit_id",
        "left",
    )
    row_count = F.col("rows")
    is_matched = F.col("circuit_rows").isNotNull()
    is_retained = is_matched & rules.is_after_cutoff().eqNullSafe(True)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return joined.groupBy("race_year").agg(
        F.sum(row_count).alias("bronze_rows"),
        F.sum("keyless").alias("keyless_rows"),
        sum_if(~is_matched, row_count - F.col("keyless")).alias("unmatched_rows"),
        sum_if(is_matched & ~is_retained, row_count).alias("cutoff_rows"),
        sum_if(is_retained, row_count).alias("kept_rows"),
        sum_if(is_retained, row_count * F.col("circuit_rows")).alias("silver_rows"),
        sum_if(is_retained, row_count * F.col("located")).alias("gold_conteo"),
    )


def check_circuit_coverage(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Classify each circuit_id in either table as 'unused' (no races), 'unknown' (no circuit row) or 'matched'."""
    combined = races.select(
        "circuit_id", "race_year", F.lit(True).alias("is_race")
    ).unionByName(
        circuits.select("circuit_id", F.lit(False).alias("is_race")),
        allowMissingColumns=True,
    )
    counts = (
        combined.filter(F.col("circuit_id").isNotNull())
        .groupBy("circuit_id")
        .agg(
            F.count_if(~F.col("is_race")).alias("circuit_rows"),
            F.count_if("is_race").alias("race_rows"),
            F.min("race_year").alias("first_year"),
            F.max("race_year").alias("last_year"),
        )
    )
    status = (
        F.when(F.col("race_rows") == 0, "unused")
        .when(F.col("circuit_rows") == 0, "unknown")
        .otherwise("matched")
    )
    return counts.select(
        "circuit_id",
        status.alias("status"),
        "circuit_rows",
        "race_rows",
        "first_year",
        "last_year",
    )


def check_circuit_values(circuits: DataFrame) -> DataFrame:
    """Validate circuit values, returning one row per input row and failed check."""
    latitude, longitude = (
        F.nanvl(name, F.lit(None)) for name in ("latitude", "longitude")
    )
    checks = {
        "missing_altitude": F.col("altitude").isNull(),
        "missing_location": F.col("location").isNull() | is_blank(F.col("location")),
        "missing_position": latitude.isNull() | longitude.isNull(),
        "latitude_range": F.abs(latitude) > 90,
        "longitude_range": F.abs(longitude) > 180,
        "zero_position": (latitude == 0) & (longitude == 0),
    }
    check_results = F.array(
        *(F.when(is_invalid, name) for name, is_invalid in checks.items())
    )
    checked = circuits.select(
        "circuit_id", "circuit_ref", F.explode(check_results).alias("failed_check")
    )
    return checked.filter(F.col("failed_check").isNotNull())


def find_double_bookings(races: DataFrame) -> DataFrame:
    """Return the (circuit_id, race_date) pairs that have more than one distinct race."""
    bookings = races.select("circuit_id", "race_date", "race_id").dropna().distinct()
    daily_counts = bookings.groupBy("circuit_id", "race_date").agg(
        F.count("*").alias("race_count"),
        F.min("race_id").alias("first_race_id"),
        F.max("race_id").alias("last_race_id"),
    )
    return daily_counts.filter(F.col("race_count") > 1)


def find_calendar_gaps(races: DataFrame) -> DataFrame:
    """Return calendars with missing or duplicate rounds. Rounds should be consecutive from 1, with one race each."""
    scheduled_races = races.filter("round >= 1 AND contains(url, '/')")
    rounds = scheduled_races.groupBy(
        extract_calendar_url(F.col("url")).alias("calendar"), "round"
    ).agg((F.min("race_id") < F.max("race_id")).alias("is_shared"))
    calendars = rounds.groupBy("calendar").agg(
        F.max("round").alias("last_round"),
        (F.max("round") - F.count("*")).alias("missing_rounds"),
        F.count_if("is_shared").alias("shared_rounds"),
    )
    return calendars.filter("missing_rounds > 0 OR shared_rounds > 0")


def parse_race_start_times(races: DataFrame) -> DataFrame:
    """Return each race's UTC start timestamp, a parse status and a flag for dates outside the season."""
    race_date = F.col("race_date")
    race_time = F.col("race_time")
    status = (
        F.when(race_date.isNull(), "no_date")
        .when(race_time.isNull() | race_time.isin(*_NULL_TIME_VALUES), "no_time")
        .when(~is_clock_time(race_time), "bad_time")
        .otherwise("ok")
    )
    return races.select(
        "race_id",
        "race_year",
        utc_timestamp(race_date, race_time).alias("start_at"),
        status.alias("status"),
        (F.year(race_date) != F.col("race_year")).alias("outside_season"),
    )
