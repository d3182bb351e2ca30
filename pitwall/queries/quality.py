"""Data-quality checks on the bronze tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import profiling
from pitwall.plans import quality
from pitwall.queries.sql_parts import SILVER
from pitwall.queries.workspace import create_scratch_layers, load_races_and_circuits
from pitwall.sources.snapshot import SCHEMAS, load_table

_PRIMARY_KEYS = {"circuits": "circuit_id", "races": "race_id"}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in both tables. Keys are not enforced, and duplicates cause join fan-out."""
    return _union_datasets(
        {
            dataset: profiling.find_key_violations(
                load_table(spark, data_dir, dataset).drop("ingestion_date"), key
            )
            for dataset, key in _PRIMARY_KEYS.items()
        }
    )


KEY_VIOLATIONS_SQL = """
SELECT *, CASE WHEN key_id IS NULL THEN 'null_key' WHEN version_count = 1 THEN 'repeated' ELSE 'conflicting' END
          AS problem
FROM (
    SELECT 'circuits' AS dataset, circuit_id AS key_id, count(*) AS row_count,
           count(DISTINCT (circuit_ref, name, location, country, latitude, longitude, altitude, url)) AS version_count
    FROM circuits GROUP BY circuit_id
    UNION ALL
    SELECT 'races', race_id, count(*), count(DISTINCT (race_year, round, circuit_id, name, race_date, race_time, url))
    FROM races GROUP BY race_id
) WHERE key_id IS NULL OR row_count > 1"""


def silver_rejected_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bronze races excluded from silver, each with its rejection reason."""
    layers = create_scratch_layers(spark)
    return quality.write_rejected_races(
        *load_races_and_circuits(spark, data_dir), layers.catalog, layers.silver
    ).read()


REJECTED_RACES_SQL = """
SELECT * FROM (
    SELECT race_id, race_year, round, circuit_id, name, CASE
        WHEN coalesce(race_id, race_year, round, circuit_id) IS NULL AND coalesce(name, race_time, url) IS NULL
             AND race_date IS NULL THEN 'empty'
        WHEN race_id IS NULL AND circuit_id IS NULL THEN 'no_keys'
        WHEN circuit_id IS NULL THEN 'no_circuit_id'
        WHEN NOT EXISTS (FROM circuits c WHERE c.circuit_id = races.circuit_id) THEN 'unknown_circuit'
        WHEN race_year IS NULL THEN 'no_year'
        WHEN race_year <= 1978 THEN 'before_cutoff' END AS reason
    FROM races
) WHERE reason IS NOT NULL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per season across bronze, silver and gold, showing dropped rows and join fan-out."""
    return quality.reconcile_layers(*load_races_and_circuits(spark, data_dir))


LAYER_ROW_COUNTS_SQL = f"""
WITH fates AS (
    SELECT race_year, CASE
        WHEN race_id IS NULL AND circuit_id IS NULL THEN 'keyless'
        WHEN NOT EXISTS (FROM circuits c WHERE c.circuit_id = races.circuit_id) THEN 'unmatched'
        WHEN race_year > 1978 THEN 'kept' ELSE 'cutoff' END AS fate
    FROM races
),
bronze AS (
    SELECT race_year, count(*) AS bronze_rows, count(*) FILTER (fate = 'keyless') AS keyless_rows,
           count(*) FILTER (fate = 'unmatched') AS unmatched_rows, count(*) FILTER (fate = 'cutoff') AS cutoff_rows,
           count(*) FILTER (fate = 'kept') AS kept_rows
    FROM fates GROUP BY race_year
)
SELECT bronze.*, coalesce(all_rows, 0) AS silver_rows, coalesce(located, 0) AS gold_conteo
FROM bronze
LEFT JOIN (SELECT race_year, count(*) AS all_rows, count(location) AS located FROM {SILVER} GROUP BY race_year)
USING (race_year)"""


def circuit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each circuit ID as matched, unused (no races) or unknown (in races but missing from circuits)."""
    return quality.check_circuit_coverage(*load_races_and_circuits(spark, data_dir))


CIRCUIT_COVERAGE_SQL = """
SELECT circuit_id, CASE WHEN r.n IS NULL THEN 'unused' WHEN c.n IS NULL THEN 'unknown' ELSE 'matched' END AS status,
       coalesce(c.n, 0) AS circuit_rows, coalesce(r.n, 0) AS race_rows, first_year, last_year
FROM (SELECT circuit_id, count(*) AS n FROM circuits GROUP BY ALL) c
FULL JOIN (
    SELECT circuit_id, count(*) AS n, min(race_year) AS first_year, max(race_year) AS last_year FROM races GROUP BY ALL
) r USING (circuit_id)
WHERE circuit_id IS NOT NULL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in both tables: null count, distinct count, numeric range and maximum string length."""
    return _union_datasets(
        {
            dataset: profiling.profile_columns(load_table(spark, data_dir, dataset))
            for dataset in _PRIMARY_KEYS
        }
    )


COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number, max(length(text))::INT AS max_length
FROM (SELECT {name} AS value, {name if data_type in ("int", "bigint", "double") else "NULL"}::DOUBLE AS number,
             {name if data_type == "string" else "NULL"}::VARCHAR AS text FROM {dataset})"""
    for dataset in _PRIMARY_KEYS
    for name, data_type in map(str.split, SCHEMAS[dataset].split(","))
)


def circuit_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuit values that would silently corrupt the altitude band, the equator label or the gold count."""
    return quality.check_circuit_values(load_table(spark, data_dir, "circuits"))


FAILED_CIRCUIT_CHECKS_SQL = "\nUNION ALL ".join(
    f"SELECT circuit_id, circuit_ref, '{check}' AS failed_check FROM circuits WHERE {condition}"
    for check, condition in {
        "missing_altitude": "altitude IS NULL",
        "missing_location": "location IS NULL OR trim(location, ' ') = ''",
        "missing_position": "latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)",
        "latitude_range": "NOT isnan(latitude) AND latitude NOT BETWEEN -90 AND 90",
        "longitude_range": "NOT isnan(longitude) AND longitude NOT BETWEEN -180 AND 180",
        "zero_position": "latitude = 0 AND longitude = 0",
    }.items()
)


def venue_date_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuits with multiple races on the same date, which may indicate duplicate records or shared events."""
    return quality.find_double_bookings(load_table(spark, data_dir, "races"))


DOUBLE_BOOKINGS_SQL = """
SELECT circuit_id, race_date, count(DISTINCT race_id) AS race_count, min(race_id) AS first_race_id,
       max(race_id) AS last_race_id
FROM races WHERE circuit_id IS NOT NULL AND race_date IS NOT NULL GROUP BY ALL HAVING race_count > 1"""


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race calendars with missing rounds or rounds assigned to multiple races."""
    return quality.find_calendar_gaps(load_table(spark, data_dir, "races"))


INCOMPLETE_CALENDARS_SQL = """
SELECT calendar, max(round) AS last_round, max(round) - count(*) AS missing_rounds,
       count(*) FILTER (race_count > 1) AS shared_rounds
FROM (
    SELECT regexp_replace(url, '/[^/]*$', '') AS calendar, round, count(DISTINCT race_id) AS race_count
    FROM races WHERE round >= 1 AND contains(url, '/') GROUP BY ALL
) GROUP BY calendar HAVING missing_rounds > 0 OR shared_rounds > 0"""


def race_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each race's date and free-text time into a timestamp, and flag dates outside the season."""
    return quality.parse_race_start_times(load_table(spark, data_dir, "races"))


START_TIMES_SQL = r"""
SELECT race_id, race_year,
       CASE WHEN status = 'ok' THEN timezone('UTC', race_date + try_cast(race_time AS TIME)) END AS start_at,
       status, year(race_date) <> race_year AS outside_season
FROM (
    SELECT *, CASE WHEN race_date IS NULL THEN 'no_date' WHEN coalesce(race_time, '') IN ('', '\N') THEN 'no_time'
                   WHEN regexp_full_match(race_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'ok'
                   ELSE 'bad_time' END AS status
    FROM races
)"""


def _union_datasets(results: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [
        df.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
