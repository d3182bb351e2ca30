"""Individual pipeline steps, each applied to a full table so its output can be inspected in isolation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.labels import band_of_altitude
from pitwall.functions.values import truncated_abs_diff
from pitwall.operators.cleaning import drop_empty_rows, drop_keyless_rows
from pitwall.operators.ordering import sort_evenly
from pitwall.plans import bronze, gate, gold, inference, silver
from pitwall.queries import sql_parts as sql
from pitwall.queries.workspace import (
    RULES,
    RUN_TIME,
    land_csv_files,
    create_scratch_layers,
    load_races_and_circuits,
    unpack_reports,
    load_scanner_files,
    write_bronze_circuits,
    write_bronze_races,
)
from pitwall.sources.csv_files import (
    CIRCUITS_CSV,
    RACES_CSV,
    CsvLayout,
    read_cells,
    read_csv,
)
from pitwall.sources.landing import original_file_path, resolve_dataset_path
from pitwall.sources.reports import parse_report_files, scan_reports
from pitwall.sources.snapshot import load_table

# Reading files


def typed_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the race files with the declared schema and source column names."""
    return read_csv(spark, _land_dataset(spark, data_dir, RACES_CSV), RACES_CSV)


TYPED_RACE_FILES_SQL = f"""
SELECT race_id AS raceId, race_year AS year, round, circuit_id AS circuitId, name, race_date AS date,
       race_time AS time, url
FROM {sql.CSV_RACES}"""


def inferred_circuit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the circuit files with an inferred schema."""
    return inference.read_inferred(spark, _land_dataset(spark, data_dir, CIRCUITS_CSV))


def unparsed_race_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that permissive parsing converts to null, per race file and typed column."""
    dataset_dir = _land_dataset(spark, data_dir, RACES_CSV)
    raw_df = read_cells(spark, dataset_dir, RACES_CSV.headers)
    typed_df = RACES_CSV.typed(
        raw_df.withColumns(
            {"text": F.struct("*"), "file_path": original_file_path(spark, dataset_dir)}
        )
    )
    parse_failure_counts = (
        F.count_if(
            F.col("text")[field.header].isNotNull() & F.col(field.header).isNull()
        ).alias(field.name)
        for field in RACES_CSV.parsed_fields
    )
    return typed_df.groupBy("file_path").agg(
        F.count("*").alias("row_count"), *parse_failure_counts
    )


UNPARSED_RACE_CELLS_SQL = f"""
SELECT file_path, count(*) AS row_count,
       count(cells[1]) - count({sql.as_integer("cells[1]", "BIGINT")}) AS race_id,
       count(cells[2]) - count({sql.as_integer("cells[2]")}) AS race_year,
       count(cells[3]) - count({sql.as_integer("cells[3]")}) AS round,
       count(cells[4]) - count({sql.as_integer("cells[4]", "BIGINT")}) AS circuit_id,
       count(cells[6]) - count({sql.as_date("cells[6]")}) AS race_date
FROM {sql.split_cells_sql("race_csv_lines")} WHERE is_data GROUP BY file_path"""


def positions_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return circuit coordinates with their source file. Columns map by position, so swapped columns swap values."""
    dataset_dir = _land_dataset(spark, data_dir, CIRCUITS_CSV)
    file_path = original_file_path(spark, dataset_dir).alias("file_path")
    return read_csv(spark, dataset_dir, CIRCUITS_CSV).select(
        file_path, "circuitId", "lat", "lng"
    )


POSITIONS_BY_FILE_SQL = f"""
SELECT file_path, circuit_id AS circuitId, latitude AS lat, longitude AS lng FROM {sql.CSV_CIRCUITS}"""


def scanned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the report directory recursively and return the gate verdict for each report."""
    return gate.get_file_verdicts(scan_reports(spark, unpack_reports(spark, data_dir)))


SCANNED_REPORTS_SQL = f"""{sql.REPORTS_AND_FINDINGS}
SELECT file_path, readable, count(*) FILTER (severity_rank >= 2) AS finding_count,
       if(finding_count > 0, 3, 0) AS exit_code
FROM files LEFT JOIN findings USING (file_path) WHERE files.is_report GROUP BY file_path, readable"""


def skipped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the report directory recursively and return the paths of unreadable reports."""
    return gate.run_gate(spark, unpack_reports(spark, data_dir)).skipped.select(
        "file_path"
    )


SKIPPED_REPORTS_SQL = f"{sql.REPORTS_AND_FINDINGS} SELECT file_path FROM files WHERE is_report AND NOT readable"


def stored_reports_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate verdict for reports stored in a table, counting only critical findings."""
    return gate.verdict(
        parse_report_files(load_scanner_files(spark, data_dir)), "critical"
    )


CRITICAL_VERDICT_SQL = f"""{sql.REPORTS_AND_FINDINGS}
SELECT 'CRITICAL' AS threshold, (SELECT count(*) FROM files WHERE is_report) AS files_scanned,
       count(*) AS finding_count, if(count(*) > 0, 3, 0) AS exit_code
FROM findings WHERE severity = 'CRITICAL'"""

# Building and writing bronze


def kept_circuit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the circuit columns in the bronze schema."""
    return load_table(spark, data_dir, "circuits").select(*bronze.CIRCUIT_COLUMNS)


def stored_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write circuits to a catalog table and read them back."""
    return write_bronze_circuits(spark, data_dir, create_scratch_layers(spark)).read()


KEPT_CIRCUIT_COLUMNS_SQL = "SELECT * EXCLUDE (url) FROM circuits"


def stored_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write races to a table partitioned by season and read them back, including rows with a null season."""
    return write_bronze_races(spark, data_dir, create_scratch_layers(spark)).read()


KEPT_RACE_COLUMNS_SQL = (
    "SELECT race_id, round, circuit_id, name, ingestion_date, race_year FROM races"
)


def renamed_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the race files and rename all columns to their bronze names."""
    return RACES_CSV.renamed(typed_race_files(spark, data_dir))


RENAMED_RACE_FILES_SQL = (
    f"SELECT * EXCLUDE (ingestion_date, file_path) FROM {sql.CSV_RACES}"
)


def renamed_circuit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the circuit files and rename all columns to their bronze names."""
    return CIRCUITS_CSV.renamed(
        read_csv(spark, _land_dataset(spark, data_dir, CIRCUITS_CSV), CIRCUITS_CSV)
    )


RENAMED_CIRCUIT_FILES_SQL = (
    f"SELECT * EXCLUDE (ingestion_date, file_path) FROM {sql.CSV_CIRCUITS}"
)


def restamped_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every race's ingestion_date to the run timestamp."""
    return bronze.add_ingestion_date(load_table(spark, data_dir, "races"), RUN_TIME)


RESTAMPED_RACES_SQL = f"SELECT * REPLACE ({sql.RUN_TIME} AS ingestion_date) FROM races"


def bronze_circuit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze rows from the circuit files without writing the table."""
    return bronze.build_bronze_circuits(
        read_csv(spark, _land_dataset(spark, data_dir, CIRCUITS_CSV), CIRCUITS_CSV),
        RUN_TIME,
    )


BRONZE_CIRCUIT_ROWS_SQL = (
    f"SELECT {', '.join(bronze.CIRCUIT_COLUMNS)} FROM {sql.CSV_CIRCUITS}"
)


def bronze_race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze rows from the race files without writing the table."""
    return bronze.build_bronze_races(typed_race_files(spark, data_dir), RUN_TIME)


BRONZE_RACE_ROWS_SQL = f"SELECT {', '.join(bronze.RACE_COLUMNS)} FROM {sql.CSV_RACES}"

# Cleaning and joining


def non_empty_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races with at least one non-null value besides ingestion_date."""
    return drop_empty_rows(load_table(spark, data_dir, "races"))


NON_EMPTY_RACES_SQL = """
FROM races WHERE coalesce(race_id, race_year, round, circuit_id) IS NOT NULL
OR coalesce(name, race_time, url) IS NOT NULL OR race_date IS NOT NULL"""


def keyed_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races with a non-null race_id or circuit_id."""
    return drop_keyless_rows(
        load_table(spark, data_dir, "races"), "race_id", "circuit_id"
    )


KEYED_RACES_SQL = "FROM races WHERE race_id IS NOT NULL OR circuit_id IS NOT NULL"


def races_after_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races after the silver cutoff year."""
    return load_table(spark, data_dir, "races").filter(RULES.is_after_cutoff())


RACES_AFTER_CUTOFF_SQL = "FROM races WHERE race_year > 1978"


def race_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races from all seasons with the country of each matching circuit row."""
    races, circuits = load_races_and_circuits(spark, data_dir)
    return silver.join_with_circuits(races, circuits).select(
        "circuit_id", "race_id", "race_year", "country"
    )


RACE_COUNTRIES_SQL = "SELECT circuit_id, race_id, race_year, country FROM races JOIN circuits USING (circuit_id)"


def races_with_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join races to circuits, taking the shared circuit_id, url and ingestion_date columns from races."""
    return silver.join_with_circuits(*load_races_and_circuits(spark, data_dir))


RACES_WITH_CIRCUITS_SQL = """
SELECT r.circuit_id, race_id, race_year, round, r.name AS name_race, race_date, race_time, r.url, r.ingestion_date,
       c.* EXCLUDE (circuit_id, url, ingestion_date)
FROM races r JOIN circuits c ON r.circuit_id = c.circuit_id"""


def races_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort races by race_id ascending, nulls first."""
    return sort_evenly(load_table(spark, data_dir, "races"), "race_id")


RACES_BY_ID_SQL = "FROM races ORDER BY race_id NULLS FIRST"

# Derived columns


def altitude_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the altitude band for each circuit row."""
    return load_table(spark, data_dir, "circuits").select(
        "circuit_id", "altitude", RULES.altitude_category()
    )


def altitude_bands_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute altitude bands with a custom Python rule, for comparison with the built-in expression."""
    rules = replace(RULES, altitude_rule=band_of_altitude)
    return load_table(spark, data_dir, "circuits").select(
        "circuit_id", "altitude", rules.altitude_category()
    )


ALTITUDE_BANDS_SQL = f"SELECT circuit_id, altitude, {sql.ALTITUDE_BAND} AS altitude_category FROM circuits"


def race_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each circuit row's race type as international or local."""
    return load_table(spark, data_dir, "circuits").select(
        "circuit_id", "circuit_ref", RULES.race_type()
    )


RACE_TYPES_SQL = (
    f"SELECT circuit_id, circuit_ref, {sql.RACE_TYPE} AS race_type FROM circuits"
)


def equator_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each circuit row as near or far from the equator."""
    return load_table(spark, data_dir, "circuits").select(
        "circuit_id", "latitude", RULES.near_equator()
    )


EQUATOR_LABELS_SQL = (
    f"SELECT circuit_id, latitude, {sql.EQUATOR_LABEL} AS near_equator FROM circuits"
)


def labelled_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the altitude band, race type and equator label to each circuit row."""
    labels = (RULES.altitude_category(), RULES.race_type(), RULES.near_equator())
    return load_table(spark, data_dir, "circuits").select("*", *labels)


LABELLED_CIRCUITS_SQL = f"""
SELECT *, {sql.ALTITUDE_BAND} AS altitude_category, {sql.RACE_TYPE} AS race_type, {sql.EQUATOR_LABEL} AS near_equator
FROM circuits"""


def race_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of years from each race's season to the run year."""
    return load_table(spark, data_dir, "races").select(
        "race_id", "race_year", RULES.race_age()
    )


RACE_AGES_SQL = (
    "SELECT race_id, race_year, 2026 - race_year AS years_diferences FROM races"
)


def degrees_from_equator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit row's distance from the equator in whole degrees; null unless latitude is finite."""
    degrees = truncated_abs_diff(F.col("latitude"), F.lit(0.0)).alias("degrees")
    return load_table(spark, data_dir, "circuits").select(
        "circuit_id", "latitude", degrees
    )


DEGREES_FROM_EQUATOR_SQL = "SELECT circuit_id, latitude, try_cast(trunc(abs(latitude)) AS INT) AS degrees FROM circuits"


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver rows without sorting or writing them."""
    return silver.enrich(*load_races_and_circuits(spark, data_dir), RULES)


UNSORTED_SILVER_SQL = f"FROM {sql.SILVER}"

# Aggregation


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold rows directly from bronze, latest season first, without writing them."""
    return gold.sort_by_season_desc(_build_gold(spark, data_dir))


LATEST_SEASONS_FIRST_SQL = (
    f"FROM {sql.build_gold_sql(sql.SILVER)} ORDER BY race_year DESC"
)


def located_races_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's per-season count of silver rows with a non-null location."""
    return _build_gold(spark, data_dir).select("race_year", "conteo")


LOCATED_RACES_SQL = f"SELECT race_year, conteo FROM {sql.build_gold_sql(sql.SILVER)}"


def altitude_range_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's maximum and minimum altitude per season."""
    return _build_gold(spark, data_dir).select(
        "race_year", "max_altitude", "min_altitude"
    )


ALTITUDE_RANGES_SQL = f"SELECT race_year, max_altitude, min_altitude FROM {sql.build_gold_sql(sql.SILVER)}"


def text_maxima_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-season maxima of gold's three string columns, each computed independently."""
    return _build_gold(spark, data_dir).select(
        "race_year", "country", "race_type", "near_equator"
    )


TEXT_MAXIMA_SQL = f"SELECT race_year, country, race_type, near_equator FROM {sql.build_gold_sql(sql.SILVER)}"


def races_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort races by season descending, nulls last, matching the gold sort order."""
    return sort_evenly(load_table(spark, data_dir, "races"), F.desc("race_year"))


RACES_LATEST_FIRST_SQL = "FROM races ORDER BY race_year DESC NULLS LAST"


def _land_dataset(spark: SparkSession, data_dir: str, layout: CsvLayout) -> str:
    return resolve_dataset_path(spark, land_csv_files(spark, data_dir, layout), layout)


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.summarize_bronze(*load_races_and_circuits(spark, data_dir), RULES)
