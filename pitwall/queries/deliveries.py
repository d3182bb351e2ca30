"""Validation of delivered CSV files and ingestion of files with schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import deliveries, inference
from pitwall.queries.sql_parts import as_date, as_double, as_integer, split_cells_sql
from pitwall.queries.workspace import (
    load_csv_lines,
    land_csv_files,
    create_scratch_layers,
)
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV
from pitwall.sources.landing import resolve_dataset_path, land_files, read_lines
from pitwall.sources.snapshot import load_table


def landed_race_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the race files and read them back as numbered lines, the input format for delivery validation."""
    landing_folder = create_scratch_layers(spark).landing_folder
    land_files(load_csv_lines(spark, data_dir, RACES_CSV), landing_folder)
    return read_lines(spark, resolve_dataset_path(spark, landing_folder, RACES_CSV))


NUMBERED_RACE_LINES_SQL = """
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS line_no, line FROM race_csv_lines"""


def infer_circuit_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the circuit files for comparison with the declared schema."""
    dataset_path = resolve_dataset_path(
        spark, land_csv_files(spark, data_dir, CIRCUITS_CSV), CIRCUITS_CSV
    )
    return inference.infer_types(spark, dataset_path)


INFERRED_CIRCUIT_COLUMNS_SQL = f"""
WITH split AS {split_cells_sql("circuit_csv_lines")},
header AS (
    SELECT generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS column_name
    FROM (SELECT cells FROM split WHERE line_no = 1 AND line <> '' ORDER BY file_path LIMIT 1)
),
filled AS (
    SELECT * FROM (SELECT generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM split WHERE is_data)
    WHERE cell IS NOT NULL
)
SELECT column_no, coalesce(column_name, '') AS column_name,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count({as_integer("cell")}) THEN 'int'
            WHEN count({as_integer("cell", "BIGINT")}) THEN 'bigint' WHEN count({as_double("cell")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM header LEFT JOIN filled ON place = column_no GROUP BY column_no, column_name"""


def discover_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with an inferred schema for each dataset found in the landing folder, and list the columns."""
    layers = create_scratch_layers(spark)
    return inference.discover_tables(
        spark, land_csv_files(spark, data_dir), layers.catalog, layers.exploratory
    )


DISCOVERED_COLUMNS_SQL = f"""
WITH split AS (
    SELECT 'circuits' AS dataset, * FROM {split_cells_sql("circuit_csv_lines")}
    UNION ALL SELECT 'races', * FROM {split_cells_sql("race_csv_lines")}
),
named AS (
    SELECT dataset, file_path, lower(cell) AS column_name, min(place) AS place
    FROM (
        SELECT dataset, file_path, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM split
        WHERE line_no = 1 AND trim(line, ' ') <> ''
    ) WHERE cell IS NOT NULL GROUP BY ALL
),
bound AS (SELECT *, cells[place] AS cell FROM named LEFT JOIN (FROM split WHERE is_data) USING (dataset, file_path))
SELECT dataset, column_name,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count({as_integer("cell")}) THEN 'int'
            WHEN count({as_integer("cell", "BIGINT")}) THEN 'bigint' WHEN count({as_double("cell")}) THEN 'double'
            WHEN count({as_date("cell")}) THEN 'date' ELSE 'string' END AS inferred_type,
       count(DISTINCT file_path) AS file_count, count(cell) AS value_count, row_count
FROM bound JOIN (SELECT dataset, count(*) FILTER (is_data) AS row_count FROM split GROUP BY dataset) USING (dataset)
GROUP BY dataset, column_name, row_count"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the circuit and race data lines into valid and quarantined rows, and return the quarantine table."""
    layers = create_scratch_layers(spark)
    return deliveries.validate_and_quarantine(
        spark, load_csv_lines(spark, data_dir), layers.catalog, layers.bronze
    ).read()


FAULTY_LINES_SQL = f"""
WITH checked AS (
    SELECT 'circuits' AS dataset, *, len(cells) - 9 AS surplus, CASE
        WHEN cells[1] IS NOT NULL AND {as_integer("cells[1]", "BIGINT")} IS NULL THEN 'circuitId'
        WHEN cells[6] IS NOT NULL AND {as_double("cells[6]")} IS NULL THEN 'lat'
        WHEN cells[7] IS NOT NULL AND {as_double("cells[7]")} IS NULL THEN 'lng'
        WHEN cells[8] IS NOT NULL AND {as_integer("cells[8]")} IS NULL THEN 'alt' END AS first_bad
    FROM {split_cells_sql("circuit_csv_lines")}
    UNION ALL
    SELECT 'races', *, len(cells) - 8, CASE
        WHEN cells[1] IS NOT NULL AND {as_integer("cells[1]", "BIGINT")} IS NULL THEN 'raceId'
        WHEN cells[2] IS NOT NULL AND {as_integer("cells[2]")} IS NULL THEN 'year'
        WHEN cells[3] IS NOT NULL AND {as_integer("cells[3]")} IS NULL THEN 'round'
        WHEN cells[4] IS NOT NULL AND {as_integer("cells[4]", "BIGINT")} IS NULL THEN 'circuitId'
        WHEN cells[6] IS NOT NULL AND {as_date("cells[6]")} IS NULL THEN 'date' END
    FROM {split_cells_sql("race_csv_lines")}
)
SELECT dataset, file_path, line_no, line,
       CASE WHEN surplus < 0 THEN 'too_few_cells' WHEN surplus > 0 THEN 'too_many_cells'
            WHEN first_bad IS NOT NULL THEN 'bad_value' WHEN cells[1] IS NULL THEN 'missing_id' END AS reason,
       CASE WHEN surplus = 0 THEN first_bad END AS bad_column
FROM checked WHERE is_data AND reason IS NOT NULL"""


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header against the declared schema before columns are mapped by position."""
    audits = [
        deliveries.audit_headers(lines, layout)
        for layout, lines in load_csv_lines(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, audits)


HEADER_AUDIT_SQL = f"""
WITH lines AS (
    SELECT 'circuits' AS dataset, *,
           ['circuitid', 'circuitref', 'name', 'location', 'country', 'lat', 'lng', 'alt', 'url'] AS declared
    FROM {split_cells_sql("circuit_csv_lines")}
    UNION ALL
    SELECT 'races', *, ['raceid', 'year', 'round', 'circuitid', 'name', 'date', 'time', 'url']
    FROM {split_cells_sql("race_csv_lines")}
),
per_file AS (
    SELECT dataset, file_path, declared, count(*) FILTER (is_data) AS data_lines,
           coalesce(any_value([lower(coalesce(cell, '')) FOR cell IN cells])
                    FILTER (line_no = 1 AND trim(line, ' ') <> ''), []) AS names
    FROM lines GROUP BY dataset, file_path, declared
)
SELECT dataset, file_path,
       CASE WHEN len(names) = 0 THEN 'no_header' WHEN names = declared THEN 'match'
            WHEN list_sort(names) = list_sort(declared) THEN 'reordered' ELSE 'different' END AS status,
       coalesce(array_to_string([n FOR n IN declared IF NOT list_contains(names, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(declared, n)], ','), '') AS extra_columns,
       data_lines
FROM per_file"""


def ingest_races_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load race files with any column layout into one typed table, mapping columns by header name."""
    layers = create_scratch_layers(spark)
    lines = load_table(spark, data_dir, "race_csv_lines")
    return deliveries.ingest_by_header(
        lines, RACES_CSV, layers.catalog, layers.bronze
    ).read()


RACES_BY_HEADER_SQL = f"""
WITH split AS {split_cells_sql("race_csv_lines")},
headers AS (SELECT file_path, [lower(cell) FOR cell IN cells] AS names FROM split WHERE line_no = 1)
SELECT file_path, line_no,
       {as_integer("cells[list_position(names, 'raceid')]", "BIGINT")} AS race_id,
       {as_integer("cells[list_position(names, 'year')]")} AS race_year,
       {as_integer("cells[list_position(names, 'round')]")} AS round,
       {as_integer("cells[list_position(names, 'circuitid')]", "BIGINT")} AS circuit_id,
       cells[list_position(names, 'name')] AS name,
       {as_date("cells[list_position(names, 'date')]")} AS race_date,
       cells[list_position(names, 'time')] AS race_time,
       cells[list_position(names, 'url')] AS url
FROM split LEFT JOIN headers USING (file_path) WHERE is_data"""
