"""DuckDB SQL fragments shared across queries."""

RUN_TIME = "TIMESTAMPTZ '2026-12-31 13:00:00+00'"

ALTITUDE_BAND = "CASE WHEN altitude < 100 THEN 'Baja' WHEN altitude < 200 THEN 'Media' WHEN altitude >= 200 THEN 'Alta' END"
RACE_TYPE = "CASE WHEN circuit_ref IN ('albert_park', 'sepang', 'bahrain') THEN 'Internacional' ELSE 'Local' END"
EQUATOR_LABEL = "CASE WHEN latitude > -10 AND latitude < 10 THEN 'Cerca del ecuador' ELSE 'Lejos del ecuador' END"


def build_silver_sql(races: str = "races", circuits: str = "circuits") -> str:
    return f"""(
    SELECT r.race_id, r.round, r.circuit_id, r.name AS name_race, r.ingestion_date, r.race_year,
           c.circuit_ref, c.name, c.location, c.country, c.latitude, c.longitude, c.altitude,
           {ALTITUDE_BAND} AS altitude_category, 2026 - r.race_year AS years_diferences,
           CASE WHEN isfinite(latitude) THEN 0 END AS lat_diff,
           {RACE_TYPE} AS race_type, {EQUATOR_LABEL} AS near_equator
    FROM {races} r JOIN {circuits} c ON r.circuit_id = c.circuit_id
    WHERE r.race_year > 1978)"""


def build_gold_sql(silver_sql: str) -> str:
    return f"""(
    SELECT race_year, count(location) AS conteo, max(altitude) AS max_altitude, min(altitude) AS min_altitude,
           max(country) AS country, max(race_type) AS race_type, max(near_equator) AS near_equator
    FROM {silver_sql} GROUP BY race_year)"""


def split_cells_sql(lines_table: str) -> str:
    """Build a subquery that splits each CSV line into `cells`, a list of unquoted values."""
    return rf"""(
    SELECT *, line_no > 1 AND trim(line, ' ') <> '' AS is_data, [
        nullif(CASE WHEN cell LIKE '"%"' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS cells FROM {lines_table})"""


def as_integer(expr: str, data_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def as_double(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND NOT isinf(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def as_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def latest_updates_sql(updates: str, key: str) -> str:
    return f"""(
    SELECT * FROM {updates} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, update_id DESC) = 1)"""


SILVER = build_silver_sql()

CSV_CIRCUITS = f"""(
    SELECT {as_integer("cells[1]", "BIGINT")} AS circuit_id, cells[2] AS circuit_ref, cells[3] AS name,
           cells[4] AS location, cells[5] AS country, {as_double("cells[6]")} AS latitude,
           {as_double("cells[7]")} AS longitude, {as_integer("cells[8]")} AS altitude, cells[9] AS url,
           {RUN_TIME} AS ingestion_date, file_path
    FROM {split_cells_sql("circuit_csv_lines")} WHERE is_data)"""

CSV_RACES = f"""(
    SELECT {as_integer("cells[1]", "BIGINT")} AS race_id, {as_integer("cells[2]")} AS race_year,
           {as_integer("cells[3]")} AS round, {as_integer("cells[4]", "BIGINT")} AS circuit_id, cells[5] AS name,
           {as_date("cells[6]")} AS race_date, cells[7] AS race_time, cells[8] AS url,
           {RUN_TIME} AS ingestion_date, file_path
    FROM {split_cells_sql("race_csv_lines")} WHERE is_data)"""

# Opens a WITH clause with CTEs for all scanner `files`, `results` from readable files and `findings` from reports.
REPORTS_AND_FINDINGS = """
WITH files AS (
    SELECT *, ends_with(file_path, '.sarif') AS is_report,
           CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS readable
    FROM scan_reports
),
runs AS (
    SELECT * EXCLUDE (content, readable, entries), generate_subscripts(entries, 1)::INT - 1 AS run_index,
           unnest(entries) AS run
    FROM (SELECT *, CASE WHEN readable THEN json_extract(content, '$.runs[*]') END AS entries FROM files)
),
results AS (
    SELECT *, coalesce(result ->> '$.ruleId', '') AS rule_id, coalesce(result ->> '$.message.text', '') AS message,
           upper(coalesce(nullif(result ->> '$.properties.severity', ''), result ->> '$.level', '')) AS severity,
           list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity) - 1 AS severity_rank
    FROM (
        SELECT * EXCLUDE (run, entries), generate_subscripts(entries, 1)::INT - 1 AS result_index,
               unnest(entries) AS result
        FROM (SELECT *, json_extract(run, '$.results[*]') AS entries FROM runs)
    )
),
findings AS (SELECT * FROM results WHERE is_report)"""
