"""Reports on races after the cutoff year, by season, country and circuit."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import seasons
from pitwall.queries.sql_parts import SILVER
from pitwall.queries.workspace import load_races_and_circuits


def races_per_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count races per country and circuit."""
    return seasons.races_per_circuit(*load_races_and_circuits(spark, data_dir))


RACES_PER_CIRCUIT_SQL = f"SELECT country, circuit_ref, count(race_id) AS num_races_1978 FROM {SILVER} GROUP BY ALL"


def season_highest_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's highest circuit with its own country and labels, unlike gold's per-column maxima."""
    return seasons.highest_circuits(*load_races_and_circuits(spark, data_dir))


HIGHEST_CIRCUITS_SQL = f"""
SELECT race_year, circuit_id, circuit_ref, country, altitude, race_type, near_equator
FROM {SILVER} WHERE altitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY race_year ORDER BY altitude DESC, circuit_id, circuit_ref, country, near_equator
) = 1"""


def country_season_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gold measures by country and season, with subtotals for each and a grand total."""
    return seasons.country_season_cube(*load_races_and_circuits(spark, data_dir))


COUNTRY_SEASON_CUBE_SQL = f"""
SELECT ['country_year', 'country', 'year', 'total'][grouping(country, race_year) + 1] AS grain, country, race_year,
       count(*) AS row_count, count(location) AS conteo, count(DISTINCT circuit_id) AS circuit_count,
       max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM {SILVER} GROUP BY CUBE (country, race_year) HAVING count(*) > 0"""


def label_mix_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's altitude band distribution and its shares of international and near-equator races."""
    return seasons.label_mix(*load_races_and_circuits(spark, data_dir))


LABEL_MIX_SQL = f"""
SELECT race_year, count(*) FILTER (altitude < 100) AS baja, count(*) FILTER (altitude BETWEEN 100 AND 199) AS media,
       count(*) FILTER (altitude >= 200) AS alta, count(*) - count(altitude) AS no_altitude,
       avg((race_type = 'Internacional')::INT) AS international_share,
       avg((near_equator = 'Cerca del ecuador')::INT) AS equator_share, avg(altitude) AS mean_altitude
FROM {SILVER} GROUP BY race_year"""


def top_circuits_per_country(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each country's top circuits by race count, with their share of its races."""
    return seasons.top_circuits(*load_races_and_circuits(spark, data_dir), top)


TOP_CIRCUITS_SQL = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY race_count DESC, circuit_id)::INT AS place,
       circuit_id, race_count, race_count / sum(race_count) OVER (PARTITION BY country) AS country_share
FROM (
    SELECT country, circuit_id, count(DISTINCT race_id) AS race_count
    FROM {SILVER} WHERE country IS NOT NULL AND race_id IS NOT NULL GROUP BY ALL
) QUALIFY place <= 3"""


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count races per country and season, with year-over-year change, five-season moving average and running total."""
    return seasons.country_growth(*load_races_and_circuits(spark, data_dir))


COUNTRY_GROWTH_SQL = f"""
SELECT *, race_count - if(lag(race_year) OVER years = race_year - 1, lag(race_count) OVER years, 0) AS year_change,
       sum(race_count) OVER (years RANGE 4 PRECEDING) / 5 AS mean_5,
       (sum(race_count) OVER years)::BIGINT AS running_total
FROM (SELECT country, race_year, count(DISTINCT race_id) AS race_count FROM {SILVER} GROUP BY ALL)
WINDOW years AS (PARTITION BY country ORDER BY race_year)"""


def hosting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each circuit's streaks of consecutive seasons and the gaps between them."""
    return seasons.hosting_streaks(*load_races_and_circuits(spark, data_dir))


HOSTING_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, race_year - row_number() OVER (PARTITION BY circuit_id ORDER BY race_year) AS streak
    FROM (SELECT DISTINCT circuit_id, race_year FROM {SILVER})
)
SELECT circuit_id, min(race_year) AS first_year, max(race_year) AS last_year, count(*)::INT AS season_count,
       min(race_year) - lag(max(race_year)) OVER (PARTITION BY circuit_id ORDER BY streak) - 1 AS gap_before
FROM numbered GROUP BY circuit_id, streak"""


def season_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped circuits per season."""
    return seasons.season_turnover(*load_races_and_circuits(spark, data_dir))


SEASON_TURNOVER_SQL = f"""
WITH hosts AS (
    SELECT race_year, race_year - lag(race_year) OVER (PARTITION BY circuit_id ORDER BY race_year) AS since_last
    FROM (SELECT DISTINCT circuit_id, race_year FROM {SILVER})
),
counts AS (
    SELECT race_year, count(*) AS host_count, count(*) FILTER (since_last IS NULL) AS new_count,
           count(*) FILTER (since_last = 1) AS kept_count, count(*) FILTER (since_last > 1) AS returned_count
    FROM hosts GROUP BY race_year
)
SELECT this.*, coalesce(earlier.host_count, 0) - this.kept_count AS dropped_count
FROM counts this LEFT JOIN counts earlier ON earlier.race_year = this.race_year - 1"""
