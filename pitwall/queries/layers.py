"""Bronze, silver and gold jobs over the delivered files, run individually or as an end-to-end workflow."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.labels import band_of_altitude
from pitwall.plans import bronze, gold, silver, workflow
from pitwall.plans.layers import Layers
from pitwall.queries import sql_parts as sql
from pitwall.queries.workspace import (
    RULES,
    RUN_TIME,
    attach_bronze,
    load_csv_lines,
    land_csv_files,
    create_scratch_layers,
    load_races_and_circuits,
    write_bronze_circuits,
    write_bronze_races,
)
from pitwall.scratch import new_scratch_path, materialize
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV
from pitwall.sources.landing import land_files
from pitwall.sources.snapshot import load_table


def prepare_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the namespaces and the landing folder, land the delivered files and list them with their sizes."""
    return land_files(
        load_csv_lines(spark, data_dir), create_scratch_layers(spark).landing_folder
    )


LANDED_FILES_SQL = """
SELECT dataset, file_path, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS byte_count
FROM (SELECT 'circuits' AS dataset, * FROM circuit_csv_lines UNION ALL SELECT 'races', * FROM race_csv_lines)
GROUP BY ALL"""


def ingest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the circuit files into the bronze circuits table."""
    layers = create_scratch_layers(spark)
    landing_folder = land_csv_files(spark, data_dir, CIRCUITS_CSV)
    return bronze.ingest_circuits(
        spark, landing_folder, layers.catalog, layers.bronze, RUN_TIME
    ).read()


BRONZE_CIRCUITS_SQL = f"SELECT * EXCLUDE (url, file_path) FROM {sql.CSV_CIRCUITS}"


def ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the race files into the bronze races table, partitioned by season."""
    layers = create_scratch_layers(spark)
    landing_folder = land_csv_files(spark, data_dir, RACES_CSV)
    return bronze.ingest_races(
        spark, landing_folder, layers.catalog, layers.bronze, RUN_TIME
    ).read()


BRONZE_RACES_SQL = f"SELECT race_id, round, circuit_id, name, ingestion_date, race_year FROM {sql.CSV_RACES}"


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, join and label the bronze tables to build the silver table."""
    layers = attach_bronze(spark, data_dir)
    return silver.transform_silver(
        spark, layers.catalog, layers.bronze, layers.silver, RULES
    ).read()


SILVER_ROWS_SQL = f"SELECT * FROM {sql.SILVER}"


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, aggregate it by season into gold, and return the gold rows with the latest season first."""
    layers = attach_bronze(spark, data_dir)
    return gold.sort_by_season_desc(_build_from_bronze(spark, layers))


SEASON_SUMMARY_SQL = (
    f"SELECT * FROM {sql.build_gold_sql(sql.SILVER)} ORDER BY race_year DESC"
)


def clean_and_band_circuits(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[int], str | None] = band_of_altitude,
) -> DataFrame:
    """Drop circuits that are empty or have no key, then label altitudes with the Python function `rule`."""
    rules = replace(RULES, altitude_rule=rule)
    return silver.clean_circuits(load_table(spark, data_dir, "circuits")).select(
        "circuit_id", "circuit_ref", "name", "altitude", rules.altitude_category()
    )


BANDED_CIRCUITS_SQL = f"""
SELECT circuit_id, circuit_ref, name, altitude, {sql.ALTITUDE_BAND} AS altitude_category
FROM circuits WHERE circuit_id IS NOT NULL OR circuit_ref IS NOT NULL"""


def silver_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver rows to files, globally sorted by race_id and with row numbers."""
    export_df = silver.enrich(*load_races_and_circuits(spark, data_dir), RULES).select(
        *silver.EXPORT_ORDER
    )
    return silver.export_sorted(export_df, new_scratch_path(spark, "export"))


NUMBERED_SILVER_SQL = f"""
SELECT row_number() OVER (ORDER BY race_id NULLS FIRST, race_year, circuit_id, name_race NULLS FIRST,
                                   circuit_ref NULLS FIRST) AS row_no,
       race_id, race_year, circuit_id, name_race, circuit_ref
FROM {sql.SILVER}"""


def workflow_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow on the delivered files and return the gold table."""
    table = workflow.run_workflow(
        spark,
        create_scratch_layers(spark),
        land_csv_files(spark, data_dir),
        RUN_TIME,
        RULES,
    )
    return gold.sort_by_season_desc(table.read())


_DELIVERED_SILVER = sql.build_silver_sql(sql.CSV_RACES, sql.CSV_CIRCUITS)
DELIVERED_SEASON_SUMMARY_SQL = (
    f"SELECT * FROM {sql.build_gold_sql(_DELIVERED_SILVER)} ORDER BY race_year DESC"
)


def workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: one task fails once, the next exhausts its retries, and the run is resumed.

    Return each task's status after the first run, total attempts across both runs, and final table row count.
    """
    layers = create_scratch_layers(spark)
    tasks = workflow.build_daily_tasks(
        spark, layers, land_csv_files(spark, data_dir), RUN_TIME, RULES
    )
    tasks["ingest_races"] = _inject_failures(
        tasks["ingest_races"], attempts=1, after_writing=True
    )
    tasks["transform"] = _inject_failures(
        tasks["transform"], attempts=workflow.MAX_RETRIES + 1
    )
    journal = workflow.Journal.of_run(spark, layers, "drill")

    with suppress(workflow.WorkflowFailed):
        workflow.run_tasks(tasks, journal)
    first_run_statuses = {name: journal.state(name).status for name in tasks}
    workflow.run_tasks(tasks, journal)

    table_getters = (
        layers.circuits_table,
        layers.races_table,
        layers.silver_table,
        layers.gold_table,
    )
    task_summaries = [
        get_table(spark)
        .read()
        .agg(
            F.lit(name).alias("task"),
            F.lit(task_no).alias("task_no"),
            F.lit(first_run_statuses[name]).alias("first_status"),
            F.lit(journal.state(name).attempts).alias("attempts"),
            F.count("*").alias("row_count"),
        )
        for task_no, (name, get_table) in enumerate(zip(tasks, table_getters), start=1)
    ]
    return reduce(DataFrame.union, task_summaries)


DRILL_OUTCOME_SQL = f"""
SELECT 'ingest_circuits' AS task, 1 AS task_no, 'succeeded' AS first_status, 1 AS attempts, count(*) AS row_count
FROM {sql.CSV_CIRCUITS}
UNION ALL SELECT 'ingest_races', 2, 'succeeded', 2, count(*) FROM {sql.CSV_RACES}
UNION ALL SELECT 'transform', 3, 'failed', 4, count(*) FROM {_DELIVERED_SILVER}
UNION ALL SELECT 'load', 4, 'skipped', 1, count(DISTINCT race_year) FROM {_DELIVERED_SILVER}"""


def workflow_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on previously loaded tables and compare each season's counts before and after."""
    layers = create_scratch_layers(spark)
    write_bronze_circuits(spark, data_dir, layers)
    write_bronze_races(spark, data_dir, layers)
    _build_from_bronze(spark, layers)
    counts_before = materialize(_get_season_counts(spark, layers, "before"))
    workflow.run_workflow(
        spark, layers, land_csv_files(spark, data_dir), RUN_TIME, RULES
    )
    all_counts = counts_before.unionByName(
        _get_season_counts(spark, layers, "after"), allowMissingColumns=True
    )
    measures = ("races_before", "races_after", "conteo_before", "conteo_after")
    return (
        all_counts.groupBy("race_year")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna(0, measures[:2])
    )


SEASONS_BEFORE_AND_AFTER_SQL = f"""
SELECT s.*, earlier.conteo AS conteo_before, later.conteo AS conteo_after
FROM (
    SELECT race_year, count(*) FILTER (is_old) AS races_before, count(*) FILTER (NOT is_old) AS races_after
    FROM (SELECT race_year, true AS is_old FROM races UNION ALL SELECT race_year, false FROM {sql.CSV_RACES})
    GROUP BY race_year
) s
LEFT JOIN {sql.build_gold_sql(sql.SILVER)} earlier USING (race_year)
LEFT JOIN {sql.build_gold_sql(_DELIVERED_SILVER)} later USING (race_year)"""


def _build_from_bronze(spark: SparkSession, layers: Layers) -> DataFrame:
    """Write silver and gold. Silver is left unsorted because it is not used for lookups by ID here."""
    silver.transform_silver(
        spark, layers.catalog, layers.bronze, layers.silver, RULES, sort=False
    )
    return gold.load_gold(spark, layers.catalog, layers.silver, layers.golden).read()


def _get_season_counts(spark: SparkSession, layers: Layers, moment: str) -> DataFrame:
    """Union the current bronze race counts and gold `conteo` per season, suffixing both columns with `moment`."""
    race_counts = (
        layers.races_table(spark)
        .read()
        .groupBy("race_year")
        .agg(F.count("*").alias(f"races_{moment}"))
    )
    gold_counts = (
        layers.gold_table(spark)
        .read()
        .select("race_year", F.col("conteo").alias(f"conteo_{moment}"))
    )
    return race_counts.unionByName(gold_counts, allowMissingColumns=True)


def _inject_failures(
    task: Callable[[], object], attempts: int, after_writing: bool = False
) -> Callable[[], None]:
    """Wrap `task` so that its first `attempts` calls fail."""
    attempt_counter = count(1)

    def flaky_task() -> None:
        should_fail = next(attempt_counter) <= attempts
        if after_writing or not should_fail:
            task()
        if should_fail:
            raise OSError("outage staged for the recovery drill")

    return flaky_task
