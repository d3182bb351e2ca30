"""Queries that replay a snapshot through the streaming jobs.

Each table is written to a source directory in batches, in arrival order. The job starts after each write and
stops once it has processed all available data, so every batch after the first resumes from the checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.batches import split_into_batches
from pitwall.plans.bronze import RACE_COLUMNS
from pitwall.queries import sql_parts as sql
from pitwall.queries.workspace import (
    RULES,
    RUN_TIME,
    create_scratch_layers,
    load_races_and_circuits,
    load_scanner_files,
)
from pitwall.scratch import new_scratch_path
from pitwall.sources.csv_files import RACES_CSV
from pitwall.sources.landing import land_in_parts
from pitwall.sources.snapshot import load_table
from pitwall.streaming import gate, layers, updates
from pitwall.streaming.runs import StreamConfig, read_parquet_stream

NUM_BATCHES = 3


def stream_ingest_races(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Append race CSV files to bronze as they land, each exactly once."""
    workspace = create_scratch_layers(spark)
    config = _create_stream_run(spark)
    races_table = workspace.races_table(spark)
    for lines in split_into_batches(
        load_table(spark, data_dir, "race_csv_lines"), F.xxhash64("file_path"), batches
    ):
        land_in_parts({RACES_CSV: lines}, workspace.landing_folder)
        layers.ingest_races(
            workspace.landing_folder, races_table, config, RUN_TIME
        ).awaitTermination()
    return races_table.refresh().read().select(*RACE_COLUMNS, "file_path")


RACES_WITH_FILE_SQL = (
    f"SELECT {', '.join(RACE_COLUMNS)}, file_path FROM {sql.CSV_RACES}"
)


def stream_silver(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Enrich races as they arrive and append them to silver."""
    silver_table = create_scratch_layers(spark).silver_table(spark)
    config = _create_stream_run(spark)
    races, circuits = load_races_and_circuits(spark, data_dir)
    for race_stream in _stream_batches(races.select(*RACE_COLUMNS), batches):
        layers.enrich_races(
            race_stream, circuits, silver_table, config, RULES
        ).awaitTermination()
    return silver_table.refresh().read()


STREAMED_SILVER_SQL = f"SELECT * FROM {sql.SILVER}"


def stream_gold(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Update the gold table as races arrive."""
    gold_table = create_scratch_layers(spark).gold_table(spark)
    config = _create_stream_run(spark)
    races, circuits = load_races_and_circuits(spark, data_dir)
    for race_stream in _stream_batches(races.select(*RACE_COLUMNS), batches):
        layers.maintain_gold(
            race_stream, circuits, gold_table, config, RULES
        ).awaitTermination()
    return gold_table.read()


STREAMED_GOLD_SQL = f"SELECT * FROM {sql.build_gold_sql(sql.SILVER)}"


def stream_race_state(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Maintain the latest state of each race, handling out-of-order and duplicate updates."""
    workspace = create_scratch_layers(spark)
    config = _create_stream_run(spark)
    states_table = workspace.table(spark, workspace.silver, "race_states")
    for update_stream in _stream_batches(
        load_table(spark, data_dir, "race_updates"), batches
    ):
        updates.track_races(update_stream, states_table, config).awaitTermination()
    return states_table.read()


LATEST_RACE_STATES_SQL = f"""
SELECT race_id, update_id, changed_at, is_deleted, race_year, round, circuit_id, name
FROM {sql.latest_updates_sql("race_updates", "race_id")}"""


def stream_update_counts(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Count deduplicated race updates per event date."""
    workspace = create_scratch_layers(spark)
    config = _create_stream_run(spark)
    counts_table = workspace.table(spark, workspace.golden, "update_counts")
    for update_stream in _stream_batches(
        load_table(spark, data_dir, "race_updates"), batches
    ):
        updates.count_updates(update_stream, counts_table, config).awaitTermination()
    return counts_table.read()


DAILY_UPDATE_COUNTS_SQL = """
SELECT timezone('UTC', changed_at)::DATE AS change_day, count(*) AS update_count,
       count(*) FILTER (is_deleted) AS delete_count, count(*) FILTER (delay > 86400) AS late_count,
       max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT *, floor((epoch_us(ingestion_date) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM race_updates
) GROUP BY change_day"""


def stream_stale_enrichment(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Join the two update streams to find race updates followed shortly by an update to their circuit."""
    workspace = create_scratch_layers(spark)
    config = _create_stream_run(spark)
    stale_enrichments_table = workspace.table(
        spark, workspace.silver, "stale_enrichments"
    )
    streams = (
        _stream_batches(load_table(spark, data_dir, name), batches)
        for name in ("race_updates", "circuit_updates")
    )
    for race_stream, circuit_stream in zip(*streams):
        updates.find_stale_enrichments(
            race_stream, circuit_stream, stale_enrichments_table, config
        ).awaitTermination()
    return stale_enrichments_table.refresh().read()


STALE_ENRICHMENTS_SQL = """
SELECT DISTINCT r.update_id AS race_update_id, c.update_id AS circuit_update_id, r.race_id, r.circuit_id,
       (epoch_us(c.changed_at) - epoch_us(r.changed_at)) // 1000000 AS gap_seconds
FROM race_updates r JOIN circuit_updates c ON r.circuit_id = c.circuit_id
WHERE NOT r.is_deleted AND c.changed_at > r.changed_at AND c.changed_at <= r.changed_at + INTERVAL 168 HOURS"""


def stream_repo_gate(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Update each repository's gate verdict as scanner reports are uploaded, including late-arriving reports."""
    workspace = create_scratch_layers(spark)
    config = _create_stream_run(spark)
    verdicts_table = workspace.table(spark, workspace.golden, "repo_verdicts")
    for report_stream in _stream_batches(
        load_scanner_files(spark, data_dir), batches, arrival="modified_at"
    ):
        gate.track_verdicts(report_stream, verdicts_table, config).awaitTermination()
    return verdicts_table.read()


NEWEST_BUILD_VERDICTS_SQL = f"""{sql.REPORTS_AND_FINDINGS},
newest AS (
    SELECT repo, build_id, count(*) AS files_scanned FROM files WHERE is_report GROUP BY repo, build_id
    QUALIFY build_id = max(build_id) OVER (PARTITION BY repo)
)
SELECT repo, build_id, files_scanned, count(*) FILTER (severity_rank >= 2) AS finding_count,
       if(finding_count > 0, 3, 0) AS exit_code
FROM newest LEFT JOIN findings USING (repo, build_id) GROUP BY repo, build_id, files_scanned"""


def _create_stream_run(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "stream"))


def _stream_batches(
    df: DataFrame, batches: int, arrival: str = "ingestion_date"
) -> Iterator[DataFrame]:
    """Append `df` to a source directory in batches, yielding a streaming DataFrame over it after each write."""
    source_dir = new_scratch_path(df.sparkSession, "feed")
    for batch in split_into_batches(df, F.col(arrival), batches):
        batch.write.parquet(source_dir, mode="append")
        yield read_parquet_stream(df.sparkSession, source_dir, df.schema)
