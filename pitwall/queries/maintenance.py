"""Table maintenance: merges, partial reloads, change history and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.batches import split_into_batches
from pitwall.plans import bronze, compaction, gold, history, merges, refresh, silver
from pitwall.queries import sql_parts as sql
from pitwall.queries.workspace import (
    RULES,
    RUN_TIME,
    land_csv_files,
    create_scratch_layers,
    load_races_and_circuits,
    write_bronze_circuits,
    write_bronze_races,
)
from pitwall.sources.csv_files import RACES_CSV
from pitwall.sources.snapshot import load_table

_RACE_COLUMNS_SQL = ", ".join(bronze.RACE_COLUMNS)
_CIRCUIT_COLUMNS_SQL = ", ".join(bronze.CIRCUIT_COLUMNS)


def races_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the accumulated bronze races into a table with the latest row per race."""
    layers = create_scratch_layers(spark)
    table = merges.deduplicate_races(
        load_table(spark, data_dir, "races"), layers.catalog, layers.bronze
    )
    return table.read().select(*bronze.RACE_COLUMNS, "row_count")


CURRENT_RACES_SQL = f"""
SELECT {_RACE_COLUMNS_SQL}, count(*) OVER (PARTITION BY race_id) AS row_count FROM races WHERE race_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY race_id ORDER BY ingestion_date DESC, race_year DESC, round DESC, circuit_id DESC, name DESC
) = 1"""


def races_compact(
    spark: SparkSession,
    data_dir: str,
    loads: int = 3,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append the races in batches, compact the table, and return row, race and file counts per season."""
    table = create_scratch_layers(spark).races_table(spark)
    races = load_table(spark, data_dir, "races").select(*bronze.RACE_COLUMNS)
    for batch in split_into_batches(races, F.col("ingestion_date"), loads):
        table.append(batch, partition_by="race_year")
    report = compaction.compact(table, target_file_bytes)
    race_counts = (
        table.read()
        .groupBy("race_year")
        .agg(F.count_distinct("race_id"))
        .toDF("season", "race_count")
    )
    return report.join(race_counts, F.equal_null("race_year", "season")).select(
        "race_year", "row_count", "race_count", "files_before", "files_after"
    )


def races_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, inserts and deletes into the partitioned bronze races table."""
    table = write_bronze_races(spark, data_dir, create_scratch_layers(spark))
    return merges.merge_races(table, load_table(spark, data_dir, "race_updates")).read()


MERGED_RACES_SQL = f"""
SELECT {_RACE_COLUMNS_SQL} FROM races ANTI JOIN race_updates USING (race_id)
UNION ALL SELECT {_RACE_COLUMNS_SQL} FROM {sql.latest_updates_sql("race_updates", "race_id")} WHERE NOT is_deleted"""


def circuits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new circuits into the bronze circuits table."""
    table = write_bronze_circuits(spark, data_dir, create_scratch_layers(spark))
    return merges.merge_circuits(table, load_table(spark, data_dir, "circuit_updates"))


MERGED_CIRCUITS_SQL = f"""
SELECT {_CIRCUIT_COLUMNS_SQL}, 'kept' AS merge_action FROM circuits ANTI JOIN circuit_updates USING (circuit_id)
UNION ALL
SELECT {_CIRCUIT_COLUMNS_SQL}, if(EXISTS (FROM circuits c WHERE c.circuit_id = w.circuit_id), 'updated', 'inserted')
FROM {sql.latest_updates_sql("circuit_updates", "circuit_id")} w"""


def races_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and column-level changes that merging the race updates would produce."""
    return merges.preview_race_changes(
        load_table(spark, data_dir, "races"),
        load_table(spark, data_dir, "race_updates"),
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN bool_or(r.{name} IS DISTINCT FROM w.{name}) THEN '{name}' END"
    for name in (
        "race_year",
        "round",
        "circuit_id",
        "name",
        "race_date",
        "race_time",
        "url",
    )
)
PENDING_RACE_CHANGES_SQL = f"""
SELECT race_id, update_id, stored_rows,
       CASE WHEN is_deleted AND stored_rows = 0 THEN 'ignored' WHEN is_deleted THEN 'deleted'
            WHEN stored_rows = 0 THEN 'inserted' WHEN differing <> '' THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       if(change_kind = 'updated', differing, '') AS changed_columns
FROM (
    SELECT w.race_id, update_id, is_deleted, count(r.race_id) AS stored_rows,
           concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing
    FROM {sql.latest_updates_sql("race_updates", "race_id")} w LEFT JOIN races r ON r.race_id = w.race_id GROUP BY ALL
)"""


def circuits_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each circuit with its validity period (SCD Type 2)."""
    layers = create_scratch_layers(spark)
    circuits = load_table(spark, data_dir, "circuits")
    updates = load_table(spark, data_dir, "circuit_updates")
    return history.write_circuit_history(
        circuits, updates, layers.catalog, layers.silver
    ).read()


_TRACKED_COLUMNS_SQL = ", ".join(bronze.CIRCUIT_VALUE_COLUMNS)
CIRCUIT_VERSIONS_SQL = f"""
WITH states AS (
    SELECT * FROM (
        SELECT circuit_id, {_TRACKED_COLUMNS_SQL}, ingestion_date AS valid_from, NULL AS update_id FROM circuits
        UNION ALL SELECT circuit_id, {_TRACKED_COLUMNS_SQL}, changed_at, update_id FROM circuit_updates
    ) WHERE circuit_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, valid_from ORDER BY update_id DESC, {" DESC, ".join(bronze.CIRCUIT_VALUE_COLUMNS)} DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY ({_TRACKED_COLUMNS_SQL}) IS DISTINCT FROM lag(({_TRACKED_COLUMNS_SQL})) OVER (PARTITION BY circuit_id ORDER BY valid_from)
)
SELECT circuit_id, {_TRACKED_COLUMNS_SQL}, (row_number() OVER timeline)::INT AS version_no, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY circuit_id ORDER BY valid_from)"""


def race_updates_as_of_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race update to its circuit's version as of the time of the change."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("race_updates", "circuits", "circuit_updates")
    )
    return history.join_circuits_as_of_update(*tables)


CIRCUIT_AS_OF_UPDATE_SQL = f"""
WITH matched AS (
    SELECT r.update_id, r.race_id, r.circuit_id, c.update_id AS circuit_update_id, c.country, c.altitude
    FROM race_updates r LEFT JOIN circuit_updates c ON c.circuit_id = r.circuit_id AND c.changed_at <= r.changed_at
    WHERE NOT r.is_deleted
    QUALIFY row_number() OVER (PARTITION BY r.update_id ORDER BY c.changed_at DESC, c.update_id DESC) = 1
),
loaded AS (
    SELECT * FROM circuits
    QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY ingestion_date DESC, country DESC, altitude DESC) = 1
)
SELECT *, {sql.ALTITUDE_BAND} AS altitude_category FROM (
    SELECT update_id, race_id, m.circuit_id,
           CASE WHEN circuit_update_id IS NOT NULL THEN 'update' WHEN s.circuit_id IS NOT NULL THEN 'stored'
                ELSE 'none' END AS origin,
           circuit_update_id, if(origin = 'update', m.country, s.country) AS country,
           if(origin = 'update', m.altitude, s.altitude) AS altitude
    FROM matched m LEFT JOIN loaded s ON s.circuit_id = m.circuit_id
)"""


def races_season_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the bronze race partitions for seasons present in the CSV delivery."""
    layers = create_scratch_layers(spark)
    landing_folder = land_csv_files(spark, data_dir, RACES_CSV)
    write_bronze_races(spark, data_dir, layers)
    return bronze.reload_seasons(
        spark, landing_folder, layers.catalog, layers.bronze, RUN_TIME
    ).read()


RELOADED_RACES_SQL = f"""
WITH delivered AS (SELECT {_RACE_COLUMNS_SQL} FROM {sql.CSV_RACES})
SELECT {_RACE_COLUMNS_SQL} FROM races r
WHERE NOT EXISTS (FROM delivered d WHERE d.race_year IS NOT DISTINCT FROM r.race_year)
UNION ALL FROM delivered"""


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build silver, then incrementally refresh bronze and silver from batches of race and circuit updates."""
    layers = create_scratch_layers(spark)
    write_bronze_circuits(spark, data_dir, layers)
    write_bronze_races(spark, data_dir, layers)
    table = silver.transform_silver(
        spark, layers.catalog, layers.bronze, layers.silver, RULES
    )
    race_batches, circuit_batches = (
        split_into_batches(
            load_table(spark, data_dir, feed), F.col("ingestion_date"), batches
        )
        for feed in ("race_updates", "circuit_updates")
    )
    for race_updates, circuit_updates in zip(race_batches, circuit_batches):
        refresh.refresh_silver(layers, race_updates, circuit_updates, RULES)
    return table.read().select(
        "race_id",
        "race_year",
        "circuit_id",
        "name_race",
        "name",
        "country",
        "altitude",
        "altitude_category",
    )


SILVER_AFTER_UPDATES_SQL = f"""
SELECT race_id, race_year, circuit_id, name_race, name, country, altitude, altitude_category
FROM {sql.build_silver_sql(f"({MERGED_RACES_SQL})", f"({MERGED_CIRCUITS_SQL})")}"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold snapshot for each month of race updates so that restatements can be traced."""
    races, circuits = load_races_and_circuits(spark, data_dir)
    snapshots = refresh.publish_gold_snapshots(
        create_scratch_layers(spark),
        races,
        circuits,
        load_table(spark, data_dir, "race_updates"),
    )
    return snapshots.read().select(
        "batch_month", "race_year", "conteo", "max_altitude", "min_altitude"
    )


MONTHLY_GOLD_SNAPSHOTS_SQL = """
WITH arrivals AS (SELECT *, date_trunc('month', timezone('UTC', ingestion_date))::DATE AS arrived FROM race_updates),
months AS (SELECT list(DISTINCT arrived) FROM arrivals),
winners AS (
    SELECT * FROM (SELECT *, unnest((FROM months)) AS batch_month FROM arrivals)
    WHERE arrived <= batch_month AND race_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_month, race_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT batch_month, race_year, circuit_id FROM (SELECT *, unnest((FROM months)) AS batch_month FROM races)
    ANTI JOIN winners USING (batch_month, race_id)
    UNION ALL SELECT batch_month, race_year, circuit_id FROM winners WHERE NOT is_deleted
)
SELECT batch_month, race_year, count(location) AS conteo, max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM merged JOIN circuits USING (circuit_id) WHERE race_year > 1978 GROUP BY ALL"""


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasons whose published count changed between consecutive monthly gold snapshots."""
    return refresh.find_restatements(gold_incremental_refresh(spark, data_dir))


RESTATED_SEASONS_SQL = f"""
WITH states AS ({MONTHLY_GOLD_SNAPSHOTS_SQL}),
steps AS (
    SELECT batch_month, lag(batch_month) OVER (ORDER BY batch_month) AS earlier
    FROM (SELECT DISTINCT batch_month FROM states) QUALIFY earlier IS NOT NULL
),
before AS (SELECT steps.batch_month, race_year, conteo FROM steps JOIN states ON states.batch_month = earlier),
after AS (SELECT batch_month, race_year, conteo FROM steps JOIN states USING (batch_month))
SELECT batch_month, race_year, coalesce(before.conteo, 0) AS conteo_before, coalesce(after.conteo, 0) AS conteo_after
FROM before FULL JOIN after USING (batch_month, race_year) WHERE conteo_before <> conteo_after"""


def gold_season_backfill(
    spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2009
) -> DataFrame:
    """Publish gold, then backfill a range of seasons using corrected circuits, leaving other seasons unchanged."""
    layers = create_scratch_layers(spark)
    races = write_bronze_races(spark, data_dir, layers).read()
    circuits = load_table(spark, data_dir, "circuits")
    table = layers.gold_table(spark).overwrite(gold.summarize_bronze(races, circuits))
    updated_circuits = merges.apply_updates(
        circuits, load_table(spark, data_dir, "circuit_updates"), "circuit_id"
    )
    gold.backfill_seasons(table, races, updated_circuits, first_year, last_year)
    is_rebuilt = F.col("race_year").between(first_year, last_year).alias("rebuilt")
    return table.read().select(
        "race_year", "conteo", "max_altitude", "min_altitude", "country", is_rebuilt
    )


BACKFILLED_GOLD_SQL = f"""
SELECT race_year, conteo, max_altitude, min_altitude, country, rebuilt FROM (
    SELECT *, false AS rebuilt FROM {sql.build_gold_sql(sql.SILVER)}
    UNION ALL SELECT *, true FROM {sql.build_gold_sql(sql.build_silver_sql("races", f"({MERGED_CIRCUITS_SQL})"))}
) WHERE rebuilt = (race_year BETWEEN 2000 AND 2009)"""
