"""Release checks: compare new rules against production, and publish gold with rollback support."""

import logging
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import gold, merges, silver
from pitwall.plans.comparison import compare_tables
from pitwall.plans.layers import GOLD_TABLE
from pitwall.queries import sql_parts as sql
from pitwall.queries.maintenance import MERGED_CIRCUITS_SQL
from pitwall.queries.workspace import (
    RULES,
    attach_bronze,
    create_scratch_layers,
    load_races_and_circuits,
)
from pitwall.scratch import materialize
from pitwall.sources.snapshot import load_table

log = logging.getLogger(__name__)

DEVELOPMENT_RULES = replace(RULES, cutoff_year=1975, altitude_limits=(100, 250))
COMPARED_COLUMNS = (
    "race_id",
    "race_year",
    "circuit_id",
    "country",
    "altitude",
    "altitude_category",
)


def compare_environments(
    spark: SparkSession,
    data_dir: str,
    development_rules: silver.SilverRules = DEVELOPMENT_RULES,
) -> DataFrame:
    """Build silver with production and development rules, and return the rows that would be added or removed."""
    production = attach_bronze(spark, data_dir)
    development = create_scratch_layers(spark)
    prod_table, dev_table = (
        silver.transform_silver(
            spark,
            production.catalog,
            production.bronze,
            layers.silver,
            rules,
            sort=False,
        )
        for layers, rules in ((production, RULES), (development, development_rules))
    )
    return compare_tables(
        spark, prod_table.identifier, dev_table.identifier, COMPARED_COLUMNS
    )


CHANGED_SILVER_ROWS_SQL = f"""
WITH pairs AS (SELECT race_id, race_year, circuit_id, country, altitude FROM races JOIN circuits USING (circuit_id))
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS prod_rows, count(*) FILTER (is_new) AS dev_rows
FROM (
    SELECT *, {sql.ALTITUDE_BAND} AS altitude_category, false AS is_new FROM pairs WHERE race_year > 1978
    UNION ALL SELECT *, {sql.ALTITUDE_BAND.replace("200", "250")}, true FROM pairs WHERE race_year > 1975
) GROUP BY ALL HAVING prod_rows <> dev_rows"""


def gold_publish(
    spark: SparkSession, data_dir: str, name: str = GOLD_TABLE
) -> DataFrame:
    """Simulate a failed publish, a successful one and a rollback on a Parquet table, returning its rows per stage."""
    layers = replace(create_scratch_layers(spark), gold_name=name)
    table, (races, circuits) = layers.gold_table(spark), load_races_and_circuits(
        spark, data_dir
    )
    updated_circuits = merges.apply_updates(
        circuits, load_table(spark, data_dir, "circuit_updates"), "circuit_id"
    )
    new_gold = materialize(gold.summarize_bronze(races, updated_circuits))

    def take_snapshot(stage: str) -> DataFrame:
        df = spark.table(table.identifier)
        return materialize(
            df.select(
                F.lit(stage).alias("stage"),
                "race_year",
                "conteo",
                "max_altitude",
                "min_altitude",
            )
        )

    gold.summarize_bronze(races, circuits).write.saveAsTable(
        table.identifier, format="parquet"
    )
    snapshots = [take_snapshot("initial")]
    failing_df = spark.range(1, numPartitions=1).select(
        F.raise_error("outage staged for the release drill").cast("int")
    )
    try:
        table.overwrite(
            new_gold.unionByName(failing_df.toDF("race_year"), allowMissingColumns=True)
        )
    except (PySparkException, Py4JJavaError):
        log.warning(
            "Publishing %s failed; its readers keep the old rows", table.identifier
        )
    snapshots.append(take_snapshot("failed"))
    table.overwrite(gold.sort_by_season_desc(new_gold))
    snapshots.append(take_snapshot("published"))
    table.roll_back()
    return reduce(DataFrame.union, [*snapshots, take_snapshot("rolled_back")])


GOLD_PER_RELEASE_STAGE_SQL = f"""
SELECT stage, race_year, conteo, max_altitude, min_altitude FROM (
    SELECT unnest(['initial', 'failed', 'rolled_back']) AS stage, * FROM {sql.build_gold_sql(sql.SILVER)}
    UNION ALL SELECT 'published', * FROM {sql.build_gold_sql(sql.build_silver_sql("races", f"({MERGED_CIRCUITS_SQL})"))}
)"""
