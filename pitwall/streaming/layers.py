"""Streaming jobs for the bronze, silver and gold layers, reusing the batch transformations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.bronze import build_bronze_races
from pitwall.plans.gold import sort_by_season_desc, merge_summaries, summarize_bronze
from pitwall.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    filter_eligible_races,
    enrich,
)
from pitwall.sources.csv_files import RACES_CSV, read_cells
from pitwall.sources.landing import original_file_path
from pitwall.sources.tables import Table
from pitwall.streaming.runs import StreamConfig, create_file_stream_reader


def ingest_races(
    landing_dir: str,
    races_table: Table,
    config: StreamConfig,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Append each new race file to `races_table` exactly once, tagging rows with their source file path."""
    spark = races_table.spark
    source_dir = f"{landing_dir}/{RACES_CSV.dataset}"
    raw_df = read_cells(
        spark,
        source_dir,
        RACES_CSV.headers,
        create_file_stream_reader(spark, source_dir),
    )
    with_path_df = raw_df.withColumn("file_path", original_file_path(spark, source_dir))
    bronze_df = build_bronze_races(RACES_CSV.typed(with_path_df), run_time, "file_path")
    return config.append_to(
        races_table, bronze_df.hint("rebalance", "race_year"), partition_by="race_year"
    )


def enrich_races(
    races: DataFrame,
    circuits: DataFrame,
    silver_table: Table,
    config: StreamConfig,
    rules: SilverRules = DEFAULT_RULES,
    typical_races: DataFrame | None = None,
) -> StreamingQuery:
    """Enrich the `races` stream and append the result to `silver_table`.

    The join salts the circuits that are hot keys in `typical_races`, which defaults to the existing silver data. The
    query is stateless, so adaptive query execution also splits any other skewed partitions in each micro-batch.
    """
    if typical_races is None and silver_table.exists():
        typical_races = silver_table.refresh().read()
    return config.append_to(
        silver_table, enrich(races, circuits, rules, keyed_like=typical_races)
    )


def maintain_gold(
    races: DataFrame,
    circuits: DataFrame,
    gold_table: Table,
    config: StreamConfig,
    rules: SilverRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Merge each micro-batch of `races` into the running totals and publish them to `gold_table`.

    The totals record the last merged batch ID, so a batch replayed after a failure isn't counted twice.
    """
    totals_table = gold_table.sibling("totals")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = summarize_bronze(batch_df, circuits, rules).withColumn(
            "last_batch", F.lit(batch_id).cast("bigint")
        )
        existing_totals = (
            totals_table.read() if totals_table.exists() else batch_totals.limit(0)
        )
        if existing_totals.filter(F.col("last_batch") == batch_id).isEmpty():
            merged_totals = merge_summaries(batch_totals.unionByName(existing_totals))
            totals_table.overwrite(
                merged_totals.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
            )
        gold_table.overwrite(
            sort_by_season_desc(totals_table.read().drop("last_batch"))
        )

    return config.for_each_batch(
        filter_eligible_races(races, rules).select(
            "race_id", "race_year", "circuit_id"
        ),
        merge_batch,
    )
