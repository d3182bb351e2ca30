"""Incremental refresh of silver and gold from the update feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.times import utc_month
from pitwall.operators.joins import join_skewed, prefilter
from pitwall.operators.ordering import max_row_per_key
from pitwall.operators.sizing import collect_bounded, fits_broadcast
from pitwall.plans.gold import sort_by_season_desc, merge_summaries, summarize_bronze
from pitwall.plans.layers import Layers
from pitwall.plans.merges import UPDATE_ORDER, get_latest_updates, drop_deletes
from pitwall.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    filter_eligible_races,
    enrich,
    transform_silver,
)
from pitwall.scratch import materialize, temporary_stages
from pitwall.sources.patches import PatchedTable
from pitwall.sources.tables import Table

GOLD_SNAPSHOTS_TABLE = "season_summary_states"


def get_patched_silver_table(spark: SparkSession, layers: Layers) -> PatchedTable:
    """Return silver as a `PatchedTable` for refreshes. Compaction restores the layout of `transform_silver`."""
    return PatchedTable(
        layers.silver_table(spark), [["race_id"], ["circuit_id"]], sorted_by="race_id"
    )


def refresh_silver(
    layers: Layers,
    race_updates: DataFrame,
    circuit_updates: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
) -> Table:
    """Merge one batch of race and circuit updates into bronze and silver, writing only the affected rows.

    The affected silver rows are those of updated races and of all races at an updated circuit, including races
    whose circuit arrived late. Every step is idempotent because it writes final values rather than increments,
    so a batch can safely be replayed or retried after a failure.
    """
    spark = race_updates.sparkSession
    with temporary_stages(spark):
        race_changes = _merge_batch(layers.races_table(spark), race_updates, "race_id")
        circuit_changes = _merge_batch(
            layers.circuits_table(spark), circuit_updates, "circuit_id"
        )
        if not layers.silver_table(spark).exists():
            return transform_silver(
                spark, layers.catalog, layers.bronze, layers.silver, rules
            )

        races = PatchedTable(layers.races_table(spark), [["race_id"]])
        race_ids = race_changes.select("race_id")
        circuits = layers.circuits_table(spark).read()
        circuit_ids = circuit_changes.select("circuit_id")
        # Each updated circuit's only bronze row is now its latest update, so there is no need to join the full table.
        updated_circuit_rows = _build_silver_for_circuits(
            drop_deletes(circuit_changes), races, rules
        )
        updated_races = drop_deletes(race_changes)
        remaining_races = join_skewed(
            updated_races, circuit_ids, "circuit_id", "left_anti"
        )
        other_circuit_rows = enrich(
            remaining_races,
            prefilter(circuits, updated_races.select("circuit_id")),
            rules,
        )
        refreshed_rows = updated_circuit_rows.unionByName(other_circuit_rows)
        return get_patched_silver_table(spark, layers).replace(
            [race_ids, circuit_ids], refreshed_rows
        )


def _build_silver_for_circuits(
    circuits: DataFrame, races: PatchedTable, rules: SilverRules
) -> DataFrame:
    """Build the silver rows for all `races` at the given `circuits`.

    Races are filtered first because applying patches and detecting skewed circuit keys both require scanning them.
    """
    circuit_ids = circuits.select("circuit_id")
    versions = prefilter(filter_eligible_races(races.versions(), rules), circuit_ids)
    # If there are too many circuits to prefilter by, materializing would copy the whole table.
    if fits_broadcast(circuit_ids):
        versions = materialize(versions)
    return enrich(races.current(versions), circuits, rules, versions)


def _merge_batch(table: Table, batch: DataFrame, key: str) -> DataFrame:
    """Merge `batch` into `table` and return the latest known update for each key in the batch.

    A sibling log table records every applied update, including deletes. The batch is deduplicated against
    this log, so a late-arriving older update cannot overwrite a newer one.
    """
    update_log = table.sibling("applied_updates")
    columns = {*table.read().columns, *UPDATE_ORDER, "is_deleted"}
    candidates = batch.select(
        *(name for name in batch.columns if name in columns),
        F.lit(False).alias("is_logged")
    )
    if update_log.exists():
        logged_updates = join_skewed(
            update_log.read(), batch.select(key).distinct(), key, "left_semi"
        )
        candidates = candidates.unionByName(
            logged_updates.withColumn("is_logged", F.lit(True))
        )
    latest_updates = materialize(get_latest_updates(candidates, key))
    update_log.append(latest_updates.filter(~F.col("is_logged")).drop("is_logged"))
    PatchedTable(table, [[key]]).replace(
        [latest_updates.select(key)], drop_deletes(latest_updates)
    )
    return latest_updates


def build_gold_snapshots(
    races: DataFrame,
    circuits: DataFrame,
    updates: DataFrame,
    months: Sequence[date],
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a month-end gold snapshot for each of `months`. `races` is the baseline before any `updates`.

    Each race version has a validity interval in months. Aggregating by interval and then expanding each
    interval into its months takes a single pass over the races, regardless of the number of months.
    """
    race_columns = ("race_year", "circuit_id")
    valid_updates = updates.filter(F.col("race_id").isNotNull()).select(
        "race_id",
        utc_month(F.col("ingestion_date")).alias("since"),
        *UPDATE_ORDER,
        "is_deleted",
        *race_columns
    )
    monthly_updates = max_row_per_key(valid_updates, ["race_id", "since"], UPDATE_ORDER)
    window = Window.partitionBy("race_id").orderBy("since")
    latest = F.max(F.struct(*UPDATE_ORDER, "is_deleted", *race_columns)).over(window)
    history = monthly_updates.select(
        "since", F.lead("since").over(window).alias("until"), latest.alias("standing")
    )

    first_updates = valid_updates.groupBy("race_id").agg(F.min("since").alias("until"))
    baseline = join_skewed(
        filter_eligible_races(races, rules).select("race_id", *race_columns),
        first_updates,
        "race_id",
        "left",
    )
    versions = drop_deletes(history.select("since", "until", "standing.*")).unionByName(
        baseline, allowMissingColumns=True
    )

    per_interval = summarize_bronze(versions, circuits, rules, by=("since", "until"))
    month = F.col("batch_month")
    is_outside_interval = (month < F.col("since")) | (month >= F.col("until"))
    per_month = per_interval.withColumn(
        "batch_month", F.explode(F.lit(list(months)).cast("array<date>"))
    )
    return merge_summaries(
        per_month.filter(~is_outside_interval.eqNullSafe(True)), by=("batch_month",)
    )


def publish_gold_snapshots(
    layers: Layers,
    races: DataFrame,
    circuits: DataFrame,
    updates: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
) -> Table:
    """Write a snapshot for each UTC month in which updates arrived, and overwrite gold with the latest one.

    Previously published snapshots are left unchanged, except the latest, whose month may have been incomplete.
    Returns the snapshots table.
    """
    spark = races.sparkSession
    snapshots = layers.table(spark, layers.golden, GOLD_SNAPSHOTS_TABLE)
    latest_month = (
        snapshots.read().agg(F.max("batch_month")).first()[0]
        if snapshots.exists()
        else None
    )
    ingestion_months = collect_bounded(
        updates.select(utc_month(F.col("ingestion_date"))).distinct(), "months"
    )
    months = sorted(
        month
        for (month,) in ingestion_months
        if latest_month is None or month >= latest_month
    )

    snapshots.replace_partitions(
        build_gold_snapshots(races, circuits, updates, months, rules), "batch_month"
    )
    if months:
        latest_snapshot = (
            snapshots.read()
            .filter(F.col("batch_month") == months[-1])
            .drop("batch_month")
        )
        layers.gold_table(spark).overwrite(sort_by_season_desc(latest_snapshot))
    return snapshots


def find_restatements(snapshots: DataFrame) -> DataFrame:
    """Return the seasons whose count changed between consecutive gold snapshots. A missing season counts as 0."""
    months = sorted(
        month for (month,) in snapshots.select("batch_month").distinct().collect()
    )
    month_array = F.lit(months).cast("array<date>")
    next_month = F.get(
        month_array, F.array_position(month_array, F.col("batch_month")).cast("int")
    )
    zero = F.lit(0).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), "batch_month", zero, "conteo", next_month, "conteo", zero
    )
    return (
        snapshots.select(
            "race_year", stacked_counts.alias("batch_month", "before", "after")
        )
        .filter(F.col("batch_month").isin(months[1:]))
        .groupBy("batch_month", "race_year")
        .agg(
            F.sum("before").alias("conteo_before"), F.sum("after").alias("conteo_after")
        )
        .filter("conteo_before <> conteo_after")
    )
