"""Streaming jobs for the update feeds, which contain late, out-of-order and duplicate records.

These jobs must accept arbitrarily late updates, so none of them sets a watermark.
"""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    seconds_between,
    utc_day,
)
from pitwall.functions.values import floor_divide
from pitwall.operators.cleaning import deduplicate_stream
from pitwall.plans.merges import get_latest_updates, drop_deletes
from pitwall.session import get_parallelism
from pitwall.sources import storage
from pitwall.sources.patches import PatchedTable
from pitwall.sources.tables import Table
from pitwall.streaming.runs import StreamConfig

STALE_WITHIN_HOURS = 168

_RACE_STATE_COLUMNS = (
    "race_id",
    "update_id",
    "changed_at",
    "is_deleted",
    "race_year",
    "round",
    "circuit_id",
    "name",
)

# Every circuit update is replicated to each salt bucket, so cap the default count regardless of parallelism.
_MAX_SALT_BUCKETS = 32


def track_races(
    updates: DataFrame, state_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert each race's latest update into `state_table`, keeping tombstones so older updates can't undo a delete.

    The latest updates are held in Spark's state store, and each micro-batch writes only the races it has updates for.
    """
    latest_updates = get_latest_updates(updates.select(*_RACE_STATE_COLUMNS), "race_id")
    patched_table = PatchedTable(state_table, [["race_id"]])
    return config.for_each_batch(
        latest_updates,
        lambda batch_df, _: patched_table.upsert(batch_df),
        output_mode="update",
    )


def count_updates(
    updates: DataFrame,
    counts_table: Table,
    config: StreamConfig,
    late_after_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Maintain update, delete and late-arrival metrics per UTC day of `changed_at` in `counts_table`."""
    delay = seconds_between(F.col("changed_at"), F.col("ingestion_date"))
    daily_counts = (
        deduplicate_stream(
            updates.select("update_id", "is_deleted", "changed_at", "ingestion_date"),
            "update_id",
        )
        .groupBy(utc_day(F.col("changed_at")).alias("change_day"))
        .agg(
            F.count("*").alias("update_count"),
            F.count_if("is_deleted").alias("delete_count"),
            F.count_if(delay > late_after_seconds).alias("late_count"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return config.for_each_batch(
        daily_counts,
        lambda totals, _: counts_table.overwrite(totals),
        output_mode="complete",
    )


def find_stale_enrichments(
    race_updates: DataFrame,
    circuit_updates: DataFrame,
    output_table: Table,
    config: StreamConfig,
    hours: int = STALE_WITHIN_HOURS,
    slices: int | None = None,
) -> StreamingQuery:
    """Pair each race update with the updates to its circuit in the following `hours`, and append to `output_table`.

    The join key includes the circuit and a time bucket of `hours`, so only updates close in time are compared.
    Any circuit can become a hot key, so race updates are salted across `slices` buckets, and the far fewer circuit
    updates are replicated to every bucket.
    """
    slices = _load_or_init_salt_buckets(
        output_table.spark,
        config,
        hours,
        slices or _default_salt_buckets(output_table.spark),
    )
    window_micros = hours * 3600 * MICROS_PER_SECOND
    time_bucket = floor_divide(F.unix_micros("changed_at"), window_micros)

    races = _deduplicate_updates(drop_deletes(race_updates), "race_id").select(
        F.col("update_id").alias("race_update_id"),
        F.col("changed_at").alias("race_changed_at"),
        "race_id",
        "circuit_id",
        time_bucket.alias("period"),
        F.pmod(F.hash("update_id"), F.lit(slices)).alias("slice"),
    )
    circuits = (
        _deduplicate_updates(circuit_updates)
        .withColumn("period", F.explode(F.array(time_bucket - 1, time_bucket)))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    )
    gap_micros = F.unix_micros("changed_at") - F.unix_micros("race_changed_at")
    matched = races.join(circuits, ["circuit_id", "period", "slice"]).filter(
        gap_micros.between(1, window_micros)
    )
    stale_enrichments = matched.select(
        "race_update_id",
        F.col("update_id").alias("circuit_update_id"),
        "race_id",
        "circuit_id",
        floor_divide(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
    )
    return config.append_to(output_table, stale_enrichments)


def _deduplicate_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    updates_with_circuit = updates.filter(F.col("circuit_id").isNotNull())
    return deduplicate_stream(
        updates_with_circuit.select(
            "update_id", "circuit_id", "changed_at", *extra_columns
        ),
        "update_id",
    )


def _default_salt_buckets(spark: SparkSession) -> int:
    """Return the square root of the task count, rounded up and capped at `_MAX_SALT_BUCKETS`.

    The largest task gets 1/buckets of a hot circuit's rows, plus replicated circuit updates in proportion to
    buckets/tasks. The optimum therefore scales with sqrt(tasks); beyond it, replication costs more than salting saves.
    """
    return min(math.ceil(math.sqrt(get_parallelism(spark))), _MAX_SALT_BUCKETS)


def _load_or_init_salt_buckets(
    spark: SparkSession, config: StreamConfig, hours: int, slices: int
) -> int:
    """Return the salt bucket count stored with the checkpoint, saving it on the first run.

    Join state is keyed by time bucket and salt, so both settings must stay fixed across restarts.
    """
    path = f"{config.checkpoint}/join_layout.json"
    if not storage.exists(spark, path):
        storage.create_text_file(
            spark, path, json.dumps({"hours": hours, "slices": slices})
        )
    layout = json.loads(storage.read_text(spark, path))
    if layout["hours"] != hours:
        raise ValueError(
            f"This checkpoint matches within {layout['hours']} hours; use a new one for {hours}"
        )
    if "busy_circuits" in layout:
        raise ValueError(
            "This checkpoint slices only some circuits, which is no longer supported; use a new one"
        )
    return layout["slices"]
