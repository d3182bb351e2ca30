"""Merge the CDC update feeds into the bronze tables.

Each update contains a full record. For each id, the latest update by changed_at, then update_id, is applied,
so the result is independent of arrival order and duplicate delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.ordering import max_row_per_key
from pitwall.plans.bronze import RACE_COLUMNS
from pitwall.scratch import materialize, temporary_stages
from pitwall.sources.tables import Table

UPDATE_ORDER = ("changed_at", "update_id")
CURRENT_RACES_TABLE = "races_current"

_COMPARED_RACE_COLUMNS = (
    "race_year",
    "round",
    "circuit_id",
    "name",
    "race_date",
    "race_time",
    "url",
)


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key, ignoring updates with a null key."""
    return max_row_per_key(updates.filter(F.col(key).isNotNull()), [key], UPDATE_ORDER)


def drop_deletes(updates: DataFrame) -> DataFrame:
    """Filter out delete records. Only the race feed contains deletes."""
    return (
        updates.filter(~F.col("is_deleted"))
        if "is_deleted" in updates.columns
        else updates
    )


def apply_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the result of merging `updates` into `target`, without modifying any table."""
    latest_updates = get_latest_updates(updates, key)
    unchanged_rows = join_skewed(target, latest_updates.select(key), key, "left_anti")
    return (
        drop_deletes(latest_updates).select(*target.columns).unionByName(unchanged_rows)
    )


def merge_latest_updates(table: Table, latest_updates: DataFrame, key: str) -> Table:
    """Apply each update as an upsert or delete, affecting all existing rows with the same key."""
    return table.replace_rows(latest_updates.select(key), drop_deletes(latest_updates))


def merge_races(races: Table, updates: DataFrame) -> Table:
    """Merge race inserts, updates and deletes. Only the affected season partitions are rewritten."""
    projected_updates = updates.select(
        *races.read().columns, *UPDATE_ORDER, "is_deleted"
    )
    with temporary_stages(races.spark):
        return merge_latest_updates(
            races,
            materialize(get_latest_updates(projected_updates, "race_id")),
            "race_id",
        )


def merge_circuits(circuits: Table, updates: DataFrame) -> DataFrame:
    """Upsert circuits and return all rows of the table with a `merge_action` column."""
    target = circuits.read()
    existing_ids = (
        target.select("circuit_id")
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    latest = get_latest_updates(
        updates.select(*target.columns, *UPDATE_ORDER), "circuit_id"
    )
    latest = materialize(
        latest.join(existing_ids, "circuit_id", "left").fillna(
            {"merge_action": "inserted"}
        )
    )
    merged = merge_latest_updates(circuits, latest, "circuit_id").read()
    actions = latest.select("circuit_id", "merge_action")
    return join_skewed(merged, actions, "circuit_id", "left").fillna(
        {"merge_action": "kept"}
    )


def preview_race_changes(races: DataFrame, updates: DataFrame) -> DataFrame:
    """Dry-run a merge, returning the change type and changed columns for each race in `updates`."""
    latest_updates = get_latest_updates(updates, "race_id").select(
        "race_id",
        "update_id",
        "is_deleted",
        F.struct(*_COMPARED_RACE_COLUMNS).alias("new"),
    )
    latest_updates = materialize(latest_updates)
    column_diffs = [
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name])), name)
        for name in _COMPARED_RACE_COLUMNS
    ]
    race_diffs = (
        join_skewed(races, latest_updates.select("race_id", "new"), "race_id")
        .groupBy("race_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.concat_ws(",", *column_diffs).alias("differing"),
        )
    )
    is_new = F.col("stored_rows").isNull()
    change_kind = (
        F.when(F.col("is_deleted"), F.when(is_new, "ignored").otherwise("deleted"))
        .when(is_new, "inserted")
        .when(F.col("differing") != "", "updated")
        .otherwise("unchanged")
    )
    return latest_updates.join(race_diffs, "race_id", "left").select(
        "race_id",
        "update_id",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        change_kind.alias("change_kind"),
        F.when(change_kind == "updated", F.col("differing"))
        .otherwise("")
        .alias("changed_columns"),
    )


def deduplicate_races(races: DataFrame, catalog: str, schema: str) -> Table:
    """Overwrite the current races table with the latest row and the original row count for each race_id."""
    races_with_id = races.filter(F.col("race_id").isNotNull()).select(*RACE_COLUMNS)
    order_by = ("ingestion_date", "race_year", "round", "circuit_id", "name")
    latest = max_row_per_key(
        races_with_id, ["race_id"], order_by, F.count("*").alias("row_count")
    )
    return Table(races.sparkSession, catalog, schema, CURRENT_RACES_TABLE).overwrite(
        latest, partition_by="race_year"
    )
