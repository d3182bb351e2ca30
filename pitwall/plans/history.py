"""Circuit version history (SCD Type 2) and point-in-time joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ordering import max_row_per_key
from pitwall.operators.walks import with_running_columns
from pitwall.plans.bronze import CIRCUIT_VALUE_COLUMNS
from pitwall.plans.merges import drop_deletes
from pitwall.plans.silver import DEFAULT_RULES, SilverRules
from pitwall.sources.tables import Table

HISTORY_TABLE = "circuits_history"


def build_circuit_history(circuits: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each circuit, effective from valid_from (inclusive) to valid_to (exclusive).

    Stored rows take effect at ingestion_date and updates at changed_at. On equal timestamps an update takes
    precedence over a stored row. A state with no changed values does not create a new version.
    """
    state = F.struct(*CIRCUIT_VALUE_COLUMNS).alias("state")
    stored = circuits.select(
        "circuit_id", F.col("ingestion_date").alias("valid_from"), state
    )
    updated = updates.select(
        "circuit_id", F.col("changed_at").alias("valid_from"), state, "update_id"
    )
    states = updated.unionByName(stored, allowMissingColumns=True).filter(
        F.col("circuit_id").isNotNull()
    )
    deduplicated = max_row_per_key(
        states, ["circuit_id", "valid_from"], ["update_id", "state"]
    ).drop("update_id")

    with_previous = with_running_columns(
        deduplicated, ["circuit_id"], "valid_from", "state"
    )
    changes = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    ).select(*deduplicated.columns)
    return with_running_columns(changes, ["circuit_id"], "valid_from").select(
        "circuit_id",
        "state.*",
        F.col("position").cast("int").alias("version_no"),
        "valid_from",
        F.col("following").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )


def write_circuit_history(
    circuits: DataFrame, updates: DataFrame, catalog: str, schema: str
) -> Table:
    """Overwrite the history table with the result of `build_circuit_history`."""
    return Table(circuits.sparkSession, catalog, schema, HISTORY_TABLE).overwrite(
        build_circuit_history(circuits, updates)
    )


def join_circuits_as_of_update(
    race_updates: DataFrame,
    circuits: DataFrame,
    circuit_updates: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Join each race update, excluding deletes, to its circuit's state as of the update time.

    Circuit states and race updates are unioned into one timeline per circuit, and each race update takes the latest
    preceding state. Unlike a range join, this never pairs a race update with all earlier states.
    """
    has_id = F.col("circuit_id").isNotNull()
    stored = max_row_per_key(
        circuits.filter(has_id).select(
            "circuit_id", "ingestion_date", "country", "altitude"
        ),
        ["circuit_id"],
        ["ingestion_date", "country", "altitude"],
    ).select("circuit_id", _circuit_state_struct("stored", F.lit(None).cast("bigint")))
    circuit_events = circuit_updates.filter(has_id).select(
        "circuit_id",
        "changed_at",
        "update_id",
        _circuit_state_struct("update", F.col("update_id")),
    )
    race_events = drop_deletes(race_updates).select(
        "circuit_id", "changed_at", "update_id", "race_id"
    )
    events = race_events.unionByName(
        circuit_events, allowMissingColumns=True
    ).distinct()
    timeline = events.unionByName(stored, allowMissingColumns=True)

    # The stored state has a null timestamp, so it sorts first. On ties, circuit updates sort before race updates.
    is_race = F.col("state").isNull()
    sort_key = F.struct("changed_at", is_race.alias("is_race"), "update_id")
    enriched = with_running_columns(
        timeline.withColumn("moment", sort_key), ["circuit_id"], "moment", "state"
    ).filter(is_race)
    return (
        enriched.select("update_id", "race_id", "circuit_id", "previous.*")
        .fillna({"origin": "none"})
        .select("*", rules.altitude_category())
    )


def _circuit_state_struct(origin: str, update_id: Column) -> Column:
    fields = (
        F.lit(origin).alias("origin"),
        update_id.alias("circuit_update_id"),
        "country",
        "altitude",
    )
    return F.struct(*fields).alias("state")
