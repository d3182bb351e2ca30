"""A reporting mart with one row per venue and one per race, so that joins neither drop nor duplicate races."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.ordering import max_row_per_key
from pitwall.plans.geography import resolve_circuit_identities
from pitwall.scratch import temporary_stages
from pitwall.sources.tables import Table

_RACE_VALUE_COLUMNS = ("race_year", "round", "circuit_id")
_VENUE_COLUMN_MAPPING = {
    "venue_name": "name",
    "country": "country",
    "altitude": "altitude",
}


@dataclass(frozen=True)
class VenueMart:
    """The venue dimension, the circuit-to-venue mapping, and the race fact table."""

    venues: Table
    circuit_venues: Table
    race_facts: Table

    @classmethod
    def at(cls, spark: SparkSession, catalog: str, schema: str) -> "VenueMart":
        return cls(
            *(
                Table(spark, catalog, schema, name)
                for name in ("venues", "circuit_venues", "race_facts")
            )
        )

    def rebuild(self, races: DataFrame, circuits: DataFrame) -> "VenueMart":
        """Overwrite all three tables from bronze, excluding rows with a null ID.

        Each venue is a group from `resolve_circuit_identities` and takes the latest non-null value of each column.
        Each race takes the values of its latest row. Ties are broken by the greatest values.
        """
        with temporary_stages(circuits.sparkSession):
            groups = resolve_circuit_identities(circuits).select(
                "circuit_id", F.col("group_id").alias("venue_id")
            )
            venue_ids = self.circuit_venues.overwrite(groups).read()
        agg_exprs = (
            _latest_non_null(column).alias(name)
            for name, column in _VENUE_COLUMN_MAPPING.items()
        )
        self.venues.overwrite(
            join_skewed(circuits, venue_ids, "circuit_id")
            .groupBy("venue_id")
            .agg(*agg_exprs)
        )

        races_with_id = races.filter(F.col("race_id").isNotNull()).select(
            "race_id", "ingestion_date", *_RACE_VALUE_COLUMNS
        )
        latest_races = max_row_per_key(
            races_with_id, ["race_id"], ["ingestion_date", *_RACE_VALUE_COLUMNS]
        )
        facts = join_skewed(
            latest_races, venue_ids, "circuit_id", "left", keyed_like=races_with_id
        )
        self.race_facts.overwrite(
            facts.select("race_id", *_RACE_VALUE_COLUMNS, "venue_id")
        )
        return self

    def read(self) -> DataFrame:
        """Return every race with its venue attributes, plus a row with null race columns for each unmatched venue."""
        facts = self.race_facts.read()
        venues = self.venues.read()
        enriched_races = join_skewed(facts, venues, "venue_id", "left").select(
            *facts.columns, *_VENUE_COLUMN_MAPPING
        )
        unmatched_venues = venues.join(
            facts.select("venue_id").distinct(), "venue_id", "left_anti"
        )
        return enriched_races.unionByName(unmatched_venues, allowMissingColumns=True)


def _latest_non_null(column: str) -> Column:
    return F.max(F.when(F.col(column).isNotNull(), F.struct("ingestion_date", column)))[
        column
    ]
