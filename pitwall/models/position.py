"""Predict a circuit's altitude or country from nearby circuits.

A model is a table of grid cells at several resolutions, from the whole globe down to a few kilometres, each with
an aggregate of its training circuits. A prediction combines the cells that contain the position, giving more
weight to finer non-empty cells. This approximates a nearest-neighbour model but takes one aggregation to
fit and one join to apply, and its size is bounded by the Earth's surface and not by the number of circuits.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from pitwall.functions.labels import altitude_category
from pitwall.models.holdout import held_out, is_training_row
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordering import max_row_per_key
from pitwall.plans.geography import get_circuit_positions
from pitwall.scratch import materialize

# Cell edge lengths in km. The first grid covers the globe with one cell, so that every position gets a prediction.
_CELL_EDGES_KM = (40_000, 4000, 1600, 640, 256, 100, 40, 16, 6)

# Each successive grid is offset by this additional fraction of a cell, so that cell boundaries don't align.
_GRID_SHIFT = 0.618


@dataclass(frozen=True)
class AltitudeModel:
    """Altitude regressor. `cells` holds each non-empty cell's mean altitude and can be saved as a table."""

    cells: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "AltitudeModel":
        confidence = F.count("*") / (F.count("*") + 1)
        cells = (
            _assign_grid_cells(train_df)
            .groupBy("cell")
            .agg(F.avg("altitude").alias("mean"), confidence.alias("trust"))
        )
        return cls(materialize(cells))

    def predict(self, positions: DataFrame) -> DataFrame:
        """Add predicted_altitude to distinct rows with a latitude and longitude. An untrained model predicts 0."""
        weight = F.col("fineness") * F.col("trust")
        # Round to a micrometre to remove floating-point differences caused by summation order.
        weighted_mean = F.round(F.sum(weight * F.col("mean")) / F.sum(weight), 6)
        joined = join_skewed(_assign_grid_cells(positions), self.cells, "cell", "left")
        return joined.groupBy(*positions.columns).agg(
            F.coalesce(weighted_mean, F.lit(0.0)).alias("predicted_altitude")
        )


@dataclass(frozen=True)
class CountryModel:
    """Country classifier. `cells` holds each non-empty cell's most frequent country and can be saved as a table."""

    cells: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CountryModel":
        counts = _assign_grid_cells(train_df).groupBy("cell", "country").count()
        confidence = F.max("count") / (F.sum("count") + 1)
        most_frequent = max_row_per_key(
            counts, ["cell"], ["count"], confidence.alias("trust")
        )
        return cls(
            materialize(
                most_frequent.select(
                    "cell", F.col("country").alias("predicted_country"), "trust"
                )
            )
        )

    def predict(self, positions: DataFrame) -> DataFrame:
        """Add predicted_country to distinct rows with a latitude and longitude. An untrained model predicts null."""
        # Use integer votes so that totals don't depend on summation order.
        votes = F.ceil(F.col("fineness") * F.col("trust"))
        joined = join_skewed(_assign_grid_cells(positions), self.cells, "cell", "left")
        vote_totals = joined.groupBy(*positions.columns, "predicted_country").agg(
            F.sum(votes).alias("votes")
        )
        return max_row_per_key(vote_totals, positions.columns, ["votes"]).drop("votes")


def predict_altitudes(circuits: DataFrame, seed: int = 0) -> DataFrame:
    """Return each circuit's actual and predicted altitude. Holdout circuits are excluded from training."""
    labelled = get_circuit_positions(circuits, F.max("altitude").alias("altitude"))
    labelled = materialize(
        labelled.withColumn("held_out", held_out("altitude", "circuit_id", seed=seed))
    )
    predictions = AltitudeModel.fit(
        labelled.filter(is_training_row("altitude"))
    ).predict(labelled)
    category = altitude_category(F.col("predicted_altitude"))
    return predictions.drop("latitude", "longitude").withColumn(
        "predicted_category", category
    )


def predict_countries(circuits: DataFrame, seed: int = 0) -> DataFrame:
    """Return each circuit's actual and predicted country. Holdout circuits are excluded from training."""
    labelled = get_circuit_positions(circuits, F.min("country").alias("country"))
    labelled = materialize(
        labelled.withColumn("held_out", held_out("country", "circuit_id", seed=seed))
    )
    predictions = CountryModel.fit(labelled.filter(is_training_row("country"))).predict(
        labelled
    )
    return predictions.drop("latitude", "longitude")


def impute_missing_values(circuits: DataFrame) -> DataFrame:
    """Impute missing altitudes and countries for circuits with coordinates, using models fitted to all known values."""
    aggregations = (
        F.max("altitude").alias("altitude"),
        F.min("country").alias("country"),
    )
    positions = imputed = materialize(get_circuit_positions(circuits, *aggregations))
    for column, model_cls in (("altitude", AltitudeModel), ("country", CountryModel)):
        predictions = model_cls.fit(positions.dropna(subset=column)).predict(
            positions.filter(F.isnull(column))
        )
        imputed = imputed.join(
            predictions.select("circuit_id", f"predicted_{column}"),
            "circuit_id",
            "left",
        )
    return imputed.select(
        "circuit_id",
        F.coalesce("altitude", F.round("predicted_altitude").cast("int")).alias(
            "altitude"
        ),
        F.isnotnull("predicted_altitude").alias("altitude_is_guess"),
        F.coalesce("country", "predicted_country").alias("country"),
        F.isnotnull("predicted_country").alias("country_is_guess"),
    )


def _assign_grid_cells(positions: DataFrame) -> DataFrame:
    """Explode each row into one row per grid, adding its `cell` id and the grid's `fineness` (inverse cell area)."""
    cells = []
    for level, edge_km in enumerate(_CELL_EDGES_KM, start=1):
        indexes = (
            F.floor(F.col(axis) * (EARTH_RADIUS_KM / edge_km) + level * _GRID_SHIFT)
            for axis in AXES
        )
        inverse_area = (_CELL_EDGES_KM[0] / edge_km) ** 2
        cells.append(
            F.struct(
                F.xxhash64(F.lit(level), *indexes).alias("cell"),
                F.lit(inverse_area).alias("fineness"),
            )
        )
    return positions.withColumns(unit_vector()).select(
        *positions.columns, F.inline(F.array(*cells))
    )
