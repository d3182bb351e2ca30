"""Machine learning queries. Results include known values alongside predictions for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.models.circuit_return import predict_returns
from pitwall.models.finding_severity import predict_severities
from pitwall.models.position import (
    impute_missing_values,
    predict_altitudes,
    predict_countries,
)
from pitwall.models.regions import learn_regions
from pitwall.queries.workspace import load_scanner_files
from pitwall.sources.snapshot import load_table


def circuit_regions(
    spark: SparkSession, data_dir: str, count: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster circuits into geographic regions by coordinates, a finer grouping than the equator label."""
    return learn_regions(load_table(spark, data_dir, "circuits"), count, seed)


def predict_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict altitude from coordinates so that circuits with a missing altitude can be assigned a band."""
    return predict_altitudes(load_table(spark, data_dir, "circuits"))


def predict_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict country from coordinates to impute missing values and identify anomalies."""
    return predict_countries(load_table(spark, data_dir, "circuits"))


def circuits_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing circuit altitudes and countries from coordinates, and flag the imputed values."""
    return impute_missing_values(load_table(spark, data_dir, "circuits"))


def predict_circuit_return(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Train on earlier seasons and predict how likely each circuit in the given seasons is to host in the next."""
    return predict_returns(load_table(spark, data_dir, "races"), first_year, last_year)


def predict_finding_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity from rule and message, as a suggestion for findings that the gate cannot rank."""
    return predict_severities(load_scanner_files(spark, data_dir))
