"""Bronze layer: raw CSV files loaded into typed tables with an ingestion timestamp. No cleaning is applied."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.times import timestamp_or_now
from pitwall.plans.layers import CIRCUITS_TABLE, RACES_TABLE
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV, CsvLayout, read_csv
from pitwall.sources.landing import resolve_dataset_path
from pitwall.sources.tables import Table

CIRCUIT_VALUE_COLUMNS = (
    "circuit_ref",
    "name",
    "location",
    "country",
    "latitude",
    "longitude",
    "altitude",
)
CIRCUIT_COLUMNS = ("circuit_id", *CIRCUIT_VALUE_COLUMNS, "ingestion_date")
RACE_COLUMNS = ("race_id", "round", "circuit_id", "name", "ingestion_date", "race_year")


def add_ingestion_date(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the same `ingestion_date` to every row, defaulting to the current time."""
    return df.withColumn("ingestion_date", timestamp_or_now(run_time))


def read_landed_dataset(
    spark: SparkSession, landing_folder: str, layout: CsvLayout
) -> DataFrame:
    """Read all of a dataset's files from the landing folder using its declared schema."""
    return read_csv(spark, resolve_dataset_path(spark, landing_folder, layout), layout)


def build_bronze_circuits(
    raw_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Rename raw circuit columns to the bronze schema, add `ingestion_date` and drop `url`."""
    return add_ingestion_date(CIRCUITS_CSV.renamed(raw_df), run_time).select(
        *CIRCUIT_COLUMNS
    )


def build_bronze_races(
    raw_df: DataFrame, run_time: datetime | None = None, *extra_columns: str
) -> DataFrame:
    """Rename raw race columns to the bronze schema, add `ingestion_date` and by default drop `date`, `time` and `url`."""
    return add_ingestion_date(RACES_CSV.renamed(raw_df), run_time).select(
        *RACE_COLUMNS, *extra_columns
    )


def ingest_circuits(
    spark: SparkSession,
    landing_folder: str,
    catalog: str,
    schema: str,
    run_time: datetime | None = None,
) -> Table:
    """Overwrite the bronze circuits table with the landed circuit files."""
    circuits = build_bronze_circuits(
        read_landed_dataset(spark, landing_folder, CIRCUITS_CSV), run_time
    )
    return Table(spark, catalog, schema, CIRCUITS_TABLE).overwrite(circuits)


def ingest_races(
    spark: SparkSession,
    landing_folder: str,
    catalog: str,
    schema: str,
    run_time: datetime | None = None,
) -> Table:
    """Overwrite the entire bronze races table with the landed race files."""
    races = build_bronze_races(
        read_landed_dataset(spark, landing_folder, RACES_CSV), run_time
    )
    return Table(spark, catalog, schema, RACES_TABLE).overwrite(
        races, partition_by="race_year"
    )


def reload_seasons(
    spark: SparkSession,
    landing_folder: str,
    catalog: str,
    schema: str,
    run_time: datetime | None = None,
) -> Table:
    """Overwrite only the season partitions of bronze races that appear in the landed race files."""
    races = build_bronze_races(
        read_landed_dataset(spark, landing_folder, RACES_CSV), run_time
    )
    return Table(spark, catalog, schema, RACES_TABLE).replace_partitions(
        races, partition_by="race_year"
    )
