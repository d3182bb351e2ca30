"""Scratch workspaces for the queries, and a fixed run timestamp for reproducible results."""

from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.sizing import repartition_if_small
from pitwall.plans.bronze import CIRCUIT_COLUMNS, RACE_COLUMNS
from pitwall.plans.layers import Layers
from pitwall.plans.silver import SilverRules
from pitwall.scratch import register_cleanup, new_scratch_path
from pitwall.sources.catalog import quote_identifier
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV, CsvLayout
from pitwall.sources.file_writers import write_text_files
from pitwall.sources.landing import land_in_parts
from pitwall.sources.snapshot import load_table, table_path
from pitwall.sources.tables import Table

RUN_TIME = datetime(2026, 12, 31, 13, tzinfo=UTC)
RULES = SilverRules(run_year=RUN_TIME.year)

_LINE_TABLES = {CIRCUITS_CSV: "circuit_csv_lines", RACES_CSV: "race_csv_lines"}


def create_scratch_layers(spark: SparkSession) -> Layers:
    """Create an empty, isolated workspace that is dropped when the `scratch_scope` exits."""
    layers = Layers.prefixed(
        new_scratch_path(spark, "layers"), f"scratch_{uuid4().hex[:12]}_"
    ).prepare(spark)
    for schema in layers.schemas:
        register_cleanup(
            partial(
                spark.sql,
                f"DROP SCHEMA {quote_identifier(layers.catalog, schema)} CASCADE",
            )
        )
    return layers


def load_races_and_circuits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "races"), load_table(spark, data_dir, "circuits")


def load_csv_lines(
    spark: SparkSession, data_dir: str, *layouts: CsvLayout
) -> dict[CsvLayout, DataFrame]:
    """Load the snapshot's CSV lines for the given datasets, defaulting to both circuits and races."""
    return {
        layout: load_table(spark, data_dir, _LINE_TABLES[layout])
        for layout in layouts or _LINE_TABLES
    }


def land_csv_files(spark: SparkSession, data_dir: str, *layouts: CsvLayout) -> str:
    """Write the snapshot's CSV files to a scratch landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_in_parts(load_csv_lines(spark, data_dir, *layouts), landing_dir)
    return landing_dir


def load_scanner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's scanner files, repartitioning if the table is small.

    The files compress so well that a small table would otherwise be parsed on a single core.
    """
    return repartition_if_small(
        load_table(spark, data_dir, "scan_reports"), "file_path"
    )


def unpack_reports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the snapshot's scanner files into a scratch directory, preserving their directory structure."""
    reports_dir = new_scratch_path(spark, "reports")
    write_text_files(load_scanner_files(spark, data_dir), reports_dir)
    return reports_dir


def attach_bronze(spark: SparkSession, data_dir: str) -> Layers:
    """Create a workspace whose bronze tables read the snapshot's circuits and races in place."""
    layers = create_scratch_layers(spark)
    for table in (layers.circuits_table(spark), layers.races_table(spark)):
        table.attach(
            table_path(data_dir, table.name),
            load_table(spark, data_dir, table.name).schema,
        )
    return layers


def write_bronze_races(spark: SparkSession, data_dir: str, layers: Layers) -> Table:
    """Copy the snapshot's races into the bronze table, for jobs that modify it."""
    races = load_table(spark, data_dir, "races").select(*RACE_COLUMNS)
    return layers.races_table(spark).overwrite(races, partition_by="race_year")


def write_bronze_circuits(spark: SparkSession, data_dir: str, layers: Layers) -> Table:
    """Copy the snapshot's circuits into the bronze table, for jobs that modify it."""
    return layers.circuits_table(spark).overwrite(
        load_table(spark, data_dir, "circuits").select(*CIRCUIT_COLUMNS)
    )
