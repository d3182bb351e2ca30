"""Load input tables from a snapshot, a directory that stores each table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_CIRCUIT_SCHEMA = (
    "circuit_id bigint, circuit_ref string, name string, location string, country string, "
    "latitude double, longitude double, altitude int, url string"
)
_RACE_SCHEMA = (
    "race_id bigint, race_year int, round int, circuit_id bigint, name string, "
    "race_date date, race_time string, url string"
)
_LINE_SCHEMA = "file_path string, line_no bigint, line string"

SCHEMAS = {
    "circuits": f"{_CIRCUIT_SCHEMA}, ingestion_date timestamp",
    "races": f"{_RACE_SCHEMA}, ingestion_date timestamp",
    "circuit_updates": f"update_id bigint, {_CIRCUIT_SCHEMA}, changed_at timestamp, ingestion_date timestamp",
    "race_updates": (
        f"update_id bigint, {_RACE_SCHEMA}, is_deleted boolean, changed_at timestamp, ingestion_date timestamp"
    ),
    "circuit_csv_lines": _LINE_SCHEMA,
    "race_csv_lines": _LINE_SCHEMA,
    "scan_reports": "file_path string, repo string, build_id bigint, modified_at timestamp, content string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
