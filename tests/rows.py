"""Helpers for building small input tables. Rows are dicts, and omitted nullable columns default to null."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.snapshot import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp `offset_days` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


_NON_NULL_DEFAULTS = {
    "ingestion_date": day(0),
    "changed_at": day(0),
    "modified_at": day(0),
    "is_deleted": False,
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([_NON_NULL_DEFAULTS | row for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_line_records(
    file_path: str, *lines: str, first_line_no: int = 1
) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first_line_no)
    ]


def result(
    severity: str | None,
    rule: str = "rule",
    text: str = "text",
    level: str | None = None,
) -> dict:
    return {
        "ruleId": rule,
        "level": level,
        "message": {"text": text},
        "properties": {"severity": severity},
    }


def make_report_json(*results: object) -> str:
    return json.dumps({"runs": [{"results": results}]})


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def write_snapshot(folder: Path, tables: dict[str, list[dict]]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)
