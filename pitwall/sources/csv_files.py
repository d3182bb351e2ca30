"""Schemas and readers for the landed CSV files."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pitwall.functions.cells import is_blank, parse_csv_line, parse_cell
from pitwall.session import listing_settings, session_settings
from pitwall.sources import storage

_CSV_NAME = re.compile(r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$", re.IGNORECASE)


@dataclass(frozen=True)
class CsvField:
    """A CSV column: its name in the header, its type, and its name in the bronze layer."""

    header: str
    type: str
    name: str


@dataclass(frozen=True)
class CsvLayout:
    """A dataset's name in the landing folder and its columns in file order. The first column is the record ID."""

    dataset: str
    fields: tuple[CsvField, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def parsed_fields(self) -> list[CsvField]:
        """The non-string fields, whose values can fail to parse."""
        return [field for field in self.fields if field.type != "string"]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse string columns to their declared types. Invalid values become null without affecting other cells."""
        parsed_cols = {
            field.header: parse_cell(F.col(field.header), field.type)
            for field in self.parsed_fields
        }
        return raw_df.withColumns(parsed_cols)

    def renamed(self, df: DataFrame) -> DataFrame:
        """Rename columns from their CSV header names to their bronze layer names."""
        return df.withColumnsRenamed(
            {field.header: field.name for field in self.fields}
        )


# Columns of the two source datasets, in file order.
CIRCUITS_CSV = CsvLayout(
    "circuits",
    (
        CsvField("circuitId", "bigint", "circuit_id"),
        CsvField("circuitRef", "string", "circuit_ref"),
        CsvField("name", "string", "name"),
        CsvField("location", "string", "location"),
        CsvField("country", "string", "country"),
        CsvField("lat", "double", "latitude"),
        CsvField("lng", "double", "longitude"),
        CsvField("alt", "int", "altitude"),
        CsvField("url", "string", "url"),
    ),
)
RACES_CSV = CsvLayout(
    "races",
    (
        CsvField("raceId", "bigint", "race_id"),
        CsvField("year", "int", "race_year"),
        CsvField("round", "int", "round"),
        CsvField("circuitId", "bigint", "circuit_id"),
        CsvField("name", "string", "name"),
        CsvField("date", "date", "race_date"),
        CsvField("time", "string", "race_time"),
        CsvField("url", "string", "url"),
    ),
)


def read_landed_text(
    spark: SparkSession, path: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read a file, or all files under a folder, into a `line` column. Pass `stream_reader` for a streaming read.

    Raises ValueError if the input contains a hidden CSV file, which Spark would silently skip.
    """
    is_hidden = path.rpartition("/")[2].startswith(
        ("_", ".")
    ) and not storage.is_directory(spark, path)
    if hidden_path := (
        path
        if is_hidden
        else next(
            filter(_CSV_NAME.search, storage.list_hidden_files(spark, path)), None
        )
    ):
        raise ValueError(
            f'Spark cannot read {hidden_path}. Rename it so that no part of its path starts with "_" or ".".'
        )
    with session_settings(spark, listing_settings(spark)):
        return (
            (stream_reader or spark.read)
            .text(path, recursiveFileLookup=True)
            .select(F.col("value").alias("line"))
        )


def flag_first_lines(lines_df: DataFrame) -> DataFrame:
    """Add `is_first`, flagging each file's first line, to the output of `read_landed_text` without a shuffle.

    Spark's header option treats the first non-blank line as the header, which drops a record if line 1 is blank.
    """

    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = pa.nulls(1, pa.int64())
        for file_hashes in batches:
            shifted = pa.concat_arrays([previous_hash, file_hashes])
            yield pc.and_(
                file_hashes.is_valid(),
                pc.not_equal(file_hashes, shifted[:-1]).fill_null(True),
            )
            previous_hash = shifted[-1:]

    # Only this hash is sent to Python. Marking the UDF nondeterministic prevents filter pushdown past it.
    file_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    return lines_df.withColumn(
        "is_first",
        F.arrow_udf(is_first_line, "boolean").asNondeterministic()(file_hash),
    )


def filter_data_lines(flagged_df: DataFrame) -> DataFrame:
    """Drop each file's first line and any lines that are empty or contain only spaces."""
    return flagged_df.filter(~F.col("is_first") & ~is_blank("line"))


def read_cells(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    stream_reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read the data lines of a CSV file, or of all files under a folder, into string columns.

    Cells map to `columns` by position, regardless of the header. Missing and empty cells are null, and extra cells
    are ignored. Pass `stream_reader` for a streaming read.
    """
    lines_df = filter_data_lines(
        flag_first_lines(read_landed_text(spark, path, stream_reader))
    )
    return lines_df.select(parse_csv_line("line", columns).alias("cells")).select(
        *(f"cells.{name}" for name in columns)
    )


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV files using the types and header names declared in `layout`."""
    return layout.typed(read_cells(spark, path, layout.headers))
