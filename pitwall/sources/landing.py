"""Read and write the landing folder, which holds one subfolder of source CSV files per dataset.

The files can also be represented as a DataFrame of (file_path, line_no, line), the input to line-level
validation. `land_files` and `land_in_parts` write lines to files, and `read_lines` reads files into lines.
"""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.cells import is_blank
from pitwall.operators.walks import with_running_columns
from pitwall.sources import storage, task_files
from pitwall.sources.csv_files import CsvLayout, read_landed_text
from pitwall.sources.file_writers import (
    LINES_PER_CHUNK,
    write_chunks,
    write_whole_files,
)

# Separates the file name from the part number in every part of a split file except the first.
_PART_MARKER = "%part"

# Spark's readers skip names that start with "_" or "." and fail on ":", so such names are percent-encoded
# on landing. Each entry is (character, regex matching where it must be escaped, escape sequence).
_NAME_ESCAPES = (
    ("%", "%(?=25|3A|5F|2E|part)", "%25"),
    (":", ":", "%3A"),
    ("_", "(?<![^/])_", "%5F"),
    (".", r"(?<![^/])\.", "%2E"),
)


def resolve_dataset_path(
    spark: SparkSession, landing_folder: str, layout: CsvLayout
) -> str:
    """Return a dataset's landing subfolder if it exists, otherwise the path of the single file `<dataset>.csv`."""
    subfolder = storage.qualify_path(spark, f"{landing_folder}/{layout.dataset}")
    return subfolder if storage.exists(spark, subfolder) else f"{subfolder}.csv"


def land_files(
    datasets: Mapping[CsvLayout, DataFrame], landing_folder: str
) -> DataFrame:
    """Write each dataset's lines to files unchanged and return (dataset, file_path, line_count, byte_count)."""
    manifest_df = write_whole_files(
        _prepare_dataset_folders(datasets, landing_folder), landing_folder
    )
    dataset, file_path = (F.split("file_path", "/", 2)[index] for index in (0, 1))
    return manifest_df.select(
        dataset.alias("dataset"),
        _unescape_path(file_path).alias("file_path"),
        "line_count",
        "byte_count",
    )


def land_in_parts(
    datasets: Mapping[CsvLayout, DataFrame],
    landing_folder: str,
    lines_per_part: int = LINES_PER_CHUNK,
) -> None:
    """Write each dataset's lines unchanged, splitting large files into parts. The files must not already exist.

    Line 1 is never read as a record, so a part without the original line 1 is prefixed with an empty line.
    """
    write_chunks(
        _prepare_dataset_folders(datasets, landing_folder),
        landing_folder,
        name_of=lambda file_path, part_no: (
            f"{file_path}{_PART_MARKER}{part_no}" if part_no else file_path
        ),
        lines_per_piece=lines_per_part,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as (file_path, line_no, line). Large files are read in splits."""
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    landed_path = _relative_file_path(spark, path).alias("landed_path")
    lines_df = read_landed_text(spark, path).select(
        landed_path, sort_key.alias("place"), "line"
    )
    numbered_df = with_running_columns(
        lines_df, ["landed_path"], "place"
    ).withColumnRenamed("position", "line_no")
    return numbered_df.select(
        _unescape_path(F.col("landed_path")).alias("file_path"), "line_no", "line"
    )


def original_file_path(spark: SparkSession, path: str) -> Column:
    """Return the original source file path of each row read from `path`, or the file name if `path` is a file."""
    return _unescape_path(
        F.substring_index(_relative_file_path(spark, path), _PART_MARKER, 1)
    )


def is_header_line() -> Column:
    return (F.col("line_no") == 1) & ~is_blank("line")


def is_data_line() -> Column:
    return (F.col("line_no") > 1) & ~is_blank("line")


def _prepare_dataset_folders(
    datasets: Mapping[CsvLayout, DataFrame], landing_folder: str
) -> DataFrame:
    """Create each dataset's subfolder and union all lines, with escaped paths relative to `landing_folder`."""
    prefixed_dfs = []
    for layout, lines_df in datasets.items():
        storage.create_directory(
            lines_df.sparkSession, f"{landing_folder}/{layout.dataset}"
        )
        prefixed_dfs.append(
            lines_df.withColumn(
                "file_path", F.concat(F.lit(f"{layout.dataset}/"), "file_path")
            )
        )
    return reduce(DataFrame.unionByName, prefixed_dfs).withColumn(
        "file_path", _escape_path(F.col("file_path"))
    )


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    folder_pattern = re.escape(
        task_files.strip_scheme_and_authority(storage.qualify_path(spark, path))
    )
    return F.regexp_replace(
        full_path, rf"(?s)\A(?:[^/]*(?://[^/]*)?{folder_pattern}|.*)/", ""
    )


def _escape_path(path: Column) -> Column:
    escaped = path
    for _, pattern, escape in _NAME_ESCAPES:
        escaped = F.regexp_replace(escaped, pattern, escape)
    return F.when(path.rlike("[%:]|/[_.]"), escaped).otherwise(path)


def _unescape_path(path: Column) -> Column:
    for character, _, escape in reversed(_NAME_ESCAPES):
        path = F.replace(path, F.lit(escape), F.lit(character))
    return path
