"""Schema inference for CSV files: column names come from the headers and types from a full scan of the values."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.cells import all_cells, is_blank, parse_cell
from pitwall.operators.sizing import collect_bounded
from pitwall.plans.deliveries import map_cells_by_header
from pitwall.scratch import materialize_partitioned, temporary_stages
from pitwall.sources import csv_files, storage
from pitwall.sources.landing import original_file_path
from pitwall.sources.tables import Table

# Ordered narrowest to widest: a value that parses as one type also parses as those after it.
_NUMERIC_TYPES = ("int", "bigint", "double")

_DISCOVERY_SCHEMA = "dataset string, column_name string, inferred_type string, file_count bigint, value_count bigint"


def infer_types(spark: SparkSession, path: str) -> DataFrame:
    """Return (column_no, column_name, inferred_type, value_count) for each column position in the CSV files at `path`.

    Names come from the first file, in path order, with a non-empty first line. The type is the narrowest numeric type
    that fits every non-empty cell, falling back to string. There is no sampling, so a single value can widen a column.
    """
    header = (
        _read_lines(spark, path)
        .filter("is_first AND line != ''")
        .orderBy("file_path")
        .limit(1)
    )
    names = [
        name
        for (name,) in collect_bounded(
            header.select(F.explode(all_cells("line"))), "columns"
        )
    ]
    positional_cols = [f"_c{index}" for index in range(max(len(names), 1))]
    profile = _profile_columns(
        csv_files.read_cells(spark, path, positional_cols),
        F.array(*positional_cols),
        _NUMERIC_TYPES,
    )
    columns = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(names).cast("array<string>")).alias("place", "column_name")
    )
    return (
        columns.join(profile, "place", "left")
        .fillna({"inferred_type": "string", "value_count": 0})
        .select(
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            "inferred_type",
            "value_count",
        )
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` with the schema from `infer_types`, which costs extra passes over the data.

    If no file has a header, the first cell of each row is returned in the string column `_c1`.
    """
    columns = sorted(infer_types(spark, path).collect()) or [(1, "_c1", "string", 0)]
    fields = tuple(
        csv_files.CsvField(f"_c{column_no}", data_type, name)
        for column_no, name, data_type, _ in columns
    )
    return csv_files.read_csv(
        spark, path, csv_files.CsvLayout("inferred", fields)
    ).toDF(*(f.name for f in fields))


def discover_tables(
    spark: SparkSession, landing_folder: str, catalog: str, schema: str
) -> DataFrame:
    """Overwrite one typed table per dataset, where each subfolder or top-level CSV of `landing_folder` is a dataset.

    A dataset's columns are the union of its lowercased headers, and each file's cells are mapped by its own header.
    Returns (dataset, column_name, inferred_type, file_count, value_count, row_count) from the stored tables.
    """
    reports = [
        spark.createDataFrame([], f"{_DISCOVERY_SCHEMA}, row_count bigint").limit(0)
    ]
    datasets = _list_datasets(spark, landing_folder)
    tables = {
        dataset: Table(spark, catalog, schema, _to_table_name(dataset))
        for dataset, _ in datasets
    }
    if len(set(tables.values())) < len(datasets):
        raise ValueError(
            f"Some datasets in {landing_folder} would share a table name: {sorted(tables)}"
        )
    for dataset, path in datasets:
        with temporary_stages(spark):
            if file_counts := _write_dataset(
                materialize_partitioned(_read_lines(spark, path), "is_first"),
                tables[dataset],
            ):
                reports.append(
                    _build_column_report(dataset, tables[dataset].read(), file_counts)
                )
    return reduce(DataFrame.union, reports)


def _list_datasets(spark: SparkSession, landing_folder: str) -> list[tuple[str, str]]:
    names = (
        name
        for name in storage.list_names(spark, landing_folder)
        if not name.startswith(".")
    )
    paths = {
        name: storage.qualify_path(spark, f"{landing_folder}/{name}") for name in names
    }
    dataset_names = (
        name
        for name, path in paths.items()
        if name.endswith(".csv") or storage.is_directory(spark, path)
    )
    return [(name.removesuffix(".csv"), paths[name]) for name in dataset_names]


def _to_table_name(dataset: str) -> str:
    return re.sub("[^a-z0-9_]", "_", dataset.lower())


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = csv_files.flag_first_lines(csv_files.read_landed_text(spark, path))
    return lines.select(
        original_file_path(spark, path).alias("file_path"), "line", "is_first"
    )


def _write_dataset(lines: DataFrame, table: Table) -> dict[str, int]:
    """Overwrite `table` with the parsed `lines`, unless no header names a column. Return the file count per column."""
    # Each file has only one header row, so coalesce to avoid running a task per file.
    headers = lines.filter(F.col("is_first") & ~is_blank("line")).coalesce(
        table.spark.sparkContext.defaultParallelism
    )
    header_cells = headers.select(
        F.posexplode(F.array_distinct(all_cells(F.lower("line")))).alias(
            "place", "name"
        )
    )
    columns = (
        header_cells.filter("name != ''")
        .groupBy("name")
        .agg(F.avg("place").alias("place"), F.count("*"))
    )
    file_counts = {
        name: count
        for name, _, count in collect_bounded(
            columns.orderBy("place", "name"), "columns"
        )
    }
    if file_counts:
        # Splitting the staged lines twice takes about as much CPU as materializing the cells, and avoids that copy.
        rows = map_cells_by_header(
            csv_files.filter_data_lines(lines), headers, list(file_counts)
        ).select("cells")
        types = dict(
            _profile_columns(rows, rows["cells"], (*_NUMERIC_TYPES, "date"))
            .drop("value_count")
            .collect()
        )
        values = (
            parse_cell(rows["cells"][index], types.get(index, "string"))
            for index in range(len(file_counts))
        )
        table.overwrite(rows.select(*values).toDF(*file_counts))
    return file_counts


def _build_column_report(
    dataset: str, df: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    positional_cols = [f"_c{index}" for index in range(len(df.columns))]
    column_stats = (
        F.struct(
            *map(F.lit, (dataset, name, data_type, file_counts[name])),
            F.count(positional_col),
        )
        for positional_col, (name, data_type) in zip(positional_cols, df.dtypes)
    )
    summary = df.toDF(*positional_cols).agg(
        F.array(*column_stats).alias("columns"), F.count("*").alias("row_count")
    )
    return summary.select(F.inline("columns"), "row_count")


def _profile_columns(df: DataFrame, cells: Column, types: Sequence[str]) -> DataFrame:
    """For each position in `cells`, count the values and pick the first of `types` that fits them all, else string."""
    types, text = [*types, "string"], F.col("text")
    narrowest = F.coalesce(
        *(
            F.when(parse_cell(text, name).isNotNull(), index)
            for index, name in enumerate(types)
        )
    )
    cell_types = df.select(F.posexplode(cells).alias("place", "text")).withColumn(
        "type_no", narrowest
    )
    widest = F.max("type_no")
    has_common_type = (widest < len(_NUMERIC_TYPES)) | (F.min("type_no") == widest)
    inferred_type = F.when(has_common_type, F.get(F.lit(types), widest)).otherwise(
        "string"
    )
    return cell_types.groupBy("place").agg(
        inferred_type.alias("inferred_type"), F.count("text").alias("value_count")
    )
