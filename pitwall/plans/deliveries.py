"""Validation of incoming CSV files, to catch data that permissive, positional parsing would silently corrupt.

`lines` is always a DataFrame of (file_path, line_no, line); `pitwall.sources.landing.read_lines` builds one from
a folder of files.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.cells import all_cells, cell_count, parse_csv_line
from pitwall.functions.values import evaluate_once
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.sources.csv_files import CsvLayout
from pitwall.sources.landing import is_data_line, is_header_line
from pitwall.sources.tables import Table, overwrite_tables

QUARANTINE_TABLE = "csv_quarantine"
HEADER_MISMATCHES_TABLE = "odd_headers"


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line into a typed `record`, with `reason` and `bad_column` describing any validation failure."""
    parsed_df = lines.filter(is_data_line()).withColumn(
        "text", evaluate_once(parse_csv_line("line", layout.headers))
    )
    typed_df = layout.typed(parsed_df.select("*", "text.*"))
    cast_failures = (
        F.when(
            F.isnotnull(f"text.{field.header}") & F.isnull(f"record.{field.header}"),
            field.header,
        )
        for field in layout.parsed_fields
    )
    cell_count_error = F.when(
        cell_count("line") < len(layout.fields), "too_few_cells"
    ).otherwise("too_many_cells")
    reason = (
        F.when(F.isnotnull("misfit"), cell_count_error)
        .when(F.isnotnull("bad_column"), "bad_value")
        .when(F.isnull(f"text.{layout.headers[0]}"), "missing_id")
    )
    return (
        typed_df.withColumn("record", evaluate_once(F.struct(*layout.headers)))
        .withColumn(
            "bad_column", F.when(F.isnull("misfit"), F.coalesce(*cast_failures))
        )
        .select(
            "file_path",
            "line_no",
            "line",
            reason.alias("reason"),
            "bad_column",
            "record",
        )
    )


def validate_and_quarantine(
    spark: SparkSession,
    datasets: Mapping[CsvLayout, DataFrame],
    catalog: str,
    schema: str,
) -> Table:
    """Write valid, typed records to `valid_<dataset>` and invalid lines, with a reason, to the returned quarantine table.

    All tables are written in a single pass, so each line is read and validated once.
    """
    quarantine = Table(spark, catalog, schema, QUARANTINE_TABLE)
    is_invalid = F.col("reason").isNotNull()
    table_columns = {
        quarantine: ["dataset", "file_path", "line_no", "line", "reason", "bad_column"]
    }
    dfs = []
    for layout, lines in datasets.items():
        value_cols = {
            field.name: F.when(~is_invalid, F.col("record")[field.header])
            for field in layout.fields
        }
        quarantine_cols = {
            "dataset": F.lit(layout.dataset),
            "line": F.when(is_invalid, F.col("line")),
        }
        dfs.append(
            validate_lines(lines, layout)
            .withColumns(value_cols | quarantine_cols)
            .drop("record")
        )
        table_columns[Table(spark, catalog, schema, f"valid_{layout.dataset}")] = [
            "file_path",
            "line_no",
            *value_cols,
        ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    overwrite_tables(
        union_df,
        F.when(is_invalid, quarantine.name).otherwise(
            F.concat(F.lit("valid_"), "dataset")
        ),
        table_columns,
    )
    return quarantine


def audit_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Compare each file's header with the expected header, ignoring case and quotes."""
    # A file has at most one header, so collect_set is bounded, and unlike max on a string it needs no sort.
    file_stats = lines.groupBy("file_path").agg(
        F.get(F.collect_set(F.when(is_header_line(), F.col("line"))), 0).alias(
            "header"
        ),
        F.count_if(is_data_line()).alias("data_lines"),
    )
    actual = F.col("names")
    expected = F.lit([header.lower() for header in layout.headers])
    status = (
        F.when(F.col("header").isNull(), "no_header")
        .when(actual == expected, "match")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return file_stats.withColumn(
        "names", F.coalesce(all_cells(F.lower("header")), F.array())
    ).select(
        F.lit(layout.dataset).alias("dataset"),
        "file_path",
        status.alias("status"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(
            F.filter(actual, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("extra_columns"),
        "data_lines",
    )


def write_header_mismatches(
    spark: SparkSession,
    datasets: Mapping[CsvLayout, DataFrame],
    catalog: str,
    schema: str,
) -> Table:
    """Overwrite the table that lists files whose header differs from the expected header."""
    audits = reduce(
        DataFrame.unionByName,
        (audit_headers(lines, layout) for layout, lines in datasets.items()),
    )
    return Table(spark, catalog, schema, HEADER_MISMATCHES_TABLE).overwrite(
        audits.filter(F.col("status") != "match")
    )


def map_cells_by_header(
    data_lines: DataFrame, header_lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add a `cells` array with each line's values for the lowercase `column_names`, resolved from its file's header."""
    expected = F.lit(list(column_names)).cast("array<string>")
    col_indices = F.transform(
        expected, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    headers = header_lines.withColumn("names", all_cells(F.lower("line")))
    headers = materialize(headers.select("file_path", col_indices.alias("places")))
    max_index = headers.agg(F.greatest(F.max(F.array_max("places")), F.lit(0))).first()[
        0
    ]

    positional_cols = [f"_c{index}" for index in range(max_index + 1)]
    parsed_df = (
        join_skewed(data_lines, headers, "file_path", "left")
        .withColumn("text", evaluate_once(parse_csv_line("line", positional_cols)))
        .withColumn(
            "in_file_order", F.array(*(f"text.{name}" for name in positional_cols))
        )
    )
    cells = F.array(
        *(
            F.get("in_file_order", F.get("places", index))
            for index in range(len(column_names))
        )
    )
    return parsed_df.select(*data_lines.columns, cells.alias("cells"))


def parse_by_header(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines into typed rows with file path and line number, resolving columns by name from each file's header."""
    column_names = [header.lower() for header in layout.headers]
    mapped_df = map_cells_by_header(
        lines.filter(is_data_line()), lines.filter(is_header_line()), column_names
    )
    cells = (
        F.get("cells", index).alias(header)
        for index, header in enumerate(layout.headers)
    )
    return layout.renamed(
        layout.typed(mapped_df.select("file_path", "line_no", *cells))
    )


def ingest_by_header(
    lines: DataFrame, layout: CsvLayout, catalog: str, schema: str
) -> Table:
    """Overwrite the `<dataset>_by_header` table from files with any column layout."""
    table = Table(lines.sparkSession, catalog, schema, f"{layout.dataset}_by_header")
    return table.overwrite(parse_by_header(lines, layout))
