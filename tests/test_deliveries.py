"""Tests for CSV delivery validation and schema inference. The malformed lines are synthetic test data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.plans import deliveries, inference
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV
from tests.comparison import to_multiset, count_rows_read, to_tuples
from tests.rows import make_df, make_line_records, write_files


def test_validation_writes_valid_and_quarantine_tables_in_single_pass(
    spark, layers, restart
):
    lines_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda line: lines_read.add(1) or line, useArrow=False
    ).asNondeterministic()
    files = {
        RACES_CSV: ["header", "1,2001,1,7,GP,2001-05-27,,", "2,soon,,,,,,", ""],
        CIRCUITS_CSV: ["header", "7"],
    }
    lines = {
        layout: make_df(
            spark, "race_csv_lines", make_line_records("a.csv", *texts)
        ).withColumn("line", counting_udf("line"))
        for layout, texts in files.items()
    }
    quarantine_table = deliveries.validate_and_quarantine(
        spark, lines, layers.catalog, layers.raw
    )
    assert lines_read.value == 6
    restart()
    assert to_multiset(quarantine_table.read()) == to_multiset(
        [
            ("races", "a.csv", 3, "2,soon,,,,,,", "bad_value", "year"),
            ("circuits", "a.csv", 2, "7", "too_few_cells", None),
        ]
    )
    valid_races, valid_circuits = (
        layers.table(spark, layers.raw, f"valid_{layout.dataset}").read()
        for layout in files
    )
    assert to_tuples(valid_races) == [
        ("a.csv", 2, 1, 2001, 1, 7, "GP", date(2001, 5, 27), None, None)
    ]
    assert valid_circuits.isEmpty() and valid_circuits.columns[2:] == [
        field.name for field in CIRCUITS_CSV.fields
    ]


def test_infers_column_names_and_types_from_csv_files(spark, tmp_path):
    files = {
        "a.csv": 'id,"big",ratio,note,none\n1,2,3,4,\n',
        "b/c.csv": "other,names\n5,3000000000,NaN,\\N\n",
    }
    df = inference.read_inferred(spark, write_files(tmp_path, files))
    assert (
        df.schema.simpleString()
        == "struct<id:int,big:bigint,ratio:double,note:string,none:string>"
    )
    assert to_multiset(df) == to_multiset(
        [(1, 2, 3.0, "4", None), (5, 3_000_000_000, "NaN", r"\N", None)]
    )


def test_discovery_creates_one_table_per_dataset_with_merged_schema(spark, layers):
    files = {"Pit stops/a.csv": "Lap,Day,t.s,lap\n1,2001-05-27,2,x\n"}
    files |= {"Pit stops/b/c.csv": "t.s,lap\n2001-05-27,2,extra\n"}
    write_files(
        Path(layers.landing_folder),
        files | {"teams.csv": "name\n", "notes.txt": "none", "bare/a.csv": ""},
    )
    assert to_multiset(
        inference.discover_tables(
            spark, layers.landing_folder, layers.catalog, layers.exploratory
        )
    ) == to_multiset(
        [
            ("Pit stops", "lap", "int", 2, 2, 2),
            ("Pit stops", "day", "date", 1, 1, 2),
            ("Pit stops", "t.s", "string", 2, 2, 2),
            ("teams", "name", "string", 1, 0, 0),
        ]
    )
    pit_stops_df = layers.table(spark, layers.exploratory, "pit_stops").read()
    assert to_multiset(pit_stops_df) == to_multiset(
        [(1, date(2001, 5, 27), "2"), (2, None, "2001-05-27")]
    )

    write_files(Path(layers.landing_folder), {"pit-stops.csv": "lap\n"})
    with pytest.raises(ValueError, match="share a table name"):
        inference.discover_tables(
            spark, layers.landing_folder, layers.catalog, layers.exploratory
        )


def test_discovery_scans_data_four_times(spark, layers):
    laps_csv = "lap,driver\n" + "".join(f"{lap},someone\n" for lap in range(2500))
    folder = write_files(
        Path(layers.landing_folder), {f"laps/{name}.csv": laps_csv for name in "abcd"}
    )
    namespace = layers.catalog, layers.exploratory
    rows_read = count_rows_read(
        spark, lambda: inference.discover_tables(spark, folder, *namespace).collect()
    )
    # One scan each to stage the lines, infer the types, write the table and count its values.
    assert rows_read // 10_000 == 4


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
def test_discovery_preserves_duplicate_short_and_headerless_rows(
    request, spark, layers, planning
):
    request.getfixturevalue(planning)
    files = {
        "laps/a.csv": 'lap,,note\n1,x,""\n1,x,""\n\n  \n,,\n2\n',
        "laps/a.csv%part1": '\n3000000000,x,"wet, then dry"\n',
        "laps/no header.csv": " \n4,x,y\n",
        "laps/only header.csv": "LAP,pit\n",
        "laps/empty.csv": "",
        "nameless/a.csv": "\n1\n",
    }
    folder = write_files(Path(layers.landing_folder), files)
    assert to_multiset(
        inference.discover_tables(spark, folder, layers.catalog, layers.exploratory)
    ) == to_multiset(
        [
            ("laps", "lap", "bigint", 2, 4, 6),
            ("laps", "note", "string", 1, 1, 6),
            ("laps", "pit", "string", 1, 0, 6),
        ]
    )
    laps_df = (
        layers.table(spark, layers.exploratory, "laps").read().select("lap", "note")
    )
    assert to_multiset(laps_df) == {
        (1, None): 2,
        (None, None): 2,
        (2, None): 1,
        (3_000_000_000, "wet, then dry"): 1,
    }
