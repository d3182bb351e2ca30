"""Tests for the bronze, silver and gold layers on datasets small enough to verify by hand."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitwall.plans import bronze, gold, silver
from pitwall.plans.silver import SilverRules
from tests.comparison import to_multiset, to_tuples, count_shuffled_rows
from tests.rows import day, make_df, make_records, write_files

NAN = float("nan")
NEAR = "Cerca del ecuador"
FAR = "Lejos del ecuador"


@pytest.fixture
def circuits(spark):
    rows = make_records(
        "circuit_id circuit_ref location country latitude altitude",
        (1, "sepang", "Kuala Lumpur", "Malaysia", 2.76, 18),
        (2, None, None, "Austria", NAN, 678),
        (3, "twice", "", "Peru", -12.0, None),
        (3, "twice", "", "Peru", -12.0, None),
        (None, "no_id", "Nowhere", "Zambia", 0.0, 1),
    )
    return make_df(
        spark, "circuits", [row | {"ingestion_date": day(-9)} for row in rows]
    )


@pytest.fixture
def races(spark):
    included_rows = [
        (12, 1979, 1),
        (11, 2000, 1),
        (None, 2000, 2),
        (10, 2001, 3),
        (14, 2002, 2),
    ]
    excluded_rows = [
        (20, 1978, 1),
        (21, None, 1),
        (22, 2000, None),
        (23, 2000, 99),
        (None, None, None),
    ]
    return make_df(
        spark,
        "races",
        make_records("race_id race_year circuit_id", *included_rows, *excluded_rows),
    )


def test_silver_keeps_matched_races_after_cutoff_and_adds_derived_columns(
    races, circuits
):
    silver_df = silver.enrich(races, circuits, SilverRules(run_year=2026))
    derived_columns = (
        "altitude_category",
        "years_diferences",
        "lat_diff",
        "race_type",
        "near_equator",
    )
    assert to_multiset(silver_df.select("race_id", *derived_columns)) == to_multiset(
        [
            (12, "Baja", 47, 0, "Internacional", NEAR),
            (11, "Baja", 26, 0, "Internacional", NEAR),
            (None, "Alta", 26, None, "Local", FAR),
            *[(10, None, 25, 0, "Local", FAR)] * 2,
            (14, "Alta", 24, None, "Local", FAR),
        ]
    )
    assert to_tuples(silver_df.select("ingestion_date").distinct()) == [(day(0),)]


def test_silver_rules_are_configurable(races, circuits):
    rules = SilverRules(
        2000, 2001, altitude_rule=hex, international_refs=("twice",), equator_degrees=15
    )
    silver_df = silver.enrich(races, circuits, rules).select(
        "altitude_category", "years_diferences", "race_type"
    )
    assert to_multiset(silver_df) == to_multiset(
        [*[(None, 0, "Internacional")] * 2, ("0x2a6", -1, "Local")]
    )


def test_gold_counts_locations_and_computes_each_maximum_independently(races, circuits):
    expected = [
        (2002, 0, 678, 678, "Austria", "Local", FAR),
        (2001, 2, None, None, "Peru", "Local", FAR),
        (2000, 1, 678, 18, "Malaysia", "Local", FAR),
        (1979, 1, 18, 18, "Malaysia", "Internacional", NEAR),
    ]
    assert (
        to_tuples(
            gold.sort_by_season_desc(
                gold.summarize_seasons(silver.enrich(races, circuits))
            )
        )
        == expected
    )
    assert (
        to_tuples(gold.sort_by_season_desc(gold.summarize_bronze(races, circuits)))
        == expected
    )


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
def test_silver_is_sorted_by_race_id_with_or_without_broadcast_join(
    request, races, circuits, planning
):
    request.getfixturevalue(planning)
    rows = to_tuples(silver.enrich_in_id_order(races, circuits))
    assert [row[0] for row in rows] == [None, 10, 10, 11, 12, 14]
    assert to_multiset(rows) == to_multiset(silver.enrich(races, circuits))


@pytest.mark.usefixtures("as_if_large")
def test_sorting_silver_does_not_shuffle_circuit_columns_per_race(spark):
    races = make_records(
        "race_id race_year circuit_id", *((i, 2000, i % 50) for i in range(5000))
    )
    circuits = make_records(
        "circuit_id location", *((i, f"town {i}") for i in range(50))
    )
    sorted_df = silver.enrich_in_id_order(
        make_df(spark, "races", races), make_df(spark, "circuits", circuits)
    )
    assert 0 < count_shuffled_rows(sorted_df, "location") < 1000
    assert to_tuples(sorted_df.select("race_id", "location")) == [
        (i, f"town {i % 50}") for i in range(5000)
    ]


def test_ingestion_date_defaults_to_one_current_timestamp_per_load(spark, layers):
    write_files(
        Path(layers.landing_folder),
        {f"circuits/{name}.csv": "header\n1\n2\n" for name in "abc"},
    )
    started_at = datetime.now(UTC)
    table = bronze.ingest_circuits(
        spark, layers.landing_folder, layers.catalog, layers.bronze
    )
    [(ingested_at, row_count)] = to_tuples(
        table.read().groupBy("ingestion_date").count()
    )
    assert started_at <= ingested_at <= datetime.now(UTC) and row_count == 6


def test_ingestion_skips_only_first_line_and_blank_lines(spark, layers):
    write_files(
        Path(layers.landing_folder), {"races/a.csv": "\n1,2001\n\t\n \n2,2001\n"}
    )
    table = bronze.ingest_races(
        spark, layers.landing_folder, layers.catalog, layers.bronze
    )
    write_files(Path(layers.landing_folder), {"races/_b.csv": "header\n3,2001\n"})
    with pytest.raises(ValueError, match="_b.csv"):
        bronze.ingest_races(spark, layers.landing_folder, layers.catalog, layers.bronze)
    assert to_multiset(table.read().select("race_id")) == to_multiset(
        [(1,), (None,), (2,)]
    )


def test_failed_gold_reload_preserves_published_data(spark, layers, races, circuits):
    layers.silver_table(spark).overwrite(silver.enrich(races, circuits))
    published_rows = to_multiset(
        gold.load_gold(spark, layers.catalog, layers.silver, layers.golden).read()
    )
    for file in Path(layers.root, layers.silver).rglob("*.parquet"):
        # Deliberately corrupt the file so that the reload fails.
        file.write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        gold.load_gold(spark, layers.catalog, layers.silver, layers.golden)
    assert (
        to_multiset(layers.gold_table(spark).refresh().read()) == published_rows != {}
    )


@pytest.mark.usefixtures("as_if_large")
def test_export_is_sorted_across_files_and_overwrites_previous_export(spark, tmp_path):
    folder = tmp_path / "export"
    for row_count in (900, 500):
        silver.export_sorted(spark.range(row_count, 0, -1), str(folder), ["id"])
    files = sorted(folder.glob("*.parquet"))
    assert len(files) > 1
    assert [row for file in files for row in to_tuples(pq.read_table(file))] == [
        (i, i) for i in range(1, 501)
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError):
        silver.export_sorted(spark.range(3), folder, ["id"])
    assert (tmp_path / "notes.txt").exists()
