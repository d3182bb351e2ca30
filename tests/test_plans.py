"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from pitwall.plans import deliveries, finding_reports, gate, gold, seasons, silver
from pitwall.queries.workspace import load_races_and_circuits
from pitwall.session import session_settings
from pitwall.sources.csv_files import RACES_CSV
from pitwall.sources.folder_scan import read_text_files
from pitwall.sources.reports import parse_report_files, parse_reports
from pitwall.sources.snapshot import load_table
from tests.comparison import get_physical_plan


@pytest.fixture
def bronze(spark, awkward_dir):
    return load_races_and_circuits(spark, awkward_dir)


def test_silver_prunes_partitions_and_columns_and_avoids_python_udfs(
    spark, layers, bronze
):
    races, circuits = bronze
    partitioned_races = (
        layers.races_table(spark).overwrite(races, partition_by="race_year").read()
    )
    for enrich in (silver.enrich, silver.enrich_in_id_order):
        plan = get_physical_plan(enrich(partitioned_races, circuits))
        assert re.search(r"PartitionFilters: \[[^]]*race_year#\d+ > 1978", plan)
        assert "IsNotNull(circuit_id)" in plan
        assert "url#" not in plan and "Python" not in plan


def test_gold_from_bronze_prunes_race_columns_and_aggregates_before_join(bronze):
    plan = get_physical_plan(gold.summarize_bronze(*bronze))
    assert "ReadSchema: struct<race_year:int,circuit_id:bigint>" in plan
    assert "GreaterThan(race_year,1978)" in plan
    assert "partial_count" in plan.partition("Join")[2]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report",
    [
        silver.enrich_in_id_order,
        gold.summarize_bronze,
        seasons.races_per_circuit,
        seasons.highest_circuits,
        seasons.country_season_cube,
        seasons.label_mix,
        seasons.top_circuits,
        seasons.country_growth,
        seasons.hosting_streaks,
        seasons.season_turnover,
    ],
)
def test_large_tables_avoid_broadcast_cartesian_and_single_partition_plans(
    bronze, report
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_physical_plan(report(*bronze))
    )


def test_top_circuits_applies_window_group_limit_before_shuffle(bronze):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial",
        get_physical_plan(seasons.top_circuits(*bronze)),
    )


def test_filtered_csv_lines_are_parsed_once_without_shuffle(spark, awkward_dir):
    validated = deliveries.validate_lines(
        load_table(spark, awkward_dir, "race_csv_lines"), RACES_CSV
    )
    plan = get_physical_plan(validated.filter("reason IS NULL"))
    assert plan.count("from_csv(") == 1 and "Exchange" not in plan


def test_well_formed_reports_are_parsed_once_without_shuffle(
    spark, awkward_dir, tmp_path
):
    files = load_table(spark, awkward_dir, "scan_reports")
    for df in (
        gate.get_blocking_findings(parse_report_files(files)),
        finding_reports.find_unreadable_files(files),
    ):
        plan = get_physical_plan(df)
        assert (
            plan.count("from_json(StructField(values,ArrayType(StructType") == 1
            and "Exchange" not in plan
        )
    post_read_plan = get_physical_plan(
        parse_reports(read_text_files(spark, str(tmp_path)))
    ).partition("MapInArrow")[0]
    assert "from_json" in post_read_plan and "Exchange" not in post_read_plan


def test_overwrite_splits_only_large_partitions_into_multiple_files(spark, layers):
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 1000 = 0, 1, 2) AS year"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        files = (
            layers.races_table(spark)
            .overwrite(df, partition_by="year")
            .read()
            .inputFiles()
        )
    assert (
        sum("year=1" in path for path in files) == 1
        and sum("year=2" in path for path in files) >= 4
    )
