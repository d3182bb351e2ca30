"""Test that sketches and samples stay within their error bounds relative to the exact results."""

import math
from collections import Counter

import pytest

from pitwall.plans import sampling
from pitwall.queries import estimates, steps
from pitwall.queries.sql_parts import SILVER
from pitwall.queries.workspace import load_races_and_circuits
from tests.comparison import to_multiset, run_sql, to_tuples
from tests.rows import make_line_records, write_snapshot


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT ['year', 'decade', '', 'total'][grouping(decade, race_year) + 1], coalesce(race_year, decade), count(*),
               count(DISTINCT circuit_id), count(DISTINCT race_id)
        FROM (SELECT *, race_year // 10 * 10 AS decade FROM {SILVER}) GROUP BY ROLLUP (decade, race_year)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in to_tuples(run_sql(exact_sql, data_dir))
    }
    assert {
        row[:3]: row[3:]
        for row in to_tuples(estimates.approx_distinct_circuits(spark, data_dir))
    } == expected


def test_percentiles_are_observed_altitudes_within_one_percent_rank_error(
    spark, data_dir
):
    altitudes_sql = f"SELECT race_year, list(altitude) FROM {SILVER} WHERE altitude IS NOT NULL GROUP BY ALL"
    altitudes = dict(to_tuples(run_sql(altitudes_sql, data_dir)))
    rows = sorted(to_tuples(estimates.approx_altitude_quantiles(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (year, pct) for year in sorted(altitudes) for pct in (5, 25, 50, 75, 95)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for year, pct, row_count, estimate in rows:
        assert row_count == len(altitudes[year]) and estimate in altitudes[year]
        assert (
            100 * sum(altitude < estimate for altitude in altitudes[year])
            <= (pct + 1) * row_count
        )
        assert (
            100 * sum(altitude <= estimate for altitude in altitudes[year])
            >= (pct - 1) * row_count
        )


def test_heavy_hitters_include_frequent_circuits_and_exclude_rare_ones(spark, data_dir):
    counts_sql = "SELECT circuit_id, count(*) FROM races WHERE circuit_id IS NOT NULL GROUP BY ALL"
    counts = dict(to_tuples(run_sql(counts_sql, data_dir)))
    total = sum(counts.values())
    rows = to_tuples(estimates.approx_busiest_circuits(spark, data_dir))
    assert {row[0] for row in rows} >= {
        circuit for circuit, count in counts.items() if count >= 0.01 * total
    }
    for circuit, estimate, total_rows in rows:
        assert total_rows == total and counts[circuit] >= 0.005 * total
        assert abs(estimate - counts[circuit]) <= 0.005 * total


def test_stratified_sample_selects_ten_percent_of_each_season(spark, data_dir):
    population_sql = """
        SELECT race_year, race_id, circuit_id, count(*) OVER (PARTITION BY race_year), circuit_rows
        FROM (SELECT DISTINCT race_year, race_id, circuit_id FROM races)
        JOIN (SELECT circuit_id, count(*) AS circuit_rows FROM circuits GROUP BY ALL) USING (circuit_id)
        WHERE race_year IS NOT NULL AND race_id IS NOT NULL"""
    population = to_multiset(run_sql(population_sql, data_dir))
    sample = to_multiset(estimates.sample_dev_races(spark, data_dir))
    assert sample <= population
    assert Counter(row[0] for row in sample) == {
        row[0]: math.ceil(row[3] / 10) for row in population
    }


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    races = spark.range(20_000).selectExpr(
        "2001 AS race_year", "id AS race_id", "least(id % 4, 1) AS circuit_id"
    )
    circuits = spark.range(2).toDF("circuit_id")
    sample = to_multiset(sampling.sample_races(races, circuits))
    assert (
        to_multiset(sampling.sample_races(races.union(races).repartition(3), circuits))
        == sample
    )
    assert len(
        to_multiset(sampling.sample_races(races, circuits, seed=1)) & sample
    ) == pytest.approx(200, abs=60)
    assert sum(row[1] < 10_000 for row in sample) == pytest.approx(1000, abs=90)
    assert sum(row[2] == 0 for row in sample) == pytest.approx(500, abs=80)


def test_development_schema_contains_exactly_the_sampled_races_and_their_circuits(
    spark, layers, awkward_dir
):
    races, circuits = load_races_and_circuits(spark, awkward_dir)
    sample_df = sampling.populate_development_schema(
        races, circuits, layers.catalog, layers.exploratory
    )
    for table_name, source_df, join_keys in (
        ("races", races, sample_df.columns[:3]),
        ("circuits", circuits, ["circuit_id"]),
    ):
        expected = source_df.join(sample_df, join_keys, "left_semi").select(
            *source_df.columns
        )
        assert to_multiset(
            layers.table(spark, layers.exploratory, table_name).read()
        ) == to_multiset(expected)


def test_infers_narrowest_types_compatible_with_all_files(spark, tmp_path):
    first_file = make_line_records(
        "a.csv", 'small,"large",real,text,unused', '1,1,1,1,""', '"2",2,2,2'
    )
    second_file = make_line_records(
        "b.csv", "other,names", r"+3,4294967296,1e1,\N,,extra"
    )
    df = steps.inferred_circuit_files(
        spark, write_snapshot(tmp_path, {"circuit_csv_lines": second_file + first_file})
    )
    assert (
        df.schema.simpleString()
        == "struct<small:int,large:bigint,real:double,text:string,unused:string>"
    )
    assert to_multiset(df) == to_multiset(
        [(1, 1, 1.0, "1", None), (2, 2, 2.0, "2", None), (3, 2**32, 10.0, r"\N", None)]
    )
