"""Tests that table maintenance jobs are idempotent and handle late-arriving and replayed input."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.plans import compaction, gold, issues, merges, refresh
from pitwall.plans.bronze import CIRCUIT_COLUMNS, RACE_COLUMNS
from pitwall.plans.issues import IssueRegister
from pitwall.plans.silver import enrich, transform_silver
from pitwall.queries.maintenance import races_compact
from pitwall.session import session_settings
from tests.comparison import (
    assert_matches_sql,
    to_multiset,
    count_rows_read,
    count_rows_written,
    to_tuples,
)
from tests.rows import day, make_df, make_records, make_report_json, result


@pytest.fixture
def races(spark, layers):
    rows = make_records(
        "race_id race_year circuit_id",
        (1, 2001, 7),
        (2, 2002, 7),
        (2, 2003, 7),
        (3, 2004, 8),
    )
    return layers.races_table(spark).overwrite(
        make_df(spark, "races", rows).select(*RACE_COLUMNS), "race_year"
    )


@pytest.fixture
def circuits(spark, layers):
    rows = make_records("circuit_id location altitude", (7, "Monza", 162))
    return layers.circuits_table(spark).overwrite(
        make_df(spark, "circuits", rows).select(*CIRCUIT_COLUMNS)
    )


def race_updates(spark, *rows: tuple, arrival: float = 0):
    updates = make_records(
        "update_id changed_at race_id race_year circuit_id is_deleted", *rows
    )
    return make_df(
        spark,
        "race_updates",
        [row | {"ingestion_date": day(arrival)} for row in updates],
    )


def circuit_updates(spark, *rows: tuple):
    return make_df(
        spark,
        "circuit_updates",
        make_records("update_id changed_at circuit_id altitude", *rows),
    )


def test_merge_races_applies_moves_reinserts_and_deletes_idempotently(spark, races):
    updates_df = race_updates(
        spark,
        (10, day(1), 2, 2005, 7, False),
        (11, day(1), 3, None, None, True),
        (12, day(2), 4, 2001, 7, False),
        (13, day(1), 4, None, None, True),
        (14, day(1), 5, None, None, True),
        (15, day(1), None, 2001, 7, False),
    )
    first_merge_rows = to_multiset(merges.merge_races(races, updates_df).read())
    assert to_multiset(races.read().select("race_id", "race_year")) == to_multiset(
        [(1, 2001), (2, 2005), (4, 2001)]
    )
    assert to_multiset(merges.merge_races(races, updates_df).read()) == first_merge_rows


def test_repeated_circuit_merge_leaves_values_unchanged(spark, circuits):
    updates_df = circuit_updates(spark, (1, day(1), 8, 10), (2, day(1), 8, None))
    for action in ("inserted", "updated"):
        merged_df = merges.merge_circuits(circuits, updates_df).select(
            "circuit_id", "altitude", "merge_action"
        )
        assert to_multiset(merged_df) == to_multiset(
            [(7, 162, "kept"), (8, None, action)]
        )


@pytest.mark.usefixtures("races", "circuits")
def test_refresh_adds_previously_unmatched_races_and_ignores_stale_and_replayed_updates(
    spark, layers
):
    silver_table = transform_silver(spark, layers.catalog, layers.bronze, layers.silver)
    newer_batch = race_updates(
        spark, (1, day(5), 2, None, None, True)
    ), circuit_updates(spark, (1, day(5), 8, 800))
    older_batch = race_updates(spark, (2, day(4), 2, 2002, 7, False)), circuit_updates(
        spark, (2, day(4), 8, 1)
    )
    for batch in (newer_batch, older_batch, newer_batch):
        refresh.refresh_silver(layers, *batch)
        assert to_multiset(
            silver_table.read().select("race_id", "altitude")
        ) == to_multiset([(1, 162), (3, 800)])


@pytest.mark.usefixtures("races", "circuits")
def test_refresh_recovers_from_failure_after_bronze_without_rewriting_unaffected_rows(
    spark, layers, monkeypatch
):
    def raise_storage_error(*_: object) -> None:
        raise OSError("storage is down")

    silver_table = transform_silver(spark, layers.catalog, layers.bronze, layers.silver)
    original_files = set(silver_table.read().inputFiles())
    batch = race_updates(
        spark, (1, day(5), 2, 2003, 9, False), (2, day(5), 3, 2005, 7, False)
    ), circuit_updates(spark)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "enrich", raise_storage_error)
        refresh.refresh_silver(layers, *batch)
    refresh.refresh_silver(layers, *batch)
    assert to_multiset(
        silver_table.read().select("race_id", "race_year")
    ) == to_multiset([(1, 2001), (3, 2005)])
    assert original_files < set(silver_table.read().inputFiles())


def test_small_batch_across_many_partitions_writes_only_changed_rows(
    spark, layers, races, circuits
):
    race_records = make_records(
        "race_id race_year circuit_id",
        *((i, 1980 + i % 40, i % 500) for i in range(5000)),
    )
    races.overwrite(
        make_df(spark, "races", race_records).select(*RACE_COLUMNS), "race_year"
    )
    circuits.overwrite(
        make_df(spark, "circuits", [{"circuit_id": i} for i in range(500)]).select(
            *CIRCUIT_COLUMNS
        )
    )
    silver_table = transform_silver(spark, layers.catalog, layers.bronze, layers.silver)
    original_dtypes = silver_table.read().dtypes
    race_updates_df = race_updates(
        spark, *((i, day(1), i, 1981 + i, 3, False) for i in range(40))
    )
    batch = race_updates_df, circuit_updates(spark, (1, day(1), 499, 800))

    # Each of the 41 updates writes a log entry and a tombstone in both layers; the new rows total 41 bronze, 50 silver.
    assert (
        count_rows_written(
            Path(layers.root), lambda: refresh.refresh_silver(layers, *batch)
        )
        == 3 * 41 + 41 + 50
    )
    expected = to_multiset(enrich(races.read(), circuits.read()))
    assert (
        to_multiset(silver_table.read()) == expected
        and silver_table.read().dtypes == original_dtypes
    )
    compacted_table = refresh.get_patched_silver_table(spark, layers).fold()
    assert (
        to_multiset(compacted_table.read()) == expected
        and compacted_table.read().dtypes == original_dtypes
        and compacted_table.partition_column() is None
    )


@pytest.mark.parametrize(("broadcast_limit", "passes"), [("8k", 1), ("-1", 3)])
def test_refresh_limits_scans_of_large_races_table(
    spark, layers, races, circuits, broadcast_limit, passes
):
    race_records = make_records(
        "race_id race_year circuit_id", *((i, 2001, i % 20_000) for i in range(100_000))
    )
    races.overwrite(
        make_df(spark, "races", race_records).select(*RACE_COLUMNS), "race_year"
    )
    silver_table = transform_silver(spark, layers.catalog, layers.bronze, layers.silver)
    race_updates_df = race_updates(spark, (1, day(1), 5, 2002, 6, False))
    circuit_updates_df = circuit_updates(
        spark, *((i, day(1), i, i) for i in range(1000))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        rows_read = count_rows_read(
            spark,
            lambda: refresh.refresh_silver(layers, race_updates_df, circuit_updates_df),
        )
    assert rows_read // len(race_records) == passes
    assert to_multiset(silver_table.read()) == to_multiset(
        enrich(races.read(), circuits.read())
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "1k", "-1"])
def test_circuit_update_propagates_to_duplicate_and_null_race_ids_but_not_superseded_rows(
    spark, layers, races, circuits, broadcast_limit
):
    edge_case_rows = [
        (None, 2001, 7),
        (None, 2001, 7),
        (4, None, 7),
        (5, 1950, 7),
        (6, 2001, None),
        (8, 2001, 7),
    ]
    edge_case_df = make_df(
        spark, "races", make_records("race_id race_year circuit_id", *edge_case_rows)
    )
    races.append(edge_case_df.select(*RACE_COLUMNS), "race_year")
    silver_table = transform_silver(spark, layers.catalog, layers.bronze, layers.silver)
    race_upserts_df = race_updates(
        spark,
        (1, day(1), 1, 2001, 9, False),
        *((i, day(1), i, 2005, 7, False) for i in (3, 9, 9)),
    )
    race_deletes_df = race_updates(
        spark,
        *(
            (i, day(2), race_id, None, None, True)
            for i, race_id in enumerate((8, 9, None), 10)
        ),
    )
    circuit_updates_df = circuit_updates(
        spark, *[(1, day(2), 7, 800), (2, day(2), None, 5)] * 2
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        refresh.refresh_silver(layers, race_upserts_df, circuit_updates(spark))
        refresh.refresh_silver(layers, race_deletes_df, circuit_updates_df)
    expected = [
        (None, 2001, 800),
        (None, 2001, 800),
        (2, 2002, 800),
        (2, 2003, 800),
        (3, 2005, 800),
    ]
    assert to_multiset(
        silver_table.read().select("race_id", "race_year", "altitude")
    ) == to_multiset(expected)


def test_gold_snapshots_are_retained_and_gold_table_matches_latest(
    spark, layers, races, circuits
):
    def publish_snapshots(updates_df):
        return refresh.publish_gold_snapshots(
            layers, races.read(), circuits.read(), updates_df
        ).read()

    january_df = race_updates(spark, (1, day(0), 4, 2001, 7, False))
    february_df = race_updates(spark, (2, day(1), 2, None, None, True), arrival=40)
    april_df = race_updates(spark, (3, day(2), 1, 2009, 7, False), arrival=100)
    january_files = {
        path
        for path in publish_snapshots(january_df.union(february_df)).inputFiles()
        if "2026-01-01" in path
    }
    snapshots_df = publish_snapshots(january_df.union(february_df).union(april_df))
    counts_by_month = {
        1: {2001: 2, 2002: 1, 2003: 1},
        2: {2001: 2},
        4: {2001: 1, 2009: 1},
    }
    expected = [
        (date(2026, month, 1), *season)
        for month, seasons in counts_by_month.items()
        for season in seasons.items()
    ]
    assert to_multiset(
        snapshots_df.select("batch_month", "race_year", "conteo")
    ) == to_multiset(expected)
    assert set() < january_files < set(snapshots_df.inputFiles())
    assert (
        dict(to_tuples(layers.gold_table(spark).read().select("race_year", "conteo")))
        == counts_by_month[4]
    )


def test_backfill_reads_and_overwrites_only_requested_seasons(
    spark, layers, races, circuits
):
    table = layers.gold_table(spark).overwrite(
        gold.summarize_bronze(races.read(), circuits.read())
    )
    [out_of_range_file] = Path(layers.root).rglob("race_year=2003/*.parquet")
    # Deliberately corrupt this season's partition so that reading it would fail.
    out_of_range_file.write_text("not Parquet")
    gold.backfill_seasons(
        table,
        races.refresh().read(),
        circuits.read().withColumn("altitude", F.lit(5)),
        2001,
        2002,
    )
    assert to_multiset(table.read().select("race_year", "max_altitude")) == to_multiset(
        [(2001, 5), (2002, 5), (2003, 162)]
    )


@pytest.fixture
def upload(spark):
    def make_report_df(build_id: int, name: str, *results: dict):
        row = {
            "file_path": f"{name}.sarif",
            "repo": "app",
            "build_id": build_id,
            "content": make_report_json(*results),
        }
        return make_df(spark, "scan_reports", [row])

    return make_report_df


def test_issue_merge_writes_only_changed_issues_and_recovers_from_failure(
    spark, layers, upload, monkeypatch
):
    def raise_storage_error(*_: object) -> None:
        raise OSError("storage is down")

    register = IssueRegister.at(spark, layers.catalog, layers.golden)
    initial_findings = [result("high", f"R{number}") for number in range(500)]
    register.merge(
        upload(1, "a", *initial_findings).union(
            upload(2, "b", result("high", "R0"), result("high", "R1"))
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(issues, "_changed_issues", raise_storage_error)
        register.merge(upload(3, "c", result("high", "R0")))
    folder = Path(layers.root, layers.golden, f"{issues.REGISTER_TABLE}.releases")
    assert (
        count_rows_written(
            folder, lambda: register.merge(upload(4, "d", result("high", "R0")))
        )
        == 2
    )
    assert to_tuples(
        register.read().filter("is_open").select("rule_id", "build_count")
    ) == [("R0", 4)]


def test_register_closes_issues_and_counts_split_or_replayed_builds_once(
    spark, layers, upload
):
    register = IssueRegister.at(spark, layers.catalog, layers.golden)
    first_batch_df = upload(1, "a", result("high"))
    for batch_df, expected in [
        (first_batch_df, ("HIGH", 1, True)),
        (
            upload(2, "b").union(upload(1, "c", result("critical"))),
            ("CRITICAL", 1, False),
        ),
        (first_batch_df, ("CRITICAL", 1, False)),
    ]:
        assert to_tuples(
            register.merge(batch_df).read().select("severity", "build_count", "is_open")
        ) == [expected]


@pytest.fixture
def fragmented(spark, layers):
    """Return a table with three season partitions: 1 (large, six files), null (small, six files) and 2 (one file)."""
    table = layers.races_table(spark)
    for start in range(0, 30_000, 5000):
        season_expr = (
            "CASE WHEN id = 0 THEN 2 WHEN id % 100 > 0 THEN 1 END AS race_year"
        )
        table.append(
            spark.range(start, start + 5000).selectExpr(
                "md5(string(id div 2)) AS name", season_expr
            ),
            "race_year",
        )
    return table


def test_compaction_scales_file_count_to_partition_size(layers, fragmented):
    original_rows = to_multiset(fragmented.read())
    large_partition_bytes = sum(
        path.stat().st_size for path in Path(layers.root).rglob("race_year=1/*.parquet")
    )
    [untouched_file] = Path(layers.root).rglob("race_year=2/*.parquet")
    summary_df = compaction.compact(
        fragmented, target_file_bytes=int(large_partition_bytes / 2.5)
    )
    assert to_multiset(summary_df) == to_multiset(
        [(1, 29_700, 6, 3), (None, 299, 6, 1), (2, 1, 1, 1)]
    )
    assert to_multiset(fragmented.read()) == original_rows and untouched_file.exists()


def test_compaction_aborts_without_replacing_files_if_rows_would_be_lost(
    fragmented, monkeypatch
):
    original_files = set(fragmented.read().inputFiles())
    monkeypatch.setattr(compaction, "checkpoint", lambda df: df.distinct())
    with pytest.raises(compaction.CompactionError, match="left as it was"):
        compaction.compact(fragmented)
    assert set(fragmented.refresh().read().inputFiles()) == original_files


def test_races_compact_preserves_counts_and_writes_one_file_per_partition(
    spark, awkward_dir
):
    summary_df = races_compact(spark, awkward_dir)
    expected_sql = "SELECT race_year, count(*) AS row_count, count(DISTINCT race_id) AS race_count FROM races GROUP BY ALL"
    assert_matches_sql(
        summary_df.drop("files_before", "files_after").toArrow(),
        expected_sql,
        awkward_dir,
    )
    files_before, files_after = zip(
        *to_tuples(summary_df.select("files_before", "files_after"))
    )
    assert max(files_before) == 3 and set(files_after) == {1}
