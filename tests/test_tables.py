"""Tests for catalog table write operations and the data each one must preserve."""

import shutil
from pathlib import Path

import pytest

from pitwall.plans.layers import Layers
from pitwall.sources import catalog, releases
from pitwall.sources.patches import PatchedTable
from tests.comparison import to_multiset, count_rows_written, count_shuffled_rows

STORED_ROWS = [(1, 2001), (2, 2001), (3, 2002), (4, 2003), (5, None), (None, 2003)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id bigint, year int")


@pytest.fixture
def table(spark, layers, rows):
    return layers.table(spark, layers.bronze, "things").overwrite(
        rows(*STORED_ROWS), partition_by="year"
    )


def list_partition_files(table, year: int) -> set[str]:
    return {path for path in table.read().inputFiles() if f"year={year}" in path}


@pytest.mark.usefixtures("foreign_settings")
def test_overwrite_removes_all_existing_partitions(table, rows):
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)
    assert to_multiset(
        table.overwrite(rows((9, 2002)), partition_by="year").read()
    ) == to_multiset([(9, 2002)])


def test_append_adds_rows_and_partitions(table, rows):
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)
    assert to_multiset(
        table.append(rows((1, 2001), (9, 1999)), "year").read()
    ) == to_multiset([*STORED_ROWS, (1, 2001), (9, 1999)])


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    original_files = list_partition_files(table, 2003)
    table.replace_partitions(rows((7, 2001), (8, None), (9, 2010)), "year")
    assert to_multiset(table.read()) == to_multiset(
        [(7, 2001), (3, 2002), (4, 2003), (None, 2003), (8, None), (9, 2010)]
    )
    assert list_partition_files(table, 2003) == original_files != set()


def test_replace_partitions_rejects_unpartitioned_table(table, rows):
    table.overwrite(rows(*STORED_ROWS))
    with pytest.raises(ValueError, match="not partitioned by year"):
        table.replace_partitions(rows((7, 2001)), "year")
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_merge_exceeding_partition_limit_is_rejected(spark, table):
    swapped_columns_df = spark.range(20_000).selectExpr(
        "2001L AS id", "int(id) AS year"
    )
    with pytest.raises(ValueError, match="at most 10000 partitions"):
        table.replace_rows(
            swapped_columns_df.select("id").distinct(), swapped_columns_df
        )
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_replace_rows_clears_emptied_partitions_and_rewrites_only_affected_ones(
    table, rows
):
    original_files = list_partition_files(table, 2003)
    table.replace_rows(
        rows((1, 0), (3, 0), (5, 0), (None, 0)).select("id"), rows((3, 2004))
    )
    assert to_multiset(table.read()) == to_multiset(
        [(2, 2001), (4, 2003), (None, 2003), (3, 2004)]
    )
    assert list_partition_files(table, 2003) == original_files


def inject_failure(rows):
    return rows.filter("assert_true(id < 9, 'storage is down') IS NULL")


def make_stored_df(spark):
    """Return a DataFrame computed across several tasks, so that an injected failure occurs mid-write."""
    return spark.range(5, 10, numPartitions=5).selectExpr("id", "2009 AS year")


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_failed_overwrite_preserves_existing_rows_across_restart(
    spark, table, restart, partition_by
):
    with pytest.raises(Exception, match="storage is down"):
        table.overwrite(inject_failure(make_stored_df(spark)), partition_by)
    assert to_multiset(table.refresh().read()) == to_multiset(STORED_ROWS)
    restart()
    assert (
        to_multiset(table.read()) == to_multiset(STORED_ROWS)
        and table.partition_column() == "year"
    )


def test_self_overwrite_writes_once_and_does_not_affect_open_readers(layers, table):
    snapshot_df = table.read()
    assert (
        count_rows_written(
            Path(layers.root),
            lambda: table.overwrite(snapshot_df.filter("id < 3"), "year"),
        )
        == 2
    )
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS[:2]) and to_multiset(
        snapshot_df
    ) == to_multiset(STORED_ROWS)


def test_one_release_can_be_rolled_back_after_restart_without_rewriting_data(
    layers, table, rows, restart
):
    table.overwrite(rows((9, 2002)))
    restart()
    assert count_rows_written(Path(layers.root), table.roll_back) == 0
    restart()
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)
    with pytest.raises(ValueError, match="no earlier release"):
        table.roll_back()


def test_overwrite_with_new_schema_preserves_managed_table_files(spark, layers, rows):
    table = layers.table(spark, layers.raw, "ordinary")
    rows(*STORED_ROWS).write.saveAsTable(table.identifier)
    assert to_multiset(table.overwrite(spark.range(1)).read()) == to_multiset([(0,)])
    assert to_multiset(table.roll_back().read()) == to_multiset(STORED_ROWS)


@pytest.mark.parametrize("options", [{"partitionBy": "year"}, {"format": "json"}])
def test_overwrite_rejects_externally_created_table_without_rollback_support(
    spark, layers, rows, options
):
    table = layers.table(spark, layers.raw, "ordinary")
    rows(*STORED_ROWS).write.saveAsTable(table.identifier, **options)
    with pytest.raises(ValueError, match="ordinary"):
        table.overwrite(spark.range(1))
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_cleanup_removes_only_superseded_releases_from_current_process(
    table, rows, monkeypatch
):
    previous_run_dir = table.folder
    monkeypatch.setattr(releases, "_own_paths", set())
    for i in range(4):
        table.overwrite(rows((i, 2001)))
    assert table.releases.unused_folders() == [previous_run_dir]


def test_restart_recovers_appended_and_empty_tables_but_skips_uncommitted_ones(
    spark, layers, table, rows, restart
):
    appended_table = table.sibling("log").append(rows(*STORED_ROWS), "year")
    table.overwrite(rows(), "year")
    for uncommitted_dir in ("unfinished/_temporary", "unfinished.releases/0a1b"):
        Path(layers.root, layers.bronze, uncommitted_dir).mkdir(parents=True)
    restart()
    assert (
        to_multiset(appended_table.read()) == to_multiset(STORED_ROWS)
        and table.read().isEmpty()
    )
    assert appended_table.partition_column() == table.partition_column() == "year"
    assert not layers.table(spark, layers.bronze, "unfinished").exists()


def test_patches_are_visible_under_table_name_until_compacted(
    spark, layers, table, rows, restart
):
    patched_table = PatchedTable(table, [["id"], ["year"]], fold_every=3)
    assert (
        count_rows_written(
            Path(layers.root), lambda: patched_table.upsert(rows((1, 2003), (6, 2001)))
        )
        == 2
    )
    patched_table.replace(
        [rows((6, 0), (None, 0)).select("id"), rows((0, 2003)).select("year")],
        rows((7, 2003), (7, 2003)),
    )
    expected = [(2, 2001), (3, 2002), (5, None), (7, 2003), (7, 2003)]
    with pytest.raises(Exception, match="storage is down"):
        patched_table.upsert(inject_failure(make_stored_df(spark)))
    restart()
    assert (
        to_multiset(spark.table(table.identifier)) == to_multiset(expected)
        and table.release().patches
    )

    patched_table.upsert(rows((8, 2001)))
    assert (
        to_multiset(table.read()) == to_multiset([*expected, (8, 2001)])
        and not table.release().patches
    )
    assert layers.all_tables(spark) == [table] and table.partition_column() == "year"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [[["id"]], [["id"], ["year"]]])
def test_reading_large_patched_table_does_not_shuffle_unchanged_rows(
    spark, table, keys
):
    base_df = spark.range(5000).selectExpr(
        "id", "int(id % 50) AS year", "'old' AS state"
    )
    updates_df = base_df.filter("id < 40").replace("old", "new")
    PatchedTable(table.overwrite(base_df), keys).upsert(updates_df)
    assert 0 < count_shuffled_rows(table.read(), "state") < 100
    assert to_multiset(table.read()) == to_multiset(
        updates_df.union(base_df.filter("id >= 40"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_false_positives_from_saturated_filter_do_not_drop_rows(
    table, rows, monkeypatch
):
    monkeypatch.setattr(catalog, "_FILTER_WORDS", 1)
    patched_table = PatchedTable(table, [["id"], ["year"]])
    patched_table.upsert(rows((1, 2003), (6, 2001), (8, None)))
    stale_ids_df = rows((6, 0), (None, 0), *((i, 0) for i in range(100, 600))).select(
        "id"
    )
    new_rows = [(7, 2003), (7, 2003), (None, 2003)]
    patched_table.replace(
        [stale_ids_df, rows((0, 2003)).select("year")], rows(*new_rows)
    )
    assert to_multiset(table.read()) == to_multiset(
        [(2, 2001), (3, 2002), (5, None), (8, None), *new_rows]
    )


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
def test_prefiltering_versions_matches_filtered_read_before_and_after_compaction(
    request, table, rows, planning
):
    request.getfixturevalue(planning)
    patched_table = PatchedTable(table, [["id"]], fold_every=3)
    predicate = "year IS DISTINCT FROM 2002"
    for batch_df in (
        rows((1, 2002), (3, 2001), (6, None)),
        rows((3, 2003), (6, 2002)),
        rows((1, 2001)),
    ):
        patched_table.upsert(batch_df)
        assert to_multiset(
            patched_table.current(patched_table.versions().filter(predicate))
        ) == to_multiset(table.read().filter(predicate))


def test_next_run_restores_catalog_entry_lost_during_update(spark, layers, table):
    spark.sql(f"DROP TABLE {table.identifier}")
    layers.prepare(spark)
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_copied_deployment_modifies_only_its_own_files(
    spark, layers, table, rows, tmp_path
):
    original_rows = to_multiset(
        PatchedTable(table, [["id"]]).upsert(rows((8, 2001))).read()
    )
    copied_layers = Layers.prefixed(str(tmp_path / "copy"), f"copy_of_{layers.raw}_")
    shutil.copytree(
        Path(layers.root, layers.bronze), Path(copied_layers.root, copied_layers.bronze)
    )
    copied_table = PatchedTable(
        copied_layers.prepare(spark).table(spark, copied_layers.bronze, table.name),
        [["id"]],
    ).upsert(rows((9, 2001)))
    assert (
        to_multiset(copied_table.read()) == original_rows + to_multiset([(9, 2001)])
        and to_multiset(table.refresh().read()) == original_rows
    )


def test_replace_partitions_compacts_pending_patches_first(table, rows):
    PatchedTable(table, [["id"]]).upsert(rows((1, 2002), (4, 2004)))
    table.replace_partitions(rows((9, 2002)), "year")
    assert to_multiset(table.read()) == to_multiset(
        [(2, 2001), (9, 2002), (None, 2003), (4, 2004), (5, None)]
    )


def test_overwrite_of_attached_table_preserves_external_files(
    spark, layers, rows, tmp_path
):
    external_path = str(tmp_path / "foreign")
    rows(*STORED_ROWS).write.parquet(external_path)
    table = layers.table(spark, layers.raw, "borrowed")
    table.attach(external_path)
    assert to_multiset(table.overwrite(rows((9, 2002))).read()) == to_multiset(
        [(9, 2002)]
    )
    assert to_multiset(spark.read.parquet(external_path)) == to_multiset(STORED_ROWS)


def test_new_partitions_are_visible_in_externally_created_table(spark, layers, rows):
    table = layers.table(spark, layers.raw, "listed")
    rows(*STORED_ROWS).write.saveAsTable(table.identifier, partitionBy="year")
    assert to_multiset(
        table.replace_partitions(rows((9, 2010)), "year").read()
    ) == to_multiset([*STORED_ROWS, (9, 2010)])


def test_replace_partitions_rejects_attached_table(spark, layers, rows, tmp_path):
    table = layers.table(spark, layers.raw, "borrowed")
    rows(*STORED_ROWS).write.parquet(str(tmp_path / "foreign"), partitionBy="year")
    table.attach(str(tmp_path / "foreign"))
    with pytest.raises(ValueError, match="outside its namespace"):
        table.replace_partitions(rows((9, 2010)), "year")
