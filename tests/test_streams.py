"""Tests that streaming jobs recover from a crash between writing and committing a batch, and no-op without new input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from pitwall.plans.compaction import compact
from pitwall.session import get_parallelism
from pitwall.sources.snapshot import SCHEMAS
from pitwall.streaming import gate, updates
from pitwall.streaming import layers as layer_streams
from pitwall.streaming.runs import StreamConfig, read_parquet_stream
from tests.comparison import to_multiset, count_rows_written, to_tuples
from tests.rows import day, make_df, make_records, make_report_json, result, write_files


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def table(spark, layers):
    return layers.table(spark, layers.silver, "streamed")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's source directory and returns a stream over it."""

    def append_rows(table_name: str, columns: str, *rows: tuple):
        source_dir = str(tmp_path / table_name)
        make_df(spark, table_name, make_records(columns, *rows)).write.parquet(
            source_dir, mode="append"
        )
        return read_parquet_stream(spark, source_dir, SCHEMAS[table_name])

    return append_rows


@pytest.fixture
def circuits(spark):
    return make_df(
        spark,
        "circuits",
        make_records("circuit_id location altitude", (7, "Monza", 162), (8, None, 5)),
    )


def run_with_batch_replay(start_query, config: StreamConfig) -> None:
    """Run the query, delete its last commit from the checkpoint, and restart it to replay that batch."""
    start_query().awaitTermination()
    commits_dir = Path(config.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == last_batch_id


def test_ingests_each_landing_file_exactly_once(layers, table, run):
    def start_query():
        return layer_streams.ingest_races(layers.landing_folder, table, run)

    write_files(
        Path(layers.landing_folder), {"races/a.csv": "header\n1,2001\n1,2001\n"}
    )
    start_query().awaitTermination()
    write_files(Path(layers.landing_folder), {"races/day 2/b.csv": "header\n2,x\n"})
    run_with_batch_replay(start_query, run)
    start_query().awaitTermination()
    actual_df = table.refresh().read().select("race_id", "race_year", "file_path")
    assert to_multiset(actual_df) == to_multiset(
        [(1, 2001, "a.csv"), (1, 2001, "a.csv"), (2, None, "day 2/b.csv")]
    )
    assert table.partition_column() == "race_year"


def test_ingestion_does_not_silently_drop_lines(layers, table, run):
    write_files(
        Path(layers.landing_folder), {"races/a.csv": "\n1,2001\n\t\n \n2,2001\n"}
    )
    layer_streams.ingest_races(layers.landing_folder, table, run).awaitTermination()
    assert to_multiset(table.refresh().read().select("race_id")) == to_multiset(
        [(1,), (None,), (2,)]
    )
    write_files(Path(layers.landing_folder), {"races/_b.csv": "header\n3,2001\n"})
    with pytest.raises(ValueError, match="_b.csv"):
        layer_streams.ingest_races(layers.landing_folder, table, run)


def test_streaming_table_reads_only_committed_files_and_rejects_compaction(
    layers, table, run
):
    for name in "ab":
        write_files(
            Path(layers.landing_folder), {f"races/{name}.csv": "header\n1,2001\n"}
        )
        layer_streams.ingest_races(layers.landing_folder, table, run).awaitTermination()
    committed_file = next(Path(layers.root).rglob("*.parquet"))
    committed_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        compact(table.refresh())
    assert table.refresh().read().count() == 2


def test_writes_each_race_to_silver_exactly_once(deliver, circuits, table, run):
    for race in ((1, 2001, 7), (2, 2001, 8)):
        races_df = deliver("races", "race_id race_year circuit_id", race)
        run_with_batch_replay(
            lambda: layer_streams.enrich_races(races_df, circuits, table, run), run
        )
    assert to_multiset(
        table.refresh().read().select("race_id", "altitude_category")
    ) == to_multiset([(1, "Media"), (2, "Baja")])


@pytest.mark.usefixtures("as_if_large")
def test_known_skewed_circuit_key_is_salted_in_streaming_join(
    spark, deliver, circuits, table, run, capsys
):
    races_df = deliver("races", "race_year circuit_id", *[(2001, 7)] * 20, (2001, 8))
    skewed_sample_df = spark.range(5000).selectExpr("7L AS circuit_id")
    query = layer_streams.enrich_races(
        races_df, circuits, table, run, typical_races=skewed_sample_df
    )
    query.awaitTermination()
    query.explain()
    assert "_salt" in capsys.readouterr().out
    assert to_multiset(table.refresh().read().select("altitude")) == {
        (162,): 20,
        (5,): 1,
    }


@pytest.mark.usefixtures("as_if_large")
def test_circuit_key_skewed_in_previous_run_is_salted_after_restart(
    deliver, circuits, table, run, capsys
):
    for row_count in (5000, 20):
        races_df = deliver("races", "race_year circuit_id", *[(2001, 7)] * row_count)
        query = layer_streams.enrich_races(races_df, circuits, table, run)
        query.awaitTermination()
    query.explain()
    assert "_salt" in capsys.readouterr().out and table.refresh().read().count() == 5020


def test_gold_counts_each_race_once(deliver, circuits, table, run):
    races_df = deliver("races", "race_year circuit_id", (2001, 7), (2002, 7))
    layer_streams.maintain_gold(races_df, circuits, table, run).awaitTermination()
    deliver("races", "race_year circuit_id", (2001, 7), (2001, 8), (1950, 7))
    run_with_batch_replay(
        lambda: layer_streams.maintain_gold(races_df, circuits, table, run), run
    )
    assert to_multiset(
        table.read().select("race_year", "conteo", "min_altitude")
    ) == to_multiset([(2001, 2, 5), (2002, 1, 162)])


def test_tombstone_is_superseded_only_by_newer_updates(deliver, table, run):
    columns = "update_id race_id changed_at is_deleted"
    updates_df = deliver(
        "race_updates", columns, (1, 1, day(5), True), (2, 2, day(5), True)
    )
    updates.track_races(updates_df, table, run).awaitTermination()
    deliver(
        "race_updates",
        columns,
        (3, 1, day(-400), False),
        (4, 2, day(6), False),
        (5, None, day(6), False),
    )
    run_with_batch_replay(lambda: updates.track_races(updates_df, table, run), run)
    assert to_multiset(
        table.read().select("race_id", "update_id", "is_deleted")
    ) == to_multiset([(1, 1, True), (2, 4, False)])


def test_small_upsert_into_large_table_writes_only_changed_rows(
    deliver, layers, table, run
):
    updates_df = deliver(
        "race_updates", "update_id race_id", *((i, i) for i in range(15_000))
    )
    updates.track_races(updates_df, table, run).awaitTermination()
    deliver(
        "race_updates", "update_id race_id", *((20_000 + i, 300 * i) for i in range(40))
    )
    assert (
        count_rows_written(
            Path(layers.root),
            lambda: updates.track_races(updates_df, table, run).awaitTermination(),
        )
        == 40
    )
    assert (
        table.read().count(),
        table.read().filter("update_id >= 20000").count(),
    ) == (15_000, 40)


def test_update_counts_ignore_duplicates_and_assign_late_updates_to_event_date(
    deliver, table, run
):
    columns = "update_id changed_at ingestion_date"
    first_update = (1, day(0), day(1))
    updates_df = deliver("race_updates", columns, first_update, (2, day(400), day(400)))
    updates.count_updates(updates_df, table, run).awaitTermination()
    deliver("race_updates", columns, first_update, (3, day(0), day(401)))
    run_with_batch_replay(lambda: updates.count_updates(updates_df, table, run), run)
    assert to_multiset(table.read()) == to_multiset(
        [(day(0).date(), 2, 0, 1, 401 * 86_400), (day(400).date(), 1, 0, 0, 0)]
    )


def test_most_duplicates_are_dropped_before_stateful_deduplication(deliver, table, run):
    updates_df = deliver("race_updates", "update_id", *[(1,)] * 5000, (2,))
    query = updates.count_updates(updates_df, table, run)
    query.awaitTermination()
    [dedupe_state] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10
    assert to_tuples(table.read().select("update_count")) == [(2,)]


def test_stream_stream_join_emits_each_match_once_despite_late_data_on_either_side(
    deliver, table, run
):
    columns = "update_id circuit_id changed_at"
    week_seconds = 7 * 86_400
    race_updates_df = deliver("race_updates", columns, (1, 7, day(0)), (2, 7, day(400)))
    circuit_updates_df = deliver(
        "circuit_updates", columns, (10, 7, day(7)), (11, 7, day(0)), (12, 8, day(400))
    )
    updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run, slices=3
    ).awaitTermination()
    deliver("race_updates", columns, (1, 7, day(0)), (3, 8, day(399)))
    deliver(
        "circuit_updates",
        columns,
        (10, 7, day(7)),
        (13, 7, day(1)),
        (14, 7, day(7.001)),
    )
    run_with_batch_replay(
        lambda: updates.find_stale_enrichments(
            race_updates_df, circuit_updates_df, table, run, slices=5
        ),
        run,
    )
    matches_df = (
        table.refresh()
        .read()
        .select("race_update_id", "circuit_update_id", "gap_seconds")
    )
    assert to_multiset(matches_df) == to_multiset(
        [(1, 10, week_seconds), (1, 13, 86_400), (3, 12, 86_400)]
    )
    with pytest.raises(ValueError, match="168 hours"):
        updates.find_stale_enrichments(
            race_updates_df, circuit_updates_df, table, run, hours=24
        )


def test_circuit_key_skewed_after_first_run_is_distributed_across_tasks(
    deliver, layers, table, run
):
    columns = "update_id circuit_id changed_at"
    race_updates_df = deliver("race_updates", columns, (0, 8, day(0)))
    circuit_updates_df = deliver("circuit_updates", columns, (1, 7, day(1)))
    updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run
    ).awaitTermination()
    deliver("race_updates", columns, *((i, 7, day(0)) for i in range(1, 2001)))
    updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run
    ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in Path(layers.root).rglob("*.parquet")
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 850


def test_circuit_update_is_not_replicated_to_every_state_partition(
    spark, deliver, table, run
):
    columns = "update_id circuit_id changed_at"
    race_updates_df = deliver("race_updates", columns, (1, 7, day(0)))
    circuit_updates_df = deliver(
        "circuit_updates", columns, *((i, i, day(1)) for i in range(100))
    )
    query = updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run
    )
    query.awaitTermination()
    [join_state] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "symmetricHashJoin"
    ]
    assert 100 < join_state.numRowsUpdated < 100 * get_parallelism(spark)
    assert to_tuples(
        table.refresh().read().select("race_update_id", "circuit_update_id")
    ) == [(1, 7)]


def test_stream_stream_join_ignores_deletes_duplicates_and_null_join_keys(
    deliver, table, run
):
    update_rows = [
        (1, None, 7, day(0), False),
        (2, 5, None, day(0), False),
        (3, 5, 7, day(0), True),
        (4, 5, 7, None, False),
    ]
    race_updates_df = deliver(
        "race_updates",
        "update_id race_id circuit_id changed_at is_deleted",
        *update_rows,
        *update_rows,
    )
    circuit_updates_df = deliver("circuit_updates", "update_id")
    updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run
    ).awaitTermination()
    assert table.refresh().read().isEmpty()
    deliver(
        "circuit_updates",
        "update_id circuit_id changed_at",
        *[(10, 7, day(1)), (11, None, day(1))] * 2,
    )
    updates.find_stale_enrichments(
        race_updates_df, circuit_updates_df, table, run
    ).awaitTermination()
    assert to_tuples(table.refresh().read()) == [(1, 10, None, 7, 86_400)]


def test_verdict_aggregates_build_across_batches_and_ignores_older_builds(
    deliver, table, run
):
    columns = "file_path repo build_id content"
    blocking_report = make_report_json(result("HIGH"))
    # The truncated report is synthetic test data.
    reports_df = deliver("scan_reports", columns, ("a.sarif", "app", 2, "{"))
    gate.track_verdicts(reports_df, table, run).awaitTermination()
    assert to_tuples(table.read()) == [("app", 2, 1, 0, 0)]
    deliver(
        "scan_reports",
        columns,
        ("b.sarif", "app", 2, blocking_report),
        ("c.sarif", "app", 1, blocking_report),
    )
    run_with_batch_replay(lambda: gate.track_verdicts(reports_df, table, run), run)
    assert to_tuples(table.read()) == [("app", 2, 2, 1, 3)]


def test_query_with_trigger_interval_keeps_running(deliver, table, run):
    updates_df = deliver("race_updates", "update_id race_id", (1, 1))
    query = updates.track_races(
        updates_df, table, StreamConfig(run.checkpoint, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        deliver("race_updates", "update_id race_id", (2, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(table.read().select("race_id", "update_id")) == [(1, 2)]


def test_small_state_store_has_low_disk_usage(deliver, table, run):
    updates_df = deliver("race_updates", "update_id race_id", (1, 1))
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_stores = set(local_dir.glob("StateStoreId*"))
    query = updates.track_races(
        updates_df, table, StreamConfig(run.checkpoint, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        new_stores = set(local_dir.glob("StateStoreId*")) - existing_stores
        bytes_per_store = [
            sum(file.stat().st_blocks * 512 for file in store.rglob("*"))
            for store in new_stores
        ]
    finally:
        query.stop()
    assert max(bytes_per_store) < 2**20
