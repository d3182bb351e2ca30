"""Tests for retrying and resuming workflows, using stub tasks that fail a configurable number of times."""

from pathlib import Path

import pytest

from pitwall.plans.silver import SilverRules
from pitwall.plans.workflow import (
    Journal,
    TaskState,
    WorkflowFailed,
    run_tasks,
    run_workflow,
)
from tests.comparison import to_tuples
from tests.rows import day, write_files


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path))


def make_flaky_tasks(calls: list[str], **failure_counts: int) -> dict:
    def make_task(name: str):
        def run_task() -> None:
            calls.append(name)
            if calls.count(name) <= failure_counts[name]:
                raise OSError(f"{name} is down")

        return run_task

    return {name: make_task(name) for name in failure_counts}


def test_failing_task_is_retried_twice(journal):
    calls = []
    run_tasks(make_flaky_tasks(calls, first=2, second=0), journal)
    assert calls == ["first", "first", "first", "second"]
    assert journal.state("first") == TaskState("succeeded", 3)


def test_run_stops_at_failed_task_and_resumes_from_it(spark, journal):
    calls = []
    tasks = make_flaky_tasks(calls, first=0, second=4, third=0)
    with pytest.raises(WorkflowFailed, match="second"):
        run_tasks(tasks, journal)
    assert [journal.state(name).status for name in tasks] == [
        "succeeded",
        "failed",
        "skipped",
    ]
    assert Path(journal.folder, "second", "3.failed").read_text() == "second is down"

    run_tasks(tasks, Journal(spark, journal.folder))
    assert calls == ["first", *["second"] * 5, "third"]
    assert [journal.state(name) for name in tasks] == [
        TaskState("succeeded", attempts) for attempts in (1, 5, 1)
    ]


def test_task_is_rerun_after_process_crash(journal):
    journal.record("first", 1, "running")
    assert journal.state("first") == TaskState("running", 1)
    run_tasks(make_flaky_tasks([], first=0), journal, retries=0)
    assert journal.state("first") == TaskState("succeeded", 2)


def test_run_fails_on_missing_input_and_resumes_with_original_run_time(spark, layers):
    landing_dir = Path(layers.landing_folder)
    write_files(
        landing_dir,
        {"circuits.csv": "header\n7,monza,Monza,Monza,Italy,45.6,9.3,162\n"},
    )
    with pytest.raises(WorkflowFailed, match="ingest_races"):
        run_workflow(spark, layers, run_time=day(-4000), run_id="monday", retries=0)
    assert not layers.silver_table(spark).exists()

    write_files(landing_dir, {"races.csv": "header\n1,2009,1,7\n"})
    gold_table = run_workflow(spark, layers, run_time=day(1), run_id="monday")
    assert to_tuples(gold_table.read()) == [
        (2009, 1, 162, 162, "Italy", "Local", "Lejos del ecuador")
    ]
    assert to_tuples(layers.circuits_table(spark).read().select("ingestion_date")) == [
        (day(-4000),)
    ]
    assert (
        Journal.of_run(spark, layers, "monday").state("ingest_circuits").attempts == 1
    )
    silver_df = (
        layers.silver_table(spark).read().select("ingestion_date", "years_diferences")
    )
    assert to_tuples(silver_df) == [(day(-4000), 2015 - 2009)]
    assert (
        layers.races_table(spark).partition_column(),
        gold_table.partition_column(),
    ) == ("race_year", None)


def test_all_layers_preserve_rows_after_failed_write_and_restart(
    spark, layers, restart
):
    def collect_table_rows() -> list[list[tuple]]:
        table_getters = (
            layers.circuits_table,
            layers.races_table,
            layers.silver_table,
            layers.gold_table,
        )
        return [to_tuples(get_table(spark).read()) for get_table in table_getters]

    landing_dir = Path(layers.landing_folder)
    write_files(
        landing_dir,
        {
            "circuits.csv": "header\n7,monza,,Monza,,,,162\n",
            "races/a.csv": "header\n1,2009,1,7\n",
        },
    )
    run_workflow(spark, layers, run_time=day(0))
    published_rows = collect_table_rows()
    with pytest.raises(WorkflowFailed, match="transform"):
        run_workflow(
            spark,
            layers,
            run_time=day(0),
            rules=SilverRules(altitude_rule=len),
            retries=0,
        )
    # The corrupt gzip file is synthetic test data.
    write_files(landing_dir, {"races/b.csv.gz": "not compressed"})
    with pytest.raises(WorkflowFailed, match="ingest_races"):
        run_workflow(spark, layers, run_time=day(0), retries=0)
    restart()
    assert collect_table_rows() == published_rows and all(published_rows)
