"""Daily workflow from landing CSV files to gold, with task retries and resumable runs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from pitwall.plans.bronze import ingest_circuits, ingest_races
from pitwall.plans.gold import load_gold
from pitwall.plans.layers import Layers
from pitwall.plans.silver import DEFAULT_RULES, SilverRules, transform_silver
from pitwall.sources import storage
from pitwall.sources.tables import Table
from pitwall.sources.task_files import safe_join_path

log = logging.getLogger(__name__)

MAX_RETRIES = 2


class WorkflowFailed(RuntimeError):
    """Raised when a task exhausts its retries. Rerunning with the same journal resumes from that task."""


@dataclass(frozen=True)
class TaskState:
    """A task's attempt count and status: 'skipped' until it starts, then 'running', 'succeeded' or 'failed'."""

    status: str
    attempts: int


@dataclass(frozen=True)
class Journal:
    """Persistent log of one run, stored as `<task>/<attempt>.<status>` files that later processes can read.

    The log is append-only, so a crash leaves no partial updates. A failed attempt's file contains its error message.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_run(cls, spark: SparkSession, layers: Layers, run_id: str) -> "Journal":
        return cls(spark, safe_join_path(f"{layers.root}/runs", run_id))

    def run_time(self, default: datetime | None = None) -> datetime:
        """Return the run's persisted start time, initializing it to `default` or the current time on first use."""
        path = f"{self.folder}/run_time"
        if not storage.exists(self.spark, path):
            storage.create_text_file(
                self.spark, path, (default or datetime.now(UTC)).isoformat()
            )
        return datetime.fromisoformat(storage.read_text(self.spark, path))

    def record(self, task: str, attempt: int, status: str, detail: str = "") -> None:
        storage.create_text_file(
            self.spark, f"{self.folder}/{task}/{attempt}.{status}", detail
        )

    def state(self, task: str) -> TaskState:
        entries = storage.list_names(self.spark, f"{self.folder}/{task}")
        attempts = sum(entry.endswith(".running") for entry in entries)
        statuses = [
            status
            for status in ("running", "failed", "succeeded")
            if f"{attempts}.{status}" in entries
        ]
        return TaskState(statuses[-1] if statuses else "skipped", attempts)


def build_daily_tasks(
    spark: SparkSession,
    layers: Layers,
    landing_folder: str | None = None,
    run_time: datetime | None = None,
    rules: SilverRules = DEFAULT_RULES,
) -> dict[str, Callable[[], Table]]:
    """Return the four daily tasks in execution order. Each overwrites its table, so retries are idempotent.

    `run_time` is the bronze ingestion timestamp and, unless `rules.run_year` is set, the reference for race ages.
    """
    landing_folder = landing_folder or layers.landing_folder
    run_time = run_time or datetime.now(UTC)
    rules = replace(rules, run_year=rules.run_year or run_time.year)
    return {
        "ingest_circuits": partial(
            ingest_circuits,
            spark,
            landing_folder,
            layers.catalog,
            layers.bronze,
            run_time,
        ),
        "ingest_races": partial(
            ingest_races, spark, landing_folder, layers.catalog, layers.bronze, run_time
        ),
        "transform": partial(
            transform_silver, spark, layers.catalog, layers.bronze, layers.silver, rules
        ),
        "load": partial(
            load_gold,
            spark,
            layers.catalog,
            layers.silver,
            layers.golden,
            layers.gold_name,
        ),
    }


def run_workflow(
    spark: SparkSession,
    layers: Layers,
    landing_folder: str | None = None,
    run_time: datetime | None = None,
    rules: SilverRules = DEFAULT_RULES,
    run_id: str | None = None,
    retries: int = MAX_RETRIES,
) -> Table:
    """Rebuild bronze, silver and gold from the landing files and return the gold table.

    Pass an incomplete run's `run_id` to resume it with its original `run_time`. A new or omitted id starts a new run.
    """
    journal = Journal.of_run(spark, layers.prepare(spark), run_id or uuid4().hex)
    run_tasks(
        build_daily_tasks(
            spark, layers, landing_folder, journal.run_time(run_time), rules
        ),
        journal,
        retries,
    )
    return layers.gold_table(spark)


def run_tasks(
    tasks: Mapping[str, Callable[[], object]],
    journal: Journal,
    retries: int = MAX_RETRIES,
) -> None:
    """Run tasks in order, skipping those that `journal` marks as succeeded. Stop if a task exhausts its retries."""
    for name, task in tasks.items():
        state = journal.state(name)
        if state.status != "succeeded":
            _run_with_retries(name, task, journal, state.attempts + 1, retries)


def _run_with_retries(
    name: str, task: Callable[[], object], journal: Journal, attempt: int, retries: int
) -> None:
    journal.record(name, attempt, "running")
    try:
        task()
    except Exception as error:
        journal.record(name, attempt, "failed", str(error))
        if retries <= 0:
            raise WorkflowFailed(
                f"Task {name} failed; the run's journal is in {journal.folder}"
            ) from error
        log.warning("Task %s failed and is tried again: %s", name, error)
        _run_with_retries(name, task, journal, attempt + 1, retries - 1)
    else:
        journal.record(name, attempt, "succeeded")
