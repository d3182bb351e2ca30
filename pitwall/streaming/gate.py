"""Maintain each repository's current gate verdict as scanner reports arrive."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.severity import DEFAULT_THRESHOLD
from pitwall.plans.gate import exit_code, count_findings_per_file
from pitwall.sources.patches import PatchedTable
from pitwall.sources.reports import parse_report_files
from pitwall.sources.tables import Table
from pitwall.streaming.runs import StreamConfig

_BUILD_STATE_SCHEMA = "build_id bigint, files_scanned bigint, finding_count bigint"


def track_verdicts(
    files: DataFrame,
    verdicts_table: Table,
    config: StreamConfig,
    threshold: str = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Upsert the verdict for each repository's latest build from a stream of (file_path, repo, build_id, content).

    Spark's state store holds one entry per repository, so no state accumulates for older builds. Each micro-batch
    writes only the changed verdicts to `verdicts_table`.
    """
    finding_counts = count_findings_per_file(parse_report_files(files), threshold)
    per_file = finding_counts.select(
        "repo",
        "build_id",
        F.lit(1).cast("bigint").alias("files_scanned"),
        "finding_count",
    )
    # Pre-aggregate within each task to avoid shuffling all rows of a hot repository to a single task.
    per_build = per_file.mapInPandas(_sum_by_build, per_file.schema)
    latest_builds = per_build.groupBy("repo").applyInPandasWithState(
        _update_latest_build_state,
        f"repo string, {_BUILD_STATE_SCHEMA}",
        _BUILD_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    patched_table = PatchedTable(verdicts_table, [["repo"]])
    return config.for_each_batch(
        latest_builds.select("*", exit_code()),
        lambda batch_df, _: patched_table.upsert(batch_df),
        output_mode="update",
    )


def _sum_by_build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        batch.groupby(["repo", "build_id"], as_index=False, dropna=False).sum()
        for batch in batches
    )


def _update_latest_build_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = previous = state.get if state.exists else None
    for batch in batches:
        for _, build_id, files_scanned, finding_count in batch.itertuples(
            index=False, name=None
        ):
            if latest is None or build_id > latest[0]:
                latest = build_id, files_scanned, finding_count
            elif build_id == latest[0]:
                latest = build_id, latest[1] + files_scanned, latest[2] + finding_count
    if latest != previous:
        state.update(latest)
        yield pd.DataFrame(
            [(*key, *latest)],
            columns=["repo", "build_id", "files_scanned", "finding_count"],
        )
