"""Track blocking issues across builds. An issue is a distinct (repo, rule_id, message)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.severity import (
    DEFAULT_THRESHOLD,
    is_blocking,
    rank_of,
    severity_with_rank,
)
from pitwall.functions.times import SECONDS_PER_DAY, seconds_between
from pitwall.operators.joins import join_skewed
from pitwall.operators.walks import with_running_columns
from pitwall.scratch import materialize, temporary_stages
from pitwall.sources import storage
from pitwall.sources.patches import PatchedTable
from pitwall.sources.reports import explode_findings, parse_report_files
from pitwall.sources.tables import Table

REGISTER_TABLE = "issue_register"

_ISSUE_KEY = ["repo", "rule_id", "message"]
_OCCURRENCE_KEY = ("repo", "build_id", "is_issue", "rule_id", "message")


def sightings(files: DataFrame, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Return one occurrence row per build and issue, with its highest severity rank and earliest upload time.

    A build's non-blocking findings and readable but empty reports are collapsed into one row with
    `is_issue` false. This records clean builds without parsing the reports a second time.
    """
    readable = parse_report_files(files).filter(F.col("problem").isNull())
    is_issue = is_blocking(threshold).eqNullSafe(True)
    findings = explode_findings(readable, keep_empty=True).withColumn(
        "is_issue", is_issue
    )
    normalized = findings.withColumns(
        {
            name: F.when(F.col("is_issue"), F.col(name)).otherwise("")
            for name in ("rule_id", "message")
        }
    )
    return normalized.groupBy(*_OCCURRENCE_KEY).agg(
        F.coalesce(F.max("severity_rank"), F.lit(-1)).alias("severity_rank"),
        F.min("modified_at").alias("first_seen"),
    )


def find_new_and_fixed_issues(
    files: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the issues that are 'new' or 'fixed' in each build, compared with its repository's previous build."""
    return _diff_builds(
        materialize(sightings(files, threshold).select(*_OCCURRENCE_KEY))
    )


def compute_time_to_fix(
    files: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each rule's opened and fixed issue counts, and its mean and maximum time to fix in days.

    Time to fix runs from the first upload of the build that introduced an issue to that of the build that fixed it.
    Negative durations from out-of-order uploads are clamped to 0.
    """
    occurrences = materialize(sightings(files, threshold))
    uploads = occurrences.groupBy("repo", "build_id").agg(
        F.min("first_seen").alias("uploaded_at")
    )
    changes = join_skewed(
        _diff_builds(occurrences), uploads, ["repo", "build_id"], keyed_like=occurrences
    )
    # An issue alternates between new and fixed, so the change before a fix is always the one that opened it.
    with_previous = with_running_columns(
        changes, ["repo", "rule_id", "message"], "build_id", "uploaded_at"
    )
    is_fix = F.col("change_kind") == "fixed"
    seconds = F.greatest(
        seconds_between(F.col("previous"), F.col("uploaded_at")), F.lit(0)
    )
    days = F.when(is_fix, seconds / SECONDS_PER_DAY)
    return with_previous.groupBy("rule_id").agg(
        F.count_if(~is_fix).alias("opened_count"),
        F.count_if(is_fix).alias("fixed_count"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
    )


def _diff_builds(occurrences: DataFrame) -> DataFrame:
    builds = with_running_columns(
        occurrences.select("repo", "build_id").distinct(), ["repo"], "build_id"
    ).drop("position")
    with_adjacent_builds = join_skewed(
        occurrences.filter("is_issue"), builds, ["repo", "build_id"]
    )

    # An occurrence counts +1 for the transition into its build and -1 for the transition to the next. When an
    # issue persists across consecutive builds, the two cancel out.
    def make_delta(from_col: str, to_col: str, sign: int) -> Column:
        return F.expr(
            f"struct({to_col} AS build_id, {from_col} AS previous_build_id, {sign} AS sign)"
        )

    deltas = F.array(
        make_delta("previous", "build_id", 1), make_delta("build_id", "following", -1)
    )
    net_changes = (
        with_adjacent_builds.select("repo", "rule_id", "message", F.inline(deltas))
        .filter(F.col("build_id").isNotNull())
        .groupBy("repo", "build_id", "previous_build_id", "rule_id", "message")
        .agg(F.sum("sign").alias("balance"))
    )
    change_kind = F.when(F.col("balance") > 0, "new").otherwise("fixed")
    return (
        net_changes.filter(F.col("balance") != 0)
        .withColumn("change_kind", change_kind)
        .drop("balance")
    )


@dataclass(frozen=True)
class IssueRegister:
    """A persistent issue register. Batches of report files can be merged idempotently and in any order.

    A build's files can arrive in different batches, so counting distinct builds needs the `sightings` log. Merges are
    numbered, and each stored issue records the last merge that changed it.
    """

    issues: Table
    sightings: Table
    threshold: str = DEFAULT_THRESHOLD

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        catalog: str,
        schema: str,
        threshold: str = DEFAULT_THRESHOLD,
    ) -> "IssueRegister":
        issues = Table(spark, catalog, schema, REGISTER_TABLE)
        return cls(issues, issues.sibling("sightings"), threshold)

    def read(self) -> DataFrame:
        return self.issues.read().drop("merge_no")

    def merge(self, files: DataFrame) -> "IssueRegister":
        """Append new occurrences from `files` to the log, then upsert the added, changed and closed issues.

        If the job fails between the two steps, the next merge completes the upsert.
        """
        with temporary_stages(files.sparkSession):
            merge_no, log = self._log(materialize(sightings(files, self.threshold)))
            stored = self.issues.read() if self.issues.exists() else None
            last_merge_no = (
                None if stored is None else stored.agg(F.max("merge_no")).first()[0]
            )
            pending = log.filter(F.col("merge_no") > (last_merge_no or 0))
            changed = _changed_issues(
                pending, _filter_from_oldest_build(log, pending), stored
            )
            PatchedTable(self.issues, [_ISSUE_KEY]).upsert(
                changed.withColumn("merge_no", F.lit(merge_no))
            )
        return self

    def _log(self, batch: DataFrame) -> tuple[int, DataFrame]:
        """Append new or updated occurrences under the next merge number. Return that number and the full log."""
        partitions = (
            name.partition("=")[2]
            for name in storage.list_names(batch.sparkSession, self.sightings.folder)
        )
        merge_no = 1 + max(map(int, filter(None, partitions)), default=0)
        existing = (
            _filter_from_oldest_build(self.sightings.read(), batch)
            if self.sightings.exists()
            else batch.limit(0)
        )
        agg_exprs = F.max("severity_rank").alias("rank"), F.min("first_seen").alias(
            "seen"
        )
        existing = existing.groupBy(*_OCCURRENCE_KEY).agg(*agg_exprs)
        joined = batch.join(existing, list(_OCCURRENCE_KEY), "left").withColumn(
            "is_first", F.isnull("rank")
        )
        changes = joined.filter(
            "is_first OR severity_rank > rank OR first_seen < seen"
        ).drop("rank", "seen")
        return (
            merge_no,
            self.sightings.append(
                changes.withColumn("merge_no", F.lit(merge_no)), "merge_no"
            ).read(),
        )


def _filter_from_oldest_build(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Drop log rows before the oldest build in `batch`. Build IDs increase over time, so older files are pruned."""
    return log.filter(
        F.col("build_id") >= F.lit(batch.agg(F.min("build_id")).first()[0])
    )


def _changed_issues(
    pending: DataFrame, recent_log: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the register rows that change when the `pending` occurrences are merged into the `stored` issues."""
    affected_repos = pending.select("repo").distinct()
    latest_builds = materialize(
        recent_log.groupBy("repo")
        .agg(F.max("build_id").alias("newest_build_id"))
        .join(affected_repos, "repo")
    )
    partials = pending.filter("is_issue").select(
        *_ISSUE_KEY,
        "severity_rank",
        *(
            F.col("build_id").alias(name)
            for name in ("first_build_id", "last_build_id")
        ),
        F.col("is_first").cast("bigint").alias("build_count"),
        "first_seen",
        F.lit(None).cast("boolean").alias("is_open"),
    )
    if stored is not None:
        existing = join_skewed(stored, latest_builds, "repo", "left_semi").withColumn(
            "severity_rank", rank_of(F.col("severity"))
        )
        partials = partials.union(existing.select(*partials.columns))
    issues = partials.groupBy(*_ISSUE_KEY).agg(
        severity_with_rank(F.max("severity_rank")).alias("severity"),
        F.min("first_build_id").alias("first_build_id"),
        F.max("last_build_id").alias("last_build_id"),
        F.sum("build_count").alias("build_count"),
        F.min("first_seen").alias("first_seen"),
        F.when(F.count("*") == 1, F.bool_or("is_open")).alias("unseen_and_was_open"),
    )
    is_open = F.col("last_build_id") == F.col("newest_build_id")
    with_status = join_skewed(
        issues, latest_builds, "repo", keyed_like=partials
    ).withColumn("is_open", is_open)
    return with_status.filter("is_open IS DISTINCT FROM unseen_and_was_open").drop(
        "newest_build_id", "unseen_and_was_open"
    )
