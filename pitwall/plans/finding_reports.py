"""Reports on scanner findings across repositories and builds.

`files` is always a DataFrame of (file_path, repo, build_id, content), with one row per file produced by a build.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.severity import (
    DEFAULT_THRESHOLD,
    SEVERITIES,
    is_blocking,
    threshold_rank,
)
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.sources.reports import explode_findings, parse_report_files
from pitwall.sources.tables import Table

FINDINGS_TABLE = "findings"


def flatten_findings(files: DataFrame, catalog: str, schema: str) -> Table:
    """Overwrite the flattened findings table with all results from readable reports, blocking or not."""
    findings = _parse_findings(files).select(
        "file_path",
        "run_index",
        "result_index",
        "repo",
        "build_id",
        "rule_id",
        "severity",
        "severity_rank",
        "message",
    )
    return Table(files.sparkSession, catalog, schema, FINDINGS_TABLE).overwrite(
        findings
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the unreadable reports that the release gate skips, with the reason for each."""
    reports = parse_report_files(
        files.withColumn("byte_count", F.octet_length("content").cast("bigint"))
    )
    skipped = reports.filter(F.col("problem").isNotNull())
    return skipped.select(
        "file_path", "repo", "build_id", F.col("problem").alias("reason"), "byte_count"
    )


def sweep_thresholds(files: DataFrame, thresholds: Sequence[str]) -> DataFrame:
    """Count blocking findings, failing builds and failing repositories for each threshold in a single pass."""
    ranks = sorted({threshold_rank(threshold) for threshold in thresholds})
    builds = (
        _parse_findings(files)
        .groupBy("repo", "build_id")
        .agg(
            *(
                F.count_if(F.col("severity_rank") >= rank).alias(f"findings_{rank}")
                for rank in ranks
            )
        )
    )
    repos = builds.groupBy("repo").agg(
        *(F.sum(f"findings_{rank}").alias(f"findings_{rank}") for rank in ranks),
        *(
            F.count_if(builds[f"findings_{rank}"] > 0).alias(f"builds_{rank}")
            for rank in ranks
        ),
    )

    def summarize_threshold(threshold: str) -> Column:
        rank = threshold_rank(threshold)
        return F.struct(
            F.lit(threshold.upper()).alias("threshold"),
            F.lit(rank).alias("threshold_rank"),
            F.coalesce(F.sum(f"findings_{rank}"), F.lit(0)).alias("finding_count"),
            F.coalesce(F.sum(f"builds_{rank}"), F.lit(0)).alias("failing_builds"),
            F.count_if(F.col(f"builds_{rank}") > 0).alias("failing_repos"),
        )

    return repos.agg(
        F.array(*map(summarize_threshold, thresholds)).alias("outcomes")
    ).select(F.inline("outcomes"))


def summarize_findings_by_rule(
    files: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count findings by severity, affected repositories and blocked builds for each rule."""
    count_conditions = {
        f"{name.lower()}_count": F.col("severity") == name for name in SEVERITIES
    }
    count_conditions["unranked_count"] = F.col("severity_rank").isNull()
    sums = [F.sum(name).alias(name) for name in count_conditions]
    # Aggregating by build, then repository, then rule gives both distinct counts without replicating rows.
    builds = (
        _parse_findings(files)
        .groupBy("rule_id", "repo", "build_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.bool_or(is_blocking(threshold)).alias("is_blocked"),
        )
    )
    repos = builds.groupBy("rule_id", "repo").agg(
        *sums, F.count_if("is_blocked").alias("blocked_builds")
    )
    return repos.groupBy("rule_id").agg(
        *sums,
        F.count("*").alias("repo_count"),
        F.sum("blocked_builds").alias("blocked_builds"),
    )


def summarize_unknown_severities(
    files: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each unrecognized severity, count its findings, the affected builds, and how many of those still pass."""
    build_key = ["repo", "build_id"]
    severity_counts = materialize(
        _parse_findings(files).groupBy(*build_key, "severity", "severity_rank").count()
    )
    blocked = (
        severity_counts.filter(is_blocking(threshold))
        .groupBy(*build_key)
        .agg(F.lit(True).alias("is_blocked"))
    )
    unranked = join_skewed(
        severity_counts.filter(F.col("severity_rank").isNull()),
        blocked,
        build_key,
        "left",
    )
    return unranked.groupBy("severity").agg(
        F.sum("count").alias("finding_count"),
        F.count("*").alias("build_count"),
        F.count_if(F.col("is_blocked").isNull()).alias("passing_builds"),
    )


def _parse_findings(files: DataFrame) -> DataFrame:
    return explode_findings(parse_report_files(files))
