"""Release gate that blocks a release on any scanner finding at or above a severity threshold.

`reports` is always the result of `pitwall.sources.reports.parse_reports` or `scan_reports`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.severity import (
    DEFAULT_THRESHOLD,
    is_blocking,
    rank_of,
    extract_severity,
    severity_with_rank,
    threshold_rank,
)
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.sources.folder_scan import stat_paths, read_entries_recursively
from pitwall.sources.reports import (
    REPORT_SUFFIX,
    explode_findings,
    parse_reports,
    scan_reports,
    get_skipped_reports,
)

# Exit codes of the release gate.
PASSED, BLOCKED = 0, 3

# Limits for the build log preview: number of findings, and characters per message.
PREVIEW_FINDINGS, PREVIEW_CHARACTERS = 30, 200


@dataclass(frozen=True)
class GateResult:
    """Results of one scan: a single-row verdict, all blocking findings, a build log preview, and the skipped files."""

    verdict: DataFrame
    findings: DataFrame
    preview: DataFrame
    skipped: DataFrame


def run_gate(
    spark: SparkSession, path: str, threshold: str = DEFAULT_THRESHOLD
) -> GateResult:
    """Run the gate on a report or directory tree. A path that is missing or has no reports passes with a warning."""
    reports = scan_reports(spark, path)
    findings = get_blocking_findings(reports, threshold)
    return GateResult(
        verdict(reports, threshold),
        findings,
        preview(findings),
        get_skipped_reports(reports),
    )


def get_gate_notices(
    paths: DataFrame, root: str, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run the gate on each `path` under `root` and return unchecked inputs as (path, notice, file_path, exit_code).

    Notices are 'not_found' or 'no_reports' per path, or 'unreadable' per report. Only findings can block a path.
    """
    entries = materialize(stat_paths(paths.select("path").distinct(), root))
    files = materialize(
        count_findings_per_file(
            parse_reports(read_entries_recursively(entries, root, REPORT_SUFFIX)),
            threshold,
        )
    )
    totals = files.groupBy("path").agg(F.sum("finding_count").alias("finding_count"))
    unreadable = join_skewed(
        files.filter(F.col("problem").isNotNull()).drop("finding_count"), totals, "path"
    )
    notice = F.when(F.col("is_folder").isNull(), "not_found").otherwise("no_reports")
    return unreadable.select(
        "path", F.lit("unreadable").alias("notice"), "file_path", exit_code()
    ).union(
        entries.join(totals, "path", "left_anti").select(
            "path", notice, F.lit(None), F.lit(PASSED)
        )
    )


def get_blocking_findings(
    reports: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every finding at or above `threshold`, with its position in the report."""
    findings = explode_findings(reports).filter(is_blocking(threshold))
    return findings.select(
        "file_path", "run_index", "result_index", "severity", "rule_id", "message"
    )


def exit_code() -> Column:
    """Derive the exit code from a row's finding_count."""
    return (
        F.when(F.col("finding_count") > 0, BLOCKED).otherwise(PASSED).alias("exit_code")
    )


def count_findings_per_file(
    reports: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace each file's `runs` with its blocking `finding_count` and its `worst_rank`, without a shuffle."""
    results = F.flatten(F.array_compact("runs.results"))
    ranked = reports.withColumn(
        "_ranks", F.transform(results, lambda result: rank_of(extract_severity(result)))
    )
    blocking_ranks = F.filter("_ranks", lambda rank: rank >= threshold_rank(threshold))
    return ranked.withColumns(
        {
            "finding_count": F.coalesce(F.array_size(blocking_ranks), F.lit(0)).cast(
                "bigint"
            ),
            "worst_rank": F.array_max("_ranks"),
        }
    ).drop("runs", "_ranks")


def verdict(reports: DataFrame, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Aggregate `reports` into a single-row verdict. Unreadable files count as scanned but never block."""
    totals = count_findings_per_file(reports, threshold).agg(
        F.lit(threshold.upper()).alias("threshold"),
        F.count("*").alias("files_scanned"),
        F.coalesce(F.sum("finding_count"), F.lit(0)).alias("finding_count"),
    )
    return totals.select("*", exit_code())


def get_file_verdicts(
    reports: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one verdict per report, evaluating each independently."""
    file_counts = count_findings_per_file(reports, threshold)
    return file_counts.select(
        "file_path",
        F.col("problem").isNull().alias("readable"),
        "finding_count",
        exit_code(),
    )


def get_build_verdicts(
    files: DataFrame, threshold: str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one verdict per build from the unparsed `files`. A build with no reports passes."""
    is_report = F.col("file_path").endswith(REPORT_SUFFIX)
    reports = parse_reports(
        files.withColumn("content", F.when(is_report, F.col("content")))
    )
    builds = (
        count_findings_per_file(reports, threshold)
        .groupBy("repo", "build_id")
        .agg(
            F.count_if(is_report).alias("files_scanned"),
            F.count_if(is_report & F.col("problem").isNotNull()).alias(
                "unreadable_files"
            ),
            F.sum("finding_count").alias("finding_count"),
            severity_with_rank(F.max("worst_rank")).alias("worst_severity"),
        )
    )
    return builds.select("*", exit_code())


def preview(
    findings: DataFrame,
    limit: int = PREVIEW_FINDINGS,
    max_chars: int = PREVIEW_CHARACTERS,
) -> DataFrame:
    """Return the first `limit` findings, numbered in directory traversal order, with truncated messages."""
    sort_key = F.struct(
        F.split("file_path", "/").alias("segments"), "run_index", "result_index"
    )
    truncated = findings.select(
        sort_key.alias("place"),
        "severity",
        "rule_id",
        "file_path",
        F.substring("message", 1, max_chars).alias("message"),
    )
    top_n = (
        truncated.orderBy("place")
        .limit(limit)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("items"))
    )
    return (
        top_n.select(F.posexplode("items"))
        .select((F.col("pos") + 1).alias("item_no"), "col.*")
        .drop("place")
    )
