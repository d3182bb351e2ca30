"""Release gate queries over code scanner reports, and summaries for tuning the gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.batches import split_into_batches
from pitwall.plans import finding_reports, gate, issues
from pitwall.queries.sql_parts import REPORTS_AND_FINDINGS
from pitwall.queries.workspace import (
    create_scratch_layers,
    unpack_reports,
    load_scanner_files,
)
from pitwall.sources.reports import parse_report_files, parse_reports


def findings_over_threshold(
    spark: SparkSession, data_dir: str, threshold: str = "HIGH"
) -> DataFrame:
    """Recursively scan the report directory and return every finding that blocks a release."""
    return gate.run_gate(spark, unpack_reports(spark, data_dir), threshold).findings


BLOCKING_FINDINGS_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT file_path, run_index, result_index, severity, rule_id, message FROM findings WHERE severity_rank >= 2"""


def findings_gate(
    spark: SparkSession, data_dir: str, threshold: str = "HIGH"
) -> DataFrame:
    """Recursively scan the report directory and return the gate verdict with file and finding counts."""
    return gate.run_gate(spark, unpack_reports(spark, data_dir), threshold).verdict


GATE_VERDICT_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT 'HIGH' AS threshold, (SELECT count(*) FROM files WHERE is_report) AS files_scanned,
       count(*) AS finding_count, if(count(*) > 0, 3, 0) AS exit_code
FROM findings WHERE severity_rank >= 2"""


def findings_gate_notices(
    spark: SparkSession,
    data_dir: str,
    more_paths: Sequence[str] = ("no-such-repo/no-such-build",),
) -> DataFrame:
    """Run the gate on each build directory and `more_paths`, and list the paths and reports it could not check."""
    build_files = load_scanner_files(spark, data_dir).filter(
        F.col("file_path").like("%/%/%")
    )
    build_paths = build_files.select(
        F.substring_index("file_path", "/", 2).alias("path")
    )
    extra_paths = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(more_paths)).cast("array<string>"))
    )
    return gate.get_gate_notices(
        build_paths.union(extra_paths), unpack_reports(spark, data_dir)
    )


GATE_NOTICES_SQL = f"""{REPORTS_AND_FINDINGS},
placed AS (
    SELECT *, array_to_string(string_split(file_path, '/')[:2], '/') AS path,
           file_path IN (SELECT file_path FROM findings WHERE severity_rank >= 2) AS blocks
    FROM files WHERE file_path LIKE '%/%/%'
)
SELECT path, 'unreadable' AS notice, file_path, if(bool_or(blocks) OVER (PARTITION BY path), 3, 0) AS exit_code
FROM placed QUALIFY is_report AND NOT readable
UNION ALL SELECT path, 'no_reports', NULL, 0 FROM placed GROUP BY path HAVING NOT bool_or(is_report)
UNION ALL SELECT 'no-such-repo/no-such-build', 'not_found', NULL, 0"""


def findings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first blocking findings in file order, with messages truncated for a build log."""
    return gate.preview(
        gate.get_blocking_findings(
            parse_report_files(load_scanner_files(spark, data_dir))
        )
    )


FIRST_BLOCKING_FINDINGS_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT row_number() OVER (ORDER BY string_split(file_path, '/'), run_index, result_index)::INT AS item_no,
       severity, rule_id, file_path, substring(message, 1, 200) AS message
FROM findings WHERE severity_rank >= 2 QUALIFY item_no <= 30"""


def findings_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that the gate skips because they are empty, malformed or not a JSON object."""
    return finding_reports.find_unreadable_files(load_scanner_files(spark, data_dir))


UNREADABLE_FILES_SQL = rf"""{REPORTS_AND_FINDINGS}
SELECT file_path, repo, build_id,
       CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty' WHEN json_valid(content) THEN 'not_object'
            ELSE 'invalid_json' END AS reason,
       strlen(content) AS byte_count
FROM files WHERE is_report AND NOT readable"""


def findings_gate_named_files(
    spark: SparkSession, data_dir: str, threshold: str = "medium"
) -> DataFrame:
    """Return a gate verdict for each file regardless of extension, as if its path were passed explicitly."""
    return gate.get_file_verdicts(
        parse_reports(load_scanner_files(spark, data_dir)), threshold
    )


VERDICT_PER_FILE_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT file_path, readable, count(*) FILTER (severity_rank >= 1) AS finding_count,
       if(finding_count > 0, 3, 0) AS exit_code
FROM files LEFT JOIN results USING (file_path) GROUP BY file_path, readable"""


def findings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all nested results, blocking or not, into one table."""
    layers = create_scratch_layers(spark)
    return finding_reports.flatten_findings(
        load_scanner_files(spark, data_dir), layers.catalog, layers.silver
    ).read()


FLAT_FINDINGS_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT file_path, run_index, result_index, repo, build_id, rule_id, severity, severity_rank, message FROM findings"""


def findings_gate_per_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate verdict for each repository and build."""
    return gate.get_build_verdicts(load_scanner_files(spark, data_dir))


VERDICT_PER_BUILD_SQL = f"""{REPORTS_AND_FINDINGS},
builds AS (
    SELECT repo, build_id, count(*) FILTER (is_report) AS files_scanned,
           count(*) FILTER (is_report AND NOT readable) AS unreadable_files
    FROM files GROUP BY ALL
)
SELECT repo, build_id, files_scanned, unreadable_files, count(*) FILTER (severity_rank >= 2) AS finding_count,
       arg_max(severity, severity_rank) AS worst_severity, if(finding_count > 0, 3, 0) AS exit_code
FROM builds LEFT JOIN findings USING (repo, build_id) GROUP BY repo, build_id, files_scanned, unreadable_files"""


def findings_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each candidate threshold would block. 'severe' shows that unknown thresholds fall back to HIGH."""
    thresholds = ("low", "Medium", "HIGH", "critical", "severe")
    return finding_reports.sweep_thresholds(
        load_scanner_files(spark, data_dir), thresholds
    )


THRESHOLD_SWEEP_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT threshold, threshold_rank, count(repo) AS finding_count,
       count(DISTINCT (repo, build_id)) FILTER (repo IS NOT NULL) AS failing_builds,
       count(DISTINCT repo) AS failing_repos
FROM (VALUES ('LOW', 0), ('MEDIUM', 1), ('HIGH', 2), ('CRITICAL', 3), ('SEVERE', 2)) t(threshold, threshold_rank)
LEFT JOIN findings ON severity_rank >= threshold_rank GROUP BY ALL"""


def findings_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by rule and severity, along with each rule's affected repositories and blocked builds."""
    return finding_reports.summarize_findings_by_rule(
        load_scanner_files(spark, data_dir)
    )


FINDINGS_BY_RULE_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT rule_id, count(*) FILTER (severity = 'LOW') AS low_count, count(*) FILTER (severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (severity = 'HIGH') AS high_count, count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(*) FILTER (severity_rank IS NULL) AS unranked_count, count(DISTINCT repo) AS repo_count,
       count(DISTINCT (repo, build_id)) FILTER (severity_rank >= 2) AS blocked_builds
FROM findings GROUP BY rule_id"""


def findings_ignored_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unknown severities that the gate ignores, and count the builds that pass despite them."""
    return finding_reports.summarize_unknown_severities(
        load_scanner_files(spark, data_dir)
    )


IGNORED_SEVERITIES_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT severity, count(*) AS finding_count, count(DISTINCT (repo, build_id)) AS build_count,
       count(DISTINCT (repo, build_id)) FILTER (coalesce(worst, 0) < 2) AS passing_builds
FROM (SELECT *, max(severity_rank) OVER (PARTITION BY repo, build_id) AS worst FROM findings)
WHERE severity_rank IS NULL GROUP BY severity"""


def findings_new_and_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking issues introduced or fixed in each build."""
    return issues.find_new_and_fixed_issues(load_scanner_files(spark, data_dir))


NEW_AND_FIXED_ISSUES_SQL = f"""{REPORTS_AND_FINDINGS},
builds AS (
    SELECT repo, build_id, lag(build_id) OVER (PARTITION BY repo ORDER BY build_id) AS previous_build_id
    FROM (SELECT DISTINCT repo, build_id FROM files WHERE is_report AND readable)
),
issues AS (SELECT repo, build_id AS seen_in, rule_id, message FROM findings WHERE severity_rank >= 2),
present AS (SELECT b.*, rule_id, message FROM builds b JOIN issues USING (repo) WHERE seen_in = build_id),
earlier AS (SELECT b.*, rule_id, message FROM builds b JOIN issues USING (repo) WHERE seen_in = previous_build_id)
SELECT *, 'new' AS change_kind FROM (FROM present EXCEPT FROM earlier)
UNION ALL SELECT *, 'fixed' FROM (FROM earlier EXCEPT FROM present)"""


def findings_time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to fix blocking issues for each rule."""
    return issues.compute_time_to_fix(load_scanner_files(spark, data_dir))


DAYS_TO_FIX_SQL = f"""{REPORTS_AND_FINDINGS},
uploads AS (SELECT repo, build_id, epoch_us(min(modified_at)) AS micros FROM files WHERE is_report AND readable
            GROUP BY ALL),
changes AS (FROM ({NEW_AND_FIXED_ISSUES_SQL}) JOIN uploads USING (repo, build_id)),
waits AS (
    SELECT opened.rule_id,
           if(fix.micros IS NULL, NULL, greatest(fix.micros - opened.micros, 0) // 1000000 / 86400) AS days
    FROM (FROM changes WHERE change_kind = 'new') opened
    ASOF LEFT JOIN (FROM changes WHERE change_kind = 'fixed') fix
    ON opened.repo = fix.repo AND opened.rule_id = fix.rule_id AND opened.message = fix.message
       AND opened.build_id < fix.build_id
)
SELECT rule_id, count(*) AS opened_count, count(days) AS fixed_count, avg(days) AS mean_days, max(days) AS max_days
FROM waits GROUP BY rule_id"""


def findings_register(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge reports into the blocking issue register in upload order, and return the register."""
    layers = create_scratch_layers(spark)
    register = issues.IssueRegister.at(spark, layers.catalog, layers.golden)
    for batch in split_into_batches(
        load_scanner_files(spark, data_dir), F.col("modified_at"), batches
    ):
        register.merge(batch)
    return register.read()


ISSUE_REGISTER_SQL = f"""{REPORTS_AND_FINDINGS}
SELECT repo, rule_id, message, arg_max(severity, severity_rank) AS severity, min(build_id) AS first_build_id,
       max(build_id) AS last_build_id, count(DISTINCT build_id) AS build_count, min(modified_at) AS first_seen,
       max(build_id) = max(newest) AS is_open
FROM findings
JOIN (SELECT repo, max(build_id) AS newest FROM files WHERE is_report AND readable GROUP BY repo) USING (repo)
WHERE severity_rank >= 2 GROUP BY repo, rule_id, message"""
