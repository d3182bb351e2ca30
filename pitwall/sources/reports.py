"""Parse SARIF code-scanner reports into findings, from files or from a table of (file_path, content, ...)."""

import logging
from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.severity import rank_of, extract_severity
from pitwall.functions.values import evaluate_once
from pitwall.scratch import materialize
from pitwall.sources import storage
from pitwall.sources.folder_scan import read_text_files

log = logging.getLogger(__name__)

REPORT_SUFFIX = ".sarif"

# The subset of the SARIF schema to parse; all other fields are ignored.
_RESULT_SCHEMA = "struct<ruleId: string, level: string, message: struct<text: string>, properties: struct<severity: string>>"
_REPORT_SCHEMA = (
    f"struct<runs: array<struct<results: array<{_RESULT_SCHEMA}>>>, fence: bigint>"
)


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse the report at `path` regardless of extension, or all reports under that directory recursively.

    Returns the columns of `parse_reports`. Logs a warning if no reports are found or some are unreadable;
    use `get_skipped_reports` to list the unreadable files.
    """
    reports = materialize(parse_reports(read_text_files(spark, path, REPORT_SUFFIX)))
    report_count, skipped_count = reports.agg(F.count("*"), F.count("problem")).first()
    if skipped_count:
        log.warning("Skipped %d unreadable report(s) in %s", skipped_count, path)
    if not report_count:
        log.warning(
            "%s %s",
            path,
            "holds no reports" if storage.exists(spark, path) else "does not exist",
        )
    return reports


def get_skipped_reports(reports: DataFrame) -> DataFrame:
    """Return (file_path, problem) for each unreadable file in the parsed `reports`."""
    return reports.filter(F.col("problem").isNotNull()).select("file_path", "problem")


def parse_report_files(files: DataFrame) -> DataFrame:
    """Apply `parse_reports` to the files with the report extension, as a directory scan would."""
    return parse_reports(files.filter(F.col("file_path").endswith(REPORT_SUFFIX)))


def parse_reports(files: DataFrame) -> DataFrame:
    """Replace `content` with `runs` and `problem`, keeping one row per file and all other columns.

    `problem` is null if the content is exactly one JSON object, otherwise 'empty', 'not_object' or 'invalid_json'.
    Well-formed reports are parsed once; only malformed ones need further parsing.
    """
    content = F.col("content")
    matches_schema = F.isnotnull("_report")
    problem = (
        F.when(matches_schema, None)
        .when(content.rlike(r"^[ \t\r\n]*+\z"), "empty")
        .when(
            F.isnull(_parse_single_json_value(content, "string", _extract_sentinel)),
            "invalid_json",
        )
        .when(~content.rlike(r"^[ \t\r\n]*+\{"), "not_object")
    )
    runs = F.when(matches_schema, F.col("_report.runs")).when(
        F.isnull("problem"), _parse_runs_leniently(content)
    )
    report = F.get(
        _parse_single_json_value(content, _REPORT_SCHEMA, itemgetter("fence")), 0
    )
    parsed = files.withColumn("_report", evaluate_once(report))
    return (
        parsed.withColumn("problem", problem)
        .withColumn("runs", runs)
        .drop("content", "_report")
    )


def explode_findings(reports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the parsed `reports` into one row per result, keeping the file-level columns.

    With `keep_empty`, a file or run without results is kept as one row with a null result_index.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    file_columns = [name for name in reports.columns if name != "runs"]
    runs = reports.select(*file_columns, explode("runs").alias("run_index", "run"))
    results = runs.select(
        *file_columns,
        "run_index",
        explode("run.results").alias("result_index", "result"),
    )
    findings = results.withColumns(
        {
            "rule_id": F.coalesce("result.ruleId", F.lit("")),
            "message": F.coalesce("result.message.text", F.lit("")),
            "severity": extract_severity(F.col("result")),
        }
    )
    return findings.withColumn("severity_rank", rank_of(F.col("severity"))).drop(
        "result"
    )


def _parse_single_json_value(
    text: Column, data_type: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `text` into a single-element array if it is exactly one JSON value of `data_type`, otherwise null.

    from_json ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    between two sentinels, which must both survive parsing. They contain the text's hash, so the input can't forge one.
    """
    sentinel = F.concat(F.lit('{"fence":'), F.xxhash64(text), F.lit("}"))
    wrapper = F.from_json(
        F.concat(
            F.lit('{"values": ['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"values array<{data_type}>, misfit string",
        {
            "columnNameOfCorruptRecord": "misfit",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def is_valid(parsed: Column) -> Column:
        first, last = (get_sentinel(F.get(parsed["values"], index)) for index in (0, 2))
        sentinels_match = (
            (F.size(parsed["values"]) == 3)
            & (first == last)
            & (last == F.xxhash64(text))
        )
        return F.isnull(parsed["misfit"]) & sentinels_match

    return F.slice(F.get(F.filter(F.array(wrapper), is_valid), 0)["values"], 2, 1)


def _extract_sentinel(value: Column) -> Column:
    return F.get_json_object(value, "$.fence").try_cast("bigint")


def _parse_runs_leniently(content: Column) -> Column:
    """Parse valid JSON that doesn't match the schema level by level, so one bad entry doesn't drop other findings."""

    def parse_array_field(text: Column, field_name: str) -> Column:
        return F.from_json(text, f"{field_name} array<string>")[field_name]

    def parse_run(run: Column) -> Column:
        results = F.transform(
            parse_array_field(run, "results"),
            lambda result: F.from_json(result, _RESULT_SCHEMA),
        )
        return F.struct(results.alias("results"))

    return F.transform(parse_array_field(content, "runs"), parse_run)
