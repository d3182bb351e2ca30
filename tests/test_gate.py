"""Tests for the release gate against files on disk. All reports, including malformed ones, are synthetic."""

import json

import pytest

from pitwall.plans.gate import get_gate_notices, run_gate
from tests.comparison import to_multiset, to_tuples
from tests.rows import make_report_json, result, write_files


def test_gate_discovers_all_reports_and_warns_about_unreadable_ones(
    spark, tmp_path, caplog
):
    files = {
        "top.sarif": make_report_json(
            result("low"), result("", level="High"), result("Moderate", level="high")
        ),
        "a/b/c/d/e/pretty.sarif": json.dumps(
            json.loads(make_report_json(result("critical"))), indent=2
        ),
        "_tools/.hidden: 1.sarif": make_report_json(
            result(None, level="error"), result(" HIGH"), {"level": "HIGH"}
        ),
        "folder.sarif/other.SARIF": make_report_json(result("HIGH")),
        "empty.sarif": "",
        "cut.sarif": make_report_json(result("HIGH"))[:-3],
        "latin.sarif": b'{"note": "\xe9"}',
    }
    gate_result = run_gate(spark, write_files(tmp_path, files))
    assert to_tuples(gate_result.verdict) == [("HIGH", 6, 3, 3)]
    assert to_multiset(gate_result.findings) == to_multiset(
        [
            ("top.sarif", 0, 1, "HIGH", "rule", "text"),
            ("a/b/c/d/e/pretty.sarif", 0, 0, "CRITICAL", "rule", "text"),
            ("_tools/.hidden: 1.sarif", 0, 2, "HIGH", "", ""),
        ]
    )
    assert "Skipped 3 unreadable" in caplog.text
    skip_reasons = {
        "empty.sarif": "empty",
        "cut.sarif": "invalid_json",
        "latin.sarif": "invalid_json",
    }
    assert dict(to_tuples(gate_result.skipped)) == skip_reasons


def test_gate_lists_every_invalid_json_report_as_skipped(spark, tmp_path):
    suffixes = [
        '], "x": [1',
        '], "end_of_text": true} junk',
        '], "values": [{}, {}',
        ', {"fence": 0}]}',
        "]}",
    ]
    malformed_reports = [
        make_report_json(result("HIGH")) + suffix for suffix in suffixes
    ]
    malformed_reports += [
        f'{{"score": {number}}}' for number in ("+INF", "NaN", "-Infinity", "01", "'1'")
    ]
    files = {
        f"build {number % 7}/{number}.sarif": text
        for number, text in enumerate(malformed_reports * 5)
    }
    gate_result = run_gate(
        spark, write_files(tmp_path, files | {"fine.sarif": '{"fence": "wooden"}'})
    )
    assert dict(to_tuples(gate_result.skipped)) == dict.fromkeys(files, "invalid_json")
    assert to_tuples(gate_result.verdict) == [("HIGH", 51, 0, 0)]


def test_notices_distinguish_missing_paths_from_empty_folders_and_are_non_blocking(
    spark, tmp_path
):
    files = {
        "blocked/a.sarif": make_report_json(result("medium")),
        "blocked/x/y/z/b.sarif": b"\xff",
        "logs/build.log": "done",
    }
    root = write_files(
        tmp_path, files | {"broken/c.sarif": "[]", "clean/d.sarif": "{}"}
    )
    (tmp_path / "bare").mkdir()
    scan_paths = [
        "blocked",
        "broken",
        "broken",
        "clean",
        "logs",
        "bare",
        "absent",
        "logs/build.log",
    ]
    assert to_multiset(
        get_gate_notices(
            spark.createDataFrame(zip(scan_paths), "path string"), root, "medium"
        )
    ) == to_multiset(
        [
            ("blocked", "unreadable", "blocked/x/y/z/b.sarif", 3),
            ("broken", "unreadable", "broken/c.sarif", 0),
            ("logs/build.log", "unreadable", "logs/build.log", 0),
            ("logs", "no_reports", None, 0),
            ("bare", "no_reports", None, 0),
            ("absent", "not_found", None, 0),
        ]
    )


@pytest.mark.parametrize(
    ("threshold", "verdict"),
    [
        ("medium", ("MEDIUM", 1, 2, 3)),
        ("critical", ("CRITICAL", 1, 0, 0)),
        ("severe", ("SEVERE", 1, 1, 3)),
    ],
)
def test_gate_evaluates_explicit_file_regardless_of_extension(
    spark, tmp_path, threshold, verdict
):
    write_files(
        tmp_path,
        {
            "scan.json": make_report_json(
                result("low"), result("medium"), result("high")
            )
        },
    )
    assert to_tuples(
        run_gate(spark, str(tmp_path / "scan.json"), threshold).verdict
    ) == [verdict]


@pytest.mark.parametrize(
    ("path", "warning"), [("missing", "does not exist"), (".", "holds no reports")]
)
def test_gate_passes_with_warning_when_no_reports_are_found(
    spark, tmp_path, caplog, path, warning
):
    write_files(tmp_path, {"build.log": "done"})
    gate_result = run_gate(spark, f"{tmp_path}/{path}")
    assert (
        to_tuples(gate_result.verdict) == [("HIGH", 0, 0, 0)]
        and to_tuples(gate_result.preview) == []
    )
    assert warning in caplog.text


def test_malformed_entry_does_not_suppress_other_findings(spark, tmp_path):
    malformed_report = {
        "runs": [
            7,
            {
                "results": [
                    "text",
                    {"level": "high", "message": "plain"},
                    result("critical"),
                ]
            },
        ]
    }
    write_files(tmp_path, {"scan.sarif": json.dumps(malformed_report)})
    findings_df = run_gate(spark, str(tmp_path / "scan.sarif")).findings
    assert to_multiset(
        findings_df.select("run_index", "result_index", "severity")
    ) == to_multiset([(1, 1, "HIGH"), (1, 2, "CRITICAL")])


def test_preview_sorts_by_path_components_and_truncates_messages(spark, tmp_path):
    report_json = make_report_json(
        *(result("HIGH", f"R{number}", "🔎" * 300) for number in range(20))
    )
    preview_df = run_gate(
        spark,
        write_files(tmp_path, {"a-b/x.sarif": report_json, "a/x.sarif": report_json}),
    ).preview
    expected_order = [
        (folder, number) for folder in ("a", "a-b") for number in range(20)
    ][:30]
    assert to_tuples(preview_df) == [
        (item_no, "HIGH", f"R{number}", f"{folder}/x.sarif", "🔎" * 200)
        for item_no, (folder, number) in enumerate(expected_order, start=1)
    ]
