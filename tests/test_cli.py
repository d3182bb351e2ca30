"""CLI tests covering the pipeline from landing files to the gold layer, and its maintenance jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitwall.cli import main
from pitwall.plans.layers import Layers
from tests.comparison import to_multiset
from tests.rows import (
    make_records,
    make_report_json,
    result,
    write_files,
    write_snapshot,
)

pytestmark = pytest.mark.usefixtures("spark")

# The truncated header and the malformed last line are synthetic test data.
DELIVERY_FILES = {
    "circuits.csv": "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n7,monza,M,Monza,Italy,45,9,162,u\n",
    "races/a.csv": "raceId,year\n1,2001,1,7,A,,,\n2,2002,1,7,B,,,\n3,1970,1,7,C,,,\n4,soon,1,7,D,,,\n",
}


def test_pipeline_and_maintenance_commands_end_to_end(spark, layers, tmp_path, capsys):
    def run_cli(command: str, *args: str, exit_code: int = 0) -> str:
        schema_args = (
            f"--{option}={schema}"
            for option, schema in zip(Layers("").schemas, layers.schemas)
        )
        assert main([command, layers.root, *args, *schema_args]) == exit_code
        return "".join(capsys.readouterr())

    def read_gold_counts() -> dict[int, int]:
        return dict(
            layers.gold_table(spark).read().select("race_year", "conteo").collect()
        )

    assert layers.landing_folder in run_cli("prepare")
    assert "ingest_circuits failed" in run_cli("run", exit_code=1)
    write_files(Path(layers.landing_folder), DELIVERY_FILES)
    assert run_cli("check-delivery").count("has 1 rows") == 2
    quarantine_df = layers.table(spark, layers.raw, "csv_quarantine").read()
    assert to_multiset(
        quarantine_df.select("file_path", "line_no", "bad_column")
    ) == to_multiset([("a.csv", 5, "year")])

    run_cli("run", "--run-time=2026-12-31T13:00:00")
    assert read_gold_counts() == {2001: 1, 2002: 1}

    updates = make_records("update_id race_id race_year circuit_id", (1, 2, 2001, 7))
    run_cli("refresh", write_snapshot(tmp_path, {"race_updates": updates}))
    assert read_gold_counts() == {2001: 2}
    assert "has 2 rows" in run_cli("export", str(tmp_path / "export"))

    run_cli(
        "reload-seasons",
        "--landing",
        write_files(tmp_path / "late", {"races.csv": "header\n5,2005,1,7\n"}),
    )
    run_cli("compact")
    run_cli("backfill", "2005", "2005")
    assert read_gold_counts() == {2001: 2, 2005: 1}

    run_cli("transform", "--cutoff-year=1960")
    run_cli("load")
    assert read_gold_counts() == {1970: 1, 2001: 2, 2005: 1}

    run_cli("roll-back")
    assert "`by_season` has 3 rows" in run_cli("load", "--gold-name=by_season")
    assert read_gold_counts() == {2001: 2, 2005: 1} and run_cli("unused-folders") == ""
    assert "circuits.alt: int, 1 value(s)" in run_cli("discover")


def test_gate_exit_code_reflects_severity_threshold(tmp_path, capsys):
    path = (
        write_files(
            tmp_path,
            {"scan.sarif": make_report_json(result("high", "R1", "unchecked input"))},
        )
        + "/scan.sarif"
    )
    assert main(["gate", path]) == 3
    assert "[HIGH] R1 in scan.sarif: unchecked input" in capsys.readouterr().out
    assert main(["gate", path, "critical"]) == 0


def test_gate_logs_every_skipped_report(tmp_path, capsys):
    assert (
        main(["gate", write_files(tmp_path, {f"{i}.sarif": "" for i in range(50)})])
        == 0
    )
    assert capsys.readouterr().err.count(".sarif (empty)") == 50


def test_queries_are_listed_and_run_by_name(sample_dir, tmp_path, capsys):
    main(["queries"])
    assert "races_per_circuit" in capsys.readouterr().out
    main(
        ["query", "races_per_circuit", sample_dir, "--output", str(tmp_path / "result")]
    )
    assert pq.read_table(tmp_path / "result").column_names == [
        "country",
        "circuit_ref",
        "num_races_1978",
    ]
