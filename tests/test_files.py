"""Tests for landing, reading and scratch files. The malformed CSV lines are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from pitwall import scratch
from pitwall.queries.layers import ingest_circuits
from pitwall.session import session_settings
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV, read_csv
from pitwall.sources.file_writers import write_chunks, write_whole_files
from pitwall.sources.landing import (
    original_file_path,
    resolve_dataset_path,
    land_files,
    land_in_parts,
    read_lines,
)
from pitwall.sources.task_files import strip_scheme_and_authority
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.rows import make_df, make_line_records, write_files

HEADER = ",".join(RACES_CSV.headers)


def read_files_recursively(folder: Path) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_read_csv_maps_columns_by_position_and_tolerates_malformed_lines(
    spark, tmp_path
):
    lines = [
        "year,raceId,other",
        '1,2009,1,7,"São Paulo, GP",2009-03-29,06:00:00,u,extra',
        "",
        "  ",
    ]
    lines += [r"x,\N,2.0,8,\N,2009/03/29", ",,,", "3"]
    folder = write_files(tmp_path, {"deep/er/races.csv": "\r\n".join(lines)})
    assert to_tuples(read_csv(spark, folder, RACES_CSV)) == [
        (1, 2009, 1, 7, "São Paulo, GP", date(2009, 3, 29), "06:00:00", "u"),
        (None, None, None, 8, r"\N", None, None, None),
        (None,) * 8,
        (3, *[None] * 7),
    ]


def test_read_csv_skips_only_first_line_of_each_file_regardless_of_partitioning(
    spark, tmp_path
):
    files = {
        "long.csv": "\n".join(map(str, range(3000))),
        "blank.csv": "\n3000\n\t\n",
        "empty.csv": "",
    }
    files |= {
        f"short {number}.csv": f"{number}\n{number}" for number in range(3001, 3020)
    }
    settings = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        ids_df = read_csv(spark, write_files(tmp_path, files), RACES_CSV).select(
            "raceId"
        )
        assert to_multiset(ids_df) == to_multiset(
            [(None,), *((number,) for number in range(1, 3020))]
        )
        assert (
            "Exchange" not in get_physical_plan(ids_df)
            and get_physical_plan(ids_df).count("from_csv(") == 1
        )


@pytest.mark.parametrize("name", ["_b.csv", "day [1]/.b.CSV", "x/y/_late/z/b.csv.gz"])
def test_read_csv_rejects_data_files_hidden_from_spark(spark, tmp_path, name):
    folder = write_files(
        tmp_path,
        {"a.csv": "header\n1", "_SUCCESS": "", ".a.csv.uploading": "header\n2"},
    )
    assert read_csv(spark, folder, RACES_CSV).count() == 1
    write_files(tmp_path, {name: "header\n3"})
    with pytest.raises(ValueError, match="Rename it"):
        read_csv(spark, folder, RACES_CSV)


def test_dataset_path_resolves_to_subfolder_or_single_file(spark, tmp_path):
    folder = write_files(tmp_path, {"races/a.csv": HEADER, "circuits.csv": "circuitId"})
    assert resolve_dataset_path(spark, folder, RACES_CSV) == f"file:{folder}/races"
    assert (
        resolve_dataset_path(spark, folder, CIRCUITS_CSV)
        == f"file:{folder}/circuits.csv"
    )


def test_landing_is_lossless_and_idempotent(spark, tmp_path):
    lines = [
        *make_line_records("day 1/a.csv", HEADER, "", "é🏁", "é🏁", "  "),
        *make_line_records("b.csv", "late", first_line_no=9),
    ]
    for _ in range(2):
        manifest_df = land_files(
            {RACES_CSV: make_df(spark, "race_csv_lines", lines[::-1])}, str(tmp_path)
        )
        assert to_multiset(manifest_df) == to_multiset(
            [("races", "day 1/a.csv", 5, len(HEADER) + 19), ("races", "b.csv", 1, 5)]
        )
        assert read_files_recursively(tmp_path) == {
            "races/day 1/a.csv": f"{HEADER}\n\né🏁\né🏁\n  \n",
            "races/b.csv": "late\n",
        }


@pytest.mark.usefixtures("as_if_large")
def test_large_file_round_trips_through_chunked_write_and_split_read(spark, tmp_path):
    texts = [f"line {number}" if number % 10 else "" for number in range(25_000)]
    lines_df = make_df(
        spark,
        "race_csv_lines",
        [
            *make_line_records("long.csv", *texts),
            *make_line_records("a b/short.csv", "only"),
        ],
    )
    write_whole_files(lines_df.repartition(5), str(tmp_path), lines_per_piece=11_000)
    assert read_files_recursively(tmp_path) == {
        "long.csv": "\n".join(texts) + "\n",
        "a b/short.csv": "only\n",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(lines_df)


def test_part_files_read_back_with_original_rows_and_paths(spark, tmp_path):
    ids = [str(number) for number in range(10)]
    lines = [
        *make_line_records("_day:1/.long%part1.csv", "any,header", *ids),
        *make_line_records("blank first.csv", " ", "10"),
        *make_line_records("no+first.csv", "11", first_line_no=2),
    ]
    land_in_parts(
        {RACES_CSV: make_df(spark, "race_csv_lines", lines)},
        str(tmp_path),
        lines_per_part=4,
    )
    assert len(read_files_recursively(tmp_path)) == 5
    folder = resolve_dataset_path(spark, str(tmp_path), RACES_CSV)
    actual_df = read_csv(spark, folder, RACES_CSV).select(
        "raceId", original_file_path(spark, folder)
    )
    expected_paths = [
        *["_day:1/.long%part1.csv"] * 10,
        "blank first.csv",
        "no+first.csv",
    ]
    assert to_multiset(actual_df) == to_multiset(list(enumerate(expected_paths)))


def test_part_files_preserve_every_source_line(spark, tmp_path):
    lines_df = make_df(
        spark, "race_csv_lines", make_line_records("a.csv", " ", "1", "", "\t", "  ")
    )
    land_in_parts({RACES_CSV: lines_df}, str(tmp_path), lines_per_part=3)
    assert read_files_recursively(tmp_path) == {
        "races/a.csv": " \n1\n\n",
        "races/a.csv%part1": "\n\t\n  \n",
    }


def test_task_retries_leave_no_partial_or_duplicate_chunks(spark, tmp_path):
    def get_chunk_name_or_fail(file_path: str, chunk_no: int) -> str:
        if chunk_no > 10 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return f"{file_path}-{chunk_no}"

    lines_df = make_df(
        spark,
        "race_csv_lines",
        make_line_records("a", "own header", *map(str, range(1, 40))),
    )
    write_chunks(lines_df, str(tmp_path), get_chunk_name_or_fail, lines_per_piece=2)
    remaining_chunks = {
        f"a-{number}": f"\n{2 * number}\n{2 * number + 1}\n" for number in range(1, 20)
    }
    assert (
        read_files_recursively(tmp_path)
        == {"a-0": "own header\n1\n"} | remaining_chunks
    )


def test_write_whole_files_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, "race_csv_lines", make_line_records("../escaped.csv", "line")
    )
    with pytest.raises(PythonException, match="Not a plain relative path"):
        write_whole_files(lines_df, str(tmp_path / "landing"))
    assert read_files_recursively(tmp_path) == {}


def test_staged_data_uses_checkpoint_dir_and_temporary_stages_are_deleted(spark):
    def get_first_input_file(staged_df) -> Path:
        return Path(strip_scheme_and_authority(staged_df.inputFiles()[0]))

    retained_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.temporary_stages(spark):
        temporary_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert temporary_file.exists()
    assert retained_file.exists() and not temporary_file.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (retained_file, temporary_file)
    )


def test_scratch_scope_cleans_up_query_files_and_namespaces(spark, awkward_dir):
    with scratch.scratch_scope(spark):
        file = Path(
            strip_scheme_and_authority(
                ingest_circuits(spark, awkward_dir).inputFiles()[0]
            )
        )
        namespace = file.parents[2].name
        assert file.exists() and spark.catalog.databaseExists(namespace)
    assert not file.parents[4].exists() and not spark.catalog.databaseExists(namespace)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with pytest.raises(OSError), session_settings(spark, overrides):
        raise OSError
    assert spark.conf.getAll == original_conf
