"""Write rows to UTF-8 files with explicit file names, which Spark's built-in writers do not support.

`lines_df` always has the columns (file_path, line_no, line). Every line is terminated with a line feed.
"""

import shutil
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.scratch import materialize, temporary_folder
from pitwall.sources import storage, task_files

LINES_PER_CHUNK = 100_000
_COPY_BUFFER_BYTES = 8 * 2**20


class _LineBlock(NamedTuple):
    """Consecutive lines of one chunk, joined into a single buffer."""

    file_path: str
    piece_no: int
    first_line_no: int
    line_count: int
    text: pa.Buffer


def write_text_files(files_df: DataFrame, folder: str) -> None:
    """Write each (file_path, content) row as one file under `folder`."""
    write_batches = partial(
        _write_text_batches, storage.qualify_path(files_df.sparkSession, folder)
    )
    _execute_write(
        files_df.select("file_path", "content").mapInArrow(
            write_batches, "file_path string"
        )
    )


def write_chunks(
    lines_df: DataFrame,
    folder: str,
    name_of: Callable[[str, int], str],
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write each file as chunks named `name_of(file_path, piece_no)`, so that large files are split across tasks.

    A chunk that does not start at its file's line 1 is prefixed with an empty line.
    """
    _execute_write(
        _plan_chunk_writes(
            lines_df,
            storage.qualify_path(lines_df.sparkSession, folder),
            name_of,
            True,
            lines_per_piece,
        )
    )


def write_whole_files(
    lines_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Write one file per `file_path` and return (file_path, line_count, byte_count) for each.

    Large files are sorted and written as chunks in parallel. Only the final concatenation, a streaming
    byte copy, runs in a single task.
    """
    spark = lines_df.sparkSession
    folder = storage.qualify_path(spark, folder)
    with temporary_folder(spark, folder, ".pieces") as staging_folder:
        manifest_df = (
            _plan_chunk_writes(
                lines_df, staging_folder, _temp_chunk_name, False, lines_per_piece
            )
            .groupBy("file_path")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sort_array(F.collect_list("piece_no")).alias("piece_nos"),
            )
        )
        # Each small row represents a whole file to copy, so repartition explicitly to prevent AQE coalescing.
        repartitioned_df = manifest_df.repartition(
            spark.sparkContext.defaultParallelism, F.xxhash64("file_path")
        )
        output_schema = "file_path string, line_count bigint, byte_count bigint"
        return materialize(
            repartitioned_df.mapInArrow(
                partial(_concatenate_chunks, staging_folder, folder), output_schema
            )
        )


def _execute_write(df: DataFrame) -> None:
    df.write.save(format="noop", mode="append")


def _plan_chunk_writes(
    lines_df: DataFrame,
    folder: str,
    name_of: Callable,
    stand_alone: bool,
    lines_per_piece: int,
) -> DataFrame:
    """Return a lazy DataFrame of (file_path, piece_no, line_count) that writes the chunks when evaluated."""
    piece_no = F.floor((F.col("line_no") - 1) / lines_per_piece).alias("piece_no")
    write_batches = partial(_write_chunk_batches, folder, name_of, stand_alone)
    return (
        lines_df.select("file_path", piece_no, "line_no", "line")
        .repartition("file_path", "piece_no")
        .sortWithinPartitions("file_path", "line_no")
        .mapInArrow(
            write_batches, "file_path string, piece_no bigint, line_count bigint"
        )
    )


def _write_text_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_files.resolve_filesystem(folder)
    for batch in batches:
        for file_path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            with task_files.whole_file(
                filesystem, task_files.safe_join_path(root, file_path)
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_path"])


def _write_chunk_batches(
    folder: str, name_of: Callable, stand_alone: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_files.resolve_filesystem(folder)
    blocks = chain.from_iterable(map(_split_into_blocks, batches))
    for (file_path, piece_no), chunk_blocks in groupby(
        blocks, attrgetter("file_path", "piece_no")
    ):
        line_count = 0
        with task_files.whole_file(
            filesystem, task_files.safe_join_path(root, name_of(file_path, piece_no))
        ) as stream:
            for block in chunk_blocks:
                if stand_alone and line_count == 0 and block.first_line_no != 1:
                    stream.write(b"\n")
                stream.write(block.text)
                stream.write(b"\n")
                line_count += block.line_count
        yield pa.RecordBatch.from_pylist(
            [{"file_path": file_path, "piece_no": piece_no, "line_count": line_count}]
        )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[_LineBlock]:
    """Split a sorted batch into blocks at chunk boundaries."""
    run_ends = {
        end
        for key in ("file_path", "piece_no")
        for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
    }
    offsets = sorted({0} | run_ends)
    runs = pa.ListArray.from_arrays(offsets, batch["line"])
    texts = pc.binary_join(runs, pa.scalar("\n", batch["line"].type))
    for start, run, text in zip(offsets, runs, texts):
        block_position = (
            batch[name][start].as_py() for name in ("file_path", "piece_no", "line_no")
        )
        yield _LineBlock(*block_position, len(run), text.as_buffer())


def _temp_chunk_name(file_path: str, piece_no: int) -> str:
    return f"{sha256(file_path.encode()).hexdigest()}-{piece_no}"


def _concatenate_chunks(
    workshop: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_files.resolve_filesystem(folder)
    _, staging_root = task_files.resolve_filesystem(workshop)
    for batch in batches:
        byte_counts = []
        for file_path, piece_nos in zip(
            batch["file_path"].to_pylist(), batch["piece_nos"].to_pylist()
        ):
            with task_files.whole_file(
                filesystem, task_files.safe_join_path(root, file_path)
            ) as stream:
                for piece_no in piece_nos:
                    with filesystem.open_input_file(
                        f"{staging_root}/{_temp_chunk_name(file_path, piece_no)}"
                    ) as chunk:
                        shutil.copyfileobj(chunk, stream, _COPY_BUFFER_BYTES)
                byte_counts.append(stream.tell())
        yield batch.drop_columns(["piece_nos"]).append_column(
            "byte_count", pa.array(byte_counts, pa.int64())
        )
