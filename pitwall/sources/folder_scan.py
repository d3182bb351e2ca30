"""Read whole files from a directory tree using distributed file listing.

Spark's file sources skip empty files and names that start with a dot or an underscore, and they hold
the full listing on the driver. A release gate must see every report, and there may be billions.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import get_parallelism
from pitwall.sources import storage, task_files

_ENTRY_DDL = "path string, file_path string, is_folder boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "file_path": pa.string(), "is_folder": pa.bool_()}
)
_TEXT_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "file_path": pa.string(), "content": pa.string()}
)
_IS_FOLDER = {FileType.File: False, FileType.Directory: True}
_BATCH_CHARACTERS = 8 * 2**20

# Number of directory levels redistributed across tasks. Each task then lists any deeper levels recursively.
_PARALLEL_LISTING_DEPTH = 2


def read_text_files(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Return (file_path, content) for every file under `path` whose name ends in `suffix`.

    file_path is relative to `path`. If `path` is a file, it is read regardless of its suffix; if it does not exist,
    the result is empty. content is null for a file that cannot be opened or is not valid UTF-8.
    """
    is_folder = (
        storage.is_directory(spark, path) if storage.exists(spark, path) else None
    )
    root, relative_path = (
        (path, "") if is_folder else storage.qualify_path(spark, path).rsplit("/", 1)
    )
    entry_df = spark.range(1, numPartitions=1).select(
        F.lit(relative_path), F.lit(relative_path), F.lit(is_folder).cast("boolean")
    )
    return read_entries_recursively(
        entry_df.toDF(*_ENTRY_ARROW_SCHEMA.names), f"{root}/", suffix
    ).drop("path")


def stat_paths(paths_df: DataFrame, root: str) -> DataFrame:
    """Return (path, file_path, is_folder) for each `path` under `root`. is_folder is null for missing paths."""
    spark = paths_df.sparkSession
    repartitioned_df = paths_df.repartition(get_parallelism(spark), "path")
    return repartitioned_df.mapInArrow(
        partial(_stat_path_batches, storage.qualify_path(spark, root)), _ENTRY_DDL
    )


def read_entries_recursively(
    entries_df: DataFrame, root: str, suffix: str = ""
) -> DataFrame:
    """Read each entry like `read_text_files`, returning (path, file_path, content). file_path is relative to `root`.

    Files are repartitioned after listing, so even a single large folder is read in parallel across the cluster.
    """
    spark = entries_df.sparkSession
    root = storage.qualify_path(spark, root)
    entries_df = entries_df.filter(F.col("is_folder").isNotNull())
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_folders, root, suffix, depth == _PARALLEL_LISTING_DEPTH),
            _ENTRY_DDL,
        )
        entries_df = expanded_df.repartition(get_parallelism(spark), "file_path")
    return entries_df.mapInArrow(
        partial(_read_files, root), "path string, file_path string, content string"
    )


def _stat_path_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_files.resolve_filesystem(folder)
    for batch in batches:
        paths = batch["path"].to_pylist()
        file_infos = filesystem.get_file_info(
            [task_files.safe_join_path(root, path) for path in paths]
        )
        yield pa.record_batch(
            [paths, paths, [_IS_FOLDER.get(info.type) for info in file_infos]],
            schema=_ENTRY_ARROW_SCHEMA,
        )


def _expand_folders(
    folder: str, suffix: str, to_the_bottom: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace folders with their contents, holding one folder's listing in memory at a time."""
    filesystem, root = task_files.resolve_filesystem(folder)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_ARROW_SCHEMA)
        pending_folders = batch.filter(is_folder).to_pylist()
        while pending_folders:
            parent, children = pending_folders.pop(), []
            for info in filesystem.get_file_info(
                FileSelector(f"{root}/{parent['file_path']}")
            ):
                child = parent | {
                    "file_path": info.path[len(root) :].lstrip("/"),
                    "is_folder": not info.is_file,
                }
                if info.type == FileType.Directory:
                    (pending_folders if to_the_bottom else children).append(child)
                elif info.is_file and info.path.endswith(suffix):
                    children.append(child)
            yield pa.RecordBatch.from_pylist(children, _ENTRY_ARROW_SCHEMA)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_files.resolve_filesystem(folder)
    for batch in batches:
        records, char_count = [], 0
        for entry in batch.to_pylist():
            content = _read_content(filesystem, f"{root}/{entry['file_path']}")
            records.append(entry | {"content": content})
            char_count += len(content or "")
            if char_count >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(records, _TEXT_ARROW_SCHEMA)
                records, char_count = [], 0
        yield pa.RecordBatch.from_pylist(records, _TEXT_ARROW_SCHEMA)


def _read_content(filesystem: FileSystem, path: str) -> str | None:
    """Return a file's text, or None if it is missing, access is denied or it is not valid UTF-8.

    Other errors, such as a storage outage, fail the task so that Spark retries it.
    """
    try:
        with filesystem.open_input_file(path) as stream:
            return stream.read().decode()
    except (UnicodeDecodeError, PermissionError, FileNotFoundError):
        return None
