"""Directory and small-file utilities for any Hadoop file system configured in the session. Driver-side only."""

import re
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, fully qualified URI, so it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.isDirectory(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = resolve_filesystem(spark, directory)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the files under `directory` that Spark's readers skip because a path component starts with "_" or "."."""
    filesystem, _ = resolve_filesystem(spark, directory)

    def glob_status(pattern: str) -> JavaObject | list:
        return filesystem.globStatus(resolve_filesystem(spark, pattern)[1]) or []

    glob_prefix = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    while glob_status(f"{glob_prefix}/*"):
        for entry in glob_status(f"{glob_prefix}/[_.]*"):
            files = filesystem.listFiles(entry.getPath(), True)
            while files.hasNext():
                yield files.next().getPath().toString()
        glob_prefix += "/[^_.]*"


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a fully written directory to `target_path`, which must not already exist."""
    filesystem, target = resolve_filesystem(spark, target_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(
        resolve_filesystem(spark, source_path)[1], target
    ):
        raise OSError(f"Cannot move {source_path} to {target_path}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    _, temp_path = resolve_filesystem(
        spark, f"{hadoop_path.getParent()}/.{uuid4().hex}.draft"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot create the file {path}")
