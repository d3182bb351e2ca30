"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import is_local_mode, session_settings
from pitwall.sources import storage

_materialize_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)
_scope: ContextVar[tuple[str, ExitStack] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, deleted when the active `scratch_scope` or the process exits."""
    scope = _scope.get()
    return _new_path(
        scope[0] if scope else _get_process_folder(spark, get_shared_folder(spark)),
        purpose,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch files and namespaces on exit. Results must be consumed inside the block."""
    with ExitStack() as stack:
        folder = stack.enter_context(
            temporary_folder(
                spark, _get_process_folder(spark, get_shared_folder(spark)), "scope"
            )
        )
        stack.callback(_scope.reset, _scope.set((folder, stack)))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run `callback` when the active `scratch_scope` exits. This is a no-op outside a scope."""
    if scope := _scope.get():
        scope[1].callback(callback)


def materialize(df: DataFrame, retain: bool = False) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    Storing it as Parquet gives downstream queries column pruning and accurate size estimates.
    With `retain`, the files outlive the enclosing `temporary_stages` block.
    """
    spark = df.sparkSession
    folder = _materialize_folder.get()
    path = (
        _new_path(folder, "stage")
        if folder and not retain
        else new_scratch_path(spark, "stage")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, flag_col: str) -> DataFrame:
    """Materialize `df` partitioned by the boolean column `flag_col`, so that filters on it prune partitions."""
    spark = df.sparkSession
    folder = _materialize_folder.get()
    path = _new_path(folder, "stage") if folder else new_scratch_path(spark, "stage")
    # Concurrent writers, one per value, avoid a sort on the partition column.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        df.write.parquet(path, partitionBy=flag_col)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use instead of `materialize` when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoint"))
    return df.checkpoint()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. Write results to a table or materialize them with `retain`."""
    with temporary_folder(
        spark, _get_process_folder(spark, get_shared_folder(spark)), "stages"
    ) as folder:
        token = _materialize_folder.set(folder)
        try:
            yield
        finally:
            _materialize_folder.reset(token)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, purpose: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a subfolder of `parent` and delete it on exit, unless the block fails and `keep_on_error` is set."""
    folder = _new_path(parent, purpose)
    storage.create_directory(spark, folder)
    keep_folder = keep_on_error
    try:
        yield folder
        keep_folder = False
    finally:
        if not keep_folder:
            filesystem, location = storage.resolve_filesystem(spark, folder)
            filesystem.delete(location, True)


@cache
def _get_process_folder(spark: SparkSession, shared: str) -> str:
    """Return this process's subfolder of `shared`, created on first use and deleted at exit."""
    folder = _new_path(storage.qualify_path(spark, shared), "pitwall")
    storage.create_directory(spark, folder)
    filesystem, location = storage.resolve_filesystem(spark, folder)
    filesystem.deleteOnExit(location)
    return folder


def _new_path(parent: str, purpose: str) -> str:
    return f"{parent}/{purpose}-{uuid4().hex}"
