"""Read, write and manage Parquet tables in a Spark catalog."""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.values import null_safe_isin
from pitwall.operators.joins import join_skewed
from pitwall.operators.sizing import collect_bounded
from pitwall.scratch import temporary_folder
from pitwall.session import listing_settings, session_settings
from pitwall.sources import storage
from pitwall.sources.catalog import (
    describe_table,
    quote_identifier,
    register_release,
    get_registered_release,
    table_settings,
    quote_string_literal,
)
from pitwall.sources.releases import Release, ReleaseLog

_RELEASES_DIR = ".releases"
_TABLE_NAME_PATTERN = re.compile(r"\w+", re.ASCII)


def create_namespace(
    spark: SparkSession, catalog: str, schema: str, location: str
) -> None:
    """Create a namespace that stores its tables under `location`, if it doesn't already exist.

    Tables written there by earlier runs are re-registered, so a new process can resume from the previous one
    even with Spark's default in-memory catalog, which is lost on exit.
    """
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(catalog, schema)} LOCATION {quote_string_literal(location)}"
    )
    existing_names = {
        name.removesuffix(_RELEASES_DIR) for name in storage.list_names(spark, location)
    }
    for name in filter(_TABLE_NAME_PATTERN.fullmatch, existing_names):
        if not (table := Table(spark, catalog, schema, name)).exists():
            _register_existing_table(table)


def _register_existing_table(table: "Table") -> None:
    if current := table.releases.read()[0]:
        register_release(table.spark, table.catalog, table.schema, table.name, current)
        return
    try:
        table.attach(table.folder)
    except AnalysisException as error:
        # An uncommitted write leaves no data files, so there is no table to register.
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise


@dataclass(frozen=True)
class Table:
    """A single-writer table identified by `catalog.schema.name` and partitioned by at most one column.

    An overwrite writes a new release to its own directory, then repoints the catalog entry. Readers see the old data
    until that switch, even if the write fails. The previous release is retained for `roll_back`.
    """

    spark: SparkSession
    catalog: str
    schema: str
    name: str

    @property
    def identifier(self) -> str:
        return quote_identifier(self.catalog, self.schema, self.name)

    @property
    def folder(self) -> str:
        """The directory for in-place writes: the current location if the table owns it, else its namespace default."""
        location = describe_table(self.spark, self.identifier).get("location", "")
        return (
            location if location.startswith(f"{self.releases.folder}/") else self._home
        )

    @property
    def releases(self) -> ReleaseLog:
        return ReleaseLog(self.spark, self._home + _RELEASES_DIR)

    @cached_property
    def _home(self) -> str:
        namespace = self.spark.catalog.getDatabase(
            quote_identifier(self.catalog, self.schema)
        )
        return storage.qualify_path(
            self.spark, f"{unquote(namespace.locationUri)}/{self.name}"
        )

    def sibling(self, suffix: str) -> "Table":
        """Return the table `<name>_<suffix>` in the same namespace, for a job's auxiliary data."""
        return replace(self, name=f"{self.name}_{suffix}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        with session_settings(self.spark, listing_settings(self.spark)):
            return self.spark.table(self.identifier)

    def refresh(self) -> "Table":
        """Invalidate the cached file listing to pick up writes from other sessions or streams."""
        with session_settings(self.spark, listing_settings(self.spark)):
            self.spark.catalog.refreshTable(self.identifier)
        return self

    def release(self) -> Release | None:
        """Return the release that the catalog entry currently points to."""
        metadata = describe_table(self.spark, self.identifier)
        if metadata.get("type") != "VIEW":
            return get_registered_release(self.spark, self.identifier, metadata)
        current, _ = self.releases.read()
        if current is None:
            raise ValueError(
                f"{self.identifier} is a view that was made by other means"
            )
        return current

    def partition_column(self) -> str | None:
        metadata = describe_table(self.spark, self.identifier)
        is_view = metadata.get("type") == "VIEW"
        return (
            self.release().partition_by
            if is_view
            else metadata.get("partition_columns", [None])[0]
        )

    def attach(self, path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet files as this table. Writes never go to a path the table doesn't own."""
        path = storage.qualify_path(self.spark, path)
        with table_settings(self.spark):
            self.spark.catalog.createTable(
                self.identifier, path=path, source="parquet", schema=schema
            )

    def overwrite(self, rows: DataFrame, partition_by: str | None = None) -> "Table":
        """Replace the whole table in one write, including partitions not in `rows`. `rows` may read from this table."""
        previous = self.release()
        release_dir = self.releases.new_folder()
        try:
            with _writer(rows, partition_by) as writer:
                writer.save(release_dir)
        except Exception:
            self.releases.discard(release_dir)
            raise
        return self._switch_to(
            Release.of(release_dir, rows.schema, partition_by), previous
        )

    def publish(self, release: Release) -> "Table":
        """Make a fully written release the table's current release."""
        return self._switch_to(release, self.release())

    def roll_back(self) -> "Table":
        """Restore the previous release without rewriting data. Only one level of rollback is supported."""
        _, previous = self.releases.read()
        if previous is None:
            raise ValueError(f"{self.identifier} has no earlier release")
        return self._switch_to(previous, None)

    def fold(
        self, apply_layout: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> "Table":
        """Compact pending patches into a plain table. No-op if there are none."""
        release, _ = self.releases.read()
        return (
            self.overwrite(apply_layout(self.read()), release.partition_by)
            if release and release.patches
            else self
        )

    def append(self, rows: DataFrame, partition_by: str | None = None) -> "Table":
        """Append rows, creating the table if it doesn't exist."""
        table_dir = self.fold().folder
        with _writer(rows, partition_by) as writer:
            writer.saveAsTable(self.identifier, mode="append", path=table_dir)
        # Micro-batches run in a separate session, whose writes aren't visible here without a refresh.
        return self if rows.sparkSession is self.spark else self.refresh()

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        emptied: Collection[object] = (),
        rebalance: bool = True,
    ) -> "Table":
        """Overwrite the partitions present in `rows` and truncate those in `emptied`. Other files are untouched.

        `rows` may read from this table: Spark commits the new files only after all tasks have succeeded.
        Pass `rebalance=False` if `rows` is already partitioned for the desired file layout.
        """
        if not self.exists():
            return self.overwrite(rows, partition_by)
        metadata = describe_table(self.spark, self.fold().identifier)
        self._require_own_partitions(metadata, partition_by)
        with _writer(rows.to(self.read().schema), partition_by, rebalance) as writer:
            writer.save(self.folder, mode="overwrite", partitionOverwriteMode="dynamic")
        # Externally created tables track their partitions in the catalog, so new ones must be registered.
        if "partition_provider" in metadata:
            self.spark.catalog.recoverPartitions(self.identifier)
        for value in emptied:
            self._empty_partition(partition_by, value)
        return self.refresh()

    def replace_rows(self, stale_keys: DataFrame, new_rows: DataFrame) -> "Table":
        """Delete the rows matching `stale_keys`, which must be distinct, and insert `new_rows`.

        For a partitioned table, only partitions with deletes or inserts are rewritten. Both inputs are
        evaluated twice, so materialize them if they are expensive to compute.
        """
        existing_rows = self.fold().read()
        partition_by = self.partition_column()
        new_rows = new_rows.select(*existing_rows.columns)

        def apply_changes(rows: DataFrame) -> DataFrame:
            return new_rows.unionByName(
                join_skewed(rows, stale_keys, stale_keys.columns, "left_anti")
            )

        if partition_by is None:
            return self.overwrite(apply_changes(existing_rows))
        partition_col = F.col(partition_by)
        insert_partitions = {
            value
            for (value,) in collect_bounded(
                new_rows.select(partition_col).distinct(), "partitions"
            )
        }
        # Partitions with inserts are rewritten anyway, so only scan the others for stale rows.
        stale_partitions = _find_stale_partitions(
            existing_rows.filter(~null_safe_isin(partition_col, insert_partitions)),
            stale_keys,
            partition_by,
        )
        rewrite_partitions = insert_partitions | {
            value
            for value, has_remaining_rows in stale_partitions.items()
            if has_remaining_rows
        }
        rows = apply_changes(
            existing_rows.filter(null_safe_isin(partition_col, rewrite_partitions))
        )
        return self.replace_partitions(
            rows, partition_by, emptied=stale_partitions.keys() - rewrite_partitions
        )

    def require_no_stream(self) -> "Table":
        if storage.exists(self.spark, f"{self.folder}/_spark_metadata"):
            raise ValueError(
                f"{self.identifier} belongs to a stream, whose log of files would no longer be true"
            )
        return self

    def _switch_to(self, current: Release, previous: Release | None) -> "Table":
        self.releases.record(current, previous)
        register_release(self.spark, self.catalog, self.schema, self.name, current)
        return self

    def _require_own_partitions(self, metadata: dict, partition_by: str) -> None:
        """Validate that the table reads its partitions from `folder`, since they are written there directly."""
        if metadata.get("partition_columns") != [partition_by]:
            raise ValueError(f"{self.identifier} is not partitioned by {partition_by}")
        if storage.qualify_path(self.spark, metadata["location"]) != self.folder:
            raise ValueError(f"{self.identifier} lies outside its namespace's folder")
        self.require_no_stream()

    def _empty_partition(self, partition_by: str, value: object) -> None:
        """Truncate a partition by writing a zero-row file, since dynamic overwrite skips partitions with no input."""
        rows = (
            self.refresh().read().filter(null_safe_isin(F.col(partition_by), [value]))
        )
        for (file_path,) in rows.select("_metadata.file_path").take(1):
            partition_dir = unquote(file_path.split("/")[-2])
            rows.drop(partition_by).limit(0).write.parquet(
                f"{self.folder}/{partition_dir}", mode="overwrite"
            )


def overwrite_tables(
    rows: DataFrame,
    destination: Column,
    columns_by_table: Mapping[Table, Sequence[str]],
) -> None:
    """Overwrite several tables in one pass. Each gets its listed columns from the rows whose `destination` names it."""
    spark = rows.sparkSession
    first_table = next(iter(columns_by_table))
    with temporary_folder(spark, first_table.releases.folder, "_draft") as staging_dir:
        # One concurrent writer per table lets tasks skip sorting their rows by destination.
        with session_settings(
            spark,
            {
                "spark.sql.maxConcurrentOutputFileWriters": str(
                    len(columns_by_table) + 1
                )
            },
        ):
            rows.withColumn("destination", destination).write.parquet(
                f"{staging_dir}/rows", partitionBy="destination"
            )
        for table, columns in columns_by_table.items():
            partition_dir, release_dir = (
                f"{staging_dir}/rows/destination={table.name}",
                table.releases.new_folder(),
            )
            storage.create_directory(spark, partition_dir)
            storage.move(spark, partition_dir, release_dir)
            table.publish(Release.of(release_dir, rows.select(*columns).schema))


@contextmanager
def _writer(
    rows: DataFrame, partition_by: str | None, rebalance: bool = True
) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer. Rebalancing writes one file per small partition and splits large ones across tasks."""
    if partition_by is None:
        yield rows.write.format("parquet")
    else:
        with table_settings(rows.sparkSession):
            output_rows = rows.hint("rebalance", partition_by) if rebalance else rows
            yield output_rows.write.format("parquet").partitionBy(partition_by)


def _find_stale_partitions(
    existing_rows: DataFrame, stale_keys: DataFrame, partition_by: str
) -> dict[object, bool]:
    """Map each partition containing stale rows to whether it also contains non-stale rows."""
    flagged_rows = join_skewed(
        existing_rows,
        stale_keys.withColumn("_stale", F.lit(True)),
        stale_keys.columns,
        "left",
    )
    partition_counts = flagged_rows.groupBy(partition_by).agg(
        F.count("_stale"), F.count("*")
    )
    return {
        value: stale_count < total_count
        for value, stale_count, total_count in collect_bounded(
            partition_counts, "partitions"
        )
        if stale_count
    }
