"""Merge-on-read upserts and deletes, whose cost scales with the changed rows rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ordering import sort_evenly
from pitwall.scratch import temporary_folder
from pitwall.sources import storage
from pitwall.sources.catalog import (
    BATCH,
    IS_REMOVAL,
    REPLACES,
    filter_current_versions,
    read_row_versions,
)
from pitwall.sources.tables import Table

COMPACTION_INTERVAL = 50


@dataclass(frozen=True)
class PatchedTable:
    """A merge-on-read table. Changes are appended as patch batches and applied through a view until compaction.

    Rows are matched on any of the `keys`, each a list of columns. Batches are atomic, and are idempotent because they
    set rows to their final state. The table is compacted every `fold_every` batches, and sorted by the `sorted_by`
    column if one is set.
    """

    table: Table
    keys: list[list[str]]
    sorted_by: str | None = None
    fold_every: int = COMPACTION_INTERVAL

    def upsert(self, df: DataFrame) -> Table:
        """Upsert `df` on the first key, creating the table if needed. Rows must be unique on that key."""
        if not self.table.exists():
            return self.table.overwrite(df)
        return self._append(_to_patch_rows(df, replaces=0, is_removal=False))

    def replace(
        self, delete_key_dfs: Sequence[DataFrame], inserts_df: DataFrame
    ) -> Table:
        """Delete rows matching any of `delete_key_dfs`, each with the columns of one key, and insert `inserts_df`."""
        changes_df = _to_patch_rows(inserts_df, replaces=None, is_removal=False)
        for keys_df in delete_key_dfs:
            deletes_df = _to_patch_rows(
                keys_df, self.keys.index(keys_df.columns), is_removal=True
            )
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        return self._append(changes_df)

    def versions(self) -> DataFrame:
        """Read all row versions, including superseded ones, in one scan. Filter the result and pass it to `current`."""
        if not self.table.release().patches:
            return self.table.read().withColumn(BATCH, F.lit(0))
        base, patches = (
            self.table.sibling(suffix).identifier for suffix in ("base", "patches")
        )
        return read_row_versions(self.table.spark, base, patches)

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Filter `versions_df` to the current row versions. Large inputs are scanned twice."""
        release = self.table.release()
        if not release.patches:
            return versions_df.drop(BATCH)
        return filter_current_versions(
            versions_df, self.table.sibling("patches").identifier, release.keys
        )

    def fold(self) -> Table:
        """Compact any pending patch batches by rewriting the table."""
        return self.table.fold(
            lambda df: sort_evenly(df, self.sorted_by) if self.sorted_by else df
        )

    def _append(self, changes_df: DataFrame) -> Table:
        spark = self.table.spark
        folder = self._patches_folder()
        batch_no = 1 + sum(
            name.startswith(BATCH) for name in storage.list_names(spark, folder)
        )
        data_cols = (
            changes_df[field.name].cast(field.dataType)
            for field in self.table.read().schema
        )
        # Readers skip folders that start with an underscore, so the batch stays hidden until it is moved.
        with temporary_folder(spark, folder, "_draft") as staging_folder:
            changes_df.select(*data_cols, REPLACES, IS_REMOVAL).write.parquet(
                f"{staging_folder}/rows"
            )
            storage.move(
                spark, f"{staging_folder}/rows", f"{folder}/{BATCH}={batch_no}"
            )
        self.table.refresh()
        return self.fold() if batch_no >= self.fold_every else self.table

    def _patches_folder(self) -> str:
        if self.table.release().keys != self.keys:
            release = self.fold().require_no_stream().release()
            folder = self.table.releases.new_folder()
            storage.create_directory(self.table.spark, folder)
            self.table.publish(replace(release, patches=folder, keys=self.keys))
        return self.table.release().patches


def _to_patch_rows(df: DataFrame, replaces: int | None, is_removal: bool) -> DataFrame:
    return df.withColumns(
        {REPLACES: F.lit(replaces).cast("int"), IS_REMOVAL: F.lit(is_removal)}
    )
