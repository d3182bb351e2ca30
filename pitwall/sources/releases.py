"""A commit log of the files that make up a table, stored alongside the data so that any process can find it."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pitwall.sources import storage

# Paths created by this process, which it may delete once they are superseded. No other paths are ever deleted.
_own_paths: set[str] = set()


@dataclass(frozen=True)
class Release:
    """A version of a table: the Parquet files in `folder`, with their schema as a DDL string in `columns`.

    If `patches` is set, the patch batches in that folder are applied on top, matching rows on one of the `keys`.
    """

    folder: str
    columns: str
    partition_by: str | None = None
    patches: str | None = None
    keys: list[list[str]] | None = None

    @classmethod
    def of(
        cls, folder: str, schema: StructType, partition_by: str | None = None
    ) -> "Release":
        """Create a release from `schema`, placing the partition column last to match the catalog."""
        fields = sorted(
            schema.toNullable(), key=lambda field: field.name == partition_by
        )
        return cls(folder, StructType(fields).toDDL(), partition_by)

    def with_paths(self, convert_path: Callable[[str], str]) -> "Release":
        return replace(
            self,
            folder=convert_path(self.folder),
            patches=self.patches and convert_path(self.patches),
        )


@dataclass(frozen=True)
class ReleaseLog:
    """A log of numbered entries in `folder`. The latest entry records a table's current and previous releases.

    Paths within the table's namespace are stored relative to it, so a copied deployment never touches the original.
    """

    spark: SparkSession
    folder: str

    def read(self) -> tuple[Release | None, Release | None]:
        return self._releases(self._entries())

    def new_folder(self) -> str:
        """Return a unique folder path for a release's data files."""
        path = f"{self.folder}/{uuid4().hex}"
        _own_paths.add(path)
        return path

    def record(self, current: Release, previous: Release | None) -> None:
        """Commit a release by atomically writing a log entry, then delete superseded paths this process created."""
        entry_nos = self._entries()
        superseded = _get_release_folders(
            *self._releases(entry_nos)
        ) - _get_release_folders(current, previous)
        entry_path = self._path(max(entry_nos, default=0) + 1)
        payload = [
            release and asdict(release.with_paths(self._relative))
            for release in (current, previous)
        ]
        storage.create_text_file(self.spark, entry_path, json.dumps(payload))
        _own_paths.add(entry_path)
        for path in (*superseded, *map(self._path, entry_nos)):
            self.discard(path)

    def discard(self, path: str) -> None:
        """Delete `path` if this process created it."""
        if path in _own_paths:
            _own_paths.remove(path)
            filesystem, location = storage.resolve_filesystem(self.spark, path)
            filesystem.delete(location, True)

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier runs that neither the current nor the previous release references."""
        folders = (
            f"{self.folder}/{name}"
            for name in storage.list_names(self.spark, self.folder)
            if name.isalnum()
        )
        return sorted(set(folders) - _get_release_folders(*self.read()))

    def _entries(self) -> list[int]:
        names = storage.list_names(self.spark, self.folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _path(self, entry_no: int) -> str:
        return f"{self.folder}/{entry_no}.json"

    def _releases(self, entry_nos: list[int]) -> tuple[Release | None, Release | None]:
        payload = (
            json.loads(storage.read_text(self.spark, self._path(max(entry_nos))))
            if entry_nos
            else (None, None)
        )
        return tuple(
            fields and Release(**fields).with_paths(self._absolute)
            for fields in payload
        )

    def _relative(self, path: str) -> str:
        return path.removeprefix(self._absolute(""))

    def _absolute(self, path: str) -> str:
        return path if ":" in path else f"{self.folder.rpartition('/')[0]}/{path}"


def _get_release_folders(*releases: Release | None) -> set[str]:
    return {
        folder
        for release in releases
        if release
        for folder in (release.folder, release.patches)
        if folder
    }
