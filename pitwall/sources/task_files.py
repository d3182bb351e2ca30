"""File access from inside Spark tasks using PyArrow. Paths must come from `storage.qualify_path`."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:/]+):(?P<authority>//[^/]*)?(?P<path>.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def strip_scheme_and_authority(path: str) -> str:
    """Return `path` without its URI scheme and authority."""
    return _URI_PATTERN.fullmatch(path)["path"]


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for `path` and the path within that file system."""
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups()
    if scheme == "file":
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(fs_path)}"
    )


def safe_join_path(base_dir: str, relative_path: str) -> str:
    """Join an untrusted relative path to `base_dir`, rejecting any that could allow path traversal."""
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"Not a plain relative path: {relative_path!r}")
    return f"{base_dir}/{relative_path}"


@contextmanager
def whole_file(filesystem: FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a temporary file and move it to `path` on success, so failed or retried tasks are safe."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
