"""Direct file I/O from Spark tasks, on any file system that Arrow supports.

Paths are either mounted paths or URIs such as ``hdfs://`` or ``s3://``. Unlike Spark's built-in
sources, these functions treat file names literally and let a running task publish files.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lakehaul import storage

# Connecting to a remote file system costs extra requests, so connections are cached.
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_task_path(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark would and return it in a form that this module can open."""
    return storage.mounted_path(spark, path) or re.sub(
        "^s3[an]:", "s3:", storage.qualify_path(spark, path)
    )


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success, so task retries are safe."""
    file_system, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def touch(path: str) -> None:
    """Create an empty marker file."""
    with publish(path):
        pass


def move(path: str, target: str) -> None:
    """Move a file within the same file system."""
    (file_system, location), (_, destination) = _resolve_filesystem(
        path
    ), _resolve_filesystem(target)
    file_system.create_dir(posixpath.dirname(destination))
    file_system.move(location, destination)


def move_folder(path: str, target: str) -> None:
    """Move a folder idempotently. Object stores cannot rename folders, so files are moved one by one."""
    if exists(target) and not exists(path):
        return
    if _resolve_filesystem(path)[0].type_name not in ("s3", "gcs"):
        move(path, target)
        return
    for rel_path, file_info in list_folder(path, recursive=True).items():
        if file_info.is_file:
            move(f"{path}/{rel_path}", f"{target}/{rel_path}")


def open_file(path: str, *, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random access. If ``mapped`` is set, mounted files are memory-mapped."""
    file_system, location = _resolve_filesystem(path)
    if mapped and isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(location)
    return file_system.open_input_file(location)


def exists(path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = _resolve_filesystem(path)
    return file_system.get_file_info(location).type != fs.FileType.NotFound


def list_folder(folder: str, *, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a folder's entries keyed by relative path, including hidden and empty files."""
    file_system, location = _resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(location, recursive=recursive))
    return {entry.path.removeprefix(f"{location}/"): entry for entry in entries}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    base_uri, uri_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    if base_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[base_uri] = fs.FileSystem.from_uri(f"{base_uri}/")
    file_system, root_path = _FILESYSTEM_CACHE[base_uri]
    return file_system, root_path.rstrip("/") + uri_path
