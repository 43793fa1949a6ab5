"""Distributed listing of mounted directory trees. All executors must see the same paths.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore.
Uploads must include those files, so this module does its own listing. No file content is read.
"""

import os
import stat
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakehaul.sources.crawl import ACTION_LIST, ACTION_LOOKUP, crawl


class _TreeEntry(NamedTuple):
    root_idx: int
    local_path: str
    rel_path: str
    todo: str | None
    size_bytes: int | None = None
    modified_at: int | None = None
    error_text: str | None = None


_TREE_ENTRY = pa.schema(
    {
        "root_idx": pa.int32(),
        "local_path": pa.string(),
        "rel_path": pa.string(),
        "todo": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "error_text": pa.string(),
    }
)


def resolve_roots(roots: Sequence[str]) -> list[str]:
    """Return the roots as canonical absolute paths. Raises if none are given or any is missing."""
    if isinstance(roots, str) or not roots:
        raise ValueError("Give the roots as a list of at least one path.")
    return [os.path.realpath(root, strict=True) for root in roots]


def scan_files(
    spark: SparkSession, roots: Sequence[str], recursive: bool = True
) -> DataFrame:
    """Return one row per regular file under ``roots``, which may be files or folders.

    The columns are ``root_idx``, ``local_path``, ``rel_path``, ``size_bytes`` and ``modified_at``.
    A root that is a file uses its base name as ``rel_path``. Symlinks to files are listed under the
    link name, symlinks to folders are not followed, and broken links and special files are skipped.
    A file or folder that is unreadable or whose name is not valid UTF-8 gets a row with a null size
    and an ``error_text``. Use :func:`is_folder_path` on ``rel_path`` to identify the folders.
    """
    root_entries = [
        (
            _TreeEntry(index, root, "", ACTION_LIST)
            if os.path.isdir(root)
            else _TreeEntry(index, root, os.path.basename(root), ACTION_LOOKUP)
        )
        for index, root in enumerate(resolve_roots(roots))
    ]
    return crawl(spark, root_entries, partial(_expand_entry, recursive), _TREE_ENTRY)


def is_folder_path(path: str) -> Column:
    """Check whether a relative path or key column denotes a folder (empty or ending in a slash)."""
    return (col(path) == "") | col(path).endswith("/")


def _expand_entry(recursive: bool, entry: _TreeEntry) -> Iterator[_TreeEntry]:
    try:
        if entry.todo == ACTION_LIST:
            yield from _children(entry, recursive)
        elif stat.S_ISREG((file_stat := os.stat(entry.local_path)).st_mode):
            modified_us = file_stat.st_mtime_ns // 1000
            yield entry._replace(
                todo=None, size_bytes=file_stat.st_size, modified_at=modified_us
            )
    except OSError as error:
        yield _mark_unreadable(entry, error.strerror or type(error).__name__)


def _mark_unreadable(entry: _TreeEntry, reason: str) -> _TreeEntry:
    if entry.todo == ACTION_LIST:
        folder = os.path.join(entry.rel_path, "")
        return entry._replace(
            todo=None, rel_path=folder, error_text=f"cannot list the folder: {reason}"
        )
    return entry._replace(todo=None, error_text=f"cannot read the file: {reason}")


def _children(folder: _TreeEntry, recursive: bool) -> Iterator[_TreeEntry]:
    with os.scandir(folder.local_path) as children:
        for child in children:
            is_folder = child.is_dir(follow_symlinks=False)
            if (is_folder and not recursive) or (
                child.is_symlink() and not os.path.isfile(child)
            ):
                continue
            name = os.fsencode(child.name).decode(errors="backslashreplace")
            entry = _TreeEntry(
                folder.root_idx,
                os.path.join(folder.local_path, name),
                os.path.join(folder.rel_path, name),
                ACTION_LIST if is_folder else ACTION_LOOKUP,
            )
            yield (
                entry
                if name == child.name
                else _mark_unreadable(entry, "its name is not valid UTF-8")
            )
