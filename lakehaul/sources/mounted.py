"""Byte-range reads and writes on a shared file system mounted on all executors."""

import fcntl
import os


def read_range(
    path: str,
    offset: int,
    length: int,
    expected_size: int,
    expected_mtime_us: int | None = None,
) -> bytes:
    """Read a byte range, raising ``OSError`` if the file's size or mtime (if given) differs from the scan."""
    with open(path, "rb") as source:
        source.seek(offset)
        data = source.read(length)
        file_stat = os.fstat(source.fileno())
    mtime_matches = expected_mtime_us in (None, file_stat.st_mtime_ns // 1000)
    if len(data) != length or file_stat.st_size != expected_size or not mtime_matches:
        raise OSError(f"changed since the scan: {path}")
    return data


def write_range(
    path: str, offset: int, data: bytes | memoryview, *, create: bool = False
) -> None:
    """Write a byte range to a file while other hosts may be writing other ranges concurrently.

    The lock makes a network file system flush exactly these bytes instead of whole cached pages.
    """
    descriptor = os.open(path, os.O_WRONLY | (os.O_CREAT if create else 0), 0o666)
    with open(descriptor, "wb") as target:
        fcntl.lockf(target, fcntl.LOCK_EX, len(data), offset)
        target.seek(offset)
        target.write(data)
