"""A store backed by a file system that is mounted on all executors."""

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

from lakehaul.sources.crawl import ACTION_LIST, ACTION_LOOKUP
from lakehaul.sources.mounted import write_range
from lakehaul.stores.base import Chunk, ListingEntry, Store, StoreError

# Fixed-width record of a chunk's size and digest, indexed by chunk number in the "receipts" file.
_CHUNK_METADATA_FORMAT = "<Q16s"


class FolderStore(Store):
    """Stores objects as files under ``<root>/objects`` and incomplete uploads under ``<root>/staging``.

    Chunks are written at their offsets in a single staging file, so completing an upload is a
    rename regardless of file size. Aborted uploads remain in the staging folder, which can be
    cleared when no session is open. Unlike a bucket, a folder cannot contain both ``a`` and
    ``a/b``; the second write fails.
    """

    def __init__(self, root: str) -> None:
        self.root = os.path.abspath(root)
        self.bucket = self.root
        self.endpoint = "file://"

    def check(self) -> None:
        nearest_existing = next(
            path
            for path in (Path(self.root), *Path(self.root).parents)
            if path.exists()
        )
        if not nearest_existing.is_dir() or not os.access(nearest_existing, os.W_OK):
            raise StoreError(f"cannot write to the folder: {self.root}")

    def object_path(self, key: str) -> str:
        """Return the file path of an object. Raises if the key cannot be mapped to a safe path."""
        if not _is_safe_key(key):
            raise StoreError(f"key has an empty, '.' or '..' segment: {key}")
        return f"{self.root}/objects/{key}"

    def put(self, key: str, data: bytes) -> None:
        target_path = self.object_path(key)
        staging_path = self._staged(key, uuid.uuid4().hex, "data")
        _write_file(staging_path, data)
        try:
            _commit_staged_file(staging_path, target_path)
        except OSError:
            os.unlink(staging_path)
            raise

    def read(self, key: str, offset: int, length: int) -> bytes:
        with open(self.object_path(key), "rb") as file:
            file.seek(offset)
            return file.read(length)

    def begin(self, key: str) -> str:
        self.object_path(key)
        upload_id = uuid.uuid4().hex
        _write_file(self._staged(key, upload_id, "receipts"))
        _write_file(self._staged(key, upload_id, "data"))
        return upload_id

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> str:
        if not self._is_open(key, upload_id):
            raise StoreError(f"no such upload: {upload_id}")
        digest = hashlib.md5(data, usedforsecurity=False).digest()
        metadata = struct.pack(_CHUNK_METADATA_FORMAT, len(data), digest)
        write_range(self._staged(key, upload_id, "data"), offset, data)
        write_range(
            self._staged(key, upload_id, "receipts"),
            (chunk_no - 1) * len(metadata),
            metadata,
        )
        return digest.hex()

    def list_chunks(self, key: str, upload_id: str) -> list[Chunk] | None:
        return self._receipts(key, upload_id) if self._is_open(key, upload_id) else None

    def complete(self, key: str, upload_id: str, chunks: Sequence[Chunk]) -> None:
        if os.path.exists(self._staged(key, upload_id, "aborted")):
            raise StoreError(f"no such upload: {upload_id}")
        stored_chunks = self._receipts(key, upload_id)[: len(chunks)]
        if (
            not chunks
            or list(chunks) != stored_chunks
            or chunks[-1].chunk_no != len(chunks)
        ):
            raise StoreError(f"chunk list does not match the upload: {upload_id}")
        staging_path = self._staged(key, upload_id, "data")
        target_path = self.object_path(key)
        size = sum(chunk.size_bytes for chunk in chunks)
        try:
            os.truncate(staging_path, size)
            _commit_staged_file(staging_path, target_path)
        except FileNotFoundError:
            # Another attempt at this request may have already committed the staging file.
            if os.path.getsize(target_path) != size:
                raise

    def abort(self, key: str, upload_id: str) -> bool:
        was_open = self._is_open(key, upload_id)
        if was_open:
            _write_file(self._staged(key, upload_id, "aborted"))
        return was_open

    def expand(self, step: ListingEntry) -> Iterator[ListingEntry]:
        if step.todo == ACTION_LOOKUP:
            file_stat = os.stat(self.object_path(step.object_key))
            yield ListingEntry(
                step.object_key, None, file_stat.st_size, file_stat.st_mtime_ns // 1000
            )
            return
        parent, separator, name_prefix = step.object_key.rpartition("/")
        folder = f"{self.root}/objects/{parent}"
        if (separator and not _is_safe_key(parent)) or not os.path.isdir(folder):
            return
        with os.scandir(folder) as children:
            for child in children:
                if child.name.startswith(name_prefix):
                    key = parent + separator + child.name
                    yield (
                        ListingEntry(f"{key}/", ACTION_LIST)
                        if child.is_dir()
                        else ListingEntry(key, ACTION_LOOKUP)
                    )

    def _delete_probe(self, key: str) -> None:
        os.unlink(self.object_path(key))

    def _staged(self, key: str, upload_id: str, extension: str) -> str:
        upload_hash = hashlib.sha256(f"{upload_id}/{key}".encode()).hexdigest()
        return f"{self.root}/staging/{upload_hash[:2]}/{upload_hash[2:40]}.{extension}"

    def _is_open(self, key: str, upload_id: str) -> bool:
        is_aborted = os.path.exists(self._staged(key, upload_id, "aborted"))
        return not is_aborted and os.path.exists(self._staged(key, upload_id, "data"))

    def _receipts(self, key: str, upload_id: str) -> list[Chunk]:
        metadata = Path(self._staged(key, upload_id, "receipts")).read_bytes()
        records = enumerate(
            struct.iter_unpack(_CHUNK_METADATA_FORMAT, metadata), start=1
        )
        return [
            Chunk(chunk_no, digest.hex(), size)
            for chunk_no, (size, digest) in records
            if size
        ]


def _is_safe_key(key: str) -> bool:
    return not {"", ".", ".."}.intersection(key.split("/"))


def _write_file(path: str, data: bytes = b"") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def _commit_staged_file(staging_path: str, target_path: str) -> None:
    os.makedirs(os.path.dirname(target_path), exist_ok=True)
    os.replace(staging_path, target_path)
