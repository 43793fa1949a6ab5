"""The object store interface used by tasks, and parallel object listing built on it."""

import secrets
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakehaul.sources.crawl import ACTION_LIST, crawl


class StoreError(OSError):
    """Raised when the destination is unreachable or rejects a request."""


class Chunk(NamedTuple):
    """An uploaded chunk of a multipart upload, with the ETag returned by the store."""

    chunk_no: int
    etag: str
    size_bytes: int


class ListingEntry(NamedTuple):
    """A listed object, or a pending listing step if ``todo`` is set.

    A list step uses ``object_key`` as its prefix and may be restricted to the key range
    ``after < key <= until``.
    """

    object_key: str
    todo: str | None = None
    size_bytes: int | None = None
    last_modified: int | None = None
    after: str = ""
    until: str | None = None


_LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "todo": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us", "UTC"),
        "after": pa.string(),
        "until": pa.string(),
    }
)


class Store(ABC):
    """A client for one bucket. Instances are serialized to the executors and must be thread-safe.

    Object writes are atomic. Spark retries tasks, so any request may be sent more than once.
    """

    bucket: str
    endpoint: str = ""
    region: str = ""
    max_chunks: int | None = None

    @abstractmethod
    def check(self) -> None:
        """Raise :class:`StoreError` if the bucket is unreachable. Does not write anything."""

    @abstractmethod
    def put(self, key: str, data: bytes) -> None:
        """Upload an object in a single request, overwriting any existing object at ``key``."""

    @abstractmethod
    def read(self, key: str, offset: int, length: int) -> bytes:
        """Read a non-empty byte range of an object."""

    @abstractmethod
    def begin(self, key: str) -> str:
        """Start a multipart upload and return its ID."""

    @abstractmethod
    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> str:
        """Upload the chunk at ``offset`` and return its ETag. Chunks may be sent in any order."""

    @abstractmethod
    def list_chunks(self, key: str, upload_id: str) -> list[Chunk] | None:
        """Return all chunks of an in-progress upload, or None if the upload does not exist."""

    @abstractmethod
    def complete(self, key: str, upload_id: str, chunks: Sequence[Chunk]) -> None:
        """Complete a multipart upload from ``chunks``, given in ascending order."""

    @abstractmethod
    def abort(self, key: str, upload_id: str) -> bool:
        """Abort a multipart upload and return whether it was still in progress."""

    @abstractmethod
    def expand(self, step: ListingEntry) -> Iterator[ListingEntry]:
        """Run one listing step, yielding objects and follow-up steps."""

    def expand_first(self, limit: int, step: ListingEntry) -> Iterator[ListingEntry]:
        """Like :meth:`expand`, but a store that lists in key order may stop after ``limit`` objects."""
        return self.expand(step)

    def check_chunking(self, key: str, size_bytes: int, chunk_bytes: int) -> None:
        """Raise :class:`StoreError` if a file would need more chunks than the store allows."""
        if self.max_chunks is not None and size_bytes > self.max_chunks * chunk_bytes:
            min_chunk_bytes = -(-size_bytes // self.max_chunks)
            raise StoreError(
                f"{key} needs more than {self.max_chunks} chunks: make them {min_chunk_bytes} bytes or more"
            )

    def time_put(self, size_bytes: int) -> float:
        """Return the seconds taken to upload a zero-filled probe object, which is then deleted."""
        key = f"link-probe-{secrets.token_hex(16)}"
        data = bytes(size_bytes)
        start_time = time.perf_counter()
        self.put(key, data)
        elapsed_seconds = time.perf_counter() - start_time
        self._delete_probe(key)
        return elapsed_seconds

    @abstractmethod
    def _delete_probe(self, key: str) -> None:
        """Delete the probe object written by :meth:`time_put`. No other object is ever deleted."""


def list_objects(
    spark: SparkSession, store: Store, prefix: str = "", limit: int | None = None
) -> DataFrame:
    """Return an inventory of the completed objects under ``prefix``, listed in parallel.

    If ``limit`` is set, objects after the first ``limit`` in key order may be omitted. A listing
    error fails the job, since a partial inventory would make existing objects appear missing.
    """
    expand = store.expand if limit is None else partial(store.expand_first, limit)
    objects_df = crawl(
        spark, [ListingEntry(prefix, ACTION_LIST)], expand, _LISTING_SCHEMA
    )
    return objects_df.select(
        lit(store.bucket).alias("bucket_name"),
        "object_key",
        "size_bytes",
        "last_modified",
    )
