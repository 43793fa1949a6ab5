"""A store that routes requests to multiple buckets, so one job can upload to all of them."""

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, url_encode

from lakehaul.stores.base import Chunk, ListingEntry, Store, StoreError


class BucketRouter(Store):
    """Routes each request to the bucket named in the first segment of its :meth:`key`."""

    bucket = ""

    def __init__(self, store_factory: Callable[[str], Store]) -> None:
        self._open_store = store_factory
        self._opened: dict[str, Store] = {}

    @staticmethod
    def key() -> Column:
        """Build the routing key from each row's ``bucket_name`` and ``object_key``."""
        return concat(url_encode("bucket_name"), lit("/"), "object_key")

    def check(self) -> None:
        """Do nothing, as there is no single bucket to check. Unreachable buckets fail per file."""

    def check_chunking(self, key: str, size_bytes: int, chunk_bytes: int) -> None:
        store, key = self._route(key)
        store.check_chunking(key, size_bytes, chunk_bytes)

    def put(self, key: str, data: bytes) -> None:
        store, key = self._route(key)
        store.put(key, data)

    def read(self, key: str, offset: int, length: int) -> bytes:
        store, key = self._route(key)
        return store.read(key, offset, length)

    def begin(self, key: str) -> str:
        store, key = self._route(key)
        return store.begin(key)

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> str:
        store, key = self._route(key)
        return store.put_chunk(key, upload_id, chunk_no, offset, data)

    def list_chunks(self, key: str, upload_id: str) -> list[Chunk] | None:
        store, key = self._route(key)
        return store.list_chunks(key, upload_id)

    def complete(self, key: str, upload_id: str, chunks: Sequence[Chunk]) -> None:
        store, key = self._route(key)
        store.complete(key, upload_id, chunks)

    def abort(self, key: str, upload_id: str) -> bool:
        store, key = self._route(key)
        return store.abort(key, upload_id)

    def expand(self, step: ListingEntry) -> Iterator[ListingEntry]:
        raise StoreError("list each bucket by itself")

    def _delete_probe(self, key: str) -> None:
        raise StoreError("probe each bucket by itself")

    def _route(self, key: str) -> tuple[Store, str]:
        bucket, object_key = key.split("/", 1)
        if bucket not in self._opened:
            self._opened[bucket] = self._open_store(unquote_plus(bucket))
        return self._opened[bucket], object_key
