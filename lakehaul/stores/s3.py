"""A store backed by an S3-compatible bucket. Requires ``boto3`` on every cluster node."""

import hashlib
import os
import string
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, islice, pairwise
from typing import Any

from lakehaul.defaults import MAX_CHUNKS, REGION
from lakehaul.sources.crawl import ACTION_LIST
from lakehaul.stores.base import Chunk, ListingEntry, Store, StoreError


class S3Store(Store):
    """A client for a bucket at ``endpoint``, or at the default endpoint if that is empty.

    Each node resolves its own credentials through ``boto3`` (environment, named ``profile`` or IAM
    role), so secrets are never serialized into tasks or written to tables or logs.
    """

    max_chunks = MAX_CHUNKS
    # After this many pages of one prefix, the remaining key range is split across tasks.
    pages_per_step = 50

    def __init__(
        self,
        bucket: str,
        *,
        endpoint: str = "",
        region: str = REGION,
        verify_ssl: bool = True,
        profile: str | None = None,
    ) -> None:
        self.bucket = bucket
        self.endpoint = endpoint
        self.region = region
        self.verify_ssl = verify_ssl
        self.profile = profile

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "_client"}

    def connect(self) -> Any:
        """Create the S3 client. Override this to customize configuration or authentication."""
        try:
            import boto3
        except ImportError as error:
            raise StoreError("S3 destinations need the boto3 package") from error
        session = boto3.Session(profile_name=self.profile, region_name=self.region)
        # Unlike True, None honors any custom CA bundle configured on the node.
        verify = None if self.verify_ssl else False
        return session.client("s3", endpoint_url=self.endpoint or None, verify=verify)

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def check(self) -> None:
        try:
            self._call("head_bucket")
        except Exception as error:
            raise StoreError(f"cannot reach s3://{self.bucket}: {error}") from error

    def put(self, key: str, data: bytes) -> None:
        self._call("put_object", Key=key, Body=data)

    def read(self, key: str, offset: int, length: int) -> bytes:
        response = self._call(
            "get_object", Key=key, Range=f"bytes={offset}-{offset + length - 1}"
        )
        return response["Body"].read()

    def begin(self, key: str) -> str:
        return self._call("create_multipart_upload", Key=key)["UploadId"]

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> str:
        response = self._call(
            "upload_part", Key=key, UploadId=upload_id, PartNumber=chunk_no, Body=data
        )
        return response["ETag"]

    def list_chunks(self, key: str, upload_id: str) -> list[Chunk] | None:
        chunks: list[Chunk] = []
        while True:
            last_chunk_no = chunks[-1].chunk_no if chunks else 0
            page = self._call_on_upload(
                "list_parts", key, upload_id, PartNumberMarker=last_chunk_no
            )
            if page is None:
                return None
            parts = page.get("Parts", [])
            chunks += [
                Chunk(part["PartNumber"], part["ETag"], part["Size"]) for part in parts
            ]
            if not page.get("IsTruncated"):
                return chunks

    def complete(self, key: str, upload_id: str, chunks: Sequence[Chunk]) -> None:
        parts = [{"PartNumber": chunk.chunk_no, "ETag": chunk.etag} for chunk in chunks]
        response = self._call_on_upload(
            "complete_multipart_upload",
            key,
            upload_id,
            MultipartUpload={"Parts": parts},
        )
        if response is None and not self._is_made_of(key, chunks):
            raise StoreError(f"no such upload: {upload_id}")

    def abort(self, key: str, upload_id: str) -> bool:
        return (
            self._call_on_upload("abort_multipart_upload", key, upload_id) is not None
        )

    def expand(self, step: ListingEntry) -> Iterator[ListingEntry]:
        start_kwargs = {"StartAfter": step.after} if step.after else {}
        first_key = last_key = None
        for page_no, page in enumerate(
            self._pages(Prefix=step.object_key, Delimiter="/", **start_kwargs), 1
        ):
            for entry in _parse_listing_page(page):
                if step.until is not None and entry.object_key > step.until:
                    return
                if entry.object_key > step.after:
                    first_key = first_key or entry.object_key
                    last_key = entry.object_key
                    yield entry
            if page_no >= self.pages_per_step and first_key and page.get("IsTruncated"):
                yield from _split_remaining_range(step, first_key, last_key)
                return

    def expand_first(self, limit: int, step: ListingEntry) -> Iterator[ListingEntry]:
        pages = self._pages(Prefix=step.object_key)
        return islice(chain.from_iterable(map(_parse_listing_page, pages)), limit)

    def _delete_probe(self, key: str) -> None:
        self._call("delete_object", Key=key)

    def _pages(self, **kwargs: str) -> Iterator[dict[str, Any]]:
        while True:
            page = self._call("list_objects_v2", **kwargs)
            yield page
            if not page.get("IsTruncated"):
                return
            kwargs["ContinuationToken"] = page["NextContinuationToken"]

    def _call(self, operation: str, **kwargs: Any) -> dict[str, Any]:
        return getattr(self._client, operation)(Bucket=self.bucket, **kwargs)

    def _call_on_upload(
        self, operation: str, key: str, upload_id: str, **kwargs: Any
    ) -> dict[str, Any] | None:
        """Call a multipart upload operation, returning None if the upload does not exist."""
        try:
            return self._call(operation, Key=key, UploadId=upload_id, **kwargs)
        except Exception as error:
            response = getattr(error, "response", None) or {}
            if response.get("Error", {}).get("Code") == "NoSuchUpload":
                return None
            raise

    def _is_made_of(self, key: str, chunks: Sequence[Chunk]) -> bool:
        """Return whether the object's ETag matches ``chunks``, meaning an earlier attempt completed it."""
        digests = b"".join(bytes.fromhex(chunk.etag.strip('"')) for chunk in chunks)
        expected_etag = (
            f"{hashlib.md5(digests, usedforsecurity=False).hexdigest()}-{len(chunks)}"
        )
        return self._call("head_object", Key=key)["ETag"].strip('"') == expected_etag


def _parse_listing_page(page: dict[str, Any]) -> list[ListingEntry]:
    objects = [
        ListingEntry(
            item["Key"],
            None,
            item["Size"],
            round(item["LastModified"].timestamp() * 1e6),
        )
        for item in page.get("Contents", [])
    ]
    folders = [
        ListingEntry(item["Prefix"], ACTION_LIST)
        for item in page.get("CommonPrefixes", [])
    ]
    return sorted(objects + folders, key=lambda entry: entry.object_key)


def _split_remaining_range(
    step: ListingEntry, first_key: str, last_key: str
) -> Iterator[ListingEntry]:
    """Split the key range after ``last_key``, based on the common prefix of the keys listed so far.

    The subranges always cover the remaining keys exactly; poor split points only cost empty requests.
    """
    common_prefix_len = min(
        len(os.path.commonprefix([first_key, last_key])), len(last_key) - 1
    )
    candidates = {
        last_key[:length] + character
        for length in range(len(step.object_key), common_prefix_len + 1)
        for character in _get_alphabet(last_key[length])
    }
    split_points = sorted(
        key
        for key in candidates
        if key > last_key and (step.until is None or key < step.until)
    )
    for after, until in pairwise([last_key, *split_points, step.until]):
        yield step._replace(after=after, until=until)


def _get_alphabet(character: str) -> str:
    alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return next((alphabet for alphabet in alphabets if character in alphabet), "")
