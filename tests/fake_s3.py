"""Fake S3 client for tests, backed by a local directory so that all workers share the same bucket."""

import hashlib
import io
import pickle
import uuid
from datetime import datetime, timezone
from pathlib import Path

from lakehaul import S3Store

PAGE_SIZE = 3


class ClientError(Exception):
    def __init__(self, code):
        super().__init__(code)
        self.response = {"Error": {"Code": code}}


class FakeS3Store(S3Store):
    pages_per_step = 2

    def __init__(self, folder, bucket="bucket"):
        super().__init__(bucket, endpoint="https://store.example.test")
        self.folder = Path(folder)
        self.folder.mkdir(exist_ok=True)

    def connect(self):
        return FakeClient(self.folder)

    def contents(self):
        return {item["Key"]: item["Body"] for item in self.connect().load("object-*")}


class FakeClient:
    """Fake client that paginates with a small page size and raises real S3 error codes."""

    def __init__(self, folder):
        self.folder = folder

    def head_bucket(self, Bucket):
        if Bucket != "bucket":
            raise ClientError("404")

    def put_object(self, Bucket, Key, Body, etag=None):
        item = {
            "Key": Key,
            "Body": Body,
            "Size": len(Body),
            "ETag": etag or f'"{_md5(Body)}"',
        }
        self._save(
            f"object-{_md5(Key.encode())}",
            {**item, "LastModified": datetime.now(timezone.utc)},
        )

    def head_object(self, Bucket, Key):
        for item in self.load(f"object-{_md5(Key.encode())}"):
            return item
        raise ClientError("404")

    def get_object(self, Bucket, Key, Range):
        first_byte, last_byte = map(int, Range.removeprefix("bytes=").split("-"))
        return {
            "Body": io.BytesIO(
                self.head_object(Bucket, Key)["Body"][first_byte : last_byte + 1]
            )
        }

    def delete_object(self, Bucket, Key):
        (self.folder / f"object-{_md5(Key.encode())}").unlink()

    def create_multipart_upload(self, Bucket, Key):
        upload_id = uuid.uuid4().hex
        self._save(f"upload-{upload_id}", Key)
        return {"UploadId": upload_id}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        self._require_open(Key, UploadId)
        part = {
            "PartNumber": PartNumber,
            "ETag": f'"{_md5(Body)}"',
            "Size": len(Body),
            "Body": Body,
        }
        self._save(f"part-{UploadId}-{PartNumber:05d}", part)
        return part

    def list_parts(self, Bucket, Key, UploadId, PartNumberMarker):
        self._require_open(Key, UploadId)
        parts = [
            part
            for part in self.load(f"part-{UploadId}-*")
            if part["PartNumber"] > PartNumberMarker
        ]
        return (
            {"Parts": parts[:PAGE_SIZE], "IsTruncated": len(parts) > PAGE_SIZE}
            if parts
            else {}
        )

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        self._require_open(Key, UploadId)
        uploaded = {
            (part["PartNumber"], part["ETag"]): part["Body"]
            for part in self.load(f"part-{UploadId}-*")
        }
        requested = [
            (part["PartNumber"], part["ETag"]) for part in MultipartUpload["Parts"]
        ]
        if requested != sorted(requested) or not set(requested) <= set(uploaded):
            raise ClientError("InvalidPart")
        digests = b"".join(hashlib.md5(uploaded[part]).digest() for part in requested)
        self.put_object(
            Bucket,
            Key,
            b"".join(map(uploaded.get, requested)),
            f'"{_md5(digests)}-{len(requested)}"',
        )
        return self.abort_multipart_upload(Bucket, Key, UploadId)

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        self._require_open(Key, UploadId)
        self._save(f"upload-{UploadId}", None)
        return {}

    def list_objects_v2(
        self, Bucket, Prefix, Delimiter="\0", StartAfter="", ContinuationToken=""
    ):
        entries = {}
        for item in self.load("object-*"):
            if item["Key"].startswith(Prefix) and item["Key"] > StartAfter:
                head, separator, _ = item["Key"][len(Prefix) :].partition(Delimiter)
                name = Prefix + head + separator
                entries[name] = (
                    ("CommonPrefixes", {"Prefix": name})
                    if separator
                    else ("Contents", item)
                )
        names = sorted(name for name in entries if name > ContinuationToken)
        page = {"IsTruncated": len(names) > PAGE_SIZE}
        for name in names[:PAGE_SIZE]:
            section, entry = entries[name]
            page.setdefault(section, []).append(entry)
            page["NextContinuationToken"] = name
        return page

    def load(self, pattern):
        return [
            pickle.loads(path.read_bytes())
            for path in sorted(self.folder.glob(pattern))
        ]

    def _save(self, name, value):
        staging_path = self.folder / f"staged-{uuid.uuid4().hex}"
        staging_path.write_bytes(pickle.dumps(value))
        staging_path.replace(self.folder / name)

    def _require_open(self, key, upload_id):
        if self.load(f"upload-{upload_id}") != [key]:
            raise ClientError("NoSuchUpload")


def _md5(data):
    return hashlib.md5(data).hexdigest()
