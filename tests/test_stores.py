"""Contract tests for the store behaviour that uploads rely on, run against folder and S3 stores."""

import pickle
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from lakehaul import (
    FolderStore,
    S3Store,
    StoreError,
    UploadOptions,
    list_objects,
    ls,
    upload,
)
from lakehaul.sources.crawl import BUDGET_SETTING
from lakehaul.stores import Chunk
from tests.fake_s3 import ClientError, FakeS3Store
from tests.support import read_tree, settings, to_sorted_tuples, write_tree


@pytest.fixture(params=[FolderStore, FakeS3Store])
def store(request, tmp_path):
    return request.param(tmp_path / "bucket")


def contents(store):
    return (
        store.contents()
        if isinstance(store, FakeS3Store)
        else read_tree(Path(store.root, "objects"))
    )


def test_multipart_upload_accepts_duplicate_and_out_of_order_chunks(store):
    body = b"0123456789abc"
    upload_id = store.begin("k")
    assert store.list_chunks("k", upload_id) == []
    for chunk_no in (5, 2, 1, 2, 4, 3):
        offset = (chunk_no - 1) * 3
        store.put_chunk("k", upload_id, chunk_no, offset, body[offset : offset + 3])
    chunks = store.list_chunks("k", upload_id)
    assert [(chunk.chunk_no, chunk.size_bytes) for chunk in chunks] == list(
        enumerate([3, 3, 3, 3, 1], 1)
    )
    assert store.list_chunks("other key", upload_id) is None
    assert contents(store) == {}

    store.complete("k", upload_id, chunks)
    store.complete("k", upload_id, chunks)
    assert contents(store) == {"k": body}
    assert store.list_chunks("k", upload_id) is None


def test_reads_byte_ranges_and_time_put_leaves_no_object(store):
    store.put("k", b"0123456789")
    assert (store.read("k", 0, 1), store.read("k", 7, 3)) == (b"0", b"789")
    assert store.time_put(100) > 0
    assert contents(store) == {"k": b"0123456789"}


def test_chunk_limit_applies_only_to_s3_and_fails_before_transfer(
    spark, store, tmp_path
):
    body = bytes(range(73)) * 137
    roots = [write_tree(tmp_path / "source", {"large": body})]
    result = (
        upload(
            spark, roots, store, str(tmp_path / "state"), UploadOptions(chunk_bytes=1)
        )
        .results()
        .first()
    )
    if isinstance(store, FolderStore):
        assert len(result.chunks) == 10_001 and contents(store) == {"large": body}
    else:
        assert (
            "more than 10000 chunks" in result.error_text
            and list(store.folder.iterdir()) == []
        )


def test_complete_fails_on_etag_mismatch_or_after_abort(store):
    store.put("k", b"old")
    upload_id = store.begin("k")
    etag = store.put_chunk("k", upload_id, 1, 0, b"new")
    with pytest.raises((StoreError, ClientError)):
        store.complete("k", upload_id, [Chunk(1, "00", 3)])
    assert store.abort("k", upload_id) and not store.abort("k", upload_id)
    with pytest.raises(StoreError):
        store.complete("k", upload_id, [Chunk(1, etag, 3)])
    assert contents(store) == {"k": b"old"}


@pytest.mark.parametrize(
    "prefix", ["", "corpus", "corpus/", "corpus/in", "nothing/here", "../"]
)
def test_list_objects_matches_prefix_literally(spark, store, prefix):
    keys = [
        "corpus/.hidden",
        "corpus/in/deep/_a",
        "corpus/index\n",
        "corpus/📁",
        "corpus-old/a",
        "Corpus",
    ]
    for key in keys:
        store.put(key, b"x" * (len(key) % 3))
    store.put_chunk("corpus/open", store.begin("corpus/open"), 1, 0, b"unfinished")
    objects_df = list_objects(spark, store, prefix).filter("last_modified IS NOT NULL")
    expected = sorted((key, len(key) % 3) for key in keys if key.startswith(prefix))
    assert to_sorted_tuples(objects_df, "object_key", "size_bytes") == expected


def test_parallel_listing_of_flat_prefix_returns_each_key_once(spark, store):
    keys = [f"flat/frame_{i:04d}" for i in range(0, 2000, 17)]
    keys += [
        "flat/frame_01",
        "flat/frame_02/inner",
        "flat/g",
        "flat/z/inner",
        "flat/é",
        "flat/A",
    ]
    for key in keys:
        store.put(key, b"")
    with settings(spark, {BUDGET_SETTING: 10}):
        objects_df = list_objects(spark, store)
    assert to_sorted_tuples(objects_df, "object_key") == [
        (key,) for key in sorted(keys)
    ]
    assert objects_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_ls_returns_sorted_keys_up_to_limit(spark, store):
    for key in ("p/c", "p/B", "p/a", "q"):
        store.put(key, bytes(1280))
    rows = (
        ls(spark, store, "p/", limit=2)
        .select("position", "object_key", "size_human")
        .collect()
    )
    assert rows == [(1, "p/B", "1.2 KB"), (2, "p/a", "1.2 KB")]


def test_s3_listing_stops_at_limit(spark, tmp_path):
    store = FakeS3Store(tmp_path)
    keys = [f"{prefix}/{i}" for prefix in "abc" for i in range(3)]
    for key in keys:
        store.put(key, b"")
    assert to_sorted_tuples(list_objects(spark, store, limit=4), "object_key") == [
        (key,) for key in keys[:4]
    ]


def test_upload_writes_objects_and_rerun_skips_existing(spark, store, tmp_path):
    files = {"empty": b"", "sub/large": bytes(range(100))}
    options = UploadOptions(prefix="/p", chunk_bytes=8, skip_existing=True)
    upload_args = (
        spark,
        [write_tree(tmp_path / "source", files)],
        store,
        str(tmp_path / "state"),
        options,
    )
    assert upload(*upload_args).totals["done_files"] == 2
    assert contents(store) == {f"p/{path}": body for path, body in files.items()}
    rerun_totals = upload(*upload_args).totals
    assert (rerun_totals["skipped_files"], rerun_totals["transferred_bytes"]) == (2, 0)


@pytest.mark.parametrize("key", ["../outside", "a//b", "a/./b", "", "/absolute"])
def test_folder_store_rejects_keys_that_are_not_normalised_relative_paths(
    tmp_path, key
):
    with pytest.raises(StoreError):
        FolderStore(tmp_path / "bucket").put(key, b"x")
    assert read_tree(tmp_path) == {}


def test_upload_fails_before_writing_when_bucket_is_unreachable(spark, tmp_path):
    root = write_tree(tmp_path / "source", {"a": b"x"})
    store = FakeS3Store(tmp_path / "s3", "other")
    with pytest.raises(StoreError, match="cannot reach s3://other"):
        upload(spark, [root], store, str(tmp_path / "state"))
    assert not (tmp_path / "state").exists()


@pytest.mark.parametrize(
    ("options", "client_arguments"),
    [
        ({}, {"endpoint_url": None, "verify": None}),
        (
            {"endpoint": "https://store.example.test", "verify_ssl": False},
            {"endpoint_url": "https://store.example.test", "verify": False},
        ),
    ],
)
def test_s3_store_forwards_options_and_excludes_client_from_pickle(
    monkeypatch, options, client_arguments
):
    boto3 = Mock()
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    store = S3Store("bucket", region="eu-north-1", profile="movers", **options)
    store.check()
    boto3.Session.assert_called_once_with(
        profile_name="movers", region_name="eu-north-1"
    )
    boto3.Session().client.assert_called_once_with("s3", **client_arguments)
    assert pickle.loads(pickle.dumps(store)).bucket == "bucket"
