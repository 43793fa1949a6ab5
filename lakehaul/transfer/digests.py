"""Checksums for verifying the contents of a destination folder."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakehaul.defaults import MIB
from lakehaul.operators.joins import spread
from lakehaul.sources.requests import map_requests
from lakehaul.storage import materialize
from lakehaul.stores import FolderStore, list_objects


def compute_object_digests(
    spark: SparkSession, store: FolderStore, prefix: str = ""
) -> DataFrame:
    """Return each object's ``object_key``, ``size_bytes`` and current ``md5`` (null if unreadable)."""
    objects_df = spread(
        list_objects(spark, store, prefix).select("object_key", "size_bytes"),
        "object_key",
    )
    digests_df = map_requests(objects_df, partial(_compute_md5, store), "md5 string")
    return materialize(digests_df.select(*objects_df.columns, "md5"))


def _compute_md5(store: FolderStore, object_key: str) -> dict[str, str]:
    digest = hashlib.md5(usedforsecurity=False)
    with open(store.object_path(object_key), "rb") as object_file:
        while block := object_file.read(MIB):
            digest.update(block)
    return {"md5": digest.hexdigest()}
