"""Destinations for uploads: S3-compatible buckets and mounted folders."""

from lakehaul.stores.base import Chunk, Store, StoreError, list_objects
from lakehaul.stores.folder import FolderStore
from lakehaul.stores.s3 import S3Store

__all__ = ["Chunk", "FolderStore", "S3Store", "Store", "StoreError", "list_objects"]
