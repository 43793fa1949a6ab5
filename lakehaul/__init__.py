"""Spark-based bulk upload of mounted directory trees to object storage, with related analytics."""

import sys

from pyspark import cloudpickle

from lakehaul.commands.browse import logs, ls, summarise_logs
from lakehaul.commands.handover import adopt_checkpoints, resume_sessions
from lakehaul.commands.repair import repair, verify
from lakehaul.commands.status import cleanup_sessions, status
from lakehaul.commands.upload import cancel, upload, upload_until_done
from lakehaul.session import build_session
from lakehaul.sources.tree import scan_files
from lakehaul.stores import FolderStore, S3Store, Store, StoreError, list_objects
from lakehaul.streaming.watch import watch_run
from lakehaul.transfer.dry_run import DryRun
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.probe import probe_link, probe_links
from lakehaul.transfer.run import Run
from lakehaul.transfer.state import StateFolder

__version__ = "0.1.0"

__all__ = [
    "DryRun",
    "FolderStore",
    "Run",
    "S3Store",
    "StateFolder",
    "Store",
    "StoreError",
    "UploadOptions",
    "adopt_checkpoints",
    "build_session",
    "cancel",
    "cleanup_sessions",
    "list_objects",
    "logs",
    "ls",
    "probe_link",
    "probe_links",
    "repair",
    "resume_sessions",
    "scan_files",
    "status",
    "summarise_logs",
    "upload",
    "upload_until_done",
    "verify",
    "watch_run",
]

# Pickle helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
