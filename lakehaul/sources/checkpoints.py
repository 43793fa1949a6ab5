"""Read folders of JSON checkpoint documents and import them into tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from lakehaul.operators.checkpoints import (
    CHECKPOINT_SUFFIX,
    SESSION_COLUMNS,
    parse_checkpoint_entries,
)
from lakehaul.sources.requests import map_requests, task_count
from lakehaul.sources.tree import scan_files
from lakehaul.storage import materialize, save_table


class CheckpointTables(NamedTuple):
    """Valid checkpoints as three tables that join on ``file_name`` and ``object_key``."""

    sessions: DataFrame
    ledger: DataFrame
    chunks: DataFrame


def read_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``body`` of each ``.json`` file in a mounted folder, non-recursively.

    Hidden and empty files are included. An unreadable file has a null body and is treated as corrupt.
    """
    files = scan_files(spark, [folder], recursive=False)
    documents = files.filter(col("rel_path").endswith(CHECKPOINT_SUFFIX))
    count, total_bytes = documents.agg(F.count("*"), F.sum("size_bytes")).first()
    repartitioned = documents.repartition(
        task_count(spark, count, total_bytes or 0), "rel_path"
    )
    bodies = map_requests(repartitioned, _read_document, "body string", batch_rows=32)
    return bodies.select(col("rel_path").alias("file_name"), "body")


def import_checkpoints(documents: DataFrame, out_dir: str) -> CheckpointTables:
    """Write the valid documents as tables in a new folder. Corrupt documents are dropped entirely."""
    entries = materialize(parse_checkpoint_entries(documents))
    ledger = entries.filter("object_key IS NOT NULL").drop(
        "bucket_name", "key_prefix", "created_at"
    )
    chunks = ledger.select(
        "file_name", "session_id", "object_key", "upload_id", inline("chunks")
    )
    return CheckpointTables(
        save_table(entries.select(*SESSION_COLUMNS).distinct(), f"{out_dir}/sessions"),
        save_table(ledger, f"{out_dir}/ledger"),
        save_table(chunks, f"{out_dir}/chunks"),
    )


def _read_document(local_path: str) -> dict[str, str]:
    with open(local_path, encoding="utf-8", newline="") as document:
        return {"body": document.read()}
