"""Upload files incrementally as they arrive, instead of rescanning entire directory trees."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from lakehaul.operators.manifest import build_keys, filter_globs, kept_files
from lakehaul.sources.requests import map_requests
from lakehaul.stores import Chunk, Store
from lakehaul.streaming.live_table import (
    LiveTable,
    StreamJob,
    get_batch_keys,
    upsert_by_key,
)
from lakehaul.transfer.options import UploadOptions

_LEDGER_SCHEMA = """
    object_key string, root_idx int, file_id bigint, size_bytes bigint, done boolean,
    ended_at timestamp, error_text string
"""


def stream_upload_arrivals(
    files: DataFrame,
    folder: str,
    store: Store,
    options: UploadOptions = UploadOptions(),
) -> StreamJob:
    """Upload incoming ``schemas.FILE_BODIES`` rows to ``store`` and upsert their status into a ledger.

    Duplicate keys resolve to the highest ``root_idx``, then the highest ``file_id``, regardless of
    arrival order. A failed upload is recorded with its error and retried if the file arrives again.
    """
    store.check()
    ledger = LiveTable(
        files.sparkSession,
        f"{folder}/ledger",
        _LEDGER_SCHEMA,
        upsert_by_key("object_key"),
    )
    precedence = struct("root_idx", "file_id")
    num_partitions = min(
        files.sparkSession.sparkContext.defaultParallelism, options.concurrency
    )

    def upload_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = ledger.read(batch_id, get_batch_keys(batch_df, "object_key"))
        pending_ids_df = (
            batch_df.groupBy("object_key")
            .agg(F.max(precedence).alias("winner"))
            .join(
                ledger_df.select("object_key", precedence.alias("held"), "done"),
                "object_key",
                "left",
            )
            .filter("held IS NULL OR winner > held OR (winner = held AND NOT done)")
            .select("winner.file_id")
        )
        results_df = map_requests(
            batch_df.join(pending_ids_df, "file_id", "left_semi").repartition(
                num_partitions, "file_id"
            ),
            partial(_upload_body, store, options.chunk_bytes),
            threads=options.concurrency,
            shared_by=num_partitions,
            consumes=["body"],
        )
        ledger.commit(
            results_df.withColumn("done", col("error_text").isNull()), batch_id
        )

    filtered_df = (
        files.withColumn("size_bytes", octet_length("body").cast("bigint"))
        .transform(filter_globs, options.include, options.exclude)
        .transform(kept_files)
        .transform(build_keys, options.prefix)
    )
    return StreamJob.per_batch(
        filtered_df.drop("rel_path"), folder, upload_batch, ledger.read
    )


def _upload_body(store: Store, chunk_bytes: int, object_key: str, body: bytes) -> None:
    if len(body) < chunk_bytes:
        store.put(object_key, body)
        return
    store.check_chunking(object_key, len(body), chunk_bytes)
    upload_id = store.begin(object_key)
    try:
        chunks = []
        for chunk_no, offset in enumerate(range(0, len(body), chunk_bytes), start=1):
            data = body[offset : offset + chunk_bytes]
            etag = store.put_chunk(object_key, upload_id, chunk_no, offset, data)
            chunks.append(Chunk(chunk_no, etag, len(data)))
        store.complete(object_key, upload_id, chunks)
    except Exception:
        store.abort(object_key, upload_id)
        raise
