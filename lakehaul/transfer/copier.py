"""Copy files to a store in three Spark stages: open uploads, send bytes, complete uploads.

Only names and byte ranges are shuffled. A task reads each range from the mounted source and writes
it directly to the store, so the chunks of a large file are distributed across all tasks. A stage has
at most ``concurrency`` tasks, which share that many threads in total, so the limit holds on a
cluster of any size. Every stage is lazy and has side effects: write its result before the next
stage reads it.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    expr,
    greatest,
    inline_outer,
    lit,
    when,
)

from lakehaul.defaults import CONCURRENCY
from lakehaul.functions.chunks import chunk_length
from lakehaul.functions.columns import coalesce_zero
from lakehaul.operators.chunks import (
    missing_chunk_numbers,
    route_transfers,
    with_ranges,
)
from lakehaul.schemas import CHUNKS
from lakehaul.sources.mounted import read_range
from lakehaul.sources.requests import Request, map_requests, task_count
from lakehaul.sources.task_files import resolve_task_path
from lakehaul.storage import save_table
from lakehaul.stores import Chunk, Store
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.reporting import FILE_COLUMNS, ProgressReporter, read_samples

RECEIPTS = """
    object_key string, upload_id string, chunk_no int, offset_bytes bigint, length_bytes bigint,
    etag string, resumed boolean, started_at timestamp, ended_at timestamp, error_text string
"""


@dataclass(frozen=True)
class Copier:
    """Uploads files described by ``FILE_COLUMNS`` to ``store``, using ``tasks`` tasks per stage."""

    store: Store
    chunk_bytes: int
    concurrency: int
    tasks: int
    reporter: ProgressReporter

    @classmethod
    def sized_for(
        cls,
        spark: SparkSession,
        store: Store,
        options: UploadOptions,
        reporter: ProgressReporter,
        requests: int,
        byte_count: int,
    ) -> "Copier":
        """Create a copier with a task count sized to the workload and capped by the concurrency limit."""
        num_tasks = min(
            task_count(spark, requests, byte_count),
            spark.sparkContext.defaultParallelism,
        )
        return cls(
            store,
            options.chunk_bytes,
            options.concurrency,
            min(num_tasks, options.concurrency),
            reporter,
        )

    def recording_in(self, journal_step_dir: str) -> "Copier":
        """Return a copy of this copier whose tasks also record each finished file in a journal step."""
        return replace(
            self, reporter=replace(self.reporter, finished_dir=journal_step_dir)
        )

    def open_uploads(self, files: DataFrame) -> DataFrame:
        """Start or resume a multipart upload per file, adding its ``upload_id`` and stored ``chunks``.

        An existing upload is reused if the store still has it. A file that would exceed the store's
        chunk limit fails here, before any data is sent.
        """
        repartitioned_df = files.select(*FILE_COLUMNS, "upload_id").repartition(
            self.tasks, "object_key"
        )
        return self._call(
            repartitioned_df, self._open, f"upload_id string, chunks {CHUNKS}"
        )

    def send(
        self, single_part_df: DataFrame, multipart_df: DataFrame | None
    ) -> DataFrame:
        """Upload the single-part files and the missing chunks of the open multipart uploads.

        Returns one receipt per single-part file or chunk, with its byte range, timestamps and any error.
        Chunks that were already stored are not sent again and are marked ``resumed``.
        """
        ranges_df = single_part_df.selectExpr(
            *FILE_COLUMNS,
            "string(NULL) AS upload_id",
            "int(NULL) AS chunk_no",
            "0L AS offset_bytes",
            "size_bytes AS length_bytes",
            "string(NULL) AS etag",
            "string(NULL) AS error_text",
        )
        if multipart_df is not None:
            ranges_df = ranges_df.union(
                self._chunk_ranges(multipart_df).select(*ranges_df.columns)
            )
        repartitioned_df = ranges_df.repartition(
            self.tasks, "object_key", "chunk_no"
        ).selectExpr(
            "*",
            "etag IS NOT NULL AS resumed",
            "unix_micros(modified_at) AS modified_us",
        )
        return self._call(
            repartitioned_df, self._send, "etag string", self.reporter.sent
        ).drop("modified_us")

    def finish(self, receipts_df: DataFrame) -> DataFrame:
        """Complete each multipart upload whose chunks all succeeded, and return one result per file."""
        chunk_expr = "if(etag IS NOT NULL, struct(chunk_no, etag, length_bytes AS size_bytes), NULL)"
        files_df = (
            receipts_df.repartition(self.tasks, "object_key")
            .groupBy(*FILE_COLUMNS, "upload_id")
            .agg(
                expr(f"sort_array(collect_list({chunk_expr})) AS chunks"),
                expr(
                    "sum(if(error_text IS NULL, length_bytes, 0)) AS transferred_bytes"
                ),
                expr("sum(if(resumed, length_bytes, 0)) AS resumed_bytes"),
                expr("min(started_at) AS first_sent_at"),
                expr("max(ended_at) AS last_sent_at"),
                expr("min(error_text) AS error_text"),
            )
        )
        return self._call(
            files_df, self._complete, "", self.reporter.completed
        ).selectExpr(
            *FILE_COLUMNS,
            "if(error_text IS NULL, 'done', 'failed') AS status",
            "transferred_bytes",
            "resumed_bytes",
            "upload_id",
            "chunks",
            "first_sent_at AS started_at",
            "if(upload_id IS NULL, last_sent_at, ended_at) AS ended_at",
            "error_text",
        )

    def _chunk_ranges(self, multipart_df: DataFrame) -> DataFrame:
        """Explode multipart uploads into one row per chunk, with an etag if the chunk is already stored.

        A stored chunk whose size differs from the planned size is treated as missing. A file whose
        upload could not be opened keeps one row to propagate its error.
        """

        def has_expected_size(chunk: Column) -> Column:
            expected_bytes = chunk_length(
                chunk["chunk_no"], "size_bytes", "chunk_bytes"
            )
            return chunk["size_bytes"] == expected_bytes

        with_chunk_size_df = multipart_df.withColumn(
            "chunk_bytes", lit(self.chunk_bytes).cast("bigint")
        )
        valid_chunks_df = with_chunk_size_df.withColumn(
            "chunks", F.filter("chunks", has_expected_size)
        )
        # arrays_zip pads the shorter array with nulls, so missing chunks get a null etag.
        chunks = arrays_zip(
            concat("chunks.chunk_no", missing_chunk_numbers()), "chunks.etag"
        )
        exploded_chunks = inline_outer(when(col("error_text").isNull(), chunks))
        return with_ranges(
            valid_chunks_df.select("*", exploded_chunks.alias("chunk_no", "etag"))
        )

    def _call(
        self,
        rows: DataFrame,
        request_fn: Request,
        result_schema: str,
        report: Callable[[pa.RecordBatch], None] | None = None,
    ) -> DataFrame:
        return map_requests(
            rows,
            request_fn,
            result_schema,
            threads=self.concurrency,
            shared_by=self.tasks,
            report=report,
        )

    def _open(
        self, object_key: str, size_bytes: int, upload_id: str | None
    ) -> dict[str, Any]:
        self.reporter.ensure_running()
        self.store.check_chunking(object_key, size_bytes, self.chunk_bytes)
        stored_chunks = (
            self.store.list_chunks(object_key, upload_id) if upload_id else None
        )
        if stored_chunks is None:
            return {"upload_id": self.store.begin(object_key), "chunks": []}
        return {"chunks": stored_chunks}

    def _send(
        self,
        object_key: str,
        local_path: str,
        size_bytes: int,
        modified_us: int | None,
        upload_id: str | None,
        chunk_no: int | None,
        offset_bytes: int,
        length_bytes: int,
        etag: str | None,
        error_text: str | None,
    ) -> dict[str, str] | None:
        if etag is not None or error_text is not None:
            return None
        self.reporter.ensure_running()
        if upload_id is None:
            self.store.put(
                object_key, read_range(local_path, 0, size_bytes, size_bytes)
            )
            return None
        # Chunks are read at different times, so each read checks that the file is unchanged since the scan.
        data = read_range(
            local_path, offset_bytes, length_bytes, size_bytes, modified_us
        )
        return {
            "etag": self.store.put_chunk(
                object_key, upload_id, chunk_no, offset_bytes, data
            )
        }

    def _complete(
        self,
        object_key: str,
        upload_id: str | None,
        chunks: list,
        error_text: str | None,
    ) -> None:
        if upload_id is not None and error_text is None:
            self.store.complete(
                object_key, upload_id, [Chunk(**chunk) for chunk in chunks]
            )


class CopyResult(NamedTuple):
    """The persisted output of a copy: one result per file, and one receipt and sample per request."""

    results: DataFrame
    receipts: DataFrame
    samples: DataFrame


def copy_files(
    files: DataFrame,
    store: Store,
    out_dir: str,
    options: UploadOptions = UploadOptions(),
) -> CopyResult:
    """Copy the files in a manifest without an upload session and write the results to ``out_dir``.

    The manifest must have one row per key. A file with an ``upload_id`` resumes that upload if the
    store still has it.
    """
    spark = files.sparkSession
    if "upload_id" not in files.columns:
        files = files.withColumn("upload_id", lit(None).cast("string"))
    routed_df = route_transfers(
        files.withColumn("chunk_bytes", lit(options.chunk_bytes))
    )
    request_count, total_bytes = routed_df.agg(
        coalesce_zero(F.sum(greatest("chunk_count", lit(1)))),
        coalesce_zero(F.sum("size_bytes")),
    ).first()
    reporter = ProgressReporter(
        out_dir, time.time_ns() // 1000, resolve_task_path(spark, f"{out_dir}/samples")
    )
    copier = Copier.sized_for(
        spark, store, options, reporter, request_count, total_bytes
    )

    multipart_df = save_table(
        copier.open_uploads(routed_df.filter("route = 'multipart'")),
        f"{out_dir}/uploads",
    )
    receipts_df = save_table(
        copier.send(routed_df.filter("route = 'single'"), multipart_df),
        f"{out_dir}/receipts",
    )
    return CopyResult(
        save_table(copier.finish(receipts_df), f"{out_dir}/results"),
        receipts_df,
        read_samples(spark, f"{out_dir}/samples"),
    )


def abort_uploads(
    uploads_df: DataFrame, store: Store, concurrency: int = CONCURRENCY
) -> DataFrame:
    """Abort each upload by ``object_key`` and ``upload_id``; ``aborted`` is true if it was still open."""
    num_tasks = min(
        uploads_df.sparkSession.sparkContext.defaultParallelism, concurrency
    )
    repartitioned_df = uploads_df.repartition(num_tasks, "upload_id")
    abort_fn = partial(_abort_upload, store)
    return map_requests(
        repartitioned_df,
        abort_fn,
        "aborted boolean",
        threads=concurrency,
        shared_by=num_tasks,
    )


def _abort_upload(store: Store, object_key: str, upload_id: str) -> dict[str, bool]:
    return {"aborted": store.abort(object_key, upload_id)}
