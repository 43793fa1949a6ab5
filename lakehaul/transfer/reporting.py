"""Progress reporting and cancellation checks for running upload tasks."""

import hashlib
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakehaul.defaults import CANCELLED_MESSAGE
from lakehaul.schemas import PROGRESS_SAMPLES
from lakehaul.sources.task_files import exists, publish
from lakehaul.storage import load_table

FILE_COLUMNS = ["object_key", "root_idx", "local_path", "size_bytes", "modified_at"]


@dataclass(frozen=True)
class ProgressReporter:
    """Writes a run's progress from inside its tasks, so it is visible before the stage completes.

    Attributes:
        samples_dir: Output directory for progress samples, one per successful single-part upload or chunk.
        finished_dir: Optional output directory for journal entries, one per fully uploaded file.
        stop_file: Optional cancellation marker. No new file or chunk is started once it exists.
    """

    run_id: str
    started_us: int
    samples_dir: str
    finished_dir: str | None = None
    stop_file: str | None = None

    def ensure_running(self) -> None:
        """Raise ``InterruptedError`` if cancellation has been requested."""
        if self.stop_file and exists(self.stop_file):
            raise InterruptedError(CANCELLED_MESSAGE)

    def sent(self, receipts: pa.RecordBatch) -> None:
        """Record progress for the successful single-part uploads and chunks in a batch of receipts."""
        succeeded = receipts.filter(receipts["error_text"].is_null())
        requests = zip(
            succeeded["object_key"].to_pylist(), succeeded["chunk_no"].to_pylist()
        )
        elapsed_us = pc.subtract(
            succeeded["ended_at"].cast(pa.int64()), self.started_us
        )
        samples = {
            "sample_id": pa.array(
                [self._sample_id(*request) for request in requests], pa.int64()
            ),
            "run_id": pa.repeat(self.run_id, len(succeeded)),
            "object_key": succeeded["object_key"],
            "t_us": pc.max_element_wise(elapsed_us, 0),
            "bytes_delta": succeeded["length_bytes"],
        }
        _append_parquet(pa.table(samples), self.samples_dir)
        self._finished(succeeded.filter(succeeded["upload_id"].is_null()))

    def completed(self, files: pa.RecordBatch) -> None:
        """Record the successfully completed multipart uploads in a batch."""
        self._finished(
            files.filter(
                pc.and_(files["error_text"].is_null(), files["upload_id"].is_valid())
            )
        )

    def _finished(self, files: pa.RecordBatch) -> None:
        if self.finished_dir:
            file_columns = {
                name: files[name]
                for name in (*FILE_COLUMNS, "upload_id", "started_at", "ended_at")
            }
            run_columns = {
                "run_id": pa.repeat(self.run_id, len(files)),
                "done": pa.repeat(True, len(files)),
            }
            _append_parquet(pa.table(file_columns | run_columns), self.finished_dir)

    def _sample_id(self, object_key: str, chunk_no: int | None) -> int:
        """Return a deterministic request ID, so samples from retried tasks can be deduplicated."""
        digest = hashlib.blake2b(
            f"{self.run_id}/{chunk_no}/{object_key}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, "little", signed=True)


def read_samples(spark: SparkSession, samples_dir: str) -> DataFrame:
    """Read the progress samples written so far, deduplicated by ``sample_id``."""
    return load_table(spark, samples_dir, PROGRESS_SAMPLES).dropDuplicates(
        ["sample_id"]
    )


def _append_parquet(table: pa.Table, output_dir: str) -> None:
    if len(table):
        with publish(f"{output_dir}/{uuid.uuid4().hex}.parquet") as stream:
            pq.write_table(table, stream)
