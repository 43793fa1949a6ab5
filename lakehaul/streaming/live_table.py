"""Merge-on-read Parquet tables updated once per micro-batch, and a wrapper for their streaming jobs."""

import re
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakehaul import storage
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ordering import top_n_per_group

MergeFunction = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_LATEST_EPOCH_FILE = "_LATEST_EPOCH"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table stored as one directory of changes per batch and merged by ``fold``.

    Write cost scales with the size of the changes, not the size of the table. A batch directory is
    visible only once it has a commit marker, and only one directory is read per batch, so readers
    never see partial or duplicate batches. Every ``snapshot_every`` batches, the table is compacted
    into a full snapshot that starts a new *epoch*. A read lists only one epoch's directory,
    regardless of how long the stream has run.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: MergeFunction
    snapshot_every: int = 32

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state just before the batch with ID ``before``.

        If ``keys_df`` is given (see :func:`get_batch_keys`), only matching rows are merged and returned.
        """
        changes_df = self.changes(before)
        if keys_df is not None:
            changes_df = join_lookup_table(
                changes_df, keys_df, keys_df.columns, "left_semi"
            )
        return self.fold(changes_df).select(*StructType.fromDDL(self.schema).names)

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the rows that :meth:`read` merges: the last snapshot and later changes, with ``batch_id``."""
        epoch = (
            self._latest_epoch() if before is None else before // self.snapshot_every
        )
        return self._read_epoch(epoch, before)

    def seed(self, df: DataFrame) -> None:
        """Give the table its content before the first batch, unless it already exists."""
        if not self._commits(self._latest_epoch()):
            self._write(df, 0, -1)

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes and return the saved rows. Must be called for every batch."""
        epoch, index_in_epoch = divmod(batch_id, self.snapshot_every)
        saved_df = self._write(df, epoch, batch_id)
        if index_in_epoch == self.snapshot_every - 1:
            snapshot_df = self.fold(self._read_epoch(epoch, None))
            self._write(
                snapshot_df.select(*StructType.fromDDL(self.schema).names),
                epoch + 1,
                batch_id,
            )
            storage.write_text(
                self.spark,
                f"{self.folder}/{_LATEST_EPOCH_FILE}",
                f"{epoch + 1}\n",
                replace=True,
            )
        return saved_df

    def obsolete_folders(self) -> list[str]:
        """List the epoch directories that no reader or replayed batch needs, for retention cleanup."""
        latest_epoch = self._latest_epoch()
        epoch_paths = storage.glob(self.spark, f"{self.folder}/epoch=*")
        return [
            path
            for path in epoch_paths
            if _parse_partition_value("epoch", path) < latest_epoch - 1
        ]

    def _read_epoch(self, epoch: int, before: int | None) -> DataFrame:
        commits = self._commits(epoch)
        paths = [
            path
            for batch_id, path in commits.items()
            if before is None or batch_id < before
        ]
        if not paths:
            return storage.create_empty_df(
                self.spark, f"{self.schema}, batch_id bigint"
            )
        reader = self.spark.read.schema(
            f"{self.schema}, batch_id bigint, commit string"
        )
        return (
            reader.option("basePath", f"{self.folder}/epoch={epoch}")
            .parquet(*paths)
            .drop("commit")
        )

    def _write(self, df: DataFrame, epoch: int, batch_id: int) -> DataFrame:
        path = (
            f"{self.folder}/epoch={epoch}/batch_id={batch_id}/commit={uuid.uuid4().hex}"
        )
        saved_df = storage.save_table(df, path)
        storage.touch(self.spark, f"{path}/{_COMMIT_MARKER}")
        return saved_df

    def _commits(self, epoch: int) -> dict[int, str]:
        """Map each batch ID in an epoch to a single committed directory."""
        markers = storage.glob(
            self.spark, f"{self.folder}/epoch={epoch}/*/*/{_COMMIT_MARKER}"
        )
        return {
            _parse_partition_value("batch_id", marker): marker.removesuffix(
                f"/{_COMMIT_MARKER}"
            )
            for marker in markers
        }

    def _latest_epoch(self) -> int:
        pointer_path = f"{self.folder}/{_LATEST_EPOCH_FILE}"
        if not storage.exists(self.spark, pointer_path):
            return 0
        try:
            return int(storage.read_text(self.spark, pointer_path))
        except (ValueError, Py4JJavaError):
            # The pointer file is being overwritten, or a crash left it incomplete.
            markers = storage.glob(self.spark, f"{self.folder}/*/*/*/{_COMMIT_MARKER}")
            return max(_parse_partition_value("epoch", marker) for marker in markers)


def _parse_partition_value(column_name: str, path: str) -> int:
    return int(re.findall(rf"/{column_name}=(-?\d+)", path)[-1])


def get_batch_keys(batch_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct keys in a batch, used to limit a table read to the affected rows."""
    return broadcast_if_small(batch_df.select(*key_cols).distinct())


def upsert_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function that keeps one row per key, taken from the latest batch with that key."""
    return lambda df: top_n_per_group(
        df, key_cols, ["batch_id"], 1, "_rank", reverse=True
    ).drop("_rank")


def overwrite_group_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function in which a batch's rows for a key replace all earlier rows for that key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_batch_df = df.groupBy(*key_cols).agg(F.max("batch_id").alias("batch_id"))
        return join_lookup_table(
            df, latest_batch_df, [*key_cols, "batch_id"], "left_semi"
        )

    return merge


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` function that returns its current result.

    ``state_partitions`` is fixed when the job first starts, so size it for the stream's eventual
    volume. It defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def per_batch(
        cls,
        stream_df: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], object],
        read: Callable[[], DataFrame],
    ) -> "StreamJob":
        """Create a job that passes each micro-batch's new or updated rows to ``process_batch``."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return cls(
            stream_df.sparkSession,
            writer.option("checkpointLocation", f"{folder}/progress"),
            read,
        )

    def start(
        self, interval: str = "10 seconds", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Run until the returned query is stopped."""
        return self._start(state_partitions, processingTime=interval)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self._start(state_partitions, availableNow=True).awaitTermination()

    def _start(
        self, state_partitions: int | None, **trigger_options: str | bool
    ) -> StreamingQuery:
        # State partitions have no per-query option, so override the session config, which the query copies on start.
        with _START_LOCK:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions
            )
            try:
                return self.writer.trigger(**trigger_options).start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
