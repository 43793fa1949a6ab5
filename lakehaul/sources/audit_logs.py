"""Readers and writers for folders of JSON Lines audit logs.

A log is either a ``.log`` file or a ``.log`` folder of part files read in path order; a running
upload appends to its log by adding parts. Spark's file sources skip empty files and some file names
and cannot open others, so executors list the logs directly and read them in byte ranges.
"""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    substr,
)

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.functions.columns import sum_if
from lakehaul.operators.audit_events import (
    ALL_FIELDS,
    LOG_SUFFIX,
    to_event_table,
    parse_events,
)
from lakehaul.operators.joins import spread
from lakehaul.operators.ordering import (
    apply_slice_offsets,
    with_sliced_running_aggregates,
    running_sum,
    with_running_aggregates,
)
from lakehaul.sources import task_files
from lakehaul.sources.crawl import ACTION_LIST, crawl
from lakehaul.sources.mounted import write_range
from lakehaul.sources.requests import execute_requests, flat_map_requests

RANGE_BYTES_SETTING = "spark.lakehaul.logRangeBytes"
DEFAULT_RANGE_BYTES = 16 * MIB

_PARTITION_PREFIX = "log_name="
_LINE_TAIL_BYTES = 1 << 14
# Log lines are a few hundred bytes, so each write task sorts about 10 MB regardless of total volume.
_LINES_PER_TASK = 1 << 15


class _LogEntry(NamedTuple):
    path: str
    todo: str | None
    log_name: str | None = None
    part: str = ""
    size_bytes: int | None = None
    modified_at: int | None = None


_LOG_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "todo": pa.string(),
        "log_name": pa.string(),
        "part": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List ``log_name``, ``size_bytes`` and ``modified_at`` of all logs, even empty ones, without opening them."""
    files = _list_log_files(spark, folder, None).groupBy("log_name")
    return files.agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def read_log_lines(
    spark: SparkSession, folder: str, log_name: str | None = None
) -> DataFrame:
    """Read the lines of one or all logs as ``schemas.AUDIT_LINES`` for the audit operators."""
    lines = _read_numbered_lines(
        _list_log_files(spark, folder, log_name), lambda lines: lines
    )
    return lines.select("log_name", "line_no", "line_text")


def read_audit_logs(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = ALL_FIELDS,
    log_name: str | None = None,
) -> DataFrame:
    """Read the events of one or all logs. ``line_no`` numbers each log's events from 1 in file order."""
    return _read_numbered_lines(
        _list_log_files(spark, folder, log_name),
        lambda lines: parse_events(lines, fields),
    )


def read_run_logs(
    log_names: DataFrame, folder: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Like :func:`read_audit_logs`, but list and read only the named logs, each a folder of parts."""
    root_path = task_files.resolve_task_path(log_names.sparkSession, folder)
    schema = "path string, log_name string, part string, size_bytes bigint"
    files = flat_map_requests(
        log_names.select("log_name"), partial(_list_parts, root_path), schema
    )
    return _read_numbered_lines(files, lambda lines: parse_events(lines, fields))


def import_audit_logs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the events of all logs as a table with the fields of every event type."""
    return storage.save_table(to_event_table(read_audit_logs(spark, folder)), out_dir)


def write_logs(
    lines: DataFrame, folder: str, order_by: Sequence[str], *, distinct: bool = False
) -> None:
    """Write the ``line_text`` of each ``log_name`` to a new folder, sorted by ``order_by``.

    Output is staged and renamed to ``folder`` only when complete. On a mounted file system each log
    is a single file: a running sum assigns each line its byte offset, so tasks write a large file in
    parallel and task retries are idempotent. File systems without random-access writes get a folder
    of ordered part files per log. With ``distinct``, rows are deduplicated on all columns.
    """
    spark = lines.sparkSession
    with storage.staged_folder(spark, folder) as staging_dir:
        mounted_dir = storage.mounted_path(spark, staging_dir)
        if mounted_dir is None:
            lines = lines.distinct() if distinct else lines
            ordered = lines.orderBy("log_name", *order_by).select(
                "log_name", "line_text"
            )
            ordered.write.mode("append").partitionBy("log_name").text(staging_dir)
            return
        encoded = lines.withColumn(
            "data", concat("line_text", lit("\n")).cast("binary")
        )
        with_offsets = with_running_aggregates(
            encoded.drop("line_text"),
            ["log_name"],
            order_by,
            distinct=distinct,
            rows_per_task=_LINES_PER_TASK,
            end=running_sum(octet_length("data")),
        )
        ranges = with_offsets.selectExpr(
            "log_name", "end - octet_length(data) AS start", "end", "data"
        )
        ranges.mapInArrow(
            partial(_write_line_batches, mounted_dir), "lines bigint"
        ).agg(F.sum("lines")).first()


def add_logs(lines: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Like :func:`write_logs`, but add new logs to a folder that may already contain others."""
    spark = lines.sparkSession
    with storage.temporary_folder(spark, "new-logs", parent=folder) as temp_dir:
        write_logs(lines, f"{temp_dir}/logs", order_by)
        rel_path_start = (
            len(task_files.resolve_task_path(spark, f"{temp_dir}/logs")) + 1
        )
        target = concat(
            lit(task_files.resolve_task_path(spark, folder)),
            substr("path", lit(rel_path_start)),
        )
        moves = _list_log_files(spark, f"{temp_dir}/logs", None).select(
            "path", target.alias("target")
        )
        execute_requests(spread(moves, "path"), _move_if_absent)


def append_to_logs(
    lines: DataFrame, next_parts: DataFrame, folder: str, order_by: Sequence[str]
) -> None:
    """Append lines to logs stored as folders. ``next_parts`` maps each ``log_name`` to its ``next_part``."""
    spark = lines.sparkSession
    with storage.temporary_folder(spark, "new-parts", parent=folder) as temp_dir:
        write_logs(lines, f"{temp_dir}/logs", order_by)
        root_path = lit(task_files.resolve_task_path(spark, folder))
        target = concat(
            concat_ws("/", root_path, "log_name", "next_part"), "part"
        ).alias("target")
        moves = (
            _list_log_files(spark, f"{temp_dir}/logs", None)
            .join(next_parts, "log_name")
            .select("path", target)
        )
        execute_requests(spread(moves, "path"), _move_if_absent)


def export_audit_json(events: DataFrame, folder: str) -> None:
    """Export events as clean JSON Lines, one file per log, for external tools.

    The source text is exported, so unknown, null and mistyped fields are preserved as logged.
    Redelivered events are deduplicated.
    """
    trimmed_text = btrim("line_text", lit(" \t\r"))
    # Lines that differ only in leading or trailing whitespace are not duplicates.
    padding = replace("line_text", trimmed_text, lit("|"))
    lines = events.select(
        "log_name", "line_no", trimmed_text.alias("line_text"), padding.alias("padding")
    )
    write_logs(lines, folder, ["line_no"], distinct=True)


def _write_line_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each contiguous block of lines with a single call."""
    for batch in batches:
        names = batch["log_name"]
        starts = batch["start"].to_numpy()
        same_log = pc.equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(~same_log | (starts[1:] != batch["end"].to_numpy()[:-1])) + 1
        )
        for first, stop in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            if "/" in (name := names[first].as_py()):
                raise ValueError(
                    f"A log's name must be a plain file name, not {name!r}."
                )
            data = b"".join(batch["data"][first:stop].to_numpy(zero_copy_only=False))
            write_range(
                os.path.join(folder, name), int(starts[first]), data, create=True
            )
        yield pa.record_batch({"lines": [batch.num_rows]})


def _move_if_absent(path: str, target: str) -> None:
    if not task_files.exists(target):
        task_files.move(path, target)


def _list_log_files(
    spark: SparkSession, folder: str, log_name: str | None
) -> DataFrame:
    root = _LogEntry(task_files.resolve_task_path(spark, folder), ACTION_LIST)
    return crawl(
        spark, [root], partial(_expand_log_folder, log_name), _LOG_ENTRY_SCHEMA
    )


def _list_parts(folder: str, log_name: str) -> dict:
    stack = [_LogEntry(f"{folder}/{log_name}", ACTION_LIST, log_name)]
    files = []
    while stack:
        if (entry := stack.pop()).todo:
            stack.extend(_expand_log_folder(log_name, entry))
        else:
            files.append((entry.path, log_name, entry.part, entry.size_bytes))
    return {"found": files}


def _expand_log_folder(wanted: str | None, folder: _LogEntry) -> Iterator[_LogEntry]:
    if not task_files.exists(folder.path):
        return
    for name, info in task_files.list_folder(folder.path).items():
        is_folder = info.type == FileType.Directory
        if folder.log_name is None:
            is_partition = is_folder and name.startswith(_PARTITION_PREFIX)
            log_name = (
                unquote(name.removeprefix(_PARTITION_PREFIX)) if is_partition else name
            )
            part = ""
            is_included = log_name.endswith(LOG_SUFFIX) and wanted in (None, log_name)
        else:
            # Inside a log, names starting with "." or "_" are marker files or in-progress writes.
            log_name = folder.log_name
            part = f"{folder.part}/{name}"
            is_included = not name.startswith((".", "_"))
        if is_included and is_folder:
            yield _LogEntry(f"{folder.path}/{name}", ACTION_LIST, log_name, part)
        elif is_included and info.is_file:
            yield _LogEntry(
                f"{folder.path}/{name}",
                None,
                log_name,
                part,
                info.size,
                info.mtime_ns // 1000,
            )


def _read_numbered_lines(
    files: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read lines and number those that ``transform`` keeps, parallelizing by byte range."""
    spark = files.sparkSession
    range_bytes = int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))
    files = files.filter("size_bytes > 0")
    is_split = (col("size_bytes") > range_bytes) | (col("part") != "")
    unsplit_bytes, split_bytes = files.agg(
        sum_if(~is_split, "size_bytes"), sum_if(is_split, "size_bytes")
    ).first()
    log_keys = ["log_name"]
    range_keys = ["part", "start"]
    aggregates = {"line_no": running_sum(lit(1))}

    # Unlike mapInArrow, an aggregate preserves the partitioning, so Spark knows each range is in one
    # partition and numbers its lines without another shuffle.
    @arrow_udf("array<binary>")
    def read_lines(paths: pa.Array, starts: pa.Array, sizes: pa.Array) -> list[bytes]:
        return _read_ranges(range_bytes, paths, starts, sizes)

    def read_and_number(file_subset: DataFrame, size_bytes: int) -> DataFrame:
        # Each task sorts what it reads. Targeting half a range per task keeps most full ranges apart.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(2 * size_bytes / range_bytes),
        )
        ranges = file_subset.selectExpr(
            "*", f"explode(sequence(0, size_bytes - 1, {range_bytes})) AS start"
        )
        by_range = ranges.repartition(num_partitions, *log_keys, *range_keys).groupBy(
            *log_keys, *range_keys
        )
        lines = by_range.agg(read_lines("path", "start", "size_bytes").alias("lines"))
        exploded = lines.selectExpr(
            *log_keys, *range_keys, "posexplode(lines) AS (row, line_text)"
        )
        decoded = exploded.withColumn("line_text", col("line_text").cast("string"))
        return with_sliced_running_aggregates(
            transform(decoded), log_keys, range_keys, ["row"], None, aggregates
        )

    lines = read_and_number(files.filter(~is_split), unsplit_bytes)
    if split_bytes:
        # Materialize multi-range logs because they are used twice: to count each range and to number lines.
        split_logs = storage.materialize(
            read_and_number(files.filter(is_split), split_bytes)
        )
        lines = lines.union(
            apply_slice_offsets(
                split_logs, log_keys, range_keys, split_logs, aggregates
            )
        )
    return lines.drop(*range_keys, "row")


def _read_ranges(
    range_bytes: int, paths: pa.Array, starts: pa.Array, sizes: pa.Array
) -> list[bytes]:
    ranges = zip(paths.to_pylist(), starts.to_pylist(), sizes.to_pylist())
    blocks = [
        block
        for path, start, size in ranges
        for block in _read_line_aligned_range(path, start, range_bytes, size)
    ]
    return [line for block in blocks for line in block.split(b"\n")]


def _read_line_aligned_range(
    path: str, start: int, length: int, size_bytes: int
) -> list[bytes]:
    """Return the lines that start in a range as one block without its final newline, or ``[]`` if none do."""
    position = max(start - 1, 0)
    stop = min(start + length, size_bytes)
    with task_files.open_file(path) as file:
        data = file.read_at(stop - position, position)
        buffers = [data.partition(b"\n")[2] if start else data]
        if not buffers[0]:
            return []
        while buffers[-1] and not buffers[-1].endswith(b"\n"):
            tail, line_feed, _ = file.read_at(
                min(_LINE_TAIL_BYTES, size_bytes - stop), stop
            ).partition(b"\n")
            buffers.append(tail + line_feed)
            stop += len(tail)
    return [b"".join(buffers).removesuffix(b"\n")]
