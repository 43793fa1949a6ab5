"""Run one file system or object store request per row on the executors."""

import inspect
import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakehaul import storage
from lakehaul.defaults import CONCURRENCY, MIB

# Target task size, which is also the amount of work retried when a task's executor is lost.
REQUESTS_PER_TASK = 5_000
BYTES_PER_TASK = 512 * MIB
# Tasks can shrink to this fraction of the target size to make use of idle cores.
_MIN_TASK_FRACTION = 1 / 32
# Report the first results quickly, then back off to avoid creating many small files.
_INITIAL_REPORT_INTERVAL_SECONDS = 0.5
_MAX_REPORT_INTERVAL_SECONDS = 8.0

_OUTCOME_SCHEMA = "started_at timestamp, ended_at timestamp, error_text string"

Request = Callable[..., dict[str, Any] | None]


def task_count(spark: SparkSession, request_count: int, byte_count: int = 0) -> int:
    """Estimate the number of tasks needed. Spark cannot infer it, as rows only reference the data."""
    full_size_tasks = max(
        request_count / REQUESTS_PER_TASK, byte_count / BYTES_PER_TASK
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, full_size_tasks / _MIN_TASK_FRACTION
    )
    return math.ceil(max(full_size_tasks, usable_cores, 1))


def map_requests(
    df: DataFrame,
    request: Request,
    return_schema: str = "",
    *,
    threads: int = CONCURRENCY,
    batch_rows: int = REQUESTS_PER_TASK,
    consumes: Sequence[str] = (),
    shared_by: int = 1,
    report: Callable[[pa.RecordBatch], None] | None = None,
) -> DataFrame:
    """Call ``request`` for each row, splitting ``threads`` across each group of ``shared_by`` tasks.

    Columns are passed to ``request`` by parameter name. The result adds the columns declared in
    ``return_schema``, populated from the returned dict, plus ``started_at``, ``ended_at`` and
    ``error_text``. An exception is recorded as that row's error and does not affect other rows. An
    output column that is also an argument keeps its input value unless the call overrides it.
    Input columns listed in ``consumes`` are dropped. Every few seconds, ``report`` is called inside
    the task with the newly completed rows, even if other requests are hanging.

    Spark may retry a task, so requests must be idempotent and the result should be materialized
    before it is reused.
    """
    arg_names = list(inspect.signature(request).parameters)
    added_struct = StructType.fromDDL(
        ", ".join(filter(None, [return_schema, _OUTCOME_SCHEMA]))
    )
    passthrough_fields = [
        field
        for field in df.schema
        if field.name not in {*added_struct.names, *consumes}
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_schema = to_arrow_schema(added_struct)

    def process_batch(
        batch: pa.RecordBatch, pool: ThreadPoolExecutor
    ) -> Iterator[pa.RecordBatch]:
        futures = [
            pool.submit(_execute_request, request, row)
            for row in batch.select(arg_names).to_pylist()
        ]
        for indices in _poll_completed(futures):
            results = pa.RecordBatch.from_pylist(
                [futures[i].result() for i in indices], added_schema
            )
            columns = [
                batch[name].take(indices) for name in passthrough_names
            ] + results.columns
            output_batch = pa.record_batch(
                columns, names=passthrough_names + added_schema.names
            )
            if report is not None:
                report(output_batch)
            yield output_batch

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_in_group = TaskContext.get().partitionId() % shared_by
        pool = ThreadPoolExecutor(len(range(index_in_group, threads, shared_by)))
        try:
            for batch in batches:
                for offset in range(0, batch.num_rows, batch_rows):
                    yield from process_batch(batch.slice(offset, batch_rows), pool)
        finally:
            pool.shutdown(cancel_futures=True)

    return df.mapInArrow(
        process_partition, StructType(passthrough_fields + added_struct.fields)
    )


def execute_requests(df: DataFrame, request: Request) -> None:
    """Eagerly run ``request`` for each row, sequentially within each task. Raises if any call fails."""
    _raise_first_error(map_requests(df, request, threads=1, consumes=df.columns))


def flat_map_requests(df: DataFrame, request: Request, return_schema: str) -> DataFrame:
    """Eagerly run ``request`` for each row and explode its ``found`` array. Raises if any call fails."""
    results_df = storage.materialize(
        map_requests(df, request, f"found array<struct<{return_schema}>>")
    )
    _raise_first_error(results_df)
    return results_df.selectExpr("inline(found)")


def _raise_first_error(results_df: DataFrame) -> None:
    if (
        errors := results_df.where("error_text IS NOT NULL")
        .orderBy("error_text")
        .take(1)
    ):
        raise OSError(errors[0].error_text)


def _poll_completed(futures: list[Future]) -> Iterator[list[int]]:
    """Yield the indices of newly completed futures, with exponential backoff, until all are done."""
    pending = {future: index for index, future in enumerate(futures)}
    timeout = _INITIAL_REPORT_INTERVAL_SECONDS
    while pending:
        if completed := wait(pending, timeout, FIRST_EXCEPTION).done:
            yield sorted(map(pending.pop, completed))
            timeout = min(2 * timeout, _MAX_REPORT_INTERVAL_SECONDS)


def _execute_request(request: Request, arguments: dict[str, Any]) -> dict[str, Any]:
    started_us = time.time_ns() // 1000
    try:
        result = request(**arguments) or {}
    except Exception as error:
        message = str(error) or type(error).__name__
        result = {"error_text": message.encode(errors="backslashreplace").decode()}
    return {
        **arguments,
        **result,
        "started_at": started_us,
        "ended_at": time.time_ns() // 1000,
    }
