"""Verify a destination against its source files and re-upload missing or mismatched objects.

``skip_existing`` compares only key and size. Verification compares every byte on both sides, so run
it before deleting source files.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.sources.mounted import read_range
from lakehaul.sources.requests import map_requests
from lakehaul.sources.tree import resolve_roots
from lakehaul.stores import Store, list_objects
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.planning import (
    prepare_first_attempt,
    select_files_to_process,
    plan_run,
    scan_candidates,
)
from lakehaul.transfer.reporting import FILE_COLUMNS
from lakehaul.transfer.run import Run
from lakehaul.transfer.state import StateFolder

IS_UNVERIFIED = "finding NOT IN ('ok', 'extra')"

_COMPARE_RANGE_BYTES = 8 * MIB


class RepairResult(NamedTuple):
    """Verification findings and upload outcome of a repair.

    Attributes:
        findings: The persisted output of :func:`verify` from before the repair.
        run: The run that uploaded the missing and mismatched files, or None if there were none.
        unproven: Post-repair findings for those files that are still not ``ok``.
    """

    findings: DataFrame
    run: Run | None
    unproven: DataFrame


def verify(
    spark: SparkSession,
    roots: Sequence[str],
    store: Store,
    options: UploadOptions = UploadOptions(),
) -> DataFrame:
    """Return a ``finding`` for each key that has a source file or an object under the prefix.

    The finding is the first that applies: ``extra`` (no source), ``unreadable`` (either side cannot
    be read), ``missing`` (no object), ``size_differs``, ``content_differs``, otherwise ``ok``.
    Nothing is written to the store.
    """
    return _compare_with_store(
        select_files_to_process(scan_candidates(spark, roots, options)),
        store,
        options,
        "full",
    )


def repair(
    spark: SparkSession,
    roots: Sequence[str],
    store: Store,
    state_dir: str,
    findings_dir: str,
    options: UploadOptions = UploadOptions(),
) -> RepairResult:
    """Save the findings of :func:`verify`, then re-upload and re-verify the files that failed.

    Matching and extra objects are left untouched. The upload is a regular session with an audit log.
    """
    store.check()
    findings = storage.save_table(verify(spark, roots, store, options), findings_dir)
    unverified = findings.filter(IS_UNVERIFIED).select(*FILE_COLUMNS, "error_text")
    options = replace(options, skip_existing=False)
    plan, workload = plan_run(prepare_first_attempt(unverified), store, options)
    if workload.files == 0:
        return RepairResult(findings, None, findings.filter(IS_UNVERIFIED))
    state = StateFolder(spark, state_dir)
    session_id = state.open_session(
        plan, store.bucket, options.prefix, options.chunk_bytes
    )
    run = Run(state, store, session_id, options)
    run.execute(plan, workload, roots=resolve_roots(roots))
    return RepairResult(
        findings,
        run,
        _compare_with_store(unverified, store, options, "left").filter(IS_UNVERIFIED),
    )


def _compare_with_store(
    files: DataFrame, store: Store, options: UploadOptions, join_type: str
) -> DataFrame:
    objects = list_objects(files.sparkSession, store, options.key_start)
    stored_sizes = objects.selectExpr("object_key", "size_bytes AS stored_bytes")
    joined = storage.materialize(files.join(stored_sizes, "object_key", join_type))
    same_size = joined.filter(
        "error_text IS NULL AND size_bytes = stored_bytes AND size_bytes > 0"
    )
    finding_sql = """CASE
        WHEN local_path IS NULL THEN 'extra'
        WHEN coalesce(error_text, read_error) IS NOT NULL THEN 'unreadable'
        WHEN stored_bytes IS NULL THEN 'missing'
        WHEN stored_bytes <> size_bytes THEN 'size_differs'
        WHEN differs THEN 'content_differs'
        ELSE 'ok' END"""
    compared = joined.join(
        _find_content_mismatches(same_size, store, options.concurrency),
        "object_key",
        "left",
    )
    return compared.withColumn("finding", expr(finding_sql)).drop("differs")


def _find_content_mismatches(
    files: DataFrame, store: Store, concurrency: int
) -> DataFrame:
    """Return keys whose object ``differs`` or has a ``read_error``. Large files are split across tasks."""
    offsets_sql = (
        f"explode(sequence(0, size_bytes - 1, {_COMPARE_RANGE_BYTES})) AS offset"
    )
    ranges = files.selectExpr("object_key", "local_path", "size_bytes", offsets_sql)
    num_partitions = min(
        files.sparkSession.sparkContext.defaultParallelism, concurrency
    )
    partitioned_ranges = ranges.repartition(num_partitions, "object_key", "offset")
    compare = partial(_compare_range, store)
    return storage.materialize(
        map_requests(
            partitioned_ranges,
            compare,
            "differs boolean",
            threads=concurrency,
            shared_by=num_partitions,
        )
        .filter("differs IS NOT FALSE")
        .groupBy("object_key")
        .agg(
            bool_or("differs").alias("differs"), F.min("error_text").alias("read_error")
        )
    )


def _compare_range(
    store: Store, object_key: str, local_path: str, size_bytes: int, offset: int
) -> dict:
    source_data = read_range(
        local_path, offset, min(_COMPARE_RANGE_BYTES, size_bytes - offset), size_bytes
    )
    return {"differs": store.read(object_key, offset, len(source_data)) != source_data}
