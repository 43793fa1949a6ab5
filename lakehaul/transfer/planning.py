"""Plan a run's action for each file: skip, single-part upload, multipart upload or fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, when

from lakehaul import storage
from lakehaul.defaults import SOURCE_MISSING_MESSAGE
from lakehaul.functions.chunks import has_upload_id
from lakehaul.operators.inventory import plan_transfers
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ledger import incomplete_files, build_resume_manifest
from lakehaul.operators.manifest import build_keys, dedupe_keys, filter_globs
from lakehaul.schemas import BUCKET_OBJECTS
from lakehaul.sources.tree import is_folder_path, scan_files
from lakehaul.stores import Store, list_objects
from lakehaul.transfer.copier import abort_uploads
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.reporting import FILE_COLUMNS
from lakehaul.transfer.waves import Workload, workload_aggregates


def scan_candidates(
    spark: SparkSession, roots: Sequence[str], options: UploadOptions
) -> DataFrame:
    """Scan the roots and return every entry with its object key and ``skip_reason``.

    A folder that cannot be listed is marked ``unreadable`` regardless of the glob filters, since it
    may contain matching files.
    """
    files_df = filter_globs(
        scan_files(spark, roots, options.recursive), options.include, options.exclude
    )
    skip_reason = when(is_folder_path("rel_path"), "unreadable").otherwise(
        col("skip_reason")
    )
    return build_keys(files_df.withColumn("skip_reason", skip_reason), options.prefix)


def select_files_to_process(candidates_df: DataFrame) -> DataFrame:
    """Return the included files and the unreadable ones (with ``error_text``), deduplicated by key."""
    selected_df = candidates_df.filter(
        "skip_reason IS NULL OR skip_reason = 'unreadable'"
    )
    return dedupe_keys(selected_df.select(*FILE_COLUMNS, "error_text"), by=[]).fillna(
        0, "size_bytes"
    )


def prepare_first_attempt(files_df: DataFrame) -> DataFrame:
    """Prepare the output of :func:`select_files_to_process` for :func:`plan_run`, with no ``earlier_upload``."""
    return files_df.selectExpr(
        "*", "string(NULL) AS earlier_upload", "false AS is_intact"
    )


def prepare_resume_attempt(files_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Prepare a session's pending keys for :func:`plan_run`. Keys missing from the scan get an error.

    ``is_intact`` is true if the chunks of a file's ``earlier_upload`` may still be valid, based on
    its size and modification time.
    """
    registered_df = pending_df.select(
        "object_key",
        "size_bytes",
        struct(*FILE_COLUMNS).alias("recorded"),
        when(has_upload_id(), col("upload_id")).alias("earlier_upload"),
    )
    matched_df = build_resume_manifest(registered_df, files_df).withColumn(
        "error_text",
        when(col("state") == "gone", SOURCE_MISSING_MESSAGE).otherwise(
            col("error_text")
        ),
    )
    # A missing or unreadable file keeps its recorded metadata and upload so that it can be resumed later.
    is_unavailable = col("error_text").isNotNull()
    unchanged_expr = "state = 'unchanged' AND size_bytes > 0 AND coalesce(modified_at = recorded.modified_at, true)"
    return matched_df.select(
        *[
            when(is_unavailable, col("recorded")[name]).otherwise(col(name)).alias(name)
            for name in FILE_COLUMNS
        ],
        "error_text",
        "earlier_upload",
        (is_unavailable | expr(unchanged_expr)).alias("is_intact"),
    )


def build_recovered_folder_entries(
    candidates_df: DataFrame, ledger: DataFrame
) -> DataFrame | None:
    """Build journal entries for a session's previously unreadable folders that can now be listed.

    Each recovered folder is marked done and the files under it are added to the session. Returns
    None if no folder is pending.
    """
    pending_folders_df = (
        incomplete_files(ledger)
        .filter(is_folder_path("object_key"))
        .select(*FILE_COLUMNS)
    )
    if pending_folders_df.isEmpty():
        return None
    ancestors_expr = """explode(transform(sequence(0, size(split(object_key, '/')) - 1),
        depth -> if(depth = 0, '', concat(substring_index(object_key, '/', depth), '/')))) AS folder"""
    descendants_df = join_lookup_table(
        candidates_df.selectExpr("*", ancestors_expr),
        pending_folders_df.selectExpr("object_key AS folder"),
        ["folder"],
    )
    readable_folders_df = (
        descendants_df.groupBy("folder")
        .agg(expr("every(object_key <> folder) AS done"))
        .filter("done")
    )
    new_files_df = select_files_to_process(descendants_df).join(
        ledger, "object_key", "left_anti"
    )
    recovered_folders_df = pending_folders_df.join(
        readable_folders_df.withColumnRenamed("folder", "object_key"), "object_key"
    )
    return recovered_folders_df.unionByName(new_files_df, allowMissingColumns=True)


def plan_run(
    files_df: DataFrame,
    store: Store,
    options: UploadOptions,
    inventory_df: DataFrame | None = None,
) -> tuple[DataFrame, Workload]:
    """Assign each file an ``action``, materialize the plan, and abort stale multipart uploads."""
    spark = files_df.sparkSession
    if not options.skip_existing:
        inventory_df = storage.create_empty_df(spark, BUCKET_OBJECTS)
    elif inventory_df is None:
        inventory_df = list_objects(spark, store, options.key_start)
    enriched_df = files_df.withColumns(
        {
            "bucket_name": lit(store.bucket),
            "chunk_bytes": lit(options.chunk_bytes),
            "skip_existing": lit(options.skip_existing) & col("error_text").isNull(),
            "upload_id": expr("if(is_intact, earlier_upload, NULL)"),
        }
    )
    plan_df = plan_transfers(enriched_df, inventory_df).selectExpr(
        *FILE_COLUMNS,
        "upload_id",
        "if(error_text IS NULL, action, 'fail') AS action",
        "error_text",
        "chunk_count",
        "if(action = 'skip' OR NOT is_intact, earlier_upload, NULL) AS stale_upload",
    )
    plan_df, observation = storage.observe(
        plan_df, stale=count("stale_upload"), **workload_aggregates()
    )
    plan_df = storage.materialize(plan_df)
    metrics = dict(observation.get)
    if metrics.pop("stale"):
        stale_uploads_df = plan_df.selectExpr(
            "object_key", "stale_upload AS upload_id"
        ).filter(has_upload_id())
        storage.materialize(abort_uploads(stale_uploads_df, store, options.concurrency))
    return plan_df, Workload(**metrics)
