"""Bucket inventory reports and comparisons against source files, the ledger and transfer results."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import inventory
from lakehaul.operators.key_filter import KeyFilter
from lakehaul.operators.ledger import incomplete_files, with_session
from lakehaul.operators.manifest import resolve_options
from lakehaul.plans.manifests import (
    JOBS_CTE,
    MANIFEST_CTES,
    read_manifest,
    read_deduplicated_manifest,
    format_size_sql,
)
from lakehaul.sources.tables import read_table
from lakehaul.storage import save_table, new_scratch_path

__all__ = [
    "bucket_usage",
    "existing_key_prefilter",
    "keys_exist",
    "list_bucket",
    "sync_diff",
    "transfer_plan",
    "upsert_inventory",
]

OBJECTS_CTE = "objects AS (SELECT DISTINCT * FROM bucket_objects)"


def list_bucket(
    spark: SparkSession, data_dir: str, limit: int = inventory.LISTING_LIMIT
) -> DataFrame:
    """List the first ``limit`` objects at each job destination, with formatted sizes and times."""
    jobs = resolve_options(read_table(spark, data_dir, "upload_jobs"))
    objects = read_table(spark, data_dir, "bucket_objects")
    return inventory.list_prefix(
        objects, jobs.select("bucket_name", "key_prefix"), limit
    )


LIST_BUCKET_SQL = f"""
WITH {JOBS_CTE}, {OBJECTS_CTE}
SELECT bucket_name, key_prefix,
       row_number() OVER (PARTITION BY bucket_name, key_prefix ORDER BY object_key)::INT AS position,
       object_key, size_bytes, {format_size_sql("size_bytes")} AS size_human,
       strftime(make_timestamp(epoch_us(last_modified)), '%Y-%m-%d %H:%M') AS modified
FROM (SELECT DISTINCT bucket_name, key_prefix FROM jobs) JOIN objects USING (bucket_name)
WHERE starts_with(object_key, key_prefix) QUALIFY position <= 100
"""


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose an action for each job's object keys: skip, single-request upload or multipart upload."""
    plan = inventory.plan_transfers(
        read_deduplicated_manifest(spark, data_dir),
        read_table(spark, data_dir, "bucket_objects"),
    )
    return plan.select(
        "job_id",
        "object_key",
        "local_path",
        "size_bytes",
        "action",
        "reason",
        "chunk_count",
    )


TRANSFER_PLAN_SQL = f"""
WITH {MANIFEST_CTES}, {OBJECTS_CTE}
SELECT job_id, object_key, local_path, size_bytes,
       CASE WHEN skip_existing AND last_modified IS NOT NULL THEN 'skip'
            WHEN size_bytes < chunk_bytes THEN 'single' ELSE 'multipart' END AS action,
       if(action = 'skip', 'already exists in S3', NULL) AS reason,
       if(action = 'multipart', (size_bytes + chunk_bytes - 1) // chunk_bytes, 0) AS chunk_count
FROM winners LEFT JOIN objects USING (bucket_name, object_key, size_bytes)
"""


def keys_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ledger key exists in its session's bucket, matching on key only."""
    ledger = read_table(spark, data_dir, "session_files")
    sessions = read_table(spark, data_dir, "upload_sessions")
    keys = with_session(ledger, sessions, "bucket_name", how="left")
    checked_keys = inventory.keys_exist(
        keys, read_table(spark, data_dir, "bucket_objects")
    )
    return checked_keys.select(
        "session_id", "object_key", "bucket_name", "done", "key_exists"
    )


KEYS_EXIST_SQL = f"""
WITH {OBJECTS_CTE}
SELECT session_id, object_key, bucket_name, done,
       if(bucket_name IS NULL, NULL, last_modified IS NOT NULL) AS key_exists
FROM session_files LEFT JOIN upload_sessions USING (session_id)
LEFT JOIN objects USING (bucket_name, object_key)
"""


def sync_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff source files against the inventory, marking keys new, changed, stale, same or orphan."""
    return inventory.sync_diff(
        read_manifest(spark, data_dir), read_table(spark, data_dir, "bucket_objects")
    )


SYNC_DIFF_SQL = f"""
WITH {MANIFEST_CTES}, {OBJECTS_CTE},
sources AS (
    SELECT DISTINCT ON (bucket_name, object_key) * FROM manifest ORDER BY job_id DESC, root_idx DESC)
SELECT bucket_name, object_key,
       CASE WHEN job_id IS NULL THEN 'orphan' WHEN last_modified IS NULL THEN 'new'
            WHEN sources.size_bytes <> objects.size_bytes THEN 'changed'
            WHEN modified_at > last_modified THEN 'stale' ELSE 'same' END AS state,
       job_id, sources.size_bytes AS source_bytes, objects.size_bytes AS stored_bytes
FROM sources FULL JOIN objects USING (bucket_name, object_key)
"""


def upsert_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert completed transfers into the inventory and save it, to avoid re-listing the store."""
    merged = inventory.upsert_inventory(
        read_table(spark, data_dir, "bucket_objects"),
        read_table(spark, data_dir, "transfer_results"),
        read_table(spark, data_dir, "upload_sessions"),
    )
    return save_table(merged, out_dir or new_scratch_path(spark, "inventory"))


UPSERT_INVENTORY_SQL = f"""
WITH {OBJECTS_CTE},
changes AS (
    SELECT DISTINCT ON (bucket_name, object_key) *
    FROM transfer_results JOIN upload_sessions USING (session_id)
    WHERE status = 'done' ORDER BY ended_at DESC, result_id DESC)
SELECT bucket_name, object_key,
       if(o.last_modified IS NULL OR o.last_modified < ended_at, c.size_bytes, o.size_bytes)
           AS size_bytes,
       greatest(o.last_modified, ended_at) AS last_modified,
       CASE WHEN o.last_modified IS NULL THEN 'inserted'
            WHEN o.last_modified < ended_at THEN 'updated' ELSE 'kept' END AS action
FROM objects o FULL JOIN changes c USING (bucket_name, object_key)
"""


def bucket_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object count, bytes and monthly storage cost by top-level prefix, bucket and overall."""
    return inventory.bucket_usage(read_table(spark, data_dir, "bucket_objects"))


BUCKET_USAGE_SQL = f"""
WITH {OBJECTS_CTE},
levels AS (
    SELECT 'prefix' AS level, bucket_name, regexp_extract(object_key, '^[^/]*/') AS top_prefix,
           size_bytes, last_modified
    FROM objects
    UNION ALL SELECT 'bucket', bucket_name, '*', size_bytes, last_modified FROM objects
    UNION ALL SELECT 'all', '*', '*', size_bytes, last_modified FROM objects)
SELECT level, bucket_name, top_prefix, count(*) AS object_count,
       sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       max(last_modified) AS newest_at, total_bytes / 1073741824 * 0.023 AS monthly_cost
FROM levels GROUP BY level, bucket_name, top_prefix
"""


def existing_key_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a compact key filter of the inventory and flag incomplete files that may already exist."""
    out_dir = out_dir or new_scratch_path(spark, "key-filter")
    KeyFilter.build(read_table(spark, data_dir, "bucket_objects")).save(out_dir)
    pending = incomplete_files(read_table(spark, data_dir, "session_files"))
    files = with_session(
        pending, read_table(spark, data_dir, "upload_sessions"), "bucket_name"
    )
    flagged_files = KeyFilter.load(spark, out_dir).screen(files)
    return flagged_files.select(
        "session_id", "object_key", "size_bytes", "maybe_exists"
    )
