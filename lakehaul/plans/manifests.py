"""Upload manifests and dry-run reports built from ``upload_jobs`` and the ``fs_entries`` snapshot."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import manifest, profiles
from lakehaul.sources.tables import read_table
from lakehaul.storage import save_table, new_scratch_path

__all__ = [
    "build_manifest",
    "chunk_size_tradeoff",
    "extension_breakdown",
    "key_collisions",
    "key_preflight",
    "manifest_listing",
    "rejected_files",
    "uncovered_folders",
    "validate_jobs",
]

# Chunk sizes to compare, in MiB, starting at the minimum that object stores accept.
CANDIDATE_CHUNK_SIZES_MB = (5, 8, 16, 64, 256)


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file found under each job's source roots, including rejected files."""
    return manifest.find_candidate_files(
        read_table(spark, data_dir, "upload_jobs"),
        read_table(spark, data_dir, "fs_entries"),
    )


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that pass each job's filters, including those with duplicate object keys."""
    return manifest.kept_files(read_candidates(spark, data_dir))


def read_deduplicated_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest deduplicated to one file per job and object key."""
    # Partition by bucket and key so the result can be joined to an inventory without another shuffle.
    partitioned = read_manifest(spark, data_dir).repartition(
        "bucket_name", "object_key"
    )
    return manifest.dedupe_keys(partitioned, by=["job_id", "bucket_name"])


JOBS_CTE = """
jobs AS (
    SELECT * REPLACE (coalesce(key_prefix, '') AS key_prefix,
                      coalesce(nullif(concurrency, 0), 4) AS concurrency),
           coalesce(nullif(chunk_size_mb, 0), 8)::BIGINT * 1048576 AS chunk_bytes
    FROM upload_jobs)
"""

MANIFEST_CTES = rf"""
{JOBS_CTE},
roots AS (
    SELECT *, unnest(source_paths) AS source_path,
           (generate_subscripts(source_paths, 1) - 1)::INT AS root_idx
    FROM jobs),
globs AS (
    SELECT *, '(?s)' || array_to_string([
               CASE WHEN token = '*' THEN '.*'
                    WHEN token = '?' THEN '.'
                    WHEN length(token) > 1 THEN regexp_replace(token, '^\[!', '[^')
                    ELSE regexp_escape(token) END
               FOR token IN regexp_extract_all(pattern, '(?s)\[!?.[^\]]*\]|.')], '') AS regex
    FROM (SELECT job_id, true AS includes, unnest(include_globs) AS pattern, 0 AS place FROM jobs
          UNION ALL
          SELECT job_id, false, unnest(exclude_globs), generate_subscripts(exclude_globs, 1)
          FROM jobs)),
reached AS (
    SELECT roots.*, entry_path AS local_path, size_bytes, modified_at,
           string_split(entry_path, '/')[-1] AS base_name,
           if(entry_path = source_path, base_name, entry_path[length(source_path) + 2:]) AS rel_path
    FROM roots JOIN fs_entries ON starts_with(entry_path || '/', source_path || '/')
    WHERE kind = 'file'),
matched AS (
    SELECT job_id, base_name,
           bool_or(regexp_full_match(base_name, regex)) FILTER (includes) AS included,
           arg_min(pattern, place) FILTER (NOT includes AND regexp_full_match(base_name, regex))
               AS excluded_by
    FROM (SELECT DISTINCT job_id, base_name FROM reached) JOIN globs USING (job_id)
    GROUP BY ALL),
candidates AS (
    SELECT *, ltrim(key_prefix || '/' || rel_path, '/') AS object_key,
           CASE WHEN NOT included THEN 'not_included'
                WHEN excluded_by IS NOT NULL THEN 'excluded'
                WHEN size_bytes IS NULL THEN 'unreadable' END AS skip_reason
    FROM reached LEFT JOIN matched USING (job_id, base_name)
    WHERE is_recursive OR NOT contains(rel_path, '/')),
manifest AS (FROM candidates WHERE skip_reason IS NULL),
winners AS (
    FROM manifest QUALIFY root_idx = max(root_idx) OVER (PARTITION BY job_id, object_key))
"""


def format_size_sql(size: str) -> str:
    """Return a SQL expression that formats a byte count as a human-readable size."""
    when_clauses = " ".join(
        f"WHEN {size} >= {1024**power} THEN printf('%.1f {unit}', {size} / {1024**power})"
        for power, unit in [(5, "PB"), (4, "TB"), (3, "GB"), (2, "MB"), (1, "KB")]
    )
    return f"CASE {when_clauses} ELSE floor({size})::BIGINT || ' B' END"


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job's options and check that all of its source roots exist before it runs."""
    roots = manifest.check_roots(
        read_table(spark, data_dir, "upload_jobs"),
        read_table(spark, data_dir, "fs_entries"),
    )
    return roots.join(manifest.flag_runnable_jobs(roots), "job_id").select(
        "job_id",
        "root_idx",
        "source_path",
        "root_kind",
        "job_runnable",
        "chunk_bytes",
        "concurrency",
        "key_prefix",
        "endpoint_label",
    )


VALIDATE_JOBS_SQL = f"""
WITH {MANIFEST_CTES}
SELECT job_id, root_idx, source_path, coalesce(kind, 'missing') AS root_kind,
       bool_and(kind IS NOT NULL) OVER (PARTITION BY job_id) AS job_runnable,
       chunk_bytes, concurrency, key_prefix,
       if(endpoint = '', 'AWS (default)', endpoint) AS endpoint_label
FROM roots LEFT JOIN fs_entries ON entry_path = source_path AND kind <> 'broken'
"""


def build_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each job's manifest: union its source roots, apply glob filters and assign object keys."""
    files = read_manifest(spark, data_dir).select(
        "job_id", "root_idx", "local_path", "rel_path", "object_key", "size_bytes"
    )
    return save_table(files, out_dir or new_scratch_path(spark, "manifest"))


BUILD_MANIFEST_SQL = f"""
WITH {MANIFEST_CTES}
SELECT job_id, root_idx, local_path, rel_path, object_key, size_bytes FROM manifest
"""


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's rejected files with the reason, so that none are dropped silently."""
    return manifest.rejected_files(read_candidates(spark, data_dir))


REJECTED_FILES_SQL = f"""
WITH {MANIFEST_CTES}
SELECT job_id, root_idx, local_path, skip_reason AS reason,
       if(skip_reason = 'excluded', excluded_by, NULL) AS matched_glob
FROM candidates WHERE skip_reason IS NOT NULL
"""


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object keys that multiple source roots of a job map to, and which file takes precedence."""
    return manifest.key_collisions(read_manifest(spark, data_dir))


KEY_COLLISIONS_SQL = f"""
WITH {MANIFEST_CTES}
SELECT job_id, object_key, count(*) AS candidates, max(root_idx) AS winner_root_idx,
       arg_max(local_path, root_idx) AS winner_path, arg_max(size_bytes, root_idx) AS winner_bytes,
       (sum(size_bytes) - winner_bytes)::BIGINT AS shadowed_bytes,
       count(DISTINCT size_bytes) > 1 AS sizes_differ
FROM manifest GROUP BY job_id, object_key HAVING count(*) > 1
"""


def uncovered_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with files that no job scans, and that are therefore never reported as rejected."""
    return manifest.uncovered_folders(
        read_table(spark, data_dir, "upload_jobs"),
        read_table(spark, data_dir, "fs_entries"),
    )


UNCOVERED_FOLDERS_SQL = f"""
WITH {MANIFEST_CTES}
SELECT regexp_extract(entry_path, '(?s)^(.*)/', 1) AS folder_path, count(*) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS newest_at
FROM fs_entries WHERE kind = 'file' AND entry_path NOT IN (SELECT local_path FROM candidates)
GROUP BY folder_path
"""


def manifest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's files, numbered in object key order, as shown by the verbose dry run."""
    return profiles.manifest_listing(read_manifest(spark, data_dir))


MANIFEST_LISTING_SQL = f"""
WITH {MANIFEST_CTES}
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY object_key, root_idx) AS position,
       object_key, root_idx, size_bytes, {format_size_sql("size_bytes")} AS size_human,
       position <= 50 AS in_preview
FROM manifest
"""


def extension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's top 15 file extensions by total bytes."""
    return profiles.extension_breakdown(read_manifest(spark, data_dir))


EXTENSION_BREAKDOWN_SQL = rf"""
WITH {MANIFEST_CTES}
SELECT job_id,
       coalesce(nullif(lower(regexp_extract(base_name, '\.[^.]+$')), ''), '(no ext)') AS extension,
       row_number() OVER (PARTITION BY job_id ORDER BY sum(size_bytes) DESC, min(object_key))::INT
           AS position,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM manifest GROUP BY job_id, extension QUALIFY position <= 15
"""


def chunk_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's request count and cost at each candidate chunk size."""
    return profiles.compare_chunk_sizes(
        read_deduplicated_manifest(spark, data_dir), CANDIDATE_CHUNK_SIZES_MB
    )


CHUNK_SIZE_TRADEOFF_SQL = f"""
WITH {MANIFEST_CTES},
cut AS (
    SELECT *, chunk_size_mb::BIGINT * 1048576 AS step,
           if(size_bytes < step, 0, (size_bytes + step - 1) // step) AS pieces
    FROM (SELECT job_id, size_bytes, unnest([5, 8, 16, 64, 256]) AS chunk_size_mb FROM winners))
SELECT job_id, chunk_size_mb, count(*) FILTER (pieces = 0) AS single_files,
       count(*) FILTER (pieces > 0) AS multipart_files, sum(pieces)::BIGINT AS chunk_count,
       max(pieces) AS max_chunks, sum(if(pieces = 0, 1, pieces + 2))::BIGINT AS requests,
       requests / 1000 * 0.005 AS request_cost
FROM cut GROUP BY job_id, chunk_size_mb
"""


def key_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that an object store would reject or mishandle, before a long upload starts."""
    violations = manifest.find_key_violations(
        read_deduplicated_manifest(spark, data_dir)
    )
    return violations.select("job_id", "object_key", "problem", "local_path")


KEY_PREFLIGHT_SQL = rf"""
WITH {MANIFEST_CTES}
FROM (
    SELECT job_id, object_key, unnest([
               if(strlen(object_key) > 1024, 'key_too_long', NULL),
               if(list_has_any(string_split(object_key, '/'), ['', '.', '..']), 'bad_segment', NULL),
               if(regexp_matches(object_key, '[\x00-\x1f\x7f]'), 'control_character', NULL),
               if(size_bytes > 10000 * chunk_bytes, 'too_many_chunks', NULL)]) AS problem,
           local_path
    FROM winners)
WHERE problem IS NOT NULL
"""
