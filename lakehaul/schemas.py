"""Schemas of the library's input tables, as DDL strings.

A *session* is one registered set of files, a *run* is one attempt at a session, and a *chunk* is
one numbered byte range of a multipart upload. Results, samples, probes, object listings and log
lines are delivered at least once, so the operators that read them deduplicate identical rows.
"""

CHUNKS = "array<struct<chunk_no: int, etag: string, size_bytes: bigint>>"

UPLOAD_JOBS = """
    job_id bigint, endpoint string, bucket_name string, key_prefix string,
    source_paths array<string>, is_recursive boolean, include_globs array<string>,
    exclude_globs array<string>, chunk_size_mb int, concurrency int, skip_existing boolean
"""

FS_ENTRIES = """
    entry_path string, kind string, size_bytes bigint, modified_at timestamp, link_target string
"""

FILE_BODIES = "file_id bigint, root_idx int, rel_path string, body binary"

BUCKET_OBJECTS = (
    "bucket_name string, object_key string, size_bytes bigint, last_modified timestamp"
)

OPEN_UPLOADS = f"""
    upload_id string, bucket_name string, object_key string, initiated_at timestamp, chunks {CHUNKS}
"""

UPLOAD_SESSIONS = """
    session_id string, job_id bigint, bucket_name string, key_prefix string, created_at timestamp,
    chunk_bytes bigint
"""

SESSION_FILES = f"""
    session_id string, object_key string, local_path string, size_bytes bigint, upload_id string,
    chunks {CHUNKS}, done boolean
"""

TRANSFER_RESULTS = f"""
    result_id bigint, run_id string, session_id string, object_key string, local_path string,
    size_bytes bigint, status string, transferred_bytes bigint, resumed_bytes bigint,
    upload_id string, chunks {CHUNKS}, started_at timestamp, ended_at timestamp, error_text string
"""

PROGRESS_SAMPLES = """
    sample_id bigint, run_id string, object_key string, t_us bigint, bytes_delta bigint
"""

LINK_PROBES = """
    probe_id bigint, benchmark_id bigint, endpoint string, region_name string, kind string,
    size_bytes bigint, elapsed_s double, succeeded boolean, probed_at timestamp
"""

AUDIT_LINES = "log_name string, line_no bigint, line_text string"

CHECKPOINT_FILES = "file_name string, body string"

TABLES = {
    "upload_jobs": UPLOAD_JOBS,
    "fs_entries": FS_ENTRIES,
    "file_bodies": FILE_BODIES,
    "bucket_objects": BUCKET_OBJECTS,
    "open_uploads": OPEN_UPLOADS,
    "upload_sessions": UPLOAD_SESSIONS,
    "session_files": SESSION_FILES,
    "transfer_results": TRANSFER_RESULTS,
    "progress_samples": PROGRESS_SAMPLES,
    "link_probes": LINK_PROBES,
    "audit_lines": AUDIT_LINES,
    "checkpoint_files": CHECKPOINT_FILES,
    "handover_checkpoints": CHECKPOINT_FILES,
}
