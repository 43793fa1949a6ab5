"""Status and cleanup jobs for sessions stored as JSON documents in ``checkpoint_files``."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.commands.status import cleanup_checkpoints
from lakehaul.operators import checkpoints
from lakehaul.sources.tables import read_table
from lakehaul.storage import new_scratch_path

__all__ = ["cleanup_sessions", "session_status"]


def read_checkpoint_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid checkpoint documents and parse them into ledger rows."""
    return checkpoints.parse_checkpoint_entries(
        read_table(spark, data_dir, "checkpoint_files")
    )


CHECKPOINT_CTES = """
parsed AS (
    SELECT file_name, if(json_valid(body), body, 'null')::JSON AS doc
    FROM checkpoint_files WHERE ends_with(file_name, '.json')),
members AS (
    SELECT file_name, member.key AS object_key, member.value AS entry
    FROM (SELECT file_name,
                 unnest(map_entries(json_transform(doc -> '$.files', '"MAP(VARCHAR, JSON)"'))) AS member
          FROM parsed)),
checkpoints AS (
    SELECT file_name, doc ->> '$.session_id' AS session_id, doc ->> '$.bucket' AS bucket_name,
           TRY_CAST(doc ->> '$.created_at' AS DOUBLE) AS created_s
    FROM parsed
    WHERE json_type(doc, ['$.session_id', '$.bucket', '$.prefix']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
      AND json_type(doc, '$.created_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(doc, '$.files'), 'OBJECT') = 'OBJECT'
      AND file_name NOT IN (
          SELECT file_name FROM members
          WHERE (json_type(entry, ['$.local_path', '$.s3_key']) = ['VARCHAR', 'VARCHAR']
                 AND json_type(entry, '$.size') IN ('BIGINT', 'UBIGINT')
                 AND list_has_all(
                     ['local_path', 's3_key', 'size', 'upload_id', 'completed_parts', 'done'],
                     json_keys(entry))) IS NOT TRUE)),
entries AS (
    SELECT checkpoints.*, object_key, entry ->> '$.s3_key' AS s3_key,
           entry ->> '$.local_path' AS local_path, TRY_CAST(entry ->> '$.size' AS BIGINT) AS size_bytes,
           entry ->> '$.upload_id' AS upload_id,
           if(entry IS NULL, NULL, coalesce((entry ->> '$.done') = 'true', false)) AS done,
           len(entry -> '$.completed_parts[*]') AS chunk_count,
           list_sum([0] || (entry ->> '$.completed_parts[*].Size')::BIGINT[])::BIGINT AS recorded_bytes
    FROM checkpoints LEFT JOIN members USING (file_name))
"""


def session_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the session progress of each valid checkpoint. Corrupt checkpoints are skipped."""
    return checkpoints.summarize_checkpoints(read_checkpoint_entries(spark, data_dir))


SESSION_STATUS_SQL = f"""
WITH {CHECKPOINT_CTES}
SELECT file_name, session_id, bucket_name,
       strftime(make_timestamp(floor(created_s)::BIGINT * 1000000), '%Y-%m-%d %H:%M') AS created,
       count(object_key) AS total_files, count(*) FILTER (done) AS done_files,
       coalesce(100 * done_files / nullif(total_files, 0), 0) AS percent_done,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(if(done, size_bytes, recorded_bytes)), 0)::BIGINT AS completed_bytes
FROM entries GROUP BY file_name, session_id, bucket_name, created_s
"""


def cleanup_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove every valid checkpoint and abort its open uploads.

    Writes the remaining checkpoints and open uploads, and returns the cleanup report.
    """
    cleanup = cleanup_checkpoints(
        read_table(spark, data_dir, "checkpoint_files"),
        read_table(spark, data_dir, "open_uploads"),
        out_dir or new_scratch_path(spark, "cleanup"),
    )
    return cleanup.report


CLEANUP_SESSIONS_SQL = f"""
WITH {CHECKPOINT_CTES},
open_entries AS (FROM entries WHERE NOT done AND upload_id <> ''),
aborts AS (
    SELECT min(file_name) AS file_name, list_sum([c.size_bytes FOR c IN any_value(chunks)]) AS bytes
    FROM open_entries e JOIN open_uploads u USING (upload_id, bucket_name)
    WHERE e.s3_key = u.object_key GROUP BY upload_id)
SELECT file_name, session_id,
       (SELECT count(*) FROM open_entries e WHERE e.file_name = c.file_name) AS open_files,
       (SELECT count(*) FROM aborts a WHERE a.file_name = c.file_name) AS aborted,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM aborts a WHERE a.file_name = c.file_name)
           AS freed_bytes
FROM checkpoints c
"""
