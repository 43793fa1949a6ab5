"""Queries that profile the mounted file systems from the ``fs_entries`` snapshot."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators import profiles
from lakehaul.sources.tables import read_table

__all__ = ["approx_size_quantiles", "folder_rollup", "resolve_links"]


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes under each folder, for selecting and ordering upload roots."""
    return profiles.folder_rollup(read_table(spark, data_dir, "fs_entries"))


FOLDER_ROLLUP_SQL = """
WITH entries AS (SELECT *, (len(string_split(entry_path, '/')) - 1)::INT AS depth FROM fs_entries)
SELECT d.entry_path AS folder_path, d.depth, count(f.entry_path) AS file_count,
       count(*) FILTER (f.depth = d.depth + 1) AS direct_files,
       count(f.entry_path) - count(f.size_bytes) AS unreadable_files,
       coalesce(sum(f.size_bytes), 0)::BIGINT AS total_bytes, max(f.modified_at) AS newest_at
FROM (FROM entries WHERE kind = 'dir' AND link_target IS NULL) d
LEFT JOIN (FROM entries WHERE kind = 'file') f ON starts_with(f.entry_path, d.entry_path || '/')
GROUP BY ALL
"""


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbolic link to its final target, flagging dangling links and cycles."""
    return profiles.resolve_links(read_table(spark, data_dir, "fs_entries"))


RESOLVE_LINKS_SQL = """
WITH RECURSIVE links AS (FROM fs_entries WHERE link_target IS NOT NULL),
ended(link_path, final_path, hops) AS (
    SELECT entry_path, link_target, 1 FROM links
    WHERE link_target NOT IN (SELECT entry_path FROM links)
    UNION ALL
    SELECT entry_path, final_path, hops + 1 FROM links JOIN ended ON link_target = link_path)
SELECT entry_path AS link_path,
       CASE WHEN final_path IS NULL THEN 'loop'
            WHEN final_path IN (SELECT entry_path FROM fs_entries) THEN 'resolved'
            ELSE 'dangling' END AS state,
       final_path, hops,
       nullif(count(final_path) OVER (PARTITION BY final_path), 0) AS links_to_same
FROM links LEFT JOIN ended ON entry_path = ended.link_path
"""


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size percentiles per mount, for choosing a chunk size."""
    return profiles.compute_size_percentiles(read_table(spark, data_dir, "fs_entries"))
