"""Profile manifests and file system snapshots: totals, file types, folders and sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    nullif,
    sequence,
    struct,
    substring_index,
    when,
)

from lakehaul.defaults import GIB, MIB
from lakehaul.functions.chunks import chunk_count
from lakehaul.functions.columns import sum_if
from lakehaul.functions.costs import request_cost
from lakehaul.functions.formatting import format_size
from lakehaul.functions.paths import (
    file_extension,
    parent_folder,
    path_depth,
    path_segments,
)
from lakehaul.operators.graphs import resolve_chains
from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ordering import with_row_number, top_n_per_group
from lakehaul.operators.statistics import approx_percentiles
from lakehaul.storage import materialize

# An upload above either threshold is flagged as large so it can be reviewed before it starts.
LARGE_FILE_COUNT = 100
LARGE_BYTES = GIB

# Dry-run report settings: files previewed, extensions listed, and the label for no extension.
PREVIEW_FILES = 50
TOP_EXTENSIONS = 15
NO_EXTENSION = "(no ext)"


def summarize_scan(candidates: DataFrame, by: Sequence[str] = ("job_id",)) -> DataFrame:
    """Return the included file count and bytes, skipped file count and largest file per group.

    Ties for the largest file are broken by the smallest object key.
    """
    is_included = col("skip_reason").isNull()
    size_sort_key = struct((-col("size_bytes")).alias("negated"), "object_key")
    totals = candidates.groupBy(*by).agg(
        count_if(is_included).alias("file_count"),
        sum_if(is_included, "size_bytes").alias("total_bytes"),
        count("skip_reason").alias("skipped_files"),
        F.min(when(is_included, size_sort_key))["object_key"].alias("largest_key"),
        F.max(when(is_included, col("size_bytes"))).alias("largest_bytes"),
    )
    is_large = (col("file_count") > LARGE_FILE_COUNT) | (
        col("total_bytes") > LARGE_BYTES
    )
    return totals.withColumn("is_large", is_large)


def get_largest_file(manifest: DataFrame) -> DataFrame:
    """Return the row of the largest file, or no rows if the manifest is empty.

    Ties are broken by the smallest object key.
    """
    return manifest.orderBy(desc("size_bytes"), "object_key", "root_idx").limit(1)


def extension_breakdown(
    manifest: DataFrame, by: Sequence[str] = ("job_id",), top_n: int = TOP_EXTENSIONS
) -> DataFrame:
    """Return each group's ``top_n`` extensions by bytes, breaking ties by the smallest object key."""
    extension = coalesce(nullif("extension", lit("")), lit(NO_EXTENSION))
    totals = manifest.groupBy(*by, file_extension("rel_path").alias("extension")).agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        (-F.sum("size_bytes")).alias("negated_bytes"),
        F.min("object_key").alias("first_key"),
    )
    return top_n_per_group(totals, by, ["negated_bytes", "first_key"], top_n).select(
        *by, extension.alias("extension"), "position", "file_count", "total_bytes"
    )


def manifest_listing(manifest: DataFrame, by: Sequence[str] = ("job_id",)) -> DataFrame:
    """Number each group's files in key order and flag the first ``PREVIEW_FILES`` as ``in_preview``."""
    files = materialize(manifest.select(*by, "object_key", "root_idx", "size_bytes"))
    return with_row_number(files, by, ["object_key", "root_idx"]).select(
        *by,
        "position",
        "object_key",
        "root_idx",
        "size_bytes",
        format_size("size_bytes").alias("size_human"),
        (col("position") <= PREVIEW_FILES).alias("in_preview"),
    )


def compare_chunk_sizes(files: DataFrame, chunk_sizes_mb: Sequence[int]) -> DataFrame:
    """Estimate the upload request count and cost for each job and chunk size.

    A multipart upload takes one request per chunk, plus one to initiate it and one to complete it.
    """
    chunk_bytes = col("chunk_size_mb").cast("bigint") * MIB
    is_multipart = col("size_bytes") >= chunk_bytes
    num_chunks = when(is_multipart, chunk_count("size_bytes", chunk_bytes)).otherwise(0)
    return (
        files.withColumn("chunk_size_mb", explode(lit(list(chunk_sizes_mb))))
        .groupBy("job_id", "chunk_size_mb")
        .agg(
            count_if(~is_multipart).alias("single_files"),
            count_if(is_multipart).alias("multipart_files"),
            F.sum(num_chunks).alias("chunk_count"),
            F.max(num_chunks).alias("max_chunks"),
        )
        .withColumn(
            "requests", expr("single_files + chunk_count + 2 * multipart_files")
        )
        .withColumn("request_cost", request_cost("requests"))
    )


def folder_rollup(entries: DataFrame) -> DataFrame:
    """Compute recursive file counts and bytes for each non-symlink folder in a snapshot.

    Files are pre-aggregated by parent, so only one row per folder is exploded to its ancestors.
    """
    parent_totals = (
        entries.filter("kind = 'file'")
        .groupBy(parent_folder("entry_path").alias("parent"))
        .agg(
            count("*").alias("files"),
            count("size_bytes").alias("sized_files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    subtree_totals = (
        parent_totals.withColumn(
            "level", explode(sequence(lit(1), path_depth("parent") + 1))
        )
        .withColumn("folder_path", path_segments("parent", "level"))
        .groupBy("folder_path")
        .agg(
            F.sum("files").alias("file_count"),
            sum_if(col("folder_path") == col("parent"), "files").alias("direct_files"),
            F.sum(col("files") - col("sized_files")).alias("unreadable_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("newest_at"),
        )
    )
    folders = entries.filter("kind = 'dir' AND link_target IS NULL").select(
        col("entry_path").alias("folder_path"), path_depth("entry_path").alias("depth")
    )
    return folders.join(subtree_totals, "folder_path", "left").fillna(0)


def compute_size_percentiles(
    entries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate file size percentiles per mount (the first two folders of a path)."""
    mount = when(path_depth("entry_path") >= 3, substring_index("entry_path", "/", 3))
    files = entries.filter("kind = 'file'").select(
        mount.otherwise("/").alias("mount"), "size_bytes"
    )
    return approx_percentiles(files, ["mount"], "size_bytes", percentiles, "file_count")


def resolve_links(entries: DataFrame) -> DataFrame:
    """Resolve each symbolic link in a snapshot and set its ``state`` to resolved, dangling or loop."""
    links = entries.filter("link_target IS NOT NULL")
    chains = resolve_chains(
        links.selectExpr("entry_path AS node", "link_target AS target")
    )
    targets = chains.groupBy("target").agg(count("*").alias("links_to_same"))
    paths = entries.selectExpr("entry_path AS target", "true AS present")
    targets = targets.join(
        paths.join(broadcast_if_small(targets), "target", "left_semi"), "target", "left"
    )
    state = when(col("target").isNull(), "loop").when(col("present"), "resolved")
    return join_lookup_table(chains, targets, ["target"], "left").select(
        col("node").alias("link_path"),
        state.otherwise("dangling").alias("state"),
        col("target").alias("final_path"),
        col("hops").cast("int"),
        "links_to_same",
    )
