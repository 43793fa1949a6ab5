"""Build manifests, which map source files to object keys, from job configs and file listings.

A manifest has one row per ``job_id``, ``root_idx`` and file, with its ``local_path``, ``rel_path``,
``object_key``, ``size_bytes`` and ``modified_at``. Until :func:`kept_files` is applied, it also
contains the files that a job skips, each with a ``skip_reason``.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    nullif,
    octet_length,
    posexplode,
    struct,
    when,
)

from lakehaul import defaults
from lakehaul.functions.chunks import chunk_count
from lakehaul.functions.columns import coalesce_zero
from lakehaul.functions.globs import (
    first_matching_glob,
    globs_to_regex,
    matches_glob_regex,
)
from lakehaul.functions.paths import (
    base_name,
    object_key,
    parent_folder,
    path_depth,
    path_segments,
)
from lakehaul.operators.ordering import top_n_per_group
from lakehaul.storage import create_single_row_df


def resolve_options(jobs: DataFrame) -> DataFrame:
    """Apply defaults to each job's options, and add ``chunk_bytes`` and ``endpoint_label``."""

    def option_or_default(
        option: str, unset_value: int | str, default: int | str
    ) -> Column:
        return coalesce(nullif(option, lit(unset_value)), lit(default))

    chunk_size_mb = option_or_default("chunk_size_mb", 0, defaults.CHUNK_SIZE_MB)
    return jobs.withColumns(
        {
            "key_prefix": coalesce("key_prefix", lit("")),
            "concurrency": option_or_default("concurrency", 0, defaults.CONCURRENCY),
            "chunk_bytes": chunk_size_mb.cast("bigint") * defaults.MIB,
            "endpoint_label": option_or_default(
                "endpoint", "", defaults.DEFAULT_ENDPOINT_LABEL
            ),
        }
    )


def explode_job_roots(jobs: DataFrame) -> DataFrame:
    """Return one row per job and ``source_path``, indexed by ``root_idx``, with resolved options."""
    return resolve_options(jobs).select(
        "*", posexplode("source_paths").alias("root_idx", "source_path")
    )


def check_roots(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each root in a snapshot. ``root_kind`` is ``missing`` if it is absent or broken."""
    roots = explode_job_roots(jobs)
    valid_entries = entries.filter("kind <> 'broken'").select(
        col("entry_path").alias("source_path"), col("kind").alias("root_kind")
    )
    # Semi-join first so Spark can avoid shuffling the snapshot, which a left join alone would require.
    matched_entries = valid_entries.join(roots, "source_path", "left_semi")
    return roots.join(matched_entries, "source_path", "left").fillna(
        {"root_kind": "missing"}
    )


def flag_runnable_jobs(roots: DataFrame) -> DataFrame:
    """Return ``job_runnable`` per job in :func:`check_roots` output: true if no root is missing."""
    return roots.groupBy("job_id").agg(
        expr("every(root_kind <> 'missing') AS job_runnable")
    )


def find_files_under_roots(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Join each root to the snapshot files that a scan of that root would find.

    Each file is exploded into one path prefix per distinct root depth. This turns the prefix match
    into an equi-join whose cost does not depend on the number of roots.
    """
    roots = roots.withColumn("segments", path_depth("source_path") + 1)
    files = entries.filter("kind = 'file'").select(
        col("entry_path").alias("local_path"),
        "size_bytes",
        "modified_at",
        explode(roots.select(collect_set("segments")).scalar()).alias("segments"),
    )
    rel_path = expr(
        "if(local_path = source_path, substring_index(local_path, '/', -1),"
        " substr(local_path, length(source_path) + 2))"
    )
    return (
        files.withColumn("source_path", path_segments("local_path", "segments"))
        .join(roots, ["segments", "source_path"])
        .withColumn("rel_path", rel_path)
        .filter("is_recursive OR NOT contains(rel_path, '/')")
        .drop("segments")
    )


def filter_globs(
    files: DataFrame,
    include: Sequence[str] | Column = (),
    exclude: Sequence[str] | Column = (),
) -> DataFrame:
    """Add ``skip_reason``: ``not_included``, ``excluded``, ``unreadable``, or null to keep a file.

    Globs are matched against the base name only. Pass them as lists, or as ``globs_to_regex``
    columns if they vary by row. Without include globs, every name is included.
    """
    file_name = base_name("rel_path")
    spark = files.sparkSession
    skip_reason = (
        when(
            ~matches_glob_regex(file_name, _glob_regex_literal(spark, include)),
            "not_included",
        )
        .when(
            matches_glob_regex(file_name, _glob_regex_literal(spark, exclude)),
            "excluded",
        )
        .when(col("size_bytes").isNull(), "unreadable")
    )
    return files.withColumn("skip_reason", skip_reason)


def build_keys(files: DataFrame, prefix: str | Column = "") -> DataFrame:
    """Add ``object_key``: the prefix followed by the file's path relative to its root."""
    return files.withColumn("object_key", object_key(lit(prefix), "rel_path"))


def find_candidate_files(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the files under each job's roots, with object key, ``skip_reason`` and job options."""
    roots = explode_job_roots(jobs).withColumns(
        {name: _cached_glob_regex(f"{name}_globs") for name in ("include", "exclude")}
    )
    return (
        find_files_under_roots(entries, roots)
        .transform(filter_globs, col("include"), col("exclude"))
        .transform(build_keys, col("key_prefix"))
    )


def kept_files(candidates: DataFrame) -> DataFrame:
    """Return the final manifest: the candidates without a ``skip_reason``."""
    return candidates.filter("skip_reason IS NULL").drop("skip_reason")


def rejected_files(candidates: DataFrame) -> DataFrame:
    """Return skipped :func:`find_candidate_files` rows with their ``reason`` and matched exclude glob."""
    matched_glob = first_matching_glob(base_name("rel_path"), "exclude_globs")
    return candidates.filter("skip_reason IS NOT NULL").select(
        "job_id",
        "root_idx",
        "local_path",
        col("skip_reason").alias("reason"),
        when(col("skip_reason") == "excluded", matched_glob).alias("matched_glob"),
    )


def union_manifests(*manifests: DataFrame) -> DataFrame:
    """Union single-root manifests, using argument order as ``root_idx``. Duplicates are kept."""
    indexed_manifests = [
        manifest.withColumn("root_idx", lit(index))
        for index, manifest in enumerate(manifests)
    ]
    return reduce(DataFrame.unionByName, indexed_manifests)


def dedupe_keys(manifest: DataFrame, by: Sequence[str] = ("job_id",)) -> DataFrame:
    """Deduplicate on ``by`` and ``object_key``, keeping the file with the highest ``root_idx``."""
    deduplicated = top_n_per_group(
        manifest, [*by, "object_key"], ["root_idx"], 1, "_rank", reverse=True
    )
    return deduplicated.drop("_rank")


def key_collisions(manifest: DataFrame) -> DataFrame:
    """Return keys that several roots of a job map to, with the retained file and the shadowed bytes."""
    key_stats = manifest.groupBy("job_id", "object_key").agg(
        count("*").alias("candidates"),
        F.max(struct("root_idx", "local_path", "size_bytes")).alias("winner"),
        F.sum("size_bytes").alias("total_bytes"),
        (F.min("size_bytes") < F.max("size_bytes")).alias("sizes_differ"),
    )
    return key_stats.filter("candidates > 1").selectExpr(
        "job_id",
        "object_key",
        "candidates",
        "winner.root_idx AS winner_root_idx",
        "winner.local_path AS winner_path",
        "winner.size_bytes AS winner_bytes",
        "total_bytes - winner.size_bytes AS shadowed_bytes",
        "sizes_differ",
    )


def uncovered_folders(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate the count and known bytes of files not covered by any job, by immediate parent folder."""
    covered_files = find_files_under_roots(entries, explode_job_roots(jobs)).selectExpr(
        "local_path AS entry_path"
    )
    return (
        entries.filter("kind = 'file'")
        .join(covered_files, "entry_path", "left_anti")
        .groupBy(parent_folder("entry_path").alias("folder_path"))
        .agg(
            count("*").alias("file_count"),
            coalesce_zero(F.sum("size_bytes")).alias("total_bytes"),
            F.max("modified_at").alias("newest_at"),
        )
    )


def find_key_violations(files: DataFrame) -> DataFrame:
    """Return one row per file and ``problem`` that would make an object store reject or mishandle it."""
    key = col("object_key")
    checks = {
        "key_too_long": octet_length(key) > defaults.MAX_KEY_BYTES,
        "bad_segment": key.rlike(r"(\A|/)\.{0,2}(/|\z)"),
        "control_character": key.rlike(r"[\x00-\x1f\x7f]"),
        "too_many_chunks": chunk_count("size_bytes", "chunk_bytes")
        > defaults.MAX_CHUNKS,
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in checks.items()]
    )
    return files.withColumn("problem", explode(violations)).filter(
        "problem IS NOT NULL"
    )


@cache
def _cached_glob_regex(globs: str) -> Column:
    """Cache the glob-to-regex expression, which most jobs need and takes hundreds of JVM calls to build."""
    return globs_to_regex(globs)


def _glob_regex_literal(spark: SparkSession, globs: Sequence[str] | Column) -> Column:
    if isinstance(globs, Column):
        return globs
    if not globs:
        return lit(None).cast("string")
    # Spark does not constant-fold the glob-to-regex expression, so evaluate it once here.
    return lit(
        create_single_row_df(spark, globs=list(globs))
        .select(_cached_glob_regex("globs"))
        .first()[0]
    )
