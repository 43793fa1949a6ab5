"""Operators that compare files against an object store inventory and report on its contents.

An inventory has ``bucket_name``, ``object_key``, ``size_bytes`` and ``last_modified``. Overlapping
listing pages produce duplicate rows, which do not affect any result here. Keys are matched exactly.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    get,
    grouping_id,
    lit,
    startswith,
    struct,
    when,
)

from lakehaul.defaults import ALREADY_EXISTS_MESSAGE
from lakehaul.functions.costs import storage_cost
from lakehaul.functions.formatting import format_size, format_timestamp
from lakehaul.functions.paths import top_prefix
from lakehaul.operators.chunks import route_transfers
from lakehaul.operators.joins import join_lookup_table
from lakehaul.operators.ledger import with_session
from lakehaul.operators.ordering import distinct_top_n_candidates, top_n_per_group

# Default maximum number of objects returned per listing.
LISTING_LIMIT = 100
# Up to this many prefixes are pushed down as a scan filter, which skips most of a sorted inventory.
_MAX_PUSHDOWN_PREFIXES = 64

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]


def deduplicate_objects(objects: DataFrame) -> DataFrame:
    """Return one row per object, with its ``stored_bytes`` and ``stored_at``.

    Deduplicates by grouping on bucket and key, so a join on those columns reuses the shuffle.
    """
    return objects.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max("size_bytes").alias("stored_bytes"),
        F.max("last_modified").alias("stored_at"),
    )


def keys_exist(keys: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``key_exists``: whether the key is in the bucket at any size; null if the bucket is null."""
    stored_keys = (
        objects.select(*OBJECT_KEY_COLUMNS)
        .distinct()
        .withColumn("key_exists", lit(True))
    )
    exists = when(col("bucket_name").isNotNull(), col("key_exists").isNotNull())
    return join_lookup_table(keys, stored_keys, OBJECT_KEY_COLUMNS, "left").withColumn(
        "key_exists", exists
    )


def flag_existing(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``is_stored`` to a manifest: whether key and size both match. Content is not compared."""
    return files.join(
        deduplicate_objects(objects), OBJECT_KEY_COLUMNS, "left"
    ).selectExpr(*files.columns, "size_bytes <=> stored_bytes AS is_stored")


def plan_transfers(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Assign each file an ``action``: ``skip`` (with a ``reason``), ``single`` or ``multipart``.

    A file that is already stored is skipped only if its ``skip_existing`` option is set.
    """
    should_skip = col("skip_existing") & col("is_stored")
    return route_transfers(flag_existing(files, objects)).withColumns(
        {
            "action": when(should_skip, "skip").otherwise(col("route")),
            "reason": when(should_skip, ALREADY_EXISTS_MESSAGE),
            "chunk_count": when(should_skip, 0).otherwise(col("chunk_count")),
        }
    )


def list_prefix(
    objects: DataFrame, listings: DataFrame, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return the first ``limit`` objects in key order for each ``bucket_name`` and ``key_prefix``.

    Prefixes are matched as plain strings: ``corpus`` also matches ``corpus-old/a``.
    """
    prefixes = listings.select("bucket_name", "key_prefix").take(
        _MAX_PUSHDOWN_PREFIXES + 1
    )
    if len(prefixes) <= _MAX_PUSHDOWN_PREFIXES:
        bucket = col("bucket_name")
        key = col("object_key")
        predicates = [
            (bucket == name) & key.startswith(lit(prefix))
            for name, prefix in dict.fromkeys(prefixes)
        ]
        objects = objects.filter(reduce(or_, predicates, lit(False)))
    matching_objects = join_lookup_table(
        objects, listings.distinct(), ["bucket_name"]
    ).filter(startswith("object_key", "key_prefix"))
    top_n_args = (["bucket_name", "key_prefix"], ["object_key"], limit)
    top_objects = top_n_per_group(
        distinct_top_n_candidates(matching_objects, *top_n_args), *top_n_args
    )
    return top_objects.select(
        "bucket_name",
        "key_prefix",
        "position",
        "object_key",
        "size_bytes",
        format_size("size_bytes").alias("size_human"),
        format_timestamp("last_modified", "minute").alias("modified"),
    )


def sync_diff(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each source or stored key as ``orphan``, ``new``, ``changed``, ``stale`` or ``same``.

    ``stale`` means the source has the same size as the stored object but is newer, which a
    size-only check would miss. If several files map to a key, the one with the highest ``job_id``,
    then ``root_idx``, is used as the source.
    """
    sources = manifest.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max(struct("job_id", "root_idx", "size_bytes", "modified_at")).alias("source")
    )
    state = (
        when(col("source").isNull(), "orphan")
        .when(col("stored_bytes").isNull(), "new")
        .when(col("source.size_bytes") != col("stored_bytes"), "changed")
        .when(col("source.modified_at") > col("stored_at"), "stale")
        .otherwise("same")
    )
    return sources.join(
        deduplicate_objects(objects), OBJECT_KEY_COLUMNS, "full"
    ).select(
        *OBJECT_KEY_COLUMNS,
        state.alias("state"),
        "source.job_id",
        col("source.size_bytes").alias("source_bytes"),
        "stored_bytes",
    )


def upsert_inventory(
    objects: DataFrame, results: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Upsert completed transfers into an inventory. ``action`` is inserted, updated or kept.

    The latest transfer for a key replaces the stored object only if the transfer is newer, so the
    upsert is idempotent.
    """
    changes = (
        with_session(results.filter("status = 'done'"), sessions, "bucket_name")
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.max(struct("ended_at", "result_id", "size_bytes")).alias("change"))
    )
    action = (
        when(col("stored_at").isNull(), "inserted")
        .when(col("stored_at") < col("change.ended_at"), "updated")
        .otherwise("kept")
    )
    merged = deduplicate_objects(objects).join(changes, OBJECT_KEY_COLUMNS, "full")
    return merged.withColumn("action", action).selectExpr(
        *OBJECT_KEY_COLUMNS,
        "if(action = 'kept', stored_bytes, change.size_bytes) AS size_bytes",
        "if(action = 'kept', stored_at, change.ended_at) AS last_modified",
        "action",
    )


def bucket_usage(objects: DataFrame) -> DataFrame:
    """Roll up object count, bytes and monthly cost per top-level prefix, per bucket and overall."""
    level = get(lit(["prefix", "bucket", "all"]), bit_count(grouping_id()))
    totals = (
        deduplicate_objects(objects)
        .withColumn("top_prefix", top_prefix("object_key"))
        .rollup("bucket_name", "top_prefix")
        .agg(
            level.alias("level"),
            count("*").alias("object_count"),
            F.sum("stored_bytes").alias("total_bytes"),
            F.max("stored_bytes").alias("largest_bytes"),
            F.max("stored_at").alias("newest_at"),
        )
    )
    return totals.fillna("*").select(
        "level",
        "bucket_name",
        "top_prefix",
        "object_count",
        "total_bytes",
        "largest_bytes",
        "newest_at",
        storage_cost("total_bytes").alias("monthly_cost"),
    )
