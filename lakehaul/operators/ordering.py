"""Skew-tolerant row numbering, running aggregates and top-N per group.

A plain window processes a whole group in one task, and one run, log or job can make up a large share
of a table. :func:`with_running_aggregates` therefore range-partitions large groups into slices of
similar size, evaluates the window within each slice, and applies an offset from the group's other
slices. Slice boundaries come from a sample, which affects only load balancing and never the result.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    dense_rank,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from lakehaul.functions.columns import ColumnOrName, column, coalesce_zero
from lakehaul.operators.joins import broadcast_if_small

SLICE_ROWS_SETTING = "spark.lakehaul.sliceRows"
DEFAULT_SLICE_ROWS = 65_536

# The largest N for which Spark pushes a per-group top-N limit below the shuffle.
_LIMIT_PUSHDOWN_THRESHOLD = 1000
# Each bucket samples at most _LIMIT_PUSHDOWN_THRESHOLD keys, allowing 16,000 boundaries at any scale.
_SAMPLE_BUCKETS = 256
_SAMPLES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows (following if ``reverse``) and, by default, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool
    include_own: bool = True


def running_sum(value: ColumnOrName, *, reverse: bool = False) -> RunningAggregate:
    """Define a running sum that treats nulls as 0."""
    return RunningAggregate(
        coalesce_zero(value),
        F.sum,
        lambda partial, offset: partial + coalesce_zero(offset),
        reverse,
    )


def running_max(
    value: ColumnOrName, *, reverse: bool = False, include_own: bool = True
) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(column(value), F.max, greatest, reverse, include_own)


def running_min(value: ColumnOrName, *, reverse: bool = False) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(column(value), F.min, least, reverse)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    *,
    distinct: bool = False,
    rows_per_task: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``group``, in ascending ``order``.

    ``order`` must be unique within each group. This triggers a Spark job to sample the keys, and
    large groups are scanned again for their totals, so materialise inputs that are expensive to
    compute. Passing ``row_count`` skips the sampling job if all rows fit in one slice.

    Args:
        distinct: Drop duplicate rows first, in the same shuffle.
        rows_per_task: Size tasks by row count. Spark uses compressed bytes, which underestimate text.
    """
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    fits_one_slice = row_count is not None and row_count <= rows_per_slice
    boundaries, row_count = (
        ([], row_count)
        if fits_one_slice
        else _sample_slice_boundaries(rows, group, order, rows_per_slice)
    )
    slice_cols, split_groups = [], None
    if boundaries or not group:
        rows = _with_slice_number(rows, [*group, *order], boundaries)
        slice_cols = ["_slice"]
    if rows_per_task:
        # Partition by one hash column: Spark drops constant group keys from a window and would reshuffle.
        rows = rows.withColumn("_slice_hash", F.hash(*group, *slice_cols))
        slice_cols = [*slice_cols, "_slice_hash"]
    if boundaries:
        # Build one SQL IN list, since a Python call per value would take seconds for thousands of groups.
        group_hashes = ", ".join(
            sorted({f"{boundary['group_hash']}L" for boundary in boundaries})
        )
        split_groups = (rows.distinct() if distinct else rows).filter(
            f"{_group_hash_sql(group)} IN ({group_hashes})"
        )
    if rows_per_task:
        num_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(row_count / rows_per_task),
        )
        rows = rows.repartition(num_partitions, "_slice_hash")
    if distinct:
        rows = _deduplicate_within_slices(rows, [*group, *slice_cols], order)
    return with_sliced_running_aggregates(
        rows, group, slice_cols, order, split_groups, aggregates
    ).drop(*slice_cols)


def with_sliced_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[str],
    split_groups: DataFrame | None,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for rows already assigned to slices of bounded size.

    ``slice_cols`` must sort consistently with ``order``. ``split_groups`` must contain at least the
    rows of every group that spans multiple slices, and may be None if there are no such groups.
    """
    slice_key = [*group, *slice_cols]
    partials = rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                _running_window(slice_key, order, spec.reverse, spec.include_own)
            )
            for name, spec in aggregates.items()
        }
    )
    return (
        partials
        if split_groups is None
        else apply_slice_offsets(partials, group, slice_cols, split_groups, aggregates)
    )


def apply_slice_offsets(
    partials: DataFrame,
    group: Sequence[str],
    slice_cols: Sequence[str],
    split_groups: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine the per-slice running aggregates in ``partials`` with offsets from the group's other slices."""
    slice_key = [*group, *slice_cols]
    slice_totals = split_groups.groupBy(*slice_key).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    offset_exprs = [
        spec.aggregate(col(name))
        .over(_running_window(group, slice_cols, spec.reverse, False))
        .alias(name)
        for name, spec in aggregates.items()
    ]
    # Pack the join keys into one struct so that the comparison is null-safe.
    offsets = slice_totals.select(
        struct(*slice_key).alias("_into"), struct(*offset_exprs).alias("_carried")
    )
    combined_exprs = {
        name: spec.combine(col(name), col("_carried")[name])
        for name, spec in aggregates.items()
    }
    return (
        partials.join(
            broadcast_if_small(offsets), struct(*slice_key) == col("_into"), "left"
        )
        .withColumns(combined_exprs)
        .drop("_into", "_carried")
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "position",
    *,
    reverse: bool = False,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, sorted by ``order`` (descending if ``reverse``)."""
    return with_running_aggregates(
        rows, group, order, **{name: running_sum(lit(1), reverse=reverse)}
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    limit: int,
    name: str = "position",
    *,
    reverse: bool = False,
) -> DataFrame:
    """Keep and number the first ``limit`` rows per group by ``order`` (descending if ``reverse``)."""
    if limit <= _LIMIT_PUSHDOWN_THRESHOLD:
        ranked = rows.withColumn(
            name, row_number().over(_running_window(group, order, reverse))
        )
    else:
        ranked = with_row_number(rows, group, order, name, reverse=reverse)
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("int"))


def distinct_top_n_candidates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    limit: int,
    *,
    reverse: bool = False,
) -> DataFrame:
    """Deduplicate rows and prune most of those that :func:`top_n_per_group` would discard.

    Each input partition keeps only its first ``limit`` keys per group, so the rest are never shuffled.
    """
    if not 0 < limit <= _LIMIT_PUSHDOWN_THRESHOLD:
        return rows.distinct()
    rank_in_partition = dense_rank().over(
        _running_window([*group, "_task"], order, reverse)
    )
    ranked = rows.withColumn("_task", spark_partition_id()).withColumn(
        "_rank", rank_in_partition
    )
    return ranked.filter(col("_rank") <= limit).drop("_task", "_rank").distinct()


def _running_window(
    group: Sequence[str], order: Sequence[str], reverse: bool, include_own: bool = True
) -> WindowSpec:
    direction = desc if reverse else asc
    window = Window.partitionBy(*group).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)


def _deduplicate_within_slices(
    rows: DataFrame, slice_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows using a window, so a later window by ``order`` reuses its shuffle and sort."""
    other_cols = [name for name in rows.columns if name not in (*slice_key, *order)]
    window = _running_window(slice_key, [*order, *other_cols], reverse=False)
    is_first = rank().over(window) == row_number().over(window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _sample_slice_boundaries(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> tuple[list[dict], int]:
    """Sample sorted boundary keys that split large groups evenly, each with its group hash.

    The boundaries become literals, so they are identical across stages and task retries.
    Returns the boundaries and the row count estimated from the sample.
    """
    keys_sql = ", ".join([*group, *order])
    rows_per_sample = max(rows_per_slice // _SAMPLES_PER_BOUNDARY, 1)
    sampled_keys = rows.selectExpr(
        f"named_struct('key', struct({keys_sql}), 'group_hash', {_group_hash_sql(group)}) AS cut",
        f"xxhash64({keys_sql}) AS draw",
        f"pmod(hash({keys_sql}), {_SAMPLE_BUCKETS}) AS lane",
    ).filter(f"draw % {rows_per_sample} = 0")
    sorted_sample = top_n_per_group(
        sampled_keys, ["lane"], ["draw"], _LIMIT_PUSHDOWN_THRESHOLD
    ).selectExpr("sort_array(collect_list(cut)) AS cuts")
    # A key becomes a boundary only if the entire preceding slice belongs to the same group.
    boundaries_sql = f"""filter(cuts, (cut, place) ->
        place % {_SAMPLES_PER_BOUNDARY} = 0 AND cut.group_hash = get(cuts, place - {_SAMPLES_PER_BOUNDARY}).group_hash)"""
    boundaries_json, sample_size = sorted_sample.selectExpr(
        f"to_json({boundaries_sql})", "size(cuts)"
    ).first()
    return json.loads(boundaries_json), sample_size * rows_per_sample


def _with_slice_number(
    rows: DataFrame, keys: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using an unrolled binary search."""
    keyed = rows.withColumns({"_key": struct(*keys), "_slice": lit(0)})
    pivots_type = ArrayType(keyed.schema["_key"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = [
            boundary["key"] for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        ]
        pivot = get(from_json(lit(json.dumps(pivots)), pivots_type), "_slice")
        in_upper_half = when(pivot <= col("_key"), 1).otherwise(0)
        keyed = keyed.withColumn("_slice", col("_slice") * 2 + in_upper_half)
    return keyed.drop("_key")


def _group_hash_sql(group: Sequence[str]) -> str:
    return f"xxhash64({', '.join(group) or 0})"
