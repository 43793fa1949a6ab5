"""Dry-run reports that describe an upload without transferring any data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakehaul.operators import profiles
from lakehaul.operators.estimates import estimate_cost, estimate_time
from lakehaul.operators.manifest import kept_files, find_key_violations
from lakehaul.transfer.options import UploadOptions
from lakehaul.transfer.probe import LinkMetrics


class DryRun(NamedTuple):
    """A preview of an upload. Duplicate keys are all counted and existing objects are ignored.

    Attributes:
        summary: One row with the totals, the largest file, and the estimated time and cost.
        extensions: The top file extensions by total size.
        files: Every file, numbered in key order.
        problems: The keys that a store may reject or mishandle.
    """

    summary: DataFrame
    extensions: DataFrame
    files: DataFrame
    problems: DataFrame


def describe_upload(
    candidates_df: DataFrame, options: UploadOptions, link_metrics: LinkMetrics | None
) -> DryRun:
    """Build a dry-run report from scanned files with their keys and skip reasons.

    Time estimates are null if ``link_metrics`` is None.
    """
    metric_values = (
        link_metrics._asdict() if link_metrics else dict.fromkeys(LinkMetrics._fields)
    )
    summary_df = (
        profiles.summarize_scan(candidates_df, by=[])
        .withColumns(
            {name: lit(value).cast("double") for name, value in metric_values.items()}
        )
        .withColumn("concurrency", lit(options.concurrency))
        .transform(estimate_time)
        .transform(estimate_cost)
    )
    manifest_df = kept_files(candidates_df).withColumn(
        "chunk_bytes", lit(options.chunk_bytes)
    )
    return DryRun(
        summary_df,
        profiles.extension_breakdown(manifest_df, by=[]),
        profiles.manifest_listing(manifest_df, by=[]),
        find_key_violations(manifest_df).select("object_key", "problem", "local_path"),
    )
