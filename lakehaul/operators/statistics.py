"""Grouped medians, percentiles and linear regression that avoid collecting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from lakehaul.operators.joins import broadcast_if_small, join_lookup_table
from lakehaul.operators.ordering import running_sum, with_running_aggregates
from lakehaul.storage import materialize

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per group, averaging the two middle values for even counts.

    A value is a middle value if at most half of the rows are below it and at most half are above it.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        group_cols,
        [value_col],
        up_to=running_sum("count"),
        from_here=running_sum("count", reverse=True),
    )
    middle_values = cumulative_counts.filter(
        "up_to - count <= from_here AND from_here - count <= up_to"
    )
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias(output_col))


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Compute approximate percentiles of ``value_col``, with one row per group and ``percentile``.

    ``count_col`` holds the exact number of non-null values in the group.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias(count_col),
            percentile_approx(value_col, fractions, PERCENTILE_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = aggregated.select(
        *group_cols, count_col, inline(arrays_zip("percentile", value_col))
    )
    return exploded.select(*group_cols, "percentile", count_col, value_col)


def fit_linear_regression(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group.

    Returns ``points``, ``intercept``, ``slope`` and ``rmse``; the last three are null if ``x`` is
    constant. Residuals are computed in a second pass, because deriving them from sums of squares
    causes catastrophic cancellation when the fit is close.
    """
    points = materialize(points.select(*group_cols, "x", "y"))
    has_x_variance = F.min("x") < F.max("x")
    coefficients = points.groupBy(*group_cols).agg(
        when(has_x_variance, regr_intercept("y", "x")).alias("intercept"),
        when(has_x_variance, regr_slope("y", "x")).alias("slope"),
    )
    return (
        join_lookup_table(points, broadcast_if_small(coefficients), group_cols)
        .groupBy(*group_cols, "intercept", "slope")
        .agg(
            count("*").alias("points"),
            expr("sqrt(avg(pow(y - intercept - slope * x, 2)))").alias("rmse"),
        )
    )
