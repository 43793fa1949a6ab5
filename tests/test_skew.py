"""Test the operators that mitigate data skew by distributing hot keys across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    repeat,
    spark_partition_id,
)

from lakehaul.operators import graphs, joins, ordering
from lakehaul.operators.statistics import exact_median, fit_linear_regression
from tests.support import create_df, settings, to_sorted_tuples

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 5 + [None] * 3 + list("abcdefgh")
    names = [None, "", "a", "～", "📁"]
    values = [
        (
            rng.choice(groups),
            rng.choice(names),
            row_id,
            rng.choice([None, -3, 0, 8, 50]),
        )
        for row_id in range(700)
    ]
    return create_df(
        spark, "team string, name string, id bigint, amount bigint", values
    )


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("group", [["team"], []])
@pytest.mark.parametrize("slice_rows", [16, 100, 10**6])
def test_running_aggregates_match_native_window_functions(
    spark, rows, group, slice_rows
):
    window = Window.partitionBy(*group).orderBy("name", "id")
    expected_df = rows.select(
        "*",
        coalesce(F.sum("amount").over(window), lit(0)),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("amount").over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    with settings(spark, {ordering.SLICE_ROWS_SETTING: slice_rows}):
        actual_df = ordering.with_running_aggregates(
            rows,
            group,
            ["name", "id"],
            total=ordering.running_sum("amount"),
            before=ordering.running_max("amount", include_own=False),
            ahead=ordering.running_min("amount", reverse=True),
        )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize("slice_rows", [16, 10**6])
def test_running_aggregates_deduplicate_rows_when_distinct(spark, rows, slice_rows):
    duplicated_df = rows.union(rows.filter("id % 3 = 0")).union(
        rows.filter("id % 5 = 0")
    )
    total = coalesce(
        F.sum("amount").over(Window.partitionBy("team").orderBy("name", "id")), lit(0)
    )
    with settings(spark, {ordering.SLICE_ROWS_SETTING: slice_rows}):
        actual_df = ordering.with_running_aggregates(
            duplicated_df,
            ["team"],
            ["name", "id"],
            distinct=True,
            total=ordering.running_sum("amount"),
        )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        rows.withColumn("total", total)
    )


def test_rows_per_task_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn("team", lit("hot"))
    with settings(spark, {ordering.SLICE_ROWS_SETTING: 400}):
        numbered_df = ordering.with_running_aggregates(
            skewed_df,
            ["team"],
            ["id"],
            rows_per_task=1000,
            position=ordering.running_sum(lit(1)),
        )
    counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(expr("position = id + 1"))
    )
    partition_counts = [correct_count for _, correct_count in counts_df.collect()]
    assert sum(partition_counts) == 40_000
    assert max(partition_counts) < 4000


def test_row_number_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn("team", lit("hot"))
    no_coalesce_conf = {
        ordering.SLICE_ROWS_SETTING: 400,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        numbered_df = ordering.with_row_number(skewed_df, ["team"], ["id"])
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(expr("position = id + 1"))
        )
        partition_counts = [correct_count for _, correct_count in counts_df.collect()]
    assert sum(partition_counts) == 40_000
    assert max(partition_counts) < 10_000


def test_row_number_is_exact_when_sample_limit_is_reached(spark, tiny_slices):
    numbered_df = ordering.with_row_number(spark.range(400_000), [], ["id"])
    assert numbered_df.filter("position = id + 1").count() == 400_000


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(spark, tiny_slices, limit):
    df = spark.range(4000).withColumn("team", col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["team"], ["id"], limit, reverse=True)
    expected = [
        (row_id, (3999 - row_id) // 2 + 1) for row_id in range(4000 - 2 * limit, 4000)
    ]
    assert to_sorted_tuples(top_df, "id", "position") == expected


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 900) AS key", "sha1(string(id)) AS text"
    )
    counts_df = facts_df.groupBy("key").count()
    joined_df = (
        joins.join_lookup_table(facts_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(("row_count", "is_broadcast"), [(15, True), (16, False)])
def test_broadcast_if_small_respects_size_threshold(spark, row_count, is_broadcast):
    long_path = repeat(lit("x"), joins.BROADCAST_THRESHOLD_BYTES // 16)
    summary_df = joins.broadcast_if_small(
        spark.range(row_count).withColumn("path", long_path)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            "BroadcastHashJoin"
            in get_final_plan(spark.range(10).join(summary_df, "id"))
        ) == is_broadcast


def test_exact_median(rows, tiny_slices):
    values_by_team = {}
    for team, _, row_id, amount in rows.collect():
        if amount is not None:
            values_by_team.setdefault(team, []).append(amount * (row_id % 7))
    weighted_df = rows.withColumn("value", expr("amount * (id % 7)"))
    medians = dict(exact_median(weighted_df, ["team"], "value", "median").collect())
    assert medians == {
        team: statistics.median(values) for team, values in values_by_team.items()
    }


def test_linear_regression_is_exact_for_collinear_points_and_null_for_constant_x(spark):
    points = [
        ("line", 1e3, 5e6 + 2),
        ("line", 3e3, 15e6 + 2),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
    ]
    fits_df = fit_linear_regression(
        create_df(spark, "team string, x double, y double", points), ["team"]
    )
    constant_x_fit, linear_fit = to_sorted_tuples(
        fits_df, "team", "points", "intercept", "slope", "rmse"
    )
    assert constant_x_fit == ("flat", 2, None, None, None)
    assert linear_fit[1:] == pytest.approx((2, 2, 5000, 0), abs=1e-8)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    resolved_df = graphs.resolve_chains(
        create_df(spark, "node int, target int", chain_edges + cyclic_edges)
    )
    expected = [(node, 70, 70 - node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert to_sorted_tuples(resolved_df) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:])) + [(399, leaf) for leaf in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(
        create_df(spark, "node int, other int", edges)
    )
    expected = [
        (node, min(component))
        for node, component in sorted(component_by_node.items())
        if node != min(component)
    ]
    assert to_sorted_tuples(components_df) == expected
