"""Compare the approximate jobs with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from lakehaul.operators import runs
from lakehaul.operators.key_filter import KeyFilter
from lakehaul.plans.catalog import JOBS
from lakehaul.plans.logs import EVENTS_CTES
from lakehaul.plans.runs import RESULTS_CTE
from tests.support import read_tree, run_sql, to_sorted_tuples


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, query):
    return [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]


def assert_percentiles_within_tolerance(rows, sorted_values):
    assert len(rows) == 3 * len(sorted_values)
    for group, percentile, count, value in rows:
        values = sorted_values[group]
        target_rank = len(values) * percentile / 100
        tolerance = 0.005 * len(values) + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, value) + tolerance
        )


def test_size_percentiles(spark, folder):
    sizes_sql = """
        SELECT coalesce(nullif(regexp_extract(entry_path, '^(/[^/]*/[^/]*)/', 1), ''), '/'),
               list(size_bytes ORDER BY size_bytes)
        FROM fs_entries WHERE kind = 'file' AND size_bytes IS NOT NULL GROUP BY 1"""
    assert_percentiles_within_tolerance(
        to_sorted_tuples(JOBS["approx_size_quantiles"](spark, folder)),
        dict(query_exact_rows(folder, sizes_sql)),
    )


def test_speed_percentiles(spark, folder):
    speeds_sql = f"""
        WITH {EVENTS_CTES}
        SELECT coalesce(h.endpoint, '?'), list(e.speed_bytes_sec ORDER BY e.speed_bytes_sec)
        FROM events e LEFT JOIN headers h USING (log_name)
        WHERE e.event = 'file_done' AND e.speed_bytes_sec IS NOT NULL GROUP BY 1"""
    assert_percentiles_within_tolerance(
        to_sorted_tuples(JOBS["approx_speed_quantiles"](spark, folder)),
        dict(query_exact_rows(folder, speeds_sql)),
    )


def test_distinct_objects(spark, folder):
    counts_sql = f"""
        WITH {RESULTS_CTE},
        done AS (
            SELECT bucket_name, make_timestamp(epoch_us(ended_at))::DATE AS day, object_key
            FROM results JOIN upload_sessions USING (session_id) WHERE status = 'done')
        SELECT bucket_name, day, count(*), count(DISTINCT object_key),
               (SELECT count(DISTINCT object_key) FROM done e
                WHERE e.bucket_name = d.bucket_name AND e.day <= d.day)
        FROM done d GROUP BY bucket_name, day ORDER BY bucket_name, day"""
    approx_rows = to_sorted_tuples(JOBS["approx_distinct_objects"](spark, folder))
    for approx_row, exact_row in zip(
        approx_rows, query_exact_rows(folder, counts_sql), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def assert_heavy_hitters_within_tolerance(approx_counts, exact_counts):
    tolerance = 0.001 * sum(exact_counts.values())
    assert {
        path for path, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(approx_counts)
    for path, estimate in approx_counts.items():
        assert (
            exact_counts[path] >= tolerance
            and abs(estimate - exact_counts[path]) <= tolerance
        )


def test_failing_folders(spark, folder):
    counts_sql = f"""
        WITH {RESULTS_CTE}
        SELECT regexp_extract(local_path, '(?s)^(.*)/', 1), count(*)
        FROM results WHERE status = 'failed' GROUP BY 1"""
    approx_counts = dict(JOBS["approx_failing_folders"](spark, folder).collect())
    assert_heavy_hitters_within_tolerance(
        approx_counts, dict(query_exact_rows(folder, counts_sql))
    )


def test_failing_folders_when_cardinality_exceeds_sketch_capacity(spark):
    failures_df = spark.range(200_000).selectExpr(
        "id AS result_id",
        "'failed' AS status",
        "string(if(id % 2 = 0, -id, floor(log2(1 + pmod(hash(id), 100000)) * 8))) AS folder",
        "concat(folder, '/file') AS local_path",
    )
    approx_counts = dict(runs.find_top_failing_folders(failures_df).collect())
    assert_heavy_hitters_within_tolerance(
        approx_counts, dict(failures_df.groupBy("folder").count().collect())
    )


def test_prefilter_has_no_false_negatives_and_bounded_size(spark, folder, tmp_path):
    expected_sql = """
        SELECT session_id, object_key, last_modified IS NOT NULL
        FROM session_files JOIN upload_sessions USING (session_id)
        LEFT JOIN (SELECT DISTINCT * FROM bucket_objects) USING (bucket_name, object_key, size_bytes)
        WHERE NOT done ORDER BY 1, 2"""
    prefilter_rows = to_sorted_tuples(
        JOBS["existing_key_prefilter"](spark, folder, str(tmp_path))
    )
    predictions_by_label = {True: [], False: []}
    for row, (*file_id, is_listed) in zip(
        prefilter_rows, query_exact_rows(folder, expected_sql), strict=True
    ):
        assert list(row[:2]) == file_id
        predictions_by_label[is_listed].append(row[-1])
    assert predictions_by_label[True] and all(predictions_by_label[True])
    assert (
        sum(predictions_by_label[False]) <= 0.02 * len(predictions_by_label[False]) + 5
    )
    [(object_count,)] = query_exact_rows(folder, "SELECT count(*) FROM bucket_objects")
    assert sum(map(len, read_tree(tmp_path).values())) <= 4 * object_count + 65_536


def test_key_filter_distinguishes_objects_by_size(spark):
    objects_df = spark.range(50_000).selectExpr(
        "'b' AS bucket_name", "string(id) AS object_key", "id AS size_bytes"
    )
    resized_df = objects_df.withColumn("size_bytes", col("size_bytes") + 1)
    assert (
        KeyFilter.build(objects_df).screen(resized_df).filter("maybe_exists").count()
        < 50
    )
