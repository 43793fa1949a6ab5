"""Compare catalog jobs with their reference SQL and check their physical plans."""

import hashlib
import json
import re
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from lakehaul.operators.ordering import SLICE_ROWS_SETTING
from lakehaul.plans.catalog import JOBS, get_reference_sql
from tests.support import assert_same_table, run_sql, settings, write_tables

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if get_reference_sql(job)]
# These jobs do file and object store I/O, which requires Python tasks.
FILE_IO_JOBS = {"export_logs_json", "write_audit_logs", "stream_upload_arrivals"}
ACTIONS = {
    DataFrame: ["checkpoint", "collect", "count", "toArrow"],
    DataFrameWriter: ["parquet", "text"],
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_selected_jobs(request, spark, folder):
    """Run the jobs for the tests that use the calling fixture concurrently, since each mostly waits."""

    def run_job(name):
        threading.current_thread().name = name
        return JOBS[name](spark, folder).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with settings(
        spark, {SLICE_ROWS_SETTING: 16, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def executed_plans():
    return defaultdict(str)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir, executed_plans):
    """Run the jobs on empty tables and record the physical plan of every action, by job.

    Streaming micro-batches run in their own threads, so their plans are recorded under "batches".
    """

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            name = threading.current_thread().name
            df = self if isinstance(self, DataFrame) else self._df
            executed_plans[name if name in JOBS else "batches"] += get_physical_plan(df)
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        return run_selected_jobs(request, spark, empty_dir)


def assert_matches_sql_spec(futures, name, folder):
    actual = futures[name].result()
    assert actual.num_rows > 0
    assert_same_table(actual, run_sql(folder, get_reference_sql(JOBS[name])))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_reference_sql(on_sample_data, data_dir, name):
    assert_matches_sql_spec(on_sample_data, name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_reference_sql_on_edge_cases_in_non_utc_time_zone(
    on_awkward_rows, awkward_dir, name
):
    assert_matches_sql_spec(on_awkward_rows, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_avoids_python_udfs(
    on_empty_tables, executed_plans, name
):
    result = on_empty_tables[name].result()
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        executed_plans[name] + executed_plans["batches"],
    )
    assert ("InArrow" in executed_plans[name]) == (name in FILE_IO_JOBS)
    unresolved_selectors = 6 if name == "select_log" else 0
    assert result.num_rows == unresolved_selectors


def test_error_report_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(JOBS["error_report"](spark, data_dir))
    assert "EqualTo(status,failed)" in plan
    assert not re.search("ReadSchema: .*chunks", plan)


def test_list_bucket_pushes_down_prefix_filters(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        plan = get_physical_plan(JOBS["list_bucket"](spark, data_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(object_key", plan)


@pytest.mark.parametrize(
    "name", ["error_report", "tail_logs", "list_bucket", "extension_breakdown"]
)
def test_top_k_reports_apply_group_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(JOBS[name](spark, data_dir))
    )


def test_transfer_plan_shuffles_manifest_and_inventory_once_each(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_physical_plan(JOBS["transfer_plan"](spark, data_dir))
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_log_export_shuffles_lines_once(spark, data_dir, monkeypatch):
    plans = []
    original_map_in_arrow = DataFrame.mapInArrow

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(DataFrame, "mapInArrow", capture_plan)
    # Skip repartitioning to simulate a table that already has enough input splits.
    monkeypatch.setattr("lakehaul.sources.tables.spread", lambda df, *keys: df)
    read_plan = get_physical_plan(JOBS["export_logs_json"](spark, data_dir))
    (write_plan,) = [plan for plan in plans if "FileScan parquet" in plan]
    assert (write_plan.count("Exchange"), write_plan.count("Sort [")) == (1, 1)
    post_read_plan, _ = read_plan.split("Generate posexplode")
    assert "Window" in post_read_plan and "Exchange" not in post_read_plan


def test_write_audit_logs_scans_results_once_for_lines_and_once_for_run_totals(
    spark, data_dir, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr("lakehaul.plans.logs.materialize", capture_plan)
    JOBS["write_audit_logs"](spark, data_dir)
    # Two scans of the results (log lines and totals), plus one each for sessions and jobs.
    assert [plan.count("FileScan parquet") for plan in plans] == [4]


@pytest.mark.parametrize("name", ["checkpoint_drift", "recover_done_flags"])
def test_large_tables_parsed_from_json_are_not_broadcast(
    spark, tmp_path, monkeypatch, name
):
    # Synthetic logs and truncated checkpoints, whose IDs alone are twice the broadcast threshold.
    session_ids = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(2048)]
    events = [
        json.dumps({"event": "file_done", "session_id": session_id, "s3_key": "k"})
        for session_id in session_ids
    ]
    tables = {
        "audit_lines": [("1.log", *line) for line in enumerate(events)],
        "checkpoint_files": [(f"{session_id}.json", "{") for session_id in session_ids],
    }
    monkeypatch.setattr("lakehaul.plans.audit.save_table", lambda df, _: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = get_physical_plan(JOBS[name](spark, write_tables(tmp_path, tables)))
    assert "BroadcastExchange" not in plan
    assert plan.count("from_json(") == len(tables)
