from unittest.mock import Mock

import pytest

from lakehaul import storage


def session(master, **conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = session("yarn", **{storage.CHECKPOINT_DIR: "hdfs://cluster/shared/"})
    first = storage.new_scratch_path(spark, "plan")
    second = storage.new_scratch_path(spark, "plan")
    assert first.startswith("hdfs://cluster/shared/plan-") and first != second


def test_checkpoint_dir_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    spark = session("yarn", **{"spark.sql.warehouse.dir": "hdfs://cluster/warehouse"})
    monkeypatch.delenv(storage.CHECKPOINT_DIR_VARIABLE, raising=False)
    assert storage.new_scratch_path(spark, "plan").startswith(
        "hdfs://cluster/warehouse/"
    )
    monkeypatch.setenv(storage.CHECKPOINT_DIR_VARIABLE, "/shared")
    assert storage.new_scratch_path(spark, "plan").startswith("/shared/plan-")
    spark.sparkContext.setCheckpointDir.assert_called_with("/shared")


def test_unmounted_checkpoint_dir_raises_instead_of_using_local_dir(monkeypatch):
    monkeypatch.setattr(storage, "mounted_path", lambda spark, path: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR):
        storage.create_mounted_scratch_folder(
            session("local", **{storage.CHECKPOINT_DIR: "s3a://shared"}), "tree"
        )


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(KeyError), storage.temporary_folder(spark, "work") as temp_dir:
        storage.write_text(spark, f"{temp_dir}/note", "é")
        assert storage.read_text(spark, f"{temp_dir}/note") == "é"
        raise KeyError
    assert not storage.exists(spark, temp_dir)
