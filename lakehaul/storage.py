"""Scratch storage for intermediate results, and file system helpers for jobs.

Intermediate data is stored under the shared folder set by ``spark.checkpoint.dir``, so it survives
executor loss. If that is unset, the folder falls back to the ``LAKEHAUL_CHECKPOINT_DIR``
environment variable, then to a folder in the warehouse. Only :func:`temporary_folder` deletes
anything, and only the folder it created.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import inline, lit

CHECKPOINT_DIR = "spark.checkpoint.dir"
CHECKPOINT_DIR_VARIABLE = "LAKEHAUL_CHECKPOINT_DIR"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared folder."""
    return f"{_get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary folder under ``parent`` or the shared folder, and delete it on exit."""
    folder = (
        f"{parent}/.{label}-{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, label)
    )
    file_system, location = _resolve_filesystem(spark, folder)
    file_system.mkdirs(location)
    try:
        yield folder
    finally:
        file_system.delete(location, True)


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``path`` on success. Fails if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    with temporary_folder(
        spark, "staged", _resolve_filesystem(spark, path)[1].getParent().toString()
    ) as folder:
        yield folder
        rename(spark, folder, path)


def create_mounted_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that tasks can access with local file I/O."""
    folder = mounted_path(spark, new_scratch_path(spark, label))
    if folder is None:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors have mounted."
        )
    os.makedirs(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next write or checkpoint of ``rows``."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Return a single-row DataFrame with the given Python values."""
    return spark.createDataFrame(pa.Table.from_pylist([values]))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its file system."""
    file_system, location = _resolve_filesystem(spark, path)
    return file_system.exists(location)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, location = _resolve_filesystem(spark, path)
    file_system.createNewFile(location)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder within its file system. Fails if ``target`` exists."""
    (file_system, location), (_, destination) = _resolve_filesystem(
        spark, path
    ), _resolve_filesystem(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(location, destination):
        raise OSError(f"cannot rename {path} to {target}")


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small file without a Spark job. Fails if it exists, unless ``replace`` is set."""
    file_system, location = _resolve_filesystem(spark, path)
    with closing(file_system.create(location, replace)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file without a Spark job."""
    file_system, location = _resolve_filesystem(spark, path)
    with closing(file_system.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``. Intended for table folders, not data files."""
    file_system, location = _resolve_filesystem(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(location) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host of its file system."""
    return _resolve_filesystem(spark, path)[1].toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or None if it is on remote storage such as HDFS or S3."""
    uri = _resolve_filesystem(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or sc.getCheckpointDir()
        or os.environ.get(CHECKPOINT_DIR_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/lakehaul-scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
