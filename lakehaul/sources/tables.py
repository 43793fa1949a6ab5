"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators.joins import spread
from lakehaul.schemas import TABLES

# Raw JSON compresses well, so even small files are expensive to parse. Repartition on these keys.
_JSON_TABLES = {
    "audit_lines": ("log_name", "line_no"),
    "checkpoint_files": ("file_name",),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``schemas.TABLES`` with its declared schema."""
    df = spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return spread(df, *_JSON_TABLES[table_name]) if table_name in _JSON_TABLES else df


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)
