"""Scan tables stored as ``<folder>/<name>.parquet``, in batch or as a stream.

Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet
reader, so a job that needs two columns of a wide table reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkspur.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table of the folder."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return read_table(spark, data_dir, name).schema


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan: every new file of the table arrives as new rows.

    The table may be one file or a folder of parts, in any store: the path is
    given as a pattern that only it matches, which the file source resolves in
    the table's own file system.
    """
    ensure_utc(spark)
    schema = table_schema(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
