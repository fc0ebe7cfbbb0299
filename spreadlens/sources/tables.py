"""Batch and streaming reads of the stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Glob that a file stream source can watch, whether the table is one file or a folder."""
    return table_path(root, name) + "*"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of newly landed Parquet files."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))
