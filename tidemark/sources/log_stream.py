"""Streaming readers of a log folder, and the Kafka options of the same reads.

A log folder is read with Spark's file source and the declared envelope schema,
all files that are there in one micro-batch unless a number is given. A single table file is read through its
folder with a file-name filter, because the file source reads folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import use_small_splits, use_utc
from tidemark.schemas import ENVELOPE, TABLE_SCHEMAS


def stream_folder(spark: SparkSession, path: str, schema=ENVELOPE, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    use_utc(spark)
    use_small_splits(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system it lies in."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` of a tables folder (a ``<name>.parquet`` file or folder)."""
    path = os.path.join(tables, f"{name}.parquet")
    if is_folder(spark, path):
        return stream_folder(spark, path, TABLE_SCHEMAS[name], max_files_per_trigger)
    return stream_folder(spark, tables, TABLE_SCHEMAS[name], max_files_per_trigger, file_glob=f"{name}.parquet")


def stream_log(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables, "log_records", max_files_per_trigger)
