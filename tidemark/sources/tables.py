"""Batch readers of the tables a job works on.

A tables folder holds one Parquet file or folder per table, named
``<table>.parquet``: ``log_records`` (the topic log), ``consumer_sessions``,
``offset_commits`` and ``window_reports``. Each is read with its declared
schema; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import use_small_splits, use_utc
from tidemark.schemas import TABLE_SCHEMAS


def table_path(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A large log is read in many splits and is returned as it is. A log held in
    a few small files is read by a few tasks; payload parsing is the costly step,
    so those rows are first dealt round-robin to all task slots.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """The topic log as envelope rows, spread over the available task slots."""
    use_small_splits(spark)
    return spread(spark, read_table(spark, tables, "log_records"))


def read_commits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "offset_commits")


def read_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "consumer_sessions")


def read_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "window_reports")
