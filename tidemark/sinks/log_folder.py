"""Write a topic log, or an hourly archive of it, as a Parquet folder.

The log folder is laid out by topic and partition, like a broker's log
directories, with each file sorted by offset so that Parquet row-group
statistics prune offset-range reads. Records are spread over writer tasks by
(topic, partition, offset block): a hot partition is split over many files
instead of one task, and no task writes to many folders.

Writes replace the folder's content (``overwrite``), so writing the same
records again leaves the same rows. The hourly archive replaces only the
topic-hour folders it writes (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tidemark.functions.timebuckets import HOUR_MS, bucket_start_ms
from tidemark.operators.sequences import offset_block
from tidemark.schemas import ENVELOPE, ENVELOPE_COLUMNS

# Offsets per writer task and file within one partition.
FILE_OFFSETS = 1 << 22
# Files that a task keeps open while it writes rows in file order.
OPEN_FILES = 16
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_log(records: DataFrame, path: str, file_offsets: int = FILE_OFFSETS, regroup: bool = True,
              more: tuple[str, ...] = ()) -> None:
    """Write envelope rows, and ``more`` columns, as a log folder at ``path``, replacing what was there.

    ``regroup=False`` skips the shuffle for rows whose tasks already hold
    contiguous offset ranges of each partition, as generated rows do.
    """
    rows = records.select(*ENVELOPE_COLUMNS, *more)
    if regroup:
        rows = rows.repartition("topic", "partition", offset_block("offset", file_offsets))
    (rows.sortWithinPartitions("topic", "partition", "offset")
     .write.mode("overwrite").partitionBy("topic", "partition").parquet(path))


def in_file_order(log: DataFrame, file_offsets: int = FILE_OFFSETS) -> DataFrame:
    """The distinct rows of ``log``, which may hold copies, dealt to tasks and sorted as :func:`write_log` does.

    One shuffle brings copies together and offset ranges into order.
    """
    rows = log.withColumn("_block", offset_block("offset", file_offsets)).repartition("topic", "partition", "_block").distinct()
    return rows.drop("_block").sortWithinPartitions("topic", "partition", "offset")


def write_ordered_log(rows: DataFrame, path: str) -> None:
    """Write rows that come in file order as a log folder at ``path``, replacing what was there.

    They aren't sorted again, as each task keeps the files of several partitions open at once.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_OPEN_FILES_KEY)
    conf.set(_OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("topic", "partition").parquet(path)
    finally:
        conf.set(_OPEN_FILES_KEY, before)


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows of a log folder, read with the declared schema."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def write_hourly_archive(records: DataFrame, path: str) -> None:
    """Write envelope rows to ``path`` in folders by topic and UTC hour of the record time."""
    hour_ms = bucket_start_ms(F.col("timestamp"), HOUR_MS)
    (records.select(*ENVELOPE_COLUMNS)
     .withColumn("hour_start", F.timestamp_millis(hour_ms))
     .withColumn("hour", F.date_format(F.col("hour_start"), "yyyy-MM-dd-HH"))
     .repartition("topic", "hour", "partition", offset_block("offset", FILE_OFFSETS))
     .sortWithinPartitions("topic", "hour", "partition", "offset")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "hour").parquet(path))


def read_hourly_archive(spark: SparkSession, path: str) -> DataFrame:
    # Declared, because a topic named by digits would come back from its folder's name as a number.
    archived = StructType([*ENVELOPE.fields, StructField("hour_start", TimestampType())])
    return spark.read.schema(archived).parquet(path).select(*ENVELOPE_COLUMNS, "hour_start")
