"""Watch a topic log from its newest position, or from a point in time, and report each trigger.

When a monitor first starts, it stores the offset at which it begins in every
partition. Records before it are passed over, whichever file they come in, and
a copy of a reported record isn't counted again, however late it comes. A
partition that appears later is read whole.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import TRIGGER_MS, job_dir
from tidemark.functions.payload import canonical_json, keep_valid
from tidemark.operators.records import READ_COLUMNS
from tidemark.operators.windows import FIRST_ORDER, first_of
from tidemark.plans.ingest import DEFAULT_TAIL_START
from tidemark.sinks.keyed_table import read_parquet_if_present, write_batch
from tidemark.sources.log_stream import stream_log
from tidemark.sources.positions import live_start_offsets, read_from
from tidemark.sources.tables import read_log
from tidemark.streaming.jobs import distinct_stream
from tidemark.streaming.runner import run_until_stopped

REPORT = ("processing_ms bigint, expected_ms bigint, message_count bigint, example_raw string, "
          "recovered_json string, batch_id bigint")


class LiveMonitor:
    """Reports the log of a tables folder every ``trigger_ms``, with its state and reports under ``work``.

    A report holds the time its making took and should take at most, the number
    of valid messages, the text of the first and its recovered JSON. A trigger
    without valid messages reports nothing.
    """

    def __init__(self, spark: SparkSession, tables: str, work: str, trigger_ms: int = TRIGGER_MS):
        self.spark = spark
        self.tables = tables
        self.work = work
        self.trigger_ms = trigger_ms
        self.out = os.path.join(work, "reports")

    def _report(self, batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        example = F.struct("raw", canonical_json(F.col("message"), F.col("uid")).alias("json"))
        found = (keep_valid(batch.select(*READ_COLUMNS))
                 .agg(F.count(F.lit(1)).alias("messages"), first_of(example, FIRST_ORDER).alias("example")).first())
        if found.messages:
            elapsed = int((time.monotonic() - started) * 1000)
            row = (elapsed, self.trigger_ms, found.messages, found.example.raw, found.example.json, batch_id)
            write_batch(self.spark.createDataFrame([row], REPORT), self.out, batch_id)

    def start(self, since: str | None = None) -> StreamingQuery:
        """Start at the log's end, or at the first records stamped ``since`` (UTC) or later; a restart goes on."""
        positions = os.path.join(self.work, "starts")
        if read_parquet_if_present(self.spark, positions) is None:
            live_start_offsets(read_log(self.spark, self.tables), since).write.parquet(positions)
        new = read_from(stream_log(self.spark, self.tables), self.spark.read.parquet(positions), default_start=True)
        return run_until_stopped(distinct_stream(new).writeStream.foreachBatch(self._report),
                                 os.path.join(self.work, "checkpoint"), self.trigger_ms)

    def reports(self) -> DataFrame:
        stored = read_parquet_if_present(self.spark, self.out)
        if stored is None:
            return self.spark.createDataFrame([], REPORT)
        return self.spark.read.schema(REPORT).parquet(self.out)


def live_monitor_report(spark: SparkSession, tables: str, since: str | None = DEFAULT_TAIL_START,
                        trigger_ms: int = TRIGGER_MS, work: str | None = None) -> DataFrame:
    """The reports of a monitor that starts at ``since`` and stops once it has caught up with the log."""
    monitor = LiveMonitor(spark, tables, work or job_dir(spark, "live_monitor_report"), trigger_ms)
    query = monitor.start(since)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return monitor.reports()
