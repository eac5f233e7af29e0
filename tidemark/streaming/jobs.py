"""Streaming jobs: window reports, deduplication, quarantine, totals and positions kept up to date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.config import TRIGGER_MS, WINDOW_MS, job_dir
from tidemark.functions.payload import is_valid, keep_valid, with_payload
from tidemark.functions.report_text import render_report
from tidemark.functions.timebuckets import DAY_MS, bucket_start_ms
from tidemark.operators.commits import COMMIT_ORDER, POSITION_KEY
from tidemark.operators.records import READ_COLUMNS
from tidemark.operators.windows import FIRST_ORDER, first_of, report_columns, window_summary
from tidemark.plans.ingest import summarise_ingest
from tidemark.plans.messages import enrich
from tidemark.plans.verdict_sql import report_sql, with_verdicts
from tidemark.schemas import ENVELOPE, ENVELOPE_COLUMNS, OFFSET_COMMITS, RECORD_KEY
from tidemark.sinks.keyed_table import write_batch
from tidemark.sinks.report_table import CountTable, ReportTable
from tidemark.sinks.span_table import SpanTable
from tidemark.sources.log_stream import stream_folder, stream_log, stream_table
from tidemark.sources.tables import read_log
from tidemark.streaming.dedupe import drop_redelivered
from tidemark.streaming.runner import paths, run_available, run_until_stopped


# Some producers' clocks run six hours ahead; the watermark of the append report must not pass windows still filling.
APPEND_DELAY = "7 hours"


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Records of a log stream with their verdict, each (topic, partition, offset) once, however late its copy.

    Copies are dropped with a bitmap of seen offsets per partition block
    (:mod:`tidemark.streaming.dedupe`), so the state grows by a bit per record.
    """
    return with_payload(drop_redelivered(stream.select(*ENVELOPE_COLUMNS)))


def read_stream(stream: DataFrame) -> DataFrame:
    """Records of a log stream with their verdict, copies included, for tables that don't count a copy again."""
    return with_payload(stream.select(*ENVELOPE_COLUMNS))


def report_writer(stream: DataFrame, table: ReportTable) -> DataStreamWriter:
    """Keep a window report table up to date from a log stream.

    Each micro-batch merges the windows that its records touch into the table;
    late records still update their window. The table tells copies by the
    offsets it has seen, so nothing is held in streaming state.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_run(keep_valid(batch.select(*READ_COLUMNS)), batch_id)

    return read_stream(stream).writeStream.foreachBatch(merge)


def stream_report(stream: DataFrame, table_path: str, checkpoint: str, window_ms: int = WINDOW_MS,
                  keys: list[str] | None = None) -> ReportTable:
    """A window report table (per window and ``keys``) over all of a log stream that is there now."""
    table = ReportTable(table_path, window_ms, keys)
    run_available(report_writer(stream, table), checkpoint)
    return table


def watch_report(stream: DataFrame, table: ReportTable, checkpoint: str,
                 trigger_ms: int = TRIGGER_MS) -> StreamingQuery:
    """Keep ``table`` up to date every ``trigger_ms`` until the returned query is stopped.

    A later :func:`watch_report` or :func:`stream_report` with the same checkpoint goes on where it stopped.
    """
    return run_until_stopped(report_writer(stream, table), checkpoint, trigger_ms)


def stream_window_report(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS,
                         work: str | None = None) -> DataFrame:
    """The window report kept up to date while the log streams in."""
    checkpoint, out = paths(work or job_dir(spark, "stream_window_report"))
    return stream_report(stream_log(spark, tables), out, checkpoint, window_ms).read(spark)


def stream_window_report_by_uid(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS,
                                work: str | None = None) -> DataFrame:
    """The per-uid window report kept up to date while the log streams in."""
    checkpoint, out = paths(work or job_dir(spark, "stream_window_report_by_uid"))
    return stream_report(stream_log(spark, tables), out, checkpoint, window_ms, keys=["uid"]).read(spark)


def append_report(stream: DataFrame, out: str, checkpoint: str, window_ms: int = WINDOW_MS,
                  delay: str = APPEND_DELAY) -> None:
    """Append one report row per window to ``out`` once the watermark (``delay`` behind the newest record) passes it.

    Copies are recognised by (topic, partition, offset, timestamp), so the
    deduplication state is dropped with the watermark, like the window state.
    Records later than ``delay`` are left out.
    """
    records = (with_payload(stream.select(*ENVELOPE_COLUMNS))
               .withWatermark("timestamp", delay)
               .dropDuplicates([*RECORD_KEY, "timestamp"]))
    first = F.struct(F.col("raw"), F.col("message"), F.col("uid"), F.unix_millis("timestamp").alias("ms"))
    summary = (records.groupBy(F.window("timestamp", f"{window_ms} milliseconds").alias("w"))
               .agg(F.count_if(is_valid()).alias("message_count"),
                    first_of(first, FIRST_ORDER, is_valid()).alias("first"))
               .where(F.col("message_count") > 0)
               .withColumn("window_start_ms", F.unix_millis(F.col("w.start"))))
    run_available(report_columns(summary, window_ms).writeStream.outputMode("append").format("parquet")
                  .option("path", out), checkpoint)


def stream_window_report_append(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS,
                                delay: str = APPEND_DELAY, work: str | None = None) -> DataFrame:
    """Stream the log with a watermark and append each window's report once the window closes."""
    checkpoint, out = paths(work or job_dir(spark, "stream_window_report_append"))
    append_report(stream_log(spark, tables), out, checkpoint, window_ms, delay)
    return spark.read.parquet(out)


def stream_dedupe_redelivered(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Each distinct record written once to the output table, however late its copies arrive."""
    checkpoint, out = paths(work or job_dir(spark, "stream_dedupe_redelivered"))
    records = drop_redelivered(stream_log(spark, tables).select(*ENVELOPE_COLUMNS))
    run_available(records.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*ENVELOPE_COLUMNS)


def stream_quarantine(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Append valid records, enriched, to one table and invalid ones with their reason to a quarantine table."""
    work = work or job_dir(spark, "stream_quarantine")
    checkpoint = os.path.join(work, "checkpoint")
    enriched_path, quarantine_path = os.path.join(work, "enriched"), os.path.join(work, "quarantine")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(enrich(keep_valid(batch.select(*READ_COLUMNS))), enriched_path, batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason"),
                    quarantine_path, batch_id)
        batch.unpersist()

    run_available(distinct_stream(stream_log(spark, tables)).writeStream.foreachBatch(ingest), checkpoint)
    return summarise_ingest(spark, enriched_path, quarantine_path)


def stream_uid_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running valid-message totals per uid, kept in a table as the log streams in."""
    checkpoint, out = paths(work or job_dir(spark, "stream_uid_counts"))
    table = CountTable(out, ["uid"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_run(keep_valid(batch.select("uid", *RECORD_KEY, "reason")), batch_id)

    run_available(read_stream(stream_log(spark, tables)).writeStream.foreachBatch(merge), checkpoint)
    return table.totals(spark).withColumnRenamed("message_count", "messages")


def latest_rows(path: str, keys: dict[str, str], values: dict[str, str]) -> SpanTable:
    """A table that keeps, per ``keys``, the row that is greatest by ``values``, in their order; both by name and type."""
    latest = F.max(F.struct(*values)).alias("_row")
    return SpanTable(path, ", ".join(f"{k} {v}" for k, v in {**keys, **values}.items()),
                     lambda rows: rows.groupBy(*keys).agg(latest).select(*keys, "_row.*"))


def stream_commit_positions(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The latest committed position per group and partition, upserted as the commit log streams in.

    The table keeps the greatest commit by (committed_at, committed_offset,
    session_id), so an older commit arriving later never replaces a newer one.
    """
    checkpoint, out = paths(work or job_dir(spark, "stream_commit_positions"))
    kinds = {f.name: f.dataType.simpleString() for f in OFFSET_COMMITS}
    table = latest_rows(out, {c: kinds[c] for c in POSITION_KEY}, {c: kinds[c] for c in COMMIT_ORDER})

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.store(table.merge(batch.select(*POSITION_KEY, *COMMIT_ORDER)), batch_id)

    commits = stream_table(spark, tables, "offset_commits").where(F.col("committed_offset") != -1)
    run_available(commits.writeStream.foreachBatch(upsert), checkpoint)
    return table.read(spark).select(*POSITION_KEY, "committed_offset", "committed_at", "session_id")


class WindowCountStore:
    """User code for :func:`sink_callback`: stores each batch's changed windows under its batch id."""

    def __init__(self, path: str):
        self.table = latest_rows(path, {"window_start_ms": "bigint"}, {"batch_id": "bigint", "message_count": "bigint"})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.store(batch.select("window_start_ms", F.lit(batch_id).cast("bigint").alias("batch_id"), "message_count"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def stream_window_counts(stream: DataFrame, callback, checkpoint: str, counts_path: str,
                         window_ms: int = WINDOW_MS):
    """Hand each micro-batch's changed windows (start, total valid-message count) and batch id to ``callback``.

    The batch's records are merged into a table first, then the totals of
    the windows it touched are read back and handed over, so a retried batch
    hands the same rows again.
    """
    counts = CountTable(counts_path, ["window_start_ms"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        records = keep_valid(batch.select("timestamp", *RECORD_KEY, "reason")) \
            .withColumn("window_start_ms", bucket_start_ms(F.col("timestamp"), window_ms))
        counts.merge_run(records, batch_id)
        callback(counts.totals(batch.sparkSession, only=counts.run(batch.sparkSession, batch_id)), batch_id)

    return run_available(read_stream(stream).writeStream.foreachBatch(deliver), checkpoint)


def sink_callback(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Per window, the last count a streaming job handed to user code, with the batch that handed it."""
    work = work or job_dir(spark, "sink_callback")
    checkpoint, out = paths(work)
    store = WindowCountStore(out)
    stream_window_counts(stream_log(spark, tables), store, checkpoint, os.path.join(work, "counts"))
    return store.read(spark).select("window_start_ms", "message_count", "batch_id")


def console_reports(stream: DataFrame, window_ms: int = WINDOW_MS):
    """A streaming writer that prints each window's report block to the console as windows update."""
    records = keep_valid(distinct_stream(stream).select(*READ_COLUMNS))
    text = report_columns(window_summary(records, window_ms), window_ms).select("window_start_ms", render_report()
                                                                                .alias("report"))
    return text.writeStream.outputMode("update").format("console").option("truncate", False)


def backlog_window_report(spark: SparkSession, tables: str, window_ms: int = WINDOW_MS,
                          work: str | None = None) -> DataFrame:
    """Replay the log from its oldest record into a window report table and a quarantine table.

    Each micro-batch quarantines its invalid records with their reason and
    merges its valid ones into the report table under its
    batch id. A batch retried after a failure replaces its own writes; a restart
    on the same ``work`` folder continues from the checkpoint. Both tables
    take a copy of a record for the record itself.
    """
    work = work or job_dir(spark, "backlog_window_report")
    report, quarantine = ReportTable(os.path.join(work, "report"), window_ms), quarantine_table(os.path.join(work, "quarantine"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        invalid = batch.where(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason")
        quarantine.store(quarantine.merge(invalid), batch_id)
        report.merge_run(keep_valid(batch.select(*READ_COLUMNS)), batch_id)
        batch.unpersist()

    run_available(read_stream(stream_log(spark, tables)).writeStream.foreachBatch(publish), os.path.join(work, "checkpoint"))
    return report.read(spark)


def quarantine_table(path: str) -> SpanTable:
    """Invalid records with their reason, each once."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPE)
    return SpanTable(path, columns + ", reason string", lambda rows: rows.distinct())


def long_running_report(spark: SparkSession, tables: str, triggers: int = 20, work: str | None = None) -> DataFrame:
    """Per UTC day: windows with a valid message, their messages, and the most in one window.

    The log is dealt into files, one per task slot for each trigger, and streamed into a window report
    table, which is compacted on the way; the days are summed up from the table.
    """
    work = work or job_dir(spark, "long_running_report")
    checkpoint, out = paths(work)
    log = os.path.join(work, "log")
    slots = spark.sparkContext.defaultParallelism
    read_log(spark, tables).repartition(triggers * slots).write.mode("ignore").parquet(log)
    report = stream_report(stream_folder(spark, log, max_files_per_trigger=slots), out, checkpoint).read(spark)
    return (report.groupBy((F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(DAY_MS))).alias("day_start_ms"))
            .agg(F.count(F.lit(1)).alias("windows"), F.sum("message_count").alias("message_count"),
                 F.max("message_count").alias("busiest_count")))


# Reference statements in DuckDB SQL over the tables, for tests: a stream's
# final result equals the batch answer over the whole input.
STREAM_WINDOW_REPORT_SQL = with_verdicts(report_sql())
STREAM_WINDOW_REPORT_BY_UID_SQL = with_verdicts(report_sql(keys=["uid"]))
BACKLOG_WINDOW_REPORT_SQL = STREAM_WINDOW_REPORT_SQL
STREAM_DEDUPE_REDELIVERED_SQL = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM log_records'
STREAM_QUARANTINE_SQL = with_verdicts("SELECT topic, reason, count(*) AS records FROM verdicts GROUP BY ALL")
STREAM_UID_COUNTS_SQL = with_verdicts("SELECT uid, count(*) AS messages FROM verdicts WHERE reason IS NULL GROUP BY uid")
LONG_RUNNING_REPORT_SQL = f"""
SELECT CAST(floor(window_start_ms / 86400000) AS BIGINT) * 86400000 AS day_start_ms, count(*) AS windows,
       CAST(sum(message_count) AS BIGINT) AS message_count, max(message_count) AS busiest_count
FROM ({STREAM_WINDOW_REPORT_SQL}) GROUP BY ALL"""
STREAM_COMMIT_POSITIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at, session_id
           FROM offset_commits WHERE committed_offset <> -1)
SELECT group_id, topic, "partition", committed_offset, committed_at, session_id FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC, session_id DESC) AS rn FROM c)
WHERE rn = 1"""
