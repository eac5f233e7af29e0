"""Jobs that read the log as a consumer would, write logs and tables, and report on what they read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import CANARY_TOPIC, DEFAULT_GROUP, MAIN_TOPIC, WINDOW_MS, job_dir
from tidemark.operators.batches import plan_batches
from tidemark.operators.commits import POSITION_KEY
from tidemark.operators.records import distinct_records, read_records, read_rows
from tidemark.operators.windows import log_summary, report_columns
from tidemark.plans.messages import enrich
from tidemark.functions.payload import keep_valid
from tidemark.plans.verdict_sql import PAYLOAD_VERDICTS_SQL, report_sql, with_verdicts
from tidemark.schemas import ENVELOPE_COLUMNS
from tidemark.sinks.keyed_table import KeyedTable, next_batch_id, read_parquet_if_present
from tidemark.sinks.log_folder import read_hourly_archive, read_log_folder, write_hourly_archive, write_log
from tidemark.sinks.report_table import ReportTable
from tidemark.sources.positions import end_positions, group_start_offsets, read_from, start_offsets_at
from tidemark.sources.tables import read_commits, read_log

KEY = ["topic", "partition", "offset"]
DEFAULT_TAIL_START = "2026-05-07 00:00:00"


def source_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The whole log from each partition's first offset, one row per distinct record, unchanged."""
    return distinct_records(read_log(spark, tables))


def source_tail(spark: SparkSession, tables: str, start: str = DEFAULT_TAIL_START) -> DataFrame:
    """Records from each partition's first offset stamped at or after ``start`` (UTC) onwards."""
    log = read_log(spark, tables)
    return distinct_records(read_from(log, start_offsets_at(log, start)))


class ConsumerPositions:
    """Positions a reader commits for its group: the table a restart reads first.

    A restart starts from the greater of the group's commit-log position and the
    position stored here, so it continues where the last run stopped.
    """

    def __init__(self, path: str):
        self.path = path
        self.table = KeyedTable(path, POSITION_KEY, ["committed_offset"])

    def starts(self, spark: SparkSession, commits: DataFrame, group: str) -> DataFrame:
        starts = group_start_offsets(commits, group)
        if read_parquet_if_present(spark, self.path) is None:
            return starts
        own = (self.table.read(spark).where(F.col("group_id") == group)
               .select("topic", "partition", F.col("committed_offset").alias("start_offset")))
        return (starts.unionByName(own).groupBy("topic", "partition")
                .agg(F.max("start_offset").alias("start_offset")))

    def next_run(self, spark: SparkSession) -> int:
        """The number of the run that commits next: a run that failed before its commit is repeated under its number."""
        return next_batch_id(spark, self.path)

    def commit(self, ends: DataFrame, run: int) -> None:
        self.table.upsert(ends, run)


def _unread(spark, tables, group, positions: ConsumerPositions):
    """Unread records of ``group`` up to the log's current end, and the end positions to commit.

    The end is fixed before reading, so the records reported and the
    positions committed afterwards describe the same snapshot of the log.
    """
    log = read_log(spark, tables)
    ends = [r.asDict() for r in end_positions(log, group).collect()]
    ends_df = spark.createDataFrame(ends, "group_id string, topic string, partition int, committed_offset bigint")
    bounded = log.join(ends_df.select("topic", "partition", F.col("committed_offset").alias("_end")),
                       ["topic", "partition"]).where(F.col("offset") < F.col("_end")).drop("_end")
    starts = positions.starts(spark, read_commits(spark, tables), group)
    return read_from(bounded, starts, default_start=True), ends_df


def source_resume(spark: SparkSession, tables: str, group: str = DEFAULT_GROUP,
                  work: str | None = None) -> DataFrame:
    """What ``group`` has not consumed yet, from its last committed position per partition.

    The records are written to a folder of this run, then the end positions are
    committed, so a rerun with the same ``work`` folder continues after them and
    leaves the records of earlier runs where they are. Returns this run's records.
    """
    work = work or job_dir(spark, "source_resume")
    positions = ConsumerPositions(os.path.join(work, "positions"))
    run = positions.next_run(spark)
    out = os.path.join(work, "records", f"run={run}")
    unread, ends = _unread(spark, tables, group, positions)
    write_log(distinct_records(unread), out)
    positions.commit(ends, run)
    return read_log_folder(spark, out)


def source_rate_limited(spark: SparkSession, tables: str, cap: int = 10_000) -> DataFrame:
    """Every distinct record with the micro-batch that reads it, at most ``cap`` records per batch."""
    records = read_log(spark, tables).select(*KEY).distinct()
    return plan_batches(records, cap).select(*KEY, "batch_id")


def sink_log_roundtrip(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the distinct records as a log folder, in place of an earlier write, and read them back."""
    path = path or os.path.join(job_dir(spark, "sink_log_roundtrip"), "log")
    write_log(distinct_records(read_log(spark, tables)), path)
    return read_log_folder(spark, path)


def archive_log_by_hour(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Archive the distinct records in folders by topic and UTC hour, replacing these hours, and read them back."""
    path = path or os.path.join(job_dir(spark, "archive_log_by_hour"), "archive")
    write_hourly_archive(distinct_records(read_log(spark, tables)), path)
    return read_hourly_archive(spark, path)


def quarantine_ingest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Write valid records, enriched, to one table and invalid ones with their reason to another.

    The verdicts are staged once as a table; both outputs are written from the
    stage, so every distinct record lands in exactly one of them. Returns the
    records per topic and reason (null for valid) of the two written tables.
    """
    work = work or job_dir(spark, "quarantine_ingest")
    stage, enriched_path, quarantine_path = (os.path.join(work, n) for n in ("stage", "enriched", "quarantine"))
    records = read_records(read_log(spark, tables), ENVELOPE_COLUMNS + ["raw", "reason", "message", "uid"])
    records.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    enrich(keep_valid(staged)).write.mode("overwrite").parquet(enriched_path)
    staged.where(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    return summarise_ingest(spark, enriched_path, quarantine_path)


def summarise_ingest(spark: SparkSession, enriched_path: str, quarantine_path: str) -> DataFrame:
    valid = spark.read.schema("topic string").parquet(enriched_path).select("topic", F.lit(None).cast("string").alias("reason"))
    invalid = spark.read.schema("topic string, reason string").parquet(quarantine_path).select("topic", "reason")
    return valid.unionByName(invalid).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def report_upsert(spark: SparkSession, tables: str, path: str | None = None,
                  window_ms: int = WINDOW_MS) -> DataFrame:
    """Merge the main topic's windows, then the canary's twice, into one report table."""
    path = path or os.path.join(job_dir(spark, "report_upsert"), "report")
    table = ReportTable(path, window_ms)
    records = read_rows(read_log(spark, tables))
    for run, topic in ((0, MAIN_TOPIC), (1, CANARY_TOPIC), (1, CANARY_TOPIC)):
        table.merge_run(keep_valid(records.where(F.col("topic") == topic)), run)
    return table.read(spark)


def resume_window_report(spark: SparkSession, tables: str, group: str = DEFAULT_GROUP,
                         work: str | None = None, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window reports over what ``group`` has not read; the new end positions are committed afterwards.

    Each run's report has a folder of its own under ``work``; returns this run's.
    """
    work = work or job_dir(spark, "resume_window_report")
    positions = ConsumerPositions(os.path.join(work, "positions"))
    run = positions.next_run(spark)
    report_path = os.path.join(work, "report", f"run={run}")
    unread, ends = _unread(spark, tables, group, positions)
    report_columns(log_summary(read_rows(unread), window_ms), window_ms).write.mode("overwrite").parquet(report_path)
    positions.commit(ends, run)
    return spark.read.parquet(report_path)


# Reference statements in DuckDB SQL over the tables, for tests.
_ENVELOPE_SQL = 'key, value, topic, "partition", "offset", "timestamp"'
SOURCE_REPLAY_SQL = f"SELECT DISTINCT {_ENVELOPE_SQL} FROM log_records"
SOURCE_TAIL_SQL = f"""
WITH s AS (SELECT topic, "partition", min("offset") AS lo FROM log_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-05-07 00:00:00+00' GROUP BY ALL)
SELECT DISTINCT {", ".join("l." + c for c in _ENVELOPE_SQL.split(", "))}
FROM log_records l JOIN s USING (topic, "partition") WHERE l."offset" >= s.lo"""
_GROUP_POSITIONS_SQL = """
WITH c AS (SELECT DISTINCT topic, "partition", committed_offset, committed_at FROM offset_commits
           WHERE group_id = 'bench-flow' AND committed_offset <> -1),
pos AS (SELECT topic, "partition", committed_offset AS lo FROM (
          SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                       ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM c) WHERE rn = 1)
"""
SOURCE_RESUME_SQL = _GROUP_POSITIONS_SQL + f"""
SELECT DISTINCT {", ".join("l." + c for c in _ENVELOPE_SQL.split(", "))}
FROM log_records l LEFT JOIN pos USING (topic, "partition") WHERE pos.lo IS NULL OR l."offset" >= pos.lo"""
SOURCE_RATE_LIMITED_SQL = """
SELECT topic, "partition", "offset",
       CAST(floor((row_number() OVER (ORDER BY topic, "partition", "offset") - 1) / 10000) AS BIGINT) AS batch_id
FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records)"""
SINK_LOG_ROUNDTRIP_SQL = SOURCE_REPLAY_SQL
ARCHIVE_LOG_BY_HOUR_SQL = f"""
SELECT DISTINCT {_ENVELOPE_SQL},
       make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000000) AS hour_start
FROM log_records"""
QUARANTINE_INGEST_SQL = with_verdicts("SELECT topic, reason, count(*) AS records FROM verdicts GROUP BY ALL")
REPORT_UPSERT_SQL = with_verdicts(report_sql())
RESUME_WINDOW_REPORT_SQL = ("WITH " + PAYLOAD_VERDICTS_SQL + ", " + _GROUP_POSITIONS_SQL.strip()[len("WITH "):] + """
, unread AS (SELECT v.* FROM verdicts v LEFT JOIN pos USING (topic, "partition")
             WHERE pos.lo IS NULL OR v."offset" >= pos.lo)""" + report_sql(source="unread"))
