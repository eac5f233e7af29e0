"""Job behaviour beyond the answer: strict failure, idempotent rewrites, resumed reads, repeated runs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tidemark.config import LOG_SHUFFLE_BYTES, LOG_SPLIT_BYTES
from tidemark.plans import anomalies, ingest, log_health
from tidemark.sources.log_stream import stream_log
from tidemark.sources.tables import read_log
from tidemark.streaming import jobs


def test_rewrites_do_not_duplicate(spark, sf0001, work):
    archive = os.path.join(work, "archive")
    first = ingest.archive_log_by_hour(spark, sf0001, path=archive).count()
    again = ingest.archive_log_by_hour(spark, sf0001, path=archive)
    assert again.count() == first == again.select("topic", "partition", "offset").distinct().count()
    log = os.path.join(work, "log")
    assert ingest.sink_log_roundtrip(spark, sf0001, path=log).count() == first
    assert ingest.sink_log_roundtrip(spark, sf0001, path=log).count() == first


def test_resume_continues_after_its_own_commit(spark, sf0001, work):
    first = ingest.source_resume(spark, sf0001, work=work)
    assert first.count() > 0
    # The second run finds the positions the first one committed: nothing is left to read.
    assert ingest.source_resume(spark, sf0001, work=work).count() == 0


def test_resumed_runs_keep_the_records_of_earlier_ones(spark, work):
    from tests.logfiles import record, write_tables
    commits = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, session_id bigint"
    tables, out = os.path.join(work, "tables"), os.path.join(work, "out")
    write_tables(tables, [record(i, i, "a") for i in range(3)])
    spark.createDataFrame([], commits).write.parquet(os.path.join(tables, "offset_commits.parquet"))
    assert ingest.source_resume(spark, tables, work=out).count() == 3
    write_tables(tables, [record(i, i, "a") for i in range(5)])
    assert [r.offset for r in ingest.source_resume(spark, tables, work=out).orderBy("offset").collect()] == [3, 4]
    assert spark.read.parquet(os.path.join(out, "records")).count() == 5


def test_archive_keeps_topics_named_by_digits(spark, work):
    from tests.logfiles import record, write_tables
    tables = write_tables(os.path.join(work, "tables"), [record(0, 0, "a", topic="007")])
    assert [r.topic for r in ingest.archive_log_by_hour(spark, tables).collect()] == ["007"]


def test_a_record_before_a_restart_in_its_minute_stays_in_its_run(spark, work):
    from tests.logfiles import record, write_tables
    # Message number and second: one run starts at 0 s, the next at 90 s.
    sent = [(1, 0), (2, 70), (1, 90), (2, 95)]
    tables = write_tables(os.path.join(work, "tables"), [record(i, s, "a", message=m) for i, (m, s) in enumerate(sent)])
    runs = anomalies.producer_run_segments(spark, tables).orderBy("run_start").collect()
    assert [(r.run_start == r.first_ts, r.records) for r in runs] == [(True, 2), (True, 2)]


def test_report_upsert_equals_the_full_report(spark, sf0001, work):
    from tidemark.plans.windows import window_report
    merged = ingest.report_upsert(spark, sf0001, path=os.path.join(work, "report"))
    full = window_report(spark, sf0001)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.select(*merged.columns).collect()))


def test_offset_holes_add_up_to_the_audit(spark, sf0001):
    holes = log_health.offset_holes(spark, sf0001, block_size=100).groupBy("topic", "partition") \
        .agg(F.sum("missing").alias("m"))
    audit = log_health.delivery_audit(spark, sf0001).where("missing_offsets > 0")
    assert {(r.topic, r.partition, r.m) for r in holes.collect()} == \
        {(r.topic, r.partition, r.missing_offsets) for r in audit.collect()}


def test_every_trigger_of_a_long_run_is_read_by_several_tasks(spark, sf0001, work):
    jobs.long_running_report(spark, sf0001, triggers=2, work=work).collect()
    slots = spark.sparkContext.defaultParallelism
    assert len(list(Path(work, "log").glob("*.parquet"))) == 2 * slots
    assert len(list(Path(work, "out").glob("runs=*"))) == 2


def test_a_log_is_read_in_small_splits(spark, sf0001):
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for read, set_before, expected in ((read_log, "128m", LOG_SPLIT_BYTES), (read_log, "1m", 1 << 20),
                                           (stream_log, "128m", LOG_SPLIT_BYTES)):
            spark.conf.set("spark.sql.files.maxPartitionBytes", set_before)
            read(spark, sf0001)
            assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_shuffled_log_rows_are_read_in_small_parts(spark, sf0001):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    default = spark.conf.get(key)
    try:
        for read in (read_log, stream_log):
            for set_before, expected in (("64MB", str(LOG_SHUFFLE_BYTES)), ("1m", "1m")):
                spark.conf.set(key, set_before)
                read(spark, sf0001)
                assert spark.conf.get(key) == expected
    finally:
        spark.conf.set(key, default)
