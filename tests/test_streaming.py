"""Streaming jobs: file boundaries, late rows, restarts, and equality with the batch answer."""

import os

from pyspark.sql import functions as F

from tests.logfiles import record, seconds_from_2024, write_file
from tidemark.operators.records import read_records
from tidemark.operators.windows import window_report
from tidemark.schemas import ENVELOPE
from tidemark.sinks.report_table import ReportTable
from tidemark.sources.log_stream import stream_folder
from tidemark.streaming.jobs import append_report, distinct_stream, stream_report, watch_report
from tidemark.streaming.live_monitor import LiveMonitor, live_monitor_report

# (offset, seconds after 2024-01-01, uid), delivered in four files.
FILES = [
    [(0, 0, "a"), (1, 9, "b"), (2, 10, "a")],
    [(3, 5, "a"), (4, 35, "b")],
    [(5, 6, "a"), (6, 36, "a")],
    [(7, 100, "z")],
]


def _deliver(folder, upto):
    for i in range(upto):
        write_file(folder, i, [record(o, s, u) for o, s, u in FILES[i]])


def _summary(df):
    return sorted((seconds_from_2024(r.window_start_ms), r.message_count, int(r.first_json.split(":")[1].split(",")[0]))
                  for r in df.collect())


def _batch(spark, folder):
    log = spark.read.schema(ENVELOPE).parquet(folder)
    return window_report(read_records(log), valid=F.col("reason").isNull())


def test_stream_equals_batch_and_restart_adds_new_windows(spark, work):
    log = os.path.join(work, "log")
    _deliver(log, 3)
    table = stream_report(stream_folder(spark, log), os.path.join(work, "out"), os.path.join(work, "cp"))
    assert _summary(table.read(spark)) == [(0, 4, 0), (10, 1, 2), (30, 2, 4)]
    assert _summary(table.read(spark)) == _summary(_batch(spark, log))
    # A restart with nothing new changes nothing.
    stream_report(stream_folder(spark, log), os.path.join(work, "out"), os.path.join(work, "cp"))
    assert _summary(table.read(spark)) == [(0, 4, 0), (10, 1, 2), (30, 2, 4)]
    _deliver(log, 4)
    stream_report(stream_folder(spark, log), os.path.join(work, "out"), os.path.join(work, "cp"))
    assert _summary(table.read(spark)) == [(0, 4, 0), (10, 1, 2), (30, 2, 4), (100, 1, 7)]


def test_append_mode_drops_rows_behind_the_watermark(spark, work):
    log, out, cp = (os.path.join(work, n) for n in ("log", "out", "cp"))
    _deliver(log, 3)
    append_report(stream_folder(spark, log, max_files_per_trigger=1), out, cp, delay="0 seconds")
    assert _summary(spark.read.parquet(out)) == [(0, 3, 0), (10, 1, 2)]
    append_report(stream_folder(spark, log, max_files_per_trigger=1), out, cp, delay="0 seconds")
    assert _summary(spark.read.parquet(out)) == [(0, 3, 0), (10, 1, 2)]
    _deliver(log, 4)
    append_report(stream_folder(spark, log, max_files_per_trigger=1), out, cp, delay="0 seconds")
    assert _summary(spark.read.parquet(out)) == [(0, 3, 0), (10, 1, 2), (30, 2, 4)]


def test_stream_dedupe_drops_late_copies_across_restarts(spark, work):
    log, out, cp = (os.path.join(work, n) for n in ("log", "out", "cp"))
    write_file(log, 0, [record(0, 0, "a"), record(1, 1, "a"), record(1, 1, "a")])
    write_file(log, 1, [record(2, 2, "b")])

    def run():
        q = (distinct_stream(stream_folder(spark, log)).select("topic", "partition", "offset")
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", cp)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    # A copy of offset 0 redelivered much later, after a restart.
    write_file(log, 2, [record(0, 0, "a"), record(3, 3, "c")])
    run()
    offsets = sorted(r.offset for r in spark.read.parquet(out).collect())
    assert offsets == [0, 1, 2, 3]


def test_equal_timestamps_take_the_lower_partition(spark, work):
    log = os.path.join(work, "log")
    write_file(log, 0, [record(5, 1, "x", partition=1), record(9, 1, "y", partition=0)])
    rows = _batch(spark, log).collect()
    assert [r.first_raw for r in rows] == ['{"message": 9, "uid":"y"}']


def test_restarted_message_numbers_count_twice(spark, work):
    log = os.path.join(work, "log")
    write_file(log, 0, [record(0, 1, "x", message=1), record(1, 2, "y", message=1)])
    assert [r.message_count for r in _batch(spark, log).collect()] == [2]


def test_console_reports_print_each_window(spark, work):
    from tidemark.streaming.jobs import console_reports
    log = os.path.join(work, "log")
    _deliver(log, 2)
    writer = console_reports(stream_folder(spark, log))
    query = writer.option("checkpointLocation", os.path.join(work, "cp")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming")
    assert sum(p["numInputRows"] for p in query.recentProgress) == 5


def test_live_monitor_passes_over_old_records_and_late_copies(spark, work):
    log = os.path.join(work, "tables", "log_records.parquet")
    write_file(log, 0, [record(0, 0, "old"), record(1, 1, "old")])
    monitor = LiveMonitor(spark, os.path.join(work, "tables"), os.path.join(work, "monitor"), trigger_ms=300)
    query = monitor.start()
    try:
        query.processAllAvailable()
        write_file(log, 1, [record(1, 1, "old"), record(2, 2, "a"), record(3, 3, "b")])
        query.processAllAvailable()
        write_file(log, 2, [record(3, 3, "b"), record(4, 4, "c"), record(0, 5, "d", partition=1)])
        query.processAllAvailable()
    finally:
        query.stop()
    reports = monitor.reports().orderBy("batch_id").collect()
    assert [(r.message_count, r.recovered_json) for r in reports] == \
        [(2, '{"message":2,"uid":"a"}'), (2, '{"message":4,"uid":"c"}')]


def test_live_monitor_starts_at_a_time(spark, work):
    log = os.path.join(work, "tables", "log_records.parquet")
    write_file(log, 0, [record(0, 0, "a"), record(1, 60, "b"), record(2, 30, "c")])
    found = live_monitor_report(spark, os.path.join(work, "tables"), since="2024-01-01 00:01:00", trigger_ms=300)
    assert [(r.message_count, r.example_raw) for r in found.collect()] == [(2, '{"message": 2, "uid":"c"}')]


def test_report_keeps_running_and_takes_in_new_files(spark, work):
    log, table = os.path.join(work, "log"), ReportTable(os.path.join(work, "report"))
    _deliver(log, 1)
    query = watch_report(stream_folder(spark, log), table, os.path.join(work, "cp"), trigger_ms=300)
    try:
        query.processAllAvailable()
        assert _summary(table.read(spark)) == [(0, 2, 0), (10, 1, 2)]
        write_file(log, 1, [record(o, s, u) for o, s, u in FILES[1]])
        query.processAllAvailable()
        assert query.isActive
        assert _summary(table.read(spark)) == [(0, 3, 0), (10, 1, 2), (30, 1, 4)]
    finally:
        query.stop()
