"""Tables kept by numbered runs: compaction, repeated runs and stops; and logs without valid records."""

import os

import pytest
from pyspark.sql import functions as F

from tests.logfiles import record, write_tables
from tidemark.plans import ingest
from tidemark.sinks.report_table import CountTable
from tidemark.sinks.span_table import SpanTable
from tidemark.streaming import jobs


def _table(path):
    return SpanTable(path, "k long, v long", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), fan=2)


def test_reads_few_folders_and_all_runs(spark, work):
    table, rows = _table(work), {}
    assert table.read(spark).count() == 0
    for run in range(11):
        table.store(spark.createDataFrame([(run % 3, run), (9, 0)], table.schema), run)
        rows |= {run % 3: run, 9: 0}
        assert {r.k: r.v for r in table.read(spark).collect()} == rows
    assert table.spans(spark) == [(0, 7), (8, 9), (10, 10)]
    # A repeated run changes nothing.
    table.store(spark.createDataFrame([(1, 10), (9, 0)], table.schema), 10)
    assert {r.k: r.v for r in table.read(spark).collect()} == rows


def test_a_stop_during_compaction_loses_nothing(spark, work):
    table = _table(work)
    for run in range(4):
        table.store(spark.createDataFrame([(run, run)], table.schema), run)
    # As a stop would leave it: the widest folder without its mark of completion, and half of its rows.
    os.remove(os.path.join(work, "runs=0-3", "_SUCCESS"))
    assert table.spans(spark) == [(0, 1), (2, 3)]
    assert table.read(spark).count() == 4
    table.store(spark.createDataFrame([(3, 3)], table.schema), 3)
    assert table.spans(spark) == [(0, 3)] and table.read(spark).count() == 4


def test_copies_count_once_whichever_run_brings_them(spark, work):
    table = CountTable(work, ["uid"])
    rows = [("a", "t", 0, i) for i in (0, 1, 63, 64, 1 << 40)]
    for run in range(3):
        table.merge_run(spark.createDataFrame(rows[run:] + rows[:2] + [("b", "t", 0, 99)] * 2,
                                              "uid string, topic string, partition int, offset long"), run)
    assert {r.uid: r.message_count for r in table.totals(spark).collect()} == {"a": 5, "b": 1}


@pytest.mark.parametrize("rows", [[], [{**record(i, i, "a"), "value": v} for i, v in enumerate((None, b"", b"[1]", b"\xff"))]],
                         ids=["empty", "all invalid"])
@pytest.mark.parametrize("job", [ingest.report_upsert, jobs.stream_window_report, jobs.stream_window_report_by_uid,
                                 jobs.backlog_window_report, jobs.stream_uid_counts, jobs.sink_callback, jobs.long_running_report],
                         ids=lambda job: job.__name__)
def test_logs_without_valid_records_report_nothing(spark, work, job, rows):
    found = job(spark, write_tables(os.path.join(work, "tables"), rows))
    assert found.columns and found.collect() == []
