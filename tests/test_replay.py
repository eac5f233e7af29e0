"""Replayed sessions and republished topics, on small made-up logs."""

import datetime as dt
import os
import shutil

from tests.logfiles import EPOCH_2024, record, write_tables
from tests.oracle import assert_same_rows
from tidemark.plans.replay import REPLAY_CONSUMER_SESSIONS_SQL, replay_consumer_sessions
from tidemark.plans.republish import CLEAN_POSITIONS_SQL, REPUBLISH_CLEAN_TOPIC_SQL, CleanTopics, republish_clean_topic
from tidemark.plans.windows import window_report
from tidemark.schemas import CONSUMER_SESSIONS
from tidemark.sources.tables import read_commits, read_log


def _tables(spark, folder, rows, sessions):
    """A log, and sessions given as (id, topics, start policy, start and stop in seconds, window length, score factor)."""
    write_tables(folder, rows)

    def at(seconds):
        return None if seconds is None else EPOCH_2024 + dt.timedelta(seconds=seconds)

    made = [(i, "g", "dstream", topics, reset, at(start), at(stop), length, None, factor, "h", None)
            for i, topics, reset, start, stop, length, factor in sessions]
    spark.createDataFrame(made, CONSUMER_SESSIONS).coalesce(1).write.parquet(os.path.join(folder, "s"))
    part = next(f for f in os.listdir(os.path.join(folder, "s")) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(folder, "s", part), os.path.join(folder, "consumer_sessions.parquet"))
    return folder


def test_sessions_start_and_stop_within_windows_of_different_lengths(spark, work):
    rows = [record(i, i * 0.7 % 60, "abc"[i % 3] * (i % 4 + 1), topic="tu"[i % 2]) for i in range(200)]
    folder = _tables(spark, os.path.join(work, "t"), rows + rows[:20], [
        (1, "t, u", " Earliest ", 30, None, 10_000, 10_000), (2, "t,t", None, 10.35, 41.3, 4_000, 3),
        (3, "u", "latest", 10.35, 10.7, 6_000, 0), (4, "t", "smallest", 50, 12, 15_000, 1), (5, "t", "latest", 0, None, 0, 1),
        (6, "none", "earliest", 0, None, 10_000, 1)])
    found = replay_consumer_sessions(spark, folder)
    assert {r.session_id for r in found.select("session_id").distinct().collect()} == {1, 2, 3, 4}
    assert_same_rows(found, folder, REPLAY_CONSUMER_SESSIONS_SQL)
    # A session over all topics from the first record on prints the report of the whole log.
    whole = found.where("session_id = 1").drop("session_id")
    assert sorted(whole.collect()) == sorted(window_report(spark, folder).select(*whole.columns).collect())


def test_clean_topics_carry_positions_over_and_stay_as_they_are(spark, sf0001, work):
    first = republish_clean_topic(spark, sf0001, work)
    assert_same_rows(first, sf0001, REPUBLISH_CLEAN_TOPIC_SQL)
    assert_same_rows(republish_clean_topic(spark, sf0001, work), sf0001, REPUBLISH_CLEAN_TOPIC_SQL)
    assert_same_rows(CleanTopics(spark, work).positions.read(spark), sf0001, CLEAN_POSITIONS_SQL)


def test_later_runs_append(spark, sf0001, work):
    clean, log, commits = CleanTopics(spark, work), read_log(spark, sf0001), read_commits(spark, sf0001)
    half = log.groupBy().agg({"offset": "avg"}).first()[0]
    clean.publish(log.where(f"offset < {half}"), commits)
    before = set(map(tuple, clean.records().select("topic", "partition", "offset", "source_offset").collect()))
    clean.publish(log, commits)
    assert before <= set(map(tuple, clean.records().select("topic", "partition", "offset", "source_offset").collect()))
    assert_same_rows(clean.records(), sf0001, REPUBLISH_CLEAN_TOPIC_SQL)
