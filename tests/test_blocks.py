"""Order-dependent jobs give the same answer however finely their keys are split into blocks."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark.operators.batches import number_records, plan_batches
from tidemark.operators.sequences import offset_block, with_previous, with_running_max_before
from tidemark.plans import anomalies, log_health
from tidemark.sources.tables import read_log


def test_late_records_independent_of_block_size(spark, sf001):
    assert_same_rows(log_health.late_records(spark, sf001, block_size=97), sf001, log_health.LATE_RECORDS_SQL)


def test_previous_and_running_max_match_plain_windows(spark, sf001):
    records = read_log(spark, sf001).select("topic", "partition", "offset", "timestamp").distinct()
    keys = ["topic", "partition"]
    blocked = with_previous(records, keys, ["offset"], F.col("timestamp"), "prev", offset_block("offset", 50))
    blocked = with_running_max_before(blocked, keys, "offset", "timestamp", "ahead", 50)
    w = Window.partitionBy(*keys).orderBy("offset")
    plain = (records.withColumn("prev", F.lag("timestamp").over(w))
             .withColumn("ahead", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    assert Counter(map(tuple, blocked.collect())) == Counter(map(tuple, plain.select(*blocked.columns).collect()))


def test_numbering_and_batches(spark, sf001):
    records = read_log(spark, sf001).select("topic", "partition", "offset").distinct()
    numbered = number_records(records, block_size=64)
    plain = records.withColumn("seq", F.row_number().over(Window.orderBy("topic", "partition", "offset")) - 1)
    assert Counter(map(tuple, numbered.collect())) == Counter(map(tuple, plain.select(*numbered.columns).collect()))
    batches = plan_batches(records, cap=1000, block_size=64)
    sizes = {r.batch_id: r.n for r in batches.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(1 <= n <= 1000 for n in sizes.values())
    falls = (batches.withColumn("prev", F.lag("batch_id").over(Window.partitionBy("topic", "partition")
                                                                 .orderBy("offset")))
             .where(F.col("batch_id") < F.col("prev")).count())
    assert falls == 0


def test_interarrival_gap_counts(spark, sf001):
    got = {(r.topic, r.partition): r.gaps for r in anomalies.approx_interarrival_quantiles(spark, sf001, block_size=100)
           .collect()}
    records = read_log(spark, sf001).select("topic", "partition", "offset").distinct()
    expected = {(r.topic, r.partition): r.n - 1 for r in records.groupBy("topic", "partition")
                .agg(F.count("*").alias("n")).collect()}
    assert got == expected
