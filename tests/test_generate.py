"""Generation: bounds, pool shape and exclusion, uniform draw, progress marks and the published layout."""

import os
import re

from pyspark.sql import functions as F

from tests.logfiles import record, write_tables
from tidemark.plans import generate

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_bounds(spark, sf0001):
    assert generate.generate_messages(spark, sf0001, n=1).count() == 0
    assert [tuple(r) for r in generate.publish_progress(spark, sf0001, n=1).collect()] == [("total", 0)]
    rows = generate.generate_messages(spark, sf0001, n=100_001)
    stats = rows.agg(F.count("*"), F.min("message"), F.max("message"), F.countDistinct("uid")).first()
    assert tuple(stats) == (100_000, 1, 100_000, 100)
    shares = rows.groupBy("uid").count().agg(F.min("count"), F.max("count")).first()
    assert 800 < shares[0] and shares[1] < 1200
    marks = generate.publish_progress(spark, sf0001, n=100_001).collect()
    assert sorted(r.pushed for r in marks if r.kind == "progress") == list(range(10_000, 100_001, 10_000))
    assert [r.pushed for r in marks if r.kind == "total"] == [100_000]


def test_pool_is_reproducible_and_avoids_log_uids(spark, work):
    clean = write_tables(os.path.join(work, "clean"), [record(0, 0, "not-a-pool-uid")])
    pool = {r.idx: r.uid for r in generate.generate_uid_pool(spark, clean, pool_size=20, seed=7).collect()}
    assert sorted(pool) == list(range(20)) and len(set(pool.values())) == 20
    assert all(UUID4.match(u) for u in pool.values())
    assert pool == {r.idx: r.uid for r in generate.generate_uid_pool(spark, clean, pool_size=20, seed=7).collect()}
    # A log already using three of those uids, in upper case and padded, forces fresh ones.
    used = [pool[0].upper(), " " + pool[5] + "\\t", pool[19]]
    taken = write_tables(os.path.join(work, "taken"), [record(i, i, u) for i, u in enumerate(used)])
    again = {r.idx: r.uid for r in generate.generate_uid_pool(spark, taken, pool_size=20, seed=7).collect()}
    assert {i for i in pool if pool[i] != again[i]} == {0, 5, 19}
    assert not {u.replace("\\t", "").strip().lower() for u in used} & set(again.values())


def test_published_log_layout(spark, sf0001, work):
    path = os.path.join(work, "published")
    rows = generate.generate_and_publish(spark, sf0001, n=1_001, partitions=3, path=path)
    written = spark.read.parquet(path)
    assert written.count() == 1_000
    assert written.select("partition", "offset").distinct().count() == 1_000
    assert rows.where(F.col("key").isNotNull()).count() == 0
    first = rows.where("message = 1").first()
    assert first.value.decode() == '{"message": 1, "uid":"%s"}' % first.uid
    assert (first.partition, first.offset) == (0, 0)
    by_partition = rows.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*")).collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in by_partition) == [(0, 0, 333, 334), (1, 0, 332, 333),
                                                                      (2, 0, 332, 333)]


def test_publishing_stores_its_progress(spark, sf0001, work):
    path = os.path.join(work, "log")
    generate.generate_and_publish(spark, sf0001, n=25_001, path=path, step=10_000)
    progress = sorted(tuple(r) for r in spark.read.parquet(path + "_progress").collect())
    assert progress == [("progress", 10_000), ("progress", 20_000), ("total", 25_000)]


def test_task_share_is_bounded(spark, sf0001, monkeypatch):
    # A small bound stands in for the production one: 100,000 messages need 25 tasks of 4,096 at most.
    monkeypatch.setattr(generate, "MESSAGES_PER_TASK", 4_096)
    rows = generate.generate_messages(spark, sf0001, n=100_001)
    sizes = rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 4_096 and sizes[1] == 100_000
    assert rows.agg(F.countDistinct("message")).first()[0] == 100_000
