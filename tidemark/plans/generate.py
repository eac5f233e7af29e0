"""Generate numbered messages with uids from a random pool, and publish them as a log.

A producer run numbers its messages 1 to n-1 and tags each with a uid drawn
uniformly, with replacement, from a pool of random version-4 UUIDs fixed for
the run. Everything is derived from hashes of the seed and the message number,
so the same parameters give the same rows at any parallelism, and generation is
a map over ``spark.range`` with no shuffle. The pool is checked against the
uids already present in a log, so generated traffic never impersonates an
existing sender.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.config import (GENERATED_PARTITIONS, MAIN_TOPIC, MESSAGE_BOUND, POOL_SIZE, PROGRESS_STEP, SEED,
                             job_dir, work_root)
from tidemark.functions.payload import with_payload, wire_format
from tidemark.functions.uids import normalised_uid, random_uuid, uniform_index
from tidemark.sinks.log_folder import read_log_folder, write_log
from tidemark.sources.tables import read_log

# Candidates tried per pool slot in one round; a slot whose candidates are all
# taken by uids of the log gets the next round's candidates.
ATTEMPTS_PER_ROUND = 4
# Pools up to this size are broadcast to the generator tasks.
BROADCAST_POOL_LIMIT = 1_000_000
# Messages per generator task. Each task's rows are sorted by partition and
# offset for the write, so a task's share is fixed: a larger n gives more tasks.
MESSAGES_PER_TASK = 1 << 20
DEFAULT_START = "2026-05-04 00:00:00"
DEFAULT_RATE = 100_000


def _log_uids(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised uids found in the log's payloads."""
    parsed = with_payload(read_log(spark, tables).select("value"))
    return parsed.where(F.col("uid").isNotNull()).select(normalised_uid(F.col("uid")).alias("taken"))


def uid_pool(spark: SparkSession, tables: str, pool_size: int = POOL_SIZE, seed: int = SEED) -> DataFrame:
    """(idx, uid) for idx 0 .. pool_size-1: distinct random UUIDs none of which occurs in the log."""
    work_root(spark)
    taken = _log_uids(spark, tables)
    chosen = None
    round_no = 0
    missing = pool_size
    while missing:
        attempts = F.array(*[F.lit(round_no * ATTEMPTS_PER_ROUND + a) for a in range(ATTEMPTS_PER_ROUND)])
        slots = spark.range(pool_size).select(F.col("id").cast("int").alias("idx"))
        if chosen is not None:
            slots = slots.join(chosen.select("idx"), "idx", "left_anti")
        candidates = slots.select("idx", F.explode(attempts).alias("attempt")).withColumn(
            "uid", random_uuid(F.lit(seed), F.col("idx"), F.col("attempt")))
        # The candidates are a bounded handful per slot; the log's uids are not.
        wanted = candidates.select(normalised_uid(F.col("uid")).alias("taken"))
        if pool_size * ATTEMPTS_PER_ROUND <= BROADCAST_POOL_LIMIT:
            wanted = F.broadcast(wanted)
        clashes = taken.join(wanted, "taken", "left_semi").distinct()
        free = candidates.join(clashes, normalised_uid(F.col("uid")) == clashes["taken"], "left_anti")
        picked = free.groupBy("idx").agg(F.min_by("uid", "attempt").alias("uid"))
        chosen = picked if chosen is None else chosen.unionByName(picked)
        # Cut the lineage so the log is not scanned again by later rounds or by generation.
        chosen = chosen.checkpoint()
        missing = pool_size - chosen.count()
        round_no += 1
    dupes = chosen.groupBy("uid").count().where("count > 1").count()
    if dupes:
        raise RuntimeError("uid pool holds a repeated uid; choose another seed")
    return chosen.select(F.col("idx").cast("int"), "uid")


def generate_uid_pool(spark: SparkSession, tables: str, pool_size: int = POOL_SIZE, seed: int = SEED) -> DataFrame:
    """A reproducible pool of random version-4 UUIDs, none of them already used in the log."""
    return uid_pool(spark, tables, pool_size, seed)


def messages(spark: SparkSession, tables: str, n: int = MESSAGE_BOUND, pool_size: int = POOL_SIZE,
             seed: int = SEED) -> DataFrame:
    """(message, uid) for message 1 .. n-1, uid drawn uniformly from the pool."""
    pool = uid_pool(spark, tables, pool_size, seed)
    if pool_size <= BROADCAST_POOL_LIMIT:
        pool = F.broadcast(pool)
    count = max(n, 1) - 1
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // MESSAGES_PER_TASK), 1)
    numbers = spark.range(1, count + 1, 1, tasks).select(F.col("id").alias("message"))
    drawn = numbers.withColumn("idx", uniform_index(F.lit(seed), F.col("message"), pool_size))
    return drawn.join(pool, "idx").select("message", "uid")


def generate_messages(spark: SparkSession, tables: str, n: int = MESSAGE_BOUND, pool_size: int = POOL_SIZE,
                      seed: int = SEED) -> DataFrame:
    """Message numbers 1 to n-1, each with a uid drawn uniformly from a fresh pool."""
    return messages(spark, tables, n, pool_size, seed)


def as_envelope(generated: DataFrame, topic: str = MAIN_TOPIC, partitions: int = GENERATED_PARTITIONS,
                start: str = DEFAULT_START, rate: int = DEFAULT_RATE) -> DataFrame:
    """Envelope columns for generated messages.

    Message ``m`` goes to partition ``(m-1) % partitions`` at offset
    ``(m-1) div partitions``, stamped ``start + (m-1) / rate`` seconds: offsets
    rise with the message number in every partition, and no shuffle is needed.
    """
    i = F.col("message") - 1
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    return generated.select(
        "message", "uid",
        F.lit(None).cast("binary").alias("key"),
        F.encode(wire_format(F.col("message"), F.col("uid")), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(i, F.lit(partitions)).cast("int").alias("partition"),
        F.floor(i / F.lit(partitions)).cast("bigint").alias("offset"),
        F.timestamp_micros(start_us + F.floor(i * F.lit(1_000_000) / F.lit(rate)).cast("bigint")).alias("timestamp"))


def progress_path(path: str) -> str:
    """Where the progress of the run that published the log at ``path`` is stored."""
    return path.rstrip("/") + "_progress"


def generate_and_publish(spark: SparkSession, tables: str, n: int = MESSAGE_BOUND, pool_size: int = POOL_SIZE,
                         topic: str = MAIN_TOPIC, partitions: int = GENERATED_PARTITIONS,
                         start: str = DEFAULT_START, seed: int = SEED, path: str | None = None,
                         step: int = PROGRESS_STEP) -> DataFrame:
    """Generate ``n``-1 messages, publish them as a log folder, and return its rows with what their payloads hold.

    Progress is observed while the log is written and stored beside it as a
    ``progress`` table: a mark per ``step`` messages and the true total.
    """
    path = path or os.path.join(job_dir(spark, "generate_and_publish"), "log")
    rows = as_envelope(messages(spark, tables, n, pool_size, seed), topic, partitions, start)
    progress = Observation("progress")
    observed = rows.observe(progress, F.count_if(F.col("message") % step == 0).alias("marks"),
                            F.count(F.lit(1)).alias("total"))
    # Each generator task holds consecutive message numbers, hence a contiguous
    # offset range of every partition: the rows are written without a shuffle.
    write_log(observed, path, regroup=False)
    seen = progress.get
    marks = spark.range(1, seen["marks"] + 1).select(F.lit("progress").alias("kind"),
                                                      (F.col("id") * step).alias("pushed"))
    total = spark.range(1).select(F.lit("total").alias("kind"), F.lit(seen["total"]).cast("bigint").alias("pushed"))
    marks.unionByName(total).write.mode("overwrite").parquet(progress_path(path))
    return with_payload(read_log_folder(spark, path)).select(*rows.columns)


def publish_progress(spark: SparkSession, tables: str, n: int = MESSAGE_BOUND, step: int = PROGRESS_STEP,
                     pool_size: int = POOL_SIZE, seed: int = SEED, path: str | None = None) -> DataFrame:
    """Publish a run of ``n``-1 messages; returns its progress marks, one per ``step`` messages, and true total."""
    path = path or os.path.join(job_dir(spark, "publish_progress"), "log")
    generate_and_publish(spark, tables, n, pool_size, seed=seed, path=path, step=step)
    return spark.read.parquet(progress_path(path))
