"""Defaults shared by the jobs, and session helpers.

Defaults: ten-second windows printed every five seconds, a uid pool of 100, a
lead-byte score factor of 10,000 and a generator bound of 100,000,000.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Window length of a report, in milliseconds.
WINDOW_MS = 10_000
# Micro-batch interval of the live monitor, half a window.
TRIGGER_MS = WINDOW_MS // 2
# Multiplier of the lead-byte score.
SCORE_FACTOR = 10_000
# Number of uids a producer run draws from.
POOL_SIZE = 100
# Exclusive upper bound of generated message numbers.
MESSAGE_BOUND = 100_000_000
# A generator reports progress at every multiple of this many messages.
PROGRESS_STEP = 10_000
# Partition count of a generated topic.
GENERATED_PARTITIONS = 6
# Seed of the uid pool and uid draw.
SEED = 42
# The main topic and the small steady canary topic.
MAIN_TOPIC = "load.msgs"
CANARY_TOPIC = "load.msgs.canary"
# Consumer group whose positions the resume jobs read by default.
DEFAULT_GROUP = "bench-flow"

# Most bytes of a log's files that one task reads. Such files hold the rows at a tenth of their size or less, so Spark's
# default of 128 MB would fill a task with gigabytes of rows.
LOG_SPLIT_BYTES = 16 << 20
# Bytes of shuffled log rows that one task aims to read. Offsets, verdicts and bitmaps also shrink to a fraction of their size
# there, so Spark's default of 64 MB would again fill a task with millions of rows.
LOG_SHUFFLE_BYTES = 8 << 20

_WORK_KEY = "spark.checkpoint.dir"
_SPLIT_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; report hours and days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_splits(spark: SparkSession) -> None:
    """Have tasks of the session read at most ``LOG_SPLIT_BYTES`` of files and about ``LOG_SHUFFLE_BYTES`` of shuffled rows.

    Smaller settings are kept.
    """
    conf = spark._jsparkSession.sessionState().conf()
    if conf.filesMaxPartitionBytes() > LOG_SPLIT_BYTES:
        spark.conf.set(_SPLIT_KEY, str(LOG_SPLIT_BYTES))
    if conf.getConf(spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()) > LOG_SHUFFLE_BYTES:
        spark.conf.set(_SHUFFLE_KEY, str(LOG_SHUFFLE_BYTES))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session. A cluster must name a
    shared folder there. Only a local session without the setting gets a fresh
    folder of its own, which is then stored in the session.
    """
    root = spark.conf.get(_WORK_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: streaming jobs keep "
                "their checkpoints and tables there")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(_WORK_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under :func:`work_root`."""
    return os.path.join(work_root(spark), name, uuid.uuid4().hex)


def reuse(spark: SparkSession, df):
    """``df`` computed once and stored under the checkpoint folder, for jobs that read it in several branches.

    The stored copy cuts the lineage, so a lost executor does not make later
    branches recompute the parse and shuffles behind it.
    """
    work_root(spark)
    return df.checkpoint(eager=True)
