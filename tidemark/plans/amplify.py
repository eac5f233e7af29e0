"""Turn recorded traffic into a heavier test log with the same bursts, skew and bad payloads.

Every record is repeated at its own time and in its own partition. The copies of a message carry uids of their own, one for
each uid of the log, so a copy looks like another set of senders with the same habits.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.config import SEED, job_dir
from tidemark.functions.payload import wire_format, with_payload
from tidemark.functions.uids import random_uuid
from tidemark.operators.records import valid_rows
from tidemark.schemas import ENVELOPE, MESSAGE
from tidemark.sinks.log_folder import FILE_OFFSETS, in_file_order, write_ordered_log
from tidemark.sources.tables import read_log

SUFFIX = ".load"
FACTOR = 10
# A record of the heavier log also tells which copy it is, of which record, and what its payload holds.
LOAD = StructType([*ENVELOPE.fields, StructField("copy", IntegerType()), StructField("source_offset", LongType()), *MESSAGE.fields])


def other_uid(uid: Column, copy: Column, seed: int) -> Column:
    """The uid that stands for ``uid`` in a copy: a random one that follows from the three."""
    return random_uuid(F.lit(seed), copy, uid)


def with_keyed(log: DataFrame, uids: DataFrame) -> DataFrame:
    """``log`` with ``keyed``, true where the key holds one of the ``uids`` and else null."""
    text = F.col("key").cast("string")
    known = uids.select(F.col("uid").alias("_key"), F.lit(True).alias("keyed"))
    return log.withColumn("_key", F.when(F.is_valid_utf8(text), text)).join(known, "_key", "left").drop("_key")


def amplified(records: DataFrame, factor: int = FACTOR, seed: int = SEED) -> DataFrame:
    """``factor`` copies, numbered from 0 on, of distinct records with their verdict; copy 0 is the record itself.

    A key that holds the uid of any valid message (``keyed``) changes with it, also on records that carry no valid message.
    The copies of a record follow each other, so records in order of offset give copies in order of offset.
    """
    copy, valid = F.col("copy"), F.col("reason").isNull()
    changed = (copy > 0) & valid
    copies = (records.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(factor - 1))))
              .withColumn("_uid", F.when(changed, other_uid(F.col("uid"), copy, seed)).when(valid, F.col("uid"))))
    uid, key = F.col("_uid"), F.col("key").cast("string")
    message = F.when(valid, F.col("message"))
    new_key = F.when(valid & (key == F.col("uid")), uid).otherwise(other_uid(key, copy, seed))
    return copies.select(
        F.when((copy > 0) & F.col("keyed"), F.encode(new_key, "UTF-8")).otherwise(F.col("key")).alias("key"),
        F.when(changed, F.encode(wire_format(message, uid), "UTF-8")).otherwise(F.col("value")).alias("value"),
        F.concat("topic", F.lit(SUFFIX)).alias("topic"), "partition", (F.col("offset") * factor + copy).alias("offset"), "timestamp",
        "copy", F.col("offset").alias("source_offset"), message.alias("message"), uid.alias("uid"))


def amplify_load(spark: SparkSession, tables: str, factor: int = FACTOR, seed: int = SEED, path: str | None = None) -> DataFrame:
    """Write the log ``factor`` times over to new topics and return what was written.

    The records are brought into file order before they are copied, so only the log itself is shuffled and sorted.
    """
    work = job_dir(spark, "amplify_load")
    path = path or os.path.join(work, "log")
    log = read_log(spark, tables)
    # Stored, so that Spark knows the number of uids when it looks up the keys.
    valid_rows(log, ["uid"]).distinct().write.parquet(os.path.join(work, "uids"))
    uids = spark.read.schema("uid string").parquet(os.path.join(work, "uids"))
    records = with_payload(in_file_order(with_keyed(log, uids), max(1, FILE_OFFSETS // factor)))
    write_ordered_log(amplified(records, factor, seed), path)
    return spark.read.schema(LOAD).parquet(path).select(*LOAD.names)
