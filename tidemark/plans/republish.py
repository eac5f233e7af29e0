"""Republish a log's valid messages to clean topics without offset holes, and move its consumer groups there.

A run takes up each partition where the run before stopped: its first new record gets the next offset. So offsets never
change, and a run over a log without new records writes none. A run's records and positions lie in folders of their own,
and its progress is stored last; a run that failed before that is repeated under its number and replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.config import job_dir
from tidemark.operators.batches import number_in_partition
from tidemark.operators.commits import POSITION_KEY, latest_positions
from tidemark.operators.offset_lookup import count_below
from tidemark.operators.records import valid_records
from tidemark.plans.verdict_sql import with_verdicts
from tidemark.schemas import ENVELOPE, ENVELOPE_COLUMNS
from tidemark.sinks.keyed_table import KeyedTable, next_batch_id, read_parquet_if_present
from tidemark.sinks.log_folder import write_log
from tidemark.sources.tables import read_commits, read_log

SUFFIX = ".clean"
PART = ["topic", "partition"]
# A clean record also keeps its offset in the topic that it came from.
CLEAN = StructType([*ENVELOPE.fields, StructField("source_offset", LongType())])


class CleanTopics:
    """The clean topics under ``work``, how far they have been written, and the positions of consumer groups in them."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.folder = os.path.join(work, "records")
        self.progress = KeyedTable(os.path.join(work, "progress"), PART, ["next_offset"])
        self.positions = KeyedTable(os.path.join(work, "positions"), POSITION_KEY)

    def records(self) -> DataFrame:
        return self.spark.read.schema(CLEAN).parquet(self.folder).select(*CLEAN.names)

    def publish(self, log: DataFrame, commits: DataFrame) -> None:
        """Append the valid records of ``log`` that are not there yet, and carry over the latest positions of ``commits``."""
        run = next_batch_id(self.spark, self.progress.path)
        records = valid_records(log, ENVELOPE_COLUMNS).withColumn("topic", F.concat("topic", F.lit(SUFFIX)))
        if read_parquet_if_present(self.spark, self.progress.path) is None:
            records = records.withColumn("next_offset", F.lit(0))
        else:
            records = records.join(self.progress.read(self.spark), PART, "left") \
                .where(F.col("last_source").isNull() | (F.col("offset") > F.col("last_source"))).drop("last_source")
        numbered = number_in_partition(records, "_place").withColumn("source_offset", F.col("offset")) \
            .withColumn("offset", F.col("_place") + F.coalesce("next_offset", F.lit(0)))
        folder = os.path.join(self.folder, f"run={run}")
        write_log(numbered, folder, more=("source_offset",))
        written = self.records()
        bounds = latest_positions(commits).select(
            F.to_json(F.struct("group_id")).alias("bound_id"), F.concat("topic", F.lit(SUFFIX)).alias("topic"), "partition",
            F.col("committed_offset").alias("below"))
        below = count_below(written.select(*PART, F.col("source_offset").alias("offset"), F.lit(True).alias("valid")), bounds)
        self.positions.upsert(below.select(F.get_json_object("bound_id", "$.group_id").alias("group_id"), *PART,
                                           F.col("records_below").alias("committed_offset")), run)
        ends = self.spark.read.schema(CLEAN).parquet(folder).groupBy(*PART).agg(
            F.max("source_offset").alias("last_source"), (F.max("offset") + 1).alias("next_offset"))
        self.progress.upsert(ends, run)


def republish_clean_topic(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """All records of the clean topics after a run over the log, with their offsets before and after."""
    clean = CleanTopics(spark, work or job_dir(spark, "republish_clean_topic"))
    clean.publish(read_log(spark, tables), read_commits(spark, tables))
    return clean.records()


# Reference statements in DuckDB SQL over the tables, for tests: the records, and the positions carried over.
_CLEAN_SQL = """
, clean AS (SELECT l.key, l.value, l.topic || '.clean' AS topic, l."partition",
                   row_number() OVER (PARTITION BY l.topic, l."partition" ORDER BY l."offset") - 1 AS "offset",
                   l."timestamp", l."offset" AS source_offset
            FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM log_records) l
            JOIN verdicts v USING (topic, "partition", "offset") WHERE v.reason IS NULL)"""
REPUBLISH_CLEAN_TOPIC_SQL = with_verdicts(_CLEAN_SQL + " SELECT * FROM clean")
CLEAN_POSITIONS_SQL = with_verdicts(_CLEAN_SQL + """
, p AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC) AS i
        FROM offset_commits WHERE committed_offset <> -1)
SELECT p.group_id, p.topic || '.clean' AS topic, p."partition", count(c."offset") AS committed_offset
FROM p LEFT JOIN clean c ON c.topic = p.topic || '.clean' AND c."partition" = p."partition"
                        AND c.source_offset < p.committed_offset
WHERE i = 1 GROUP BY ALL""")
