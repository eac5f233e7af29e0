"""Reading the text tables, and storing what several steps share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import job_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared checkpoint folder, and read back.

    Later steps then survive lost executors without repeating the work behind ``df``. Spark also knows the
    stored size, so it broadcasts the table in a join only where it is below the session's threshold.
    """
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows of one key that a task may join.
CROWD = 100_000


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: str, crowd: int = CROWD) -> DataFrame:
    """``rows`` with the columns of ``table``, which has a row for every ``key`` and says in ``held`` how many rows have it.

    A key with more than ``crowd`` rows is split over several tasks by ``spread_by``. There is at most one such key for
    every ``crowd`` rows, which bounds the list of them that is broadcast.
    """
    parts = F.ceil(F.col("held") / crowd)
    crowded = F.broadcast(stored(rows.sparkSession, table.where(F.col("held") > crowd).select(key, parts.alias("_parts")), "crowded"))
    own = F.coalesce("_parts", F.lit(1))
    rows = rows.join(crowded, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), own)).drop("_parts")
    table = table.drop("held").join(crowded, key, "left") \
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), own - 1))).drop("_parts")
    return rows.join(table, [key, "_part"]).drop("_part")
